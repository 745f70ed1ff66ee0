"""Tests for assigning each film the first learning curve step that includes it."""

from hashlib import md5

from reelcast.models.dataset import CURVE_FRACTIONS, with_folds
from tests.helpers import assert_rows_equal, get_query_plan


def test_curve_step_hashes_each_film_once(spark):
    def expected_step(film_id: int) -> int:
        normalized_hash = (
            int(md5(f"curve:{film_id}".encode()).hexdigest()[:8], 16) / 2**32
        )
        return sum(fraction <= normalized_hash for fraction in CURVE_FRACTIONS)

    df = with_folds(
        spark.range(400).selectExpr("id", "if(id % 4 > 0, 1D, null) AS label")
    ).select("id", "curve_step")
    plan = get_query_plan(df, "simple")
    assert plan.count("md5(") == 1 and "lambda" not in plan
    assert_rows_equal(
        df,
        [
            (film_id, expected_step(film_id) if film_id % 4 else None)
            for film_id in range(400)
        ],
    )
