"""Tests for exploding each film's name arrays into one row per mention."""

from reelcast.operators.frames import small_frame
from reelcast.operators.vocabulary import mentions
from reelcast.sources.workspace import materialize
from tests.helpers import assert_rows_equal, get_query_plan


def test_mentions_skips_null_names_and_uses_whole_stage_codegen(spark):
    rows = [(1, ["a", None, "a"], [""]), (2, [], None), (3, [None], ["b"])]
    films = materialize(
        small_frame(spark, rows, "id int, genres array<string>, keywords array<string>")
    )
    actual = mentions(films, ["genres", "keywords"], ["id"])
    assert "*(1) Generate" in get_query_plan(actual, "simple")
    assert_rows_equal(
        actual,
        [
            (1, "genres", "a"),
            (1, "genres", "a"),
            (1, "keywords", ""),
            (3, "keywords", "b"),
        ],
    )
