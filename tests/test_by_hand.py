"""Tests that check jobs against hand-calculated results on a small synthetic dataset."""

import math

import pytest

from reelcast.plans import film_features, preparation
from tests import made_up
from tests.helpers import assert_rows_equal


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    film_cols = "id imdb_id release_date original_language budget"
    rating_cols = "imdb_id rating total_votes"
    return made_up.write_tables(
        tmp_path_factory.mktemp("by_hand"),
        films_train=rows(
            film_cols,
            (1, "a", "1/1/8", "en", 99),
            (2, "b", "2/2/8", "en", None),
            (3, "b", "3/3/18", None, 0),
        ),
        films_test=rows(
            film_cols, (4, "a", "4/4/2008", "en", 9), (5, None, "5/5/18", "fr", -1)
        ),
        ratings_train=rows(
            rating_cols,
            ("a", 8.0, 1000.0),
            ("a", 8.0, 1000.0),
            ("b", 2.0, 5.0),
            ("b", 3.0, 5.0),
        ),
        ratings_test=rows(
            rating_cols,
            ("a", 4.0, math.nan),
            (None, 1.0, 1.0),
            ("z", math.inf, 1.0),
            ("z", None, 1.0),
        ),
        corrections=rows(
            "seq split id field_name new_value",
            (30, "train", 1, "budget", 5),
            (10, "train", 1, "budget", 99),
            (20, "train", 2, "budget", 7),
            (40, "test", 1, "budget", 1),
            (50, "test", 4, "revenue", 1),
        ),
    )


def test_corrections_audit(spark, folder):
    matched = [
        (10, "superseded", 99, False),
        (30, "applied", 99, True),
        (20, "applied", None, True),
    ]
    audit_df = preparation.corrections_audit(spark, folder).select(
        "seq", "outcome", "old_value", "changed"
    )
    assert_rows_equal(
        audit_df,
        [*matched, (40, "no_target", None, False), (50, "no_target", None, False)],
    )


def test_enrich_ratings(spark, folder):
    conflicting = [
        ("train", film_id, "b", rating, 5.0, 2)
        for film_id in (2, 3)
        for rating in (2.0, 3.0)
    ]
    non_conflicting = [("train", 1, "a", 8.0, 1000.0, 2)] * 2
    non_conflicting += [
        ("test", 4, "a", 4.0, None, 1),
        ("test", 5, None, None, None, 0),
    ]
    assert_rows_equal(
        preparation.enrich_ratings(spark, folder), conflicting + non_conflicting
    )


def test_rating_key_conflicts(spark, folder):
    expected = [
        ("train", "a", 2, 1, False, 1, 1),
        ("train", "b", 2, 2, True, 2, 2),
        ("test", "z", 2, 1, False, 0, 0),
    ]
    assert_rows_equal(preparation.rating_key_conflicts(spark, folder), expected)


def test_yearly_summary(spark, folder):
    default_rating = 6376 / 1006
    mean_rating = (14367 / 2000 + default_rating + 6391 / 1006) / 3
    expected = [
        (2008, 3, mean_rating, 63.72, math.log(1000) / 2),
        (2018, 2, default_rating, -0.5, 0),
    ]
    assert_rows_equal(film_features.yearly_summary(spark, folder), expected)


def test_year_language_means(spark, folder):
    expected = [(2008, "en", 3, 2, 1, 6.0, 1000.0), (2018, "fr", 1, 0, 0, None, None)]
    assert_rows_equal(film_features.year_language_means(spark, folder), expected)
