import math
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelcast.features.fitted import FITTED_STATE_NAME, build_features
from reelcast.options import Options
from reelcast.plans import deliveries, film_features
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import TABLES
from reelcast.sources.store import Store
from reelcast.study import Study
from tests import made_up
from tests.brute_force import features as expected
from tests.brute_force.deliveries import upsert_delivered_films
from tests.brute_force.tables import table
from tests.helpers import assert_rows_equal

FEATURE_GROUPS = [
    film_features.release_date_features,
    film_features.budget_features,
    film_features.ratio_features,
    film_features.flag_features,
    film_features.text_count_features,
    film_features.list_count_features,
    film_features.year_statistics_features,
    film_features.vote_statistics_features,
]


@pytest.mark.parametrize("job", FEATURE_GROUPS)
def test_feature_group_matches_brute_force(spark, odd_dir, job):
    assert_rows_equal(
        job(spark, odd_dir), expected.get_fitted_featurizer(odd_dir).films
    )


def test_row_statistics_match_brute_force(spark, data_dir):
    assert_rows_equal(
        film_features.row_statistics(spark, data_dir), expected.row_statistics(data_dir)
    )


def test_matrix_matches_brute_force_and_is_written_with_feature_names(
    spark, data_dir, tmp_path
):
    assert_rows_equal(
        film_features.feature_matrix(spark, data_dir, str(tmp_path)),
        expected.feature_matrix(data_dir),
    )
    store = Store(spark, str(tmp_path))
    assert_rows_equal(
        store.read("feature_names"),
        enumerate(expected.get_fitted_featurizer(data_dir).feature_names),
    )
    assert store.has(FITTED_STATE_NAME) and store.has("quarantined_ratings")


@pytest.mark.usefixtures("without_broadcasts")
def test_matrix_is_unchanged_without_broadcast_joins(spark, odd_dir):
    assert_rows_equal(
        film_features.feature_matrix(spark, odd_dir), expected.feature_matrix(odd_dir)
    )


def test_matrix_of_empty_tables_is_empty(spark, empty_dir):
    assert film_features.feature_matrix(spark, empty_dir).isEmpty()


def test_options_disable_peer_imputation_and_limit_vocabulary(spark, odd_dir):
    options = Options(impute_from_peers=False, min_train_mentions=1000)
    matrix = build_features(Inputs(spark, odd_dir), Store(spark), options)
    films = expected.get_fitted_featurizer(odd_dir).films
    imputed_films = [
        film | {"rating": 1.5} if film["own_rating"] is None else film for film in films
    ]
    assert_rows_equal(matrix.rows.select("split", "id", "rating"), imputed_films)
    assert matrix.names[52:-3] == [
        "production_companies_etc",
        "production_countries_etc",
        "spoken_languages_etc",
    ]


def test_constant_fill_matrix_matches_brute_force_in_every_column(spark, data_dir):
    featurizer = expected.FittedFeaturizer(data_dir, from_peers=False)
    actual_df = film_features.feature_matrix_constant_fill(spark, data_dir)
    assert len(actual_df.columns) == 59
    assert_rows_equal(actual_df, map(featurizer.matrix_row, featurizer.films))


def test_extra_numeric_rating_columns_become_features_regardless_of_name(
    spark, tmp_path
):
    films = [
        {"id": film_id, "imdb_id": key, "revenue": 5, "popularity": 2.0}
        for film_id, key in enumerate("abcd")
    ]
    base_dir = made_up.write_tables(tmp_path, films_train=films, films_test=films[:1])
    paths = {name: f"{base_dir}/{name}.parquet" for name in TABLES} | {
        "ratings_test": f"{base_dir}/more.csv"
    }
    base_cols = {
        "imdb_id": list("aabbc"),
        "rating": [7.0] * 5,
        "total_votes": [9.0] * 5,
    }
    extra_cols = {
        "n.screens": [3, 3, 1, 2, None],
        "note": list("vwxyz"),
        "popularity": [0.5, 0.5, 1, 1, math.inf],
    }
    pq.write_table(pa.table(base_cols | extra_cols), paths["ratings_train"])
    (tmp_path / "more.csv").write_text(
        "imdb_id,rating,total_votes,`ads`,note,n.screens\na,7,9,4,x,6\nz,1,1,NA,y,1\n"
    )

    names = ["n.screens", "popularity_side", "`ads`"]
    values_by_film = {("train", 0): [3, 0.5, 0], ("test", 0): [6, 0, 4]}
    values_by_film |= {("train", film_id): [0, 0, 0] for film_id in (1, 2, 3)}
    actual_df = film_features.side_columns_as_features(spark, paths, f"{base_dir}/out")
    long_form = [
        (*key, names[i], 4 + i, values[i])
        for key, values in values_by_film.items()
        for i in range(3)
    ]
    assert_rows_equal(
        actual_df.select("split", "id", "feature", "slot", "amount"), long_form
    )
    assert {
        row.imdb_id
        for row in Store(spark, f"{base_dir}/out").read("quarantined_ratings").collect()
    } == {"b"}

    pipeline = Study(spark, paths)
    assert (
        pipeline.matrix.names[3:8] == ["total_votes", *names, "release_month"]
        and len(pipeline.selection.verdicts) == 58
    )
    for row in pipeline.matrix.vectors().collect():
        vector = row.features.toArray()
        assert list(vector[4:7]) == values_by_film[row.split, row.id]
        assert list(vector[-3:]) == pytest.approx(
            list(expected.summary_statistics(vector[:-3]).values())
        )


def test_side_features_are_empty_without_extra_rating_columns(spark, odd_dir):
    assert film_features.side_columns_as_features(spark, odd_dir).isEmpty()


def test_refresh_reports_feature_changes_and_is_idempotent(spark, data_dir, tmp_path):
    tables = {name: table(data_dir, name) for name in TABLES} | {
        "films_test": upsert_delivered_films(data_dir)
    }
    input_dirs = (data_dir, made_up.write_tables(tmp_path / "merged", **tables))
    names = [expected.get_fitted_featurizer(path).feature_names for path in input_dirs]
    before, after = (
        {(row["split"], row["id"]): row for row in expected.feature_matrix(path)}
        for path in input_dirs
    )
    report = []
    for name in {*names[0], *names[1]}:
        slots = [
            snapshot_names.index(name) if name in snapshot_names else None
            for snapshot_names in names
        ]
        snapshots = zip((before, after), slots)
        means = [
            None if slot is None else fmean(row[name] for row in films.values())
            for films, slot in snapshots
        ]
        values = (
            (key[0], row.get(name, 0), after[key].get(name, 0))
            for key, row in before.items()
        )
        change_counts = Counter(
            split
            for split, old, new in values
            if abs(new - old) > 1e-6 * max(1, abs(old))
        )
        status = (
            "added" if slots[0] is None else "dropped" if slots[1] is None else "kept"
        )
        report.append(
            (
                name,
                status,
                *slots,
                *means,
                change_counts["train"],
                change_counts["test"],
            )
        )

    store = Store(spark, str(tmp_path / "out"))
    for _ in range(2):
        assert_rows_equal(
            deliveries.refresh_feature_matrix(spark, data_dir, store.root), report
        )
    assert [
        len(list(store.versions(name)))
        for name in ("feature_matrix", FITTED_STATE_NAME)
    ] == [1, 1]
    assert_rows_equal(
        store.read("feature_matrix").drop("indicator_slots", "rating_source"),
        after.values(),
    )
    assert_rows_equal(store.read("feature_names"), enumerate(names[1]))


def test_approx_median_meets_rank_error_bound_on_large_skewed_year(spark, tmp_path):
    budgets = np.sort(np.random.default_rng(0).pareto(0.7, 40_000) * 1e4).astype(int)
    budgets[:12_000] = 0
    films = [
        {"id": i, "release_date": "1/1/16", "budget": int(budget)}
        for i, budget in enumerate(budgets)
    ]
    unknown_budget_films = [{"id": -1, "release_date": "1/1/99", "budget": -1}]
    input_dir = made_up.write_tables(
        tmp_path,
        films_train=films[:15_000],
        films_test=films[15_000:] + unknown_budget_films,
    )
    actual = {
        row.release_year: row[1:]
        for row in film_features.approx_median_budget_by_year(
            spark, input_dir
        ).collect()
    }
    (n_values, median), values = actual[2016], np.log1p(budgets)
    assert (
        n_values == 40_000
        and max(np.mean(values < median - 1e-9), np.mean(values > median + 1e-9))
        <= 0.502
    )
    assert actual[1999] == (0, None)
