"""Tests for boosting on pre-binned films, checked against MLlib splits and NumPy results on the raw rows."""

from dataclasses import replace

import numpy as np
import pytest

from reelcast.models import boosting, level_search, packed_team, team
from reelcast.models.families import DEPTHWISE, LEAF_LIMITED
from reelcast.models.round_log import RoundLog
from reelcast.models.row_draws import row_sample_mask
from reelcast.models.search import grid_search
from reelcast.sources.store import Store
from tests.brute_force.boosting import staged_predictions
from tests.sparse_films import FOLD, N_FILMS, X, Y, make_sparse_dataset


@pytest.fixture(scope="module")
def data(spark):
    return make_sparse_dataset(spark)


@pytest.mark.parametrize(
    "family", [DEPTHWISE, LEAF_LIMITED.with_settings(max_leaves=9)]
)
def test_single_and_multi_block_boosting_match_mllib_without_per_tree_fits(
    data, family, monkeypatch
):
    family = family.with_settings(max_depth=4, learning_rate=0.3).with_rounds(
        4, None, lookahead=0.9
    )
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "_FEW_FILMS", N_FILMS)
        expected = family.fit(data, 2)
    monkeypatch.delattr(team, "find_splits")
    boosters = [family.fit(data, 2)]
    monkeypatch.setattr(packed_team, "FILMS_PER_BLOCK", 2000)
    monkeypatch.setattr(packed_team, "_LEAVES_PER_PASS", 32)
    monkeypatch.setattr(level_search, "_CELLS_PER_TASK", 900)
    for booster in [*boosters, family.fit(data, 2)]:
        assert staged_predictions(booster, X) == pytest.approx(
            staged_predictions(expected, X), rel=1e-12
        )
        assert [list(tree.n_rows) for tree in booster.trees] == [
            list(tree.n_rows) for tree in expected.trees
        ]
        assert booster.train_rmse == pytest.approx(expected.train_rmse, rel=1e-12)
        assert booster.valid_rmse == pytest.approx(expected.valid_rmse, rel=1e-12)


def test_row_sample_mask_matches_sql_sampling(spark):
    seed_rounds = [(1, 0), (2019, 7), (2019, 4999), (-(2**63), 123)]
    predicates = (
        f"pmod(xxhash64(id, '{seed}:{round_idx}'), 1000000) / 1e6 < 0.75"
        for seed, round_idx in seed_rounds
    )
    keys, *expected = map(
        np.array,
        zip(*spark.range(-300, 300).selectExpr("xxhash64(id)", *predicates).collect()),
    )
    assert np.array_equal(
        [
            row_sample_mask(keys, seed, round_idx, 0.75)
            for seed, round_idx in seed_rounds
        ],
        expected,
    )


def test_grid_search_on_large_dataset_scores_every_fold_and_unpersists_rdds(
    data, monkeypatch
):
    monkeypatch.delattr(team, "find_splits")
    cached_before = set(data.spark.sparkContext._jsc.getPersistentRDDs())
    family = replace(DEPTHWISE, grid={"max_depth": (2, 10)}).with_settings(
        learning_rate=0.3, lookahead=0.6
    )
    search = grid_search(data, family, n_trees=3)
    for fold, booster in (
        replace(search.tuned, head_start=None)
        .with_rounds(3, None)
        .fit_folds(data)
        .items()
    ):
        errors = (staged_predictions(booster, X)[-1] - Y)[FOLD == fold]
        assert search.best.r2_by_fold[fold] == pytest.approx(
            1 - np.mean(errors**2) / Y[FOLD == fold].var()
        )
        assert (
            min(tree.n_rows.min() for tree in booster.trees) >= family.settings.min_leaf
        )
    assert search.best.choice == {"max_depth": 10}
    assert set(data.spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_long_fit_on_small_dataset_avoids_per_tree_fits_and_resumes_with_same_rmse(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(team, "find_splits")
    monkeypatch.setattr(packed_team, "STEPS_PER_CHECKPOINT", 2)
    small_data = make_sparse_dataset(spark, 300)
    store = Store(spark, str(tmp_path))
    settings = replace(
        LEAF_LIMITED.settings,
        max_leaves=7,
        learning_rate=0.25,
        patience=6,
        lookahead=1.0,
    )
    expected = boosting.fit_folds(small_data, settings, [0, 1])
    boosting.fit_folds(
        small_data, settings, [0], RoundLog(store, "rounds"), pause_after=4
    )
    for booster, uninterrupted in zip(
        boosting.fit_folds(small_data, settings, [0, 1], RoundLog(store, "rounds")),
        expected,
    ):
        assert booster.valid_rmse == pytest.approx(uninterrupted.valid_rmse, rel=1e-12)
        assert len(booster.valid_rmse) == booster.best_round + 6 > 8
