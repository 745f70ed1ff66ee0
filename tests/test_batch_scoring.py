"""Tests for batch scoring and saving tree ensembles, checked against the column expression and a reference traversal."""

import numpy as np
import pytest

from reelcast.models.booster import Booster
from reelcast.models.ensemble import prediction_table
from reelcast.models.trees import Node, Tree
from tests.brute_force.boosting import staged_predictions
from tests.helpers import get_query_plan
from tests.sparse_films import FOLD, X, make_sparse_dataset

N_FILMS = 203


def make_random_booster(seed: int, splits_per_tree: list[int]) -> Booster:
    """Build a random booster with the given split counts, sampling thresholds from observed feature values."""
    rng, trees = np.random.default_rng(seed), []
    for n_splits in splits_per_tree:
        slots = rng.choice([0, 0, 1, 1, 2, 3, 4, 5, 43], n_splits)
        internal_nodes = [
            Node(slot, rng.choice(X[:N_FILMS, slot]), 2 * i + 1)
            for i, slot in enumerate(slots)
        ]
        trees.append(
            Tree.of(
                [
                    *internal_nodes,
                    *(Node(value=value) for value in rng.normal(size=n_splits + 1)),
                ]
            )
        )
    return Booster(3.0 + seed, trees)


def test_fold_boosters_are_scored_in_one_udf_without_inlining_trees(spark):
    df = make_sparse_dataset(spark, N_FILMS).rows
    boosters = {
        0: make_random_booster(0, [31, 0, 1, 6] * 10),
        1: make_random_booster(1, [2, 700]),
        2: Booster(7.0),
    }
    predictions_df = prediction_table(df, {"depthwise": boosters})
    plan = get_query_plan(predictions_df, "simple")
    assert (
        plan.count("ArrowEvalPython") == 1
        and "lambda" not in plan
        and "Exchange" not in plan
    )

    actual = predictions_df.toPandas().sort_values("id")
    expected = [
        staged_predictions(booster, X[:N_FILMS])[-1] for booster in boosters.values()
    ]
    assert np.array_equal(actual.mean_prediction, sum(expected) / 3)
    expected_oof = [
        expected[fold][i] if fold in boosters else np.nan
        for i, fold in enumerate(FOLD[:N_FILMS])
    ]
    assert np.array_equal(actual.oof_prediction, expected_oof, equal_nan=True)
    assert np.array_equal(
        boosters[0].predict(df, "alone").toPandas().sort_values("id").alone, expected[0]
    )
    assert {
        row.mean_prediction
        for row in prediction_table(df, {"mean": {0: Booster(7.0)}}).collect()
    } == {7.0}


def test_booster_is_saved_in_columnar_form_without_creating_node_objects(
    spark, tmp_path, monkeypatch
):
    booster = make_random_booster(2, [5, 0, 31])
    with monkeypatch.context() as patch:
        patch.delattr(Tree, "nodes")
        booster.save(str(tmp_path / "model"))
    loaded = Booster.load(str(tmp_path / "model"))
    assert loaded.mean == booster.mean
    assert [list(tree.nodes()) for tree in loaded.trees] == [
        list(tree.nodes()) for tree in booster.trees
    ]
