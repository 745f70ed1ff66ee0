"""Tests for feature contributions and prediction intervals."""

from collections import Counter

import numpy as np
import pytest

from reelcast.models.booster import Booster
from reelcast.models.contributions import feature_contributions
from reelcast.models.families import DEPTHWISE
from reelcast.plans import quick
from reelcast.sources.store import Store
from tests.brute_force.tables import table
from tests.helpers import assert_rows_equal, get_query_plan
from tests.test_models import FEATURES, N_ROWS, X, make_dataset

SCORED_SCHEMA = "kind string, prediction double, label double"


def reference_contributions(boosters: list[Booster], film_id: int) -> list[tuple]:
    """Compute one film's feature contributions by following its decision path through each tree."""
    bias = sum(booster.mean for booster in boosters)
    contributions = Counter()
    for tree in (tree for booster in boosters for tree in booster.trees):
        bias, node = bias + tree.value[0], 0
        while tree.left[node] >= 0:
            child = tree.left[node] + (
                X[film_id, tree.feature[node]] > tree.threshold[node]
            )
            contributions[tree.feature[node]] += tree.value[child] - tree.value[node]
            node = child
    rows = [
        (film_id, FEATURES[slot], X[film_id, slot], total / len(boosters))
        for slot, total in contributions.items()
    ]
    return [*rows, (film_id, None, None, bias / len(boosters))]


def test_contributions_match_reference_and_use_one_shuffle(spark):
    dataset = make_dataset(spark, range(N_ROWS))
    boosters = [
        DEPTHWISE.with_rounds(3, None, lookahead=1.0).fit(dataset, 0),
        Booster(7.0),
    ]
    contributions_df = feature_contributions(
        dataset.labelled, ["id"], boosters, FEATURES
    )
    plan = get_query_plan(contributions_df, "simple")
    assert plan.count("Exchange") == 1 and "Python" not in plan
    assert_rows_equal(
        contributions_df,
        [
            row
            for film_id in range(N_ROWS)
            for row in reference_contributions(boosters, film_id)
        ],
    )
    bias_only_df = feature_contributions(
        dataset.labelled.where("id = 3"), ["id"], [Booster(7.0)], []
    )
    assert_rows_equal(bias_only_df, [(3, None, None, 7.0)])


@pytest.mark.usefixtures("shared_features")
def test_explanations_and_intervals_cover_all_test_films_and_agree_on_revenue(
    spark, odd_dir, tmp_path
):
    contributions = quick.explain_predictions(spark, odd_dir).toPandas()
    intervals = quick.revenue_intervals(spark, odd_dir, str(tmp_path)).toPandas()
    revenues = np.expm1(contributions.groupby("id")["contribution"].sum())
    assert list(revenues.index) == sorted(
        film["id"] for film in table(odd_dir, "films_test")
    )
    assert contributions["feature"].isna().sum() == len(revenues) < len(contributions)
    for _, group in intervals.sort_values("id").groupby("coverage"):
        assert list(group["revenue"]) == pytest.approx(list(revenues))
    n_labelled = (
        Store(spark, str(tmp_path)).read("predictions").dropna(subset="label").count()
    )
    assert intervals.groupby("has_budget")["n_errors"].first().sum() == n_labelled
    narrowest = intervals.query("coverage == 0.5")
    assert (narrowest["lower_revenue"] < narrowest["upper_revenue"]).all()


def test_tree_traversal_uses_codegen_and_is_evaluated_once(spark):
    dataset = make_dataset(spark, range(N_ROWS))
    boosters = [
        DEPTHWISE.with_settings(max_depth=10, min_leaf=1)
        .with_rounds(1, None)
        .fit(dataset, 0)
    ]
    contributions_df = feature_contributions(dataset.rows, ["id"], boosters, FEATURES)
    plan = get_query_plan(contributions_df, "simple")
    assert (
        "aggregate(" not in plan
        and "Filter (size" not in plan
        and "Filter ((size" not in plan
    )
    expected = [
        row
        for film_id in range(N_ROWS)
        for row in reference_contributions(boosters, film_id)
    ]
    assert_rows_equal(
        feature_contributions(dataset.labelled, ["id"], boosters, FEATURES), expected
    )
