from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import desc, lit, posexplode

from reelcast.models import batches, boosting, diagnostics, resumable, svr, team
from reelcast.models.booster import Booster, find_early_stop
from reelcast.models.dataset import Dataset, with_folds
from reelcast.models.families import (
    DEPTHWISE,
    FAMILIES,
    LEAF_LIMITED,
    SECOND_LEVEL,
    SVR,
)
from reelcast.models.metrics import regression_metrics
from reelcast.models.resumable import FoldRun
from reelcast.models.search import grid_search
from reelcast.models.splits import find_splits
from reelcast.models.trees import LEAF, Node, Tree
from reelcast.operators.encoding import vector_size_metadata
from reelcast.operators.folds import split_by_fold
from reelcast.operators.frames import small_frame
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize
from tests.brute_force.boosting import predict_leaves
from tests.brute_force.regression import fold_of, hash_key
from tests.helpers import assert_rows_equal

N_ROWS = 400
RNG = np.random.default_rng(0)
X = np.column_stack([RNG.uniform(-1, 1, (N_ROWS, 3)) * [1e6, 1, 1], np.zeros(N_ROWS)])
Y = 10 + 3e-6 * X[:, 0] + 4 * X[:, 1] ** 2 + RNG.normal(0, 0.5, N_ROWS)
FOLD = np.array([fold_of(key) for key in range(N_ROWS)])
FEATURES = ["strong", "curved", "noise", "zero"]
NONLINEAR_SVR = SVR.with_settings(gamma=0.1)


class ConstantModel:
    def __init__(self, value: float):
        self._value = value

    def predict(self, df, output_col):
        return df.withColumn(output_col, lit(self._value))


def make_dataset(spark, keys) -> Dataset:
    rows = [("train", key, Y[key], X[key].tolist()) for key in keys]
    rows += [("train", -1, None, X[0].tolist()), ("test", 0, None, X[0].tolist())]
    df = small_frame(
        spark, rows, "split string, id bigint, label double, features array<double>"
    )
    return Dataset(
        materialize(with_folds(df.withColumn("features", array_to_vector("features")))),
        FEATURES,
    )


def compute_metrics(model, df):
    return regression_metrics(model.predict(df, "prediction"), []).first()


def collect_predictions(model, data) -> np.ndarray:
    return np.array(
        [row.p for row in model.predict(data.labelled, "p").orderBy("id").collect()]
    )


@pytest.fixture(scope="module")
def data(spark) -> Dataset:
    return make_dataset(spark, range(N_ROWS))


@pytest.mark.parametrize(
    ("errors", "patience", "stop"),
    [
        ([5, 4, 4.5, 4.2, 3], 2, (4, 2)),
        ([5, 4, 4.5, 4.2, 3], 3, (5, 5)),
        ([2, 2, 2, 1], 2, (3, 1)),
        ([1], 5, (1, 1)),
    ],
)
def test_early_stopping_respects_patience(errors, patience, stop):
    assert find_early_stop(errors, patience) == stop


def test_overfitting_booster_stops_early_and_predicts_with_best_round(
    data, tmp_path, monkeypatch
):
    calls = []
    monkeypatch.setattr(
        team, "find_splits", lambda *args: calls.append(1) or find_splits(*args)
    )
    family = DEPTHWISE.with_settings(max_depth=2, learning_rate=0.6).with_rounds(200, 2)
    booster = family.fit(data, 0)
    valid_df = split_by_fold(data.labelled, 0).valid
    assert 6 < len(booster.valid_rmse) == booster.best_round + 2 == len(calls) < 200
    assert booster.best_round == 1 + np.argmin(booster.valid_rmse)
    booster.save(str(tmp_path / "booster"))
    for model in (booster, Booster.load(str(tmp_path / "booster"))):
        assert compute_metrics(model, valid_df).rmse == pytest.approx(
            min(booster.valid_rmse)
        )


def test_every_tree_updates_predictions_by_learning_rate_times_mean_residual(data):
    family = DEPTHWISE.with_settings(
        max_depth=1, learning_rate=0.3, row_sampling=1.0, l2_penalty=0
    )
    boosters = (family.with_rounds(n_trees, None).fit(data, None) for n_trees in (1, 2))
    stages = [
        np.full(N_ROWS, Y.mean()),
        *(collect_predictions(booster, data) for booster in boosters),
    ]
    for before, after in pairwise(stages):
        increased = after > before
        assert (after - before)[increased] == pytest.approx(
            0.3 * np.mean((Y - before)[increased])
        )


@pytest.mark.parametrize("max_depth", [5, 7, 10])
def test_leaf_limited_trees_reach_max_leaves_within_depth_bounds(data, max_depth):
    family = LEAF_LIMITED.with_settings(max_depth=max_depth, min_leaf=1, l1_penalty=0)
    booster = family.with_rounds(2, None).fit(data, None)
    assert {tree.n_leaves for tree in booster.trees} == {30}
    assert min(max_depth, 6) <= max(tree.depth for tree in booster.trees) <= max_depth


def test_pruning_to_max_leaves_matches_leaf_wise_growth():
    unpruned = Tree.of(
        [Node(0, 1.5, 1), Node(0, 0.5, 3), Node(0, 2.5, 5), *[Node()] * 4]
    )
    counts = np.array([0, 0, 0, 1, 1, 1, 1])
    sums = np.array([0, 0, 0, 1.0, 2.0, 10.0, 20.0])
    tree, node_mapping = unpruned.settled(counts, sums, max_leaves=3)
    assert list(predict_leaves(tree, np.arange(4).reshape(4, 1))) == list(
        node_mapping[3:]
    )
    assert list(tree.value[node_mapping[3:]]) == [1.5, 1.5, 10, 20]
    assert list(tree.gain) == [182.25, 0, 50, 0, 0]


def test_batched_tree_fits_match_individual_fits(data):
    def fit_trees(tasks):
        # Task 5 has too few rows to split, and task 6 has none.
        task_filter = "id % 7 != task AND (task < 5 OR task = 5 AND id < 3)"
        task_df = binned_df.select(
            "*", posexplode(lit(tasks)).alias("problem", "task")
        ).where(task_filter)
        examples = task_df.selectExpr(
            "problem", "sin(label * (task + 1) / 4) AS target", "features AS inputs"
        )
        return find_splits(examples, len(tasks), max_depth=3, min_leaf=20)

    binned_df = data.bins.rounded(data.labelled)
    expected = [fit_trees([task])[0] for task in range(7)]
    assert [tree.depth for tree in expected] == [3] * 5 + [0] * 2
    for tasks in ([0, 1, 2, 3, 4], [0, 3, 5, 6]):
        assert [list(tree.nodes()) for tree in fit_trees(tasks)] == [
            list(expected[task].nodes()) for task in tasks
        ]


def test_indicator_split_routes_zeros_left_regardless_of_target_sign(spark):
    # Slot 0 is the indicator; slot 1 affects the target only when the indicator is set.
    inputs = np.array([(flag, level) for flag in (0.0, 1.0) for level in range(4)])
    targets = inputs[:, 0] * np.where(inputs[:, 1] > 2, 0.9, 0.7)
    rows = [
        (problem, (-1) ** problem * y, row.tolist())
        for problem in (0, 1)
        for y, row in zip(targets, inputs)
    ]
    df = small_frame(spark, rows, "problem int, target double, amounts array<double>")
    examples = df.select(
        "*",
        array_to_vector("amounts").alias("inputs", metadata=vector_size_metadata(2)),
    )
    for tree in find_splits(examples, 2, max_depth=2, min_leaf=1):
        assert list(tree.feature) == [0, LEAF, 1, LEAF, LEAF]
        assert list(predict_leaves(tree, inputs)) == [1, 1, 1, 1, 3, 3, 3, 4]


def test_same_seed_gives_same_model_regardless_of_partitioning(data, monkeypatch):
    family = DEPTHWISE.with_settings(
        max_depth=8, min_leaf=1, learning_rate=0.3
    ).with_rounds(3, None)
    expected = collect_predictions(family.fit(data, 0), data)
    assert (
        np.std(
            collect_predictions(family.with_settings(seed=1).fit(data, 0), data)
            - expected
        )
        > 0.01
    )
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 50)
    repartitioned = Dataset(
        materialize(data.rows.repartition(7).sortWithinPartitions(desc("id"))), FEATURES
    )
    assert collect_predictions(family.fit(repartitioned, 0), data) == pytest.approx(
        expected, rel=1e-12
    )


def test_feature_importance_reports_split_counts_and_gain_shares(data):
    family = DEPTHWISE.with_settings(
        max_depth=1, learning_rate=0.7, row_sampling=1.0, l2_penalty=0
    )
    booster = family.with_rounds(6, None).fit(data, 0)
    boosters = {"stumps": {0: booster}}

    curve = (
        diagnostics.boosting_history(data, boosters)
        .where("dataset = 'train'")
        .orderBy("boost_round")
        .collect()
    )
    gains = -np.diff([Y[FOLD != 0].var(), *(row.rmse**2 for row in curve)])
    split_slots = np.array([tree.feature[0] for tree in booster.trees])
    rows = zip(
        FEATURES,
        np.bincount(split_slots, minlength=4),
        np.bincount(split_slots, gains, minlength=4) / gains.sum(),
    )
    ranked = enumerate(sorted(rows, key=lambda row: (-row[1], row[0])), start=1)
    assert len(set(split_slots)) > 1
    assert_rows_equal(
        diagnostics.feature_importance(data, boosters),
        [("stumps", 0, *row, rank) for rank, row in ranked],
    )


def test_parameter_grids_have_expected_sizes():
    assert [len(family.candidates()) for family in (*FAMILIES, SECOND_LEVEL)] == [
        16,
        12,
        20,
        60,
    ]


@pytest.mark.parametrize(
    ("family", "winner"),
    [
        (
            replace(
                LEAF_LIMITED.with_settings(max_leaves=3),
                grid={"max_depth": (1, 1, 2, 7)},
            ),
            {"max_depth": 2},
        ),
        (
            replace(LEAF_LIMITED, grid={"learning_rate": (0.01, 0.6, 1.9)}),
            {"learning_rate": 0.6},
        ),
        (
            replace(SVR, grid={"cost": (0.001, 10.0), "gamma": (0.001, 0.1)}),
            {"cost": 10.0, "gamma": 0.1},
        ),
    ],
)
def test_grid_search_matches_standalone_fit_and_selects_first_best_candidate(
    data, family, winner
):
    search = grid_search(data, family, n_trees=2)
    model = search.tuned.with_rounds(2, None).fit(data, 4)
    assert search.best.choice == winner
    assert search.best.r2_by_fold[4] == pytest.approx(
        compute_metrics(model, split_by_fold(data.labelled, 4).valid).r2, abs=2e-3
    )
    results_df = search.table()
    best_rows = [
        (fold, np.sum(FOLD == fold), np.mean(list(search.best.r2_by_fold.values())))
        for fold in range(10)
    ]
    assert results_df.count() == 10 * len(family.candidates())
    assert_rows_equal(
        results_df.where("is_best").select("fold", "n_valid", "mean_r2"), best_rows
    )


@pytest.mark.parametrize(
    "family", [replace(DEPTHWISE, grid={"max_depth": (1, 2)}), SVR]
)
def test_empty_and_single_row_folds_have_null_scores(spark, family):
    search = grid_search(make_dataset(spark, [0, 1]), family, n_trees=1)
    assert_rows_equal(
        search.table().select("n_valid", "r2", "mean_r2").distinct(),
        [(0, None, None), (1, None, None)],
    )
    assert search.best is search.candidates[0]


def test_training_without_labels_raises_descriptive_error(spark):
    with pytest.raises(ValueError, match="nothing to learn from"):
        DEPTHWISE.fit_folds(make_dataset(spark, []))


def test_svr_approximates_exact_kernel_solution(data):
    scaled = (X[:, :3] - X[:, :3].mean(axis=0)) / X[:, :3].std(axis=0, ddof=1)
    kernel = np.exp(-0.1 * np.sum((scaled[:, None] - scaled) ** 2, axis=2))
    # Solve the dual problem by coordinate descent; the constant added to the kernel acts as the intercept.
    kernel = kernel + 10
    duals = np.zeros(N_ROWS)
    exact = np.full(N_ROWS, Y.mean())
    for row in RNG.integers(N_ROWS, size=1000 * N_ROWS):
        partial_residual = Y[row] - exact[row] + kernel[row, row] * duals[row]
        dual = max(
            -10,
            min(
                10,
                (partial_residual - max(-0.1, min(0.1, partial_residual)))
                / kernel[row, row],
            ),
        )
        exact += (dual - duals[row]) * kernel[row]
        duals[row] = dual
    assert (
        np.std(collect_predictions(NONLINEAR_SVR.fit(data, None), data) - exact)
        < 0.05 * Y.std()
    )


def test_svr_fits_nonlinear_target_only_with_standardization(data):
    valid_df = split_by_fold(data.labelled, 0).valid
    assert compute_metrics(NONLINEAR_SVR.fit(data, 0), valid_df).r2 > 0.85
    assert (
        compute_metrics(
            NONLINEAR_SVR.with_settings(standardize=False).fit(data, 0), valid_df
        ).r2
        < 0.1
    )


def test_trial_is_scaled_and_evaluated_on_its_own_split(data):
    (model,) = svr.fit(data, [svr.Trial(NONLINEAR_SVR.settings, fold=3, curve_step=0)])
    train_mask = (FOLD != 3) & np.array(
        [hash_key("curve", key) < 0.1 * 2**32 for key in range(N_ROWS)]
    )
    squared_errors = (collect_predictions(model, data) - Y) ** 2
    assert model.kernel.scaler.std == pytest.approx(X[train_mask].std(axis=0, ddof=1))
    (errors,) = svr.errors(data, [model.trial])
    assert errors == pytest.approx(
        (squared_errors[train_mask].mean(), squared_errors[FOLD == 3].mean()), rel=1e-4
    )
    assert (
        model.predict(data.rows.where("id <= 0"), "p").select("p").distinct().count()
        == 1
    )


def test_partial_sums_too_large_to_collect_are_aggregated_in_spark(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_COLLECTED_NUMBERS", 0)
    monkeypatch.setattr(batches, "FAN_IN", 3)
    df = small_frame(spark, zip(X[:5].tolist()), "x array<double>").repartition(7)
    assert batches.sum_batches(
        df, lambda batch: batch.T @ batch, (4, 4)
    ) == pytest.approx(X[:5].T @ X[:5])


def test_tree_aggregate_bounds_group_size_with_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_COLLECTED_NUMBERS", 3)
    ones = spark.range(70, numPartitions=70).selectExpr(
        "0 AS row", "array(1D) AS numbers"
    )
    assert_rows_equal(
        batches._tree_aggregate(ones, 70, 1).selectExpr("numbers[0]"),
        [(23.0,), (23.0,), (24.0,)],
    )


def test_svr_passes_reuse_one_cached_dataframe_at_default_parallelism(
    data, monkeypatch
):
    calls = []

    def spy_sum_batches(df, *args):
        calls.append((id(df), df.is_cached, df.rdd.getNumPartitions()))
        return batches.sum_batches(df, *args)

    monkeypatch.setattr(svr, "sum_batches", spy_sum_batches)
    monkeypatch.setattr(svr, "_ROWS_PER_TASK", 10)
    single_file_data = Dataset(materialize(data.rows.coalesce(1)), FEATURES)
    svr.errors(single_file_data, [svr.Trial(NONLINEAR_SVR.settings, fold=0)])
    assert len(calls) > 3 and set(calls) == {
        (calls[0][0], True, data.spark.sparkContext.defaultParallelism)
    }


def test_resumed_run_retrains_partially_written_fold_and_skips_completed_folds(
    data, tmp_path
):
    store = Store(data.spark, str(tmp_path))
    store.write("input", data.rows)
    resumable.initialize_run(
        store,
        store.current("input").path,
        FEATURES,
        {"only": DEPTHWISE.with_rounds(1, 1).settings},
    )
    FoldRun(store).attempt(max_folds=2)
    with pytest.raises(KeyboardInterrupt), store.new_version("fold_2") as path:
        FoldRun(store).predictions().write.parquet(f"{path}/predictions")
        raise KeyboardInterrupt
    for _ in range(2):
        FoldRun(store).attempt()
    attempts = FoldRun(store).predictions().select("fold", "attempt")
    assert_rows_equal(attempts, [(fold, 1 if fold < 2 else 2) for fold in range(10)])
