"""Diagnostic tables for trained models: boosting history, feature importance, learning curves and model ranking."""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, when

from reelcast.concurrency import map_concurrently
from reelcast.models import svr
from reelcast.models.baseline import Baseline
from reelcast.models.booster import Booster
from reelcast.models.dataset import CURVE_FRACTIONS, FOLDS, Dataset, FoldMoments
from reelcast.models.metrics import (
    FoldErrors,
    mean_ignoring_none,
    regression_metrics,
    row_count,
)
from reelcast.models.trees import LEAF
from reelcast.operators.frames import constant, alias_columns, small_frame

FoldBoosters = Mapping[str, Mapping[int, Booster]]


def boosting_history(data: Dataset, families: FoldBoosters) -> DataFrame:
    """Return each booster's training and validation RMSE after every boosting round."""
    rows = []
    for name, fold, booster in _flatten_boosters(families):
        train_rmse = booster.train_rmse
        valid_rmse = booster.valid_rmse or [None] * len(booster.train_rmse)
        datasets = (
            ("train", data.labels.train(fold), train_rmse),
            ("valid", data.labels.valid(fold), valid_rmse),
        )
        for dataset, labels, curve in datasets:
            rows += [
                (name, fold, dataset, n_trees, row_count(labels), rmse)
                for n_trees, rmse in enumerate(curve, 1)
            ]
    schema = "model string, fold int, dataset string, boost_round int, n_rows bigint, rmse double"
    return small_frame(data.spark, rows, schema)


def save_boosters(spark: SparkSession, families: FoldBoosters, output_dir: str) -> None:
    """Save each booster's retained trees to ``<output_dir>/model=<family>/fold=<fold>``."""

    def save_booster(entry: tuple[str, int, Booster]) -> None:
        name, fold, booster = entry
        booster.save(f"{output_dir}/model={name}/fold={fold}")

    map_concurrently(spark, save_booster, _flatten_boosters(families))


def feature_importance(data: Dataset, families: FoldBoosters) -> DataFrame:
    """Return each feature's split count and share of the total gain, per booster."""
    rows, feature_names = [], data.feature_names
    for name, fold, booster in _flatten_boosters(families):
        slots = np.concatenate(
            [tree.feature[tree.left != LEAF] for tree in booster.trees]
        )
        gains = np.concatenate([tree.gain[tree.left != LEAF] for tree in booster.trees])
        gain_shares = np.bincount(slots, gains, len(feature_names)) / (
            gains.sum() or 1.0
        )
        stats = zip(
            feature_names,
            np.bincount(slots, minlength=len(feature_names)).tolist(),
            gain_shares.tolist(),
        )
        ranked = sorted(stats, key=lambda entry: (-entry[1], entry[0]))
        rows += [
            (name, fold, *entry, rank) for rank, entry in enumerate(ranked, start=1)
        ]
    schema = "model string, fold int, feature string, splits bigint, gain double, split_rank int"
    return small_frame(data.spark, rows, schema)


def tree_table(data: Dataset, booster: Booster) -> DataFrame:
    """Return the retained trees as one row per ``boost_round`` and ``node``, enough to reproduce every prediction.

    Node 0 is a tree's root. A film goes to ``left_node`` if its ``feature`` is at most ``threshold``, and its
    prediction is ``base_value`` plus one ``leaf_value`` per round. ``n_rows`` and ``residual_sum`` cover the films
    sampled in that round, and ``valid_rmse`` is the error after adding the round's tree.
    """
    is_internal = col("left") != LEAF
    columns = {
        "boost_round": col("tree"),
        "node": col("node"),
        "feature": get(
            constant(list(data.feature_names), "array<string>"), col("feature")
        ),
        "threshold": when(is_internal, col("threshold")),
        "left_node": when(is_internal, col("left")),
        "right_node": when(is_internal, col("left") + 1),
        "n_rows": col("n_rows"),
        "residual_sum": col("residual_sum"),
        "leaf_value": when(~is_internal, col("value")),
        "base_value": lit(booster.mean),
        "valid_rmse": get(
            constant(booster.valid_rmse, "array<double>"), col("tree") - 1
        ),
    }
    return (
        booster.node_table(data.spark).where("tree > 0").select(*alias_columns(columns))
    )


def linear_learning_curve(baseline: Baseline) -> DataFrame:
    """Return the baseline's training and validation errors by training set fraction."""
    errors = {
        point: baseline.errors(*point) for point in _curve_points(baseline.moments)
    }
    return _build_curve_table(baseline.rows.sparkSession, baseline.moments, errors)


def svr_learning_curve(data: Dataset, settings: svr.SvrSettings) -> DataFrame:
    """Return the kernel regressor's training and validation errors by training set fraction."""
    points = _curve_points(data.labels)
    errors = svr.errors(data, [svr.Trial(settings, *point) for point in points])
    return _build_curve_table(data.spark, data.labels, dict(zip(points, errors)))


def model_ranking(
    data: Dataset, predictions: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Return per-fold out-of-fold metrics for each model family and a mean predictor, ranked by average RMSE."""
    train_means = {
        fold: lit(data.labels.train(fold).mean.item()) for fold in data.folds
    }
    mean = coalesce(
        *[
            when(col("fold") == fold, train_mean)
            for fold, train_mean in train_means.items()
        ]
    )
    naive = data.labelled.select(
        lit("mean").alias("model"), "fold", "label", mean.alias("oof_prediction")
    )
    metrics = regression_metrics(
        naive.union(predictions.select(*naive.columns)),
        ["model", "fold"],
        "oof_prediction",
    )

    fold_metrics = {(row.model, row.fold): row for row in metrics.collect()}

    def sort_key(name: str) -> tuple:
        rmse = mean_ignoring_none(
            row.rmse for row in fold_metrics.values() if row.model == name
        )
        return rmse is None, rmse, name

    rows = (
        (*fold_metrics.get((name, fold), (name, fold, 0, None, None, None, None)), rank)
        for rank, name in enumerate(
            sorted([*model_names, "mean"], key=sort_key), start=1
        )
        for fold in FOLDS
    )
    metric_fields = (
        "n_valid bigint, label_variance double, mse double, rmse double, r2 double"
    )
    return small_frame(
        data.spark, rows, f"model string, fold int, {metric_fields}, model_rank int"
    )


def _flatten_boosters(families: FoldBoosters) -> list[tuple[str, int, Booster]]:
    return [
        (name, fold, booster)
        for name, boosters in families.items()
        for fold, booster in boosters.items()
    ]


def _curve_points(moments: FoldMoments) -> list[tuple[int, int]]:
    """Return the ``(fold, step)`` pairs that have both training and validation rows."""
    points = product(FOLDS, range(len(CURVE_FRACTIONS)))
    return [
        (fold, step)
        for fold, step in points
        if moments.valid(fold) and moments.train(fold, step)
    ]


def _build_curve_table(
    spark: SparkSession,
    moments: FoldMoments,
    errors: Mapping[tuple[int, int], FoldErrors],
) -> DataFrame:
    rows = []
    for step, fraction in enumerate(CURVE_FRACTIONS):
        folds = [fold for fold in FOLDS if (fold, step) in errors]
        mean_fit_rows = mean_ignoring_none(
            moments.train(fold, step).count for fold in folds
        )
        train_mse = mean_ignoring_none(errors[fold, step].train_mse for fold in folds)
        valid_mse = mean_ignoring_none(errors[fold, step].valid_mse for fold in folds)
        rows.append((step, fraction, mean_fit_rows, train_mse, valid_mse))
    schema = "step int, fraction double, mean_fit_rows double, train_mse double, valid_mse double"
    return small_frame(spark, rows, schema)
