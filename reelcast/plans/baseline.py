"""Cross-validation folds and baseline models that use only budget, popularity and runtime."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat, lit, when

from reelcast.concurrency import run_concurrently
from reelcast.features.definitions import baseline_columns
from reelcast.functions.numeric import inverse_log_scale
from reelcast.models import diagnostics
from reelcast.models.baseline import Baseline
from reelcast.models.batches import map_to_arrays, map_to_numbers
from reelcast.models.dataset import FOLDS
from reelcast.models.ensemble import with_fold_predictions
from reelcast.models.kernel import KernelMap, random_directions
from reelcast.models.metrics import r_squared, row_count
from reelcast.models.moments import column_moments
from reelcast.models.scaling import Scaler
from reelcast.operators import folds
from reelcast.operators.frames import filter_split, small_frame
from reelcast.operators.ordering import with_neighbour
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import FILM_KEY
from reelcast.sources.store import Store
from reelcast.study import Study


def kfold_hashed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each training film a hash-based fold that is stable as the data grows, and write the assignments.

    The output is partitioned by fold, so selecting a fold's training or validation rows with
    :func:`reelcast.operators.folds.split_by_fold` benefits from partition pruning.
    """
    assignments = folds.with_hashed_fold(
        Inputs(spark, data_dir).table("films_train").select("id")
    )
    stored = Store(spark, output_dir).write("folds", assignments, partition_by=["fold"])
    fold_size, total = _fold_sizes(stored)
    return stored.select(
        "id", "fold", fold_size.alias("n_valid"), (total - fold_size).alias("n_fit")
    )


def kfold_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training films into ten folds whose sizes differ by at most one."""
    assignments = folds.with_balanced_fold(
        Inputs(spark, data_dir).table("films_train").select("id")
    )
    fold_size, total = _fold_sizes(assignments)
    return assignments.select(
        "id", "fold", fold_size.alias("fold_size"), total.alias("n_films")
    )


def baseline_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a single linear model on all labelled films and write a submission."""
    pipeline = Study(spark, data_dir, output_dir)
    baseline = Baseline.of(pipeline.inputs.films())
    model = baseline.fit()
    test_films = filter_split(baseline.rows, "test")
    if model is None:
        return pipeline.submit(test_films, lit(None).cast("double"))
    return pipeline.submit(model.predict(test_films, "prediction"), col("prediction"))


def linear_fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's out-of-fold prediction and its mean prediction across the ten linear fold models."""
    baseline = Baseline.of(Inputs(spark, data_dir).films())
    return (
        with_fold_predictions(baseline.rows, baseline.fit_folds(), "linear")
        .select(
            *FILM_KEY,
            "fold",
            "label",
            "linear.oof_prediction",
            "linear.mean_prediction",
        )
        .withColumn("revenue", inverse_log_scale(col("mean_prediction")))
    )


def linear_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE and R-squared of the linear baseline on each fold's training and validation rows."""
    baseline = Baseline.of(Inputs(spark, data_dir).table("films_train"))
    rows = []
    for fold in FOLDS:
        datasets = {
            "train": baseline.moments.train(fold),
            "valid": baseline.moments.valid(fold),
        }
        for (name, moments), mse in zip(datasets.items(), baseline.errors(fold)):
            rmse = None if mse is None else math.sqrt(mse)
            rows.append(
                (fold, name, row_count(moments), mse, rmse, r_squared(mse, moments))
            )
    return small_frame(
        spark,
        rows,
        "fold int, dataset string, n_rows bigint, mse double, rmse double, r2 double",
    )


def linear_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear baseline's training and validation error at twenty training-set sizes."""
    return diagnostics.linear_learning_curve(
        Baseline.of(Inputs(spark, data_dir).table("films_train"))
    )


def approx_kernel_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gamma: float = 0.1,
    frequencies: int = 128,
    seed: int = 2019,
) -> DataFrame:
    """Write random Fourier features, and compare the approximate and exact kernels on films adjacent in id order."""
    features = baseline_columns()
    n_features = len(features)
    films = Inputs(spark, data_dir).films().withColumns(features)
    moments = column_moments(filter_split(films, "train"), list(features)).get(())
    scaler = Scaler.of(moments) if moments else Scaler.unfitted(n_features)
    kernel = KernelMap(scaler, random_directions(n_features, frequencies, seed), gamma)

    points = films.select(*FILM_KEY, array(*features).alias("point"))
    vectors = points.select(
        *FILM_KEY, map_to_arrays(col("point"), kernel).alias("vector")
    )
    pairs, _ = run_concurrently(
        spark,
        lambda: with_neighbour(
            points, ["split"], "id", 1, {"next_id": "id", "next_point": "point"}
        ),
        lambda: Store(spark, output_dir).write("kernel_features", vectors),
    )
    # Recomputing a pair's features is cheaper than shuffling two high-dimensional vectors.
    point_pair = concat("point", coalesce("next_point", "point"))
    exact = map_to_numbers(
        point_pair,
        lambda batch: kernel.exact(batch[:, :n_features], batch[:, n_features:]),
    )
    approximate = map_to_numbers(
        point_pair,
        lambda batch: kernel.approximate(batch[:, :n_features], batch[:, n_features:]),
    )
    has_next = col("next_id").isNotNull()
    return pairs.select(
        *FILM_KEY,
        "next_id",
        when(has_next, exact).alias("exact_kernel"),
        when(has_next, approximate).alias("approx_kernel"),
    )


def _fold_sizes(assignments: DataFrame) -> tuple[Column, Column]:
    """Return columns for the size of each row's fold and the total row count."""
    sizes = folds.fold_sizes(assignments)
    return lit(sizes)[col("fold")].cast("bigint"), lit(sum(sizes)).cast("bigint")
