"""Jobs for feature diagnostics, feature selection, vector assembly and scaling."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, isnotnull, lit

from reelcast.functions.vectors import nonzero_entries
from reelcast.models.moments import vector_moments
from reelcast.models.scaling import Scaler
from reelcast.models.selection import screen_features
from reelcast.operators.frames import small_frame
from reelcast.options import FULL, Options
from reelcast.sources.schemas import FILM_KEY
from reelcast.study import Study


def dependent_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Flag features that are constant or collinear with earlier ones and would make least squares singular."""
    pipeline = Study(spark, data_dir, output_dir, options)
    feature_names = pipeline.matrix.names
    rows = zip(
        feature_names,
        range(len(feature_names)),
        screen_features(pipeline.full_fit, len(feature_names)),
    )
    return small_frame(spark, rows, "feature string, slot int, status string")


def ols_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Return each feature's coefficient and significance in the OLS fit of log revenue."""
    pipeline = Study(spark, data_dir, output_dir, options)
    fit, rows = pipeline.full_fit, []
    if fit is not None:
        estimates = [
            (pipeline.matrix.names[slot], fit.estimate(slot)) for slot in fit.slots
        ]
        for name, estimate in [("intercept", fit.intercept_estimate()), *estimates]:
            rows.append((name, *estimate, fit.moments.count, fit.residual_df))
    stats_schema = (
        "coefficient double, std_error double, t_value double, p_value double"
    )
    return small_frame(
        spark,
        rows,
        f"feature string, {stats_schema}, n_rows bigint, residual_df bigint",
    )


def backward_elimination(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Write the features selected by backward elimination and return the status of every feature."""
    pipeline = Study(spark, data_dir, output_dir, options)
    rows = (
        (name, *result)
        for name, result in zip(pipeline.matrix.names, pipeline.selection.verdicts)
    )
    return small_frame(
        spark, rows, "feature string, status string, removed_in int, p_value double"
    )


def assemble_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Write every film's selected features as one vector, and return the vectors' non-zero entries."""
    dataset = Study(spark, data_dir, output_dir, options).dataset
    feature_lookup = small_frame(
        spark, enumerate(dataset.feature_names), "slot int, feature string"
    )
    return (
        dataset.rows.select(*FILM_KEY, "label", inline(nonzero_entries("features")))
        .join(feature_lookup, "slot")
        .select(
            *FILM_KEY,
            "slot",
            "feature",
            "amount",
            lit(len(dataset.feature_names)).alias("width"),
            "label",
        )
    )


def standardize_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Write all features standardized by the labelled films' mean and std, and report the scaled test range."""
    pipeline = Study(spark, data_dir, output_dir, options)
    feature_names = pipeline.matrix.names
    vectors = pipeline.matrix.vectors()
    moments = vector_moments(
        vectors.withColumn("labelled", isnotnull("label")),
        "features",
        ["split", "labelled"],
    )
    train_stats = moments.get(("train", True))
    test_stats = moments.get(("test", False))

    scaler = (
        Scaler.of(train_stats) if train_stats else Scaler.unfitted(len(feature_names))
    )
    pipeline.store.write("scaled_features", scaler.transform(vectors, "features"))

    nulls = [None] * len(feature_names)
    test_range = (
        scaler(np.array([test_stats.low, test_stats.high])).tolist()
        if test_stats
        else [nulls, nulls]
    )
    rows = zip(
        feature_names,
        scaler.mean.tolist() if train_stats else nulls,
        scaler.std.tolist(),
        *test_range,
    )
    schema = "feature string, train_mean double, train_std double, test_min double, test_max double"
    return small_frame(spark, rows, schema)
