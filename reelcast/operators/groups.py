"""Grouped statistics. All use partial aggregation before the shuffle, so they tolerate skewed groups."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    max_by,
    percentile_approx,
    struct,
    when,
)

from reelcast.operators.frames import alias_columns

# The quantile sketch's rank error is at most 1 / SKETCH_ACCURACY of the group's row count.
SKETCH_ACCURACY = 10_000
_MIN_SKETCH_ACCURACY = 10


def group_means(
    df: DataFrame,
    keys: Sequence[str],
    mean_cols: Mapping[str, str],
    **extra_aggs: Column,
) -> DataFrame:
    """Compute means per group, skipping null keys. ``mean_cols`` maps output names to source columns."""
    averages = {name: avg(source) for name, source in mean_cols.items()}
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*alias_columns(extra_aggs | averages))
    )


def approximate_median(value_col: str, accuracy: int = SKETCH_ACCURACY) -> Column:
    """Return an approximate median aggregate with a relative rank error of at most 1 / ``accuracy``."""
    return percentile_approx(value_col, 0.5, accuracy)


def exact_medians(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the exact median of a finite double column for each non-null key that has values.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This function
    first bounds the median with a quantile sketch. Values outside the bounds only need to be counted, and
    the few inside are counted by value and ranked. The bounds are broadcast, so ``key`` must have low
    cardinality, such as a year.
    """
    values = df.select(key, col(value_col).alias("value")).dropna()
    accuracy = max(accuracy, _MIN_SKETCH_ACCURACY)
    margin = 2 / accuracy
    bounds = values.groupBy(key).agg(
        count("*").alias("n"),
        percentile_approx("value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )
    # In small groups the bounds may not include both middle values, so rank all values.
    clamped = (
        when(col("n") <= 2 * accuracy, col("value"))
        .when(col("value") < col("bracket")[0], -math.inf)
        .when(col("value") > col("bracket")[1], math.inf)
        .otherwise(col("value"))
    )
    counts = (
        values.join(broadcast(bounds), key)
        .groupBy(key, "n", clamped.alias("value"))
        .count()
    )
    ranked = counts.withColumn(
        "last_rank", F.sum("count").over(Window.partitionBy(key).orderBy("value"))
    )
    lower = F.min(when(2 * col("last_rank") >= col("n"), col("value")))
    upper = F.min(when(2 * col("last_rank") > col("n"), col("value")))
    return ranked.groupBy(key).agg(((lower + upper) / 2).alias(output_col))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, along with any ``extra_aggs``."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *alias_columns(extra_aggs))
        .select(*keys, "_latest.*", *extra_aggs)
    )
