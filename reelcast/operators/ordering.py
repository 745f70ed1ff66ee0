"""Distributed row numbering and lead/lag that avoid moving a whole table or group into a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelcast.operators.frames import small_frame
from reelcast.sources.workspace import materialize


def with_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a zero-based row index sorted by the ``order_by`` columns, which must uniquely identify each row.

    Rows are range-partitioned and numbered within each partition; only one count per partition is collected.
    Range boundaries are sampled and can change on recomputation, so the rows are materialized before use.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    return (
        partitioned.join(
            broadcast(
                small_frame(df.sparkSession, offsets, "_range int, _shift bigint")
            ),
            "_range",
        )
        .withColumn(index_col, col("_serial") + col("_shift"))
        .drop("_range", "_serial", "_shift")
    )


def with_neighbour(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    offset: int,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``lead`` (positive ``offset``) or ``lag`` (negative ``offset``) columns for groups of any size.

    ``columns`` maps each output column to its source column in the offset row. The output is null if the
    group has no row at that offset. ``order_by`` must be unique within a group.
    """
    indexed = with_row_index(df, [*group_cols, order_by], "_position")
    shifted = indexed.select(
        *group_cols,
        (col("_position") - offset).alias("_position"),
        *[col(source).alias(target) for target, source in columns.items()],
    )
    return indexed.join(shifted, [*group_cols, "_position"], "left").drop("_position")
