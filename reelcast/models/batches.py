"""Matrix operations on the Arrow batches of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

import reelcast
from reelcast.models.sparse_rows import Entries

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(reelcast)

# Process batches in blocks of this many rows so that intermediate matrices fit in the CPU cache.
_BLOCK_ROWS = 4096

# Partial sums with at most this many elements in total are collected directly, which avoids a shuffle.
MAX_COLLECTED_NUMBERS = 4_000_000

# Above that limit, partial sums are first tree-aggregated in groups of this size.
FAN_IN = 32


def map_to_arrays(arrays: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Apply a matrix-to-matrix function to a column of equal-length ``array<double>`` values."""

    @arrow_udf("array<double>")
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_list_array(func(_to_numpy(block)))
                for block in _split_into_blocks(batch)
            ]
        )

    return map_batch(arrays)


def map_to_numbers(arrays: Column, func: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Like :func:`map_to_arrays`, but for a function that returns one scalar per row."""

    @arrow_udf("double")
    def map_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(_to_numpy(block)), pa.float64())
                for block in _split_into_blocks(batch)
            ]
        )

    return map_batch(arrays)


def sum_batches(
    df: DataFrame, func: Callable[..., np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the results of ``func`` over all batches, passing it the columns of ``df`` as NumPy arrays.

    Each task sums its own batches. The partial sums are then tree-aggregated until they are small enough to
    collect, so group and result sizes stay bounded regardless of the row or partition count.
    """
    n_rows = math.prod(shape[:-1])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in _split_into_blocks(batch):
                total += func(*map(_to_numpy, block.columns))
        yield pa.record_batch(
            {
                "row": np.arange(n_rows),
                "numbers": to_list_array(total.reshape(n_rows, shape[-1])),
            }
        )

    partials_df = df.mapInArrow(sum_partition, "row bigint, numbers array<double>")
    partials_df = _tree_aggregate(
        partials_df, df.rdd.getNumPartitions(), math.prod(shape)
    )
    result = np.zeros((n_rows, shape[-1]))
    for batch in partials_df.toArrow().to_batches():
        for row, values in zip(*map(_to_numpy, batch.columns)):
            result[row] += values
    return result.reshape(shape)


def _tree_aggregate(
    partials_df: DataFrame, n_partials: int, elements_per_partial: int
) -> DataFrame:
    partials_df = partials_df.withColumn("branch", spark_partition_id())
    while n_partials > 1 and n_partials * elements_per_partial > MAX_COLLECTED_NUMBERS:
        n_partials = math.ceil(n_partials / FAN_IN)
        sum_expr = vector_to_array(Summarizer.sum(array_to_vector("numbers"))).alias(
            "numbers"
        )
        partials_df = partials_df.groupBy(
            "row", (col("branch") % n_partials).alias("branch")
        ).agg(sum_expr)
    return partials_df.drop("branch")


def _split_into_blocks(batch: pa.Array | pa.RecordBatch) -> Iterator:
    return (
        batch.slice(start, _BLOCK_ROWS) for start in range(0, len(batch), _BLOCK_ROWS)
    )


def _to_numpy(column: pa.Array) -> np.ndarray | Entries:
    """Convert an Arrow column: scalars to a vector, equal-length arrays to a matrix, MLlib vectors to ``Entries``."""
    if pa.types.is_struct(column.type):
        return Entries.of(column)
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    width = len(column[0]) if len(column) else 0
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one ``array<double>`` per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )
