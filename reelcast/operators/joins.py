"""Equi-joins that handle skewed join keys.

A side is broadcast only if its size is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise, a
single-pass sketch finds the hot keys, and their rows are salted across the shuffle partitions. Adaptive
query execution (AQE) is not sufficient because it does not split a skewed join that follows an aggregation
on the same key, which is how nearly every lookup table is built.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelcast.operators.frames import constant, estimated_bytes

# Only keys with more than 1 / MAX_HOT_KEYS of the rows are salted.
MAX_HOT_KEYS = 5000

# Salts hash to arbitrary partitions, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 16


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Left-join a lookup table with at most one row per join key, preserving the row count.

    Rows with a hot key are salted by a hash of their ``spread_by`` column.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, "left")
    df, lookup = _salt(
        df, lookup, _salts_per_key(df, keys), xxhash64(spread_by), "_salt"
    )
    return df.join(lookup, [*keys, "_salt"], "left").drop("_salt")


def join_matches(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Inner-join the materialized table ``right``, allowing duplicate and skewed join keys on either side."""
    keys = list(keys)
    if fits_broadcast(right):
        return left.join(broadcast(right), keys)
    left_salts = _salts_per_key(left, keys)
    right_salts = _salts_per_key(right, keys)
    # Right-side rows may be exact duplicates, so hash the input partition ID as well to spread them across salts.
    right_hash = xxhash64(spark_partition_id(), *right.columns)
    right, left = _salt(right, left, right_salts, right_hash, "_side_salt")
    left, right = _salt(left, right, left_salts, xxhash64(spread_by), "_salt")
    return left.join(right, [*keys, "_salt", "_side_salt"]).drop("_salt", "_side_salt")


def _salts_per_key(df: DataFrame, keys: list[str]) -> Column:
    """Return the salt count per key: proportional to its row count in ``df`` for a hot key, otherwise 1."""
    key_hash = xxhash64(*keys)
    sketch = call_function(
        "approx_top_k", key_hash, lit(MAX_HOT_KEYS), lit(10 * MAX_HOT_KEYS)
    )
    top_keys, n_rows = df.agg(sketch, F.count("*")).first()
    total_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        hash_value: math.ceil(total_salts * count / n_rows)
        for hash_value, count in top_keys
        if count * min(total_salts, MAX_HOT_KEYS) > n_rows
    }
    salt_count_map = constant(salt_counts, "map<string, bigint>").cast(
        "map<bigint, bigint>"
    )
    return when(key_hash.isin(list(salt_counts)), salt_count_map[key_hash]).otherwise(1)


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    n_salts: Column,
    row_hash: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each ``skewed_df`` row, and replicate each ``replicated_df`` row for all its key's salts."""
    return (
        skewed_df.withColumn(salt_col, pmod(row_hash, n_salts)),
        replicated_df.withColumn(salt_col, explode(sequence(lit(0), n_salts - 1))),
    )
