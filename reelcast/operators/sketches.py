"""Approximate vocabulary statistics that use fixed-size sketches to avoid shuffling individual names."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    xxhash64,
)

from reelcast.operators.frames import small_frame
from reelcast.sources.schemas import SPLITS

# 2 ** 14 HyperLogLog registers give a standard error of about 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters has a count error of at most this factor times N / m.
_COUNTER_ERROR = 3.5


def distinct_name_estimates(
    mentions_df: DataFrame, families: Sequence[str]
) -> DataFrame:
    """Return exact ``mentions`` and approximate distinct name counts per family, for each split and for 'all'."""
    # Hash the names first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name"), _REGISTER_BITS)
    estimates = (
        mentions_df.groupBy("family", "split")
        .agg(count("*").alias("mentions"), sketch.alias("sketch"))
        .withColumn("split", explode(array("split", lit("all"))))
        .groupBy("family", "split")
        .agg(
            F.sum("mentions").alias("mentions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_names"),
        )
    )
    report_rows = [(family, split) for family in families for split in (*SPLITS, "all")]
    report = small_frame(
        mentions_df.sparkSession, report_rows, "family string, split string"
    )
    return report.join(estimates, ["family", "split"], "left").fillna(0)


def frequent_names(
    mentions_df: DataFrame, share: float = 0.002, tolerance: float = 0.001
) -> DataFrame:
    """Return every name with at least ``share`` of its family's mentions, and none below ``share - tolerance``.

    The count error is at most ``tolerance / 2`` times the family's total mentions.
    """
    if not 0 < tolerance < share:
        raise ValueError("tolerance must lie between 0 and share")
    # Upper bound on the number of names that can reach the minimum reportable share.
    max_names = math.ceil(1 / (share - tolerance))
    n_counters = max(max_names, math.ceil(2 * _COUNTER_ERROR / tolerance))
    top_k = call_function("approx_top_k", col("name"), lit(max_names), lit(n_counters))
    return (
        mentions_df.groupBy("family")
        .agg(top_k.alias("top"), count("*").alias("family_mentions"))
        .select(
            "family", inline("top").alias("name", "approx_mentions"), "family_mentions"
        )
        .where(
            col("approx_mentions") >= (share - tolerance / 2) * col("family_mentions")
        )
    )
