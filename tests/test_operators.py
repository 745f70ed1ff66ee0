import random
import statistics

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from reelcast.operators import groups, joins, ordering
from reelcast.operators.frames import small_frame, with_row_statistics
from tests.helpers import assert_rows_equal, get_query_plan, settings


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame of 3,000 rows, a third of which have key 0."""
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(3000).withColumn(
            "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
        )


def test_small_lookup_is_broadcast(spark, skewed):
    lookup_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_query_plan(
        joins.join_lookup(skewed, lookup_df, ["key"])
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("hot_key", [0, None])
def test_large_lookup_join_spreads_hot_key_across_partitions(spark, skewed, hot_key):
    df = skewed.replace({0: hot_key}, subset=["key"])
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS found")
    joined_df = joins.join_lookup(df, lookup_df, ["key"])
    assert "Broadcast" not in get_query_plan(joined_df)
    assert max_partition_size(joined_df) < 300
    assert_rows_equal(joined_df, df.join(lookup_df, "key", "left").collect())


@pytest.mark.usefixtures("without_broadcasts")
def test_join_keeps_all_matches_with_hot_keys_on_either_side(spark, skewed):
    right_df = spark.range(3000).selectExpr(
        "if(id % 3 = 1, 1, id DIV 3) AS key", "id AS found"
    )
    joined_df = joins.join_matches(skewed, right_df, ["key"])
    assert max_partition_size(joined_df) < 600
    assert_rows_equal(joined_df, skewed.join(right_df, "key").collect())


@pytest.mark.usefixtures("without_broadcasts")
def test_row_index_is_contiguous_across_partitions(skewed):
    indexed_df = ordering.with_row_index(
        skewed.withColumn("name", col("id").cast("string")), ["name"], "position"
    )
    assert_rows_equal(
        indexed_df.select("position", "name"), enumerate(sorted(map(str, range(3000))))
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_with_neighbour_lags_across_partition_boundaries(skewed):
    actual = ordering.with_neighbour(skewed, ["key"], "id", -1, {"previous": "id"})
    assert_rows_equal(
        actual.select("id", "previous"),
        [(n, n - 3 if n and n % 3 == 0 else None) for n in range(3000)],
    )


@pytest.mark.parametrize("accuracy", [1, 20, 10_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(0)
    values_by_key = {
        size: [rng.gauss(0, 1) for _ in range(size)]
        for size in (1, 2, 41, 42, 1000, 1001)
    }
    values_by_key |= {
        -1: [0.0] * 500 + [9.0] * 500,
        -2: [float(rng.randrange(3)) for _ in range(999)],
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in [*values, None]
    ] + [(None, 1.0), (7, None)]
    df = small_frame(spark, rows, "key int, x double").repartition(5)
    medians = groups.exact_medians(df, "key", "x", "median", accuracy)
    assert_rows_equal(
        medians,
        [(key, statistics.median(values)) for key, values in values_by_key.items()],
    )


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    df = small_frame(
        spark,
        [(1, 1, 9, "old"), (1, 2, 1, "new"), (1, 2, 2, None)],
        "k int, a int, b int, v string",
    )
    assert_rows_equal(
        groups.latest_per_key(df, ["k"], ["a", "b"], n=count("*")), [(1, 2, 2, None, 3)]
    )


def test_row_statistics_match_known_values(spark):
    df = with_row_statistics(
        small_frame(spark, [(1.0, 2.0, 6.0)], "a double, b double, c double"),
        ["a", "b", "c"],
    )
    assert_rows_equal(df, [(1, 2, 6, 3, 1.734601, 13.734601)], rel=1e-6)
