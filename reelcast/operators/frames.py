"""DataFrame utilities: unions, cleaning and row-wise statistics."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, expr, from_json, lit, log1p
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelcast.functions.numeric import finite_or_null

ROW_STATISTICS = ("mean_samp", "var_samp", "sum_samp")

# Below this much compressed text, task startup costs more than parsing.
_MIN_BYTES_PER_TASK = 256 * 1024

# Summing more terms than this makes the expression tree too deep for the planner.
_MAX_TERMS = 64


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from JSON. ``lit`` would make several JVM calls per element."""
    return from_json(lit(json.dumps(value)), data_type)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or model-sized results. Arrow avoids a Python job on each use."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of a batch or streaming DataFrame."""
    return df.sparkSession.createDataFrame([], df.schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames and record each row's source label in ``source_col``."""
    return union_by_name(
        df.select(lit(label).alias(source_col), "*") for label, df in dfs.items()
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Filter a union of splits to one split. The other splits are pruned from the scan."""
    return df.where(col("split") == split).drop("split")


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns(
        {name: finite_or_null(col(quoted(name))) for name in double_cols}
    )


def zero_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and replace null, NaN and infinite values with 0."""

    def build_fill_expr(name: str, dtype: str) -> str:
        # Checking only double columns keeps the generated code for a wide DataFrame small enough for the JIT.
        if dtype == "double":
            return f"if(abs({name}) < double('inf'), {name}, 0D) AS {name}"
        return f"coalesce(double({name}), 0D) AS {name}"

    exprs = (
        build_fill_expr(quoted(name), dtype) if name in columns else quoted(name)
        for name, dtype in df.dtypes
    )
    return df.selectExpr(*exprs)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes.

    The estimate is reliable for a materialized table and for filters and aggregates over one. Materialize
    ``df`` first if it explodes its input.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with too few partitions to use the available cores. Large or tiny scans are unchanged."""
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(df) // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(n_partitions, key)
        if n_partitions > 1 and df.rdd.getNumPartitions() < n_partitions
        else df
    )


def with_row_statistics(
    df: DataFrame,
    columns: Sequence[str],
    n_flags: int = 0,
    n_flags_set: Column | None = None,
) -> DataFrame:
    """Add each row's mean, log population variance and sum across non-null double ``columns``.

    The statistics also cover ``n_flags`` binary features without expanding them into columns, since only the
    number equal to 1 (``n_flags_set``) is needed. The sum includes the mean and log variance themselves.
    """
    n_features = len(columns) + n_flags
    n_ones = lit(0) if n_flags_set is None else n_flags_set
    mean = col("mean_samp")
    total = _sum_columns([quoted(name) for name in columns]) + n_ones
    sum_squares = _sum_columns(
        [f"pow({quoted(name)} - mean_samp, 2D)" for name in columns]
    )
    sum_squares += n_ones * (1 - mean) ** 2 + (n_flags - n_ones) * mean**2
    return (
        df.withColumn("_total", total)
        .withColumn("mean_samp", col("_total") / n_features)
        .withColumn("var_samp", log1p(sum_squares / n_features))
        .withColumn("sum_samp", col("_total") + mean + col("var_samp"))
        .drop("_total")
    )


def _sum_columns(terms: Sequence[str]) -> Column:
    """Sum the first ``_MAX_TERMS`` terms in generated code and the rest with an interpreted lambda.

    Even with no remaining terms, the lambda forces the sum into its own projection, whose code Spark splits into
    short methods. Fused into a wide stage by whole-stage codegen, it would be too large for the JIT.
    """
    first = " + ".join(["0D", *terms[:_MAX_TERMS]])
    rest = ", ".join(["0D", *terms[_MAX_TERMS:]])
    return expr(first) + aggregate(
        expr(f"array({rest})"), lit(0.0), lambda acc, term: acc + term
    )
