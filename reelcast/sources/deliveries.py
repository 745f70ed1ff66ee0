"""Ingest delivered CSV files, represented as rows of ``(file_id, sent_at, csv_text)``.

Every file has its own header, so columns are matched by name per file. Invalid records never fail the
job: they are flagged in the ``problem`` column for the caller to quarantine.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    convert_timezone,
    count,
    first,
    get,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from reelcast.functions.csv_text import (
    first_record,
    null_if_missing,
    split_fields,
    split_records,
)
from reelcast.functions.text import to_double, to_integer
from reelcast.sources.schemas import FILMS

# Sorting a film's records by these columns orders them from oldest to newest.
_VERSION_TYPES = {"sent_at": "timestamp_ntz", "file_id": "bigint", "record_no": "int"}
VERSION_ORDER = list(_VERSION_TYPES)

_NUMBER_PARSERS = {LongType(): to_integer, DoubleType(): to_double}


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per file, with its content hash as ``file_id`` and its modification time as ``sent_at``."""
    return (
        spark.read.format("binaryFile")
        .load(landing_dir)
        .select(
            xxhash64("content").alias("file_id"),
            convert_timezone(None, lit("UTC"), "modificationTime").alias("sent_at"),
            col("content").cast("string").alias("csv_text"),
        )
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by ``file_id``, keeping the earliest ``sent_at``."""
    return files.groupBy("file_id").agg(
        F.min("sent_at").alias("sent_at"), first("csv_text").alias("csv_text")
    )


def parse_records(
    files: DataFrame, schema: StructType = FILMS, key_col: str = "id"
) -> DataFrame:
    """Parse files into one row per record: ``file_id, sent_at, record_no, problem`` and the columns of ``schema``.

    ``problem`` is 'field_count', the key column's name if the key is missing or unparseable, or 'number'. It
    is null for valid records; rejected records have null in all columns of ``schema``.
    """
    parsers = {
        field.name: _NUMBER_PARSERS[field.dataType]
        for field in schema
        if field.dataType in _NUMBER_PARSERS
    }
    positions = transform(
        lit(schema.names), lambda name: array_position("header", name).cast("int")
    )
    files_with_positions = _with_header(files).withColumn("positions", positions)
    declared_fields = transform(
        "positions", lambda position: null_if_missing(get("fields", position - 1))
    )
    records = _records(files_with_positions).select(
        *VERSION_ORDER, "complete", declared_fields.alias("texts")
    )

    raw_values = {name: col("texts")[index] for index, name in enumerate(schema.names)}
    values = raw_values | {
        name: parse(raw_values[name]) for name, parse in parsers.items()
    }
    has_invalid_number = reduce(
        or_,
        (raw_values[name].isNotNull() & values[name].isNull() for name in parsers),
        lit(False),
    )
    reject_reason = (
        when(~col("complete"), "field_count")
        .when(values[key_col].isNull(), key_col)
        .when(has_invalid_number, "number")
    )
    is_valid = col("problem").isNull()
    return records.withColumn("problem", reject_reason).select(
        "file_id",
        "sent_at",
        "record_no",
        "problem",
        *[when(is_valid, value).alias(name) for name, value in values.items()],
    )


def valid_records(records: DataFrame) -> DataFrame:
    return records.where(col("problem").isNull()).drop("problem")


def rejected_records(records: DataFrame) -> DataFrame:
    return records.where(col("problem").isNotNull()).select(
        "file_id", "record_no", "problem"
    )


def as_merge_target(films: DataFrame) -> DataFrame:
    """Prepare existing films as an upsert target by adding null version columns and an ``origin`` of 'kept'."""
    null_version_cols = {
        name: lit(None).cast(data_type) for name, data_type in _VERSION_TYPES.items()
    }
    return films.withColumns(null_version_cols | {"origin": lit("kept")})


def newer_records(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the ``updates`` (one per film) that are absent from ``target`` or newer, with their ``origin``."""
    stored_versions = target.select(
        "id", struct(*VERSION_ORDER).alias("stored_version"), "origin"
    )
    origin = when(col("origin").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        updates.join(stored_versions, "id", "left")
        .where(
            isnull("stored_version.file_id")
            | (struct(*VERSION_ORDER) > col("stored_version"))
        )
        .select(*updates.columns, origin.alias("origin"))
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, ignoring records with the wrong field count."""
    files = _with_header(files)
    columns = files.select(
        "file_id", posexplode("header").alias("position", "column_name")
    )
    cells = _records(files).select(
        "file_id",
        posexplode(when(col("complete"), col("fields"))).alias("position", "field"),
    )
    counts = cells.groupBy("file_id", "position").agg(
        count("*").alias("n_cells"),
        count(null_if_missing(col("field"))).alias("n_values"),
        count(to_integer(col("field"))).alias("n_integers"),
        count(to_double(col("field"))).alias("n_decimals"),
    )
    n_values = col("n_values")
    inferred_type = (
        when(n_values == 0, "empty")
        .when(n_values == col("n_integers"), "bigint")
        .when(n_values == col("n_decimals"), "double")
        .otherwise("string")
    )
    return (
        columns.join(counts, ["file_id", "position"], "left")
        .fillna(0)
        .select(
            "file_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            n_values,
            (col("n_cells") - n_values).alias("n_missing"),
        )
    )


def _with_header(files: DataFrame) -> DataFrame:
    return files.withColumn("header", split_fields(first_record(col("csv_text"))))


def _records(files: DataFrame) -> DataFrame:
    """Explode files into data records, with their ``fields`` and whether the field count matches the header."""
    records = files.select(
        "*", posexplode(split_records(col("csv_text"))).alias("record_no", "record")
    )
    parsed = records.where(col("record_no") > 0).withColumn(
        "fields", split_fields(col("record"))
    )
    return parsed.withColumn("complete", _same_size("fields", "header")).drop(
        "csv_text", "record"
    )


def _same_size(left: str, right: str) -> Column:
    return size(left) == size(right)
