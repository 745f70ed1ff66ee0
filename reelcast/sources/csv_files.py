"""Read and write comma-delimited CSV files with a header row and double quotes escaped by doubling."""

import csv
import io
from collections.abc import Sequence
from itertools import compress
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    every,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from reelcast.functions.csv_text import null_if_missing, split_fields
from reelcast.operators.frames import quoted
from reelcast.sources.csv_records import ends_inside_quotes, read_records
from reelcast.sources.files import FileSystem
from reelcast.sources.schemas import HEADER_ALIASES, SchemaError, conform_to_schema
from reelcast.sources.workspace import new_scratch_path

# Limit the file size, because multiline CSV is not splittable for other readers.
ROWS_PER_FILE = 500_000

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_values: Sequence[str] = ("",),
    header: Sequence[str] | None = None,
    side_columns: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header and line separator.

    Columns are matched to ``schema`` by name, values in ``null_values`` become null, and a value
    that cannot be cast fails the job. Without a schema, Spark infers the types. Pass ``header`` to
    skip the header lookup. ``side_columns`` keeps numeric columns that are not in the schema.

    Every file is split across tasks. Quoted line breaks are preserved: multiline files are first split
    into records by :mod:`reelcast.sources.csv_records`. Spark's parser reads the fields either way.
    Use :mod:`reelcast.sources.deliveries` for files with differing layouts.
    """
    line_end = _detect_multiline_separator(spark, path)
    if line_end is None:
        reader = spark.read.options(
            **_DIALECT, enforceSchema=False, inferSchema=schema is None
        )
        raw_df = (
            reader.schema(_string_schema(header)) if header and schema else reader
        ).csv(path)
    else:
        raw_df = _parse_records(
            read_records(spark, path, line_end), path, infer_types=schema is None
        )
    if schema is None:
        return raw_df
    raw_df = raw_df.withColumnsRenamed(HEADER_ALIASES)
    fields = [field for field in schema if field.name in raw_df.columns]
    if side_columns:
        fields += [
            StructField(name, DoubleType())
            for name in _infer_numeric_columns(raw_df.drop(*schema.names), null_values)
        ]
    return conform_to_schema(
        raw_df.select(*[_cast_field(field, null_values) for field in fields]),
        schema,
        path,
        side_columns,
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a new directory of CSV files. Nulls and empty strings become empty fields."""
    options = _DIALECT | {
        "header": header,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**options).csv(path)


def publish_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a directory of CSV files, each with a header row.

    The executors write to a hidden staging path, which replaces the previous output once it is complete.
    Readers never see a mix of two runs, and a failed run leaves the output unchanged.

    With ``single_file``, the part files are still written in parallel, then concatenated through a single stream.
    """
    fs = FileSystem(df.sparkSession)
    staging_path = fs.hidden_beside(path, "draft")
    if single_file:
        parts_dir = new_scratch_path(df.sparkSession, "csv")
        header_buffer = io.StringIO()
        write_csv(df, parts_dir, header=False)
        csv.writer(header_buffer, lineterminator="\n").writerow(df.columns)
        part_names = (
            name for name in fs.names_in(parts_dir) if name.startswith("part-")
        )
        fs.concatenate(
            header_buffer.getvalue().encode(),
            [f"{parts_dir}/{name}" for name in part_names],
            staging_path,
        )
    else:
        write_csv(df, staging_path)
    fs.put_in_place(staging_path, path)


def _detect_multiline_separator(spark: SparkSession, path: str) -> str | None:
    """Return the last character of the first line's terminator, or None if every line is one record."""
    lines = spark.read.text(path, lineSep="\n")
    line = col("value")
    if lines.where(ends_inside_quotes(line) | line.rlike(r"(?s)\r.")).isEmpty():
        return None
    return "\r" if lines.select(line.rlike(r"(?s)\r.")).first()[0] else "\n"


def _parse_records(records: DataFrame, path: str, infer_types: bool) -> DataFrame:
    """Parse records into columns, naming them from the files' shared header as Spark's CSV reader would."""
    headers = (
        records.where("is_header")
        .select(split_fields(col("record")))
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise SchemaError(f"the files at {path} differ in their headers")
    header = headers[0][0]
    names = [
        name if name and header.count(name) == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    ]
    options = {
        name: str(value) for name, value in (_DIALECT | {"header": False}).items()
    }
    data_rows = records.where("NOT is_header")
    schema = _string_schema([f"_c{i}" for i in range(len(names))])
    if infer_types:
        # The reader can only infer a schema from strings when they are passed as an RDD.
        inferred = records.sparkSession.read.options(**options).csv(
            data_rows.rdd.map(itemgetter(1)), inferSchema=True
        )
        schema = StructType(
            [*inferred.schema, *schema[len(inferred.columns) :]][: len(names)]
        )
    return data_rows.select(
        inline(array(from_csv("record", schema.simpleString(), options)))
    ).toDF(*names)


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _infer_numeric_columns(df: DataFrame, null_values: Sequence[str]) -> list[str]:
    """Return the columns whose non-null values are all numeric, excluding all-null columns."""
    values = [null_if_missing(col(quoted(name)), null_values) for name in df.columns]
    checks = [
        every(when(value.isNotNull(), value.try_cast("double").isNotNull()))
        for value in values
    ]
    return list(compress(df.columns, df.agg(*checks).first())) if checks else []


def _cast_field(field: StructField, null_values: Sequence[str]) -> Column:
    raw_value = null_if_missing(col(quoted(field.name)), null_values)
    if field.dataType == StringType():
        return raw_value.alias(field.name)
    if field.dataType == LongType():
        # Tools without nullable integers write 12 as 12.0.
        raw_value = regexp_replace(raw_value, r"\.0*\z", "")
    message = concat(
        lit(f"column {field.name} is no {field.dataType.simpleString()}: "), raw_value
    )
    cast_error = when(raw_value.isNotNull(), raise_error(message))
    return coalesce(raw_value.try_cast(field.dataType), cast_error).alias(field.name)
