"""Find record boundaries in uncompressed WARC files, using multiple tasks per file.

Spark splits a file before every line that starts with ``WARC/``, and nearly every resulting *fragment* is one record.
However, a payload can also contain such a line, or even entire records. The enclosing record's declared length then
exceeds the size of its first fragment, and all fragments in the declared byte range belong to it, regardless of
their content. Only these fragments are reassembled.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, raise_error, when

from reelcast.llm.steps import stored
from reelcast.llm.warc_records import RECORD_END

CONTENT_LENGTH = re.compile(rb"(?i)\nContent-Length:[ \t]*(\d+)")

_RECORD_PREFIX = b"WARC/"
_RECORD_END_BYTES = RECORD_END.encode()

# Bucket size for the range join between fragments and declared record ranges.
_RANGE_BUCKET_BYTES = 2**16


def read_uncompressed_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the ``.warc`` files at ``path`` as one ``(origin, piece)`` row per record. Return None if no files match.

    Every byte of a file belongs to exactly one ``piece``, so malformed data is detected when they are parsed.
    """
    raw_df = spark.read.text(
        path, lineSep=f"\n{_RECORD_PREFIX.decode()}", pathGlobFilter="*.warc"
    )
    if not raw_df.inputFiles():
        return None
    fragments_df = _with_file_offsets(raw_df).withColumn(
        "stretch", expr(f"start DIV {_RANGE_BUCKET_BYTES}")
    )
    join_condition = expr(
        "file = claimed_file AND stretch = claimed_stretch AND start >= holder AND start < reach"
    )
    joined_df = fragments_df.join(
        _find_fragmented_records(fragments_df), join_condition, "left"
    )
    intact_df = joined_df.where("holder IS NULL").select("file", "start", "piece")
    fragments_by_record = joined_df.where("holder IS NOT NULL").groupBy(
        "file", "holder"
    )
    reassembled_df = fragments_by_record.agg(
        expr("listagg(piece) WITHIN GROUP (ORDER BY start)")
    )
    return intact_df.union(reassembled_df).selectExpr(
        "concat(file, ' at byte ', start) AS origin", "piece"
    )


def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(values.to_numpy(zero_copy_only=False) for values in batch.columns))


def _with_file_offsets(raw_df: DataFrame) -> DataFrame:
    """Return each fragment with its ``file``, ``start`` offset, ``size`` and declared record length (``claimed``).

    Each task computes offsets relative to its input split. A running sum of split sizes makes them file offsets.
    """
    input_df = raw_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        "binary(value)",
    )
    schema = "file string, file_size bigint, split bigint, start bigint, size bigint, claimed bigint, piece binary"
    fragments_df = stored(
        input_df.toDF("file", "file_size", "split", "value").mapInArrow(
            _measure_fragments, schema
        )
    )
    splits_df = fragments_df.groupBy("file", "file_size", "split").agg(
        F.sum("size").alias("size")
    )
    file_window = Window.partitionBy("file")
    # A newline is appended to every fragment, including the last, so the total exceeds the file size by one byte.
    is_complete = F.sum("size").over(file_window) == col("file_size") + 1
    split_offset = when(
        is_complete, F.sum("size").over(file_window.orderBy("split")) - col("size")
    )
    split_offset = split_offset.otherwise(
        raise_error(concat("file", lit(" starts or ends within a record")))
    )
    return (
        fragments_df.join(
            stored(splits_df.select("file", "split", split_offset.alias("before"))),
            ["file", "split"],
        )
        .withColumn("start", col("before") + col("start"))
        .withColumn(
            "piece", expr("substring(piece, 1, int(least(size, file_size - start)))")
        )
    )


def _measure_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Restore each fragment's delimiter bytes and compute its split-relative offset, size and declared length."""
    current_split, offset = None, 0
    for batch in filter(len, batches):
        output_rows = []
        for file, file_size, split, value in iter_rows(batch):
            if (file, split) != current_split:
                current_split, offset = (file, split), 0
            fragment = b"".join(
                (_RECORD_PREFIX if split or offset else b"", value, b"\n")
            )
            output_rows.append(
                (
                    offset,
                    len(fragment),
                    _declared_record_length(fragment, file_size),
                    fragment,
                )
            )
            offset += len(fragment)
        columns = [*batch.columns[:3], *map(pa.array, zip(*output_rows))]
        yield pa.record_batch(
            columns, [*batch.column_names[:3], "start", "size", "claimed", "piece"]
        )


def _declared_record_length(fragment: bytes, file_size: int) -> int:
    """Return the record length implied by the fragment's header, or 0 if it cannot start a record.

    The content length is capped at the file size, since a header embedded in a payload can declare any value.
    """
    header_end = fragment.find(_RECORD_END_BYTES)
    match = CONTENT_LENGTH.search(fragment, 0, max(header_end, 0))
    return (
        header_end + int(min(float(match[1]), file_size)) + 2 * len(_RECORD_END_BYTES)
        if match
        else 0
    )


def _find_fragmented_records(fragments_df: DataFrame) -> DataFrame:
    """Return the byte range ``[holder, reach)`` of each fragmented record, with one row per range-join bucket."""
    ranges_df = fragments_df.where("claimed > size").selectExpr(
        "file", "file_size", "start", "start + claimed AS reach"
    )
    outermost_df = (
        ranges_df.repartition("file")
        .sortWithinPartitions("file", "start")
        .mapInArrow(_keep_outermost_ranges, ranges_df.schema)
    )
    buckets_expr = f"explode(sequence(start DIV {_RANGE_BUCKET_BYTES}, reach DIV {_RANGE_BUCKET_BYTES})) AS claimed_stretch"
    return stored(
        outermost_df.selectExpr(
            "file AS claimed_file", "start AS holder", "reach", buckets_expr
        )
    )


def _keep_outermost_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop ranges that start inside another record. Input must be sorted by file and start offset.

    A file's first range is a real record, since only intact records precede it. The same holds for the first
    range that starts at or after the end of a real one.
    """
    current_file, record_end = None, 0
    for batch in batches:
        is_outermost = []
        for file, file_size, start, end in iter_rows(batch):
            is_outermost.append(bool(file != current_file or start >= record_end))
            if is_outermost[-1]:
                if end > file_size:
                    raise ValueError(f"{file} ends within a record")
                current_file, record_end = file, end
        yield batch.filter(pa.array(is_outermost, pa.bool_()))
