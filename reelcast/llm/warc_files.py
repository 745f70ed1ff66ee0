"""Read and write WARC files through Spark's text data source, so any Spark-supported storage works."""

import gzip
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelcast.concurrency import map_concurrently
from reelcast.llm.steps import as_step
from reelcast.llm.warc_records import RECORD_COLUMNS, RECORD_END
from reelcast.llm.warc_splits import (
    CONTENT_LENGTH,
    read_uncompressed_records,
    iter_rows,
)
from reelcast.llm.words import MAX_CHUNK_BYTES
from reelcast.sources.files import FileSystem

_RECORD_END_BYTES = RECORD_END.encode()
_HTTP_CONTENT_TYPE = re.compile(rb"(?i)\nContent-Type:[ \t]*application/http")


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write records to a new directory of ``.warc.gz`` files, one file per task.

    Each record is a separate gzip member, so other tools can seek to it. Spark commits the files, so task
    retries do not create duplicates.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = (
                gzip.compress(
                    b"".join((*record, _RECORD_END_BYTES)), compression_level, mtime=0
                )
                for record in iter_rows(batch)
            )
            # The writer appends a NUL separator to every row, so drop each member's last byte and let it supply that.
            # This is the high byte of the record's length, which is 0 below 16 MiB. If it is nonzero, append an
            # empty gzip member, which does end in 0.
            padded_members = (
                member + gzip.compress(b"", mtime=0) if member[-1] else member
                for member in members
            )
            yield pa.record_batch(
                [pa.array([member[:-1] for member in padded_members], pa.binary())],
                ["value"],
            )

    spark = records.sparkSession
    fs = FileSystem(records.sparkSession)
    with as_step(spark):
        members_df = records.select(RECORD_COLUMNS).mapInArrow(compress, "value binary")
        members_df.selectExpr("string(value)").write.text(output_dir, lineSep="\0")
    part_files = [
        f"{output_dir}/{name}"
        for name in fs.names_in(output_dir)
        if name.startswith("part-")
    ]
    map_concurrently(
        spark,
        lambda path: fs.move(path, path.removesuffix(".txt") + ".warc.gz"),
        part_files,
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the ``.warc.gz`` and ``.warc`` files at ``path``, preserving their exact bytes.

    Files can be any size and are never fully loaded into memory. A compressed file is streamed by a single task.
    An uncompressed file is split across tasks (see :mod:`reelcast.llm.warc_splits`). A malformed or truncated
    record fails the job.
    """
    gzip_df = spark.read.text(path, lineSep=RECORD_END, pathGlobFilter="*.warc.gz")
    chunks_df = gzip_df.selectExpr(
        "_metadata.file_name", f"concat(binary(value), X'{_RECORD_END_BYTES.hex()}')"
    )
    if (uncompressed_df := read_uncompressed_records(spark, path)) is not None:
        chunks_df = chunks_df.union(uncompressed_df)
    return chunks_df.toDF("file", "piece").mapInArrow(
        _parse_records, ", ".join(f"{name} binary" for name in RECORD_COLUMNS)
    )


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_batch(records: list[tuple[bytes, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(values, pa.binary()) for values in zip(*records)], RECORD_COLUMNS
        )

    buffered_records, n_bytes = [], 0
    for file_name, rows in groupby(
        (row for batch in batches for row in iter_rows(batch)), itemgetter(0)
    ):
        for record in _records(file_name, map(itemgetter(1), rows)):
            buffered_records.append(record)
            if (n_bytes := n_bytes + sum(map(len, record))) >= MAX_CHUNK_BYTES:
                yield to_batch(buffered_records)
                buffered_records, n_bytes = [], 0
    if buffered_records:
        yield to_batch(buffered_records)


def _records(
    file_name: str, chunks: Iterable[bytes]
) -> Iterator[tuple[bytes, bytes, bytes]]:
    """Parse records from a file's chunks, each of which ends at a blank line or at the end of the file."""
    buffer = bytearray()
    header = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if header is None and (header_end := buffer.find(_RECORD_END_BYTES)) >= 0:
                header = (
                    _consume_bytes(buffer, header_end + len(_RECORD_END_BYTES)).lstrip(
                        b"\r\n"
                    )
                    or None
                )
                content_length = header and _parse_content_length(file_name, header)
            elif header is not None and len(buffer) >= content_length + len(
                _RECORD_END_BYTES
            ):
                block = _consume_bytes(buffer, content_length)
                if _consume_bytes(buffer, len(_RECORD_END_BYTES)) != _RECORD_END_BYTES:
                    raise ValueError(
                        f"{file_name} holds a record that does not end where its length says"
                    )
                http_header, blank_line, payload = block.partition(_RECORD_END_BYTES)
                is_http_message = blank_line and _HTTP_CONTENT_TYPE.search(header)
                yield (
                    (header, http_header + blank_line, payload)
                    if is_http_message
                    else (header, b"", block)
                )
                header = None
            else:
                break
    if header is not None or buffer.strip():
        raise ValueError(f"{file_name} ends within a record")


def _parse_content_length(file_name: str, header: bytes) -> int:
    if (
        not header.startswith(b"WARC/")
        or (match := CONTENT_LENGTH.search(header)) is None
    ):
        raise ValueError(
            f"{file_name} holds something that is no WARC record: {header[:60]!r}"
        )
    return int(match[1])


def _consume_bytes(buffer: bytearray, n_bytes: int) -> bytes:
    consumed = bytes(buffer[:n_bytes])
    del buffer[:n_bytes]
    return consumed
