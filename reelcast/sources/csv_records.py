"""Split multiline CSV files into records with the same parallelism as any splittable file.

A line break ends a record only outside quotes, and the quote state depends on all preceding input, so it is
computed with a prefix scan. Each task computes the end state of its split for both possible start states (inside
or outside quotes). Chaining these pairs gives every split's actual start state. A second pass then joins lines
into records, and only the records that span split boundaries are shuffled.

In a well-formed file the state is the parity of the quote count. However, as in Spark's parser, a quote opens only
at the start of a field, so a stray one such as ``5" disk`` is treated as a literal.
"""

from collections.abc import Collection, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    sort_array,
    struct,
    xxhash64,
)

import reelcast
from reelcast.sources.workspace import new_scratch_path

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(reelcast)

Batches = Iterator[pa.RecordBatch]

# An input split is identified by its file path hash and starting byte offset.
_Split = tuple[int, int]

_TO_CLOSING_QUOTE = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_FIELD = rf'(?:"{_TO_CLOSING_QUOTE}|(?!")[^,]*+)'

# The same rules for Arrow, whose regex engine has no lookahead but runs as a DFA, one transition per byte.
_UNQUOTED = '(?:[^,"][^,]*)?'
_CLOSING = '(?:[^"]|"")*"'
_AFTER_QUOTES = rf'{_UNQUOTED}(?:,(?:"{_CLOSING})?{_UNQUOTED})*\z'
_ENDS_OUTSIDE = {
    "opens": rf'\A(?:"{_CLOSING})?{_AFTER_QUOTES}',
    "stays_open": rf"\A{_CLOSING}{_AFTER_QUOTES}",
}

# Fragment kinds: complete record, start, continuation. A file's header counts as a start, so it merges as record 1.
_WHOLE, _START, _SEQUEL = range(3)
_FRAGMENT_SCHEMA = "file bigint, position bigint, kind tinyint, text binary"


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line that starts a record ends inside a quoted field."""
    return ~line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def read_records(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Return one ``(is_header, record)`` row per record in the files at ``path``, skipping blank lines.

    ``line_end`` is a single character. A carriage return before it is stripped only at the end of a record.
    """
    lines = (
        _with_fixed_splits(spark)
        .read.text(path, lineSep=line_end)
        .select(
            xxhash64("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("start"),
            col("value").cast("binary").alias("line"),
        )
    )
    in_quotes, starts_inside = False, set()
    # Safe to collect: there is one row per split, and Spark's planner already lists all splits on the driver.
    end_states = lines.mapInArrow(
        _compute_split_end_states,
        "file bigint, start bigint, opens boolean, stays_open boolean",
    )
    for file_hash, offset, opens, stays_open in sorted(end_states.collect()):
        if in_quotes := in_quotes and offset > 0:
            starts_inside.add((file_hash, offset))
        in_quotes = stays_open if in_quotes else opens

    scratch_dir = new_scratch_path(spark, "records")
    lines.mapInArrow(
        partial(_emit_fragments, starts_inside=starts_inside, line_end=line_end),
        _FRAGMENT_SCHEMA,
    ).write.parquet(scratch_dir)
    return _merge_fragments(
        spark.read.schema(_FRAGMENT_SCHEMA).parquet(scratch_dir), line_end
    )


def _with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a session copy in which both passes get the same input splits, even if the executor count changes."""
    session = spark.newSession()
    target_conf = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in target_conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _merge_fragments(fragments: DataFrame, line_end: str) -> DataFrame:
    fragments = fragments.withColumn("text", col("text").cast("string"))
    kind = col("kind")
    record_number = count_if(kind == _START).over(
        Window.partitionBy("file").orderBy("position")
    )
    sorted_texts = sort_array(collect_list(struct("position", "text")))["text"]
    grouped = (
        fragments.where(kind != _WHOLE)
        .withColumn("number", record_number)
        .groupBy("file", "number")
    )
    merged = grouped.agg(array_join(sorted_texts, line_end).alias("text")).selectExpr(
        "number = 1", "text"
    )
    records = (
        fragments.where(kind == _WHOLE)
        .selectExpr("false AS is_header", "text")
        .union(merged)
    )
    return records.selectExpr(
        "is_header",
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record",
    )


def _compute_split_end_states(batches: Batches) -> Batches:
    for (file_hash, offset), chunks in _group_by_split(batches):
        end_states = [False, True]
        for chunk in chunks:
            end_states = [
                bool(_ends_inside(chunk, in_quotes)[-1]) for in_quotes in end_states
            ]
        yield pa.record_batch(
            {
                "file": [file_hash],
                "start": [offset],
                "opens": end_states[:1],
                "stays_open": end_states[1:],
            }
        )


def _emit_fragments(
    batches: Batches, starts_inside: Collection[_Split], line_end: str
) -> Batches:
    def join_lines(lines: pa.Array, bounds: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(np.int32(bounds), lines), line_end.encode()
        )

    def build_batch(
        file_hash: int, position: int, first_kind: int, texts: pa.Array
    ) -> pa.RecordBatch:
        kinds = np.where(np.arange(len(texts)) == 0, first_kind, _WHOLE).astype(np.int8)
        location_cols = {
            "file": np.full(len(texts), file_hash),
            "position": np.full(len(texts), position),
        }
        return pa.record_batch(location_cols | {"kind": kinds, "text": texts})

    for (file_hash, offset), chunks in _group_by_split(batches):
        in_quotes = (file_hash, offset) in starts_inside
        pending_lines = pa.array([], pa.binary())
        kind = _SEQUEL if in_quotes else _WHOLE if offset else _START
        for chunk in chunks:
            states, lines = _ends_inside(chunk, in_quotes), pa.concat_arrays(
                [pending_lines, chunk["line"]]
            )
            bounds = np.append(0, np.flatnonzero(~states) + 1 + len(pending_lines))
            records = join_lines(lines, bounds)
            in_quotes = states[-1]
            pending_lines = lines[bounds[-1] :]
            if len(
                records := records.filter(
                    pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
                )
            ):
                yield build_batch(file_hash, 2 * offset, kind, records)
                kind = _WHOLE
        if len(pending_lines):
            kind = _SEQUEL if kind == _SEQUEL else _START
            yield build_batch(
                file_hash,
                2 * offset + 1,
                kind,
                join_lines(pending_lines, np.array([0, len(pending_lines)])),
            )


def _with_quote_states(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Flag whether each line ends inside quotes when it starts outside (``opens``) or inside (``stays_open``)."""
    states = (
        pc.invert(pc.match_substring_regex(lines["line"], pattern))
        for pattern in _ENDS_OUTSIDE.values()
    )
    return pa.record_batch(
        [*lines.columns, *states], [*lines.schema.names, *_ENDS_OUTSIDE]
    )


def _ends_inside(lines: pa.RecordBatch, starts_inside: bool) -> np.ndarray:
    """Return whether each line ends inside quotes. A line preserves, toggles or overwrites the quote state."""
    opens = np.append(starts_inside, lines["opens"].to_numpy(zero_copy_only=False))
    stays_open = np.append(
        starts_inside, lines["stays_open"].to_numpy(zero_copy_only=False)
    )
    last_reset = np.maximum.accumulate(np.arange(len(opens)) * (opens == stays_open))
    parity = np.logical_xor.accumulate(opens & ~stays_open)
    return (opens[last_reset] ^ parity ^ parity[last_reset])[1:]


def _group_by_split(batches: Batches) -> Iterator[tuple[_Split, Batches]]:
    """Group lines by input split. A task reads its splits sequentially, each in order, but a batch may span several."""

    def slice_by_split(batch: pa.RecordBatch) -> Batches:
        changes = np.diff(batch["file"].to_numpy()) | np.diff(batch["start"].to_numpy())
        return (
            batch[start:stop]
            for start, stop in pairwise([0, *np.flatnonzero(changes) + 1, len(batch)])
        )

    chunks = (
        chunk
        for batch in batches
        for chunk in slice_by_split(_with_quote_states(batch))
    )
    return groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["start"][0].as_py())
    )
