"""Corpus-wide deduplication of repeated line sequences, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelcast.functions.vectors import let
from reelcast.llm.expressions import split_lines, total, trimmed, window_starts
from reelcast.llm.rows import ROW_KEY, to_keyed_rows, restore_columns


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove every line covered by a window of ``width`` consecutive lines that duplicates an earlier window.

    Lines are split on ``\\n`` and trimmed before comparison. Windows skip blank lines, which are removed
    only when they fall inside a removed run. Occurrences are ordered by ``doc_id`` and then by position,
    so duplicates within a document are also removed. All windows are evaluated on the original input.

    ``text`` is replaced by the remaining lines. Adds ``n_lines`` (0 for a null text), ``n_removed_lines``
    and ``removed_lines``, the merged runs as zero-based, end-exclusive ``(start, end)`` ranges.

    Null texts and texts shorter than a window are unchanged. Rows with the same id and text are not deduplicated
    against each other; different texts with the same id are ordered by hash, and null ids sort last.
    Long texts are not truncated, other columns pass through unless they share an output column's name, and
    empty input gives empty output.
    """
    runs = col("runs")
    output_columns = {
        "n_lines": when(col("text").isNull(), 0)
        .otherwise(size("lines"))
        .cast("bigint"),
        "n_removed_lines": total(
            transform(runs, lambda run: run["end"] - run["start"])
        ),
        "removed_lines": runs,
    }
    return restore_columns(
        _deduplicate(to_keyed_rows(docs), width), docs, output_columns
    )


def keep_deduplicated_docs(docs: DataFrame, width: int = 3) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but return only the input columns and drop rows that become blank."""
    became_blank = (size("runs") > 0) & (trimmed(col("text")) == "")
    return restore_columns(
        _deduplicate(to_keyed_rows(docs), width).where(~became_blank), docs, {}
    )


def _deduplicate(rows: DataFrame, width: int) -> DataFrame:
    if width < 1:
        raise ValueError("a window needs at least one line")
    text = col("text")
    lines = col("lines")
    runs = col("runs")
    return (
        rows.join(_first_occurrences(rows, width), ROW_KEY, "left")
        .withColumn("lines", split_lines(text))
        .withColumn(
            "runs",
            _repeated_runs(
                lines, coalesce("firsts", array().cast("array<int>")), width
            ),
        )
        .withColumn("text", when(size(runs) > 0, _without(lines, runs)).otherwise(text))
    )


def _first_occurrences(rows: DataFrame, width: int) -> DataFrame:
    """Return the positions of the windows that first occur in each document; its other windows are duplicates.

    Finding first occurrences needs only an aggregation, which reduces a frequent window to one row per task
    before the shuffle. Finding the duplicates directly would need a join on the window, which is skewed by hot keys.
    """

    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            # Use 128 bits, because a large corpus has enough windows for 64-bit hashes to collide.
            window = F.slice(lines, start + 1, width)
            return struct(
                xxhash64(window).alias("high"), xxhash64(lit(1), window).alias("low")
            )

        return transform(window_starts(lines, width), hash_window)

    non_blank_lines = F.filter(
        transform(split_lines(col("text")), trimmed), lambda line: line != ""
    )
    return (
        rows.select(
            *ROW_KEY,
            posexplode(let(non_blank_lines, hash_windows)).alias("start", "window")
        )
        .groupBy("window.high", "window.low")
        .agg(F.min(struct(*ROW_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(ROW_KEY)
        .agg(collect_list("start").alias("firsts"))
    )


def _repeated_runs(lines: Column, first_starts: Column, width: int) -> Column:
    """Return the line ranges of windows not in ``first_starts``, merging overlapping or adjacent windows."""

    def merge_windows(line_numbers: Column, duplicate_starts: Column) -> Column:
        first_windows = F.filter(
            duplicate_starts,
            lambda start, i: coalesce(
                start - get(duplicate_starts, i - 1) > width, lit(True)
            ),
        )
        last_windows = F.filter(
            duplicate_starts,
            lambda start, i: coalesce(
                get(duplicate_starts, i + 1) - start > width, lit(True)
            ),
        )
        return zip_with(
            first_windows,
            last_windows,
            lambda first, last: struct(
                line_numbers[first].alias("start"),
                (line_numbers[last + width - 1] + 1).alias("end"),
            ),
        )

    def find_runs(line_numbers: Column) -> Column:
        return let(
            array_except(window_starts(line_numbers, width), first_starts),
            lambda starts: merge_windows(line_numbers, starts),
        )

    return let(
        array_compact(transform(lines, lambda line, i: when(trimmed(line) != "", i))),
        find_runs,
    )


def _without(lines: Column, runs: Column) -> Column:
    def drop_runs(all_lines: Column) -> Column:
        starts = array_prepend(runs["end"], 0)
        ends = array_append(runs["start"], size(all_lines))
        return flatten(
            zip_with(
                starts,
                ends,
                lambda start, end: F.slice(all_lines, start + 1, end - start),
            )
        )

    return array_join(let(lines, drop_runs), "\n")
