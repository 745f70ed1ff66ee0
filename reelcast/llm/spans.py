"""Column expressions for detecting, formatting and redacting text spans.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are zero-based code points, and ``end`` is exclusive.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from reelcast.functions.vectors import let
from reelcast.llm.expressions import running, window_starts

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


class Detector(NamedTuple):
    """Detects one kind of span: the leftmost, non-overlapping matches of ``pattern`` whose text passes ``check``."""

    kind: str
    pattern: str
    check: Callable[[Column], Column] | None = None

    def matches(self, text: Column) -> Column:
        """Return spans with their matched ``value`` and the text ``before`` and ``after``, up to the adjacent match."""
        text = coalesce(text, lit(""))

        def build_matches(values: Column, gaps: Column, ends: Column) -> Column:
            def build_match(i: Column) -> Column:
                return struct(
                    (ends[i] - length(values[i])).alias("start"),
                    ends[i].alias("end"),
                    lit(self.kind).alias("kind"),
                    values[i].alias("value"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                )

            return transform(window_starts(values, 1), build_match)

        def attach_offsets(values: Column, gaps: Column) -> Column:
            segment_lengths = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return let(
                running(segment_lengths, operator.add),
                lambda ends: build_matches(values, gaps, ends),
            )

        def locate_matches(values: Column) -> Column:
            # Spark does not return match positions, so derive them from the lengths of the matches and the gaps.
            return let(
                when(size(values) > 0, split(text, self.pattern)),
                lambda gaps: attach_offsets(values, gaps),
            )

        candidates = let(regexp_extract_all(text, lit(self.pattern), 0), locate_matches)
        return (
            candidates
            if self.check is None
            else F.filter(candidates, lambda match: self.check(match["value"]))
        )


def find_all_matches(detectors: Sequence[Detector], text: Column) -> Column:
    return concat(*(detector.matches(text) for detector in detectors))


def as_spans(matches: Column) -> Column:
    return transform(
        matches,
        lambda match: struct(
            *(match[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    indexed = transform(
        spans, lambda span, i: struct(span["start"], i, span.alias("span"))
    )
    return sort_array(indexed)["span"]


def drop_covered_spans(sorted_spans: Column, kinds: Sequence[str]) -> Column:
    """Drop spans contained in an earlier span of one of ``kinds``. Spans of those kinds are always kept."""

    def drop_covered(spans: Column) -> Column:
        ends = transform(
            spans,
            lambda span: when(span["kind"].isin(*kinds), span["end"]).otherwise(0),
        )
        return let(
            running(ends, greatest),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: span["kind"].isin(*kinds) | (span["end"] > max_ends[i]),
            ),
        )

    return let(sorted_spans, drop_covered)


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, sorted_spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    def rebuild_text(utf32: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM so that decoding keeps one in the text.
            sliced = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), sliced), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= max_ends[i], segment)

        return concat_ws(
            "",
            transform(spans, render_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    def mask_spans(spans: Column) -> Column:
        max_ends = array_prepend(running(spans["end"], greatest), 0)
        redacted = let(
            encode(text, "UTF-32"),
            lambda utf32: let(max_ends, lambda ends: rebuild_text(utf32, spans, ends)),
        )
        return when(size(spans) > 0, redacted).otherwise(text)

    return let(sorted_spans, mask_spans)
