"""Column expressions for words and arrays that run in near-linear time in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

from reelcast.functions.vectors import let

# Word delimiters: space, and the control characters from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"

_WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into words. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(_WORD), 0)


def word_count(text: Column) -> Column:
    return size(split_words(text)).cast("bigint")


def split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def trimmed(text: Column) -> Column:
    return btrim(text, lit(WHITESPACE))


def window_starts(items: Column, width: int) -> Column:
    """Return the zero-based start index of every sliding window of ``width`` items in an array."""
    last_start = size(items) - width
    return when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Uses a Hillis-Steele prefix scan, which doubles the stride on each pass. Appending one element at a time would
    copy the array for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(levels, values, scan_step)

    return let(numbers, scan)
