"""Parse month/day/year strings with two-digit years. Malformed input never raises an error."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    regexp_extract,
    try_make_timestamp_ntz,
    when,
)


class DateParts(NamedTuple):
    month: Column
    day: Column
    year: Column


def parse_date_parts(text: Column, pivot: int = 19) -> DateParts:
    """Parse the month, day and full year. A part that is missing or not one to four digits is parsed as 0."""
    return DateParts(
        _parse_date_part(text, 0),
        _parse_date_part(text, 1),
        expand_two_digit_year(_parse_date_part(text, 2), pivot),
    )


def expand_two_digit_year(year: Column, pivot: int = 19) -> Column:
    """Map two-digit years up to ``pivot`` to the 2000s and all other two-digit years to the 1900s."""
    return year + when(year <= pivot, 2000).when(year < 100, 1900).otherwise(0)


def calendar_date(parts: DateParts) -> Column:
    """Build a Gregorian date from the parts, or return null if they do not form a valid date."""
    zero = lit(0)
    return try_make_timestamp_ntz(
        parts.year, parts.month, parts.day, zero, zero, zero
    ).cast("date")


def _parse_date_part(text: Column, index: int) -> Column:
    digits = regexp_extract(
        text, rf"\A(?:[^/]*+/){{{index}}} *+([0-9]{{1,4}}) *+(?:/|\z)", 1
    )
    return concat_ws("", lit("0"), digits).cast("int")
