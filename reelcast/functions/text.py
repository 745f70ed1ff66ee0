"""Character and word counts, and strict number parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    char_length,
    lit,
    octet_length,
    regexp_count,
    replace,
    trim,
    when,
)

from reelcast.functions.numeric import finite_or_null

INTEGER = r"[+-]?+[0-9]++"
DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Words are delimited by Unicode whitespace and the four ASCII separator control characters.
_WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]++"
_WORDS_AND_SPACES = rf"\A(?:[ -~]++|{_WORD})*+\z"


def char_count(text: Column) -> Column:
    """Count Unicode code points, including whitespace."""
    return char_length(text)


def word_count(text: Column) -> Column:
    """Count runs of non-whitespace characters.

    Counting regex matches copies every word, so text delimited only by single spaces counts the spaces instead.
    """
    trimmed = trim(text)
    n_bytes = octet_length(trimmed)
    is_single_spaced = (
        (n_bytes > 0) & ~trimmed.contains("  ") & text.rlike(_WORDS_AND_SPACES)
    )
    n_spaces = n_bytes - octet_length(replace(trimmed, lit(" ")))
    return when(is_single_spaced, n_spaces + 1).otherwise(
        regexp_count(text, lit(_WORD))
    )


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint. Anything else, including a padded number, yields null."""
    return when(text.rlike(rf"\A{INTEGER}\z"), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number as a double. Anything else yields null."""
    return when(text.rlike(rf"\A{DECIMAL}\z"), finite_or_null(text.try_cast("double")))
