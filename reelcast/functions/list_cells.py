"""Parse list cells: Python literals such as ``[{'id': 7, 'name': "D'Or", 'code': None}]``.

Cells are matched with regular expressions and never evaluated. ``from_json`` is unsuitable because
it rejects ``None`` and ``\\xa0`` and coerces numeric names to strings. A null or malformed cell is parsed as
an empty list. Every repeated group in the patterns is possessive, so matching takes linear time and constant
stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    arrays_zip,
    char_length,
    coalesce,
    concat,
    conv,
    decode,
    flatten,
    get,
    lit,
    lpad,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from reelcast.functions.text import DECIMAL, to_integer

_STRING = r"""(?:'[^'\\\n]*'|'(?>[^'\\\n]+|\\.)*+'|"(?>[^"\\\n]+|\\.)*+")"""
_VALUE = rf"(?:{_STRING}|{DECIMAL}|None|True|False|[+-] +(?![+-]){DECIMAL})"
_AFTER_ENTRY = r"\s*(?:,\s*|(?=\}))"

# Fast path: nearly all entries use this format, and trying it first halves the matching time.
_USUAL_ENTRY = r"'\w+': (?:'[^'\\\n]*'|\d+|None)(?:, (?=')|(?=\}))"
_ENTRY = rf"{_USUAL_ENTRY}|{_STRING}\s*:\s*{_VALUE}{_AFTER_ENTRY}"
_LIST = rf"(?s)\A\s*\[\s*(?:\{{\s*(?:{_ENTRY})*+\}}\s*(?:,\s*|(?=\])))*+\]\s*\z"

# Python's single-character escape sequences and the characters they decode to.
_ESCAPE_LETTERS = "\\'\"abfnrtv"
_ESCAPED_CHARACTERS = "\\'\"\a\b\f\n\r\t\v"
_HEX_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"
_STRING_PIECE = rf"(?s)[^\\]++|{_HEX_ESCAPE}|{_OCTAL_ESCAPE}|\\."


def is_malformed(cell: Column) -> Column:
    """Return true if the cell is not a list of flat records. A null cell counts as missing, not malformed."""
    return cell.isNotNull() & ~cell.rlike(_LIST)


def record_placeholders(cell: Column) -> Column:
    """Return an array with one placeholder per record. This is the cheapest parse when only the count is needed."""
    return _extract_per_record(cell, rf"(\{{)\s*(?:{_ENTRY})*+\}}")


def text_values(cell: Column, key: str) -> Column:
    """Extract the string value of ``key`` from each record, or null if it is missing or has another type."""
    return transform(_extract_literals(cell, key), _parse_string_literal)


def integer_values(cell: Column, key: str) -> Column:
    """Extract the bigint value of ``key`` from each record, or null if it is missing or has another type."""
    return transform(_extract_literals(cell, key), _parse_integer_literal)


def records(cell: Column) -> Column:
    """Parse the cell as ``array<struct<name, id, gender>>``."""
    return arrays_zip(
        text_values(cell, "name").alias("name"),
        integer_values(cell, "id").alias("id"),
        integer_values(cell, "gender").try_cast("array<int>").alias("gender"),
    )


def count_equal(values: Column, target: object) -> Column:
    """Count the array elements equal to ``target``."""
    return size(values) - size(array_remove(values, target))


def first_value(values: Column, if_empty: object, if_null: object) -> Column:
    """Return the first element of an array, with separate defaults for an empty array and a null element."""
    padded = array_append(values, lit(if_empty))
    return coalesce(get(padded, 0), lit(if_null))


def _extract_literals(cell: Column, key: str) -> Column:
    """Extract the unparsed literal for ``key`` from each record, or '' if the key is missing."""
    key_pattern = rf"""(?:'{key}'|"{key}")\s*:\s*({_VALUE}){_AFTER_ENTRY}"""
    return _extract_per_record(cell, rf"\{{\s*(?:{key_pattern}|{_ENTRY})*+\}}")


def _extract_per_record(cell: Column, record_pattern: str) -> Column:
    """Extract the single capture group of ``record_pattern`` from each record of a well-formed cell.

    Each match is anchored to the end of the previous one, and malformed text ends in a match with an empty
    capture. Only cells whose last capture is empty therefore need a second validation pass.
    """
    continuation = r"\G(?!\A)"
    # Java retains captures from a failed record match. Matching the last character separately clears them.
    malformed_tail = rf"{continuation}(?:.+(?=.)|.)"
    pattern = rf"(?s)(?:\A\s*\[|{continuation})\s*{record_pattern}\s*(?:(?:,\s*)?\]\s*\z|,(?!\z))|{malformed_tail}"
    captures = array(regexp_extract_all(cell, lit(pattern), 1))
    return flatten(
        F.filter(
            captures,
            lambda matches: (try_element_at(matches, lit(-1)) != "")
            | cell.rlike(_LIST),
        )
    )


def _parse_integer_literal(literal: Column) -> Column:
    """Parse an integer literal. A one-character value must be a digit, so most codes skip regex matching and parsing."""
    digit = (F.ascii(literal) - ord("0")).cast("bigint")
    return when(octet_length(literal) == 1, digit).otherwise(
        to_integer(replace(literal, lit(" ")))
    )


def _parse_string_literal(literal: Column) -> Column:
    body = literal.substr(lit(2), char_length(literal) - 2)
    decoded = array_join(
        transform(regexp_extract_all(body, lit(_STRING_PIECE), 0), _unescape), ""
    )
    is_quoted = literal.startswith("'") | literal.startswith('"')
    return when(is_quoted, when(literal.contains("\\"), decoded).otherwise(body))


def _unescape(piece: Column) -> Column:
    """Decode one segment of a string literal. Plain text and unknown escape sequences are left unchanged."""
    escape_char = piece.substr(2, 1)
    return (
        when(~piece.startswith("\\"), piece)
        .when(
            lit(_ESCAPE_LETTERS).contains(escape_char),
            translate(escape_char, _ESCAPE_LETTERS, _ESCAPED_CHARACTERS),
        )
        .when(piece.rlike(_HEX_ESCAPE), _decode_code_point(piece.substr(3, 8)))
        .when(
            piece.rlike(_OCTAL_ESCAPE),
            _decode_code_point(conv(piece.substr(2, 3), 8, 16)),
        )
        .when(escape_char == "\n", "")
        .otherwise(piece)
    )


def _decode_code_point(hex_digits: Column) -> Column:
    """Decode a hex code point. The explicit byte-order mark stops the decoder from stripping an escaped U+FEFF."""
    return decode(unhex(concat(lit("0000FEFF"), lpad(hex_digits, 8, "0"))), "UTF-32")
