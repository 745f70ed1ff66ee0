"""Parse CSV text stored in a column.

Deliveries need a per-file schema and each record's field count. Spark's CSV reader applies one schema to a whole
directory and ``from_csv`` does not expose the field count, so these expressions are used instead. A quote opens
only at the start of a field and is escaped by doubling. An unterminated quote runs to the end of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    transform,
    when,
)

# Tokens that represent a missing value in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "#N/A", "NaN", "NULL", "null")

_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(text: Column) -> Column:
    """Split a file into its header and records, dropping the byte-order mark, line terminators and empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 1)


def first_record(text: Column) -> Column:
    """Return the header of a file, or null if the file is empty."""
    return nullif(regexp_extract(text, _RECORD, 1), lit(""))


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return transform(fields, _unquote)


def null_if_missing(field: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace the field with null if it exactly matches one of ``tokens``."""
    return when(~field.isin(*tokens), field)


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)"({_QUOTED_BODY})"?+(.*+)'
    body = replace(regexp_extract(field, pattern, 1), lit('""'), lit('"'))
    return when(
        field.startswith('"'), concat(body, regexp_extract(field, pattern, 2))
    ).otherwise(field)
