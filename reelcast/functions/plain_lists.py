"""Fast-path parsing of list cells in plain format, vectorized over Arrow batches.

Nearly all cells are formatted exactly like the Python repr of a list of flat records. Arrow's DFA-based regex engine
validates that far faster than Java's backtracking one, and records and values are then located by literal byte search.
Any other cell yields null here and falls back to :mod:`reelcast.functions.list_cells`, which parses plain cells
identically.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, arrow_udf, lit

import reelcast

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(reelcast)

# String values cannot contain an opening brace or anything resembling a key, so byte searches have no false positives.
_TEXT = r"""'(?:[^'\\\n{]|\\[^{:\n])*'|"(?:[^"\\\n{:]|\\[^{:\n])*["]"""
_ENTRY = rf"'\w+': (?:{_TEXT}|-?\d+(?:\.\d+)?|None|True|False)"
_RECORD = rf"\{{{_ENTRY}(?:, {_ENTRY})*\}}"
_LIST = rf"\A\[(?:{_RECORD}(?:, {_RECORD})*)?\]\z"


def record_marks(cell: Column) -> Column:
    """Return an array with one placeholder per record."""

    @arrow_udf("int")
    def count_records(batch: pa.Array) -> pa.Array:
        cells = _Cells(batch)
        return pa.array(np.diff(cells.first_records), pa.int32(), mask=~cells.is_plain)

    return array_repeat(lit("{"), count_records(cell))


def text_values(cell: Column, key: str) -> Column:
    """Extract each record's string value for ``key``. The result is null if any such value contains an escape."""

    @arrow_udf("array<string>")
    def extract_strings(batch: pa.Array) -> pa.Array:
        cells = _Cells(batch)
        positions = cells.values(key)
        open_quotes = positions[cells.is_one_of(positions, "'\"")]
        quoted = cells.quoted_at(open_quotes)
        has_escape = pc.match_substring(quoted, "\\").to_numpy(zero_copy_only=False)
        try:
            return cells.by_record(
                open_quotes, quoted.cast(pa.string()), unread=open_quotes[has_escape]
            )
        except pa.ArrowInvalid:
            # Fall back to the general parser, which replaces invalid UTF-8 bytes.
            return pa.nulls(len(batch), pa.list_(pa.string()))

    return extract_strings(cell)


def digit_values(cell: Column, key: str) -> Column:
    """Extract each record's bigint value for ``key``. The result is null if any such number is not a single digit."""

    @arrow_udf("array<bigint>")
    def extract_digits(batch: pa.Array) -> pa.Array:
        cells = _Cells(batch)
        positions = cells.values(key)
        number_starts = positions[cells.is_one_of(positions, "-0123456789")]
        values = pa.array(cells.text[number_starts].astype(np.int64) - ord("0"))
        return cells.by_record(
            number_starts,
            values,
            unread=number_starts[~cells.is_one_of(number_starts + 1, ",}")],
        )

    return extract_digits(cell)


class _Cells:
    """A batch of cells as one byte buffer, ``text``, with records and values addressed by their start offsets."""

    def __init__(self, batch: pa.Array):
        cells = batch.cast(pa.large_binary()).fill_null(b"[]")
        _, offsets, data = cells.buffers()
        bounds = np.frombuffer(offsets, np.int64)[cells.offset :][: len(cells) + 1]
        self.text = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.is_plain = pc.match_substring_regex(cells, _LIST).to_numpy(
            zero_copy_only=False
        )
        self._bounds, self._records = bounds - bounds[0], self._find("{")
        self.first_records = self._records.searchsorted(self._bounds)

    def values(self, key: str) -> np.ndarray:
        """Return the offsets of the values for ``key`` in plain cells. If a record repeats the key, use the last."""
        prefix = f"'{key}': "
        positions = self._find(prefix, first=1)
        positions = positions[
            self.is_plain.repeat(np.diff(positions.searchsorted(self._bounds)))
        ]
        return positions[
            np.diff(self._records.searchsorted(positions), append=-1) != 0
        ] + len(prefix)

    def is_one_of(self, positions: np.ndarray, characters: str) -> np.ndarray:
        return np.isin(self.text[positions], list(characters.encode()))

    def quoted_at(self, open_quotes: np.ndarray) -> pa.Array:
        """Return the bytes between each opening quote and the next quote of the same type."""
        close_quotes = np.empty_like(open_quotes)
        for quote in "'\"":
            mask = self.is_one_of(open_quotes, quote)
            quote_positions = self._find(quote)
            close_quotes[mask] = quote_positions[
                quote_positions.searchsorted(open_quotes[mask], "right")
            ]
        # Split the buffer at both ends of every value, so the odd-indexed parts are the values.
        splits = np.append(0, np.column_stack([open_quotes + 1, close_quotes])).astype(
            np.int64
        )
        parts = pa.Array.from_buffers(
            pa.large_binary(),
            len(splits) - 1,
            [None, *map(pa.py_buffer, (splits, self.text))],
        )
        return parts.take(np.arange(1, len(parts), 2))

    def by_record(
        self, positions: np.ndarray, values: pa.Array, unread: np.ndarray
    ) -> pa.ListArray:
        """Return a list per cell with each record's value, or null if absent. Cells with ``unread`` offsets are null."""
        indices = np.full(len(self._records), -1)
        indices[self._records.searchsorted(positions) - 1] = np.arange(len(positions))
        is_parsed = self.is_plain & (np.diff(unread.searchsorted(self._bounds)) == 0)
        n_records = np.diff(self.first_records)
        indices = indices[is_parsed.repeat(n_records)]
        offsets = np.append(0, (n_records * is_parsed).cumsum())
        values = values.take(pa.array(indices, mask=indices < 0))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), values, mask=pa.array(~is_parsed)
        )

    def _find(self, substring: str, first: int = 0) -> np.ndarray:
        """Return all offsets of ``substring``. Its character at ``first`` is matched first, so it should be rare."""
        positions = np.flatnonzero(self.text[first:] == ord(substring[first]))
        positions = positions[
            : positions.searchsorted(len(self.text) - len(substring), "right")
        ]
        for shift in (*range(first), *range(first + 1, len(substring))):
            positions = positions[self.text[shift:][positions] == ord(substring[shift])]
        return positions
