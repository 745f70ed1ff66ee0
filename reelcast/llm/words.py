"""Tokenize batches of text into NumPy arrays, for operators that run inside Spark tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from reelcast.llm.arrays import pack_list_array, slice_by_cost
from reelcast.llm.expressions import WHITESPACE

# Process texts in chunks of this many bytes to bound memory use per task.
MAX_CHUNK_BYTES = 2 * 2**20

# Schema of the fields returned by :meth:`TokenizedTexts.cut`.
REMOVAL_FIELDS = "rest string, n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>"


class WordSplitRule(NamedTuple):
    """Tokenization options: the ASCII separator characters, and whether to lowercase ASCII letters."""

    separators: bytes
    fold_case: bool


VERBATIM = WordSplitRule(WHITESPACE.encode(), fold_case=False)
CASELESS = WordSplitRule(WHITESPACE.encode(), fold_case=True)
ALPHANUMERIC = WordSplitRule(
    bytes(code for code in range(128) if not chr(code).isalnum()), fold_case=True
)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        bounds: the index of each text's first word, followed by the total word count.
        counts: the word count of each text; 0 for a null text.
    """

    def __init__(self, texts: pa.Array, rule: WordSplitRule):
        encoded = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        self._rule = rule
        self._data = b" ".join([b"", *encoded, b""])
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        in_word = np.frombuffer(
            self._data.translate(
                bytes(code not in rule.separators for code in range(256))
            ),
            bool,
        )
        # Alternating start and end byte offsets of the words.
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.bounds = np.searchsorted(self._edges[::2], self._text_starts)
        self.counts = np.diff(self.bounds)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their vocabulary indices and the batch's vocabulary."""
        data = self._data.lower() if self._rule.fold_case else self._data
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(data))),
            pa.py_buffer(data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        encoded = words_and_separators.take(
            np.arange(0, len(self._edges), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        word_ids, vocabulary = self.encode()
        return pd.util.hash_array(
            vocabulary.to_numpy(zero_copy_only=False), categorize=False
        ).view(np.int64)[word_ids]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> dict[str, pa.Array]:
        """Merge overlapping or adjacent word ranges and remove them from their texts.

        For each text, return the remaining text (``rest``, null if nothing was removed), ``n_words``, ``n_removed``
        and the merged ``spans`` as word offsets within that text. Content outside the spans is unchanged.
        """
        order = np.argsort(starts)
        starts = starts[order]
        stops = np.maximum.accumulate(stops[order])
        text_ids = self.text_of(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > stops[:-1]) | (text_ids[1:] != text_ids[:-1])
        text_ids = text_ids[is_new_span]
        starts = starts[is_new_span]
        stops = stops[np.roll(is_new_span, -1)]

        span_offsets: dict[int, list[int]] = {}
        for text_id, start, stop in zip(
            text_ids.tolist(), self._edges[2 * starts], self._edges[2 * stops - 1]
        ):
            span_offsets.setdefault(text_id, []).extend((start, stop))
        remaining = [
            (
                self._without(text_id, span_offsets[text_id])
                if text_id in span_offsets
                else None
            )
            for text_id in range(len(self.counts))
        ]
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[text_ids], stops - self.bounds[text_ids]],
            ["start", "end"],
        )
        return {
            "rest": pa.array(remaining, pa.binary()).view(pa.string()),
            "n_words": pa.array(self.counts),
            "n_removed": pa.array(
                np.bincount(text_ids, stops - starts, len(self.counts)).astype(np.int64)
            ),
            "spans": pack_list_array(
                np.bincount(text_ids, minlength=len(self.counts)), spans
            ),
        }

    def _without(self, text_id: int, span_offsets: list[int]) -> bytes:
        retained_offsets = [
            self._text_starts[text_id],
            *span_offsets,
            self._text_starts[text_id + 1] - 1,
        ]
        return b"".join(
            self._data[start:stop]
            for start, stop in zip(retained_offsets[::2], retained_offsets[1::2])
        )


def chunk_texts(texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of at most ``max_bytes``. A text over the limit gets its own slice."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their ``text`` column."""
    return (batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"]))


def make_text_udf(
    func: Callable[..., dict[str, pa.Array]],
    schema: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that maps a chunk of texts, plus any extra columns, to struct fields."""

    @arrow_udf(schema)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(values[chunk] for values in columns))
            for chunk in chunk_texts(columns[0], max_bytes)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(list(result.values()), list(result))
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return apply_in_chunks.asNondeterministic()
