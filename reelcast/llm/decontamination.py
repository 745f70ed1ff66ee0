"""Find and remove benchmark passages in training documents, using one FM-index per shard."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from reelcast.concurrency import batched
from reelcast.llm.arrays import (
    expand_ranges,
    fields,
    pack_list_array,
    run_starts,
    unpack_list_array,
)
from reelcast.llm.fm_index import FMIndex
from reelcast.llm.rows import to_keyed_rows, restore_columns
from reelcast.llm.steps import stored
from reelcast.llm.words import (
    ALPHANUMERIC,
    REMOVAL_FIELDS,
    TokenizedTexts,
    make_text_udf,
)
from reelcast.operators.frames import union_by_name

SHARD_BYTES = 2 * 2**20
BLOCK_BYTES = 16 * 2**20

# Maximum benchmark text held by an executor at once. Its n-gram indexes take about five times as much memory.
BYTES_PER_PASS = 64 * 2**20

_MATCH_SCHEMA = f"{REMOVAL_FIELDS}, items array<string>"


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word covered by a match of an n-gram from ``benchmark(item_id, text)``.

    A word is a run of digits, letters and non-ASCII characters, with A to Z lowercased. An n-gram is
    ``width`` consecutive words of an item, or all the words of a shorter item.

    Each task splits its documents into shards of ``shard_bytes`` and indexes each shard once. The benchmark is
    split into blocks of about ``block_bytes``, all of which are searched in that index, so the corpus is scanned
    once and neither shuffled nor rewritten. Only a benchmark larger than ``BYTES_PER_PASS`` needs extra passes,
    whose matches are materialized and joined back. None of these sizes affects the result.

    ``text`` is replaced by the remaining text. Output columns: ``n_words``; ``n_hit``, the number of words removed;
    ``hit_spans``, the merged word ranges as zero-based, end-exclusive ``(start, end)``; and ``items``, the distinct
    ids of the matched items, as sorted strings.

    Null and empty texts have no words, in both documents and items. Matches of an item with a null id are removed,
    but the item is not listed. A document larger than a shard gets its own shard. Rows are processed independently
    of each other and of their ids, so duplicate rows get the same result. Other columns pass through unless they
    share a name with an output column, and either input may be empty.
    """
    output_columns = {
        "n_words": col("found.n_words"),
        "n_hit": col("found.n_removed"),
        "hit_spans": col("spans"),
        "items": sort_array(array_compact("items")),
    }
    rows = _search_all_shards(docs, benchmark, width, shard_bytes, block_bytes)
    return restore_columns(
        rows.withColumn("text", coalesce("found.rest", "text")), docs, output_columns
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Keep only the rows in which :func:`decontaminate` finds no match, preserving the input columns."""
    rows = _search_all_shards(docs, benchmark, width, SHARD_BYTES, BLOCK_BYTES)
    return restore_columns(rows.where("found.n_removed = 0"), docs, {})


def _search_all_shards(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    if min(width, shard_bytes, block_bytes) < 1:
        raise ValueError("the window, shard and block sizes must be positive")
    match_cols = {
        "spans": "array<struct<start: bigint, end: bigint>>",
        "items": "array<string>",
    }
    rows = to_keyed_rows(docs).withColumns(
        {name: array().cast(dtype) for name, dtype in match_cols.items()}
    )
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)

    def search_blocks(rows: DataFrame, block_ids: Sequence[int]) -> DataFrame:
        block_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        blocks = [
            _NgramIndex(items.where(block_col == block_id).toArrow(), width)
            for block_id in block_ids
        ]
        search_udf = make_text_udf(partial(_search, blocks), _MATCH_SCHEMA, shard_bytes)
        return rows.withColumn("found", search_udf("text", "spans")).withColumns(
            {"spans": col("found.spans"), "items": array_union("items", "found.items")}
        )

    *earlier_batches, last_batch = batched(
        range(n_blocks), max(BYTES_PER_PASS // block_bytes, 1)
    )
    if earlier_batches:
        passes = (
            search_blocks(rows, block_ids).where("found.n_removed > 0")
            for block_ids in earlier_batches
        )
        hits = union_by_name(
            stored(df.select("version", *match_cols).distinct()) for df in passes
        )
        merged = hits.groupBy("version").agg(
            *(flatten(collect_list(name)).alias(f"{name}_") for name in match_cols)
        )
        rows = rows.join(stored(merged), "version", "left")
        rows = rows.withColumns(
            {name: coalesce(f"{name}_", name) for name in match_cols}
        )
    return search_blocks(rows, last_batch)


class _NgramIndex:
    """An inverted index from distinct n-grams, stored as ranges of ``symbols``, to the benchmark items containing them.

    N-grams are sorted by their words from last to first, which orders them like the leaves of a trie.
    """

    def __init__(self, items: pa.Table, width: int):
        words = TokenizedTexts(items["text"].combine_chunks(), ALPHANUMERIC)
        self.item_ids = items["item_id"].combine_chunks()
        self.symbols, self.vocabulary = words.encode()
        lengths = np.minimum(words.counts, width)
        item_indices, starts = expand_ranges(
            words.bounds[:-1], (words.counts - lengths + 1) * (lengths > 0)
        )
        stops = starts + lengths[item_indices]
        reversed_positions = (stops - offset for offset in range(1, width + 1))
        sort_keys = [
            np.where(pos >= starts, self.symbols[pos.clip(0)], -1)
            for pos in reversed_positions
        ]
        order = np.lexsort(sort_keys[::-1])
        self._first_holders = np.append(
            run_starts(*(symbols[order] for symbols in sort_keys)), len(order)
        )
        self._holders, unique_indices = (
            item_indices[order].astype(np.int32),
            order[self._first_holders[:-1]],
        )
        self.starts = starts[unique_indices].astype(np.int32)
        self.stops = stops[unique_indices].astype(np.int32)

    def items_by_text(
        self, texts: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (text index, n-gram id) matches to distinct (text index, item id) pairs."""
        texts, ngram_ids = _distinct_pairs(texts, ngram_ids)
        posting_starts = self._first_holders[ngram_ids]
        match_indices, positions = expand_ranges(
            posting_starts, self._first_holders[ngram_ids + 1] - posting_starts
        )
        texts, items = _distinct_pairs(texts[match_indices], self._holders[positions])
        return texts, self.item_ids.take(items)


def _search(
    blocks: Sequence[_NgramIndex], texts: pa.Array, earlier_spans: pa.Array
) -> dict[str, pa.Array]:
    """Index one shard, search it for the n-grams of all blocks, and merge the matches with spans from earlier passes."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    symbols, vocabulary = words.encode()
    # Terminate each text with a separator symbol so that matches cannot cross document boundaries.
    index = FMIndex(np.insert(symbols, words.bounds[1:], len(vocabulary)))

    def find_matches(
        block: _NgramIndex,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
        symbol_map = (
            pc.index_in(block.vocabulary, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        ngrams, positions = index.occurrences(
            symbol_map[block.symbols], block.starts, block.stops
        )
        hit_texts = (
            np.searchsorted(
                words.bounds + np.arange(len(words.bounds)), positions, "right"
            )
            - 1
        )
        starts = positions - hit_texts
        return (
            starts,
            starts + block.stops[ngrams] - block.starts[ngrams],
            *block.items_by_text(hit_texts, ngrams),
        )

    starts, stops, text_indices, item_ids = zip(*map(find_matches, blocks))
    n_spans, spans = unpack_list_array(earlier_spans)
    prev_starts, prev_stops = (
        pos + np.repeat(words.bounds[:-1], n_spans)
        for pos in fields(spans, "start", "end")
    )
    removal_result = words.cut(
        np.concatenate([*starts, prev_starts]), np.concatenate([*stops, prev_stops])
    )
    text_indices = np.concatenate(text_indices)
    ids_by_text = pa.concat_arrays(item_ids).take(np.argsort(text_indices))
    return removal_result | {
        "items": pack_list_array(
            np.bincount(text_indices, minlength=len(texts)), ids_by_text
        )
    }


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first * 2**32 + second), 2**32)
