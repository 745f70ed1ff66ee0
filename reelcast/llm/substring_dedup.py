"""Remove long passages that also occur in an earlier document, using seed-and-extend matching.

Each window of the minimum length selects an *anchor*: its n-gram with the smallest hash (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical windows select the same anchor at the same offset, so no
duplicate is missed. Adjacent windows usually share an anchor. Together they form a *seed*, and the hash of
the words they cover is stored in ``stretch``.

Each seed is joined to its *origin*, the earliest seed with the same anchor, and the match is extended in both
directions within the seed. One match per seed keeps the join linear, however many documents share a passage.
The few windows that extend past the match may still occur in a third document, so they are compared by hash.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, min_by, struct

from reelcast.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    expand_ranges,
    fields,
    pack_list_array,
    slice_by_cost,
    run_starts,
    unpack_list_array,
)
from reelcast.llm.fetching import join_texts
from reelcast.llm.rows import ROW_KEY, to_keyed_rows, restore_columns
from reelcast.llm.steps import stored
from reelcast.llm.words import (
    REMOVAL_FIELDS,
    VERBATIM,
    TokenizedTexts,
    chunk_batches,
    make_text_udf,
)

Batches = Iterator[pa.RecordBatch]

# ``start`` is a word offset within the document, and ``offset`` is the anchor's position relative to ``start``.
_LOCATION_FIELDS = "doc bigint, version bigint, anchor bigint, start bigint"
_SEED_SCHEMA = f"{_LOCATION_FIELDS}, offset bigint, length bigint, stretch bigint"
_SEED_WORDS_SCHEMA = f"{_LOCATION_FIELDS}, offset bigint, later boolean, alike boolean, words array<bigint>"
_EXTENSION_SCHEMA = f"{_LOCATION_FIELDS}, end bigint, window bigint"

_WORDS_PER_BATCH = 2**20


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, anchor_words: int = 16
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are compared verbatim, always against the original input. ``anchor_words`` affects only
    performance: shorter anchors produce fewer seeds but more false-positive candidates.

    ``text`` is replaced by the remaining text, with whitespace preserved. Adds ``n_words``, ``n_removed`` and
    ``repeats``, the maximal removed word ranges as zero-based, end-exclusive ``(start, end)``.

    Null texts and texts shorter than ``min_words`` are unchanged. Duplicates within a document or between rows
    with the same id are kept. Null ids sort last. Texts are never truncated, other columns pass through unless
    they share a name with an output column, and empty input gives empty output.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    rows = to_keyed_rows(docs)
    texts = rows.select(*ROW_KEY, "text")
    seeds = stored(
        texts.mapInArrow(
            partial(_winnow, min_words=min_words, anchor_words=anchor_words),
            _SEED_SCHEMA,
        )
    )
    matches = _match_origins(seeds)

    # A seed with the same hash as its origin matches in full, so its words do not need to be fetched.
    full_spans = matches.where("alike AND later").selectExpr(
        *ROW_KEY, "start", "start + length AS end"
    )
    partial_spans = _extend_matches(
        texts, matches.where("NOT alike OR (varied AND NOT later)"), min_words
    )
    spans = (
        full_spans.unionByName(partial_spans)
        .groupBy(ROW_KEY)
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )

    deduped = rows.join(stored(spans), ROW_KEY, "left").withColumn(
        "cut", make_text_udf(_remove_spans, REMOVAL_FIELDS)("text", "spans")
    )
    deduped = stored(
        deduped.selectExpr(
            "row",
            "coalesce(cut.rest, text) AS text",
            "cut.n_words",
            "cut.n_removed",
            "cut.spans",
        )
    )
    result_cols = {
        "n_words": col("n_words"),
        "n_removed": col("n_removed"),
        "repeats": col("spans"),
    }
    return restore_columns(deduped, docs, result_cols)


def _match_origins(seeds: DataFrame) -> DataFrame:
    """Return the seeds whose anchor occurs in multiple documents, with flags comparing each to its origin.

    ``later``: the seed's document comes after the origin's. ``alike``: its hash equals the origin's. ``varied``:
    the anchor's seeds do not all have the same hash.
    """
    origins = seeds.groupBy("anchor").agg(
        F.min("doc").alias("origin"),
        F.max("doc").alias("last"),
        min_by("stretch", "doc").alias("origin_stretch"),
        (F.min("stretch") != F.max("stretch")).alias("varied"),
    )
    matches = seeds.join(stored(origins.where("origin < last").drop("last")), "anchor")
    flags = ("doc > origin AS later", "stretch = origin_stretch AS alike", "varied")
    return stored(
        matches.selectExpr(*ROW_KEY, "anchor", "start", "offset", "length", *flags)
    )


def _extend_matches(texts: DataFrame, seeds: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate spans within seeds that differ from their origin. ``seeds`` must include those origins."""
    seed_list = collect_list(
        struct("anchor", "start", "offset", "length", "later", "alike")
    ).alias("seeds")
    seed_words = stored(
        join_texts(stored(seeds.groupBy(ROW_KEY).agg(seed_list)), texts).mapInArrow(
            _emit_seed_word_hashes, _SEED_WORDS_SCHEMA
        )
    )
    origins = seed_words.where("alike").selectExpr(
        "anchor", "offset AS origin_offset", "words AS origin_words"
    )
    pairs = seed_words.where("NOT alike").join(
        stored(origins.dropDuplicates(["anchor"])), "anchor"
    )
    extended = stored(
        pairs.mapInArrow(partial(_extend_seeds, min_words=min_words), _EXTENSION_SCHEMA)
    )

    unmatched = extended.where("window IS NOT NULL")
    doc_ranges = unmatched.groupBy("anchor", "window").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    duplicates = unmatched.join(
        stored(doc_ranges.where("first < last")), ["anchor", "window"]
    ).where("doc > first")
    span_cols = [*ROW_KEY, "start", "end"]
    return (
        extended.where("window IS NULL")
        .select(span_cols)
        .unionByName(duplicates.select(span_cols))
    )


def _winnow(batches: Batches, min_words: int, anchor_words: int) -> Batches:
    for batch in chunk_batches(batches):
        words = TokenizedTexts(batch["text"], VERBATIM)
        text_ids, window_starts = expand_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if not len(window_starts):
            continue
        hasher = RangeHasher(words.hashes())
        positions = np.arange(words.bounds[-1] - anchor_words + 1)
        ngram_hashes = hasher(positions, positions + anchor_words)
        window_anchors = _sliding_argmin(ngram_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        first_windows = run_starts(window_anchors)
        text_ids, starts, anchors = (
            text_ids[first_windows],
            window_starts[first_windows],
            window_anchors[first_windows],
        )
        lengths = np.diff(first_windows, append=len(window_starts)) + min_words - 1
        yield pa.record_batch(
            {name: batch[name].take(text_ids) for name in ROW_KEY}
            | {
                "anchor": ngram_hashes[anchors],
                "start": starts - words.bounds[text_ids],
                "offset": anchors - starts,
            }
            | {"length": lengths, "stretch": hasher(starts, starts + lengths)}
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes))
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return minima & 0xFFFFFFFF


def _emit_seed_word_hashes(batches: Batches) -> Batches:
    """Yield one row per requested seed in each document, with the hashes of the words it covers."""
    for batch in chunk_batches(batches):
        words = TokenizedTexts(batch["text"], VERBATIM)
        hashes = words.hashes()
        n_seeds, seeds = unpack_list_array(batch["seeds"])
        text_ids = np.repeat(np.arange(len(batch)), n_seeds)
        starts, lengths = fields(seeds, "start", "length")
        for chunk in slice_by_cost(lengths, _WORDS_PER_BATCH):
            _, positions = expand_ranges(
                words.bounds[text_ids[chunk]] + starts[chunk], lengths[chunk]
            )
            yield pa.record_batch(
                {name: batch[name].take(text_ids[chunk]) for name in ROW_KEY}
                | {
                    name: seeds.field(name)[chunk]
                    for name in ("anchor", "start", "offset", "later", "alike")
                }
                | {"words": pack_list_array(lengths[chunk], hashes[positions])}
            )


def _extend_seeds(batches: Batches, min_words: int) -> Batches:
    """Extend each seed's match with its origin in both directions from the anchor.

    Yields matches of at least ``min_words`` words in later documents with a null ``window``, and windows that
    extend past their seed's match with their hash in ``window``.
    """
    for batch in batches:
        (lengths, words), (origin_lengths, origin_words) = unpack_list_array(
            batch["words"]
        ), unpack_list_array(batch["origin_words"])
        words = words.to_numpy()
        origin_words = origin_words.to_numpy()
        starts, offsets, origin_offsets, is_later = fields(
            batch, "start", "offset", "origin_offset", "later"
        )
        list_offsets = lengths_to_offsets(lengths)[:-1]

        seed_ids, positions = expand_ranges(np.zeros_like(lengths), lengths)
        origin_positions = positions + (origin_offsets - offsets)[seed_ids]
        is_match = (origin_positions >= 0) & (
            origin_positions < origin_lengths[seed_ids]
        )
        is_match &= words == origin_words.take(
            lengths_to_offsets(origin_lengths)[seed_ids] + origin_positions, mode="clip"
        )
        before_anchor = positions < offsets[seed_ids]
        match_starts = np.maximum.reduceat(
            np.where(~is_match & before_anchor, positions + 1, 0), list_offsets
        )
        match_ends = np.minimum.reduceat(
            np.where(~is_match & ~before_anchor, positions, lengths[seed_ids]),
            list_offsets,
        )

        matched = np.flatnonzero(is_later & (match_ends - match_starts >= min_words))
        yield _build_extension_batch(
            batch,
            matched,
            (starts + match_starts)[matched],
            (starts + match_ends)[matched],
            pa.nulls(len(matched), pa.int64()),
        )

        ends = positions + min_words
        unmatched = np.flatnonzero(
            (ends <= lengths[seed_ids])
            & ((positions < match_starts[seed_ids]) | (ends > match_ends[seed_ids]))
        )
        window_starts = starts[seed_ids[unmatched]] + positions[unmatched]
        yield _build_extension_batch(
            batch,
            seed_ids[unmatched],
            window_starts,
            window_starts + min_words,
            RangeHasher(words)(unmatched, unmatched + min_words),
        )


def _build_extension_batch(
    batch: pa.RecordBatch,
    seed_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    window_hashes: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    key_cols = {name: batch[name].take(seed_ids) for name in (*ROW_KEY, "anchor")}
    return pa.record_batch(
        key_cols | {"start": starts, "end": ends, "window": window_hashes}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, pa.Array]:
    words = TokenizedTexts(texts, VERBATIM)
    n_spans, spans = unpack_list_array(spans)
    return words.cut(
        *(
            offsets + np.repeat(words.bounds[:-1], n_spans)
            for offsets in fields(spans, "start", "end")
        )
    )
