import random

import numpy as np
import pytest

from reelcast.llm import decontamination
from reelcast.llm.arrays import lengths_to_offsets
from reelcast.llm.decontamination import decontaminate, drop_contaminated
from reelcast.llm.fm_index import FMIndex
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm import brute_force, corpora


def benchmark(spark, items):
    return small_frame(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    ("length", "n_symbols", "sample_rate"),
    [(0, 1, 4), (63, 1, 4), (500, 3, 1), (3000, 70, 16)],
)
def test_fm_index_finds_all_occurrences(length, n_symbols, sample_rate):
    rng = np.random.default_rng(length)
    sequence = 2 * rng.integers(n_symbols, size=length)
    phrases = [
        rng.integers(-1, 2 * n_symbols + 2, size=rng.integers(1, 3)) for _ in range(60)
    ]
    phrases += [
        sequence[start : start + rng.integers(1, 9)] for start in range(0, length, 31)
    ]
    offsets = lengths_to_offsets([len(phrase) for phrase in phrases])
    actual = FMIndex(sequence, sample_rate).occurrences(
        np.concatenate(phrases), offsets[:-1], offsets[1:]
    )
    expected = [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(map(tuple, phrases))
        for start, window in enumerate(
            brute_force.sliding_windows(sequence.tolist(), len(phrase))
        )
        if window == phrase
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 700, "block_bytes": 300}])
def test_matches_brute_force_across_shards_blocks_and_passes(spark, sizes, monkeypatch):
    monkeypatch.setattr(decontamination, "BYTES_PER_PASS", 900)
    rng = random.Random(1)
    passages = [corpora.prose(rng, n_words) for n_words in (3, 9, 10, 11, *[30] * 9)]
    items = dict(
        enumerate(
            [
                *map(" ".join, passages),
                " ".join(passages[5]),
                None,
                "...",
                "É, é",
                "ha " * 12,
            ]
        )
    )
    texts = []
    for _ in range(120):
        first, second = (
            corpora.apply_random_edits(rng, passage, rng.randint(0, 1))
            for passage in rng.sample(passages, 2)
        )
        benchmark_words = first + second
        words = (
            corpora.prose(rng, rng.randint(0, 9))
            + benchmark_words[rng.randint(0, 25) :]
        )
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice([" ", ",\n", "_"])
                for word in words
            )
        )
    passage_halves = [" ".join(passages[2][:5]), " ".join(passages[2][5:])]
    long_text = "ha " * 50_000 + " ".join(corpora.prose(rng, 50_000))
    texts = dict(
        enumerate([*texts, *passage_halves * 5, *corpora.EDGE_CASE_TEXTS, long_text])
    )

    expected = brute_force.find_benchmark_matches(texts, items)
    actual = decontaminate(
        corpora.documents(spark, texts), benchmark(spark, items.items()), **sizes
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        words, (hit_positions, item_ids) = (
            brute_force.normalized_words(texts[row.doc_id]),
            expected[row.doc_id],
        )
        assert (row.n_words, row.n_hit, row.items) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert row.hit_spans == brute_force.positions_to_ranges(hit_positions)
        assert brute_force.normalized_words(row.text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert hit_positions or row.text == texts[row.doc_id]


def test_multi_block_benchmark_scans_corpus_once_without_materializing(
    spark, monkeypatch
):
    monkeypatch.delattr(decontamination, "stored")
    items = benchmark(
        spark, [(item_id, f"question {item_id} of many") for item_id in range(8)]
    )
    docs = corpora.documents(spark, {1: "question 2 of many question 7 of many!"})
    result_df = decontaminate(docs, items, block_bytes=40)
    assert get_query_plan(result_df, "simple").count("ArrowEvalPython") == 1
    assert_rows_equal(
        result_df.select("text", "hit_spans", "items"), [("!", [(0, 8)], ["2", "7"])]
    )


def test_handles_null_and_duplicate_ids_in_both_tables(spark):
    rows = [
        (1, "So: Big Cat!", None, None),
        (1, "So: Big Cat!"),
        (None, "a red dog"),
        (2, None),
        (2, "big dog"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "items", "spans"
    )
    items = benchmark(
        spark,
        [(10, "big cat"), (10, "big cat"), (10, "cat"), (9, "CAT"), (None, "red dog")],
    )
    result_df = decontaminate(docs, items)
    expected = [(1, "So: !", ["10", "9"])] * 2 + [
        (None, "a ", []),
        (2, None, []),
        (2, "big dog", []),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "items"), expected)
    corpora.assert_conflicting_columns_preserved(result_df.collect())
    assert_rows_equal(
        drop_contaminated(docs, items), docs.where("doc_id = 2").collect()
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(corpora.table(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = decontaminate(
        corpora.documents(spark, {1: "a b", 2: None}), benchmark(spark, [])
    )
    assert_rows_equal(
        result_df.select("text", "n_words", "n_hit"), [("a b", 2, 0), (None, 0, 0)]
    )
