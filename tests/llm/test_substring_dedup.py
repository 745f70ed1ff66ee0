import random

import pytest

from reelcast.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_rows_equal
from tests.llm import brute_force, corpora


def assert_matches_brute_force(spark, texts, min_words, anchor_words):
    expected = brute_force.find_duplicate_passages(texts, min_words)
    actual = remove_repeated_passages(
        corpora.documents(spark, texts), min_words, anchor_words
    ).collect()
    assert len(actual) == len(texts) and any(expected.values())
    for row in actual:
        words, removed = brute_force.words(texts[row.doc_id]), expected[row.doc_id]
        assert (row.n_words, row.n_removed, row.repeats) == (
            len(words),
            len(removed),
            brute_force.positions_to_ranges(removed),
        )
        assert brute_force.words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.text == texts[row.doc_id]


def test_matches_brute_force_on_shared_and_edited_passages(spark):
    rng = random.Random(1)
    passages = [corpora.prose(rng, n_words) for n_words in (49, 50, 51, 120, 300)]
    texts = []
    for _ in range(150):
        passage = corpora.apply_random_edits(
            rng, rng.choice(passages), rng.randint(0, 2)
        )
        # Add each variant back to the pool so that many duplicates match a variant rather than the original.
        passages.append(passage)
        texts.append(
            corpora.prose(rng, rng.randint(0, 30))
            + passage[rng.choice([0, 0, 20]) :]
            + corpora.prose(rng, 5)
        )
    long_passage = corpora.prose(rng, 60_000)
    texts += [
        long_passage,
        corpora.apply_random_edits(rng, long_passage, 300),
        ["la"] * 400,
        ["la"] * 70,
        ["la", "di"] * 60,
    ]
    assert_matches_brute_force(
        spark,
        corpora.assign_random_ids(
            rng, [*map(" ".join, texts), *corpora.EDGE_CASE_TEXTS]
        ),
        50,
        16,
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("anchor_words", [2, 12])
def test_matches_brute_force_when_most_anchors_are_shared(spark, anchor_words):
    rng = random.Random(anchor_words)
    texts = [
        rng.choice(" \n\t").join(rng.choices("aA", k=rng.randint(0, 60)))
        for _ in range(100)
    ]
    assert_matches_brute_force(
        spark, corpora.assign_random_ids(rng, texts), 12, anchor_words
    )


def test_skips_dedup_within_same_id_and_orders_null_ids_last(spark):
    rows = [
        (5, "a b c a b c", None, None),
        (5, "a b c a b c"),
        (5, "a b c d"),
        (None, "x\na b c d\ty"),
        (None, None),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "n_removed", "spans", "anchor"
    )
    deduped_df = remove_repeated_passages(docs_df, min_words=3, anchor_words=2)
    expected = [(*row[:2], 0) for row in rows[:3]] + [
        (None, "x\n\ty", 4),
        (None, None, 0),
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "n_removed"), expected)
    corpora.assert_conflicting_columns_preserved(deduped_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpora.table(spark, [])).collect() == []
