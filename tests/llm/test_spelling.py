"""All misspellings in these tests are intentional."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from reelcast.llm import steps
from reelcast.llm.pivotal_join import candidates, with_pivots
from reelcast.llm.spelling import SpellingRules, group_spellings, word_occurrences
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm import brute_force, corpora


def make_indexed_words_df(spark, words):
    return small_frame(spark, enumerate(words), "number bigint, word string")


@pytest.mark.usefixtures("without_broadcasts")
def test_matches_brute_force_with_repeated_and_tied_bigrams(spark):
    rng = random.Random(1)
    alphabets = ["a", "ab", "ab", "abc", "aé😀z", "abcdefgh"]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(3, 11)))
        for _ in range(1500)
    ]
    for word in words[:700]:
        pos = rng.randint(0, len(word))
        words.append(
            word[:pos]
            + rng.choice(["", "a", "q", "😀"])
            + word[pos + rng.randint(0, 1) :]
        )
    counts = {word: rng.choice([1, 2, 2, 4, 8, 16, 32]) for word in words}
    occurrences_df = small_frame(
        spark, zip([None, *Counter(counts).elements()]), "word string"
    ).repartition(3)
    expected = brute_force.group_spelling_variants(
        counts, min_length=4, min_count=2, dominance=2
    )
    assert_rows_equal(group_spellings(occurrences_df, SpellingRules(4, 2, 2)), expected)
    assert sum(root not in (word, form) for word, form, root, *_ in expected) > 20


def test_pivots_are_min_weight_disjoint_pair_of_three_rarest_bigrams(spark):
    rng = random.Random(2)
    words = sorted(
        {"".join(rng.choices("aaabbcd", k=rng.randint(4, 9))) for _ in range(300)}
    )
    weights = Counter(
        gram
        for word in words
        for gram in {word[pos : pos + 2] for pos in range(len(word) - 1)}
    )
    for row in with_pivots(make_indexed_words_df(spark, words)).collect():
        grams = [row.word[pos : pos + 2] for pos in range(len(row.word) - 1)]
        prefix = sorted(set(grams), key=lambda gram: (weights[gram], gram))[:3]
        positions = [pos for pos, gram in enumerate(grams) if gram in prefix]
        pair_weights = {
            (a, b): weights[grams[a]] + weights[grams[b]]
            for a, b in combinations(positions, 2)
            if b - a >= 2
        }
        assert [gram.gram for gram in row.prefix] == prefix
        assert pair_weights[
            row.pivots.before, len(grams) - 1 - row.pivots.after
        ] == min(pair_weights.values())


def test_candidate_count_is_bounded_for_words_from_small_syllable_set(spark):
    words = sorted(
        {word for word in corpora.prose(random.Random(3), 60_000) if len(word) >= 6}
    )
    assert len(words) > 10_000 and candidates(
        with_pivots(make_indexed_words_df(spark, words))
    ).count() < 30 * len(words)


def test_handles_variant_chains_ties_thresholds_and_edge_case_rows(spark):
    long_word = "ab" * 100_000
    counts = {
        "Spelling": 125,
        "speling": 25,
        "spelin": 5,
        "sepling": 5,
        "spellinq": 26,
        "spellung": 4,
        "spell": 99,
    }
    counts |= {
        "tasted": 30,
        "tested": 30,
        "tisted": 6,
        "ÉCLAIR": 25,
        "éclair": 5,
        long_word: 5,
        long_word + "c": 5,
    }
    rows = [
        (None, f"{word}-7", None, None) for word, n in counts.items() for _ in range(n)
    ]
    docs_df = corpora.table(spark, [*rows, *enumerate(corpora.EDGE_CASE_TEXTS)])
    expected = [
        ("spelling", None, "spelling", 125, 2, None),
        ("spellinq", None, "spellinq", 26, 1, None),
        ("speling", "spelling", "spelling", 25, 2, 125),
        ("spelin", "speling", "spelling", 5, 1, 25),
        ("sepling", None, "sepling", 5, 0, None),
        ("tasted", None, "tasted", 30, 2, None),
        ("tested", None, "tested", 30, 2, None),
        ("tisted", "tasted", "tasted", 6, 2, 30),
        ("Éclair", None, "Éclair", 25, 1, None),
        ("éclair", "Éclair", "Éclair", 5, 1, 25),
        *((word, None, word, 5, 1, None) for word in (long_word, long_word + "c")),
    ]
    assert_rows_equal(
        group_spellings(
            word_occurrences(
                corpora.with_conflicting_columns(docs_df, "word", "run", "n")
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(word_occurrences(corpora.table(spark, []))).collect() == []


def test_broadcasts_only_bigram_weights_even_for_small_input(spark, monkeypatch):
    plans, materialize = [], steps.materialize
    monkeypatch.setattr(
        steps,
        "materialize",
        lambda df: plans.append(get_query_plan(df, "simple")) or materialize(df),
    )
    groups_df = group_spellings(
        small_frame(spark, zip(["spelling"] * 25 + ["speling"] * 5), "word string")
    )
    assert re.findall(
        r"BroadcastHashJoin \[(\w+)",
        "".join([*plans, get_query_plan(groups_df, "simple")]),
    ) == ["gram"]
    assert_rows_equal(
        groups_df.select("word", "root"),
        [("spelling", "spelling"), ("speling", "spelling")],
    )
