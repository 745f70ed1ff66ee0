import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelcast.llm import jaccard_join
from reelcast.llm.components import connected_components
from reelcast.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
)
from reelcast.llm.set_kernels import (
    Sets,
    Signatures,
    cluster_by_pivot,
    link_block,
    find_size_compatible_pairs,
)
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal
from tests.llm import brute_force, corpora


def make_near_duplicate_corpus(seed: int) -> dict[int, str | None]:
    """Generate near-duplicates at varied edit distances, revision chains, templated and small-vocabulary texts."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies in ((8, 6), (30, 25), (90, 90), (400, 12), (30_000, 2)):
        base = corpora.prose(rng, n_words)
        texts += [
            corpora.apply_random_edits(rng, base, rng.randint(0, 4))
            for _ in range(n_copies)
        ]
    version = corpora.prose(rng, 70)
    template = corpora.prose(rng, 60)
    for _ in range(30):
        texts.append(version := corpora.apply_random_edits(rng, version, 1))
        texts.append(template + corpora.prose(rng, rng.randint(0, 25)))
        texts.append(template[rng.randint(0, 20) : rng.randint(40, 60)])
        texts.append(rng.choices(["a", "B", "b"], k=rng.randint(1, 90)))
        texts.append(corpora.prose(rng, 40))
    return corpora.assign_random_ids(
        rng, [*map(" ".join, texts), *corpora.EDGE_CASE_TEXTS]
    )


def test_matches_brute_force(spark):
    texts = make_near_duplicate_corpus(1)
    assert_rows_equal(
        jaccard_components(corpora.documents(spark, texts)),
        brute_force.cluster_by_jaccard(texts),
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_finds_all_links_with_small_blocks_and_segments(spark):
    texts = make_near_duplicate_corpus(2)
    settings = JoinSettings(
        shingle_words=3, threshold=0.7, block_sets=16, segment_entries=3
    )
    result_df = jaccard_components(corpora.documents(spark, texts), settings)
    assert_rows_equal(
        result_df, brute_force.cluster_by_jaccard(texts, Fraction(7, 10), width=3)
    )


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def assert_no_comparisons(batches, threshold):
        assert not any(len(batch) for batch in batches)
        yield from ()

    monkeypatch.setattr(jaccard_join, "_compare", assert_no_comparisons)
    base = " ".join(corpora.prose(random.Random(3), 100))
    result_df = jaccard_components(
        corpora.documents(
            spark, {doc_id: f"{base} page{doc_id}" for doc_id in range(3000)}
        )
    )
    assert_rows_equal(result_df.drop("doc_id").distinct(), [(97, 0, 2999)])


def test_prunes_most_candidate_pairs_for_boilerplate_documents(spark, monkeypatch):
    def count_and_verify(blocks, pairs, settings, verify=jaccard_join._verify):
        n_sets = dict(blocks.groupBy("family").agg(F.sum(F.size("sets"))).collect())
        comparison_counts.extend(
            n_sets[family] * n_sets[partner] for family, partner in pairs.collect()
        )
        return verify(blocks, pairs, settings)

    rng, comparison_counts = random.Random(6), []
    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    boilerplate = [" ".join(corpora.prose(rng, 25)) for _ in range(40)]
    docs = [rng.sample(boilerplate, 6) for _ in range(960)]
    docs += [rng.sample(doc, 6) for doc in docs[:20]] + [
        [*doc[:5], rng.choice(boilerplate)] for doc in docs[10:30]
    ]
    texts = dict(enumerate(map(" ".join, docs)))
    expected = brute_force.cluster_by_jaccard(texts)
    assert_rows_equal(jaccard_components(corpora.documents(spark, texts)), expected)
    assert (
        20
        <= sum(row[-1] for row in expected) / 2
        <= sum(comparison_counts)
        < 0.005 * 1000 * 999 / 2
    )


def test_mixed_length_signatures_keep_all_linked_clusters_and_prune_most_others():
    rng = random.Random(7)
    threshold = Fraction(3, 4)
    clusters = []
    tokens = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    for _ in range(60):
        start, size = rng.choice([0, 3, 30, 100]), rng.choice(
            [40, 44, 80, 90, 100, 160, 180]
        )
        sets = [
            set(rng.sample(tokens[start : start + size], size - rng.randint(0, 4)))
            for _ in range(3)
        ]
        sizes = np.array(list(map(len, sets)))
        flat_tokens = np.array([token for token_set in sets for token in token_set])
        block = Sets(
            np.arange(3), np.ones(3), sizes, np.repeat(range(3), sizes), flat_tokens
        )
        for members, pivot in cluster_by_pivot(block, threshold):
            clusters.append(
                (
                    [sets[member] for member in members],
                    *block.signature(members, pivot, threshold),
                )
            )
    members, signatures, slacks = zip(*clusters)
    left, right = np.triu_indices(len(clusters), 1)
    is_candidate = (
        Signatures(pa.array(signatures)).distances(left, right)
        <= np.add.outer(slacks, slacks)[left, right]
    )
    pairs = (product(members[i], members[j]) for i, j in zip(left, right))
    is_linked = np.array(
        [
            any(len(a & b) >= threshold * len(a | b) for a, b in set_pairs)
            for set_pairs in pairs
        ]
    )
    assert len(set(map(len, signatures))) > 2 and is_linked.sum() > 100
    assert is_candidate[is_linked].all() and is_candidate[~is_linked].mean() < 0.5


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    base_text = "a b c d e f g"
    similar_text = "A b c d e f g h"
    distinct_text = "a b c d e f g y z"
    rows = [
        (9, base_text, None, None),
        (4, similar_text),
        (4, similar_text),
        (None, base_text),
        (6, distinct_text),
        (7, None),
        (7, None),
        (None, "q"),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.table(spark, rows), "component_id", "size"
    )
    expected = [
        (9, 3, 4, 3),
        (4, 4, 4, 3),
        (4, 4, 4, 3),
        (None, 3, 4, 3),
        (6, 5, 6, 0),
        (7, 0, 7, 0),
        (7, 0, 7, 0),
    ]
    assert_rows_equal(jaccard_components(docs), [*expected, (None, 1, None, 0)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(4, similar_text), (6, distinct_text), (7, None), (None, "q")],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(corpora.table(spark, [])).collect() == []


def test_size_compatible_pairs_match_brute_force_position_filter():
    list_ids, sizes, max_sizes = np.random.default_rng(0).integers(
        [[0], [1], [0]], [[6], [12], [14]], (3, 300)
    )
    actual = [
        tuple(sorted(pair))
        for batch in find_size_compatible_pairs(list_ids, sizes, max_sizes)
        for pair in zip(*batch)
    ]
    expected = [
        (left, right)
        for left, right in combinations(range(300), 2)
        if list_ids[left] == list_ids[right]
        and sizes[left] <= max_sizes[right]
        and sizes[right] <= max_sizes[left]
    ]
    assert sorted(actual) == expected


def test_pivot_based_link_counts_match_direct_intersections():
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(40), 35)) | set(rng.sample(range(40, 50), 2))
        for _ in range(30)
    ]

    def make_block(nodes):
        sizes = np.array([len(sets[node]) for node in nodes])
        tokens = np.array([token for node in nodes for token in sets[node]])
        return Sets(
            np.array(nodes),
            np.ones(len(nodes), int),
            sizes,
            np.repeat(np.arange(len(nodes)), sizes),
            tokens,
        )

    nodes, link_counts, _ = link_block(
        make_block(range(10)), make_block(range(30)), Fraction(3, 4)
    )
    candidates = ((a, b) for a, b in combinations(range(30), 2) if a < 10)
    pairs = [
        (a, b)
        for a, b in candidates
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert 0 < len(pairs) < 200
    assert np.array_equal(
        np.bincount(nodes, link_counts, 30), np.bincount(np.ravel(pairs), minlength=30)
    )


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
        (100, 500),
    ]
    expected = [
        *((node, 0) for node in chain),
        *((node, 100) for node in (*range(100, 200), 500)),
    ]
    assert_rows_equal(
        connected_components(small_frame(spark, edges, "node bigint, other bigint")),
        expected,
    )
