"""Tests for operations on trees with thousands of nodes."""

import heapq

import numpy as np

from reelcast.models.trees import LEAF, Node, Tree


def make_full_tree(depth: int) -> Tree:
    internal_nodes = [
        Node(i % 7, i / 2, 2 * i + 1, n_rows=i) for i in range(2**depth - 1)
    ]
    return Tree.of([*internal_nodes, *[Node()] * 2**depth])


def test_tree_is_truncated_without_creating_node_objects(monkeypatch):
    monkeypatch.delattr(Tree, "nodes")
    for depth in (0, 3, 10, 12):
        truncated = make_full_tree(10).cut_at(depth)
        expected = make_full_tree(min(depth, 10))
        for name in Node._fields:
            np.testing.assert_array_equal(
                getattr(truncated, name), getattr(expected, name), strict=True
            )


def test_pruning_queues_only_positive_gain_splits_and_expands_best_first(monkeypatch):
    queued, original_push = [], heapq.heappush
    monkeypatch.setattr(
        heapq,
        "heappush",
        lambda heap, entry: queued.append(entry) or original_push(heap, entry),
    )
    full_tree = make_full_tree(8)
    is_leaf = full_tree.left == LEAF
    sums = np.random.default_rng(0).normal(size=len(is_leaf)) * is_leaf
    # The last 16 leaves have the same value, so the splits between them have zero gain.
    sums[-16:] = 1
    tree, node_mapping = full_tree.settled(is_leaf, sums, None)
    assert tree.n_leaves == 256 - 15 > len(queued)
    assert (
        np.array_equal(tree.value[node_mapping[is_leaf]], sums[is_leaf])
        and tree.n_rows[0] == 256
    )
    for node in np.flatnonzero(tree.left != LEAF):
        existing = slice(tree.left[node])
        assert (
            tree.gain[node]
            == tree.gain[existing][tree.left[existing] >= tree.left[node]].max()
        )
