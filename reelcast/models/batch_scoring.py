"""Score boosters on Arrow batches, with results identical to the column expressions of :class:`Forest`.

A column expression is interpreted for every row, tree and level, and embeds all nodes in the query plan. Here each
distinct split condition is evaluated once per batch and shared across trees, and large models are broadcast.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import TYPE_CHECKING

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from reelcast.concurrency import batched
from reelcast.models.batches import map_to_arrays
from reelcast.models.blocks import Block
from reelcast.models.row_sets import ALL_ROWS_MASK, to_set_indices
from reelcast.models.sparse_rows import Entries
from reelcast.models.trees import LEAF, Forest, Tree

if TYPE_CHECKING:
    from reelcast.models.booster import Booster

# Traverse trees in groups of about this many nodes so that their row bitmaps fit in the CPU cache.
_NODES_PER_GROUP = 1024


def with_predictions(rows: DataFrame, boosters: Mapping[str, "Booster"]) -> DataFrame:
    """Add a prediction column for each booster, named by its key, in one pass and without a shuffle."""
    split_ids: dict[tuple[int, float], int] = {}
    groups = [
        _build_tree_groups(booster.with_mean_as_tree(), split_ids)
        for booster in boosters.values()
    ]
    feature_indices = np.array([feature for feature, _ in split_ids], int)
    thresholds = np.array([threshold for _, threshold in split_ids])

    def predict_batch(features: Entries) -> np.ndarray:
        right_masks = _sent_right(features, feature_indices, thresholds)
        scores = np.zeros((len(groups), features.n_rows))
        for booster_scores, booster_groups in zip(scores, groups):
            for group in booster_groups:
                for leaf_values, leaf_indices in zip(
                    group.values, _leaves(group, right_masks, features.n_rows)
                ):
                    booster_scores += leaf_values.take(leaf_indices)
        return scores.T

    scored_df = rows.withColumn(
        "_scores", map_to_arrays(unwrap_udt("features"), predict_batch)
    )
    return scored_df.withColumns(
        {name: col("_scores")[i] for i, name in enumerate(boosters)}
    ).drop("_scores")


def _build_tree_groups(
    trees: Sequence[Tree], split_ids: dict[tuple[int, float], int]
) -> list[Block]:
    group_size = max(_NODES_PER_GROUP // max(len(tree.left) for tree in trees), 1)
    return [
        _build_tree_group(group_trees, split_ids)
        for group_trees in batched(trees, group_size)
    ]


def _build_tree_group(
    trees: Sequence[Tree], split_ids: dict[tuple[int, float], int]
) -> Block:
    """Flatten trees into consecutively indexed nodes, adding new (feature, threshold) pairs to ``split_ids``."""
    roots = np.array(Forest(trees).roots, np.int32)
    left, node_split_ids = np.full((2, roots[-1] + len(trees[-1].left)), LEAF, np.int32)
    # Pad smaller trees with a sentinel node that no row reaches.
    leaves = np.full(
        (max(tree.n_leaves for tree in trees), len(trees)), len(left), np.int32
    )
    values = np.zeros(leaves.T.shape)
    for i, (root, tree) in enumerate(zip(roots, trees)):
        internal_nodes = np.flatnonzero(tree.left != LEAF)
        leaf_nodes = np.flatnonzero(tree.left == LEAF)
        splits = zip(
            tree.feature[internal_nodes].tolist(),
            tree.threshold[internal_nodes].tolist(),
        )
        left[root + internal_nodes] = root + tree.left[internal_nodes]
        node_split_ids[root + internal_nodes] = [
            split_ids.setdefault(split, len(split_ids)) for split in splits
        ]
        leaves[: len(leaf_nodes), i], values[i, : len(leaf_nodes)] = (
            root + leaf_nodes,
            tree.value[leaf_nodes],
        )
    return Block(
        roots=roots, left=left, test=node_split_ids, leaves=leaves, values=values
    )


def _sent_right(
    features: Entries, feature_indices: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a bitmap per split of the rows that take the right branch. Only one feature is densified at a time."""
    right_masks = np.empty((len(feature_indices), -(-features.n_rows // 8)), np.uint8)
    split_order = feature_indices.argsort()
    entry_order = features.slots.argsort()
    used_features, split_starts = np.unique(
        feature_indices[split_order], return_index=True
    )
    entry_bounds = features.slots[entry_order].searchsorted(
        [used_features, used_features + 1]
    )
    for (first, last), start, end in zip(
        pairwise([*split_starts, len(split_order)]), *entry_bounds
    ):
        dense_values = np.zeros(features.n_rows)
        entry_indices = entry_order[start:end]
        dense_values[features.rows[entry_indices]] = features.amounts[entry_indices]
        right_masks[split_order[first:last]] = ~np.packbits(
            dense_values <= thresholds[split_order[first:last], None], axis=1
        )
    return right_masks


def _leaves(group: Block, right_masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Return each row's leaf index for every tree in the group. Leaves are numbered within each tree."""
    node_masks = np.empty((len(group.left) + 1, right_masks.shape[1]), np.uint8)
    frontier = group.roots
    node_masks[frontier], node_masks[-1] = ALL_ROWS_MASK, 0
    while len(frontier := frontier[group.left[frontier] != LEAF]):
        parent_masks = node_masks[frontier]
        left = group.left[frontier]
        right_child_masks = parent_masks & right_masks[group.test[frontier]]
        node_masks[left], node_masks[left + 1] = (
            parent_masks ^ right_child_masks,
            right_child_masks,
        )
        frontier = np.append(left, left + 1)
    return to_set_indices(node_masks[group.leaves], n_rows)
