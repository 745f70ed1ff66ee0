"""Array-backed regression trees, and Spark column expressions that evaluate them with array lookups."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, explode, lit, transform

from reelcast.functions.vectors import let
from reelcast.operators.frames import constant

LEAF = -1

NODE_FIELDS = "feature int, threshold double, left int, value double, gain double, n_rows bigint, residual_sum double"


class Node(NamedTuple):
    """A row goes to ``left`` if its value in slot ``feature`` is at most ``threshold``, else to ``left + 1``.

    ``gain`` is the loss reduction from the split. ``n_rows`` and ``residual_sum`` describe the training rows that
    reached the node.
    """

    feature: int = LEAF
    threshold: float = 0.0
    left: int = LEAF
    value: float = 0.0
    gain: float = 0.0
    n_rows: int = 0
    residual_sum: float = 0.0


@dataclass(frozen=True, eq=False)
class Tree:
    """A regression tree stored as one array per :class:`Node` field, with parents before their children."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    n_rows: np.ndarray
    residual_sum: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[Sequence]) -> "Tree":
        return cls(*map(np.array, zip(*nodes)))

    def nodes(self) -> Iterator[Node]:
        return map(Node, *(getattr(self, name).tolist() for name in Node._fields))

    @property
    def n_leaves(self) -> int:
        return (len(self.left) + 1) // 2

    @cached_property
    def _inner_levels(self) -> list[np.ndarray]:
        """Indices of the internal nodes, grouped by depth."""
        level, levels = np.array([0]), []
        while len(level := level[self.left[level] != LEAF]):
            levels.append(level)
            level = np.append(self.left[level], self.left[level] + 1)
        return levels

    @property
    def depth(self) -> int:
        return len(self._inner_levels)

    def cut_at(self, depth: int) -> "Tree":
        """Truncate the tree to ``depth``. Nodes must be in breadth-first order."""
        end = 1 + 2 * sum(map(len, self._inner_levels[:depth]))
        keep_mask = self.left[:end] < end
        defaults = Node._field_defaults
        return Tree(
            *(
                np.where(keep_mask, getattr(self, name)[:end], default)
                for name, default in defaults.items()
            )
        )

    def settled(
        self,
        counts: np.ndarray,
        sums: np.ndarray,
        max_leaves: int | None,
        l1: float = 0.0,
        l2: float = 0.0,
    ) -> tuple["Tree", np.ndarray]:
        """Compute node values from each leaf's row count and residual sum, then prune the tree.

        A node's value is its sum soft-thresholded by ``l1``, divided by its count plus ``l2``. Splits that reduce
        the regularized loss are kept best-first up to ``max_leaves``, which is equivalent to leaf-wise growth.
        Returns the pruned tree and a mapping from each original node to the new node that contains it.
        """
        left = self.left
        counts = counts.astype(np.int64)
        sums = sums.copy()
        for level in reversed(self._inner_levels):
            for totals in (counts, sums):
                totals[level] = totals[left[level]] + totals[left[level] + 1]
        shrunk_sums = np.sign(sums) * np.maximum(np.abs(sums) - l1, 0)
        values = shrunk_sums / np.maximum(counts + l2, 1)
        scores = values * shrunk_sums
        gains = np.where(left == LEAF, 0.0, scores[left] + scores[left + 1] - scores)

        split_order = _best_first_split_order(left, gains, max_leaves)
        retained = np.append(0, left[split_order, None] + [0, 1])
        children = np.full(len(left), LEAF)
        children[split_order] = 1 + 2 * np.arange(len(split_order))
        node_map = np.zeros(len(left), np.int64)
        node_map[retained] = np.arange(len(retained))
        for level in self._inner_levels:
            pruned = level[children[level] == LEAF]
            node_map[left[pruned]] = node_map[left[pruned] + 1] = node_map[pruned]

        new_left = children[retained]
        is_split = new_left != LEAF
        split_fields = (
            np.where(is_split, self.feature[retained], LEAF),
            self.threshold[retained] * is_split,
            new_left,
        )
        return (
            Tree(
                *split_fields,
                values[retained],
                gains[retained] * is_split,
                counts[retained],
                sums[retained],
            ),
            node_map,
        )

    def in_slots(self, slots: Sequence[int]) -> "Tree":
        """Remap the feature indices of a tree fitted on ``slots`` to the full feature vector."""
        return replace(self, feature=np.append(slots, LEAF)[self.feature])


def _best_first_split_order(
    left: np.ndarray, gains: np.ndarray, max_leaves: int | None
) -> np.ndarray:
    """Return the nodes to split in leaf-wise (best-first) order. Only nodes with positive gain are queued."""
    left_children = left.tolist()
    neg_gains = (-gains).tolist()
    split_order = []
    frontier = [(neg_gains[0], 0)] if neg_gains[0] < 0 else []
    while frontier and len(split_order) + 1 != max_leaves:
        split_order.append(node := heapq.heappop(frontier)[1])
        for child in (left_children[node], left_children[node] + 1):
            if neg_gains[child] < 0:
                heapq.heappush(frontier, (neg_gains[child], child))
    return np.array(split_order, np.int64)


class Forest:
    """A collection of trees with global node indices. Each tree starts at its offset in ``roots``.

    Expression size is independent of the number of trees. Nested conditionals would need recompiling every
    round, and a thousand trees would exceed the JVM class size limit.
    """

    def __init__(self, trees: Sequence[Tree]):
        self._trees = trees
        self.roots = np.cumsum([0, *(len(tree.left) for tree in trees[:-1])]).tolist()

    def with_leaves(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the leaf that ``features`` reaches in each tree. Only slots used in a split are read."""
        roots = constant(self.roots, "array<int>")
        steps = constant([0] * self._depth, "array<int>")

        def find_leaves(features: Column) -> Column:
            return transform(
                roots,
                lambda root: aggregate(
                    steps, root, lambda node, _: self._step(features, node)
                ),
            )

        return (
            self._sliced(df)
            .withColumn(output_col, let(vector_to_array("_tested"), find_leaves))
            .drop("_tested")
        )

    def by_tree(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return ``(*key_cols, amounts, leaf)`` per input row and tree. ``amounts`` holds the ``tested_slots`` values.

        Each level is a separate projection because Spark generates code for projections but interprets lambdas.
        """
        leaves_df = self._sliced(df).select(
            *key_cols, vector_to_array("_tested").alias("amounts")
        )
        leaves_df = leaves_df.withColumn(
            "leaf", explode(constant(self.roots, "array<int>"))
        )
        next_node = self._step(col("amounts"), col("leaf"))
        for _ in range(self._depth):
            leaves_df = leaves_df.withColumn("leaf", next_node)
        return leaves_df

    @cached_property
    def tested_slots(self) -> list[int]:
        """Sorted feature slots used in any split, always including slot 0."""
        return np.unique(self._joined("feature").clip(0)).tolist()

    def total(self, leaves: Column) -> Column:
        """Sum the values of the given nodes."""
        return sum_node_values(self._joined("value"), leaves)

    @property
    def _depth(self) -> int:
        return max(tree.depth for tree in self._trees)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return VectorSlicer(
            inputCol="features", outputCol="_tested", indices=self.tested_slots
        ).transform(df)

    def _step(self, features: Column, node: Column) -> Column:
        """Return the next node index. Leaves map to themselves, so every tree can be traversed to the maximum depth."""
        split_feature, threshold, left = map(
            self._joined, ("feature", "threshold", "left")
        )
        is_split = left != LEAF
        local_indices = np.concatenate(
            [np.arange(len(tree.left)) for tree in self._trees]
        )
        left_offsets = constant(
            ((left - local_indices) * is_split).tolist(), "array<int>"
        )
        thresholds = constant(
            np.where(is_split, threshold, np.inf).tolist(), "array<double>"
        )
        feature_indices = constant(
            np.searchsorted(self.tested_slots, split_feature).tolist(), "array<int>"
        )
        return (
            node
            + left_offsets[node]
            + (features[feature_indices[node]] > thresholds[node]).cast("int")
        )

    def _joined(self, name: str) -> np.ndarray:
        return np.concatenate([getattr(tree, name) for tree in self._trees])


def sum_node_values(values: np.ndarray, nodes: Column) -> Column:
    node_values = constant(values.tolist(), "array<double>")
    return aggregate(nodes, lit(0.0), lambda acc, node: acc + node_values[node])
