"""Level-wise split search for many trees at once, using histograms that Spark aggregates by tree.

A *share* holds a ``block`` of films, the ``residuals`` of a subset of the boosters, and each round's row sample
(``drawn``). Trees are keyed by ``(booster, round)``. Only the selected splits are collected to the driver.

A booster's trees within one stride have the same targets, so they share a histogram pass while their splits match.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD

from reelcast.concurrency import batched
from reelcast.models.blocks import Block, persist_blocks
from reelcast.models.histograms import (
    NO_SPLITS,
    RowRouter,
    find_best_splits,
    compute_level_histograms,
    has_pending_splits,
    encode_weights,
    derive_sibling_histograms,
)

TreeKey = tuple[int, int]

# Trees are processed in batches if one task's histograms would otherwise exceed this many cells.
_CELLS_PER_TASK = 2**24


@dataclass(frozen=True)
class LevelwiseSplitSearch:
    """Finds tree splits one level at a time.

    ``folds`` holds each booster's held-out fold, and ``offers`` holds each round's candidate splits.
    """

    folds: Sequence[int]
    offers: Mapping[int, Block]
    label_range: float
    max_depth: int
    min_leaf: int

    def run(
        self, shares: RDD, n_blocks: int, keys: Sequence[TreeKey]
    ) -> dict[TreeKey, np.ndarray]:
        """Return each tree's splits. With a single block the histograms are complete, so no shuffle is needed."""
        if n_blocks == 1:
            return shares.flatMap(
                lambda share: self._all_levels(share, keys)
            ).collectAsMap()
        n_cells = max(
            len(candidates.slots) for candidates in self.offers.values()
        ) << max(self.max_depth - 2, 0)
        key_batches = batched(keys, max(_CELLS_PER_TASK // n_cells, 1))
        return {
            key: splits
            for batch in key_batches
            for key, splits in self._level_by_level(shares, batch).items()
        }

    def _level_by_level(
        self, shares: RDD, keys: Sequence[TreeKey]
    ) -> dict[TreeKey, np.ndarray]:
        trees, level_rdds = dict.fromkeys(keys, NO_SPLITS), []
        try:
            for depth in range(self.max_depth):
                if not (
                    active_trees := {
                        key: splits
                        for key, splits in trees.items()
                        if has_pending_splits(splits)
                    }
                ):
                    break
                level_rdd = self._next_level(
                    shares, level_rdds[-1] if level_rdds else None, active_trees
                )
                level_rdds.append(
                    persist_blocks(level_rdd)
                    if depth + 1 < self.max_depth
                    else level_rdd
                )
                best_splits = level_rdd.map(
                    lambda kv: (
                        kv[0],
                        find_best_splits(kv[1], self.offers[kv[0][1]], self.min_leaf),
                    )
                )
                trees |= {
                    key: np.vstack([trees[key], splits])
                    for key, splits in best_splits.collect()
                }
        finally:
            for level_rdd in level_rdds:
                level_rdd.unpersist()
        if level_rdds:
            level_rdds[-1].cleanShuffleDependencies()
        return trees

    def _next_level(
        self, shares: RDD, parents: RDD | None, trees: Mapping[TreeKey, np.ndarray]
    ) -> RDD:
        """Aggregate the histograms of each tree's new nodes across all blocks."""

        def compute_partial_histograms(share: Block) -> Iterator[tuple]:
            router = RowRouter(share.block)
            for weights, tree_inputs in self._examples(share, trees):
                for group in _group_by_splits({key: trees[key] for key in tree_inputs}):
                    splits = trees[group[0]]
                    group_inputs = [tree_inputs[key] for key in group]
                    histograms = compute_level_histograms(
                        share.block,
                        weights,
                        router.nodes_of(splits),
                        splits,
                        group_inputs,
                    )
                    yield from (
                        (key, {"counted": hist}) for key, hist in zip(group, histograms)
                    )

        def merge_histograms(left: dict, right: dict) -> dict:
            return (
                left
                | right
                | {
                    name: np.add(left[name], right[name], dtype=np.int64)
                    for name in left.keys() & right
                }
            )

        partials = shares.flatMap(compute_partial_histograms)
        if parents is not None:
            partials += parents.flatMap(
                lambda kv: [(kv[0], {"parents": kv[1]})] if kv[0] in trees else []
            )
        totals = partials.reduceByKey(
            merge_histograms, min(len(trees), shares.getNumPartitions())
        )
        return totals.map(
            lambda kv: (
                kv[0],
                derive_sibling_histograms(
                    kv[1]["counted"], kv[1].get("parents"), trees[kv[0]]
                ),
            )
        )

    def _all_levels(
        self, share: Block, keys: Sequence[TreeKey]
    ) -> Iterator[tuple[TreeKey, np.ndarray]]:
        router = RowRouter(share.block)
        for weights, tree_inputs in self._examples(share, keys):
            pending = [(0, NO_SPLITS, None, dict.fromkeys(tree_inputs))]
            while pending:
                depth, splits, nodes, parents = pending.pop()
                if depth == self.max_depth or not has_pending_splits(splits):
                    yield from ((key, splits) for key in parents)
                    continue
                nodes = router.nodes_of(splits, nodes)
                histograms = compute_level_histograms(
                    share.block,
                    weights,
                    nodes,
                    splits,
                    [tree_inputs[key] for key in parents],
                )
                level_histograms = {
                    key: derive_sibling_histograms(hist, parents[key], splits)
                    for key, hist in zip(parents, histograms)
                }
                best_splits = {
                    key: find_best_splits(hist, self.offers[key[1]], self.min_leaf)
                    for key, hist in level_histograms.items()
                }
                for group in _group_by_splits(best_splits):
                    extended_splits = np.vstack([splits, best_splits[group[0]]])
                    pending.append(
                        (
                            depth + 1,
                            extended_splits,
                            nodes,
                            {key: level_histograms[key] for key in group},
                        )
                    )

    def _examples(
        self, share: Block, keys: Sequence[TreeKey]
    ) -> Iterator[tuple[np.ndarray, dict[TreeKey, tuple]]]:
        """Yield, per booster in the share, all row weights and each tree's training row mask and candidate splits."""
        for booster, residuals in share.residuals.items():
            if booster_keys := [key for key in keys if key[0] == booster]:
                weights, is_train = (
                    encode_weights(residuals / self.label_range),
                    share.block.folds != self.folds[booster],
                )
                yield weights, {
                    key: (is_train & share.drawn[key[1]], self.offers[key[1]])
                    for key in booster_keys
                }


def _group_by_splits(trees: Mapping[TreeKey, np.ndarray]) -> list[list[TreeKey]]:
    """Group the keys of trees that have identical splits."""
    groups = defaultdict(list)
    for key, splits in trees.items():
        groups[splits.tobytes()].append(key)
    return list(groups.values())
