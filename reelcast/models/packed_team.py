"""Batched gradient boosting on packed blocks, for large datasets or many trees.

MLlib converts, samples and bins its input again for every tree, and scans every indicator of every row, including
zeros. Here the films are binned once into blocks of bounded size, and one pass grows a level of every tree in a
stride. Sampling, targets, bin edges and split selection match :class:`BoosterBatch`.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark import RDD
from pyspark.sql.functions import xxhash64

from reelcast.concurrency import batched
from reelcast.models.blocks import (
    STEPS_PER_CHECKPOINT,
    Block,
    persist_blocks,
    changed,
    pack_partitions,
)
from reelcast.models.booster import Booster
from reelcast.models.dataset import Dataset
from reelcast.models.histograms import RowRouter, pack_binned_block
from reelcast.models.level_search import LevelwiseSplitSearch, TreeKey
from reelcast.models.row_draws import row_sample_mask
from reelcast.models.team import (
    HELD_OUT,
    ROLES,
    InitialTrees,
    BoosterBatch,
    Trial,
    sample_slots,
)
from reelcast.models.trees import LEAF, Forest, Tree

FILMS_PER_BLOCK = 250_000

# Maximum leaves per booster whose co-occurrences are counted in one pass. A pass always covers at least one tree.
_LEAVES_PER_PASS = 160


def pack_films(data: Dataset) -> RDD:
    """Pack the labelled films into indexed blocks, one per partition."""
    is_flag = data.bins.is_flag
    films = data.coded_films.repartition(
        data.n_tasks(FILMS_PER_BLOCK), "id"
    ).sortWithinPartitions("id")
    films = films.select(xxhash64("id").alias("key"), "fold", "label", "codes", "flags")
    return pack_partitions(films, lambda batches: pack_binned_block(batches, is_flag))


class PackedBoosterBatch(BoosterBatch):
    """Boosters trained on :func:`pack_films` blocks, split into ``n_groups`` with one task per group and block."""

    def __init__(
        self,
        data: Dataset,
        films: RDD,
        boosters: Mapping[Trial, Booster],
        n_groups: int,
    ):
        self._n_blocks = films.getNumPartitions()
        self._n_groups = min(n_groups, len(boosters))
        self._held, self._n_strides = [], 0
        self._edges = np.full(
            (len(data.bins.edges), max(map(len, data.bins.edges))), np.inf
        )
        for padded, edges in zip(self._edges, data.bins.edges):
            padded[: len(edges)] = edges
        super().__init__(data, films, boosters, None)

    def opening(self) -> InitialTrees:
        self._draw_rows(self._stride_after(0))
        return super().opening()

    def advance(
        self, members: Sequence[int], initial_trees: InitialTrees | None = None
    ) -> None:
        self._draw_rows(self._stride_after(len(self.boosters[members[0]].trees)))
        super().advance(members, initial_trees)

    def close(self) -> None:
        while self._held:
            self._held.pop().unpersist()

    def _first_residuals(self) -> RDD:
        n_groups, sc = self._n_groups, self._films.context
        initial_models = [
            (
                booster.mean,
                [(self._as_tests(tree), tree.value) for tree in booster.trees],
            )
            for booster in self.boosters
        ]

        def build_shard(shard_id: int, block: Block) -> Block:
            residuals, router = {}, RowRouter(block)
            for member in range(shard_id % n_groups, len(initial_models), n_groups):
                residuals[member] = block.labels - initial_models[member][0]
                for (splits, order), values in initial_models[member][1]:
                    residuals[member] -= values[order].take(router.nodes_of(splits))
            return Block(block=block, residuals=residuals)

        replicas = self._films.flatMap(
            lambda kv: ((kv[0] * n_groups + group, kv[1]) for group in range(n_groups))
        )
        if self._n_blocks < sc.defaultParallelism:
            # Tasks run where their input is cached, so with few blocks all batches would run on a few executors.
            replicas = replicas.partitionBy(self._n_blocks * n_groups)
        return replicas.map(lambda kv: build_shard(*kv))

    def _draw_rows(self, numbers: range) -> None:
        seed = self._settings.seed
        fraction = self._settings.row_sampling
        self._rows = self._rows.map(
            lambda shard: changed(
                shard,
                drawn={
                    n: row_sample_mask(shard.block.keys, seed, n, fraction)
                    for n in numbers
                },
            )
        )

    def _find_shapes(
        self, members: Sequence[int], numbers: range
    ) -> dict[TreeKey, Tree]:
        by_sample = {
            sample_id: self._offer(sample_id)
            for sample_id in set(map(self._column_draw, numbers))
        }
        candidates = {
            round_num: by_sample[self._column_draw(round_num)] for round_num in numbers
        }
        settings = self._settings
        search = LevelwiseSplitSearch(
            self._folds,
            candidates,
            self._data.label_range or 1.0,
            settings.max_depth,
            settings.min_leaf,
        )
        # A single block is searched in one pass, so persisting it would cost more than it saves.
        if self._n_blocks > 1:
            self._held.append(persist_blocks(self._rows))
        splits = search.run(self._rows, self._n_blocks, list(product(members, numbers)))
        return {key: self._as_tree(splits[key]) for key in product(members, numbers)}

    def _settle(
        self, members: Sequence[int], numbers: range, structures: Mapping[TreeKey, Tree]
    ) -> None:
        roots = dict(zip(structures, Forest(list(structures.values())).roots))
        leaves = {
            key: roots[key] + np.flatnonzero(tree.left == LEAF)
            for key, tree in structures.items()
        }
        routed = _assign_leaves(
            self._rows, {key: self._tests_of(tree) for key, tree in structures.items()}
        )
        if self._is_last(members, numbers):
            # Drop the features: every pass reads whole shards, and features are only needed for further splits.
            routed = routed.map(
                lambda shard: changed(shard, block=Block(folds=shard.block.folds))
            )
        self._held.append(persist_blocks(routed))
        self._n_strides += 1
        if self._n_strides % STEPS_PER_CHECKPOINT == 0:
            routed.checkpoint()

        leaf_counts = {key: len(leaf_ids) for key, leaf_ids in leaves.items()}
        current = routed
        node_values = np.zeros(sum(len(tree.left) for tree in structures.values()))
        for rounds in batched(
            numbers, max(_LEAVES_PER_PASS // max(leaf_counts.values()), 1)
        ):
            tables = _compute_leaf_stats(current, self._folds, rounds, leaf_counts)
            tables = (
                tables
                if self._n_blocks == 1
                else tables.reduceByKey(np.add, self._n_groups)
            ).collectAsMap()
            for member in members:
                leaf_stats = _Cells(
                    {
                        roots[member, n]: (leaves[member, n], tables[member, n])
                        for n in rounds
                    }
                )
                self._add_trees(
                    member,
                    {roots[member, n]: structures[member, n] for n in rounds},
                    leaf_stats,
                    node_values,
                )
            current = _update_residuals(
                routed,
                {
                    key: node_values[leaf_ids]
                    for key, leaf_ids in leaves.items()
                    if key[1] <= rounds[-1]
                },
            )
        while len(self._held) > 1:
            self._held.pop(0).unpersist()
        self._rows = current.map(
            lambda shard: Block(block=shard.block, residuals=shard.residuals)
        )

    def _is_last(self, members: Sequence[int], numbers: range) -> bool:
        """Return whether every booster in the batch will have finished after this stride."""
        others = (
            booster
            for member, booster in enumerate(self.boosters)
            if member not in members
        )
        return numbers.stop >= self._settings.round_limit and all(
            booster.has_ended(self._settings) for booster in others
        )

    def _offer(self, sample_id: int) -> Block:
        """Return a column sample's candidate splits as ``slots`` and ``bins``, with flags before numeric features."""
        slots, n_flags = sample_slots(
            self._settings, self._data.bins.is_flag, sample_id
        )
        is_edge = np.isfinite(self._edges[slots])
        (indices, bins), n_edges = is_edge.nonzero(), is_edge.sum(axis=1).tolist()
        numeric_edge_counts = dict(zip(slots[n_flags:], n_edges[n_flags:]))
        split_slots = np.array(slots, np.int32)[indices]
        return Block(
            flags=split_slots[:n_flags],
            graded=numeric_edge_counts,
            slots=split_slots,
            bins=bins.astype(np.uint8),
        )

    def _tests_of(self, tree: Tree) -> np.ndarray:
        bins = (self._edges[tree.feature] < tree.threshold[:, None]).sum(axis=1)
        return np.column_stack([tree.feature, bins]).astype(np.int32)

    def _as_tests(self, tree: Tree) -> tuple[np.ndarray, list[int]]:
        """Return an arbitrarily numbered tree's splits in breadth-first order, with their original node indices."""
        order, left = [0], tree.left.tolist()
        for node in order:
            order += [] if left[node] == LEAF else [left[node], left[node] + 1]
        return self._tests_of(tree)[order], order

    def _as_tree(self, splits: np.ndarray) -> Tree:
        internal = np.flatnonzero(splits[:, 0] != LEAF)
        feature, left = np.full((2, 1 + 2 * len(internal)), LEAF)
        threshold, *node_stats = np.zeros((5, len(left)))
        feature[internal], left[internal] = splits[internal, 0], 1 + 2 * np.arange(
            len(internal)
        )
        threshold[internal] = self._edges[splits[internal, 0], splits[internal, 1]]
        return Tree(feature, threshold, left, *node_stats)


class _Cells:
    """One booster's leaf IDs and :func:`_compute_leaf_stats` tables for a single pass, keyed by tree root."""

    def __init__(self, tables: Mapping[int, tuple[np.ndarray, np.ndarray]]):
        self._tables = tables
        self._leaves = np.concatenate([leaves for leaves, _ in tables.values()])

    def by_role(self, nodes: slice, node_values: np.ndarray) -> np.ndarray:
        """Return the row count, current residual sum and pre-pass sum of squares for each role and node of a tree."""
        leaves, table = self._tables[nodes.start]
        (counts, sums, squares), cooccurrences = table[:3], table[3:]
        by_leaf = np.array(
            [
                counts,
                sums - node_values[self._leaves[: len(cooccurrences)]] @ cooccurrences,
                squares,
            ]
        )
        stats = np.zeros((3, len(ROLES), nodes.stop - nodes.start))
        stats[:, :, leaves - nodes.start] = by_leaf.reshape(3, len(ROLES), -1)
        return stats


def _assign_leaves(shards: RDD, trees: Mapping[TreeKey, np.ndarray]) -> RDD:
    """Add ``leaves`` to each shard: every row's leaf in each of the shard's trees, indexed among leaf nodes only."""

    def compute_leaf_indices(router: RowRouter, splits: np.ndarray) -> np.ndarray:
        ranks = ((splits[:, 0] == LEAF).cumsum() - 1).clip(0)
        return ranks.astype(np.min_scalar_type(ranks[-1])).take(router.nodes_of(splits))

    def route_shard(shard: Block) -> Block:
        shard_trees = {
            key: splits for key, splits in trees.items() if key[0] in shard.residuals
        }
        router = RowRouter(shard.block)
        # Deduplicate identical trees so that they share one array, which is also persisted only once.
        distinct = {splits.tobytes(): splits for splits in shard_trees.values()}
        leaf_indices = {
            signature: compute_leaf_indices(router, splits)
            for signature, splits in distinct.items()
        }
        return changed(
            shard,
            leaves={
                key: leaf_indices[splits.tobytes()]
                for key, splits in shard_trees.items()
            },
        )

    return shards.map(route_shard)


def _compute_leaf_stats(
    shards: RDD,
    folds: Sequence[int],
    numbers: range,
    leaf_counts: Mapping[TreeKey, int],
) -> RDD:
    """Compute a statistics table per block and tree in the given rounds, with one column per role and leaf.

    Each column holds the row count, the residual sum and sum of squares, and the co-occurrence count with each leaf
    of the earlier rounds in ``numbers``.
    """

    def aggregate_shard(shard: Block) -> Iterator[tuple[TreeKey, np.ndarray]]:
        for member, round_num in (key for key in shard.leaves if key[1] in numbers):
            roles = np.where(
                shard.block.folds == folds[member], HELD_OUT, shard.drawn[round_num]
            )
            cells = (
                roles * leaf_counts[member, round_num] + shard.leaves[member, round_num]
            )
            residuals, n_cells = (
                shard.residuals[member],
                len(ROLES) * leaf_counts[member, round_num],
            )
            table = [
                np.bincount(cells, weights, n_cells)
                for weights in (None, residuals, residuals**2)
            ]
            for prior_round in range(numbers[0], round_num):
                pairs = shard.leaves[member, prior_round] * np.intp(n_cells) + cells
                table.append(
                    np.bincount(
                        pairs, minlength=leaf_counts[member, prior_round] * n_cells
                    ).reshape(-1, n_cells)
                )
            yield (member, round_num), np.vstack(table)

    return shards.flatMap(aggregate_shard)


def _update_residuals(shards: RDD, values: Mapping[TreeKey, np.ndarray]) -> RDD:
    """Subtract the given trees' leaf ``values`` from each shard's residuals."""

    def update_shard(shard: Block) -> Block:
        residuals = dict(shard.residuals)
        for (member, round_num), leaves in shard.leaves.items():
            if (member, round_num) in values:
                residuals[member] = residuals[member] - values[member, round_num].take(
                    leaves
                )
        return changed(shard, residuals=residuals)

    return shards.map(update_shard)
