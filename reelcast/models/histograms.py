"""Per-block histograms of binned film features, computed in each task and then aggregated by Spark.

A tree is encoded as a *splits* array with one row per node, in level order: the feature slot, the highest bin that
goes left, and whether the right child has fewer rows. The children of the k-th internal node are nodes 2k+1 and 2k+2.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelcast.concurrency import batched
from reelcast.models.blocks import Block
from reelcast.models.row_sets import ALL_ROWS_MASK, to_set_indices
from reelcast.models.sparse_rows import Entries
from reelcast.models.splits import TARGET_STEPS
from reelcast.models.trees import LEAF

BINNED_FILMS_SCHEMA = (
    "id bigint, fold int, label double, codes binary, flags array<int>"
)

NO_SPLITS = np.empty((0, 3), np.int32)

# A row's weight is this offset plus its quantized target, so one sum of doubles encodes both the row count and the
# target sum. The encoding is exact for fewer than ``_MAX_ROWS`` rows.
_ROW_WEIGHT = 2.0**33
_MAX_ROWS = 2**19

# Up to this many nodes, splitting row bitsets is cheaper than routing every row through every level.
_MAX_NODES_AS_SETS = 255

# Trees that share a pass need one histogram per node and per combination of trees that can sample a row.
_MAX_SHARED_HISTOGRAMS = 128


def bin_features(
    batch: pa.RecordBatch, bin_edges: Sequence[np.ndarray], is_flag: np.ndarray
) -> pa.RecordBatch:
    """Convert ``(id, fold, label, features)`` to ``BINNED_FILMS_SCHEMA``.

    Flags are stored as a list of active slots, and every other feature as a one-byte bin index.
    """
    numeric_slots, (values, flags) = np.flatnonzero(~is_flag), Entries.of(
        batch["features"]
    ).split(~is_flag)
    codes = np.zeros((len(batch), max(len(numeric_slots), 1)), np.uint8)
    flags = flags.where(flags.amounts > 0)
    for column, slot in enumerate(numeric_slots):
        codes[:, column] = bin_edges[slot].searchsorted(values[:, column])
    row_codes = pa.Array.from_buffers(
        pa.binary(codes.shape[1]), len(batch), [None, pa.py_buffer(codes)]
    )
    offsets = flags.rows.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
    features = {
        "codes": row_codes.cast(pa.binary()),
        "flags": pa.ListArray.from_arrays(offsets, flags.slots),
    }
    return pa.record_batch(
        {name: batch[name] for name in ("id", "fold", "label")} | features
    )


def pack_binned_block(batches: Iterator[pa.RecordBatch], is_flag: np.ndarray) -> Block:
    """Pack ``(key, fold, label, codes, flags)`` batches into one block.

    Flags are indexed both by slot and by row, and bin codes are stored by slot.
    """
    chunks, n_rows = [], 0
    for batch in batches:
        codes = np.frombuffer(
            b"".join(batch["codes"].to_numpy(zero_copy_only=False)), np.uint8
        )
        rows = np.arange(n_rows, n_rows + len(batch), dtype=np.int32)
        flags = batch["flags"]
        scalar_columns = (batch[name].to_numpy() for name in ("key", "fold", "label"))
        by_slot = np.ascontiguousarray(codes.reshape(len(batch), -1).T)
        chunks.append(
            (
                *scalar_columns,
                by_slot,
                rows.repeat(flags.value_lengths().to_numpy()),
                flags.flatten().to_numpy(),
            )
        )
        n_rows += len(batch)
    if n_rows >= _MAX_ROWS:
        raise ValueError(
            "too many films share one id to be dealt evenly over the tasks"
        )
    keys, folds, labels, codes, flag_rows, flag_slots = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
    )
    return Block(
        keys=keys,
        folds=folds.astype(np.int8),
        labels=labels,
        codes=codes,
        columns=np.where(is_flag, -1, (~is_flag).cumsum() - 1),
        flag_rows=flag_rows[flag_slots.argsort(kind="stable")],
        flag_starts=np.append(
            0, np.bincount(flag_slots, minlength=len(is_flag)).cumsum()
        ),
        row_flags=flag_slots.astype(np.min_scalar_type(len(is_flag))),
        row_starts=flag_rows.searchsorted(np.arange(n_rows + 1, dtype=np.int32)).astype(
            np.int32
        ),
    )


class RowRouter:
    """Routes a block's rows through trees, caching each split's right-side bitset for reuse across trees."""

    def __init__(self, block: Block):
        self.block, self._sets = block, {}

    def nodes_of(
        self, splits: np.ndarray, previous_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the node that each row ends in.

        Large trees resume from ``previous_nodes``, if given: each row's node before the last level of splits.
        """
        level_starts = [0]
        n_nodes = 1 + 2 * np.append(0, (splits[:, 0] != LEAF).cumsum())
        while level_starts[-1] < len(splits):
            level_starts.append(n_nodes[level_starts[-1]])
        if previous_nodes is not None and len(splits) > _MAX_NODES_AS_SETS:
            return descend_level(self.block, previous_nodes, splits, level_starts[-2])
        level_starts = level_starts[
            bisect_right(level_starts, _MAX_NODES_AS_SETS) - 1 :
        ]
        nodes = self._by_sets(splits[: level_starts[0]])
        for start, end in pairwise(level_starts):
            nodes = descend_level(self.block, nodes, splits[:end], start)
        return nodes

    def _by_sets(self, splits: np.ndarray) -> np.ndarray:
        """Route rows using bitsets. A left child reuses its parent's bitset, and a right child gets a new one."""
        internal = np.flatnonzero(splits[:, 0] != LEAF)
        n_rows = len(self.block.keys)
        bitsets = np.empty((1 + len(internal), -(-n_rows // 8)), np.uint8)
        bitsets[0], bitset_indices, nodes = (
            ALL_ROWS_MASK,
            [0],
            np.zeros(len(bitsets), np.intp),
        )
        for right, (node, (slot, split_bin)) in enumerate(
            zip(internal.tolist(), splits[internal, :2].tolist()), start=1
        ):
            left = bitset_indices[node]
            bitsets[left] ^= np.bitwise_and(
                bitsets[left], self._sent_right(slot, split_bin), out=bitsets[right]
            )
            nodes[left], nodes[right] = len(bitset_indices), len(bitset_indices) + 1
            bitset_indices += [left, right]
        return nodes.take(to_set_indices(bitsets, n_rows))

    def _sent_right(self, slot: int, split_bin: int) -> np.ndarray:
        if (slot, split_bin) not in self._sets:
            block = self.block
            if block.columns[slot] >= 0:
                goes_right = block.codes[block.columns[slot]] > split_bin
            else:
                goes_right = np.zeros(len(block.keys), bool)
                goes_right[
                    block.flag_rows[
                        block.flag_starts[slot] : block.flag_starts[slot + 1]
                    ]
                ] = True
            self._sets[slot, split_bin] = np.packbits(goes_right)
        return self._sets[slot, split_bin]


def descend_level(
    block: Block, nodes: np.ndarray, splits: np.ndarray, start: int
) -> np.ndarray:
    """Route rows through the last level of ``splits``, which begins at node ``start``."""
    slots = splits[:, 0]
    is_internal = splits[:, 0] != LEAF
    if not is_internal[start:].any():
        return nodes
    columns = block.columns[slots]
    thresholds = np.where(is_internal & (columns >= 0), splits[:, 1], 255).astype(
        np.uint8
    )
    code_indices = (columns.clip(0) * len(nodes)).take(nodes)
    code_indices += np.arange(len(nodes))
    goes_right = block.codes.take(code_indices) > thresholds.take(nodes)
    for flag in set(slots[start:][(is_internal & (columns < 0))[start:]].tolist()):
        rows = block.flag_rows[block.flag_starts[flag] : block.flag_starts[flag + 1]]
        goes_right[rows[slots.take(nodes.take(rows)) == flag]] = True
    nodes = np.where(
        is_internal, 2 * is_internal.cumsum() - 1, np.arange(len(splits))
    ).take(nodes)
    nodes += goes_right
    return nodes


def encode_weights(targets: np.ndarray) -> np.ndarray:
    """Encode targets, clipped to [-1, 1], as the row weights that :func:`compute_level_histograms` sums."""
    return np.rint(TARGET_STEPS * targets.clip(-1, 1)) + _ROW_WEIGHT


def compute_level_histograms(
    block: Block,
    weights: np.ndarray,
    nodes: np.ndarray,
    splits: np.ndarray,
    trees: Sequence[tuple[np.ndarray, Block]],
) -> Iterator[np.ndarray]:
    """Yield, per tree, the row count and target sum left of each candidate split, followed by the node totals.

    All ``trees`` share the same ``splits`` so far, and each is a pair of a training row mask and candidate splits.
    Only the smaller of two new siblings is computed, since the other is derived by subtraction from their parent.
    """
    internal = np.flatnonzero(splits[:, 0] != LEAF)
    smaller_siblings = np.append(
        0, 1 + 2 * np.arange(len(internal)) + splits[internal, 2]
    )
    active_nodes = smaller_siblings[smaller_siblings >= len(splits)]
    node_positions = np.full(1 + 2 * len(internal), -1)
    node_positions[active_nodes] = range(len(active_nodes))
    in_active_node = (node_positions >= 0).take(nodes)

    for tree_batch in batched(
        trees, max((_MAX_SHARED_HISTOGRAMS // len(active_nodes)).bit_length() - 1, 1)
    ):
        # Aggregate each row once, keyed by the bitmask of the trees that train on it.
        tree_masks = sum(
            row_mask.view(np.uint8) * np.uint8(1 << bit)
            for bit, (row_mask, _) in enumerate(tree_batch)
        )
        rows = np.flatnonzero(in_active_node & (tree_masks > 0))
        group_ids = node_positions.take(nodes.take(rows)) + (
            tree_masks.take(rows) - 1
        ) * np.intp(len(active_nodes))
        yield from _compute_histograms(
            block,
            rows,
            weights.take(rows),
            group_ids,
            len(active_nodes),
            [candidates for _, candidates in tree_batch],
        )


def _compute_histograms(
    block: Block,
    rows: np.ndarray,
    weights: np.ndarray,
    group_ids: np.ndarray,
    n_nodes: int,
    candidate_sets: Sequence[Block],
) -> Iterator[np.ndarray]:
    """Yield histograms for each tree's candidate splits. ``group_ids`` encodes each row's tree combination and node."""
    is_member = (
        np.arange(1, 1 << len(candidate_sets))
        >> np.arange(len(candidate_sets))[:, None]
        & 1
    ).astype(np.float64)
    n_groups = is_member.shape[1] * n_nodes
    n_features = len(block.columns)

    def sum_by_tree(cells: np.ndarray, values: np.ndarray, n_cells: int) -> np.ndarray:
        sums = np.bincount(cells, values, n_groups * n_cells).reshape(
            -1, n_nodes * n_cells
        )
        return (is_member @ sums if len(candidate_sets) > 1 else sums).reshape(
            -1, n_nodes, n_cells
        )

    node_totals = sum_by_tree(group_ids, weights, 1)
    offsets = block.row_starts.take(rows)
    lengths = block.row_starts[1:].take(rows) - offsets
    entry_rows = np.repeat(np.arange(len(rows)), lengths)
    entry_indices = (offsets + lengths - lengths.cumsum()).take(entry_rows)
    entry_indices += np.arange(len(entry_indices))
    cells = (group_ids * n_features).take(entry_rows)
    cells += block.row_flags.take(entry_indices)
    flag_sums = sum_by_tree(cells, weights.take(entry_rows), n_features)

    edge_counts = {
        slot: n_edges
        for candidates in candidate_sets
        for slot, n_edges in candidates.graded.items()
    }
    n_bins = 1 + max(edge_counts.values(), default=0)
    group_ids = (group_ids * n_bins).astype(np.min_scalar_type(n_groups * n_bins))
    left_sums = {}
    for slot, n_edges in edge_counts.items():
        bin_sums = sum_by_tree(
            group_ids + block.codes[block.columns[slot]].take(rows), weights, n_bins
        )
        left_sums[slot] = bin_sums[:, :, :n_edges].cumsum(axis=2)

    for i, (candidates, total) in enumerate(zip(candidate_sets, node_totals)):
        encoded = np.hstack(
            [
                total - flag_sums[i][:, candidates.flags],
                *(left_sums[slot][i] for slot in candidates.graded),
                total,
            ]
        )
        counts = np.rint(encoded / _ROW_WEIGHT)
        yield np.array([counts, encoded - counts * _ROW_WEIGHT], np.int32)


def derive_sibling_histograms(
    counted: np.ndarray, parents: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Return the histograms of a full level, deriving the larger siblings by histogram subtraction.

    ``counted`` holds the histograms of the smaller siblings, and ``parents`` those of the last level of ``splits``.
    """
    if not len(splits):
        return counted
    parent_splits = splits[-parents.shape[1] :]
    is_internal = parent_splits[:, 0] != LEAF
    smaller_siblings = 2 * np.arange(is_internal.sum()) + parent_splits[is_internal, 2]
    histograms = np.empty(
        (2, 2 * len(smaller_siblings), counted.shape[2]), parents.dtype
    )
    histograms[:, smaller_siblings], histograms[:, smaller_siblings ^ 1] = (
        counted,
        parents[:, is_internal] - counted,
    )
    return histograms


def find_best_splits(
    histograms: np.ndarray, candidates: Block, min_leaf: int
) -> np.ndarray:
    """Return, for each node of a level, the candidate split that reduces squared error the most.

    Ties go to the first candidate. A node becomes a leaf if no valid split has a positive gain.
    """
    counts, sums = histograms.astype(np.float64)
    n_left = counts[:, :-1]
    n_right = counts[:, -1:] - counts[:, :-1]
    gains = (sums[:, :-1] * counts[:, -1:] - sums[:, -1:] * n_left) ** 2 / np.maximum(
        n_left * n_right, 1
    )
    gains *= np.minimum(n_left, n_right) >= min_leaf
    best = np.arange(len(gains)), gains.argmax(axis=1)
    slots = np.where(gains[best] > 0, candidates.slots[best[1]], LEAF)
    return np.column_stack(
        [slots, candidates.bins[best[1]], n_right[best] < n_left[best]]
    ).astype(np.int32)


def has_pending_splits(splits: np.ndarray) -> bool:
    """Return whether any node has yet to be split or marked as a leaf."""
    return len(splits) < 1 + 2 * np.count_nonzero(splits[:, 0] != LEAF)
