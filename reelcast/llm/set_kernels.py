"""Task-level kernels for the Jaccard similarity join. Each operates on a bounded amount of data."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelcast.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    expand_ranges,
    fields,
    slice_by_cost,
    run_starts,
    unpack_list_array,
)
from reelcast.llm.words import CASELESS, TokenizedTexts

# Maximum number of pairs or matrix cells in a temporary array.
_MAX_MATRIX_CELLS = 2**20

# A set is close to a pivot if their overlap, relative to the larger of the two, is at least this fraction of the
# threshold. Above that, so many sets in a block match that comparing them all is cheaper than shuffling pairs.
_MIN_PIVOT_SIMILARITY = 0.85

# A signature has more bits than its set has tokens, capped at this many 64-bit words.
_MAX_SIGNATURE_WORDS = 128


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and a flat array of the shingle hashes, sorted within each text."""
    words = TokenizedTexts(texts, CASELESS)
    lengths = np.minimum(words.counts, width)
    counts = (words.counts - lengths + 1) * (lengths > 0)
    text_ids, starts = expand_ranges(words.bounds[:-1], counts)
    tokens = RangeHasher(words.hashes())(starts, starts + lengths[text_ids])
    for text_tokens in np.split(tokens, lengths_to_offsets(counts)[1:-1]):
        text_tokens.sort()
    distinct = run_starts(text_ids, tokens)
    return np.bincount(text_ids[distinct], minlength=len(texts)), tokens[distinct]


def find_size_compatible_pairs(
    list_ids: np.ndarray, sizes: np.ndarray, max_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of entries from the same posting list where neither exceeds the other's maximum partner size.

    Each list is sorted into blocks of equal set size, and each block by token position, i.e. by descending
    ``max_sizes``. A probe scans only the blocks within its own size limit and leaves a block at the first
    entry whose limit is below the probe's size. Skipped entries are never read.
    """
    order = np.lexsort((-max_sizes, sizes, list_ids))
    list_ids = list_ids[order]
    sizes = sizes[order]
    max_sizes = max_sizes[order]
    block_starts = run_starts(list_ids, sizes)
    block_ids = np.searchsorted(block_starts, np.arange(len(order)), "right") - 1
    size_keys = (list_ids[block_starts] << 36) + sizes[block_starts]
    position_keys = (block_ids << 36) - max_sizes

    # Blocks of smaller sets are covered by those sets' own probes.
    n_blocks = np.maximum(
        np.searchsorted(size_keys, (list_ids << 36) + max_sizes, "right") - block_ids, 0
    )
    for probe_chunk in slice_by_cost(n_blocks, _MAX_MATRIX_CELLS):
        probes, blocks = expand_ranges(block_ids[probe_chunk], n_blocks[probe_chunk])
        probes += probe_chunk.start
        scan_starts = np.maximum(block_starts[blocks], probes + 1)
        n_entries = np.maximum(
            np.searchsorted(position_keys, (blocks << 36) - sizes[probes], "right")
            - scan_starts,
            0,
        )
        for scan_chunk in slice_by_cost(n_entries, _MAX_MATRIX_CELLS):
            scan_ids, entries = expand_ranges(
                scan_starts[scan_chunk], n_entries[scan_chunk]
            )
            yield order[probes[scan_chunk][scan_ids]], order[entries]


class Sets(NamedTuple):
    """A batch of sets. ``tokens`` holds the shingles shared with any other set; ``owners`` holds each one's set index."""

    nodes: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, records: pa.StructArray) -> "Sets":
        lengths, tokens = unpack_list_array(records.field("tokens"))
        owners = np.repeat(np.arange(len(records)), lengths)
        return cls(
            *fields(records, "node", "copies", "size"), owners, tokens.to_numpy()
        )

    def tokens_of(self, member: int) -> np.ndarray:
        return self.tokens[slice(*self.owners.searchsorted([member, member + 1]))]

    def may_link(self, members: np.ndarray, threshold: Fraction) -> bool:
        """Return whether there are multiple members and any has enough shared tokens to match the smallest."""
        n_shared = self.owners.searchsorted(
            members, "right"
        ) - self.owners.searchsorted(members)
        union_sizes = self.sizes[members] + self.sizes[members].min() - n_shared
        return len(members) > 1 and bool(
            np.any(
                threshold.denominator * n_shared >= threshold.numerator * union_sizes
            )
        )

    def signature(
        self, members: np.ndarray, pivot: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, float]:
        """Return a cluster's signature and slack. Matching clusters' Hamming distance is at most their summed slack.

        Tokens are hashed to bits, and each bit stores the parity of its pivot tokens, so the Hamming distance is a
        lower bound on the symmetric difference. A set's slack is the number of differences the threshold allows,
        minus the tokens unique to it, plus its Hamming distance from the pivot. The cluster uses the maximum.
        """
        n_bits = (
            64 * min(1 << (3 * len(pivot) // 128).bit_length(), _MAX_SIGNATURE_WORDS)
            if len(pivot)
            else 0
        )

        def compute_parity_bits(tokens: np.ndarray) -> np.ndarray:
            return (
                np.bincount(tokens % n_bits, minlength=n_bits) % 2 == 1
                if n_bits
                else np.zeros(0, bool)
            )

        def compute_slack(size: int, tokens: np.ndarray) -> float:
            return (
                size * max_diff_ratio
                - (size - len(tokens))
                + np.count_nonzero(compute_parity_bits(tokens) != pivot_bits)
            )

        pivot_bits = compute_parity_bits(pivot)
        max_diff_ratio = float((1 - threshold) / (1 + threshold)) + 1e-12
        slacks = (
            compute_slack(self.sizes[member], self.tokens_of(member))
            for member in members
        )
        return np.packbits(pivot_bits).view(np.int64), max(slacks)


class Signatures:
    """Bit signatures of varying power-of-two lengths. A signature is shortened by XOR-folding its halves."""

    def __init__(self, signatures: pa.ListArray):
        self._lengths, words = unpack_list_array(signatures)
        signature_ids, positions = expand_ranges(
            np.zeros(len(signatures), np.int64), self._lengths
        )
        self._by_length = {}
        for length in np.unique(self._lengths[self._lengths > 0]).tolist():
            long_enough = self._lengths >= length
            columns = np.cumsum(long_enough) - 1
            word_mask = long_enough[signature_ids]
            folded = np.zeros((length, long_enough.sum()), np.int64)
            np.bitwise_xor.at(
                folded,
                (positions[word_mask] % length, columns[signature_ids[word_mask]]),
                words.to_numpy()[word_mask],
            )
            self._by_length[length] = columns, folded.view(np.uint64)

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Hamming distance of each pair, folded to the length of the shorter signature."""
        distances = np.zeros(len(left), np.uint16)
        min_lengths = np.minimum(self._lengths[left], self._lengths[right])
        for length, (columns, folded) in self._by_length.items():
            pairs = np.flatnonzero(min_lengths == length)
            left_cols, right_cols = columns[left[pairs]], columns[right[pairs]]
            distances[pairs] = sum(
                (
                    np.bitwise_count(word[left_cols] ^ word[right_cols])
                    for word in folded
                ),
                np.uint16(0),
            )
        return distances


def cluster_by_pivot(
    sets: Sets, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition a block into clusters, yielding ``(members, pivot)`` with every member close to the pivot.

    The pivot contains the tokens found in a majority of the remaining sets. Once fewer than two sets are close to
    it, each remaining set becomes a singleton cluster and its own pivot.
    """
    vocabulary, token_ids = np.unique(sets.tokens, return_inverse=True)
    n_shared, remaining = np.bincount(sets.owners), np.ones(len(sets.nodes), bool)
    while remaining.sum() > 1:
        pivot = (
            2
            * np.bincount(token_ids[remaining[sets.owners]], minlength=len(vocabulary))
            > remaining.sum()
        )
        overlaps = np.bincount(sets.owners, pivot[token_ids])
        is_close = remaining & (
            overlaps
            >= _MIN_PIVOT_SIMILARITY * threshold * np.maximum(n_shared, pivot.sum())
        )
        if is_close.sum() < 2:
            break
        yield np.flatnonzero(is_close), vocabulary[pivot]
        remaining &= ~is_close
    yield from (
        (np.array([member]), sets.tokens_of(member))
        for member in np.flatnonzero(remaining)
    )


def link_block(
    block: Sets, candidates: Sets, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Match a block of similar sets against its candidates, which may include the block's own sets.

    For each set with a match, return its node id, the total copies of its neighbours, and the smallest node id
    in its local connected component. This summarizes the edges in one row per set.
    """
    overlaps = _compute_overlaps_via_pivot(block, candidates)
    union_sizes = block.sizes[:, None] + candidates.sizes - overlaps
    adjacency = threshold.denominator * overlaps >= threshold.numerator * union_sizes
    adjacency &= ~np.isin(candidates.nodes, block.nodes) | (
        block.nodes[:, None] < candidates.nodes
    )

    sentinel = np.iinfo(np.int64).max
    left_labels = block.nodes
    right_labels = candidates.nodes
    while True:
        right_labels = np.minimum(
            right_labels,
            np.where(adjacency, left_labels[:, None], sentinel).min(axis=0),
        )
        new_labels = np.minimum(
            left_labels, np.where(adjacency, right_labels, sentinel).min(axis=1)
        )
        if np.array_equal(new_labels, left_labels):
            break
        left_labels = new_labels
    copies = np.append(adjacency @ candidates.copies, block.copies @ adjacency)
    return (
        np.append(block.nodes, candidates.nodes)[copies > 0],
        copies[copies > 0],
        np.append(left_labels, right_labels)[copies > 0],
    )


def _compute_overlaps_via_pivot(block: Sets, candidates: Sets) -> np.ndarray:
    """Compute all member-candidate overlaps from the intersections of the block's pivot with the candidates.

    The pivot contains the tokens found in a majority of members. A member's overlap with a candidate is the pivot's
    overlap, plus the candidate's tokens that are only in the member, minus those that are only in the pivot.
    """
    vocabulary, token_ids, token_counts = np.unique(
        block.tokens, return_inverse=True, return_counts=True
    )
    pivot = 2 * token_counts > len(block.nodes)
    positions = np.minimum(
        np.searchsorted(vocabulary, candidates.tokens), len(vocabulary) - 1
    )
    in_vocabulary = vocabulary[positions] == candidates.tokens
    candidate_ids = candidates.owners[in_vocabulary]
    candidate_token_ids = positions[in_vocabulary]
    pivot_overlaps = np.bincount(
        candidate_ids[pivot[candidate_token_ids]], minlength=len(candidates.nodes)
    )
    overlaps = np.tile(pivot_overlaps, (len(block.nodes), 1))

    def build_incidence_matrix(
        set_ids: np.ndarray,
        set_token_ids: np.ndarray,
        n_sets: int,
        selected_ids: np.ndarray,
    ) -> np.ndarray:
        columns = np.full(len(vocabulary), len(selected_ids))
        columns[selected_ids] = np.arange(len(selected_ids))
        matrix = np.zeros((n_sets, len(selected_ids) + 1), np.float32)
        matrix[set_ids, columns[set_token_ids]] = 1
        return matrix[:, :-1]

    differing_ids = np.unique(
        candidate_token_ids[token_counts[candidate_token_ids] < len(block.nodes)]
    )
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(overlaps.shape))
    for start in range(0, len(differing_ids), chunk_size):
        chunk = differing_ids[start : start + chunk_size]
        deltas = (
            build_incidence_matrix(block.owners, token_ids, len(block.nodes), chunk)
            - pivot[chunk]
        )
        overlaps += (
            deltas
            @ build_incidence_matrix(
                candidate_ids, candidate_token_ids, len(candidates.nodes), chunk
            ).T
        ).astype(np.int64)
    return overlaps
