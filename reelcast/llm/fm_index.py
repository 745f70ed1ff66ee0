"""An FM-index (Ferragina and Manzini, 2000) over the words of one shard, with vectorized phrase search."""

import numpy as np

from reelcast.llm.arrays import lengths_to_offsets, expand_ranges, run_starts


class FMIndex:
    """An index over a sequence of small non-negative integers that stores neither the sequence nor its suffix array.

    It holds the Burrows-Wheeler transform in a wavelet tree, and the position of every ``sample_rate``-th
    suffix. Locating an occurrence takes fewer than ``sample_rate`` steps.
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 16):
        text = np.append(symbols + 1, 0).astype(np.int32)
        suffixes = _suffix_array(text)
        self._transform = _WaveletTree(text[suffixes - 1])
        counts = np.bincount(text)
        self._first_rows = np.cumsum(counts) - counts
        self._n_rows = len(text)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and position of every occurrence of the phrases ``symbols[start:stop]``.

        A negative symbol is out of vocabulary, and phrases containing one are skipped. Adjacent phrases share the
        search for their common suffix, so sorting them from last symbol to first improves performance.
        """
        oov_counts = lengths_to_offsets(
            (symbols < 0) | (symbols + 1 >= len(self._first_rows))
        )
        candidates = np.flatnonzero(oov_counts[starts] == oov_counts[stops])
        low, high = self._search(symbols, starts[candidates], stops[candidates])
        phrases, rows = expand_ranges(low, high - low)
        return candidates[phrases], self._locate(rows)

    def _search(
        self, symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each phrase's suffix array interval by backward search.

        Adjacent phrases with the same suffix so far form one trie node. Its rank query runs once, and if its
        interval is empty, the search stops for all of them.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._n_rows)
        active = np.arange(len(starts))
        positions = stops - 1
        while len(active):
            symbol = symbols[positions] + 1
            ranges = np.stack([low[active], high[active]])
            nodes = run_starts(symbol, *ranges)
            narrowed = self._first_rows[symbol[nodes]] + self._transform.rank(
                symbol[nodes], ranges[:, nodes]
            )
            low[active], high[active] = np.repeat(
                narrowed, np.diff(nodes, append=len(active)), axis=1
            )
            still_active = (low[active] < high[active]) & (positions > starts[active])
            active = active[still_active]
            positions = positions[still_active] - 1
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to sequence positions by following the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            symbol, rank = self._transform.symbol_and_rank(rows[~is_sampled])
            active = active[~is_sampled]
            rows = self._first_rows[symbol] + rank
            steps = steps + 1
        return positions


class _RankBitVector:
    """A bit vector with constant-time rank queries, which count the set bits before a position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._before = np.cumsum(counts) - counts
        self.n_zeros = len(bits) - int(counts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_mask
        )


class _WaveletTree:
    """A wavelet tree in wavelet matrix layout (Claude and Navarro, 2012): one bit vector per level, zeros first."""

    def __init__(self, symbols: np.ndarray):
        self._levels: list[_RankBitVector] = []
        n_symbols = int(symbols.max()) + 1
        for level in range((n_symbols - 1).bit_length()):
            is_right = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(is_right))
            symbols = np.concatenate(
                [np.compress(~is_right, symbols), np.compress(is_right, symbols)]
            )
        leaf_starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self._leaves = np.zeros(n_symbols, np.int64)
        self._leaves[symbols[leaf_starts]] = leaf_starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Symbols must occur in the sequence."""
        for level, bits in enumerate(self._levels):
            positions = _descend(bits, positions, symbols >> level & 1)
        return positions - self._leaves[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_right = bits.get(positions)
            symbols[is_right] |= 1 << level
            positions = _descend(bits, positions, is_right)
        return symbols, positions - self._leaves[symbols]


def _descend(
    bits: _RankBitVector, positions: np.ndarray, is_right: np.ndarray
) -> np.ndarray:
    n_ones = bits.rank(positions)
    return np.where(is_right, bits.n_zeros + n_ones, positions - n_ones)


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be unique."""
    order = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    slots = order.copy()
    suffixes = order.copy()
    keys = text
    prefix_length = 1
    while len(slots):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        order[slots] = suffixes
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * len(text) + ranks[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return order
