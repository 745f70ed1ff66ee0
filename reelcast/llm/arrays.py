"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

import reelcast

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(reelcast)

# An odd base for polynomial hashes, and the multipliers of the SplitMix64 finalizer.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into their elements, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return position 0 and every position at which any column differs from its previous value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``limit``. An item over the limit gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the list lengths (0 for null) and the flattened values of an Arrow list array."""
    return (
        lists.value_lengths().fill_null(0).to_numpy().astype(np.int64),
        lists.flatten(),
    )


def pack_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def fields(records: pa.StructArray | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    get_field = records.column if isinstance(records, pa.RecordBatch) else records.field
    return [get_field(name).to_numpy(zero_copy_only=False) for name in names]


class RangeHasher:
    """Computes a 64-bit polynomial hash of any range of a sequence of word hashes in constant time."""

    def __init__(self, values: np.ndarray):
        powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(values), pow(_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values.view(np.uint64) * powers)]
        )

    def __call__(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each range. Non-empty ranges with equal contents have equal hashes, regardless of position."""
        hashes = (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
            hashes ^= hashes >> shift
            hashes *= np.uint64(multiplier)
        return (hashes ^ (hashes >> 31)).view(np.int64)
