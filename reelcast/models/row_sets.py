"""Bitsets over a task's rows, used to evaluate a tree split on many rows at once."""

import numpy as np

ALL_ROWS_MASK = 0xFF


def to_set_indices(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    """Return, for each row, the axis-0 index of the single bitset containing it. Modifies ``bitsets`` in place."""
    indices = np.zeros(
        (*bitsets.shape[1:-1], n_rows), np.min_scalar_type(len(bitsets) - 1)
    )
    for bit in reversed(range((len(bitsets) - 1).bit_length())):
        bitsets, upper = bitsets[: 1 << bit], bitsets[1 << bit :]
        indices += indices
        indices |= np.unpackbits(np.bitwise_or.reduce(upper), axis=-1, count=n_rows)
        bitsets[: len(upper)] |= upper
    return indices
