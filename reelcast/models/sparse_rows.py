"""Sparse NumPy representation of a batch of MLlib vectors. Cost scales with stored entries, not vector width."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Entries(NamedTuple):
    """The non-zero entries of ``n_rows`` vectors in coordinate (COO) format, ordered by row."""

    n_rows: int
    rows: np.ndarray
    slots: np.ndarray
    amounts: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "Entries":
        """Extract the non-zero entries from an Arrow vector column. Dense and sparse vectors may be mixed."""
        indices = vectors.field("indices")
        values = vectors.field("values")
        lengths = values.value_lengths().to_numpy()
        flat_values = values.flatten().to_numpy()
        rows = np.repeat(np.arange(len(vectors), dtype=np.int32), lengths)
        slots = np.arange(len(rows), dtype=np.int32) - np.repeat(
            lengths.cumsum(dtype=np.int32) - lengths, lengths
        )
        slots[np.repeat(indices.is_valid().to_numpy(zero_copy_only=False), lengths)] = (
            indices.flatten().to_numpy()
        )
        return cls(len(vectors), rows, slots, flat_values).where(flat_values != 0)

    def where(self, mask: np.ndarray) -> "Entries":
        return self._replace(
            rows=self.rows[mask], slots=self.slots[mask], amounts=self.amounts[mask]
        )

    def split(self, is_common: np.ndarray) -> tuple[np.ndarray, "Entries"]:
        """Return a dense matrix with one column per ``is_common`` slot, and the sparse entries of all other slots."""
        dense_mask = is_common[self.slots]
        matrix = np.zeros((self.n_rows, is_common.sum()))
        matrix[
            self.rows[dense_mask], (is_common.cumsum() - 1)[self.slots[dense_mask]]
        ] = self.amounts[dense_mask]
        return matrix, self.where(~dense_mask)
