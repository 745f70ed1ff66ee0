"""Random Fourier features: fixed-length vectors whose inner products approximate the RBF kernel.

The exact kernel compares every pair of films. After this mapping, a linear model does the same
work in time linear in the number of films (Rahimi and Recht, 2007).
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelcast.models.scaling import Scaler
from reelcast.models.sparse_rows import Entries

# Small enough for a batch's projections to stay in the CPU cache while they are accumulated.
_ROW_BATCH_SIZE = 256


def random_directions(width: int, count: int, seed: int) -> np.ndarray:
    """Sample ``count`` standard normal columns, block-orthogonal to reduce approximation error (Yu et al., 2016)."""
    rng = np.random.default_rng(seed)
    shape = (width, min(width, count))
    blocks = [
        np.linalg.qr(rng.standard_normal(shape)).Q
        for _ in range(math.ceil(count / width))
    ]
    norms = np.sqrt(rng.chisquare(width, count))
    return np.hstack(blocks)[:, :count] * norms * np.sqrt(width / np.mean(norms**2))


@dataclass(frozen=True, eq=False)
class KernelMap:
    """Feature map whose inner products approximate exp(-gamma * squared distance between the scaled rows)."""

    scaler: Scaler
    directions: np.ndarray
    gamma: float

    @property
    def length(self) -> int:
        return 2 * self.directions.shape[1]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        # float32 rounding is far below the approximation error, and makes sin and cos several times faster.
        projections = (
            math.sqrt(2 * self.gamma) * self.scaler(rows) @ self.directions
        ).astype(np.float32)
        features = np.empty((len(rows), self.length), np.float32)
        for trig_fn, half in zip((np.cos, np.sin), np.hsplit(features, 2)):
            trig_fn(projections, out=half)
        features *= math.sqrt(2 / self.length)
        return features

    def exact(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the exact kernel between corresponding rows of ``left`` and ``right``."""
        return np.exp(
            -self.gamma * np.sum((self.scaler(left) - self.scaler(right)) ** 2, axis=1)
        )

    def approximate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Approximate :meth:`exact` using the random Fourier features."""
        return np.sum(self(left).astype(np.float64) * self(right), axis=1)


class DenseSparseRows(NamedTuple):
    """Rows as a dense matrix of ``common`` slots plus sparse ``rare`` entries, with row offsets in ``starts``."""

    common: np.ndarray
    rare: Entries
    starts: np.ndarray


@dataclass(frozen=True, eq=False)
class SparseKernelMap(KernelMap):
    """A :class:`KernelMap` for sparse vectors that avoids materializing, scaling or multiplying their zeros.

    The projection is linear, so it decomposes into a dense product over the common slots, a constant offset
    for zeros in all other slots, and one term for each of the row's few sparse entries.
    """

    is_common: np.ndarray

    def split(self, vectors: Entries) -> DenseSparseRows:
        """Split rows into dense and sparse parts for :meth:`of_rows`, reusable by maps with the same common slots."""
        dense, sparse = vectors.split(self.is_common)
        return DenseSparseRows(
            dense, sparse, sparse.rows.searchsorted(np.arange(vectors.n_rows + 1))
        )

    def of_rows(self, rows: DenseSparseRows, row_indices: np.ndarray) -> np.ndarray:
        """Return the random Fourier features of the rows at ``row_indices``."""
        return next(self.at_gammas(rows, row_indices, [self.gamma]))

    def at_gammas(
        self, rows: DenseSparseRows, row_indices: np.ndarray, gammas: Sequence[float]
    ) -> Iterator[np.ndarray]:
        """Yield :meth:`of_rows` for each of ``gammas`` (at most ``self.gamma``) by rescaling one shared projection."""
        n_directions = self.length // 2
        projections_by_gamma = np.empty(
            (len(gammas), len(row_indices), n_directions), np.float32
        )
        for start in range(0, len(row_indices), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            shared = self._angles(rows, row_indices[batch])
            for projections, gamma in zip(projections_by_gamma, gammas):
                projections[batch] = (
                    shared
                    if gamma == self.gamma
                    else shared * math.sqrt(gamma / self.gamma)
                )
        for projections in projections_by_gamma:
            features = np.empty((len(row_indices), self.length), np.float32)
            for start in range(0, len(row_indices), _ROW_BATCH_SIZE):
                batch = slice(start, start + _ROW_BATCH_SIZE)
                np.cos(projections[batch], out=features[batch, :n_directions])
                np.sin(projections[batch], out=features[batch, n_directions:])
                features[batch] *= math.sqrt(2 / self.length)
            yield features

    def _angles(self, rows: DenseSparseRows, row_indices: np.ndarray) -> np.ndarray:
        (scale_factors, dense_mean, weights), offsets = (
            self._parts,
            rows.starts[row_indices],
        )
        projections = (
            np.column_stack(
                [rows.common[row_indices] - dense_mean, np.ones(len(row_indices))]
            )
            @ weights
        )
        entry_counts = rows.starts[row_indices + 1] - offsets
        for position in range(entry_counts.max()):
            (active_rows,) = (entry_counts > position).nonzero()
            entry_indices = offsets[active_rows] + position
            terms = self.directions.take(
                slots := rows.rare.slots[entry_indices], axis=0
            )
            terms *= (rows.rare.amounts[entry_indices] * scale_factors[slots])[:, None]
            terms += projections.take(active_rows, axis=0)
            projections[active_rows] = terms
        return projections

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The scale factor of every slot, and the means and projection weights of the common slots.

        The last row of the weights is the constant offset for zeros in all other slots.
        """
        mean = self.scaler.mean
        std = self.scaler.std
        is_common = self.is_common
        scale_factors = np.divide(
            math.sqrt(2 * self.gamma), std, out=np.zeros(len(std)), where=std > 0
        )
        zero_offset = np.where(is_common, 0, -mean * scale_factors) @ self.directions
        return (
            scale_factors,
            mean[is_common],
            np.vstack(
                [
                    scale_factors[is_common, None] * self.directions[is_common],
                    zero_offset,
                ]
            ),
        )
