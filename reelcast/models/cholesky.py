"""Distributed, tiled, left-looking Cholesky factorization that drops linearly dependent columns.

Each step processes one tile column. Executors subtract the products of the earlier columns, then scale the result
by the diagonal tile's inverse factor. This takes two passes per ``SIDE`` features and writes every tile once.

The first tile is the *border*. It holds the intercept and the dense features, which overlap every other column and
would cause fill-in across all tiles if eliminated first. They are eliminated last instead, but still count as
earlier columns in the linear dependence check. The same steps are applied to the rows of an identity matrix to
produce the inverse of the factor.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reelcast.models import tiles
from reelcast.models.least_squares import orthonormalize
from reelcast.models.tiles import span

BORDER = 0


class CholeskyFactor(NamedTuple):
    """A factorization where ``root @ root.T`` is the inverse of the ``kept`` submatrix. Other rows of ``root`` are 0.

    ``passive`` is the factor's row for one border index that is never used as a pivot, keyed by tile column.
    """

    root: DataFrame
    kept: np.ndarray
    passive: dict[int, np.ndarray]

    @property
    def n_tiles(self) -> int:
        return len(self.kept) // tiles.SIDE

    def inverse_diagonal(self) -> np.ndarray:
        squares = tiles.map_to_tiles(
            self.root, lambda row, _, tile: (row, 0, np.sum(tile**2, axis=1))
        )
        return tiles.collect_vectors(tiles.added(squares), self.n_tiles)[0]

    def transposed_root_times(self, vector: np.ndarray) -> dict[int, np.ndarray]:
        terms = tiles.map_to_tiles(
            self.root, lambda row, col, tile: (0, col, vector[span(row)] @ tile)
        )
        return {
            col: segment
            for (_, col), segment in tiles.collect_tiles(tiles.added(terms)).items()
        }

    def root_times(self, segments: Mapping[int, np.ndarray]) -> np.ndarray:
        terms = tiles.map_to_tiles(
            self.root,
            lambda row, col, tile: (
                row,
                0,
                np.sum(tile * segments.get(col, 0), axis=1),
            ),
        )
        return tiles.collect_vectors(tiles.added(terms), self.n_tiles)[0]


def factorize(
    entries: DataFrame, tolerances: np.ndarray, passive_index: int, max_rank: int
) -> CholeskyFactor:
    """Factorize a positive semi-definite matrix, given as ``entries(i, j, amount)`` for both triangles.

    A column is kept if its diagonal entry, after eliminating the earlier kept columns, is at least its tolerance.
    ``tolerances`` must be padded to whole tiles, with infinity wherever there is no column.
    """
    side = tiles.SIDE
    n_tiles = len(tolerances) // tiles.SIDE
    tile_tolerances = tolerances.reshape(n_tiles, side)
    matrix = tiles.stored(
        tiles.from_entries(
            entries.where(f"i < {side} OR j div {side} BETWEEN 1 AND i div {side}")
        )
    )
    (corner,) = tiles.collect_tiles(matrix.where(f"column = {BORDER}")).values()
    border_pivots, _ = orthonormalize(
        corner, range(side), tile_tolerances[BORDER], max_rank
    )
    is_pivot = np.zeros((n_tiles, side), bool)
    passive_row = {}
    is_pivot[BORDER, border_pivots] = True

    # The table holds the factor's tile rows, followed by those of its inverse.
    factor = tiles.TileTable(entries.sparkSession)
    for step in [*range(1, n_tiles), BORDER]:
        pending = factor.tiles.where(f"row = {BORDER} OR row >= {step or n_tiles}")
        updates = tiles.multiply_transposed(
            pending, factor.tiles.where(f"row = {step}"), step, lambda _: -1
        )
        panel = tiles.stored(
            tiles.added(matrix.where(f"column = {step}").union(updates))
        )
        local_tiles = tiles.collect_tiles(panel.where(f"row IN ({BORDER}, {step})"))
        diagonal, border = (
            local_tiles.get((row, step), np.zeros((side, side)))
            for row in (step, BORDER)
        )
        if step != BORDER:
            border_projection = (
                orthonormalize(corner, border_pivots)[1] @ border[border_pivots]
            )
            schur = diagonal - border_projection.T @ border_projection
            is_pivot[
                step,
                orthonormalize(
                    schur, range(side), tile_tolerances[step], max_rank - is_pivot.sum()
                )[0],
            ] = True
        if is_pivot[step].any():
            scaling = np.zeros((side, is_pivot[step].sum()))
            scaling[is_pivot[step]] = orthonormalize(
                diagonal, np.flatnonzero(is_pivot[step])
            )[1].T
            factor.append(_scaled(panel, scaling, n_tiles))
            corner, passive_row[step] = (
                corner - (border @ scaling) @ (border @ scaling).T,
                border[passive_index] @ scaling,
            )
    root = factor.tiles.where(f"row >= {n_tiles}").selectExpr(
        f"row - {n_tiles} AS row", "column", "numbers"
    )
    return CholeskyFactor(root, is_pivot.ravel(), passive_row)


def _scaled(panel: DataFrame, scaling: np.ndarray, n_tiles: int) -> DataFrame:
    """Scale a tile column. The diagonal tile is no longer needed, so the scaled identity tile replaces it."""

    def scale_tile(
        row: int, step: int, tile: np.ndarray
    ) -> tuple[int, int, np.ndarray]:
        return (
            (n_tiles + step, step, scaling)
            if row == step
            else (row, step, tile @ scaling)
        )

    return tiles.map_to_tiles(panel, scale_tile)
