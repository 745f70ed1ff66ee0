"""Backward feature elimination on a distributed Cholesky factor.

Removing a feature is a rank-one downdate of the inverse. The downdate vectors are appended to the factor as
columns whose outer products are subtracted, so existing tiles are never rewritten.

The weakest feature depends on all previous removals, so finding each one separately would cost one distributed
pass per removal. Instead, a tile-sized batch of likely candidates is eliminated speculatively on the driver, and
a single pass validates that plan against all other features. The plan is accepted up to the first step at which
a feature outside the batch would have been weaker.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from reelcast.models import tiles
from reelcast.models.cholesky import CholeskyFactor
from reelcast.models.least_squares import (
    TIE_TOLERANCE,
    find_weakest_feature,
    orthonormalize,
    iter_removals,
)
from reelcast.models.tiles import span


class _RemovalPlan(NamedTuple):
    """A speculative sequence of feature removals.

    ``order`` holds the feature positions in removal order, and ``bars`` holds the loss of each removal. A step
    is valid only if no other feature has a lower loss.

    Multiplying a panel of the inverse's columns by ``scaling`` gives the downdate vectors. Each vector times its
    entry in ``weights`` is the amount that the removal subtracts from the coefficients.
    """

    order: np.ndarray
    bars: np.ndarray
    scaling: np.ndarray
    weights: np.ndarray


def iter_wide_removals(
    factor: CholeskyFactor,
    removable: slice,
    coefficients: np.ndarray,
    variances: np.ndarray,
) -> Iterator[tuple[int, float]]:
    """Yield the same removals as :func:`~reelcast.models.least_squares.iter_removals` from a distributed factor.

    ``variances`` is the diagonal of the inverse.
    """
    remaining = np.zeros_like(factor.kept)
    updates = tiles.TileTable(factor.root.sparkSession)
    n_tiles = factor.n_tiles
    remaining[removable] = factor.kept[removable]
    expected_steps = np.zeros(len(remaining))
    column = n_tiles
    while remaining.any():
        positions = np.flatnonzero(remaining)
        losses = coefficients[positions] ** 2 / variances[positions]
        candidate_indices = np.lexsort((losses, expected_steps[positions]))[
            : tiles.SIDE - 1
        ]
        batch = positions[np.union1d(candidate_indices, [find_weakest_feature(losses)])]

        panel = _inverse_columns(factor.root.union(updates.tiles), batch, n_tiles)
        (batch_inverse,) = tiles.collect_tiles(tiles.select_rows(panel, batch)).values()
        order, removal_losses = map(
            np.array, zip(*iter_removals(batch_inverse, coefficients[batch]))
        )
        scaling = np.zeros_like(batch_inverse)
        scaling[order] = orthonormalize(batch_inverse, order)[1].T
        plan = _RemovalPlan(
            batch[order], removal_losses, scaling, coefficients[batch] @ scaling
        )

        expected_steps = _find_first_violations(plan, panel, coefficients, variances)
        remaining[batch] = False
        n_accepted = max(int(expected_steps[remaining].min(initial=len(batch))), 1)
        remaining[plan.order[n_accepted:]], expected_steps[plan.order] = True, range(
            len(batch)
        )
        yield from zip(plan.order[:n_accepted].tolist(), removal_losses.tolist())

        deltas = tiles.collect_vectors(
            _commit(plan, n_accepted, panel, updates, column), n_tiles, 2
        )
        coefficients = coefficients - deltas[0]
        variances = variances - deltas[1]
        column = column + 1


def _inverse_columns(
    signed_factor: DataFrame, positions: np.ndarray, first_negative: int
) -> DataFrame:
    selected_rows = tiles.select_rows(signed_factor, positions)
    terms = tiles.multiply_transposed(
        signed_factor,
        selected_rows,
        0,
        lambda column: 1 if column < first_negative else -1,
    )
    return tiles.stored(tiles.added(terms))


def _find_first_violations(
    plan: _RemovalPlan,
    panel: DataFrame,
    coefficients: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Return the first step at which each feature is weaker than the planned removal, or the step count if none."""

    def check_tile(
        row: int, column: int, tile: np.ndarray
    ) -> tuple[int, int, np.ndarray]:
        row_slice = span(row)
        vectors = tile @ plan.scaling[:, :-1]
        coefficient = np.cumsum(
            np.column_stack([coefficients[row_slice], -vectors * plan.weights[:-1]]),
            axis=1,
        )
        variance = np.cumsum(
            np.column_stack([variances[row_slice], -(vectors**2)]), axis=1
        )
        removed_on_tie = (
            np.arange(row_slice.start, row_slice.stop)[:, None] < plan.order
        )
        violations = coefficient**2 < variance * plan.bars * np.where(
            removed_on_tie, 1 + TIE_TOLERANCE, 1 - TIE_TOLERANCE
        )
        return (
            row,
            column,
            np.where(
                violations.any(axis=1), violations.argmax(axis=1), len(plan.order)
            ),
        )

    return tiles.collect_vectors(
        tiles.map_to_tiles(panel, check_tile), len(variances) // tiles.SIDE
    )[0]


def _commit(
    plan: _RemovalPlan,
    n_steps: int,
    panel: DataFrame,
    updates: tiles.TileTable,
    column: int,
) -> DataFrame:
    """Append the first ``n_steps`` downdate vectors and return the coefficient and variance deltas to subtract."""
    scaling = plan.scaling[:, :n_steps]
    weights = plan.weights[:n_steps]

    def compute_deltas(
        row: int, _: int, vectors: np.ndarray
    ) -> tuple[int, int, np.ndarray]:
        return row, 0, np.column_stack([vectors @ weights, np.sum(vectors**2, axis=1)])

    appended = updates.append(
        tiles.map_to_tiles(panel, lambda row, _, tile: (row, column, tile @ scaling))
    )
    return tiles.map_to_tiles(appended.where(f"column = {column}"), compute_deltas)
