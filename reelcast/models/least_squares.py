"""Ordinary least squares from pairwise moments whose last column is the label.

Spark aggregates the rows once; fitting any subset of the features is then a small matrix problem.
MLlib's ``LinearRegression`` would rescan the data for each fit, and gives no p-values when features
are collinear, as some film features always are.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from reelcast.models.moments import Moments
from reelcast.models.student_t import two_sided_p

# A feature is collinear if the preceding features leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-9

# A fit is perfect if it leaves less than this fraction of the label variance unexplained: the rest is rounding error.
_PERFECT_FIT_TOLERANCE = 1e-13

# Features whose removal losses are within this relative tolerance are tied, and the earlier one is removed first.
TIE_TOLERANCE = 1e-9

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-12


class CoefficientEstimate(NamedTuple):
    """A coefficient and its significance statistics, which are None if the fit has no residual variance."""

    coefficient: float
    std_error: float | None = None
    t_value: float | None = None
    p_value: float | None = None


class Fit(ABC):
    """A regression of the label on an intercept and the features in ``slots``.

    ``coefficients`` has one entry per feature, 0 outside ``slots``. ``mean_leverage`` is the quadratic form
    of the feature means with the inverse scatter matrix.
    """

    moments: Moments
    slots: list[int]
    coefficients: np.ndarray
    residual_squares: float
    mean_leverage: float

    @abstractmethod
    def variance_factor(self, slot: int) -> float:
        """Return the slot's diagonal entry of the inverse scatter matrix."""

    @abstractmethod
    def restricted(self, slots: Iterable[int]) -> "Fit":
        """Return a new fit on a subset of the features."""

    @abstractmethod
    def solve(self, label_scatter: np.ndarray) -> np.ndarray:
        """Solve for the coefficients of another label on the same rows, given its scatter with each feature."""

    @abstractmethod
    def _removals(self) -> Iterator[tuple[int, float]]:
        """Yield the results of :func:`iter_removals`, identifying each feature by its slot."""

    def weakest_first(self) -> Iterator[tuple[int, float]]:
        """Yield ``(slot, p_value)`` in backward elimination order, dropping the least significant feature each step."""
        if self.residual_variance is None:
            return
        rss = self.residual_variance * self.residual_df
        for dof, (slot, loss) in enumerate(self._removals(), start=self.residual_df):
            yield slot, two_sided_p(math.sqrt(loss * dof / rss), dof)
            rss += loss

    @property
    def intercept(self) -> float:
        return float(self.moments.mean[-1] - self.moments.mean[:-1] @ self.coefficients)

    @property
    def residual_df(self) -> int:
        return self.moments.count - len(self.slots) - 1

    @cached_property
    def residual_variance(self) -> float | None:
        """The residual variance, or None if the fit is perfect or has no residual degrees of freedom."""
        rss = self.residual_squares
        tss = self.moments.squares[-1]
        if self.residual_df == 0 or tss == 0 or rss < _PERFECT_FIT_TOLERANCE * tss:
            return None
        return rss / self.residual_df

    def estimate(self, slot: int) -> CoefficientEstimate:
        return self._judged(float(self.coefficients[slot]), self.variance_factor(slot))

    def intercept_estimate(self) -> CoefficientEstimate:
        return self._judged(self.intercept, 1 / self.moments.count + self.mean_leverage)

    def _judged(
        self, coefficient: float, variance_factor: float
    ) -> CoefficientEstimate:
        if self.residual_variance is None:
            return CoefficientEstimate(coefficient)
        std_error = float(np.sqrt(self.residual_variance * variance_factor))
        t_value = coefficient / std_error
        p_value = two_sided_p(t_value, self.residual_df)
        return CoefficientEstimate(
            coefficient, std_error, t_value, p_value if p_value >= MIN_P_VALUE else 0.0
        )


@dataclass(frozen=True, eq=False)
class LinearFit(Fit):
    """A fit whose pairwise moments and ``inverse`` feature scatter matrix are small enough to hold in memory."""

    moments: Moments
    slots: list[int]
    inverse: np.ndarray

    @classmethod
    def of(
        cls, moments: Moments, candidates: Iterable[int] | None = None
    ) -> "LinearFit":
        """Fit on all features, or on the given slots, skipping any that are constant or collinear with earlier ones."""
        thresholds = np.where(
            moments.varies, COLLINEARITY_TOLERANCE * moments.squares, np.inf
        )
        candidate_slots = (
            range(len(thresholds) - 1) if candidates is None else candidates
        )
        slots, basis = orthonormalize(
            moments.scatter, candidate_slots, thresholds, moments.count - 1
        )
        return cls(moments, slots, basis.T @ basis)

    @cached_property
    def coefficients(self) -> np.ndarray:
        return self.solve(self.moments.scatter[:-1, -1])

    def solve(self, label_scatter: np.ndarray) -> np.ndarray:
        """Solve the normal equations, with one step of iterative refinement to correct rounding error."""
        coefficients = np.zeros(len(label_scatter))
        for _ in range(2):
            residual = label_scatter - self.moments.scatter[:-1, :-1] @ coefficients
            coefficients[self.slots] += self.inverse @ residual[self.slots]
        return coefficients

    @property
    def residual_squares(self) -> float:
        return self.mean_squared_error(self.moments) * self.moments.count

    @property
    def mean_leverage(self) -> float:
        mean = self.moments.mean[self.slots]
        return mean @ self.inverse @ mean

    def variance_factor(self, slot: int) -> float:
        return self.inverse.diagonal()[self.slots.index(slot)]

    def restricted(self, slots: Iterable[int]) -> "LinearFit":
        return LinearFit.of(self.moments, slots)

    def mean_squared_error(self, moments: Moments) -> float:
        """Compute the MSE on any dataset, including held-out data, from its moments alone."""
        contrast = np.append(-self.coefficients, 1.0)
        bias = moments.mean @ contrast - self.intercept
        return float(
            max(contrast @ moments.scatter @ contrast, 0.0) / moments.count + bias**2
        )

    def _removals(self) -> Iterator[tuple[int, float]]:
        return (
            (self.slots[index], loss)
            for index, loss in iter_removals(
                self.inverse, self.coefficients[self.slots]
            )
        )


def orthonormalize(
    gram: np.ndarray,
    candidates: Iterable[int],
    thresholds: np.ndarray | None = None,
    max_rank: float = math.inf,
) -> tuple[list[int], np.ndarray]:
    """Orthonormalize the candidate columns in order, using only their Gram matrix.

    With ``thresholds``, a column is selected only if its squared norm, after projecting out the columns already
    selected, is at least its threshold. Returns the selected columns and the inverse of their Cholesky factor.
    """
    selected, basis = [], np.zeros_like(gram)
    for column in candidates:
        rank = len(selected)
        if rank >= max_rank:
            break
        projection = basis[:rank, :rank] @ gram[selected, column]
        rss = gram[column, column] - projection @ projection
        if thresholds is None or rss >= thresholds[column]:
            basis[rank, : rank + 1] = np.append(
                -projection @ basis[:rank, :rank], 1
            ) / math.sqrt(rss)
            selected.append(column)
    return selected, basis[: len(selected), : len(selected)]


def iter_removals(
    inverse: np.ndarray, coefficients: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Repeatedly remove the feature whose removal adds the least squared error, yielding its index and that loss.

    Removing a feature is a rank-one update of the inverse. Only the required columns are
    updated, so each step is much cheaper than refitting.
    """
    coefficients = coefficients.copy()
    variance_factors = inverse.diagonal().copy()
    remaining = list(range(len(inverse)))
    updates = np.zeros_like(inverse)
    for step in range(len(inverse)):
        weakest = remaining.pop(
            find_weakest_feature(
                coefficients[remaining] ** 2 / variance_factors[remaining]
            )
        )
        yield weakest, coefficients[weakest] ** 2 / variance_factors[weakest]

        column = inverse[weakest] - updates[:step, weakest] @ updates[:step]
        updates[step] = column / math.sqrt(column[weakest])
        coefficients -= column * (coefficients[weakest] / column[weakest])
        variance_factors -= updates[step] ** 2


def find_weakest_feature(losses: np.ndarray) -> int:
    """Return the index of the feature whose removal adds the least squared error. Ties go to the first."""
    return int(np.argmax(losses <= losses.min() * (1 + TIE_TOLERANCE)))
