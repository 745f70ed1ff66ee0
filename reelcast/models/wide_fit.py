"""Distributed least squares for feature sets whose Gram matrix does not fit on one machine.

The Gram matrix is stored and factorized in Spark, and is as sparse as the indicator features. The driver holds
only a few fixed-size tiles and vectors with one value per feature.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, zip_with

from reelcast.concurrency import run_concurrently
from reelcast.models import tiles
from reelcast.models.cholesky import factorize
from reelcast.models.least_squares import COLLINEARITY_TOLERANCE, Fit
from reelcast.models.moments import (
    Moments,
    flag_cooccurrences,
    means_by_flag,
    pairwise_moments,
    append_flag_moments,
)
from reelcast.models.wide_elimination import iter_wide_removals
from reelcast.operators.frames import constant, small_frame, union_by_name
from reelcast.sources.workspace import materialize

# The intercept and label occupy the first positions in the factor, followed by the features.
_INTERCEPT, _LABEL, _FIRST_FEATURE = range(3)


class Products(NamedTuple):
    """A sparse Gram matrix, materialized as ``entries(slot, other, amount)``, with per-column ``moments``.

    An intercept slot of ones follows the label. Dense columns are centred, but indicators are left uncentred to
    keep the matrix sparse; the intercept compensates for this.
    """

    moments: Moments
    entries: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        vector_col: str,
        flags_col: str,
        n_flags: int,
        slots: np.ndarray,
    ) -> "Products | None":
        """Compute the distributed equivalent of :func:`~reelcast.models.moments.pairwise_moments_with_flags`.

        ``slots`` maps each input column to its output slot.
        """
        spark = df.sparkSession
        intercept_slot = len(slots)
        dense, flag_means = run_concurrently(
            spark,
            lambda: pairwise_moments(df, vector_col),
            lambda: materialize(means_by_flag(df, vector_col, flags_col)),
        )
        if dense is None:
            return None
        counts = np.zeros(n_flags)
        n_dense = len(dense.mean)
        counts.put(
            *(
                values.to_numpy()
                for values in flag_means.select("flag", "count").toArrow().columns
            )
        )

        dense_entries = [
            (i, j, dense.scatter[i, j]) for i, j in zip(*np.triu_indices(n_dense))
        ] + [(intercept_slot, intercept_slot, dense.count)]
        global_means = constant(dense.mean.tolist(), "array<double>")
        mean_deltas = posexplode(
            zip_with(
                vector_to_array("mean"),
                global_means,
                lambda mean, global_mean: mean - global_mean,
            )
        )
        flag_index_expr = f"flag + {n_dense} AS i"
        parts = [
            small_frame(spark, dense_entries, "i int, j int, amount double"),
            flag_means.select("*", mean_deltas).selectExpr(
                flag_index_expr, "pos AS j", "count * col AS amount"
            ),
            flag_means.selectExpr(
                flag_index_expr, f"{intercept_slot} AS j", "count AS amount"
            ),
            flag_cooccurrences(df, flags_col).selectExpr(
                flag_index_expr, f"other + {n_dense} AS j", "count AS amount"
            ),
        ]
        slot_lookup = constant([*slots.tolist(), intercept_slot], "array<int>")
        entries = union_by_name(parts).select(
            slot_lookup[col("i")].alias("slot"),
            slot_lookup[col("j")].alias("other"),
            "amount",
        )
        return cls(
            append_flag_moments(dense, counts).reordered(np.argsort(slots)),
            materialize(entries),
        )

    def among(self, slots: np.ndarray) -> DataFrame:
        """Return the full symmetric submatrix as ``(i, j, amount)`` rows, indexed by position in ``slots``."""
        positions = np.full(len(self.moments.mean) + 1, -1)
        positions[slots] = range(len(slots))
        position_lookup = constant(positions.tolist(), "array<int>")
        indexed = self.entries.withColumns(
            {"i": position_lookup[col("slot")], "j": position_lookup[col("other")]}
        )
        symmetric_pairs = (
            "inline(array_distinct(array(struct(i, j), struct(j AS i, i AS j))))"
        )
        return indexed.where("least(i, j) >= 0").selectExpr(symmetric_pairs, "amount")


class WideFit(Fit):
    """Distributed equivalent of :class:`~reelcast.models.least_squares.LinearFit` for any number of features."""

    def __init__(self, products: Products, candidates: Iterable[int] | None = None):
        self._products = products
        self.moments = products.moments
        label_slot = len(self.moments.mean) - 1
        varies = self.moments.varies
        squares = self.moments.squares
        candidate_slots = np.fromiter(
            range(label_slot) if candidates is None else candidates, int
        )
        self._offered = candidate_slots[varies[candidate_slots]]
        self._features = slice(_FIRST_FEATURE, _FIRST_FEATURE + len(self._offered))

        pivot_thresholds = np.full(
            self._features.stop + -self._features.stop % tiles.SIDE, np.inf
        )
        pivot_thresholds[_INTERCEPT], pivot_thresholds[self._features] = (
            0.0,
            COLLINEARITY_TOLERANCE * squares[self._offered],
        )
        entries = products.among(np.array([label_slot + 1, label_slot, *self._offered]))
        self._factor = factor = factorize(
            entries, pivot_thresholds, _LABEL, self.moments.count
        )
        self._coefficients, self._variances = run_concurrently(
            entries.sparkSession,
            lambda: factor.root_times(factor.passive),
            factor.inverse_diagonal,
        )
        self.slots = self._offered[factor.kept[self._features]].tolist()
        self.coefficients, self._factors = self._by_slot(
            self._coefficients
        ), self._by_slot(self._variances)
        self.residual_squares = max(
            squares[label_slot] - sum(part @ part for part in factor.passive.values()),
            0.0,
        )

    @cached_property
    def mean_leverage(self) -> float:
        parts = self._factor.transposed_root_times(self._by_position(self.moments.mean))
        return sum(part @ part for part in parts.values())

    def variance_factor(self, slot: int) -> float:
        return self._factors[slot]

    def solve(self, scatter: np.ndarray) -> np.ndarray:
        return self._by_slot(
            self._factor.root_times(
                self._factor.transposed_root_times(self._by_position(scatter))
            )
        )

    def restricted(self, slots: Iterable[int]) -> "WideFit":
        return WideFit(self._products, slots)

    def _removals(self) -> Iterator[tuple[int, float]]:
        for position, loss in iter_wide_removals(
            self._factor, self._features, self._coefficients, self._variances
        ):
            yield int(self._offered[position - _FIRST_FEATURE]), loss

    def _by_position(self, by_slot: np.ndarray) -> np.ndarray:
        vector = np.zeros(len(self._factor.kept))
        vector[self._features] = by_slot[self._offered]
        return vector

    def _by_slot(self, by_position: np.ndarray) -> np.ndarray:
        vector = np.zeros(len(self.moments.mean) - 1)
        vector[self._offered] = by_position[self._features]
        return vector
