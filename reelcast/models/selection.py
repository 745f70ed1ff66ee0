"""Feature selection by statistical significance in a least-squares fit of the label."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, isnotnull

from reelcast.features.matrix import FeatureMatrix
from reelcast.models.least_squares import Fit, LinearFit
from reelcast.models.moments import pairwise_moments_with_flags
from reelcast.models.wide_fit import Products, WideFit
from reelcast.operators.frames import quoted

# Maximum width of a scatter matrix collected to the driver (32 MB at this size).
MAX_COLLECTED_WIDTH = 2048


class Verdict(NamedTuple):
    """A feature's selection status, its elimination step if any, and its p-value at that point."""

    status: str
    removed_in: int | None = None
    p_value: float | None = None


@dataclass(frozen=True)
class FeatureSelection:
    """One selection result per feature, in slot order."""

    verdicts: list[Verdict]

    @property
    def slots(self) -> list[int]:
        return [
            slot
            for slot, result in enumerate(self.verdicts)
            if result.status == "selected"
        ]


def fit_all_features(
    matrix: FeatureMatrix, candidates: Iterable[int] | None = None
) -> Fit | None:
    """Fit least squares on all labelled films, using all slots or only ``candidates``.

    Returns None if there are no labelled films. The scatter matrix is collected to the driver only if it is small.
    Otherwise it stays distributed, and the result is the same.
    """
    dense_values = array(*map(quoted, matrix.dense_features), "label")
    labelled = matrix.rows.where(isnotnull("label")).withColumn(
        "features", array_to_vector(dense_values)
    )
    moment_args = (labelled, "features", "indicator_slots", matrix.n_indicators)
    label_slot = matrix.width
    slots = np.array(
        [*matrix.dense_slots, label_slot, *matrix.indicator_range], np.int32
    )
    if len(slots) <= MAX_COLLECTED_WIDTH:
        moments = pairwise_moments_with_flags(*moment_args)
        return moments and LinearFit.of(
            moments.reordered(np.argsort(slots)), candidates
        )
    products = Products.of(*moment_args, slots)
    return products and WideFit(products, candidates)


def screen_features(fit: Fit | None, width: int) -> list[str]:
    """Return each feature's status: 'kept' if it is included in ``fit``, otherwise 'constant' or 'dependent'."""
    if fit is None:
        return ["constant"] * width
    fitted_slots = set(fit.slots)
    has_variance = fit.moments.varies
    return [
        (
            "kept"
            if slot in fitted_slots
            else "dependent" if has_variance[slot] else "constant"
        )
        for slot in range(width)
    ]


def eliminate_backward(
    fit: Fit | None, width: int, significance: float = 0.05
) -> FeatureSelection:
    """Repeatedly drop the least significant feature and refit, until no p-value exceeds ``significance``."""
    results = [Verdict(status) for status in screen_features(fit, width)]
    if fit is None:
        return FeatureSelection(results)
    removals = takewhile(lambda removal: removal[1] > significance, fit.weakest_first())
    for step, (slot, p_value) in enumerate(removals, start=1):
        results[slot] = Verdict("eliminated", step, p_value)
    final_fit = fit.restricted(
        [slot for slot in fit.slots if results[slot].status == "kept"]
    )
    for slot in final_fit.slots:
        results[slot] = Verdict("selected", None, final_fit.estimate(slot).p_value)
    return FeatureSelection(results)
