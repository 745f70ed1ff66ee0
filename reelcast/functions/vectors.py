"""Column expressions for MLlib vectors and arrays."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    lit,
    struct,
    transform,
    unwrap_udt,
)

from reelcast.operators.frames import constant


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda, which then
    re-evaluates it for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nonzero_entries(vector: Column | str) -> Column:
    """Return the nonzero entries as ``(slot, amount)`` structs in index order, without densifying sparse vectors."""
    unwrapped = unwrap_udt(vector)

    def to_entry(value: Column, position: Column) -> Column:
        return struct(
            coalesce(unwrapped["indices"][position], position).alias("slot"),
            value.alias("amount"),
        )

    return F.filter(
        transform(unwrapped["values"], to_entry), lambda entry: entry["amount"] != 0
    )


def dot(vector: Column | str, weights: np.ndarray) -> Column:
    """Compute the dot product of a vector column and ``weights``."""
    weights_col = constant(weights.tolist(), "array<double>")
    return aggregate(
        nonzero_entries(vector),
        lit(0.0),
        lambda acc, x: acc + x.amount * weights_col[x.slot],
    )
