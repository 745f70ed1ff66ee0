"""Per-feature drift between two versions of the feature matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from reelcast.features.matrix import FeatureMatrix
from reelcast.operators.frames import constant, quoted
from reelcast.operators.joins import join_lookup
from reelcast.sources.schemas import FILM_KEY, SPLITS
from reelcast.sources.workspace import materialize

# Relative tolerance: a value counts as changed if |after - before| > DRIFT_TOLERANCE * max(|before|, 1).
DRIFT_TOLERANCE = 1e-6

_SIDES = ("before", "after")


def compare_matrices(before: FeatureMatrix, after: FeatureMatrix) -> DataFrame:
    """Return each feature's status, before and after slots and means, and number of changed films per split.

    Covers the features of either matrix; both must have the same dense features. Only films present in both can
    count as changed, and a feature missing from a matrix is treated as 0 there. Indicators are compared in sparse
    form, so the cost scales with the number of nonzero entries.
    """
    matrices = dict(zip(_SIDES, (before, after)))
    changes = _dense_changes(matrices).unionByName(_indicator_changes(matrices))
    slots = [
        matrix.name_table().withColumnRenamed("slot", f"slot_{side}")
        for side, matrix in matrices.items()
    ]
    status = (
        when(isnull("slot_before"), "added")
        .when(isnull("slot_after"), "dropped")
        .otherwise("kept")
    )

    def mean(side: str) -> Column:
        mean_value = try_divide(
            coalesce(f"sum_{side}", lit(0.0)), lit(matrices[side].rows.count())
        )
        return when(isnotnull(f"slot_{side}"), mean_value).alias(f"mean_{side}")

    change_counts = (
        coalesce(split, lit(0)).alias(f"{split}_changed") for split in SPLITS
    )
    features = (
        slots[0].join(slots[1], "feature", "full").join(changes, "feature", "left")
    )
    return features.select(
        "feature",
        status.alias("status"),
        "slot_before",
        "slot_after",
        *map(mean, _SIDES),
        *change_counts,
    )


def _join_before_after(matrices: dict[str, FeatureMatrix], values: Column) -> DataFrame:
    before, after = (
        matrix.rows.select(*FILM_KEY, values.alias(side))
        for side, matrix in matrices.items()
    )
    return before.join(after, FILM_KEY, "full")


def _dense_changes(matrices: dict[str, FeatureMatrix]) -> DataFrame:
    names = list(matrices["before"].dense_features)
    films = _join_before_after(matrices, array(*map(quoted, names)))
    value_arrays = (coalesce(side, array()).alias(side) for side in _SIDES)
    features = constant(names, "array<string>").alias("feature")
    return _summarize_changes(
        films.select("split", inline(arrays_zip(features, *value_arrays)))
    )


def _indicator_changes(matrices: dict[str, FeatureMatrix]) -> DataFrame:
    films = materialize(_join_before_after(matrices, col("indicator_slots")))

    def explode_indicators(side: str) -> DataFrame:
        values = (
            when(isnotnull(name), float(name == side)).alias(name) for name in _SIDES
        )
        exploded_df = films.select(*FILM_KEY, *values, explode(side).alias("slot"))
        return join_lookup(
            exploded_df,
            matrices[side].layout.selectExpr("slot", "indicator AS feature"),
            ["slot"],
        )

    grouped = (
        explode_indicators("before")
        .unionByName(explode_indicators("after"))
        .groupBy(*FILM_KEY, "feature")
    )
    return _summarize_changes(
        grouped.agg(*(F.max(side).alias(side) for side in _SIDES))
    )


def _summarize_changes(df: DataFrame) -> DataFrame:
    """Aggregate ``(split, feature, before, after)`` rows by feature. A side is null if that matrix lacks the film."""
    is_changed = F.abs(col("after") - col("before")) > DRIFT_TOLERANCE * greatest(
        F.abs("before"), lit(1.0)
    )
    return df.groupBy("feature").agg(
        *(F.sum(side).alias(f"sum_{side}") for side in _SIDES),
        *(
            count_if(is_changed & (col("split") == split)).alias(split)
            for split in SPLITS
        ),
    )
