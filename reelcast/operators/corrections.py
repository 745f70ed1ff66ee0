"""Manual corrections: ``(seq, split, id, field_name, new_value)`` records that each overwrite one field of a film."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, when

from reelcast.operators.frames import alias_columns
from reelcast.operators.joins import join_lookup
from reelcast.operators.ordering import with_neighbour
from reelcast.sources.schemas import CORRECTIONS, FILM_KEY

# Maps each correctable field to the splits that contain it.
CORRECTABLE_FIELDS = {"budget": ("train", "test"), "revenue": ("train",)}


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Aggregate batch or streaming corrections into one row per corrected film.

    For each field, ``<field>_seq`` is the highest seq and ``<field>_fix`` is its value. ``n_corrections``
    includes superseded corrections.
    """
    aggregations = {"n_corrections": count("*")}
    for field in CORRECTABLE_FIELDS:
        seq = when(col("field_name") == field, col("seq"))
        aggregations[f"{field}_fix"] = max_by("new_value", seq)
        aggregations[f"{field}_seq"] = F.max(seq)
    return (
        corrections.where(_targets_correctable_field())
        .groupBy(*FILM_KEY)
        .agg(*alias_columns(aggregations))
    )


def overwrite_corrected_fields(
    films: DataFrame, latest: DataFrame, how: str = "left"
) -> DataFrame:
    """Apply the latest corrected values to ``films``. With ``how='inner'``, return only the corrected films."""
    corrected_cols = {
        field: coalesce(f"{field}_fix", field) for field in CORRECTABLE_FIELDS
    }
    return (
        films.join(latest, FILM_KEY, how)
        .withColumns(corrected_cols)
        .drop(*[f"{field}_fix" for field in CORRECTABLE_FIELDS])
    )


def correct(films: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply all corrections in one join. The highest seq takes precedence, and unknown films are ignored."""
    return overwrite_corrected_fields(films, latest_corrections(corrections)).drop(
        "n_corrections"
    )


def audit_corrections(films: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return each correction with its ``outcome``, the ``old_value`` it replaced and a ``changed`` flag."""
    with_previous = with_neighbour(
        corrections,
        [*FILM_KEY, "field_name"],
        "seq",
        -1,
        {"previous_value": "new_value"},
    )
    targets = films.select(*FILM_KEY, *CORRECTABLE_FIELDS).join(
        latest_corrections(corrections), FILM_KEY
    )

    latest_seq = _column_for_field("{}_seq")
    has_target = latest_seq.isNotNull()
    old_value = when(has_target, coalesce("previous_value", _column_for_field("{}")))
    outcome = (
        when(~has_target, "no_target")
        .when(col("seq") < latest_seq, "superseded")
        .otherwise("applied")
    )
    return join_lookup(with_previous, targets, FILM_KEY, spread_by="seq").select(
        *CORRECTIONS.names,
        outcome.alias("outcome"),
        old_value.alias("old_value"),
        (has_target & ~old_value.eqNullSafe(col("new_value"))).alias("changed"),
    )


def _targets_correctable_field() -> Column:
    conditions = (
        (col("field_name") == field) & col("split").isin(*splits)
        for field, splits in CORRECTABLE_FIELDS.items()
    )
    return reduce(or_, conditions)


def _column_for_field(template: str) -> Column:
    """Select, for each row, the column named by formatting ``template`` with its ``field_name``."""
    return coalesce(
        *[
            when(col("field_name") == field, col(template.format(field)))
            for field in CORRECTABLE_FIELDS
        ]
    )
