"""Model error analysis by film segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from reelcast.features.matrix import FeatureMatrix
from reelcast.sources.schemas import FILM_KEY


def errors_by_segment(predictions: DataFrame, matrix: FeatureMatrix) -> DataFrame:
    """Compute each segment's bias, RMSE and worst-predicted film from ``(split, id, prediction)`` rows.

    Each film counts once per dimension and once per active indicator. Segments are partially aggregated
    before the shuffle, and indicator names are joined only after aggregation.
    """

    def make_segment(dimension: str, value: Column) -> Column:
        return struct(
            lit(dimension).alias("dimension"), value.cast("string").alias("segment")
        )

    base_segments = array(
        make_segment("all", lit("all")),
        make_segment("release_year", col("release_year").cast("int")),
        make_segment(
            "budget", when(col("original_budget") > 0, "known").otherwise("unknown")
        ),
        make_segment("rating_source", col("rating_source")),
    )
    segments = concat(
        base_segments,
        transform("indicator_slots", lambda slot: make_segment("indicator", slot)),
    )
    error = col("prediction") - col("label")
    worst = F.min(
        struct(-F.abs(error), col("id").alias("worst_id"), error.alias("worst_error"))
    )
    indicator_names = matrix.layout.select(
        inline(array(make_segment("indicator", col("slot")))), "indicator"
    )
    return (
        matrix.rows.where(isnotnull("label"))
        .join(predictions, FILM_KEY)
        .select("id", "label", "prediction", inline(segments))
        .groupBy("dimension", "segment")
        .agg(
            count("*").alias("n_films"),
            avg("label").alias("mean_label"),
            avg(error).alias("bias"),
            sqrt(avg(error**2)).alias("rmse"),
            *(worst[name].alias(name) for name in ("worst_id", "worst_error")),
        )
        .join(indicator_names, ["dimension", "segment"], "left")
        .withColumn("segment", coalesce("indicator", "segment"))
        .drop("indicator")
    )
