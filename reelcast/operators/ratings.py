"""Deduplicate, join and impute audience ratings, which may have missing keys, duplicates or conflicting values."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from reelcast.operators.frames import alias_columns, quoted
from reelcast.operators.groups import group_means
from reelcast.operators.joins import fits_broadcast, join_lookup, join_matches
from reelcast.sources.schemas import SIDE_PREFIX
from reelcast.sources.workspace import materialize

RATING_KEY = ["split", "imdb_id"]
PEER_KEY = ["release_year", "original_language"]

# Fallback values for films with no rating data.
DEFAULTS = {"rating": 1.5, "total_votes": 6.0}
MEASURES = list(DEFAULTS)


def resolve_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to one row per key: 'matched' with its values if all rows agree, otherwise 'conflict' with nulls."""
    n_rows = count("*")
    measures = _measure_columns(ratings)
    consistency_checks = (
        (count(col) == 0) | ((count(col) == n_rows) & (F.min(col) == F.max(col)))
        for col in measures.values()
    )
    is_consistent = reduce(and_, consistency_checks)
    return (
        _drop_null_keys(ratings)
        .groupBy(*RATING_KEY)
        .agg(
            *alias_columns(
                {
                    name: when(is_consistent, F.min(col))
                    for name, col in measures.items()
                }
            ),
            when(is_consistent, "matched").otherwise("conflict").alias("rating_status"),
        )
    )


def join_resolved_ratings(films: DataFrame, resolved: DataFrame) -> DataFrame:
    """Join each film to its resolved rating and ``rating_status``, preserving the row count."""
    return join_lookup(films, resolved, RATING_KEY).fillna({"rating_status": "none"})


def join_all_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left-join all matching rating rows without deduplicating, and add each film's match count as ``n_matches``."""
    ratings = _drop_null_keys(ratings)
    counts = ratings.groupBy(*RATING_KEY).agg(count("*").alias("n_matches"))
    films_with_counts = join_lookup(films, counts, RATING_KEY).fillna({"n_matches": 0})
    unmatched = films_with_counts.where(F.col("n_matches") == 0)
    return join_matches(films_with_counts, ratings, RATING_KEY).unionByName(
        unmatched, allowMissingColumns=True
    )


def conflicting_versions(ratings: DataFrame) -> DataFrame:
    """Return the rows to quarantine: each distinct row of a conflicting key, with its count in ``copies``."""
    in_conflict = F.col("rating_status") == "conflict"
    # Materialize for a reliable size estimate. If few keys conflict, a broadcast join drops the rest during the scan.
    conflict_keys = materialize(
        resolve_ratings(ratings).where(in_conflict).select(*RATING_KEY, "rating_status")
    )
    if fits_broadcast(conflict_keys):
        return _count_versions(
            ratings.join(broadcast(conflict_keys), RATING_KEY, "left_semi")
        )
    versions = _count_versions(ratings).withColumn(
        "_version", xxhash64(*_measure_columns(ratings).values())
    )
    versions_with_status = join_lookup(
        versions, conflict_keys, RATING_KEY, spread_by="_version"
    )
    return versions_with_status.where(in_conflict).drop("rating_status", "_version")


def find_duplicate_keys(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the keys with multiple rating rows and the number of extra rows a plain join would add for each."""
    duplicates = (
        _count_versions(ratings)
        .groupBy(*RATING_KEY)
        .agg(F.sum("copies").alias("n_rows"), count("*").alias("n_versions"))
        .where(F.col("n_rows") > 1)
        .withColumn("conflicting", F.col("n_versions") > 1)
    )
    film_counts = films.groupBy(*RATING_KEY).agg(count("*").alias("n_films"))
    return (
        duplicates.join(film_counts, RATING_KEY, "left")
        .fillna({"n_films": 0})
        .withColumn("extra_rows", F.col("n_films") * (F.col("n_rows") - 1))
    )


def peer_means(films: DataFrame) -> DataFrame:
    """Compute the mean observed rating and vote count per release year and language."""
    return group_means(
        films,
        PEER_KEY,
        {"mean_rating": "rating", "mean_votes": "total_votes"},
        n_films=count("*"),
        n_rated=count("rating"),
        n_voted=count("total_votes"),
    )


def impute(films: DataFrame, means: DataFrame) -> DataFrame:
    """Impute missing values from :func:`peer_means`, falling back to ``DEFAULTS``, and record each value's source."""
    columns = (
        ("rating", "mean_rating", "rating_source"),
        ("total_votes", "mean_votes", "votes_source"),
    )
    imputed = {}
    for value_col, mean_col, source_col in columns:
        imputed[value_col] = coalesce(value_col, mean_col, lit(DEFAULTS[value_col]))
        imputed[source_col] = (
            when(isnotnull(value_col), "own")
            .when(isnotnull(mean_col), "group")
            .otherwise("constant")
        )
    lookup = means.select(*PEER_KEY, "mean_rating", "mean_votes")
    return (
        join_lookup(films, lookup, PEER_KEY)
        .withColumns(imputed)
        .drop("mean_rating", "mean_votes")
    )


def fill_defaults(films: DataFrame) -> DataFrame:
    """Fill missing ratings and vote counts using only ``DEFAULTS``."""
    return films.fillna(DEFAULTS)


def _measure_columns(ratings: DataFrame) -> dict[str, Column]:
    """Return the columns compared to detect conflicts: rating, votes and any ``SIDE_PREFIX`` columns."""
    return {
        name: F.col(quoted(name))
        for name in ratings.columns
        if name in MEASURES or name.startswith(SIDE_PREFIX)
    }


def _drop_null_keys(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("imdb_id").isNotNull())


def _count_versions(ratings: DataFrame) -> DataFrame:
    return (
        _drop_null_keys(ratings)
        .groupBy(*RATING_KEY, *_measure_columns(ratings).values())
        .agg(count("*").alias("copies"))
    )
