"""Aggregate features that compare a film with others of the same release year or rating.

Each is a small aggregate joined back to the films. A window function would put all films of a year in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, try_divide

from reelcast.features.definitions import rating_group
from reelcast.operators.groups import exact_medians, group_means
from reelcast.operators.joins import join_lookup

YEAR = "release_year"

_YEARLY_MEANS = {
    "mean_runtime_by_year": "runtime",
    "mean_popularity_by_year": "popularity",
    "mean_budget_by_year": "log_budget",
}


def year_statistics(films: DataFrame) -> DataFrame:
    """Compute the mean runtime, popularity and log budget, and the exact median log budget, for each year."""
    medians = exact_medians(films, YEAR, "log_budget", "median_budget_by_year")
    return join_by_year(group_means(films, [YEAR], _YEARLY_MEANS), medians)


def votes_by_year(imputed: DataFrame) -> DataFrame:
    return group_means(imputed, [YEAR], {"mean_votes_by_year": "total_votes"})


def votes_by_rating(imputed: DataFrame) -> DataFrame:
    keyed_df = imputed.withColumn("rating_group", rating_group())
    return group_means(
        keyed_df, ["rating_group"], {"mean_votes_by_rating": "total_votes"}
    )


def with_year_statistics(films: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Join :func:`year_statistics` and add the film's popularity relative to the mean for its year."""
    relative_popularity = try_divide("popularity", "mean_popularity_by_year")
    return join_by_year(films, year_stats).withColumn(
        "popularity_to_year_mean", relative_popularity
    )


def with_vote_statistics(
    imputed: DataFrame, by_year: DataFrame, by_rating: DataFrame
) -> DataFrame:
    """Join :func:`votes_by_year` and :func:`votes_by_rating`."""
    keyed_df = imputed.withColumn("rating_group", rating_group())
    return join_by_year(
        join_lookup(keyed_df, by_rating, ["rating_group"]), by_year
    ).drop("rating_group")


def join_by_year(df: DataFrame, year_stats: DataFrame) -> DataFrame:
    """Left join ``year_stats`` on release year.

    Years have at most four digits, so ``year_stats`` has under 10,000 rows and is safe to broadcast.
    """
    return df.join(broadcast(year_stats), YEAR, "left")
