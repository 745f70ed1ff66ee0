"""Jobs that build the full feature matrix or a separate table for each feature group."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, size, struct

from reelcast.features import definitions, statistics
from reelcast.features.fitted import build_features
from reelcast.functions import numeric
from reelcast.functions.list_cells import record_placeholders
from reelcast.operators import corrections, ratings
from reelcast.operators.frames import (
    ROW_STATISTICS,
    alias_columns,
    quoted,
    with_row_statistics,
    zero_non_finite,
)
from reelcast.operators.groups import approximate_median, exact_medians, group_means
from reelcast.options import FULL, Options
from reelcast.sources.inputs import Inputs, Source
from reelcast.sources.schemas import FILM_KEY, LIST_FAMILIES
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Fit all features on both splits and write the numeric feature matrix used for training."""
    return build_features(
        Inputs(spark, data_dir), Store(spark, output_dir), options
    ).table()


def feature_matrix_constant_fill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Build the feature matrix, imputing missing ratings and vote counts with constants only."""
    return feature_matrix(
        spark, data_dir, output_dir, replace(options, impute_from_peers=False)
    )


def side_columns_as_features(
    spark: SparkSession,
    data_dir: Source,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Write the feature matrix and return the features derived from extra ratings columns in long format."""
    matrix = build_features(Inputs(spark, data_dir), Store(spark, output_dir), options)
    side_features = (
        struct(lit(name), lit(index), col(quoted(name)).alias("amount"))
        for index, name in enumerate(matrix.leading_features)
        if name not in definitions.FIXED_FEATURES
    )
    entries = array(*side_features).cast(
        "array<struct<feature: string, slot: int, amount: double>>"
    )
    return matrix.rows.select(*FILM_KEY, inline(entries), *ROW_STATISTICS)


def release_date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the month, day, four-digit year, weekday and quarter from each film's release date."""
    films = Inputs(spark, data_dir).films().select(*FILM_KEY, "release_date")
    return definitions.with_release_date(films).drop("release_date")


def budget_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's corrected budget in nominal, inflation-adjusted and log-scaled form."""
    inputs = Inputs(spark, data_dir)
    films = _with_budgets(_load_films_with_year(inputs), inputs)
    return films.select(
        *FILM_KEY, "release_year", "original_budget", "inflation_budget", "log_budget"
    )


def flag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive six binary features from homepage, collection, tagline, language, titles and status."""
    films = definitions.parse_list_columns(
        Inputs(spark, data_dir).films(), ["belongs_to_collection"]
    )
    return films.select(*FILM_KEY, *alias_columns(definitions.flag_columns()))


def text_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters and words in each film's titles, overview and tagline."""
    return (
        Inputs(spark, data_dir)
        .films()
        .select(*FILM_KEY, *alias_columns(definitions.text_count_columns()))
    )


def list_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's keywords, cast, crew, countries and companies, and its crew by gender code."""
    films = definitions.parse_list_columns(Inputs(spark, data_dir).films_for_parsing())
    return films.select(*FILM_KEY, *alias_columns(definitions.list_count_columns()))


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise mean, log variance and running sum over three raw numeric columns and eight list sizes."""
    columns = ["budget", "popularity", "runtime", *LIST_FAMILIES]
    sizes = {family: size(record_placeholders(col(family))) for family in LIST_FAMILIES}
    films = (
        Inputs(spark, data_dir)
        .films_for_parsing()
        .withColumns(sizes)
        .select(*FILM_KEY, *columns)
    )
    return with_row_statistics(zero_non_finite(films, columns), columns).select(
        *FILM_KEY, *ROW_STATISTICS
    )


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each film's rating toward the prior based on vote count, imputing missing values with constants only."""
    inputs = Inputs(spark, data_dir)
    return _with_weighted_rating(_with_ratings(inputs.films(), inputs)).select(
        *FILM_KEY, *ratings.MEASURES, "weighted_rating"
    )


def year_language_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the imputation lookup table of mean rating and vote count per release year and language."""
    inputs = Inputs(spark, data_dir)
    return ratings.peer_means(_with_ratings(_load_films_with_year(inputs), inputs))


def impute_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ratings and vote counts with the mean for the year and language, falling back to constants."""
    inputs = Inputs(spark, data_dir)
    return _imputed(_load_films_with_year(inputs), inputs).select(
        *FILM_KEY, *ratings.MEASURES, "rating_source", "votes_source"
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve ratios of budget, popularity, votes, rating, runtime and year. All values are finite."""
    inputs = Inputs(spark, data_dir)
    films = _imputed(
        _with_budgets(_load_films_with_year(inputs), inputs),
        inputs,
        "log_budget",
        "popularity",
        "runtime",
    )
    return films.select(*FILM_KEY, *alias_columns(definitions.ratio_columns()))


def year_statistics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each film to the means and exact median budget of its release year."""
    inputs = Inputs(spark, data_dir)
    measures = ["runtime", "popularity", "log_budget"]
    films = materialize(
        _with_budgets(_load_films_with_year(inputs), inputs).select(
            *FILM_KEY, "release_year", *measures
        )
    )
    year_stats = statistics.year_statistics(films)
    enriched = statistics.with_year_statistics(films, year_stats)
    return enriched.select(*FILM_KEY, *year_stats.columns, "popularity_to_year_mean")


def vote_statistics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each film to the mean vote counts for its release year and for its rating."""
    inputs = Inputs(spark, data_dir)
    films = _imputed(_load_films_with_year(inputs), inputs)
    votes_by_rating = materialize(statistics.votes_by_rating(films))
    enriched = statistics.with_vote_statistics(
        films, statistics.votes_by_year(films), votes_by_rating
    )
    return enriched.select(*FILM_KEY, "mean_votes_by_year", "mean_votes_by_rating")


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate film count, mean weighted rating, mean adjusted budget and exact median log budget by release year."""
    inputs = Inputs(spark, data_dir)
    films = _load_films_with_year(inputs).withColumns(definitions.budget_columns())
    means = group_means(
        _with_weighted_rating(_with_ratings(films, inputs)),
        ["release_year"],
        {
            "mean_weighted_rating": "weighted_rating",
            "mean_inflation_budget": "inflation_budget",
        },
        n_films=count("*"),
    )
    return statistics.join_by_year(
        means, exact_medians(films, "release_year", "log_budget", "median_log_budget")
    )


def approx_median_budget_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each year's median log budget in a single pass, with a relative rank error of at most 0.001."""
    films = _load_films_with_year(Inputs(spark, data_dir)).withColumns(
        definitions.budget_columns()
    )
    return films.groupBy("release_year").agg(
        count("log_budget").alias("n_values"),
        approximate_median("log_budget", 1000).alias("approx_median"),
    )


def _load_films_with_year(inputs: Inputs) -> DataFrame:
    return definitions.with_release_year(inputs.films())


def _with_budgets(films: DataFrame, inputs: Inputs) -> DataFrame:
    return corrections.correct(films, inputs.corrections()).withColumns(
        definitions.budget_columns()
    )


def _with_ratings(films: DataFrame, inputs: Inputs) -> DataFrame:
    return ratings.join_resolved_ratings(
        films, ratings.resolve_ratings(inputs.ratings())
    )


def _imputed(films: DataFrame, inputs: Inputs, *extra_cols: str) -> DataFrame:
    rated_films = materialize(
        _with_ratings(films, inputs).select(
            *FILM_KEY, *ratings.PEER_KEY, *ratings.MEASURES, *extra_cols
        )
    )
    return ratings.impute(rated_films, materialize(ratings.peer_means(rated_films)))


def _with_weighted_rating(rated_films: DataFrame) -> DataFrame:
    weighted_rating_col = numeric.weighted_rating(col("rating"), col("total_votes"))
    return ratings.fill_defaults(rated_films).withColumn(
        "weighted_rating", weighted_rating_col
    )
