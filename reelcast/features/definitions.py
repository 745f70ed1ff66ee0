"""Film feature definitions. Each feature group maps feature names to column expressions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    log1p,
    quarter,
    size,
    weekday,
)

from reelcast.functions import plain_lists
from reelcast.functions.dates import DateParts, calendar_date, parse_date_parts
from reelcast.functions.flags import differs_flag, flag
from reelcast.functions.list_cells import (
    count_equal,
    first_value,
    integer_values,
    record_placeholders,
    text_values,
)
from reelcast.functions.numeric import (
    inflation_adjusted,
    log_scale,
    non_negative_or_zero,
    safe_divide,
)
from reelcast.functions.text import char_count, word_count
from reelcast.operators.frames import estimated_bytes
from reelcast.sources.schemas import LIST_FAMILIES

# Features present in every matrix, in slot order. Indicators and row statistics follow them.
FIXED_FEATURES = (
    "log_budget",
    "popularity",
    "rating",
    "total_votes",
    "release_month",
    "release_day",
    "release_year",
    "release_dayofweek",
    "release_quarter",
    "weighted_rating",
    "original_budget",
    "inflation_budget",
    "genders_0_crew",
    "genders_1_crew",
    "genders_2_crew",
    "collection_code",
    "num_keywords",
    "num_cast",
    "popularity_to_year_mean",
    "budget_per_runtime",
    "budget_per_popularity",
    "budget_per_year_squared",
    "year_per_popularity",
    "popularity_per_year",
    "votes_per_popularity",
    "rating_per_popularity",
    "votes_per_rating",
    "votes_per_year",
    "budget_per_rating",
    "runtime_per_rating",
    "budget_per_votes",
    "has_homepage",
    "no_collection",
    "no_tagline",
    "is_english",
    "title_differs",
    "is_released",
    "original_title_letter_count",
    "original_title_word_count",
    "title_word_count",
    "overview_word_count",
    "tagline_word_count",
    "production_countries_count",
    "production_companies_count",
    "cast_count",
    "crew_count",
    "mean_runtime_by_year",
    "mean_popularity_by_year",
    "mean_budget_by_year",
    "mean_votes_by_year",
    "mean_votes_by_rating",
    "median_budget_by_year",
)

# Numerator and denominator of each ratio feature.
RATIOS = (
    ("budget", "runtime"),
    ("budget", "popularity"),
    ("budget", "year_squared"),
    ("year", "popularity"),
    ("popularity", "year"),
    ("votes", "popularity"),
    ("rating", "popularity"),
    ("votes", "rating"),
    ("votes", "year"),
    ("budget", "rating"),
    ("runtime", "rating"),
    ("budget", "votes"),
)

GENDER_CODES = (0, 1, 2)

# Sentinel collection name for films without a collection. It is sorted along with the real names.
NO_COLLECTION = "0"

# Below this table size, Python worker startup costs more than parsing the lists in the JVM.
_MIN_BYTES_FOR_BATCHES = 16 * 1024 * 1024


def parse_list_columns(
    films: DataFrame, families: Sequence[str] = LIST_FAMILIES
) -> DataFrame:
    """Parse list columns into arrays with one element per record, decoding only the fields the features need.

    For large tables, simply formatted cells take a fast path on Arrow batches and the rest fall back to the full parser.
    """

    def parse_full(family: str) -> Column:
        if family == "crew":
            return integer_values(col(family), "gender")
        if family in ("keywords", "cast_list"):
            return record_placeholders(col(family))
        return text_values(col(family), "name")

    def parse_fast(family: str) -> Column:
        if family == "crew":
            return plain_lists.digit_values(col(family), "gender")
        if family in ("keywords", "cast_list"):
            return plain_lists.record_marks(col(family))
        return plain_lists.text_values(col(family), "name")

    if films.isStreaming or estimated_bytes(films) < _MIN_BYTES_FOR_BATCHES:
        return films.withColumns({family: parse_full(family) for family in families})
    return films.withColumns(
        {
            family: coalesce(parse_fast(family), parse_full(family))
            for family in families
        }
    )


def with_release_year(films: DataFrame) -> DataFrame:
    """Add ``release_year``. It has at most four digits, which bounds the size of any table keyed by it."""
    return films.withColumn("release_year", parse_date_parts(col("release_date")).year)


def with_release_date(films: DataFrame) -> DataFrame:
    """Add release month, day, year, weekday (Monday is 0) and quarter. The last two are null for invalid dates."""
    part_cols = ("release_month", "release_day", "release_year")
    date = calendar_date(DateParts(*map(col, part_cols)))
    return films.withColumns(
        dict(zip(part_cols, parse_date_parts(col("release_date"))))
    ).withColumns(
        {"release_dayofweek": weekday(date), "release_quarter": quarter(date)}
    )


def label() -> Column:
    """Return the regression target: log revenue, or null if revenue is missing or negative."""
    return log_scale(col("revenue"))


def collection_name() -> Column:
    """Return the name of the film's first collection. Apply after :func:`parse_list_columns`."""
    return first_value(col("belongs_to_collection"), if_empty=NO_COLLECTION, if_null="")


def rating_group() -> Column:
    """Return the rating as a grouping key, rounded because imputed ratings are floating-point means."""
    return F.round("rating", 6)


def budget_columns() -> dict[str, Column]:
    budget = col("budget")
    return {
        "original_budget": budget,
        "inflation_budget": inflation_adjusted(budget, col("release_year")),
        "log_budget": log_scale(budget),
    }


def ratio_columns() -> dict[str, Column]:
    """Return the ratio features, which use the log budget and the imputed ratings."""
    year = col("release_year")
    terms = {
        "budget": col("log_budget"),
        "runtime": col("runtime"),
        "popularity": col("popularity"),
        "rating": col("rating"),
        "votes": col("total_votes"),
        "year": year,
        "year_squared": year * year,
    }
    return {
        f"{num}_per_{denom}": safe_divide(terms[num], terms[denom])
        for num, denom in RATIOS
    }


def flag_columns() -> dict[str, Column]:
    """Return the binary features. Apply after :func:`parse_list_columns`."""
    return {
        "has_homepage": flag(isnotnull("homepage")),
        "no_collection": flag(size("belongs_to_collection") == 0),
        "no_tagline": flag(isnull("tagline")),
        "is_english": flag(col("original_language") == "en"),
        "title_differs": differs_flag(col("title"), col("original_title")),
        "is_released": flag(col("status") == "Released"),
    }


def text_count_columns() -> dict[str, Column]:
    text_cols = ("original_title", "title", "overview", "tagline")
    word_counts = {f"{name}_word_count": word_count(col(name)) for name in text_cols}
    return {
        "original_title_letter_count": char_count(col("original_title"))
    } | word_counts


def list_count_columns() -> dict[str, Column]:
    """Return the record counts of the list columns. Apply after :func:`parse_list_columns`."""
    sizes = {
        "num_keywords": size("keywords"),
        "num_cast": size("cast_list"),
        "production_countries_count": size("production_countries"),
        "production_companies_count": size("production_companies"),
        "cast_count": size("cast_list"),
        "crew_count": size("crew"),
    }
    return sizes | {
        f"genders_{code}_crew": count_equal(col("crew"), code) for code in GENDER_CODES
    }


def baseline_columns() -> dict[str, Column]:
    """Return the three features of the linear baseline, which depend only on raw film columns."""
    return {
        "log_budget": log1p(non_negative_or_zero(col("budget"))),
        "popularity": non_negative_or_zero(col("popularity")),
        "runtime": non_negative_or_zero(col("runtime")),
    }
