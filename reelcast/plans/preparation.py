"""Jobs that load, validate, correct and enrich the raw film tables."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit, when

from reelcast.concurrency import run_concurrently
from reelcast.features.definitions import label
from reelcast.functions.dates import calendar_date, parse_date_parts
from reelcast.functions.list_cells import is_malformed
from reelcast.operators import corrections, ratings
from reelcast.operators.frames import alias_columns, small_frame
from reelcast.operators.joins import join_lookup
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import FILM_KEY, LABELLED_FILMS, LIST_FAMILIES, SPLITS
from reelcast.sources.store import Store


def union_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training and test films, with a ``split`` column identifying the source."""
    return Inputs(spark, data_dir).films()


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the training films as CSV and read them back."""
    return Store(spark, output_dir).write_csv(
        "films_train_csv", Inputs(spark, data_dir).table("films_train")
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's budget and revenue after manual corrections, with the seq of each applied correction."""
    inputs = Inputs(spark, data_dir)
    corrected = corrections.correct(inputs.films(), inputs.corrections())
    return corrected.select(*FILM_KEY, "budget", "revenue", "budget_seq", "revenue_seq")


def corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each manual correction was applied, superseded or unmatched, and the value it replaced."""
    inputs = Inputs(spark, data_dir)
    return corrections.audit_corrections(inputs.films(), inputs.corrections())


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join films to all matching rating rows, including duplicate and conflicting ones."""
    inputs = Inputs(spark, data_dir)
    enriched = ratings.join_all_ratings(
        inputs.films().select(*FILM_KEY, "imdb_id"), inputs.ratings()
    )
    return enriched.select(*FILM_KEY, "imdb_id", *ratings.MEASURES, "n_matches")


def rating_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating keys that would cause join fan-out, distinguishing harmless duplicates from conflicts."""
    inputs = Inputs(spark, data_dir)
    return ratings.find_duplicate_keys(inputs.films(), inputs.ratings())


def prepare_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all films with corrections, ratings and labels to one table, and quarantine conflicting ratings."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    films = inputs.films()
    raw_ratings = inputs.ratings()
    input_cols = ["imdb_id", "budget", "revenue"]
    derived_cols = ["label", *ratings.MEASURES, "rating_status"]
    # The two joins use different keys. Run them on a narrow projection so the text columns are shuffled only once.
    narrow_df = corrections.correct(
        films.select(*FILM_KEY, *input_cols), inputs.corrections()
    )
    narrow_df = ratings.join_resolved_ratings(
        narrow_df, ratings.resolve_ratings(raw_ratings)
    ).withColumn("label", label())
    wide_df = (
        films.drop(*input_cols)
        .join(narrow_df, FILM_KEY, "left")
        .select("split", *LABELLED_FILMS.names, *derived_cols)
    )
    prepared, _ = run_concurrently(
        spark,
        lambda: store.write("prepared_films", wide_df),
        lambda: store.write(
            "quarantined_ratings", ratings.conflicting_versions(raw_ratings)
        ),
    )
    return prepared.select(*FILM_KEY, *input_cols, *derived_cols)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per split and rule, the films with data quality issues that feature defaults would mask."""
    inputs = Inputs(spark, data_dir)
    key_checks = (
        inputs.films()
        .select(*ratings.RATING_KEY, lit(True).alias("is_film"))
        .unionByName(
            inputs.ratings().select(*ratings.RATING_KEY, lit(False).alias("is_film"))
        )
        .dropna()
        .groupBy(*ratings.RATING_KEY)
        .agg(
            (count_if("is_film") > 1).alias("shared_key"),
            bool_and("is_film").alias("no_rating"),
        )
    )
    row_checks = {
        "no_key": coalesce("imdb_id", lit("")) == "",
        "no_budget": coalesce("budget", lit(0)) <= 0,
        "no_label": (col("split") == "train") & label().isNull(),
        "bad_date": calendar_date(parse_date_parts(col("release_date"))).isNull(),
        "bad_list": reduce(
            or_, (is_malformed(col(family)) for family in LIST_FAMILIES)
        ),
    }
    rules = ["shared_key", "no_rating", *row_checks]
    films = inputs.films_for_parsing().select(
        *FILM_KEY, "imdb_id", *alias_columns(row_checks)
    )
    counts = (
        join_lookup(films, key_checks, ratings.RATING_KEY)
        .fillna({"no_rating": True})
        .unpivot(FILM_KEY, rules, "rule_name", "fails")
        .groupBy("split", "rule_name")
        .agg(
            count("*").alias("n_films"),
            count_if("fails").alias("n_failing"),
            F.min(when(col("fails"), col("id"))).alias("first_id"),
        )
    )
    report = small_frame(
        spark,
        [(split, rule) for split in SPLITS for rule in rules],
        "split string, rule_name string",
    )
    return report.join(counts, ["split", "rule_name"], "left").fillna(
        0, ["n_films", "n_failing"]
    )
