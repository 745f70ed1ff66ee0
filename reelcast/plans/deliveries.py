"""Jobs that ingest, merge, featurize and score films delivered as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelcast.concurrency import run_concurrently
from reelcast.features.drift import compare_matrices
from reelcast.features.fitted import (
    FITTED_STATE_NAME,
    FittedFeatures,
    fit_and_store,
    build_profiles_from_inputs,
)
from reelcast.features.profile import build_film_profiles
from reelcast.models.predictor import Predictor, with_predicted_revenue
from reelcast.operators import ratings, vocabulary
from reelcast.operators.groups import latest_per_key
from reelcast.options import FULL, Options
from reelcast.sources import deliveries
from reelcast.sources.deliveries import VERSION_ORDER
from reelcast.sources.inputs import Inputs, as_test_films
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.schemas import FILM_KEY, FILMS, NAME_FAMILIES
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize
from reelcast.study import Study

_RECORD_KEY = ["file_id", "record_no"]


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each delivered file using its header, write the valid records and quarantine the rest."""
    store = Store(spark, output_dir)
    records = _read_records(Inputs(spark, data_dir), store)
    store.write("accepted_records", deliveries.valid_records(records))
    return records.drop("sent_at")


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all its values to expose schema drift between deliveries."""
    return deliveries.infer_column_types(
        deliveries.deduplicate_files(Inputs(spark, data_dir).film_files())
    )


def upsert_delivered_films(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the stored table of films to score, keeping the latest version of each film."""
    films_table = _merge_deliveries(Inputs(spark, data_dir), Store(spark, output_dir))
    return films_table.read().select("id", "origin", *_RECORD_KEY, *FILMS.names[1:])


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored name counts from the deliveries and report the cumulative changes.

    Only films inserted or updated since the last refresh are reparsed.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    counts = KeyedTable(store, "name_counts", vocabulary.NAME_KEY)
    lists_df = vocabulary.name_lists(inputs.films_for_parsing(), NAME_FAMILIES)
    films_table, _ = run_concurrently(
        spark,
        lambda: _merge_deliveries(inputs, store),
        lambda: counts.create_if_absent(
            vocabulary.count_by_split(vocabulary.mentions(lists_df, NAME_FAMILIES))
        ),
    )

    # The batch ID of each counts update is the latest films table version it includes.
    processed_version = counts.last_batch or films_table.first_version
    if processed_version < films_table.last_version:
        old, new = films_table.changes_since(processed_version)
        counts.upsert(
            vocabulary.recount_replaced(counts.read(), old, new, NAME_FAMILIES),
            batch=films_table.last_version,
        )
    return vocabulary.changed_counts(*counts.changes_since(counts.first_version))


def refresh_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Update the stored feature matrix and its fitted state from the deliveries, and report feature drift.

    Drift is measured against the pre-delivery matrix, stored under ``before_deliveries``. All film profiles
    are stored too, so a refresh parses only the delivered films. If no film has changed since the last
    refresh into ``output_dir``, the matrix is left unchanged and the previous report is returned.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, output_dir)
    snapshot_store = Store(spark, store.path("before_deliveries"))
    if not snapshot_store.has("profiles"):
        snapshot_store.write(
            "profiles",
            build_profiles_from_inputs(inputs.films_for_parsing(), inputs, options),
        )
    films_table = _merge_deliveries(inputs, store)
    profiles = snapshot_store.read("profiles")
    # The batch ID of each report is the films table version the matrix was built from.
    processed_version = store.last_batch("feature_changes")
    if (
        processed_version is None
        or not films_table.changes_since(processed_version)[1].isEmpty()
    ):
        delivered_films = as_test_films(
            films_table.changes_since(films_table.first_version)[1]
        )
        new_profiles = materialize(
            build_profiles_from_inputs(delivered_films, inputs, options)
        )
        merged = materialize(
            profiles.join(new_profiles, FILM_KEY, "left_anti").unionByName(new_profiles)
        )
        before, after = run_concurrently(
            spark,
            lambda: fit_and_store(profiles, snapshot_store, options),
            lambda: fit_and_store(merged, store, options),
        )
        store.append(
            "feature_changes",
            compare_matrices(before, after),
            batch=films_table.last_version,
        )
    return store.read("feature_changes")


def featurize_delivered_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Write features for the delivered films using the saved fitted state, and return those that depend on it."""
    pipeline = Study(spark, data_dir, output_dir, options)
    profiles, _ = run_concurrently(
        spark, lambda: _delivered_profiles(pipeline), lambda: pipeline.matrix
    )
    fitted = FittedFeatures.load(spark, pipeline.store.current(FITTED_STATE_NAME).path)
    return pipeline.store.write(
        "delivered_features", fitted.transform(profiles).rows.drop("rating_source")
    ).select(
        "id",
        col("release_year").cast("int"),
        *ratings.MEASURES,
        col("collection_code").cast("bigint"),
        "popularity_to_year_mean",
        "median_budget_by_year",
        "indicators",
    )


def score_delivered_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Train, save and reload a predictor, then write the predicted revenue of the delivered films.

    ``revenue_before_save`` comes from the in-memory model, to verify that the save/load round trip is lossless.
    """
    pipeline = Study(spark, data_dir, output_dir, options)
    profiles, trained_model = run_concurrently(
        spark, lambda: _delivered_profiles(pipeline), pipeline.publish_predictor
    )
    scored = with_predicted_revenue(
        Predictor.load(pipeline.store).score(profiles),
        trained_model,
        "revenue_before_save",
    )
    scored = materialize(scored.select("id", "revenue", "revenue_before_save"))
    pipeline.store.write_csv("delivered_revenue", scored.select("id", "revenue"))
    return profiles.select("id", *_RECORD_KEY).join(scored, "id")


def _read_records(inputs: Inputs, store: Store) -> DataFrame:
    """Parse the deliveries once, quarantine the rejected records and return all records."""
    records = materialize(
        deliveries.parse_records(deliveries.deduplicate_files(inputs.film_files()))
    )
    store.write("quarantined_records", deliveries.rejected_records(records))
    return records


def _latest_records(inputs: Inputs, store: Store) -> DataFrame:
    return latest_per_key(
        deliveries.valid_records(_read_records(inputs, store)), ["id"], VERSION_ORDER
    )


def _merge_deliveries(inputs: Inputs, store: Store) -> KeyedTable:
    """Upsert the deliveries into the table of films to score, initializing it from the test films if absent."""
    films_table = KeyedTable(store, "films_to_score", ["id"])
    latest, _ = run_concurrently(
        inputs.spark,
        lambda: _latest_records(inputs, store),
        lambda: films_table.create_if_absent(
            deliveries.as_merge_target(inputs.table("films_test"))
        ),
    )
    films_table.upsert(deliveries.newer_records(latest, films_table.read()))
    return films_table


def _delivered_profiles(pipeline: Study) -> DataFrame:
    films = as_test_films(_latest_records(pipeline.inputs, pipeline.store))
    resolved_ratings = ratings.resolve_ratings(
        pipeline.inputs.ratings(with_side_columns=True)
    )
    return materialize(build_film_profiles(films, resolved_ratings, carry=_RECORD_KEY))
