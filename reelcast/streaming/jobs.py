"""Streaming jobs. Each maintains one stored table and can be stopped and restarted at any time.

No job uses a watermark, because late data must not be dropped. Writes are idempotent, so a batch can be
safely retried after a failure.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from reelcast.concurrency import run_concurrently
from reelcast.features.definitions import with_release_year
from reelcast.features.profile import build_film_profiles
from reelcast.functions.numeric import log_scale
from reelcast.models.predictor import Predictor
from reelcast.operators import corrections, vocabulary
from reelcast.operators.frames import empty_like, repartition_if_needed
from reelcast.operators.groups import group_means, latest_per_key
from reelcast.operators.ratings import RATING_KEY
from reelcast.sources import deliveries
from reelcast.sources.deliveries import VERSION_ORDER
from reelcast.sources.inputs import as_test_films
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.schemas import FILM_KEY, NAME_FAMILIES
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize


class StreamingJob(NamedTuple):
    """An unstarted job. Set a trigger on ``writer`` and start it; ``result`` reads the current output table."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]


def keep_latest_films(files: DataFrame, store: Store) -> StreamingJob:
    """Maintain each film's latest record and version count from delivered files, quarantining invalid records.

    Processed file IDs are tracked in a table. A streaming ``dropDuplicates`` would shuffle all duplicates of a
    file to one task and keep every file ID in state indefinitely.
    """
    films = KeyedTable(store, "latest_films", ["id"])
    seen_files = KeyedTable(store, "files_taken", ["file_id"])

    def to_film_versions(records: DataFrame) -> DataFrame:
        return deliveries.valid_records(records).withColumn(
            "n_versions", lit(1).cast("bigint")
        )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        new_files = deliveries.deduplicate_files(batch).join(
            seen_files.read_near(batch), "file_id", "left_anti"
        )
        records = materialize(deliveries.parse_records(new_files))
        incoming = to_film_versions(records)
        combined = _filter_to_batch_keys(
            incoming, films.read_near(incoming), ["id"]
        ).unionByName(incoming)
        run_concurrently(
            store.spark,
            lambda: films.upsert(
                latest_per_key(
                    combined, ["id"], VERSION_ORDER, n_versions=F.sum("n_versions")
                ),
                batch_id,
            ),
            lambda: store.append(
                "quarantined_stream_records",
                deliveries.rejected_records(records),
                batch_id,
            ),
        )
        # Mark the files as processed last, so a retry reprocesses them if an earlier step fails.
        seen_files.upsert(new_files.select("file_id"), batch_id)

    empty_df = empty_like(files)
    films.create_if_absent(to_film_versions(deliveries.parse_records(empty_df)))
    seen_files.create_if_absent(empty_df.select("file_id"))
    return StreamingJob(
        _build_batch_writer(files, upsert_batch, store, "latest_films"), films.read
    )


def keep_films_corrected(
    fixes: DataFrame, films: DataFrame, store: Store
) -> StreamingJob:
    """Apply a stream of corrections to stored films.

    Streaming state holds the latest corrections, so an out-of-order correction cannot overwrite a newer one.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        stored = table.read_near(batch).select(*films.columns)
        table.upsert(
            corrections.overwrite_corrected_fields(stored, batch, "inner"), batch_id
        )

    latest_fixes = corrections.latest_corrections(fixes)
    table = KeyedTable(store, "corrected_films", FILM_KEY)
    table.create_if_absent(
        corrections.overwrite_corrected_fields(films, empty_like(latest_fixes)).fillna(
            {"n_corrections": 0}
        )
    )
    return StreamingJob(
        _build_batch_writer(latest_fixes, upsert_batch, store, "corrected_films"),
        table.read,
    )


def keep_name_counts(films: DataFrame, store: Store) -> StreamingJob:
    """Maintain each name's mention counts and vocabulary membership from train and test films."""
    mentions = vocabulary.mentions(
        vocabulary.name_lists(films, NAME_FAMILIES), NAME_FAMILIES
    )
    return _build_aggregate_job(
        vocabulary.count_by_split(mentions),
        vocabulary.NAME_KEY,
        store,
        "running_name_counts",
    )


def keep_year_statistics(films: DataFrame, store: Store) -> StreamingJob:
    """Maintain the film count and mean runtime, popularity and log budget per release year."""
    enriched_films = with_release_year(films).withColumn(
        "log_budget", log_scale(col("budget"))
    )
    mean_columns = {
        f"mean_{name}": name for name in ("runtime", "popularity", "log_budget")
    }
    yearly_stats = group_means(
        enriched_films, ["release_year"], mean_columns, n_films=count("*")
    )
    return _build_aggregate_job(
        yearly_stats, ["release_year"], store, "running_year_statistics"
    )


def score_films(
    films: DataFrame,
    predictor: Predictor,
    resolved_ratings: DataFrame,
    winning_fixes: DataFrame | None,
    store: Store,
) -> StreamingJob:
    """Append revenue predictions for a stream of raw films, using the same steps as batch scoring."""

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        batch = as_test_films(batch)
        batch_ratings = _filter_to_batch_keys(batch, resolved_ratings, RATING_KEY)
        batch_fixes = (
            None
            if winning_fixes is None
            else _filter_to_batch_keys(batch, winning_fixes, FILM_KEY)
        )
        profiles = materialize(
            build_film_profiles(
                repartition_if_needed(batch, "id"), batch_ratings, batch_fixes
            )
        )
        store.append(
            "scored_films", predictor.score(profiles).select("id", "revenue"), batch_id
        )

    writer = _build_batch_writer(films, score_batch, store, "scored_films")
    return StreamingJob(
        writer, lambda: store.read_appended("scored_films", "id bigint, revenue double")
    )


def _filter_to_batch_keys(
    batch: DataFrame, stored: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in ``batch``. For a small batch, this filters before any shuffle."""
    return stored.join(batch.select(*keys).distinct(), keys, "left_semi")


def _build_aggregate_job(
    agg_df: DataFrame, keys: list[str], store: Store, name: str
) -> StreamingJob:
    """Build a job that upserts a streaming aggregation into a keyed table.

    Batches contain running totals, so rewriting one is idempotent. Skipping a retried batch would leave its
    streaming state uncommitted.
    """
    table = KeyedTable(store, name, keys)
    table.create_if_absent(empty_like(agg_df))
    return StreamingJob(
        _build_batch_writer(
            agg_df, lambda totals, _: table.upsert(totals), store, name
        ),
        table.read,
    )


def _build_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
) -> DataStreamWriter:
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", store.path(f"{name}_checkpoint")
    )
    return writer.foreachBatch(process_batch)
