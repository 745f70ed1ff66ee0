"""Replay stored tables through the streaming jobs in out-of-order micro-batches, restarting after each batch.

To run a job on a live directory instead, see :mod:`reelcast.streaming.jobs`.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest

from reelcast.concurrency import run_concurrently
from reelcast.models.predictor import Predictor, with_predicted_revenue
from reelcast.operators import corrections, ratings
from reelcast.operators.frames import filter_split, union_with_source
from reelcast.options import FULL, Options
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import FILM_KEY, FILMS, NAME_FAMILIES, SPLITS
from reelcast.sources.store import Store
from reelcast.sources.workspace import materialize
from reelcast.streaming import jobs
from reelcast.streaming.jobs import StreamingJob
from reelcast.streaming.replay import StreamReplay
from reelcast.study import Study


def stream_film_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest version of each film, handling late, out-of-order and duplicate CSV files."""
    replay = StreamReplay(Inputs(spark, data_dir), ["film_files"])
    films = replay.run(
        partial(jobs.keep_latest_films, replay.stream("film_files")),
        Store(spark, output_dir),
    )
    return films.select("id", "file_id", "record_no", "n_versions", *FILMS.names[1:])


def stream_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each film's budget and revenue after applying a stream of possibly out-of-order corrections."""
    inputs = Inputs(spark, data_dir)
    replay = StreamReplay(inputs, ["corrections"])
    films = inputs.films().select(*FILM_KEY, "budget", "revenue")
    job = partial(jobs.keep_films_corrected, replay.stream("corrections"), films)
    last_seq = greatest("budget_seq", "revenue_seq").alias("last_seq")
    return replay.run(job, Store(spark, output_dir)).select(
        *films.columns, "n_corrections", last_seq
    )


def stream_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain name counts and vocabulary membership over a stream of training and test films."""
    return _run_on_both_splits(
        jobs.keep_name_counts,
        NAME_FAMILIES,
        Inputs(spark, data_dir),
        Store(spark, output_dir),
    )


def stream_year_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the film count and mean runtime, popularity and log budget per release year over a stream of films."""
    columns = ("release_date", "runtime", "popularity", "budget")
    return _run_on_both_splits(
        jobs.keep_year_statistics,
        columns,
        Inputs(spark, data_dir),
        Store(spark, output_dir),
    )


def stream_score_films(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = FULL,
) -> DataFrame:
    """Score a stream of test films with a saved predictor, and join the batch predictions for comparison."""
    pipeline = Study(spark, data_dir, output_dir, options)
    inputs = pipeline.inputs
    _, replay, resolved_ratings, latest_corrections = run_concurrently(
        spark,
        pipeline.publish_predictor,
        lambda: StreamReplay(inputs, ["films_test"]),
        lambda: materialize(
            ratings.resolve_ratings(inputs.ratings(with_side_columns=True))
        ),
        lambda: (
            materialize(corrections.latest_corrections(inputs.corrections()))
            if options.use_corrections
            else None
        ),
    )
    predictor = Predictor.load(pipeline.store)
    job = partial(
        jobs.score_films,
        replay.stream("films_test"),
        predictor,
        resolved_ratings,
        latest_corrections,
    )
    batch_predictions = with_predicted_revenue(
        filter_split(pipeline.dataset.rows, "test"), predictor.booster, "batch_revenue"
    )
    return replay.run(job, pipeline.store).join(
        batch_predictions.select("id", "batch_revenue"), "id", "left"
    )


def _run_on_both_splits(
    keep: Callable[[DataFrame, Store], StreamingJob],
    columns: Sequence[str],
    inputs: Inputs,
    store: Store,
) -> DataFrame:
    tables = {split: f"films_{split}" for split in SPLITS}
    replay = StreamReplay(inputs, list(tables.values()), ["id", *columns])
    films = union_with_source(
        {split: replay.stream(table) for split, table in tables.items()}, "split"
    )
    return replay.run(partial(keep, films), store)
