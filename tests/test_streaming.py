from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from reelcast.operators.frames import small_frame
from reelcast.plans import streams
from reelcast.sources.inputs import read_stream
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.schemas import TABLES
from reelcast.sources.store import Store
from reelcast.streaming import jobs
from tests.brute_force import deliveries, names
from tests.helpers import assert_rows_equal
from tests.made_up import make_delivery


class LandingZone:
    """Streaming source directory for one table. Each delivery writes a Parquet file and restarts the job."""

    def __init__(self, spark, base_dir, table):
        self._folder = base_dir / "landing"
        self._schema = to_arrow_schema(TABLES[table])
        self._folder.mkdir()
        self.stream = read_stream(spark, table, str(self._folder))

    def deliver(self, job, *rows):
        file_name = f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), self._schema), self._folder / file_name
        )
        job.writer.trigger(availableNow=True).start().awaitTermination()


def read_quarantined_records(store):
    return store.read_appended(
        "quarantined_stream_records", "file_id bigint, record_no int, problem string"
    )


def test_second_replay_into_same_directory_resets_state(spark, odd_dir, tmp_path):
    first_result = streams.stream_year_statistics(
        spark, odd_dir, str(tmp_path)
    ).collect()
    assert_rows_equal(
        streams.stream_year_statistics(spark, odd_dir, str(tmp_path)), first_result
    )


def test_streamed_deliveries_match_brute_force(spark, data_dir, tmp_path):
    assert_rows_equal(
        streams.stream_film_deliveries(spark, data_dir, str(tmp_path)),
        deliveries.latest_records(data_dir),
    )
    quarantined = read_quarantined_records(
        Store(spark, Store(spark, str(tmp_path)).current("replay").path)
    )
    assert_rows_equal(
        quarantined,
        [record for record in deliveries.csv_ingest(data_dir) if record["problem"]],
    )


def test_streamed_vocabulary_matches_brute_force(spark, data_dir):
    assert_rows_equal(
        streams.stream_vocabulary(spark, data_dir), names.stream_vocabulary(data_dir)
    )


def test_batch_retry_and_redelivered_file_do_not_double_count(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path, "film_files")
    store = Store(spark, str(tmp_path))
    job = jobs.keep_latest_films(landing.stream, store)
    # Synthetic files; the second record in the newer file is intentionally malformed.
    newer = make_delivery(1, 9, "id,title\n7,new\nx,bad\n")
    older = make_delivery(2, 0, "id,title\n7,old\n")
    upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        upsert(*args)
        raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "upsert", upsert_and_crash)
        landing.deliver(job, newer)
    landing.deliver(job, older)
    landing.deliver(job, newer)
    assert_rows_equal(job.result().select("id", "title", "n_versions"), [(7, "new", 2)])
    assert_rows_equal(read_quarantined_records(store), [(1, 2, "id")])


def test_aggregation_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path, "films_test")
    store = Store(spark, str(tmp_path))
    job = jobs.keep_year_statistics(landing.stream, store)
    upsert = KeyedTable.upsert

    def upsert_and_crash(*args):
        upsert(*args)
        raise OSError("lost before the batch was committed")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "upsert", upsert_and_crash)
        landing.deliver(job, {"id": 1, "runtime": 90.0})
    landing.deliver(job, {"id": 2, "runtime": 120.0})
    assert_rows_equal(job.result(), [(2000, 2, 105.0, None, None)])


def test_late_arriving_correction_does_not_overwrite_newer_value(spark, tmp_path):
    landing = LandingZone(spark, tmp_path, "corrections")
    films = small_frame(
        spark,
        [("train", 1, 10, 20)],
        "split string, id bigint, budget bigint, revenue bigint",
    )
    job = jobs.keep_films_corrected(landing.stream, films, Store(spark, str(tmp_path)))
    for seq in (5, 2):
        landing.deliver(
            job,
            {
                "seq": seq,
                "split": "train",
                "id": 1,
                "field_name": "budget",
                "new_value": seq * 100,
            },
        )
    assert_rows_equal(
        job.result().select("budget", "revenue", "n_corrections", "budget_seq"),
        [(500, 20, 2, 5)],
    )


def test_single_row_batch_reads_and_rewrites_only_affected_bucket(
    spark, tmp_path, monkeypatch
):
    def scan_spy(*args):
        df = scan(*args)
        scanned_buckets.update(Path(file).parent.name for file in df.inputFiles())
        return df

    landing = LandingZone(spark, tmp_path, "corrections")
    scan = KeyedTable._scan
    scanned_buckets = set()
    films = spark.range(100).selectExpr(
        "'train' AS split", "id", "id AS budget", "id AS revenue"
    )
    monkeypatch.setattr(jobs, "KeyedTable", partial(KeyedTable, max_change_sets=1))
    monkeypatch.setattr(KeyedTable, "_scan", scan_spy)
    job = jobs.keep_films_corrected(landing.stream, films, Store(spark, str(tmp_path)))
    landing.deliver(
        job,
        {"seq": 1, "split": "train", "id": 7, "field_name": "budget", "new_value": 700},
    )

    initial_version, corrected_version = sorted(
        (tmp_path / "corrected_films").iterdir()
    )
    written_buckets = {
        (bucket_dir.parent.name, bucket_dir.name)
        for bucket_dir in corrected_version.glob("*/bucket=*")
    }
    assert len(list(initial_version.glob("base/bucket=*"))) > 1 == len(scanned_buckets)
    assert written_buckets == {
        ("changes", *scanned_buckets),
        ("base", *scanned_buckets),
    }
    assert_rows_equal(
        job.result().select("id", "budget"),
        [(key, 700 if key == 7 else key) for key in range(100)],
    )
