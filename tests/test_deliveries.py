import os

import pytest

from reelcast.operators.vocabulary import NAME_KEY
from reelcast.plans import deliveries
from reelcast.sources.keyed_table import KeyedTable
from reelcast.sources.store import Store
from tests import made_up
from tests.brute_force import deliveries as expected
from tests.brute_force.names import count_mentions
from tests.helpers import assert_rows_equal

MERGE_JOBS = [deliveries.upsert_delivered_films, deliveries.refresh_vocabulary]


@pytest.mark.parametrize(
    "job", [deliveries.csv_ingest, deliveries.csv_infer_types, *MERGE_JOBS]
)
def test_job_matches_brute_force(spark, data_dir, job):
    assert_rows_equal(job(spark, data_dir), getattr(expected, job.__name__)(data_dir))


def test_every_record_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    deliveries.csv_ingest(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    records = list(expected.csv_ingest(odd_dir))
    assert {record["problem"] for record in records} == {
        None,
        "field_count",
        "id",
        "number",
    }
    assert_rows_equal(
        store.read("accepted_records"),
        [record for record in records if not record["problem"]],
    )
    assert_rows_equal(
        store.read("quarantined_records"),
        [record for record in records if record["problem"]],
    )


@pytest.mark.parametrize("job", MERGE_JOBS)
def test_incremental_merge_matches_full_merge_and_is_idempotent(
    spark, odd_dir, tmp_path, job
):
    tables = made_up.make_edge_case_tables()
    subset_dir = made_up.write_tables(
        tmp_path / "some", **tables | {"film_files": tables["film_files"][9:13]}
    )
    output_dir = str(tmp_path / "output")
    job(spark, subset_dir, output_dir)
    for input_dir in (odd_dir, subset_dir):
        assert_rows_equal(
            job(spark, input_dir, output_dir), getattr(expected, job.__name__)(odd_dir)
        )


def test_refreshed_counts_match_full_recount(spark, odd_dir, tmp_path):
    deliveries.refresh_vocabulary(spark, odd_dir, str(tmp_path))
    counts_df = (
        KeyedTable(Store(spark, str(tmp_path)), "name_counts", NAME_KEY)
        .read()
        .where("test_mentions != 0")
    )
    expected_counts = count_mentions(expected.upsert_delivered_films(odd_dir))
    assert {
        (row.family, row.name): row.test_mentions for row in counts_df.collect()
    } == expected_counts


def test_delivered_films_are_fully_featurized_from_saved_state(
    spark, data_dir, tmp_path
):
    films = expected.featurize_delivered_films(data_dir)
    assert -1 in {film["collection_code"] for film in films}
    assert_rows_equal(
        deliveries.featurize_delivered_films(spark, data_dir, str(tmp_path)), films
    )
    assert_rows_equal(
        Store(spark, str(tmp_path)).read("delivered_features").drop("indicator_slots"),
        films,
    )


def test_csv_directory_is_ordered_by_modification_time(spark, empty_dir, tmp_path):
    for name, text, mtime in (
        ("a.csv", "title,id\nnew,1\n", 2_000_000),
        ("b.csv", "id,title\n1,old\n", 1_000_000),
    ):
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (mtime, mtime))
    locations = {
        "film_files": str(tmp_path),
        "films_test": f"{empty_dir}/films_test.parquet",
    }
    assert_rows_equal(
        deliveries.upsert_delivered_films(spark, locations).select("id", "title"),
        [(1, "new")],
    )
