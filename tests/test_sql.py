from importlib.resources import files

import duckdb
import pytest

from reelcast.cli import JOBS
from reelcast.plans import sql
from reelcast.sources.schemas import TABLES
from tests.helpers import assert_rows_equal

JOBS_WITH_SQL = [name for name in JOBS if files(sql).joinpath(f"{name}.sql").is_file()]
JOBS_WITH_JOINS = [
    "prepare_films",
    "corrections_audit",
    "enrich_ratings",
    "impute_ratings",
    "vote_statistics_features",
]


def assert_matches_sql(spark, input_dir: str, job: str) -> None:
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(sql.build_statement(job))
        actual = JOBS[job](spark, input_dir)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_its_sql(spark, data_dir, job):
    assert_matches_sql(spark, data_dir, job)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_handles_empty_tables(spark, empty_dir, job):
    assert_matches_sql(spark, empty_dir, job)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("job", JOBS_WITH_JOINS)
def test_job_matches_its_sql_without_broadcast_joins(spark, odd_dir, job):
    assert_matches_sql(spark, odd_dir, job)
