"""Test helpers for comparing results and inspecting query plans."""

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Mapping | Sequence], rel: float = 1e-9
) -> None:
    """Assert that the rows match in any order. For expected mappings, only the DataFrame's columns are compared."""
    columns = df.columns
    expected_rows = [
        tuple(row[name] for name in columns) if isinstance(row, Mapping) else tuple(row)
        for row in expected
    ]
    actual_rows = [tuple(row) for row in df.collect()]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if not _values_match(a, b, rel)
        }
        assert (
            not mismatches
        ), f"(found, expected) {mismatches} in the row that starts with {actual_row[:3]}"


def read_csv_parts(folder: str | Path) -> pd.DataFrame:
    """Read the CSV part files in an output directory without Spark."""
    return pd.concat(filter(len, map(pd.read_csv, Path(folder).glob("part-*.csv"))))


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _values_match(left: object, right: object, rel: float) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=rel, abs_tol=1e-13)
    return left == right


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
