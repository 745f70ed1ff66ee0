import csv
import io
import math
from collections.abc import Callable, Sequence
from itertools import product

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, size, struct, transform, weekday

from reelcast.functions import (
    csv_text,
    dates,
    flags,
    hashing,
    list_cells,
    numeric,
    text,
)
from reelcast.operators.frames import small_frame
from tests.brute_force.tables import parse_cell

CELL = repr(
    [
        {"id": 17, "name": "D'Or, {x}", "gender": 2},
        {"name": "a\\b", "code": None},
        {"id": -3, "name": "]"},
    ]
)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    df = small_frame(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_matches_python_parser(
    spark: SparkSession, cells: Sequence[str | None]
) -> None:
    def parse(cell: Column) -> Column:
        return struct(
            list_cells.is_malformed(cell),
            list_cells.records(cell),
            size(list_cells.record_placeholders(cell)),
        )

    for cell, (is_malformed, records, count) in zip(
        cells, evaluate(spark, parse, cells), strict=True
    ):
        status, expected = parse_cell(cell)
        actual = [record.asDict() for record in records]
        assert (is_malformed, actual, count) == (
            status == "malformed",
            expected,
            len(expected),
        ), cell


def test_truncated_list_yields_no_records(spark):
    # The cells are synthetic and intentionally corrupted.
    assert_matches_python_parser(
        spark, [part for i in range(len(CELL) + 1) for part in (CELL[:i], CELL[i:])]
    )


def test_single_character_deletions_and_insertions_match_python_parser(spark):
    # The cells are synthetic and intentionally corrupted.
    deletions = [CELL[:i] + CELL[i + 1 :] for i in range(len(CELL))]
    insertions = [
        CELL[:i] + char + CELL[i:] for i in range(len(CELL) + 1) for char in " ,{}]:'"
    ]
    assert_matches_python_parser(spark, deletions + insertions)


def test_unusual_but_well_formed_lists(spark):
    cells = [
        None,
        "[{}, {}]",
        "[{'name': 'None', 'id': None}]",
        ' [ { "name" : "a" , "id" : +5 , } , ]\n',
        "[{'name':'a','name':'b','gender':True,'id':1e3}]",
        "[{'name': 'a', 'name': None}, {'surname': 'b'}]",
        r"[{'name': '\xa0\u200e\U0001f600\ufeff\t\n\'\"\\x41\101'}]",
        """[{'job': "'name': 'decoy'", 'a key': -.5}]""",
    ]
    assert_matches_python_parser(spark, cells)


def test_json_and_code_are_flagged_as_malformed(spark):
    # Synthetic malicious input that must never be executed.
    cells = [
        '[{"name": null}]',
        "[{'name': ['a']}]",
        "[{'name': 'a'}] + []",
        "__import__('os').getpid()",
    ]
    assert evaluate(spark, list_cells.is_malformed, cells) == [True] * 4


def test_long_cells_and_strings_are_parsed_without_truncation(spark):
    long_list = repr([{"name": f"n{n}", "id": n} for n in range(30_000)])
    long_string = repr([{"name": "a\\'\"" * 50_000}])
    assert_matches_python_parser(
        spark, [long_list, long_list[:-1], long_string, long_string[:-3]]
    )


def test_csv_splitting_matches_python_csv_reader(spark):
    texts = [
        "".join(parts) for parts in product(["a", ",", '"', "\n", "\r\n"], repeat=5)
    ]
    actual = evaluate(
        spark,
        lambda value: transform(csv_text.split_records(value), csv_text.split_fields),
        texts,
    )
    for content, records in zip(texts, actual, strict=True):
        assert records == [
            line for line in csv.reader(io.StringIO(content, newline="")) if line
        ], repr(content)


def test_two_digit_years_pivot_after_19(spark):
    texts = ["1/2/19", "1/2/20", "1/2/1987", " 1 / 2 / 5 ", "1/2/12345", "1/2/٣", None]
    assert (
        evaluate(spark, lambda value: dates.parse_date_parts(value).year, texts)
        == [2019, 1920, 1987, 2005] + [2000] * 3
    )


def test_weekday_uses_pivoted_year(spark):
    texts = ["6/22/55", "2/20/15", "2/29/1900", "0/1/15"]
    weekdays = evaluate(
        spark,
        lambda value: weekday(dates.calendar_date(dates.parse_date_parts(value))),
        texts,
    )
    assert weekdays == [2, 4, None, None]


def test_word_count_matches_python_whitespace_splitting(spark):
    texts = [f" a{chr(code_point)}b " for code_point in range(0x3100)]
    assert evaluate(spark, text.word_count, texts) == [
        len(value.split()) for value in texts
    ]


def test_numeric_parsing_is_strict(spark):
    texts = [
        "+7",
        "7.",
        "1e3",
        " 7",
        "7\n",
        "1d",
        "Infinity",
        "1e999",
        "9223372036854775808",
    ]
    assert evaluate(spark, text.to_integer, texts) == [7] + [None] * 8
    assert evaluate(spark, text.to_double, texts) == [
        7,
        7,
        1000,
        None,
        None,
        None,
        None,
        None,
        2.0**63,
    ]


def test_safe_divide_returns_zero_when_undefined(spark):
    divisors = [2.0, 0.0, None, math.nan, 1e-320]
    assert evaluate(
        spark, lambda value: numeric.safe_divide(lit(5.0), value), divisors, "double"
    ) == [2.5, 0, 0, 0, 0]


def test_formulas_match_known_values(spark):
    df = spark.range(1).select(
        numeric.weighted_rating(lit(8.0), lit(1000.0)),
        numeric.inflation_adjusted(lit(10**6), lit(2000)),
        numeric.inflation_adjusted(lit(10**6), lit(2019)),
        numeric.inverse_log_scale(numeric.log_scale(lit(41))),
        flags.differs_flag(lit(None), lit(None)),
    )
    assert list(df.first()) == pytest.approx([7.1835, 1_324_000, 982_000, 41, 1])


def test_hashed_folds_have_known_sizes(spark):
    folds = evaluate(spark, hashing.hashed_fold, range(1000), "bigint")
    assert [folds.count(fold) for fold in range(10)] == [
        87,
        121,
        104,
        86,
        105,
        109,
        102,
        105,
        97,
        84,
    ]
