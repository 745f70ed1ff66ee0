"""Tests for parsing and counting integer codes in list cells."""

from pyspark.sql.functions import col

from reelcast.functions.list_cells import count_equal, integer_values
from reelcast.operators.frames import small_frame
from reelcast.sources.workspace import materialize
from tests.helpers import assert_rows_equal, get_query_plan


def test_parses_codes_of_any_length_and_counts_them_without_a_lambda(spark):
    literals = ["0", "2", "9", "02", "+2", "- 2", "22", "2.", "'2'", "''", "None"]
    cell = (
        "["
        + "".join(f"{{'gender': {literal}}}, " for literal in literals)
        + "{'id': 2}]"
    )
    cells = small_frame(
        spark,
        enumerate([cell, "[{'gender': 2}, {'gender': x}]", None]),
        "id int, cell string",
    )
    codes = materialize(
        cells.select("id", integer_values(col("cell"), "gender").alias("codes"))
    )
    assert_rows_equal(
        codes, [(0, [0, 2, 9, 2, 2, -2, 22, *[None] * 5]), (1, []), (2, [])]
    )

    counts = codes.select("id", count_equal(col("codes"), 2).alias("n"))
    assert_rows_equal(counts, [(0, 3), (1, 0), (2, 0)])
    assert "lambda" not in get_query_plan(counts)
