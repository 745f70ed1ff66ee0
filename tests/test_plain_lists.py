"""Tests for parsing the list cells of large tables in Arrow batches."""

import pytest
from pyspark.sql.functions import array, col

from reelcast.features import definitions
from reelcast.functions import list_cells, plain_lists
from reelcast.operators.frames import small_frame
from reelcast.sources.inputs import Inputs
from reelcast.sources.schemas import FILM_KEY, LIST_FAMILIES
from reelcast.sources.workspace import materialize
from tests.helpers import assert_rows_equal, get_query_plan, settings

# All cells are synthetic, and many are deliberately malformed.
PLAIN_CELLS = {
    None: ([], []),
    "[]": ([], []),
    """[{'name': "D'Or", 'gender': 2}, {'gender': 0, 'name': 'É "x": y}'}]""": (
        ["D'Or", 'É "x": y}'],
        [2, 0],
    ),
    "[{'id': -1.5}, {'name': None, 'gender': '1'}, {'name': '', 'gender': True}]": (
        [None, None, ""],
        [None] * 3,
    ),
    "[{'name': 'a', 'gender': 1, 'name': 7, 'gender': 9}]": ([None], [9]),
    r"[{'job': 'a\'name\' \\', 'surname': 'b', 'name': 'c'}]": (["c"], [None]),
}
NON_PLAIN_CELLS = [
    "",
    r"[{'name': 'a\xa0b', 'gender': 12}, {'name': 'it\'s', 'gender': -1}]",
    """[{'job': "'name': 'a', 'gender': 1", 'id': 1}, {'name': '{', 'gender': 1.0}]""",
    """[{"name": 'a', 'gender':1}, {},]""",
]


def parse_with_both_parsers(df):
    cell = col("cell")
    return df.select(
        "cell",
        array(
            plain_lists.record_marks(cell), list_cells.record_placeholders(cell)
        ).alias("marks"),
        array(
            plain_lists.text_values(cell, "name"), list_cells.text_values(cell, "name")
        ).alias("names"),
        array(
            plain_lists.digit_values(cell, "gender"),
            list_cells.integer_values(cell, "gender"),
        ).alias("codes"),
    ).collect()


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_parses_plain_cells_and_returns_null_for_others(spark, batch_rows):
    cells = small_frame(
        spark, [(cell,) for cell in [*NON_PLAIN_CELLS, *PLAIN_CELLS]], "cell string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        actual = {
            row.cell: (row.names[0], row.codes[0])
            for row in parse_with_both_parsers(cells)
        }
    assert actual == PLAIN_CELLS | dict.fromkeys(NON_PLAIN_CELLS, (None, None))


def test_single_character_mutations_return_null_or_match_general_parser(spark):
    mutated_cells = [
        (cell[:pos] + inserted + cell[pos + (not inserted) :],)
        for cell in filter(None, [*PLAIN_CELLS, *NON_PLAIN_CELLS])
        for pos in range(len(cell) + 1)
        for inserted in ["", *"'\"\\{}[],: 1-\né"]
    ]
    rows = parse_with_both_parsers(small_frame(spark, mutated_cells, "cell string"))
    pairs = [
        (row.cell, *pair) for row in rows for pair in row[1:] if pair[0] is not None
    ]
    assert len(pairs) > 1000
    assert [
        (cell, plain, general) for cell, plain, general in pairs if plain != general
    ] == []


def test_invalid_utf8_name_is_deferred_to_general_parser(spark):
    cells = small_frame(spark, [(b"[{'name': 'a\xff'}]",)], "cell binary")
    assert_rows_equal(
        cells.select(plain_lists.text_values(col("cell").cast("string"), "name")),
        [(None,)],
    )


def test_large_table_is_parsed_in_arrow_batches_with_same_result(
    spark, data_dir, monkeypatch
):
    films = materialize(
        Inputs(spark, data_dir).films().select(*FILM_KEY, *LIST_FAMILIES)
    )
    native_df = definitions.parse_list_columns(films)
    monkeypatch.setattr(definitions, "_MIN_BYTES_FOR_BATCHES", 0)
    arrow_df = definitions.parse_list_columns(films)
    assert "ArrowEvalPython" in get_query_plan(
        arrow_df
    ) and "ArrowEvalPython" not in get_query_plan(native_df)
    assert {row[:2]: row for row in arrow_df.collect()} == {
        row[:2]: row for row in native_df.collect()
    }
