import random

import pytest

from reelcast.llm.line_dedup import keep_deduplicated_docs, remove_repeated_lines
from tests.helpers import assert_rows_equal
from tests.llm import brute_force, corpora


def test_merges_overlapping_duplicate_windows_into_one_range(spark):
    texts = {
        1: "a\nb\nc\nd",
        2: "x\n a\r\n\nb\nc\nd\ny\na\nb",
        3: "p\nq\nr\np\nq\nr\ns",
    }
    actual = {
        row.doc_id: row
        for row in remove_repeated_lines(corpora.documents(spark, texts)).collect()
    }
    assert actual[1].text == texts[1] and actual[1].removed_lines == []
    assert (actual[2].text, actual[2].n_lines, actual[2].removed_lines) == (
        "x\ny\na\nb",
        9,
        [(1, 6)],
    )
    assert (actual[3].text, actual[3].n_removed_lines) == ("p\nq\nr\ns", 3)


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force(spark, width):
    rng = random.Random(width)
    lines = ["a", "b", "c", "d", "e", "ab", " a", "b\r", "", " ", "É😀"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 14))) for _ in range(150)]
    long_text = "\n".join(f"line {rng.randrange(40)}" for _ in range(60_000))
    texts = corpora.assign_random_ids(
        rng, [*texts, *texts[:10], *corpora.EDGE_CASE_TEXTS, long_text]
    )
    result_df = remove_repeated_lines(corpora.documents(spark, texts), width).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, *values)
            for doc_id, values in brute_force.remove_duplicate_lines(
                texts, width
            ).items()
        ],
    )


def test_duplicate_rows_keep_their_lines_and_null_ids_sort_last(spark):
    rows = [
        (5, "a\nb\nc", None, None),
        (5, "a\nb\nc"),
        (None, "a\nb\nc\nd"),
        (None, None),
        (7, "a\nb\nc"),
    ]
    docs = corpora.with_conflicting_columns(corpora.table(spark, rows), "n_lines")
    result_df = remove_repeated_lines(docs)
    expected = [
        (5, "a\nb\nc", 3),
        (5, "a\nb\nc", 3),
        (None, "d", 4),
        (None, None, 0),
        (7, "", 3),
    ]
    assert_rows_equal(result_df.select("doc_id", "text", "n_lines"), expected)
    corpora.assert_conflicting_columns_preserved(result_df.collect())
    assert keep_deduplicated_docs(docs).columns == docs.columns
    assert_rows_equal(
        keep_deduplicated_docs(docs).select("doc_id", "text"),
        [row[:2] for row in expected[:4]],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(corpora.table(spark, [])).collect() == []
