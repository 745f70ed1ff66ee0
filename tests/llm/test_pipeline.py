import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from reelcast.llm.steps import stored
from reelcast.operators.frames import small_frame
from tests.llm import corpora


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Return a data directory with 60 clean documents plus test cases for each stage (IDs 100 and up)."""
    rng = random.Random(1)
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        doc_id: corpora.random_paragraphs(rng, 2000 if doc_id == 9 else 8)
        for doc_id in range(60)
    }
    question = " ".join(corpora.prose(rng, 12))
    texts |= {
        100: texts[0].replace(" ", "$$$ "),
        101: None,
        102: "",
        110: texts[1],
        111: corpora.random_paragraphs(rng, 5) + "\n" + texts[2],
        120: texts[3].replace("\n", " "),
        130: f"{corpora.random_paragraphs(rng, 8)} {question}",
    }
    rows = [
        (doc_id, text, "en", ["books", "web", None][doc_id % 3])
        for doc_id, text in texts.items()
    ]
    docs_df = corpora.table(
        spark, [*rows, rows[5], (None, corpora.random_paragraphs(rng, 8), None, "web")]
    )
    docs_df = corpora.with_conflicting_columns(
        docs_df.withColumn("n_chars", length("text").cast("bigint"))
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    small_frame(spark, [(1, question)], "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return path


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, {110}, {120}, {130}]
    ):
        before, result_df = {row.doc_id: row for row in docs_df.collect()}, stored(
            stage(spark, docs_df, folder)
        )
        after = {row.doc_id: row for row in result_df.collect()}
        assert (
            result_df.dtypes == docs_df.dtypes
            and before.keys() - after.keys() == dropped_ids
        )
        changed_ids = {doc_id for doc_id, row in after.items() if row != before[doc_id]}
        assert changed_ids == ({111} if stage is corpus_pipeline.line_dedup else set())
        docs_df = result_df
    assert (
        docs_df.count() == 62
        and after[111].text.count("\n") == 4
        and after[111].n_chars == len(after[111].text)
    )


def test_pipeline_mixes_only_retained_documents(spark, folder):
    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed_rows} <= {None, 111, *range(60)}
    assert {row.source for row in mixed_rows} == {"books", "web", None} and {
        row.epoch for row in mixed_rows
    } == {0, 1}
    assert len({row.stream_offset for row in mixed_rows}) == len(mixed_rows) > 62
    corpora.assert_conflicting_columns_preserved(mixed_rows)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, corpora.table(spark, []), folder
        ).collect()
        == []
    )
