import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col, lit

from reelcast.llm import queries
from reelcast.llm.token_counting import Tokenizer
from reelcast.llm.token_ledger import TokenLedger
from reelcast.operators.frames import small_frame
from reelcast.sources.files import FileSystem
from tests.helpers import assert_rows_equal
from tests.llm import corpora


def get_tokenizer_path(filename: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def bpe():
    return Tokenizer.load(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def recount(bpe):
    """Return a function that recomputes totals using Hugging Face tokenizers with the same vocabulary."""
    reference = tokenizers.Tokenizer.from_file(
        str(get_tokenizer_path("byte_bpe_50k.json"))
    )
    reference.encode_special_tokens = True

    def compute_totals(rows):
        groups = {}
        for _, text, lang, source in rows:
            counts = {
                "n_docs": 1,
                "n_bytes": len((text or "").encode()),
                "n_tokens": len(reference.encode(text or "").ids),
            }
            groups.setdefault((source, lang), Counter()).update(counts)
        return [
            (*group, bpe.version, *counts.values()) for group, counts in groups.items()
        ]

    return compute_totals


def ids(spark, *doc_ids):
    return small_frame(spark, zip(doc_ids), "doc_id bigint")


def test_totals_reflect_upserts_and_deletes_and_ignore_replays(
    spark, bpe, recount, tmp_path
):
    rng, current_rows = random.Random(1), {}
    texts = [*corpora.EDGE_CASE_TEXTS, "<|endoftext|>", "long text " * 50_000]
    texts += [corpora.random_paragraphs(rng, 2) for _ in range(20)]
    for batch_id in range(3):
        sample_labels = lambda: (
            rng.choice(["en", "fr", None]),
            rng.choice(["web", f"batch{batch_id}", None]),
        )
        upserts = {
            doc_id: (doc_id, rng.choice(texts), *sample_labels())
            for doc_id in rng.sample([None, *range(40)], 25)
        }
        deleted_ids = rng.choices([None, *range(50)], k=15)
        current_rows = {
            doc_id: row
            for doc_id, row in current_rows.items()
            if doc_id not in deleted_ids
        } | upserts

        ledger = TokenLedger(spark, [bpe], str(tmp_path))
        assert ledger.commit(
            corpora.table(spark, upserts.values()), batch_id, ids(spark, *deleted_ids)
        )
        assert not ledger.commit(corpora.table(spark, [(99, "a late replay")]), 0)
        assert_rows_equal(ledger.totals(), recount(current_rows.values()))

    assert ledger.commit(corpora.table(spark, []), "purge", ids(spark, *current_rows))
    assert ledger.totals().collect() == []


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, bpe, recount, monkeypatch
):
    rows = [(1, "twice over", "en", "web")] * 2
    docs_df = corpora.with_conflicting_columns(corpora.table(spark, rows), "n_tokens")
    ledger = TokenLedger(spark, [bpe])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "touch", lambda *_: 1 / 0)
        ledger.commit(docs_df, "first")
    assert ledger.totals().collect() == []
    assert ledger.commit(docs_df, "first") and ledger.commit(docs_df.limit(0), "empty")
    assert_rows_equal(ledger.totals(), recount(rows))


def test_new_tokenizer_is_backfilled_alongside_existing_tokenizer(spark, bpe, tmp_path):
    sp_tokenizer = Tokenizer.load(get_tokenizer_path("piece_bpe_32k.model"))
    TokenLedger(spark, [bpe], str(tmp_path)).commit(
        corpora.documents(spark, {1: "same", 2: "before"}), 1
    )
    ledger = TokenLedger(spark, [sp_tokenizer], str(tmp_path))
    ledger.commit(corpora.documents(spark, {1: "same", 2: "after"}), 2)
    assert_rows_equal(
        ledger.totals().select("tokenizer", "n_docs", "n_bytes"),
        [(bpe.version, 1, 4), (sp_tokenizer.version, 2, 9)],
    )


def test_counts_match_reference_libraries_for_all_tokenizer_formats(spark):
    text = "Hello, wörld! <|endoftext|> <s>  don't\n\n😀"
    filenames = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
    counts = (
        Tokenizer.load(get_tokenizer_path(filename)).count(lit(text))
        for filename in filenames
    )
    tiktoken_count, hf_count, sp_count = spark.range(1).select(*counts).first()
    assert tiktoken_count == hf_count > 15
    assert sp_count == len(
        sentencepiece.SentencePieceProcessor(
            model_file=str(get_tokenizer_path(filenames[2]))
        ).encode(text)
    )


def test_token_counts_are_exact_for_long_whitespace_runs(spark, bpe, recount):
    texts = [
        "a" + "\n" * length + suffix
        for length in (4095, 4096, 4097, 4098, 8193)
        for suffix in ("", "b", " b")
    ]
    rows = [
        (i, text, "en", str(i))
        for i, text in enumerate([*texts, "\n" * 1_100_000 + "end"])
    ]
    counts_df = corpora.table(spark, rows).select("source", bpe.count(col("text")))
    assert_rows_equal(
        counts_df, [(source, n_tokens) for source, *_, n_tokens in recount(rows)]
    )


def test_change_feed_commits_each_batch_once_in_arrival_order(spark, bpe, recount):
    first_batch = [(1, "a draft", "en", "web"), (2, "to be taken down", "en", "web")]
    changes = [
        (*row, arrival, "first", None) for row in first_batch for arrival in (1, 3)
    ]
    changes += [
        (1, "the final text", "en", None, 2, "edits", False),
        (2, None, None, None, 2, "edits", True),
    ]
    changes += [(3, "of no batch", "en", "web", 4, None, False)]
    feed_df = small_frame(
        spark,
        changes,
        f"{corpora.SCHEMA}, arrival int, batch_id string, deleted boolean",
    )
    assert_rows_equal(
        TokenLedger(spark, [bpe]).follow(feed_df),
        recount([(1, "the final text", "en", None)]),
    )


def test_token_counts_job_matches_reference_tokenizer(spark, sample_dir, recount):
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    assert_rows_equal(
        queries.token_counts(spark, sample_dir), recount(docs_df.collect())
    )
