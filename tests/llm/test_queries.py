"""Test the corpus jobs on the sample tables against brute-force Python and SQL implementations."""

import hashlib
import re
from collections import Counter
from functools import partial

import duckdb
import pyarrow.parquet as pq
import pytest

from reelcast.llm import queries, sql, steps
from reelcast.llm.__main__ import main
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm import brute_force


def read(sample_dir, table, key_col, value_col):
    return {
        row[key_col]: row[value_col]
        for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def run_reference_sql(sample_dir, job_name):
    """Run the job's reference SQL in DuckDB and return the rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "pages"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql.load_sql(job_name)).fetchall()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read(sample_dir, "documents", "doc_id", "text")


@pytest.fixture
def natively(spark, sample_dir, monkeypatch):
    """Return a job runner that fails if any step uses Python UDFs, RDDs, or Cartesian or nested loop joins."""
    materialize = steps.materialize

    def check_plan_and_materialize(df):
        assert not re.search(
            "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_query_plan(df, "simple")
        )
        return materialize(df)

    monkeypatch.setattr(steps, "materialize", check_plan_and_materialize)
    return lambda job: check_plan_and_materialize(job(spark, sample_dir))


def test_line_dedup(natively, texts):
    expected = [
        (doc_id, *rest)
        for doc_id, rest in brute_force.remove_duplicate_lines(texts).items()
    ]
    assert_rows_equal(
        natively(queries.line_dedup).select("doc_id", "text", "n_removed_lines"),
        expected,
    )


def test_source_mix(natively, texts):
    rows = natively(queries.source_mix).collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        source_sizes[row.source] += len(brute_force.words(texts[row.doc_id]))
        sampled_sizes[row.source] += row.taken
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = brute_force.compute_mix_targets(source_sizes, weights, 1.5, 2)
    assert len(rows) == len(texts) and all(row.taken <= 2 * row.size for row in rows)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max(
            row.size for row in rows if row.source == source
        )


def test_jaccard_join(spark, sample_dir, texts):
    report_df = queries.jaccard_join(spark, sample_dir)
    assert_rows_equal(report_df, brute_force.cluster_by_jaccard(texts))
    assert_rows_equal(report_df, run_reference_sql(sample_dir, "jaccard_join"))


def test_token_counts(spark, sample_dir, texts):
    n_docs, n_bytes, n_tokens = (
        queries.token_counts(spark, sample_dir).groupBy().sum().first()
    )
    assert (n_docs, n_bytes) == (
        len(texts),
        sum(len(text.encode()) for text in texts.values()),
    )
    assert (
        sum(len(brute_force.words(text)) for text in texts.values())
        < n_tokens
        < n_bytes
    )


def test_quality_rules_match_held_out_labels(natively, sample_dir, texts):
    quality_df = natively(queries.quality_rules)
    expected = [
        {"doc_id": doc_id} | brute_force.text_statistics(text)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(quality_df.select(*expected[0]), expected)
    labels = read(sample_dir, "labels", "doc_id", "quality")
    confusion = Counter(
        (labels.get(row.doc_id), row.kept)
        for row in quality_df.collect()
        if not row.base_failed
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_substring_dedup(spark, sample_dir, texts):
    expected = []
    for doc_id, removed_positions in brute_force.find_duplicate_passages(
        texts, 50
    ).items():
        words = brute_force.words(texts[doc_id])
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected.append(
            (doc_id, len(words), len(removed_positions), sha256(deduped_text))
        )
    report_df = queries.substring_dedup(spark, sample_dir)
    assert_rows_equal(report_df.drop("repeats"), expected)
    assert_rows_equal(report_df, run_reference_sql(sample_dir, "substring_dedup"))


def test_url_filter(spark, sample_dir):
    verdicts = {site: verdict for verdict, site in queries.SITE_POLICY}
    find_matching_rule = partial(brute_force.site_rule, sites=verdicts)
    expected = [
        (
            page_id,
            *brute_force.split_url(url),
            rule := find_matching_rule(url),
            verdicts.get(rule, "allow"),
        )
        for page_id, url in read(sample_dir, "pages", "page_id", "url").items()
    ]
    classified_df = queries.url_filter(spark, sample_dir)
    assert_rows_equal(classified_df.drop("heuristic"), expected)
    assert "html" not in get_query_plan(classified_df)


def test_benchmark_decontamination(spark, sample_dir, texts):
    matches = brute_force.find_benchmark_matches(
        texts, read(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            len(brute_force.normalized_words(texts[doc_id])),
            len(hits),
            len(items),
            sha256(",".join(items)),
            bool(hits),
        )
        for doc_id, (hits, items) in matches.items()
    ]
    report_df = queries.benchmark_decontamination(spark, sample_dir)
    assert_rows_equal(report_df.drop("hit_spans"), expected)
    assert_rows_equal(
        report_df, run_reference_sql(sample_dir, "benchmark_decontamination")
    )
    assert any(row[-1] for row in expected) and "Exchange" not in get_query_plan(
        report_df
    )


@pytest.mark.parametrize(
    ("job", "forms"),
    [
        (queries.secret_scan, brute_force.SECRET_PATTERNS),
        (queries.personal_data, brute_force.PII_PATTERNS),
    ],
)
def test_span_reports(natively, texts, job, forms):
    rows = natively(job).collect()
    n_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in rows:
        regex_spans = brute_force.find_pattern_spans(texts[doc_id], forms)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in regex_spans]
        assert counts == [
            sum(span[2] == kind for span in regex_spans) for kind in forms
        ]
        assert digest == sha256(",".join(formatted_spans)) and set(
            formatted_spans
        ) <= set(spans.split(","))
        n_docs_with_extra_spans += spans != ",".join(formatted_spans)
    assert len(rows) == len(texts) and n_docs_with_extra_spans <= 0.01 * len(texts)


def test_web_archive(spark, sample_dir):
    assert_rows_equal(
        queries.web_archive(spark, sample_dir),
        run_reference_sql(sample_dir, "web_archive"),
    )


def test_spelling_variants(natively, sample_dir):
    expected = run_reference_sql(sample_dir, "spelling_variants")
    assert_rows_equal(natively(queries.spelling_variants), expected)
    assert any(form for _, form, *_ in expected)


def test_cli_runs_job_and_writes_output(spark, sample_dir, tmp_path):
    main(["url_filter", "--data", sample_dir, "--output", str(tmp_path / "out")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")),
        queries.url_filter(spark, sample_dir).collect(),
    )
