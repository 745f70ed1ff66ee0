"""Jobs that run each operator on a directory of Parquet tables and return a compact report."""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    length,
    sha1,
    sha2,
    size,
    transform,
    when,
)

from reelcast.llm.content_archive import ContentArchive
from reelcast.llm.decontamination import decontaminate
from reelcast.llm.expressions import split_words
from reelcast.llm.jaccard_join import jaccard_components
from reelcast.llm.line_dedup import remove_repeated_lines
from reelcast.llm.mixing import MixResult, mix_sources, assign_cyclic_weights
from reelcast.llm.personal_data import SEED_DETECTORS, find_personal_data
from reelcast.llm.quality import evaluate_quality
from reelcast.llm.secret_scan import SECRET_DETECTORS, scan_secrets
from reelcast.llm.spans import Detector, format_spans, filter_by_kind
from reelcast.llm.spelling import SpellingRules, group_spellings, word_occurrences
from reelcast.llm.steps import stored
from reelcast.llm.substring_dedup import remove_repeated_passages
from reelcast.llm.token_counting import Tokenizer
from reelcast.llm.token_ledger import TokenLedger
from reelcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    low_value_rules,
    site_rules,
)
from reelcast.llm.warc_files import read_warc, write_warc
from reelcast.llm.warc_records import PAGE_ID, base32, field, build_response_records
from reelcast.llm.whitening import fit_whitening
from reelcast.sources.workspace import new_scratch_path

# Per-site allow and block rules of the crawl policy.
SITE_POLICY = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_default_mix(docs: DataFrame) -> MixResult:
    """Build a mix 1.5 times the corpus size, with cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget_ratio=1.5, max_epochs=2
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occurred earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed_lines", _format_ranges("removed_lines")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the default mix takes from each document."""
    mix = build_default_mix(read_table(spark, sf_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and degree (five-word shingles, Jaccard threshold 0.75)."""
    return jaccard_components(read_table(spark, sf_dir, "documents"))


def load_default_tokenizer() -> Tokenizer:
    """Load the byte-level BPE tokenizer from the directory set in ``TOKENIZER_DIR``."""
    return Tokenizer.load(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count documents, bytes and tokens by source, language and tokenizer, as the first batch of a new ledger."""
    ledger = TokenLedger(
        spark,
        [
            (
                Tokenizer.load(tokenizer_path)
                if tokenizer_path
                else load_default_tokenizer()
            )
        ],
    )
    ledger.commit(read_table(spark, sf_dir, "documents"), batch_id=sf_dir)
    return ledger.totals()


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the quality filter for its language and source."""
    verdicts = evaluate_quality(read_table(spark, sf_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's passages of 50+ words duplicated from an earlier one, and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256).alias("kept_sha256")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", digest, _format_ranges("repeats")
    )


def url_filter(
    spark: SparkSession, sf_dir: str, heuristics: Sequence[UrlRule] | None = None
) -> DataFrame:
    """Classify each page by a site policy ``rule``, falling back to a ``heuristic`` for low-value URLs.

    The policy is matched against raw URLs, and the heuristics against canonicalized URLs.
    """
    labeled = classify_urls(
        read_table(spark, sf_dir, "pages"),
        low_value_rules() if heuristics is None else heuristics,
    )
    labeled = labeled.selectExpr(
        "page_id", "url", "rule AS heuristic", "verdict AS guess"
    )
    verdicts = classify_urls(labeled, site_rules(SITE_POLICY), canonical=False)
    verdict_exprs = (
        "rule",
        "nvl2(rule, verdict, guess) AS verdict",
        "nvl2(rule, NULL, heuristic) AS heuristic",
    )
    return verdicts.selectExpr("page_id", "host", "path", *verdict_exprs)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words of each document fall in benchmark 10-grams, and which benchmark items match."""
    cleaned = decontaminate(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_ranges("hit_spans"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the secrets in each document: a count per known pattern, and all detected spans."""
    return _build_span_report(
        scan_secrets(read_table(spark, sf_dir, "documents")), SECRET_DETECTORS
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the personal data (PII) in each document: a count per known pattern, and all detected spans."""
    return _build_span_report(
        find_personal_data(read_table(spark, sf_dir, "documents")), SEED_DETECTORS
    )


def embedding_whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each embedding onto the top eight principal components, scaled to unit variance."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return fit_whitening(embeddings).apply(embeddings).select("vec_id", "whitened")


def web_archive(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store pages in a content-addressed archive, export it as deduplicated WARC files, and list their records.

    Writes the ``archive`` and ``warc`` directories under ``output_dir``. Sizes and digests are computed from the
    payloads read back from the export. A revisit record uses the payload of the response it refers to.
    """
    output_dir = output_dir or new_scratch_path(spark, "web-archive")
    archive = ContentArchive(spark, f"{output_dir}/archive")
    archive.add(
        build_response_records(read_table(spark, sf_dir, "pages")), crawl=sf_dir
    )
    write_warc(archive.deduplicated_records(), f"{output_dir}/warc")

    header = col("header")
    records = stored(
        read_warc(spark, f"{output_dir}/warc").select(
            field(header, PAGE_ID).cast("bigint").alias("page_id"),
            field(header, "WARC-Type").alias("record_type"),
            coalesce(
                field(header, "WARC-Refers-To"), field(header, "WARC-Record-ID")
            ).alias("holder"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1("payload").alias("sha1"),
        )
    )
    responses = (
        records.where("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "held_by")
    )
    resolved = records.select("page_id", "record_type", "holder").join(
        stored(responses.distinct()), "holder", "left"
    )
    refers_to = when(col("record_type") == "revisit", col("held_by")).alias("refers_to")
    digest = base32(col("sha1")).alias("payload_digest")
    return resolved.select("page_id", "payload_bytes", digest, "record_type", refers_to)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each long, frequent word with its much more common spelling at edit distance 1, if there is one."""
    rules = SpellingRules()
    return group_spellings(
        word_occurrences(read_table(spark, sf_dir, "documents"), rules.min_length),
        rules,
    )


def _build_span_report(
    scanned_docs: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    spans = col("spans")
    kinds = [detector.kind for detector in detectors]
    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(spans, *kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def _format_ranges(ranges_col: str) -> Column:
    """Format an array column of ranges as comma-separated ``start:end`` pairs."""
    formatted = transform(
        ranges_col, lambda span: concat_ws(":", span["start"], span["end"])
    )
    return array_join(formatted, ",").alias(ranges_col)
