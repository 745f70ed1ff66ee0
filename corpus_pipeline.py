"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reelcast.llm.decontamination import drop_contaminated
from reelcast.llm.jaccard_join import drop_near_duplicates
from reelcast.llm.line_dedup import keep_deduplicated_docs
from reelcast.llm.quality import filter_by_quality
from reelcast.llm.queries import read_table, build_default_mix
from reelcast.llm.steps import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null and empty) and repetitive documents, and outliers for their language and source.

    Long texts are not truncated, and thresholds are inclusive. Duplicate rows are kept or dropped together. Extra
    columns pass through regardless of name, and empty input produces empty output.
    """
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, and drop documents left with no words as a result.

    The first occurrence of a window, ordered by id and then line number, is kept. Null, empty and duplicate rows
    pass through, and long texts are not truncated. ``n_chars`` is recomputed if present. Extra columns pass through
    regardless of name, and empty input produces empty output.
    """
    deduped_df = keep_deduplicated_docs(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of duplicate rows.

    Null texts and texts with no words never match and are kept. Long texts are not truncated, and the similarity
    threshold is inclusive. Extra columns pass through regardless of name, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the benchmark. The whole row is dropped because surrounding text may leak the answer.

    Null and empty texts are kept, and long texts are not truncated. Rows are evaluated independently, so there are
    no ties and duplicate rows get the same result. Extra columns pass through regardless of name, and empty input
    produces empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document copy in the mix, with ``size``, ``epoch`` and ``stream_offset`` (training order).

    Null texts and texts with no words are excluded, and a null source is treated as its own source. Long texts are
    never split. Ties in finish time are broken by source and then id, and duplicate rows count as separate documents.
    Extra columns pass through unless they collide with an output column, and empty input produces an empty mix.
    """
    return build_default_mix(docs).stream


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
