"""Mix sources to target weights with weighted fair queueing, using only DataFrame functions."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelcast.llm.expressions import word_count
from reelcast.llm.rows import to_keyed_rows, restore_columns
from reelcast.llm.steps import stored
from reelcast.operators.frames import constant

# Identifies a document in a mix. The `content` hash includes the source, since a text may appear in several sources.
_DOC_KEY = ["doc", "content"]


class MixResult(NamedTuple):
    """The result of :func:`mix_sources`. All sizes are in words.

    Attributes:
        sources: ``source``, ``source_size``, ``weight`` and ``target``.
        documents: every input row with its ``size``, its source's ``source_size`` and ``target``, the
            number of ``copies`` in the mix and the number of words sampled (``taken``).
        stream: one row per copy, with the input columns, ``size``, ``epoch`` and ``stream_offset``: the number of
            preceding words in training order. Sources are interleaved at their target proportions throughout.
    """

    sources: DataFrame
    documents: DataFrame
    stream: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixResult:
    """Sample ``budget_ratio`` times the corpus word count, allocated across sources by ``weights(source, weight)``.

    Each target is capped at ``max_epochs`` times the source's size; the excess is redistributed to the other sources.
    Each source queues its documents once per epoch, in a new random order. A copy's virtual finish time is the
    source's cumulative word count, including that copy, divided by the source's target. All copies are sorted by
    finish time, and the mix ends with the last one that fits in the budget. The result is deterministic for a given
    seed regardless of input partitioning, and ties are broken by source in ascending order.

    Null is treated as a regular source. Sources without a positive weight are excluded, and duplicate weight entries
    are summed. Null texts and texts without words are never sampled, and long texts are never truncated.
    Duplicate rows all count towards their source's size and are sampled together. Ids may be null, other
    columns pass through unless they share an output column's name, and empty input gives an empty mix.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be at least one epoch"
        )
    source = col("row.source").cast("string")
    rows = to_keyed_rows(docs).withColumn("content", xxhash64("version", source))
    doc_sizes = stored(
        rows.select(
            *_DOC_KEY, source.alias("source"), word_count(col("text")).alias("size")
        )
        .groupBy(*_DOC_KEY, "source", "size")
        .agg(F.sum("size").alias("words"))
    )
    sources, budget = _compute_targets(doc_sizes, weights, budget_ratio, max_epochs)
    docs_with_targets = _join_by_source(doc_sizes, sources)
    schedule = stored(
        _sample_by_fair_queuing(docs_with_targets, budget, max_epochs, seed)
    )

    size = col("size")
    copies = coalesce("copies", lit(0))
    doc_stats = docs_with_targets.join(
        schedule.groupBy(_DOC_KEY).agg(count("*").alias("copies")), _DOC_KEY, "left"
    )
    doc_columns = {name: col(name) for name in ("size", "source_size", "target")}
    stream_columns = {name: col(name) for name in ("size", "epoch", "stream_offset")}
    return MixResult(
        sources,
        restore_columns(
            rows.join(stored(doc_stats), _DOC_KEY),
            docs,
            doc_columns | {"copies": copies, "taken": copies * size},
        ),
        restore_columns(rows.join(schedule, _DOC_KEY), docs, stream_columns),
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources in code-point order, with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    ranked = _with_running_total(sources, [col("source").asc_nulls_last()], lit(1))
    weight = constant(list(cycle), "array<double>")[
        ((col("running") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_ratio: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return the sources with their target word counts, and the total word budget."""
    source_weights = weights.groupBy(col("source").cast("string").alias("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = stored(
        _join_by_source(
            doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size")),
            source_weights,
        ).withColumn(
            "weight", greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
        )
    )
    budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Water-filling: raise the level (words per unit of weight) until no additional source reaches its cap.
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level)), budget
        level = next_level


def _sample_by_fair_queuing(
    docs_with_targets: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    words = col("words")
    copies = (
        docs_with_targets.where((words > 0) & (col("target") > 0))
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", *_DOC_KEY))
    )
    queued = _with_running_total(copies, ["source", "epoch", "draw", *_DOC_KEY], words)
    source_offsets = stored(
        queued.groupBy("source").agg(F.min(col("running") - words).alias("ahead"))
    )
    finish_times = _join_by_source(queued, source_offsets).select(
        *_DOC_KEY,
        "source",
        "size",
        "words",
        "epoch",
        ((col("running") - col("ahead")) / col("target")).alias("time")
    )
    return (
        _with_running_total(finish_times, ["time", "source", "epoch", *_DOC_KEY], words)
        .where(col("running") <= budget)
        .select(
            *_DOC_KEY, "size", "epoch", (col("running") - words).alias("stream_offset")
        )
    )


def _with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``amount`` over a total ordering, without a single-partition window.

    Rows are range-partitioned and summed within each partition; only the partition totals are collected. Range
    boundaries come from sampling, so the partitions are materialized before anything depends on them.
    """
    partitioned = stored(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("range").agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = constant(offsets, "array<bigint>")[col("range")] + F.sum(
        amount
    ).over(window)
    return stored(partitioned.withColumn("running", running_total).drop("range"))


def _join_by_source(df: DataFrame, lookup: DataFrame) -> DataFrame:
    lookup = lookup.withColumnRenamed("source", "looked_up")
    return df.join(lookup, col("source").eqNullSafe(col("looked_up")), "left").drop(
        "looked_up"
    )
