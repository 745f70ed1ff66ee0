"""Filter out documents that are statistical outliers for their language and source, using only DataFrame functions."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
)

from reelcast.functions.vectors import let
from reelcast.llm.distributions import chi_squared_quantile
from reelcast.llm.expressions import (
    split_lines,
    total,
    trimmed,
    window_starts,
    split_words,
)
from reelcast.llm.robust_covariance import (
    fit_robust_estimates,
    shrink_estimates,
    squared_distance,
)
from reelcast.llm.rows import ROW_KEY, to_keyed_rows, restore_columns
from reelcast.llm.steps import stored
from reelcast.operators.frames import alias_columns

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_other",
)

_REPEAT_WIDTH = 3

# Enough bits for any array index.
_START_BITS = 31

# Document features. Proportions use the arcsine square root transform to stabilize their variance. Each feature is
# divided by the minimum spread assumed for a group, so that small deviations are not outliers in a very clean source.
# Repetition ratios are smoothed by adding a few clean lines, since one repeated heading says little about a short text.
_COORDINATES = {
    "word_length": "ln(word_chars / n_words) / 0.08",
    "symbols": "asin(sqrt(n_symbols / word_chars)) / 0.05",
    "dup_lines": "asin(sqrt(n_dup_lines / (n_lines + 5))) / 0.16",
    "repeats": "asin(sqrt(n_repeat_words / (n_words + 50))) / 0.16",
    "upper_case": "asin(sqrt(n_upper / word_chars)) / 0.08",
    "non_letters": "asin(sqrt(n_other / word_chars)) / 0.08",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and estimator settings for :func:`evaluate_quality`.

    Attributes:
        min_words: documents with fewer words fail the base rules.
        max_repeat_percent: documents with a higher percentage of words in repeated trigrams fail the base rules.
        outlier_rate: the fraction of a normally distributed group that the distance threshold would reject.
        support: the fraction of a group used to fit its estimate; the rest can safely be outliers.
        even_at: the group size at which a group's estimate and its parent's get equal shrinkage weights. The weights
            are proportional to the squares of the group's document count and of this value, since small samples give
            unreliable covariances.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    outlier_rate: float = 0.001
    support: float = 0.5
    even_at: float = 10.0

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or not 0.5 <= self.support <= 1
            or not 0 < self.outlier_rate < 1
        ):
            raise ValueError(
                "min_words must be positive, support from 0.5 to 1 and outlier_rate between 0 and 1"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a quality verdict and its supporting statistics for each row. Texts are read once and never shuffled.

    A minimum covariance determinant estimate is fitted per (language, source) pair on the documents that pass the base
    rules. It is shrunk towards the language estimate, which is shrunk towards the corpus estimate, so one rule covers
    groups of any size. A document is kept if its squared Mahalanobis distance is within the chi-squared threshold.

    Columns: ``doc_id``, ``lang``, ``source``; the counts from :func:`text_statistics`; ``base_failed``;
    ``distance``, null only where ``base_failed``; and ``kept``. Other input columns are ignored, whatever their names.

    Null and empty texts get all-zero counts and fail, and long texts are not truncated. A document exactly at a limit
    passes. Null is treated as a regular language or source value. Duplicate rows are each counted and get the same
    verdict, ids may be null, and empty input gives empty output.
    """
    verdicts = _compute_verdicts(to_keyed_rows(docs), rules)
    return verdicts.select(
        "doc_id", "lang", "source", *STATISTICS, "base_failed", "distance", "kept"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with exactly the input columns."""
    rows = to_keyed_rows(docs)
    rejected = stored(
        _compute_verdicts(rows, rules).where("NOT kept").select(*ROW_KEY, "pair")
    )
    accepted = rows.withColumn("pair", _group_key("row.lang", "row.source")).join(
        rejected, [*ROW_KEY, "pair"], "anti"
    )
    return restore_columns(accepted, docs, {})


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over the full text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters in ``#*$%&|<>``;
    ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line; ``n_repeat_words``,
    the words in trigrams that occur more than once; ``n_upper``, the upper-case letters; and
    ``n_other``, the characters in words that are neither letters nor combining marks.
    """
    text = coalesce(text, lit(""))

    def compute_counts(words: Column, lines: Column, remaining_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(remaining_chars, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_upper": regexp_count(remaining_chars, lit(r"\p{Lu}")),
            "n_other": regexp_count(remaining_chars, lit(r"[^\p{L}\p{M}\s]")),
        }
        return struct(
            *alias_columns(
                {name: value.cast("bigint") for name, value in counts.items()}
            )
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: trimmed(line) != "")
    # Most characters are in no counted class. Strip them in one cheap pass so the expensive regexes scan less text.
    remaining_chars = regexp_replace(text, "[a-z ]+", "")
    parts = struct(
        split_words(text).alias("words"),
        non_blank_lines.alias("lines"),
        remaining_chars.alias("rest"),
    )
    return let(
        parts,
        lambda bound: compute_counts(bound["words"], bound["lines"], bound["rest"]),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting within the row makes equal n-grams adjacent, which avoids pairwise comparisons and a shuffle.
    Integers sort much faster than structs, so all n-grams are first sorted as a short hash with the start
    offset in the low bits. Only those that share a hash are then sorted by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + offset] for offset in range(1, _REPEAT_WIDTH)),
        ]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), _START_BITS) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_START_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
        return total(transform(gaps, lambda gap: least(gap, lit(_REPEAT_WIDTH))))

    packed_ngrams = transform(window_starts(words, _REPEAT_WIDTH), pack_ngram)
    candidates = _filter_duplicate_items(
        packed_ngrams, lambda packed: shiftright(packed, _START_BITS)
    )
    repeated = _filter_duplicate_items(
        transform(candidates, unpack_ngram), lambda candidate: candidate["window"]
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_items, i - 1))) | (
                key(item) == key(get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)


def _group_key(*names: str) -> Column:
    """Hash the given columns into a non-null key that distinguishes null from any string."""
    return xxhash64(to_json(array(*(col(name).cast("string") for name in names))))


def _compute_verdicts(rows: DataFrame, rules: QualityRules) -> DataFrame:
    failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    metadata_cols = [col("row.doc_id").cast("bigint").alias("doc_id")]
    metadata_cols += [
        col(f"row.{name}").cast("string").alias(name) for name in ("lang", "source")
    ]
    stats = stored(
        rows.select(
            *ROW_KEY, *metadata_cols, inline(array(text_statistics(col("text"))))
        ).withColumns(
            {
                "base_failed": failed,
                "pair": _group_key("lang", "source"),
                "language": _group_key("lang"),
            }
        )
    )
    feature_exprs = (
        f"if(base_failed, NULL, {expr}) AS {name}"
        for name, expr in _COORDINATES.items()
    )
    features = stats.selectExpr("*", *feature_exprs)
    estimates = _fit_group_estimates(
        features.where("NOT base_failed").withColumn("corpus", lit(0)), rules
    )
    threshold = chi_squared_quantile(1 - rules.outlier_rate, len(_COORDINATES))
    return (
        features.join(estimates.withColumnRenamed("group", "pair"), "pair", "left")
        .withColumn("distance", sqrt(squared_distance(list(_COORDINATES))))
        .withColumn("kept", ~col("base_failed") & (col("distance") ** 2 <= threshold))
    )


def _fit_group_estimates(features: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit a shrinkage estimate per (language, source) pair. All three levels are fitted in the same passes."""
    feature_cols = list(_COORDINATES)
    levels = ["corpus", "language", "pair"]
    vectors = stored(
        features.select(explode(array(*levels)).alias("group"), *feature_cols)
    )
    hierarchy = stored(features.select(levels).distinct())
    estimates = fitted = fit_robust_estimates(vectors, feature_cols, rules.support)
    for parent, level in pairwise(levels):
        children = fitted.join(
            hierarchy.selectExpr(f"{level} AS group", f"{parent} AS wider").distinct(),
            "group",
        )
        estimates = stored(
            shrink_estimates(children, estimates, len(feature_cols), rules.even_at)
        )
    return estimates
