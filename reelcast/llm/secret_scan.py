"""Detect credentials by pattern matching and randomness tests, using only DataFrame functions.

In addition to three fixed patterns, every long run of key characters is a candidate. Its encoding is inferred, and
a set of randomness tests measures its deviation from a uniform draw over that alphabet. For a real key, the sum of
the test statistics is approximately chi-squared with a few degrees of freedom, regardless of length. For words,
names and paths it grows in proportion to the length.

This gives each candidate a p-value under the null hypothesis that it is ordinary text, so a short candidate can
never be as significant as a long one. The Benjamini-Hochberg procedure then sets one threshold per encoding
and length bucket over the whole corpus. In strata with many ordinary strings, a key needs stronger evidence.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    exp,
    explode,
    floor,
    inline,
    instr,
    least,
    lit,
    log,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from reelcast.functions.vectors import let
from reelcast.llm.distributions import chi_squared_quantile
from reelcast.llm.expressions import window_starts
from reelcast.llm.rows import to_keyed_rows, restore_columns
from reelcast.llm.spans import (
    Detector,
    find_all_matches,
    as_spans,
    sort_by_start,
    redact,
    drop_covered_spans,
)
from reelcast.operators.frames import constant

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        lambda value: F.length(regexp_extract(value, _ASSIGNMENT, 2)) >= 8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
)

# Order matters: a candidate is assigned the first encoding whose alphabet contains all its characters.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "letters": string.ascii_uppercase + string.ascii_lowercase,
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64url": "-_" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
}

_CHARACTER_CLASSES = (
    string.digits,
    string.ascii_uppercase,
    string.ascii_lowercase,
    "+/_-",
)

# Three tests have one degree of freedom each, and the character class test has up to three.
_DEGREES_OF_FREEDOM = 6

# P-values are rounded up to a log scale with this many levels per factor of e, so Benjamini-Hochberg needs
# only a histogram.
_LEVELS_PER_E_FOLD = 8
_MAX_LEVEL = 100 * _LEVELS_PER_E_FOLD


@dataclass(frozen=True)
class ScanSettings:
    """Settings for classifying a string as random.

    Attributes:
        min_length: the minimum candidate length; the tests have no statistical power on shorter strings.
        false_discovery_rate: the expected fraction of ordinary strings among those reported as random.
        ordinary_deviation: the minimum that each character of an ordinary string adds to the summed test statistic.
        miss_rate: the fraction of real keys that are missed because they fail the randomness tests outright.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.05
    ordinary_deviation: float = 0.75
    miss_rate: float = 0.001

    def __post_init__(self) -> None:
        if self.min_length < 2 or not (
            0 < self.false_discovery_rate < 1 and 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "min_length must be at least 2, and rates must lie between 0 and 1"
            )


def scan_secrets(docs: DataFrame, settings: ScanSettings = ScanSettings()) -> DataFrame:
    """Detect and redact the secrets in each text, in two scans and without shuffling documents.

    Adds ``spans``, ordered by start, and ``redacted``, the text with a placeholder for the spans. Span kinds are
    ``assign`` (a whole assignment of 8 or more characters to a password, secret, token or API key), ``access``
    (an access key id), ``hex`` (32 or more hexadecimal digits) and ``random`` (a string flagged by the randomness
    tests and not covered by another kind). Spans with the same start follow that order of kinds.

    Null and empty texts have no spans, and long texts are not truncated. Duplicate rows each count towards the
    thresholds and get the same spans. Ids are not read, other columns pass through unless they share a name with
    a result column, and empty input gives empty output.
    """
    rows, text = to_keyed_rows(docs), col("text")
    random_detector = Detector("random", f"[A-Za-z0-9+/_-]{{{settings.min_length},}}+")
    values = rows.select(
        explode(regexp_extract_all(text, lit(random_detector.pattern), 0)).alias(
            "value"
        )
    )
    thresholds = _compute_fdr_thresholds(
        values.select(inline(array(_score_candidate(col("value"), settings)))), settings
    )

    def is_random(match: Column) -> Column:
        return let(
            _score_candidate(match["value"], settings),
            lambda score: score["level"] >= thresholds[score["stratum"]],
        )

    matches = concat(
        find_all_matches(SECRET_DETECTORS, text),
        F.filter(random_detector.matches(text), is_random),
    )
    spans = drop_covered_spans(
        sort_by_start(as_spans(matches)),
        [detector.kind for detector in SECRET_DETECTORS],
    )
    result_cols = {"spans": col("spans"), "redacted": redact(text, col("spans"))}
    return restore_columns(rows.withColumn("spans", spans), docs, result_cols)


def infer_encoding(value: Column) -> Column:
    """Return the name of the first alphabet in :data:`ALPHABETS` that contains all characters of ``value``, or null."""
    return coalesce(
        *(
            when(value.rlike(f"^[{alphabet}]++$"), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def randomness_tests(value: Column, encoding: Column) -> Column:
    """Measure how far a string of two or more characters deviates from a uniform draw over the encoding's alphabet.

    Returns a struct of chi-squared statistics: ``symbols`` for character frequencies; ``classes`` for the frequencies
    of digits, upper-case letters, lower-case letters and punctuation; ``runs`` for transitions between the two halves
    of the alphabet; and ``serial`` for the correlation of adjacent characters.
    """
    alphabet = constant(ALPHABETS, "map<string, string>")[encoding]

    def sum_array(terms: Column) -> Column:
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    def compute_statistics(symbols: Column, ranks: Column) -> Column:
        n = size(symbols).cast("double")
        k = F.length(alphabet)

        def sum_adjacent_products(term_fn) -> Column:
            return sum_array(
                transform(
                    window_starts(ranks, 2), lambda i: term_fn(ranks[i] * ranks[i + 1])
                )
            )

        def compute_class_term(char_class: str) -> Column:
            observed, class_size = (
                regexp_count(text, lit(f"[{char_class}]")) for text in (value, alphabet)
            )
            return let(
                n * class_size / k,
                lambda expected: coalesce(try_divide(observed**2, expected), lit(0.0)),
            )

        sq_counts = transform(
            array_distinct(symbols),
            lambda symbol: (n - F.length(replace(value, symbol))) ** 2,
        )
        # The cube root of a chi-squared statistic is approximately normal (Wilson and Hilferty, 1931).
        variance = 2 / (9 * (k - 1))
        uniformity = cbrt((k / n * sum_array(sq_counts) - n) / (k - 1)) - 1 + variance
        return struct(
            (uniformity**2 / variance).alias("symbols"),
            (sum(map(compute_class_term, _CHARACTER_CLASSES)) - n).alias("classes"),
            (sum_adjacent_products(signum) ** 2 / (n - 1)).alias("runs"),
            (
                (sum_adjacent_products(lambda product: product) * 12 / (k**2 - 1)) ** 2
                / (n - 1)
            ).alias("serial"),
        )

    def run_tests(symbols: Column) -> Column:
        def compute_centered_ranks(charset: Column) -> Column:
            return transform(
                symbols,
                lambda symbol: instr(charset, symbol) - (F.length(charset) + 1) / 2,
            )

        ranks = let(alphabet, compute_centered_ranks)
        return let(ranks, lambda bound: compute_statistics(symbols, bound))

    return let(split(value, ""), run_tests)


def _score_candidate(value: Column, settings: ScanSettings) -> Column:
    """Return a candidate's ``stratum`` and p-value ``level``. Higher is less like ordinary text, and 0 means p = 1."""
    length = F.length(value)

    def compute_level(deviation: Column) -> Column:
        # For ordinary text the sum is noncentral chi-squared, and its square root is nearly normal with variance 1.
        z = sqrt(settings.ordinary_deviation * length + 3) - sqrt(deviation)
        # Negative log of an upper bound on the normal tail probability (Abramowitz and Stegun, 7.1.13).
        neg_log_p = z**2 / 2 + log(
            (z + sqrt(z**2 + 8 / math.pi)) * math.sqrt(math.pi / 2)
        )
        is_plausible = (z > 0) & (
            deviation
            <= chi_squared_quantile(1 - settings.miss_rate, _DEGREES_OF_FREEDOM)
        )
        return when(
            is_plausible, least(floor(neg_log_p * _LEVELS_PER_E_FOLD), lit(_MAX_LEVEL))
        ).otherwise(0)

    def score_with_encoding(encoding: Column) -> Column:
        deviation = let(
            when(encoding.isNotNull(), randomness_tests(value, encoding)),
            lambda stats: stats["symbols"]
            + stats["classes"]
            + stats["runs"]
            + stats["serial"],
        )
        stratum = concat_ws(" ", encoding, floor(2 * log2(length)))
        return struct(
            stratum.alias("stratum"), let(deviation, compute_level).alias("level")
        )

    return let(infer_encoding(value), score_with_encoding)


def _compute_fdr_thresholds(candidates: DataFrame, settings: ScanSettings) -> Column:
    """Apply Benjamini-Hochberg and map each stratum with discoveries to its minimum significant level.

    Only this map is collected to the driver. It has at most two entries per encoding and doubling of the length.
    """
    window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(window)
    min_levels = (
        candidates.groupBy("stratum", "level")
        .count()
        .withColumn("allowed", settings.false_discovery_rate * cumulative_fraction)
        .where(exp(-col("level") / _LEVELS_PER_E_FOLD) <= col("allowed"))
        .groupBy("stratum")
        .agg(F.min("level"))
    )
    return constant(dict(min_levels.collect()), "map<string, bigint>")
