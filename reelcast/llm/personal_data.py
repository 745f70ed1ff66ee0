"""Detect personal data (PII) by format and surrounding context, using only DataFrame functions.

Well-formed addresses and numbers are the *seeds*. The words next to an identifier-like string (an *instance*),
combined with its coarse shape, are its *patterns*. Patterns and instances form a bipartite graph over the corpus,
which is scored iteratively, as in Snowball (Agichtein and Gravano, 2000): a pattern's confidence comes from the
instances it matches, and an instance's from its best pattern. For example, "call me at" is learned from numbers
with a country code and then finds numbers without one, which in turn yield further patterns.

Unknown instances are unlabelled rather than negative, since they may be exactly what a pattern should find. A pattern
is therefore also scored by how far its fraction of known instances exceeds the background rate for the same shape.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    forall,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reelcast.functions.vectors import let
from reelcast.llm.expressions import total
from reelcast.llm.rows import ROW_KEY, to_keyed_rows, restore_columns
from reelcast.llm.spans import (
    SPANS_TYPE,
    Detector,
    find_all_matches,
    sort_by_start,
    redact,
    drop_covered_spans,
)
from reelcast.llm.steps import stored


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        passes_luhn = total(transform(split(reverse(digits), ""), luhn_term)) % 10 == 0
        return length(digits).between(14, 19) & passes_luhn

    return let(_extract_digits(value), is_valid)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and prevent
# stack overflows on very long runs of letters or digits.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)

_UNKNOWN = "unknown"
_AT = r"(?:@|\x20?[\[(]at[\])]\x20?)"
_DOT = r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
_GAP = r"[\x20().-]{0,2}+"

# Match a number group by group, stopping before a group attached to a word, as in "555 0100 5pm". Failing the
# whole match there would rescan a long table of numbers from each of its cells.
_DIGIT_GROUP = r"[0-9](?:[.-]{0,2}+[0-9])*+(?![\w:])"

# Candidates for pattern-based discovery: obfuscated email addresses, and numbers and codes with at least five digits.
_CANDIDATE_DETECTOR = Detector(
    _UNKNOWN,
    r"(?<![\w.:/+-])(?:"
    rf"[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)*+"
    rf"|[+(]?(?=[0-9](?:{_GAP}[0-9]){{4}}){_DIGIT_GROUP}(?:{_GAP}{_DIGIT_GROUP})*+"
    r"|(?=[A-Za-z_.:/-]*+[0-9])\w++(?:[.:/-]{1,2}+\w++)*+)",
    lambda value: value.rlike(_AT) | (length(_extract_digits(value)) >= 5),
)

# Size of the context window for patterns, in characters on each side of a match.
_CONTEXT_CHARS = 60


@dataclass(frozen=True)
class BootstrapSettings:
    """Scoring and convergence settings for pattern bootstrapping.

    Attributes:
        min_confidence: minimum confidence in one kind for a pattern to be used.
        min_support: minimum number of distinct instances of that kind the pattern must match.
        doubt: smoothing pseudocount of unlabelled instances added to each rate. Also the number of standard errors
            subtracted from a pattern's known instances before they are compared with the background rate.
        known_share: assumed minimum known fraction of a kind. Patterns below it are down-weighted proportionally.
        damping: factor applied to a pattern's confidence to score the instances it discovers; limits semantic drift.
        tolerance: iteration stops once no instance gains at least this much confidence.
    """

    min_confidence: float = 0.6
    min_support: int = 5
    doubt: float = 2.0
    known_share: float = 0.1
    damping: float = 0.95
    tolerance: float = 0.02

    def __post_init__(self) -> None:
        fractions = (
            self.min_confidence,
            self.known_share,
            self.damping,
            self.tolerance,
        )
        if not all(0 < fraction < 1 for fraction in fractions) or self.doubt <= 0:
            raise ValueError(
                "doubt must be positive, and the other fractions must lie between 0 and 1"
            )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Detect personal data in each text. ``seeds(kind, value)`` may add known identifiers, including new kinds.

    Adds ``spans``, ordered by start, and ``redacted``, the text with those spans replaced by placeholders. The kinds
    ``email``, ``ip``, ``card`` (14 to 19 digits that pass the Luhn check) and ``phone`` (a plus and 10 to 15
    digits) are detected by format. Any other mention of a seed or discovered instance is labelled
    ``likely_<kind>``; confidence ties go to the kind that sorts last.

    Null and empty texts have no spans, long texts are not truncated, and seeds with a null kind or value are ignored.
    The graph counts distinct instances, so duplicate rows add no evidence and get the same spans. Ids may be null,
    other columns pass through unless they share an output column's name, and empty input gives empty output.
    """
    rows = to_keyed_rows(docs)
    mentions = stored(rows.select(*ROW_KEY, inline(_mentions(col("text")))))
    seed_instances = mentions.where(col("kind") != _UNKNOWN).select("instance", "kind")
    if seeds is not None:
        user_seeds = seeds.dropna(subset=["kind", "value"]).select(
            _normalize_instance(col("value")).alias("instance"), "kind"
        )
        seed_instances = seed_instances.unionByName(user_seeds)
    edges = stored(
        mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    )
    labels = _bootstrap(edges, seed_instances, settings).selectExpr(
        "instance", "concat('likely_', kind) AS label"
    )

    kind = when(col("kind") == _UNKNOWN, col("label")).otherwise(col("kind"))
    doc_spans = (
        mentions.join(labels, "instance")
        .select(
            *ROW_KEY, "number", struct("start", "end", kind.alias("kind")).alias("span")
        )
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_set(struct("number", "span")))["span"].alias("spans"))
    )
    spans = coalesce("spans", array().cast(SPANS_TYPE))
    output_columns = {"spans": spans, "redacted": redact(col("text"), spans)}
    return restore_columns(
        rows.join(stored(doc_spans), ROW_KEY, "left"), docs, output_columns
    )


def _mentions(text: Column) -> Column:
    """Extract seed matches and the candidates outside them, in order, each with its instance hash and patterns."""

    def build_mention(match: Column, index: Column) -> Column:
        return struct(
            index.alias("number"),
            *(match[name].alias(name) for name in ("start", "end", "kind")),
            _normalize_instance(match["value"]).alias("instance"),
            _context_patterns(match).alias("patterns"),
        )

    def extract_mentions(candidate_text: Column) -> Column:
        sorted_matches = sort_by_start(
            find_all_matches([*SEED_DETECTORS, _CANDIDATE_DETECTOR], candidate_text)
        )
        return transform(
            drop_covered_spans(
                sorted_matches, [detector.kind for detector in SEED_DETECTORS]
            ),
            build_mention,
        )

    # Prefilter: every detector requires a digit or an at sign, and most texts have neither.
    return let(when(text.rlike(r"[0-9@]|[\[(]at[\])]"), text), extract_mentions)


def _normalize_instance(value: Column) -> Column:
    """Hash a value to its graph node id, ignoring case, spaces, hyphens and parentheses."""
    return xxhash64(lower(regexp_replace(value, r"[\x20()-]", "")))


def _context_patterns(match: Column) -> Column:
    """Combine a match's shape with the previous word, the previous two words, and one word on each side."""
    value = match["value"]
    shape = (
        when(value.rlike(_AT), "address")
        .when(
            value.rlike(r"^[0-9]++(?:\.[0-9]++){3,}+|^(?:[0-9a-fA-F]*+:){3,}+"),
            "network",
        )
        .when(value.rlike("[A-Za-z]"), "code")
        .when(length(_extract_digits(value)) >= 14, "long number")
        .otherwise("number")
    )

    def tokenize(context: Column) -> Column:
        return regexp_extract_all(lower(context), lit(r"[\p{L}\p{M}]++"), 0)

    def build_patterns(preceding_words: Column) -> Column:
        last, second_last = (
            try_element_at(preceding_words, lit(index)) for index in (-1, -2)
        )
        next_word = get(tokenize(left(match["after"], lit(_CONTEXT_CHARS))), 0)
        return let(
            concat(last, lit(" <"), shape, lit(">")),
            lambda base: array(
                base,
                concat(second_last, lit(" "), base),
                concat(base, lit(" "), next_word),
            ),
        )

    return array_compact(
        let(tokenize(right(match["before"], lit(_CONTEXT_CHARS))), build_patterns)
    )


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> DataFrame:
    """Return ``(instance, kind, confidence)`` for the seeds and all instances discovered from them.

    Each iteration rescores all patterns, then all instances. Instances keep their best score, ensuring convergence.
    """
    labels = stored(
        seeds.groupBy("instance").agg(
            F.max("kind").alias("kind"), lit(1.0).alias("confidence")
        )
    )
    edges = edges.withColumn("shape", regexp_extract("pattern", "<(.*)>", 1))
    instances = stored(edges.select("shape", "instance").distinct())
    shape_counts = instances.groupBy("shape").agg(F.count("*").alias("n_in_shape"))
    # A pattern can only discover new instances if it matches more than the minimum support.
    patterns = (
        edges.groupBy("pattern", "shape")
        .count()
        .where(col("count") > settings.min_support)
    )
    edges = stored(
        edges.drop("shape").join(
            stored(patterns.join(shape_counts, "shape")), "pattern"
        )
    )
    while True:
        candidate_label = struct(
            (col("confidence") * settings.damping).alias("confidence"), "kind"
        )
        updates = stored(
            edges.join(
                stored(_select_reliable_patterns(edges, instances, labels, settings)),
                "pattern",
            )
            .groupBy("instance")
            .agg(F.max(candidate_label).alias("best"))
            .join(labels, "instance", "left")
            .where(
                col("best.confidence") >= zeroifnull("confidence") + settings.tolerance
            )
            .select("instance", "best.kind", "best.confidence")
        )
        if updates.isEmpty():
            return labels
        labels = stored(labels.join(updates, "instance", "anti").unionByName(updates))


def _select_reliable_patterns(
    edges: DataFrame,
    instances: DataFrame,
    labels: DataFrame,
    settings: BootstrapSettings,
) -> DataFrame:
    """Return ``(pattern, kind, confidence)`` for reliable patterns, using the higher of two confidence estimates.

    The first is the pattern's smoothed mean confidence, which holds even if every unlabelled instance is negative.
    The second is the fraction of its known instances that the background rate does not explain.
    """
    evidence = col("evidence")
    count = col("count")
    shape_evidence = (
        instances.join(labels, "instance")
        .groupBy("shape", "kind")
        .agg(F.sum("confidence").alias("in_shape"))
    )
    background_rate = (col("in_shape") - evidence) / (
        col("n_in_shape") - count + settings.doubt
    )
    smoothed_mean = evidence / (count + settings.doubt)
    rate_lower_bound = (
        greatest(evidence - settings.doubt * sqrt(evidence), lit(0)) / count
    )
    excess_score = (1 - try_divide(background_rate, rate_lower_bound)) * least(
        smoothed_mean / settings.known_share, lit(1)
    )
    return (
        edges.join(labels, "instance")
        .groupBy("pattern", "shape", "count", "n_in_shape", "kind")
        .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
        .where(col("support") >= settings.min_support)
        .join(shape_evidence, ["shape", "kind"])
        .select(
            "pattern",
            "kind",
            F.round(greatest(smoothed_mean, excess_score), 9).alias("confidence"),
        )
        .where(col("confidence") >= settings.min_confidence)
    )
