"""Group spelling variants under their canonical form, using only DataFrame functions."""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    translate,
    when,
    zeroifnull,
)

from reelcast.llm.pivotal_join import MIN_WORD_LENGTH, find_near_pairs
from reelcast.llm.steps import stored

# Word characters, as the body of a regex character class: ASCII letters and the upper quarter of Latin-1.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class SpellingRules:
    """Thresholds for which words are included and when one counts as a variant of another.

    Attributes:
        min_length: minimum length in code points. Short words are too often one edit away from an unrelated word.
        min_count: minimum number of occurrences in the corpus.
        dominance: minimum ratio of the preferred form's count to the variant's count.
    """

    min_length: int = 6
    min_count: int = 5
    dominance: float = 5

    def __post_init__(self) -> None:
        if self.min_length < MIN_WORD_LENGTH or self.dominance <= 1:
            raise ValueError(
                f"min_length must be at least {MIN_WORD_LENGTH}, and dominance above 1"
            )


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return one ``(doc_id, word)`` row per maximal run of at least ``min_length`` letters, lowercasing only A-Z.

    Texts are never truncated, and null or empty texts produce no rows. Duplicate rows are each counted, ids
    may be null, and other columns are ignored.
    """
    tokens = regexp_extract_all(
        col("text").cast("string"), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    token = col("run")
    # ``lower`` is much faster than ``translate`` and gives the same result for ASCII words.
    translated = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    word = when(length(token) == octet_length(token), lower(token)).otherwise(
        translated
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spellings(
    occurrences: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return one row per ``word`` in ``occurrences`` that meets the length and count thresholds.

    Columns: ``word``; ``form``, the most frequent word at edit distance 1 if it is dominant, else null; ``root``,
    the end of the chain of forms, or the word itself if it has no form; ``n``, the word's count; ``n_near``,
    the number of words at edit distance 1; and ``form_n``, the form's count.

    Ties between forms go to the first in code-point order. A transposition counts as two edits. Null words are
    dropped, word length is unbounded, other columns are ignored, and empty input gives empty output.
    """
    counts = (
        occurrences.where(length("word") >= rules.min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    words = stored(
        counts.where(col("n") >= rules.min_count).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    pairs = stored(find_near_pairs(words.select("number", "word")))
    neighbours = (
        pairs.union(pairs.select("other", "number"))
        .join(
            words.selectExpr(
                "number AS other", "struct(-n AS rarity, word, n) AS near"
            ).hint("merge"),
            "other",
        )
        .groupBy("number")
        .agg(count("*").alias("n_near"), F.min("near").alias("commonest"))
    )
    form = when(col("commonest.n") >= rules.dominance * col("n"), col("commonest"))
    result_cols = [
        form["word"].alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        form["n"].alias("form_n"),
    ]
    with_forms = stored(
        words.join(neighbours.hint("merge"), "number", "left").select(
            "word", *result_cols
        )
    )
    roots = _resolve_roots(
        with_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    )
    root = coalesce("root", "word").alias("root")
    return with_forms.join(roots.hint("merge"), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(word, root)`` chains by pointer jumping. Counts grow geometrically along a chain, so it is short."""
    while True:
        next_hops = edges.selectExpr("word AS root", "root AS further")
        edges = stored(
            edges.join(next_hops.hint("merge"), "root", "left").selectExpr(
                "word",
                "coalesce(further, root) AS root",
                "further IS NOT NULL AS moved",
            )
        )
        if edges.where("moved").isEmpty():
            return edges.drop("moved")
