"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ordered by the number of words that contain them. A word's *prefix* is its three rarest bigrams, and
its *pivots* are two non-overlapping bigrams from the prefix. One edit destroys at most one pivot, so in any
matching pair, the word whose prefix ends earlier in that order has a pivot in the other word's prefix.

The join key includes a position constraint and the characters around the pivot. If the edit comes after the left
pivot, that pivot keeps its offset from the start, and everything before it is unchanged, as is one half of what
follows it. Otherwise the same holds for the right pivot on the reversed word. Each key therefore fixes more than
half of a word, which splits the posting list of even the most frequent bigram into small ones.

Tables with one row per word or key always use a shuffle join. The planner estimates their size from compressed
files and ignores that each word has dozens of keys, so it would collect millions of rows on the driver to
broadcast them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_position,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from reelcast.functions.vectors import let
from reelcast.llm.expressions import window_starts
from reelcast.llm.steps import stored

# Shorter words cannot contain two non-overlapping pivots.
MIN_WORD_LENGTH = 4

_GRAM_SIZE = 2
_PREFIX_LENGTH = _GRAM_SIZE + 1


def find_near_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as ``(number, other)``.

    ``words`` must be a materialized table of distinct ``(number, word)`` rows. An edit is the insertion,
    deletion or substitution of one code point.
    """
    pairs = candidates(with_pivots(words)).where(
        _one_edit_apart(col("word"), col("other_word"))
    )
    return pairs.selectExpr(
        "least(number, other) AS number", "greatest(number, other) AS other"
    ).distinct()


def with_pivots(words: DataFrame) -> DataFrame:
    """Add each word's ``prefix``, rarest bigram first, and its ``pivots``.

    Each bigram carries its frequency (``weight``) and the number of characters ``before`` its first occurrence
    and ``after`` its last. Only these two occurrences matter, because moving pivots outward keeps them disjoint.
    """

    def extract_bigrams(chars: Column) -> Column:
        def bigram_at(pos: Column) -> Column:
            gram = concat(chars[pos], chars[pos + 1])
            after = size(chars) - _GRAM_SIZE - pos
            return struct(gram.alias("gram"), pos.alias("before"), after.alias("after"))

        return transform(window_starts(chars, _GRAM_SIZE), bigram_at)

    occurrences = words.select(
        "number", inline(let(split("word", ""), extract_bigrams))
    )
    min_offsets = [F.min(side).alias(side) for side in ("before", "after")]
    grams = stored(occurrences.groupBy("number", "gram").agg(*min_offsets))
    weights = stored(grams.groupBy("gram").agg(count("*").alias("weight")))
    rarest = F.slice(
        sort_array(collect_list(struct("weight", "gram", "before", "after"))),
        1,
        _PREFIX_LENGTH,
    )
    prefix_by_word = (
        grams.join(weights, "gram").groupBy("number").agg(rarest.alias("prefix"))
    )
    prefixes = words.join(prefix_by_word.hint("merge"), "number")
    return stored(
        prefixes.withColumn(
            "pivots", _min_weight_pivots(col("prefix"), F.length("word"))
        )
    )


def candidates(words: DataFrame) -> DataFrame:
    """Join pivots to other words' prefixes. Returns ``(number, word, other, other_word)``, possibly with duplicates."""
    word = col("word")
    length = col("length")
    last = element_at("prefix", -1).dropFields("before", "after")
    index = words.withColumn("length", F.length(word)).select(
        "number",
        word,
        last.alias("last"),
        explode(_keys(word, col("pivots"), length)).alias("key"),
    )
    probes = (
        words.select(
            "number", word, last.alias("other_last"), explode("prefix").alias("gram")
        )
        .withColumn("length", explode(sequence(F.length(word) - 1, F.length(word) + 1)))
        .select(
            "number",
            word,
            "other_last",
            explode(_keys(word, col("gram"), length)).alias("key"),
        )
        .withColumnsRenamed({"number": "other", "word": "other_word"})
    )
    matched = index.join(probes.hint("merge"), "key")
    return matched.where("number != other AND last <= other_last").drop(
        "key", "last", "other_last"
    )


def _min_weight_pivots(prefix: Column, length: Column) -> Column:
    """Select the two disjoint bigrams with the lowest total weight.

    The result holds the number of characters ``before`` the left pivot and ``after`` the right one.
    Uses dynamic programming: the best pair ending in a given bigram combines it with the lowest-weight bigram
    that ends before it starts. Any three bigrams, or all bigrams of a word, always include a disjoint pair.
    """

    def best_pair_ending_in(right: Column) -> Column:
        left = array_min(
            F.filter(
                prefix,
                lambda gram: gram["before"] + 2 * _GRAM_SIZE + right["after"] <= length,
            )
        )
        weight = (left["weight"] + right["weight"]).alias("weight")
        return when(
            left.isNotNull(),
            struct(
                weight, left["before"].alias("before"), right["after"].alias("after")
            ),
        )

    return array_min(transform(prefix, best_pair_ending_in))


def _keys(word: Column, gram: Column, length: Column) -> Column:
    """Build the join keys of an indexed word of the given ``length`` with ``gram`` as its left or right pivot."""
    keys = []
    for side, chars in (("before", word), ("after", reverse(word))):
        pivot_end = gram[side] + _GRAM_SIZE
        middle = shiftright(pivot_end + length, 1)
        segments = [
            F.left(chars, middle),
            concat(F.left(chars, pivot_end), F.right(chars, length - middle)),
        ]
        hashes = (
            xxhash64(lit(f"{side} {i}"), length, pivot_end, segment)
            for i, segment in enumerate(segments)
        )
        keys += [when(pivot_end + _GRAM_SIZE <= length, key) for key in hashes]
    return array_compact(array(*keys))


def _one_edit_apart(word: Column, other: Column) -> Column:
    """Check whether two words are equal after their first mismatch.

    The words must be distinct and differ in length by at most 1.
    """
    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda left, right: left.eqNullSafe(right)
    )
    suffix_length = (
        greatest(F.length(word), F.length(other)) - array_position(char_matches, False)
    ).cast("int")
    return let(
        suffix_length, lambda n_chars: F.right(word, n_chars) == F.right(other, n_chars)
    )
