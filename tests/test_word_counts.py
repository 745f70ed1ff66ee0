"""Tests for the space-counting fast path and the regex fallback of word_count."""

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelcast.functions.text import word_count
from reelcast.operators.frames import small_frame


def collect_word_counts(spark, texts) -> dict:
    df = small_frame(spark, zip(texts), "text string")
    return dict(df.select("text", word_count(col("text"))).collect())


def test_single_spaced_text_skips_regex_fallback(spark, monkeypatch):
    monkeypatch.setattr(F, "regexp_count", lambda *_: lit(-1))
    expected = {"one": 1, " a padded title ": 3, "\xe9t\xe9 \u6620\u753b \U0001f3ac": 3}
    assert collect_word_counts(spark, expected) == expected


def test_word_count_matches_python_split_for_mixed_separators(spark):
    texts = [
        "".join(text)
        for size in range(5)
        for text in product("a\xe9 \n\x1c\xa0\u3000\x00", repeat=size)
    ]
    assert collect_word_counts(spark, [*texts, None]) == {
        text: len(text.split()) for text in texts
    } | {None: None}
