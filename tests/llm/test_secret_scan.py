"""All keys, tokens and passwords in these tests are synthetic."""

import math
import random
import string

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline, size

from reelcast.llm import secret_scan
from reelcast.llm.secret_scan import (
    ALPHABETS,
    ScanSettings,
    infer_encoding,
    randomness_tests,
    scan_secrets,
)
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal
from tests.llm import brute_force, corpora


def random_key(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def get_flagged_values(spark, values):
    result_df = scan_secrets(
        corpora.documents(
            spark, {i: f"see {value} here" for i, value in enumerate(values)}
        )
    )
    return {
        values[row.doc_id]
        for row in result_df.select("doc_id", "spans").collect()
        if row.spans
    }


def run_randomness_tests(spark, values):
    value = col("value")
    statistics = inline(array(randomness_tests(value, infer_encoding(value))))
    return small_frame(spark, zip(values), "value string").select(statistics)


def test_secret_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "ſecret",
        "=",
        " = ",
        ":",
        '"',
        "'",
        " ",
        "\n",
        "😀é",
        "AKIA",
    ]
    fragments += [
        "token=",
        "passwd: ",
        "ABCDEF123456",
        "0123456789abcdef",
        "fedcba987654321",
        "abcdefg",
        "x.y",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(600)]
    texts = dict(
        enumerate(
            [
                *texts,
                *corpora.EDGE_CASE_TEXTS,
                "é secret=12345678 " * 20_000,
                "a" * 300_000,
            ]
        )
    )
    kinds = set()
    for row in scan_secrets(corpora.documents(spark, texts)).collect():
        regex_spans = [span for span in row.spans if span.kind != "random"]
        assert regex_spans == brute_force.find_pattern_spans(
            row.text, brute_force.SECRET_PATTERNS
        )
        assert [span.start for span in row.spans] == sorted(
            span.start for span in row.spans
        )
        kinds.update(span.kind for span in row.spans)
    assert kinds >= set(brute_force.SECRET_PATTERNS)


def test_randomness_statistics_are_calibrated_and_detect_non_random_patterns(spark):
    rng = random.Random(2)
    means = (
        run_randomness_tests(
            spark, [random_key(rng, "base62", 80) for _ in range(1500)]
        )
        .groupBy()
        .avg()
        .first()
    )
    assert list(means) == pytest.approx([1, 2, 1, 1], rel=0.15)
    few_symbols = "".join(rng.choices("03569acf", k=200))
    few_letters = "".join(rng.choices(string.digits + "a", k=200))
    alternating = "0f1e2d3c4b5a6978" * 4
    sequential = "0123456789abcdef" * 8
    symbols, classes, runs, serial = run_randomness_tests(
        spark, [few_symbols, few_letters, alternating, sequential]
    ).collect()
    assert (
        min(symbols.symbols, classes.classes, runs.runs, serial.serial) > 30
        and runs.classes < 1e-9
    )


def test_detects_random_keys_among_non_secrets(spark):
    rng = random.Random(3)
    keys = [
        random_key(rng, encoding, length)
        for encoding in ALPHABETS
        for length in (30, 44, 90)
        for _ in range(15)
    ]
    words = "get user account by identifier request handler factory http2 response service utf8 config index v1".split()
    phrases = [rng.sample(words, rng.randint(4, 8)) for _ in range(400)]
    non_secrets = [
        separator.join(phrase) for phrase in phrases for separator in ("", "_", "/")
    ]
    non_secrets += ["".join(map(str.capitalize, phrase)) for phrase in phrases]
    non_secrets += [string.ascii_letters, "-" * 40, "Ab1" * 12]
    flagged = get_flagged_values(spark, keys + non_secrets)
    assert len(flagged & set(keys)) >= 0.9 * len(keys)
    assert len(flagged - set(keys)) <= 0.05 * len(flagged)


def test_flags_only_long_key_among_many_non_secrets(spark):
    rng = random.Random(4)
    short_key = "qZr7KdX2mWb9TfLs4HvN"
    long_key = random_key(rng, "base62", 64)
    non_secrets = [
        ("X1" + "".join(corpora.prose(rng, 40)))[:length]
        for length in (20, 64)
        for _ in range(1000)
    ]
    assert get_flagged_values(spark, [short_key, long_key]) == {short_key, long_key}
    assert get_flagged_values(spark, [short_key, long_key, *non_secrets]) == {long_key}


def test_redacts_overlapping_spans_once_and_handles_edge_case_rows(spark):
    text = f"\ufeff😀 token = '{'0f' * 20}'\ufeff and AKIA{'Q' * 16}."
    rows = [(1, text, None, None), (1, text), (None, None), (2, "")]
    result_df = scan_secrets(
        corpora.with_conflicting_columns(corpora.table(spark, rows), "spans", "value")
    )
    expected = [(1, "\ufeff😀 [ASSIGN]'\ufeff and [ACCESS].", 3)] * 2 + [
        (None, None, 0),
        (2, "", 0),
    ]
    assert_rows_equal(result_df.select("doc_id", "redacted", size("spans")), expected)
    corpora.assert_conflicting_columns_preserved(result_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(corpora.table(spark, [])).collect() == []


def test_randomness_statistics_match_reference_formulas(spark):
    def compute_expected(value, alphabet):
        def chi_squared(groups):
            expected = [
                (group, len(value) * len(group) / len(alphabet))
                for group in groups
                if group
            ]
            return sum(
                (sum(map(value.count, group)) - mean) ** 2 / mean
                for group, mean in expected
            )

        dof = len(alphabet) - 1
        ranks = np.arange(len(alphabet))
        z_scores = (
            np.array(list(map(alphabet.index, value))) - ranks.mean()
        ) / ranks.std()
        lag_products = z_scores[1:] * z_scores[:-1]
        variance = 2 / (9 * dof)
        char_classes = (
            string.digits,
            string.ascii_uppercase,
            string.ascii_lowercase,
            "+/_-",
        )
        return (
            ((chi_squared(alphabet) / dof) ** (1 / 3) - 1 + variance) ** 2 / variance,
            chi_squared(set(char_class) & set(alphabet) for char_class in char_classes),
            (np.sum(lag_products < 0) - len(lag_products) / 2) ** 2
            / (len(lag_products) / 4),
            len(lag_products) * lag_products.mean() ** 2,
        )

    rng = random.Random(8)
    rows = [
        (random_key(rng, encoding, length), encoding)
        for encoding in ALPHABETS
        for length in (2, 20, 150)
    ]
    statistics = inline(array(randomness_tests(col("value"), col("encoding"))))
    stats_df = small_frame(spark, rows, "value string, encoding string").select(
        "value", "encoding", statistics
    )
    assert_rows_equal(
        stats_df,
        [
            (value, encoding, *compute_expected(value, ALPHABETS[encoding]))
            for value, encoding in rows
        ],
        rel=1e-6,
    )


def test_fdr_thresholds_match_benjamini_hochberg_per_stratum(spark):
    rng, expected = random.Random(9), {}
    strata = {
        str(bound): [rng.choice([0, rng.randrange(bound)]) for _ in range(200)]
        for bound in (20, 45, 60, 90, 300)
    }
    for stratum, levels in strata.items():
        for rank, level in enumerate(sorted(levels, reverse=True), start=1):
            if math.exp(-level / 8) <= 0.05 * rank / len(levels):
                expected[stratum] = level
    rows = [(stratum, level) for stratum, levels in strata.items() for level in levels]
    thresholds = secret_scan._compute_fdr_thresholds(
        small_frame(spark, rows, "stratum string, level bigint"), ScanSettings()
    )
    assert spark.range(1).select(thresholds).first()[0] == expected and 1 < len(
        expected
    ) < len(strata)
