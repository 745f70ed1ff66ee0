import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, col, inline

from reelcast.llm import quality
from reelcast.llm.distributions import chi_squared_cdf, chi_squared_quantile
from reelcast.llm.quality import evaluate_quality, filter_by_quality, text_statistics
from reelcast.llm.robust_covariance import fit_robust_estimates, squared_distance
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal
from tests.llm import brute_force, corpora


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "A ", "#<", "é😀", "\n", "\n", " ", "\r", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    texts = dict(
        enumerate(
            [
                *texts,
                *corpora.EDGE_CASE_TEXTS,
                "x " * 100_000,
                " ".join(corpora.prose(rng, 100_000) * 2),
            ]
        )
    )
    stats_df = corpora.documents(spark, texts).select(
        "doc_id", inline(array(text_statistics(col("text"))))
    )
    expected = [
        {"doc_id": doc_id} | brute_force.text_statistics(text)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(stats_df.select(*expected[0]), expected)


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark, monkeypatch):
    monkeypatch.setattr(quality, "_START_BITS", 62)
    distinct_words = " ".join(f"w{i}" for i in range(100))
    docs_df = corpora.documents(
        spark,
        {1: distinct_words, 2: f"{distinct_words} w7 w8 w9 w10", 3: "a bc d ab c d"},
    )
    assert_rows_equal(
        docs_df.select("doc_id", text_statistics(col("text"))["n_repeat_words"]),
        [(1, 0), (2, 8), (3, 0)],
    )


def test_chi_squared_functions_match_reference_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert chi_squared_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)
    assert chi_squared_cdf(2.0, 2) == pytest.approx(1 - np.exp(-1))


def test_robust_estimate_detects_outlier_cluster_masked_in_classical_estimate(spark):
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([10, -20], [[100, 90], [90, 100]], 1400)
    points = np.vstack([inliers, rng.normal([30, -40], 4, (600, 2))])
    rows = [
        (group, i, *(point + shift))
        for group, shift in ((1, 0.0), (2, 500.0))
        for i, point in enumerate(points)
    ]
    vectors_df = small_frame(spark, rows, "group int, at int, x double, y double")
    estimates_df = fit_robust_estimates(
        vectors_df, ["x", "y"], support=0.6, tolerance=0.005
    )
    distances_df = (
        vectors_df.join(estimates_df, "group")
        .orderBy("group", "at")
        .select(squared_distance(["x", "y"]))
    )
    distances = np.array(distances_df.collect()).reshape(2, -1)
    threshold = chi_squared_quantile(0.999, 2)

    def compute_squared_mahalanobis(subset, consistency_factor=1.0):
        offsets = points - subset.mean(axis=0)
        return np.sum(
            offsets
            @ np.linalg.inv(
                consistency_factor * np.cov(subset.T, bias=True) + np.eye(2)
            )
            * offsets,
            axis=1,
        )

    assert (compute_squared_mahalanobis(points)[1400:] > threshold).mean() < 0.01
    assert (distances[:, 1400:] > threshold).mean() > 0.99 and (
        distances[:, :1400] > threshold
    ).mean() < 0.01
    # The estimate is a fixed point: refitting on the nearest rows reproduces it.
    nearest = points[np.argsort(distances[0])[:1200]]
    refit_distances = compute_squared_mahalanobis(
        nearest, 0.6 / chi_squared_cdf(chi_squared_quantile(0.6, 2), 4)
    )
    assert np.sqrt(distances) == pytest.approx(
        np.sqrt([refit_distances, refit_distances]), rel=0.05, abs=0.05
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_uses_per_source_baseline_when_source_is_large_enough(spark):
    rng = random.Random(2)
    styles = {
        "prose": lambda text: text,
        "markup": lambda text: text.replace(" ", "### "),
        "shouting": lambda text: text.upper(),
        "looping": lambda text: text + " " + text,
        "short": lambda text: text[:100],
    }
    cases = [("prose", "en", "news", True)] * 90 + [("markup", "en", "news", False)] * 8
    cases += [
        (style, "en", "news", False) for style in ("shouting", "looping", "short")
    ]
    cases += [("markup", "en", "code", True)] * 35 + [("prose", "en", "code", False)]
    cases += [
        ("prose", "en", None, True),
        ("markup", "en", None, False),
        ("markup", None, "news", False),
    ]
    rows = [
        (i, styles[case[0]](corpora.random_paragraphs(rng, 6)), *case[1:3])
        for i, case in enumerate(cases)
    ]
    quality_df = evaluate_quality(corpora.table(spark, rows)).select(
        "doc_id", "base_failed", "kept"
    )
    assert_rows_equal(
        quality_df,
        [(i, case[0] in ("looping", "short"), case[3]) for i, case in enumerate(cases)],
    )


def test_rejects_markup_and_keeps_prose_across_language_group_sizes(spark):
    rng, rows = random.Random(3), []
    markup = corpora.random_paragraphs(rng, 6).replace(" ", "### ")
    for size in (1, 2, 3, 5, 10, 29, 30, 31):
        rows += [
            (
                i,
                corpora.random_paragraphs(rng, 6) if i else markup,
                f"lang{size}",
                "web",
            )
            for i in range(size)
        ]
    quality_df = evaluate_quality(corpora.table(spark, rows)).where(
        "distance IS NOT NULL"
    )
    assert_rows_equal(
        quality_df.select("doc_id", "lang", "kept"),
        [(i, lang, i > 0) for i, _, lang, _ in rows],
    )


def test_small_group_estimates_match_exhaustive_search(spark):
    rng = np.random.default_rng(4)
    consistency_factor = 0.75 / chi_squared_cdf(chi_squared_quantile(0.75, 2), 4)
    outlier_offsets = np.repeat([[0, 0], [60, -90]], [9, 3], axis=0)
    groups = [
        rng.normal(size=(12, 2)) @ [[9, 6], [0, 4]] + outlier_offsets for _ in range(8)
    ]
    rows = [(group, *point) for group, points in enumerate(groups) for point in points]
    estimates_df = fit_robust_estimates(
        small_frame(spark, rows, "group int, x double, y double"),
        ["x", "y"],
        0.75,
        1e-9,
    )

    def fit_by_exhaustive_search(points):
        subsets = (np.array(subset) for subset in combinations(points, 9))
        estimates = (
            (
                subset.mean(axis=0),
                consistency_factor * np.cov(subset.T, bias=True) + np.eye(2),
            )
            for subset in subsets
        )
        return min(
            (np.linalg.slogdet(scatter)[1], *mean, *scatter[np.tril_indices(2)])
            for mean, scatter in estimates
        )

    columns = [
        "log_determinant",
        "mean_0",
        "mean_1",
        "scatter_0_0",
        "scatter_1_0",
        "scatter_1_1",
    ]
    assert_rows_equal(
        estimates_df.select(columns), map(fit_by_exhaustive_search, groups)
    )


def test_handles_threshold_boundaries_duplicate_rows_and_null_ids(spark):
    words = [f"w{i}" for i in range(50)]
    half_repeated = " ".join([*words[:15], *words[:45]])
    valid_rows = [(1, " ".join(words), "en", "same")] * 40 + [
        (None, half_repeated, None, None)
    ]
    invalid_rows = [
        (2, " ".join(words[:49])),
        (3, half_repeated.removesuffix(" w44")),
        (None, None, None, None),
        (1, ""),
    ]
    docs_df = corpora.with_conflicting_columns(
        corpora.table(spark, valid_rows + invalid_rows), "kept", "n_words"
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang", "source"), valid_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(corpora.table(spark, [])).collect() == []
