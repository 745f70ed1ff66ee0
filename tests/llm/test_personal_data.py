"""All addresses and numbers in these tests are synthetic."""

import random

import pytest

from reelcast.llm.personal_data import BootstrapSettings, _bootstrap, find_personal_data
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal
from tests.llm import brute_force, corpora


def detect_pii(spark, texts, seeds=None):
    rows = find_personal_data(
        corpora.documents(spark, dict(enumerate(texts))), seeds
    ).collect()
    return {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    }


def test_seed_patterns_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "_b",
        "@",
        "@x.test",
        ".",
        "-",
        " ",
        " ",
        "+",
        "+1 (555) ",
        "010-0199",
    ]
    fragments += ["10.0.", "255", "256", "0001", "7"]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "192.0.2.1",
        "😀é",
        "\n",
        "٣",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(800)]
    texts = dict(
        enumerate(
            [*texts, *corpora.EDGE_CASE_TEXTS, "a@b.c_d@e.f", "é me@x.test, " * 10_000]
        )
    )
    kinds = set()
    for row in find_personal_data(corpora.documents(spark, texts)).collect():
        regex_spans = [
            span for span in row.spans if not span.kind.startswith("likely_")
        ]
        assert regex_spans == brute_force.find_pattern_spans(
            row.text, brute_force.PII_PATTERNS
        )
        kinds.update(span.kind for span in regex_spans)
    assert kinds == set(brute_force.PII_PATTERNS)


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    runs = ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "1." * 20_000]
    runs += [
        "+1" + " " * 200_000,
        "a-" * 100_000,
        "(1" * 50_000,
        "1 " * 300_000 + "5pm",
    ]
    detected = detect_pii(
        spark, [f"{run}; me@x.test" for run in runs] + ["me@x" + ".y" * 100_000]
    )
    assert all(spans[-1][0] == "email" for spans in detected.values())


@pytest.mark.usefixtures("without_broadcasts")
def test_bootstrap_detects_held_out_identifiers_and_learns_new_patterns_from_them(
    spark,
):
    local_numbers = [f"555-01{number:02}" for number in range(12)]
    texts = [f"Call me at +1 202 555 0{number} today" for number in range(100, 200)]
    texts += [f"Please call me at {number}." for number in local_numbers] + [
        f"Our fax: {number}" for number in local_numbers
    ]
    texts += [f"Write to user{number}@mail.test soon" for number in range(10)]
    texts += [
        f"Invoice number {number}"
        for number in (*range(700000, 700030), *local_numbers[:6])
    ]
    texts += [f"Staff badge EMP-{number} was used" for number in range(50000, 50011)]
    expected = {
        "Please call me at 555-0100.": [("likely_phone", "555-0100")],
        "Our fax: (202) 555-0188": [("likely_phone", "(202) 555-0188")],
        "Our fax: (202) 555-0189 9am to 5pm": [("likely_phone", "(202) 555-0189")],
        "555 0103 turns up elsewhere": [("likely_phone", "555 0103")],
        "write to jo [at] mail [dot] test!": [
            ("likely_email", "jo [at] mail [dot] test")
        ],
        "Staff badge EMP-50010 was used": [("likely_staff", "EMP-50010")],
        "Invoice number 700001": [],
        "Call me at noon or at 10.30, version 2.0": [],
    }
    seeds = [
        *(("staff", f"emp-{number}") for number in range(50000, 50010)),
        (None, "700001"),
        ("staff", None),
    ]
    detected = detect_pii(
        spark,
        [*texts, *expected],
        small_frame(spark, seeds, "kind string, value string"),
    )
    assert {text: detected[text] for text in expected} == expected


@pytest.mark.parametrize("n_unseen", [70, 200])
def test_pattern_can_detect_more_unseen_numbers_than_seeds(spark, n_unseen):
    seed_texts = [
        f"Call me at +1 202 555 0{number} today" for number in range(100, 200)
    ]
    unseen = {
        f"Call me at 555-1{i:03} today": [("likely_phone", f"555-1{i:03}")]
        for i in range(n_unseen)
    }
    non_pii = {f"Invoice number {number}": [] for number in range(700000, 700100)}
    detected = detect_pii(
        spark, [*seed_texts, *unseen, *non_pii, "Invoice number +1 202 555 0100"]
    )
    assert {text: detected[text] for text in unseen | non_pii} == unseen | non_pii


def test_bootstrap_scores_match_brute_force_and_ties_resolve_to_last_kind(spark):
    rng = random.Random(2)
    pools = {
        "a": range(100),
        "b": range(60, 160),
        "c": range(130, 230),
        "d": range(900),
        "e": range(300, 400),
    }
    edges = {
        (number, f"{word} <number>")
        for word, pool in pools.items()
        for number in pool
        if rng.random() < 0.9
    }
    edges |= {(number, "either <code>") for number in range(1000, 1021)}
    seeds = dict.fromkeys(
        [*range(0, 50, 2), *range(1000, 1010)], "phone"
    ) | dict.fromkeys(range(1010, 1020), "staff")
    edges_df = small_frame(spark, edges, "instance bigint, pattern string")
    result_df = _bootstrap(
        edges_df,
        small_frame(spark, seeds.items(), "instance bigint, kind string"),
        BootstrapSettings(),
    )
    expected = brute_force.propagate_seed_labels(edges, seeds, BootstrapSettings())
    assert_rows_equal(
        result_df,
        [(number, kind, confidence) for number, (confidence, kind) in expected.items()],
        rel=1e-7,
    )
    assert (
        expected[1020][1] == "staff"
        and expected.keys() & range(100, 160)
        and not expected.keys() & range(230, 900)
    )


def test_duplicate_rows_add_no_pattern_support_and_get_identical_spans(spark):
    rows = [(1, "ring +44 20 7946 0000 or me@x.test", None, None)] * 20
    rows += [(None, "ring 7946 0001"), (None, None), (2, "")]
    result_df = find_personal_data(
        corpora.with_conflicting_columns(
            corpora.table(spark, rows), "spans", "kind", "instance"
        )
    )
    expected = [(1, "ring [PHONE] or [EMAIL]")] * 20 + rows[20:]
    assert_rows_equal(result_df.select("doc_id", "redacted"), expected)
    corpora.assert_conflicting_columns_preserved(result_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(corpora.table(spark, [])).collect() == []
