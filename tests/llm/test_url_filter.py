import random
from itertools import product

import pytest

from reelcast.llm.canonical_urls import canonical_address
from reelcast.llm.glob_automaton import GlobAutomaton, escape
from reelcast.llm.queries import SITE_POLICY
from reelcast.llm.url_filter import (
    ALLOW,
    BLOCK,
    glob_rule,
    classify_urls,
    low_value_rules,
    parse_rules,
    site_rules,
)
from reelcast.operators.frames import small_frame
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm import brute_force, corpora


def pages(spark, urls):
    return small_frame(spark, zip(urls), "url string")


def test_automaton_matches_reference_regexes_across_bitset_word_boundaries():
    rng = random.Random(1)
    tokens = ["a", "b", "/", "é", "😀", "?", "*", "**", r"\*"]
    patterns = [
        "".join(rng.choices(tokens, [9, 9, 4, 2, 1, 2, 2, 1, 1], k=rng.randint(4, 9)))
        for _ in range(150)
    ]
    patterns = [
        "",
        "ab" * 70 + "*/",
        *sorted(patterns, key=lambda pattern: pattern.count("*")),
    ]
    strings = [
        "".join(rng.choices("aaabbb//é😀*z\n", k=rng.randint(0, 9)))
        for _ in range(5000)
    ] + ["ab" * 75 + "/"]
    expected = [
        next(
            (
                i
                for i, pattern in enumerate(patterns)
                if brute_force.glob_matches(pattern, string)
            ),
            -1,
        )
        for string in strings
    ]
    assert GlobAutomaton(patterns).first_matches(strings).tolist() == expected
    assert len(set(expected)) > 30 and expected[-1] == 1


def test_escaped_wildcards_are_literal_and_empty_pattern_list_matches_nothing():
    assert GlobAutomaton([escape("a*?\\")]).first_matches(
        ["a*?\\", "abc\\"]
    ).tolist() == [0, -1]
    assert GlobAutomaton([]).first_matches(["", "a"]).tolist() == [-1, -1]


def test_longest_matching_site_rule_takes_precedence(spark):
    hosts = [
        "org",
        "example.org",
        "A.B.Example.ORG",
        "badexample.org",
        "example.org:80",
        "x.com",
        "xcom",
        "",
        "É.net",
    ]
    paths = ["", "/", "/es", "/es/", "/ES/", "/en/1", "/en/12?x", "/fr/#y"]
    paths += ["/de/a.org/", "?u=http://a.org/", "/.com/fr/"]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        None,
        "",
        "example.org/es/",
        "a://b://c.org/",
        "http://example.org/es/" + "long/" * 4000,
    ]
    verdicts = {site: verdict for verdict, site in SITE_POLICY}
    expected = [
        (
            url,
            *brute_force.split_url(url),
            rule := brute_force.site_rule(url, verdicts),
            verdicts.get(rule, BLOCK),
        )
        for url in urls
    ]
    classified_df = classify_urls(
        pages(spark, urls), site_rules(SITE_POLICY), default=BLOCK, canonical=False
    )
    assert_rows_equal(classified_df, expected)
    assert {row[3] for row in expected} == {None, *verdicts}
    assert (
        "Exchange" not in get_query_plan(classified_df)
        and get_query_plan(classified_df, "simple").count("first_rule(") == 1
    )


def test_first_matching_rule_determines_verdict(spark):
    rules = [
        glob_rule(ALLOW, "docs.*/v?/**"),
        *site_rules([(BLOCK, "Bad.test")]),
        *low_value_rules(),
    ]
    expected = {
        "http://docs.a.test/v2/x/login": ("docs.*/v?/**", ALLOW),
        "http://docs.a.test/v10/login": ("account", BLOCK),
        "http://www.bad.test": ("Bad.test", BLOCK),
        "http://bad.testing/": (None, ALLOW),
        "http://a.test/files/setup.exe?v=1": ("file", BLOCK),
        "http://mycasino.test": ("gambling host", BLOCK),
        "http://a.test/history-of-the-casino": (None, ALLOW),
        "mailto:nobody": ("no host", BLOCK),
    }
    classified_df = classify_urls(
        corpora.with_conflicting_columns(pages(spark, expected), "host", "Verdict"),
        rules,
    )
    assert_rows_equal(
        classified_df.select("url", "rule", "verdict"),
        [(url, *rest) for url, rest in expected.items()],
    )
    corpora.assert_conflicting_columns_preserved(classified_df.collect())


@pytest.mark.parametrize(
    ("url", "address"),
    [
        (" HTTP://me:pw@A.Test.:8080?x=/y#z ", "a.test/"),
        ("http://a.test//b/./c/../%44;id=7/", "a.test/b/d/"),
        ("http://a.test/b/%2e%2E/../..", "a.test/"),
        ("http:\\\\ａ。te\tst\\b", "a.test/b"),
        ("http://[::1]:80/%ff", "[::1]/\ufffd"),
        ("a.test/b", ""),
        (None, ""),
    ],
)
def test_canonical_addresses(url, address):
    assert canonical_address(url) == address


def test_equivalent_urls_get_same_verdict(spark):
    blocked = [
        "a.xxx/",
        "a.xxx:80/",
        "a.xxx./",
        "a.%78xx",
        "a.test@a.xxx",
        "a.test/%6cogin",
        "a.test/x%2Eexe",
    ]
    blocked += ["a.test/b/../LOGIN.php;s=1", "a.test//robots.txt", "online-poker.test"]
    allowed = [
        "casino@a.net/story",
        "a.test/login/../story",
        "a.test/?u=/login",
        "sussex.test",
        "a.test/cartography",
    ]
    classified_df = classify_urls(
        pages(spark, [f"http://{address}" for address in blocked + allowed]),
        low_value_rules(),
    )
    assert [row.verdict for row in classified_df.collect()] == [BLOCK] * len(
        blocked
    ) + [ALLOW] * len(allowed)


def test_parses_rules_from_text():
    rules = parse_rules(
        "# a comment\n[allow own site]\n{a,b}.test/{,x/**}\n\n[block rest]\n**"
    )
    globs = ("a.test/", "a.test/x/**", "b.test/", "b.test/x/**")
    assert rules == [("own site", ALLOW, globs), ("rest", BLOCK, ("**",))]


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    assert classify_urls(pages(spark, []), low_value_rules()).collect() == []
    assert classify_urls(pages(spark, ["http://a.test"]), []).first().verdict == ALLOW
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages(spark, []), [glob_rule("maybe", "**")])
