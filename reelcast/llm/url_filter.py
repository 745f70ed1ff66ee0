"""Allow/block filtering of pages by URL."""

import re
import string
from collections.abc import Sequence
from importlib.resources import files
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from reelcast.llm.canonical_urls import canonical_address
from reelcast.llm.glob_automaton import GlobAutomaton, escape
from reelcast.llm.rows import column
from reelcast.operators.frames import constant, alias_columns

ALLOW, BLOCK = "allow", "block"

# Limit the size of the automaton's masks, since they are sent to every executor.
MAX_MASK_BYTES = 128 * 2**20

_URL_PARTS = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow/block rule for URLs whose concatenated host and path match any of its globs."""

    name: str
    verdict: str
    globs: tuple[str, ...]


def glob_rule(verdict: str, glob: str) -> UrlRule:
    """Build a rule from one glob. See :class:`~reelcast.llm.glob_automaton.GlobAutomaton` for the syntax."""
    return UrlRule(glob, verdict, (glob,))


def site_rules(site_verdicts: Sequence[tuple[str, str]]) -> list[UrlRule]:
    """Rules from pairs such as ``("block", "example.org/es/")``, longest first so that the longest wins.

    Each fits its host and all subdomains, where the path starts with the rule's path.
    """
    rules = []
    for verdict, site in sorted(site_verdicts, key=lambda pair: -len(pair[1])):
        host, slash, path = site.partition("/")
        hosts = (escape(host.lower()), f"*.{escape(host.lower())}")
        globs = (
            tuple(f"{host_glob}/{escape(path)}**" for host_glob in hosts)
            if slash
            else _with_any_path(*hosts)
        )
        rules.append(UrlRule(site, verdict, globs))
    return rules


def _with_any_path(*globs: str) -> tuple[str, ...]:
    return tuple(glob + suffix for glob in globs for suffix in ("", "/**"))


def parse_rules(text: str) -> list[UrlRule]:
    """Parse rules written as a section header such as ``[block shop]`` followed by one glob per line.

    Globs support ``{a,b}`` brace expansion. Blank lines and lines starting with ``#`` are skipped.
    """
    sections: list[tuple[str, str, list[str]]] = []
    for line in filter(
        None, (line.strip() for line in text.splitlines() if not line.startswith("#"))
    ):
        if header := re.fullmatch(r"\[(\w+) (.+)]", line):
            sections.append((header[2], header[1], []))
        elif sections:
            choices = (
                part[1:-1].split(",") if part[:1] == "{" else [part]
                for part in re.split("({.*?})", line)
            )
            sections[-1][2].extend(map("".join, product(*choices)))
        else:
            raise ValueError(f"the glob {line} comes before the first rule")
    return [UrlRule(name, verdict, tuple(globs)) for name, verdict, globs in sections]


def low_value_rules() -> list[UrlRule]:
    """The library's own list: downloads and media, accounts and shops, feeds, and adult and gambling hosts."""
    return parse_rules(files(__package__).joinpath("url_rules.txt").read_text("utf-8"))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    canonical: bool = True,
) -> DataFrame:
    """Classify each ``url`` by the first matching rule. All rules are evaluated in one pass, without a shuffle.

    Rules are matched against the :func:`~reelcast.llm.canonical_urls.canonical_address`, so they must be
    lowercase. If ``canonical`` is false, they are matched against ``host`` and ``path`` directly.

    Adds these columns:

    - ``host``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    - ``path``: the remainder up to ``?`` or ``#``.
    - ``rule``: the matching rule's name, or null.
    - ``verdict``: the matching rule's verdict, or ``default``.

    Host and path are empty if the URL is null or has no ``://``. URLs are never truncated, and each row is
    classified independently. Other columns pass through unless they share a name with an output column.
    Empty input produces empty output.
    """
    if {default, *(rule.verdict for rule in rules)} - {ALLOW, BLOCK}:
        raise ValueError(f"a verdict is {ALLOW!r} or {BLOCK!r}")
    globs = [glob for rule in rules for glob in rule.globs]
    joined_globs = " ".join(globs)
    if len(joined_globs) * len(set(joined_globs)) // 4 > MAX_MASK_BYTES:
        raise ValueError(
            "too many rules for one automaton; apply them in several calls"
        )
    automaton = GlobAutomaton(globs)
    glob_to_rule = np.repeat(
        np.arange(len(rules) + 1, dtype=np.int32),
        [*(len(rule.globs) for rule in rules), 1],
    )

    @arrow_udf("int")
    def match_first_rule(urls: pa.Array) -> pa.Array:
        url_strings = (
            list(map(canonical_address, urls.to_pylist()))
            if canonical
            else urls.to_pylist()
        )
        return pa.array(glob_to_rule[automaton.first_matches(url_strings)])

    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _URL_PARTS, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    path = regexp_extract(url, _URL_PARTS, 2)
    rule_index = match_first_rule(url if canonical else concat(host, path))
    output_cols = {
        "host": host,
        "path": path,
        "rule": constant([*(rule.name for rule in rules), None], "array<string>")[
            rule_index
        ],
        "verdict": constant(
            [*(rule.verdict for rule in rules), default], "array<string>"
        )[rule_index],
    }
    return pages.select(
        *(column(name) for name in pages.columns if name.lower() not in output_cols),
        *alias_columns(output_cols),
    )
