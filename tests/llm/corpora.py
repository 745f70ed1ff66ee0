"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelcast.operators.frames import small_frame

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Texts that have exposed bugs in tokenization, case folding and offset handling.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n\n\n",
    "one",
    "ONE",
    "É é İ ß",
    "a\u00a0b\u2003c\x85d",
    "😀 \ufeffx\x00y 𝒳",
]

_SYLLABLES = "ba ke li mo nu ra se ti vo da fe gi ho ju pa".split()

# Names of the intermediate columns that the operators use internally.
_INTERNAL_COLUMN_NAMES = "doc version row start end lines runs firsts cut found content words range pair group node set head"


def prose(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_paragraphs(rng: random.Random, n_lines: int) -> str:
    return "\n".join(
        " ".join(prose(rng, rng.randint(15, 30))).capitalize() + "."
        for _ in range(n_lines)
    )


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = prose(rng, rng.randint(0, 1))
    return words


def assign_random_ids(
    rng: random.Random, texts: Sequence[str | None]
) -> dict[int, str | None]:
    return dict(zip(rng.sample(range(-len(texts), 10 * len(texts)), len(texts)), texts))


def table(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a two-partition DataFrame of documents, using a default language and source where omitted."""
    return small_frame(
        spark, ((*row, *("en", "web")[len(row) - 2 :]) for row in rows), SCHEMA
    ).repartition(2)


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    return table(spark, texts.items())


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal or output columns, or need escaping. Each holds its own name."""
    return docs.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*_INTERNAL_COLUMN_NAMES.split(), "a.b", "c`d", *output_columns]
        )
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    for row in rows:
        assert all(
            row[name] == name
            for name in [*_INTERNAL_COLUMN_NAMES.split(), "a.b", "c`d"]
        )
