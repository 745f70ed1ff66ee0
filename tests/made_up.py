"""Test input table generators. All films, names and corrupt files are synthetic."""

import csv
import io
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelcast.sources.schemas import FILMS, LIST_FAMILIES, TABLES

UNUSUAL_CHARACTERS = ["b\\c", "t\tb", "n\xa0b", "\u200ee", "😀", "\uff5e"]
NAMES = [
    "Drama",
    "drama",
    "A, Inc.",
    "D'Or",
    "",
    " ",
    "None",
    "a=b",
    "{x}",
    *UNUSUAL_CHARACTERS,
]
MALFORMED_CELLS = [
    "",
    "#N/A",
    "1 + 1",
    "{'name': 'Drama'}",
    "[{'name': 'Drama'}, {'na",
    "[{'name': 'Drama'},",
    "[1]",
]
EDGE_CASE_DATES = [
    None,
    "",
    " 6/22/55 ",
    "2/30/15",
    "2/29/00",
    "?/?/98",
    "5/1998",
    "1998-5-4",
    "1/1/1987/9",
    "13/1/20",
    "1/1/19",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "NA",
    ' a  "b",\r\nc\\ ',
    "a\xa0b\u200bc\x1cd\u3000e",
    "e\u0301😀",
]
EDGE_CASE_NUMBERS = [None, 0.0, -2.0, math.nan, math.inf, -math.inf]


def write_tables(directory: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty, and missing fields are null."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate tables with overlapping train/test IDs and skewed keys.

    A third of the films share one ratings join key, and one film is the target of most corrections.
    """
    rng = random.Random(seed)
    tables = {
        "films_train": [make_film(rng, film_id) for film_id in range(-5, 295)],
        "films_test": [make_film(rng, film_id) for film_id in range(280, 360)],
    }
    for split in ("train", "test"):
        keys = [
            row["imdb_id"]
            for row in tables[f"films_{split}"]
            if row["imdb_id"] != "hot"
        ]
        rows = [
            _random_rating(rng, key)
            for key in [*rng.choices(keys, k=len(keys)), "hot", "unknown"]
        ]
        tables[f"ratings_{split}"] = rows + rows[-20:]
    tables["corrections"] = [
        {
            "seq": seq,
            "split": rng.choice(["train", "train", "test", "Train"]),
            "id": rng.choice([285, rng.randrange(400)]),
            "field_name": rng.choice(["budget", "budget", "revenue", "runtime"]),
            "new_value": rng.choice([-1, 5, 5, rng.randrange(10**5, 10**7)]),
        }
        for seq in rng.sample(range(1000), 90)
    ]
    tables["film_files"] = _random_deliveries(rng)
    return tables


def make_film(rng: random.Random, film_id: int) -> dict:
    """Generate a film whose revenue depends on budget and popularity, so models have a signal to learn."""

    def maybe_edge_case(default: object, edge_cases: Sequence) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    budget = int(math.exp(rng.uniform(12, 18)))
    popularity = round(rng.uniform(1, 20), 3)
    revenue = int(budget * math.exp(popularity / 10 + rng.gauss(0, 0.3)))
    title = " ".join(rng.choices(["Zim", "Badro", "Halz"], k=rng.randint(1, 4)))
    return {
        "id": film_id,
        "imdb_id": maybe_edge_case(
            f"k{film_id}" if film_id % 3 else "hot", [None, "", f"K{film_id}", " k1"]
        ),
        "budget": maybe_edge_case(
            budget, [None, 0, -1, 30, budget, budget, budget, budget]
        ),
        "popularity": maybe_edge_case(popularity, EDGE_CASE_NUMBERS),
        "runtime": maybe_edge_case(float(rng.randint(70, 160)), EDGE_CASE_NUMBERS),
        "release_date": maybe_edge_case(
            f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(14, 25)}",
            EDGE_CASE_DATES,
        ),
        "original_language": maybe_edge_case(
            rng.choice(["en", "en", "fr"]), [None, "EN", "en "]
        ),
        "status": maybe_edge_case("Released", [None, "released", "Rumored"]),
        **{
            name: maybe_edge_case(title, EDGE_CASE_TEXTS)
            for name in ("original_title", "title", "overview", "tagline", "homepage")
        },
        **{
            family: maybe_edge_case(
                _random_list_cell(rng), [None, "[]", " [ ] ", *MALFORMED_CELLS]
            )
            for family in LIST_FAMILIES
        },
        "revenue": maybe_edge_case(revenue, [None, -1, revenue, revenue]),
    }


def csv_text(
    rows: Sequence[dict], columns: Sequence[str], line_end: str = "\r\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_end
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_delivery(file_id: int, day_offset: int, text: str | None) -> dict:
    return {
        "file_id": file_id,
        "sent_at": datetime(2020, 1, 1) + timedelta(days=day_offset),
        "csv_text": text,
    }


def _random_list_cell(rng: random.Random) -> str:
    def make_record() -> dict:
        fields = {
            "id": rng.choice([rng.randrange(99), rng.randrange(99), None, "7", 1.5]),
            "name": rng.choice([*NAMES, None, 7, f"rare {rng.randrange(500)}"]),
            "gender": rng.choice([0, 1, 2, 2, 3, None, True, "1", 1.0]),
            "note": rng.choice([False, "}, {'name': 'decoy'", 'say "None"']),
        }
        return {
            key: fields[key]
            for key in rng.sample(list(fields), rng.choice([0, 3, 4, 4, 4, 4]))
        }

    return repr([make_record() for _ in range(rng.randint(1, 4))])


def _random_rating(rng: random.Random, imdb_id: str | None) -> dict:
    rating = round(rng.uniform(1, 10), 1)
    votes = float(rng.randrange(5000))
    return {
        "imdb_id": imdb_id,
        "rating": rng.choice([rating] * 9 + [None, math.nan, 0.0]),
        "total_votes": rng.choice([votes] * 9 + [None, math.inf, 0.0, -1000.0]),
    }


def _random_deliveries(rng: random.Random) -> list[dict]:
    texts = [
        None,
        "",
        "\ufeff",
        "id,title\n",
        '\ufeff"id",title,title\n\n301,first,second\n302,"NA",x\r\n\r\n303,"cut,\noff',
        f"id,budget,runtime\n304,1.0,\n305,+7,1e2\n,1,1\n306,1,inf\n307,1\n308,1,1,1\n 309,1,1\n{2**63},1,1\n",
        "title\nno id\n",
        'id,title\n310,"never ""closed\n',
    ]
    for _ in range(8):
        columns = rng.sample([*FILMS.names[1:], "extra"], len(FILMS.names) - 1) + ["id"]
        rows = [make_film(rng, rng.randrange(340, 380)) for _ in range(10)]
        texts.append(csv_text(rows, columns, rng.choice(["\n", "\r\n"])))
    files = [
        make_delivery(file_id, rng.randrange(3), text)
        for file_id, text in enumerate(texts)
    ]
    return files + files[4::2]
