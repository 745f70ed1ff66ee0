"""Reference implementations of the jobs that process delivered CSV files, using Python's ``csv`` module."""

import csv
import io
import math
import re
import sys
from collections.abc import Iterator
from operator import itemgetter

from reelcast.sources.schemas import FILMS
from tests.brute_force import features, names
from tests.brute_force.tables import group_by, table

NULL_MARKERS = {"", "NA", "N/A", "#N/A", "NaN", "NULL", "null"}

csv.field_size_limit(sys.maxsize)


def integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def decimal(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("+-.eE0123456789") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def files(folder: str) -> Iterator[tuple[dict, list[str], list[list[str]]]]:
    for file in {row["file_id"]: row for row in table(folder, "film_files")}.values():
        text = (file["csv_text"] or "").removeprefix("\ufeff")
        if rows := [row for row in csv.reader(io.StringIO(text, newline="")) if row]:
            yield file, rows[0], rows[1:]


def csv_ingest(folder: str) -> Iterator[dict]:
    parsers = {
        "id": integer,
        "budget": integer,
        "popularity": decimal,
        "runtime": decimal,
    }
    for file, header, rows in files(folder):
        for record_no, row in enumerate(rows, start=1):
            raw_values = dict(reversed(list(zip(header, row))))
            values = {
                name: parsers.get(name, str)(text)
                for name, text in raw_values.items()
                if text not in NULL_MARKERS
            }
            error_flags = {
                "field_count": len(row) != len(header),
                "id": values.get("id") is None,
            }
            error_flags["number"] = None in values.values()
            error = next((name for name, failed in error_flags.items() if failed), None)
            film = {name: None if error else values.get(name) for name in FILMS.names}
            yield file | film | {"record_no": record_no, "problem": error}


def csv_infer_types(folder: str) -> Iterator[tuple]:
    for file, header, rows in files(folder):
        valid_rows = [row for row in rows if len(row) == len(header)]
        for position, name in enumerate(header):
            values = [
                row[position] for row in valid_rows if row[position] not in NULL_MARKERS
            ]
            type_matches = {
                "empty": not values,
                "bigint": None not in map(integer, values),
            }
            type_matches["double"] = None not in map(decimal, values)
            inferred_type = next(
                (dtype for dtype, matches in type_matches.items() if matches), "string"
            )
            yield file["file_id"], position + 1, name, inferred_type, len(values), len(
                valid_rows
            ) - len(values)


def latest_records(folder: str) -> list[dict]:
    by_film = group_by(
        (record for record in csv_ingest(folder) if not record["problem"]),
        itemgetter("id"),
    )
    version_key = itemgetter("sent_at", "file_id", "record_no")
    return [
        max(versions, key=version_key) | {"n_versions": len(versions)}
        for versions in by_film.values()
    ]


def upsert_delivered_films(folder: str) -> list[dict]:
    default_lineage = {"origin": "kept", "file_id": None, "record_no": None}
    merged = {
        film["id"]: film | default_lineage for film in table(folder, "films_test")
    }
    for record in latest_records(folder):
        merged[record["id"]] = record | {
            "origin": "updated" if record["id"] in merged else "inserted"
        }
    return list(merged.values())


def refresh_vocabulary(folder: str) -> list[tuple]:
    train, before = names.count_mentions_by_split(folder)
    after = names.count_mentions(upsert_delivered_films(folder))
    old_vocab = names.select_vocabulary(train, before)
    new_vocab = names.select_vocabulary(train, after)
    changed_keys = [key for key in before + after if before[key] != after[key]]
    return [
        (*key, train[key], before[key], after[key], key in old_vocab, key in new_vocab)
        for key in changed_keys
    ]


def featurize_delivered_films(folder: str) -> list[dict]:
    featurizer = features.get_fitted_featurizer(folder)
    rows = features.add_ratings(
        folder,
        [
            record | {"split": "test", "revenue": None}
            for record in latest_records(folder)
        ],
    )
    return [featurizer.matrix_row(featurizer.features(film)) for film in rows]
