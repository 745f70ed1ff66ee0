"""Read the input tables into lists of dicts."""

import ast
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache

import pyarrow.parquet as pq

SPLITS = ("train", "test")


def table(folder: str, name: str) -> list[dict]:
    def nullify_non_finite(value: object) -> object:
        return None if isinstance(value, float) and not math.isfinite(value) else value

    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    return [
        {column: nullify_non_finite(value) for column, value in row.items()}
        for row in rows
    ]


def films(folder: str) -> list[dict]:
    return [
        {"split": split, "revenue": None} | row
        for split in SPLITS
        for row in table(folder, f"films_{split}")
    ]


def group_by(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@cache
def parse_cell(cell: str | None) -> tuple[str, list[dict]]:
    """Parse a list cell as a Python literal and return its parse status and records."""
    if cell is None:
        return "missing", []
    try:
        parsed = ast.literal_eval(cell.strip())
    except (SyntaxError, ValueError, TypeError):
        return "malformed", []
    scalar_types = (str, int, float, type(None))
    if not isinstance(parsed, list) or not all(
        isinstance(record, dict)
        and all(isinstance(value, scalar_types) for value in record.values())
        for record in parsed
    ):
        return "malformed", []
    schema = {"name": str, "id": int, "gender": int}
    typed_records = [
        {
            key: record[key] if type(record.get(key)) is dtype else None
            for key, dtype in schema.items()
        }
        for record in parsed
    ]
    return "ok" if typed_records else "empty", typed_records


def records(film: dict, family: str) -> list[dict]:
    return parse_cell(film[family])[1]


def names(film: dict, family: str) -> list[str]:
    return [
        record["name"] for record in records(film, family) if record["name"] is not None
    ]
