"""Brute-force reference implementations of the list parsing, vocabulary and encoding jobs."""

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

from reelcast.sources.schemas import (
    CATEGORY_FAMILIES,
    LIST_FAMILIES,
    NAME_FAMILIES,
    SPARSE_FAMILIES,
)
from tests.brute_force.tables import SPLITS, films, names, parse_cell, records


def count_mentions(rows: Iterable[dict]) -> Counter:
    return Counter(
        (family, name)
        for film in rows
        for family in NAME_FAMILIES
        for name in names(film, family)
    )


def count_mentions_by_split(folder: str) -> list[Counter]:
    return [
        count_mentions(film for film in films(folder) if film["split"] == split)
        for split in SPLITS
    ]


def select_vocabulary(train: Counter, test: Counter) -> set[tuple[str, str]]:
    return {key for key in train if key[1] != "" and train[key] >= 5 and test[key] >= 1}


def indicators(film: dict, vocabulary: set) -> set[str]:
    mentions = [
        (family, name) for family in CATEGORY_FAMILIES for name in names(film, family)
    ]
    return {
        "=".join(key) if key in vocabulary else f"{key[0]}_etc" for key in mentions
    } - {"genres_etc"}


def collection_name(film: dict) -> str:
    collection_records = records(film, "belongs_to_collection")
    return (collection_records[0]["name"] or "") if collection_records else "0"


def parse_list_cells(folder: str) -> Iterator[tuple]:
    for film, family in product(films(folder), LIST_FAMILIES):
        status, parsed_records = parse_cell(film[family])
        for position, record in (
            enumerate(parsed_records, start=1) if parsed_records else [(0, {})]
        ):
            yield film["split"], film["id"], family, position, status, *map(
                record.get, ("name", "id", "gender")
            )


def name_counts(folder: str) -> list[tuple]:
    return [
        (split, *key, n)
        for split, counts in zip(SPLITS, count_mentions_by_split(folder))
        for key, n in counts.items()
    ]


def one_sided_names(folder: str) -> list[tuple]:
    shared = shared_names(folder)
    return [
        (family, name, split, n)
        for split, family, name, n in name_counts(folder)
        if (family, name) not in shared
    ]


def shared_names(folder: str) -> set[tuple]:
    train, test = count_mentions_by_split(folder)
    return set(train) & set(test)


def prune_vocabulary(folder: str) -> list[tuple]:
    train, test = count_mentions_by_split(folder)
    return [(*key, train[key], test[key]) for key in select_vocabulary(train, test)]


def stream_vocabulary(folder: str) -> list[tuple]:
    train, test = count_mentions_by_split(folder)
    vocabulary = select_vocabulary(train, test)
    return [(*key, train[key], test[key], key in vocabulary) for key in train + test]


def vocabulary_coverage(folder: str) -> Iterator[tuple]:
    vocabulary = select_vocabulary(*count_mentions_by_split(folder))
    rows = films(folder)
    for split, family in product(SPLITS, NAME_FAMILIES):
        cells = [
            [(family, name) in vocabulary for name in names(film, family)]
            for film in rows
            if film["split"] == split
        ]
        total = sum(map(len, cells))
        covered = sum(map(sum, cells))
        film_counts = [
            sum(set(cell) == flags for cell in cells)
            for flags in (set(), {True}, {True, False}, {False})
        ]
        yield split, family, total, covered, (
            covered / total if total else None
        ), *film_counts


def canonical_names(folder: str) -> Iterator[tuple]:
    vocabulary = select_vocabulary(*count_mentions_by_split(folder))
    for film, family in product(films(folder), CATEGORY_FAMILIES):
        canonical = sorted(
            {
                name if (family, name) in vocabulary else f"{family}_etc"
                for name in names(film, family)
            }
        )
        yield film["split"], film["id"], family, ",".join(canonical), len(canonical)


def multi_hot(folder: str) -> list[tuple]:
    vocabulary = select_vocabulary(*count_mentions_by_split(folder))
    rows = [
        (film["split"], film["id"], name)
        for film in films(folder)
        for name in indicators(film, vocabulary)
    ]
    feature_names = sorted({row[2] for row in rows})
    return [(*row, feature_names.index(row[2])) for row in rows]


def encode_credits_and_keywords(folder: str) -> Iterator[tuple]:
    vocabulary = select_vocabulary(*count_mentions_by_split(folder))
    for family in SPARSE_FAMILIES:
        indices = {
            name: i
            for i, name in enumerate(
                sorted(
                    name for name_family, name in vocabulary if name_family == family
                )
            )
        }
        for film in films(folder):
            for name, n in Counter(
                name if name in indices else None for name in names(film, family)
            ).items():
                yield film["split"], film["id"], family, indices.get(
                    name, len(indices)
                ), name, n


def collection_codes(folder: str) -> Iterator[tuple]:
    rows = films(folder)
    sorted_names = sorted(set(map(collection_name, rows)))
    for film in rows:
        first_record = next(iter(records(film, "belongs_to_collection")), {})
        name = collection_name(film)
        yield film["split"], film["id"], first_record.get(
            "id"
        ), name, sorted_names.index(name)
