"""Reference implementations of all film features. Nulls are filled with 0 only when building numeric rows."""

import math
import re
import statistics
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date
from functools import cache
from operator import itemgetter

from reelcast.features.definitions import FIXED_FEATURES
from reelcast.sources.schemas import LIST_FAMILIES
from tests.brute_force import names
from tests.brute_force.tables import SPLITS, films, group_by, parse_cell, records, table


def release_date_parts(text: str | None) -> dict:
    tokens = [token.strip(" ") for token in [*(text or "").split("/"), "", ""]]
    month, day, year = (
        int(token) if re.fullmatch("[0-9]{1,4}", token) else 0 for token in tokens[:3]
    )
    year += 2000 if year < 20 else 1900 if year < 100 else 0
    try:
        weekday, quarter = date(year, month, day).weekday(), (month + 2) // 3
    except ValueError:
        weekday = quarter = None
    parts = {
        "month": month,
        "day": day,
        "year": year,
        "dayofweek": weekday,
        "quarter": quarter,
    }
    return {f"release_{name}": value for name, value in parts.items()}


def safe_log1p(amount: int | None) -> float | None:
    return None if amount is None or amount < 0 else math.log1p(amount)


def safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def summary(
    rows: list[dict], column: str, agg_func: Callable = statistics.fmean
) -> float | None:
    values = [row[column] for row in rows if row[column] is not None]
    return agg_func(values) if values else None


def summary_statistics(values: list[float]) -> dict:
    mean = statistics.fmean(values)
    log_variance = math.log1p(statistics.fmean((value - mean) ** 2 for value in values))
    return {
        "mean_samp": mean,
        "var_samp": log_variance,
        "sum_samp": math.fsum(values) + mean + log_variance,
    }


def add_ratings(folder: str, rows: list[dict]) -> list[dict]:
    ratings_by_split = {
        split: group_by(table(folder, f"ratings_{split}"), itemgetter("imdb_id"))
        for split in SPLITS
    }
    for film in rows:
        matches = (
            []
            if film["imdb_id"] is None
            else ratings_by_split[film["split"]][film["imdb_id"]]
        )
        distinct = {(match["rating"], match["total_votes"]) for match in matches}
        film["own_rating"], film["own_total_votes"] = (
            distinct.pop() if len(distinct) == 1 else (None, None)
        )
        film |= release_date_parts(film["release_date"]) | {
            "log_budget": safe_log1p(film["budget"])
        }
    return rows


def compute_base_features(film: dict) -> dict:
    budget, year, rating, votes = itemgetter(
        "budget", "release_year", "rating", "total_votes"
    )(film)
    operands = film | {
        "budget": film["log_budget"],
        "year": year,
        "year_squared": year**2,
        "votes": votes,
    }
    ratios = {name: name.split("_per_") for name in FIXED_FEATURES if "_per_" in name}
    texts = {
        name: film[name] for name in ("original_title", "title", "overview", "tagline")
    }
    gender_counts = Counter(record["gender"] for record in records(film, "crew"))
    return {
        "label": safe_log1p(film["revenue"]),
        "weighted_rating": safe_divide(rating * votes + 6367, votes + 1000),
        "original_budget": budget,
        "inflation_budget": (
            None if budget is None else budget * (1 + 0.018 * (2018 - year))
        ),
        **{
            name: safe_divide(operands[num], operands[denom]) or 0.0
            for name, (num, denom) in ratios.items()
        },
        "has_homepage": int(film["homepage"] is not None),
        "no_collection": int(not records(film, "belongs_to_collection")),
        "no_tagline": int(film["tagline"] is None),
        "is_english": int(film["original_language"] == "en"),
        "title_differs": int(
            film["title"] is None or film["title"] != film["original_title"]
        ),
        "is_released": int(film["status"] == "Released"),
        "original_title_letter_count": (
            None if film["original_title"] is None else len(film["original_title"])
        ),
        **{
            f"{name}_word_count": None if text is None else len(text.split())
            for name, text in texts.items()
        },
        **{f"{family}_count": len(records(film, family)) for family in LIST_FAMILIES},
        **dict.fromkeys(["num_cast", "cast_count"], len(records(film, "cast_list"))),
        "num_keywords": len(records(film, "keywords")),
        **{f"genders_{code}_crew": gender_counts[code] for code in range(3)},
    }


class FittedFeaturizer:
    """Fits and computes features for the films in ``folder``, and applies the fitted state to new films."""

    def __init__(self, folder: str, from_peers: bool = True):
        films_by_key = {(film["split"], film["id"]): film for film in films(folder)}
        for fix in sorted(table(folder, "corrections"), key=itemgetter("seq")):
            if fix["field_name"] == "budget" or (fix["field_name"], fix["split"]) == (
                "revenue",
                "train",
            ):
                films_by_key.get((fix["split"], fix["id"]), {})[fix["field_name"]] = (
                    fix["new_value"]
                )
        rows = add_ratings(folder, list(films_by_key.values()))

        self._peers = group_by(
            rows if from_peers else [], itemgetter("release_year", "original_language")
        )
        rows = list(map(self._imputed, rows))
        self._by_year = {
            year: self._of_year(group)
            for year, group in group_by(rows, itemgetter("release_year")).items()
        }
        self._by_rating = group_by(rows, lambda film: round(film["rating"], 6))
        self._collections = sorted(set(map(names.collection_name, rows)))
        self._kept = names.select_vocabulary(*names.count_mentions_by_split(folder))
        self.layout = sorted(
            {name for film in rows for name in names.indicators(film, self._kept)}
        )
        self.feature_names = [
            *FIXED_FEATURES,
            *self.layout,
            "mean_samp",
            "var_samp",
            "sum_samp",
        ]
        self.films = list(map(self.features, rows))

    def features(self, rated_film: dict) -> dict:
        film = self._imputed(rated_film)
        film |= compute_base_features(film) | self._by_year.get(
            film["release_year"], self._of_year([])
        )
        collection = names.collection_name(film)
        return film | {
            "popularity_to_year_mean": safe_divide(
                film["popularity"], film["mean_popularity_by_year"]
            ),
            "mean_votes_by_rating": summary(
                self._by_rating[round(film["rating"], 6)], "total_votes"
            ),
            "collection_code": (
                self._collections.index(collection)
                if collection in self._collections
                else -1
            ),
        }

    def matrix_row(self, film: dict) -> dict:
        indicators = names.indicators(film, self._kept) & set(self.layout)
        values = {name: float(film[name] or 0) for name in FIXED_FEATURES}
        values |= {name: float(name in indicators) for name in self.layout}
        return (
            film
            | values
            | summary_statistics(list(values.values()))
            | {"indicators": "|".join(sorted(indicators))}
        )

    def _imputed(self, film: dict) -> dict:
        language = film["original_language"]
        peers = [] if language is None else self._peers[film["release_year"], language]
        for name, default in (("rating", 1.5), ("total_votes", 6.0)):
            candidates = (film[f"own_{name}"], summary(peers, f"own_{name}"), default)
            film = film | {
                name: next(value for value in candidates if value is not None)
            }
        return film

    @staticmethod
    def _of_year(rows: list[dict]) -> dict:
        columns = {
            "runtime": "runtime",
            "popularity": "popularity",
            "budget": "log_budget",
            "votes": "total_votes",
        }
        means = {
            f"mean_{name}_by_year": summary(rows, column)
            for name, column in columns.items()
        }
        return means | {
            "median_budget_by_year": summary(rows, "log_budget", statistics.median)
        }


get_fitted_featurizer = cache(FittedFeaturizer)


@cache
def feature_matrix(folder: str) -> list[dict]:
    return list(
        map(
            get_fitted_featurizer(folder).matrix_row,
            get_fitted_featurizer(folder).films,
        )
    )


def row_statistics(folder: str) -> Iterator[dict]:
    for film in films(folder):
        numeric_values = [
            film[name] or 0 for name in ("budget", "popularity", "runtime")
        ]
        yield film | summary_statistics(
            numeric_values + [len(records(film, family)) for family in LIST_FAMILIES]
        )


def validate_inputs(folder: str) -> Iterator[tuple]:
    for split in SPLITS:
        rows = table(folder, f"films_{split}")
        key_counts = Counter(
            film["imdb_id"] for film in rows if film["imdb_id"] is not None
        )
        rating_keys = {row["imdb_id"] for row in table(folder, f"ratings_{split}")} - {
            None
        }
        failures_by_rule = {
            "no_key": [film for film in rows if not film["imdb_id"]],
            "shared_key": [film for film in rows if key_counts[film["imdb_id"]] > 1],
            "no_rating": [film for film in rows if film["imdb_id"] not in rating_keys],
            "no_budget": [film for film in rows if (film["budget"] or 0) <= 0],
            "no_label": [
                film
                for film in rows
                if split == "train" and safe_log1p(film["revenue"]) is None
            ],
            "bad_date": [
                film
                for film in rows
                if release_date_parts(film["release_date"])["release_quarter"] is None
            ],
            "bad_list": [
                film
                for film in rows
                if "malformed" in (parse_cell(film[name])[0] for name in LIST_FAMILIES)
            ],
        }
        for rule, failures in failures_by_rule.items():
            yield split, rule, len(rows), len(failures), min(
                (film["id"] for film in failures), default=None
            )
