"""A durable log of boosting rounds, used to resume an interrupted fit in a later session."""

import threading
import time
from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame

from reelcast.models.booster import Booster
from reelcast.models.trees import NODE_FIELDS, Node, Tree
from reelcast.operators.frames import small_frame
from reelcast.sources.store import Store

# A crash loses roughly this much work, plus the round in progress.
SECONDS_PER_SAVE = 60

_METRIC_FIELDS = (
    "base_value double, train_rmse double, valid_rmse double, best_round int"
)
_TREE_FIELDS = ", ".join(
    "{} array<{}>".format(*field.split()) for field in NODE_FIELDS.split(",")
)
_SCHEMA = f"fold int, boost_round int, attempt int, {_METRIC_FIELDS}, {_TREE_FIELDS}"


class RoundLog:
    """A model family's training log, with one row per ``fold`` and ``boost_round``.

    Each row holds the tree, the training and validation RMSE, and the best round so far. The log is append-only and
    each append is atomic, so a save writes only new rounds, and rounds from a partial write are retrained.
    """

    def __init__(self, store: Store, name: str, attempt: int = 1):
        self._store = store
        self._name = name
        self._attempt = attempt
        self._lock = threading.Lock()
        self._opened_at = time.monotonic()
        self._n_saved: dict[int | None, int] = {}
        self._saved_at: dict[int | None, float] = {}

    def rounds(self) -> DataFrame:
        return self._store.read_appended(self._name, _SCHEMA)

    def boosters(self) -> dict[int | None, Booster]:
        """Restore each fold's booster from its saved rounds. Subsequent saves append only newer rounds."""
        table = self.rounds().toArrow().sort_by("boost_round")
        boosters = {}
        trees = zip(
            *((cell.values.to_numpy() for cell in table[name]) for name in Node._fields)
        )
        for row, arrays in zip(
            table.drop_columns(list(Node._fields)).to_pylist(), trees
        ):
            booster = boosters.setdefault(row["fold"], Booster(row["base_value"]))
            booster.trees.append(Tree(*arrays))
            booster.train_rmse.append(row["train_rmse"])
            if row["valid_rmse"] is not None:
                booster.valid_rmse.append(row["valid_rmse"])
        self._n_saved = {fold: len(booster.trees) for fold, booster in boosters.items()}
        return boosters

    def save_if_due(self, boosters: Mapping[int | None, Booster]) -> None:
        if any(
            time.monotonic() - self._saved_at.get(fold, self._opened_at)
            >= SECONDS_PER_SAVE
            for fold in boosters
        ):
            self.save(boosters)

    def save(self, boosters: Mapping[int | None, Booster]) -> None:
        """Append the unsaved rounds of all given folds in a single write."""
        with self._lock:
            if rows := [
                row
                for fold, booster in boosters.items()
                for row in self._new_rows(fold, booster)
            ]:
                self._store.append(
                    self._name,
                    small_frame(self._store.spark, rows, _SCHEMA).coalesce(1),
                )
            self._n_saved |= {
                fold: len(booster.trees) for fold, booster in boosters.items()
            }
            self._saved_at |= dict.fromkeys(boosters, time.monotonic())

    def _new_rows(self, fold: int | None, booster: Booster) -> Iterator[tuple]:
        errors = booster.valid_rmse
        rounds = range(len(booster.trees))
        best_rounds = list(
            accumulate(
                rounds,
                lambda best, i: i if not errors or errors[i] < errors[best] else best,
            )
        )
        for i in rounds[self._n_saved.get(fold, 0) :]:
            metrics = (
                booster.mean,
                booster.train_rmse[i],
                errors[i] if errors else None,
                best_rounds[i] + 1,
            )
            yield fold, i + 1, self._attempt, *metrics, *(
                getattr(booster.trees[i], name) for name in Node._fields
            )
