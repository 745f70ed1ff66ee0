"""Ten-fold training that can be interrupted at any point and resumed from its saved state."""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelcast.concurrency import batched, map_concurrently
from reelcast.models import boosting
from reelcast.models.batch_scoring import with_predictions
from reelcast.models.booster import Booster, BoosterSettings
from reelcast.models.dataset import Dataset
from reelcast.models.round_log import RoundLog
from reelcast.operators.frames import filter_split, small_frame, union_with_source
from reelcast.sources.store import Store

_PLAN = "plan"
_ATTEMPTS = "attempts"


def is_run_initialized(store: Store) -> bool:
    return store.has(_PLAN)


def initialize_run(
    store: Store,
    input_path: str,
    feature_names: Sequence[str],
    settings: Mapping[str, BoosterSettings],
) -> None:
    """Pin the stored model input and each family's settings, so that all attempts use the same configuration."""
    plan = [
        (
            input_path,
            list(feature_names),
            json.dumps({name: asdict(config) for name, config in settings.items()}),
        )
    ]
    schema = "input_path string, feature_names array<string>, settings string"
    store.write(_PLAN, small_frame(store.spark, plan, schema))


class _Run:
    """A training run with a dedicated store, where it logs the boosting rounds of every fit."""

    def __init__(self, store: Store):
        """Open a run created by :func:`initialize_run`, possibly in another process."""
        plan = store.read(_PLAN).first()
        self._store = store
        self.settings = {
            name: BoosterSettings(**config)
            for name, config in json.loads(plan.settings).items()
        }
        self.data = Dataset(
            store.spark.read.parquet(plan.input_path), plan.feature_names
        )

    def _number_attempt(self, folds: Sequence[int]) -> int:
        self._store.write(
            _ATTEMPTS, small_frame(self._store.spark, zip(folds), "fold int")
        )
        return self._store.current(_ATTEMPTS).number

    def _log(self, family: str, attempt: int = 0) -> RoundLog:
        return RoundLog(self._store, f"rounds_{family}", attempt)


class BoostingRun(_Run):
    """Trains several model families on every fold that has both validation and training rows."""

    @property
    def folds(self) -> list[int]:
        return [fold for fold in self.data.folds if self.data.labels.valid(fold)]

    def attempt(self, pause_after: float = math.inf) -> dict[str, dict[int, Booster]]:
        """Train to completion or to round ``pause_after``, and return all boosters truncated to their best rounds."""
        folds = self.folds
        attempt_id = self._number_attempt(self.folds)

        def train(family: str) -> dict[int, Booster]:
            log = self._log(family, attempt_id)
            return dict(
                zip(
                    folds,
                    boosting.fit_folds(
                        self.data, self.settings[family], folds, log, pause_after
                    ),
                )
            )

        return dict(
            zip(
                self.settings, map_concurrently(self._store.spark, train, self.settings)
            )
        )

    def rounds(self) -> DataFrame:
        """Return the union of all round logs, with the family name in the ``model`` column."""
        return union_with_source(
            {family: self._log(family).rounds() for family in self.settings}, "model"
        )


class FoldRun(_Run):
    """Trains one model family fold by fold. A fold is complete only once its model and predictions are both saved."""

    @property
    def pending(self) -> list[int]:
        return [
            fold for fold in self.data.folds if not self._store.has(_fold_name(fold))
        ]

    def attempt(self, max_folds: int | None = None) -> None:
        """Train the pending folds, or only the first ``max_folds`` of them."""
        folds = self.pending[:max_folds]
        if not folds:
            return
        ((family, settings),), attempt_id = self.settings.items(), self._number_attempt(
            folds
        )

        def save_fold(fold: int, booster: Booster) -> None:
            predictions = with_predictions(
                filter_split(self.data.rows, "test"), {"prediction": booster}
            ).select(
                "id",
                lit(fold).alias("fold"),
                lit(attempt_id).alias("attempt"),
                "prediction",
            )
            with self._store.new_version(_fold_name(fold)) as path:
                booster.save(f"{path}/model")
                predictions.write.parquet(f"{path}/predictions")

        # Save folds as soon as their batch finishes. Until then, the round log records their progress.
        for fold_batch in batched(folds, boosting.max_batch_size(self.data, settings)):
            boosters = boosting.fit_folds(
                self.data, settings, fold_batch, self._log(family, attempt_id)
            )
            map_concurrently(
                self._store.spark,
                lambda pair: save_fold(*pair),
                zip(fold_batch, boosters),
            )

    def predictions(self) -> DataFrame:
        """Return ``(id, fold, attempt, prediction)`` rows for the test films from all completed folds."""
        completed_folds = sorted(set(self.data.folds) - set(self.pending))
        paths = (
            f"{self._store.current(_fold_name(fold)).path}/predictions"
            for fold in completed_folds
        )
        return self._store.spark.read.schema(
            "id bigint, fold int, attempt int, prediction double"
        ).parquet(*paths)


def _fold_name(fold: int) -> str:
    return f"fold_{fold}"
