"""Model families with their default settings and hyperparameter grids."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Protocol

from pyspark.sql import DataFrame

from reelcast.models import boosting, svr
from reelcast.models.booster import BoosterSettings
from reelcast.models.dataset import Dataset
from reelcast.models.head_start import WarmStartCache
from reelcast.models.svr import SvrSettings

Settings = BoosterSettings | SvrSettings


class Model(Protocol):
    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the log-scale prediction as ``output_col``."""


class Trainer(Protocol):
    """The training interface implemented by :mod:`reelcast.models.boosting` and :mod:`reelcast.models.svr`."""

    def fit_folds(
        self, data: Dataset, settings: Settings, folds: Sequence[int | None]
    ) -> list[Model]: ...

    def validation_errors(
        self, data: Dataset, trials: Sequence[tuple[Settings, int]]
    ) -> list[float]: ...


@dataclass(frozen=True, eq=False)
class Family:
    """A model family. For a tuned booster, ``head_start`` caches the best candidate's trees for a warm start."""

    name: str
    trainer: Trainer
    settings: Settings
    grid: Mapping[str, Sequence[int] | Sequence[float]]
    head_start: WarmStartCache | None = None

    @property
    def grows_trees(self) -> bool:
        return isinstance(self.settings, BoosterSettings)

    def candidates(self) -> list[dict[str, float]]:
        """Return the distinct hyperparameter combinations in grid order, with the last one varying fastest."""
        return [
            dict(zip(self.grid, values))
            for values in dict.fromkeys(product(*self.grid.values()))
        ]

    def with_settings(self, **overrides: float | None) -> "Family":
        return replace(self, settings=replace(self.settings, **overrides))

    def with_rounds(
        self, round_limit: int, patience: int | None, lookahead: float | None = None
    ) -> "Family":
        """Return a copy with the given round limit, patience and optional lookahead. No-op for non-tree families."""
        if not self.grows_trees:
            return self
        lookahead = self.settings.lookahead if lookahead is None else lookahead
        return self.with_settings(
            round_limit=round_limit, patience=patience, lookahead=lookahead
        )

    def fit(self, data: Dataset, fold: int | None) -> Model:
        """Fit one model on all labelled rows outside ``fold``."""
        if data.labels.train(fold) is None:
            raise ValueError(
                f"fold {fold} holds every labelled film, so there is nothing to learn from"
            )
        return self.trainer.fit_folds(data, self.settings, [fold])[0]

    def fit_folds(self, data: Dataset) -> dict[int, Model]:
        """Fit one model per fold, keyed by the fold it holds out."""
        if self.head_start:
            models = boosting.fit_folds(
                data, self.settings, data.folds, head_start=self.head_start
            )
        else:
            models = self.trainer.fit_folds(data, self.settings, data.folds)
        return dict(zip(data.folds, models))


# Default settings and search grid for each family.
DEPTHWISE = Family(
    "depthwise",
    boosting,
    BoosterSettings(
        max_depth=5,
        min_leaf=5,
        learning_rate=0.04,
        row_sampling=0.75,
        column_sampling=0.8,
        l2_penalty=2,
    ),
    {"max_depth": (3, 5, 8, 10), "min_leaf": (3, 5, 7, 10)},
)
LEAF_LIMITED = Family(
    "leaf_limited",
    boosting,
    BoosterSettings(
        max_depth=5,
        min_leaf=10,
        learning_rate=0.01,
        row_sampling=0.9,
        column_sampling=0.9,
        max_leaves=30,
        l1_penalty=0.2,
    ),
    {"learning_rate": (0.001, 0.005, 0.01), "max_depth": (3, 5, 7, 10)},
)
SVR = Family(
    "svr",
    svr,
    SvrSettings(cost=10.0, gamma=0.001),
    {"cost": (0.001, 0.01, 1.0, 10.0, 100.0), "gamma": (0.001, 0.01, 0.1, 1.0)},
)
SECOND_LEVEL = Family(
    "stacked",
    boosting,
    BoosterSettings(
        max_depth=3,
        min_leaf=5,
        learning_rate=0.1,
        row_sampling=0.75,
        column_sampling=0.8,
    ),
    {
        "max_depth": (3, 5, 8, 10, 15),
        "min_leaf": (3, 5, 7, 10),
        "learning_rate": (0.07, 0.1, 0.15),
    },
)

BOOSTERS = (DEPTHWISE, LEAF_LIMITED)
FAMILIES = (*BOOSTERS, SVR)
