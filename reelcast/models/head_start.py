"""Warm-start training from a grid search's best boosters, to avoid refitting the same trees."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from threading import Lock

from reelcast.models.booster import Booster, BoosterSettings
from reelcast.models.dataset import Dataset
from reelcast.models.team import Trial

# Scores a candidate from its per-fold MSE. Higher is better, and None ranks last.
ScoreFn = Callable[[Mapping[int, float]], float | None]


class WarmStartCache:
    """Cache of the per-fold boosters of the best completed candidate in ``trials``. Ties go to the first listed.

    A candidate's trees are released as soon as another outranks it, so memory use does not grow with the grid.
    """

    def __init__(self, data: Dataset, trials: Sequence[Trial], score_fn: ScoreFn):
        self._data = data
        self._score = score_fn
        self._lock = Lock()
        self._candidates = list(dict.fromkeys(settings for settings, _ in trials))
        self._folds = list(dict.fromkeys(fold for _, fold in trials))
        self._unfinished: dict[BoosterSettings, dict[int, Booster]] = defaultdict(dict)
        self._rank = (-math.inf, -math.inf)
        self._settings = None
        self._boosters = {}

    def offer(self, trial: Trial, booster: Booster) -> None:
        """Record a completed trial. Thread-safe; trials may arrive in any order."""
        settings, fold = trial
        with self._lock:
            self._unfinished[settings][fold] = booster
            if len(self._unfinished[settings]) < len(self._folds):
                return
            boosters = self._unfinished.pop(settings)
            score = self._score(
                {fold_id: boosters[fold_id].last_error for fold_id in self._folds}
            )
            rank = (
                -math.inf if score is None else score,
                -self._candidates.index(settings),
            )
            if rank > self._rank:
                self._rank, self._settings, self._boosters = (
                    rank,
                    _without_stopping_params(settings),
                    boosters,
                )

    def for_fit(self, data: Dataset, settings: BoosterSettings) -> dict[int, Booster]:
        """Return the cached boosters by fold, truncated to the rounds this fit can reuse.

        The result is empty if the dataset or any setting other than the stopping parameters differs.
        """
        if (
            data is not self._data
            or _without_stopping_params(settings) != self._settings
        ):
            return {}
        return {
            fold: _truncate_to_reusable_rounds(booster, settings)
            for fold, booster in self._boosters.items()
        }


def _without_stopping_params(settings: BoosterSettings) -> BoosterSettings:
    return replace(settings, round_limit=0, patience=None)


def _truncate_to_reusable_rounds(
    booster: Booster, settings: BoosterSettings
) -> Booster:
    """Truncate to complete strides, then apply the round limit and early stopping.

    Resuming mid-stride would compute the stride's remaining splits from later residuals.
    """
    n_aligned_rounds = len(booster.trees) // settings.stride * settings.stride
    booster = booster.through(min(n_aligned_rounds, settings.round_limit))
    return booster.through(booster.stop(settings).last_round)
