"""Grid search by cross-validated R-squared.

``CrossValidator`` runs one fold at a time and reports only the mean score. Here all candidates and folds
are passed to the trainer together, so it can share computation between them.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame

from reelcast.models import boosting
from reelcast.models.dataset import FOLDS, Dataset
from reelcast.models.families import Family
from reelcast.models.head_start import WarmStartCache
from reelcast.models.metrics import mean_ignoring_none, r_squared, row_count
from reelcast.operators.frames import small_frame

_SQL_TYPES = {int: "int", float: "double"}


@dataclass(frozen=True)
class Candidate:
    choice: dict[str, float]
    r2_by_fold: dict[int, float | None]

    @cached_property
    def mean_r2(self) -> float | None:
        return mean_ignoring_none(self.r2_by_fold.values())


@dataclass(frozen=True)
class SearchResult:
    """The scores of a model family's candidates, in grid order."""

    data: Dataset
    family: Family
    candidates: list[Candidate]

    @cached_property
    def best(self) -> Candidate:
        """The candidate with the highest mean score, with ties broken by grid order."""
        scored = (
            candidate for candidate in self.candidates if candidate.mean_r2 is not None
        )
        return max(
            scored, key=lambda candidate: candidate.mean_r2, default=self.candidates[0]
        )

    @property
    def tuned(self) -> Family:
        """The family with the best hyperparameters. Its fold models warm-start from the trees built by the search."""
        return self.family.with_settings(**self.best.choice)

    def table(self) -> DataFrame:
        """Return the scores with one row per candidate and fold."""
        fold_sizes = [row_count(self.data.labels.valid(fold)) for fold in FOLDS]
        rows = (
            (
                *candidate.choice.values(),
                fold,
                fold_sizes[fold],
                candidate.r2_by_fold.get(fold),
                candidate.mean_r2,
                candidate is self.best,
            )
            for candidate, fold in product(self.candidates, FOLDS)
        )
        param_fields = ", ".join(
            f"{name} {_SQL_TYPES[type(value)]}"
            for name, value in self.best.choice.items()
        )
        score_fields = (
            "fold int, n_valid bigint, r2 double, mean_r2 double, is_best boolean"
        )
        return small_frame(self.data.spark, rows, f"{param_fields}, {score_fields}")


def grid_search(data: Dataset, family: Family, n_trees: int = 100) -> SearchResult:
    """Score every candidate on every non-empty fold. All boosters train ``n_trees`` trees without early stopping."""
    search_family = family.with_rounds(n_trees, None)
    param_grid = family.candidates()
    valid_labels = {
        fold: labels for fold in data.folds if (labels := data.labels.valid(fold))
    }
    trials = [
        (search_family.with_settings(**params).settings, fold)
        for params, fold in product(param_grid, valid_labels)
    ]

    def score_folds(errors: Mapping[int, float]) -> dict[int, float | None]:
        return {
            fold: _rounded(r_squared(errors[fold], labels))
            for fold, labels in valid_labels.items()
        }

    if family.grows_trees:
        warm_start = WarmStartCache(
            data,
            trials,
            lambda fold_errors: mean_ignoring_none(score_folds(fold_errors).values()),
        )
        errors = iter(boosting.validation_errors(data, trials, warm_start))
        family = replace(family, head_start=warm_start)
    else:
        errors = iter(family.trainer.validation_errors(data, trials))
    candidates = [
        Candidate(params, score_folds({fold: next(errors) for fold in valid_labels}))
        for params in param_grid
    ]
    return SearchResult(data, family, candidates)


def _rounded(score: float | None) -> float | None:
    """Round a score so that candidates with identical trees tie regardless of floating-point summation order."""
    return score and round(score, 12)
