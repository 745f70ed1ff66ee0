"""Gradient-boosted regression trees (Friedman, 2001) with early stopping.

A booster starts from the mean label. Each round adds one tree, fitted to the residuals and scaled by the learning
rate. MLlib's booster is unsuitable: it applies no shrinkage to its first tree, has no leaf limit or regularization,
samples rows by position, and cannot resume training. Short fits on small datasets stay in the JVM and find splits
with ``DecisionTreeRegressor``. All others build histograms on pre-binned films; see :mod:`reelcast.models.packed_team`.

Boosters with the same tree constraints are trained together as a *batch*: one fit finds several of their trees, and
one pass evaluates them all.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from threading import Semaphore

from reelcast.concurrency import batched, map_concurrently
from reelcast.models.blocks import persist_blocks
from reelcast.models.booster import Booster, BoosterSettings
from reelcast.models.dataset import Dataset
from reelcast.models.head_start import WarmStartCache
from reelcast.models.packed_team import PackedBoosterBatch, pack_films
from reelcast.models.round_log import RoundLog
from reelcast.models.team import ROWS_PER_TASK, InitialTrees, BoosterBatch, Trial
from reelcast.sources.workspace import get_shared_dir

# Within both limits, a few MLlib fits are enough to find all of a booster's trees.
_FEW_FILMS = 5000
_SMALL_FIT_MAX_ROUNDS = 500

# In a packed batch, each task holds one residual per booster for every film in its block.
_MAX_BOOSTERS_PER_BATCH = 32
_MAX_BOOSTERS_PER_PACKED_BATCH = 10


def fit_folds(
    data: Dataset,
    settings: BoosterSettings,
    folds: Sequence[int | None],
    log: RoundLog | None = None,
    pause_after: float = math.inf,
    head_start: WarmStartCache | None = None,
) -> list[Booster]:
    """Fit one booster per fold on the labelled rows outside it, using the fold's rows (if any) for early stopping.

    With a ``log``, training resumes from the logged rounds and appends new ones. It can then pause at the end of
    the stride that reaches round ``pause_after``. Rounds cached in ``head_start`` are reused.
    """
    warm_starts = (head_start.for_fit(data, settings) if head_start else {}) | (
        log.boosters() if log else {}
    )
    return _fit(
        data, [(settings, fold) for fold in folds], warm_starts, log, pause_after
    )


def validation_errors(
    data: Dataset, trials: Sequence[Trial], head_start: WarmStartCache | None = None
) -> list[float]:
    """Return the validation MSE after the last round of each ``(settings, fold)`` trial.

    Trees are discarded unless ``head_start`` caches them.
    """

    def cache_and_drop_trees(trial: Trial, booster: Booster) -> Booster:
        if head_start:
            head_start.offer(trial, booster)
        return replace(booster, trees=[])

    return [
        booster.last_error
        for booster in _fit(data, trials, {}, keep=cache_and_drop_trees)
    ]


def max_batch_size(data: Dataset, settings: BoosterSettings) -> int:
    return (
        _MAX_BOOSTERS_PER_BATCH
        if _is_small(data, settings)
        else _MAX_BOOSTERS_PER_PACKED_BATCH
    )


def _is_small(data: Dataset, settings: BoosterSettings) -> bool:
    return (
        data.n_labelled <= _FEW_FILMS and settings.round_limit <= _SMALL_FIT_MAX_ROUNDS
    )


def _fit(
    data: Dataset,
    trials: Sequence[Trial],
    warm_starts: Mapping[int, Booster],
    log: RoundLog | None = None,
    pause_after: float = math.inf,
    keep: Callable[[Trial, Booster], Booster] = lambda _, booster: booster,
) -> list[Booster]:
    boosters = {
        (params, fold): warm_starts.get(fold)
        or Booster(data.labels.train(fold).mean.item())
        for params, fold in trials
    }
    batches = _batch_trials(
        [
            trial
            for trial, booster in boosters.items()
            if not booster.has_ended(trial[0])
        ],
        data,
    )
    if batches:
        # Batches checkpoint their residuals, and a run resumed in a new session may have no checkpoint directory yet.
        get_shared_dir(data.spark)
        is_small = all(_is_small(data, settings) for settings, _ in trials)
        if is_small:
            n_tasks = data.n_tasks(ROWS_PER_TASK)
            films = data.bins.rounded(
                data.labelled.select("id", "fold", "label", "features")
            )
            films = (
                films.repartition(n_tasks, "id").sortWithinPartitions("id").persist()
            )
        else:
            films = persist_blocks(pack_films(data))
            n_tasks = films.getNumPartitions()
        # Run enough concurrent fits to keep all cores busy. Each caches its own training data, so large fits run alone.
        concurrency = math.ceil(data.spark.sparkContext.defaultParallelism / n_tasks)
        fit_semaphore = Semaphore(concurrency)

        def create_batch(
            initial_boosters: Mapping[Trial, Booster], n_batches: int
        ) -> BoosterBatch:
            if is_small:
                return BoosterBatch(data, films, initial_boosters, fit_semaphore)
            return PackedBoosterBatch(
                data, films, initial_boosters, math.ceil(concurrency / n_batches)
            )

        def train_batch(batch_trials: Sequence[Trial]) -> None:
            folds = [fold for _, fold in batch_trials]
            with closing(
                create_batch(
                    {trial: boosters[trial] for trial in batch_trials}, len(batches)
                )
            ) as batch:
                while (active := batch.going) and len(
                    batch.boosters[active[0]].trees
                ) < pause_after:
                    batch.advance(
                        active,
                        initial_trees.get(_initial_trees_key(batch_trials[0][0])),
                    )
                    if log:
                        log.save_if_due(dict(zip(folds, batch.boosters)))
            if log:
                log.save(dict(zip(folds, batch.boosters)))
            boosters.update(zip(batch_trials, map(keep, batch_trials, batch.boosters)))

        try:
            # Materialize the cache first so that later query plans know its partitioning.
            films.count()
            initial_trees = _fit_shared_initial_trees(
                data, boosters, create_batch, concurrency
            )
            map_concurrently(data.spark, train_batch, batches, concurrency)
        finally:
            films.unpersist()
    return [boosters[trial].at_its_best(trial[0]) for trial in trials]


def _fit_shared_initial_trees(
    data: Dataset,
    boosters: Mapping[Trial, Booster],
    create_batch: Callable[..., BoosterBatch],
    concurrency: int,
) -> dict[BoosterSettings, InitialTrees]:
    """Fit the first stride once for each group of candidates that differ only in depth and learning rate.

    They start from the same residuals, so these splits are identical down to each candidate's maximum depth.
    """
    groups = defaultdict(set)
    for settings, _ in boosters:
        groups[_initial_trees_key(settings)].add(settings)
    shared_keys = [key for key, candidates in groups.items() if len(candidates) > 1]

    def fit_initial_trees(key: BoosterSettings) -> InitialTrees:
        lowest_rate = min(groups[key], key=lambda params: params.learning_rate)
        deepest = replace(
            lowest_rate, max_depth=max(params.max_depth for params in groups[key])
        )
        initial = {
            (deepest, fold): booster
            for (params, fold), booster in boosters.items()
            if params in groups[key]
        }
        with closing(create_batch(initial, len(shared_keys))) as batch:
            return batch.opening()

    return dict(
        zip(
            shared_keys,
            map_concurrently(data.spark, fit_initial_trees, shared_keys, concurrency),
        )
    )


def _initial_trees_key(settings: BoosterSettings) -> BoosterSettings:
    return replace(settings, max_depth=0, learning_rate=0.0)


def _batch_trials(trials: Sequence[Trial], data: Dataset) -> list[Sequence[Trial]]:
    """Group compatible trials into batches, with the deepest trees first because they take longest."""
    groups = defaultdict(list)
    for settings, fold in sorted(trials, key=lambda trial: -trial[0].max_depth):
        groups[replace(settings, learning_rate=0.0), settings.stride].append(
            (settings, fold)
        )
    for group in groups.values():
        if not _is_small(data, group[0][0]):
            # Sort by fold: its candidates share their initial trees, so a task routes its films once for all of them.
            group.sort(key=lambda trial: trial[1] or 0)
    return [
        batch
        for group in groups.values()
        for batch in batched(group, max_batch_size(data, group[0][0]))
    ]
