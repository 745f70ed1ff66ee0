"""Support-vector regression with an RBF kernel, which MLlib lacks.

Films are mapped to random Fourier features z, and a linear model minimises
``|w|^2 / 2 + cost * sum(max(0, |label - w.z - b| - epsilon))``. One Spark pass computes the loss and
gradient of every model being fitted, so a search over two hundred models needs no more scans than
a single fit. The mapped vectors are large and cheap to recompute, so they are never persisted.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt

from reelcast.concurrency import batched
from reelcast.models.batches import map_to_arrays, sum_batches
from reelcast.models.dataset import FULL_CURVE_STEP, CELL_KEY, Dataset, FoldMoments
from reelcast.models.descent import Descent
from reelcast.models.kernel import SparseKernelMap, random_directions
from reelcast.models.metrics import FoldErrors
from reelcast.models.moments import vector_moments
from reelcast.models.scaling import Scaler
from reelcast.models.sparse_rows import Entries

# The row count that justifies the overhead of a task, and the approximate upper limit per task.
_ROWS_PER_TASK = 250
_MAX_ROWS_PER_TASK = 200_000

# Above this row count, partition skew costs more than the shuffle needed to rebalance.
_MAX_UNBALANCED_ROWS = 20_000

# Dense multiplication is cheaper than sparse for slots that are nonzero in more than this fraction of rows.
_DENSE_SLOT_FRACTION = 0.02

# Sized so that a batch of mapped rows stays in the CPU cache across all models that share it.
_MAP_BATCH_SIZE = 1024

# Scoring uses double precision, so fewer rows fit in the cache.
_SCORE_BATCH_SIZE = 256

# Identifiers for a model's training and validation subsets of the labelled rows.
_LEARNED, _HELD_OUT = range(2)


@dataclass(frozen=True)
class SvrSettings:
    """SVR hyperparameters. More ``frequencies`` give a better kernel approximation.

    The loss is smoothed within ``smoothing`` of each hinge point to make it differentiable. There is no iteration
    limit: fitting stops when a step's expected relative loss reduction falls below ``tolerance``.
    """

    cost: float
    gamma: float
    epsilon: float = 0.1
    standardize: bool = True
    frequencies: int = 256
    smoothing: float = 0.1
    tolerance: float = 1e-4
    seed: int = 2019


class Trial(NamedTuple):
    """A model configuration to train on the rows outside ``fold``, up to ``curve_step``."""

    settings: SvrSettings
    fold: int | None
    curve_step: int = FULL_CURVE_STEP


@dataclass(frozen=True, eq=False)
class KernelRegressor:
    """A linear model on kernel-mapped features. ``weights`` has one entry per feature, followed by the intercept.

    ``train_squares`` is the sum of squared errors on the training rows.
    """

    trial: Trial
    kernel: SparseKernelMap
    weights: np.ndarray
    train_squares: float | None = None

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        return with_predictions(rows, {name: self})


def with_predictions(
    rows: DataFrame, models: Mapping[str, KernelRegressor]
) -> DataFrame:
    """Add a prediction column per model, named by its key. Each batch is unpacked once for models fitted together."""

    def predict_batch(features: Entries) -> np.ndarray:
        splits = {}
        scores = np.empty((len(models), features.n_rows))
        for score, model in zip(scores, models.values()):
            kernel, weights = model.kernel, model.weights
            if (mask_key := kernel.is_common.tobytes()) not in splits:
                splits[mask_key] = kernel.split(features)
            for indices in batched(np.arange(features.n_rows), _SCORE_BATCH_SIZE):
                # Sum row by row so floating-point rounding does not depend on a row's position in the batch.
                score[indices] = (
                    kernel.of_rows(splits[mask_key], indices) * weights[:-1]
                ).sum(axis=1) + weights[-1]
        return scores.T

    scored_df = rows.withColumn(
        "_scores", map_to_arrays(unwrap_udt("features"), predict_batch)
    )
    return scored_df.withColumns(
        {name: col("_scores")[i] for i, name in enumerate(models)}
    ).drop("_scores")


def fit_folds(
    data: Dataset, settings: SvrSettings, folds: Sequence[int | None]
) -> list[KernelRegressor]:
    """Fit one model per fold."""
    return fit(data, [Trial(settings, fold) for fold in folds])


def validation_errors(
    data: Dataset, trials: Sequence[tuple[SvrSettings, int]]
) -> list[float]:
    """Return the validation MSE for each ``(settings, fold)`` pair."""
    with _cached_numeric_rows(data) as rows:
        models = _fit(data, rows, [Trial(*trial) for trial in trials])
        sums = _sum_per_model(rows, models, _squared_error, 1, _HELD_OUT)
    return [
        total.item() / data.labels.valid(fold).count
        for total, (_, fold) in zip(sums, trials)
    ]


def errors(data: Dataset, trials: Sequence[Trial]) -> list[FoldErrors]:
    """Return each trial's training and validation MSE. Validation folds must not be empty."""
    with _cached_numeric_rows(data) as rows:
        models = _fit(data, rows, trials)
        sums = _sum_per_model(rows, models, _squared_error, 1, _HELD_OUT)
    return [
        FoldErrors(
            model.train_squares / data.labels.train(fold, step).count,
            valid.item() / data.labels.valid(fold).count,
        )
        for model, valid, (_, fold, step) in zip(models, sums, trials)
    ]


def fit(data: Dataset, trials: Sequence[Trial]) -> list[KernelRegressor]:
    """Fit trials with equal ``frequencies`` in shared passes. Each trial's scaler uses only its own training rows."""
    with _cached_numeric_rows(data) as rows:
        return _fit(data, rows, trials)


@contextmanager
def _cached_numeric_rows(data: Dataset) -> Iterator[DataFrame]:
    """Yield the labelled rows, partitioned across cores and cached for all passes. Feature vectors stay sparse."""
    n_cores = min(
        data.n_tasks(_ROWS_PER_TASK), data.spark.sparkContext.defaultParallelism
    )
    n_tasks = n_cores * data.n_tasks(n_cores * _MAX_ROWS_PER_TASK)
    rows = data.labelled.select("id", "features", "label", *CELL_KEY)
    # A large table's input partitions may be skewed, since only some of its files contain labelled rows.
    needs_shuffle = (
        data.n_labelled > min(_MAX_UNBALANCED_ROWS, _MAX_ROWS_PER_TASK)
        or rows.rdd.getNumPartitions() < n_tasks
    )
    rows = (
        rows.repartition(n_tasks, "id")
        if needs_shuffle
        else rows.coalesce(data.n_tasks(_ROWS_PER_TASK))
    )
    rows = rows.drop("id").persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _fit(
    data: Dataset, rows: DataFrame, trials: Sequence[Trial]
) -> list[KernelRegressor]:
    if not trials:
        return []
    models = _init_models(data, rows, trials)
    optimizers = _init_optimizers(data, rows, models)
    length = len(models[0].weights) + 2
    while active := {
        i: replace(models[i], weights=opt.trial)
        for i, opt in enumerate(optimizers)
        if not opt.done
    }:
        sums = _sum_per_model(
            rows, list(active.values()), _losses_and_gradient, length, _LEARNED
        )
        for (i, model), (sse, loss), gradient in zip(
            active.items(), sums[:, :2], sums[:, 2:]
        ):
            cost = model.trial.settings.cost
            penalised = np.append(model.weights[:-1], 0.0)
            optimizers[i].report(
                penalised @ penalised / 2 + cost * loss, penalised + cost * gradient
            )
            if optimizers[i].point is model.weights:
                models[i] = replace(model, train_squares=sse.item())
    return models


def _init_models(
    data: Dataset, rows: DataFrame, trials: Sequence[Trial]
) -> list[KernelRegressor]:
    """Initialize models to predict the mean label. Trials that differ only in cost share one kernel map."""
    feature_moments = FoldMoments(vector_moments(rows, "features", CELL_KEY))
    (nonzero_counts,) = rows.agg(Summarizer.numNonZeros(col("features"))).first()
    is_dense = nonzero_counts.toArray() > _DENSE_SLOT_FRACTION * data.n_labelled
    cached_directions = cache(random_directions)

    @cache
    def build_kernel(
        settings: SvrSettings, fold: int | None, curve_step: int
    ) -> SparseKernelMap:
        moments = feature_moments.train(fold, curve_step)
        n_features = len(moments.mean)
        scaler = (
            Scaler.of(moments) if settings.standardize else Scaler.identity(n_features)
        )
        directions = cached_directions(n_features, settings.frequencies, settings.seed)
        return SparseKernelMap(scaler, directions, settings.gamma, is_dense)

    models = []
    for trial in trials:
        kernel = build_kernel(
            replace(trial.settings, cost=0.0), trial.fold, trial.curve_step
        )
        mean_label = data.labels.train(trial.fold, trial.curve_step).mean
        models.append(
            KernelRegressor(
                trial, kernel, np.append(np.zeros(kernel.length), mean_label)
            )
        )
    return models


def _init_optimizers(
    data: Dataset, rows: DataFrame, models: Sequence[KernelRegressor]
) -> list[Descent]:
    """Create an optimizer per model, preconditioned with the second moments of the mapped features.

    The features are strongly correlated, so preconditioning cuts hundreds of passes down to a few dozen. A rough
    estimate is enough, so models with the same gamma share the moments of the one with the largest ``curve_step``.
    """
    models_by_size = sorted(models, key=lambda model: model.trial.curve_step)
    kernels = {model.kernel.gamma: model.kernel for model in models_by_size}
    length = len(models[0].weights)

    def compute_gram_matrices(features: Entries, *_: np.ndarray) -> np.ndarray:
        split = models[0].kernel.split(features)
        indices = np.arange(features.n_rows)
        mapped = (
            np.column_stack([kernel.of_rows(split, indices), np.ones(len(indices))])
            for kernel in kernels.values()
        )
        return np.array([vectors.T @ vectors for vectors in mapped])

    second_moments = (
        sum_batches(rows, compute_gram_matrices, (len(kernels), length, length))
        / data.n_labelled
    )
    spectra = dict(zip(kernels, map(np.linalg.eigh, second_moments)))

    def build_optimizer(model: KernelRegressor) -> Descent:
        settings = model.trial.settings
        labels = data.labels.train(model.trial.fold, model.trial.curve_step)
        eigvals, eigvecs = spectra[model.kernel.gamma]
        # The expected curvature of an absolute-error loss is inversely proportional to the spread of the residuals.
        curvature = 1 + settings.cost * labels.count * abs(eigvals) / (
            labels.sample_std + settings.smoothing
        )
        return Descent(
            model.weights,
            lambda gradient: eigvecs @ (gradient @ eigvecs / curvature),
            settings.tolerance,
        )

    return list(map(build_optimizer, models))


def _sum_per_model(
    rows: DataFrame,
    models: Sequence[KernelRegressor],
    term: Callable[[SvrSettings, np.ndarray, np.ndarray], np.ndarray],
    length: int,
    part: int,
) -> np.ndarray:
    """Sum ``term(settings, mapped rows, residuals)`` over each model's training or validation rows in one pass.

    Models that differ only in cost and gamma share the random projections of their rows.
    """
    model_groups = defaultdict(dict)
    shape = (len(models), length)
    for index, model in sorted(
        enumerate(models), key=lambda item: -item[1].kernel.gamma
    ):
        group_key = model.trial._replace(
            settings=replace(model.trial.settings, cost=0.0, gamma=0.0)
        )
        model_groups[group_key].setdefault(model.kernel, []).append((index, model))

    def sum_terms(
        features: Entries,
        labels: np.ndarray,
        folds: np.ndarray,
        curve_steps: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros(shape)
        split = models[0].kernel.split(features)
        for (_, fold, curve_step), by_kernel in model_groups.items():
            row_mask = (
                folds == fold
                if part == _HELD_OUT
                else (folds != fold) & (curve_steps <= curve_step)
            )
            base_kernel = next(iter(by_kernel))
            gammas = [kernel.gamma for kernel in by_kernel]
            for indices in batched(np.flatnonzero(row_mask), _MAP_BATCH_SIZE):
                for kernel_models, mapped in zip(
                    by_kernel.values(), base_kernel.at_gammas(split, indices, gammas)
                ):
                    for index, model in kernel_models:
                        residuals = (
                            labels[indices]
                            - model.weights[-1]
                            - mapped @ model.weights[:-1].astype(mapped.dtype)
                        )
                        sums[index] += term(model.trial.settings, mapped, residuals)
        return sums

    return sum_batches(rows, sum_terms, shape) if models else np.zeros(shape)


def _losses_and_gradient(
    settings: SvrSettings, mapped: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Return the sum of squared errors, the smoothed epsilon-insensitive loss and its gradient as one array."""
    excess = np.array([residuals, -residuals]) - settings.epsilon
    slopes = np.clip((excess + settings.smoothing) / (2 * settings.smoothing), 0, 1)
    loss = np.sum(slopes * (excess + settings.smoothing * (1 - slopes)))
    pred_grad = slopes[1] - slopes[0]
    return np.concatenate(
        [
            [residuals @ residuals, loss],
            pred_grad.astype(mapped.dtype) @ mapped,
            [pred_grad.sum()],
        ]
    )


def _squared_error(
    _settings: SvrSettings, _mapped: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    return residuals @ residuals
