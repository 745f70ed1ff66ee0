"""Brute-force least-squares reference implementations that refit from the individual rows each time."""

import hashlib
import math
from collections.abc import Iterator
from functools import cache
from itertools import product

import numpy as np

from reelcast.sources.schemas import SPARSE_FAMILIES
from tests.brute_force import features
from tests.brute_force.names import (
    count_mentions_by_split,
    select_vocabulary,
    count_mentions,
)
from tests.brute_force.tables import films


def hash_key(prefix: str, key: int) -> int:
    return int(hashlib.md5(f"{prefix}:{key}".encode()).hexdigest()[:8], 16)


def fold_of(key: int) -> int:
    return hash_key("42", key) % 10


def two_sided_p_value(t_value: float, dof: int) -> float:
    """Integrate the Student's t density by Gaussian quadrature, substituting t = sqrt(dof) * tan(angle)."""
    nodes, weights = _quadrature()
    start = math.atan(abs(t_value) / math.sqrt(dof))
    half_width = (math.pi / 2 - start) / 2
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return float(
        scale
        * half_width
        * weights
        @ np.cos(start + half_width * (nodes + 1)) ** (dof - 1)
    )


def get_dependency_statuses(x: np.ndarray) -> list[str]:
    statuses = []
    for column in x.T:
        if len(set(column)) < 2:
            statuses.append("constant")
            continue
        independent_columns = x[
            :, [index for index, status in enumerate(statuses) if status == "kept"]
        ]
        basis = np.linalg.qr(independent_columns - independent_columns.mean(axis=0)).Q
        centred = column - column.mean()
        residual = centred - basis @ (basis.T @ centred)
        statuses.append(
            "dependent" if residual @ residual < 1e-9 * (centred @ centred) else "kept"
        )
    return statuses


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit OLS and return (coefficient, standard error, t-value, p-value) for the intercept and each column."""
    design = np.column_stack([np.ones(len(x)), x])
    norms = np.linalg.norm(design, axis=0)
    pseudoinverse = np.linalg.pinv(design / norms) / norms[:, None]
    coefficients = pseudoinverse @ y
    dof = len(y) - design.shape[1]
    std_errors = np.sqrt(
        np.sum((y - design @ coefficients) ** 2)
        / dof
        * np.sum(pseudoinverse**2, axis=1)
    )
    p_values = np.array(
        [two_sided_p_value(t_value, dof) for t_value in coefficients / std_errors]
    )
    return np.column_stack(
        [
            coefficients,
            std_errors,
            coefficients / std_errors,
            np.where(p_values < 1e-12, 0, p_values),
        ]
    )


@cache
def labelled_matrix(folder: str) -> tuple[list[str], np.ndarray, np.ndarray]:
    names = features.get_fitted_featurizer(folder).feature_names
    rows = [row for row in features.feature_matrix(folder) if row["label"] is not None]
    return (
        names,
        np.array([[row[name] for name in names] for row in rows]),
        np.array([row["label"] for row in rows]),
    )


@cache
def dependent_features(folder: str) -> list[tuple]:
    names, x, _ = labelled_matrix(folder)
    return list(zip(names, range(len(names)), get_dependency_statuses(x)))


def ols_summary(folder: str) -> list[tuple]:
    names, x, y = labelled_matrix(folder)
    independent_indices = [
        index for _, index, status in dependent_features(folder) if status == "kept"
    ]
    estimates = zip(
        ["intercept", *(names[i] for i in independent_indices)],
        fit(x[:, independent_indices], y).tolist(),
    )
    return [
        (name, *estimate, len(y), len(y) - len(independent_indices) - 1)
        for name, estimate in estimates
    ]


@cache
def backward_elimination(folder: str) -> list[tuple]:
    names, x, y = labelled_matrix(folder)
    rows = [
        (name, status, None, None) for name, _, status in dependent_features(folder)
    ]
    selected_indices = [index for index, row in enumerate(rows) if row[1] == "kept"]
    for step in range(1, len(selected_indices) + 1):
        p_values = fit(x[:, selected_indices], y)[1:, 3].tolist()
        for index, p_value in zip(selected_indices, p_values):
            rows[index] = (names[index], "selected", None, p_value)
        if max(p_values) <= 0.05:
            break
        index = selected_indices.pop(p_values.index(max(p_values)))
        rows[index] = (names[index], "eliminated", step, max(p_values))
    return rows


def assemble_vectors(folder: str) -> Iterator[tuple]:
    selected = [row[0] for row in backward_elimination(folder) if row[1] == "selected"]
    for film, (index, name) in product(
        features.feature_matrix(folder), enumerate(selected)
    ):
        if film[name]:
            yield film["split"], film["id"], index, name, film[name], len(
                selected
            ), film["label"]


def standardize_features(folder: str) -> Iterator[tuple]:
    names, x, _ = labelled_matrix(folder)
    test_films = [
        film for film in features.feature_matrix(folder) if film["split"] == "test"
    ]
    for name, column in zip(names, x.T):
        mean, std = column.mean(), column.std(ddof=1) if len(set(column)) > 1 else 0.0
        scaled = [(film[name] - mean) / std if std else 0.0 for film in test_films]
        yield name, mean, std, min(scaled), max(scaled)


class Baseline:
    def __init__(self, folder: str):
        self.films = films(folder)
        raw = [
            [max(film[name] or 0, 0) for name in ("budget", "popularity", "runtime")]
            for film in self.films
        ]
        self.x = np.array(
            [[math.log1p(budget), *other_features] for budget, *other_features in raw]
        )
        self.y = np.array(
            [features.safe_log1p(film["revenue"]) for film in self.films], dtype=float
        )
        self.labelled = ~np.isnan(self.y)
        self.folds = np.where(
            self.labelled, [fold_of(film["id"]) for film in self.films], -1
        )
        self.draws = np.array(
            [hash_key("curve", film["id"]) / 2**32 for film in self.films]
        )

    def others(self, fold: int) -> np.ndarray:
        return self.labelled & (self.folds != fold)

    def predict(self, train_mask: np.ndarray) -> np.ndarray:
        is_independent = [
            status == "kept" for status in get_dependency_statuses(self.x[train_mask])
        ]
        design = np.column_stack([np.ones(len(self.x)), self.x[:, is_independent]])
        return design @ np.linalg.lstsq(design[train_mask], self.y[train_mask])[0]

    def mse(self, train_mask: np.ndarray, eval_mask: np.ndarray) -> float:
        return float(np.mean((self.predict(train_mask) - self.y)[eval_mask] ** 2))


def baseline_submission(folder: str) -> list[tuple]:
    model = Baseline(folder)
    predictions = zip(model.films, model.predict(model.labelled))
    return [
        (film["id"], math.expm1(log_revenue))
        for film, log_revenue in predictions
        if film["split"] == "test"
    ]


def linear_fold_average(folder: str) -> Iterator[tuple]:
    model = Baseline(folder)
    predictions_by_film = np.array(
        [model.predict(model.others(fold)) for fold in range(10)]
    ).T
    for film, fold, label, predictions in zip(
        model.films, model.folds, model.y, predictions_by_film
    ):
        out_of_fold = (
            (fold, label, predictions[fold]) if fold >= 0 else (None, None, None)
        )
        yield film["split"], film["id"], *out_of_fold, predictions.mean(), math.expm1(
            predictions.mean()
        )


def linear_fold_metrics(folder: str) -> Iterator[tuple]:
    model = Baseline(folder)
    for fold in range(10):
        for split, mask in (
            ("train", model.others(fold)),
            ("valid", model.folds == fold),
        ):
            mse = model.mse(model.others(fold), mask)
            yield fold, split, mask.sum(), mse, math.sqrt(mse), 1 - mse / model.y[
                mask
            ].var()


def linear_learning_curve(folder: str) -> Iterator[tuple]:
    model = Baseline(folder)
    for step in range(20):
        fraction = 0.1 + 0.9 * step / 19
        subsets = enumerate(
            model.others(fold) & (model.draws < fraction) for fold in range(10)
        )
        points = [
            (mask.sum(), model.mse(mask, mask), model.mse(mask, model.folds == fold))
            for fold, mask in subsets
        ]
        yield step, fraction, *np.mean(points, axis=0)


@cache
def _quadrature() -> tuple[np.ndarray, np.ndarray]:
    return np.polynomial.legendre.leggauss(200)


def credit_and_keyword_effects(folder: str, penalty: float) -> list[tuple]:
    """Fit ridge regression as augmented least squares: one penalty row per name shrinks its effect towards 0."""
    vocabulary = [
        key
        for key in select_vocabulary(*count_mentions_by_split(folder))
        if key[0] in SPARSE_FAMILIES
    ]
    mentions_by_film = {
        film["id"]: count_mentions([film])
        for film in films(folder)
        if film["split"] == "train"
    }
    film_ids = [
        row["id"] for row in features.feature_matrix(folder) if row["label"] is not None
    ]
    is_mentioned = np.array(
        [
            [name in mentions_by_film[film_id] for name in vocabulary]
            for film_id in film_ids
        ]
    )
    (_, x, y), train_mask = labelled_matrix(folder), np.array(
        [fold_of(film_id) != 0 for film_id in film_ids]
    )
    x = x[:, [row[1] == "selected" for row in backward_elimination(folder)]]
    x = np.column_stack(
        [
            np.ones(len(x)),
            x[
                :,
                [status == "kept" for status in get_dependency_statuses(x[train_mask])],
            ],
        ]
    )

    def fit_ridge(indicators: np.ndarray) -> tuple[np.ndarray, float]:
        design = np.column_stack([x / np.linalg.norm(x, axis=0), indicators])
        l2_rows = math.sqrt(penalty) * np.eye(design.shape[1])[x.shape[1] :]
        solution = np.linalg.lstsq(
            np.vstack([design[train_mask], l2_rows]),
            np.append(y[train_mask], np.zeros(len(l2_rows))),
        )[0]
        return solution[x.shape[1] :], math.sqrt(
            np.mean((design @ solution - y)[~train_mask] ** 2)
        )

    (effects, rmse), (_, baseline_rmse) = fit_ridge(is_mentioned), fit_ridge(
        is_mentioned[:, :0]
    )
    return [
        (*name, n, effect, rmse, baseline_rmse)
        for name, n, effect in zip(
            vocabulary, is_mentioned[train_mask].sum(axis=0), effects
        )
    ]
