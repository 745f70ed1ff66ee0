"""Tests for scoring the per-fold kernel regressors."""

import re

import numpy as np
import pytest

from reelcast.models.ensemble import prediction_table
from reelcast.models.families import SVR
from reelcast.models.kernel import SparseKernelMap, random_directions
from reelcast.models.scaling import Scaler
from reelcast.models.svr import KernelRegressor, Trial
from tests.helpers import get_query_plan
from tests.sparse_films import X, make_sparse_dataset

N_FILMS = 1200


def make_kernel_regressor(fold: int) -> KernelRegressor:
    n_features = X.shape[1]
    weights = np.random.default_rng(fold).normal(size=33)
    scaler = Scaler(X.mean(axis=0) + fold, X.std(axis=0))
    is_common = np.arange(n_features) < 4 + fold // 2
    kernel = SparseKernelMap(
        scaler, random_directions(n_features, 16, 0), 0.01, is_common
    )
    return KernelRegressor(Trial(SVR.settings, fold), kernel, weights)


def test_fold_regressors_are_scored_by_a_single_udf(spark):
    models = {fold: make_kernel_regressor(fold) for fold in range(3)}
    predictions = prediction_table(
        make_sparse_dataset(spark, N_FILMS).rows, {"svr": models}
    )
    assert (
        len(set(re.findall(r"pythonUDF\d+#\d+", get_query_plan(predictions, "simple"))))
        == 1
    )
    expected = [
        model.kernel(X[:N_FILMS]) @ model.weights[:-1] + model.weights[-1]
        for model in models.values()
    ]
    actual = predictions.toPandas().sort_values("id").mean_prediction.to_numpy()
    assert actual == pytest.approx(np.mean(expected, axis=0), abs=1e-5)
