"""Tests for sparse SVR training, where compute and memory scale with the number of non-zero features."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, spark_partition_id, unwrap_udt

from reelcast.models import svr
from reelcast.models.dataset import Dataset
from reelcast.models.families import SVR
from reelcast.models.kernel import KernelMap
from tests.sparse_films import FOLD, X, Y, make_sparse_dataset
from tests.test_models import collect_predictions


@pytest.fixture(scope="module")
def data(spark):
    return make_sparse_dataset(spark)


def test_cached_rows_are_sparse_and_partition_size_is_bounded(data, monkeypatch):
    monkeypatch.setattr(svr, "_MAX_ROWS_PER_TASK", 500)
    with svr._cached_numeric_rows(data) as cached_df:
        value_count = F.sum(size(unwrap_udt("features")["values"]))
        _, n_rows, n_values = zip(
            *cached_df.groupBy(spark_partition_id())
            .agg(count("*"), value_count)
            .collect()
        )
    assert max(n_rows) < 600 and sum(n_rows) == len(X) and sum(n_values) < X.size / 5


def test_sparse_errors_and_predictions_match_dense(data):
    model = SVR.with_settings(gamma=0.01).fit(data, 3)
    dense_kernel = KernelMap(
        model.kernel.scaler, model.kernel.directions, model.kernel.gamma
    )
    expected = dense_kernel(X) @ model.weights[:-1] + model.weights[-1]
    assert 10 < model.kernel.is_common.sum() < X.shape[1] - 10
    assert collect_predictions(model, data) == pytest.approx(expected, abs=1e-6)
    squared_errors = (expected - Y) ** 2
    (errors,) = svr.errors(data, [model.trial])
    assert errors == pytest.approx(
        (np.mean(squared_errors[FOLD != 3]), np.mean(squared_errors[FOLD == 3])),
        rel=1e-4,
    )


def test_sharing_projections_across_gammas_preserves_validation_errors(
    data, monkeypatch
):
    trials = [
        (SVR.with_settings(gamma=gamma).settings, 3) for gamma in (0.001, 0.1, 0.01)
    ]
    expected = [svr.validation_errors(data, [trial])[0] for trial in trials]
    models = svr.fit(data, [svr.Trial(*trial) for trial in trials])
    # Keep the projection directions only for the largest gamma, so the other models must reuse its projections.
    for i in (0, 2):
        models[i] = replace(
            models[i], kernel=replace(models[i].kernel, directions=None)
        )
    monkeypatch.setattr(svr, "_fit", lambda *_: models)
    assert svr.validation_errors(data, trials) == pytest.approx(expected, rel=1e-9)


def test_skewed_labelled_rows_are_repartitioned_evenly(spark):
    skewed_df = spark.range(0, 120_000, numPartitions=4).selectExpr(
        "id",
        "0 AS features",
        "1D AS label",
        "if(id < 30000, int(id % 10), null) AS fold",
        "0 AS curve_step",
    )
    with svr._cached_numeric_rows(Dataset(skewed_df, [])) as repartitioned_df:
        sizes = [
            n_rows
            for _, n_rows in repartitioned_df.groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(sizes) == 30_000 and max(sizes) < 8000


def test_training_errors_require_no_extra_pass(data, monkeypatch):
    subsets = []
    aggregate = svr._sum_per_model
    trials = [svr.Trial(SVR.settings, 3, 4)]
    monkeypatch.setattr(
        svr,
        "_sum_per_model",
        lambda *args: subsets.extend(np.ravel(args[-1])) or aggregate(*args),
    )
    svr.fit(data, trials)
    n_passes = subsets.count(svr._LEARNED)
    svr.errors(data, trials)
    assert subsets.count(svr._LEARNED) == 2 * n_passes
