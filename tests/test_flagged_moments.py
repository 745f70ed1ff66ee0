"""Tests for the pairwise moments used in feature selection."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from reelcast.models import moments


@pytest.mark.parametrize("n_flags", [0, 5])
def test_feature_and_flag_cross_products_need_no_extra_passes(
    spark, monkeypatch, n_flags
):
    monkeypatch.delattr(moments, "Correlation")
    monkeypatch.delattr(moments, "means_by_flag")
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(90, 3)).clip(0) + [1e5, 0, 0]
    flags = rng.random((90, n_flags)) < 0.2
    vectors = [
        (
            Vectors.dense(row)
            if row.all()
            else Vectors.sparse(3, row.nonzero()[0], row[row > 0])
        )
        for row in dense
    ]
    rows = [
        (vector, [*np.flatnonzero(row_flags).tolist(), -1])
        for vector, row_flags in zip(vectors, flags)
    ]
    df = spark.createDataFrame(rows, ["v", "flags"]).selectExpr(
        "v", "array_remove(flags, -1) AS flags"
    )

    actual = moments.pairwise_moments_with_flags(df, "v", "flags", n_flags)
    matrix = np.column_stack([dense, flags])
    assert actual.scatter == pytest.approx(np.cov(matrix.T) * 89, abs=1e-7)
    assert actual.mean == pytest.approx(matrix.mean(axis=0), rel=1e-12)
