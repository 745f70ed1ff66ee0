import numpy as np

from reelcast.models import scaling
from reelcast.models.scaling import Scaler
from tests.sparse_films import X, make_sparse_dataset


def test_sparse_scaling_matches_dense_scaling(spark, monkeypatch):
    monkeypatch.setattr(scaling, "_VALUES_PER_BATCH", 1000)
    # Most indicators are constant in the rows used to fit the scaler, but are set in some other rows.
    scaler = Scaler(X[10:30].mean(axis=0), X[10:30].std(axis=0, ddof=1))
    scaled = (
        scaler.transform(make_sparse_dataset(spark, 500).rows, "features")
        .orderBy("id")
        .collect()
    )
    assert np.array_equal([row.features for row in scaled], scaler(X[:500]))
