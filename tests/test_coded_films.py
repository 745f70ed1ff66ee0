"""Tests for sharing binned film features across boosters."""

import numpy as np

from reelcast.models.dataset import Dataset
from reelcast.models.packed_team import pack_films
from tests.helpers import settings
from tests.sparse_films import X, Y, make_sparse_dataset

N_FILMS = 700


def test_second_fit_reuses_binned_features_without_rereading_vectors(
    spark, monkeypatch
):
    dataset = make_sparse_dataset(spark, N_FILMS)
    x = X[:N_FILMS]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        pack_films(dataset)
        monkeypatch.delattr(Dataset, "labelled")
        ((_, block),) = pack_films(dataset).collect()

    edges = dataset.bins.edges
    is_flag = dataset.bins.is_flag
    assert np.array_equal(
        block.codes,
        [edges[slot].searchsorted(x[:, slot]) for slot in np.flatnonzero(~is_flag)],
    )
    assert block.codes.flags.c_contiguous and np.array_equal(block.labels, Y[:N_FILMS])
    row_indices, slots = ((x > 0) & is_flag).nonzero()
    assert np.array_equal(block.row_flags, slots)
    assert np.array_equal(
        np.diff(block.row_starts), np.bincount(row_indices, minlength=N_FILMS)
    )
