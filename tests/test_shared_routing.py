"""Tests for sharing leaf assignments across search candidates that differ only in learning rate."""

from dataclasses import replace

import pytest

from reelcast.models import boosting
from reelcast.models.booster import Booster
from reelcast.models.families import LEAF_LIMITED
from reelcast.models.packed_team import PackedBoosterBatch, pack_films
from tests.brute_force.boosting import staged_predictions
from tests.sparse_films import FOLD, X, Y, make_sparse_dataset


def test_candidates_share_leaves_per_fold_and_final_step_drops_features(spark):
    data = make_sparse_dataset(spark)
    settings = LEAF_LIMITED.with_rounds(2, None, lookahead=0.2).settings
    trials = [
        (replace(settings, learning_rate=rate), fold)
        for rate in (0.001, 0.01)
        for fold in range(10)
    ]
    batch_trials = boosting._batch_trials(trials, data)[0]
    batch = PackedBoosterBatch(
        data, pack_films(data), {trial: Booster(11.0) for trial in batch_trials}, 1
    )
    try:
        batch.advance(batch.going)
        (block_state,) = batch._held[-1].collect()
    finally:
        batch.close()

    assert (
        len(block_state.leaves) == 20
        and len(set(map(id, block_state.leaves.values()))) <= 10
    )
    assert not hasattr(block_state.block, "codes")
    for (_, fold), booster in zip(batch_trials, batch.boosters):
        errors = (staged_predictions(booster, X)[-1] - Y)[FOLD == fold]
        assert booster.last_error == pytest.approx((errors**2).mean(), rel=1e-12)
