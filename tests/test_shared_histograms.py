"""Tests for sharing histograms across the trees in a batch of boosting rounds."""

import numpy as np
import pytest

from reelcast.models import histograms
from reelcast.models.blocks import Block
from reelcast.models.booster import Booster
from reelcast.models.families import LEAF_LIMITED
from reelcast.models.level_search import LevelwiseSplitSearch
from reelcast.models.packed_team import PackedBoosterBatch, pack_films
from reelcast.models.row_draws import row_sample_mask
from tests.sparse_films import make_sparse_dataset

ROUNDS = range(14)


@pytest.fixture(scope="module")
def grow(spark):
    """Return a function that runs a single task's split search for the given boosting rounds and depth."""
    data = make_sparse_dataset(spark)
    films = pack_films(data)
    batch = PackedBoosterBatch(
        data, films, {(LEAF_LIMITED.settings, 0): Booster(11.0)}, 1
    )
    block = films.first()[1]
    sample_masks = {
        round_idx: row_sample_mask(block.keys, 1, round_idx, 0.9)
        for round_idx in ROUNDS
    }
    block_state = Block(
        block=block, residuals={0: block.labels - 11}, drawn=sample_masks
    )
    candidates = {round_idx: batch._offer(round_idx // 3) for round_idx in ROUNDS}

    def grow_trees(rounds, depth):
        search = LevelwiseSplitSearch([0], candidates, data.label_range, depth, 2)
        return {
            key: splits.tolist()
            for key, splits in search._all_levels(block_state, [(0, n) for n in rounds])
        }

    return grow_trees


def test_trees_with_same_targets_share_histograms(grow, monkeypatch):
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: sizes.append(len(indices)) or bincount(indices, *args),
    )
    grow([0], 1)
    single_tree_cost = sum(sizes)
    grow(ROUNDS, 1)
    assert sum(sizes) - single_tree_cost < 3 * single_tree_cost


def test_batched_trees_match_individual_trees_with_per_row_routing(grow, monkeypatch):
    batched = grow(ROUNDS, 12)
    assert min(map(len, batched.values())) > histograms._MAX_NODES_AS_SETS
    monkeypatch.setattr(histograms, "_MAX_NODES_AS_SETS", 0)
    assert batched == {
        key: splits
        for round_idx in ROUNDS
        for key, splits in grow([round_idx], 12).items()
    }
