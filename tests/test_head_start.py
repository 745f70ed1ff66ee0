"""Tests for warm-starting fold models from the trees trained during grid search."""

from dataclasses import replace
from itertools import permutations, product

import pytest

from reelcast.models import team
from reelcast.models.booster import Booster
from reelcast.models.families import DEPTHWISE
from reelcast.models.head_start import WarmStartCache
from reelcast.models.search import grid_search
from reelcast.models.trees import Node, Tree
from tests.brute_force.boosting import staged_predictions
from tests.test_models import N_ROWS, X, make_dataset

# lookahead / learning_rate gives a stride of three boosting rounds.
SEARCH_SETTINGS = replace(
    DEPTHWISE.settings, learning_rate=0.1, lookahead=0.3, round_limit=7, patience=None
)
DUMMY_DATASET = object()


def make_booster(rmse_history: list[float]) -> Booster:
    return Booster(
        0.0,
        [Tree.of([Node()])] * len(rmse_history),
        list(rmse_history),
        list(rmse_history),
    )


def test_warm_start_from_best_candidate_matches_cold_start(spark, monkeypatch):
    data = make_dataset(spark, range(N_ROWS))
    start_rounds = []
    family = replace(DEPTHWISE, grid={"max_depth": (1, 3)}).with_settings(
        learning_rate=0.3, lookahead=0.6
    )
    tuned = grid_search(data, family, n_trees=3).tuned.with_rounds(4, 2)
    expected = replace(tuned, head_start=None).fit_folds(data)

    def spy_advance(batch, members, opening, advance=team.BoosterBatch.advance):
        start_rounds.append(len(batch.boosters[members[0]].trees))
        advance(batch, members, opening)

    monkeypatch.setattr(team.BoosterBatch, "advance", spy_advance)
    for fold, booster in tuned.fit_folds(data).items():
        assert booster.valid_rmse == pytest.approx(expected[fold].valid_rmse, rel=1e-12)
        assert staged_predictions(booster, X) == pytest.approx(
            staged_predictions(expected[fold], X), rel=1e-12
        )
    assert start_rounds == [2] and tuned.settings.max_depth == 3
    assert {
        len(model.trees)
        for model in tuned.head_start.for_fit(data, tuned.settings).values()
    } == {2}


def test_cache_keeps_first_best_candidate_regardless_of_completion_order():
    errors = {
        replace(SEARCH_SETTINGS, max_depth=depth): error
        for depth, error in ((1, 0.9), (2, 0.5), (3, 0.5))
    }
    trials = list(product(errors, (0, 1)))
    for completion_order in permutations(trials):
        cache = WarmStartCache(
            DUMMY_DATASET, trials, lambda by_fold: -sum(by_fold.values())
        )
        for trial in completion_order:
            cache.offer(trial, make_booster([errors[trial[0]]] * 7))
        assert [
            sorted(cache.for_fit(DUMMY_DATASET, settings)) for settings in errors
        ] == [[], [0, 1], []]


@pytest.mark.parametrize(
    ("data", "changes", "n_rounds"),
    [
        (DUMMY_DATASET, {"round_limit": 50, "patience": 10}, [6]),
        (DUMMY_DATASET, {"round_limit": 5}, [5]),
        (DUMMY_DATASET, {"round_limit": 50, "patience": 2}, [4]),
        (DUMMY_DATASET, {"seed": 1}, []),
        (DUMMY_DATASET, {"lookahead": 0.0}, []),
        (object(), {}, []),
    ],
)
def test_cache_returns_only_rounds_a_cold_start_would_train(data, changes, n_rounds):
    cache = WarmStartCache(DUMMY_DATASET, [(SEARCH_SETTINGS, 0)], lambda _: None)
    cache.offer((SEARCH_SETTINGS, 0), make_booster([5, 4, 4, 4, 3, 2, 1]))
    assert [
        len(model.trees)
        for model in cache.for_fit(data, replace(SEARCH_SETTINGS, **changes)).values()
    ] == n_rounds
