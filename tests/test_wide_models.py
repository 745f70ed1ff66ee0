"""Tests for linear models with thousands of indicator features, compared with NumPy fits on the raw rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from reelcast.models import tiles
from reelcast.models.selection import eliminate_backward, screen_features
from reelcast.models.wide_fit import Products, WideFit
from reelcast.operators.frames import small_frame
from reelcast.options import Options
from reelcast.plans.effects import credit_and_keyword_effects
from reelcast.sources.workspace import materialize
from tests import made_up
from tests.brute_force import regression
from tests.helpers import assert_rows_equal


def fit_wide_model(
    spark, leading: np.ndarray, flags: np.ndarray, trailing: np.ndarray, y: np.ndarray
) -> WideFit:
    """Fit a linear model on the leading dense columns, the binary flags and one trailing dense column, in order."""
    rows = zip(
        np.column_stack([leading, trailing, y]).tolist(),
        (np.flatnonzero(row).tolist() for row in flags),
    )
    df = materialize(small_frame(spark, rows, "dense array<double>, flags array<int>"))
    flags_start = leading.shape[1]
    flags_end = leading.shape[1] + flags.shape[1]
    indices = np.array(
        [*range(flags_start), flags_end, flags_end + 1, *range(flags_start, flags_end)]
    )
    return WideFit(
        Products.of(
            df.withColumn("v", array_to_vector("dense")),
            "v",
            "flags",
            flags.shape[1],
            indices,
        )
    )


@pytest.fixture
def writes(monkeypatch) -> list:
    """Record the target table of each TileTable.append call."""
    tables, append = [], tiles.TileTable.append
    monkeypatch.setattr(
        tiles.TileTable,
        "append",
        lambda table, batch: tables.append(table) or append(table, batch),
    )
    return tables


def test_five_thousand_independent_features_match_numpy_in_two_passes_per_tile(
    spark, writes
):
    rng = np.random.default_rng(0)
    n_rows = 8000
    n_flags = 5000
    flags = np.zeros((n_rows, n_flags), bool)
    for flag_indices in (
        np.arange(n_rows) % n_flags,
        *rng.integers(n_flags, size=(4, n_rows)),
    ):
        flags[range(n_rows), flag_indices] = True
    dense = rng.normal(size=(n_rows, 3))
    y = dense @ [1, 0, 2] + flags[:, :50].sum(axis=1) + rng.normal(size=n_rows)
    fit = fit_wide_model(spark, dense[:, :2], flags, dense[:, 2], y)

    design = np.column_stack([np.ones(n_rows), dense[:, :2], flags, dense[:, 2]])
    inverse = np.linalg.inv(design.T @ design)
    coefficients = inverse @ (design.T @ y)
    std_errors = np.sqrt(
        inverse.diagonal()
        * np.sum((y - design @ coefficients) ** 2)
        / (n_rows - len(inverse))
    )
    actual = np.array(
        [
            estimate[:2]
            for estimate in (fit.intercept_estimate(), *map(fit.estimate, fit.slots))
        ]
    )
    assert len(fit.slots) == 5003 and actual == pytest.approx(
        np.column_stack([coefficients, std_errors]), abs=1e-8
    )
    assert len(writes) == 1 + 2 * 10


def test_elimination_order_matches_refitting_without_rewriting_factor(
    spark, writes, monkeypatch
):
    monkeypatch.setattr(tiles, "SIDE", 48)
    rng = np.random.default_rng(1)
    dense = rng.normal([1e6, 0, 5], [1e5, 1e-4, 1], (500, 3))
    flags = rng.random((500, 130)) < 0.03
    y = (
        dense @ [1e-5, 0, 1]
        + flags[:, ::4] @ rng.normal(size=33)
        + rng.normal(size=500)
    )
    fit = fit_wide_model(spark, dense[:, :2], flags, dense[:, 2], y)
    factor_table, n_writes = writes[-1], len(writes)

    x = np.column_stack([dense[:, :2], flags, dense[:, 2]])
    remaining = list(range(133))
    n_removed = 0
    for feature_idx, p_value in fit.weakest_first():
        p_values = regression.fit(x[:, remaining], y)[1:, 3]
        assert (feature_idx, p_value) == (
            remaining.pop(p_values.argmax()),
            pytest.approx(p_values.max(), rel=1e-7),
        )
        if p_value <= 0.05:
            break
        n_removed += 1
    assert (
        n_removed > 90
        and 4 <= len(writes) - n_writes < n_removed / 4
        and factor_table not in writes[n_writes:]
    )


def test_empty_tiles_stay_empty_and_collinearity_is_checked_in_feature_order(
    spark, writes, monkeypatch
):
    monkeypatch.setattr(tiles, "SIDE", 8)
    rng = np.random.default_rng(2)
    flags = np.arange(150)[:, None] % 28 == np.arange(28)
    flags[:, 7] |= flags[:, 6]
    flags[:, 6] = flags[:, 7]
    # Flag 7 duplicates flag 6. Given earlier flags, 14 is collinear with a dense column and 27 with the intercept.
    leading = np.column_stack([rng.normal(size=150), 3.0 * flags[:, 5] + flags[:, 14]])
    y = rng.normal(size=150) + 4 * flags[:, 20]
    fit = fit_wide_model(spark, leading, flags, np.zeros(150), y)
    x = np.column_stack([leading, flags, np.zeros(150)])
    assert screen_features(fit, 31) == regression.get_dependency_statuses(x) and sorted(
        {*range(30)} - {*fit.slots}
    ) == [9, 16, 29]
    assert np.array(list(map(fit.estimate, fit.slots))) == pytest.approx(
        regression.fit(x[:, fit.slots], y)[1:]
    )
    # Across the four tile columns, only the first row and column and the inverse's diagonal are populated.
    assert all(
        row == 0 or column in (0, row - 4)
        for row, column in tiles.collect_tiles(writes[-1].tiles)
    )
    assert 22 in eliminate_backward(fit, 31).slots


def test_name_effects_match_exact_ridge_solution(spark, sample_dir, shared_features):
    actual = {
        row[:2]: row[2:]
        for row in credit_and_keyword_effects(spark, sample_dir).collect()
    }
    expected = {
        row[:2]: row[2:]
        for row in regression.credit_and_keyword_effects(sample_dir, penalty=100)
    }
    assert actual.keys() == expected.keys() and len(actual) > 300
    assert np.array([actual[key] for key in expected]) == pytest.approx(
        np.array(list(expected.values())), abs=2e-7
    )


@pytest.mark.parametrize("labelled_fold", [0, 1])
def test_empty_training_or_validation_set_gives_zero_effects_and_null_errors(
    spark, tmp_path, labelled_fold
):
    credits = {
        "crew": "[{'name': 'Ann'}, {'name': 'Ann'}]",
        "keywords": "[{'name': 'rare'}]",
    }
    film_ids = [
        film_id for film_id in range(99) if regression.fold_of(film_id) == labelled_fold
    ][:3]
    train = [{"id": film_id, "revenue": 10 + film_id} | credits for film_id in film_ids]
    input_dir = made_up.write_tables(
        tmp_path, films_train=train, films_test=[{"id": 1} | credits]
    )
    effects = credit_and_keyword_effects(
        spark, input_dir, options=Options(name_penalty=1.0)
    )
    assert_rows_equal(effects, [("crew", "Ann", 3 * labelled_fold, 0.0, None, None)])
