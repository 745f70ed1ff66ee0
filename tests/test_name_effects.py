import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from reelcast.models import name_effects
from reelcast.models.least_squares import LinearFit
from reelcast.models.moments import Moments
from reelcast.models.name_effects import FeatureFit, fit_name_effects
from reelcast.operators.frames import small_frame


def test_blockwise_fit_converges_to_exact_effects_without_materializing_each_step(
    spark, monkeypatch
):
    writes, materialize = [], name_effects.materialize
    monkeypatch.setattr(
        name_effects, "materialize", lambda df: writes.append(1) or materialize(df)
    )
    monkeypatch.setattr(name_effects, "_MAX_FILMS_PER_BLOCK", 100)
    monkeypatch.setattr(name_effects, "STEPS_PER_CHECKPOINT", 3)
    rng = np.random.default_rng(0)
    x = np.column_stack([rng.random(300) < 0.1, rng.normal(5, 2, 300)])
    credited = rng.random((300, 40)) < np.geomspace(0.3, 0.01, 40)
    y = x @ [2, -1] + credited @ rng.normal(size=40) + rng.normal(size=300)
    rows = [
        (
            key,
            y[key],
            x[key].tolist(),
            (7 * np.flatnonzero(credited[key])).tolist() or None,
        )
        for key in range(300)
    ]
    train_df = small_frame(
        spark,
        rows,
        "id bigint, label double, features array<double>, names array<bigint>",
    )
    xy = np.column_stack([x, y])
    fit = LinearFit.of(
        Moments(
            300, xy.mean(axis=0), 299 * np.cov(xy.T), xy.min(axis=0), xy.max(axis=0)
        )
    )

    actual = fit_name_effects(
        train_df.withColumn("features", array_to_vector("features")),
        FeatureFit(fit, [0, 1]),
        50.0,
    )

    design = np.column_stack([np.ones(300), x, credited])
    exact = np.linalg.solve(
        design.T @ design + np.diag([0] * 3 + [50] * 40), design.T @ y
    )[3:]
    expected = np.column_stack([7 * np.arange(40), credited.sum(axis=0), exact])[
        credited.any(axis=0)
    ]
    assert (
        np.array(sorted(actual.collect())) == pytest.approx(expected, abs=1e-7)
        and len(writes) == 1
    )
