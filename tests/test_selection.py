import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression

from reelcast.models import tiles
from reelcast.models.families import DEPTHWISE
from reelcast.models.least_squares import LinearFit
from reelcast.models.moments import (
    Moments,
    pairwise_moments_with_flags,
    pairwise_moments,
    merge_moments,
)
from reelcast.models.selection import eliminate_backward, screen_features
from reelcast.models.student_t import two_sided_p
from reelcast.models.wide_fit import WideFit
from reelcast.options import QUICK
from reelcast.plans import selection
from reelcast.study import Study
from tests import made_up
from tests.brute_force import regression as expected
from tests.helpers import assert_rows_equal

JOBS = [
    selection.dependent_features,
    selection.ols_summary,
    selection.backward_elimination,
    selection.assemble_vectors,
    selection.standardize_features,
]


def compute_moments(*columns: np.ndarray) -> Moments:
    rows = np.column_stack(columns).astype(float)
    centred = rows - rows.mean(axis=0)
    return Moments(
        len(rows),
        rows.mean(axis=0),
        centred.T @ centred,
        rows.min(axis=0),
        rows.max(axis=0),
    )


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.usefixtures("shared_features")
def test_job_matches_brute_force(spark, odd_dir, job):
    assert_rows_equal(
        job(spark, odd_dir), getattr(expected, job.__name__)(odd_dir), rel=1e-6
    )


@pytest.mark.parametrize("job", [selection.ols_summary, selection.backward_elimination])
@pytest.mark.usefixtures("shared_features")
def test_job_preserves_precision_on_wide_matrix(spark, sample_dir, job):
    assert_rows_equal(
        job(spark, sample_dir), getattr(expected, job.__name__)(sample_dir), rel=1e-6
    )


@pytest.mark.usefixtures("shared_features")
def test_all_features_are_constant_without_labelled_films(spark, empty_dir):
    assert {
        row.status for row in selection.backward_elimination(spark, empty_dir).collect()
    } == {"constant"}
    assert {
        row[1:] for row in selection.standardize_features(spark, empty_dir).collect()
    } == {(None, 0.0, None, None)}


@pytest.mark.parametrize("job", JOBS[:3])
@pytest.mark.usefixtures("shared_features")
def test_job_matches_brute_force_with_distributed_scatter_matrix(
    spark, odd_dir, job, monkeypatch
):
    monkeypatch.setattr("reelcast.models.selection.MAX_COLLECTED_WIDTH", 0)
    monkeypatch.setattr(tiles, "SIDE", 32)
    assert_rows_equal(
        job(spark, odd_dir), getattr(expected, job.__name__)(odd_dir), rel=1e-6
    )


def test_selection_and_boosting_handle_over_8000_indicators(spark, tmp_path):
    def make_film(film_id: int) -> dict:
        """Build a film from one of 84 synthetic studios, each with its own 100 companies. Studio 0 earns far more."""
        studio = film_id % 84
        companies = [{"name": f"{studio:02} {company}"} for company in range(100)]
        revenue = int(np.exp(10 + 5 * (studio == 0) + rng.normal(0, 0.1)))
        return {
            "id": film_id,
            "production_companies": repr(companies),
            "revenue": revenue,
        }

    rng = np.random.default_rng(6)
    input_dir = made_up.write_tables(
        tmp_path,
        films_train=map(make_film, range(840)),
        films_test=map(make_film, range(84)),
    )
    pipeline = Study(spark, input_dir, options=QUICK)
    assert (
        pipeline.matrix.n_indicators == 8400
        and isinstance(pipeline.full_fit, WideFit)
        and len(pipeline.full_fit.slots) == 83
    )
    assert (
        "production_companies=00 0" in pipeline.dataset.feature_names
        and len(pipeline.dataset.feature_names) < 20
    )
    predictions = pipeline.train_one(DEPTHWISE).predict(
        pipeline.dataset.rows.where("split = 'test'"), "prediction"
    )
    highest, second_highest = predictions.orderBy("prediction", ascending=False).take(2)
    assert highest.id == 0 and highest.prediction > second_highest.prediction + 1


def test_estimates_match_mllib_at_full_rank(spark):
    x = np.random.default_rng(0).normal(size=(60, 4))
    y = x @ [1, 0.2, 0, 1]
    rows = [
        (Vectors.dense(row[:3]), label, Vectors.dense(*row[:3], label))
        for row, label in zip(x, y.tolist())
    ]
    df = spark.createDataFrame(rows, ["features", "label", "both"])
    summary = LinearRegression(solver="normal").fit(df).summary
    fit = LinearFit.of(pairwise_moments(df, "both"))
    estimates = [*map(fit.estimate, fit.slots), fit.intercept_estimate()]
    assert [estimate.t_value for estimate in estimates] == pytest.approx(
        summary.tValues
    )
    assert [estimate.p_value for estimate in estimates] == pytest.approx(
        summary.pValues
    )


def test_moments_of_sparse_flags_match_dense_columns(spark):
    rng = np.random.default_rng(1)
    dense = rng.normal([1e6, 0, 3], [1, 1e-9, 0], size=(50, 3))
    flags = rng.random((50, 4)) < [0.5, 0, 1, 0.1]
    rows = [
        (Vectors.dense(row), np.flatnonzero(row_flags).tolist())
        for row, row_flags in zip(dense, flags)
    ]
    actual = pairwise_moments_with_flags(
        spark.createDataFrame(rows, ["v", "flags"]).repartition(7), "v", "flags", 4
    )
    reference = compute_moments(*dense.T, *flags.T)
    scales = np.sqrt(np.where(reference.varies, reference.squares, 1))
    assert (actual.scatter - reference.scatter) / np.outer(
        scales, scales
    ) == pytest.approx(0, abs=1e-9)
    assert actual.mean == pytest.approx(reference.mean) and list(actual.varies) == list(
        reference.varies
    )


def test_merged_moments_match_full_dataset_moments():
    x = np.random.default_rng(2).normal(5, size=(3, 30))
    merged = merge_moments(
        compute_moments(*part) for part in np.split(x, [1, 12], axis=1)
    )
    reference = compute_moments(*x)
    for name, value in vars(reference).items():
        assert getattr(merged, name) == pytest.approx(value)


def test_screening_is_scale_invariant_and_keeps_first_collinear_feature():
    a, b, y = np.random.default_rng(3).normal(size=(3, 40))
    fit = LinearFit.of(
        compute_moments(a * 1e9, np.full(40, 0.1), b * 1e-9, a, a + 2 * b + 5, y)
    )
    assert screen_features(fit, 5) == [
        "kept",
        "constant",
        "kept",
        "dependent",
        "dependent",
    ]


def test_feature_count_is_limited_by_degrees_of_freedom():
    fit = LinearFit.of(compute_moments(*np.random.default_rng(4).normal(size=(9, 5))))
    assert (fit.slots, fit.residual_df, fit.estimate(0).p_value) == (
        [0, 1, 2, 3],
        0,
        None,
    )


def test_perfect_fit_has_no_p_values_and_eliminates_no_features():
    a, b = np.random.default_rng(5).normal(size=(2, 40))
    assert (
        eliminate_backward(LinearFit.of(compute_moments(a, b, 3 * a + 1)), 2).verdicts
        == [("selected", None, None)] * 2
    )


def test_elimination_drops_earlier_feature_on_ties_and_can_drop_all_features():
    a = [1, 0, 0, 1, 0, 0]
    b = [0, 1, 0, 0, 1, 0]
    y = [1, 1, 3, 5, 5, 2]
    results = eliminate_backward(LinearFit.of(compute_moments(a, b, y)), 2).verdicts
    assert [result[:2] for result in results] == [("eliminated", 1), ("eliminated", 2)]


@pytest.mark.parametrize("degrees", [1, 2, 7, 100, 3000])
@pytest.mark.parametrize("t_value", [0, 0.01, -1.7, 1.96, 6])
def test_tail_probability_matches_numerical_integration(t_value, degrees):
    assert two_sided_p(t_value, degrees) == pytest.approx(
        expected.two_sided_p_value(t_value, degrees), rel=1e-9, abs=0
    )


@pytest.mark.parametrize("degrees", [10**7, 10**8 - 1, 10**11])
def test_tail_probability_converges_to_normal_for_large_degrees_of_freedom(degrees):
    assert two_sided_p(1.959963985, degrees) == pytest.approx(0.05, rel=1e-6)
