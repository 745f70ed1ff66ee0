import numpy as np
import pyarrow.parquet as pq
import pytest

from reelcast.llm import queries, whitening
from reelcast.llm.subspace import leading_eigenpairs
from reelcast.llm.whitening import WhiteningSettings, fit_whitening
from reelcast.operators.frames import small_frame
from tests.helpers import get_query_plan
from tests.llm import corpora

SPECTRA = {
    "nearly flat": np.linspace(1.2, 1, 200),
    "one towering": np.append(1e9, np.linspace(2, 1, 199)),
    "one far below": np.append(np.linspace(1.2, 1, 199), 0),
    "decaying": 0.7 ** np.arange(200),
    "tied at the cut": np.repeat([3.0, 2.0, 1.0], [5, 45, 150]),
    "of low rank": np.append([5, 4, 3], np.zeros(197)),
}


def embeddings(spark, vectors):
    return small_frame(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    ).repartition(3)


def reference_whitening(matrix, n_components):
    values, vectors = np.linalg.eigh(np.cov(matrix.T, bias=True))
    values = values[::-1][:n_components]
    vectors = vectors[:, ::-1][:, :n_components]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(n_components)])
    return (matrix - matrix.mean(axis=0)) @ vectors * signs / np.sqrt(values)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_converges_on_difficult_spectra_in_few_matrix_products(name):
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(200, 200))).Q
    spectrum, calls = SPECTRA[name], []
    covariance = rotation * spectrum @ rotation.T
    result = leading_eigenpairs(
        lambda block: calls.append(1) or covariance @ block, 200, 8, 24, 1e-13, 1000
    )
    assert result.values == pytest.approx(spectrum[:8], abs=1e-12 * spectrum[0])
    assert (
        np.linalg.norm(
            covariance @ result.vectors - result.vectors * result.values, axis=0
        ).max()
        < 2e-13 * spectrum[0]
    )
    assert result.vectors.T @ result.vectors == pytest.approx(np.eye(8), abs=1e-13)
    # Plain power iteration would need about 1,400 matrix products for the nearly flat spectrum.
    assert result.n_products == len(calls) < 160


def test_eigensolver_raises_when_not_converged():
    with pytest.raises(ArithmeticError, match="not certified"):
        leading_eigenpairs(
            lambda block: SPECTRA["nearly flat"][:, None] * block, 200, 8, 24, 1e-13, 5
        )


def test_whitening_job_matches_full_eigendecomposition(spark, sample_dir):
    input_table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    result_df = queries.embedding_whitening(spark, sample_dir)
    actual = np.array([row.whitened for row in result_df.orderBy("vec_id").collect()])
    assert actual == pytest.approx(
        reference_whitening(np.array(input_table["embedding"].to_pylist()), 8), abs=1e-9
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_whitening_skips_invalid_vectors_and_is_stable_under_large_offset(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "_NUMBERS_PER_MATRIX", 20)
    valid = np.random.default_rng(2).integers(-50, 50, (40, 4)) * [1, 0.5, 0.25, 0]
    valid = np.vstack([valid, [valid[0]] * 20])
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [1.0] * 100_000,
        *([1.0, 2.0, 3.0, last] for last in (None, np.nan, np.inf, -np.inf)),
    ]
    df = corpora.with_conflicting_columns(
        embeddings(spark, [*(valid + 1e9).tolist(), *invalid]), "vector", "whitened"
    )
    model = fit_whitening(df)
    rows = model.apply(df).orderBy("vec_id").collect()
    assert (model.count, model.total_variance) == pytest.approx(
        (60, valid.var(axis=0).sum())
    )
    assert model.explained.sum() == pytest.approx(1) and model.identity_error < 1e-10
    assert np.array([row.whitened for row in rows[:60]]) == pytest.approx(
        reference_whitening(valid, 3), abs=1e-6
    )
    assert [row.whitened for row in rows[60:]] == [None] * len(invalid)
    corpora.assert_conflicting_columns_preserved(rows)


def test_equal_variances_yield_orthonormal_basis(spark):
    unit_vectors_df = embeddings(spark, np.vstack([np.eye(5), -np.eye(5)]).tolist())
    model = fit_whitening(unit_vectors_df, settings=WhiteningSettings(components=3))
    assert model.explained == pytest.approx([0.2] * 3) and model.identity_error < 1e-12


@pytest.mark.parametrize(
    ("vectors", "whitened"), [([], []), ([None], [None]), ([[0.1, 0.7]] * 7, [[]] * 7)]
)
def test_zero_variance_yields_no_components(spark, vectors, whitened):
    df = embeddings(spark, vectors)
    assert [row.whitened for row in fit_whitening(df).apply(df).collect()] == whitened
