"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The covariance matrix is never materialized. Each task multiplies its centered vectors by a tall-skinny matrix as
``X'(XQ)``, and Spark sums the results. Memory and network traffic therefore scale linearly with the dimensionality
rather than quadratically, and do not grow with the row count.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    size,
    struct,
    when,
)

from reelcast.llm.arrays import lengths_to_offsets
from reelcast.llm.rows import column
from reelcast.llm.steps import as_step, stored
from reelcast.llm.subspace import leading_eigenpairs
from reelcast.models.batches import sum_batches

# Maximum elements per packed matrix of vectors. Packing lets later passes skip per-row deserialization.
_NUMBERS_PER_MATRIX = 2**15


@dataclass(frozen=True)
class WhiteningSettings:
    """Configuration for :func:`fit_whitening`.

    Attributes:
        components: maximum number of components to keep.
        guards: number of oversampling vectors in the block. Higher values trade more computation for fewer passes.
        tolerance: convergence threshold for the residual ``|Vq - eq|``, relative to the largest eigenvalue.
        least_share: directions below this fraction of the largest eigenvalue are treated as having zero variance.
        max_passes: maximum passes over the data. The fit fails rather than return unconverged components.
    """

    components: int = 8
    guards: int = 24
    tolerance: float = 1e-13
    least_share: float = 1e-11
    max_passes: int = 1000

    def __post_init__(self) -> None:
        if (
            min(self.components, self.guards) < 1
            or not 0 < self.tolerance < self.least_share < 1
        ):
            raise ValueError(
                "components and guards must be positive, and 0 < tolerance < least_share < 1"
            )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening transform. All covariances are population covariances (divided by ``count``).

    Attributes:
        components: unit eigenvectors as columns, sorted by descending ``variances``. Signs are chosen so that
            each one's largest-magnitude entry is positive.
        residuals: the residual norm ``|Vq - eq|`` of each component, computed over all rows.
        identity_error: maximum absolute difference between the whitened rows' covariance and the identity matrix.
    """

    count: int
    mean: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    residuals: np.ndarray
    n_passes: int
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def __call__(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.mean) @ self.components / np.sqrt(self.variances)

    def apply(self, table: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column, without a shuffle. Vectors that the fit would exclude yield null."""

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            whitened = self(
                vectors.flatten().to_numpy().reshape(is_valid.sum(), len(self.mean))
            )
            offsets = lengths_to_offsets(is_valid * len(self.variances)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        vector = column(vector_col).cast("array<double>")
        valid_vector = when(
            is_finite(vector) & (size(vector) == len(self.mean)), vector
        )
        # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
        return table.withColumn("whitened", whiten.asNondeterministic()(valid_vector))


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty with no null, NaN or infinite entries. Spark orders NaN above all numbers."""
    is_bounded = (array_min(vector) > float("-inf")) & (
        array_max(vector) < float("inf")
    )
    return coalesce(is_bounded & ~exists(vector, isnull), lit(False))


def fit_whitening(
    table: DataFrame,
    vector_col: str = "embedding",
    settings: WhiteningSettings = WhiteningSettings(),
) -> Whitening:
    """Fit a whitening transform on all rows of ``table``. Vectors are centered before multiplication.

    Null and empty vectors are excluded, as are those with a null, NaN or infinite entry. Any vector length is
    supported. If lengths differ, only vectors of the most common length are used, with ties going to the
    longest. Rows are not deduplicated, and no other column is read.

    Zero-variance directions are dropped, so an empty table or one with a single distinct vector yields no
    components. Repeated eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    vector = column(vector_col).cast("array<double>")
    vectors_df = table.select(vector.alias("vector")).where(is_finite(col("vector")))
    packed_df = stored(
        vectors_df.mapInArrow(
            _pack_vectors, "dimensions bigint, n_rows bigint, matrix binary"
        )
    )
    length_counts_df = packed_df.groupBy("dimensions").agg(
        F.sum("n_rows").alias("n_rows")
    )
    (most_common,) = length_counts_df.agg(F.max(struct("n_rows", "dimensions"))).first()
    if most_common is None:
        return Whitening(
            0, np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0
        )
    count, dimensions = most_common
    matrices_df = packed_df.where(col("dimensions") == dimensions).select("matrix")

    def average(partial_sum: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        def sum_batch(blobs: np.ndarray) -> np.ndarray:
            return sum(
                partial_sum(np.load(io.BytesIO(blob)).astype(np.float64))
                for blob in blobs
            )

        with as_step(table.sparkSession):
            return (
                sum_batches(
                    matrices_df, sum_batch, partial_sum(np.zeros((0, dimensions))).shape
                )
                / count
            )

    mean, total_variance = _compute_mean_and_variance(average)

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        return average(lambda rows: (centered := rows - mean).T @ (centered @ block))

    eigenvalues, basis, residuals, n_passes = leading_eigenpairs(
        multiply_by_covariance,
        dimensions,
        settings.components,
        settings.guards,
        settings.tolerance,
        settings.max_passes,
    )
    has_variance = eigenvalues > settings.least_share * eigenvalues[0]
    basis = basis * np.sign(
        basis[np.abs(basis).argmax(axis=0), range(len(eigenvalues))]
    )
    model = Whitening(
        count,
        mean,
        total_variance,
        eigenvalues[has_variance],
        basis[:, has_variance],
        residuals[has_variance],
        n_passes,
    )
    return replace(model, identity_error=_identity_error(model, average))


def _compute_mean_and_variance(
    average: Callable[..., np.ndarray],
) -> tuple[np.ndarray, float]:
    """Compute the mean and total variance in two passes. The second also corrects rounding error in the mean."""
    approx_mean = average(lambda rows: rows.sum(axis=0))
    correction, second_moment = average(
        lambda rows: np.array(
            [np.sum((rows - approx_mean) ** power, axis=0) for power in (1, 2)]
        )
    )
    return approx_mean + correction, float(np.sum(second_moment - correction**2))


def _identity_error(model: Whitening, average: Callable[..., np.ndarray]) -> float:
    def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
        augmented = np.insert(model(rows), 0, 1.0, axis=1)
        return augmented.T @ augmented

    moments = average(compute_gram_matrix)
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack equal-length vectors into serialized matrices, downcasting to float32 when lossless."""
    for (vectors,) in (batch.columns for batch in batches):
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths).tolist():
            rows = (
                vectors.filter(lengths == length)
                .flatten()
                .to_numpy()
                .reshape(-1, length)
            )
            rows_per_matrix = max(_NUMBERS_PER_MATRIX // length, 1)
            for matrix in np.split(
                rows, range(rows_per_matrix, len(rows), rows_per_matrix)
            ):
                with np.errstate(over="ignore"):
                    matrix_f32 = matrix.astype(np.float32)
                np.save(
                    buffer := io.BytesIO(),
                    matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix,
                )
                yield pa.record_batch(
                    {
                        "dimensions": [length],
                        "n_rows": [len(matrix)],
                        "matrix": [buffer.getvalue()],
                    }
                )
