"""Counts, means and scatter matrices: the sufficient statistics for feature scaling and least squares."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    covar_pop,
    explode,
    lit,
    posexplode,
    size,
    struct,
)

from reelcast.concurrency import run_concurrently
from reelcast.models.batches import sum_batches
from reelcast.models.sparse_rows import Entries


@dataclass(frozen=True, eq=False)
class Moments:
    """Summary statistics of one or more numeric rows.

    ``scatter`` sums the products of deviations from the mean: a matrix over all pairs of columns, or
    only its diagonal.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant columns. Uses min and max, as rounding can give a constant column a tiny variance."""
        return self.low < self.high

    @property
    def squares(self) -> np.ndarray:
        """Each column's sum of squared deviations."""
        return np.where(
            self.varies,
            self.scatter.diagonal() if self.scatter.ndim == 2 else self.scatter,
            0.0,
        )

    @property
    def sample_std(self) -> np.ndarray:
        return np.sqrt(self.squares / max(self.count - 1, 1))

    def reordered(self, order: Sequence[int]) -> "Moments":
        """Return a copy with the columns in the given order."""
        scatter = self.scatter[np.ix_(*[order] * self.scatter.ndim)]
        return Moments(
            self.count, self.mean[order], scatter, self.low[order], self.high[order]
        )


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge the moments of disjoint sets of rows (Chan, Golub and LeVeque, 1979)."""
    partials = list(partials)
    if not partials:
        return None
    counts = np.array([partial.count for partial in partials])
    means = np.array([partial.mean for partial in partials])
    mean = counts @ means / counts.sum()
    deltas = means - mean
    between_scatter = (
        (deltas.T * counts) @ deltas
        if partials[0].scatter.ndim == 2
        else counts @ deltas**2
    )
    return Moments(
        int(counts.sum()),
        mean,
        between_scatter + sum(partial.scatter for partial in partials),
        np.min([partial.low for partial in partials], axis=0),
        np.max([partial.high for partial in partials], axis=0),
    )


def column_moments(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute pairwise moments of a few non-null double columns for a small number of groups, such as folds."""
    stats_df = frame.groupBy(*by).agg(
        F.count("*").alias("n"),
        array(*map(avg, columns)).alias("mean"),
        array(
            *[array(*[covar_pop(left, right) for right in columns]) for left in columns]
        ).alias("covariance"),
        array(*map(F.min, columns)).alias("low"),
        array(*map(F.max, columns)).alias("high"),
    )
    return {
        row[: len(by)]: Moments(
            row.n,
            np.array(row.mean),
            np.array(row.covariance) * row.n,
            np.array(row.low),
            np.array(row.high),
        )
        for row in stats_df.where(col("n") > 0).collect()
    }


def vector_moments(
    frame: DataFrame, vector_col: str, by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute element-wise moments of a vector column for a small number of groups."""
    summary = Summarizer.metrics("count", "mean", "variance", "min", "max").summary(
        col(vector_col)
    )
    # Group by a constant so that an empty DataFrame yields no groups; Summarizer fails on empty input.
    groups = frame.groupBy(lit(True), *by).agg(summary).collect()
    return {
        tuple(key): Moments(
            count,
            mean.toArray(),
            variance.toArray() * (count - 1),
            low.toArray(),
            high.toArray(),
        )
        for _, *key, (count, mean, variance, low, high) in groups
    }


def pairwise_moments(frame: DataFrame, vector_col: str) -> Moments | None:
    """Compute pairwise moments of the elements of a dense vector column. Return None for an empty DataFrame."""
    univariate = vector_moments(frame, vector_col).get(())
    if univariate is None:
        return None
    norms = np.sqrt(univariate.squares)
    scatter = np.outer(norms, norms)
    if univariate.varies.any():
        # MLlib treats a variance below 1e-12 as zero, so scale the elements to unit variance first.
        scale_factors = 1 / np.where(univariate.varies, univariate.sample_std, 1)
        scaled_df = ElementwiseProduct(
            scalingVec=scale_factors, inputCol=vector_col, outputCol="_scaled"
        ).transform(frame)
        scatter *= np.nan_to_num(
            Correlation.corr(scaled_df, "_scaled").first()[0].toArray()
        )
    return replace(univariate, scatter=scatter)


def means_by_flag(frame: DataFrame, vector_col: str, flags: str) -> DataFrame:
    """Compute, for each ``flag``, the ``count`` and ``mean`` vector of the rows where it is set.

    Flags are numerous and sparse. Each row lists its active flags in order, so the cost scales only with those.
    """
    by_flag = frame.select(vector_col, explode(flags).alias("flag")).groupBy("flag")
    return by_flag.agg(
        F.count("*").alias("count"), Summarizer.mean(col(vector_col)).alias("mean")
    )


def append_flag_moments(dense: Moments, flag_counts: np.ndarray) -> Moments:
    """Return per-column moments of a dense vector followed by 0/1 flags, given how many rows set each flag."""
    return Moments(
        dense.count,
        np.append(dense.mean, flag_counts / dense.count),
        np.append(
            dense.squares, flag_counts - flag_counts * (flag_counts / dense.count)
        ),
        np.append(dense.low, flag_counts == dense.count),
        np.append(dense.high, flag_counts > 0),
    )


def flag_cooccurrences(frame: DataFrame, flags: str) -> DataFrame:
    """Return ``(flag, other, count)`` for each pair of flags that co-occur in a row, with ``flag <= other``."""
    exploded_df = frame.select(flags, posexplode(flags).alias("position", "flag"))
    other_flag = explode(F.slice(flags, col("position") + 1, size(flags)))
    return (
        exploded_df.select("flag", other_flag.alias("other"))
        .groupBy("flag", "other")
        .count()
    )


def pairwise_moments_with_flags(
    frame: DataFrame, vector_col: str, flags: str, n_flags: int
) -> Moments | None:
    """Compute pairwise moments of a dense vector followed by flags. The flag-by-flag matrix must fit in memory."""
    dense, cooccurrences = run_concurrently(
        frame.sparkSession,
        lambda: vector_moments(frame, vector_col).get(()),
        flag_cooccurrences(frame, flags).toArrow,
    )
    if dense is None:
        return None
    dense_products, flag_products = np.vsplit(
        _deviation_products(frame, vector_col, flags, n_flags, dense), [len(dense.mean)]
    )
    cross_scatter = flag_products[:, :-1]
    flag_counts = flag_products[:, -1]
    flag_scatter = np.zeros((n_flags, n_flags))
    first, second, pair_counts = (column.to_numpy() for column in cooccurrences.columns)
    flag_scatter[first, second] = flag_scatter[second, first] = pair_counts
    flag_scatter -= np.outer(flag_counts, flag_counts / dense.count)
    return replace(
        append_flag_moments(dense, flag_counts),
        scatter=np.block(
            [[dense_products[:, :-1], cross_scatter.T], [cross_scatter, flag_scatter]]
        ),
    )


def _deviation_products(
    frame: DataFrame, vector_col: str, flags: str, n_flags: int, dense: Moments
) -> np.ndarray:
    """Sum, in one pass, the products of each centred element and each flag with all centred elements and with 1."""
    mean = dense.mean
    varies = dense.varies
    n_dense = len(dense.mean)

    def compute_batch_products(values: np.ndarray, flag_entries: Entries) -> np.ndarray:
        deviations = np.where(varies, values - mean, 0.0)
        factors = np.vstack([deviations.T, np.ones(len(values))])
        flag_products = [
            np.bincount(flag_entries.slots, factor[flag_entries.rows], n_flags)
            for factor in factors
        ]
        return np.vstack([(factors @ factors.T)[:-1], np.column_stack(flag_products)])

    flag_vector = struct(
        col(flags).alias("indices"), array_repeat(lit(1.0), size(flags)).alias("values")
    )
    input_df = frame.select(
        vector_to_array(vector_col).alias(vector_col), flag_vector.alias(flags)
    )
    return sum_batches(
        input_df, compute_batch_products, (n_dense + n_flags, n_dense + 1)
    )
