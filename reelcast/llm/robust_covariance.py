"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame functions.

A group's estimate is the mean and covariance of the subset of its rows whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999): keep the rows nearest
to the current estimate, then refit. As in Olive's FCH estimator, there are two deterministic initializations,
the classical estimate and the median ball, and the result with the smaller determinant is selected.

Every covariance is regularized by adding the identity matrix (cf. Boudt et al., 2020). Features should therefore
be scaled to units of the smallest meaningful spread, and a feature that is constant in most rows is safe to use.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, log, row_number

from reelcast.llm.distributions import chi_squared_cdf, chi_squared_quantile
from reelcast.llm.steps import stored
from reelcast.operators.frames import union_by_name

# Rows are bucketed by squared distance, with this many bands per factor of e. Band sums can be partially
# aggregated before the shuffle, so each iteration takes one pass and no group is ever sorted or collected.
_BANDS_PER_E_FOLD = 16


def fit_robust_estimates(
    vectors: DataFrame,
    feature_cols: Sequence[str],
    support: float = 0.5,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit one estimate per ``group``, using the fraction ``support`` of its rows.

    Iterates until the log determinant decreases by less than ``tolerance``. It is bounded below by 0, which
    guarantees termination. Columns other than ``group``, ``n_rows`` and ``log_determinant`` are inputs to
    :func:`shrink_estimates` and :func:`squared_distance`.
    """
    n = len(feature_cols)
    # Consistency correction: the nearest rows of a normal sample underestimate its covariance by this factor.
    consistency = (
        support / chi_squared_cdf(chi_squared_quantile(support, n), n + 2)
        if support < 1
        else 1.0
    )
    active = stored(
        _initial_estimates(vectors, feature_cols).withColumn("key", col("group"))
    )
    converged = []
    while True:
        sums = _sum_nearest_moments(
            vectors.withColumnRenamed("group", "key").join(active, "key"),
            feature_cols,
            support,
        )
        estimates = _estimate_from_moments(
            sums, n, consistency, ["group", "start", "previous", "n_rows"]
        )
        updated = stored(estimates.withColumn("key", col("group")))
        converged.append(updated.where(f"previous - log_determinant < {tolerance}"))
        active = updated.where(f"previous - log_determinant >= {tolerance}").drop(
            "previous"
        )
        if active.isEmpty():
            break
    rank = row_number().over(
        Window.partitionBy("group").orderBy("log_determinant", "start")
    )
    return stored(
        union_by_name(converged)
        .withColumn("rank", rank)
        .where("rank = 1")
        .drop("rank", "key", "start", "previous")
    )


def shrink_estimates(
    estimates: DataFrame, parents: DataFrame, n: int, equal_weight_size: float
) -> DataFrame:
    """Shrink each ``n``-dimensional estimate towards that of its parent group, given by the ``wider`` column.

    The group and parent weights are proportional to the squares of ``n_rows`` and ``equal_weight_size``, respectively.
    """
    names = _location_and_scatter_columns(n)
    joined = estimates.join(
        parents.selectExpr("group AS wider", f"struct({', '.join(names)}) AS theirs"),
        "wider",
    )
    weight = f"n_rows * n_rows / (n_rows * n_rows + {equal_weight_size**2}D)"
    shrinkage_exprs = (
        f"theirs.{name} + {weight} * ({name} - theirs.{name}) AS {name}"
        for name in names
    )
    return _with_inverse_cholesky(
        joined.selectExpr("group", *shrinkage_exprs), n, ["group"]
    )


def squared_distance(feature_cols: Sequence[str]) -> Column:
    """Compute the squared Mahalanobis distance. The DataFrame must have both the feature and estimate columns."""
    centered = [f"({name} - mean_{i})" for i, name in enumerate(feature_cols)]
    whitened = (
        " + ".join(f"white_{i}_{j} * {centered[j]}" for j in range(i + 1))
        for i in range(len(centered))
    )
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def _lower_triangle(n: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(n) for j in range(i + 1)]


def _location_and_scatter_columns(n: int) -> list[str]:
    return [
        *(f"mean_{i}" for i in range(n)),
        *(f"scatter_{i}_{j}" for i, j in _lower_triangle(n)),
    ]


def _moment_terms(feature_cols: Sequence[str]) -> dict[str, str]:
    """Return the SQL expressions whose sums give the mean and covariance, keyed by output column."""
    linear = {f"sum_{i}": name for i, name in enumerate(feature_cols)}
    products = {
        f"sum_{i}_{j}": f"{feature_cols[i]} * {feature_cols[j]}"
        for i, j in _lower_triangle(len(feature_cols))
    }
    return {"n": "1D"} | linear | products


def _initial_estimates(vectors: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    n = len(feature_cols)
    sums = [
        F.expr(f"sum({term}) AS {name}")
        for name, term in _moment_terms(feature_cols).items()
    ]
    medians = [
        F.expr(f"approx_percentile(rint(8 * {name}) / 8, 0.5, 1000) AS {name}")
        for name in feature_cols
    ]
    summary = stored(vectors.groupBy("group").agg(*sums, *medians))
    classical = _estimate_from_moments(
        summary.withColumn("start", lit("classical")), n, 1.0, ["group", "start"]
    )
    median_ball = summary.selectExpr(
        "group",
        "'median' AS start",
        *(f"{name} AS mean_{i}" for i, name in enumerate(feature_cols)),
        *(f"{float(i == j)}D AS white_{i}_{j}" for i, j in _lower_triangle(n)),
    )
    return (
        classical.select(median_ball.columns)
        .union(median_ball)
        .withColumn("log_determinant", lit(math.inf))
    )


def _sum_nearest_moments(
    joined: DataFrame, feature_cols: Sequence[str], support: float
) -> DataFrame:
    """Sum the moments of the rows nearest to each estimate. The band at the cutoff gets a fractional weight."""
    moments = _moment_terms(feature_cols)
    estimate_keys = ["group", "start", "previous"]
    band = floor(_BANDS_PER_E_FOLD * log(squared_distance(feature_cols) + 0.01)).alias(
        "band"
    )
    by_band = joined.withColumnRenamed("log_determinant", "previous").groupBy(
        *estimate_keys, band
    )
    band_sums = by_band.agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items())
    )
    window = Window.partitionBy(estimate_keys)
    rows_needed = (
        support * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("band"))
        + col("n")
    )
    return (
        band_sums.withColumn(
            "share", least(greatest(rows_needed / col("n"), lit(0.0)), lit(1.0))
        )
        .groupBy(estimate_keys)
        .agg(
            F.sum("n").alias("n_rows"),
            *(F.expr(f"sum(share * {name}) AS {name}") for name in moments),
        )
    )


def _estimate_from_moments(
    sums: DataFrame, n: int, consistency: float, passthrough_cols: Sequence[str]
) -> DataFrame:
    means = sums.selectExpr("*", *(f"sum_{i} / n AS mean_{i}" for i in range(n)))
    scatter = (
        f"{consistency}D * (sum_{i}_{j} / n - mean_{i} * mean_{j}) + {int(i == j)} AS scatter_{i}_{j}"
        for i, j in _lower_triangle(n)
    )
    return _with_inverse_cholesky(means.selectExpr("*", *scatter), n, passthrough_cols)


def _with_inverse_cholesky(
    df: DataFrame, n: int, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return the mean, scatter matrix, whitening matrix and log determinant.

    The whitening matrix ``white`` is the inverse of the scatter matrix's Cholesky factor ``root``.
    """
    for j in range(n):
        residuals = {
            i: f"(scatter_{i}_{j}"
            + "".join(f" - root_{i}_{k} * root_{j}_{k}" for k in range(j))
            + ")"
            for i in range(j, n)
        }
        df = df.selectExpr(
            "*",
            *(
                f"{expr} / sqrt({residuals[j]}) AS root_{i}_{j}"
                for i, expr in residuals.items()
            ),
        )
    for i in range(n):
        solved_terms = [
            "".join(f" - root_{i}_{k} * white_{k}_{j}" for k in range(j, i))
            for j in range(i + 1)
        ]
        df = df.selectExpr(
            "*",
            *(
                f"({int(i == j)}{terms}) / root_{i}_{i} AS white_{i}_{j}"
                for j, terms in enumerate(solved_terms)
            ),
        )
    return df.selectExpr(
        *passthrough_cols,
        *_location_and_scatter_columns(n),
        *(f"white_{i}_{j}" for i, j in _lower_triangle(n)),
        " + ".join(f"2 * ln(root_{i}_{i})" for i in range(n)) + " AS log_determinant",
    )
