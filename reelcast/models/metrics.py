"""Regression evaluation metrics."""

from collections.abc import Iterable, Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from reelcast.models.moments import Moments


class FoldErrors(NamedTuple):
    """A model's mean squared error on its training rows and on its held-out fold."""

    train_mse: float | None
    valid_mse: float | None


def regression_metrics(
    predictions: DataFrame, by: Sequence[str], prediction_col: str = "prediction"
) -> DataFrame:
    """Compute ``n_rows, label_variance, mse, rmse, r2`` per group of labelled rows. Undefined metrics are null."""
    label = col("label")
    variance = when(F.min(label) < F.max(label), var_pop(label)).otherwise(0.0)
    mse = avg((col(prediction_col) - label) ** 2)
    return (
        predictions.where(label.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            variance.alias("label_variance"),
            mse.alias("mse"),
        )
        .withColumns(
            {"rmse": sqrt("mse"), "r2": 1 - try_divide("mse", "label_variance")}
        )
    )


def r_squared(mse: float | None, moments: Moments | None) -> float | None:
    """Return R-squared for the last column of ``moments``, or None if it is constant or an input is missing."""
    if mse is None or moments is None or not moments.varies[-1]:
        return None
    return float(1 - mse * moments.count / moments.squares[-1])


def row_count(moments: Moments | None) -> int:
    return moments.count if moments else 0


def mean_ignoring_none(scores: Iterable[float | None]) -> float | None:
    """Return the unweighted mean of the non-None scores, or None if there are none."""
    valid_scores = [score for score in scores if score is not None]
    return fmean(valid_scores) if valid_scores else None
