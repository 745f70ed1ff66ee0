"""Null-safe arithmetic: a missing value is always null, never NaN, infinity or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expm1, greatest, lit, log1p, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < math.inf, value)


def finite_or(value: Column, default: float = 0.0) -> Column:
    """Cast to double, replacing null, NaN and infinite values with ``default``."""
    value = value.cast("double")
    return when(F.abs(value) < math.inf, value).otherwise(default)


def non_negative_or_zero(value: Column) -> Column:
    """Cast to double, replacing null, non-finite and negative values with 0."""
    return greatest(finite_or(value), lit(0.0))


def log_scale(amount: Column) -> Column:
    """Return ln(1 + amount), or null if the amount is negative."""
    return when(amount >= 0, log1p(amount))


def inverse_log_scale(log_amount: Column) -> Column:
    """Invert :func:`log_scale`."""
    return expm1(log_amount)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if it is undefined or not finite."""
    return finite_or(try_divide(numerator, denominator))


def weighted_rating(
    rating: Column, votes: Column, prior: float = 6.367, weight: float = 1000
) -> Column:
    """Return the Bayesian average: the rating shrunk toward ``prior`` by ``weight`` pseudo-votes."""
    return try_divide(rating * votes + prior * weight, votes + weight)


def inflation_adjusted(
    amount: Column, year: Column, rate: float = 0.018, base_year: int = 2018
) -> Column:
    """Adjust the amount to ``base_year`` prices, using simple rather than compound inflation."""
    return amount * (1 + rate * (base_year - year))
