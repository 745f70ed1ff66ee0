"""The chi-squared distribution, used to convert error rates into thresholds."""

import math
from itertools import count


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the CDF using the series expansion of the lower incomplete gamma function."""
    if value <= 0:
        return 0.0
    shape, half_value = dof / 2, value / 2
    term = total = math.exp(
        shape * math.log(half_value) - half_value - math.lgamma(shape + 1)
    )
    for step in count(1):
        term *= half_value / (shape + step)
        if total + term == total:
            return min(total, 1.0)
        total += term


def chi_squared_quantile(probability: float, dof: int) -> float:
    if not 0 < probability < 1:
        raise ValueError("the probability must lie strictly between 0 and 1")
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
