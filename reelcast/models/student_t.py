"""Tail probabilities of Student's t distribution."""

import math
from itertools import count

# At or above this many degrees of freedom, the normal approximation is more accurate than log-gamma differences.
_NORMAL_APPROX_MIN_DOF = 100_000_000


def two_sided_p(t_value: float, dof: int) -> float:
    """Return the two-sided p-value of ``t_value`` with ``dof`` degrees of freedom."""
    if dof >= _NORMAL_APPROX_MIN_DOF:
        return math.erfc(abs(t_value) / math.sqrt(2))
    t_squared = t_value * t_value
    return _incomplete_beta(
        dof / 2, 0.5, dof / (dof + t_squared), t_squared / (dof + t_squared)
    )


def _incomplete_beta(a: float, b: float, x: float, one_minus_x: float) -> float:
    """Evaluate the regularized incomplete beta function at ``x`` using its continued fraction (DLMF 8.17.22)."""
    if x == 0:
        return 0.0
    if x * (b + 1) > one_minus_x * (a + 1):
        return 1 - _incomplete_beta(b, a, one_minus_x, x)

    fraction, lentz_c, lentz_d = 1.0, 1.0, 0.0
    for index in count(1):
        m = index // 2
        numerator = -(a + m) * (a + b + m) if index % 2 else m * (b - m)
        term = numerator * x / ((a + index - 1) * (a + index))
        lentz_c = 1 + term / lentz_c
        lentz_d = 1 / (1 + term * lentz_d)
        fraction *= lentz_c * lentz_d
        if index % 2 and not abs(lentz_c * lentz_d - 1) > 1e-14:
            break
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log(one_minus_x) - log_beta) / (
        a * fraction
    )
