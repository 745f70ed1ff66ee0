"""Matrix-free solver for the leading eigenvectors of a covariance matrix, using only its products with vector blocks.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). Each product is a pass
over the data, so the goal is to minimize their number. A Chebyshev polynomial is bounded by 1 on the unwanted part
of the spectrum and grows faster than any other such polynomial above it. This separates eigenvalues that plain
power iteration would need hundreds of passes to resolve.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_MAX_DEGREE = 12
_CLEARANCE = 0.98

# Maximum amplification of the first requested component relative to the last, so the last is not lost to rounding.
_MAX_SPREAD = 1e8


class Eigenpairs(NamedTuple):
    """Unit column ``vectors``, ordered by descending ``values``. Each value is within its residual of an eigenvalue."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray
    n_products: int


def leading_eigenpairs(
    matmul: MatrixProduct,
    dimensions: int,
    n_components: int,
    n_guards: int,
    tolerance: float,
    max_products: int,
) -> Eigenpairs:
    """Compute the top ``n_components`` eigenpairs, with residuals at most ``tolerance`` times the largest eigenvalue.

    The block also includes ``n_guards`` guard vectors below the requested ones. They need not converge, but they
    widen the gap to the damped part of the spectrum.
    """
    block = np.random.default_rng(0).standard_normal(
        (dimensions, min(n_components + n_guards, dimensions))
    )
    lower_bound, n_products = math.inf, 0
    while n_products < max_products:
        values, vectors, products = _rayleigh_ritz(matmul, block)
        residuals = np.linalg.norm(products - vectors * values, axis=0)
        n_products = n_products + 1
        if residuals[:n_components].max() <= tolerance * values[0]:
            return Eigenpairs(
                values[:n_components],
                vectors[:, :n_components],
                residuals[:n_components],
                n_products,
            )

        # Embeddings often have a narrow spectrum far from 0, so estimate its lower bound. If the estimate is too
        # high, the directions below it are amplified into the block, and their Ritz values then correct it.
        lower_bound = max(min(lower_bound, values[-1] - np.median(residuals)), 0.0)
        # The damped interval ends at the smallest Ritz value, but stops short of a requested value tied with it.
        width = min(
            values[-1] - lower_bound,
            _CLEARANCE * (values[:n_components][-1] - lower_bound),
        )
        half_width = max(width / 2, tolerance * values[0])
        degree = _choose_filter_degree(
            (values[:n_components] - lower_bound) / half_width - 1,
            residuals[:n_components] / (tolerance * values[0]),
        )
        block = _apply_chebyshev_filter(
            matmul, vectors, products, lower_bound + half_width, half_width, degree
        )
        n_products = n_products + degree - 1
    raise ArithmeticError(
        f"the eigenvectors were not certified within {max_products} passes"
    )


def _rayleigh_ritz(
    matmul: MatrixProduct, block: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values and vectors for the span of ``block``, and the matrix's products with those vectors."""
    basis = np.linalg.qr(block).Q
    products = matmul(basis)
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _choose_filter_degree(
    scaled_values: np.ndarray, residual_ratios: np.ndarray
) -> int:
    """Choose a degree expected to shrink each residual by its ratio, with the damped interval scaled to [-1, 1]."""
    growth_rates = np.arccosh(np.maximum(scaled_values, 1 + 1e-9))
    required_degree = math.ceil(
        (np.log(4 * np.maximum(residual_ratios, 1)) / growth_rates).max()
    )
    max_stable_degree = math.log(_MAX_SPREAD) / max(
        growth_rates[0] - growth_rates[-1], 1e-9
    )
    return max(int(min(required_degree, max_stable_degree, _MAX_DEGREE)), 1)


def _apply_chebyshev_filter(
    matmul: MatrixProduct,
    vectors: np.ndarray,
    products: np.ndarray,
    centre: float,
    half_width: float,
    degree: int,
) -> np.ndarray:
    """Apply the three-term recurrence, rescaling columns at each step. ``products`` is the precomputed first product."""
    previous = vectors
    current = (products - centre * vectors) / half_width
    for _ in range(degree - 1):
        scale = np.maximum(np.linalg.norm(current, axis=0), 1)
        previous = previous / scale
        current = current / scale
        previous, current = (
            current,
            2 * (matmul(current) - centre * current) / half_width - previous,
        )
    return current
