"""Chi-square tail probability (the regularized upper incomplete gamma function).

A small numeric helper evaluated once per tested feature; it keeps tiny
p-values accurate by computing the upper tail directly instead of ``1 - cdf``.
"""

from __future__ import annotations

import math

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 10_000_000


def _factor(a: float, x: float) -> float:
    """x**a * exp(-x) / gamma(a), accurate for large a too.

    For large a the logarithm is split into a part that depends on how far x is
    from a and Stirling's series, so no two huge terms cancel.
    """
    if a < 100:
        return math.exp(a * math.log(x) - x - math.lgamma(a))
    away = (x - a) / a
    stirling = 1 / (12 * a) - 1 / (360 * a**3)
    return math.sqrt(a / (2 * math.pi)) * math.exp(a * (math.log1p(away) - away) - stirling)


def _lower_series(a: float, x: float) -> float:
    """Regularized lower gamma P(a, x) by its power series (x < a + 1)."""
    term = total = 1.0 / a
    for n in range(1, _MAX_ITER):
        term *= x / (a + n)
        total += term
        if abs(term) < abs(total) * _EPS:
            return total * _factor(a, x)
    raise ArithmeticError(f"no convergence for shape {a} at {x}")


def _upper_fraction(a: float, x: float) -> float:
    """Regularized upper gamma Q(a, x) by its continued fraction (x >= a + 1)."""
    b = x + 1.0 - a
    c, d = 1.0 / _TINY, 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = 1.0 / (an * d + b or _TINY)
        c = b + an / c or _TINY
        h *= d * c
        if abs(d * c - 1.0) < _EPS:
            return h * _factor(a, x)
    raise ArithmeticError(f"no convergence for shape {a} at {x}")


def chi2_sf(statistic: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution; 1 when ``dof`` is 0."""
    if dof <= 0 or statistic is None or statistic <= 0.0:
        return 1.0
    a = dof / 2.0
    x = statistic / 2.0
    if x < a + 1.0:
        return max(0.0, min(1.0, 1.0 - _lower_series(a, x)))
    return max(0.0, min(1.0, _upper_fraction(a, x)))
