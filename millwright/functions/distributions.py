"""Tail probabilities and quantiles for statistics already aggregated in Spark.

All are derived from the regularized incomplete beta and gamma functions, evaluated by continued fractions
(Abramowitz and Stegun 26.5.8, 6.5.29 and 6.5.31). The prefactors use Stirling's series to stay accurate with
billions of degrees of freedom.
"""

import math
from collections.abc import Callable
from functools import wraps
from itertools import count

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, signum, sqrt

from millwright.columns import ColumnLike, as_column
from millwright.functions.vectors import elementwise

SMALLEST_P_VALUE = 1e-12
_TINY = 1e-300


def _suppress_numpy_warnings(
    function: Callable[..., np.ndarray],
) -> Callable[..., np.ndarray]:
    """Suppress NumPy floating-point warnings so that NaN and infinite inputs propagate silently."""

    @wraps(function)
    def wrapper(*args) -> np.ndarray:
        with np.errstate(all="ignore"):
            return function(*args)

    return wrapper


def _log_gamma(x: np.ndarray) -> np.ndarray:
    return np.vectorize(
        lambda value: math.lgamma(value) if value > 0 else math.nan, otypes=[float]
    )(x)


def _stirling_error(x: np.ndarray) -> np.ndarray:
    direct = _log_gamma(x) - (x - 0.5) * np.log(x) + x - 0.5 * math.log(2 * math.pi)
    return np.where(
        x > 50, (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x, direct
    )


def _deviance(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    rel_diff = expected / observed - 1
    return observed * (
        rel_diff
        - np.where(rel_diff > -0.5, np.log1p(rel_diff), np.log(expected / observed))
    )


def _continued_fraction(b0: np.ndarray, term_fn: Callable[[int], tuple]) -> np.ndarray:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` by Lentz's method, where ``term_fn(i)`` returns ``(ai, bi)``."""
    value = c = np.where(b0 == 0, _TINY, b0)
    d = np.zeros_like(value)
    unconverged = np.ones(value.shape, bool)
    for i in count(1):
        a, b = term_fn(i)
        c, d = b + a / c, b + a * d
        c = np.where(c == 0, _TINY, c)
        d = 1 / np.where(d == 0, _TINY, d)
        value = np.where(unconverged, value * c * d, value)
        unconverged &= np.abs(c * d - 1) > 1e-15
        if not unconverged.any():
            return value


@_suppress_numpy_warnings
def incomplete_beta(a, b, part, rest) -> np.ndarray:
    """Compute ``I_x(a, b)`` at ``x = part / (part + rest)``. Passing both avoids precision loss in ``1 - x``."""
    a, b, part, rest = np.broadcast_arrays(
        *[np.asarray(v, float) for v in (a, b, part, rest)]
    )
    x, y = 1 / (1 + rest / part), 1 / (1 + part / rest)
    swap = x > (a + 1) / (a + b + 2)
    a, b, x, y = (
        np.where(swap, b, a),
        np.where(swap, a, b),
        np.where(swap, y, x),
        np.where(swap, x, y),
    )
    n = a + b

    def term(m: int) -> tuple:
        prev_odd = -(a + m - 1) * (n + m - 1) * x / ((a + 2 * m - 2) * (a + 2 * m - 1))
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (n + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return -prev_odd * even, 1 + even + odd

    exponent = (
        _stirling_error(n)
        - _stirling_error(a)
        - _stirling_error(b)
        - _deviance(a, n * x)
        - _deviance(b, n * y)
    )
    tail = (
        np.sqrt(b / (2 * np.pi * a * n))
        * np.exp(exponent)
        / _continued_fraction(1 - n * x / (a + 1), term)
    )
    return np.where(swap, 1 - tail, tail)


@_suppress_numpy_warnings
def upper_gamma(a, x) -> np.ndarray:
    """Compute ``Q(a, x)``, the probability that a gamma variable with shape ``a`` and scale 1 exceeds ``x``."""
    a, x = np.broadcast_arrays(np.asarray(a, float), np.asarray(x, float))
    prefactor = np.sqrt(a / (2 * np.pi)) * np.exp(-_stirling_error(a) - _deviance(a, x))
    use_series = x < a + 1
    small_x = np.where(use_series, x, 0)
    large_x = np.where(use_series, np.nan, x)
    series = term = 1 / a
    for i in count(1):
        term = term * small_x / (a + i)
        series = series + term
        if not (term > 1e-17 * series).any():
            break
    fraction = _continued_fraction(
        large_x + 1 - a, lambda i: (-i * (i - a), large_x + 2 * i + 1 - a)
    )
    return np.where(
        use_series,
        1 - prefactor * series,
        np.where(np.isposinf(x), 0, prefactor / fraction),
    )


def _invert_tail(
    tail_fn: Callable[[np.ndarray], np.ndarray], probability
) -> np.ndarray:
    """Find the positive ``x`` at which the decreasing ``tail_fn`` equals ``probability``, by bisection in log space."""
    is_nan = np.isnan(tail_fn(np.float64(1)) + probability)
    low = np.full(is_nan.shape, -700.0)
    high = np.full(is_nan.shape, 100.0)
    for _ in range(60):
        mid = (low + high) / 2
        below_root = tail_fn(np.exp(mid)) > probability
        low = np.where(below_root, mid, low)
        high = np.where(below_root, high, mid)
    return np.where(is_nan, np.nan, np.exp(high))


def t_tails(t, dof) -> np.ndarray:
    """Return the two-sided tail probability of Student's t distribution."""
    return incomplete_beta(np.divide(dof, 2), 0.5, dof, np.square(t))


def t_threshold(alpha, dof) -> np.ndarray:
    """Return the two-sided critical t value at significance level ``alpha``."""
    return _invert_tail(lambda t: t_tails(t, dof), alpha)


def _p_value(tail_fn: Callable[..., np.ndarray], *columns: ColumnLike) -> Column:
    def compute_p_value(*arrays: np.ndarray) -> np.ndarray:
        p = tail_fn(*arrays)
        return np.where(p < SMALLEST_P_VALUE, 0.0, p)

    return elementwise(compute_p_value, *columns)


def t_p_value(t: ColumnLike, dof: ColumnLike) -> Column:
    """Return the two-sided p-value of a t statistic. This module reports all p-values below 1e-12 as 0."""
    return _p_value(t_tails, t, dof)


def normal_p_value(z: ColumnLike) -> Column:
    """Return the two-sided p-value of a z-score."""
    return _p_value(lambda score: upper_gamma(0.5, score * score / 2), z)


def f_p_value(f: ColumnLike, dof_between: ColumnLike, dof_within: ColumnLike) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    return _p_value(
        lambda x, d1, d2: incomplete_beta(d2 / 2, d1 / 2, d2, d1 * x),
        f,
        dof_between,
        dof_within,
    )


def chi_square_p_value(statistic: ColumnLike, dof: ColumnLike) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 if ``dof`` is 0."""
    return _p_value(
        lambda x, k: np.where(k == 0, 1.0, upper_gamma(k / 2, x / 2)), statistic, dof
    )


def binomial_p_value(
    successes: ColumnLike, trials: ColumnLike, rate: ColumnLike
) -> Column:
    """Return the exact upper-tail binomial p-value, ``P(X >= successes)``."""

    def upper_tail(k: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
        return np.where(k <= 0, 1.0, incomplete_beta(k, n - k + 1, p, 1 - p))

    return _p_value(upper_tail, successes, trials, rate)


def t_critical(confidence: float, dof: ColumnLike) -> Column:
    """Return the critical t value for a two-sided interval at the given confidence level."""
    return elementwise(lambda dof_values: t_threshold(1 - confidence, dof_values), dof)


def gamma_quantile(probability: ColumnLike, shape: ColumnLike) -> Column:
    """Return the quantile of a gamma distribution with scale 1."""
    return elementwise(
        lambda p, a: _invert_tail(lambda x: upper_gamma(a, x), 1 - p),
        probability,
        shape,
    )


def normal_quantile(probability: ColumnLike) -> Column:
    """Return the quantile of the standard normal distribution."""
    centred = 2 * as_column(probability) - 1
    return signum(centred) * sqrt(2 * gamma_quantile(F.abs(centred), lit(0.5)))


def normal_cdf(z: ColumnLike) -> Column:
    """Evaluate the standard normal CDF at ``z``."""
    return elementwise(
        lambda score: 0.5
        + np.sign(score) * (1 - upper_gamma(0.5, score * score / 2)) / 2,
        z,
    )


def log_gamma(x: ColumnLike) -> Column:
    """Evaluate the log-gamma function for positive ``x``."""
    return elementwise(_log_gamma, x)
