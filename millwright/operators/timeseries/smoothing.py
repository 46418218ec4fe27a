"""Exponential smoothing with additive level, trend and seasonality.

Each function returns one row per series and forecast ``step``, with the fitted parameters, their sum of squared
one-step errors ``sse`` and the ``forecast``. Unspecified parameters are fitted per series within [0, 1].
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from millwright.operators.timeseries.series import map_series

_REFINEMENTS = 5


def _smooth(
    values: np.ndarray, lengths: np.ndarray, period: int, params: np.ndarray
) -> tuple:
    """Run the smoothing recursion, vectorized over series (columns of ``values``) and their candidate ``params``."""
    alpha, beta, gamma = np.moveaxis(params, -1, 0).copy()
    initial_level = values[:period].mean(0)
    level = initial_level[:, None] + np.zeros_like(alpha)
    trend = np.zeros_like(alpha)
    sse = np.zeros_like(alpha)
    season = (values[:period] - initial_level)[:, :, None] + np.zeros_like(alpha)
    for t in range(period, len(values)):
        active_mask = (t < lengths)[:, None]
        error = (values[t, :, None] - level - trend - season[t % period]) * active_mask
        correction = alpha * error
        level += trend * active_mask + correction
        trend += beta * correction
        season[t % period] += gamma * error
        sse += error * error
    return np.nan_to_num(sse, nan=np.inf, posinf=np.inf), level, trend, season


def _fit_and_forecast(
    series: DataFrame, horizon: int, period: int, fixed_params: tuple, grid: np.ndarray
) -> DataFrame:
    """Fit the unspecified parameters per series with a coarse-to-fine grid search, then forecast ``horizon`` steps."""
    coarse_grid = np.array(
        list(product(*[grid if value is None else [value] for value in fixed_params]))
    )
    offsets = np.array(
        list(
            product(*[(0, -1, 1) if value is None else (0,) for value in fixed_params])
        )
    )

    def fit_batch(batch: list[np.ndarray]) -> list[list[tuple]]:
        lengths = np.array([len(y) for y in batch])
        series_indices = np.arange(len(batch))
        values = np.column_stack(
            [np.pad(y, (0, lengths.max() - len(y))) for y in batch]
        )
        candidates = np.broadcast_to(coarse_grid, (len(batch), *coarse_grid.shape))
        for refinement in range(1, _REFINEMENTS + 2):
            best = candidates[
                series_indices,
                _smooth(values, lengths, period, candidates)[0].argmin(1),
            ][:, None]
            candidates = np.clip(
                best + offsets * (grid[1] - grid[0]) / 2**refinement, 0, 1
            )
        sse, level, trend, season = (
            state[..., 0] for state in _smooth(values, lengths, period, best)
        )
        return [
            [
                (
                    step,
                    *best[i, 0],
                    sse[i],
                    level[i] + step * trend[i] + season[(n - 1 + step) % period, i],
                )
                for step in range(1, horizon + 1)
            ]
            for i, n in enumerate(lengths)
        ]

    schema = (
        "step int, alpha double, beta double, gamma double, sse double, forecast double"
    )
    return map_series(series.filter(size("y") >= period), fit_batch, schema)


def smooth_simple(
    series: DataFrame, horizon: int, alpha: float | None = None
) -> DataFrame:
    """Forecast with simple exponential smoothing, initializing the level to the first value."""
    return smooth_holt(series, horizon, alpha, beta=0.0)


def smooth_holt(
    series: DataFrame,
    horizon: int,
    alpha: float | None = None,
    beta: float | None = None,
) -> DataFrame:
    """Forecast with Holt's linear trend method, initializing the level to the first value and the trend to 0."""
    return _fit_and_forecast(
        series, horizon, 1, (alpha, beta, 0.0), np.linspace(0, 1, 11)
    ).drop("gamma")


def smooth_holt_winters(
    series: DataFrame,
    horizon: int,
    period: int,
    alpha: float | None = None,
    beta: float | None = None,
    gamma: float | None = None,
) -> DataFrame:
    """Forecast with additive Holt-Winters. The first season's mean and deviations initialize level and seasonality."""
    return _fit_and_forecast(
        series, horizon, period, (alpha, beta, gamma), np.linspace(0.1, 0.9, 5)
    )
