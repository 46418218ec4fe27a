"""Time series diagnostics: seasonal decomposition, autocorrelation and unit root tests."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from millwright.functions.distributions import chi_square_p_value
from millwright.functions.nested import bind
from millwright.functions.vectors import array_sum, dot, rowwise, squared_distance
from millwright.operators.timeseries.series import (
    map_series,
    series_keys,
    explode_series,
)

# MacKinnon (2010): the 5% critical value of the ADF test with a constant, as a polynomial in 1 / N.
_ADF_CRITICAL_5_PERCENT = (-2.86154, -2.8903, -4.234, -40.04)


def decompose(series: DataFrame, period: int) -> DataFrame:
    """Decompose each series into a centred moving-average ``trend``, zero-sum ``seasonal`` part and ``residual``."""
    keys = series_keys(series)
    half_period = period // 2
    window = Window.partitionBy(*keys)
    outer_window, inner_window = (
        window.orderBy("t").rowsBetween(-n, n) for n in (half_period, (period - 1) // 2)
    )
    # For an even period, the two endpoints each get half weight.
    moving_avg = (
        F.sum("observed").over(outer_window) + F.sum("observed").over(inner_window)
    ) / (2 * period)
    detrended = col("observed") - col("trend")
    return (
        explode_series(series)
        .withColumn(
            "trend",
            when(count("*").over(outer_window) == 2 * half_period + 1, moving_avg),
        )
        .withColumn(
            "_phase", avg(detrended).over(Window.partitionBy(*keys, col("t") % period))
        )
        .withColumn(
            "seasonal",
            col("_phase") - avg(when(col("t") <= period, col("_phase"))).over(window),
        )
        .withColumn("residual", detrended - col("seasonal"))
        .drop("_phase")
    )


def _durbin_levinson(correlations: np.ndarray) -> np.ndarray:
    """Compute partial autocorrelations from autocorrelations at lags 1, 2, ..., with one series per row."""
    partial = np.empty_like(correlations)
    coefs = correlations[:, :0]
    for k in range(correlations.shape[1]):
        prev_acf = correlations[:, :k]
        partial[:, k] = (correlations[:, k] - (coefs * prev_acf[:, ::-1]).sum(1)) / (
            1 - (coefs * prev_acf).sum(1)
        )
        coefs = np.column_stack(
            [coefs - partial[:, [k]] * coefs[:, ::-1], partial[:, k]]
        )
    return partial


def correlogram(series: DataFrame, lags: int) -> DataFrame:
    """Return ``acf``, ``pacf``, ``ljung_box``, its ``p_value`` and ``durbin_watson`` per series and ``lag``.

    Constant series are skipped.
    """
    z = col("_z")
    n = size("_z")

    def slice_at_lag(lag):
        return F.slice(z, 1, n - lag), F.slice(z, lag + 1, n - lag)

    centred = bind(
        array_sum("y") / size("y"),
        lambda mean: transform("y", lambda value: value - mean),
    )
    lag_range = sequence(lit(1), lit(lags))
    correlations = bind(
        dot(z, z),
        lambda sum_sq: transform(
            lag_range, lambda k: try_divide(dot(*slice_at_lag(k)), sum_sq)
        ),
    )
    weighted_squares = transform(
        F.slice("_acf", 1, col("lag")), lambda r, i: r * r / (col("_n") - i - 1)
    )
    return (
        series.filter((size("y") > lags) & (array_min("y") < array_max("y")))
        .withColumn("_z", centred)
        .withColumns({"_acf": correlations, "_n": n.cast("double")})
        .withColumn(
            "durbin_watson", try_divide(squared_distance(*slice_at_lag(1)), dot(z, z))
        )
        .select(
            "*",
            posexplode(rowwise(_durbin_levinson, "_acf", "array<double>")).alias(
                "_index", "pacf"
            ),
        )
        .withColumns({"lag": col("_index") + 1, "acf": get("_acf", col("_index"))})
        .withColumn(
            "ljung_box", col("_n") * (col("_n") + 2) * array_sum(weighted_squares)
        )
        .withColumn("p_value", chi_square_p_value("ljung_box", "lag"))
        .select(
            *series_keys(series),
            "lag",
            "acf",
            "pacf",
            "ljung_box",
            "p_value",
            "durbin_watson"
        )
    )


def acf(series: DataFrame, lags: int) -> DataFrame:
    """Compute the autocorrelation of each series by ``lag``."""
    return correlogram(series, lags).select(*series_keys(series), "lag", "acf")


def pacf(series: DataFrame, lags: int) -> DataFrame:
    """Compute the partial autocorrelation of each series by ``lag``, using the Yule-Walker equations."""
    return correlogram(series, lags).select(*series_keys(series), "lag", "pacf")


def residual_tests(series: DataFrame, lags: int) -> DataFrame:
    """Test each series for white noise with the Ljung-Box test up to each ``lag`` and the Durbin-Watson statistic."""
    return correlogram(series, lags).drop("acf", "pacf")


def _adf_triangular_factor(x: np.ndarray, lags: int) -> np.ndarray | None:
    """Return R from the QR decomposition of [1, lagged x, lagged diffs, diff]; None for a singular or perfect fit."""
    diffs = np.diff(x)
    num_obs = len(diffs) - lags
    lagged_diffs = [diffs[lags - k : len(diffs) - k] for k in range(1, lags + 1)]
    matrix = np.column_stack(
        [np.ones(num_obs), x[lags:-1], *lagged_diffs, diffs[lags:]]
    )
    if num_obs < matrix.shape[1]:
        return None
    r = np.linalg.qr(matrix, mode="r")
    return (
        r
        if (np.abs(np.diag(r)) > 1e-10 * np.linalg.norm(matrix, axis=0)).all()
        else None
    )


def _dickey_fuller(x: np.ndarray, max_lag: int | None) -> tuple:
    lag_limit = min(
        math.ceil(12 * (len(x) / 100) ** 0.25) if max_lag is None else max_lag,
        len(x) // 2 - 2,
    )
    full_r = _adf_triangular_factor(x, lag_limit) if lag_limit >= 0 else None
    if full_r is None:
        return None, None, None
    # The candidate models are nested, so one factorization gives the SSE of all of them.
    sse = np.cumsum(full_r[::-1, -1] ** 2)[::-1][2:]
    lags = int(
        np.argmin((len(x) - 1 - lag_limit) * np.log(sse) + 2 * np.arange(lag_limit + 1))
    )
    r = _adf_triangular_factor(x, lags)
    num_obs = len(x) - 1 - lags
    if r is None:
        return None, None, None
    level_row = np.linalg.inv(r[:-1, :-1])[1]
    statistic = (
        level_row
        @ r[:-1, -1]
        * math.sqrt(num_obs - lags - 2)
        / (abs(r[-1, -1]) * np.linalg.norm(level_row))
    )
    critical_value = sum(
        c / num_obs**power for power, c in enumerate(_ADF_CRITICAL_5_PERCENT)
    )
    return lags, statistic, bool(statistic < critical_value)


def adf_test(
    series: DataFrame, differences: Sequence[int] = (0,), max_lag: int | None = None
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series differenced ``d`` times.

    ``used_lag`` is selected by AIC, and ``stationary`` compares ``adf_stat`` with its 5% critical value. All three are
    null if a regression is singular or fits perfectly.
    """

    def fit_batch(batch: list[np.ndarray]) -> list[list[tuple]]:
        return [
            [(d, *_dickey_fuller(np.diff(y, d), max_lag)) for d in differences]
            for y in batch
        ]

    return map_series(
        series, fit_batch, "d int, used_lag int, adf_stat double, stationary boolean"
    )
