"""Seasonal ARIMA fitted by conditional least squares, with no constant and with pre-sample values and errors set to 0.

Fitting is vectorized over a batch, with one matrix column per fit. Shorter series are left-padded with zeros, which
under this convention does not affect the result. A failed fit returns nulls instead of failing the job.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, forall, row_number, when

from millwright.operators.timeseries.series import map_series, series_keys

_MAX_ITERATIONS = 60
_MAX_RESTARTS = 25
_MIN_IMPROVEMENT = 1e-5
# A fit has converged once no single coefficient, perturbed by the probe step, reduces the SSE by this fraction.
_PROBE_STEP = 0.01
_MIN_PROBE_IMPROVEMENT = 0.005
# Moving-average terms that amplify a past error more than this fit rounding noise rather than the series.
_MAX_IMPULSE_RESPONSE = 1e3


def _apply_lag_polynomial(
    x: np.ndarray, coefs: np.ndarray, lag_step: int
) -> np.ndarray:
    """Apply ``1 + c1 B^s + c2 B^2s + ...`` along the first axis; B is the backshift operator and s is ``lag_step``."""
    result = x.copy()
    for k, coef in enumerate(coefs, start=1):
        result[k * lag_step :] += coef * x[: -k * lag_step]
    return result


def _apply_inverse_lag_polynomial(
    x: np.ndarray, coefs: np.ndarray, lag_step: int
) -> np.ndarray:
    """Invert ``_apply_lag_polynomial``."""
    result = x.copy()
    for t in range(lag_step, len(x) if len(coefs) else 0):
        for k, coef in enumerate(coefs[: t // lag_step], start=1):
            result[t] -= coef * result[t - k * lag_step]
    return result


@dataclass(frozen=True)
class _ArmaModel:
    """The AR, MA, seasonal AR and seasonal MA orders. Coefficients are rows in that order, with one column per fit."""

    sizes: tuple[int, int, int, int]
    period: int

    def split(self, coefs: np.ndarray) -> list[np.ndarray]:
        return np.split(coefs, np.cumsum(self.sizes)[:-1])

    def errors(self, w: np.ndarray, coefs: np.ndarray) -> np.ndarray:
        """Return the one-step-ahead errors of the differenced series ``w``."""
        ar, ma, seasonal_ar, seasonal_ma = self.split(coefs)
        ar_residuals = _apply_lag_polynomial(
            _apply_lag_polynomial(w, -ar, 1), -seasonal_ar, self.period
        )
        return _apply_inverse_lag_polynomial(
            _apply_inverse_lag_polynomial(ar_residuals, ma, 1), seasonal_ma, self.period
        )

    def sse(self, w: np.ndarray, coefs: np.ndarray) -> np.ndarray:
        return np.nan_to_num(
            np.square(self.errors(w, coefs)).sum(0), nan=np.inf, posinf=np.inf
        )

    def echo(self, length: int, coefs: np.ndarray) -> np.ndarray:
        """Return the maximum absolute impulse response of the inverse moving-average filter."""
        _, ma, _, seasonal_ma = self.split(coefs)
        impulse = np.eye(length, 1) * np.ones(coefs.shape[1])
        return np.abs(
            _apply_inverse_lag_polynomial(
                _apply_inverse_lag_polynomial(impulse, ma, 1), seasonal_ma, self.period
            )
        ).max(0)

    def step(
        self, w: np.ndarray, coefs: np.ndarray, free: np.ndarray, damping: np.ndarray
    ) -> np.ndarray:
        """Compute the damped Gauss-Newton update for the ``free`` coefficients."""
        ar, ma, seasonal_ar, seasonal_ma = self.split(coefs)
        filtered = _apply_inverse_lag_polynomial(
            _apply_inverse_lag_polynomial(w, ma, 1), seasonal_ma, self.period
        )
        ar_input = _apply_lag_polynomial(filtered, -seasonal_ar, self.period)
        errors = _apply_lag_polynomial(ar_input, -ar, 1)
        # Each partial derivative of the errors is a lagged copy of one base series per term type.
        bases = [
            (ar_input, 1),
            (_apply_inverse_lag_polynomial(errors, ma, 1), 1),
            (_apply_lag_polynomial(filtered, -ar, 1), self.period),
            (
                _apply_inverse_lag_polynomial(errors, seasonal_ma, self.period),
                self.period,
            ),
        ]
        lag_terms = [
            (base, k * lag_step)
            for (base, lag_step), n in zip(bases, self.sizes)
            for k in range(1, n + 1)
        ]
        jacobian = np.zeros((w.shape[1], len(coefs), len(w)))
        for row, (base, lag) in enumerate(lag_terms):
            jacobian[:, row, lag:] = (base[:-lag] * free[row]).T
        hessian = (
            jacobian
            @ jacobian.transpose(0, 2, 1)
            * (1 + damping[:, None, None] * np.eye(len(coefs)))
        )
        hessian[~np.isfinite(hessian).all((1, 2))] = 0
        return (
            np.linalg.pinv(hessian, hermitian=True) @ (jacobian @ errors.T[:, :, None])
        )[:, :, 0].T * free

    def descend(self, w: np.ndarray, coefs: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Run Levenberg-Marquardt iterations until each fit stops improving."""
        coefs, sse = coefs.copy(), self.sse(w, coefs)
        damping = np.full(len(sse), 1e-2)
        active = np.arange(len(sse))
        for _ in range(_MAX_ITERATIONS):
            trial = coefs[:, active] + self.step(
                w[:, active], coefs[:, active], free[:, active], damping[active]
            )
            trial_sse = np.where(
                self.echo(len(w), trial) < _MAX_IMPULSE_RESPONSE,
                self.sse(w[:, active], trial),
                np.inf,
            )
            improvement = 1 - trial_sse / sse[active]
            improved = improvement > 0
            coefs[:, active[improved]], sse[active[improved]] = (
                trial[:, improved],
                trial_sse[improved],
            )
            damping[active] *= np.where(improved, 0.3, 6)
            active = active[
                np.where(
                    improved, improvement > _MIN_IMPROVEMENT, damping[active] < 1e5
                )
            ]
            if not len(active):
                break
        return coefs

    def fit(self, w: np.ndarray, free: np.ndarray) -> np.ndarray:
        """Estimate coefficients for each column of ``w``, starting from a pure AR fit. Failed fits return NaN."""
        coefs = np.zeros(free.shape)
        if not len(coefs):
            return coefs
        ar_mask = free & (np.arange(len(free)) < self.sizes[0])[:, None]
        coefs += self.step(w, coefs, ar_mask, np.zeros(w.shape[1]))
        perturbations = (
            _PROBE_STEP * np.vstack([np.eye(len(free)), -np.eye(len(free))])[:, :, None]
        )
        active = np.flatnonzero((free != ar_mask).any(0))
        # The optimizer can stall on a ridge, so restart from the best perturbation if it still improves the fit.
        for _ in range(_MAX_RESTARTS):
            if not len(active):
                break
            coefs[:, active] = self.descend(
                w[:, active], coefs[:, active], free[:, active]
            )
            trials = coefs[:, active] + perturbations * free[:, active]
            trial_sse = np.array([self.sse(w[:, active], trial) for trial in trials])
            unconverged = np.flatnonzero(
                trial_sse.min(0)
                < (1 - _MIN_PROBE_IMPROVEMENT)
                * self.sse(w[:, active], coefs[:, active])
            )
            active = active[unconverged]
            coefs[:, active] = trials[
                trial_sse.argmin(0)[unconverged], :, unconverged
            ].T
        coefs[:, active] = np.nan
        return coefs


def _build_lag_polynomial(coefs: Sequence[float], lag_step: int) -> np.ndarray:
    polynomial = np.zeros(len(coefs) * lag_step + 1)
    polynomial[::lag_step] = [1, *coefs]
    return polynomial


def _difference_batch(
    batch: list[np.ndarray], d: int, seasonal_d: int, period: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the differenced series as right-aligned columns, their lengths, and the differencing polynomial."""
    polynomial = reduce(
        np.convolve,
        [_build_lag_polynomial([-1], 1)] * d
        + [_build_lag_polynomial([-1], period)] * seasonal_d,
        np.ones(1),
    )
    diffs = [
        np.convolve(np.append(y, 0), polynomial)[len(polynomial) - 1 : len(y)]
        for y in batch
    ]
    lengths = np.array([len(w) for w in diffs])
    return (
        np.column_stack(
            [np.pad(w, (max(lengths.max(), 1) - len(w), 0)) for w in diffs]
        ),
        lengths,
        polynomial,
    )


def _extrapolate_series(
    history: np.ndarray, polynomial: np.ndarray, shocks: np.ndarray
) -> np.ndarray:
    """Return the next values of a series that satisfies ``polynomial(B) x = shocks``."""
    order = len(polynomial) - 1
    x = np.concatenate([np.zeros(order), history, shocks])
    for t in range(len(x) - len(shocks), len(x)):
        x[t] -= polynomial[:0:-1] @ x[t - order : t]
    return x[len(x) - len(shocks) :]


def arima_forecast(
    series: DataFrame,
    horizon: int,
    order: tuple[int, int, int],
    seasonal_order: tuple[int, int, int, int] = (0, 0, 0, 1),
    level: float = 0.95,
    min_length: int = 0,
) -> DataFrame:
    """Return ``forecast``, normal prediction limits ``lo``/``hi``, ``coefs`` and ``sigma2`` per series and ``step``.

    ``order`` is (p, d, q) and ``seasonal_order`` is (P, D, Q, period). ``coefs`` lists the AR, MA, seasonal AR and
    seasonal MA terms. Results are null if a series is shorter than ``min_length`` or the terms do not reduce its
    residual variance.
    """
    p, d, q = order
    seasonal_p, seasonal_d, seasonal_q, period = seasonal_order
    model = _ArmaModel((p, q, seasonal_p, seasonal_q), period)
    z = NormalDist().inv_cdf((1 + level) / 2)

    def predict(
        y: np.ndarray,
        w: np.ndarray,
        errors: np.ndarray,
        coefs: np.ndarray,
        m: int,
        diff_poly: np.ndarray,
    ):
        sigma2 = errors @ errors / m
        if (
            len(y) < min_length
            or not np.isfinite(sigma2)
            or (len(coefs) and sigma2 >= w @ w / m * (1 - 1e-12))
        ):
            return [
                (step, None, None, None, None, None) for step in range(1, horizon + 1)
            ]
        ar, ma, seasonal_ar, seasonal_ma = model.split(coefs)
        ar_poly = np.convolve(
            _build_lag_polynomial(-ar, 1), _build_lag_polynomial(-seasonal_ar, period)
        )
        ma_poly = np.pad(
            np.convolve(
                _build_lag_polynomial(ma, 1), _build_lag_polynomial(seasonal_ma, period)
            ),
            (0, horizon),
        )
        shocks = np.convolve(errors, ma_poly)[len(errors) :][:horizon]
        forecast = _extrapolate_series(
            y, diff_poly, _extrapolate_series(w, ar_poly, shocks)
        )
        impulse_response = _extrapolate_series(
            np.zeros(0), np.convolve(ar_poly, diff_poly), ma_poly[:horizon]
        )
        margins = z * np.sqrt(sigma2 * np.cumsum(impulse_response**2))
        return [
            (i + 1, f, f - r, f + r, coefs.tolist(), sigma2)
            for i, (f, r) in enumerate(zip(forecast, margins))
        ]

    def fit_batch(batch: list[np.ndarray]) -> list[list[tuple]]:
        w, lengths, diff_poly = _difference_batch(batch, d, seasonal_d, period)
        coefs = model.fit(w, np.ones((sum(model.sizes), len(batch)), bool))
        errors = model.errors(w, coefs)
        return [
            predict(y, w[:, i], errors[:, i], coefs[:, i], lengths[i], diff_poly)
            for i, y in enumerate(batch)
        ]

    return map_series(
        series,
        fit_batch,
        "step int, forecast double, lo double, hi double, coefs array<double>, sigma2 double",
    )


def arima_residuals(
    series: DataFrame,
    order: Sequence[int],
    seasonal_order: Sequence[int] = (0, 0, 0, 1),
) -> DataFrame:
    """Return one row of residuals and fitted coefficients per series that is not all zero after differencing.

    The ``actual`` and ``residuals`` arrays start after the ``skipped`` values lost to differencing. If a fit fails,
    every array except ``actual`` is null.
    """
    p, d, q = order
    seasonal_p, seasonal_d, seasonal_q, period = seasonal_order
    model = _ArmaModel((p, q, seasonal_p, seasonal_q), period)

    def build_rows(
        y: np.ndarray, w: np.ndarray, errors: np.ndarray, coefs: np.ndarray, m: int
    ) -> list[tuple]:
        if np.abs(w).max() <= 1e-12 * np.abs(y).max(initial=0) < np.inf:
            return []
        fitted = [
            part.tolist() if np.isfinite(errors).all() else None
            for part in (errors[-m:], *model.split(coefs))
        ]
        return [(len(y) - m, y[-m:].tolist(), *fitted)]

    def fit_batch(batch: list[np.ndarray]) -> list[list[tuple]]:
        w, lengths, _ = _difference_batch(batch, d, seasonal_d, period)
        coefs = model.fit(w, np.ones((sum(model.sizes), len(batch)), bool))
        return list(
            map(build_rows, batch, w.T, model.errors(w, coefs).T, coefs.T, lengths)
        )

    array_cols = ("actual", "residuals", "ar", "ma", "seasonal_ar", "seasonal_ma")
    return map_series(
        series,
        fit_batch,
        "skipped int, " + ", ".join(f"{name} array<double>" for name in array_cols),
    )


def arima_select(
    series: DataFrame,
    orders: Sequence[tuple[int, ...]],
    d: int,
    seasonal_d: int = 0,
    period: int = 1,
) -> DataFrame:
    """Fit each order, (p, q) or (p, q, P, Q), to each series and rank the fits by AIC.

    Rows contain the order, the differenced length ``m``, the four coefficient arrays, ``sse``, ``aic`` and
    ``aic_rank``. Series that are all zero after differencing are skipped.
    """
    sizes = np.array([(*order, 0, 0)[:4] for order in orders])
    model = _ArmaModel(tuple(sizes.max(0)), period)
    free = np.array(
        [
            np.concatenate(
                [np.arange(max_n) < n for n, max_n in zip(size, model.sizes)]
            )
            for size in sizes
        ]
    ).T

    def build_row(size: np.ndarray, m: int, coefs: np.ndarray, sse: float) -> tuple:
        if not 0 < sse < np.inf:
            return (*size, m, *[None] * 6)
        coef_arrays = [part[:n].tolist() for part, n in zip(model.split(coefs), size)]
        return (*size, m, *coef_arrays, sse, m * np.log(sse / m) + 2 * (size.sum() + 1))

    def fit_batch(batch: list[np.ndarray]) -> list[list[tuple]]:
        w, lengths, _ = _difference_batch(batch, d, seasonal_d, period)
        is_nonzero = [
            np.abs(w[:, i]).max() > 1e-12 * np.abs(y).max(initial=0)
            for i, y in enumerate(batch)
        ]
        w = np.repeat(w, len(sizes), axis=1)
        coefs = model.fit(w, np.tile(free, len(batch)))
        sse = model.sse(w, coefs).reshape(len(batch), len(sizes))
        coefs = coefs.T.reshape(len(batch), len(sizes), len(free))
        return [
            [
                build_row(size, m, coefs[i, j], sse[i, j])
                for j, size in enumerate(sizes)
                if is_nonzero[i]
            ]
            for i, m in enumerate(lengths)
        ]

    coef_ddl = ", ".join(
        f"{name} array<double>" for name in ("ar", "ma", "seasonal_ar", "seasonal_ma")
    )
    fits = map_series(
        series,
        fit_batch,
        f"p int, q int, seasonal_p int, seasonal_q int, m int, {coef_ddl}, sse double, aic double",
    )
    rank_window = Window.partitionBy(*series_keys(series)).orderBy(
        asc_nulls_last("aic"), "p", "q", "seasonal_p", "seasonal_q"
    )
    return fits.withColumn(
        "aic_rank", when(col("aic").isNotNull(), row_number().over(rank_window))
    )


def autoregressive_forecast(
    series: DataFrame, horizon: int, p: int, d: int = 0
) -> DataFrame:
    """Forecast with ARIMA(p, d, 0), fitted by ordinary least squares on the differences that have all ``p`` lags.

    Uses the minimum-norm solution if the fit is not unique. Rows contain ``step`` and ``forecast``.
    """

    def predict(y: np.ndarray) -> list[tuple]:
        w, _, diff_poly = _difference_batch([y], d, 0, 1)
        windows = np.lib.stride_tricks.sliding_window_view(w[:, 0], p + 1)
        coefs = np.linalg.lstsq(windows[:, :-1], windows[:, -1])[0][::-1]
        diff_forecast = _extrapolate_series(
            w[:, 0], _build_lag_polynomial(-coefs, 1), np.zeros(horizon)
        )
        return list(
            enumerate(_extrapolate_series(y, diff_poly, diff_forecast), start=1)
        )

    valid_series = series.filter(
        (F.size("y") > p + d) & forall("y", lambda value: F.abs(value) < float("inf"))
    )
    return map_series(
        valid_series,
        lambda batch: [predict(y) for y in batch],
        "step int, forecast double",
    )
