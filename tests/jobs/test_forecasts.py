"""Test the forecasting jobs against reference implementations that loop over each series."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from millwright.plans import forecasts, landing
from millwright.plans.inputs_sql import DAILY_METER_SERIES
from tests.brute_force import arma_residuals, gamma_tail, ward_clusters, add_intercept
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def series(db):
    """Return a function that maps each meter with at least `min_days` days of data to its daily series."""
    readings = (
        db.sql(f"FROM {DAILY_METER_SERIES} ORDER BY t").df().set_index("reading_date")
    )
    return lambda min_days: {
        meter: y for meter, y in readings.groupby("meter_id").y if len(y) >= min_days
    }


def test_series_autocorrelation(run, series):
    expected = []
    for meter, y in series(22).items():
        z = (y - y.mean()).to_numpy()
        n = len(y)
        for k in range(1, 11) if y.nunique() > 1 else ():
            acf = np.array([z[j:] @ z[: n - j] for j in range(k + 1)]) / (z @ z)
            pacf = np.linalg.solve(
                acf[np.abs(np.subtract.outer(range(k), range(k)))], acf[1:]
            )[-1]
            q = n * (n + 2) * sum(acf[j] ** 2 / (n - j) for j in range(1, k + 1))
            expected.append(
                (
                    meter,
                    k,
                    acf[k],
                    pacf,
                    q,
                    gamma_tail(q / 2, k / 2),
                    (np.diff(z) ** 2).sum() / (z @ z),
                )
            )
    assert_same_rows(run(forecasts.series_autocorrelation), expected)


def _dickey_fuller(x: np.ndarray) -> tuple:
    def fit_regression(lags: int, start: int) -> tuple[float, float] | None:
        diffs = np.diff(x)
        design = add_intercept(
            [[x[t], *diffs[t - lags : t]] for t in range(start, len(diffs))]
        )
        coefs, sse, rank, _ = np.linalg.lstsq(design, diffs[start:])
        if rank < lags + 2 or sse[0] < 1e-15:
            return None
        std_error = math.sqrt(
            sse[0] / (len(design) - rank) * np.square(np.linalg.pinv(design)[1]).sum()
        )
        return len(design) * math.log(sse[0]) + 2 * lags, coefs[1] / std_error

    max_lags = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
    candidates = [fit_regression(lags, max_lags) for lags in range(max_lags + 1)]
    if None in candidates:
        return None, None, None
    lags = candidates.index(min(candidates))
    statistic = fit_regression(lags, lags)[1]
    n = len(x) - 1 - lags
    return (
        lags,
        statistic,
        statistic < -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3,
    )


def test_adf_stationarity(run, series):
    expected = [
        (meter, d, *_dickey_fuller(np.diff(y.to_numpy(), d)))
        for meter, y in series(35).items()
        for d in range(3)
    ]
    assert_same_rows(run(forecasts.adf_stationarity), expected, rel=1e-7)


def _holt_winters(y: np.ndarray, period: int, alpha, beta, gamma, step: int = 0):
    level = y[:period].mean()
    trend = 0
    sse = 0
    season = list(y[:period] - level)
    for t in range(period, len(y)):
        error = y[t] - level - trend - season[t % period]
        level = level + trend + alpha * error
        trend = trend + alpha * beta * error
        sse = sse + error**2
        season[t % period] = season[t % period] + gamma * error
    return sse, level + step * trend + season[(len(y) - 1 + step) % period]


def test_smoothing_forecast(run, series):
    result = run(forecasts.smoothing_forecast)
    series_by_meter = series(10)
    grid = np.arange(1, 10) / 10
    assert len(result) == 6 * len(series_by_meter)
    for row in result.itertuples():
        y = series_by_meter[row.meter_id]
        betas = grid if row.method == "holt" else [0]
        assert 0 <= row.alpha <= 1 and 0 <= row.beta <= (row.method == "holt")
        assert (row.sse, row.forecast) == approx(
            _holt_winters(y.to_numpy(), 1, row.alpha, row.beta, 0, row.step)
        )
        assert (
            row.sse
            <= 1.001
            * _holt_winters(
                y.to_numpy(), 1, *np.array(list(product(grid, betas))).T, 0
            )[0].min()
        )
        assert (row.forecast_date - y.index[-1].date()).days == row.step


def test_holt_winters_forecast(run, series):
    result = run(forecasts.holt_winters_forecast)
    series_by_meter = series(21)
    grid = np.array(list(product([0.1, 0.3, 0.5, 0.7, 0.9], repeat=3))).T
    assert (
        len(result) == 7 * len(series_by_meter)
        and result[["alpha", "beta", "gamma"]].stack().between(0, 1).all()
    )
    for row in result.itertuples():
        y = series_by_meter[row.meter_id].to_numpy()
        assert (row.sse, row.forecast) == approx(
            _holt_winters(y, 7, row.alpha, row.beta, row.gamma, row.step)
        )
        assert row.sse <= 1.001 * _holt_winters(y, 7, *grid)[0].min()


def _assert_local_minimum(loss_fn, coefs: np.ndarray) -> None:
    perturbations = 0.01 * np.vstack([np.eye(len(coefs)), -np.eye(len(coefs))])
    assert min(loss_fn(coefs + delta) for delta in perturbations) > 0.99 * loss_fn(
        coefs
    )


def test_arima_order_search(run, series):
    result = run(forecasts.arima_order_search)
    differenced = {
        meter: w
        for meter, y in series(35).items()
        if (w := np.diff(y.to_numpy(), 2)).any()
    }
    assert len(result) == 16 * len(differenced) and result.sse.isna().mean() <= 0.1
    for row in result.dropna().itertuples():
        w = differenced[row.meter_id]

        def sse(coefs, w=w, p=row.p):
            return np.square(
                arma_residuals(w.tolist(), coefs[:p].tolist(), coefs[p:].tolist())
            ).sum()

        lagged = (
            np.array([np.pad(w, (k, 0))[: len(w)] for k in range(1, row.p + 1)])
            .reshape(row.p, len(w))
            .T
        )
        ar_baseline_sse = sse(np.linalg.lstsq(lagged, w)[0])
        coefs = np.append(row.ar, row.ma)
        assert (len(row.ar), len(row.ma), row.m) == (row.p, row.q, len(w))
        assert (row.sse, row.aic) == approx(
            (sse(coefs), row.m * math.log(row.sse / row.m) + 2 * (len(coefs) + 1))
        )
        assert row.sse <= ar_baseline_sse * (1 + 1e-9)
        if row.q:
            _assert_local_minimum(sse, coefs)
    ranked = result.dropna().sort_values(["aic", "p", "q"])
    assert (ranked.groupby("meter_id").cumcount() + 1 == ranked.aic_rank).all()


def _expand_seasonal_coefs(coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ar = np.convolve([1, -coefs[0], -coefs[1]], [1, *[0] * 11, -coefs[3]])
    return (
        -ar[1:],
        np.convolve([1, coefs[2]], [1, *[0] * 11, coefs[4], *[0] * 11, coefs[5]])[1:],
    )


def _simulate(
    y: list, w: list, residuals: list, shocks: list, coefs: np.ndarray
) -> np.ndarray:
    ar, ma = _expand_seasonal_coefs(coefs)
    y = list(y)
    w = list(w)
    residuals = list(residuals)
    for shock in shocks:
        w.append(
            shock
            + sum(c * v for c, v in zip(ar, w[::-1]))
            + sum(c * e for c, e in zip(ma, residuals[::-1]))
        )
        residuals.append(shock)
        y.append(w[-1] + y[-1] + y[-12] - y[-13])
    return np.array(y[-len(shocks) :])


def test_seasonal_arima_forecast(run, db):
    claims = db.sql(
        "SELECT DISTINCT clm_sk, fail_part_no, date_trunc('month', ro_dt) AS month FROM claims"
    ).df()
    months = pd.date_range(claims.month.min(), claims.month.max(), freq="MS")
    result = run(forecasts.seasonal_arima_forecast).sort_values("step")
    assert len(result) == 24 * claims.fail_part_no.nunique()
    frequent_parts = (
        claims.fail_part_no.value_counts().loc[lambda counts: counts >= 100].index
    )
    assert result[
        result.fail_part_no.isin(frequent_parts)
    ].sigma2.isna().sum() <= 0.1 * 24 * len(frequent_parts)
    for part, rows in result.dropna().groupby("fail_part_no"):
        y = (
            claims[claims.fail_part_no == part]
            .month.value_counts()
            .reindex(months[:-1], fill_value=0)
            .to_numpy(float)
        )
        w = np.diff(y[12:] - y[:-12]).tolist()
        coefs = rows.coefs.iloc[0]
        sigma2 = rows.sigma2.iloc[0]

        def compute_residuals(params, w=w):
            return arma_residuals(
                w, *[lag_coefs.tolist() for lag_coefs in _expand_seasonal_coefs(params)]
            )

        assert sigma2 == approx(
            np.mean(compute_residuals(coefs) ** 2)
        ) and sigma2 < np.mean(np.square(w))
        _assert_local_minimum(
            lambda params: np.mean(compute_residuals(params) ** 2), coefs
        )
        forecast = _simulate(y, w, compute_residuals(coefs), [0] * 24, coefs)
        margin_of_error = 1.6448536269514722 * np.sqrt(
            sigma2 * np.cumsum(_simulate([0] * 13, [], [], [1] + [0] * 23, coefs) ** 2)
        )
        assert rows[["forecast", "lo", "hi"]].to_numpy().T == approx(
            np.array(
                [forecast, forecast - margin_of_error, forecast + margin_of_error]
            ),
            abs=1e-7,
            rel=1e-7,
        )
        assert rows.forecast_month.iloc[0] == months[-1].date()


def test_forecast_backtest(run, series):
    expected = []
    for meter, y in series(35).items():
        train, actual = np.split(y.to_numpy(), [-7])
        w = list(np.diff(train))
        coefs = np.linalg.pinv([w[t - 7 : t] for t in range(7, len(w))]) @ w[7:]
        for _ in range(7):
            w.append(coefs @ w[-7:])
        for method, forecast in {
            "seasonal_naive": train[-7:],
            "arima": train[-1] + np.cumsum(w[-7:]),
        }.items():
            abs_error = np.abs(actual - forecast)
            mape = (
                100 * np.mean(abs_error[actual != 0] / actual[actual != 0])
                if actual.any()
                else None
            )
            expected.append(
                (
                    meter,
                    method,
                    mape,
                    abs_error.mean(),
                    math.sqrt(np.mean(abs_error**2)),
                )
            )
    assert_same_rows(run(forecasts.forecast_backtest), expected, rel=1e-7)


def test_load_shape_hierarchy(run, series):
    weekday_means = {
        meter: y.groupby(y.index.weekday).mean() for meter, y in series(14).items()
    }
    result = run(forecasts.load_shape_hierarchy)
    assert_same_rows(
        result[["meter_id", "profile"]],
        [(m, (v / v.sum()).tolist()) for m, v in weekday_means.items() if v.sum() > 0],
    )
    profiles = np.stack(result.profile)

    def compute_inertia(clusters) -> float:
        return sum(
            np.square(profiles[indices] - profiles[indices].mean(0)).sum()
            for indices in clusters
        )

    for k in (2, 3, 4):
        actual_clusters = result.groupby(
            [f"cluster_{level}" for level in range(2, k + 1)]
        ).indices.values()
        assert len(actual_clusters) == k and set(result[f"cluster_{k}"]) == set(
            range(k)
        )
        assert compute_inertia(actual_clusters) <= 1.05 * compute_inertia(
            ward_clusters(profiles, k)
        )


def test_arima_residual_checks(run, series, results):
    result = run(forecasts.arima_residual_checks).sort_values("reading_date")
    report = results.read("residual_report").toPandas().set_index("meter_id")
    nonlinear_series = {
        meter: y for meter, y in series(35).items() if np.diff(y, 2).any()
    }
    assert (
        set(result.meter_id) == set(nonlinear_series)
        and report.rmse.isna().mean() <= 0.1
    )
    for meter, rows in result.dropna().groupby("meter_id"):
        y, fit = nonlinear_series[meter], rows.iloc[0]
        residuals = arma_residuals(np.diff(y, 2), fit.ar, fit.ma)
        z, n = residuals - residuals.mean(), len(residuals)
        statistics = (
            n
            * (n + 2)
            * np.cumsum(
                [(z[k:] @ z[:-k] / (z @ z)) ** 2 / (n - k) for k in range(1, 11)]
            )
        )
        p_values = [gamma_tail(q / 2, k / 2) for k, q in enumerate(statistics, 1)]
        assert rows.reading_date.tolist() == y.index.date[2:].tolist()
        assert np.allclose(
            rows[["actual", "fitted", "residual"]].T,
            [y[2:], y[2:] - residuals, residuals],
            atol=1e-5,
        )
        assert np.allclose(
            [fit.ljung_box, fit.p_values], [statistics, p_values], atol=1e-5
        )
        assert fit.white_noise == (min(p_values) > 0.05)
        expected_metrics = (
            np.abs(residuals).mean(),
            np.sqrt(np.mean(residuals**2)),
            (np.diff(z) ** 2).sum() / (z @ z),
        )
        assert report.loc[meter].tolist() == approx(expected_metrics)


def test_case_growth_curves(run):
    logistic_fits = run(landing.case_growth_curves).set_index("country")
    linear_fits = run(
        landing.case_growth_curves,
        formula=lambda t, a, b: a + b * t,
        start={"a": 0, "b": 1},
    )
    cases_by_country = {
        name: rows for name, rows in run(landing.case_counts_daily).groupby("country")
    }
    assert set(logistic_fits.index) == {
        name for name, rows in cases_by_country.items() if rows.cum_qty.nunique() >= 10
    }
    assert logistic_fits.sse.isna().sum() <= math.ceil(len(logistic_fits) / 10)
    for name, fit in logistic_fits.dropna().iterrows():
        rows = cases_by_country[name]
        t, y = np.array(
            [(day - rows.report_date.min()).days for day in rows.report_date]
        ), rows.cum_qty.to_numpy(float)
        rates = np.geomspace(1e-3, 3, 150)[:, None, None]
        midpoints = np.linspace(-20, 2 * t.max(), 200)[:, None]
        sigmoids = np.exp(-np.logaddexp(0, -rates * (t - midpoints))) + 1e-100
        assert fit.sse == approx(
            np.square(
                y - landing.logistic_growth(t, fit.plateau, fit.rate, fit.midpoint)
            ).sum()
        )
        assert (
            fit.n == len(y)
            and fit.sse
            <= 1.001 * (y @ y - (sigmoids @ y) ** 2 / np.square(sigmoids).sum(2)).min()
        )
        assert linear_fits.set_index("country").loc[
            name, ["b", "a"]
        ].tolist() == approx(np.polyfit(t, y, 1), rel=1e-4)
