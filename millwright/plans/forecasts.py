"""Time series diagnostics and forecasts for daily meter usage and monthly claim counts per component."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    get,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    weekday,
    when,
)

from millwright.functions.conditional import present
from millwright.functions.nested import bind
from millwright.functions.numbers import snap_to_zero
from millwright.functions.vectors import array_sum, dot
from millwright.ml.clustering import hierarchical_clusters
from millwright.operators.aggregates import group_aggregate
from millwright.operators.sets import union_all
from millwright.operators.stats.curves import polyfit, polynomial_value
from millwright.operators.stats.descriptive import (
    empirical_rule_coverage,
    zscore_outliers,
)
from millwright.operators.timeseries.arima import (
    arima_forecast,
    arima_residuals,
    arima_select,
    autoregressive_forecast,
)
from millwright.operators.timeseries.backtest import backtest, seasonal_naive
from millwright.operators.timeseries.diagnostics import (
    adf_test,
    correlogram,
    decompose,
    residual_tests,
)
from millwright.operators.timeseries.series import explode_series, to_series
from millwright.operators.timeseries.smoothing import (
    smooth_holt,
    smooth_holt_winters,
    smooth_simple,
)
from millwright.operators.windows import diff
from millwright.plans.inputs import load_daily_meter_series
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.stored import JobOutput
from millwright.sources.tables import distinct_claims, read_table

DAYS_PER_WEEK = 7


def _reading_date() -> Column:
    return date_add("first_period", col("t") - 1).alias("reading_date")


def _forecast_date() -> Column:
    return date_add("last_period", col("step")).alias("forecast_date")


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each meter's daily usage into trend, weekly seasonal and residual components."""
    components = decompose(
        load_daily_meter_series(spark, data_dir, 2 * DAYS_PER_WEEK), DAYS_PER_WEEK
    )
    value_cols = [
        snap_to_zero(name, 1e-9).alias(name)
        for name in ("observed", "trend", "seasonal", "residual")
    ]
    return components.select("meter_id", _reading_date(), *value_cols)


def series_autocorrelation(
    spark: SparkSession, data_dir: str, lags: int = 10
) -> DataFrame:
    """Compute the autocorrelation of each meter's daily usage by lag and test for white noise."""
    lag_stats = correlogram(
        load_daily_meter_series(spark, data_dir, 2 * lags + 2).select("meter_id", "y"),
        lags,
    )
    return lag_stats.withColumnRenamed("lag", "lag_days")


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the differencing order that makes each meter's series stationary, using augmented Dickey-Fuller tests."""
    return adf_test(
        load_daily_meter_series(spark, data_dir, 5 * DAYS_PER_WEEK).select(
            "meter_id", "y"
        ),
        differences=(0, 1, 2),
    )


def smoothing_forecast(spark: SparkSession, data_dir: str, days: int = 3) -> DataFrame:
    """Forecast each meter's usage with simple exponential smoothing and Holt's linear trend method."""
    series = load_daily_meter_series(spark, data_dir, 10)
    forecasts = union_all(
        {"simple": smooth_simple(series, days), "holt": smooth_holt(series, days)},
        "method",
    )
    return forecasts.select(
        "meter_id",
        "method",
        "step",
        _forecast_date(),
        "alpha",
        "beta",
        "sse",
        "forecast",
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Forecast each meter's usage using additive Holt-Winters with weekly seasonality."""
    forecasts = smooth_holt_winters(
        load_daily_meter_series(spark, data_dir, 3 * DAYS_PER_WEEK), days, DAYS_PER_WEEK
    )
    return forecasts.select(
        "meter_id",
        "step",
        _forecast_date(),
        "alpha",
        "beta",
        "gamma",
        "sse",
        "forecast",
    )


def arima_order_search(
    spark: SparkSession, data_dir: str, max_order: int = 3, d: int = 2
) -> DataFrame:
    """Grid-search ARIMA orders for each meter and rank them by AIC. Failed fits yield nulls without failing the job."""
    fits = arima_select(
        load_daily_meter_series(spark, data_dir, 5 * DAYS_PER_WEEK),
        list(product(range(max_order + 1), repeat=2)),
        d,
    )
    return fits.select("meter_id", "p", "q", "m", "ar", "ma", "sse", "aic", "aic_rank")


def seasonal_arima_forecast(
    spark: SparkSession, data_dir: str, months: int = 24, level: float = 0.9
) -> DataFrame:
    """Forecast monthly claim counts per component using seasonal ARIMA (2,1,1)(1,1,2), with prediction intervals.

    The latest month is excluded as incomplete. Results are null if the history is under four years or the fit fails.
    """
    date_range = read_table(spark, data_dir, "claims").agg(
        F.min("ro_dt").alias("first"), add_months(F.max("ro_dt"), -1).alias("last")
    )
    claims = distinct_claims(spark, data_dir, "fail_part_no", "ro_dt").filter(
        present("fail_part_no")
    )
    series = to_series(claims, "fail_part_no", "ro_dt", count("*"), "month", date_range)
    forecasts = arima_forecast(
        series, months, (2, 1, 1), (1, 1, 2, 12), level, min_length=48
    )
    forecast_month = add_months(trunc("last_period", "month"), col("step")).alias(
        "forecast_month"
    )
    return forecasts.select(
        "fail_part_no",
        "step",
        forecast_month,
        "forecast",
        "lo",
        "hi",
        "coefs",
        "sigma2",
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ARIMA(7,1,0) against a seasonal naive baseline, holding out each meter's last week."""
    methods = {
        "seasonal_naive": partial(seasonal_naive, period=DAYS_PER_WEEK),
        "arima": partial(autoregressive_forecast, p=DAYS_PER_WEEK, d=1),
    }
    return backtest(
        load_daily_meter_series(spark, data_dir, 5 * DAYS_PER_WEEK).select(
            "meter_id", "y"
        ),
        DAYS_PER_WEEK,
        methods,
    )


def polynomial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic trend to each meter's daily usage and extrapolate it a week ahead."""
    fits = polyfit(
        explode_series(load_daily_meter_series(spark, data_dir, 4)),
        "t",
        "observed",
        2,
        "meter_id",
    )
    coefs = [col("coefs")[power].alias(f"c{power}") for power in range(3)]
    week_ahead = polynomial_value("coefs", col("n") + DAYS_PER_WEEK).alias("week_ahead")
    return fits.select(
        "meter_id", col("n").cast("int").alias("days"), *coefs, "r2", week_ahead
    )


def load_shape_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hierarchically cluster meters into two, three and four clusters by normalized day-of-week load profile."""
    daily_usage = explode_series(
        load_daily_meter_series(spark, data_dir, 2 * DAYS_PER_WEEK)
    ).withColumn("weekday", weekday(_reading_date()))
    weekday_means = array(
        *[
            avg(when(col("weekday") == day, col("observed")))
            for day in range(DAYS_PER_WEEK)
        ]
    )
    profile = bind(
        array_sum("means"), lambda total: transform("means", lambda mean: mean / total)
    )
    meters = group_aggregate(daily_usage, "meter_id", means=weekday_means).filter(
        array_sum("means") > 0
    )
    return hierarchical_clusters(
        checkpoint_to_parquet(meters.select("meter_id", profile.alias("profile"))),
        "profile",
        [2, 3, 4],
    )


def meter_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week changes in daily usage and flag outliers by per-meter z-score."""
    daily_usage = explode_series(
        load_daily_meter_series(spark, data_dir, DAYS_PER_WEEK + 1)
    ).select("meter_id", _reading_date(), "observed")
    changes = diff(
        checkpoint_to_parquet(daily_usage),
        "observed",
        "meter_id",
        "reading_date",
        periods=DAYS_PER_WEEK,
        name="weekly_change",
    )
    return zscore_outliers(changes, "weekly_change", "meter_id")


def arima_residual_checks(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[int] = (3, 2, 3),
    seasonal_order: Sequence[int] = (0, 0, 0, 1),
    lags: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Return each meter's in-sample ARIMA predictions and residuals, with Ljung-Box tests for white noise.

    Publishes each meter's MAE, RMSE and Durbin-Watson statistic to ``residual_report``.
    Failed fits yield nulls without failing the job.
    """
    fits = checkpoint_to_parquet(
        arima_residuals(
            load_daily_meter_series(spark, data_dir, 5 * DAYS_PER_WEEK),
            order,
            seasonal_order,
        )
    )
    test_stats = group_aggregate(
        residual_tests(
            fits.select("meter_id", col("residuals").alias("y")).filter(present("y")),
            lags,
        ),
        "meter_id",
        by_lag=sort_array(collect_list(struct("lag", "ljung_box", "p_value"))),
        durbin_watson=F.max("durbin_watson"),
    )
    diagnostics = checkpoint_to_parquet(fits.join(test_stats, "meter_id", "left"))
    mae = array_sum(transform("residuals", lambda error: F.abs(error))) / size("actual")
    rmse = sqrt(dot("residuals", "residuals") / size("actual"))
    report = diagnostics.select(
        "meter_id", mae.alias("mae"), rmse.alias("rmse"), "durbin_watson"
    )
    JobOutput(spark, output).publish("residual_report", report)
    observations = diagnostics.select("*", posexplode("actual").alias("at", "value"))
    residual = get("residuals", "at")
    return observations.withColumn("t", col("skipped") + col("at") + 1).select(
        "meter_id",
        _reading_date(),
        col("value").alias("actual"),
        (col("value") - residual).alias("fitted"),
        residual.alias("residual"),
        "ar",
        "ma",
        "by_lag.ljung_box",
        col("by_lag.p_value").alias("p_values"),
        (array_min("by_lag.p_value") > 0.05).alias("white_noise"),
    )


def daily_change_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each meter's day-over-day relative changes for normality or heavy tails using the 68-95-99.7 rule."""
    relative_changes = transform(
        "y", lambda value, i: try_divide(value, get("y", i - 1)) - 1
    )
    daily_changes = checkpoint_to_parquet(
        load_daily_meter_series(spark, data_dir, 2).select(
            "meter_id", explode(relative_changes).alias("change")
        )
    )
    return empirical_rule_coverage(daily_changes, "change", "meter_id").select(
        "meter_id",
        col("n").cast("int").alias("changes"),
        *[col(name).alias(f"{name}_change") for name in ("mean", "std")],
        *["within_1", "within_2", "within_3", "z_68", "z_95", "z_997", "all_within_4"],
    )
