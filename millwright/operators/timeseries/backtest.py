"""Baseline forecasts and evaluation on a holdout period at the end of each series."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    get,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    try_divide,
)

from millwright.operators.aggregates import group_aggregate
from millwright.operators.sets import union_all
from millwright.operators.timeseries.series import series_keys

Forecaster = Callable[[DataFrame, int], DataFrame]


def seasonal_naive(series: DataFrame, horizon: int, period: int) -> DataFrame:
    """Forecast by repeating each series' last season, returning rows of ``step`` and ``forecast``."""
    steps = series.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    forecast = get("y", size("y") - period + (col("step") - 1) % period)
    return steps.select(*series_keys(series), "step", forecast.alias("forecast"))


def backtest(
    series: DataFrame, holdout: int, methods: Mapping[str, Forecaster]
) -> DataFrame:
    """Forecast the last ``holdout`` values of each series from the earlier values and score the results.

    Returns ``mape``, ``mae`` and ``rmse`` per series and ``method``. ``mape`` excludes actual values of 0.
    """
    keys = series_keys(series)
    split_cols = {
        "_held": F.slice("y", -holdout, holdout),
        "y": F.slice("y", 1, greatest(size("y") - holdout, lit(0))),
    }
    train_df = series.filter(size("y") > holdout).withColumns(split_cols)
    actual = get("_held", col("step") - 1).alias("actual")
    forecasts = {
        name: method(train_df, holdout).select(*keys, actual, "forecast")
        for name, method in methods.items()
    }
    error = col("actual") - col("forecast")
    return group_aggregate(
        union_all(forecasts, "method"),
        [*keys, "method"],
        mape=100 * avg(F.abs(try_divide(error, "actual"))),
        mae=avg(F.abs(error)),
        rmse=sqrt(avg(error * error)),
    )
