"""Life tables and reliability growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    product,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
)

from millwright.columns import ColumnLike, Names, as_list
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats


def kaplan_meier(
    df: DataFrame,
    age_bin: str,
    failed: ColumnLike,
    suspended: ColumnLike,
    by: Names = (),
    at_risk: str | None = None,
) -> DataFrame:
    """Compute ``failed``, ``suspended``, ``at_risk``, ``survival`` and cumulative ``hazard`` per group and age bin.

    Counts are pre-aggregated, so the windows run over bins rather than individual units. Units suspended in a bin count
    as at risk in that bin, unless the caller supplies the risk set.
    """
    keys = as_list(by)
    at_risk_agg = {"at_risk": F.sum(at_risk)} if at_risk else {}
    life_table = group_aggregate(
        df,
        [*keys, age_bin],
        failed=F.sum(failed),
        suspended=F.sum(suspended),
        **at_risk_agg
    )
    window = Window.partitionBy(*keys)
    if not at_risk:
        removed_count = F.sum(col("failed") + col("suspended"))
        life_table = life_table.withColumn(
            "at_risk", removed_count.over(window.orderBy(desc(age_bin)))
        )
    survival = product(1 - try_divide("failed", "at_risk")).over(
        window.orderBy(age_bin)
    )
    return life_table.withColumn("survival", survival).withColumn(
        "hazard", F.abs(log("survival"))
    )


def crow_amsaa(
    df: DataFrame, time: str, cum_failures: str, by: Names, horizon: int
) -> DataFrame:
    """Fit ``N(t) = lambda_hat * t^beta`` by log-log regression and return a ``forecast`` for periods 1 to ``horizon``.

    The observed count is included as ``actual``. Groups with fewer than two positive counts are omitted.
    """
    keys = as_list(by)
    x, y = log(time), log(cum_failures)
    fits = group_aggregate(
        df, keys, beta=regr_slope(y, x), lambda_hat=exp(regr_intercept(y, x))
    )
    periods = fits.filter(col("beta").isNotNull()).withColumn(
        time, explode(sequence(lit(1), lit(horizon)))
    )
    observed = df.select(*keys, time, col(cum_failures).alias("actual"))
    forecast = (col("lambda_hat") * F.pow(time, "beta")).alias("forecast")
    return join_group_stats(periods, observed, [*keys, time]).select(
        *keys, time, "actual", forecast, "beta", "lambda_hat"
    )
