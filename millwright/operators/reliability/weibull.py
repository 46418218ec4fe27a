"""Weibull analysis of right-censored life data: one row per unit, with its age and whether it failed at that age."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    exp,
    explode,
    expm1,
    lit,
    log,
    log1p,
    regr_intercept,
    regr_r2,
    regr_slope,
    stack,
    try_divide,
    when,
)

from millwright.columns import (
    ColumnLike,
    Names,
    Order,
    as_column,
    as_list,
    desc,
    sort_keys,
)
from millwright.functions.distributions import log_gamma
from millwright.functions.numbers import clip
from millwright.operators.aggregates import group_aggregate
from millwright.operators.blocks import (
    Blocks,
    WindowFrame,
    RunningAggregate,
    group_size,
    position,
)
from millwright.operators.lookup import join_group_stats
from millwright.runtime import collect_bounded, checkpoint_to_parquet, task_count

_TOLERANCE = 1e-10
_MAX_STEPS = 100
_DAYS_IN_CALENDAR = 3_652_059


def _plotting_position(rank: Column, units: Column) -> Column:
    """Return Benard's approximation of the median rank."""
    return (rank - 0.3) / (units + 0.4)


def median_ranks(
    df: DataFrame,
    time: str,
    by: Names = (),
    tie_break: Order = (),
    mean_ranks_from: int | None = None,
) -> DataFrame:
    """Add each unit's ``rank`` and ``median_rank`` for uncensored data.

    Groups of at least ``mean_ranks_from`` units use the mean rank ``rank / (n + 1)`` instead.
    """
    ranked = (
        Blocks.of(df, by, [time, *sort_keys(tie_break)])
        .add(rank=position(), units=group_size())
        .frame()
    )
    rank, units = col("rank"), col("units")
    median_rank = when(units >= lit(mean_ranks_from), rank / (units + 1)).otherwise(
        _plotting_position(rank, units)
    )
    return ranked.withColumn("median_rank", median_rank)


def adjusted_ranks(
    df: DataFrame, time: str, failed: str, by: Names, tie_break: Order
) -> DataFrame:
    """Compute Johnson's adjusted ranks, which account for the suspensions before each failure.

    Adds the group's number of ``units``, each unit's ``rev_rank`` from n down to 1, and for failures their ``adj_rank``
    and ``median_rank``. At equal ages failures sort first; ``tie_break`` must resolve any remaining ties.

    The recurrence ``a = (r * previous + n + 1) / (r + 1)`` looks sequential, but it only multiplies ``n + 1 - a`` by
    ``r / (r + 1)`` at each failure. A running sum of logarithms therefore computes all ranks in parallel.
    """
    blocks = Blocks.of(df, by, [time, desc(failed), *sort_keys(tie_break)]).add(
        rev_rank=RunningAggregate("sum", lit(1), WindowFrame.ONWARD), units=group_size()
    )
    ranked = blocks.add(
        _shrink=RunningAggregate("sum", when(col(failed), log1p(1 / col("rev_rank"))))
    ).frame()
    adj_rank = when(col(failed), -(col("units") + 1) * expm1(-col("_shrink")))
    rank_cols = {
        "adj_rank": adj_rank,
        "median_rank": _plotting_position(adj_rank, col("units")),
    }
    return ranked.withColumns(rank_cols).drop("_shrink")


def weibull_rank_regression(
    df: DataFrame,
    time: str,
    failed: str,
    by: Names,
    tie_break: Order,
    min_failure_times: int = 3,
) -> DataFrame:
    """Regress log age on rank, returning each group's ``units``, ``failures``, ``shape``, ``scale`` and ``r2``."""
    points = adjusted_ranks(df, time, failed, by, tie_break).where(failed)
    x = log(-log1p(-col("median_rank")))
    y = log(time)
    fits = group_aggregate(
        points,
        by,
        units=F.max("units"),
        failures=F.count("*"),
        shape=try_divide(lit(1), regr_slope(y, x)),
        scale=exp(regr_intercept(y, x)),
        r2=regr_r2(y, x),
        _times=count_distinct(time),
    )
    return fits.where(col("_times") >= min_failure_times).drop("_times")


def _newton_step(shape, mean_log_failure, power_sum, first_moment, second_moment):
    """Return the next shape on the profile likelihood, given sums of ``t^shape`` times 1, ``ln t`` and ``(ln t)^2``."""
    mean = first_moment / power_sum
    slope = second_moment / power_sum - mean * mean + 1 / (shape * shape)
    return shape - (mean - 1 / shape - mean_log_failure) / slope


def weibull_mle(
    df: DataFrame, time: str, failed: str, by: Names = (), min_failure_times: int = 2
) -> DataFrame:
    """Fit maximum-likelihood ``shape`` and ``scale`` per group, with ``failures``, ``suspensions`` and ``converged``.

    Each Newton iteration is a single aggregation over the distinct ages of all groups. Ages are normalized by the
    group's maximum, so that their powers cannot overflow.
    """
    keys = as_list(by)
    age_counts = checkpoint_to_parquet(
        group_aggregate(
            df.where(col(time) > 0),
            [*keys, time],
            _units=F.count("*"),
            _failed=count_if(failed),
        )
    )
    group_stats = group_aggregate(
        age_counts,
        keys,
        failures=F.sum("_failed"),
        suspensions=F.sum(col("_units") - col("_failed")),
        _oldest=F.max(time),
        _mean_log=try_divide(F.sum(col("_failed") * log(time)), F.sum("_failed"))
        - log(F.max(time)),
        _times=count_if(col("_failed") > 0),
    )
    static_cols = [name for name in group_stats.columns if name != "_times"]
    state = group_stats.where(col("_times") >= min_failure_times).select(
        *static_cols, lit(1.0).alias("shape")
    )
    shape = col("shape")
    log_age = log(col(time) / col("_oldest"))
    power = col("_units") * exp(shape * log_age)
    sums = [F.sum(power), F.sum(power * log_age), F.sum(power * log_age * log_age)]
    next_shape = clip(
        _newton_step(shape, col("_mean_log"), *sums), shape / 4, shape * 4
    )
    scale = col("_oldest") * F.pow(sums[0] / col("failures"), 1 / shape)
    for _ in range(_MAX_STEPS):
        joined = join_group_stats(age_counts, state, keys).where(shape.isNotNull())
        converged = F.abs(next_shape - shape) <= _TOLERANCE * shape
        updates = group_aggregate(
            joined,
            [*static_cols, "shape"],
            _next=next_shape,
            scale=scale,
            converged=converged,
        )
        state = checkpoint_to_parquet(
            updates.withColumn("shape", col("_next")).drop("_next")
        )
        if state.where("NOT converged").isEmpty():
            break
    return state.drop("_oldest", "_mean_log")


def _fit_age_counts(
    ages: np.ndarray, units: np.ndarray, mean_log_failure: float, failures: int
) -> tuple[float, float]:
    max_age = ages.max()
    log_ages = np.log(ages / max_age)
    shape = 1.0
    for _ in range(_MAX_STEPS):
        power = units * np.exp(shape * log_ages)
        next_shape = _newton_step(
            shape,
            mean_log_failure - math.log(max_age),
            power.sum(),
            power @ log_ages,
            power @ log_ages**2,
        )
        if abs(next_shape - shape) <= _TOLERANCE * shape:
            return shape, max_age * (power.sum() / failures) ** (1 / shape)
        shape = min(max(next_shape, shape / 4), shape * 4)
    return math.nan, math.nan


def fleet_weibull_mle(
    fleet: DataFrame,
    failures: DataFrame,
    mode: str,
    age: str,
    time: str,
    min_failure_times: int = 3,
) -> DataFrame:
    """Fit each failure mode of one fleet as in ``weibull_mle``, without cross joining units and modes.

    ``fleet`` has each unit's current ``age``. ``failures`` has a unit's first failure of each ``mode``, with its
    ``time`` and the unit's ``age``. Both are whole days, so the supported date range bounds their histogram sizes. A
    mode's suspensions are the fleet's histogram minus the units that failed in that mode.
    """
    age_rows = collect_bounded(
        fleet.groupBy(age).count(), _DAYS_IN_CALENDAR, "different ages"
    )
    age_counts = pd.Series({row[0]: row[1] for row in age_rows}, dtype="int64")

    def fit_mode(pdf: pd.DataFrame) -> pd.DataFrame:
        failure_counts = pdf.groupby("day")["failed"].sum()
        units = age_counts.add(pdf.groupby("day")["change"].sum(), fill_value=0).loc[
            lambda count: count > 0
        ]
        num_failures = int(failure_counts.sum())
        mean_log = (
            float(
                failure_counts.to_numpy() @ np.log(failure_counts.index.to_numpy(float))
            )
            / num_failures
        )
        num_failure_times = int((failure_counts > 0).sum())
        can_fit = num_failure_times >= min_failure_times
        params = (
            _fit_age_counts(
                units.index.to_numpy(float), units.to_numpy(), mean_log, num_failures
            )
            if can_fit
            else (0, 0)
        )
        return pd.DataFrame(
            [
                (
                    pdf[mode].iloc[0],
                    num_failures,
                    age_counts.sum() - num_failures,
                    *params,
                )
            ]
        ).head(int(can_fit))

    deltas = stack(lit(2), col(time), lit(1), col(age), lit(-1)).alias("day", "change")
    daily_counts = group_aggregate(
        failures.select(mode, deltas),
        [mode, "day"],
        failed=count_if(col("change") > 0),
        change=F.sum("change"),
    )
    schema = f"{mode} {dict(failures.dtypes)[mode]}, failures long, suspensions long, shape double, scale double"
    return (
        daily_counts.repartition(task_count(fleet.sparkSession), mode)
        .groupBy(mode)
        .applyInPandas(fit_mode, schema)
    )


def failure_probability(time: ColumnLike) -> Column:
    """Return the fraction of units failed by ``time`` (the CDF). Requires ``shape`` and ``scale`` columns."""
    return -expm1(-F.pow(as_column(time) / col("scale"), "shape"))


def life_at_probability(probability: ColumnLike) -> Column:
    """Return the age at a failure ``probability`` (the inverse CDF). Requires ``shape`` and ``scale`` columns."""
    return col("scale") * F.pow(-log1p(-as_column(probability)), 1 / col("shape"))


def failure_density(time: ColumnLike) -> Column:
    """Return the probability density of failure at ``time`` (the PDF). Requires ``shape`` and ``scale`` columns."""
    shape = col("shape")
    scaled_time = as_column(time) / col("scale")
    return (
        shape
        / col("scale")
        * F.pow(scaled_time, shape - 1)
        * exp(-F.pow(scaled_time, shape))
    )


def weibull_curve(
    fits: DataFrame, times: Sequence[float] = (), probabilities: Sequence[float] = ()
) -> DataFrame:
    """Evaluate each fitted curve's ``time``, ``probability`` and ``density`` at the given times and probabilities."""
    ages = [lit(float(time)) for time in times] + [
        life_at_probability(lit(p)) for p in probabilities
    ]
    points = fits.withColumn("time", explode(array(*ages)))
    return points.withColumns(
        {"probability": failure_probability("time"), "density": failure_density("time")}
    )


def weibull_life_summary(fits: DataFrame) -> DataFrame:
    """Add the ``mean_life``, ``median_life``, ``mode_life`` and ``life_variance`` of each fitted distribution."""
    shape, scale = col("shape"), col("scale")
    log_first_moment = log_gamma(1 + 1 / shape)
    log_second_moment = log_gamma(1 + 2 / shape)
    return fits.withColumns(
        {
            "mean_life": scale * exp(log_first_moment),
            "median_life": life_at_probability(lit(0.5)),
            "mode_life": when(
                shape > 1, scale * F.pow(1 - 1 / shape, 1 / shape)
            ).otherwise(0.0),
            "life_variance": scale
            * scale
            * (exp(log_second_moment) - exp(2 * log_first_moment)),
        }
    )
