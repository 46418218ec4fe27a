"""Skew-tolerant window functions that run in parallel within a group.

``by`` may be empty, and one group may hold most of the table; see ``blocks`` for the implementation. ``order_by`` must
have no ties within a group. Unless noted otherwise, each function returns its input with an added column, ``name``.
"""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    stddev_samp,
    try_divide,
    when,
)

from millwright.columns import Names, Order, SortKey, as_list, desc, sort_keys
from millwright.functions.dates import epoch_micros, duration_to_micros
from millwright.functions.numbers import sum_columns, exact_sum
from millwright.operators.blocks import (
    Blocks,
    WindowFrame,
    RunningAggregate,
    SlidingExpression,
    position,
)
from millwright.operators.lookup import join_group_stats
from millwright.runtime import checkpoint_to_parquet

_ROLLING_AGGREGATES = {
    "mean": avg,
    "sum": F.sum,
    "min": F.min,
    "max": F.max,
    "std": stddev_samp,
    "count": count,
}


def lagged(column: str, n: int = 1, default: object = None) -> SlidingExpression:
    """Build an expression that lags ``column`` by ``n`` rows, or leads it if ``n`` is negative."""
    return SlidingExpression(
        lambda window: lag(column, n, default).over(window), max(n, 0), max(-n, 0)
    )


def moving(
    column: str,
    n: int,
    function: str = "mean",
    min_periods: int | None = None,
    center: bool = False,
) -> SlidingExpression:
    """Build a trailing or centered ``n``-row aggregate; null with fewer than ``min_periods`` non-null values."""
    preceding, following = (n // 2, (n - 1) // 2) if center else (n - 1, 0)

    def build_expr(window: WindowSpec) -> Column:
        frame = window.rowsBetween(-preceding, following)
        has_min_periods = count(column).over(frame) >= (
            n if min_periods is None else min_periods
        )
        return when(has_min_periods, _ROLLING_AGGREGATES[function](column).over(frame))

    return SlidingExpression(build_expr, preceding, following)


def _with_window_column(
    df: DataFrame,
    by: Names,
    order_by: Order,
    name: str,
    expr: RunningAggregate | SlidingExpression,
) -> DataFrame:
    return Blocks.of(df, by, order_by).add(**{name: expr}).frame()


def row_number(
    df: DataFrame, by: Names, order_by: Order, name: str = "row_number"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return _with_window_column(df, by, order_by, name, position())


def shift(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    n: int = 1,
    default: object = None,
    name: str = "shifted",
) -> DataFrame:
    """Lag ``column`` by ``n`` rows, or lead it if ``n`` is negative."""
    return _with_window_column(df, by, order_by, name, lagged(column, n, default))


def diff(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    periods: int = 1,
    times: int = 1,
    name: str = "diff",
) -> DataFrame:
    """Compute the difference of order ``times`` at a lag of ``periods`` rows."""

    def build_expr(window: WindowSpec) -> Column:
        return sum_columns(
            (-1) ** k * math.comb(times, k) * lag(column, k * periods).over(window)
            for k in range(times + 1)
        )

    return _with_window_column(
        df,
        by,
        order_by,
        name,
        SlidingExpression(
            build_expr, max(periods * times, 0), max(-periods * times, 0)
        ),
    )


def pct_change(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    periods: int = 1,
    name: str = "pct_change",
) -> DataFrame:
    """Compute the relative change over ``periods`` rows; null if the lagged value is 0."""
    shifted = shift(df, column, by, order_by, periods, name="_earlier")
    return shifted.withColumn(name, try_divide(column, "_earlier") - 1).drop("_earlier")


def cumulative(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    function: str = "sum",
    name: str = "cumulative",
) -> DataFrame:
    """Compute the running ``sum``, ``min`` or ``max``. Nulls are skipped, as in SQL."""
    return _with_window_column(
        df, by, order_by, name, RunningAggregate(function, column)
    )


def rolling_rows(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    n: int,
    function: str = "mean",
    min_periods: int | None = None,
    center: bool = False,
    name: str = "rolling",
) -> DataFrame:
    """Compute an ``n``-row rolling mean, sum, min, max, std or count; null with fewer than ``min_periods`` values."""
    return _with_window_column(
        df, by, order_by, name, moving(column, n, function, min_periods, center)
    )


def rolling_gaussian(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    n: int,
    std: float,
    min_periods: int | None = None,
    name: str = "smoothed",
) -> DataFrame:
    """Compute a centered, Gaussian-weighted mean of ``n`` rows, normalizing the weights over non-null values."""
    preceding, following = n // 2, (n - 1) // 2
    weights = {
        o: math.exp(-(((o + (preceding - following) / 2) / std) ** 2) / 2)
        for o in range(-preceding, following + 1)
    }

    def build_expr(window: WindowSpec) -> Column:
        terms = [
            (lead(column, offset).over(window), weight)
            for offset, weight in weights.items()
        ]
        weighted_sum = sum_columns(
            coalesce(value * weight, lit(0.0)) for value, weight in terms
        )
        total_weight = sum_columns(
            value.isNotNull().cast("double") * weight for value, weight in terms
        )
        has_min_periods = count(column).over(
            window.rowsBetween(-preceding, following)
        ) >= (n if min_periods is None else min_periods)
        return when(has_min_periods, try_divide(weighted_sum, total_weight))

    return _with_window_column(
        df, by, order_by, name, SlidingExpression(build_expr, preceding, following)
    )


def rolling_time(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    span: str | timedelta,
    **outputs: str,
) -> DataFrame:
    """Compute rolling aggregates over the current row and the preceding rows that are less than ``span`` older.

    ``order_by`` must start with the timestamp column; rows with a null timestamp are dropped. ``outputs`` maps each new
    column to ``count``, ``sum``, ``mean``, ``min`` or ``max``.

    Time is bucketed into periods of length ``span``, and each row emits an expiry marker in the next period, at the
    time it leaves the window. A row's frame is then the rows up to it plus the markers after it, within its period.
    Cost is linear in the row count regardless of window size, and nothing is subtracted, so no rounding error builds up.
    """
    time_key, *tie_breakers = sort_keys(order_by)
    span_micros = duration_to_micros(span)
    is_expiry = col("_expiry") == 1
    events = (
        df.filter(col(time_key.name).isNotNull())
        .withColumn("_at", epoch_micros(time_key.name))
        .withColumn("_expiry", explode(lit([0, 1])))
        .withColumn("_at", col("_at") + col("_expiry") * lit(span_micros).cast("long"))
        .withColumn("_period", col("_at") - pmod("_at", span_micros))
    )
    agg_specs = {"count": ("sum", col(column).isNotNull().cast("long"))} | {
        f: (f, col(column)) for f in ("sum", "min", "max")
    }
    required_stats = {
        stat
        for function in outputs.values()
        for stat in (("sum", "count") if function == "mean" else (function,))
    }
    partial_aggs = {}
    for stat in sorted(required_stats):
        function, value = agg_specs[stat]
        partial_aggs[f"_new_{stat}"] = RunningAggregate(
            function, when(~is_expiry, value)
        )
        partial_aggs[f"_old_{stat}"] = RunningAggregate(
            function, when(is_expiry, value), WindowFrame.ONWARD
        )

    def merge_partials(function: str) -> Column:
        if function == "mean":
            return try_divide(merge_partials("sum"), merge_partials("count"))
        current = col(f"_new_{function}")
        previous = col(f"_old_{function}")
        return {"min": least, "max": greatest}.get(
            function, lambda a, b: coalesce(a + b, a, b)
        )(current, previous)

    blocks = Blocks.of(
        events, [*as_list(by), "_period"], ["_at", desc("_expiry"), *tie_breakers]
    )
    output_cols = [
        merge_partials(function).alias(name) for name, function in outputs.items()
    ]
    return (
        blocks.add(**partial_aggs)
        .frame()
        .filter(~is_expiry)
        .select(*df.columns, *output_cols)
    )


def value_ranks(
    df: DataFrame,
    column: str,
    by: Names = (),
    descending: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its counts and rank within the group.

    ``qty`` is the value's row count (or sum of ``weight``), ``upto`` the inclusive running total, and ``n`` the group
    total. ``dense_rank`` starts at 1. Ties add no sort cost because they are aggregated before sorting.
    """
    qty = F.sum(weight) if weight else count("*")
    counts = checkpoint_to_parquet(
        df.filter(col(column).isNotNull())
        .groupBy(*as_list(by), column)
        .agg(qty.alias("qty"))
    )
    blocks = Blocks.of(counts, by, SortKey(column, descending))
    return blocks.add(
        upto=RunningAggregate("sum", "qty"),
        n=RunningAggregate("sum", "qty", WindowFrame.GROUP),
        dense_rank=position(),
    ).frame()


def rank_of_value(method: str) -> Column:
    """Build the ``average``, ``min``, ``max`` or ``dense`` rank expression for the output of ``value_ranks``."""
    cum_qty, qty = col("upto"), col("qty")
    return {
        "average": cum_qty - (qty - 1) / 2,
        "min": cum_qty - qty + 1,
        "max": cum_qty,
        "dense": col("dense_rank"),
    }[method]


def rank(
    df: DataFrame,
    column: str,
    by: Names = (),
    method: str = "average",
    descending: bool = False,
    tie_break: Order = (),
    name: str = "rank",
) -> DataFrame:
    """Rank a column within groups; null values get a null rank.

    Ties share their ``average``, ``min``, ``max`` or ``dense`` rank, or with ``first`` are ordered by ``tie_break``.
    """
    if method == "first":
        numbered = row_number(
            df, by, [SortKey(column, descending), *sort_keys(tie_break)], "_position"
        )
        return numbered.withColumn(
            name, when(col(column).isNotNull(), col("_position"))
        ).drop("_position")
    keys = [*as_list(by), column]
    return join_group_stats(
        df,
        value_ranks(df, column, by, descending).select(
            *keys, rank_of_value(method).alias(name)
        ),
        keys,
    )


def group_transform(df: DataFrame, by: Names, **aggregates: Column) -> DataFrame:
    """Join named group aggregates back to every row, for example to compute a share of the group total."""
    group_stats = df.groupBy(*as_list(by)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return join_group_stats(df, group_stats, by)


def group_filter(df: DataFrame, by: Names, condition: Column) -> DataFrame:
    """Keep all rows of the groups that satisfy an aggregate condition."""
    return group_transform(df, by, _passes=condition).filter("_passes").drop("_passes")


def add_cumulative_share(totals: DataFrame, key: Names, total_col: str) -> DataFrame:
    """Add ``position`` and cumulative share ``cum_share`` by descending ``total_col``. Expects one row per key."""
    blocks = Blocks.of(
        checkpoint_to_parquet(totals), (), [desc(total_col), *as_list(key)]
    )
    ranked = blocks.add(
        position=position(),
        _upto=RunningAggregate("sum", total_col),
        _rest=RunningAggregate("sum", total_col, WindowFrame.ONWARD),
    )
    share = try_divide("_upto", col("_upto") + (col("_rest") - col(total_col)))
    return ranked.frame().withColumn("cum_share", share).drop("_upto", "_rest")


def cumulative_share(df: DataFrame, key: Names, value_col: str) -> DataFrame:
    """Build a Pareto table with each key's ``total``, descending ``position`` and cumulative share ``cum_share``."""
    return add_cumulative_share(
        df.groupBy(*as_list(key)).agg(exact_sum(value_col).alias("total")), key, "total"
    )


def waterfall(
    df: DataFrame,
    order_col: str,
    label_col: str,
    amount_col: str,
    by: Names = (),
    net_label: str = "net",
) -> DataFrame:
    """Compute each numbered waterfall step's ``start_level`` and ``end_level``, and append a net step starting at 0."""
    steps = checkpoint_to_parquet(
        df.select(*as_list(by), order_col, label_col, amount_col)
    )
    levels = cumulative(steps, amount_col, by, order_col, name="end_level")
    net = steps.groupBy(*as_list(by)).agg(
        (F.max(order_col) + 1).alias(order_col), F.sum(amount_col).alias(amount_col)
    )
    net = net.withColumns({label_col: lit(net_label), "end_level": col(amount_col)})
    start_level = (col("end_level") - col(amount_col)).alias("start_level")
    return levels.unionByName(net).select(*steps.columns, start_level, "end_level")
