"""Calendar periods: resampling, gap filling and activity profiles."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    floor,
    lead,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from millwright.columns import ColumnLike, Names, as_list
from millwright.functions.conditional import present
from millwright.functions.dates import (
    date_parts,
    epoch_micros,
    from_epoch,
    month_index,
    duration_to_micros,
)
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats, explode_range

_WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


class Frequency(NamedTuple):
    """Functions that map a timestamp to a consecutive period index, and a period index to its label."""

    number: Callable[[ColumnLike], Column]
    label: Callable[[Column], Column]


def parse_frequency(freq: str) -> Frequency:
    """Parse a frequency such as ``15 minutes``, ``hour``, ``day``, ``week``, ``week-wed``, ``5 months`` or ``year``.

    Fixed-length intervals are labelled by their start. Weeks and longer periods are labelled by their last day; weeks
    end on Sunday unless another day is given. Multi-unit periods are aligned to the Unix epoch.
    """
    if month_match := re.fullmatch(r"(?:(\d+) )?(month|quarter|year)s?", freq):
        months = int(month_match[1] or 1) * _MONTHS_PER_UNIT[month_match[2]]
        return Frequency(
            lambda ts: floor((month_index(ts) - 1970 * 12) / months),
            lambda n: _start_of_day(
                date_sub(
                    add_months(date_from_unix_date(lit(0)), _to_int((n + 1) * months)),
                    1,
                )
            ),
        )
    if week_match := re.fullmatch(r"week(?:-(\w{3}))?", freq):
        first_week_end = (
            _WEEKDAYS.index(week_match[1] or "sun") - _WEEKDAYS.index("thu")
        ) % 7
        return Frequency(
            lambda ts: ceil((unix_date(to_date(ts)) - first_week_end) / 7),
            lambda n: _start_of_day(
                date_from_unix_date(_to_int(n * 7 + first_week_end))
            ),
        )
    if freq == "day":
        return Frequency(
            lambda ts: unix_date(to_date(ts)),
            lambda n: _start_of_day(date_from_unix_date(_to_int(n))),
        )
    interval_micros = duration_to_micros(freq)
    return Frequency(
        lambda ts: floor(epoch_micros(ts) / interval_micros),
        lambda n: from_epoch(n * interval_micros),
    )


def _to_int(column: Column) -> Column:
    return column.cast("int")


def _start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def fill_calendar(
    df: DataFrame,
    ts: str,
    freq: str,
    by: Names = (),
    fill: Mapping[str, object] | None = None,
    shared_span: bool = False,
) -> DataFrame:
    """Insert missing periods into a DataFrame with one row per group and period; new rows get ``fill`` values or null.

    Each group is filled from its first period to its last or, with ``shared_span``, over the whole DataFrame's range.
    """
    keys = as_list(by)
    frequency = parse_frequency(freq)
    period_index = col("_number")
    window = Window.partitionBy(*keys).orderBy("_number")
    rows = df.filter(present(ts)).withColumn("_number", frequency.number(ts))
    start = end = period_index
    if shared_span:
        rows = join_group_stats(
            rows,
            rows.agg(
                F.min(period_index).alias("_first"), F.max(period_index).alias("_last")
            ),
        )
        start = when(row_number().over(window) == 1, col("_first")).otherwise(
            period_index
        )
        end = col("_last")
    ranges_df = rows.withColumns(
        {"_from": start, "_to": coalesce(lead(period_index).over(window) - 1, end)}
    )

    def fill_column(name: str) -> Column:
        if name == ts:
            return (
                frequency.label(col("_period")).cast(df.schema[ts].dataType).alias(ts)
            )
        filled = when(col("_period") == period_index, col(name)).otherwise(
            (fill or {}).get(name)
        )
        return col(name) if name in keys else filled.alias(name)

    return explode_range(ranges_df, "_period", col("_from"), col("_to")).select(
        *map(fill_column, df.columns)
    )


def resample(
    df: DataFrame,
    ts: str,
    freq: str,
    by: Names = (),
    fill: Mapping[str, object] | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate by group and ``period``, including empty periods. See ``parse_frequency`` and ``fill_calendar``."""
    frequency = parse_frequency(freq)
    indexed_df = df.filter(present(ts)).withColumn("_number", frequency.number(ts))
    aggregated_df = group_aggregate(indexed_df, [*as_list(by), "_number"], **aggregates)
    labelled_df = aggregated_df.select(
        *as_list(by), frequency.label(col("_number")).alias("period"), *aggregates
    )
    return fill_calendar(labelled_df, "period", freq, by, fill)


def seasonal_profile(
    df: DataFrame, ts: str, parts: Sequence[str], by: Names = ()
) -> DataFrame:
    """Compute ``qty`` (row count), ``active_days`` and ``daily_mean`` by date parts such as ``weekend`` or ``hour``."""
    keys = [*as_list(by), *parts]
    daily_df = df.groupBy(*as_list(by), *date_parts(ts, parts), to_date(ts)).count()
    return group_aggregate(
        daily_df,
        keys,
        qty=F.sum("count"),
        active_days=count("*"),
        daily_mean=avg("count"),
    )
