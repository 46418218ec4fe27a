"""Holidays and working days."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    date_add,
    date_sub,
    explode,
    last_day,
    lit,
    make_date,
    next_day,
    sequence,
    size,
    struct,
    to_date,
    trunc,
    when,
)

from millwright.columns import ColumnLike
from millwright.functions.conditional import map_values

HolidayRule = Callable[[Column], Column]


def observed_date(month: int, day: int) -> HolidayRule:
    """Build a rule for a fixed-date holiday, observed on Friday if it falls on Saturday and on Monday if on Sunday."""

    def get_date_for_year(year: Column) -> Column:
        date = make_date(year, lit(month), lit(day))
        return date_add(
            date,
            when(F.weekday(date) == 5, -1).when(F.weekday(date) == 6, 1).otherwise(0),
        )

    return get_date_for_year


def weekday_on_or_after(weekday: str, month: int, day: int) -> HolidayRule:
    """Build a rule for the first ``weekday`` on or after a date; e.g. ``day=15`` gives the third in the month."""
    return lambda year: next_day(
        date_sub(make_date(year, lit(month), lit(day)), 1), weekday
    )


# The ten long-standing federal holidays of the United States.
US_FEDERAL_HOLIDAYS = {
    "New Year's Day": observed_date(1, 1),
    "Martin Luther King Jr. Day": weekday_on_or_after("Mon", 1, 15),
    "Presidents' Day": weekday_on_or_after("Mon", 2, 15),
    "Memorial Day": weekday_on_or_after("Mon", 5, 25),
    "Independence Day": observed_date(7, 4),
    "Labor Day": weekday_on_or_after("Mon", 9, 1),
    "Columbus Day": weekday_on_or_after("Mon", 10, 8),
    "Veterans Day": observed_date(11, 11),
    "Thanksgiving Day": weekday_on_or_after("Thu", 11, 22),
    "Christmas Day": observed_date(12, 25),
}


def tag_holidays(
    df: DataFrame,
    date: str,
    offsets: Sequence[int] = (0,),
    calendar: Mapping[str, HolidayRule] = US_FEDERAL_HOLIDAYS,
) -> DataFrame:
    """Add ``holiday_offset`` and ``holiday_name`` to dates whose offset in days from a holiday is in ``offsets``.

    Holidays are generated for the years in ``df`` and the adjacent years. If several match, the nearest is used.
    """
    input_years = (
        df.select(F.year(date).alias("year"))
        .distinct()
        .filter(col("year").between(2, 9998))
    )
    years = input_years.select(
        explode(sequence(col("year") - 1, col("year") + 1)).alias("year")
    )
    map_args = [
        arg for name, rule in calendar.items() for arg in (lit(name), rule(col("year")))
    ]
    holiday_lookup = (
        years.select(explode(create_map(*map_args)).alias("holiday_name", "_holiday"))
        .withColumn("holiday_offset", explode(lit(list(offsets))))
        .groupBy(date_add("_holiday", col("holiday_offset")).alias("_date"))
        .agg(
            F.min(
                struct(F.abs("holiday_offset"), "holiday_offset", "holiday_name")
            ).alias("tag")
        )
        .select("_date", "tag.holiday_offset", "tag.holiday_name")
    )
    return df.join(holiday_lookup, to_date(date) == col("_date"), "left").drop("_date")


def working_days(
    month: ColumnLike, days_off: Mapping[int, int] | None = None
) -> Column:
    """Count the weekdays (Monday to Friday) in a date's month, minus the ``days_off`` for that month number."""
    days = sequence(trunc(month, "month"), last_day(month))
    num_weekdays = size(F.filter(days, lambda day: F.weekday(day) < 5))
    return num_weekdays - coalesce(map_values(F.month(month), days_off or {}), lit(0))
