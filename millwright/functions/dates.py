"""Date, timezone-naive timestamp and duration expressions. Results are independent of the session time zone."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_format,
    dayofmonth,
    dayofyear,
    expr,
    floor,
    hour,
    last_day,
    lit,
    make_ym_interval,
    minute,
    month,
    pmod,
    quarter,
    second,
    struct,
    substring,
    to_date,
    to_timestamp_ntz,
    trunc,
    try_to_date,
    try_to_timestamp,
    weekday,
    weekofyear,
    when,
    year,
)

from millwright.columns import ColumnLike, as_column, as_list

MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration_to_micros(span: str | timedelta) -> int:
    """Convert a duration such as ``"hour"``, ``"5 days"`` or a ``timedelta`` to microseconds."""
    if isinstance(span, timedelta):
        return span // timedelta(microseconds=1)
    count, _, unit = span.rpartition(" ")
    return int(count or 1) * MICROS[unit.removesuffix("s")]


def epoch_micros(column: ColumnLike) -> Column:
    """Convert a date or naive timestamp to microseconds since the Unix epoch."""
    elapsed = as_column(column).cast("timestamp_ntz") - expr(_EPOCH)
    seconds = elapsed.cast("long")
    fraction = elapsed - expr("INTERVAL 1 SECOND") * seconds
    return seconds * MICROS["second"] + (fraction * MICROS["second"]).cast("long")


def from_epoch(column: ColumnLike, unit: str = "microsecond") -> Column:
    """Convert Unix time in the given ``unit`` to a naive UTC timestamp, or null outside the years 1 to 9999."""
    epoch_time = as_column(column)
    seconds = epoch_time * (MICROS[unit] / MICROS["second"])
    unit_interval = expr(f"INTERVAL {MICROS[unit]} MICROSECONDS")
    return when(
        seconds.between(-62_135_596_800, 253_402_300_800),
        expr(_EPOCH) + unit_interval * epoch_time,
    )


def parse_date(column: ColumnLike, formats: str | Sequence[str]) -> Column:
    """Parse a date using the first matching format. Invalid dates return null."""
    return coalesce(*[try_to_date(column, pattern) for pattern in as_list(formats)])


def parse_datetime(
    column: ColumnLike, formats: str | Sequence[str] = (), unit: str | None = None
) -> Column:
    """Parse a naive timestamp as Unix time if ``unit`` is set, else with the first matching format (default ISO)."""
    value = as_column(column)
    if unit:
        return from_epoch(value, unit)
    text = value.cast("string")
    candidates = [
        when(
            try_to_timestamp(text, lit(pattern)).isNotNull(),
            to_timestamp_ntz(text, lit(pattern)),
        )
        for pattern in as_list(formats)
    ]
    return coalesce(*candidates) if candidates else text.try_cast("timestamp_ntz")


def format_datetime(column: ColumnLike, pattern: str) -> Column:
    """Format with a Spark datetime pattern, or as a ``year`` (2024), ``quarter`` (2024Q1) or ``month`` (2024-03)."""
    period_formats = {"year": "yyyy", "quarter": "yyyy'Q'Q", "month": "yyyy-MM"}
    if pattern in period_formats:
        return date_format(to_date(column), period_formats[pattern])
    return date_format(column, pattern)


def month_index(column: ColumnLike) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(column) * 12 + month(column) - 1


def date_parts(column: ColumnLike, parts: Sequence[str]) -> list[Column]:
    """Extract calendar fields as named columns. Weekdays start at Monday = 0 and weeks are ISO weeks."""
    date = to_date(column)
    extractors = {
        "year": lambda: year(date),
        "quarter": lambda: quarter(date),
        "month": lambda: month(date),
        "day": lambda: dayofmonth(date),
        "hour": lambda: hour(column),
        "minute": lambda: minute(column),
        "second": lambda: second(column),
        "weekday": lambda: weekday(date),
        "weekend": lambda: weekday(date) >= 5,
        "iso_week": lambda: weekofyear(date),
        "day_of_year": lambda: dayofyear(date),
        "day_name": lambda: date_format(date, "EEEE"),
        "is_month_start": lambda: dayofmonth(date) == 1,
        "is_month_end": lambda: last_day(date) == date,
        "is_quarter_start": lambda: trunc(date, "quarter") == date,
        "is_quarter_end": lambda: (last_day(date) == date) & (month(date) % 3 == 0),
        "is_year_start": lambda: dayofyear(date) == 1,
        "is_year_end": lambda: dayofyear(date_add(date, 1)) == 1,
    }
    return [extractors[part]().alias(part) for part in parts]


def date_round(
    column: ColumnLike, unit: str | timedelta, mode: str = "floor"
) -> Column:
    """Round a timestamp to a multiple of ``unit`` using ``floor``, ``ceil`` or ``nearest`` (half to even)."""
    step = duration_to_micros(unit)
    micros = epoch_micros(column)
    remainder = pmod(micros, 2 * step)
    n_steps = (
        when(2 * remainder <= step, 0)
        .when(2 * remainder < 3 * step, 1)
        .otherwise(2)
        .cast("long")
    )
    offset = {
        "floor": -pmod(micros, step),
        "ceil": pmod(-micros, step),
        "nearest": n_steps * step - remainder,
    }[mode]
    return (
        as_column(column).cast("timestamp_ntz")
        + expr("INTERVAL 1 MICROSECOND") * offset
    )


def date_arithmetic(
    column: ColumnLike, *, years: int = 0, months: int = 0, **span: float
) -> Column:
    """Add calendar years and months to a timestamp, then a fixed duration given as ``timedelta`` keyword arguments."""
    calendar_interval = make_ym_interval(lit(years), lit(months))
    fixed_interval = expr(
        f"INTERVAL {duration_to_micros(timedelta(**span))} MICROSECONDS"
    )
    return as_column(column).cast("timestamp_ntz") + calendar_interval + fixed_interval


def time_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return elapsed time as a struct of ``total_seconds`` and whole ``days``, ``hours``, ``minutes``, ``seconds``."""
    total_seconds = (epoch_micros(end) - epoch_micros(start)) / MICROS["second"]
    return struct(
        total_seconds.alias("total_seconds"),
        floor(total_seconds / 86_400).alias("days"),
        pmod(floor(total_seconds / 3_600), 24).alias("hours"),
        pmod(floor(total_seconds / 60), 60).alias("minutes"),
        pmod(floor(total_seconds), 60).alias("seconds"),
    )


def parse_duration(column: ColumnLike, layout: str = "HH:MM:SS") -> Column:
    """Parse a string starting with ``HH:MM:SS``, or an ``HHMM`` number, into seconds. Invalid input returns null."""
    value = as_column(column)
    if layout == "HHMM":
        number = value.try_cast("long")
        return floor(number / 100) * 3_600 + number % 100 * 60
    if layout != "HH:MM:SS":
        raise ValueError(f"Unknown duration layout: {layout}")
    hours, minutes, seconds = (
        substring(value, start, 2).try_cast("long") for start in (1, 4, 7)
    )
    return when(
        value.rlike(r"\A\d\d:\d\d:\d\d"), hours * 3_600 + minutes * 60 + seconds
    )


def convert_timezone(column: ColumnLike, source_tz: str, target_tz: str) -> Column:
    """Convert a naive timestamp from ``source_tz`` to ``target_tz``."""
    return F.convert_timezone(lit(source_tz), lit(target_tz), column)
