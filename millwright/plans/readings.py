"""Time series jobs for readings and events: resampling, gap filling, rolling statistics and control limits."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_add,
    greatest,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from millwright.functions.conditional import case_when, category_index, present
from millwright.functions.dates import (
    convert_timezone,
    date_parts,
    date_round,
    format_datetime,
)
from millwright.functions.hashing import hash_bucket
from millwright.functions.numbers import exact_sum
from millwright.operators.aggregates import group_aggregate, row_aggregate
from millwright.operators.blocks import Blocks, RunningAggregate
from millwright.operators.cleaning import (
    directional_fill_value,
    interpolated_value,
    with_nearest_non_null,
)
from millwright.operators.folds import Fold, fold_groups
from millwright.operators.joins import asof_grid
from millwright.operators.reliability import control
from millwright.operators.reshape import melt, pivot, tidy
from millwright.operators.selection import select_columns, slice_rows, slice_time
from millwright.operators.sets import union_all
from millwright.operators.stats.sketches import duration_curve_aggregator
from millwright.operators.timeseries.periods import resample
from millwright.operators.windows import (
    group_transform,
    lagged,
    moving,
    rolling_time,
    row_number,
    shift,
)
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting, task_count
from millwright.sources.stored import JobOutput
from millwright.sources.tables import distinct_readings, read_table

READING_ORDER = ["ts", "reading_id"]
GRAINS = ("hour", "day", "week", "month")
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def _load_meter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_to_parquet(
        distinct_readings(spark, data_dir, "meter_id", "ts", "value").filter(
            present("value")
        )
    )


def readings_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each plant's power usage by hour, day, week and month, filling in empty periods.

    Readings are pre-aggregated once by hour, and every grain is rolled up from the hourly aggregates.
    """
    readings = distinct_readings(
        spark, data_dir, "plant_location", "ts", "value"
    ).withColumn("hour", date_round("ts", "hour"))
    sortable_reading = when(present("value"), struct(*READING_ORDER, "value"))
    hourly_aggs = {
        "readings": count("value"),
        "total": zeroifnull(F.sum("value")),
        "first": F.min(sortable_reading),
        "last": F.max(sortable_reading),
    }
    hourly = checkpoint_to_parquet(
        group_aggregate(readings, ["plant_location", "hour"], **hourly_aggs)
    )
    rollup_aggs = {
        "readings": F.sum("readings"),
        "total": F.sum("total"),
        "first_reading": F.min("first")["value"],
        "last_reading": F.max("last")["value"],
    }
    resampled_by_grain = {
        grain: resample(
            hourly,
            "hour",
            grain,
            "plant_location",
            {"readings": 0, "total": 0.0},
            **rollup_aggs,
        )
        for grain in GRAINS
    }
    return union_all(resampled_by_grain, "grain").select(
        "plant_location", "grain", "period", *rollup_aggs
    )


def readings_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing meter values by forward fill (limited to one row), backward fill and linear interpolation."""
    readings = checkpoint_to_parquet(
        distinct_readings(spark, data_dir, "meter_id", "ts", "value")
    )
    return with_nearest_non_null(readings, "value", "meter_id", READING_ORDER).select(
        "reading_id",
        "meter_id",
        "value",
        directional_fill_value("forward", limit=1).alias("forward"),
        directional_fill_value("backward").alias("backward"),
        interpolated_value().alias("interpolated"),
    )


def readings_asof_grid(
    spark: SparkSession, data_dir: str, step: str = "6 hours"
) -> DataFrame:
    """Align irregular readings to a regular time grid, using each meter's latest value as of every tick."""
    readings = read_table(
        spark, data_dir, "plant_readings", "meter_id", *READING_ORDER, "value"
    ).filter(present("value"))
    grid = asof_grid(readings, "ts", "meter_id", step, tie_break="reading_id")
    return grid.select(
        "meter_id",
        "tick",
        "value",
        col("ts").alias("reading_ts"),
        (col("ts") == col("tick")).alias("on_tick"),
    )


def readings_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's change, rolling statistics over five rows and five days, and running maximum."""
    row_stats = Blocks.of(
        _load_meter_values(spark, data_dir), "meter_id", READING_ORDER
    ).add(
        prev_value=lagged("value"),
        mean_5=moving("value", 5),
        max_5=moving("value", 5, "max"),
        running_max=RunningAggregate("max", "value"),
    )
    rolling_stats = rolling_time(
        checkpoint_to_parquet(row_stats.frame()),
        "value",
        "meter_id",
        READING_ORDER,
        "5 days",
        count_5d="count",
        mean_5d="mean",
    )
    change = (col("value") - col("prev_value")).alias("change")
    return rolling_stats.select(
        "reading_id",
        "meter_id",
        "prev_value",
        change,
        "mean_5",
        "max_5",
        "count_5d",
        "mean_5d",
        "running_max",
    )


def control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that fall outside the limits of their meter's individuals control chart."""
    chart = control.control_chart(
        _load_meter_values(spark, data_dir), "value", "meter_id", READING_ORDER
    )
    return chart.filter("out_of_control").drop("out_of_control")


def event_local_calendar(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Convert UTC events to local time, adding calendar fields and the seconds since the user's previous event."""
    events = read_table(spark, data_dir, "events", "event_id", "user_id", "ts").filter(
        present("ts")
    )
    user_timestamps = checkpoint_to_parquet(
        events.select("user_id", "ts").filter(present("user_id")).distinct()
    )
    with_previous = events.join(
        shift(user_timestamps, "ts", "user_id", "ts", name="previous_ts"),
        ["user_id", "ts"],
        "left",
    )
    return with_previous.withColumn(
        "local_ts", convert_timezone("ts", "UTC", zone)
    ).select(
        "event_id",
        "local_ts",
        *date_parts("local_ts", ["weekday", "iso_week"]),
        format_datetime("local_ts", "quarter").alias("quarter_label"),
        *date_parts("local_ts", ["is_month_end"]),
        date_round("local_ts", "hour", "nearest").alias("nearest_hour"),
        (col("ts") - col("previous_ts")).cast("long").alias("gap_seconds"),
    )


def plant_week_sheet(
    spark: SparkSession,
    data_dir: str,
    first: str = "2023-01",
    last: str = "2023-04",
    start: int = 1,
    stop: int | None = None,
    columns: Sequence[str] = (),
    of_type: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Pivot a period's power usage to one row per plant, week and measure, with weekday columns and totals.

    ``first`` and ``last`` are inclusive bounds, each a full year, month or day. The result is paginated from position
    ``start`` to ``stop``, inclusive, and can be restricted to ``columns`` or to the data type ``of_type``, such as
    double. The same metrics are published as ``tidy_sheet``, with one row per plant, week and weekday and one column
    per measure.
    """
    non_null_readings = distinct_readings(
        spark, data_dir, "plant_location", "ts", "value"
    ).filter(present("value"))
    readings = slice_time(non_null_readings, "ts", str(first), str(last))
    calendar_cols = {
        "week_end": date_add(to_date("ts"), 6 - weekday("ts")),
        "weekday": weekday("ts"),
    }
    week_keys = ["plant_location", "week_end"]
    measures = {"power": exact_sum("value"), "readings": count("*")}
    daily = group_aggregate(
        readings.withColumns(calendar_cols), [*week_keys, "weekday"], **measures
    )
    melted = melt(daily, [*week_keys, "weekday"], (), "measure")
    wide_df = checkpoint_to_parquet(
        pivot(
            melted,
            [*week_keys, "measure"],
            "weekday",
            "value",
            dict(enumerate(WEEKDAYS)),
        )
    )
    tidy_df = tidy(wide_df, week_keys, "measure", WEEKDAYS, "weekday", list(measures))
    JobOutput(spark, output).publish(
        "tidy_sheet", tidy_df.orderBy(*week_keys, category_index("weekday", WEEKDAYS))
    )

    with_totals = row_aggregate(
        row_aggregate(wide_df, WEEKDAYS, "sum"), WEEKDAYS, "mean"
    )
    derived_cols = {
        "weekend_share": try_divide(
            zeroifnull("sat") + zeroifnull("sun"), "week_total"
        ),
        "top_day": case_when(
            (col(day) >= greatest(*WEEKDAYS) - 1e-6, day) for day in WEEKDAYS
        ),
    }
    report = with_totals.withColumnsRenamed(
        {"row_sum": "week_total", "row_mean": "day_mean"}
    ).withColumns(derived_cols)
    page = row_number(report, (), ["week_end", "plant_location", "measure"], "position")
    if start > 1 or stop is not None:
        page = slice_rows(checkpoint_to_parquet(page), "position", start - 1, stop)
    dtype = type(DataType.fromDDL(of_type)) if of_type else None
    return select_columns(page, columns, dtype) if columns or dtype else page


def meter_load_duration(
    spark: SparkSession, data_dir: str, fold: Fold = duration_curve_aggregator("value")
) -> DataFrame:
    """Compute each meter's load-duration curve.

    ``level`` is the value that ``pct`` percent of the meter's ``n`` readings reach, accurate to within 0.5%. Pass a
    different ``fold`` to compute another aggregate of the finite values. Meters with many readings are salted across
    partitions to limit skew.
    """
    readings = read_table(
        spark, data_dir, "plant_readings", "reading_id", "meter_id", "value"
    )
    num_buckets = ceil(count("*") / get_tuning_setting(spark, "minBlockRows", 32_768))
    salted = (
        group_transform(
            readings.filter(F.abs("value") < math.inf), "meter_id", part=num_buckets
        )
        .withColumn("part", hash_bucket(col("part"), "reading_id"))
        .repartition(task_count(spark), "meter_id", "part")
        .distinct()
    )
    return fold_groups(salted.select("meter_id", "value"), "meter_id", fold)
