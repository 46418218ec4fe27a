"""Streaming aggregations over measurements. These functions also work on batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, window

from millwright.columns import Names, as_list
from millwright.functions.conditional import present
from millwright.functions.dates import epoch_micros, duration_to_micros
from millwright.operators.aggregates import group_aggregate


def running_stats(df: DataFrame, by: Names, ts: str, key: str, value: str) -> DataFrame:
    """Compute ``min_value``, ``max_value``, ``latest_ts`` and ``latest_value``, keeping one row of state per group.

    The latest row is chosen by ``ts`` with ``key`` as the tiebreaker, so duplicates and arrival order have no effect.
    """
    latest = F.max(struct(ts, key, value))
    min_max_aggs = {"min_value": F.min(value), "max_value": F.max(value)}
    return group_aggregate(
        df.filter(present(value)),
        by,
        **min_max_aggs,
        latest_ts=latest[ts],
        latest_value=latest[value]
    )


def is_late(ts: str, arrival_ts: str, allowed_lateness: str) -> Column:
    """Return whether a row arrived more than ``allowed_lateness`` after its event time.

    Unlike a watermark, this does not depend on batch boundaries.
    """
    return epoch_micros(arrival_ts) - epoch_micros(ts) > duration_to_micros(
        allowed_lateness
    )


def aggregate_sliding_windows(
    df: DataFrame, by: Names, ts: str, width: str, slide: str, **aggregates: Column
) -> DataFrame:
    """Compute named aggregates per group and sliding event-time window, identified by ``window_start``."""
    windowed_df = df.groupBy(*as_list(by), window(ts, width, slide)).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return windowed_df.select(
        *as_list(by), col("window.start").alias("window_start"), *aggregates
    )
