"""Join operators. Spark picks the strategy from runtime statistics and handles skew; no broadcast is forced."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lead,
    lit,
    pmod,
    raise_error,
    struct,
    when,
)

from millwright.columns import Names, as_list, quoted
from millwright.functions.conditional import case_when, present
from millwright.functions.dates import epoch_micros, from_epoch, duration_to_micros
from millwright.operators.lookup import join_group_stats, explode_range
from millwright.operators.windows import row_number
from millwright.runtime import checkpoint_to_parquet

MAX_DOMAIN_ROWS = 100_000


def join(
    left: DataFrame,
    right: DataFrame,
    on: Names,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, suffixing overlapping non-key columns. Null keys match only if ``null_safe`` is set."""
    keys = as_list(on)
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(keys)
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    if not null_safe:
        return left.join(right, keys, how)
    left, right = (
        side.withColumn("_key", struct(*keys)).drop(*keys) for side in (left, right)
    )
    return left.join(right, "_key", how).select("_key.*", "*").drop("_key")


join_inner = partial(join, how="inner")
join_left = partial(join, how="left")
join_right = partial(join, how="right")
join_full = partial(join, how="full")


def _filter_by_keys(
    left: DataFrame, right: DataFrame, on: Names, how: str
) -> DataFrame:
    keys = as_list(on)
    return join_group_stats(
        left, right.select(*keys).filter(present(*keys)).distinct(), keys, how
    )


def join_semi(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Return the left rows whose key exists in ``right``. Right keys are deduplicated before the shuffle."""
    return _filter_by_keys(left, right, on, "left_semi")


def join_anti(left: DataFrame, right: DataFrame, on: Names) -> DataFrame:
    """Return the left rows whose key does not exist in ``right``."""
    return _filter_by_keys(left, right, on, "left_anti")


def join_cross(df: DataFrame, *domains: DataFrame) -> DataFrame:
    """Cross join ``df`` with small domain tables, such as months or classes, to build a complete grid.

    Each domain is passed as a single array and exploded in place. The job fails if one exceeds ``MAX_DOMAIN_ROWS``.
    """
    for domain in domains:
        domain_rows = collect_list(struct(*map(quoted, domain.columns)))
        size_error = raise_error(f"A domain has more than {MAX_DOMAIN_ROWS} rows.")
        validated_domain = domain.limit(MAX_DOMAIN_ROWS + 1).agg(
            when(count("*") > MAX_DOMAIN_ROWS, size_error).otherwise(domain_rows)
        )
        df = (
            df.withColumn("_domain", validated_domain.scalar())
            .select("*", inline("_domain"))
            .drop("_domain")
        )
    return df


class Dimension(NamedTuple):
    """A dimension table, the foreign key ``on`` that references its ``key``, and a prefix for the added columns."""

    table: DataFrame
    on: str
    key: str | None = None
    prefix: str = ""


def enrich(
    fact: DataFrame, dimensions: Sequence[Dimension], how: str = "left"
) -> DataFrame:
    """Join a fact table to its dimensions. Prefixes allow role-playing dimensions, such as origin and destination."""
    for table, on, key, prefix in dimensions:
        fact = fact.join(
            table.toDF(
                *[
                    on if name == (key or on) else prefix + name
                    for name in table.columns
                ]
            ),
            on,
            how,
        )
    return fact


def filter_by_scalar(
    df: DataFrame, condition: Callable[[Column], Column], subquery: DataFrame
) -> DataFrame:
    """Filter rows by a condition built from the result of a scalar ``subquery``."""
    return df.filter(condition(subquery.scalar()))


def aligned_arithmetic(
    left: DataFrame,
    right: DataFrame,
    key: Names,
    op: Callable[[Column, Column], Column],
    fill: float | None = None,
) -> DataFrame:
    """Apply ``op`` to the shared columns of two DataFrames, aligned on ``key``. Duplicate keys fan out.

    An unmatched key yields null, unless ``fill`` provides a default for the missing side.
    """
    keys = as_list(key)

    def fill_nulls(name: str) -> Column:
        return coalesce(col(name), lit(fill))

    shared_cols = [
        name for name in left.columns if name in right.columns and name not in keys
    ]
    return join_full(left, right, keys).select(
        *keys,
        *[
            op(fill_nulls(f"{name}_x"), fill_nulls(f"{name}_y")).alias(name)
            for name in shared_cols
        ],
    )


def asof_grid(
    df: DataFrame,
    ts: str,
    by: Names,
    step: str | timedelta,
    tie_break: Names = (),
    carry: bool = True,
) -> DataFrame:
    """Resample each group to a regular grid within its time span, taking the latest row at or before each ``tick``.

    Timestamp ties go to the largest ``tie_break``. ``carry`` forward-fills; otherwise a row must fall on the tick.
    Rows are aggregated to one per tick before windowing, so the grid bounds a group's size even for dense input.
    """
    keys = as_list(by)
    step_micros = duration_to_micros(step)
    sort_cols = list(
        dict.fromkeys(
            [
                ts,
                *as_list(tie_break),
                *[name for name in df.columns if name not in keys],
            ]
        )
    )
    micros, slot = col("_micros"), col("_slot")
    latest = (
        df.filter(present(ts))
        .withColumn("_micros", epoch_micros(ts))
        .groupBy(*keys, (micros + pmod(-micros, step_micros)).alias("_slot"))
        .agg(F.max(struct(*sort_cols)).alias("_row"), F.max(micros).alias("_micros"))
    )
    last_tick = coalesce(
        lead(slot).over(Window.partitionBy(*keys).orderBy(slot)) - step_micros, micros
    )
    tick_ranges = latest.withColumn("_last", last_tick).filter(slot <= col("_last"))
    ticks = explode_range(
        tick_ranges.select("*", "_row.*"), "_tick", slot, col("_last"), step_micros
    )
    is_match = lit(carry) | (col("_tick") == micros)
    values = [when(is_match, col(name)).alias(name) for name in sort_cols]
    return ticks.select(*keys, from_epoch("_tick").alias("tick"), *values)


def tag_intervals(
    df: DataFrame, ts: str, intervals: Mapping[str, tuple], name: str = "interval"
) -> DataFrame:
    """Label each row with the first named interval containing its timestamp (bounds inclusive), without a join."""
    dtype = df.schema[ts].dataType
    branches = [
        (col(ts).between(lit(start).cast(dtype), lit(end).cast(dtype)), label)
        for label, (start, end) in intervals.items()
    ]
    return df.withColumn(name, case_when(branches).cast("string"))


def normalize_to_star(
    df: DataFrame, dimensions: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split a flat table into fact and dimension tables. ``dimensions`` maps surrogate key names to their columns.

    Surrogate keys number a dimension's distinct rows from 1 in sorted order, so they are deterministic across runs.
    """
    fact, tables = df, {}
    for key, columns in dimensions.items():
        tables[key] = checkpoint_to_parquet(
            row_number(
                checkpoint_to_parquet(df.select(*columns).distinct()), (), columns, key
            )
        )
        fact = join_group_stats(fact, tables[key], columns)
    return (
        fact.drop(*[name for columns in dimensions.values() for name in columns]),
        tables,
    )
