"""Deduplication, null handling and grouping of rare categories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    struct,
    try_divide,
    when,
)

from millwright.columns import Names, Order, as_list, desc, quoted, reverse_sort_order
from millwright.functions.conditional import present
from millwright.operators.blocks import Blocks, WindowFrame, RunningAggregate, position
from millwright.operators.lookup import join_group_stats
from millwright.operators.quality import null_shares
from millwright.operators.quantiles import quantile_columns
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import row_number
from millwright.runtime import checkpoint_to_parquet


def distinct(df: DataFrame, columns: Names = ()) -> DataFrame:
    """Return the distinct rows, or the distinct values of the given columns."""
    return df.select(*as_list(columns) or ["*"]).distinct()


def deduplicate(
    df: DataFrame, keys: Names, order_by: Order, keep: str = "first"
) -> DataFrame:
    """Keep the ``first`` or ``last`` row per key, unlike ``dropDuplicates``, which keeps an arbitrary one."""
    order = {"first": order_by, "last": reverse_sort_order(order_by)}[keep]
    return top_k_per_group(df, keys, order, 1, "_row").drop("_row")


def find_duplicates(
    df: DataFrame, keys: Names, order_by: Order | None = None
) -> DataFrame:
    """Return the duplicate keys with their row count in ``copies``.

    With ``order_by``, return all rows instead and flag those after the first per key as ``is_duplicate``.
    """
    if order_by is None:
        return (
            df.groupBy(*as_list(keys))
            .agg(count("*").alias("copies"))
            .filter("copies > 1")
        )
    return (
        row_number(df, keys, order_by, "_row")
        .withColumn("is_duplicate", col("_row") > 1)
        .drop("_row")
    )


def zero_repeated_amounts(
    df: DataFrame,
    key: Names,
    order_by: Order,
    amount_cols: Names,
    row_num_col: str = "row_num",
) -> DataFrame:
    """Number the detail rows per key and zero the header amounts on all but the first to avoid double counting."""
    is_first = col(row_num_col) == 1
    amount_exprs = {
        name: when(is_first, col(name)).otherwise(0) for name in as_list(amount_cols)
    }
    return row_number(df, key, order_by, row_num_col).withColumns(amount_exprs)


def drop_nulls(
    df: DataFrame, how: str = "any", thresh: int | None = None, subset: Names = ()
) -> DataFrame:
    """Drop rows where ``any`` or ``all`` of the columns are null, or with fewer than ``thresh`` non-null values."""
    return df.dropna(how, thresh, as_list(subset) or None)


def drop_sparse_columns(df: DataFrame, max_null_pct: float = 50) -> DataFrame:
    """Drop columns whose null percentage exceeds ``max_null_pct``."""
    return df.drop(
        *[name for name, pct in null_shares(df).items() if pct > max_null_pct]
    )


def group_mode(
    df: DataFrame, column: str, by: Names = (), name: str = "mode"
) -> DataFrame:
    """Return each group's most frequent non-null value. Ties resolve to the smallest value."""
    keys = as_list(by)
    counts_df = df.filter(present(column)).groupBy(*keys, column).count()
    return deduplicate(counts_df, keys, [desc("count"), column]).select(
        *keys, col(column).alias(name)
    )


def fill_nulls(
    df: DataFrame,
    values: Mapping[str, object] | None = None,
    by: Names = (),
    **strategies: str,
) -> DataFrame:
    """Impute nulls with constant ``values`` or with the group's ``mean``, ``median`` or ``mode``."""
    stat_builders = {
        "mean": lambda column: df.groupBy(*as_list(by)).agg(avg(column).alias("_fill")),
        "median": lambda column: quantile_columns(df, column, by, _fill=0.5),
        "mode": lambda column: group_mode(df, column, by, "_fill"),
    }
    filled_df = df.fillna(dict(values)) if values else df
    for column, strategy in strategies.items():
        filled_df = join_group_stats(filled_df, stat_builders[strategy](column), by)
        filled_df = filled_df.withColumn(column, coalesce(column, "_fill")).drop(
            "_fill"
        )
    return filled_df


def with_nearest_non_null(
    df: DataFrame, column: str, by: Names, order_by: Order
) -> DataFrame:
    """Add the nearest preceding and following non-null values as ``known_before`` and ``known_after``.

    Each is a struct of the ``value`` and its ``distance`` in rows. A non-null row gets its own value at distance 0.
    """
    non_null = when(present(column), struct("_row", col(column).alias("value")))
    blocks = Blocks.of(df, by, order_by).add(_row=position())
    nearest_df = blocks.add(
        known_before=RunningAggregate("max", non_null),
        known_after=RunningAggregate("min", non_null, WindowFrame.ONWARD),
    ).frame()

    def with_distance(side: str) -> Column:
        return struct(
            col(f"{side}.value"),
            F.abs(col("_row") - col(f"{side}._row")).alias("distance"),
        )

    return nearest_df.withColumns(
        {side: with_distance(side) for side in ("known_before", "known_after")}
    ).drop("_row")


def directional_fill_value(direction: str, limit: int | None = None) -> Column:
    """Return the ``forward`` or ``backward`` fill value from at most ``limit`` rows away.

    Requires the columns added by ``with_nearest_non_null``.
    """
    nearest = col({"forward": "known_before", "backward": "known_after"}[direction])
    return (
        nearest["value"]
        if limit is None
        else when(nearest["distance"] <= limit, nearest["value"])
    )


def interpolated_value(inside_only: bool = False) -> Column:
    """Return the value linearly interpolated by row position between the nearest non-null values.

    Requires the columns added by ``with_nearest_non_null``.
    """
    before = col("known_before")
    after = col("known_after")
    slope = try_divide(
        after["value"] - before["value"], before["distance"] + after["distance"]
    )
    value = when(before["distance"] == 0, before["value"]).otherwise(
        before["value"] + slope * before["distance"]
    )
    return value if inside_only else coalesce(value, before["value"])


def fill_directional(
    df: DataFrame,
    column: str,
    by: Names,
    order_by: Order,
    direction: str = "forward",
    limit: int | None = None,
) -> DataFrame:
    """Fill nulls from the nearest earlier (``forward``) or later (``backward``) value, at most ``limit`` rows away."""
    nearest_df = with_nearest_non_null(df, column, by, order_by)
    return nearest_df.withColumn(column, directional_fill_value(direction, limit)).drop(
        "known_before", "known_after"
    )


def interpolate_linear(
    df: DataFrame, column: str, by: Names, order_by: Order, inside_only: bool = False
) -> DataFrame:
    """Linearly interpolate nulls by row position. Trailing nulls are forward-filled unless ``inside_only`` is set."""
    nearest_df = with_nearest_non_null(df, column, by, order_by)
    return nearest_df.withColumn(column, interpolated_value(inside_only)).drop(
        "known_before", "known_after"
    )


def clean_by_null_tier(
    df: DataFrame,
    low: float = 5,
    high: float = 50,
    use_commonest: Names = (),
    placeholder: str = "Unknown",
) -> DataFrame:
    """Clean each column according to its null percentage.

    At or above ``high``, the column is dropped. Below ``low``, rows where it is null are dropped. In between, null
    strings become ``placeholder``. Retained columns listed in ``use_commonest`` are imputed with their mode instead.
    """
    null_pcts = null_shares(df)
    retained_cols = [name for name in df.columns if null_pcts[name] < high]
    mode_cols = [name for name in as_list(use_commonest) if name in retained_cols]
    required_cols = [quoted(name) for name in retained_cols if null_pcts[name] < low]
    filled_df = fill_nulls(
        df.select(*map(quoted, retained_cols)), **dict.fromkeys(mode_cols, "mode")
    )
    return filled_df.filter(present(*required_cols)).fillna(placeholder)


def collapse_rare(
    df: DataFrame,
    column: str,
    keep: Sequence[str] | None = None,
    min_count: int = 2,
    counted_on: DataFrame | None = None,
    other_label: str = "Other",
) -> DataFrame:
    """Replace rare categories with ``other_label``.

    A value is rare if it is not in ``keep`` or, when ``keep`` is omitted, occurs fewer than ``min_count`` times. Counts
    come from ``counted_on`` if given, otherwise from ``df``. Nulls are preserved.
    """
    value = col(column)
    if keep is not None:
        return df.withColumn(
            column, when(~value.isin(list(keep)), other_label).otherwise(value)
        )
    counts_df = (
        (df if counted_on is None else counted_on)
        .groupBy(column)
        .agg(count("*").alias("_seen"))
    )
    joined_df = join_group_stats(
        df, checkpoint_to_parquet(counts_df.filter(col("_seen") >= min_count)), column
    )
    return joined_df.withColumn(
        column, when(value.isNotNull() & isnull("_seen"), other_label).otherwise(value)
    ).drop("_seen")
