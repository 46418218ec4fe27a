"""Whole-table and grouped aggregations."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_max,
    array_min,
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    product,
    size,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from millwright.columns import Names, Order, as_list, desc
from millwright.functions.conditional import any_of, present
from millwright.functions.numbers import sum_columns, ratio_or_zero
from millwright.operators.blocks import Blocks, group_size, position
from millwright.operators.lookup import join_group_stats
from millwright.operators.quantiles import quantile_columns, quantiles
from millwright.operators.sorting import sort, top_k_per_group
from millwright.operators.windows import group_transform
from millwright.runtime import checkpoint_to_parquet

AGGREGATES = {
    "sum": F.sum,
    "count": count,
    "nunique": F.count_distinct,
    "min": F.min,
    "max": F.max,
    "mean": avg,
    "var": var_samp,
    "std": stddev_samp,
    "product": product,
    "any": bool_or,
    "all": bool_and,
}


def group_aggregate(
    df: DataFrame, by: Names, dropna: bool = False, **aggs: Column | tuple[str, str]
) -> DataFrame:
    """Compute named aggregates per group, each given as an expression or a ``(column, function)`` pair.

    ``dropna`` excludes rows with a null grouping key.
    """
    keys = as_list(by)
    exprs = {
        name: AGGREGATES[spec[1]](spec[0]) if isinstance(spec, tuple) else spec
        for name, spec in aggs.items()
    }
    filtered_df = df.filter(present(*keys)) if dropna else df
    return filtered_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in exprs.items()]
    )


def aggregate(df: DataFrame, functions: Mapping[str, Names]) -> DataFrame:
    """Return one row of whole-table aggregates, named ``<column>_<function>``."""
    aggs = {
        f"{column}_{name}": (column, name)
        for column, names in functions.items()
        for name in as_list(names)
    }
    return group_aggregate(df, (), **aggs)


def group_having(
    df: DataFrame, by: Names, condition: Column | str, **aggs: Column | tuple[str, str]
) -> DataFrame:
    """Aggregate by group and keep the groups that satisfy ``condition``, like SQL ``HAVING``."""
    return group_aggregate(df, by, **aggs).filter(condition)


def conditional_share(
    df: DataFrame, by: Names, column: str, condition: Column
) -> DataFrame:
    """Return each group's conditional sum (``matching``), overall sum (``total``) and their ratio (``share``).

    Nulls count as 0.
    """
    sums_df = group_aggregate(
        df,
        by,
        matching=zeroifnull(F.sum(when(condition, col(column)))),
        total=zeroifnull(F.sum(column)),
    )
    return sums_df.withColumn("share", ratio_or_zero("matching", "total"))


def count_distinct(
    df: DataFrame,
    columns: Names,
    by: Names = (),
    dropna: bool = True,
    exact: bool = True,
) -> DataFrame:
    """Return the exact or approximate ``distinct_count`` per group. Null counts as a value unless ``dropna`` is set."""
    names = as_list(columns)
    value = when(present(*names) | lit(not dropna), struct(*names))
    return group_aggregate(
        df,
        by,
        distinct_count=(
            F.count_distinct(value) if exact else approx_count_distinct(value)
        ),
    )


def value_counts(df: DataFrame, column: str, dropna: bool = True) -> DataFrame:
    """Return a frequency table with each value's ``qty`` and ``share``, most frequent first."""
    counts_df = group_transform(
        group_aggregate(df, column, dropna, qty=count("*")), (), _all=F.sum("qty")
    )
    return sort(
        counts_df.select(column, "qty", (col("qty") / col("_all")).alias("share")),
        [desc("qty"), column],
    )


def describe(
    df: DataFrame,
    columns: Names,
    by: Names = (),
    percentiles: Sequence[int] = (25, 50, 75),
) -> DataFrame:
    """Return summary statistics per group and ``column_name``.

    The statistics are ``n``, ``mean``, ``std``, ``min``, ``max`` and exact percentiles such as ``p25``.
    """
    names = as_list(columns)
    keys = [*as_list(by), "column_name"]
    numeric_df = df.select(*as_list(by), *[col(name).cast("double") for name in names])
    long_df = numeric_df.unpivot(as_list(by), names, "column_name", "value")
    aggs = {"n": ("value", "count")} | {
        name: ("value", name) for name in ("mean", "std", "min", "max")
    }
    percentiles_df = quantile_columns(
        long_df, "value", keys, **{f"p{pct}": pct / 100 for pct in percentiles}
    )
    return join_group_stats(
        group_aggregate(long_df, keys, **aggs), percentiles_df, keys
    )


def shape_aggregates(column: str) -> dict[str, Column]:
    """Build aggregate expressions for ``n``, ``skewness`` and excess ``kurtosis``, without bias correction.

    Skewness and kurtosis are null when all values are equal.
    """
    has_variance = F.min(column) < F.max(column)
    return {
        "n": count(column),
        "skewness": when(has_variance, F.skewness(column)),
        "kurtosis": when(has_variance, F.kurtosis(column)),
    }


def moments(df: DataFrame, column: str, by: Names = (), bias: bool = True) -> DataFrame:
    """Return ``n``, ``skewness`` and excess ``kurtosis`` per group. ``bias=False`` corrects for sample size."""
    moments_df = group_aggregate(df, by, **shape_aggregates(column))
    if bias:
        return moments_df
    n = col("n").cast("double")
    skewness = when(n > 2, col("skewness") * sqrt(n * (n - 1)) / (n - 2))
    kurtosis = when(
        n > 3, ((n + 1) * col("kurtosis") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return moments_df.withColumns({"skewness": skewness, "kurtosis": kurtosis})


def arg_extreme(
    df: DataFrame, value_col: str, label_col: str, by: Names = (), largest: bool = True
) -> DataFrame:
    """Return each group's maximum or minimum value with its label. Ties resolve to the smallest label."""
    non_null_df = df.filter(present(value_col)).select(
        *as_list(by), label_col, value_col
    )
    return top_k_per_group(
        non_null_df, by, [desc(value_col) if largest else value_col, label_col], 1
    ).drop("position")


def group_nth(
    df: DataFrame, by: Names, order_by: Order, positions: Sequence[int]
) -> DataFrame:
    """Return the rows at the given positions in each group, where 0 is the first and -1 the last."""
    numbered_df = (
        Blocks.of(df, by, order_by).add(_row=position(), _size=group_size()).frame()
    )
    is_selected = any_of(
        col("_row") == (n + 1 if n >= 0 else col("_size") + n + 1) for n in positions
    )
    return numbered_df.filter(is_selected).drop("_row", "_size")


def top_n_share(df: DataFrame, by: Names, column: str, n: int) -> DataFrame:
    """Return each group's ``total``, the sum of its top ``n`` values (``top_total``) and the ratio ``top_share``."""
    top_df = top_k_per_group(df.select(*as_list(by), column), by, desc(column), n)
    totals_df = join_group_stats(
        group_aggregate(df, by, total=F.sum(column)),
        group_aggregate(top_df, by, top_total=F.sum(column)),
        by,
    )
    return totals_df.withColumn("top_share", try_divide("top_total", "total"))


def row_aggregate(df: DataFrame, columns: Sequence[str], function: str) -> DataFrame:
    """Aggregate row-wise across columns, ignoring nulls.

    ``sum``, ``mean``, ``min`` and ``max`` add a column ``row_<function>``. ``cumsum`` and ``percent`` replace the
    input columns.
    """
    values = [zeroifnull(name) for name in columns]
    if function == "cumsum":
        return df.withColumns(
            {
                name: sum_columns([col(name), *values[:i]])
                for i, name in enumerate(columns)
            }
        )
    if function == "percent":
        return df.withColumns(
            {name: try_divide(100 * col(name), sum_columns(values)) for name in columns}
        )
    non_null_values = array_compact(array(*columns))
    exprs = {
        "sum": sum_columns(values),
        "mean": try_divide(sum_columns(values), size(non_null_values)),
        "min": array_min(non_null_values),
        "max": array_max(non_null_values),
    }
    return df.withColumn(f"row_{function}", exprs[function])


def bin_quantile(
    df: DataFrame, column: str, q: int, by: Names = (), name: str = "bin"
) -> DataFrame:
    """Assign rows to ``q`` exact quantile bins, numbered from 1. Unlike ``ntile``, equal values share a bin."""
    quantiles_df = quantiles(df, column, [i / q for i in range(1, q)], by)
    edges_df = checkpoint_to_parquet(
        group_aggregate(quantiles_df, by, _edges=collect_list("quantile"))
    )
    bin_index = size(F.filter("_edges", lambda edge: edge < col(column)))
    return (
        join_group_stats(df, edges_df, by)
        .withColumn(name, when(present(column), bin_index + 1))
        .drop("_edges")
    )


def _bin_count(rule: int | str, n: int, skewness: float | None) -> int:
    if rule == "sqrt":
        return math.isqrt(n)
    if rule == "sturges":
        return math.ceil(math.log2(n) + 1)
    if rule == "doane":
        skew_z_score = (
            abs(skewness or 0) / math.sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))
            if n > 2
            else 0
        )
        return math.ceil(1 + math.log2(n) + math.log2(1 + skew_z_score))
    return int(rule)


def histogram(
    df: DataFrame, columns: Names, bins: int | str = "sturges", by: Names = ()
) -> DataFrame:
    """Count rows in equal-width bins of one or more columns. All groups share the same bins.

    ``bins`` is a bin count or one of the rules ``sturges``, ``sqrt`` or ``doane``. Each non-empty bin has a zero-based
    ``<column>_bin``, the edges ``<column>_low`` and ``<column>_high``, and its ``qty``, ``share`` of the group and
    ``density``. Bins include their lower edge; the last bin also includes its upper edge.
    """
    names, keys = as_list(columns), as_list(by)
    valid_df = df.filter(present(*names))
    stat_exprs = [array(F.min(name), F.max(name), F.skewness(name)) for name in names]
    n, *column_stats = valid_df.agg(count("*"), *stat_exprs).collect()[0]
    bin_cols, edges, bin_volume = [], {}, 1.0
    for name, (low, high, skewness) in zip(names, column_stats):
        low, value_range = (low, high - low) if n else (0.0, 0.0)
        num_bins = _bin_count(bins, max(n, 1), skewness if value_range else 0)
        bin_index = floor(ratio_or_zero((col(name) - low) * num_bins, lit(value_range)))
        bin_cols.append(
            least(bin_index, lit(num_bins - 1)).cast("int").alias(f"{name}_bin")
        )
        edges[f"{name}_low"] = low + col(f"{name}_bin") * value_range / num_bins
        edges[f"{name}_high"] = low + (col(f"{name}_bin") + 1) * value_range / num_bins
        bin_volume *= value_range / num_bins
    hist_df = group_transform(
        valid_df.groupBy(*keys, *bin_cols).agg(count("*").alias("qty")),
        keys,
        _all=F.sum("qty"),
    )
    share = col("qty") / col("_all")
    return hist_df.withColumns(
        {**edges, "share": share, "density": try_divide(share, lit(bin_volume))}
    ).drop("_all")


def box_stats(
    df: DataFrame,
    column: str,
    by: Names = (),
    iqr_factor: float = 1.5,
    **extra_aggs: Column,
) -> DataFrame:
    """Compute box plot statistics per group, along with any ``extra_aggs``.

    ``q1``, ``median`` and ``q3`` are exact. ``whisker_low`` and ``whisker_high`` are the most extreme values within
    ``iqr_factor`` interquartile ranges of the box, and ``outlier_qty`` counts the values beyond them.
    """
    value = col(column)
    q1 = col("q1")
    q3 = col("q3")
    is_inlier = value.between(q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
    quartiles_df = checkpoint_to_parquet(
        quantile_columns(df, column, by, q1=0.25, median=0.5, q3=0.75)
    )
    return group_aggregate(
        join_group_stats(df.filter(present(column)), quartiles_df, by),
        [*as_list(by), "q1", "median", "q3"],
        whisker_low=F.min(when(is_inlier, value)),
        whisker_high=F.max(when(is_inlier, value)),
        outlier_qty=count_if(~is_inlier),
        **extra_aggs,
    )


def region_rates(
    counts_df: DataFrame,
    groups_df: DataFrame,
    region_col: str,
    regions: Sequence[str],
    events_col: str,
    exposure_col: str,
    num_classes: int = 6,
) -> DataFrame:
    """Build choropleth data for each row of ``groups_df``: every region's counts, ``rate`` per 100 and ``rate_class``.

    ``counts_df`` holds integer counts, one row per group and region; missing regions are filled with zeros. The class
    is the rate divided by the group's maximum rate, scaled to ``num_classes - 1`` and floored using exact arithmetic.
    """
    keys = [*groups_df.columns, region_col]
    grid_df = groups_df.withColumn(region_col, explode(lit(list(regions))))
    rates_df = join_group_stats(grid_df, counts_df, keys).fillna(
        0, [events_col, exposure_col]
    )
    rates_df = rates_df.withColumn(
        "rate", ratio_or_zero(100 * col(events_col), exposure_col)
    )
    events, exposure = (
        col(name).cast("decimal(16,0)") for name in (events_col, exposure_col)
    )
    max_rate = F.max(struct("rate", events.alias("events"), exposure.alias("exposure")))
    max_rate = max_rate.over(Window.partitionBy(*groups_df.columns))
    ratio_cols = {
        "_above": events * max_rate["exposure"] * (num_classes - 1),
        "_below": exposure * max_rate["events"],
    }
    rate_class = F.expr("CASE WHEN _below > 0 THEN _above DIV _below ELSE 0 END").cast(
        "int"
    )
    return (
        rates_df.withColumns(ratio_cols)
        .withColumn("rate_class", rate_class)
        .drop(*ratio_cols)
    )
