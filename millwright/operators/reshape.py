"""Reshaping operators: pivot, unpivot, subtotals and flattening of nested data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from millwright.columns import Names, as_list, desc, quoted
from millwright.operators.aggregates import AGGREGATES, group_aggregate
from millwright.operators.joins import join_cross
from millwright.operators.lookup import join_group_stats
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import group_transform
from millwright.runtime import checkpoint_to_parquet


def melt(
    df: DataFrame,
    ids: Names,
    columns: Names = (),
    variable: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` from wide to long format. Defaults to all columns except ``ids``."""
    return df.unpivot(
        as_list(ids),
        [quoted(name) for name in as_list(columns)] or None,
        variable,
        value,
    )


def _pivot_values(
    df: DataFrame,
    index: Names,
    column: str,
    agg_expr: Column,
    names: Sequence | Mapping | None,
) -> DataFrame:
    keys = as_list(index)
    wide_df = (
        df.groupBy(*keys)
        .pivot(column, None if names is None else list(names))
        .agg(agg_expr)
    )
    return (
        wide_df.toDF(*keys, *names.values()) if isinstance(names, Mapping) else wide_df
    )


def pivot(
    df: DataFrame,
    index: Names,
    column: str,
    value: str,
    names: Sequence | Mapping | None = None,
) -> DataFrame:
    """Pivot from long to wide format without aggregating. Duplicate ``index`` and ``column`` pairs fail the job.

    ``names`` lists the pivot values, or maps them to output column names. If it is omitted, Spark collects the
    distinct values in an extra pass, up to ``spark.sql.pivotMaxValues``.
    """
    unique_value = when(
        count("*") > 1, raise_error("Two rows fall into one cell of the pivot.")
    ).otherwise(F.min(value))
    cells_df = df.groupBy(*as_list(index), column).agg(unique_value.alias(value))
    return _pivot_values(cells_df, index, column, F.min(value), names)


def pivot_table(
    df: DataFrame,
    index: Names,
    column: str,
    value: str,
    function: str = "mean",
    names: Sequence | Mapping | None = None,
    fill: float | None = None,
) -> DataFrame:
    """Pivot with aggregation, replacing null cells with ``fill`` if given. See ``pivot`` for ``names``."""
    wide_df = _pivot_values(df, index, column, AGGREGATES[function](value), names)
    value_columns = wide_df.columns[len(as_list(index)) :]
    return (
        wide_df
        if fill is None
        else wide_df.fillna(fill, [quoted(name) for name in value_columns])
    )


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    normalize: str | None = None,
    names: Sequence | None = None,
) -> DataFrame:
    """Build a contingency table of counts, optionally normalized by ``row``, ``column`` or ``all``."""
    cells_df = checkpoint_to_parquet(
        group_aggregate(df, [row, column], dropna=True, qty=count("*"))
    )
    if normalize:
        totals_df = group_transform(
            cells_df,
            {"row": row, "column": column, "all": ()}[normalize],
            _total=F.sum("qty"),
        )
        cells_df = totals_df.withColumn("qty", col("qty") / col("_total"))
    return pivot_table(cells_df, row, column, "qty", "sum", names, fill=0)


def margins(
    df: DataFrame,
    row: str,
    column: str,
    levels: Sequence[str] = ("cell", "row", "column", "grand"),
    label: str = "All",
    **aggregates: Column,
) -> DataFrame:
    """Aggregate over two dimensions in long format, including row subtotals, column subtotals and the grand total.

    ``level`` holds each row's grouping level, which distinguishes a total from a real value equal to ``label``.
    """
    cube_df = df.cube(row, column).agg(
        F.grouping_id().alias("_totalled"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    grouping_id = col("_totalled").cast("int")
    return cube_df.select(
        lit(list(levels))[grouping_id].alias("level"),
        when(grouping_id >= 2, label).otherwise(col(row).cast("string")).alias(row),
        when(grouping_id % 2 == 1, label)
        .otherwise(col(column).cast("string"))
        .alias(column),
        *aggregates,
    )


def top_n_matrix(
    df: DataFrame,
    item: str,
    period: str,
    n: int,
    skip: int = 0,
    value: str | None = None,
) -> DataFrame:
    """Build heatmap data for the items ranked ``skip + 1`` to ``n`` by total, with a row for every observed period.

    Each row has ``item_rank``, the item's ``total_qty`` and the cell's ``qty`` (a row count, or the sum of ``value``).
    """
    cells_df = checkpoint_to_parquet(
        group_aggregate(df, [item, period], qty=F.sum(value) if value else count("*"))
    )
    totals_df = group_aggregate(cells_df, item, total_qty=F.sum("qty"))
    top_items_df = top_k_per_group(
        totals_df, (), [desc("total_qty"), item], n, "item_rank"
    ).filter(col("item_rank") > skip)
    return join_group_stats(
        join_cross(top_items_df, cells_df.select(period).distinct()),
        cells_df,
        [item, period],
    ).fillna(0, ["qty"])


def tidy(
    df: DataFrame,
    ids: Names,
    variable: str,
    periods: Names,
    period: str = "period",
    names: Sequence | None = None,
) -> DataFrame:
    """Unpivot the ``periods`` columns into rows, then pivot ``variable`` into columns. See ``pivot`` for ``names``."""
    long_df = melt(df, [*as_list(ids), variable], periods, period, "_cell")
    return pivot(long_df, [*as_list(ids), period], variable, "_cell", names)


def transpose(summary_df: DataFrame, index: str, name: str = "key") -> DataFrame:
    """Transpose an aggregated DataFrame. Fails if it has more rows than ``spark.sql.transposeMaxValues``."""
    return summary_df.transpose(index).withColumnRenamed("key", name)


def explode(
    df: DataFrame, column: str, sep: str | None = None, keep_empty: bool = False
) -> DataFrame:
    """Explode an array column, or a string column delimited by ``sep``, into one row per element."""
    items = split(column, rf"\Q{sep}\E") if sep else col(column)
    return df.withColumn(
        column, explode_outer(items) if keep_empty else F.explode(items)
    )


def regex_extract_all(
    df: DataFrame, column: str, pattern: str, group: int = 0
) -> DataFrame:
    """Return one row per regex ``match``, with its zero-based index in ``match_no``."""
    matches = regexp_extract_all(column, lit(pattern), group)
    return df.select("*", posexplode(matches).alias("match_no", "match"))


def flatten_nested(
    df: DataFrame, sep: str = "_", keep_empty: bool = False
) -> DataFrame:
    """Recursively flatten structs into columns named by field path, and explode arrays into rows.

    Sibling arrays produce a Cartesian product within each record, without a join. Records with a null or empty array
    are dropped unless ``keep_empty`` is set.
    """

    def flatten_struct(column: Column, name: str, dtype) -> list[Column]:
        if not isinstance(dtype, StructType):
            return [column.alias(name)]
        return [
            leaf
            for f in dtype
            for leaf in flatten_struct(
                column[f.name], f"{name}{sep}{f.name}", f.dataType
            )
        ]

    while True:
        df = df.select(
            *[
                leaf
                for f in df.schema
                for leaf in flatten_struct(col(quoted(f.name)), f.name, f.dataType)
            ]
        )
        array_columns = [
            field.name for field in df.schema if isinstance(field.dataType, ArrayType)
        ]
        if not array_columns:
            return df
        for name in array_columns:
            df = df.withColumn(
                name, (explode_outer if keep_empty else F.explode)(quoted(name))
            )
