"""Sorting and top-k operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millwright.columns import Names, Order, as_list, sort_columns, sort_keys
from millwright.operators.lookup import join_group_stats
from millwright.operators.quantiles import quantiles, select_quantile
from millwright.operators.windows import row_number


def sort(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort by multiple ascending or descending keys, with nulls last unless a key specifies otherwise."""
    return df.orderBy(*sort_columns(order_by))


def top_k_per_group(
    df: DataFrame, by: Names, order_by: Order, k: int, name: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For a small ``k``, Spark keeps only ``k`` rows per group in each task before the shuffle, so skewed groups add no
    extra cost. Above the window group limit threshold, large groups are numbered in blocks.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*as_list(by)).orderBy(*sort_columns(order_by))
        return df.withColumn(name, F.row_number().over(window)).filter(col(name) <= k)
    return row_number(df, by, order_by, name).filter(col(name) <= k)


def top_k(df: DataFrame, order_by: Order, k: int, keep_ties: bool = False) -> DataFrame:
    """Return the first ``k`` rows without a full sort. With ``keep_ties``, include all rows tied with the last one."""
    top_df = sort(df, order_by).limit(k)
    if not keep_ties:
        return top_df
    key_names = [key.name for key in sort_keys(order_by)]
    return join_group_stats(
        df, top_df.select(*key_names).distinct(), key_names, "left_semi"
    )


def mark_first(df: DataFrame, order_by: Order, n: int, name: str) -> DataFrame:
    """Flag exactly the first ``n`` rows, for arbitrarily large ``n``. The first sort key must be a finite number.

    The cutoff for that key is found by quantile selection, so only the rows tied at the cutoff are sorted.
    """
    first_key = sort_keys(order_by)[0]
    sort_value = col(first_key.name).cast("double") * (
        -1 if first_key.descending else 1
    )
    if n <= 0 or n >= (row_count := df.count()):
        return df.withColumn(name, lit(n > 0))
    cutoff = select_quantile(df, sort_value, (n - 0.5) / (row_count - 1))
    num_remaining = n - df.filter(sort_value < cutoff).count()
    flagged_df = df.withColumn(name, sort_value < cutoff)
    if not num_remaining:
        return flagged_df
    tied_df = row_number(
        df.filter(sort_value == cutoff), (), order_by, name
    ).withColumn(name, col(name) <= num_remaining)
    return flagged_df.filter(sort_value != cutoff).unionByName(tied_df)


def ranked_report(
    df: DataFrame,
    within: Names,
    keys: Names,
    medians: dict[str, Column],
    attributes: Names,
    order_by: Order,
    k: int,
) -> DataFrame:
    """Return the top ``k`` entries of each ``within`` group, with exact ``medians``, ``row_qty`` and ``position``.

    Statistics are computed per value of ``keys``, which gets one entry for each distinct combination of ``attributes``.
    """
    group_cols = [*as_list(within), *as_list(keys)]
    measures_df = df.select(
        *group_cols,
        *[value.cast("double").alias(name) for name, value in medians.items()],
    )
    medians_df = quantiles(
        measures_df.unpivot(group_cols, list(medians), "measure", "value"),
        "value",
        [0.5],
        [*group_cols, "measure"],
    )
    entries_df = df.groupBy(*group_cols, *as_list(attributes)).count()
    counts_df = entries_df.groupBy(*group_cols).agg(F.sum("count").alias("row_qty"))
    stats_df = (
        medians_df.groupBy(*group_cols)
        .pivot("measure", list(medians))
        .agg(F.max("quantile"))
    )
    return top_k_per_group(
        join_group_stats(
            join_group_stats(entries_df.drop("count"), stats_df, group_cols),
            counts_df,
            group_cols,
        ),
        within,
        order_by,
        k,
    )
