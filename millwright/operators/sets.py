"""Set operations. Columns are matched by name, never by position."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit

from millwright.columns import Names, as_list, quoted


def union_all(
    dfs: Sequence[DataFrame] | Mapping[object, DataFrame],
    label: str = "source",
    shared_only: bool = False,
) -> DataFrame:
    """Union DataFrames, filling missing columns with null, or keeping only common columns if ``shared_only`` is set.

    If ``dfs`` is a mapping, each DataFrame's key is added in the ``label`` column.
    """
    if isinstance(dfs, Mapping):
        dfs = [df.select(lit(key).alias(label), "*") for key, df in dfs.items()]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    output_columns = [
        name
        for name in union_df.columns
        if not shared_only or all(name in df.columns for df in dfs)
    ]
    return union_df.select(*map(quoted, output_columns))


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in either DataFrame."""
    return left.unionByName(right).distinct()


def intersect(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in both DataFrames. Inputs are deduplicated first to avoid join skew."""
    return left.distinct().intersect(
        right.select(*map(quoted, left.columns)).distinct()
    )


def difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in ``left`` but not in ``right``."""
    return left.distinct().subtract(right.select(*map(quoted, left.columns)).distinct())


def turnover(df: DataFrame, member: str, period: str, by: Names = ()) -> DataFrame:
    """Count ``returning``, ``new``, ``gone`` and ``all`` members between each numbered period and the previous one.

    One aggregation replaces an intersection, two differences and a union for every pair of consecutive periods.
    """
    keys = as_list(by)
    exploded_df = df.withColumn("_age", explode(lit([0, 1]))).withColumn(
        period, col(period) + col("_age")
    )
    membership_df = exploded_df.groupBy(*keys, period, member).agg(
        (F.min("_age") == 0).alias("now"), (F.max("_age") == 1).alias("before")
    )
    in_current = col("now")
    in_previous = col("before")
    return membership_df.groupBy(*keys, period).agg(
        count_if(in_current & in_previous).alias("returning"),
        count_if(~in_previous).alias("new"),
        count_if(~in_current).alias("gone"),
        count("*").alias("all"),
    )
