"""Defect rates, measured as claims per 100 units sold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, zeroifnull

from millwright.columns import Names, as_list
from millwright.operators.joins import join_cross
from millwright.operators.lookup import join_group_stats
from millwright.operators.sets import union_all
from millwright.runtime import checkpoint_to_parquet


def _count_sales_and_claims(
    sales: DataFrame, claims: DataFrame, keys: list[str]
) -> DataFrame:
    events = union_all(
        {True: sales.select(*keys), False: claims.select(*keys)}, "is_sale"
    )
    return events.groupBy(*keys).agg(
        count_if("is_sale").alias("sale_qty"),
        count_if(~col("is_sale")).alias("claim_qty"),
    )


def cumulative_defect_rate(
    sales: DataFrame, claims: DataFrame, by: Names, month: str
) -> DataFrame:
    """Compute each group's ``cum_sales``, ``cum_claims`` and ``defect_rate`` by month, starting from its first sale.

    The inputs have one row per sale and per claim. All groups report the same months: those with any activity, except
    the latest, which is still incomplete. ``mfss`` (months from start of sales) is a group's zero-based month index.
    """
    keys = as_list(by)
    monthly_counts = checkpoint_to_parquet(
        _count_sales_and_claims(sales, claims, [*keys, month])
    )
    months = (
        monthly_counts.select(month)
        .distinct()
        .filter(col(month) < monthly_counts.agg(F.max(month)).scalar())
    )
    grid = join_group_stats(
        join_cross(monthly_counts.select(*keys).distinct(), months),
        monthly_counts,
        [*keys, month],
    )
    window = Window.partitionBy(*keys).orderBy(month)
    running_totals = grid.select(
        *keys,
        month,
        F.sum(zeroifnull("sale_qty")).over(window).alias("cum_sales"),
        F.sum(zeroifnull("claim_qty")).over(window).alias("cum_claims"),
    )
    return running_totals.filter("cum_sales > 0").select(
        *keys,
        month,
        (row_number().over(window) - 1).alias("mfss"),
        "cum_sales",
        "cum_claims",
        (100 * col("cum_claims") / col("cum_sales")).alias("defect_rate"),
    )


def cohort_defect_rate(
    sales: DataFrame, claims: DataFrame, by: Names, cohort: str
) -> DataFrame:
    """Compute ``sale_qty``, ``claim_qty`` and ``defect_rate`` for each cohort (such as a build month) with sales."""
    counts = _count_sales_and_claims(sales, claims, [*as_list(by), cohort]).filter(
        "sale_qty > 0"
    )
    return counts.withColumn("defect_rate", 100 * col("claim_qty") / col("sale_qty"))
