"""Customer order reports: revenue trends and regional mix effects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_format, when, year

from millwright.functions.numbers import exact_sum
from millwright.operators.aggregates import group_aggregate
from millwright.sources.tables import read_table


def revenue_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean revenue per order by nation, by revenue group and overall.

    A nation's ``revenue_group`` for a year is ``Up`` if its revenue, rounded to cents, is higher in that year's last
    month with any orders than in the first, and ``Down`` otherwise. If the mix shifts, the overall mean can fall while
    both group means rise (Simpson's paradox).
    """
    orders = read_table(
        spark, data_dir, "orders", "o_custkey", "o_orderdate", "o_totalprice"
    ).dropna()
    customers = read_table(
        spark, data_dir, "customer", "c_custkey", "c_nationkey"
    ).toDF("o_custkey", "n_nationkey")
    nations = read_table(spark, data_dir, "nation", "n_nationkey", "n_name").distinct()
    joined = orders.join(customers, "o_custkey").join(nations, "n_nationkey")
    with_periods = joined.withColumns(
        {
            "year": year("o_orderdate"),
            "order_month": date_format("o_orderdate", "yyyy-MM"),
        }
    )
    monthly = group_aggregate(
        with_periods,
        ["n_name", "year", "order_month"],
        order_qty=count("*"),
        revenue=exact_sum("o_totalprice"),
    )

    # After aggregation there is one row per nation and month, so the window partitions are small.
    year_window = Window.partitionBy("year")
    nation_window = Window.partitionBy("year", "n_name")
    month_window = Window.partitionBy("year", "order_month")
    group_window = Window.partitionBy("year", "order_month", "revenue_group")
    month_bounds = {
        "first": F.min("order_month").over(year_window),
        "last": F.max("order_month").over(year_window),
    }
    first_revenue, last_revenue = (
        F.max(when(col("order_month") == col(bound), F.round("revenue", 2)))
        for bound in month_bounds
    )
    trend = when(
        last_revenue.over(nation_window) > first_revenue.over(nation_window), "Up"
    ).otherwise("Down")
    revenue = F.sum("revenue")
    order_count = F.sum("order_qty")
    rollup_metrics = {
        "group_order_qty": order_count.over(group_window),
        "group_mean_revenue": revenue.over(group_window)
        / order_count.over(group_window),
        "overall_revenue": revenue.over(month_window),
        "overall_mean_revenue": revenue.over(month_window)
        / order_count.over(month_window),
    }
    nation_metrics = {
        "mean_revenue": col("revenue") / col("order_qty"),
        "revenue_group": trend,
    }
    return (
        monthly.withColumns(month_bounds)
        .withColumns(nation_metrics)
        .withColumns(rollup_metrics)
        .drop("year", *month_bounds)
    )
