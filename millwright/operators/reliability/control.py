"""Statistical process control."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from millwright.columns import Names, Order
from millwright.functions.conditional import is_true
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.windows import diff
from millwright.runtime import checkpoint_to_parquet

# The expected range of two standard normal values, used to estimate the standard deviation from the mean moving range.
_D2 = 1.128


def control_chart(
    df: DataFrame, value: str, by: Names, order_by: Order, sigmas: float = 3
) -> DataFrame:
    """Add individuals chart columns: each group's ``center``, ``lcl`` and ``ucl``, and an ``out_of_control`` flag."""
    center = avg(value)
    margin = sigmas * avg(F.abs("_step")) / _D2
    diffs = diff(df, value, by, order_by, name="_step")
    limits = checkpoint_to_parquet(
        group_aggregate(
            diffs, by, center=center, lcl=center - margin, ucl=center + margin
        )
    )
    is_out_of_control = (col("lcl") < col("ucl")) & ~col(value).between(
        col("lcl"), col("ucl")
    )
    return join_group_stats(df, limits, by).withColumn(
        "out_of_control", is_true(is_out_of_control)
    )
