"""Exact quantiles that, unlike Spark's ``percentile``, never buffer all of a group's values in one task."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    explode,
    floor,
    inline,
    percentile_approx,
    when,
)

from millwright.columns import ColumnLike, Names, as_column, as_list
from millwright.functions.nested import array_literal
from millwright.operators.windows import value_ranks
from millwright.runtime import get_tuning_setting

_SKETCH_ACCURACY = 1_000


def quantiles(
    df: DataFrame,
    column: str,
    probs: Sequence[float],
    by: Names = (),
    exact: bool = True,
) -> DataFrame:
    """Return one row per group and ``prob`` with the linearly interpolated ``quantile``. All-null groups are omitted.

    With ``exact=False``, a single-pass sketch returns approximate quantiles with a relative rank error of 1/10,000.
    """
    keys = as_list(by)
    prob_array = array_literal(probs, "double")
    values = df.select(*keys, col(column).cast("double").alias("_value")).filter(
        col("_value").isNotNull()
    )
    if not exact:
        approx_quantiles = values.groupBy(*keys).agg(
            percentile_approx("_value", list(probs)).alias("quantile")
        )
        return approx_quantiles.select(
            *keys, inline(arrays_zip(prob_array.alias("prob"), "quantile"))
        )
    index, cum_count = col("_index"), col("upto")
    return (
        value_ranks(values, "_value", keys)
        .withColumn("prob", explode(prob_array))
        .withColumn("_index", (col("n") - 1) * col("prob"))
        .filter((cum_count > floor(index)) & (cum_count - col("qty") <= ceil(index)))
        .groupBy(*keys, "prob")
        .agg(
            (
                F.min("_value")
                + (F.max("_value") - F.min("_value")) * (F.min(index) % 1)
            ).alias("quantile")
        )
    )


def quantile_columns(
    df: DataFrame, column: str, by: Names = (), **probs: float
) -> DataFrame:
    """Return one row per group with exact quantiles as named columns, such as ``median=0.5``."""
    agg_exprs = [
        F.max(when(col("prob") == p, col("quantile"))).alias(name)
        for name, p in probs.items()
    ]
    return (
        quantiles(df, column, list(probs.values()), by)
        .groupBy(*as_list(by))
        .agg(*agg_exprs)
    )


def _summarize_value_ranges(
    values: DataFrame, low: float, high: float, max_bins: int
) -> list[Row]:
    """Collect a sorted histogram of the ``value`` column, with each bin's ``low``, ``high`` and ``qty``.

    Values below the bounds form one bin, and values above them another. Within the bounds, each distinct value gets its
    own bin if the histogram fits in ``max_bins``; otherwise only the two endpoints do, and the rest share a bin.
    """
    value = col("value")
    region = when(value < low, -1).when(value > high, 1).otherwise(0)

    def collect_bins(limit: int, *keys: Column) -> list[Row]:
        agg_exprs = [
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.count("*").alias("qty"),
        ]
        return (
            values.groupBy(region, *keys)
            .agg(*agg_exprs)
            .orderBy("low")
            .limit(limit)
            .collect()
        )

    if (
        max_bins
        and len(exact_bins := collect_bins(max_bins + 1, when(region == 0, value)))
        <= max_bins
    ):
        return exact_bins
    return collect_bins(5, value == low, value == high)


def select_quantile(
    df: DataFrame,
    column: ColumnLike,
    prob: float,
    bounds_hint: tuple[float, float] | None = None,
) -> float | None:
    """Return one exact quantile of a whole column as a scalar, without sorting or shuffling the rows.

    A sketch bounds the target rank, shrinking the candidate set about 150-fold per step until it is small enough to
    collect. An iterative fit that needs a median on every iteration can pass the expected range as ``bounds_hint``,
    which saves a pass if the estimate is accurate.
    """
    max_bins = get_tuning_setting(df.sparkSession, "selectionValues", 20_000)
    margin = 3 / _SKETCH_ACCURACY
    values = df.select(as_column(column).cast("double").alias("value")).dropna()

    def refine_bins(candidates: DataFrame, p: float) -> list[Row]:
        sketch = percentile_approx(
            "value", [max(p - margin, 0.0), min(p + margin, 1.0)], _SKETCH_ACCURACY
        )
        ((count, bounds),) = candidates.agg(F.count("*"), sketch).collect()
        return (
            _summarize_value_ranges(
                values, *bounds, max_bins if count * margin <= max_bins else 0
            )
            if count
            else []
        )

    def find_value_at_rank(rank: int, bins: list[Row]) -> tuple[float, list[Row]]:
        """Return the value at a zero-based rank, and the bins used to resolve it."""
        cum_counts = list(accumulate(row.qty for row in bins))
        bin_index = bisect_right(cum_counts, rank)
        target = bins[bin_index]
        offset = rank - cum_counts[bin_index] + target.qty
        if target.low == target.high or offset in (0, target.qty - 1):
            return target.high if offset else target.low, bins
        return find_value_at_rank(
            rank,
            refine_bins(
                values.filter(col("value").between(target.low, target.high)),
                (offset + 0.5) / target.qty,
            ),
        )

    bins = (
        _summarize_value_ranges(values, *bounds_hint, max_bins)
        if bounds_hint
        else refine_bins(values, prob)
    )
    if not bins:
        return None
    index = (sum(row.qty for row in bins) - 1) * prob
    lower, bins = find_value_at_rank(math.floor(index), bins)
    upper, _ = find_value_at_rank(math.ceil(index), bins)
    return lower + (upper - lower) * (index % 1)
