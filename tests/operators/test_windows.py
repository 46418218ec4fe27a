"""Test that block-partitioned window operations match a single Spark window or pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, when
from pytest import approx

from millwright.columns import SortKey, desc, sort_columns
from millwright.operators import cleaning, windows
from millwright.operators.blocks import (
    Blocks,
    WindowFrame,
    RunningAggregate,
    group_size,
    position,
)
from millwright.operators.quantiles import quantiles, select_quantile
from tests.support import assert_same_rows

ORDER = ["ts", "id"]


@pytest.mark.parametrize(
    ("by", "order"),
    [
        ([], [desc("x"), "id"]),
        (["g"], ORDER),
        (["g", "kind"], [SortKey("x", nulls_first=True), desc("id")]),
        ([], [desc("g"), desc("ts"), "id"]),
    ],
)
def test_blocks_match_single_window(df, by, order):
    aggregates = {
        "n": position(),
        "size": group_size(),
        "rest": RunningAggregate("sum", "x", WindowFrame.ONWARD),
        "low": RunningAggregate("min", "x"),
        "far_back": windows.lagged("y", 13),
        "ahead": windows.lagged("y", -2),
    }
    window = Window.partitionBy(*by).orderBy(*sort_columns(order))
    expected = [
        row_number().over(window),
        count("*").over(Window.partitionBy(*by)),
        F.sum("x").over(window.rowsBetween(0, Window.unboundedFollowing)),
        F.min("x").over(window),
        lag("y", 13).over(window),
        lead("y", 2).over(window),
    ]
    assert_same_rows(
        Blocks.of(df, by, order).add(**aggregates).frame(), df.select("*", *expected)
    )


def test_skewed_group_is_split_across_blocks(spark):
    skewed_df = spark.range(300_000).withColumn(
        "g", when(col("id") % 3 > 0, col("id") % 1_000)
    )
    blocks = Blocks.of(skewed_df, "g", "id").rows
    assert (
        blocks.groupBy("g", blocks.columns[-1]).count().agg(F.max("count")).first()[0]
        < 40_000
    )


def test_query_planning_handles_thousands_of_block_boundaries(
    spark, settings, monkeypatch
):
    monkeypatch.setattr("millwright.operators.blocks.task_count", lambda _: 4_000)
    settings({"spark.millwright.minBlockRows": 2})
    numbered = windows.row_number(spark.range(10_000), (), desc("id"))
    assert numbered.where("id + row_number = 10000").count() == 10_000


def test_small_groups_are_not_split(spark):
    assert not Blocks.of(
        spark.range(100_000).withColumn("g", col("id") % 1_000), "g", "id"
    ).is_cut


@pytest.mark.parametrize(
    ("function", "options", "in_pandas"),
    [
        (windows.shift, {"n": -3, "default": 0.0}, lambda x: x.shift(-3, fill_value=0)),
        (windows.diff, {"periods": 2, "times": 2}, lambda x: x.diff(2).diff(2)),
        (
            windows.pct_change,
            {},
            lambda x: (x / x.shift() - 1).replace([np.inf, -np.inf], np.nan),
        ),
        (windows.cumulative, {"function": "max"}, lambda x: x.cummax().ffill()),
        (
            windows.rolling_rows,
            {"n": 4, "function": "std", "min_periods": 2, "center": True},
            lambda x: x.rolling(4, 2, center=True).std(),
        ),
        (windows.rolling_rows, {"n": 2}, lambda x: x.rolling(2).mean()),
        (
            windows.rolling_gaussian,
            {"n": 6, "std": 1e9, "min_periods": 3},
            lambda x: x.rolling(6, 3, center=True).mean(),
        ),
    ],
)
def test_window_functions_match_pandas(df, groups, function, options, in_pandas):
    result = function(df, "x", "g", ORDER, name="result", **options)
    assert_same_rows(
        result.select("id", F.round("result", 6)),
        groups.x.transform(in_pandas).round(6).items(),
    )


@pytest.mark.parametrize(
    ("function", "options", "in_pandas"),
    [
        (cleaning.fill_directional, {"limit": 2}, lambda x: x.ffill(limit=2)),
        (cleaning.fill_directional, {"direction": "backward"}, lambda x: x.bfill()),
        (cleaning.interpolate_linear, {}, lambda x: x.interpolate()),
        (
            cleaning.interpolate_linear,
            {"inside_only": True},
            lambda x: x.interpolate(limit_area="inside"),
        ),
    ],
)
def test_fills_match_pandas(df, groups, function, options, in_pandas):
    assert_same_rows(
        function(df, "x", "g", ORDER, **options).select("id", "x"),
        groups.x.transform(in_pandas).items(),
    )


def test_rolling_time(df, groups):
    agg_names = ["count", "mean", "min", "max"]
    expected = pd.concat(
        pdf.set_index("ts").x.rolling("3D").agg(agg_names).set_index(pdf.id)
        for _, pdf in groups
    )
    result = windows.rolling_time(
        df, "x", "g", ORDER, "3 days", **{name: name for name in agg_names}
    )
    assert_same_rows(
        result.select("id", *agg_names), expected.fillna({"count": 0}).reset_index()
    )


@pytest.mark.parametrize("method", ["average", "min", "max", "dense", "first"])
def test_rank(df, groups, method):
    result = windows.rank(df, "x", "g", method, descending=True, tie_break=ORDER)
    assert_same_rows(
        result.select("id", "rank"), groups.x.rank(method, ascending=False).items()
    )


def test_group_transform_and_filter(df, groups):
    assert_same_rows(
        windows.group_transform(df, "g", low=F.min("y")).select("id", "low"),
        groups.y.transform("min").items(),
    )
    sizes = groups.id.transform("size")
    assert_same_rows(
        windows.group_filter(df, "g", count("*") > 15).select("id"),
        zip(sizes.index[sizes > 15]),
    )


def test_cumulative_share(df, groups):
    totals = groups.y.sum().sort_values(ascending=False)
    assert_same_rows(
        windows.cumulative_share(df, "g", "y"),
        zip(totals.index, totals, range(1, 6), totals.cumsum() / totals.sum()),
    )


def test_quantiles_are_exact(df, groups):
    probs = [0, 0.07, 0.5, 0.99, 1]
    assert_same_rows(
        quantiles(df, "x", probs, "g"), groups.x.quantile(probs).dropna().reset_index()
    )
    assert_same_rows(
        quantiles(df, "y", [0.0, 1.0], "g", exact=False),
        groups.y.quantile([0, 1]).reset_index(),
    )


@pytest.mark.parametrize(
    ("expression", "prob"),
    [("sqrt(id)", 0.5), ("IF(id < 2000, 1, id)", 0.4), ("id % 2", 0.5), ("id", 1.0)],
)
def test_select_quantile_converges_to_exact_value(spark, settings, expression, prob):
    settings({"spark.millwright.selectionValues": 6})
    values = spark.range(5_000).selectExpr(f"{expression} AS v")
    assert select_quantile(values, "v", prob) == approx(
        np.quantile(values.toPandas().v, prob)
    )
    assert select_quantile(values.limit(0), "v", prob) is None
