"""Tests for folds with user-defined state and whole-group statistics, against sort-based and all-pairs references."""

import math
import operator
from collections import Counter
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings as examples
from hypothesis import strategies as st

from millwright.operators.custom import aggregate_custom
from millwright.operators.folds import Fold, fold_groups
from millwright.operators.stats.robust import hodges_lehmann
from millwright.operators.stats.sketches import duration_curve_aggregator
from tests.support import assert_same_rows


def hodges_lehmann_estimate(values) -> float:
    return np.median((np.add.outer(values, values) / 2)[np.triu_indices(len(values))])


@pytest.mark.parametrize("by, depth", [(["g"], 1), (["g", "ts"], 2), ([], 3)])
def test_fold_groups_merges_counters_across_small_batches(
    df, sample, settings, by, depth
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    fold = Fold(
        lambda batch: Counter(batch["kind"].to_pylist()),
        operator.add,
        Counter.items,
        "kind string, qty long",
    )
    expected = sample.groupby([*by, "kind"], dropna=False).size().reset_index()
    assert_same_rows(fold_groups(df.repartition(7), by, fold, depth), expected)
    assert fold_groups(df.filter("id < 0"), by, fold, depth).isEmpty()


def test_fold_groups_uses_tree_aggregation(spark):
    merge_depth_fold = Fold(
        lambda batch: 0,
        lambda a, b: max(a, b) + 1,
        lambda steps: [(steps,)],
        "steps int",
    )
    input_df = spark.range(48, numPartitions=48).selectExpr("9007199254740993 AS key")
    flat_result, tree_result = (
        fold_groups(input_df, "key", merge_depth_fold, depth).collect()
        for depth in (1, 2)
    )
    assert (
        flat_result == [(2**53 + 1, 47)]
        and len(tree_result) == 1
        and tree_result[0].steps < 20
    )


def test_duration_curve_is_independent_of_partitioning(df):
    cases = (df.coalesce(1), 1), (df.repartition(13), 2), (df.orderBy("y"), 3)
    first, *others = (
        Counter(
            fold_groups(input_df, "g", duration_curve_aggregator("x"), depth).collect()
        )
        for input_df, depth in cases
    )
    assert first.total() >= 4 * 21 and others == [first, first]


@examples(deadline=None)
@given(st.lists(st.lists(st.floats() | st.sampled_from([0.0, -2.5, 2.5])), min_size=1))
def test_duration_curve_levels_are_within_relative_error_bound(batches):
    fold = duration_curve_aggregator("x")
    summaries = [
        fold.summarize(pa.record_batch({"x": pa.array(batch, pa.float64())}))
        for batch in batches
    ]
    values = sorted(
        (x for batch in batches for x in batch if math.isfinite(x)), reverse=True
    )
    curve = list(fold.finish(reduce(fold.combine, summaries)))
    assert [row[:2] for row in curve] == [
        (pct, len(values)) for pct in range(0, 101, 5) if values
    ]
    for pct, n, level in curve:
        exact = Fraction(values[max(1, math.ceil(Fraction(pct * n, 100))) - 1])
        assert abs(Fraction(level) - exact) <= abs(exact) / 100


@pytest.mark.parametrize("size", [1, 2, 3, 63, 64, 65, 66, 500, 1001])
@pytest.mark.parametrize("decimals", [0, 2, 12])
def test_hodges_lehmann_matches_brute_force(size, decimals):
    values = (np.random.default_rng(size).standard_cauchy(size) * 9).round(decimals)
    assert hodges_lehmann(values) == hodges_lehmann_estimate(values)
    assert hodges_lehmann(
        *np.unique(values, return_counts=True)
    ) == hodges_lehmann_estimate(values)


def test_hodges_lehmann_scales_without_enumerating_pairs():
    assert hodges_lehmann([1, 2, 9, np.nan]) == 3.5 and np.isnan(hodges_lehmann([]))
    assert hodges_lehmann(np.arange(100_001)) == 50_000
    assert hodges_lehmann([0, 10], [7 * 10**11, 3 * 10**11]) == 5
    assert hodges_lehmann(np.arange(101), 10**11) == 50


def test_hodges_lehmann_as_custom_aggregate(df, groups):
    expected = groups.y.agg(lambda y: hodges_lehmann_estimate(y.to_numpy())).items()
    assert_same_rows(
        aggregate_custom(
            df.groupBy("g", "y").count(), "g", ["y", "count"], hodges_lehmann
        ),
        expected,
    )
