"""Tests for selection, cleaning, join, aggregation and reshape operators against pandas and known results."""

import operator
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, count, expr, lit
from pyspark.sql.types import DoubleType

from millwright.columns import desc
from millwright.operators import (
    aggregates,
    cleaning,
    custom,
    joins,
    quality,
    reshape,
    selection,
    sets,
    sorting,
)
from tests.support import assert_same_rows


def test_select_and_rename_columns(df):
    assert selection.select_columns(
        df, "kind", dtype=DoubleType, like="s", positions=[0]
    ).columns == ["kind", "id", "x", "y", "ts"]
    assert selection.drop_rename(df, ["g", "kind", "ts"], {"x": "z"}).columns == [
        "id",
        "z",
        "y",
    ]
    assert selection.clean_column_names(
        df.select("x", "y").toDF(" Net Pay", "hours.per.week")
    ).columns == ["net_pay", "hours_per_week"]
    with pytest.raises(ValueError):
        selection.clean_column_names(df.select("x", "y").toDF("a b", "A.B"))
    with pytest.raises(KeyError):
        selection.drop_rename(df, "missing")


@pytest.mark.parametrize(
    ("in_spark", "in_pandas"),
    [
        (
            lambda df: selection.filter_rows(df, "x > 3", col("kind") != "a"),
            lambda pdf: pdf[(pdf.x > 3) & (pdf.kind != "a")],
        ),
        (
            lambda df: selection.filter_membership(df, "g", ["hot"], negate=True),
            lambda pdf: pdf[~pdf.g.isin(["hot"])],
        ),
        (
            lambda df: selection.filter_membership(df, "x", between=(2, 4)),
            lambda pdf: pdf[pdf.x.between(2, 4)],
        ),
        (
            lambda df: selection.filter_text(df, "g", "_o%", "like"),
            lambda pdf: pdf[pdf.g.str[1] == "o"],
        ),
        (
            lambda df: selection.filter_text(df, "g", "o{2}", "regex"),
            lambda pdf: pdf[pdf.g == "cool"],
        ),
        (selection.filter_any, lambda pdf: pdf[pdf.isna().any(axis=1)]),
        (
            lambda df: selection.slice_rows(df, ["ts", "id"], 10, -100),
            lambda pdf: pdf.iloc[10:-100],
        ),
        (
            lambda df: selection.slice_time(df, "ts", "2023-03-30", "2023-03"),
            lambda pdf: pdf[(pdf.ts >= "2023-03-30") & (pdf.ts < "2023-04")],
        ),
        (lambda df: selection.delete_where(df, "x > 3"), lambda pdf: pdf[~(pdf.x > 3)]),
        (
            lambda df: selection.derive(df, a="y * 2", b="a + 1"),
            lambda pdf: pdf.assign(a=pdf.y * 2, b=pdf.y * 2 + 1),
        ),
        (
            lambda df: selection.update_where(df, "x > 3", x=col("y"), y=col("x")),
            lambda pdf: pdf.assign(
                x=pdf.x.mask(pdf.x > 3, pdf.y), y=pdf.y.mask(pdf.x > 3, pdf.x)
            ),
        ),
        (
            lambda df: selection.replace_values(df, {0.0: None}, "x"),
            lambda pdf: pdf.assign(x=pdf.x.mask(pdf.x == 0)),
        ),
        (
            lambda df: selection.replace_values(df, {"o+": "0"}, regex=True),
            lambda pdf: pdf.replace("o+", "0", regex=True),
        ),
        (
            lambda df: custom.pipe(df, cleaning.drop_nulls, cleaning.distinct),
            lambda pdf: pdf.dropna(),
        ),
        (
            lambda df: cleaning.distinct(df, "g"),
            lambda pdf: pdf[["g"]].drop_duplicates(),
        ),
        (
            lambda df: cleaning.deduplicate(df, "g", ["ts", "id"], "last"),
            lambda pdf: pdf.drop_duplicates("g", keep="last"),
        ),
        (
            lambda df: cleaning.find_duplicates(df, "g", ["ts", "id"]),
            lambda pdf: pdf.assign(flag=pdf.duplicated("g")),
        ),
        (
            lambda df: cleaning.find_duplicates(df, "g"),
            lambda pdf: pdf.g.value_counts(dropna=False).iloc[:-1].reset_index(),
        ),
        (
            lambda df: cleaning.drop_nulls(df, thresh=5),
            lambda pdf: pdf.dropna(thresh=5),
        ),
        (
            lambda df: cleaning.drop_sparse_columns(df, 22),
            lambda pdf: pdf.drop(columns="x"),
        ),
        (
            lambda df: cleaning.fill_nulls(df, by="kind", x="median", g="mode"),
            lambda pdf: pdf.fillna(
                {"x": pdf.groupby("kind").x.transform("median"), "g": "hot"}
            ),
        ),
        (
            lambda df: cleaning.fill_nulls(df, {"g": "?"}, x="mean"),
            lambda pdf: pdf.fillna({"x": pdf.x.mean(), "g": "?"}),
        ),
        (
            lambda df: cleaning.clean_by_null_tier(df, high=22),
            lambda pdf: pdf.drop(columns="x").fillna("Unknown"),
        ),
        (
            lambda df: cleaning.collapse_rare(df, "g"),
            lambda pdf: pdf.replace("lone", "Other"),
        ),
        (
            lambda df: sorting.top_k(df, desc("x"), 3, keep_ties=True),
            lambda pdf: pdf.nlargest(3, "x", keep="all"),
        ),
        (
            lambda df: joins.filter_by_scalar(
                df, lambda mean: col("y") > mean, df.agg(avg("y"))
            ),
            lambda pdf: pdf[pdf.y > pdf.y.mean()],
        ),
        (
            lambda df: aggregates.group_nth(df, "g", ["ts", "id"], [1, -1]),
            lambda pdf: pdf.groupby("g", dropna=False).nth([1, -1]),
        ),
        (
            lambda df: aggregates.bin_quantile(df, "x", 4),
            lambda pdf: pdf.assign(bin=pd.qcut(pdf.x, 4, labels=False) + 1),
        ),
        (
            lambda df: aggregates.row_aggregate(df, ["x", "y"], "mean"),
            lambda pdf: pdf.assign(mean=pdf[["x", "y"]].mean(axis=1)),
        ),
        (
            lambda df: aggregates.row_aggregate(df, ["x", "y"], "cumsum"),
            lambda pdf: pdf.assign(**pdf[["x", "y"]].cumsum(axis=1)),
        ),
    ],
)
def test_row_operators_match_pandas(df, sample, in_spark, in_pandas):
    assert_same_rows(in_spark(df), in_pandas(sample))


@pytest.mark.parametrize(
    ("in_spark", "in_pandas"),
    [
        (
            lambda df: aggregates.aggregate(df, {"x": ["var", "nunique"], "y": "sum"}),
            lambda pdf: [(pdf.x.var(), pdf.x.nunique(), pdf.y.sum())],
        ),
        (
            lambda df: aggregates.group_aggregate(
                df, "g", dropna=True, top=("y", "max")
            ),
            lambda pdf: pdf.groupby("g").y.max().items(),
        ),
        (
            lambda df: aggregates.group_having(df, "g", "n = 1", n=count("*")),
            lambda pdf: [("lone", 1)],
        ),
        (
            lambda df: aggregates.count_distinct(df, "x", "kind", dropna=False),
            lambda pdf: pdf.groupby("kind").x.nunique(dropna=False).items(),
        ),
        (
            lambda df: aggregates.value_counts(df, "g").drop("qty"),
            lambda pdf: pdf.g.value_counts(normalize=True).items(),
        ),
        (
            lambda df: aggregates.describe(df, ["x", "y"]),
            lambda pdf: pdf[["x", "y"]]
            .describe()
            .T[["count", "mean", "std", "min", "max", "25%", "50%", "75%"]]
            .reset_index(),
        ),
        (
            lambda df: aggregates.moments(df, "x", bias=False),
            lambda pdf: [(pdf.x.count(), pdf.x.skew(), pdf.x.kurt())],
        ),
        (
            lambda df: aggregates.arg_extreme(df, "x", "id"),
            lambda pdf: [(pdf.x.sort_index().idxmax(), pdf.x.max())],
        ),
        (
            lambda df: aggregates.top_n_share(df, (), "y", 5).select("top_share"),
            lambda pdf: [(pdf.y.nlargest(5).sum() / pdf.y.sum(),)],
        ),
        (
            lambda df: reshape.melt(df, "id", ["x", "y"]),
            lambda pdf: pdf.melt("id", ["x", "y"]),
        ),
        (
            lambda df: reshape.pivot(df, "id", "kind", "y"),
            lambda pdf: pdf.pivot(index="id", columns="kind", values="y").reset_index(),
        ),
        (
            lambda df: reshape.pivot_table(df, "ts", "kind", "y", fill=0),
            lambda pdf: pdf.pivot_table("y", "ts", "kind", fill_value=0).reset_index(),
        ),
        (
            lambda df: reshape.crosstab(df, "g", "kind", "row"),
            lambda pdf: pd.crosstab(pdf.g, pdf.kind, normalize="index").reset_index(),
        ),
        (
            lambda df: reshape.margins(
                df.dropna(subset="g"), "g", "kind", mean=avg("y")
            ).drop("level"),
            lambda pdf: pdf[["y", "g", "kind"]]
            .pivot_table("y", "g", "kind", margins=True)
            .stack()
            .reset_index(),
        ),
    ],
)
def test_summaries_match_pandas(df, sample, in_spark, in_pandas):
    assert_same_rows(in_spark(df), in_pandas(sample))


@pytest.mark.parametrize("rule", [7, "sturges", "doane"])
def test_histogram_matches_numpy(df, sample, rule):
    counts, edges = np.histogram(sample.y, rule)
    densities, _ = np.histogram(sample.y, rule, density=True)
    expected = [row for row in zip(edges, edges[1:], counts, densities) if row[2]]
    assert_same_rows(
        aggregates.histogram(df, "y", rule).select("y_low", "y_high", "qty", "density"),
        expected,
    )


def test_histogram_handles_constant_column_and_empty_input(frame):
    df = frame("x double, y double", [(2.0, 1.0), (2.0, 3.0), (2.0, 3.0)])
    assert_same_rows(
        aggregates.histogram(df, ["x", "y"], 2).select("x_bin", "y_bin", "qty"),
        [(0, 0, 1), (0, 1, 2)],
    )
    assert aggregates.histogram(df.limit(0), "x").isEmpty()


def test_sort_puts_nulls_last_in_both_directions(df, sample):
    expected = sample.sort_values(["g", "x", "id"], ascending=[True, False, True])
    assert_same_rows(sorting.sort(df, ["g", desc("x"), "id"]), expected, ordered=True)


def test_top_k_per_group_above_window_group_limit_threshold(df, groups, settings):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": 5})
    assert_same_rows(
        sorting.top_k_per_group(df, "g", ["ts", "id"], 12).drop("position"),
        groups.head(12),
    )


def test_invalid_casts_raise_or_coerce_to_null(frame):
    df = frame("v string", [("7",), ("seven",), (None,)])
    assert_same_rows(
        selection.cast_columns(df, {"v": "int"}, "coerce"), [(7,), (None,), (None,)]
    )
    with pytest.raises(Exception, match="not a valid int: seven"):
        selection.cast_columns(df, {"v": "int"}).collect()


def test_sampling_is_deterministic_regardless_of_partitioning(df):
    sampled_rows = selection.sample_rows(df, "id", n=20).collect()
    assert len(set(sampled_rows)) == 20
    assert_same_rows(selection.sample_rows(df.repartition(3), "id", n=20), sampled_rows)
    assert 50 < selection.sample_rows(df, "id", frac=0.5).count() < 100
    with_replacement = selection.sample_rows(df, "id", frac=1.0, replace=True).collect()
    assert len(with_replacement) == 150 and 80 < len(set(with_replacement)) < 110


@pytest.mark.parametrize(
    ("join", "how"),
    [
        (joins.join_inner, "inner"),
        (joins.join_left, "left"),
        (joins.join_right, "right"),
        (joins.join_full, "outer"),
    ],
)
def test_null_safe_joins_match_pandas(frame, join, how):
    left = frame("k string, v int", [("a", 1), ("a", 2), ("b", 3), (None, 4)])
    right = frame("k string, v int", [("a", 5), ("c", 6), (None, 7)])
    joined = join(left, right, "k", null_safe=True)
    assert joined.columns == ["k", "v_x", "v_y"]
    assert_same_rows(joined, left.toPandas().merge(right.toPandas(), how, "k"))


def test_semi_join_anti_join_and_set_operations(frame):
    left = frame("k string", [("a",), ("a",), ("b",), (None,)])
    right = frame("k string", [("a",), ("a",), ("c",), (None,)])
    assert_same_rows(joins.join_semi(left, right, "k"), [("a",), ("a",)])
    assert_same_rows(joins.join_anti(left, right, "k"), [("b",), (None,)])
    assert_same_rows(sets.intersect(left, right), [("a",), (None,)])
    assert_same_rows(sets.difference(left, right), [("b",)])
    assert_same_rows(
        sets.union_distinct(left, right), [("a",), ("b",), ("c",), (None,)]
    )
    assert sets.union_all(
        {"a": left, "b": right.withColumn("extra", lit(1))}, shared_only=True
    ).columns == ["source", "k"]


def test_cross_join_enforces_domain_row_limit(spark):
    assert (
        joins.join_cross(
            spark.range(2), spark.range(3).toDF("a"), spark.range(4).toDF("b")
        )
        .distinct()
        .count()
        == 24
    )
    with pytest.raises(Exception, match="A domain has more than"):
        joins.join_cross(
            spark.range(2), spark.range(joins.MAX_DOMAIN_ROWS + 1).toDF("a")
        ).collect()


def test_enrich_supports_role_playing_dimensions(frame):
    stations = frame("id int, height int", [(1, 10), (2, 25)])
    dimensions = [
        joins.Dimension(stations, role, "id", f"{role}_") for role in ("start", "stop")
    ]
    rides = joins.enrich(frame("start int, stop int", [(1, 2), (2, 9)]), dimensions)
    assert_same_rows(
        rides.select("start_height", "stop_height"), [(10, 25), (25, None)]
    )


def test_aligned_arithmetic_fans_out_on_duplicate_keys(frame):
    left, right = (
        frame("k string, v int", [(key, 1) for key in keys])
        for keys in ("aaabbbccccd", "aaabbce")
    )
    expected = (
        [("a", 2)] * 9 + [("b", 2)] * 6 + [("c", 2)] * 4 + [("d", None), ("e", None)]
    )
    assert_same_rows(joins.aligned_arithmetic(left, right, "k", operator.add), expected)


def test_asof_grid_with_and_without_forward_fill(frame):
    def ts(hour: int, minute: int = 0) -> datetime:
        return datetime(1969, 12, 31, hour, minute)

    df = frame(
        "ts timestamp_ntz, v int",
        [(ts(0, 30), 1), (ts(2), 2), (ts(2), 3), (ts(3, 59), 4)],
    )
    assert_same_rows(
        joins.asof_grid(df, "ts", (), "hour", "v").drop("ts"),
        [(ts(1), 1), (ts(2), 3), (ts(3), 3)],
    )
    assert_same_rows(
        joins.asof_grid(df, "ts", (), "hour", "v", carry=False).drop("ts"),
        [(ts(1), None), (ts(2), 3), (ts(3), None)],
    )


def test_rules_on_missing_columns_fail_without_blocking_other_rules(frame):
    df = frame("k int, p int", [(1, 1), (1, 2), (None, None)])
    parent_df = frame("p int", [(1,)])
    rules = {
        "present": quality.has_columns("z"),
        "z_unique": quality.unique("z"),
        "small": quality.in_range("p", 1, 2),
    }
    assert_same_rows(
        quality.expect(df, rules),
        [("present", 3, 3, False), ("z_unique", 3, 3, False), ("small", 3, 0, True)],
    )
    assert_same_rows(
        quality.check_keys(df, "k", {"p": parent_df}).select("rule", "failed"),
        [("k_not_null", 1), ("key_unique", 2), ("p_known", 1)],
    )


def test_profile_handles_all_null_column(frame):
    profile = quality.profile(frame("a int, b string", [(None, ""), (None, "b")]))
    assert_same_rows(
        profile, [("a", "int", 2, 100.0, 0, None, 0), ("b", "string", 0, 0.0, 2, "", 1)]
    )


def test_pivot_rejects_duplicate_entries(df):
    with pytest.raises(Exception, match="one cell"):
        reshape.pivot(df, "g", "kind", "y", {"a": "first"}).collect()


def test_tidy_and_transpose(frame):
    wide = frame(
        "site string, measure string, y1 int, y2 int",
        [("s", "flow", 1, 2), ("s", "heat", 3, 4)],
    )
    assert_same_rows(
        reshape.tidy(wide, "site", "measure", ["y1", "y2"]),
        [("s", "y1", 1, 3), ("s", "y2", 2, 4)],
    )
    assert_same_rows(
        reshape.transpose(wide.drop("site"), "measure"), [("y1", 1, 3), ("y2", 2, 4)]
    )


def test_explode_operators_emit_one_row_per_element_or_match(frame):
    texts = frame("t string", [("a1|b22",), (None,)])
    assert_same_rows(
        reshape.explode(texts, "t", "|", keep_empty=True), [("a1",), ("b22",), (None,)]
    )
    assert_same_rows(
        reshape.regex_extract_all(texts, "t", r"\d+").drop("t"), [(0, "1"), (1, "22")]
    )
    nested = frame(
        "r struct<a: array<struct<b: array<int>>>, c: array<int>>",
        [({"a": [{"b": [1, 2]}], "c": [3, 4]},), ({"a": [], "c": [5]},)],
    )
    assert_same_rows(
        reshape.flatten_nested(nested).select("r_a_b", "r_c"),
        [(1, 3), (1, 4), (2, 3), (2, 4)],
    )


def test_scalar_and_batch_udfs(df, sample):
    columns = [
        custom.apply_scalar("g", str.title, "string"),
        custom.apply_vectorized(["x", "y"], np.hypot, "double"),
    ]
    assert_same_rows(
        df.select("id", *columns),
        zip(sample.id, sample.g.str.title(), np.hypot(sample.x, sample.y)),
    )
    assert_same_rows(
        custom.map_partitions(df, lambda pdf: pdf[["id"]][pdf.x > 9], "id long"),
        sample[["id"]][sample.x > 9],
    )
    assert (
        custom.flat_map(
            df, lambda row: [(letter,) for letter in row.g or ""], "letter string"
        ).count()
        == sample.g.str.len().sum()
    )


def test_grouped_udfs(df, groups):
    assert_same_rows(
        custom.aggregate_custom(df, "g", "y", np.ptp), groups.y.agg(np.ptp).items()
    )
    assert_same_rows(
        custom.apply_groups(
            df, "g", lambda pdf: pdf.nlargest(1, "y")[["id"]], "id long"
        ),
        zip(groups.y.idxmax()),
    )
    geometric_means = custom.aggregate_mergeable(
        df,
        "g",
        lambda pdf: {"logs": np.log(pdf.y).sum(), "n": len(pdf)},
        {"logs": "sum", "n": "sum"},
        mean=expr("exp(logs / n)"),
    )
    assert_same_rows(
        geometric_means, groups.y.agg(lambda y: np.exp(np.log(y).mean())).items()
    )
    with pytest.raises(ValueError, match="too many for one task"):
        custom.aggregate_custom(df, "g", "y", np.ptp, max_rows=50)


def test_udfs_preserve_precision_of_large_nullable_keys(frame):
    keys = [(2**53,), (2**53 + 1,), (None,)]
    df = frame("k long", keys).coalesce(1)
    counts = custom.aggregate_mergeable(
        df, "k", lambda pdf: {"n": len(pdf)}, {"n": "sum"}, n=col("n")
    )
    assert_same_rows(counts, [(*key, 1.0) for key in keys])
    assert_same_rows(
        custom.flat_map(df, lambda row: [(row.k,)] * 2, "k long"), keys * 2
    )
    assert_same_rows(custom.map_partitions(df, lambda pdf: pdf, "k long"), keys)
    assert_same_rows(
        custom.apply_groups(
            df.withColumn("g", lit(0)), "g", lambda pdf: pdf[["k"]], "k long"
        ),
        keys,
    )


@pytest.mark.parametrize("n", [0, 1, 37, 149, 150])
def test_mark_first_flags_exactly_n_rows_despite_ties(df, sample, n):
    marked = sorting.mark_first(df.fillna(0, ["x"]), [desc("x"), "id"], n, "first")
    sorted_ids = (
        sample.fillna({"x": 0}).sort_values(["x", "id"], ascending=[False, True]).id
    )
    assert_same_rows(
        marked.select("id", "first"),
        [(key, index < n) for index, key in enumerate(sorted_ids)],
    )
