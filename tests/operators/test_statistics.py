"""Test statistics, reliability and time series operators against worked examples and known parameters."""

import math
from datetime import date
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    lit,
    spark_partition_id,
)
from pytest import approx

from millwright.operators.reliability import survival, weibull
from millwright.operators.reliability.control import control_chart
from millwright.operators.stats import (
    curves,
    descriptive,
    regression,
    resampling,
    significance,
)
from millwright.operators.timeseries import (
    arima,
    diagnostics,
    holidays,
    periods,
    smoothing,
)
from millwright.runtime import task_count
from tests.brute_force import anova_f, arma_residuals, add_intercept
from tests.support import assert_same_rows


@pytest.fixture
def lives(frame):
    """Return a textbook life test dataset with five failures and three suspensions (right-censored units)."""
    return frame(
        "t int, failed boolean",
        [(t, True) for t in (30, 49, 82, 90, 96)] + [(t, False) for t in (10, 45, 100)],
    )


def test_weibull_fits_match_textbook_values(lives):
    rank_fit = weibull.weibull_rank_regression(lives, "t", "failed", (), ()).first()
    mle_fit = weibull.weibull_mle(lives, "t", "failed").first()
    assert (rank_fit.shape, rank_fit.scale) == approx((2.024, 94.998), abs=1e-3)
    assert (mle_fit.shape, mle_fit.scale) == approx(
        (3.017, 87.956), abs=1e-3
    ) and mle_fit.converged


def test_adjusted_ranks_match_recursive_formula(df, sample):
    rank, expected = 0, []
    for i, unit in enumerate(
        sample.assign(running=sample.kind == "a")
        .sort_values(["ts", "running", "id"])
        .itertuples()
    ):
        rank = rank if unit.running else ((150 - i) * rank + 151) / (151 - i)
        expected.append((unit.id, 150 - i, None if unit.running else rank))
    ranked = weibull.adjusted_ranks(
        df.withColumn("failed", col("kind") != "a"), "ts", "failed", (), "id"
    )
    assert_same_rows(ranked.select("id", "rev_rank", "adj_rank"), expected)


def test_median_ranks(spark):
    assert_same_rows(
        weibull.median_ranks(spark.range(10), "id").select("median_rank"),
        [((i + 0.7) / 10.4,) for i in range(10)],
    )
    assert_same_rows(
        weibull.median_ranks(spark.range(3), "id", mean_ranks_from=3).select(
            "median_rank"
        ),
        [(0.25,), (0.5,), (0.75,)],
    )


def test_weibull_with_shape_one_is_exponential(frame):
    fit = frame("shape double, scale double", [(1.0, 10.0)])
    assert_same_rows(
        weibull.weibull_life_summary(fit),
        [(1.0, 10.0, 10.0, 10 * math.log(2), 0.0, 100.0)],
    )
    points = weibull.weibull_curve(fit, times=[10], probabilities=[0.5]).drop(
        "shape", "scale"
    )
    assert_same_rows(
        points, [(10.0, 1 - 1 / math.e, 0.1 / math.e), (10 * math.log(2), 0.5, 0.05)]
    )


def test_kaplan_meier_life_tables(frame):
    bins = frame(
        "bin int, f int, risk int",
        zip(range(5), [9, 10, 4, 4, 5], [6000, 5004, 4006, 3013, 2017]),
    )
    last_bin = (
        survival.kaplan_meier(bins, "bin", "f", lit(0), at_risk="risk")
        .where("bin = 4")
        .first()
    )
    assert (last_bin.survival, last_bin.hazard) == approx(
        (0.991723444, 0.008310997), abs=1e-9
    )
    all_failed = (
        survival.kaplan_meier(bins, "bin", "f", lit(0)).where("bin = 4").first()
    )
    assert (all_failed.survival, all_failed.hazard) == (0, None)


def test_constant_and_single_value_series_are_in_control(frame):
    input_df = frame(
        "g int, i int, v double", [(1, i, 0.1) for i in range(30)] + [(2, 0, 5.0)]
    )
    assert control_chart(input_df, "v", "g", "i").where("out_of_control").isEmpty()


def test_normality_omnibus_on_skewed_and_normal_samples(frame):
    z_scores = [NormalDist().inv_cdf((i + 0.5) / 400) for i in range(400)]
    rows = (
        [("normal", z) for z in z_scores]
        + [("skewed", math.exp(z)) for z in z_scores]
        + [("few", z) for z in z_scores[:19]]
        + [("flat", 1.0)] * 30
    )
    result = {
        row.g: row.k2_p
        for row in significance.normality_omnibus(
            frame("g string, v double", rows), "v", "g"
        ).collect()
    }
    assert result == {
        "normal": approx(1, abs=0.02),
        "skewed": 0,
        "few": None,
        "flat": None,
    }


def test_omnibus_statistic_is_chi_square_for_normal_samples(frame):
    rows = zip(np.arange(200_000) // 50, np.random.default_rng(0).normal(size=200_000))
    result = significance.normality_omnibus(
        frame("g long, v double", rows), "v", "g"
    ).toPandas()
    assert result.k2.mean() == approx(2, abs=0.1) and (
        result.k2_p < 0.05
    ).mean() == approx(0.05, abs=0.015)


def test_anova_and_lilliefors(df, sample):
    f_stat = anova_f([y.to_numpy() for _, y in sample.groupby("kind").y])
    assert_same_rows(
        significance.anova(df, "y", "kind"),
        [(2, 147, f_stat, (1 + 2 * f_stat / 147) ** (-147 / 2))],
    )
    normal_cdf = np.array(
        [NormalDist(sample.y.mean(), sample.y.std()).cdf(y) for y in sorted(sample.y)]
    )
    ks_stat = max(
        (np.arange(1, 151) / 150 - normal_cdf).max(),
        (normal_cdf - np.arange(150) / 150).max(),
    )
    assert_same_rows(significance.ks_test(df, "y"), [(150, ks_stat)])


def test_rank_sum_and_ks_on_tied_and_disjoint_samples(frame):
    input_df = frame(
        "g int, side string, v int",
        [(1, "a", 5), (1, "b", 5), (2, "a", 9), (2, "b", 1), (3, "a", 1)],
    )
    expected = [
        (1, 1, 1, 0.5, None, None),
        (2, 1, 1, 1.0, 1.0, math.erfc(math.sqrt(0.5))),
    ]
    assert_same_rows(
        significance.rank_sum_test(input_df, "v", "side", ("a", "b"), "g"), expected
    )
    assert_same_rows(
        significance.ks_test(input_df, "v", "side", ("a", "b"), "g"),
        [(1, 1, 1, 0.0), (2, 1, 1, 1.0)],
    )


def test_chi_square_applies_yates_correction_and_includes_empty_cells(frame):
    input_df = frame("a int, b int", [(0, 0)] * 10 + [(1, 1)] * 10)
    expected = [
        (a, b, 10 * (a == b), 5.0, 16.2, 1, math.erfc(math.sqrt(8.1)))
        for a in (0, 1)
        for b in (0, 1)
    ]
    assert_same_rows(significance.chi_square_test(input_df, "a", "b"), expected)


def test_binomial_test_matches_exact_tail_probability(spark):
    p_value = (
        significance.binomial_test(spark.range(30), col("id") < 22, rate=0.5)
        .first()
        .p_value
    )
    assert p_value == approx(sum(math.comb(30, k) for k in range(22, 31)) / 2**30)


def test_confidence_intervals_zscores_and_correlations(df, sample, groups):
    interval = descriptive.mean_ci(df, "x", normal=True).first()
    assert (interval.std_error, interval.ci_high) == approx(
        (sample.x.sem(), sample.x.mean() + 1.959964 * sample.x.sem())
    )
    z = groups.y.transform(lambda y: (y - y.mean()) / y.std())
    assert_same_rows(
        descriptive.zscore_outliers(df, "y", "g", 2).select("id", "z", "is_outlier"),
        zip(z.index, z, z.abs() > 2),
    )
    expected = [
        (name, sample[name].count(), sample[name].corr(sample.y))
        for name in ("x", "id")
    ]
    assert_same_rows(
        descriptive.top_correlated(df, "y", ["x", "id"], 1),
        [max(expected, key=lambda row: row[2])],
    )


def test_beta_fit_recovers_shape_parameters(frame):
    fit = descriptive.fit_distribution(
        frame("v double", zip(np.random.default_rng(0).beta(2, 5, 20_000))),
        "v",
        ["beta"],
    ).first()
    assert (fit.param1, fit.param2) == approx((2, 5), rel=0.05)


def test_permutation_test_matches_exact_p_value_including_ties(frame):
    values = [0.3, 0.1, 0.2, 0.9, 0.1, 0.2, 0.3, 0.1, 0.4, 0.2]
    input_df = frame(
        "id int, side boolean, v double", [(i, i < 4, v) for i, v in enumerate(values)]
    )
    exact_p = np.mean([sum(subset) >= 1.5 - 1e-9 for subset in combinations(values, 4)])
    assert resampling.permutation_test(
        input_df, "id", "v", "side", (True, False)
    ).first().p_value == approx(exact_p, abs=0.015)
    assert_same_rows(
        resampling.permutation_test(
            input_df.where("side"), "id", "v", "side", (True, False)
        ),
        [(4, 0, None, 10_000, None)],
    )


def test_bootstrap_does_not_depend_on_row_order(df):
    assert_same_rows(
        resampling.bootstrap_ci(df, "y", "g", 200),
        resampling.bootstrap_ci(df.orderBy("x").repartition(3), "y", "g", 200),
    )


def test_linear_trend_and_ols_formula_match_numpy(df, sample):
    (slope, intercept), covariance = np.polyfit(sample.id, sample.y, 1, cov=True)
    expected = (
        150,
        slope,
        intercept,
        sample.id.corr(sample.y) ** 2,
        math.sqrt(covariance[0, 0]),
    )
    assert_same_rows(regression.linear_trend(df, "id", "y"), [expected])
    coefs = np.linalg.lstsq(
        add_intercept(
            np.column_stack([sample.id, sample.kind == "b", sample.kind == "c"])
        ),
        sample.y,
    )[0]
    assert_same_rows(
        regression.ols_formula(df, "y ~ id + kind").select("term", "coef"),
        zip(["intercept", "id", "kind_b", "kind_c"], coefs),
    )


def test_collinear_columns(df):
    collinear_df = df.withColumn("twice", 2 * col("id"))
    assert (
        regression.ols(collinear_df, "y", ["id", "twice"]).isEmpty()
        and regression.regression_outliers(collinear_df, "y", ["id", "twice"]).isEmpty()
    )
    assert_same_rows(
        regression.vif_prune(collinear_df, ["id", "twice"]),
        [("id", 1, None), ("twice", None, 1.0)],
    )


def test_curve_fits_recover_known_parameters(spark):
    input_df = spark.range(2_000, 2_040).selectExpr(
        "id",
        "3 * exp(-0.1 * (id - 2000)) + 2 AS decay",
        "5 - 2 * id + id * id / 4 AS bowl",
    )
    fit = curves.curve_fit(
        input_df,
        "decay",
        lambda a, b, c: a * exp(-b * (col("id") - 2000)) + c,
        {"a": 1, "b": 0.2, "c": 1},
    )
    assert_same_rows(fit.drop("rmse"), [(3.0, 0.1, 2.0, 40, True)], rel=1e-6)
    assert_same_rows(
        curves.polyfit(input_df, "id", "bowl", 2),
        [(40, [5.0, -2.0, 0.25], 1.0)],
        rel=1e-5,
    )


def test_smooth_trend_returns_nulls_for_constant_x(frame):
    assert_same_rows(
        curves.smooth_trend(frame("x int, y int", [(1, 2), (1, 3)]), "x", "y", [0]),
        [(0.0, None, None)],
    )


@pytest.mark.parametrize(
    ("freq", "in_pandas"),
    [("8 hours", "8h"), ("week-wed", "W-WED"), ("month", "ME"), ("quarter", "QE")],
)
def test_resample_matches_pandas(df, sample, settings, freq, in_pandas):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    result = periods.resample(df, "ts", freq, "kind", {"total": 0.0}, total=F.sum("y"))
    assert_same_rows(
        result,
        sample.set_index("ts")
        .groupby("kind")
        .y.resample(in_pandas)
        .sum()
        .reset_index(),
    )


def test_holiday_can_be_observed_in_previous_year(frame):
    days = frame(
        "d date", [(date(2021, 12, 31),), (date(2021, 11, 26),), (date(2021, 6, 18),)]
    )
    tagged = holidays.tag_holidays(days, "d", (0, 1)).select(
        "holiday_offset", "holiday_name", holidays.working_days("d")
    )
    assert_same_rows(
        tagged,
        [(0, "New Year's Day", 23), (1, "Thanksgiving Day", 22), (None, None, 22)],
    )


@pytest.fixture
def series(frame):
    return lambda **series_by_name: frame(
        "name string, y array<double>",
        [(name, list(map(float, y))) for name, y in series_by_name.items()],
    )


def test_decomposition_with_even_period(series):
    seasonal = [3.0, -1.0, 0.0, -2.0]
    result = diagnostics.decompose(
        series(a=[t + seasonal[t % 4] for t in range(12)]), 4
    ).select("trend", "seasonal", "residual")
    assert_same_rows(
        result,
        [
            (
                (float(t), seasonal[t % 4], 0.0)
                if 2 <= t < 10
                else (None, seasonal[t % 4], None)
            )
            for t in range(12)
        ],
    )


def test_diagnostics_distinguish_white_noise_from_random_walk(series):
    noise = np.random.default_rng(3).normal(size=300)
    series_df = series(noise=noise, walk=noise.cumsum(), flat=[4] * 50, line=range(50))
    assert_same_rows(
        diagnostics.adf_test(series_df).select("name", "stationary"),
        [("noise", True), ("walk", False), ("flat", None), ("line", None)],
    )
    assert_same_rows(diagnostics.acf(series_df, 1), diagnostics.pacf(series_df, 1))
    assert_same_rows(
        diagnostics.residual_tests(series_df, 1).select("name", col("p_value") > 0.05),
        [("noise", True), ("walk", False), ("line", False)],
    )


def test_smoothing_with_fixed_parameters(series):
    assert_same_rows(
        smoothing.smooth_simple(series(a=[2, 4, 7]), 1, alpha=0.5).select(
            "sse", "forecast"
        ),
        [(20.0, 5.0)],
    )
    assert_same_rows(
        smoothing.smooth_holt(series(a=[2, 4, 6]), 2, 1.0, 1.0).select("forecast"),
        [(8.0,), (10.0,)],
    )


def test_arima_finds_least_squares_fit_and_handles_degenerate_series(series):
    shocks = np.random.default_rng(5).normal(size=1_500)
    diffs = [0.0]
    for t in range(1, len(shocks)):
        diffs.append(0.6 * diffs[-1] + shocks[t] + 0.4 * shocks[t - 1])
    series_df = series(
        planted=np.cumsum(diffs),
        flat=[1] * 40,
        empty=[],
        overflowing=[1e300, -1e300] * 20,
    )
    fits = {
        row.name: row for row in arima.arima_forecast(series_df, 1, (1, 1, 1)).collect()
    }
    grid = np.arange(0.3, 0.7, 0.02)
    sigma2, *coefs = min(
        (np.mean(arma_residuals(diffs[1:], [ar], [ma]) ** 2), ar, ma)
        for ar in grid
        for ma in grid
    )
    assert (
        fits["planted"].coefs == approx(coefs, abs=0.015)
        and 0.999 * sigma2 < fits["planted"].sigma2 <= sigma2
    )
    assert [fits[name].forecast for name in ("flat", "empty", "overflowing")] == [
        None
    ] * 3
    best_models = arima.arima_select(
        series_df, [(0, 0), (1, 0), (0, 1), (1, 1)], d=1
    ).where("aic_rank = 1")
    assert_same_rows(best_models.select("name", "p", "q"), [("planted", 1, 1)])


def test_hypergeometric_sampler_handles_small_and_very_large_populations():
    rng = np.random.default_rng(0)
    small_draws = resampling.hypergeometric(rng, 3, 5, np.full(100_000, 4))
    assert np.bincount(small_draws) / len(small_draws) == approx(
        np.array([5, 30, 30, 5]) / 70, abs=0.01
    )
    assert resampling.hypergeometric(rng, 3, 5, np.array([0, 8])).tolist() == [0, 3]
    large_draws = resampling.hypergeometric(
        rng, 10**12, 10**12, np.full(20_000, 10**12)
    )
    assert large_draws.mean() == approx(5e11, rel=1e-7) and large_draws.var() == approx(
        1e12 / 8, rel=0.05
    )


def test_fill_calendar_fills_every_day_of_very_long_gap(frame):
    days = frame("day date, qty int", [(date(2000, 1, 1), 1), (date(2400, 1, 1), 2)])
    filled = periods.fill_calendar(days, "day", "day")
    assert_same_rows(
        filled.agg(count("*"), count_distinct("day"), F.sum("qty")),
        [(146_098, 146_098, 3)],
    )


def test_fit_curves_returns_nulls_only_for_failing_group(frame):
    rows = [
        (group, day, initial * 2.0**day)
        for group, initial in (("grows", 3), ("none", 0))
        for day in range(5)
    ]
    fitted = curves.fit_curves(
        frame("g string, day int, y double", rows),
        "day",
        "y",
        "g",
        lambda day, level, rate: np.exp(level + rate * day),
        lambda days, y: {"level": math.log(y[0]), "rate": 0.5},
    )
    assert_same_rows(
        fitted,
        [("grows", 5, math.log(3), math.log(2), 0.0), ("none", 5, None, None, None)],
        rel=1e-6,
    )


def test_fit_curves_keeps_parallelism_after_shuffle_on_group_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": task_count(spark),
        }
    )
    points = spark.range(400).selectExpr(
        "id % 80 AS g", "int(id DIV 80) AS day", "id % 80 * (id DIV 80) AS y"
    )
    joined_df = points.join(spark.range(80).toDF("g"), "g")
    fitted = curves.fit_curves(
        joined_df, "day", "y", "g", lambda day, slope: slope * day, {"slope": 1}
    )
    result = fitted.withColumn("task", spark_partition_id()).collect()
    assert {row.g: row.slope for row in result} == approx(
        {g: g for g in range(80)}, abs=1e-6
    )
    assert len({row.task for row in result}) > task_count(spark) / 2


def test_model_exception_does_not_affect_other_groups_in_batch(spark):
    def linear_model(day, slope):
        if (slope < 0).any():
            raise ValueError("The slope must not be negative.")
        return slope * day

    input_df = spark.range(400).selectExpr(
        "id % 80 AS g", "int(id DIV 80) AS day", "IF(g = 7, -2, 2) * day AS y"
    )
    fitted = curves.fit_curves(
        input_df, "day", "y", "g", linear_model, {"slope": 1}
    ).select("g", "slope")
    assert_same_rows(
        fitted, [(g, None if g == 7 else 2.0) for g in range(80)], rel=1e-6
    )
