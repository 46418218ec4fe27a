"""Hypothesis tests. With ``by``, a test runs separately for each group. Undefined statistics are null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    cbrt,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    stddev_samp,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from millwright.columns import Names, as_list
from millwright.functions.conditional import present
from millwright.functions.distributions import (
    SMALLEST_P_VALUE,
    binomial_p_value,
    chi_square_p_value,
    f_p_value,
    normal_cdf,
    normal_p_value,
    t_p_value,
)
from millwright.functions.numbers import snap_to_zero
from millwright.operators.aggregates import group_aggregate, moments
from millwright.operators.blocks import Blocks, WindowFrame, RunningAggregate
from millwright.operators.joins import join_cross
from millwright.operators.lookup import join_group_stats
from millwright.operators.quantiles import quantile_columns
from millwright.operators.windows import group_transform, value_ranks
from millwright.runtime import checkpoint_to_parquet


def _skewness_score(n: Column, skewness: Column) -> Column:
    """Convert skewness to a z-score using D'Agostino's (1970) transformation."""
    standardized = skewness * sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    kurtosis = (
        3
        * (n * n + 27 * n - 70)
        * (n + 1)
        * (n + 3)
        / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    )
    w_squared = sqrt(2 * (kurtosis - 1)) - 1
    return try_divide(
        asinh(standardized * sqrt((w_squared - 1) / 2)), sqrt(log(w_squared) / 2)
    )


def _kurtosis_score(n: Column, excess_kurtosis: Column) -> Column:
    """Convert excess kurtosis to a z-score using Anscombe and Glynn's (1983) transformation."""
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    standardized = (excess_kurtosis + 6 / (n + 1)) / sqrt(variance)
    skew = (
        6
        * (n * n - 5 * n + 2)
        / ((n + 7) * (n + 9))
        * sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    )
    a = 6 + 8 / skew * (2 / skew + sqrt(1 + 4 / F.pow(skew, 2)))
    cube_root = cbrt(try_divide(1 - 2 / a, 1 + standardized * sqrt(2 / (a - 4))))
    return (1 - 2 / (9 * a) - cube_root) / sqrt(2 / (9 * a))


def with_omnibus_test(moments_df: DataFrame) -> DataFrame:
    """Add the D'Agostino-Pearson ``k2`` and ``k2_p`` to the output of ``moments``; null for fewer than 20 values."""
    n = col("n").cast("double")
    k2 = F.pow(_skewness_score(n, col("skewness")), 2) + F.pow(
        _kurtosis_score(n, col("kurtosis")), 2
    )
    stats_df = moments_df.withColumn("k2", when(n >= 20, k2))
    return stats_df.withColumn(
        "k2_p", snap_to_zero(exp(-col("k2") / 2), SMALLEST_P_VALUE)
    )


def normality_omnibus(df: DataFrame, column: str, by: Names = ()) -> DataFrame:
    """Test a column for normality using its skewness and kurtosis."""
    return with_omnibus_test(moments(df, column, by))


def rank_tests(
    df: DataFrame, column: str, group: str, levels: tuple, by: Names = ()
) -> DataFrame:
    """Run nonparametric two-sample tests for each group that contains both ``levels``.

    Returns the sample sizes ``n_a`` and ``n_b``, the first sample's Mann-Whitney ``u_stat``, its tie-corrected ``z``
    and two-sided ``p_value``, and the Kolmogorov-Smirnov ``ks_stat``. All are computed in one pass over the sorted
    distinct values.
    """
    keys = as_list(by)
    valid_df = df.filter(present(column) & col(group).isin(list(levels)))
    count_a, count_b = (
        count_if(col(group) == level).cast("double") for level in levels
    )
    counts = checkpoint_to_parquet(
        group_aggregate(valid_df, [*keys, column], a=count_a, b=count_b)
    )
    running_counts = {
        f"{sample}_upto": RunningAggregate("sum", sample) for sample in "ab"
    }
    totals = {
        f"n_{sample}": RunningAggregate("sum", sample, WindowFrame.GROUP)
        for sample in "ab"
    }
    cumulative_df = (
        Blocks.of(counts, keys, column).add(**running_counts, **totals).frame()
    )
    n_a = col("n_a")
    n_b = col("n_b")
    tie_count = col("a") + col("b")
    n = n_a + n_b
    stats_df = group_aggregate(
        cumulative_df.filter((n_a > 0) & (n_b > 0)),
        [*keys, "n_a", "n_b"],
        u_stat=F.sum(col("a") * (col("b_upto") - col("b") / 2)),
        _untied=F.sum(tie_count * (n - tie_count) * (n + tie_count)),
        ks_stat=F.max(F.abs(col("a_upto") / n_a - col("b_upto") / n_b)),
    )
    z = try_divide(
        col("u_stat") - n_a * n_b / 2,
        sqrt(n_a * n_b * col("_untied") / (12 * n * (n - 1))),
    )
    sample_sizes = [n_a.cast("long"), n_b.cast("long")]
    return stats_df.select(
        *keys,
        *sample_sizes,
        "u_stat",
        z.alias("z"),
        normal_p_value(z).alias("p_value"),
        "ks_stat",
    )


def rank_sum_test(
    df: DataFrame, column: str, group: str, levels: tuple, by: Names = ()
) -> DataFrame:
    """Return the Mann-Whitney (Wilcoxon rank-sum) results from ``rank_tests``."""
    return rank_tests(df, column, group, levels, by).drop("ks_stat")


def ks_test(
    df: DataFrame,
    column: str,
    group: str | None = None,
    levels: tuple = (),
    by: Names = (),
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``ks_stat`` between two ``levels``, or against a fitted normal if no ``group``."""
    if group:
        return rank_tests(df, column, group, levels, by).select(
            *as_list(by), "n_a", "n_b", "ks_stat"
        )
    normal_params = group_aggregate(df, by, _mean=avg(column), _std=stddev_samp(column))
    ranked_df = join_group_stats(value_ranks(df, column, by), normal_params, by)
    ranked_df = ranked_df.withColumn(
        "_normal", normal_cdf(try_divide(col(column) - col("_mean"), "_std"))
    )
    ecdf_upper = col("upto") / col("n")
    ecdf_lower = (col("upto") - col("qty")) / col("n")
    distance = greatest(ecdf_upper - col("_normal"), col("_normal") - ecdf_lower)
    return group_aggregate(ranked_df, by, n=F.max("n"), ks_stat=F.max(distance))


def welch_t_test(
    df: DataFrame, column: str, group: str, levels: tuple, by: Names = ()
) -> DataFrame:
    """Test the first level's mean against the second's without assuming equal variances.

    Returns ``n_a``, ``n_b``, ``mean_a``, ``mean_b``, ``t_stat``, the Welch-Satterthwaite ``dof`` and a two-sided
    ``p_value``.
    """
    a, b = (when(col(group) == level, col(column)) for level in levels)
    var_mean_a, var_mean_b = (
        try_divide(var_samp(sample), count(sample)) for sample in (a, b)
    )
    var_diff = var_mean_a + var_mean_b
    dof_denominator = try_divide(var_mean_a * var_mean_a, count(a) - 1) + try_divide(
        var_mean_b * var_mean_b, count(b) - 1
    )
    stats_df = group_aggregate(
        df,
        by,
        n_a=count(a),
        n_b=count(b),
        mean_a=avg(a),
        mean_b=avg(b),
        t_stat=try_divide(avg(a) - avg(b), sqrt(var_diff)),
        dof=try_divide(var_diff * var_diff, dof_denominator),
    )
    return stats_df.withColumn("p_value", t_p_value("t_stat", "dof"))


def anova(df: DataFrame, column: str, group: str, by: Names = ()) -> DataFrame:
    """Run a one-way ANOVA, returning ``dof_between``, ``dof_within``, ``f_stat`` and ``p_value``."""
    keys = as_list(by)
    n = col("n")
    valid_df = df.filter(present(column, group))
    group_stats = checkpoint_to_parquet(
        group_aggregate(
            valid_df,
            [*keys, group],
            n=count("*"),
            mean=avg(column),
            variance=var_pop(column),
        )
    )
    ms_between = try_divide(
        F.sum(n * F.pow(col("mean") - col("grand_mean"), 2)), count("*") - 1
    )
    ms_within = try_divide(F.sum(n * col("variance")), F.sum(n - 1))
    stats_df = group_aggregate(
        group_transform(
            group_stats, keys, grand_mean=F.sum(n * col("mean")) / F.sum(n)
        ),
        keys,
        dof_between=count("*") - 1,
        dof_within=F.sum(n - 1),
        f_stat=try_divide(ms_between, ms_within),
    )
    return stats_df.withColumn(
        "p_value", f_p_value("f_stat", "dof_between", "dof_within")
    )


def brown_forsythe(df: DataFrame, column: str, group: str, by: Names = ()) -> DataFrame:
    """Test for equal variances by running ``anova`` on the absolute deviations from each group's exact median."""
    keys = [*as_list(by), group]
    with_median_df = join_group_stats(
        df, checkpoint_to_parquet(quantile_columns(df, column, keys, _median=0.5)), keys
    )
    return anova(
        with_median_df.withColumn(column, F.abs(col(column) - col("_median"))),
        column,
        group,
        by,
    )


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Test two categorical columns for independence.

    Returns ``observed`` and ``expected`` counts for every contingency table cell, including empty cells.
    ``chi2``, ``dof`` and ``p_value`` are the same on all rows. Yates's correction is applied to 2x2 tables.
    """
    counts = checkpoint_to_parquet(
        group_aggregate(df, [a, b], dropna=True, observed=count("*"))
    )
    row_totals, column_totals = (
        group_aggregate(counts, key, **{f"_{key}_total": F.sum("observed")})
        for key in (a, b)
    )
    dof = ((count_distinct(a) - 1) * (count_distinct(b) - 1)).cast("int")
    cells_df = join_group_stats(
        join_group_stats(join_cross(row_totals, column_totals), counts, [a, b]),
        group_aggregate(counts, (), _n=F.sum("observed"), dof=dof),
    )
    expected = col(f"_{a}_total").cast("double") * col(f"_{b}_total") / col("_n")
    contingency_df = checkpoint_to_parquet(
        cells_df.select(
            a,
            b,
            zeroifnull("observed").alias("observed"),
            expected.alias("expected"),
            "dof",
        )
    )
    abs_diff = F.abs(col("observed") - col("expected"))
    corrected_diff = when(
        col("dof") == 1, greatest(abs_diff - 0.5, lit(0.0))
    ).otherwise(abs_diff)
    stats_df = group_transform(
        contingency_df,
        (),
        chi2=F.sum(corrected_diff * corrected_diff / col("expected")),
    )
    return stats_df.select(
        a,
        b,
        "observed",
        "expected",
        "chi2",
        "dof",
        chi_square_p_value("chi2", "dof").alias("p_value"),
    )


def binomial_test(
    df: DataFrame, success: Column, by: Names = (), rate: float | None = None
) -> DataFrame:
    """Return each group's trial count ``n``, ``successes`` and the exact ``p_value`` of at least that many successes.

    ``base_rate`` is ``rate`` if provided, otherwise the pooled success rate across all groups.
    """
    counts = checkpoint_to_parquet(
        group_aggregate(df, by, n=count(success), successes=count_if(success))
    )
    with_rate_df = group_transform(
        counts,
        (),
        base_rate=(
            try_divide(F.sum("successes"), F.sum("n")) if rate is None else lit(rate)
        ),
    )
    return with_rate_df.withColumn(
        "p_value", binomial_p_value("successes", "n", "base_rate")
    )
