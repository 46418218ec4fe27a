"""Descriptive statistics for numeric columns: dispersion, distribution and correlation."""

import math
from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    exp,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stack,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from millwright.columns import Names, as_list, desc
from millwright.functions.conditional import case_when, is_true, present
from millwright.functions.distributions import (
    gamma_quantile,
    normal_quantile,
    t_critical,
)
from millwright.functions.nested import array_literal
from millwright.functions.vectors import double_array
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.quantiles import quantile_columns, quantiles
from millwright.operators.sorting import top_k
from millwright.operators.windows import value_ranks
from millwright.runtime import checkpoint_to_parquet


def mean_interval(level: float = 0.95, normal: bool = False) -> dict[str, Column]:
    """Build ``std_error`` and the t or normal bounds ``ci_low`` and ``ci_high`` from columns ``n``, ``mean`` and ``std``."""
    std_error = try_divide("std", sqrt("n"))
    margin = std_error * (
        NormalDist().inv_cdf((1 + level) / 2)
        if normal
        else t_critical(level, col("n") - 1)
    )
    return {
        "std_error": std_error,
        "ci_low": col("mean") - margin,
        "ci_high": col("mean") + margin,
    }


def mean_ci(
    df: DataFrame,
    column: str,
    by: Names = (),
    level: float = 0.95,
    normal: bool = False,
) -> DataFrame:
    """Compute each group's mean with its standard error and confidence interval."""
    stats_df = group_aggregate(
        df, by, n=count(column), mean=avg(column), std=stddev_samp(column)
    )
    return stats_df.withColumns(mean_interval(level, normal))


def zscore_outliers(
    df: DataFrame, column: str, by: Names = (), k: float = 3
) -> DataFrame:
    """Add each row's within-group z-score ``z`` and an ``is_outlier`` flag for ``abs(z) > k``."""
    stats_df = checkpoint_to_parquet(
        group_aggregate(df, by, _mean=avg(column), _std=stddev_samp(column))
    )
    z = try_divide(col(column) - col("_mean"), "_std")
    return (
        join_group_stats(df, stats_df, by)
        .withColumns({"z": z, "is_outlier": is_true(F.abs(z) > k)})
        .drop("_mean", "_std")
    )


def empirical_rule_coverage(df: DataFrame, column: str, by: Names = ()) -> DataFrame:
    """Compare each non-constant group with the 68-95-99.7 rule of the normal distribution.

    Returns ``n``, ``mean``, ``std``, the fractions of rows within 1 to 3 standard deviations (``within_1`` to
    ``within_3``), exact quantiles of the absolute z-scores (``z_68``, ``z_95``, ``z_997``) and an ``all_within_4`` flag.
    """
    valid_df = df.filter(present(column))
    z = col("_z")
    moment_aggs = {"n": count("*"), "mean": avg(column), "std": stddev_samp(column)}
    stats_df = checkpoint_to_parquet(
        group_aggregate(
            valid_df, by, **moment_aggs, _range=F.max(column) - F.min(column)
        ).filter("_range > 1e-9")
    )
    scored_df = join_group_stats(valid_df, stats_df, by).withColumn(
        "_z", F.abs(col(column) - col("mean")) / col("std")
    )
    scored_df = checkpoint_to_parquet(
        scored_df.filter(present(z)).select(*as_list(by), z)
    )
    coverage_aggs = {f"within_{k}": avg((z < k).cast("double")) for k in (1, 2, 3)}
    quantiles_df = quantile_columns(
        scored_df, "_z", by, z_68=0.68, z_95=0.95, z_997=0.997
    )
    coverage_df = group_aggregate(
        scored_df, by, **coverage_aggs, all_within_4=F.max(z) < 4
    )
    return join_group_stats(
        join_group_stats(stats_df.drop("_range"), coverage_df, by), quantiles_df, by
    )


def _pairwise_covariances(
    df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[int, int]], by: Names
) -> DataFrame:
    """Compute covariances by grouping on the column pair, which compiles far better than separate aggregates per pair."""
    values_df = df.select(*as_list(by), double_array(*columns).alias("_values"))
    pairs_df = values_df.select(
        "*",
        inline(
            array_literal(
                [{"a": a, "b": b} for a, b in pairs], "struct<a: int, b: int>"
            )
        ),
    )
    x = col("_values")[col("a")]
    y = col("_values")[col("b")]
    return group_aggregate(
        pairs_df.withColumns({"x": x, "y": y}),
        [*as_list(by), "a", "b"],
        n=regr_count("y", "x"),
        covariance=covar_samp("x", "y"),
        correlation=try_divide(
            regr_sxy("y", "x"), sqrt(regr_sxx("y", "x") * regr_syy("y", "x"))
        ),
    )


def correlation(df: DataFrame, columns: Sequence[str], by: Names = ()) -> DataFrame:
    """Compute ``n``, sample ``covariance`` and Pearson ``correlation`` per ordered pair ``measure_a``, ``measure_b``.

    Each pair uses only the rows where both values are non-null.
    """
    stats_df = _pairwise_covariances(
        df, columns, list(combinations(range(len(columns)), 2)), by
    )
    a, b = (lit(list(columns))[col(side)] for side in "ab")
    ordered_pairs = stack(lit(2), a, b, b, a).alias("measure_a", "measure_b")
    return stats_df.select(
        *as_list(by), ordered_pairs, "n", "covariance", "correlation"
    )


def top_correlated(
    df: DataFrame, target: str, features: Sequence[str], k: int = 10
) -> DataFrame:
    """Return the ``k`` features with the highest ``correlation`` to the target."""
    stats_df = _pairwise_covariances(
        df, [*features, target], [(i, len(features)) for i in range(len(features))], ()
    )
    correlations_df = stats_df.select(
        lit(list(features))[col("a")].alias("feature"), "n", "correlation"
    )
    return top_k(correlations_df, [desc("correlation"), "feature"], k)


def ecdf(df: DataFrame, column: str, by: Names = (), alpha: float = 0.05) -> DataFrame:
    """Compute each distinct value's ``qty`` and ``ecdf``, with a confidence band from ``band_low`` to ``band_high``.

    Uses the Dvoretzky-Kiefer-Wolfowitz band, which holds simultaneously over the whole curve.
    """
    cdf = col("upto") / col("n")
    margin = sqrt(math.log(2 / alpha) / (2 * col("n")))
    return value_ranks(df, column, by).select(
        *as_list(by),
        column,
        "qty",
        cdf.alias("ecdf"),
        greatest(cdf - margin, lit(0.0)).alias("band_low"),
        least(cdf + margin, lit(1.0)).alias("band_high"),
    )


def kde(
    df: DataFrame,
    column: str,
    grid: Sequence[float],
    by: Names = (),
    bandwidth: float | None = None,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` at each grid ``point`` from all values.

    The ``bandwidth`` defaults to Scott's rule, in which case constant groups are dropped.
    """
    keys = as_list(by)
    valid_df = df.filter(present(column))
    scott_bandwidth = stddev_samp(column) * F.pow(count("*"), -0.2)
    bandwidths_df = group_aggregate(
        valid_df,
        keys,
        bandwidth=scott_bandwidth if bandwidth is None else lit(float(bandwidth)),
    )
    counts_df = join_group_stats(
        valid_df.groupBy(*keys, column).count(), bandwidths_df, keys
    ).filter("bandwidth > 0")
    distance = (col("point") - col(column)) / col("bandwidth")
    kernel = exp(-distance * distance / 2) / (col("bandwidth") * math.sqrt(2 * math.pi))
    return group_aggregate(
        counts_df.withColumn("point", explode(array_literal(grid, "double"))),
        [*keys, "point"],
        bandwidth=F.max("bandwidth"),
        density=F.sum(col("count") * kernel) / F.sum("count"),
    )


def fit_distribution(
    df: DataFrame, column: str, families: Sequence[str], by: Names = ()
) -> DataFrame:
    """Fit distributions to each non-constant group, returning rows of ``family``, ``param1`` and ``param2``.

    Estimates are closed-form, with no location shift. The supported families are ``normal`` (mean, standard deviation),
    ``lognormal`` (mean and standard deviation of the logarithm), ``gamma`` (shape, scale), ``rayleigh`` (scale) and,
    for values between 0 and 1, ``beta`` (two shape parameters).
    """
    x = col(column).cast("double")
    mean = avg(x)
    variance = var_pop(x)
    concentration = try_divide(mean * (1 - mean), variance) - 1
    estimates = {
        "normal": (mean, sqrt(variance)),
        "lognormal": (avg(log(x)), stddev_pop(log(x))),
        "gamma": (try_divide(mean * mean, variance), try_divide(variance, mean)),
        "rayleigh": (sqrt(avg(x * x) / 2), lit(None).cast("double")),
        "beta": (mean * concentration, (1 - mean) * concentration),
    }
    fits = [
        struct(
            lit(name).alias("family"),
            estimates[name][0].alias("param1"),
            estimates[name][1].alias("param2"),
        )
        for name in families
    ]
    fits_df = group_aggregate(df, by, _fits=array(*fits), _varies=F.min(x) < F.max(x))
    return fits_df.filter("_varies").select(*as_list(by), inline("_fits"))


def qq_points(
    df: DataFrame,
    column: str,
    families: Sequence[str],
    probs: Sequence[float],
    by: Names = (),
) -> DataFrame:
    """Return the exact ``sample_q`` and the normal, lognormal, gamma or rayleigh ``fitted_q`` for each ``prob``."""
    prob = col("prob")
    param1 = col("param1")
    param2 = col("param2")
    normal_q = param1 + param2 * normal_quantile(prob)
    fitted_quantiles = {
        "normal": normal_q,
        "lognormal": exp(normal_q),
        "gamma": param2 * gamma_quantile(prob, when(col("family") == "gamma", param1)),
        "rayleigh": param1 * sqrt(-2 * log1p(-prob)),
    }
    join_keys = [*as_list(by), "prob"]
    fits_df = fit_distribution(df, column, families, by).withColumn(
        "prob", explode(array_literal(probs, "double"))
    )
    points_df = join_group_stats(
        fits_df,
        quantiles(df, column, probs, by).withColumnRenamed("quantile", "sample_q"),
        join_keys,
    )
    return points_df.withColumn(
        "fitted_q",
        case_when((col("family") == name, fitted_quantiles[name]) for name in families),
    )
