"""Least-squares regression and diagnostics. Rows with missing values are excluded."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regr_count,
    regr_intercept,
    regr_r2,
    regr_slope,
    regr_sxx,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from millwright.columns import ColumnLike, Names
from millwright.functions.conditional import is_true, present
from millwright.functions.distributions import SMALLEST_P_VALUE, t_tails, t_threshold
from millwright.functions.numbers import sum_columns, linear_combination
from millwright.operators.aggregates import group_aggregate
from millwright.operators.stats.moments import stable_inverse, table_moments
from millwright.runtime import create_local_df

_OLS_SCHEMA = (
    "term string, coef double, std_error double, t_stat double, p_value double, ci_low double, ci_high double, "
    "n long, r2 double"
)


def linear_trend(df: DataFrame, x: str, y: str, by: Names = ()) -> DataFrame:
    """Fit a line per group, returning ``n``, ``slope``, ``intercept``, ``r2`` and the slope's ``std_error``."""
    n = regr_count(y, x)
    r2 = regr_r2(y, x)
    slope_variance = try_divide(
        regr_syy(y, x) * F.abs(1 - r2), when(n > 2, (n - 2) * regr_sxx(y, x))
    )
    coef_aggs = {"slope": regr_slope(y, x), "intercept": regr_intercept(y, x)}
    return group_aggregate(
        df, by, n=n, **coef_aggs, r2=r2, std_error=sqrt(slope_variance)
    )


def ols(
    df: DataFrame,
    target: str,
    features: Sequence[ColumnLike],
    level: float = 0.95,
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Fit an ordinary least squares regression with an intercept.

    Returns one row per ``term`` with its coefficient, classical standard error, t-test and confidence interval.
    ``feature_names`` labels features that are expressions. The result is empty if the fit is not unique or has no
    residual degrees of freedom.
    """
    moments = table_moments(df.filter(present(*features, target)), [*features, target])
    fit = moments.least_squares()
    dof = moments.n - len(features) - 1
    if fit is None or dof < 1:
        return create_local_df(df.sparkSession, [], _OLS_SCHEMA)
    inverse = stable_inverse(moments.scatter[:-1, :-1])
    means = moments.mean[:-1]
    coefs = np.append(*fit)
    std_errors = np.sqrt(
        moments.squared_error(*fit)
        / dof
        * np.append(1 / moments.n + means @ inverse @ means, np.diag(inverse))
    )
    t = np.divide(
        coefs, std_errors, out=np.full_like(coefs, np.nan), where=std_errors > 0
    )
    p = t_tails(t, dof)
    margin = t_threshold(1 - level, dof) * std_errors
    term_stats = zip(
        coefs,
        std_errors,
        t,
        np.where(p < SMALLEST_P_VALUE, 0.0, p),
        coefs - margin,
        coefs + margin,
    )
    rows = [
        (term, *row, moments.n, moments.r2(*fit))
        for term, row in zip(["intercept", *(feature_names or features)], term_stats)
    ]
    return create_local_df(df.sparkSession, rows, _OLS_SCHEMA)


def ols_formula(df: DataFrame, formula: str, level: float = 0.95) -> DataFrame:
    """Run ``ols`` with an R-style formula such as ``y ~ a + b:c``. A string column's first level is the reference."""
    if df.isEmpty():
        return create_local_df(df.sparkSession, [], _OLS_SCHEMA)
    r_formula = RFormula(
        formula=formula, featuresCol="_x", labelCol="_y", handleInvalid="skip"
    )
    encoded_df = (
        r_formula.setStringIndexerOrderType("alphabetDesc").fit(df).transform(df)
    )
    attributes = encoded_df.schema["_x"].metadata["ml_attr"]["attrs"].values()
    feature_names = [
        attribute["name"]
        for attribute in sorted(
            sum(attributes, []), key=lambda attribute: attribute["idx"]
        )
    ]
    design_df = encoded_df.select(vector_to_array("_x").alias("_x"), "_y")
    return ols(
        design_df,
        "_y",
        [col("_x")[i] for i in range(len(feature_names))],
        level,
        feature_names,
    )


def regression_outliers(
    df: DataFrame, target: str, features: Sequence[str], alpha: float = 0.05
) -> DataFrame:
    """Add ``residual``, ``leverage``, the externally studentized ``student_resid`` and a Bonferroni ``outlier`` flag.

    One pass fits the model and a second scores the rows with column expressions; the test reduces to a single threshold.
    The result is empty if the fit is not unique or has fewer than two residual degrees of freedom.
    """
    valid_df = df.filter(present(*features, target))
    moments = table_moments(valid_df, [*features, target])
    fit = moments.least_squares()
    dof = moments.n - len(features) - 2
    if fit is None or dof < 1:
        null_cols = dict.fromkeys(
            ["residual", "leverage", "student_resid"], lit(None).cast("double")
        )
        return valid_df.withColumns({**null_cols, "outlier": lit(False)}).limit(0)
    centred = [col(name) - float(mean) for name, mean in zip(features, moments.mean)]
    whitening = np.linalg.cholesky(stable_inverse(moments.scatter[:-1, :-1])).T
    leverage = 1 / moments.n + sum_columns(
        F.pow(linear_combination(centred, weights), 2) for weights in whitening
    )
    scored_df = valid_df.withColumns(
        {
            "residual": col(target) - linear_combination(features, fit[1], fit[0]),
            "leverage": leverage,
        }
    )
    residual = col("residual")
    one_minus_leverage = 1 - col("leverage")
    variance = (
        float(moments.squared_error(*fit)) * one_minus_leverage - residual * residual
    ) / dof
    student_resid = when(
        (variance > 0) & (one_minus_leverage > 1e-12), residual / sqrt(variance)
    )
    threshold = float(t_threshold(alpha / moments.n, dof))
    return scored_df.withColumn("student_resid", student_resid).withColumn(
        "outlier", is_true(F.abs("student_resid") > threshold)
    )


def _variance_inflation_factor(
    normalized_gram: np.ndarray, target_idx: int, feature_idx: list[int]
) -> float:
    """Return the variance inflation factor of a unit-norm column, or infinity if it is collinear with the others."""
    cross_products = normalized_gram[feature_idx, target_idx]
    explained = (
        cross_products
        @ np.linalg.lstsq(
            normalized_gram[np.ix_(feature_idx, feature_idx)], cross_products
        )[0]
        if feature_idx
        else 0.0
    )
    unexplained = normalized_gram[target_idx, target_idx] - explained
    return 1 / unexplained if unexplained > 1e-12 else math.inf


def vif_prune(
    df: DataFrame, columns: Sequence[str], threshold: float = 10
) -> DataFrame:
    """Iteratively drop the column with the highest variance inflation factor (VIF) until none exceeds ``threshold``.

    Returns one row per ``measure`` with its ``dropped_round`` (null if retained) and last ``vif`` (null for a perfect
    fit). The regressions have no intercept and are all computed from a single pass over the table.
    """
    moments = table_moments(df.filter(present(*columns)), columns)
    gram = moments.scatter + moments.n * np.outer(moments.mean, moments.mean)
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    normalized_gram = gram / np.outer(norms, norms)
    remaining = list(range(len(columns)))
    results = {}
    while remaining:
        vifs = {
            i: _variance_inflation_factor(
                normalized_gram, i, [j for j in remaining if j != i]
            )
            for i in remaining
        }
        results |= {i: (None, vif) for i, vif in vifs.items()}
        max_vif_idx = next(
            i for i in remaining if vifs[i] >= max(vifs.values()) * (1 - 1e-10)
        )
        if vifs[max_vif_idx] <= threshold:
            break
        remaining.remove(max_vif_idx)
        results[max_vif_idx] = (len(columns) - len(remaining), vifs[max_vif_idx])
    rows = [
        (columns[i], dropped_round, None if math.isinf(vif) else vif)
        for i, (dropped_round, vif) in results.items()
    ]
    return create_local_df(
        df.sparkSession, rows, "measure string, dropped_round int, vif double"
    )
