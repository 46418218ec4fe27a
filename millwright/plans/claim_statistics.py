"""Descriptive statistics, hypothesis tests and regressions for warranty claim amounts, mileage and symptoms."""

from collections.abc import Callable
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile,
    percentile_approx,
    stddev_samp,
    try_divide,
    year,
    zeroifnull,
)

from millwright.columns import desc
from millwright.functions.conditional import present
from millwright.ml import validation
from millwright.ml.linear import fit_penalized_regression
from millwright.ml.metrics import regression_metrics
from millwright.operators.aggregates import (
    box_stats,
    describe,
    group_aggregate,
    shape_aggregates,
)
from millwright.operators.custom import aggregate_custom
from millwright.operators.quantiles import quantile_columns
from millwright.operators.sorting import top_k_per_group
from millwright.operators.stats import regression
from millwright.operators.stats.curves import power_law_fit, smooth_trend
from millwright.operators.stats.descriptive import correlation, ecdf, mean_interval
from millwright.operators.stats.moments import table_moments
from millwright.operators.stats.robust import hodges_lehmann
from millwright.operators.stats.significance import (
    anova,
    binomial_test,
    chi_square_test,
    with_omnibus_test,
)
from millwright.plans.inputs import (
    AMOUNT,
    AMOUNT_FEATURES,
    MEASURES,
    SAFETY_FLAG,
    UNKNOWN_MILES,
    load_claims_with_model,
    is_training_claim,
    is_reviewed,
    load_complete_claims,
    load_vehicles_with_models,
)
from millwright.runtime import create_local_df, checkpoint_to_parquet
from millwright.sources.tables import distinct_claims, read_table

# Regularization strengths (l1, l2) for each linear model.
PENALTIES = {
    "linear": (0.0, 0.0),
    "ridge": (0.0, 1.0),
    "lasso": (1.0, 0.0),
    "elastic_net": (0.5, 0.5),
}


def _load_component_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = distinct_claims(spark, data_dir, "fail_part_no", AMOUNT).where(
        present("fail_part_no", AMOUNT)
    )
    return checkpoint_to_parquet(claims.withColumnRenamed(AMOUNT, "amount"))


def claim_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts by component: quartiles, moments, a confidence interval for the mean and a normality test."""
    amounts = _load_component_amounts(spark, data_dir)
    basic_aggs = {
        "mean": avg("amount"),
        "std": stddev_samp("amount"),
        "min_amt": F.min("amount"),
        "max_amt": F.max("amount"),
    }
    stats = with_omnibus_test(
        group_aggregate(
            amounts, "fail_part_no", **basic_aggs, **shape_aggregates("amount")
        )
    )
    quartiles = quantile_columns(
        amounts, "amount", "fail_part_no", q1=0.25, median=0.5, q3=0.75
    )
    distribution_columns = ["std", "min_amt", "q1", "median", "q3", "max_amt"]
    summary = stats.withColumns(mean_interval()).join(quartiles, "fail_part_no")
    return summary.select(
        "fail_part_no",
        "n",
        "mean",
        *distribution_columns,
        "skewness",
        "kurtosis",
        "ci_low",
        "ci_high",
        "k2",
        "k2_p",
    )


def claim_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose amount is an outlier for their component: outside the IQR fences or with |z-score| > 3."""
    amounts = _load_component_amounts(spark, data_dir)
    amount = col("amount")
    component_stats = checkpoint_to_parquet(
        box_stats(
            amounts, "amount", "fail_part_no", mean=avg(amount), std=stddev_samp(amount)
        )
    )
    scored = amounts.join(component_stats, "fail_part_no").select(
        "clm_sk",
        "fail_part_no",
        amount,
        try_divide(amount - col("mean"), "std").alias("z"),
        (~amount.between(col("whisker_low"), col("whisker_high"))).alias(
            "beyond_fence"
        ),
        "whisker_low",
        "whisker_high",
    )
    return scored.where("beyond_fence OR abs(z) > 3")


def claim_approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicle counts and amount quantiles per year in a single pass, using sketches."""
    yearly_stats = group_aggregate(
        read_table(spark, data_dir, "claims").withColumn("ro_year", year("ro_dt")),
        "ro_year",
        dropna=True,
        row_qty=count("*"),
        vehicle_qty=hll_sketch_estimate(hll_sketch_agg("vin_sk", 14)),
        quantiles=percentile_approx(AMOUNT, [0.5, 0.9, 0.99], 2_000),
    )
    return yearly_stats.withColumns(
        {name: get("quantiles", i) for i, name in enumerate(["p50", "p90", "p99"])}
    ).drop("quantiles")


def claim_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of claim and vehicle measures, ranked in descending order for each measure."""
    measures = [*MEASURES, "horsepower", "weight", "mpg"]
    claims = distinct_claims(spark, data_dir, "vin_sk", *MEASURES).join(
        load_vehicles_with_models(spark, data_dir), "vin_sk", "left"
    )
    return top_k_per_group(
        correlation(claims, measures),
        "measure_a",
        [desc("correlation"), "measure_b"],
        len(measures),
        "partner_rank",
    )


def mileage_ecdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the empirical CDF of mileage at failure for each vehicle model, with a 95% confidence band."""
    claims = load_claims_with_model(spark, data_dir, "miles_to_fail")
    return ecdf(claims, "miles_to_fail", "mdl_nm").withColumnRenamed("qty", "claim_qty")


def symptom_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between vehicle model and symptom, with observed and expected counts."""
    return chi_square_test(
        load_claims_with_model(spark, data_dir, "symp_class_nm"),
        "mdl_nm",
        "symp_class_nm",
    )


def safety_binomial_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a binomial test per component to identify significantly elevated safety flag rates."""
    claims = distinct_claims(spark, data_dir, "fail_part_no", SAFETY_FLAG).where(
        present("fail_part_no") & is_reviewed()
    )
    return binomial_test(
        claims, col(SAFETY_FLAG) == 1, "fail_part_no"
    ).withColumnRenamed("successes", "flagged")


def claim_amount_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of the reimbursed amount on age, mileage, labor and handling cost.

    Each coefficient is reported with a significance test and a confidence interval.
    """
    return regression.ols(
        load_complete_claims(spark, data_dir), AMOUNT, AMOUNT_FEATURES
    )


def regression_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leverage and studentized residuals for the amount regression, and flag significant outliers."""
    scored = regression.regression_outliers(
        checkpoint_to_parquet(load_complete_claims(spark, data_dir)),
        AMOUNT,
        AMOUNT_FEATURES,
    )
    return scored.select("clm_sk", "residual", "leverage", "student_resid", "outlier")


def vif_prune(spark: SparkSession, data_dir: str, threshold: float = 10) -> DataFrame:
    """Iteratively remove multicollinear claim measures by variance inflation factor (VIF)."""
    return regression.vif_prune(
        load_complete_claims(spark, data_dir), MEASURES, threshold
    )


def mileage_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law of mileage at failure against vehicle age for each vehicle model."""
    claims = load_claims_with_model(spark, data_dir, "days_to_fail", "miles_to_fail")
    return power_law_fit(
        claims.where(col("miles_to_fail").between(1, UNKNOWN_MILES - 1)),
        "days_to_fail",
        "miles_to_fail",
        "mdl_nm",
    )


def mileage_local_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit mileage against vehicle age with a local regression and a linear fit that is robust to odometer outliers."""
    claims = checkpoint_to_parquet(
        distinct_claims(spark, data_dir, "days_to_fail", "miles_to_fail").drop("clm_sk")
    )
    trend = smooth_trend(claims, "days_to_fail", "miles_to_fail", range(0, 2_001, 100))
    return trend.select(
        col("point").cast("int").alias("grid_day"), "local_fit", "robust_fit"
    )


def claim_amount_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a baseline and four linear models of the amount on older claims, and evaluate them on newer ones."""
    claims = load_complete_claims(spark, data_dir, "ro_dt")
    train_moments = table_moments(claims.where(is_training_claim()), MEASURES)
    prediction_exprs = dict.fromkeys(["baseline", *PENALTIES], lit(None).cast("double"))
    if train_moments.n:
        prediction_exprs["baseline"] = lit(float(train_moments.mean[-1]))
        prediction_exprs |= {
            name: fit_penalized_regression(train_moments, *penalty).predict(
                AMOUNT_FEATURES
            )
            for name, penalty in PENALTIES.items()
        }
    test_predictions = (
        claims.where(~is_training_claim())
        .withColumns(prediction_exprs)
        .unpivot(AMOUNT, list(prediction_exprs), "model", "predicted")
    )
    models = create_local_df(
        spark,
        [(name, train_moments.n) for name in prediction_exprs],
        "model string, n_train long",
    )
    metrics = models.join(
        regression_metrics(test_predictions, AMOUNT, "predicted", "model"),
        "model",
        "left",
    )
    return metrics.select(
        "model",
        "n_train",
        zeroifnull("n").alias("n_test"),
        "mae",
        "rmse",
        "max_error",
        "r2",
    )


def learning_curve(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Compute the learning curve of the amount regression by training on 10% to 100% of the older claims."""
    claims = checkpoint_to_parquet(load_complete_claims(spark, data_dir, "ro_dt"))
    train_fractions = [
        Fraction(1, 10) + Fraction(9, 10) * Fraction(step, steps - 1)
        for step in range(steps)
    ]
    train = claims.where(is_training_claim())
    test = claims.where(~is_training_claim())
    return validation.learning_curve(
        train, test, ["ro_dt", "clm_sk"], AMOUNT_FEATURES, AMOUNT, train_fractions
    )


def claim_measures_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for each claim measure by vehicle model."""
    return describe(
        checkpoint_to_parquet(load_claims_with_model(spark, data_dir, *MEASURES)),
        MEASURES,
        "mdl_nm",
    )


def component_amount_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA per component to test whether the mean claim amount differs between vehicle models."""
    return anova(
        load_claims_with_model(spark, data_dir, "fail_part_no", AMOUNT),
        AMOUNT,
        "mdl_nm",
        by="fail_part_no",
    )


def mileage_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate miles per day for each vehicle model as a regression slope, for converting mileage limits to ages."""
    claims = load_claims_with_model(spark, data_dir, "days_to_fail", "miles_to_fail")
    return regression.linear_trend(
        claims.where(col("miles_to_fail") < UNKNOWN_MILES),
        "days_to_fail",
        "miles_to_fail",
        "mdl_nm",
    )


def claim_formula_regression(
    spark: SparkSession,
    data_dir: str,
    formula: str = f"{AMOUNT} ~ labor_hours + mdl_nm",
) -> DataFrame:
    """Fit an OLS regression from an R-style formula over the claim measures and vehicle model.

    The default formula estimates each vehicle model's effect on the claim amount, controlling for labor hours.
    """
    return regression.ols_formula(
        checkpoint_to_parquet(load_claims_with_model(spark, data_dir, *MEASURES)),
        formula,
    )


def component_typical_amount(
    spark: SparkSession,
    data_dir: str,
    statistic: Callable[[pd.Series, pd.Series], float] = hodges_lehmann,
) -> DataFrame:
    """Compute a location estimate, the median and the range of claim amounts per component and repair month.

    ``statistic`` receives a group's distinct amounts and their frequencies. Amounts have cent precision, so even a
    high-volume month has few enough distinct values to fit in a single task.
    """
    group_keys = ["fail_part_no", "ro_mth"]
    claims = distinct_claims(spark, data_dir, "fail_part_no", "ro_dt", AMOUNT).dropna()
    amount_counts = checkpoint_to_parquet(
        claims.withColumn("ro_mth", date_format("ro_dt", "yyyy-MM"))
        .groupBy(*group_keys, AMOUNT)
        .count()
    )
    typical_amounts = aggregate_custom(
        amount_counts, group_keys, [AMOUNT, "count"], statistic
    ).withColumnRenamed(AMOUNT, "typical_amt")
    builtin_aggs = {
        "median_amt": percentile(AMOUNT, 0.5, col("count")),
        "amt_range": F.max(AMOUNT) - F.min(AMOUNT),
    }
    stats = group_aggregate(amount_counts, group_keys, n=F.sum("count"), **builtin_aggs)
    return stats.join(typical_amounts, group_keys).select(
        *group_keys, "n", "typical_amt", *builtin_aggs
    )
