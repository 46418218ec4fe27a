"""Reliability jobs: survival analysis of vehicles and components, and claim forecasting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    when,
    zeroifnull,
)

from millwright.functions.conditional import present
from millwright.functions.dates import month_index
from millwright.operators.aggregates import group_aggregate
from millwright.operators.reliability import survival, weibull
from millwright.plans.inputs import load_vehicles_with_models
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.tables import distinct_claims, read_table

MODEL_YEAR = ["mdl_yr", "mdl_nm"]
WARRANTY_DAYS = 1_095


def _cutoff(claims: DataFrame) -> Column:
    """Return the observation cutoff (the latest repair date) as a literal column."""
    return lit(claims.agg(F.max("ro_dt")).first()[0]).cast("date")


def _filter_in_service(vehicles: DataFrame, claims: DataFrame) -> DataFrame:
    """Filter to vehicles sold before the cutoff and add their ``age`` in days at the cutoff."""
    cutoff = _cutoff(claims)
    return vehicles.filter(col("rtl_sls_dt") < cutoff).withColumn(
        "age", datediff(cutoff, "rtl_sls_dt")
    )


def load_vehicle_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load life data for each in-service vehicle, with ``failed`` marking those that had a claim after the sale.

    ``dtf`` is the number of days from the sale to the first such claim, or to the cutoff for right-censored vehicles.
    """
    claims = read_table(spark, data_dir, "claims", "vin_sk", "ro_dt")
    vehicles = _filter_in_service(load_vehicles_with_models(spark, data_dir), claims)
    days_since_sale = datediff("ro_dt", "rtl_sls_dt")
    first_failure = F.min(when(days_since_sale > 0, days_since_sale))
    vehicle_claims = vehicles.join(claims.distinct(), "vin_sk", "left")
    lifetimes = group_aggregate(
        vehicle_claims,
        ["vin_sk", *MODEL_YEAR],
        failed=first_failure.isNotNull(),
        dtf=coalesce(first_failure, F.max("age")),
    )
    return checkpoint_to_parquet(lifetimes)


def weibull_plot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Weibull plotting positions for each model's failed vehicles, with ranks adjusted for censoring."""
    ranked = weibull.adjusted_ranks(
        load_vehicle_lifetimes(spark, data_dir), "dtf", "failed", "mdl_nm", "vin_sk"
    )
    return ranked.filter("failed").select(
        "vin_sk", "mdl_nm", "dtf", "rev_rank", "adj_rank", "median_rank"
    )


def weibull_rank_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit time to first claim for each model and year by median-rank regression, and summarize expected life."""
    fits = weibull.weibull_rank_regression(
        load_vehicle_lifetimes(spark, data_dir), "dtf", "failed", MODEL_YEAR, "vin_sk"
    )
    return weibull.weibull_life_summary(fits)


def weibull_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a fleet-wide Weibull model per component by maximum likelihood, and estimate in-warranty failure probability.

    ``b10_days`` is the B10 life: the age by which 10% of the components have failed.
    """
    claims = read_table(spark, data_dir, "claims", "vin_sk", "fail_part_no", "ro_dt")
    fleet = _filter_in_service(read_table(spark, data_dir, "vehicles"), claims)
    repairs = (
        claims.filter(present("fail_part_no"))
        .distinct()
        .join(fleet, "vin_sk")
        .filter("ro_dt > rtl_sls_dt")
    )
    failures = group_aggregate(
        repairs,
        ["vin_sk", "fail_part_no", "age"],
        dtf=F.min(datediff("ro_dt", "rtl_sls_dt")),
    )
    fits = weibull.fleet_weibull_mle(fleet, failures, "fail_part_no", "age", "dtf")
    prediction_cols = {
        "fail_prob_3y": weibull.failure_probability(lit(WARRANTY_DAYS)),
        "b10_days": weibull.life_at_probability(lit(0.1)),
    }
    return fits.withColumns(prediction_cols)


def kaplan_meier(spark: SparkSession, data_dir: str, bin_days: int = 30) -> DataFrame:
    """Build each model's Kaplan-Meier life table: vehicles at risk, claim-free survival and cumulative hazard."""
    lifetimes = load_vehicle_lifetimes(spark, data_dir).withColumn(
        "bin", ceil(col("dtf") / bin_days).cast("int")
    )
    failed = col("failed").cast("int")
    return survival.kaplan_meier(lifetimes, "bin", failed, 1 - failed, "mdl_nm")


def crow_amsaa_forecast(
    spark: SparkSession, data_dir: str, months: int = 180
) -> DataFrame:
    """Forecast each model year's cumulative claims with the Crow-AMSAA power law, by months since its first sale.

    The month of the latest repair is incomplete, so it is excluded from the fit.
    """
    vehicles = load_vehicles_with_models(spark, data_dir)
    cutoff = _cutoff(read_table(spark, data_dir, "claims"))
    start_months = group_aggregate(
        vehicles, MODEL_YEAR, start=month_index(F.min("rtl_sls_dt"))
    )
    claims = (
        distinct_claims(spark, data_dir, "vin_sk", "ro_dt")
        .filter(present("ro_dt"))
        .join(vehicles, "vin_sk")
    )
    monthly_counts = (
        claims.groupBy(*MODEL_YEAR, month_index("ro_dt").alias("month"))
        .count()
        .join(start_months, MODEL_YEAR)
    )
    indexed_counts = monthly_counts.withColumn(
        "t", greatest(col("month") - col("start") + 1, lit(1))
    )
    complete_months = month_index(cutoff) - col("start")
    month_spine = start_months.filter(complete_months >= 1).withColumn(
        "t", explode(sequence(lit(1), complete_months))
    )
    dense_counts = month_spine.join(
        group_aggregate(indexed_counts, [*MODEL_YEAR, "t"], qty=F.sum("count")),
        [*MODEL_YEAR, "t"],
        "left",
    )
    cumulative_counts = dense_counts.withColumn(
        "cum_claims",
        F.sum(zeroifnull("qty")).over(Window.partitionBy(*MODEL_YEAR).orderBy("t")),
    )
    return survival.crow_amsaa(
        checkpoint_to_parquet(cumulative_counts), "t", "cum_claims", MODEL_YEAR, months
    )


def model_life_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's maximum-likelihood Weibull curve: failure probability at 1-5 years, and B10 and B50 life."""
    fits = weibull.weibull_mle(
        load_vehicle_lifetimes(spark, data_dir),
        "dtf",
        "failed",
        "mdl_nm",
        min_failure_times=3,
    )
    return weibull.weibull_curve(
        fits, times=[365 * years for years in range(1, 6)], probabilities=[0.1, 0.5]
    )


def component_median_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median ranks of each component's reported ages at failure, for exploratory plots before fitting."""
    failures = distinct_claims(spark, data_dir, "fail_part_no", "days_to_fail").filter(
        present("fail_part_no", "days_to_fail")
    )
    return weibull.median_ranks(
        checkpoint_to_parquet(failures), "days_to_fail", "fail_part_no", "clm_sk"
    )
