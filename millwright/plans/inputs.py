"""Warehouse table loaders and filters shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr

from millwright.functions.conditional import is_true, present
from millwright.functions.numbers import exact_sum
from millwright.functions.text import remove_stopwords, tokenize
from millwright.operators.timeseries.series import to_series
from millwright.runtime import checkpoint_to_parquet, repartition_small_scan
from millwright.sources.tables import distinct_claims, distinct_readings, read_table

AMOUNT = "usd_remb_clm_amt"
AMOUNT_FEATURES = [
    "days_to_fail",
    "miles_to_fail",
    "labor_hours",
    "labor_cost_usd",
    "handling_cost_usd",
]
MEASURES = [*AMOUNT_FEATURES, AMOUNT]
SAFETY_FLAG = "final_target"
# Sentinel value that dealers enter when the odometer cannot be read.
UNKNOWN_MILES = 999_999

# Stop words for review text: tokens from HTML links and line breaks, plus the most common function words.
MARKUP_WORDS = ["br", "com", "gp", "href", "http", "www"]
REVIEW_STOP_WORDS = [
    *MARKUP_WORDS,
    "a",
    "and",
    "for",
    "i",
    "in",
    "is",
    "it",
    "of",
    "the",
    "this",
    "to",
]


def is_training_claim() -> Column:
    """Return whether a claim is in the training set (repaired before 2022)."""
    return is_true(col("ro_dt") < expr("DATE '2022-01-01'"))


def is_reviewed() -> Column:
    """Return whether a claim has been reviewed for safety concerns (labeled 0 or 1)."""
    return col(SAFETY_FLAG).isin(0, 1)


def is_sold() -> Column:
    """Return whether a vehicle has been sold. Unsold vehicles have a sentinel sale date in December 9999."""
    return col("rtl_sls_dt") < expr("DATE '9999-12-01'")


def load_vehicles_with_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``vehicles`` inner-joined to ``vehicle_models``."""
    return read_table(spark, data_dir, "vehicles").join(
        read_table(spark, data_dir, "vehicle_models"), "mto_sk"
    )


def load_claims_with_model(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load ``mdl_nm`` and ``columns`` for claims with a matching vehicle model and no missing values in ``columns``."""
    claims = distinct_claims(spark, data_dir, "vin_sk", *columns).filter(
        present(*columns)
    )
    return claims.join(load_vehicles_with_models(spark, data_dir), "vin_sk").select(
        "mdl_nm", *columns
    )


def load_complete_claims(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load claims with no missing values in ``MEASURES``."""
    return distinct_claims(spark, data_dir, *MEASURES, *columns).filter(
        present(*MEASURES)
    )


def load_reviewed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims with a safety label and no missing values in ``MEASURES``."""
    return load_complete_claims(spark, data_dir, SAFETY_FLAG).filter(is_reviewed())


def load_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims and tokenize their complaint text into ``terms``."""
    return checkpoint_to_parquet(
        distinct_claims(spark, data_dir, "contdesc").select(
            "clm_sk", tokenize("contdesc", "term").alias("terms")
        )
    )


def load_review_words(
    spark: SparkSession, data_dir: str, *columns: str, stop_words=REVIEW_STOP_WORDS
) -> DataFrame:
    """Load reviews with the given columns and tokenize their text into ``words``, removing stop words."""
    reviews = repartition_small_scan(
        read_table(spark, data_dir, "reviews", "review_id", "text", *columns)
    )
    return reviews.select(
        "review_id",
        *columns,
        remove_stopwords(tokenize("text"), stop_words).alias("words"),
    )


def load_daily_meter_series(
    spark: SparkSession, data_dir: str, min_days: int
) -> DataFrame:
    """Load a daily usage series for each meter spanning at least ``min_days``, filling missing days with 0."""
    readings = distinct_readings(spark, data_dir, "meter_id", "ts", "value")
    series = to_series(readings, "meter_id", "ts", exact_sum("value"))
    return series.filter(datediff("last_period", "first_period") + 1 >= min_days)
