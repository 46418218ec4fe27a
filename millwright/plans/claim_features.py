"""Feature engineering for warranty claims: encoding, feature selection, imputation, oversampling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit, nullif

from millwright.functions.conditional import present
from millwright.functions.vectors import double_array
from millwright.ml.balancing import smote
from millwright.ml.features import CategoryEncoder, Scaler, polynomial_features
from millwright.ml.imputation import impute_by_neighbors, impute_by_regression
from millwright.ml.selection import eliminate_features, select_univariate, split_scores
from millwright.ml.splits import train_test_split
from millwright.plans.inputs import (
    AMOUNT,
    AMOUNT_FEATURES,
    MEASURES,
    SAFETY_FLAG,
    UNKNOWN_MILES,
    is_training_claim,
    load_complete_claims,
    load_reviewed_claims,
)
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.stored import JobOutput
from millwright.sources.tables import distinct_claims


def encode_claims(claims: DataFrame, job_output: JobOutput) -> DataFrame:
    """Scale and encode claims with the statistics and category levels saved by ``claim_feature_table``.

    Reusing the fitted parameters keeps the encoding consistent for new claims.
    """
    scaler = Scaler(job_output.read("statistics"))
    family_encoder = CategoryEncoder(job_output.read("levels"))
    scaling_specs = {
        f"miles_{method}": ("miles_to_fail", method)
        for method in ("standard", "minmax", "robust")
    }
    scaled = scaler.transform(
        claims,
        miles=("miles_to_fail", "filled"),
        hours=("labor_hours", "filled"),
        **scaling_specs,
    )
    return family_encoder.encode(scaled, "text_cluster_family", "family_code").select(
        "clm_sk",
        is_training_claim().alias("is_train"),
        *scaling_specs,
        polynomial_features(["miles", "hours"]).alias("poly"),
        "family_code",
        family_encoder.one_hot("family_code").alias("family_onehot"),
    )


def claim_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a scaler and a category encoder on older claims, then transform all claims.

    The fitted parameters are published as ``statistics`` and ``levels``.
    """
    claims = checkpoint_to_parquet(
        distinct_claims(
            spark,
            data_dir,
            "ro_dt",
            "miles_to_fail",
            "labor_hours",
            "text_cluster_family",
        )
    )
    train = claims.filter(is_training_claim())
    job_output = JobOutput(spark, output)
    job_output.publish(
        "statistics",
        Scaler.fit(
            train, ["miles_to_fail", "labor_hours"], fill_median=True
        ).statistics,
    )
    job_output.publish(
        "levels", CategoryEncoder.fit(train, "text_cluster_family").levels
    )
    return encode_claims(claims, job_output)


def feature_scores(spark: SparkSession, data_dir: str, keep: int = 4) -> DataFrame:
    """Rank the claim measures as predictors of the safety flag, by ANOVA and chi-square scores."""
    scores = select_univariate(
        load_reviewed_claims(spark, data_dir), MEASURES, SAFETY_FLAG, keep
    )
    return scores.withColumnsRenamed({"feature": "measure", "position": "f_rank"})


def recursive_feature_elimination(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Select the most important measures for a safety classifier by recursive feature elimination."""
    return eliminate_features(
        checkpoint_to_parquet(load_reviewed_claims(spark, data_dir)),
        MEASURES,
        SAFETY_FLAG,
        keep,
    ).withColumnRenamed("feature", "measure")


def impute_claim_measures(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Impute missing age, mileage and labor values by iteratively regressing each column on the others."""
    columns = ["days_to_fail", "miles_to_fail", "labor_hours", "labor_cost_usd"]
    claims = distinct_claims(spark, data_dir, *columns).withColumn(
        "miles_to_fail", nullif("miles_to_fail", lit(UNKNOWN_MILES))
    )
    return impute_by_regression(checkpoint_to_parquet(claims), columns, sweeps)


def smote_safety_claims(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate enough synthetic safety claims with SMOTE to balance the two classes."""
    claims = checkpoint_to_parquet(
        load_reviewed_claims(spark, data_dir).select(
            "clm_sk", SAFETY_FLAG, double_array(*MEASURES).alias("features")
        )
    )
    is_safety = col(SAFETY_FLAG) == 1
    num_synthetic = claims.agg(count_if(~is_safety) - count_if(is_safety)).first()[0]
    synthetic = smote(
        claims.filter(is_safety), "clm_sk", "features", num_synthetic, seed=seed
    )
    return synthetic.withColumnsRenamed(
        {"base": "base_clm_sk", "neighbor": "neighbor_clm_sk"}
    )


def stratified_split_folds(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    folds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Create a reproducible train/test split stratified by symptom class, and assign the training rows to folds."""
    claims = checkpoint_to_parquet(
        distinct_claims(spark, data_dir, "symp_class_nm").filter(
            present("symp_class_nm")
        )
    )
    return train_test_split(claims, "clm_sk", test_share, "symp_class_nm", folds, seed)


def best_split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feature's best regression tree split threshold for predicting the claim amount."""
    return split_scores(
        checkpoint_to_parquet(load_complete_claims(spark, data_dir)),
        AMOUNT_FEATURES,
        AMOUNT,
    )


def impute_hours_by_neighbors(
    spark: SparkSession, data_dir: str, neighbors: int = 5
) -> DataFrame:
    """Impute missing labor hours with the mean of the k nearest neighbors by labor and handling cost."""
    cost_columns = ["labor_cost_usd", "handling_cost_usd"]
    claims = checkpoint_to_parquet(
        distinct_claims(spark, data_dir, *cost_columns, "labor_hours").withColumn(
            "was_missing", isnull("labor_hours")
        )
    )
    return impute_by_neighbors(
        claims, "clm_sk", "labor_hours", cost_columns, neighbors
    ).drop(*cost_columns)
