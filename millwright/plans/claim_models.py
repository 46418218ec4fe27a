"""Models trained on warranty claim measures and codes: safety and symptom classification, and anomaly detection."""

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    log1p,
    signum,
    stddev_pop,
    when,
)

from millwright.columns import desc
from millwright.functions.conditional import present
from millwright.functions.hashing import hash_bucket
from millwright.functions.numbers import parse_number
from millwright.functions.text import tokenize
from millwright.functions.vectors import double_array, is_finite_vector
from millwright.ml import estimators
from millwright.ml.anomalies import (
    density_anomalies,
    flag_top_fraction,
    isolation_scores,
)
from millwright.ml.ensembles import AdaBoost, stack, vote
from millwright.ml.features import build_feature_pipeline
from millwright.ml.gaussians import DiscriminantAnalysis
from millwright.ml.linear import baseline
from millwright.ml.metrics import (
    classification_report,
    confusion_matrix,
    log_loss,
    macro_roc,
    regression_metrics,
    roc_curve,
    roc_auc,
)
from millwright.ml.neighbors import predict_from_neighbors
from millwright.ml.splits import (
    assign_folds,
    random_split,
    repeated_splits,
    checkpoint_for_training,
)
from millwright.ml.text_models import class_probabilities
from millwright.ml.validation import cross_validate
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.sets import union_all
from millwright.operators.similarity.projections import approximate_neighbors
from millwright.operators.sorting import top_k_per_group
from millwright.plans.inputs import (
    AMOUNT,
    AMOUNT_FEATURES,
    MEASURES,
    SAFETY_FLAG,
    is_training_claim,
    is_reviewed,
    load_complete_claims,
    load_reviewed_claims,
)
from millwright.runtime import (
    map_concurrently,
    create_local_df,
    checkpoint_to_parquet,
    repartition_small_scan,
)
from millwright.sources.stored import JobOutput
from millwright.sources.tables import distinct_claims

SYMPTOM = "symp_class_nm"
SYMPTOM_CODES = ["fail_part_no", "text_cluster_family"]
SYMPTOM_MEASURES = ["days_to_fail", "miles_to_fail", "part_cost_usd"]
CODE_BUCKETS = 1 << 15


def _with_safety_features(claims: DataFrame) -> DataFrame:
    """Build features with a signed log transform of the measures, which dampens outliers and requires no fitting."""
    return estimators.with_features(
        claims, [signum(name) * log1p(F.abs(name)) for name in MEASURES], SAFETY_FLAG
    ).drop(*MEASURES)


def _safety_classifiers() -> dict[str, Estimator]:
    return {
        "gradient_boosting": estimators.gradient_boosting(
            stages=8, depth=2, stepSize=0.3
        ),
        "adaboost": AdaBoost(stages=8),
        "neural_net": estimators.mlp(
            [len(MEASURES), 4, 2], maxIter=15, blockSize=1_024
        ),
        "logistic": estimators.logistic_regression(maxIter=15, regParam=1e-3),
        "linear_svm": estimators.linear_svm(
            maxIter=10, regParam=0.1, weightCol="weight"
        ),
        "decision_tree": estimators.decision_tree(
            depth=4, minInstancesPerNode=20, weightCol="weight"
        ),
        "gaussian_bayes": DiscriminantAnalysis("naive"),
        "linear_discriminant": DiscriminantAnalysis("linear"),
        "quadratic_discriminant": DiscriminantAnalysis("quadratic"),
    }


def classifier_comparison(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    safety_weight: float = 10.0,
    output: str | None = None,
) -> DataFrame:
    """Compare nine safety classifiers by stratified cross-validation and return each claim's out-of-fold scores.

    The linear SVM and decision tree weight safety claims by ``safety_weight``, since they would otherwise ignore the
    minority class. ``fold_report`` contains accuracy, ROC AUC and the majority-class baseline per model and fold.
    """
    claims = checkpoint_to_parquet(load_reviewed_claims(spark, data_dir))
    with_folds = _with_safety_features(
        assign_folds(claims, "clm_sk", folds, stratify=SAFETY_FLAG)
    )
    dataset = checkpoint_for_training(
        with_folds.withColumn("weight", F.pow(lit(safety_weight), "label")),
        "clm_sk",
        claims.count(),
    )
    scores = checkpoint_to_parquet(
        cross_validate(dataset, _safety_classifiers(), folds)
    )
    accuracies = group_aggregate(
        scores,
        ["model", "fold"],
        accuracy=avg((col("prediction") == col("label")).cast("double")),
        majority_accuracy=greatest(avg("label"), 1 - avg("label")),
    )
    auc_scores = roc_auc(scores, "label", "score", ["model", "fold"])
    JobOutput(spark, output).publish(
        "fold_report", accuracies.join(auc_scores, ["model", "fold"], "left")
    )
    return scores.select("model", "clm_sk", SAFETY_FLAG, "fold", "score")


def ensemble_vote_stack(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Combine three safety classifiers by hard voting, soft voting and stacking with a logistic meta-learner."""
    claims = checkpoint_to_parquet(load_reviewed_claims(spark, data_dir))
    split_columns = {
        "split": random_split("clm_sk", 0.2),
        "fold": hash_bucket(folds, "clm_sk", seed="stacking"),
    }
    dataset = checkpoint_for_training(
        _with_safety_features(claims).withColumns(split_columns),
        "clm_sk",
        claims.count(),
    )
    base_estimators = {
        "p_boosted": estimators.gradient_boosting(stages=8, depth=2, stepSize=0.3),
        # Regression trees on a 0/1 label estimate probabilities and keep splits that don't change the predicted class.
        "p_forest": estimators.random_forest(
            trees=20, depth=5, regression=True, minInstancesPerNode=20
        ),
        "p_logistic": estimators.logistic_regression(maxIter=15, regParam=1e-3),
    }
    meta_learner = estimators.logistic_regression(maxIter=15, regParam=1e-2)
    scored = stack(
        dataset.filter("split = 'train'"),
        dataset,
        "clm_sk",
        base_estimators,
        meta_learner,
        folds,
    )
    probability_columns = ["p_logistic", "p_forest", "p_boosted"]
    votes = [
        vote(probability_columns, mode).alias(f"{mode}_vote")
        for mode in ("hard", "soft")
    ]
    return scored.select(
        "clm_sk", SAFETY_FLAG, "split", *probability_columns, *votes, "stacked"
    )


def _load_symptom_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = distinct_claims(
        spark, data_dir, SYMPTOM, *SYMPTOM_CODES, *SYMPTOM_MEASURES
    )
    split = random_split("clm_sk", 0.2, labelled=present(SYMPTOM))
    return claims.withColumns(
        {"part_cost_usd": parse_number("part_cost_usd", "currency"), "split": split}
    )


def train_symptom_classifier(spark: SparkSession, data_dir: str, output: str) -> None:
    """Train a random forest symptom classifier and save it, with imputation and encoding stages, as ``symptom_model``.

    Categorical codes are encoded as naive Bayes class probabilities, so the forest's feature count does not depend on
    their cardinality.
    """
    claims = checkpoint_to_parquet(
        _load_symptom_inputs(spark, data_dir).filter("split = 'train'")
    )
    if not (count := claims.count()):
        raise ValueError("There are no claims with a symptom class to learn from.")
    train = checkpoint_for_training(claims, "clm_sk", count)
    label_indexer = StringIndexer(
        inputCol=SYMPTOM, outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train)
    hasher = FeatureHasher(
        inputCols=SYMPTOM_CODES, outputCol="_codes", numFeatures=CODE_BUCKETS
    )
    naive_bayes = estimators.naive_bayes(
        smoothing=0.01,
        featuresCol="_codes",
        probabilityCol="_chances",
        predictionCol="_vote",
        rawPredictionCol="_odds",
    )
    forest = estimators.random_forest(
        trees=12, depth=8, minInstancesPerNode=10, featureSubsetStrategy="0.5"
    )
    stages = build_feature_pipeline(
        SYMPTOM_MEASURES, vectors=["_chances"], then=[forest]
    ).getStages()
    model = Pipeline(stages=[hasher, naive_bayes, *stages]).fit(
        label_indexer.transform(train)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    JobOutput(spark, output).save_model(
        "symptom_model", PipelineModel([*model.stages, label_converter])
    )


def score_symptoms(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Classify every claim with the model saved by ``train_symptom_classifier``, without retraining."""
    model_path = JobOutput(spark, output).model_path("symptom_model")
    scored = estimators.score_with_saved_model(
        model_path, _load_symptom_inputs(spark, data_dir)
    )
    return scored.select("clm_sk", SYMPTOM, "split", "predicted")


def symptom_class_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a symptom classifier on labeled claims, then reload it and score every claim."""
    output_dir = JobOutput(spark, output).root
    train_symptom_classifier(spark, data_dir, output_dir)
    return score_symptoms(spark, data_dir, output_dir)


def symptom_rule_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate the symptom baseline, which predicts each dealer code's most frequent class in older claims.

    The underlying counts are published as ``confusion_matrix``.
    """
    claims = checkpoint_to_parquet(
        distinct_claims(
            spark, data_dir, SYMPTOM, "text_cluster_family", "ro_dt"
        ).filter(present(SYMPTOM))
    )
    train = claims.filter(is_training_claim())
    test = claims.filter(~is_training_claim())
    predictions = baseline(
        train, test, SYMPTOM, "most_frequent", by="text_cluster_family"
    ).filter(present("predicted"))
    confusion = JobOutput(spark, output).publish(
        "confusion_matrix", confusion_matrix(predictions, SYMPTOM, "predicted")
    )
    return classification_report(confusion, SYMPTOM, "predicted").drop("mean_recall")


def safety_roc_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve, AUC and equal error rate cutoff for claim amount as a predictor of the safety flag."""
    return roc_curve(
        distinct_claims(spark, data_dir, SAFETY_FLAG, AMOUNT).filter(is_reviewed()),
        SAFETY_FLAG,
        AMOUNT,
    )


def claim_isolation_anomalies(
    spark: SparkSession, data_dir: str, share: float = 0.1, trees: int = 300
) -> DataFrame:
    """Score claims with an isolation forest on their measures, and flag the most anomalous for audit."""
    claims = repartition_small_scan(
        checkpoint_to_parquet(load_complete_claims(spark, data_dir))
    ).select("clm_sk", double_array(*MEASURES).alias("measures"))
    scores = isolation_scores(claims, "clm_sk", "measures", trees).drop("measures")
    return flag_top_fraction(scores, [desc("anomaly_score"), "clm_sk"], share)


def claim_density_anomalies(
    spark: SparkSession, data_dir: str, share: float = 0.05
) -> DataFrame:
    """Flag the claims with the lowest kernel density estimate over vehicle age and labor hours."""
    columns = ["days_to_fail", "labor_hours"]
    return density_anomalies(
        checkpoint_to_parquet(
            distinct_claims(spark, data_dir, *columns).filter(present(*columns))
        ),
        "clm_sk",
        *columns,
        share,
    )


def claim_amount_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train decision tree, random forest and GBT amount regressors on older claims, and evaluate them on newer ones."""
    claims = estimators.with_features(
        checkpoint_to_parquet(load_complete_claims(spark, data_dir, "ro_dt")),
        AMOUNT_FEATURES,
        AMOUNT,
    )
    train = checkpoint_for_training(claims.filter(is_training_claim()), "clm_sk")
    test = claims.filter(~is_training_claim())
    common_params = {"regression": True, "minInstancesPerNode": 20}
    regressors = {
        "decision_tree": estimators.decision_tree(**common_params),
        "random_forest": estimators.random_forest(trees=20, **common_params),
        "gradient_boosting": estimators.gradient_boosting(
            stages=10, stepSize=0.3, **common_params
        ),
    }
    models = map_concurrently(
        spark, lambda estimator: estimator.fit(train), regressors.values()
    )
    predictions = union_all(
        {name: model.transform(test) for name, model in zip(regressors, models)},
        "model",
    )
    return regression_metrics(predictions, AMOUNT, "prediction", "model").select(
        "model", "n", "mae", "rmse", "r2"
    )


def symptom_multiclass_roc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train naive Bayes on older complaints and evaluate it on newer ones with ROC curves and log loss.

    Returns a one-vs-rest curve for each symptom class and a micro-averaged curve over all (claim, class) pairs. The
    macro-averaged curve is published as ``macro_curve``.
    """
    labeled = distinct_claims(spark, data_dir, SYMPTOM, "ro_dt", "contdesc").filter(
        present(SYMPTOM)
    )
    claims = checkpoint_to_parquet(
        labeled.withColumn("terms", tokenize("contdesc", "term")).drop("contdesc")
    )
    train = claims.filter(is_training_claim())
    test = claims.filter(~is_training_claim())
    probabilities = class_probabilities(train, test, "clm_sk", "terms", SYMPTOM)
    pairs = checkpoint_to_parquet(
        probabilities.select(
            "candidate", "probability", expr(f"int(candidate = {SYMPTOM}) AS positive")
        )
    )
    curve_names = array(concat(lit("class:"), "candidate"), lit("micro"))
    scores = pairs.select(
        explode(curve_names).alias("curve"),
        "positive",
        F.round("probability", 6).alias("score"),
    )
    curves = checkpoint_to_parquet(
        roc_curve(scores, "positive", "score", "curve").drop("is_cutoff")
    )
    class_curves = curves.filter("curve <> 'micro'")
    JobOutput(spark, output).publish("macro_curve", macro_roc(class_curves, "curve"))
    macro_auc = group_aggregate(class_curves, "curve", auc=F.max("auc")).agg(
        avg("auc").alias("macro_auc")
    )
    return join_group_stats(
        join_group_stats(curves, macro_auc),
        pairs.filter("positive = 1").agg(log_loss("probability").alias("log_loss")),
    )


def safety_forest_report(
    spark: SparkSession,
    data_dir: str,
    repetitions: int = 5,
    test_share: float = 0.2,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Evaluate a random forest safety model on repeated random splits, reporting log loss and feature importances.

    ``repetition_report`` has each split's test accuracy and log loss, and ``measure_ranking`` has the mean importances.
    """
    claims = checkpoint_to_parquet(load_reviewed_claims(spark, data_dir))
    with_splits = repeated_splits(claims, "clm_sk", repetitions, test_share, seed)
    examples = estimators.with_features(with_splits, MEASURES, SAFETY_FLAG).drop(
        *MEASURES
    )
    dataset = checkpoint_for_training(
        examples, ["repetition", "clm_sk"], repetitions * claims.count()
    )
    # Regression trees on a 0/1 label estimate probabilities, and their variance impurity is half the Gini impurity.
    forest = estimators.random_forest(
        trees=20, depth=4, regression=True, seed=seed, minInstancesPerNode=20
    )

    def fit_and_score(repetition: int) -> tuple[DataFrame, np.ndarray]:
        repetition_df = dataset.filter(col("repetition") == repetition)
        model = estimators.fit_or_constant(
            forest, repetition_df.filter("split = 'train'")
        )
        is_constant = isinstance(model, estimators.ConstantModel)
        feature_importances = (
            np.zeros(len(MEASURES))
            if is_constant
            else model.featureImportances.toArray()
        )
        probability = when(col("split") == "test", col("prediction"))
        return (
            model.transform(repetition_df).withColumns(
                {"probability": probability, "importances": lit(feature_importances)}
            ),
            feature_importances,
        )

    scored, importances = zip(
        *map_concurrently(spark, fit_and_score, range(repetitions))
    )
    columns = ["repetition", "clm_sk", SAFETY_FLAG, "split", "probability"]
    scored = checkpoint_to_parquet(
        union_all(list(scored)).select(*columns, "importances")
    )
    true_class_probability = when(col(SAFETY_FLAG) == 1, col("probability")).otherwise(
        1 - col("probability")
    )
    accuracy = avg(
        ((col("probability") > 0.5) == (col(SAFETY_FLAG) == 1)).cast("double")
    )
    job_output = JobOutput(spark, output)
    report = group_aggregate(
        scored,
        "repetition",
        accuracy=accuracy,
        log_loss=log_loss(true_class_probability),
    )
    report = job_output.publish("repetition_report", report)
    mean_importances = create_local_df(
        spark,
        zip(MEASURES, np.mean(importances, axis=0)),
        "measure string, importance double",
    )
    job_output.publish(
        "measure_ranking",
        top_k_per_group(
            mean_importances, (), [desc("importance"), "measure"], len(MEASURES)
        ),
    )
    return scored.join(report, "repetition").select(*columns, "log_loss", "importances")


def claim_neighbor_triage(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict the safety flag of each unreviewed claim from its ``k`` nearest reviewed neighbors.

    Each measure is scaled by its standard deviation among reviewed claims. Both sets grow with the data, so the search
    uses locality-sensitive hashing, an approximation whose recall is measured.
    """
    claims = checkpoint_to_parquet(
        load_complete_claims(spark, data_dir, SAFETY_FLAG).filter(
            is_finite_vector(double_array(*MEASURES), 6)
        )
    )
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in MEASURES
    ]
    stddevs = claims.filter(is_reviewed()).agg(*stddev_exprs).first()
    feature_vector = double_array(
        *[col(name) / (stddev or 1) for name, stddev in zip(MEASURES, stddevs)]
    )
    scaled = claims.withColumn("point", feature_vector)
    reviewed = scaled.filter(is_reviewed())
    unreviewed = scaled.filter(isnull(SAFETY_FLAG))
    neighbors = approximate_neighbors(
        unreviewed, reviewed, "clm_sk", "point", k, exclude_self=False
    )
    return predict_from_neighbors(neighbors, reviewed, "clm_sk", SAFETY_FLAG)
