"""Factories for MLlib estimators with fixed seeds and familiar parameter names. All read ``features`` and ``label``."""

from collections.abc import Collection, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, zeroifnull

from millwright.columns import ColumnLike
from millwright.functions.vectors import double_array


class ConstantModel(Transformer):
    """Predicts the same value for every row."""

    def __init__(self, value: float):
        super().__init__()
        self.value = value

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", lit(self.value))


def fit_or_constant(
    estimator: Estimator, train_df: DataFrame, labels: Collection[float] | None = None
) -> Transformer:
    """Fit an estimator, or return a ``ConstantModel`` if the label is constant, which some MLlib estimators reject.

    Pass the minimum and maximum ``labels``, if known, to avoid an extra pass over the data.
    """
    distinct_labels = set(
        train_df.agg(F.min("label"), F.max("label")).first()
        if labels is None
        else labels
    ) - {None}
    return (
        estimator.copy().fit(train_df)
        if len(distinct_labels) > 1
        else ConstantModel(float(max(distinct_labels, default=0)))
    )


def with_features(
    df: DataFrame, columns: Sequence[ColumnLike], label: str | None = None
) -> DataFrame:
    """Assemble non-null numeric columns into a ``features`` vector and optionally add a ``label`` column."""
    features_df = df.withColumn("features", array_to_vector(double_array(*columns)))
    return (
        features_df.withColumn("label", col(label).cast("double"))
        if label
        else features_df
    )


def with_score(
    df: DataFrame, model: Transformer, output_col: str = "score"
) -> DataFrame:
    """Add a struct of the model's ``prediction`` and ``score`` (the class 1 probability, or the margin if unavailable)."""
    scored_df = model.transform(df)
    source_col = next(
        (
            column
            for column in ("probability", "rawPrediction")
            if column in scored_df.columns
        ),
        None,
    )
    score = (
        zeroifnull(get(vector_to_array(source_col), 1))
        if source_col
        else col("prediction")
    )
    return scored_df.select(
        *df.columns,
        struct(
            score.alias("score"), col("prediction").alias("prediction", metadata={})
        ).alias(output_col)
    )


def linear_regression(l1: float = 0.0, l2: float = 0.0, **params) -> LinearRegression:
    """Create an OLS, ridge, lasso or elastic-net regressor for wide or sparse vectors. For narrow data, see ``ml.linear``."""
    return LinearRegression(
        regParam=l1 + l2, elasticNetParam=l1 / (l1 + l2) if l1 else 0.0, **params
    )


def logistic_regression(
    penalty: str | None = None, c: float = 1.0, rows: float = 1, **params
) -> LogisticRegression:
    """Create a binary or multiclass logistic regression estimator.

    An ``l1`` or ``l2`` penalty has strength ``1 / c`` relative to the loss summed over ``rows`` rows.
    """
    if penalty is None:
        return LogisticRegression(**params)
    l1_ratio = {"l1": 1.0, "l2": 0.0}[penalty]
    return LogisticRegression(
        regParam=1 / (c * max(rows, 1)),
        elasticNetParam=l1_ratio,
        standardization=False,
        **params
    )


def linear_svm(multiclass: bool = False, **params) -> Estimator:
    """Create a linear SVM classifier, using one-vs-rest if ``multiclass`` is set."""
    return (
        OneVsRest(classifier=LinearSVC(**params)) if multiclass else LinearSVC(**params)
    )


def naive_bayes(model_type: str = "multinomial", **params) -> NaiveBayes:
    """Create a ``multinomial``, ``bernoulli`` or ``gaussian`` naive Bayes classifier."""
    return NaiveBayes(modelType=model_type, **params)


def decision_tree(
    depth: int = 5, regression: bool = False, seed: int = 0, **params
) -> Estimator:
    """Create a decision tree classifier or regressor."""
    return (DecisionTreeRegressor if regression else DecisionTreeClassifier)(
        maxDepth=depth, seed=seed, **params
    )


def random_forest(
    trees: int = 30, depth: int = 6, regression: bool = False, seed: int = 0, **params
) -> Estimator:
    """Create a random forest classifier or regressor. Pass ``featureSubsetStrategy="all"`` for plain bagged trees."""
    estimator_cls = RandomForestRegressor if regression else RandomForestClassifier
    return estimator_cls(numTrees=trees, maxDepth=depth, seed=seed, **params)


def gradient_boosting(
    stages: int = 20, depth: int = 3, regression: bool = False, seed: int = 0, **params
) -> Estimator:
    """Create a gradient-boosted tree classifier or regressor."""
    return (GBTRegressor if regression else GBTClassifier)(
        maxIter=stages, maxDepth=depth, seed=seed, **params
    )


def mlp(layers: Sequence[int], seed: int = 0, **params) -> Pipeline:
    """Create a multilayer perceptron on standardized features. ``layers`` lists the layer sizes from input to output."""
    classifier = MultilayerPerceptronClassifier(
        featuresCol="_standard", layers=list(layers), seed=seed, **params
    )
    return Pipeline(
        stages=[
            StandardScaler(withMean=True, inputCol="features", outputCol="_standard"),
            classifier,
        ]
    )


def score_with_saved_model(model_path: str, df: DataFrame) -> DataFrame:
    """Load a saved pipeline model and apply it without retraining."""
    return PipelineModel.load(model_path).transform(df)
