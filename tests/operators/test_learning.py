"""Tests for features, estimators and metrics on small synthetic datasets with a known signal."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, count, count_distinct, lit
from pytest import approx

from millwright.ml import anomalies, balancing, estimators, features, metrics
from millwright.ml.ensembles import AdaBoost, vote
from millwright.ml.gaussians import DiscriminantAnalysis, gaussian_mixture
from millwright.ml.imputation import impute_by_neighbors, impute_by_regression
from millwright.ml.linear import baseline
from millwright.ml.selection import select_by_model
from millwright.ml.splits import checkpoint_for_training
from millwright.ml.text_models import classify_multilabel, hash_vectorize
from millwright.ml.validation import tune
from tests.brute_force import distances, isolation_scores
from tests.support import assert_same_rows


@pytest.fixture
def blobs(frame):
    """Return a dataset with three classes separable by ``a`` and ``b``, plus an uninformative ``noise`` column."""
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 3
    points = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 0]])[labels] + rng.normal(
        size=(600, 3)
    )
    rows = [
        (i, label, i // 3 % 2, *point)
        for i, (label, point) in enumerate(zip(labels, points))
    ]
    return frame(
        "id long, kind long, fold long, a double, b double, noise double", rows
    ).coalesce(2)


def test_scaler_transform_uses_training_statistics(frame):
    scaler = features.Scaler.fit(
        frame(
            "v int, same int, none int", [(0, 7, None), (4, 7, None), (None, 7, None)]
        ),
        ["v", "same", "none"],
    )
    output_specs = {
        method: ("v", method) for method in ("standard", "minmax", "robust")
    } | {"flat": ("same", "standard"), "unknown": ("none", "minmax")}
    assert_same_rows(
        scaler.transform(
            frame("v int, same int, none int", [(8, 9, 1)]), **output_specs
        ).select(*output_specs),
        [(3.0, 2.0, 3.0, 2.0, None)],
    )


def test_category_codes_round_trip(frame):
    input_df = frame("i int, v string", enumerate(["z", "b", "z", "rare", "b", None]))
    encoder = features.CategoryEncoder.fit(
        input_df, "v", first_seen_by="i", min_count=2
    )
    decoded_df = encoder.decode(
        encoder.encode(input_df.select("v").distinct(), "v", "code"), "code", "back"
    )
    expected = [
        ("z", 0, "z", [0]),
        ("b", 1, "b", [1]),
        ("rare", None, None, [0]),
        (None, None, None, [0]),
    ]
    assert_same_rows(
        decoded_df.select("*", encoder.one_hot("code", drop_first=True)), expected
    )


def test_row_expressions(frame):
    input_df = frame("a int, b int", [(3, -4)])
    result_df = input_df.select(
        features.polynomial_features(["a", "b"]),
        features.normalize_rows(array("a", "b")),
    )
    assert_same_rows(result_df, [([3.0, -4.0, 9.0, -12.0, 16.0], [0.6, -0.8])])
    probs = [lit(0.9), lit(0.4), lit(0.2)]
    assert_same_rows(
        input_df.select(
            vote(probs), vote(probs, "hard"), vote(probs, "hard", [3, 1, 1])
        ),
        [(0.5, 0, 1)],
    )


def test_feature_pipeline_handles_null_and_unseen_values(frame):
    schema = "label double, n double, c string, t string"
    train_df = frame(
        schema,
        [
            (0.0, 1.0, "a", "quiet ride"),
            (0.0, None, "a", None),
            (1.0, 9.0, "b", "loud bang"),
            (1.0, 8.0, None, "bang"),
        ],
    )
    model = features.build_feature_pipeline(
        ["n"],
        ["c"],
        ["t"],
        then=[estimators.logistic_regression("l2", rows=4, maxIter=10)],
    ).fit(train_df.coalesce(1))
    predictions_df = model.transform(
        frame(schema, [(1.0, 9.0, "new", "BANG"), (0.0, 0.0, None, None)])
    )
    assert_same_rows(
        predictions_df.select("label", "prediction"), [(1.0, 1.0), (0.0, 0.0)]
    )


def test_hash_vectorize_requires_no_fitting(frame):
    vector = (
        hash_vectorize("w")
        .transform(frame("w array<string>", [(["a", "b", "a"],)]))
        .first()
        .features
    )
    assert sorted(vector.values) == [1, 2]


def test_imputation(frame):
    input_df = frame(
        "id int, x double, y double",
        [(1, 1.0, 10.0), (2, 2.0, 20.0), (3, 9.0, 90.0), (4, 1.4, None)],
    )
    assert (
        impute_by_neighbors(input_df, "id", "y", ["x"], k=2).where("id = 4").first().y
        == 15
    )
    assert impute_by_regression(input_df, ["x", "y"]).where(
        "imputed = 1"
    ).first().y == approx(14)
    assert impute_by_regression(input_df.withColumn("x", lit(0.1)), ["x", "y"]).where(
        "imputed = 1"
    ).first().y == approx(40)


@pytest.mark.parametrize(("method", "size"), [("over", 100), ("under", 7)])
def test_rebalance(spark, method, size):
    input_df = spark.range(107).withColumn("rare", col("id") < 7)
    counts_df = (
        balancing.rebalance(input_df, "id", "rare", method)
        .groupBy("rare")
        .agg(count("*"), count_distinct("id"))
    )
    assert_same_rows(counts_df, [(True, size, 7), (False, size, size)])


def test_baselines(frame):
    train_df = frame("g string, size int, price int", [("a", 1, 10), ("b", 3, 50)])
    test_df = frame("g string, size int", [("a", 2), ("new", 4)])
    assert_same_rows(
        baseline(train_df, test_df, "price", by="g"), [("a", 2, 10.0), ("new", 4, 30.0)]
    )
    assert_same_rows(
        baseline(train_df, test_df, "price", "rate", per="size"),
        [("a", 2, 30.0), ("new", 4, 60.0)],
    )


@pytest.mark.parametrize(
    ("make", "classes"),
    [
        (lambda: DiscriminantAnalysis("linear"), 3),
        (lambda: DiscriminantAnalysis("quadratic"), 3),
        (lambda: estimators.linear_svm(multiclass=True, maxIter=5), 3),
        (lambda: estimators.logistic_regression(maxIter=5), 3),
        (lambda: AdaBoost(stages=3), 2),
    ],
)
def test_classifiers_learn_separable_classes(blobs, make, classes):
    features_df = estimators.with_features(
        blobs.where(col("kind") < classes), ["a", "b", "noise"], "kind"
    )
    predictions_df = (
        make()
        .fit(features_df.where("fold = 0"))
        .transform(features_df.where("fold = 1"))
    )
    assert predictions_df.selectExpr("avg(int(prediction = label))").first()[0] > 0.95


def test_lasso_drops_noise_feature(blobs):
    model = estimators.linear_regression(l1=0.1).fit(
        estimators.with_features(blobs, ["a", "b", "noise"], "kind")
    )
    assert [coef != 0 for coef in model.coefficients] == [True, True, False]


def test_random_forest_is_independent_of_row_order_and_partitioning(blobs):
    def compute_importances(input_df):
        return select_by_model(
            checkpoint_for_training(input_df, "id"),
            ["a", "b", "noise"],
            "kind",
            estimators.random_forest(5, 3),
        ).collect()

    importances = compute_importances(blobs)
    assert [row.feature for row in importances if row.selected] == [
        "a",
        "b",
    ] and importances == compute_importances(blobs.orderBy("noise").repartition(5))


def test_random_search_selects_best_sampled_hyperparameters(blobs):
    search = tune(
        estimators.with_features(blobs, ["a", "b"], "kind"),
        estimators.decision_tree,
        {"depth": [0, 1, 2]},
        folds=2,
        n_random=2,
    )
    depths = [row.depth for row in search.results.collect()]
    assert len(depths) == 2 and search.best == {"depth": max(depths)}


def test_regression_metrics_and_log_loss(frame):
    predictions_df = frame("y double, p double", [(0.0, 1.0), (4.0, 1.0)])
    rmsle = math.sqrt((math.log(2) ** 2 + math.log(2.5) ** 2) / 2)
    assert_same_rows(
        metrics.regression_metrics(predictions_df, "y", "p", worst=1),
        [(2, 2.0, 5.0, math.sqrt(5), 3.0, 14.0, rmsle, -0.25, 3.0)],
    )
    assert predictions_df.agg(metrics.log_loss(col("p") / 2)).first()[0] == approx(
        math.log(2)
    )


def test_optimal_cutoff_with_tied_scores(frame):
    scores_df = frame("label int, score int", [(1, 3), (1, 2), (0, 2), (0, 1)])
    assert_same_rows(
        metrics.optimal_cutoff(scores_df, "label", "score"), [(3, 0.5, 0.0, 0.875)]
    )
    assert metrics.roc_curve(scores_df.where("label = 1"), "label", "score").isEmpty()


def test_gaussian_mixture_handles_duplicate_points(frame):
    points_df = frame(
        "id int, v array<double>", [(i, [float(i % 2), 0.0]) for i in range(40)]
    )
    result_pdf = (
        gaussian_mixture(points_df, "id", "v", 3).drop("id").distinct().toPandas()
    )
    assert len(result_pdf) == 2 and np.isfinite(result_pdf.log_density).all()


def test_binned_density_approximates_exact_kde(frame):
    points = np.vstack(
        [np.random.default_rng(1).lognormal(size=(700, 2)), [[1, 1]] * 300, [[90, -5]]]
    )
    standardized = (points - points.mean(0)) / points.std(0)
    exact = np.exp(-(distances(standardized, standardized) ** 2) / 2).mean(1) / (
        2 * math.pi
    )
    points_df = frame(
        "id long, x double, y double", [(i, *point) for i, point in enumerate(points)]
    )
    result_pdf = (
        anomalies.density_anomalies(points_df, "id", "x", "y")
        .toPandas()
        .sort_values("id")
    )
    assert result_pdf.density.tolist() == approx(exact, rel=0.01)
    assert (
        result_pdf.sort_values(["density", "id"]).flagged.tolist()
        == [True] * 51 + [False] * 950
    )


@pytest.mark.parametrize("size", [300, 6_000])
def test_isolation_scores_match_recursive_reference(frame, size):
    points = np.random.default_rng(2).normal(size=(size, 3))
    points[:3] = 9 * np.array([[1, 1, 0], [0, -1, 1], [-1, 0, -1]])
    points[3:100] = 0
    scores = (
        anomalies.isolation_scores(
            frame("id long, v array<double>", enumerate(points.tolist())),
            "id",
            "v",
            600,
        )
        .toPandas()
        .set_index("id")
        .anomaly_score
    )
    assert (
        np.abs(scores.sort_index() - isolation_scores(points, 600)).max() < 0.04
        and scores[[0, 1, 2]].min() > 0.65
    )
    assert scores.loc[range(3, 100)].nunique() == 1 and scores[3] < 0.5


def test_multilabel_classifier_uses_rare_word_in_large_vocabulary(frame):
    common_words = [f"word{i}" for i in range(21_000)]
    rows = [(i, common_words + ["rare"] * (i % 2), i % 2) for i in range(4)] + [
        (4, ["rare"], None),
        (5, None, None),
    ]
    texts_df = frame("id long, words array<string>, flag int", rows)
    predictions_df = classify_multilabel(
        texts_df.dropna(), texts_df, "id", "words", ["flag"]
    )
    margins = dict(predictions_df.select("id", "flag_margin").collect())
    assert [margins[i] > 0 for i in range(6)] == [False, True, False, True, True, False]
