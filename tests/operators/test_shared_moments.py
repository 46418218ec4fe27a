"""Tests for cross-validating Gaussian classifiers from single-pass moments, against fitting each fold from its rows."""

import numpy as np
from pyspark.ml import Pipeline
from pytest import approx

from millwright.ml.estimators import naive_bayes, with_features
from millwright.ml.gaussians import DiscriminantAnalysis
from millwright.ml.validation import predict_out_of_fold


def test_models_fit_from_aggregated_moments_match_models_fit_from_rows(frame):
    points = np.random.default_rng(1).normal(size=(90, 2))
    rows = [
        (i % 3, i % 2, x * (1 + i % 2), x + y + i % 2 + i % 3)
        for i, (x, y) in enumerate(points.tolist())
    ]
    features_df = with_features(
        frame("fold int, flag int, x double, y double", rows), ["x", "y"], "flag"
    ).coalesce(1)
    models = {
        "quadratic": DiscriminantAnalysis("quadratic"),
        "quadratic_from_rows": Pipeline(stages=[DiscriminantAnalysis("quadratic")]),
        "naive": DiscriminantAnalysis("naive"),
        "naive_from_rows": naive_bayes("gaussian"),
    }
    predictions = predict_out_of_fold(features_df, models, 3).collect()
    assert len(predictions) == 90
    assert [row.quadratic.score for row in predictions] == approx(
        [row.quadratic_from_rows.score for row in predictions]
    )
    assert np.exp([row.naive.score for row in predictions]) == approx(
        [row.naive_from_rows.score for row in predictions]
    )
