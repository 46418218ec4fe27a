"""Tests for cross-validating boosted stumps with data passes shared across folds, against separate per-fold fits."""

import numpy as np
from pyspark.ml import Pipeline
from pytest import approx

from millwright.ml import ensembles
from millwright.ml.estimators import with_features
from millwright.ml.validation import predict_out_of_fold
from millwright.operators.stats.moments import sum_over_batches


def test_adaboost_fits_all_folds_in_one_pass_per_stage(frame, monkeypatch):
    points = np.random.default_rng(1).normal(size=(90, 2))
    rows = [
        (i % 3, i % 2, x * (1 + i % 2), y + i % 2)
        for i, (x, y) in enumerate(points.tolist())
    ]
    features_df = with_features(
        frame("fold int, flag int, x double, y double", rows), ["x", "y"], "flag"
    ).coalesce(1)
    expected = predict_out_of_fold(
        features_df, {"boosted": Pipeline(stages=[ensembles.AdaBoost(stages=2)])}, 3
    ).collect()
    passes = []
    monkeypatch.setattr(
        ensembles,
        "sum_over_batches",
        lambda *args: passes.append(1) or sum_over_batches(*args),
    )
    actual = predict_out_of_fold(
        features_df, {"boosted": ensembles.AdaBoost(stages=2)}, 3
    ).collect()
    assert len(passes) == 2 and not features_df.storageLevel.useMemory
    assert [row.boosted.score for row in actual] == approx(
        [row.boosted.score for row in expected]
    )
