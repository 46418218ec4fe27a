"""Ensemble methods for binary classification with 0/1 labels: boosting, voting and stacking."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, lit, percentile_approx, when

from millwright.columns import ColumnLike, as_column
from millwright.functions.conditional import is_true
from millwright.functions.nested import array_literal
from millwright.functions.numbers import linear_combination
from millwright.functions.vectors import to_matrix
from millwright.ml.estimators import fit_or_constant, with_features, with_score
from millwright.ml.splits import checkpoint_for_training
from millwright.ml.validation import predict_out_of_fold
from millwright.operators.stats.moments import sum_over_batches
from millwright.runtime import map_concurrently


def _margins(x: np.ndarray, stumps: Sequence[dict]) -> np.ndarray:
    votes = (
        np.where(x[:, s["feature"]] <= s["threshold"], s["below"], s["above"])
        for s in stumps
    )
    return sum(votes, np.zeros(len(x)))


def _class_weight_histogram(
    x: np.ndarray, y: np.ndarray, thresholds: np.ndarray, stumps: Sequence[dict]
) -> np.ndarray:
    weights = np.exp((1 - 2 * y) * _margins(x, stumps))
    return np.array(
        [
            np.bincount(2 * np.searchsorted(t, v) + y, weights, 2 * len(t) + 2)
            for t, v in zip(thresholds, x.T)
        ]
    )


def _compute_histograms(
    batch: pa.RecordBatch,
    thresholds: Sequence[np.ndarray],
    stumps: Sequence[list[dict]],
) -> np.ndarray:
    """Compute a class weight histogram per model. Batch columns are features, label, then one row mask per model."""
    x = to_matrix(batch[0])
    y = batch[1].to_numpy().astype(int)
    models = zip(
        (column.to_numpy(zero_copy_only=False) for column in batch.columns[2:]),
        thresholds,
        stumps,
    )
    return np.array(
        [_class_weight_histogram(x[mask], y[mask], *model) for mask, *model in models]
    )


class StumpsModel(Transformer):
    """Decision stump ensemble that adds the summed votes as ``rawPrediction`` and the 0/1 class as ``prediction``."""

    def __init__(self, stumps: list[dict]):
        super().__init__()
        self.stumps = stumps

    def _transform(self, dataset: DataFrame) -> DataFrame:
        stumps = array_literal(
            self.stumps,
            "struct<feature: int, threshold: double, below: double, above: double>",
        )
        vote_sum = aggregate(
            stumps,
            lit(0.0),
            lambda acc, s: acc
            + when(col("_x")[s.feature] <= s.threshold, s.below).otherwise(s.above),
        )
        margin = col("_margin")
        output_cols = {
            "rawPrediction": array_to_vector(array(-margin, margin)),
            "prediction": (margin > 0).cast("double"),
        }
        return (
            dataset.withColumn("_x", vector_to_array("features"))
            .withColumn("_margin", vote_sum)
            .withColumns(output_cols)
            .drop("_x", "_margin")
        )


class AdaBoost(Estimator):
    """Confidence-rated boosting of decision stumps (Schapire and Singer, 1999), which MLlib does not provide.

    Sample weights are recomputed from the stumps fitted so far, so no data is rewritten between stages. Each stage is a
    single pass that sums the class weights in each quantile bin.
    """

    def __init__(self, stages: int = 20, bins: int = 32):
        super().__init__()
        self.stages, self.bins = stages, bins

    def _fit(self, dataset: DataFrame) -> StumpsModel:
        return self.fit_subsets(dataset, [lit(True)])[0]

    def fit_subsets(
        self, dataset: DataFrame, conditions: Sequence[Column]
    ) -> list[StumpsModel]:
        """Fit one model on the rows matching each condition. All models share a single pass per stage."""
        flags = {
            f"in_{i}": is_true(condition) for i, condition in enumerate(conditions)
        }
        flagged_df = dataset.withColumns(flags).filter(" OR ".join(flags))
        train_df = flagged_df.select(
            vector_to_array("features").alias("x"), "label", *flags
        )
        quantiles = [i / self.bins for i in range(1, self.bins)]
        quantile_exprs = [
            percentile_approx(col("x")[i], quantiles)
            for i in range(len(train_df.first().x))
        ]
        bin_edges = np.array(
            map_concurrently(
                train_df.sparkSession,
                lambda flag: train_df.filter(flag).agg(*quantile_exprs).first(),
                flags,
            )
        )
        stumps = [[] for _ in flags]
        shape = (len(flags), len(quantile_exprs), self.bins, 2)
        for _ in range(self.stages):
            weights = sum_over_batches(
                train_df,
                partial(_compute_histograms, thresholds=bin_edges, stumps=stumps),
                math.prod(shape),
            )
            for model_stumps, histogram, thresholds in zip(
                stumps, weights.reshape(shape), bin_edges
            ):
                model_stumps.append(_find_best_stump(histogram, thresholds))
        return [StumpsModel(model_stumps) for model_stumps in stumps]


def _find_best_stump(weights: np.ndarray, thresholds: np.ndarray) -> dict:
    below = np.cumsum(weights, 1)[:, :-1] + 0.5
    above = np.cumsum(weights[:, ::-1], 1)[:, -2::-1] + 0.5
    loss = np.sqrt(below.prod(2)) + np.sqrt(above.prod(2))
    best = np.unravel_index(np.round(loss / loss.max(), 12).argmin(), loss.shape)
    votes = {
        name: math.log(side[best][1] / side[best][0]) / 2
        for name, side in (("below", below), ("above", above))
    }
    return {"feature": int(best[0]), "threshold": thresholds[best], **votes}


def vote(
    probabilities: Sequence[ColumnLike],
    mode: str = "soft",
    weights: Sequence[float] | None = None,
) -> Column:
    """Return the weighted mean of class 1 probabilities (``soft``) or the weighted majority class (``hard``)."""
    weights = weights or [1] * len(probabilities)
    if mode == "soft":
        return linear_combination(probabilities, weights) / sum(weights)
    predictions = [(as_column(p) > 0.5).cast("int") for p in probabilities]
    return (2 * linear_combination(predictions, weights) > sum(weights)).cast("int")


def stack(
    train_df: DataFrame,
    df: DataFrame,
    key: str,
    models: Mapping[str, Estimator],
    meta_learner: Estimator,
    folds: int,
) -> DataFrame:
    """Add each base model's class 1 probability under its name, and the meta-learner's as ``stacked``.

    The meta-learner is trained on out-of-fold predictions, using the ``fold`` column of ``train_df``, so it learns from
    the base models' performance on unseen rows rather than on their own training data.
    """

    def fit_model(estimator: Estimator | None) -> Transformer:
        if estimator is not None:
            return fit_or_constant(estimator, train_df)
        out_of_fold_df = predict_out_of_fold(train_df, models, folds)
        meta_train_df = with_features(
            out_of_fold_df, [f"{name}.score" for name in models]
        ).select(key, "features", "label")
        return fit_or_constant(
            meta_learner, checkpoint_for_training(meta_train_df, key, train_df.count())
        )

    meta_model, *base_models = map_concurrently(
        df.sparkSession, fit_model, [None, *models.values()]
    )
    for name, model in zip(models, base_models):
        df = with_score(df, model, name).withColumn(name, col(f"{name}.score"))
    stacked_df = with_score(with_features(df, list(models)), meta_model, "stacked")
    return stacked_df.withColumn("stacked", col("stacked.score")).drop("features")
