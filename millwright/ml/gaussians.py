"""Gaussian discriminant analysis and Gaussian mixture models."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.clustering import GaussianMixture
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, exp, log, transform

from millwright.columns import ColumnLike, Names, as_list
from millwright.functions.hashing import uniform
from millwright.functions.nested import array_literal, bind
from millwright.functions.vectors import array_sum, rowwise
from millwright.ml.splits import checkpoint_for_training
from millwright.operators.stats.moments import Moments, grouped_moments

_VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class GaussianComponents:
    """The weight, mean and covariance of each component."""

    weights: list[float]
    means: list[np.ndarray]
    covariances: list[np.ndarray]

    def log_joint(self, vector: ColumnLike) -> Column:
        """Return an array of ``log(weight * density)`` for each component."""
        cholesky_factors = [
            np.linalg.cholesky(covariance) for covariance in self.covariances
        ]
        components = [
            (
                math.log(weight) - np.log(np.diag(chol) * math.sqrt(2 * math.pi)).sum(),
                mean,
                np.linalg.inv(chol),
            )
            for weight, mean, chol in zip(self.weights, self.means, cholesky_factors)
        ]

        def compute_log_joint(points: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [
                    log_const
                    - np.square(np.einsum("ij,nj->ni", inv_chol, points - mean)).sum(1)
                    / 2
                    for log_const, mean, inv_chol in components
                ]
            )

        return rowwise(compute_log_joint, vector, "array<double>")


def _log_sum_exp(values: str) -> Column:
    return bind(
        array_max(values),
        lambda max_value: max_value
        + log(array_sum(transform(values, lambda v: exp(v - max_value)))),
    )


def _arg_max(values: str) -> Column:
    return (array_position(values, array_max(values)) - 1).cast("int")


class DiscriminantModel(Transformer):
    """Adds the most probable class as ``prediction`` and the log posteriors as ``rawPrediction``."""

    def __init__(self, classes: list[float], gaussians: GaussianComponents):
        super().__init__()
        self.classes, self.gaussians = classes, gaussians

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_posteriors = bind(
            _log_sum_exp("_joint"),
            lambda log_evidence: transform(
                "_joint", lambda log_joint: log_joint - log_evidence
            ),
        )
        output_cols = {
            "rawPrediction": array_to_vector(log_posteriors),
            "prediction": array_literal(self.classes, "double")[_arg_max("_joint")],
        }
        return (
            dataset.withColumn(
                "_joint", self.gaussians.log_joint(vector_to_array("features"))
            )
            .withColumns(output_cols)
            .drop("_joint")
        )


def feature_moments(df: DataFrame, by: Names) -> dict[tuple, Moments]:
    """Compute the moments of the ``features`` vector per group. Intended for low-cardinality grouping keys."""
    features_df = df.select(vector_to_array("features").alias("x"), *as_list(by))
    first_row = features_df.first()
    return (
        grouped_moments(
            features_df, [col("x")[i] for i in range(len(first_row.x))], as_list(by)
        )
        if first_row
        else {}
    )


class DiscriminantAnalysis(Estimator):
    """``linear`` or ``quadratic`` discriminant analysis, fitted with a single aggregation of class means and covariances.

    ``kind="naive"`` uses a diagonal covariance per class, which is equivalent to Gaussian naive Bayes.
    """

    def __init__(self, kind: str = "linear"):
        super().__init__()
        if kind not in ("linear", "quadratic", "naive"):
            raise ValueError(f"Unknown kind of discriminant: {kind}")
        self.kind = kind

    def _fit(self, dataset: DataFrame) -> DiscriminantModel:
        return self.from_moments(
            {
                label: moments
                for (label,), moments in feature_moments(dataset, "label").items()
            }
        )

    def from_moments(
        self, moments_by_class: Mapping[float, Moments]
    ) -> DiscriminantModel:
        """Build a model from precomputed per-class moments."""
        labels, class_moments = zip(*sorted(moments_by_class.items()))
        n = sum(m.n for m in class_moments)
        pooled_cov = sum(m.scatter for m in class_moments) / max(
            n - len(class_moments), 1
        )
        ridge = (
            np.diag(np.where(np.diag(pooled_cov) > 0, np.diag(pooled_cov), 1)) * 1e-9
        )

        def estimate_covariance(moments: Moments) -> np.ndarray:
            cov_by_kind = {
                "linear": pooled_cov,
                "quadratic": moments.scatter / max(moments.n - 1, 1),
                "naive": np.diag(moments.std**2),
            }
            return cov_by_kind[self.kind] + ridge

        priors = [m.n / n for m in class_moments]
        means = [m.mean for m in class_moments]
        return DiscriminantModel(
            list(labels),
            GaussianComponents(
                priors, means, [estimate_covariance(m) for m in class_moments]
            ),
        )


def gaussian_mixture(
    df: DataFrame, key: Names, vector: str, k: int, seed: int = 0
) -> DataFrame:
    """Fit a mixture of ``k`` Gaussians and add the most probable ``cluster``, its ``probability`` and the ``log_density``.

    Components use full covariance matrices. MLlib can collapse a component onto duplicate points, so a small amount of
    jitter is added to the training data to act as a variance floor.
    """
    jitter_width = math.sqrt(12 * _VARIANCE_FLOOR)
    jittered = transform(
        vector,
        lambda x, i: x + jitter_width * (uniform(*as_list(key), i, seed=seed) - 0.5),
    )
    row_count = df.count()
    if row_count > k:
        train_df = checkpoint_for_training(
            df.select(*as_list(key), array_to_vector(jittered).alias("features")),
            key,
            row_count,
        )
        model = GaussianMixture(k=k, seed=seed, tol=1e-3 * row_count).fit(train_df)
        components = [
            (w, g.mean.toArray(), g.cov.toArray())
            for w, g in zip(model.weights, model.gaussians)
        ]
    else:
        components = [
            (1 / row_count, np.array(row[0]), np.zeros((len(row[0]),) * 2))
            for row in sorted(df.select(vector).collect())
        ]
    regularized_covs = [
        (c + c.T) / 2 + _VARIANCE_FLOOR * np.eye(len(c)) for _, _, c in components
    ]
    mixture = GaussianComponents(
        [c[0] for c in components], [c[1] for c in components], regularized_covs
    )
    scored_df = df.withColumn("_joint", mixture.log_joint(vector)).withColumn(
        "_total", _log_sum_exp("_joint")
    )
    output_cols = {
        "cluster": _arg_max("_joint"),
        "probability": exp(array_max("_joint") - col("_total")),
        "log_density": col("_total"),
    }
    return scored_df.withColumns(output_cols).drop("_joint", "_total")
