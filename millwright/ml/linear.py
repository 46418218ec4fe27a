"""Linear models with a small number of features, fitted to full precision from aggregate statistics."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide

from millwright.columns import ColumnLike, Names
from millwright.functions.numbers import linear_combination
from millwright.functions.vectors import double_array, to_matrix
from millwright.operators.aggregates import group_aggregate
from millwright.operators.cleaning import group_mode
from millwright.operators.lookup import join_group_stats
from millwright.operators.stats.moments import Moments, sum_over_batches


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefs: np.ndarray

    def predict(self, features: Sequence[ColumnLike]) -> Column:
        return linear_combination(features, self.coefs, self.intercept)


def baseline(
    train_df: DataFrame,
    df: DataFrame,
    label: str,
    strategy: str = "mean",
    by: Names = (),
    per: str | None = None,
) -> DataFrame:
    """Add a baseline ``predicted`` column: the training ``mean``, the ``most_frequent`` class, or a ``rate`` per unit.

    With ``by``, the baseline is computed per group. Null and unseen groups fall back to the global baseline.
    """

    def fit_baseline(keys: Names, output_col: str) -> DataFrame:
        if strategy == "most_frequent":
            return group_mode(
                train_df.dropna(subset=keys) if keys else train_df,
                label,
                keys,
                output_col,
            )
        agg_expr = {
            "mean": avg(label),
            "rate": try_divide(F.sum(label), F.sum(per or label)),
        }[strategy]
        return group_aggregate(train_df, keys, dropna=True, **{output_col: agg_expr})

    joined_df = join_group_stats(df, fit_baseline((), "_overall"))
    joined_df = (
        join_group_stats(joined_df, fit_baseline(by, "_own"), by)
        if by
        else joined_df.withColumn("_own", col("_overall"))
    )
    estimate = coalesce("_own", "_overall")
    return joined_df.withColumn(
        "predicted", estimate * col(per) if strategy == "rate" else estimate
    ).drop("_own", "_overall")


def fit_penalized_regression(
    moments: Moments, l1: float = 0.0, l2: float = 0.0
) -> LinearModel:
    """Fit an OLS, ridge, lasso or elastic-net regression of the last column on the others.

    Minimizes half the mean squared error plus ``l1 * sum(|w|) + l2 * sum(w^2) / 2``, where w holds the standardized
    coefficients. The loss depends only on the moments, so one pass over the data can fit any number of models.
    """
    scale = moments.inverse_std[:-1]
    gram = moments.scatter[:-1, :-1] * np.outer(scale, scale) / moments.n + l2 * np.eye(
        len(scale)
    )
    cov_xy = moments.scatter[:-1, -1] * scale / moments.n
    weights = np.linalg.lstsq(gram, cov_xy)[0]
    for _ in range(200_000 if l1 else 0):
        prev_weights = weights.copy()
        for j in np.flatnonzero(scale):
            partial_residual_cov = (
                cov_xy[j] - gram[j] @ weights + gram[j, j] * weights[j]
            )
            weights[j] = (
                np.sign(partial_residual_cov)
                * max(abs(partial_residual_cov) - l1, 0)
                / gram[j, j]
            )
        if np.abs(weights - prev_weights).max() <= 1e-14 * np.abs(weights).max():
            break
    coefs = weights * scale
    return LinearModel(moments.mean[-1] - coefs @ moments.mean[:-1], coefs)


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[ColumnLike],
    label: str,
    c: float = 1.0,
    start: LinearModel | None = None,
) -> LinearModel:
    """Fit a logistic regression for a 0/1 label, minimizing the total log loss plus ``sum(w^2) / (2c)``.

    Each Newton step takes one pass over the data, and a few steps give enough precision to compare coefficients.
    """
    n_params = len(features) + 1
    design_df = df.select(double_array(lit(1), *features, label))
    penalty = np.diag([0.0] + [1 / c] * len(features))

    def compute_loss_and_step(weights: np.ndarray) -> tuple[float, np.ndarray]:
        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            x, y = np.split(to_matrix(batch[0]), [n_params], axis=1)
            margin = x @ weights
            p = np.exp(-np.logaddexp(0, -margin))
            loss = np.logaddexp(0, margin).sum() - margin @ y[:, 0]
            return np.concatenate(
                [[loss], (p - y[:, 0]) @ x, np.ravel(x.T * (p * (1 - p)) @ x)]
            )

        loss, gradient, hessian = np.split(
            sum_over_batches(
                design_df, compute_batch_sums, 1 + n_params + n_params * n_params
            ),
            [1, 1 + n_params],
        )
        step = np.linalg.lstsq(
            hessian.reshape(n_params, n_params) + penalty, gradient + penalty @ weights
        )[0]
        return loss[0] + weights @ penalty @ weights / 2, step

    weights = np.append(start.intercept, start.coefs) if start else np.zeros(n_params)
    loss, step = compute_loss_and_step(weights)
    while np.abs(step).max() > 1e-6:
        trial_loss, next_step = compute_loss_and_step(weights - step)
        if trial_loss <= loss * (1 + 1e-12):
            weights = weights - step
            loss = trial_loss
            step = next_step
        else:
            step = step / 2
    weights = weights - step
    return LinearModel(weights[0], weights[1:])
