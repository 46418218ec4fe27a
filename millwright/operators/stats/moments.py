"""Sufficient statistics for linear models: means and cross-products computed in a single pass."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from millwright.columns import ColumnLike, as_column
from millwright.functions.vectors import from_matrix, to_matrix
from millwright.runtime import collect_bounded, get_tuning_setting, task_count

MAX_MOMENT_GROUPS = 10_000
_COLLINEARITY_TOLERANCE = 1e-13
_CHUNK_SCHEMA = (
    StructType().add("start", LongType()).add("piece", ArrayType(DoubleType()))
)


@dataclass(frozen=True)
class Moments:
    """The row count, column means and ``scatter`` matrix (sums of centred cross-products) of numeric columns."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        return cls(0, np.zeros(width), np.zeros((width, width)))

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / max(n, 1)
        return Moments(
            n,
            self.mean + delta * weight,
            self.scatter + other.scatter + np.outer(delta, delta) * self.n * weight,
        )

    def mapped(self, matrix: np.ndarray, offset: np.ndarray | float = 0.0) -> "Moments":
        """Return the moments after applying the affine transform ``matrix @ x + offset`` to each row."""
        return Moments(
            self.n, matrix @ self.mean + offset, matrix @ self.scatter @ matrix.T
        )

    @property
    def std(self) -> np.ndarray:
        """The population standard deviations."""
        return np.sqrt(np.diag(self.scatter) / max(self.n, 1))

    @property
    def inverse_std(self) -> np.ndarray:
        """The scale factors that standardize the columns; 0 for a constant column."""
        return np.divide(1, self.std, out=np.zeros_like(self.std), where=self.std > 0)

    def least_squares(self, target: int = -1) -> tuple[float, np.ndarray] | None:
        """Regress column ``target`` on the others and return the intercept and coefficients, or None if not unique."""
        feature_idx = np.delete(np.arange(len(self.mean)), target)
        inverse = (
            stable_inverse(self.scatter[np.ix_(feature_idx, feature_idx)])
            if self.n > len(feature_idx)
            else None
        )
        if inverse is None:
            return None
        coefs = inverse @ self.scatter[feature_idx, target]
        return self.mean[target] - coefs @ self.mean[feature_idx], coefs

    def squared_error(self, intercept: float, coefs: np.ndarray) -> float:
        """Return the sum of squared errors of a linear model that predicts the last column from the others."""
        contrast = np.append(-coefs, 1)
        return (
            max(contrast @ self.scatter @ contrast, 0.0)
            + self.n * (contrast @ self.mean - intercept) ** 2
        )

    def r2(self, intercept: float, coefs: np.ndarray) -> float | None:
        """Return the R-squared of a linear model that predicts the last column, or None if that column is constant."""
        return (
            1 - self.squared_error(intercept, coefs) / self.scatter[-1, -1]
            if self.scatter[-1, -1] > 0
            else None
        )


def stable_inverse(gram: np.ndarray) -> np.ndarray | None:
    """Invert a Gram matrix, normalizing for column scale. Return None if the columns are collinear."""
    if not (np.diag(gram) > 0).all() or not np.isfinite(gram).all():
        return None
    scale = np.outer(*[np.sqrt(np.diag(gram))] * 2)
    eigvals, eigvecs = np.linalg.eigh(gram / scale)
    return (
        (eigvecs / eigvals) @ eigvecs.T / scale
        if (eigvals > _COLLINEARITY_TOLERANCE).all()
        else None
    )


def grouped_moments(
    df: DataFrame, columns: Sequence[ColumnLike], by: Sequence[ColumnLike]
) -> dict[tuple, Moments]:
    """Compute the moments of a few non-null columns for a bounded number of groups, such as classes or folds."""
    width = len(columns)
    keys = [f"key_{i}" for i in range(len(by))]
    upper_idx = np.triu_indices(width)
    input_df = df.select(*by, *[as_column(c).cast("double") for c in columns]).toDF(
        *keys, *[f"x{i}" for i in range(width)]
    )
    means_sql = ", ".join(f"avg(x{i})" for i in range(width))
    covariances_sql = ", ".join(
        f"covar_pop(x{i}, x{j})" if i != j else f"var_pop(x{i})"
        for i, j in zip(*upper_idx)
    )
    stats_df = input_df.groupBy(*keys).agg(
        count("*"), expr(f"array({means_sql})"), expr(f"array({covariances_sql})")
    )
    moments_by_group = {}
    for *key, n, mean, covariances in collect_bounded(
        stats_df, MAX_MOMENT_GROUPS, "groups"
    ):
        if n:
            scatter = np.zeros((width, width))
            scatter[upper_idx] = scatter.T[upper_idx] = np.array(covariances) * n
            moments_by_group[tuple(key)] = Moments(n, np.array(mean), scatter)
    return dict(sorted(moments_by_group.items(), key=lambda item: repr(item[0])))


def table_moments(df: DataFrame, columns: Sequence[ColumnLike]) -> Moments:
    """Compute the moments of a few non-null columns over all rows."""
    return grouped_moments(df, columns, []).get((), Moments.empty(len(columns)))


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the NumPy vectors of length ``size``, such as gradients, that ``batch_fn`` computes from each Arrow batch.

    Each task sums its own batches. The partial sums are collected to the driver if their total size is small, and
    are otherwise reduced with a shuffle first.
    """
    num_tasks = task_count(df.sparkSession)
    max_collected_values = get_tuning_setting(
        df.sparkSession, "fetchedPartialValues", 4_000_000
    )
    chunk_size = max(max_collected_values // num_tasks, 64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (np.ravel(batch_fn(batch)) for batch in batches if batch.num_rows),
            np.zeros(size),
        )
        for start in range(0, size, chunk_size):
            yield pa.record_batch(
                {
                    "start": [start],
                    "piece": from_matrix(partial_sum[None, start : start + chunk_size]),
                }
            )

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        return pa.table(
            {
                "start": chunks["start"][:1],
                "piece": from_matrix(to_matrix(chunks["piece"]).sum(0)[None]),
            }
        )

    input_df = df.toDF(*[f"input_{i}" for i in range(len(df.columns))])
    chunks_df = input_df.coalesce(num_tasks).mapInArrow(sum_partition, _CHUNK_SCHEMA)
    if size > chunk_size:
        chunks_df = chunks_df.groupBy("start").applyInArrow(sum_chunks, _CHUNK_SCHEMA)
    total = np.zeros(size)
    collected = chunks_df.toArrow()
    for start, chunk in zip(
        collected["start"].to_pylist(), collected["piece"].to_numpy()
    ):
        total[start : start + len(chunk)] += chunk
    return total


def vector_moments(df: DataFrame, vector_col: str) -> Moments | None:
    """Compute the moments of an array column too wide for one aggregate per pair. Return None for empty input."""
    first_row = df.select(vector_col).first()
    if first_row is None:
        return None
    # Shift by the first row to avoid losing precision in the cross-products when the means are large.
    shift = np.array(first_row[0], float)
    width = len(shift) + 1

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        design_matrix = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch[0]) - shift]
        )
        return design_matrix.T @ design_matrix

    gram = sum_over_batches(df.select(vector_col), compute_gram, width * width).reshape(
        width, width
    )
    n, sums = gram[0, 0], gram[0, 1:]
    return Moments(round(n), shift + sums / n, gram[1:, 1:] - np.outer(sums, sums) / n)
