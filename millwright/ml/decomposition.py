"""Principal component analysis (PCA) of a tall-and-skinny matrix."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from millwright.columns import ColumnLike
from millwright.functions.nested import array_literal
from millwright.functions.vectors import dot
from millwright.operators.stats.moments import vector_moments


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model: column means, ``loadings`` (one row per component), sample ``variances`` and total variance."""

    mean: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vector: ColumnLike) -> Column:
        """Project a vector onto the components and return its scores as an array."""
        return array(
            *[
                dot(vector, array_literal(axis, "double")) - float(axis @ self.mean)
                for axis in self.loadings
            ]
        )


def pca(
    df: DataFrame, vector: str, k: int, min_rows: int = 1
) -> PrincipalComponents | None:
    """Compute the top ``k`` principal components of centred, unscaled vectors in a single pass.

    Each component is oriented so that its largest-magnitude loading is positive. Return None if there are fewer than
    ``min_rows`` rows.
    """
    moments = vector_moments(df, vector)
    if moments is None or moments.n < min_rows:
        return None
    covariance = moments.scatter / max(moments.n - 1, 1)
    variances, axes = np.linalg.eigh(covariance)
    loadings = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[::-1][:k]]
    )
    return PrincipalComponents(
        moments.mean,
        loadings,
        np.maximum(variances[::-1][:k], 0),
        float(np.trace(covariance)),
    )
