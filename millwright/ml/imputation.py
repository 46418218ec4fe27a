"""Multivariate imputation of missing numeric values."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, coalesce, col, get, isnull, zeroifnull

from millwright.functions.conditional import present
from millwright.functions.nested import array_literal
from millwright.functions.numbers import sum_columns
from millwright.functions.vectors import double_array
from millwright.ml.neighbors import knn_predict
from millwright.operators.stats.moments import Moments, grouped_moments


def impute_by_regression(
    df: DataFrame, columns: Sequence[str], num_iterations: int = 10
) -> DataFrame:
    """Impute nulls by iteratively regressing each column on the others, starting from the column means.

    Each imputed value is a linear function of the row's observed values, shared by all rows with the same missingness
    pattern. Per-pattern moments are therefore sufficient for every regression, so the table is scanned twice in total
    instead of once per regression. Regressions without a unique solution are skipped. The added ``imputed`` column
    counts the values imputed in each row.
    """
    num_cols = len(columns)
    null_flags = [isnull(name).cast("int") for name in columns]
    null_mask = sum_columns(
        flag.cast("long") * (1 << i) for i, flag in enumerate(null_flags)
    )
    values = [zeroifnull(col(name).cast("double")) for name in columns]
    moments_by_mask = {
        mask: moments
        for (mask,), moments in grouped_moments(df, values, [null_mask]).items()
    }
    # For each missingness pattern, the matrix that maps (zero-filled values, 1) to the current imputed values.
    transforms = {mask: np.eye(num_cols, num_cols + 1) for mask in moments_by_mask}
    for iteration in range(num_iterations + 1):
        for col_index in range(num_cols):
            observed_masks = [
                mask for mask in moments_by_mask if not mask >> col_index & 1
            ]
            train_moments = sum(
                (
                    moments_by_mask[m].mapped(
                        transforms[m][:, :-1], transforms[m][:, -1]
                    )
                    for m in observed_masks
                ),
                Moments.empty(num_cols),
            )
            fit = (
                train_moments.least_squares(col_index)
                if iteration
                else (train_moments.mean[col_index], np.zeros(num_cols - 1))
            )
            for mask in moments_by_mask.keys() - observed_masks if fit else ():
                transforms[mask][col_index] = fit[1] @ np.delete(
                    transforms[mask], col_index, axis=0
                )
                transforms[mask][col_index, -1] += fit[0]
    mask_index = (
        array_position(array_literal(list(transforms), "long"), null_mask).cast("int")
        - 1
    )
    imputed_cols = {}
    for col_index, name in enumerate(columns):
        weights = get(
            array_literal(
                [matrix[col_index].tolist() for matrix in transforms.values()],
                "array<double>",
            ),
            mask_index,
        )
        imputed_cols[name] = coalesce(
            col(name).cast("double"),
            sum_columns(weights[i] * v for i, v in enumerate([*values, 1.0])),
        )
    return df.withColumns({**imputed_cols, "imputed": sum_columns(null_flags)})


def impute_by_neighbors(
    df: DataFrame, key: str, column: str, features: Sequence[str], k: int = 5
) -> DataFrame:
    """Impute nulls in ``column`` with the mean of the ``k`` nearest neighbours, using rows with non-null ``features``."""
    features_df = df.filter(present(*features)).select(
        key, column, double_array(*features).alias("_vector")
    )
    predictions_df = knn_predict(
        features_df,
        features_df.filter(isnull(column)),
        key,
        "_vector",
        column,
        k,
        regression=True,
    )
    joined_df = df.join(
        predictions_df.select(key, col("predicted").alias("_fill")), key, "left"
    )
    return joined_df.withColumn(column, coalesce(column, "_fill")).select(*df.columns)
