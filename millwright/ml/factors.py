"""Low-rank matrix factorization of ratings using alternating least squares (ALS).

MLlib's ALS puts all ratings for an item in one block, so very popular items cause severe skew. Here, each half-step is a
join followed by an aggregation of the normal equations. Map-side partial aggregation means no single task has to process
all ratings for a user or item.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, zeroifnull

from millwright.functions.hashing import uniform
from millwright.functions.vectors import dot, rowwise
from millwright.runtime import make_loop_checkpointer


def _update_factors(
    ratings_df: DataFrame,
    id_col: str,
    fixed_factors_df: DataFrame,
    rank: int,
    reg_param: float,
) -> DataFrame:
    """Solve for each user's or item's bias (``offset``) and ``factors``, holding the other side fixed."""
    terms = ["1", *[f"factors[{i}]" for i in range(rank)], "(rest - offset)"]
    upper_indices = np.triu_indices(rank + 2)
    sums = expr(
        "array("
        + ", ".join(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices))
        + ")"
    )

    def solve(packed_sums: np.ndarray) -> np.ndarray:
        gram = np.zeros((len(packed_sums), rank + 2, rank + 2))
        gram[:, *upper_indices] = gram[:, *upper_indices[::-1]] = packed_sums
        return np.linalg.solve(
            gram[:, :-1, :-1] + reg_param * np.eye(rank + 1), gram[:, :-1, -1:]
        )[:, :, 0]

    equations_df = (
        ratings_df.join(fixed_factors_df, fixed_factors_df.columns[0])
        .groupBy(id_col)
        .agg(sums.alias("sums"))
    )
    solved_df = equations_df.withColumn("fit", rowwise(solve, "sums", "array<double>"))
    return solved_df.select(
        id_col, col("fit")[0].alias("offset"), F.slice("fit", 2, rank).alias("factors")
    )


def predict_ratings(
    train_df: DataFrame,
    df: DataFrame,
    user: str,
    item: str,
    rating: str,
    rank: int = 5,
    reg_param: float = 3.0,
    num_iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Add a ``predicted`` rating from the training mean, user and item biases, and ``rank`` latent factors.

    Training minimizes squared error with an L2 penalty of strength ``reg_param`` on all biases and factors. Cold-start
    users and items fall back to the training mean.
    """
    global_mean = lit(train_df.agg(avg(rating)).first()[0]).cast("double")
    ratings_df = train_df.select(user, item, (col(rating) - global_mean).alias("rest"))
    initial_factors = array(
        *[uniform(item, lit(i), seed=seed) - 0.5 for i in range(rank)]
    )
    checkpoint_users = make_loop_checkpointer()
    checkpoint_items = make_loop_checkpointer()
    item_factors_df = checkpoint_items(
        ratings_df.select(item)
        .distinct()
        .withColumns({"offset": lit(0.0), "factors": initial_factors})
    )
    for _ in range(max(num_iterations, 1)):
        user_factors_df = checkpoint_users(
            _update_factors(ratings_df, user, item_factors_df, rank, reg_param)
        )
        item_factors_df = checkpoint_items(
            _update_factors(ratings_df, item, user_factors_df, rank, reg_param)
        )
    predicted_residual = (
        col("_user_offset")
        + col("_item_offset")
        + dot("_user_factors", "_item_factors")
    )
    return (
        df.join(
            user_factors_df.toDF(user, "_user_offset", "_user_factors"), user, "left"
        )
        .join(item_factors_df.toDF(item, "_item_offset", "_item_factors"), item, "left")
        .select(
            *df.columns,
            (global_mean + zeroifnull(predicted_residual)).alias("predicted"),
        )
    )
