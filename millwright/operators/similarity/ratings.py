"""Collaborative filtering: item similarity and recommendations from a table with one rating per user and item.

Item pairs are generated only when they share a rater, and no user or item is capped. Scores are rounded to six
decimals, so that rankings do not depend on the order of summation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    stack,
    try_divide,
    var_pop,
    when,
)

from millwright.columns import desc
from millwright.operators.aggregates import group_aggregate
from millwright.operators.pairs import co_occurring_pairs, product_sums
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import group_transform, row_number
from millwright.runtime import checkpoint_to_parquet

DECIMALS = 6


def _symmetrize_pairs(pairs: DataFrame, id_column: str) -> DataFrame:
    a, b = col("_a"), col("_b")
    return pairs.select(
        stack(lit(2), a, b, b, a).alias(id_column, "other_id"), "*"
    ).drop("_a", "_b")


def item_similarity(
    ratings: DataFrame,
    user: str,
    item: str,
    rating: str,
    min_common: int = 1,
    k: int | None = None,
) -> DataFrame:
    """Return each item's neighbours: ``other_id``, ``similarity``, ``n_common`` raters and ``neighbor_rank`` up to ``k``.

    The similarity is the Pearson correlation, over the common raters, of ratings centred on each user's mean; it is 0
    where undefined. Ties in the ranking are broken by the largest id.
    """
    with_means = group_transform(ratings, user, _mean=avg(rating))
    deviations = checkpoint_to_parquet(
        with_means.select(user, item, (col(rating) - col("_mean")).alias("deviation"))
    )
    x, y = col("a.deviation"), col("b.deviation")
    has_variance = (F.max(x) - F.min(x) >= 1e-9) & (F.max(y) - F.min(y) >= 1e-9)
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    pairs = (
        co_occurring_pairs(deviations, user, item)
        .groupBy(col("a")[item].alias("_a"), col("b")[item].alias("_b"))
        .agg(
            when(has_variance, F.round(correlation, DECIMALS))
            .otherwise(0.0)
            .alias("similarity"),
            count("*").alias("n_common"),
        )
    )
    neighbors = _symmetrize_pairs(
        checkpoint_to_parquet(pairs.filter(col("n_common") >= min_common)), item
    )
    order = [desc("similarity"), desc("other_id")]
    if k is None:
        return row_number(neighbors, item, order, "neighbor_rank")
    return top_k_per_group(neighbors, item, order, k, "neighbor_rank")


def cosine_neighbors(
    ratings: DataFrame, entity: str, feature: str, rating: str, k: int
) -> DataFrame:
    """Return each entity's top ``k`` ``other_id``s by cosine ``similarity`` of ratings, keeping only positive scores."""
    with_norms = group_transform(
        ratings, entity, _length=sqrt(F.sum(col(rating) * col(rating)))
    )
    unit_vectors = checkpoint_to_parquet(
        with_norms.select(feature, entity, try_divide(rating, "_length").alias("value"))
    )
    cosines = product_sums(unit_vectors, feature, entity, "value")
    pairs = cosines.select("_a", "_b", F.round("total", DECIMALS).alias("similarity"))
    neighbors = _symmetrize_pairs(pairs.filter("similarity > 0"), entity)
    return top_k_per_group(neighbors, entity, [desc("similarity"), "other_id"], k).drop(
        "position"
    )


def recommend_neighbors(
    ratings: DataFrame,
    user: str,
    item: str,
    rating: str,
    neighbors: int = 20,
    k: int = 5,
    mode: str = "item",
) -> DataFrame:
    """Recommend each user's top ``k`` unrated items, with ``position`` and a similarity-weighted ``predicted`` rating.

    In ``item`` mode, a rating contributes to predictions for the rated item's neighbours. In ``user`` mode, it
    contributes to predictions for users who have the rater among their neighbours.
    """
    observed = ratings.select(user, item, rating)
    entity, feature = {"item": (item, user), "user": (user, item)}[mode]
    similarities = checkpoint_to_parquet(
        cosine_neighbors(observed, entity, feature, rating, neighbors)
    )
    if mode == "item":
        neighbor_ratings = observed.join(similarities, item).withColumn(
            item, col("other_id")
        )
    else:
        neighbor_ratings = observed.withColumnRenamed(user, "other_id").join(
            similarities, "other_id"
        )
    weighted_mean = F.sum(col("similarity") * col(rating)) / F.sum("similarity")
    predictions = group_aggregate(
        neighbor_ratings, [user, item], predicted=F.round(weighted_mean, DECIMALS)
    )
    return top_k_per_group(
        predictions.join(observed, [user, item], "left_anti"),
        user,
        [desc("predicted"), item],
        k,
    )
