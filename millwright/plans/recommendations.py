"""Collaborative filtering on review scores: item similarity, user similarity and recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from millwright.functions.conditional import present
from millwright.functions.numbers import clip
from millwright.ml import factors
from millwright.ml.splits import random_split
from millwright.operators.aggregates import group_having
from millwright.operators.cleaning import deduplicate
from millwright.operators.joins import join_semi
from millwright.operators.similarity import members, ratings
from millwright.operators.similarity.like_minded import LikeMinded
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.stored import JobOutput
from millwright.sources.tables import read_table

USER = "user_id"
PRODUCT = "product_id"


def load_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest score per user and product as ``rating``, ignoring null users and scores."""
    scored_reviews = read_table(spark, data_dir, "reviews").filter(
        present(USER, "score")
    )
    latest = deduplicate(
        scored_reviews, [USER, PRODUCT], ["review_time", "review_id"], keep="last"
    )
    return checkpoint_to_parquet(
        latest.select(USER, PRODUCT, col("score").alias("rating"))
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's neighbors by the Pearson correlation of user-mean-centered ratings from common raters."""
    neighbors = ratings.item_similarity(
        load_latest_ratings(spark, data_dir), USER, PRODUCT, "rating"
    )
    return neighbors.withColumn("neighbor_rank", col("neighbor_rank").cast("int"))


def similar_members(
    spark: SparkSession, data_dir: str, active_above: int = 5, popular_above: int = 100
) -> DataFrame:
    """Find the five most similar users for each active user, based on the popular products they reviewed."""
    memberships = checkpoint_to_parquet(
        read_table(spark, data_dir, "reviews", USER, PRODUCT)
        .filter(present(USER))
        .distinct()
    )
    active_users = group_having(
        memberships, USER, col("qty") > active_above, qty=count("*")
    )
    popular_products = checkpoint_to_parquet(
        group_having(memberships, PRODUCT, col("qty") > popular_above, qty=count("*"))
    )
    filtered_memberships = join_semi(
        join_semi(memberships, popular_products, PRODUCT), active_users, USER
    )
    return members.similar_members(
        filtered_memberships, USER, PRODUCT, 5, group_count=popular_products.count()
    )


def recommend_neighbors(
    spark: SparkSession, data_dir: str, neighbors: int = 20, top: int = 5
) -> DataFrame:
    """Recommend unrated products to each user with item-based collaborative filtering."""
    recommendations = ratings.recommend_neighbors(
        load_latest_ratings(spark, data_dir), USER, PRODUCT, "rating", neighbors, top
    )
    return recommendations.select(USER, "position", PRODUCT, "predicted")


def recommend_factors(spark: SparkSession, data_dir: str, rank: int = 5) -> DataFrame:
    """Train a matrix factorization model on 80% of the ratings and predict both the training and held-out sets."""
    split_ratings = load_latest_ratings(spark, data_dir).withColumn(
        "split", random_split([USER, PRODUCT], 0.2)
    )
    predictions = factors.predict_ratings(
        split_ratings.filter("split = 'train'"),
        split_ratings,
        USER,
        PRODUCT,
        "rating",
        rank,
    )
    return predictions.withColumn("predicted", clip("predicted", 1.0, 5.0))


def recommend_by_users(
    spark: SparkSession, data_dir: str, top: int = 5, output: str | None = None
) -> DataFrame:
    """Recommend unrated products to each user with user-based collaborative filtering over all similar users.

    Also publish ``fit_report``, containing the model's root mean squared error (RMSE) on the known ratings.
    """
    model = LikeMinded.of(load_latest_ratings(spark, data_dir), USER, PRODUCT, "rating")
    fit_metrics = model.fitted().selectExpr(
        "count(rating) AS ratings", "sqrt(avg(pow(predicted - rating, 2))) AS rmse"
    )
    JobOutput(spark, output).publish("fit_report", fit_metrics)
    return model.recommend(top).select(USER, "position", PRODUCT, "predicted")
