"""User-based collaborative filtering without materializing all user pairs or all predictions.

Each user is a vector over all items, with 0 for unrated items. A prediction is the user's mean plus the cosine-weighted
average of all users' mean-centred ratings. With unit vectors U and ratings R, this requires (U U^T) R. Computing it as
U (U^T R) avoids pairing the raters of a popular item. A prediction increases with its entry in that product, and the
top entries of each row are found from bounds.

U^T R would generate every pair of a heavy rater's items. Heavy raters H are therefore multiplied in the original order,
which gives U (L^T R) + (U H^T) R, where L holds the remaining raters. This is still a single matrix product, of
``steps`` (from users to items or heavy raters) and ``links`` (from those intermediate nodes to target items).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from millwright.columns import desc
from millwright.operators.aggregates import group_aggregate
from millwright.operators.pairs import co_occurring_pairs, join_in_tiles
from millwright.operators.similarity.leading_products import (
    top_k_product_entries,
    product_entries,
)
from millwright.operators.similarity.ratings import DECIMALS
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import group_transform
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting


def _namespaced_key(namespace: str, key: str) -> Column:
    """Build the ``via`` join key between steps and links, prefixed so that item and user IDs cannot collide."""
    return concat(lit(f"{namespace} "), col(key).cast("string")).alias("via")


def _similarities(ratings_df: DataFrame, other_users_df: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` of each ``user`` to each ``other`` user in ``other_users_df``.

    Only pairs with co-rated items are returned. ``shared`` is the number of those items.
    """
    nonzero_df = ratings_df.filter("unit <> 0").select("user", "item", "unit")
    other_ratings_df = nonzero_df.join(other_users_df.distinct(), "user").toDF(
        "other", "item", "theirs"
    )
    co_ratings_df = (
        nonzero_df.join(other_ratings_df, "item").limit(0)
        if other_users_df.isEmpty()
        else join_in_tiles(nonzero_df, other_ratings_df, "item")
    )
    aggregates = {
        "similarity": F.sum(col("unit") * col("theirs")),
        "shared": count("*"),
    }
    return group_aggregate(co_ratings_df, ["user", "other"], **aggregates)


def _non_positive_pairs(ratings_df: DataFrame) -> DataFrame:
    """Return the (``user``, ``other``) pairs that have ``shared`` items but a zero or negative ``similarity``.

    This requires a negative rating, so pairs are generated only for users with one. Non-negative scales produce none.
    """
    negative_raters_df = ratings_df.filter("unit < 0").select("user")
    pairs_df = _similarities(ratings_df, negative_raters_df).withColumn(
        "similarity", F.round("similarity", 12)
    )
    symmetric_df = pairs_df.selectExpr(
        "stack(2, user, other, other, user) AS (user, other)", "similarity", "shared"
    )
    return checkpoint_to_parquet(
        symmetric_df.filter("similarity <= 0").dropDuplicates(["user", "other"])
    )


def _heavy_raters(ratings_df: DataFrame) -> DataFrame:
    """Return users above the ``heavyRaterItems`` threshold who would generate more item pairs than co-rater pairs."""
    candidate_ratings_df = ratings_df.filter(
        col("rated")
        > get_tuning_setting(ratings_df.sparkSession, "heavyRaterItems", 1024)
    )
    if candidate_ratings_df.isEmpty():
        return candidate_ratings_df.select("user").limit(0)
    costs_df = candidate_ratings_df.join(
        group_aggregate(ratings_df, "item", raters=count("*")), "item"
    )
    pairs_saved = F.sum(col("rated") - col("raters"))
    return checkpoint_to_parquet(
        group_aggregate(costs_df, "user", saved=pairs_saved)
        .filter("saved > 0")
        .select("user")
    )


def _transition_weights(ratings_df: DataFrame, heavy_raters_df: DataFrame) -> DataFrame:
    """Build the left matrix by concatenating U and U H^T horizontally.

    Each row holds the ``weight`` and number of ``paths`` from a ``user`` to an item or heavy rater (``via``).
    """
    item_steps_df = ratings_df.filter("unit <> 0").select(
        "user", _namespaced_key("item", "item"), "unit", lit(1).cast("long")
    )
    steps_df = item_steps_df.toDF("user", "via", "weight", "paths")
    if heavy_raters_df.isEmpty():
        return steps_df
    return checkpoint_to_parquet(
        steps_df.union(
            _similarities(ratings_df, heavy_raters_df).withColumn(
                "other", _namespaced_key("user", "other")
            )
        )
    )


def _links(ratings_df: DataFrame, heavy_raters_df: DataFrame) -> DataFrame:
    """Build the right matrix by concatenating L^T R and the heavy raters' rows of R vertically.

    Each row holds the ``weight`` and number of ``paths`` from a ``via`` key to a target item (``reached``).
    """
    light_ratings_df = ratings_df.join(heavy_raters_df, "user", "left_anti").select(
        "user", "item", "unit", "rating"
    )
    pairs_df = co_occurring_pairs(light_ratings_df, "user", "item").selectExpr(
        "stack(2, a, b, b, a) AS (a, b)"
    )
    self_pairs_df = light_ratings_df.select("item", "unit", "item", "rating")
    terms_df = (
        pairs_df.select("a.item", "a.unit", "b.item", "b.rating")
        .union(self_pairs_df)
        .toDF("item", "unit", "reached", "rating")
    )
    weight = F.sum(col("unit") * col("rating"))
    item_links_df = group_aggregate(
        terms_df.filter("unit <> 0"),
        ["item", "reached"],
        weight=weight,
        paths=count("*"),
    )
    rater_links_df = ratings_df.join(heavy_raters_df, "user").select(
        _namespaced_key("user", "user"), "item", "rating", lit(1)
    )
    return checkpoint_to_parquet(
        item_links_df.select(
            _namespaced_key("item", "item"), "reached", "weight", "paths"
        ).union(rater_links_df)
    )


def _user_stats(ratings_df: DataFrame, non_positive_pairs_df: DataFrame) -> DataFrame:
    """Compute each user's ``mean`` rating, ``weight`` and ``base``.

    ``weight`` is the sum of absolute similarities, and ``base`` is the similarity-weighted sum of all users' means.
    """
    item_totals_df = checkpoint_to_parquet(
        group_aggregate(
            ratings_df,
            "item",
            units=F.sum("unit"),
            means=F.sum(col("unit") * col("mean")),
        )
    )
    terms_df = ratings_df.join(item_totals_df, "item").selectExpr(
        "user", "mean", "unit * means AS base", "unit * units AS weight"
    )
    sign_corrected_df = terms_df.unionByName(
        non_positive_pairs_df.selectExpr("user", "-2 * similarity AS weight"),
        allowMissingColumns=True,
    )
    return checkpoint_to_parquet(
        group_aggregate(
            sign_corrected_df,
            "user",
            mean=F.max("mean"),
            base=F.sum("base"),
            weight=F.sum("weight"),
        )
    )


@dataclass(frozen=True)
class LikeMinded:
    """A fitted user-based collaborative filtering model. ``names`` holds the caller's user and item column names."""

    names: tuple[str, str]
    ratings: DataFrame
    steps: DataFrame
    links: DataFrame
    unlike: DataFrame
    users: DataFrame

    @classmethod
    def of(
        cls, ratings_df: DataFrame, user: str, item: str, rating: str
    ) -> "LikeMinded":
        """Fit the model on a DataFrame with one rating per user and item."""
        input_df = ratings_df.select(user, item, rating).toDF("user", "item", "rating")
        item_count = max(input_df.select("item").distinct().count(), 1)
        l2_norm = sqrt(F.sum(F.pow("rating", 2)))
        mean = F.sum("rating") / item_count
        with_stats_df = group_transform(
            input_df, "user", length=l2_norm, mean=mean, rated=count("*")
        )
        normalized_df = checkpoint_to_parquet(
            with_stats_df.withColumn(
                "unit", zeroifnull(try_divide("rating", "length"))
            ).drop("length")
        )
        non_positive_pairs_df = _non_positive_pairs(normalized_df)
        heavy_raters_df = _heavy_raters(normalized_df)
        return cls(
            (user, item),
            normalized_df,
            _transition_weights(normalized_df, heavy_raters_df),
            _links(normalized_df, heavy_raters_df),
            non_positive_pairs_df,
            _user_stats(normalized_df, non_positive_pairs_df),
        )

    def fitted(self) -> DataFrame:
        """Return each observed ``rating`` with its ``predicted`` value. Users with only zero ratings are omitted."""
        scores_df = product_entries(
            *self._factors("weight"), self.ratings.select("user", "item")
        )
        fitted_df = self._predicted(scores_df).join(
            self.ratings.select("user", "item", "rating"), ["user", "item"]
        )
        return fitted_df.toDF(*self.names, "predicted", "rating")

    def recommend(self, k: int) -> DataFrame:
        """Return each user's top ``k`` unrated items, with their rank in ``position``.

        Only items rated by a user with non-zero similarity are eligible. Ties in the rounded ``predicted`` value are
        broken by ascending item.
        """
        excluded_df = checkpoint_to_parquet(
            self.ratings.select("user", "item").union(self._rated_only_by_strangers())
        )
        rounding_tolerance_df = self.users.select(
            "user", col("weight") * 2 / 10**DECIMALS
        )
        scores_df = top_k_product_entries(
            *self._factors("weight"), k, excluded_df, rounding_tolerance_df
        )
        top_k_df = top_k_per_group(
            self._predicted(scores_df), "user", [desc("predicted"), "item"], k
        )
        return top_k_df.toDF(*self.names, "predicted", "position")

    def _factors(self, value: str) -> tuple[DataFrame, DataFrame]:
        return self.steps.select("user", "via", value), self.links.select(
            "via", "reached", value
        )

    def _predicted(self, scores_df: DataFrame) -> DataFrame:
        predicted = F.round(expr("mean + (votes - base) / weight"), DECIMALS).alias(
            "predicted"
        )
        return (
            scores_df.toDF("user", "item", "votes")
            .join(self.users, "user")
            .select("user", "item", predicted)
        )

    def _rated_only_by_strangers(self) -> DataFrame:
        """Return the user-item pairs connected only through users whose similarity terms sum to zero."""
        zero_similarity_df = self.unlike.filter("similarity = 0")
        if zero_similarity_df.isEmpty():
            return self.ratings.select("user", "item").limit(0)
        other_items_df = join_in_tiles(
            zero_similarity_df,
            self.ratings.selectExpr("user AS other", "item"),
            "other",
        )
        cancelled_paths_df = checkpoint_to_parquet(
            group_aggregate(other_items_df, ["user", "item"], paths=F.sum("shared"))
        )
        return cancelled_paths_df.intersect(
            product_entries(*self._factors("paths"), cancelled_paths_df.drop("paths"))
        ).drop("paths")
