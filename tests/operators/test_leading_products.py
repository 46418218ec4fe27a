"""Tests for tiled and pruned sparse matrix products and the recommendations built on them, against dense NumPy."""

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id
from pytest import approx

from millwright.operators.pairs import join_in_tiles
from millwright.operators.similarity import leading_products as pruning
from millwright.operators.similarity.like_minded import LikeMinded
from millwright.operators.similarity.matrices import matrix_multiply
from tests.support import assert_same_rows


@pytest.fixture
def sparse(frame, settings):
    """Return a dense-to-sparse matrix converter. Tiles are small so that a full row or column spans several."""
    settings({"spark.millwright.pairTileSize": 16, "spark.millwright.minBlockRows": 64})
    return lambda dense: frame(
        "i long, j long, value double",
        [(*idx, dense[*idx]) for idx in np.argwhere(dense)],
    )


def make_skewed_ratings(
    scale: list[int], num_users: int = 120, num_items: int = 150
) -> np.ndarray:
    """Generate a ratings matrix where every user rates the first item and the first user rates most items."""
    rng = np.random.default_rng(1)
    is_rated = rng.random((num_users, num_items)) < np.arange(1, num_items + 1) ** -0.9
    is_rated[0, : num_items - 20] = True
    return (is_rated * rng.choice(scale, is_rated.shape).astype(float))[
        :, is_rated.any(0)
    ]


def test_tiling_distributes_hot_inner_index_across_partitions(spark, sparse):
    dense = make_skewed_ratings([1, 2, 3])
    assert_same_rows(
        matrix_multiply(sparse(dense), sparse(dense.T)), sparse(dense @ dense.T)
    )
    left_df, right_df = (
        spark.range(200).selectExpr("id DIV 1000 AS hot", f"id AS {name}")
        for name in "ab"
    )
    partition_sizes = [
        row[1]
        for row in join_in_tiles(left_df, right_df, "hot")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


@pytest.mark.parametrize("scale", [[1, 2, 3, 4, 5], [-2, -1, 1, 3]])
def test_top_k_entries_are_exact_and_most_others_are_pruned(
    spark, sparse, monkeypatch, scale
):
    computed_dfs = []
    original_fn = pruning._seen_entries
    monkeypatch.setattr(
        pruning,
        "_seen_entries",
        lambda *dfs: computed_dfs.append(original_fn(*dfs)) or computed_dfs[-1],
    )
    left = make_skewed_ratings(scale)
    right = left.T @ left
    margins_df = spark.range(len(left)).withColumn("margin", lit(1e-6))
    actual = pruning.top_k_product_entries(
        sparse(left), sparse(right), 2, sparse(left).drop("value"), margins_df
    ).collect()
    product = np.where(
        ((left != 0) @ (right != 0)) & (left == 0), left @ right, -np.inf
    )
    assert all(value == product[i, j] for i, j, value in actual)
    assert {(i, j) for i, j, _ in actual} >= set(
        map(tuple, np.argwhere(product >= np.sort(product)[:, [-2]]))
    )
    assert len(computed_dfs) > 1
    if min(scale) > 0:
        assert (
            sum(entries_df.count() for entries_df in computed_dfs)
            < 0.3 * np.isfinite(product).sum()
        )


def test_dense_rows_use_full_multiplication_and_sparse_rows_use_lookups(sparse):
    left = make_skewed_ratings([1, 2, 3])
    right = np.eye(left.shape[1]) + np.eye(left.shape[1], k=1)
    left_df = sparse(left)
    right_df = sparse(right)
    indices_df = sparse(left).drop("value")
    dense_rows_df = pruning._rows_to_multiply_fully(
        left_df.toDF("i", "inner", "factor"),
        right_df.toDF("inner", "j", "value"),
        indices_df,
    )
    assert_same_rows(dense_rows_df, [(0,)])
    assert_same_rows(
        pruning.product_entries(left_df, right_df, indices_df),
        sparse((left @ right) * (left != 0)),
    )


def test_heavy_rater_does_not_generate_item_pairs(spark):
    heavy_rater_df = spark.range(3000).selectExpr("-1L AS user", "id AS item")
    light_raters_df = spark.range(6000).selectExpr(
        "id DIV 2 AS user", "id % 3000 AS item"
    )
    ratings_df = heavy_rater_df.union(light_raters_df).withColumn(
        "rating", expr("1D + pmod(user + item, 5)")
    )
    model = LikeMinded.of(ratings_df, "user", "item", "rating")
    # Each item links to itself and one co-rated item, and the heavy rater links to every item.
    assert model.links.count() == 2 * 3000 + 3000
    assert model.fitted().count() == 9000


@pytest.mark.parametrize(
    "scale, heavy_items",
    [
        ([5], 1024),
        ([1, 2, 3, 4, 5], 1024),
        ([-1, 1], 1024),
        ([1, 2, 3, 4, 5], 20),
        ([-1, 1], 20),
    ],
)
def test_recommendations_match_dense_predictions_with_hot_keys_and_ties(
    sparse, settings, scale, heavy_items
):
    settings({"spark.millwright.heavyRaterItems": heavy_items})
    ratings = make_skewed_ratings(scale)
    unit_vectors = ratings / np.linalg.norm(ratings, axis=1, keepdims=True)
    means = ratings.mean(1, keepdims=True)
    similarity = (unit_vectors @ unit_vectors.T).round(12)
    predicted = (
        means + similarity @ (ratings - means) / abs(similarity).sum(1, keepdims=True)
    ).round(6)
    is_candidate = ((similarity != 0) @ (ratings != 0)) & (ratings == 0)
    expected = [
        (user, item, row[item], rank)
        for user, row in enumerate(predicted)
        for rank, item in enumerate(
            sorted(np.flatnonzero(is_candidate[user]), key=lambda item: -row[item])[:3],
            1,
        )
    ]
    model = LikeMinded.of(sparse(ratings), "i", "j", "value")
    assert_same_rows(model.recommend(3), expected)
    assert [row.predicted for row in sorted(model.fitted().collect())] == approx(
        predicted[ratings != 0], abs=2e-6
    )
