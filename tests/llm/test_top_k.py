"""Tests for norm-bucketed top-k inner product search, validated against brute force."""

import math

import numpy as np
import pytest

from millwright.llm import queries, queries_sql
from millwright.llm.top_k import BucketSearch, quantize, top_inner_products
from tests.llm import brute_force
from tests.support import assert_same_rows, connect_duckdb


def make_skewed_vectors(count: int, dim: int, skew: float) -> np.ndarray:
    rng = np.random.default_rng(dim)
    directions = rng.normal(size=(count, dim))
    scales = 100 * rng.lognormal(0, skew, count) / np.linalg.norm(directions, axis=1)
    return (directions * scales[:, None]).astype(np.int64)


@pytest.mark.parametrize(
    ("size", "skew", "choice"),
    [(1, 0.5, "skip"), (3, 0.01, "coordinates"), (8, 1.0, "skip"), (40, 0.1, "length")],
)
def test_each_pruning_strategy_returns_exact_top_k(size, skew, choice):
    vectors = make_skewed_vectors(9000, size, skew)
    ids = np.random.default_rng(0).permutation(9000)
    vectors[::3], vectors[1] = vectors[0], 0
    search = BucketSearch(vectors[:60], np.full(60, -np.inf), 5).run(vectors, ids)
    expected_ids = [
        ids[np.lexsort((ids, -scores))[:5]] for scores in vectors[:60] @ vectors.T
    ]
    assert search.ids.tolist() == np.ravel(expected_ids).tolist()
    assert search.choices[choice] > 0


def test_search_matches_brute_force_across_bands_and_tiles(cluttered, settings):
    settings({"spark.millwright.vectorsPerTile": 200})
    rows = list(enumerate((make_skewed_vectors(3000, 4, 1.5) / 8).tolist()))
    df = cluttered("vec_id long, embedding array<double>", rows)
    result_df = top_inner_products(df.filter("vec_id < 25"), df)
    assert_same_rows(result_df, brute_force.top_k_inner_products(rows[:25], rows, 10))


def test_search_handles_edge_case_vectors_and_empty_inputs(cluttered):
    large = 2**30 + 1
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (3, [0, 0]),
        (4, []),
        (5, [-3]),
        (6, [2, 1, 9]),
        (7, [large, 1]),
        (8, [large, 2]),
    ]
    invalid_rows = [
        (9, None),
        (10, [1, None]),
        (None, [5, 5]),
        (1, [1, 2]),
        (2, [7, 7]),
    ]
    df = cluttered("vec_id long, embedding array<long>", valid_rows + invalid_rows)
    assert_same_rows(
        top_inner_products(df, df),
        brute_force.top_k_inner_products(valid_rows, valid_rows, 10),
    )
    assert top_inner_products(df, df.limit(0)).isEmpty()
    assert top_inner_products(df.limit(0), df).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [([0.5, -0.0001],), ([math.nan],), ([1.0, -math.inf],), ([None],), (None,)]
    quantized_df = spark.createDataFrame(rows, "v array<float>").select(
        quantize("v", 1024)
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [512, -1],
        None,
        None,
        None,
        None,
    ]


def test_nearest_by_inner_product_matches_brute_force_and_sql(spark, corpus_dir):
    db = connect_duckdb(corpus_dir)
    actual = queries.nearest_by_inner_product(spark, corpus_dir).collect()
    assert_same_rows(actual, db.sql(queries_sql.NEAREST_BY_INNER_PRODUCT))
    embeddings = db.sql("SELECT vec_id, embedding FROM embeddings").fetchall()
    vectors = [
        (key, [math.floor(1024 * x) for x in vector]) for key, vector in embeddings
    ]
    assert_same_rows(
        actual,
        brute_force.top_k_inner_products(
            [row for row in vectors if row[0] % 100 == 0], vectors, 10
        ),
    )
