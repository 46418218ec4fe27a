"""Tests for hash-based approximate nearest neighbor search, against a brute-force all-pairs comparison."""

import numpy as np
import pytest
from pytest import approx

from millwright.operators.similarity import projections
from millwright.operators.similarity.neighbors import vector_similarity
from millwright.operators.similarity.projections import approximate_neighbors
from tests.brute_force import distances
from tests.support import assert_same_rows


@pytest.fixture
def points(frame, settings):
    settings(
        {"spark.millwright.hashBucketRows": 64, "spark.millwright.minBlockRows": 500}
    )
    return lambda matrix: frame(
        "id long, v array<double>", enumerate(np.asarray(matrix, float).tolist())
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidates compared per query in each search round."""
    candidate_counts = []
    original_in_buckets = projections._Search.in_buckets

    def spy_in_buckets(search, tables, bucket_size):
        candidate_counts.append(len(tables) * bucket_size)
        return original_in_buckets(search, tables, bucket_size)

    monkeypatch.setattr(projections._Search, "in_buckets", spy_in_buckets)
    return candidate_counts


def recall_at_k(
    neighbors_df, queries: np.ndarray, candidates: np.ndarray, k: int
) -> float:
    pdf = neighbors_df.toPandas().sort_values(["id", "position"])
    exact_distances = distances(queries, candidates)
    assert len(pdf.drop_duplicates(["id", "neighbor"])) == k * len(queries) == len(pdf)
    assert pdf.distance.to_numpy() == approx(
        exact_distances[pdf.id, pdf.neighbor], rel=1e-6, abs=1e-6
    )
    assert (np.diff(pdf.distance.to_numpy().reshape(-1, k)) >= 0).all()
    return (
        exact_distances[pdf.id, pdf.neighbor]
        <= np.sort(exact_distances)[pdf.id, k - 1] + 1e-9
    ).mean()


def test_reaches_target_recall_on_skewed_data_with_few_comparisons(points, compared):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(9000, 3))
        * rng.choice([0.01, 1, 100], (9000, 1))
        @ rng.normal(size=(3, 8))
    )
    vectors[::3] = vectors[1]
    queries = np.vstack([vectors[:900], np.full(8, 1e6)])
    candidates = vectors[900:]
    neighbors_df = approximate_neighbors(
        points(queries), points(candidates), "id", "v", 5, False, sample_size=300
    )
    assert (
        recall_at_k(neighbors_df, queries, candidates, 5) >= 0.9
        and sum(compared) < len(candidates) / 10
    )


def test_adds_hash_tables_until_target_recall_on_random_vectors(points, compared):
    queries, candidates = np.split(
        np.random.default_rng(1).normal(size=(1300, 24)), [300]
    )
    neighbors_df = approximate_neighbors(
        points(queries), points(candidates), "id", "v", 3, False, sample_size=200
    )
    assert (
        recall_at_k(neighbors_df, queries, candidates, 3) >= 0.9 and len(compared) > 1
    )


def test_similarity_self_join_is_independent_of_partitioning(points):
    points_df = points(np.random.default_rng(2).integers(1, 9, (600, 3)))
    first, second = (
        sorted(
            vector_similarity(
                input_df, "id", "v", 2, search=approximate_neighbors
            ).collect()
        )
        for input_df in (points_df, points_df.repartition(5))
    )
    assert (
        first == second
        and len(first) == 1200
        and all(row.id != row.neighbor for row in first)
    )


@pytest.mark.parametrize(
    "queries, candidates, expected",
    [
        ([], [[1]], []),
        ([[1]], [], []),
        ([[5]], [[1], [1]], [(0, 0, 4.0, 1), (0, 1, 4.0, 2)]),
    ],
)
def test_handles_fewer_than_k_candidates(points, queries, candidates, expected):
    assert_same_rows(
        approximate_neighbors(points(queries), points(candidates), "id", "v", 5, False),
        expected,
    )


def test_single_row_is_not_its_own_neighbor(points):
    assert approximate_neighbors(points([[1]]), points([[1]]), "id", "v", 5).isEmpty()
