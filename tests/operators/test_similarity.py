"""Test neighbours, graphs, matrices and density clustering against brute force, with sizes that exercise tiling."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least
from pytest import approx

from millwright.functions.text import tokenize
from millwright.ml.clustering import hierarchical_clusters
from millwright.ml.dbscan import dbscan
from millwright.ml.mean_shift import group_compactness, mean_shift
from millwright.operators.pairs import co_occurring_pairs, product_sums
from millwright.operators.similarity import matrices, neighbors
from millwright.operators.similarity.graphs import connected_components
from millwright.operators.similarity.members import similar_members
from millwright.operators.similarity.neighbors import (
    nearest_neighbors,
    vector_similarity,
)
from millwright.operators.similarity.ratings import recommend_neighbors
from millwright.operators.similarity.texts import similar_texts
from millwright.operators.text.weights import tfidf
from tests.brute_force import distances, mean_shift_labels
from tests.support import assert_same_rows


def _label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(10):
        reachable = reachable.astype(float) @ reachable > 0
    return reachable.argmax(1)


def test_co_occurring_pairs_emits_each_pair_once_for_hot_key(frame, settings):
    settings({"spark.millwright.pairTileSize": 4})
    members = {"hot": range(23), "small": range(3), "lone": [1]}
    pairs = co_occurring_pairs(
        frame(
            "k string, i int", [(k, i) for k, items in members.items() for i in items]
        ),
        "k",
        "i",
    )
    assert_same_rows(
        pairs.select("k", "a.i", "b.i"),
        [(k, *pair) for k, items in members.items() for pair in combinations(items, 2)],
    )


@pytest.mark.parametrize("tile_size", [1, 6, 100])
def test_product_sums_combines_large_and_small_key_groups(frame, settings, tile_size):
    settings({"spark.millwright.pairTileSize": tile_size})
    rng = np.random.default_rng(5)
    values = rng.integers(1, 6, (40, 30)) * (rng.random((40, 30)) < 0.12)
    values[0, :25], values[1, 10:], values[:, 3] = 2, 3, 4
    entries = frame(
        "k int, i string, v int",
        [(k, f"{i:02}", v) for (k, i), v in np.ndenumerate(values) if v],
    )
    result = product_sums(entries, "k", "i", "v").select(
        least("_a", "_b"), greatest("_a", "_b"), "total"
    )
    totals = np.ndenumerate(np.triu(values.T @ values, 1))
    assert_same_rows(
        result,
        [(f"{a:02}", f"{b:02}", float(total)) for (a, b), total in totals if total],
    )


@pytest.mark.parametrize("precision", [np.float32, np.float64])
def test_packed_vectors_preserve_precision(frame, settings, precision):
    settings({"spark.millwright.neighborCellRows": 400})
    points = (
        (1_000 + np.random.default_rng(3).normal(size=(1_000, 16)) / 100)
        .astype(precision)
        .astype(float)
    )
    dists = distances(points, points) + np.diag([np.inf] * len(points))
    df = frame("id long, v array<double>", enumerate(points.tolist())).coalesce(1)
    result = nearest_neighbors(df, df, "id", "v", 1).toPandas().sort_values("id")
    assert result.neighbor.tolist() == dists.argmin(1).tolist()
    assert result.distance.to_numpy() == approx(dists.min(1), rel=1e-12)


@pytest.mark.parametrize("dimensions", [2, 12])
def test_nearest_neighbors_are_exact_with_ties_and_duplicate_points(
    frame, settings, dimensions
):
    settings({"spark.millwright.neighborCellRows": 8})
    points = np.random.default_rng(1).integers(0, 12, (240, dimensions)) + 1e6
    points[::3], points[1] = points[0], 0
    dists = distances(points, points) + np.diag([np.inf] * len(points))
    expected = [
        (i, j, row[j], rank)
        for i, row in enumerate(dists)
        for rank, j in enumerate(np.argsort(row, kind="stable")[:4], start=1)
    ]
    df = frame("id long, v array<double>", enumerate(points.tolist()))
    assert_same_rows(nearest_neighbors(df, df, "id", "v", 4), expected)


def _max_shuffled_rows(df) -> int:
    """Execute ``df`` and return the maximum number of packed rows written by any shuffle in its final plan."""
    df.collect()
    row_counts = [0]
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "Exchange" and "matrix" in node.schema().fieldNames():
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            nodes.append(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return max(row_counts)


def test_unprunable_queries_are_not_replicated_to_every_cell(frame, settings):
    settings({"spark.millwright.neighborCellRows": 30})
    points = np.random.default_rng(2).normal(size=(600, 64))
    df = frame("id long, v array<double>", enumerate(points.tolist())).coalesce(1)
    result = nearest_neighbors(df, df, "id", "v", 3)
    assert 0 < _max_shuffled_rows(result) < 100
    dists = distances(points, points) + np.diag([np.inf] * len(points))
    expected = [
        (i, j, row[j], n)
        for i, row in enumerate(dists)
        for n, j in enumerate(row.argsort()[:3], start=1)
    ]
    assert_same_rows(result, expected)


def test_square_tiles_emit_each_pair_once_with_duplicate_and_null_ids(
    frame, settings, monkeypatch
):
    settings({"spark.millwright.neighborCellRows": 10})
    monkeypatch.setattr(neighbors, "_MIN_TILE_ROWS", 64)
    points = np.random.default_rng(4).normal(size=(200, 32))
    ids = [*range(198), 7, None]
    points[198] = points[7]
    df = frame("id long, v array<double>", zip(ids, points.tolist()))
    pairs = [
        (a, dist, b)
        for a, row in zip(ids, distances(points, points[:-1]))
        for b, dist in zip(ids, row)
    ]
    nearest = {
        query_id: sorted((dist, b) for a, dist, b in pairs if a == query_id)[:4]
        for query_id in set(ids)
    }
    expected = [
        (a, b, dist, rank)
        for a, top_k in nearest.items()
        for rank, (dist, b) in enumerate(top_k, start=1)
    ]
    assert_same_rows(
        nearest_neighbors(df, df.where("id >= 0"), "id", "v", 4, exclude_self=False),
        expected,
    )


@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-25, 0), (1e25, 0), (1e-4, 1e4)])
def test_candidate_batches_include_points_on_radius_boundary_at_any_scale(
    scale, offset
):
    points = np.random.default_rng(6).normal(size=(3_064, 24)) * scale + offset
    queries = points[:64]
    candidates = np.vstack([np.zeros(24), points[64:]])
    dists = distances(queries, candidates)
    candidate_mask = np.zeros(dists.shape, bool)
    for query_idx, candidate_idx in neighbors._iter_candidate_batches(
        queries, dists.min(1), candidates
    ):
        candidate_mask[np.ix_(query_idx, candidate_idx)] = True
    assert candidate_mask[np.arange(64), dists.argmin(1)].all()
    assert scale != 1 or candidate_mask.mean() < 0.02


def test_cosine_similarity_ignores_magnitude_and_zero_vectors(frame):
    df = frame(
        "id string, v array<double>",
        [("a", [1.0, 0.0]), ("b", [30.0, 40.0]), ("c", [0.0, 2.0]), ("z", [0.0, 0.0])],
    )
    assert_same_rows(
        vector_similarity(df, "id", "v", 1),
        [("a", 1, "b", 0.6), ("b", 1, "c", 0.8), ("c", 1, "b", 0.8)],
    )


def test_similar_texts_handles_many_duplicates(frame):
    texts = ["brake noise"] * 40 + ["brake noise again", "unrelated words", None]
    result = similar_texts(
        tfidf(frame("id long, t string", enumerate(texts)), "id", tokenize("t")),
        "id",
        3,
        block_rows=16,
    ).toPandas()
    assert (
        result.id.value_counts().to_dict() == dict.fromkeys(range(41), 3)
        and (result.id != result.neighbor).all()
    )
    assert (
        np.allclose(result.cosine[result.id < 40], 1)
        and result.cosine[result.id == 40].between(0.1, 0.9).all()
    )


def test_similar_members_are_exact_for_large_groups(frame, settings):
    settings({"spark.millwright.crowdedSetMembers": 4})
    membership = np.random.default_rng(2).random((300, 9)) < [
        0.9,
        0.8,
        0.7,
        0.6,
        0.3,
        0.2,
        0.1,
        0.05,
        0.02,
    ]
    membership[0], valid_ids = True, np.flatnonzero(membership[1:].any(1)) + 1
    phi = np.corrcoef(membership[valid_ids]).round(6)
    overlap = membership[valid_ids] @ membership[valid_ids].T.astype(int)
    expected = []
    for i, member in enumerate(valid_ids):
        top_k = sorted(
            (j for j in np.flatnonzero(overlap[i]) if j != i),
            key=lambda j, i=i: -phi[i, j],
        )[:3]
        expected += [
            (member, rank, valid_ids[j], overlap[i, j], phi[i, j])
            for rank, j in enumerate(top_k, start=1)
        ]
    assert_same_rows(
        similar_members(frame("m long, g long", np.argwhere(membership)), "m", "g", 3),
        expected,
    )


def test_recommendations_from_similar_users(frame):
    ratings = frame(
        "u int, i string, r double",
        [(1, "tea", 5.0), (2, "tea", 4.0), (2, "jam", 3.0), (3, "oil", 1.0)],
    )
    assert_same_rows(
        recommend_neighbors(ratings, "u", "i", "r", mode="user"), [(1, "jam", 3.0, 1)]
    )


def test_connected_components_by_contraction(frame, settings):
    settings({"spark.millwright.smallGraphEdges": 10})
    rng = np.random.default_rng(4)
    chain = rng.permutation(100)
    edges = [
        *zip(chain, chain[1:]),
        *[(140, leaf) for leaf in range(100, 140)],
        *rng.integers(141, 200, (30, 2)),
    ]
    adjacency = np.zeros((200, 200), bool)
    for a, b in edges:
        adjacency[a, b] = adjacency[b, a] = a != b
    expected = [
        (node, root)
        for node, root in enumerate(_label_connected_components(adjacency))
        if adjacency[node].any()
    ]
    assert_same_rows(connected_components(frame("a long, b long", edges)), expected)


@pytest.mark.parametrize(("dimensions", "extent"), [(2, 150), (3, 55)])
def test_dbscan_matches_brute_force(frame, dimensions, extent):
    rng = np.random.default_rng(6)
    centres = rng.integers(-extent // 2, extent // 2, (60, dimensions))
    points = np.vstack(
        [
            centres[rng.integers(0, 35, 600)] + rng.integers(-4, 5, (600, dimensions)),
            centres,
            centres[[0] * 200],
        ]
    )
    within_eps = distances(points, points) <= 10
    is_core = within_eps.sum(1) >= 5
    labels = _label_connected_components(within_eps & np.outer(is_core, is_core))
    expected = [
        (
            (i, "core" if is_core[i] else "border", labels[row & is_core].min())
            if (row & is_core).any()
            else (i, "noise", None)
        )
        for i, row in enumerate(within_eps)
    ]
    axes = ["x", "y", "z"][:dimensions]
    df = frame(
        ", ".join(f"{name} long" for name in ["id", *axes]),
        [(i, *point) for i, point in enumerate(points)],
    )
    assert_same_rows(dbscan(df, "id", axes, 10, 5), expected)


@pytest.mark.parametrize("task_points", [1_000, 20])
def test_mean_shift_is_independent_of_task_count(frame, settings, task_points):
    settings({"spark.millwright.meanShiftTaskPoints": task_points})
    rng = np.random.default_rng(8)
    points = (rng.normal(0, 1.6, (60, 2)) + rng.choice([0, 12], (60, 1))).round(1)
    clustered = mean_shift(
        frame(
            "g int, x double, y double, qty long", [(1, *point, 1) for point in points]
        ),
        "g",
        5.0,
    )
    assert_same_rows(
        clustered.select("x", "y", "cluster"),
        zip(*points.T, mean_shift_labels(points, 5)),
    )


def test_mean_shift_with_large_group_split_across_tasks(frame):
    labels = np.arange(9_000) % 3
    x, y = (
        np.random.default_rng(8).uniform(0, 4, (len(labels), 2)) + 20 * labels[:, None]
    ).T
    points = frame(
        "g int, x double, y double, qty long",
        [(1, *point) for point in zip(x.round(), y, 3 - labels)],
    )
    assert dict(mean_shift(points, "g", 5.0).select("y", "cluster").collect()) == dict(
        zip(y, labels)
    )


def test_compactness_of_tight_identical_scattered_and_small_groups(frame):
    x_by_group = {
        "tight": [0, 1] * 15 + [50],
        "identical": [3] * 25,
        "scattered": [0, 50] * 30,
        "small": [0] * 24,
    }
    df = frame(
        "g string, x int, y int",
        [(name, x, 0) for name, values in x_by_group.items() for x in values],
    )
    assert_same_rows(
        group_compactness(df, "g", "x", "y", 5.0),
        [("tight", 31, 10.0), ("identical", 25, None), ("scattered", 60, 0.0)],
    )


def test_hierarchical_clusters_separates_rare_outliers(frame):
    labels = np.repeat([0, 1, 2], [1_500, 1_500, 3])
    points = np.array([[0, 0], [10, 0], [0, 90]])[labels] + np.random.default_rng(
        9
    ).normal(size=(len(labels), 2))
    clustered = hierarchical_clusters(
        frame("kind long, v array<double>", zip(labels, points.tolist())), "v", [3]
    )
    result = clustered.select("kind", "cluster_3").distinct().toPandas()
    assert len(result) == 3 and result.cluster_3.nunique() == 3


def test_truncated_svd_when_columns_exceed_in_memory_limit(frame, settings):
    settings(
        {
            "spark.millwright.svdColumnsInMemory": 10,
            "spark.millwright.fetchedPartialValues": 100,
        }
    )
    rng = np.random.default_rng(3)
    a = rng.random((80, 40)) * (rng.random((80, 40)) < 0.3) * 0.9 ** np.arange(40)
    result = matrices.truncated_svd(
        frame(
            "i long, j long, v double", [(*idx, v) for idx, v in np.ndenumerate(a) if v]
        ),
        2,
    ).toPandas()
    _, singular_values, vt = np.linalg.svd(a)
    assert sorted(set(result.singular_value), reverse=True) == approx(
        singular_values[:2], rel=1e-3
    )
    assert np.abs(
        result.pivot(index="component", columns="j", values="loading").to_numpy()
    ) == approx(np.abs(vt[:2]), abs=0.01)


def test_matrix_reductions_and_products(frame):
    a = np.arange(24.0).reshape(6, 4)
    row_vectors = frame("i int, v array<double>", enumerate(a.tolist()))
    entries = frame(
        "i long, j long, v double", [(*idx, v) for idx, v in np.ndenumerate(a)]
    )
    assert_same_rows(matrices.column_reduce(row_vectors, "v"), [(a.mean(0),)])
    assert_same_rows(
        matrices.block_reduce(row_vectors, "i", "v", 3, 2),
        enumerate(a.reshape(2, 3, 2, 2).sum((1, 3))),
    )
    assert_same_rows(
        matrices.matrix_multiply(entries.select("j", "i", "v"), entries),
        [(*idx, v) for idx, v in np.ndenumerate(a.T @ a)],
    )
    singular_values = (
        matrices.truncated_svd(entries, 3)
        .groupBy("component")
        .agg(F.max("singular_value"))
        .collect()
    )
    assert [value for _, value in sorted(singular_values)] == approx(
        np.linalg.svd(a)[1][:2]
    )
