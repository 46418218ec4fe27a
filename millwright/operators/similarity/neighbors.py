"""Exact nearest neighbours of dense vectors.

The space is partitioned into Voronoi cells around sampled pivots. A query first searches its own cell to get an upper
bound on the distance to its true neighbours, then searches only the cells that the triangle inequality cannot prune.
Pruning removes nearly all the work in low dimensions, but little for unstructured high-dimensional vectors. Either way,
all comparisons are matrix products on tiles of bounded size. If nothing is pruned, their number is quadratic.

Vectors routed to the same cells are shuffled as one packed matrix, in single precision when that is lossless. If
queries would probe most cells, they are compared with all candidates in square tiles, which needs far less replication.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    sqrt,
    transform,
    try_divide,
    zeroifnull,
)

from millwright.functions.hashing import row_hash
from millwright.functions.nested import bind
from millwright.functions.vectors import dot, rowwise, to_matrix
from millwright.operators.pairs import cogroup_in_tiles
from millwright.operators.sorting import top_k_per_group
from millwright.runtime import (
    create_local_df,
    checkpoint_to_parquet,
    get_tuning_setting,
    task_count,
)

MAX_PIVOTS = 4_096
_MIN_TILE_ROWS = 4_096
_TILE_VALUES = 1 << 22
_DISTANCES_AT_ONCE = 2_000_000
_PACKED_ROWS = 256
_SCREENED_ROWS = 32
_NO_CELL = -1
_SLACK = 1e-9


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices, up to rounding error."""
    a, b = a - b[0], b - b[0]
    return np.maximum(
        np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T, 0
    )


def sample_vectors(df: DataFrame, vector: str, count: int, seed: int = 0) -> np.ndarray:
    """Return a reproducible random sample of at most ``count`` distinct vectors as a matrix."""
    return to_matrix(
        df.select(vector)
        .distinct()
        .orderBy(row_hash(vector, seed=seed))
        .limit(count)
        .toArrow()[0]
    )


def _batch_row_indices(rows: int, num_candidates: int) -> list[np.ndarray]:
    """Split row indices into batches small enough for their distances to all candidates to fit in memory."""
    return np.array_split(
        np.arange(rows), max(math.ceil(rows * num_candidates / _DISTANCES_AT_ONCE), 1)
    )


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest pivot."""
    batches = _batch_row_indices(len(vectors), len(pivots))
    return np.concatenate(
        [squared_distances(vectors[batch], pivots).argmin(1) for batch in batches]
    )


def _pack_vectors(rows: DataFrame) -> DataFrame:
    """Pack batches of rows with equal ``cells`` into one row of ``size``, ``ids``, ``radii`` and a binary ``matrix``.

    ``searched`` lists the cell that has already been searched for each vector.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cell_keys = [cells.values.to_numpy().tobytes() for cells in batch["cells"]]
            groups = groupby(range(len(batch)), cell_keys.__getitem__)
            starts = [
                chunk[0]
                for _, indices in groups
                for chunk in batched(indices, _PACKED_ROWS)
            ]
            offsets = np.array([*starts, len(batch)], np.int32)
            matrix = to_matrix(batch["vector"])
            with np.errstate(over="ignore"):
                downcast = matrix.astype(np.float32)
            parts = np.split(
                downcast if np.array_equal(downcast, matrix) else matrix, starts[1:]
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, batch[name])
                for name in ("id", "radius", "searched")
            ]
            columns = [
                batch["cells"].take(starts),
                np.diff(offsets),
                *list_arrays,
                [part.tobytes() for part in parts],
            ]
            yield pa.record_batch(
                columns, ["cells", "size", "ids", "radii", "searched", "matrix"]
            )

    id_type = rows.schema["id"].dataType.simpleString()
    array_fields = f"ids array<{id_type}>, radii array<double>, searched array<int>"
    selected = rows.select(
        "cells", "id", "radius", col("searched").cast("int"), "vector"
    )
    return selected.sortWithinPartitions("cells", "id").mapInArrow(
        pack, f"cells array<long>, size int, {array_fields}, matrix binary"
    )


def _unpack_vectors(tile: pa.Table, width: int) -> tuple[pa.Array, np.ndarray]:
    """Deserialize packed rows into an array of ids and a matrix of vectors."""
    parts = [
        np.frombuffer(
            matrix, np.float32 if len(matrix) == 4 * size * width else np.float64
        ).reshape(size, width)
        for matrix, size in zip(tile["matrix"].to_pylist(), tile["size"].to_pylist())
    ]
    return tile["ids"].combine_chunks().flatten(), np.vstack(parts, dtype=np.float64)


def _iter_candidate_batches(
    queries: np.ndarray, radius: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query indices, each with the indices of candidates that may be within any of their radii.

    ``|a - b| <= r`` means ``2 a.b - |b|^2 >= |a|^2 - r^2``, which takes one product and one comparison per pair. Both
    sides are relaxed by more than the rounding error, so single precision causes no false negatives.
    """
    if np.isinf(radius).all():
        yield from (
            (batch, np.arange(len(candidates)))
            for batch in _batch_row_indices(len(queries), len(candidates))
        )
        return
    centre = candidates[0]
    a_squared, b_squared = (
        np.square(side - centre).sum(1) for side in (queries, candidates)
    )
    precision = np.finfo(
        np.float32 if max(a_squared.max(), b_squared.max()) < 1e30 else np.float64
    )
    margin = 4 * (len(centre) + 4) * float(precision.eps)
    lower_bound = (
        (1 - margin) * a_squared
        - (1 + margin) * np.square(radius)
        - len(centre) * float(precision.tiny)
    )
    lower_bound = np.maximum(lower_bound, precision.min).astype(precision.dtype)
    right = np.hstack(
        [candidates - centre, (margin - 1) * b_squared[:, None]], dtype=precision.dtype
    )
    for batch in _batch_row_indices(len(queries), len(candidates)):
        left = np.hstack(
            [2 * (queries[batch] - centre), np.ones((len(batch), 1))],
            dtype=precision.dtype,
        )
        within_radius = left @ right.T >= lower_bound[batch, None]
        for start in range(0, len(batch), _SCREENED_ROWS):
            chunk = slice(start, start + _SCREENED_ROWS)
            if len(candidate_idx := np.flatnonzero(within_radius[chunk].any(0))):
                yield batch[chunk], candidate_idx


def _search_tile(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest candidates within its radius, including ties.

    A matrix product selects them from a shortlist, allowing for rounding error, and their distances are then computed
    directly. Candidates in the cell that a query has already ``searched`` are skipped.
    """
    (query_ids, query_vectors), (candidate_ids, candidate_vectors) = _unpack_vectors(
        queries, width
    ), _unpack_vectors(candidates, width)
    radius, searched = (
        queries[name].combine_chunks().flatten().to_numpy()
        for name in ("radii", "searched")
    )
    candidate_cells = np.repeat(
        candidates["cell"].to_numpy(), candidates["size"].to_numpy()
    )
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_idx, candidate_idx in _iter_candidate_batches(
        query_vectors, radius, candidate_vectors
    ):
        shortlist = (
            candidate_vectors
            if len(candidate_idx) == len(candidate_vectors)
            else candidate_vectors[candidate_idx]
        )
        rounding_error = 1e-13 * np.square(shortlist - shortlist[0]).sum(1).max()
        approx_sq_dists = squared_distances(query_vectors[query_idx], shortlist)
        is_unsearched = searched[query_idx, None] != candidate_cells[candidate_idx]
        approx_sq_dists[~is_unsearched] = np.inf
        kth = min(k, len(candidate_idx)) - 1
        limit = np.minimum(
            np.partition(approx_sq_dists, kth, axis=1)[:, kth],
            np.square(radius[query_idx]),
        )
        is_match = is_unsearched & (
            approx_sq_dists <= (limit + _SLACK * limit + rounding_error)[:, None]
        )
        i, j = np.divmod(np.flatnonzero(is_match), len(candidate_idx))
        matches.append(
            (
                query_idx[i],
                candidate_idx[j],
                np.sqrt(np.square(query_vectors[query_idx[i]] - shortlist[j]).sum(1)),
            )
        )
    i, j, distance = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "id": query_ids.take(i),
            "neighbor": candidate_ids.take(j),
            "distance": distance,
        }
    )


def _candidate_cells(pivots: np.ndarray) -> Column:
    """Return the other cells that may contain a neighbour, given a query's ``vector``, ``cell`` and ``radius``."""

    def compute_probe_mask(
        vectors: np.ndarray, own_cell: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        sq_dists = squared_distances(vectors, pivots)
        own_sq_dist = sq_dists[np.arange(len(own_cell)), own_cell][:, None]
        # Every other cell lies beyond the bisecting hyperplane between its pivot and the query's pivot.
        pivot_dists = np.sqrt(squared_distances(pivots[own_cell], pivots)) + _SLACK
        in_range = sq_dists - own_sq_dist <= 2 * pivot_dists * radius[
            :, None
        ] + _SLACK * sq_dists.max(1, keepdims=True)
        return in_range & (np.arange(len(pivots)) != own_cell[:, None])

    def find_cells(vectors: pa.Array, own_cells: pa.Array, radii: pa.Array) -> pa.Array:
        inputs = to_matrix(vectors), own_cells.to_numpy(), radii.to_numpy()
        mask = np.vstack(
            [
                compute_probe_mask(*[array[batch] for array in inputs])
                for batch in _batch_row_indices(len(vectors), len(pivots))
            ]
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(mask.sum(1))), np.nonzero(mask)[1]
        )

    return arrow_udf(find_cells, "array<long>")("vector", "cell", "radius")


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    vector: str,
    k: int,
    exclude_self: bool = True,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each query.

    Returns the query's ``key``, the ``neighbor``'s key, their Euclidean ``distance`` and the rank as ``position``.
    Ties are broken by the smallest key. With ``exclude_self``, a candidate with the query's own key is skipped.
    """
    search_k = k + exclude_self

    def normalize_schema(df: DataFrame) -> DataFrame:
        return df.select(
            col(key).alias("id"), col(vector).cast("array<double>").alias("vector")
        )

    # Only the first few duplicates of a vector can be selected, so drop the rest to avoid skew.
    eligible = checkpoint_to_parquet(
        top_k_per_group(normalize_schema(candidates), "vector", "id", search_k).drop(
            "position"
        )
    )
    count, width = eligible.agg(F.count("*"), F.max(F.size("vector"))).first()
    schema = eligible.select(
        "id", col("id").alias("neighbor"), lit(None).cast("double").alias("distance")
    ).schema
    matches = create_local_df(queries.sparkSession, [], schema)
    if count:
        cell_rows = get_tuning_setting(
            queries.sparkSession,
            "neighborCellRows",
            max(512, width * math.isqrt(count) // 4),
        )
        pivots = sample_vectors(
            eligible, "vector", min(math.ceil(count / cell_rows), MAX_PIVOTS)
        )
        own_cell = rowwise(lambda rows: nearest_pivot(rows, pivots), "vector", "long")
        initial_routing = {
            "cells": F.array("cell"),
            "radius": lit(math.inf),
            "searched": lit(_NO_CELL),
        }
        packed_candidates = checkpoint_to_parquet(
            _pack_vectors(
                eligible.withColumn("cell", own_cell).withColumns(initial_routing)
            )
        )
        assigned_queries = checkpoint_to_parquet(
            normalize_schema(queries).withColumn("cell", own_cell)
        )
        # Each side is shuffled once per tile of the other, so use the largest tiles that memory and parallelism allow.
        num_tasks = task_count(queries.sparkSession)
        max_tile_rows = max(_TILE_VALUES // max(width, 64), _MIN_TILE_ROWS)
        tile_rows = (
            min(
                max(assigned_queries.count() // num_tasks, _MIN_TILE_ROWS),
                max_tile_rows,
            ),
            max_tile_rows,
        )
        search_tile = partial(_search_tile, width=width, k=search_k)

        def search_cells(packed_queries: DataFrame) -> DataFrame:
            sides = (
                side.withColumn("cell", explode("cells")).drop("cells")
                for side in (packed_queries, packed_candidates)
            )
            return cogroup_in_tiles(
                *sides, "cell", tile_rows, search_tile, schema, "size"
            )

        def search_other_cells(routed_queries: DataFrame) -> DataFrame:
            totals = F.sum("size"), F.sum(col("size") * F.size("cells"))
            num_queries, num_probes = routed_queries.agg(
                *map(zeroifnull, totals)
            ).first()
            num_shards = math.ceil(math.sqrt(num_tasks))
            square_rows = tuple(
                min(max(math.ceil(rows / num_shards), _MIN_TILE_ROWS), max_tile_rows)
                for rows in (num_queries, count)
            )
            copies_by_cell = num_probes * (1 + count / len(pivots) / tile_rows[0])
            copies_by_square = num_queries * math.ceil(
                count / square_rows[1]
            ) + count * math.ceil(num_queries / square_rows[0])
            # Square tiles prune nothing, so use them only if they reduce replication and at most double the comparisons.
            if (
                copies_by_square >= copies_by_cell
                or 2 * num_probes < num_queries * len(pivots)
            ):
                return search_cells(routed_queries)
            sides = routed_queries, packed_candidates.withColumn(
                "cell", explode("cells")
            )
            keyed_sides = (
                side.drop("cells").withColumn("space", lit(0)) for side in sides
            )
            return cogroup_in_tiles(
                *keyed_sides, "space", square_rows, search_tile, schema, "size"
            )

        matches = search_cells(
            _pack_vectors(assigned_queries.withColumns(initial_routing))
        )
        if len(pivots) > 1:
            own_cell_matches = checkpoint_to_parquet(
                top_k_per_group(matches, "id", ["distance", "neighbor"], search_k)
            )
            radii = own_cell_matches.filter(col("position") == search_k).select(
                "id", col("distance").alias("radius")
            )
            with_radii = assigned_queries.join(radii, "id", "left").fillna(
                math.inf, ["radius"]
            )
            routing = {"cells": _candidate_cells(pivots), "searched": col("cell")}
            routed_queries = checkpoint_to_parquet(
                _pack_vectors(with_radii.withColumns(routing)).filter("size(cells) > 0")
            )
            matches = own_cell_matches.drop("position").unionByName(
                search_other_cells(routed_queries)
            )
    neighbors = matches.filter("id <> neighbor") if exclude_self else matches
    return top_k_per_group(
        neighbors, "id", ["distance", "neighbor"], k
    ).withColumnRenamed("id", key)


def vector_similarity(
    df: DataFrame,
    key: str,
    vector: str,
    k: int,
    metric: str = "cosine",
    search: Callable = nearest_neighbors,
) -> DataFrame:
    """Find each row's ``k`` most similar rows by ``cosine``, or by ``euclidean`` distance d scored as ``1 / (1 + d)``.

    For a table too large for the exact ``search``, pass ``projections.approximate_neighbors``.
    """
    distance = col("distance")
    similarity = {
        "cosine": 1 - distance * distance / 2,
        "euclidean": 1 / (1 + distance),
    }[metric]
    rows = df.withColumn(vector, col(vector).cast("array<double>"))
    if metric == "cosine":
        normalized = bind(
            sqrt(dot(vector, vector)),
            lambda norm: transform(vector, lambda x: try_divide(x, norm)),
        )
        rows = rows.filter(dot(vector, vector) > 0).withColumn(vector, normalized)
    return search(rows, rows, key, vector, k).select(
        key, "position", "neighbor", similarity.alias("similarity")
    )
