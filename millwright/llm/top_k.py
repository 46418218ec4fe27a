"""Exact top-k inner-product search using norm buckets (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of the two norms and the cosine. Given a query's current k-th best score, a bucket's
maximum norm therefore sets a local cosine threshold that any better candidate in it must reach. If the threshold
exceeds 1, the bucket is skipped. Otherwise it determines the pruning strategy, and the remaining candidates are scored.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)
from pyspark.sql.types import IntegralType

from millwright.columns import ColumnLike, desc
from millwright.functions.vectors import dot
from millwright.llm.support import concat_ranges
from millwright.operators.pairs import cogroup_in_tiles
from millwright.operators.sorting import top_k_per_group
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting, task_count

_BUCKET_ROWS = 2048
_MIN_BUCKET_ROWS = 32
_BUCKET_RATIO = 0.9
_BAND_RATIO = 0.7
_LAST_BAND = 15
_QUERIES_PER_TILE = 4096
_QUERIES_PER_BATCH = 256
_FOCUS_COORDINATES = 4
_COORDINATE_COSINE = 0.4
_COORDINATE_GAIN = 4
# Relax bounds by this fraction of the maximum possible inner product, which far exceeds any rounding error.
_TOLERANCE = 1e-7


def _all_finite(vector: ColumnLike) -> Column:
    return forall(
        vector, lambda x: coalesce(F.abs(x.cast("double")) < math.inf, lit(False))
    )


def quantize(vector: ColumnLike, scale: int) -> Column:
    """Scale and floor each component. Return null if the vector is null or has a null or non-finite component."""
    return when(
        _all_finite(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def _to_padded_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    arrays = [
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        for column in columns
    ]
    sizes = [array.value_lengths().to_numpy() for array in arrays]
    width = max(size.max(initial=1) for size in sizes)
    matrices = []
    for array, size in zip(arrays, sizes):
        values = array.flatten().to_numpy()
        matrices.append(np.zeros((len(array), width), values.dtype))
        matrices[-1][np.arange(width) < size[:, None]] = values
    return matrices


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.norm(matrix.astype(float), axis=1)


def _inner_products(product_fn, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in the input dtype. Integer inputs use floating point only when it is exact."""
    if (
        queries.dtype.kind == "f"
        or _row_norms(queries).max(initial=0) * _row_norms(vectors).max(initial=0)
        < 2.0**52
    ):
        return product_fn(queries.astype(float), vectors.astype(float)).astype(
            queries.dtype
        )
    return (
        product_fn(queries.astype(object), vectors.astype(object))
        .clip(1 - 2**63, 2**63 - 1)
        .astype(np.int64)
    )


def _buckets(lengths: np.ndarray) -> Iterator[slice]:
    """Yield slices that group similar norms. ``lengths`` must be sorted in descending order."""
    start = 0
    while start < len(lengths):
        num_similar = np.count_nonzero(
            lengths[start : start + _BUCKET_ROWS] >= _BUCKET_RATIO * lengths[start]
        )
        yield slice(start, start := start + max(num_similar, _MIN_BUCKET_ROWS))


class BucketSearch:
    """Track the top ``k`` candidates for each query while scanning buckets in descending norm order.

    Scores below a query's ``min_scores`` value are discarded. Ties go to the smaller id. ``choices`` counts the
    (query, bucket) pairs that were skipped, pruned by norm or pruned by coordinates.
    """

    def __init__(self, queries: np.ndarray, min_scores: np.ndarray, k: int):
        self.queries = queries
        self.thresholds = min_scores.astype(float)
        self.k = k
        self.lengths = _row_norms(queries)
        self.focus = np.argsort(-np.abs(queries.astype(float)), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        directions = (
            np.take_along_axis(queries, self.focus, 1)
            / np.maximum(self.lengths, 1e-300)[:, None]
        )
        self.focus_angles = np.arccos(directions.clip(-1, 1))
        self.query = np.empty(0, np.intp)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0, queries.dtype)
        self.choices = {"skip": 0, "length": 0, "coordinates": 0}

    def run(self, vectors: np.ndarray, ids: np.ndarray) -> "BucketSearch":
        """Bucket the candidate vectors by norm and search each bucket."""
        norms = _row_norms(vectors)
        order = np.argsort(-norms, kind="stable")
        for bucket in _buckets(norms[order]):
            self._offer(
                vectors[order[bucket]], norms[order[bucket]], ids[order[bucket]]
            )
        return self

    def _offer(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        max_scores = self.lengths * lengths[0]
        fallback = np.where(self.thresholds > 0, np.inf, -np.inf)
        min_cosines = (
            np.divide(self.thresholds, max_scores, out=fallback, where=max_scores > 0)
            - _TOLERANCE
        )
        prefix_sizes = np.searchsorted(
            -lengths / max(lengths[0], 1e-300), -min_cosines, "right"
        )
        prune_by_norm = min_cosines <= 1
        self.choices["skip"] += np.count_nonzero(~prune_by_norm)
        results = [(self.query, self.ids, self.scores)]
        selective_idx = np.flatnonzero(
            prune_by_norm & (min_cosines >= _COORDINATE_COSINE)
        )
        for selected, query_idx, vector_idx in self._by_coordinates(
            selective_idx, min_cosines, prefix_sizes, vectors
        ):
            prune_by_norm[selected] = False
            self.choices["coordinates"] += len(selected)
            scores = _inner_products(
                lambda a, b: (a * b).sum(1),
                self.queries[query_idx],
                vectors[vector_idx],
            )
            results.append((query_idx, ids[vector_idx], scores))
        self.choices["length"] += np.count_nonzero(prune_by_norm)
        results += self._by_length(
            np.flatnonzero(prune_by_norm), prefix_sizes, vectors, ids
        )
        self._keep_best(*map(np.concatenate, zip(*results)))

    def _by_coordinates(
        self,
        query_idx: np.ndarray,
        min_cosines: np.ndarray,
        prefix_sizes: np.ndarray,
        vectors: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of queries for which coordinate pruning far outperforms norm pruning, with candidate pairs.

        A candidate must lie within a known angle of the query, which bounds each coordinate of its unit vector to an
        interval. The most selective interval is read from a sorted list, then filtered on the other focus coordinates.
        """
        if not len(query_idx):
            return
        directions = vectors.T / np.maximum(_row_norms(vectors), 1e-300)
        order = np.argsort(directions, axis=1)
        # Offset each coordinate's sorted values so that together they form a single sorted array.
        sorted_coords = (
            np.take_along_axis(directions, order, 1)
            + 4 * np.arange(len(directions))[:, None]
        ).ravel()
        for start in range(0, len(query_idx), _QUERIES_PER_BATCH // 4):
            batch = query_idx[start : start + _QUERIES_PER_BATCH // 4]
            focus = self.focus[batch]
            angles = self.focus_angles[batch]
            max_angles = np.arccos(min_cosines[batch, None])
            low = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
            high = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE
            range_starts = np.searchsorted(sorted_coords, low + 4 * focus)
            counts = (
                np.searchsorted(sorted_coords, high + 4 * focus, "right") - range_starts
            )
            selected = np.flatnonzero(
                counts.min(1) * _COORDINATE_GAIN <= prefix_sizes[batch]
            )
            most_selective = selected, counts[selected].argmin(1)
            row = np.repeat(selected, counts[most_selective])
            vector_idx = order.ravel()[
                concat_ranges(range_starts[most_selective], counts[most_selective])
            ]
            values = directions[focus[row], vector_idx[:, None]]
            feasible = ((low[row] <= values) & (values <= high[row])).all(1)
            yield batch[selected], batch[row[feasible]], vector_idx[feasible]

    def _by_length(
        self,
        query_idx: np.ndarray,
        prefix_sizes: np.ndarray,
        vectors: np.ndarray,
        ids: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of each query's top matches in the bucket prefix that passes norm pruning."""
        query_idx = query_idx[np.argsort(prefix_sizes[query_idx])]
        for start in range(0, len(query_idx), _QUERIES_PER_BATCH):
            batch = query_idx[start : start + _QUERIES_PER_BATCH]
            vector_idx = np.argsort(ids[: prefix_sizes[batch[-1]]])
            scores = _inner_products(
                lambda a, b: a @ b.T, self.queries[batch], vectors[vector_idx]
            )
            keep_mask = scores >= self.thresholds[batch, None]
            rows_over_k = np.flatnonzero(np.count_nonzero(keep_mask, axis=1) > self.k)
            if len(rows_over_k):
                kth_scores = np.partition(scores[rows_over_k], -self.k, axis=1)[
                    :, -self.k, None
                ]
                is_better = scores[rows_over_k] > kth_scores
                is_tied = scores[rows_over_k] == kth_scores
                keep_mask[rows_over_k] = is_better | is_tied & (
                    is_tied.cumsum(1, dtype=np.int32) <= self.k
                )
            row, column = np.nonzero(keep_mask)
            yield batch[row], ids[vector_idx[column]], scores[row, column]

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        order = np.flatnonzero(scores >= self.thresholds[query_idx])
        order = order[np.lexsort((ids[order], -scores[order], query_idx[order]))]
        rank = (
            np.arange(len(order))
            - np.searchsorted(query_idx[order], query_idx[order])
            + 1
        )
        top_k_idx = order[rank <= self.k]
        kth_idx = order[rank == self.k]
        self.query, self.ids, self.scores = (
            query_idx[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self.thresholds[query_idx[kth_idx]] = scores[kth_idx]


def _prepare_vectors(df: DataFrame, key: str, vector: str, dtype: str) -> DataFrame:
    """Drop invalid rows, deduplicate by ``id`` and add each vector's L2 norm as ``length``."""
    typed_df = df.select(
        col(key).cast("long"), col(vector).cast(f"array<{dtype}>")
    ).toDF("id", "vector")
    deduped_df = (
        typed_df.filter(col("id").isNotNull() & _all_finite("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    double_vector = col("vector").cast("array<double>")
    return deduped_df.withColumn("length", sqrt(dot(double_vector, double_vector)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_self: bool = True,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, the ``key`` column and ``score``.

    Ties go to the smaller integer key, and ``exclude_self`` drops self-matches. Scores are exact longs for integer
    vectors, clamped to the long range, and doubles otherwise. Rows with a null key, a null vector or a null or
    non-finite component are dropped. Shorter vectors are zero-padded. Rows are deduplicated by key, keeping the
    smallest vector. Other columns are ignored, and the result is empty if either input is empty.

    Candidates are partitioned into bands by norm. Those with the largest norms give each query a lower bound on its
    top-k scores, and the query is sent only to bands that can reach that bound. Within a band, queries and candidates
    are cogrouped in tiles of bounded size.
    """
    spark = candidates.sparkSession
    element_types = [
        df.select(vector).schema[0].dataType.elementType for df in (queries, candidates)
    ]
    dtype = (
        "long"
        if all(isinstance(element_type, IntegralType) for element_type in element_types)
        else "double"
    )
    search_k = k + exclude_self
    candidate_df = checkpoint_to_parquet(
        _prepare_vectors(candidates, key, vector, dtype)
    )
    seed_table = (
        candidate_df.orderBy(F.desc("length"), "id")
        .limit(max(search_k, _BUCKET_ROWS))
        .toArrow()
    )
    max_norm = max(seed_table["length"].to_pylist(), default=0.0)

    def compute_min_scores(vectors: pa.Array) -> pa.Array:
        query_matrix, seed_matrix = _to_padded_matrices(vectors, seed_table["vector"])
        result = BucketSearch(
            query_matrix, np.full(len(query_matrix), -np.inf), search_k
        ).run(seed_matrix, seed_table["id"].to_numpy())
        return pa.array(result.thresholds - _TOLERANCE * max_norm * result.lengths)

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        query_matrix, candidate_matrix = _to_padded_matrices(
            query_table["vector"], candidate_table["vector"]
        )
        result = BucketSearch(
            query_matrix, query_table["floor"].to_numpy(), search_k
        ).run(candidate_matrix, candidate_table["id"].to_numpy())
        return pa.table(
            {
                "query_id": query_table["id"].to_numpy()[result.query],
                "id": result.ids,
                "score": result.scores,
            }
        )

    def assign_band(norm: Column) -> Column:
        raw_band = floor(log(_BAND_RATIO, try_divide(norm, lit(max_norm))))
        return greatest(least(raw_band, lit(_LAST_BAND)), lit(0))

    query_df = checkpoint_to_parquet(
        _prepare_vectors(queries, key, vector, dtype).withColumn(
            "floor", arrow_udf(compute_min_scores, "double")("vector")
        )
    )
    eligible_bands = sequence(
        lit(0).cast("long"), assign_band(try_divide("floor", "length"))
    )
    rows_per_task = max(
        math.ceil(candidate_df.count() / task_count(spark)), _BUCKET_ROWS
    )
    matches_df = cogroup_in_tiles(
        query_df.select("id", "vector", "floor", explode(eligible_bands).alias("band")),
        candidate_df.select("id", "vector", assign_band(col("length")).alias("band")),
        "band",
        (
            _QUERIES_PER_TILE,
            min(rows_per_task, get_tuning_setting(spark, "vectorsPerTile", 1 << 15)),
        ),
        search_tile,
        f"query_id long, id long, score {dtype}",
    )
    ranked_df = top_k_per_group(
        matches_df.filter("query_id <> id") if exclude_self else matches_df,
        "query_id",
        [desc("score"), "id"],
        k,
    )
    return ranked_df.select(
        "query_id", col("position").alias("rank"), col("id").alias(key), "score"
    )
