"""Approximate nearest neighbours between two large sets of dense vectors, using locality-sensitive hashing (LSH).

Each hash table projects the vectors onto random directions and quantizes them with a random offset (Datar et al.,
2004). No single cell width suits both dense and sparse regions, so a hash code encodes the cells at all widths, from
the coarsest bit to the finest. Nearby vectors share a long prefix, and a bucket is a range of sorted codes with a fixed
number of candidates. Every query, even an outlier, is thus compared with the same number of candidates in each table.

Recall is measured against a brute-force search on a bounded sample of the queries, and tables with increasingly large
buckets are added until the target is reached. Vectors with low intrinsic dimensionality need one round, so the cost is
linear. For unstructured high-dimensional vectors, buckets grow to hold a large fraction of the candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    least,
    lit,
    posexplode,
    zeroifnull,
)

from millwright.functions.hashing import row_hash
from millwright.functions.vectors import to_matrix
from millwright.operators.blocks import Blocks, RunningAggregate
from millwright.operators.pairs import cogroup_in_tiles
from millwright.operators.similarity.neighbors import squared_distances
from millwright.operators.sorting import top_k_per_group
from millwright.runtime import (
    create_local_df,
    make_loop_checkpointer,
    checkpoint_to_parquet,
    get_tuning_setting,
)

_MAX_DIRECTIONS = 16
_CODE_BITS = 32
_DISTANCE_BATCH_SIZE = 1 << 21
_TILE_ROWS = (1 << 13, 1 << 14)


def _brute_force_knn(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Find each query's ``k`` nearest candidates by comparing all pairs."""
    candidates, k = candidates.sort_by("id"), min(k, len(candidates))
    queries = queries.sort_by("id")
    query_vectors = to_matrix(queries["vector"])
    candidate_vectors = to_matrix(candidates["vector"])
    indices, distances = [], []
    for batch in np.array_split(
        query_vectors,
        math.ceil(len(query_vectors) * len(candidate_vectors) / _DISTANCE_BATCH_SIZE),
    ):
        indices.append(
            np.argpartition(squared_distances(batch, candidate_vectors), k - 1)[
                :, :k
            ].copy()
        )
        distances.append(
            np.linalg.norm(batch[:, None] - candidate_vectors[indices[-1]], axis=2)
        )
    ids = queries["id"].take(np.repeat(np.arange(len(query_vectors)), k)), candidates[
        "id"
    ].take(np.vstack(indices).ravel())
    return pa.table(
        [*ids, np.vstack(distances).ravel()], ["id", "neighbor", "distance"]
    )


def projection_codes(vectors: np.ndarray, seed: tuple[int, ...]) -> list[str]:
    """Compute the hash codes for one hash table. Vectors must have a norm of at most 1."""
    rng = np.random.default_rng(seed)
    num_directions = min(vectors.shape[1], _MAX_DIRECTIONS)
    axes = np.linalg.qr(rng.standard_normal((vectors.shape[1], num_directions)))[0]
    projected = (
        np.clip(vectors @ axes, -1, 1) + 1 + 2 * rng.random(num_directions)
    ) / 4
    bits = np.unpackbits(
        (projected * (2**_CODE_BITS - 1)).astype(">u4").view(np.uint8), axis=1
    )
    interleaved = (
        bits.reshape(-1, num_directions, _CODE_BITS).swapaxes(1, 2).reshape(bits.shape)
    )
    return [code.tobytes().hex() for code in np.packbits(interleaved, axis=1)]


@dataclass(frozen=True)
class _Search:
    """Search parameters and the checkpointed query and candidate DataFrames, each with ``id`` and ``vector``."""

    queries: DataFrame
    candidates: DataFrame
    k: int
    exclude_self: bool
    seed: int

    def nothing(self) -> DataFrame:
        distance = lit(None).cast("double").alias("distance")
        schema = self.queries.select("id", col("id").alias("neighbor"), distance).schema
        return create_local_df(self.queries.sparkSession, [], schema)

    def best(self, matches: DataFrame) -> DataFrame:
        grouped = (
            matches.filter("id <> neighbor") if self.exclude_self else matches
        ).groupBy("id", "neighbor")
        deduplicated = grouped.agg(F.min("distance").alias("distance"))
        return top_k_per_group(deduplicated, "id", ["distance", "neighbor"], self.k)

    def true_radii(self, sample_size: int) -> DataFrame:
        """Compute the exact number of ``neighbors`` and their enclosing ``radius`` for sampled queries by brute force."""
        sample = (
            self.queries.orderBy(row_hash("id", seed=self.seed))
            .limit(sample_size)
            .toArrow()
        )
        search_k = self.k + self.exclude_self

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from _brute_force_knn(
                    sample, pa.table(batch), search_k
                ).to_batches()

        matches = self.candidates.mapInArrow(search_batches, self.nothing().schema)
        ground_truth = self.best(top_k_per_group(matches, "id", "distance", search_k))
        return checkpoint_to_parquet(
            ground_truth.groupBy("id").agg(
                F.count("*").alias("neighbors"), F.max("distance").alias("radius")
            )
        )

    def in_buckets(self, tables: range, bucket_rows: int) -> DataFrame:
        """Find each query's nearest candidates within its bucket in each hash table."""
        combined = self.queries.withColumn("offered", lit(0)).union(
            self.candidates.withColumn("offered", lit(1))
        )
        hashed = checkpoint_to_parquet(
            combined.select("*", posexplode(self._codes(tables)).alias("table", "code"))
        )
        running_counts = (
            Blocks.of(hashed, "table", ["code", "offered", "id"])
            .add(passed=RunningAggregate("sum", "offered"))
            .frame()
        )
        last_bucket = max(self.candidates.count() // bucket_rows - 1, 0)
        bucket = least(
            floor((col("passed") - col("offered")) / bucket_rows), lit(last_bucket)
        )
        bucketed = checkpoint_to_parquet(
            running_counts.select(
                "table", bucket.alias("bucket"), "offered", "id", "vector"
            )
        )
        sides = (
            bucketed.filter(col("offered") == side).drop("offered") for side in (0, 1)
        )
        search_tile = partial(_brute_force_knn, k=self.k + self.exclude_self)
        return cogroup_in_tiles(
            *sides, ["table", "bucket"], _TILE_ROWS, search_tile, self.nothing().schema
        )

    def _codes(self, tables: range) -> Column:
        by_dimension = self.candidates.select(posexplode("vector")).groupBy("pos")
        _, low, high = np.array(
            sorted(by_dimension.agg(F.min("col"), F.max("col")).collect())
        ).T
        centre = (low + high) / 2
        radius = np.linalg.norm(high - low) / 2 or 1.0
        seeds = [(self.seed, table) for table in tables]

        def hash_vectors(vectors: pa.Array) -> pa.Array:
            scaled = (to_matrix(vectors) - centre) / radius
            return pa.array(
                zip(*[projection_codes(scaled, seed) for seed in seeds]),
                pa.list_(pa.string()),
            )

        return arrow_udf(hash_vectors, "array<string>")("vector")


def approximate_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    key: str,
    vector: str,
    k: int,
    exclude_self: bool = True,
    recall: float = 0.95,
    sample_size: int = 1000,
    tables: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns the query's ``key``, the ``neighbor``'s key, their exact Euclidean ``distance`` and the rank as
    ``position``. Every query gets ``k`` distinct neighbours, or all candidates if there are fewer. Across
    ``sample_size`` random queries, at least a ``recall`` fraction of the returned neighbours are no farther than the
    exact k-th neighbour. Keys must be unique on each side, and vectors must be finite and have the same dimension. The
    result does not depend on row order or partitioning.
    """
    search_k = k + exclude_self
    query_vectors, candidate_vectors = (
        side.select(
            col(key).alias("id"), col(vector).cast("array<double>").alias("vector")
        )
        for side in (queries, candidates)
    )
    # Only a few duplicates of a vector are needed, and the rest would fill up the nearby buckets.
    eligible = checkpoint_to_parquet(
        top_k_per_group(candidate_vectors, "vector", "id", search_k).drop("position")
    )
    search = _Search(
        checkpoint_to_parquet(query_vectors), eligible, k, exclude_self, seed
    )
    matches = search.best(search.nothing())
    num_candidates = eligible.count()
    if not num_candidates or search.queries.isEmpty():
        return matches.withColumnRenamed("id", key)

    radii = search.true_radii(sample_size)
    checkpoint = make_loop_checkpointer()
    min_hits = recall * radii.agg(zeroifnull(F.sum("neighbors"))).first()[0]
    for iteration in count():
        bucket_rows = (
            max(
                get_tuning_setting(queries.sparkSession, "hashBucketRows", 512),
                search_k,
            )
            << iteration
        )
        new_matches = search.in_buckets(
            range(iteration * tables, (iteration + 1) * tables), bucket_rows
        )
        matches = checkpoint(
            search.best(matches.drop("position").union(new_matches).repartition("id"))
        )
        if (
            bucket_rows >= num_candidates
            or matches.join(radii, "id")
            .filter("distance <= radius * (1 + 1e-12)")
            .count()
            >= min_hits
        ):
            return matches.withColumnRenamed("id", key)
