"""Approximate nearest neighbours of sparse vectors, with a cost that scales linearly with the number of texts.

Texts are sorted by short weighted MinHash signatures, which places texts sharing their highest-weighted terms close
together, and are then compared exactly within blocks of that ordering. Each additional ordering improves recall.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from millwright.columns import desc
from millwright.functions.vectors import from_matrix, sparse_entries
from millwright.operators.aggregates import group_aggregate, group_having
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import row_number
from millwright.runtime import checkpoint_to_parquet, task_count

_HASHES = 4
_TERM_BATCH_SIZE = 2_048


def _min_hashes(num_hashes: int, seed: int):
    """Build a UDF that samples ``num_hashes`` terms per vector, each with probability equal to its squared weight."""
    multipliers = (
        np.random.default_rng(seed).integers(2**63, size=num_hashes, dtype=np.uint64)
        * 2
        + 1
    )

    def compute_signatures(terms: pa.Array, weights: pa.Array) -> pa.Array:
        rows, term, weight = sparse_entries(terms, weights)
        starts = np.searchsorted(rows, np.arange(len(terms)))
        signatures = np.empty((len(terms), num_hashes), np.int64)
        for i, multiplier in enumerate(multipliers):
            weighted_hash = -np.log(
                ((term.view(np.uint64) * multiplier >> 11) + 0.5) / 2**53
            ) / np.square(weight)
            is_min = weighted_hash == np.minimum.reduceat(weighted_hash, starts)[rows]
            signatures[rows[is_min], i] = term[is_min]
        return from_matrix(signatures)

    return arrow_udf(compute_signatures, "array<long>")


def _compare_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("id").combine_chunks()
    rows, term, weight = sparse_entries(
        block["terms"].chunk(0), block["weights"].chunk(0)
    )
    _, column, doc_freq = np.unique(term, return_inverse=True, return_counts=True)
    column = np.where(doc_freq > 1, np.cumsum(doc_freq > 1) - 1, -1)[column]
    cosines = np.zeros((len(block), len(block)))
    for start in range(0, column.max() + 1, _TERM_BATCH_SIZE):
        in_batch = (column >= start) & (column < start + _TERM_BATCH_SIZE)
        dense = np.zeros((len(block), column[in_batch].max() + 1 - start))
        dense[rows[in_batch], column[in_batch] - start] = weight[in_batch]
        cosines += dense @ dense.T
    np.fill_diagonal(cosines, 0)
    row_idx = np.arange(len(block))
    matches = []
    for _ in range(k):
        neighbor_idx = cosines.argmax(1)
        matches.append((row_idx, neighbor_idx, cosines[row_idx, neighbor_idx]))
        cosines[row_idx, neighbor_idx] = 0
    i, j, cosine = map(np.concatenate, zip(*matches))
    return pa.table(
        {"id": block["id"].take(i), "neighbor": block["id"].take(j), "cosine": cosine}
    ).filter(cosine > 0)


def _sparse_vectors(weights: DataFrame, key: str) -> DataFrame:
    """Return each text's ``id``, sorted ``terms`` and ``weights``, and a ``wording`` hash identifying duplicate vectors.

    Terms that occur in only one text do not contribute to any cosine similarity and are dropped.
    """
    entry = when(col("df") > 1, struct(xxhash64("term").alias("term"), "weight"))
    texts = group_aggregate(
        weights, key, entries=sort_array(collect_list(entry)), unique=F.min("df") == 1
    )
    fingerprint = xxhash64("entries", when(col("unique"), col(key)))
    vectors = texts.filter(size("entries") > 0).select(
        key, "entries.term", "entries.weight", fingerprint
    )
    return vectors.toDF("id", "terms", "weights", "wording")


def _search(
    vectors: DataFrame, k: int, orderings: int, block_rows: int, seed: int
) -> DataFrame:
    """Find each ``id``'s top ``neighbor``s within its block in every ordering, with their ``cosine`` similarity."""
    hashes = {
        f"hash_{i}": col("drawn")[col("ordering") * _HASHES + i] for i in range(_HASHES)
    }
    signatures = checkpoint_to_parquet(
        vectors.select(
            "id",
            _min_hashes(orderings * _HASHES, seed)("terms", "weights").alias("drawn"),
        )
        .withColumn("ordering", explode(sequence(lit(0), lit(orderings - 1))))
        .withColumns(hashes)
        .drop("drawn")
    )
    id_type = dict(vectors.dtypes)["id"]
    return (
        row_number(signatures, "ordering", [*hashes, "id"])
        .select(
            "id", "ordering", floor((col("row_number") - 1) / block_rows).alias("block")
        )
        .join(vectors.select("id", "terms", "weights"), "id")
        .repartition(task_count(vectors.sparkSession), "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(
            lambda block: _compare_block(block, k),
            f"id {id_type}, neighbor {id_type}, cosine double",
        )
        .groupBy("id", "neighbor")
        .agg(least(F.max("cosine"), lit(1.0)).alias("cosine"))
    )


def similar_texts(
    weights: DataFrame,
    key: str,
    k: int,
    orderings: int = 4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Find up to ``k`` similar texts per text, returning ``neighbor``, exact ``cosine`` similarity and ``position``.

    ``weights`` comes from ``tfidf``. More ``orderings`` or larger blocks improve recall. Only the first ``k + 1``
    duplicates of a text are searched; the remaining duplicates get their exact neighbours from those copies.
    """
    vectors = checkpoint_to_parquet(_sparse_vectors(weights, key))
    candidates = checkpoint_to_parquet(top_k_per_group(vectors, "wording", "id", k + 1))
    duplicate_groups = checkpoint_to_parquet(
        group_having(
            candidates,
            "wording",
            size("firsts") > k,
            firsts=sort_array(collect_list("id")),
        )
    )
    duplicate_matches = (
        vectors.join(duplicate_groups, "wording")
        .filter(col("id") > array_max("firsts"))
        .select(
            "id",
            explode(F.slice("firsts", 1, k)).alias("neighbor"),
            lit(1.0).alias("cosine"),
        )
    )
    matches = _search(candidates, k, orderings, block_rows, seed).unionByName(
        duplicate_matches
    )
    return top_k_per_group(
        matches, "id", [desc("cosine"), "neighbor"], k
    ).withColumnRenamed("id", key)
