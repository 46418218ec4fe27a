"""Batch similarity and odd-one-out queries against a DataFrame of word vectors.

Queries and vectors are joined on the word, so neither has to fit on one machine. Vectors are normalized, so magnitude
has no effect. Out-of-vocabulary words are ignored, and queries are deduplicated before the nearest neighbor search.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    floor,
    inline,
    lit,
    log,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from millwright.columns import ColumnLike, as_column
from millwright.functions.vectors import dot
from millwright.ml.features import normalize_rows
from millwright.operators.aggregates import group_aggregate
from millwright.operators.similarity.matrices import multiply_sparse_dense
from millwright.operators.similarity.neighbors import nearest_neighbors
from millwright.operators.sorting import top_k_per_group
from millwright.operators.text.term_matrix import Entries, TermMatrix
from millwright.runtime import checkpoint_to_parquet

_DECIMALS = 9
_ZERO_NORM_TOLERANCE = 1e-18


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    raw = vectors.select("word", col("vector").cast("array<double>").alias("q"))
    return checkpoint_to_parquet(
        raw.filter((dot("q", "q") > 0) & (dot("q", "q") < float("inf"))).withColumn(
            "q", normalize_rows("q")
        )
    )


def _build_queries(
    df: DataFrame, key: str, positive: ColumnLike, negative: ColumnLike | None
) -> DataFrame:
    """Return each row's key (``asker``), signed words (``parts``) and a hash identifying the query (``question``)."""

    def attach_sign(words: ColumnLike | None, sign: float) -> Column:
        word_array = coalesce(
            as_column(lit(None) if words is None else words).cast("array<string>"),
            array(),
        )
        return transform(
            word_array, lambda word: struct(word.alias("word"), lit(sign).alias("sign"))
        )

    queries = df.select(
        key, sort_array(concat(attach_sign(positive, 1.0), attach_sign(negative, -1.0)))
    ).toDF("asker", "parts")
    return checkpoint_to_parquet(
        queries.withColumn("question", sha2(to_json("parts"), 224))
    )


def _in_vocabulary_words(queries: DataFrame, unit_vectors: DataFrame) -> DataFrame:
    """Return one row per distinct ``question`` and in-vocabulary ``word``, with the sum of its signs as ``value``."""
    words = (
        queries.select("question", "parts")
        .distinct()
        .select("question", inline("parts"))
    )
    return checkpoint_to_parquet(
        group_aggregate(words, ["question", "word"], value=F.sum("sign")).join(
            unit_vectors, "word", "left_semi"
        )
    )


def _build_target_vectors(words: DataFrame, unit_vectors: DataFrame) -> DataFrame:
    """Compute each query's ``target``: the normalized signed sum of its word vectors, or zeros if they cancel out."""
    width = unit_vectors.agg(F.max(size("q"))).first()[0] or 1
    sums = multiply_sparse_dense(words, unit_vectors, "word", "question", width)
    target = when(dot("q", "q") > _ZERO_NORM_TOLERANCE, normalize_rows("q")).otherwise(
        array_repeat(lit(0.0), width)
    )
    return sums.select("question", target.alias("target"))


def most_similar(
    vectors: DataFrame,
    df: DataFrame,
    key: str,
    positive: ColumnLike,
    negative: ColumnLike | None = None,
    k: int = 5,
) -> DataFrame:
    """For each ``key``, return the ``k`` nearest ``word``s to the sum of ``positive`` minus ``negative`` word vectors.

    The search is exact and excludes the query words. Results include their ``position`` and cosine ``similarity``.
    For the analogy "man is to king as woman is to what?", king and woman are positive and man is negative. A row
    produces no results if all its words are out of vocabulary or their vectors cancel out.
    """
    unit_vectors = _unit_vectors(vectors)
    queries = _build_queries(df, key, positive, negative)
    words = _in_vocabulary_words(queries, unit_vectors)
    # Over-fetch, as a query's own words may be its nearest neighbors. Long queries are searched in separate buckets.
    overfetch = group_aggregate(
        words, "question", spare=F.pow(8, floor(log(8.0, count("*"))) + 1).cast("long")
    )
    targets = checkpoint_to_parquet(
        _build_target_vectors(words, unit_vectors).join(overfetch, "question")
    ).filter(dot("target", "target") > 0)

    def find_neighbors(n_extra: int) -> DataFrame:
        bucket = targets.filter(col("spare") == n_extra).select("question", "target")
        neighbors = nearest_neighbors(
            bucket,
            unit_vectors.toDF(*bucket.columns),
            *bucket.columns,
            k + n_extra,
            exclude_self=False,
        )
        return neighbors.selectExpr("question", "neighbor AS word", "distance")

    overfetch_sizes = [
        n_extra for (n_extra,) in targets.select("spare").distinct().collect()
    ] or [0]
    candidates = reduce(DataFrame.union, map(find_neighbors, overfetch_sizes)).join(
        words, ["question", "word"], "left_anti"
    )
    top_matches = checkpoint_to_parquet(
        top_k_per_group(candidates, "question", ["distance", "word"], k)
    )
    similarity = F.round(1 - F.pow("distance", 2) / 2, _DECIMALS).alias("similarity")
    return queries.join(top_matches, "question").select(
        col("asker").alias(key), "position", "word", similarity
    )


def _find_outlier_words(
    block: pa.Table, runs: Iterator[tuple[Entries, np.ndarray]]
) -> pa.Table | None:
    """For each word list in a block, find the word least similar to the sum of the list's unit vectors."""
    results = []
    for entries, unit_vectors in runs:
        _, offsets, list_ids = np.unique(
            entries.text, return_index=True, return_inverse=True
        )
        sums = np.add.reduceat(unit_vectors * entries.value, offsets, axis=1)
        sq_norms = np.square(sums).sum(0)
        targets = sums / np.sqrt(
            np.where(sq_norms > _ZERO_NORM_TOLERANCE, sq_norms, np.inf)
        )
        similarities = np.round(
            sum(
                component * target[list_ids]
                for component, target in zip(unit_vectors, targets)
            ),
            _DECIMALS,
        )
        outliers = np.lexsort((entries.term, similarities, list_ids))[offsets]
        columns = {
            name: block[f"{name}s"][0].values.take(getattr(entries, name)[outliers])
            for name in ("text", "term")
        }
        results.append(pa.table({**columns, "similarity": similarities[outliers]}))
    return pa.concat_tables(results) if results else None


def odd_one_out(
    vectors: DataFrame, df: DataFrame, key: str, words: ColumnLike
) -> DataFrame:
    """For each ``key``, return the ``word`` with the lowest cosine ``similarity`` to the mean vector of its list.

    Duplicate words count once per occurrence, and ties are broken by code point order. A row produces no result if all
    its words are out of vocabulary. Each vector is sent once per block of lists that uses it, not once per occurrence.
    """
    word_lists = checkpoint_to_parquet(
        df.select(key, as_column(words).cast("array<string>")).toDF("asker", "words")
    )
    matrix = TermMatrix.of_counts(word_lists, "asker", "words", merge=False)
    unit_vectors = _unit_vectors(vectors).toDF("term", "q")
    return matrix.visit(
        unit_vectors, "term", _find_outlier_words, ["text", "term"], "similarity double"
    ).toDF(key, "word", "similarity")
