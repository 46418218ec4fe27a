"""Exact BM25 top-k search over a persisted inverted index of block-based posting lists.

The index is partitioned by document into self-contained segments, so building it needs no shuffle, and neither common
terms nor large groups of duplicates cause skew. Queries are sent to the segments in batches sized by term count. Each
task carries every query's top-k documents across segments, so it skips more and more blocks, and only those top-k
documents are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, floor, inline, lit, log

from millwright.columns import ColumnLike, as_column, desc
from millwright.functions.hashing import hash_bucket
from millwright.llm.posting_blocks import (
    SEGMENT_DOCUMENTS,
    SEGMENT_SCHEMA,
    SEPARATORS,
    TopKCollector,
    BM25Scorer,
    Segment,
    build_segment,
)
from millwright.llm.support import (
    counts_to_offsets,
    iter_text_chunks,
    iter_batches_with_cleanup,
    utf8,
)
from millwright.llm.words import Words, store_large_rows
from millwright.operators.sorting import top_k_per_group
from millwright.runtime import (
    create_local_df,
    checkpoint_to_parquet,
    scratch_path,
    get_tuning_setting,
)

_SCORING_SCHEMA = "documents long, terms long, saturation int, length_percent int"


def _select_id_and_text(df: DataFrame, key: ColumnLike, text: ColumnLike) -> DataFrame:
    return df.select(as_column(key).cast("long"), utf8(text)).toDF("id", "text")


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[tuple[pa.Array, Words]]:
    """Yield the ids and tokens of text chunks of about ``chunk_bytes`` bytes, each small enough for one segment."""
    for ids, texts in (batch.columns for batch in batches):
        for chunk in iter_text_chunks(texts, chunk_bytes):
            for start in range(0, len(chunk), SEGMENT_DOCUMENTS):
                segment_texts = chunk[start : start + SEGMENT_DOCUMENTS]
                yield ids[: len(segment_texts)], Words.of(segment_texts, SEPARATORS)
                ids = ids[len(segment_texts) :]


def _count_documents_and_terms(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, words in _tokenize_batches(batches):
        yield pa.record_batch(
            {
                "documents": [int(np.count_nonzero(words.per_text))],
                "terms": [len(words.starts)],
            }
        )


def _terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, words in _tokenize_batches(batches):
        terms, codes = words.coded()
        query_ids = ids.take(np.repeat(np.arange(len(ids)), words.per_text))
        yield pa.record_batch({"query_id": query_ids, "term": terms.take(codes)})


def _search_partition(
    batches: Iterable[pa.RecordBatch], query_terms: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k documents in a partition's segments. ``query_terms`` has one row per query and term."""
    queries = query_terms["query_id"].dictionary_encode(null_encoding="encode")
    query_indices = queries.indices.to_numpy()
    weights = query_terms["weight"].to_numpy()
    collectors = [TopKCollector(k) for _ in queries.dictionary]
    for segment in (
        Segment(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    ):
        term_indices = (
            pc.index_in(query_terms["term"], segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        order = np.lexsort((term_indices, query_indices))
        order = order[term_indices[order] >= 0]
        offsets = counts_to_offsets(np.bincount(query_indices[order]))
        for collector, start, stop in zip(collectors, offsets, offsets[1:]):
            if start < stop:
                segment.search(
                    term_indices[order[start:stop]],
                    weights[order[start:stop]],
                    collector,
                )
    scores, is_null, doc_ids = np.hstack([c.held for c in collectors])
    query_ids = queries.dictionary.take(
        np.repeat(np.arange(len(collectors)), [c.held.shape[1] for c in collectors])
    )
    yield pa.record_batch(
        {
            "query_id": query_ids,
            "doc_id": pa.array(doc_ids, mask=is_null > 0),
            "score": scores,
        }
    )


@dataclass(frozen=True)
class LexicalIndex:
    """A corpus's index segments and the corpus-wide statistics used to compute their summaries."""

    segments: DataFrame
    scoring: BM25Scorer

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        key: ColumnLike = "doc_id",
        text: ColumnLike = "text",
        saturation: int = 20,
        length_percent: int = 50,
        folder: str | None = None,
    ) -> "LexicalIndex":
        """Build a full-text index in a new ``folder``, or in scratch storage for the application's lifetime.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Texts are never
        truncated. Null and empty texts have no terms and do not count as documents. All other rows count, including
        duplicates and rows with null keys. Other columns are not read, and empty input produces an empty index.
        """
        if saturation < 0 or not 0 <= length_percent <= 100:
            raise ValueError(
                "The saturation must not be negative, and the length's share must be a percentage."
            )
        spark = docs.sparkSession
        texts_df = _select_id_and_text(docs, key, text)
        folder = folder or scratch_path(spark, "lexical-index")
        totals = (
            texts_df.mapInArrow(
                _count_documents_and_terms, "documents long, terms long"
            )
            .groupBy()
            .sum()
            .fillna(0)
            .first()
        )
        scorer = BM25Scorer(*totals, saturation, length_percent)
        segment_bytes = get_tuning_setting(spark, "segmentBytes", 1 << 23)
        block_size = get_tuning_setting(spark, "postingsPerBlock", 32)

        def build_segments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            non_empty = (
                (ids, words)
                for ids, words in _tokenize_batches(batches, segment_bytes)
                if len(words.starts)
            )
            return iter_batches_with_cleanup(
                build_segment(ids, words, scorer, block_size)
                for ids, words in non_empty
            )

        segments_df = store_large_rows(
            texts_df.mapInArrow(build_segments, SEGMENT_SCHEMA), f"{folder}/segments"
        )
        create_local_df(spark, [astuple(scorer)], _SCORING_SCHEMA).write.parquet(
            f"{folder}/scoring"
        )
        return cls(segments_df, scorer)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LexicalIndex":
        """Load a previously built index from ``folder``."""
        scorer = BM25Scorer(*spark.read.parquet(f"{folder}/scoring").first())
        return cls(
            spark.read.schema(SEGMENT_SCHEMA).parquet(f"{folder}/segments"), scorer
        )

    def search(
        self,
        queries: DataFrame,
        key: ColumnLike,
        text: ColumnLike = "text",
        k: int = 50,
    ) -> DataFrame:
        """Return each query's top ``k`` documents as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

        Only positive scores are returned. Ties are broken by ascending id, nulls last. Terms are deduplicated within a
        query, and rows with the same key, including null, form one query. Queries are never truncated; a null or empty
        query returns no results.
        """
        if k < 1:
            raise ValueError("At least one document must be asked for.")
        spark = self.segments.sparkSession
        schema = "query_id long, doc_id long, score long"
        weighted_terms_df = checkpoint_to_parquet(
            self._weighted_terms(_select_id_and_text(queries, key, text))
        )
        num_buckets = math.ceil(
            weighted_terms_df.count()
            / get_tuning_setting(spark, "queryTermsPerPass", 1 << 17)
        )

        def search_query_bucket(bucket: int) -> Iterator[DataFrame]:
            query_terms = weighted_terms_df.filter(
                hash_bucket(num_buckets, "query_id") == bucket
            ).toArrow()
            if len(query_terms):
                (query_batch,) = query_terms.combine_chunks().to_batches()
                yield checkpoint_to_parquet(
                    self.segments.mapInArrow(
                        lambda batches: iter_batches_with_cleanup(
                            _search_partition(batches, query_batch, k)
                        ),
                        schema,
                    )
                )

        candidate_dfs = [
            df for bucket in range(num_buckets) for df in search_query_bucket(bucket)
        ]
        candidates_df = reduce(
            DataFrame.union, candidate_dfs, create_local_df(spark, [], schema)
        )
        ranked_df = top_k_per_group(
            candidates_df, "query_id", [desc("score"), "doc_id"], k, "rank"
        )
        return ranked_df.select("query_id", col("rank").cast("int"), "doc_id", "score")

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return each query's distinct terms with their ``weight``: the inverse document frequency scaled by 1000."""
        query_terms_df = checkpoint_to_parquet(
            queries.mapInArrow(_terms, "query_id long, term binary").distinct()
        )
        doc_freqs_df = self.segments.select(
            inline(arrays_zip("terms", "holders"))
        ).toDF("term", "holders")
        idf_ratio = lit(2.0 * self.scoring.documents + 2) / (2 * F.sum("holders") + 1)
        weight = floor(1000 * log(idf_ratio)).alias("weight")
        weights_df = (
            doc_freqs_df.join(query_terms_df, "term", "left_semi")
            .groupBy("term")
            .agg(weight)
        )
        return query_terms_df.join(weights_df.filter("weight > 0"), "term")
