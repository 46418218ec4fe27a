"""A sparse document-term matrix that is stored once, for iterative fits that make many passes over a corpus.

Whole documents are packed into blocks of bounded size and stored as bucketed Parquet. In each pass, a block receives
one model row per distinct term and returns one row of partial sums per term. The matrix entries are never shuffled,
and a task only holds the part of the vocabulary that its block uses.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    posexplode,
    sort_array,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.columns import ColumnLike, as_column
from millwright.functions.vectors import from_matrix, to_matrix
from millwright.operators.colocation import Colocated, bucketed
from millwright.operators.text.weights import TfIdf
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting

_ENTRIES_PER_BATCH = 1 << 16
_ARRAY_FIELDS = ["owners", "sizes", "places", "counts", "factors"]
_ENTRIES_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_FIELDS)


class Entries(NamedTuple):
    """Sparse (COO) entries of whole documents, in document order: block-local document and term indices, and values."""

    text: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, indexer: np.ndarray) -> "Entries":
        """Select entries by boolean mask or index array."""
        return Entries(*(array[indexer] for array in self))


def _to_bytes(values: np.ndarray) -> bytes:
    if values.dtype.kind == "i":
        values = values.astype(np.min_scalar_type(values.max(initial=0)))
    np.save(buffer := io.BytesIO(), values)
    return buffer.getvalue()


def _block(batches: list[pa.RecordBatch], block_id: int) -> pa.RecordBatch:
    """Pack documents into one block row. ``terms`` is sorted by code point and always starts with the empty string.

    For each document part, ``owners`` holds its document index and ``sizes`` its number of distinct terms. ``places``
    and ``counts`` hold the indices and counts of those terms, concatenated in part order.
    """
    texts, parts = (
        column.combine_chunks() for column in pa.Table.from_batches(batches).columns
    )
    tokens = parts.flatten().flatten()
    terms = (
        pc.unique(pa.chunked_array([tokens, pa.array([""], tokens.type)]))
        .drop_null()
        .sort()
    )
    cells = pc.add(
        pc.multiply(pc.list_parent_indices(parts.flatten()), len(terms)),
        pc.index_in(tokens, terms),
    )
    cells, counts = np.unique(cells.drop_null().to_numpy(), return_counts=True)
    doc_ids = pc.list_parent_indices(parts).to_numpy()
    arrays = (
        doc_ids,
        np.bincount(cells // len(terms), None, len(doc_ids)),
        cells % len(terms),
        counts,
        np.zeros(0),
    )
    labels = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in (texts, terms)
    ]
    columns = [[block_id], *labels, *([_to_bytes(values)] for values in arrays)]
    return pa.record_batch(columns, ["block", "texts", "terms", *_ARRAY_FIELDS])


def _blocks(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's documents into blocks, flushing each after the document that reaches ``capacity`` tokens."""
    block_id = TaskContext.get().partitionId() << 32
    pending = []
    remaining = capacity
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(batch["tokens"].to_numpy() + 1)
            num_rows = min(np.searchsorted(cumulative_sizes, remaining) + 1, len(batch))
            pending.append(batch[:num_rows].drop_columns("tokens"))
            batch = batch[num_rows:]
            remaining = remaining - cumulative_sizes[num_rows - 1]
            if remaining <= 0:
                yield _block(pending, block_id)
                block_id = block_id + 1
                pending = []
                remaining = capacity
    if pending:
        yield _block(pending, block_id)


def _iter_entry_batches(block: pa.Table, intercept: bool) -> Iterator[Entries]:
    """Yield entries in batches of whole documents. The fixed order gives identical documents identical sums."""
    doc_ids, sizes, term_ids, counts, idf = (
        np.load(io.BytesIO(block[name][0].as_py())) for name in _ARRAY_FIELDS
    )
    doc_ids = doc_ids.astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    doc_starts = np.flatnonzero(np.diff(doc_ids, prepend=-1))
    bounds = [
        *doc_starts[
            np.unique(offsets[doc_starts] // _ENTRIES_PER_BATCH, return_index=True)[1]
        ],
        len(doc_ids),
    ]
    for low, high in zip(bounds, bounds[1:]):
        docs = doc_ids[low:high]
        span = slice(offsets[low], offsets[high])
        entries = Entries(
            np.repeat(docs, sizes[low:high]),
            term_ids[span].astype(np.int64),
            counts[span].astype(float),
        )
        if len(idf):
            entries = entries.take(idf[entries.term] > 0)
            weights = entries.value * idf[entries.term]
            texts = entries.text - docs[0]
            entries = entries._replace(
                value=weights / np.sqrt(np.bincount(texts, weights * weights))[texts]
            )
        if intercept:
            entries = Entries(
                *map(
                    np.append, entries, (docs, np.zeros_like(docs), np.ones(len(docs)))
                )
            )
            entries = entries.take(np.argsort(entries.text, kind="stable"))
        yield entries


def _products(texts: np.ndarray, values: np.ndarray, q: np.ndarray) -> np.ndarray:
    return values * q


@dataclass(frozen=True)
class TermMatrix:
    """Stored ``blocks`` and a ``vocabulary`` that maps each ``term`` to its index (``place``) in each ``block``."""

    blocks: DataFrame
    buckets: int
    vocabulary: Colocated
    intercept: bool = False

    @classmethod
    def of_counts(
        cls, df: DataFrame, key: str, tokens: ColumnLike, merge: bool = True
    ) -> "TermMatrix":
        """Build a matrix of term counts per document. With ``merge``, rows sharing a key are parts of one document.

        ``df`` is scanned several times; call ``checkpoint_to_parquet`` first if it is expensive to compute.
        """
        spark = df.sparkSession
        terms_col = coalesce(as_column(tokens).cast("array<string>"), F.array())
        rows = df.select(col(key).alias("text"), terms_col.alias("part")).withColumn(
            "tokens", F.size("part").cast("long")
        )
        texts = rows.select("text", F.array("part").alias("parts"), "tokens")
        duplicate_keys = (
            rows.groupBy("text")
            .count()
            .where("count > 1")
            .select(col("text").alias("repeated"))
        )
        if (
            merge
            and not (duplicate_keys := checkpoint_to_parquet(duplicate_keys)).isEmpty()
        ):
            is_duplicate = col("text").eqNullSafe(col("repeated"))
            parts = rows.join(duplicate_keys, is_duplicate, "left_semi").groupBy("text")
            merged = parts.agg(sort_array(collect_list("part")), F.sum("tokens"))
            texts = texts.join(duplicate_keys, is_duplicate, "left_anti").union(merged)

        capacity = get_tuning_setting(spark, "tokensPerBlock", 1 << 22)
        (total_size,) = rows.agg(zeroifnull(F.sum(col("tokens") + 1))).first()
        target_buckets = (
            total_size // capacity + 2 * spark.sparkContext.defaultParallelism
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        key_type = rows.schema["text"].dataType.simpleString()
        schema = f"block long, texts array<{key_type}>, terms array<string>, {_ENTRIES_SCHEMA}"
        blocks = bucketed(
            texts.mapInArrow(partial(_blocks, capacity=capacity), schema),
            num_buckets,
            "block",
        )
        terms = blocks.select("block", posexplode("terms").alias("place", "term"))
        return cls(blocks, num_buckets, Colocated.by(terms, "term", "block"))

    def weighted(self, model: TfIdf, intercept: bool = False) -> "TermMatrix":
        """Return the matrix of TF-IDF weights that ``model.transform`` would produce.

        With ``intercept``, every row of the corpus also gets the empty term, with value 1.
        """

        def serialize_idf(block: pa.Table, idf_rows: pa.Table) -> pa.Table:
            idf = np.zeros(block["size"][0].as_py())
            idf[idf_rows["place"].to_numpy()] = idf_rows["factor"].to_numpy()
            return block.select(["block"]).append_column("factors", [[_to_bytes(idf)]])

        idf_df = self.vocabulary.join(
            model.frequencies.select("term", model.rarity.alias("factor")), "term"
        )
        cogrouped = self._beside(
            self.blocks.select("block", F.size("terms").alias("size")), idf_df, "factor"
        )
        block_idf = bucketed(
            cogrouped.applyInArrow(serialize_idf, "block long, factors binary"),
            self.buckets,
            "block",
        )
        blocks = self.blocks.drop("factors").join(
            block_idf.hint("shuffle_hash"), "block"
        )
        return replace(self, blocks=blocks, intercept=intercept)

    def terms(self) -> DataFrame:
        """Return each distinct ``term`` in the corpus, plus the empty term."""
        return self.vocabulary.rows.select("term").distinct()

    @staticmethod
    def _beside(blocks: DataFrame, indexed_df: DataFrame, column: str):
        right_df = indexed_df.select(col("block").alias("receiver"), "place", column)
        return blocks.groupBy("block").cogroup(right_df.groupBy("receiver"))

    def visit(
        self,
        table: DataFrame,
        on: str,
        block_fn: Callable[
            [pa.Table, Iterator[tuple[Entries, np.ndarray]]], pa.Table | None
        ],
        key_cols: list[str],
        value_schema: str,
    ) -> DataFrame:
        """Join a table's ``q`` arrays to the entries ``on`` ``text`` or ``term``, and apply ``block_fn`` to each block.

        ``block_fn`` receives the block, with the ``texts`` or ``terms`` lists requested by ``key_cols``, and batches of
        entries with one column of ``q`` per entry. It returns ``key_cols`` and the fields in ``value_schema``. Entries
        with no match in the table are dropped, and table rows with duplicate keys are summed.
        """
        key_fields = self.blocks.select(
            *[get(f"{name}s", 0).alias(name) for name in key_cols]
        ).schema
        schema = StructType([*key_fields, *StructType.fromDDL(value_schema)])
        empty_table = to_arrow_schema(schema).empty_table()
        intercept = self.intercept

        def join_entries(
            block: pa.Table, vectors: pa.Table
        ) -> Iterator[tuple[Entries, np.ndarray]]:
            indices = vectors["place"].to_numpy()
            size = block["size"][0].as_py()
            q = np.array(
                [
                    np.bincount(indices, column, size)
                    for column in to_matrix(vectors["q"]).T
                ]
            )
            has_vector = np.bincount(indices, None, size) > 0
            for entries in _iter_entry_batches(block, intercept):
                if (matched := has_vector[getattr(entries, on)]).any():
                    entries = entries.take(matched)
                    yield entries, q.take(getattr(entries, on), axis=1)

        def process_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
            result = (
                block_fn(block, join_entries(block, vectors)) if len(vectors) else None
            )
            return empty_table if result is None else result

        texts = self.blocks.select("block", posexplode("texts").alias("place", "text"))
        indexed_df = {"text": texts, "term": self.vocabulary}[on].join(
            table.select(on, "q"), on
        )
        blocks = self.blocks.select(
            "block",
            F.size(f"{on}s").alias("size"),
            *[f"{name}s" for name in key_cols],
            *_ARRAY_FIELDS,
        )
        return self._beside(blocks, indexed_df, "q").applyInArrow(process_block, schema)

    def sums(
        self,
        table: DataFrame,
        on: str,
        by: str,
        width: int,
        summand_fn: Callable[..., np.ndarray] = _products,
    ) -> DataFrame:
        """Compute ``width`` sums ``q``, grouped ``by`` text or term; by default, the matrix times the table's ``q``.

        ``summand_fn`` returns one column of summands per entry for a batch of whole documents. It receives each entry's
        document index (consecutive from 0), its value and its column of the ``q`` joined ``on`` text or term.
        """

        def sum_block(
            block: pa.Table, entry_batches: Iterator[tuple[Entries, np.ndarray]]
        ) -> pa.Table:
            keys = block[f"{by}s"][0].values
            totals = np.zeros((width, len(keys)))
            seen = np.zeros(len(keys), bool)
            for entries, q in entry_batches:
                texts = np.cumsum(np.diff(entries.text, prepend=entries.text[0]) > 0)
                indices = getattr(entries, by)
                seen[indices] = True
                for total, summands in zip(
                    totals, summand_fn(texts, entries.value, q), strict=True
                ):
                    np.add.at(total, indices, summands)
            return pa.table({by: keys.filter(seen), "q": from_matrix(totals.T[seen])})

        block_sums = self.visit(table, on, sum_block, [by], "q array<double>")
        elementwise_sum = F.array(*[F.sum(col("q")[i]) for i in range(width)]).alias(
            "q"
        )
        return (
            block_sums.groupBy(by).agg(elementwise_sum) if by == "term" else block_sums
        )
