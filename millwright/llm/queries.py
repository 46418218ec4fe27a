"""Jobs that run the corpus operators on full tables. Each takes a Spark session and the data directory."""

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    xxhash64,
)

from millwright.llm.bpe import BytePairCodec
from millwright.llm.collocations import find_collocations
from millwright.llm.decontamination import with_benchmark_matches
from millwright.llm.lexical_search import LexicalIndex
from millwright.llm.passages import bytes_outside_spans, with_repeated_spans
from millwright.llm.quality import QualityModel, fit_quality
from millwright.llm.sharding import assign_shards
from millwright.llm.simhash import near_duplicate_groups
from millwright.llm.support import iter_text_chunks, readable, transient_shuffles, utf8
from millwright.llm.top_k import quantize, top_inner_products
from millwright.llm.toxicity import fit_severity
from millwright.llm.url_filter import extract_alias_links, filter_urls, create_rules_df
from millwright.llm.vocabularies import read_ranks, tokenizer_file
from millwright.llm.warc_files import read_warc, write_warc
from millwright.llm.web_archive import Archive, build_capture_index
from millwright.llm.word_pieces import WordPieceCounter
from millwright.runtime import scratch_path, repartition_small_scan
from millwright.sources.tables import read_parquet, read_table, table_path

QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Default URL rules as (action, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents", "doc_id", "text")
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return read_parquet(
        spark, table_path(data_dir, "benchmark"), schema="item_id long, text string"
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on all labelled documents outside the holdout set."""
    return fit_quality(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the IDs and the decoded bytes.

    Encoding and decoding run on the same worker, one megabyte of text at a time. Null and empty texts produce no
    tokens, long texts are never truncated, and ties in merge rank go to the leftmost pair. Each input row produces one
    output row, including duplicates and rows with null keys. Other columns are ignored. Empty input returns no rows.
    """
    codec = BytePairCodec(
        read_ranks(docs.sparkSession, tokenizer_file(VOCABULARY_FILE, tokenizer_dir))
    )

    def encode_and_decode(keys: pa.Array, texts: list[str]) -> pa.RecordBatch:
        token_ids = codec.encode_texts(texts)
        columns = {
            "doc_id": keys,
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            "decoded_sha256": [
                sha256(text).hexdigest()
                for text in codec.decode_lists(token_ids).to_pylist()
            ],
            "token_ids": token_ids,
        }
        return pa.record_batch(columns)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in (batch.columns for batch in batches):
            for chunk in iter_text_chunks(texts):
                yield encode_and_decode(keys[: len(chunk)], chunk)
                keys = keys[len(chunk) :]

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    return docs.select(
        col("doc_id").cast("long"), readable("text").alias("text")
    ).mapInArrow(encode_batches, schema)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the minimum ID in its component (Hamming distance <= 2)."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_by_inner_product(
    spark: SparkSession, data_dir: str, k: int = 10, query_step: int = 100
) -> DataFrame:
    """Return the exact top ``k`` neighbours for vector IDs divisible by ``query_step``, after quantizing to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add all pages to a content-addressed archive, export it as WARC files, and return their capture index.

    Within ``output``, the two archive tables go under ``store`` and the files under ``warc``. Reruns are idempotent.
    """
    output_dir = output or scratch_path(spark, "archive")
    with transient_shuffles(spark):
        archive = Archive.of_pages(read_table(spark, data_dir, "pages")).add_to(
            f"{output_dir}/store"
        )
        write_warc(archive.records(), f"{output_dir}/warc")
    return build_capture_index(read_warc(spark, f"{output_dir}/warc"))


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Measure how much of each document duplicates passages from earlier documents, and hash the remaining bytes."""
    return with_repeated_spans(_read_documents(spark, data_dir), length=length).select(
        "doc_id",
        F.length(utf8("text")).cast("long").alias("n_bytes"),
        aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans("text", "spans"), 256).alias("kept_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity flag and severity from 0 (none) to 3, training outside the holdout set."""
    docs = _read_documents(spark, data_dir)
    model = fit_severity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = docs.select("doc_id", model.severity("text").alias("severity"))
    return scored.select(
        "doc_id", (col("severity.grade") > 0).alias("toxic"), "severity.*"
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, error_rate: float = 0.1
) -> DataFrame:
    """Report each document's benchmark matches and minimum distance, allowing ``error_rate`` edits per character."""
    docs_with_matches = with_benchmark_matches(
        _read_documents(spark, data_dir),
        read_benchmark(spark, data_dir),
        error_rate=error_rate,
    )
    return docs_with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").alias("n_items"),
        array_min("matches.distance").alias("least_distance"),
        col("matches.item_id").alias("items"),
    )


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through BPE, returning its token count and digests of the encoded and decoded forms."""
    return encode_documents(_read_documents(spark, data_dir), tokenizer_dir).drop(
        "token_ids"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document. A leading space marks a word-initial piece."""
    counter = WordPieceCounter(
        read_ranks(spark, tokenizer_file(VOCABULARY_FILE, tokenizer_dir))
    )
    doc_counts = _read_documents(spark, data_dir).select(
        "doc_id", counter.counts("text").alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")


def url_verdicts(spark: SparkSession, data_dir: str, rules=URL_RULES) -> DataFrame:
    """Allow or block each page by its matching URL rule, falling back to its canonical and redirect aliases."""
    pages = read_table(spark, data_dir, "pages")
    return filter_urls(pages, create_rules_df(spark, rules), extract_alias_links(pages))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and holdout flag."""
    score = train_quality_model(spark, data_dir).score("text")
    scored = _read_documents(spark, data_dir).select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def phrase_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 30, top: int = 2000
) -> DataFrame:
    """Return the top collocations of two to four words for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its parts at the lowest-scoring split, and ``n`` is the
    language's total word count.
    """
    docs = repartition_small_scan(
        read_table(spark, data_dir, "documents", "lang", "text")
    )
    column_mapping = {
        "group": "lang",
        "count": "a",
        "first_count": "l",
        "rest_count": "r",
        "total": "n",
    }
    return find_collocations(docs, min_count=min_count, top=top).withColumnsRenamed(
        column_mapping
    )


def benchmark_search(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top ``k`` documents for each benchmark item, ranked by integer BM25 score."""
    index = LexicalIndex.of(_read_documents(spark, data_dir))
    return index.search(
        read_benchmark(spark, data_dir), "item_id", k=k
    ).withColumnRenamed("query_id", "item_id")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Duplicates are co-located while their shard has capacity.

    Shard row counts differ by at most one, and ``law`` records this balancing strategy. A row's shard therefore depends
    on the other rows, so ``grown_shard``, which would be derived from the key alone, is null.
    """
    text = utf8("text")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    assigned = assign_shards(doc_metadata, "doc_id", shards, group="content")
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )
