"""LLM corpus pipeline: quality filtering, near-duplicate and substring deduplication, decontamination, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve their
input columns. Every stage handles nulls, empty or very long texts, duplicate rows, extra columns and empty input; see
the stage and operator docstrings for the behaviour in each case.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from millwright.llm.decontamination import decontaminate, drop_residual_contamination
from millwright.llm.passages import remove_repeated_spans
from millwright.llm.queries import (
    QUALITY_THRESHOLD,
    encode_documents,
    train_quality_model,
    read_benchmark,
)
from millwright.llm.simhash import drop_near_duplicates
from millwright.llm.support import transient_shuffles, unique_column_name
from millwright.runtime import checkpoint_to_parquet, repartition_small_scan
from millwright.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using a classifier trained on the labelled documents in ``sf_dir``.

    Rows are scored independently on their full text, so duplicates get the same result. The threshold is inclusive.
    """
    non_blank_docs = repartition_small_scan(docs).filter(col("text").rlike(r"(?U)\S"))
    return non_blank_docs.filter(
        train_quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster. Null, empty and blank texts form one cluster.

    Exactly one row is kept when ids tie, including duplicate rows. A null id is kept only if its cluster has no other.
    """
    return drop_near_duplicates(
        repartition_small_scan(docs), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, and drop documents with no text left.

    Null and empty texts and rows with a null id are unchanged. Rows that share an id, including duplicate rows, are not
    deduplicated against each other. ``n_chars`` is recomputed where it matched the original text length.
    """
    if ("n_chars", "bigint") not in docs.dtypes:
        return remove_repeated_spans(repartition_small_scan(docs), length=50)
    flag_col = unique_column_name("counted", docs.columns)
    length = F.length("text")
    deduped = remove_repeated_spans(
        repartition_small_scan(docs).withColumn(flag_col, col("n_chars") == length),
        length=50,
    )
    return deduped.withColumn(
        "n_chars", when(col(flag_col), length).otherwise(col("n_chars"))
    ).drop(flag_col)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or a fragment of one left by substring deduplication.

    Fragments are detected by looking up the original documents in ``sf_dir`` by id. Null and empty texts are kept. Rows
    are checked independently, so duplicates get the same result. Items shorter than eight characters raise an error.
    """
    benchmark = read_benchmark(spark, sf_dir)
    raw_docs = repartition_small_scan(
        read_table(spark, sf_dir, "documents", "doc_id", "text")
    )
    return decontaminate(
        drop_residual_contamination(repartition_small_scan(docs), raw_docs, benchmark),
        benchmark,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as BPE ``token_ids``, with digests of the ids and of the decoded text.

    Null and empty texts have no tokens. Returns one row per input row, duplicates included. Tied ranks merge leftmost first.
    """
    return encode_documents(repartition_small_scan(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with transient_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
