"""Content-addressed WARC storage: payloads are deduplicated by SHA-256 and raw headers are stored separately."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from millwright.llm.support import iter_texts, transient_shuffles, utf8
from millwright.llm.warc_files import RECORD_PARTS, header_field
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.stored import exists

_HEADERS_SCHEMA = "file string, position long, warc_header binary, http_header binary, trailer binary, digest string"
_PAYLOADS_SCHEMA = "digest string, packed binary"
_BATCH_BYTES = 1 << 23
# WARC 1.1 profile for a revisit record whose payload is identical to an earlier one.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _digest(payload: Column) -> Column:
    return sha2(payload, 256)


def _compress_payloads(payloads: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, iter_texts(payloads)), pa.binary()
    )


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress the ``payload`` column, keeping output batch sizes bounded regardless of the compression ratio."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        payload_index = batch.schema.get_field_index("payload")
        payloads = []
        buffered_bytes = 0
        for rows_read, compressed in enumerate(iter_texts(batch[payload_index]), 1):
            payloads.append(compressed and decompress(compressed))
            buffered_bytes += len(payloads[-1])
            if buffered_bytes >= _BATCH_BYTES or rows_read == len(batch):
                yield batch[rows_read - len(payloads) : rows_read].set_column(
                    payload_index, "payload", pa.array(payloads, pa.binary())
                )
                payloads, buffered_bytes = [], 0


def _deduplicate_payloads(df: DataFrame, payload: Column) -> DataFrame:
    """Deduplicate payloads on both digest and content. Each task drops its local duplicates before the shuffle."""
    compressed_df = df.filter(length(payload) > 0).select(
        _digest(payload), arrow_udf(_compress_payloads, "binary")(payload)
    )
    return compressed_df.toDF("digest", "packed").distinct()


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _sanitize_target_uri(url_col: str) -> Column:
    """Percent-encode whitespace in a URL to prevent header injection."""
    uri = coalesce(nullif(url_col, lit("")), lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record_id(*key_cols: Column | str) -> Column:
    """Derive a deterministic UUID from the key columns, so IDs are stable across task retries and reruns."""
    hex_digest = sha2(to_json(struct(*key_cols)), 256)
    return regexp_replace(
        hex_digest, r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


@dataclass(frozen=True)
class Archive:
    """WARC records split into a headers table and a payloads table.

    ``headers`` holds each record without its payload, plus the payload's ``digest``, which is null for an empty
    payload. ``payloads`` holds one row per digest, with the compressed bytes in ``packed``. Digests are always computed
    from the payload rather than taken from a header, and are verified on every read.
    """

    headers: DataFrame
    payloads: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> "Archive":
        """Build an archive from ``read_warc`` output. Null parts become empty; duplicate records each keep a header."""
        payload = utf8("payload")
        header_cols = [
            utf8(part).alias(part) for part in RECORD_PARTS if part != "payload"
        ]
        digest = when(length(payload) > 0, _digest(payload)).alias("digest")
        return cls(
            records.select("file", "position", *header_cols, digest),
            _deduplicate_payloads(records, payload),
        )

    @classmethod
    def of_pages(
        cls,
        pages: DataFrame,
        key_col: str = "page_id",
        url_col: str = "url",
        html_col: str = "html",
        captured_at: str = "1970-01-01T00:00:00Z",
        min_revisit_bytes: int = 100,
    ) -> "Archive":
        """Build an archive with one record per row, dated ``captured_at``, with its integer key in ``Page-ID``.

        Among rows with identical payloads of at least ``min_revisit_bytes``, the first by key and then URL becomes a
        response record and the rest become revisit records. Null HTML becomes an empty payload, a null URL becomes
        ``about:blank``, and a null key sorts last and is omitted from the header. Duplicate rows yield duplicate
        records. Other columns are ignored, and empty input yields an empty archive. HTML is never truncated, and
        payloads are compared only by digest when selecting the responses.
        """
        payload = utf8(html_col)
        captures = checkpoint_to_parquet(
            pages.select(
                col(key_col).cast("long"),
                _sanitize_target_uri(url_col),
                _digest(payload),
                length(payload),
            )
            .toDF("id", "uri", "digest", "size")
            .withColumn("record", _record_id("id", "uri", "digest", lit(captured_at)))
        )
        first_captures = checkpoint_to_parquet(
            captures.filter(col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.min(struct(isnull("id"), "id", "uri", "record")).alias("first"),
                count("*").alias("copies"),
            )
            .filter("copies > 1")
        )
        is_revisit = coalesce(col("first.record") != col("record"), lit(False))
        stored_size = when(is_revisit, 0).otherwise(col("size"))
        http_header = _build_header(
            "HTTP/1.1 200 OK",
            {
                "Content-Type": lit("text/html; charset=utf-8"),
                "Content-Length": col("size"),
            },
        )
        fields = {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": col("record"),
            "WARC-Date": lit(captured_at),
            "WARC-Target-URI": col("uri"),
            "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
            "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": when(is_revisit, col("first.record")),
            "WARC-Refers-To-Target-URI": when(is_revisit, col("first.uri")),
            "WARC-Refers-To-Date": when(is_revisit, captured_at),
            "Page-ID": col("id"),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http_header) + stored_size,
        }
        headers = captures.join(first_captures, "digest", "left").select(
            lit(None).cast("string").alias("file"),
            col("id").alias("position"),
            _build_header("WARC/1.1", fields).alias("warc_header"),
            http_header.alias("http_header"),
            lit(b"\r\n\r\n").alias("trailer"),
            when(stored_size > 0, col("digest")).alias("digest"),
        )
        return cls(headers, _deduplicate_payloads(pages, payload))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Archive":
        """Load the archive stored in ``folder``."""
        headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{folder}/headers")
        return cls(
            headers, spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{folder}/payloads")
        )

    def add_to(self, folder: str) -> "Archive":
        """Append the headers and payloads not already in ``folder`` and return the merged archive.

        The operation is idempotent. Payloads are written first, so a failed run never leaves a header without its
        payload. Concurrent writers are not supported.
        """
        spark = self.headers.sparkSession
        headers = self.headers
        payloads = self.payloads
        if exists(spark, f"{folder}/payloads"):
            payloads = payloads.join(
                spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{folder}/payloads"),
                "digest",
                "left_anti",
            )
        if exists(spark, f"{folder}/headers"):
            existing_headers = spark.read.schema(_HEADERS_SCHEMA).parquet(
                f"{folder}/headers"
            )
            header_hash = xxhash64("warc_header")
            incoming_hashes = checkpoint_to_parquet(
                headers.select(header_hash.alias("mark")).distinct()
            )
            headers = headers.exceptAll(
                existing_headers.join(
                    incoming_hashes, header_hash == col("mark"), "left_semi"
                )
            )
        with transient_shuffles(spark):
            payloads.write.parquet(f"{folder}/payloads", "append", compression="zstd")
            headers.write.parquet(f"{folder}/headers", "append", compression="zstd")
        merged = Archive.load(spark, folder)
        if not merged.payloads.groupBy("digest").count().filter("count > 1").isEmpty():
            raise ValueError(f"{folder} holds two payloads under one digest.")
        return merged

    def records(self) -> DataFrame:
        """Reconstruct the records byte for byte in ``read_warc`` format. A missing or corrupt payload fails the job.

        Once the archive is stored, Spark can split a skewed join partition caused by many records sharing one payload.
        """
        payload = col("payload")
        digest = col("digest")
        integrity_error = raise_error(
            concat(lit("The archive lacks the true payload of digest "), digest)
        )
        joined_df = self.headers.filter(digest.isNotNull()).join(
            self.payloads, "digest", "left"
        )
        compressed_df = joined_df.withColumn("payload", utf8("packed")).drop("packed")
        verified_payload = when(_digest(payload) == digest, payload).otherwise(
            integrity_error
        )
        decompressed_df = compressed_df.mapInArrow(
            _decompress_batches, compressed_df.schema.toNullable()
        ).withColumn("payload", verified_payload)
        header_only_df = self.headers.filter(digest.isNull()).withColumn(
            "payload", lit(b"")
        )
        return decompressed_df.unionByName(header_only_df).select(
            "file", "position", *RECORD_PARTS
        )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest`` and ``record_type`` for each response and revisit.

    A revisit takes the size and digest computed from the response it refers to, and that response's page ID as
    ``refers_to``. These are null if the response is not in ``records``. Duplicate records yield duplicate rows, and
    empty input returns no rows.
    """
    fields = {
        "record_type": "WARC-Type",
        "record": "WARC-Record-ID",
        "original": "WARC-Refers-To",
    }
    payload = utf8("payload")
    is_response = col("record_type") == "response"
    metadata_df = checkpoint_to_parquet(
        records.select(
            *[
                header_field("warc_header", field).alias(name)
                for name, field in fields.items()
            ],
            struct(
                header_field("warc_header", "Page-ID")
                .try_cast("long")
                .alias("page_id"),
                length(payload).cast("long").alias("payload_bytes"),
                _digest(payload).alias("payload_digest"),
            ).alias("own"),
        )
    )
    responses = checkpoint_to_parquet(
        metadata_df.filter(is_response)
        .groupBy("record")
        .agg(F.min("own"))
        .toDF("original", "response")
    )
    return (
        metadata_df.filter(col("record_type") == "revisit")
        .join(responses, "original", "left")
        .unionByName(metadata_df.filter(is_response).withColumn("response", col("own")))
        .select(
            "own.page_id",
            "response.payload_bytes",
            "response.payload_digest",
            "record_type",
            when(~is_response, col("response.page_id")).alias("refers_to"),
        )
    )
