"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of the four binary columns in ``RECORD_PARTS``, which concatenate in order to its exact bytes.
``http_header`` is empty unless the record holds an HTTP message, and ``trailer`` holds the trailing line endings.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, nullif, regexp_extract

from millwright.columns import ColumnLike
from millwright.llm.support import counts_to_offsets, iter_text_chunks, readable, utf8
from millwright.runtime import hadoop_path
from millwright.sources.stored import publish_folder

RECORD_PARTS = ("warc_header", "http_header", "payload", "trailer")

_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_BATCH_BYTES = 1 << 23


def header_field(header: ColumnLike, name: str) -> Column:
    """Extract the value of the first header field called ``name`` (case-insensitive), or null if it is missing."""
    value = regexp_extract(
        readable(utf8(header).cast("string")), rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1
    )
    return nullif(value, lit(""))


def record_bytes() -> Column:
    """Concatenate each record's parts into its raw bytes, treating null parts as empty."""
    return concat(*map(utf8, RECORD_PARTS))


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes, bytes, bytes]]:
    line = stream.readline()
    while line:
        header_lines = [line]
        while header_lines[0].startswith(b"WARC/") and header_lines[-1] not in (
            b"\r\n",
            b"\n",
            b"",
        ):
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or length_match is None:
            raise ValueError("a record lacks its version or its length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("a record is cut off")
        blank_line = (
            _BLANK_LINE.search(block) if _HTTP_CONTENT_TYPE.search(header) else None
        )
        payload_start = blank_line.end() if blank_line else 0
        trailer = []
        while (line := stream.readline()) in (b"\r\n", b"\n"):
            trailer.append(line)
        yield header, block[:payload_start], block[payload_start:], b"".join(trailer)


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: ``file``, 0-based ``position`` and ``RECORD_PARTS``.

    A corrupt file fails the job if ``strict``; otherwise the records before the corruption are returned. An empty file
    yields no rows. Each task holds one compressed file in memory and decompresses it a few records at a time.
    """

    def parse_file(file_name: str, content: bytes) -> Iterator[tuple]:
        stream = io.BytesIO(content)
        try:
            for position, parts in enumerate(
                _parse_records(
                    gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream
                )
            ):
                yield file_name, position, *parts
        except (ValueError, EOFError, OSError, zlib.error) as error:
            if strict:
                raise ValueError(f"{file_name} is damaged: {error}") from error

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_name, content in zip(*batch.columns):
                for row in parse_file(file_name.as_py(), content.as_py()):
                    rows.append(row)
                    buffered_bytes += sum(map(len, row[2:]))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(
                            list(zip(*rows)), ["file", "position", *RECORD_PARTS]
                        )
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), ["file", "position", *RECORD_PARTS])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        parse_batches,
        "file string, position long, "
        + ", ".join(f"{part} binary" for part in RECORD_PARTS),
    )


def write_warc(
    records: DataFrame,
    folder: str,
    file_bytes: int = 1 << 26,
    compression_level: int = 4,
) -> None:
    """Write records as ``.warc.gz`` files with one gzip member per record, replacing the previous export in ``folder``.

    Files roll over after the record that reaches ``file_bytes``. Spark's text writer is used, so any file system works
    and retried tasks leave no partial output. The NUL separator it appends to each row doubles as the member's last
    byte: the high byte of the uncompressed size, zero below 16 MiB. Larger records are followed by an empty member.
    """

    def compress_record(record: bytes) -> bytes:
        compressed = zlib.compress(record, compression_level, wbits=31)
        return (
            compressed + zlib.compress(b"", wbits=31) if compressed[-1] else compressed
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_written = 0
        for chunk in (
            chunk
            for batch in batches
            for chunk in iter_text_chunks(batch[0], _BATCH_BYTES)
        ):
            members = list(map(compress_record, chunk))
            *offsets, bytes_written = bytes_written + counts_to_offsets(
                [len(member) + 1 for member in members]
            )
            yield pa.record_batch(
                {
                    "volume": [offset // file_bytes for offset in offsets],
                    "member": members,
                }
            )

    def write_files(staging_dir: str) -> None:
        members_df = records.select(record_bytes().alias("record")).mapInArrow(
            compress_batches, "volume long, member binary"
        )
        lines_df = members_df.withColumn("member", col("member").cast("string"))
        lines_df.write.partitionBy("volume").text(
            staging_dir, compression="none", lineSep="\0"
        )
        file_system, root = hadoop_path(records.sparkSession, staging_dir)
        for path in (
            status.getPath()
            for status in file_system.globStatus(root.suffix("/volume=*/part-*"))
        ):
            file_name = f"{path.getName().partition('.')[0]}-{path.getParent().getName().partition('=')[2]:0>4}.warc.gz"
            if not file_system.rename(path, root.suffix(f"/{file_name}")):
                raise OSError(f"Could not rename {path} to {file_name}.")

    publish_folder(records.sparkSession, folder, write_files)
