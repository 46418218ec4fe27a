"""Readers that stream lines from text files in zip and tar archives, so memory use is independent of member size.

Archives are read in parallel, each by a single task. Each is validated in a first pass so that a corrupt archive never
produces partial output. Every line is returned with its ``member``, a zero-based ``line_no`` and ``readable`` set to
true. A corrupt archive produces a single row with ``readable`` set to false.
"""

import io
import json
import math
import tarfile
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_csv
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from millwright.runtime import open_file, task_count

_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)
_LINE_SCHEMA = "member string, line_no long, line string, readable boolean"
_LINE_ARROW_SCHEMA = pa.schema(
    {
        "member": pa.string(),
        "line_no": pa.int64(),
        "line": pa.string(),
        "readable": pa.bool_(),
    }
)
_CHARS_PER_CHUNK = 1 << 20
_ARCHIVES_PER_TASK = 64


def _members(source: BinaryIO, pattern: str) -> Iterator[tuple[str, BinaryIO]]:
    source.seek(0)
    if source.read(2) == b"PK":
        with zipfile.ZipFile(source) as archive:
            matches = (
                info
                for info in archive.infolist()
                if fnmatchcase(info.filename, pattern) and not info.is_dir()
            )
            yield from ((info.filename, archive.open(info)) for info in matches)
        return
    source.seek(0)
    with tarfile.open(fileobj=source) as archive:
        matches = (
            info
            for info in archive
            if fnmatchcase(info.name, pattern) and info.isfile()
        )
        yield from ((info.name, archive.extractfile(info)) for info in matches)


def _iter_text_chunks(member: BinaryIO, encoding: str) -> Iterator[str]:
    """Yield an archive member's text in chunks that end on line boundaries."""
    with io.TextIOWrapper(member, encoding, newline="\n") as stream:
        while chunk := stream.read(_CHARS_PER_CHUNK) + stream.readline():
            yield chunk


def archive_lines(
    source: BinaryIO, member_pattern: str = "*", encoding: str = "utf-8"
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of an open archive in batches of about 1 MB, with LF and CRLF line endings stripped."""
    try:
        for _, member in _members(source, member_pattern):
            deque(_iter_text_chunks(member, encoding), maxlen=0)
    except _CORRUPT_ARCHIVE_ERRORS:
        yield pa.record_batch([[None], [None], [None], [False]], _LINE_ARROW_SCHEMA)
        return
    for name, member in _members(source, member_pattern):
        line_offset = 0
        for chunk in _iter_text_chunks(member, encoding):
            lines = chunk.replace("\r\n", "\n").removesuffix("\n").split("\n")
            line_numbers = np.arange(line_offset, line_offset + len(lines))
            line_offset = line_offset + len(lines)
            columns = [
                pa.repeat(name, len(lines)),
                line_numbers,
                lines,
                pa.repeat(True, len(lines)),
            ]
            yield pa.record_batch(columns, _LINE_ARROW_SCHEMA)


def _prepend_constant_column(
    batches: Iterator[pa.RecordBatch], name: str, value
) -> Iterator[pa.RecordBatch]:
    return (
        batch.add_column(0, name, pa.repeat(value, len(batch))) for batch in batches
    )


def unpack_lines(
    archives: DataFrame, member_pattern: str = "*", encoding: str = "utf-8"
) -> DataFrame:
    """Extract lines from the archives in the binary column ``packed``, tagging each line with its ``file_id``."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(*batch.columns):
                line_batches = archive_lines(
                    io.BytesIO(content.as_py()), member_pattern, encoding
                )
                yield from _prepend_constant_column(line_batches, "file_id", file_id)

    return archives.select(col("file_id").cast("long"), "packed").mapInArrow(
        unpack_batches, f"file_id long, {_LINE_SCHEMA}"
    )


class _ArchiveReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.paths = (
            json.loads(options["paths"])
            if "paths" in options
            else list(filter(None, [options.get("path")]))
        )
        self.members = options.get("members", "*"), options.get("encoding", "utf-8")
        self.tasks = max(
            int(options.get("tasks", 1)),
            math.ceil(len(self.paths) / _ARCHIVES_PER_TASK),
        )

    def partitions(self) -> list[InputPartition]:
        num_partitions = max(min(self.tasks, len(self.paths)), 1)
        return [
            InputPartition(self.paths[i::num_partitions]) for i in range(num_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            with open_file(path) as source:
                yield from _prepend_constant_column(
                    archive_lines(source, *self.members), "archive", path
                )


class ArchiveSource(DataSource):
    """The ``archive_lines`` data source, which reads archives of any size from file systems supported by PyArrow.

    Options are ``members`` (a glob pattern for member names), ``encoding`` and ``tasks`` (the minimum number of
    tasks, capped at the number of archives).
    """

    @classmethod
    def name(cls) -> str:
        return "archive_lines"

    def schema(self) -> str:
        return f"archive string, {_LINE_SCHEMA}"

    def reader(self, schema) -> DataSourceReader:
        return _ArchiveReader(self.options)


def read_archive_lines(
    spark: SparkSession, glob: str, member_pattern: str = "*", encoding: str = "utf-8"
) -> DataFrame:
    """Read lines from the archives in a directory or matching a glob, tagging each line with its ``archive`` path."""
    spark.dataSource.register(ArchiveSource)
    paths = sorted(spark.read.format("binaryFile").load(glob).inputFiles())
    options = {
        "members": member_pattern,
        "encoding": encoding,
        "tasks": task_count(spark),
    }
    return spark.read.load(paths, ArchiveSource.name(), **options)


def read_archives(
    spark: SparkSession,
    glob: str,
    schema: str,
    member_pattern: str = "*",
    encoding: str = "utf-8",
    **csv_options: str,
) -> DataFrame:
    """Parse the delimited files inside archives using ``schema``. Pass ``header="true"`` to skip their header rows."""
    first_data_line = int(str(csv_options.pop("header", "false")).lower() == "true")
    return (
        read_archive_lines(spark, glob, member_pattern, encoding)
        .filter((col("line_no") >= first_data_line) & (col("line") != ""))
        .select("member", from_csv("line", schema, csv_options).alias("row"))
        .select("member", "row.*")
    )
