"""I/O for the word2vec text and binary formats, which are used to distribute pretrained word vectors.

Both start with a header line giving the vocabulary size and vector dimension. In the text format, each subsequent line
holds a word and its vector. In the binary format, each word is followed by a space, little-endian floats, and an
optional newline.

A pretrained model is a single multi-gigabyte file whose floats can contain any byte, so a reader starting mid-file
cannot identify record boundaries. A first pass therefore scans each split (byte range) from every space that could end
its first word. These few candidates are chained from the header to find each split's true start offset, and a second
pass parses the splits.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    regexp_replace,
    rtrim,
    split,
)

from millwright.functions.vectors import from_matrix
from millwright.runtime import (
    create_local_df,
    open_file,
    checkpoint_to_parquet,
    get_tuning_setting,
)
from millwright.sources.stored import publish_folder

SCHEMA = "word string, vector array<float>"
MAX_WORD_BYTES = 1 << 16


@dataclass(frozen=True)
class _BinaryFile:
    """A word2vec binary file with ``words`` records from offset ``start``, each with a ``vector_bytes``-byte vector."""

    path: str
    length: int
    start: int
    words: int
    vector_bytes: int

    @classmethod
    def at(cls, path: str) -> "_BinaryFile":
        with open_file(path) as source:
            header = re.match(rb"(\d+) (\d+)\r?\n", source.read(64))
            if not header:
                raise ValueError(
                    f"{path} does not begin with the numbers of words and dimensions."
                )
            return cls(
                path, source.size(), header.end(), int(header[1]), 4 * int(header[2])
            )

    def crossings(self, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield (space offset, record count, end offset) for each space that could end a split's first word."""
        data = self._bytes(start, end + MAX_WORD_BYTES)
        memo: dict[int, tuple[int, int]] = {}
        for candidate in (match.start() for match in re.finditer(b" ", data)):
            visited, space_pos = [], candidate
            while space_pos >= 0 and space_pos not in memo:
                visited.append(space_pos)
                record_end = space_pos + 1 + self.vector_bytes
                space_pos = (
                    data.find(b" ", record_end) if record_end < end - start else -1
                )
            # Wrong candidates quickly converge on true record boundaries, so most of a split is scanned only once.
            n_records, end_offset = (
                memo[space_pos] if space_pos >= 0 else (0, record_end)
            )
            memo |= {
                space_pos: (n_records + len(visited) - i, end_offset)
                for i, space_pos in enumerate(visited)
            }
            yield start + candidate, memo[candidate][0], start + end_offset
            if candidate > data.index(b" ") + self.vector_bytes:
                return

    def range_starts(
        self, candidates: Iterable[tuple[int, int, int, int]], split_size: int
    ) -> list[int]:
        """Resolve candidates, tagged by split index, into each split's first record offset and the final end offset."""
        starts, n_words = [self.start], 0
        for split_index, space_pos, n_records, end_offset in sorted(candidates):
            if (
                starts[-1] - self.start
            ) // split_size == split_index and space_pos >= starts[-1]:
                starts.append(end_offset)
                n_words += n_records
        if n_words != self.words or not 0 <= self.length - starts[-1] <= 1:
            raise ValueError(
                f"{self.path} is damaged: it does not hold exactly the {self.words} words of its header."
            )
        return starts

    def records(self, start: int, end: int) -> pa.RecordBatch:
        """Parse the words and vectors between two record boundaries."""
        data = self._bytes(start, end)
        words = []
        float_bytes = bytearray()
        offset = 0
        while offset < len(data):
            space_pos = data.index(b" ", offset)
            words.append(data[offset:space_pos].lstrip(b"\n").decode(errors="replace"))
            offset = space_pos + 1 + self.vector_bytes
            float_bytes += data[space_pos + 1 : offset]
        vectors = np.frombuffer(float_bytes, "<f4").reshape(len(words), -1)
        return pa.record_batch({"word": words, "vector": from_matrix(vectors)})

    def _bytes(self, start: int, end: int) -> bytes:
        with open_file(self.path) as source:
            return source.read_at(min(end, self.length) - start, start)


def read_binary_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``vector`` rows in parallel from a single uncompressed word2vec binary file.

    Words can be up to ``MAX_WORD_BYTES`` long, and invalid UTF-8 is decoded as replacement characters. Raises
    ``ValueError`` if the file is truncated or does not match its header.
    """
    files = spark.read.format("binaryFile").load(path).inputFiles()
    if len(files) != 1:
        raise ValueError(f"{path} must name one file that is not empty.")
    file = _BinaryFile.at(files[0])
    split_size = get_tuning_setting(spark, "vectorFileRangeBytes", 1 << 25)
    offsets = range(file.start, file.length, split_size)

    def scan_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i in (i for batch in batches for i in batch["id"].to_pylist()):
            if candidates := [
                (i, *candidate)
                for candidate in file.crossings(offsets[i], offsets[i] + split_size)
            ]:
                yield pa.record_batch({"crossing": candidates})

    def parse_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            file.records(*bounds[i])
            for batch in batches
            for i in batch["id"].to_pylist()
        )

    # Small enough to collect: each split yields about one row per space byte in two records.
    candidates_df = spark.range(
        len(offsets), numPartitions=len(offsets) or 1
    ).mapInArrow(scan_splits, "crossing array<long>")
    bounds = list(
        pairwise(
            file.range_starts(
                (row.crossing for row in candidates_df.collect()), split_size
            )
        )
    )
    return spark.range(len(bounds), numPartitions=len(bounds) or 1).mapInArrow(
        parse_splits, SCHEMA
    )


def read_text_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``vector`` rows from text files with optional headers. Non-numeric components fail the read."""
    lines_df = (
        spark.read.text(path)
        .select(rtrim("value").alias("line"))
        .filter(r"line NOT RLIKE '^(\\d+ \\d+)?$'")
    )
    fields_df = lines_df.select(split("line", " ").alias("fields"))
    return fields_df.selectExpr(
        "fields[0] AS word",
        "CAST(slice(fields, 2, size(fields)) AS array<float>) AS vector",
    )


def write_text_vectors(vectors_df: DataFrame, path: str) -> None:
    """Publish ``word`` and ``vector`` rows as part files that form one text file when concatenated in name order.

    The format does not allow whitespace in a word, so it is replaced with underscores, as is usual for phrases.
    """
    spark = vectors_df.sparkSession
    df = checkpoint_to_parquet(vectors_df.select("word", "vector").dropna())
    n_words, min_dim, max_dim = df.selectExpr(
        "count(*)", "min(size(vector))", "max(size(vector))"
    ).first()
    if min_dim != max_dim:
        raise ValueError("The vectors are not equally long.")
    components = col("vector").cast("array<float>").cast("array<string>")
    lines_df = df.select(
        concat_ws(
            " ", regexp_replace("word", r"\s", "_"), array_join(components, " ", "NaN")
        )
    )
    header_df = create_local_df(spark, [(f"{n_words} {max_dim or 0}",)], "line string")
    publish_folder(spark, path, header_df.union(lines_df).write.text)
