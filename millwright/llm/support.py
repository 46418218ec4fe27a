"""Shared helpers for corpus operators: text input for Arrow UDFs, ragged arrays and shuffle file cleanup."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from millwright.columns import ColumnLike, as_column

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(text: ColumnLike) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(as_column(text).cast("binary"), lit(b""))


def readable(text: ColumnLike) -> Column:
    """Sanitize text for decoding in Python: null becomes empty and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(as_column(text), lit("")))


def iter_text_chunks(texts: pa.Array, chunk_bytes: int = 1 << 20) -> Iterator[list]:
    """Yield Arrow texts as lists of about ``chunk_bytes`` bytes, to limit the number of live Python objects."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    starts = np.flatnonzero(run_starts(chunk_ids))
    for start, stop in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:stop].to_pylist()


def iter_texts(texts: pa.Array) -> Iterator:
    """Yield each text in an Arrow array."""
    for chunk in iter_text_chunks(texts):
        yield from chunk


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def counts_to_offsets(counts) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def unique_column_name(name: str, existing_columns: list[str]) -> str:
    """Append underscores to a lowercase ``name`` until it differs from every existing column, ignoring case."""
    while name in map(str.lower, existing_columns):
        name += "_"
    return name


def iter_batches_with_cleanup(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, then release unused Arrow memory because the Python worker is reused."""
    yield from filter(len, batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each write in this context instead of waiting for garbage collection.

    This is safe because downstream steps read the written table.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
