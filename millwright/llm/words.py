"""Vectorized byte-level word tokenization, with helpers for storing the resulting arrays in Parquet."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from millwright.llm.support import counts_to_offsets

# By default Parquet checks the row group size only every 100 rows, which is too infrequent for multi-megabyte rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 24,
    "parquet.page.size.row.check.min": 1,
}


class Words(NamedTuple):
    """A batch of texts, ASCII-lowercased and ``joined`` with newlines, and the byte offsets of their words."""

    joined: bytes
    separators: bytes
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], separators: bytes) -> "Words":
        """Split texts into words: maximal runs of bytes other than newlines and ``separators``."""
        joined = b"\n".join([b"", *texts, b""]).lower()
        separators = separators + b"\n"
        is_separator = _byte_mask(joined, separators)
        boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1
        word_counts = np.diff(
            np.searchsorted(
                boundaries[::2], counts_to_offsets([len(text) + 1 for text in texts])
            )
        )
        return cls(joined, separators, boundaries[::2], boundaries[1::2], word_counts)

    def coded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and the dictionary index of each occurrence."""
        buffers = counts_to_offsets(self.ends - self.starts), self.joined.translate(
            None, self.separators
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *map(pa.py_buffer, buffers)]
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy().astype(
            np.int64
        )

    def first_after(self, delimiters: bytes) -> np.ndarray:
        """Return the distinct indices of the first word after each delimiter. The end of the input counts as a word."""
        return np.unique(
            np.searchsorted(
                self.starts, np.flatnonzero(_byte_mask(self.joined, delimiters))
            )
        )


def _byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def compress_array(values: np.ndarray, dtype) -> bytes:
    """Compress an array with byte shuffling and Zstandard, which works well for sorted or small numbers."""
    values = np.ascontiguousarray(values, dtype)
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress_array(frame: bytes, dtype) -> np.ndarray:
    """Decompress the output of ``compress_array``."""
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.ravel().view(dtype)


def to_single_row_list(values) -> pa.Array:
    """Wrap the values in a single-row Arrow list array."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def store_large_rows(df: DataFrame, path: str) -> DataFrame:
    """Write multi-megabyte rows to a new folder in small row groups to limit reader memory, and read them back."""
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
