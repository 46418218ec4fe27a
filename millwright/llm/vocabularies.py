"""Readers for the vocabulary files of published tokenizers, on any file system that Spark supports."""

import base64
import os

from pyspark.sql import SparkSession

from millwright.runtime import hadoop_path

MAX_VOCABULARY_BYTES = 64 << 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a file in ``folder``, which defaults to the local folder set in ``TOKENIZER_DIR``."""
    if folder is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Pass the folder of the tokenizer files, or name it in TOKENIZER_DIR."
            )
        folder = os.environ["TOKENIZER_DIR"]
        folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return f"{folder}/{name}"


def _lines(spark: SparkSession, path: str) -> list[bytes]:
    """Read a file's non-empty lines, enforcing a size limit because the vocabulary is shipped to every task."""
    file_system, file_path = hadoop_path(spark, path)
    if file_system.getFileStatus(file_path).getLen() > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes.")
    stream = file_system.open(file_path)
    try:
        return [line for line in bytes(stream.readAllBytes()).splitlines() if line]
    finally:
        stream.close()


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, _lines(spark, path))
    }


def read_word_pieces(
    spark: SparkSession, path: str, subword_prefix: bytes = b"##"
) -> list[bytes]:
    """Read a WordPiece vocabulary with one piece per line, where ``subword_prefix`` marks continuation pieces.

    Pieces are returned in the byte-level vocabulary convention: word-initial pieces start with a space.
    """
    return [
        (
            line.removeprefix(subword_prefix)
            if line.startswith(subword_prefix)
            else b" " + line
        )
        for line in _lines(spark, path)
    ]
