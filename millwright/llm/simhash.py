"""Near-duplicate document detection using SimHash over word shingles (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from millwright.columns import ColumnLike, quoted
from millwright.llm.components import star_connected_components
from millwright.llm.gray_index import build_hamming_edges
from millwright.llm.support import iter_texts, unique_column_name, utf8
from millwright.runtime import checkpoint_to_parquet

_SEED = 42
_VOTES_PER_BATCH = (1 << 16) - 1


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*[words[start:] for start in range(min(shingle_words, len(words)))])
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: ColumnLike, shingle_words: int = 3) -> Column:
    """Compute the full text's 64-bit fingerprint from the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle is counted. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(t, shingle_words) for t in iter_texts(texts)
                ),
                np.int64,
            )
        )

    return arrow_udf(fingerprint_batch, "long")(utf8(text))


def _with_components(rows: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to rows with an ``id`` and a ``fingerprint``. Only distinct fingerprints are indexed."""
    rows = checkpoint_to_parquet(rows)
    fingerprints = checkpoint_to_parquet(
        rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    )
    components = star_connected_components(
        build_hamming_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    assignments = checkpoint_to_parquet(
        fingerprints.join(components, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    component_ids = checkpoint_to_parquet(
        assignments.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    return rows.join(
        assignments.join(component_ids, "component").select(
            "fingerprint", "component_id"
        ),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (the minimum key in its connected component).

    Every pair of fingerprints within Hamming distance ``max_distance`` is connected. Null and empty texts have
    fingerprint 0, which is matched like any other. Each input row produces one output row, including duplicate rows and
    keys. Rows with null keys are matched too, but ``component_id`` is null only if every key in the component is null.
    Other columns are ignored. Empty input returns no rows.
    """
    rows = docs.select(
        col(key).alias("id"), simhash(text, shingle_words).alias("fingerprint")
    )
    return _with_components(rows, max_distance).select(
        col("id").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row, the one with the minimum key, from each of the ``near_duplicate_groups``.

    All columns are preserved. Ties on the key, which may be null, are broken by row content so that results are
    deterministic. Text is shuffled once, by key.
    """
    content_hash = xxhash64(utf8(text))
    rows = docs.select(col(key), content_hash, simhash(text, shingle_words)).toDF(
        "id", "version", "fingerprint"
    )
    representatives = _with_components(rows, max_distance).filter(
        col("id").eqNullSafe(col("component_id"))
    )
    join_key, row_number_col = (
        unique_column_name(name, docs.columns) for name in ("identity", "position")
    )
    representative_keys = representatives.select(
        concat_ws(" ", "version", "id").alias(join_key)
    ).distinct()
    other_columns = to_json(
        struct(*[quoted(name) for name in docs.columns if name != text])
    )
    return (
        docs.withColumn(join_key, concat_ws(" ", content_hash, key))
        .withColumn(
            row_number_col,
            row_number().over(
                Window.partitionBy(join_key).orderBy(other_columns, text)
            ),
        )
        .filter(col(row_number_col) == 1)
        .join(representative_keys, join_key, "left_semi")
        .drop(join_key, row_number_col)
    )
