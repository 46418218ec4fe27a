"""Deterministic, hash-based pseudorandom values.

``rand`` depends on how rows are partitioned, so it changes between runs and when a lost task is retried. These
values depend only on a row's key and a seed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

from millwright.columns import ColumnLike


def row_hash(*keys: ColumnLike, seed: int | str = 0) -> Column:
    """Return a seeded 64-bit hash of the keys, for ordering rows pseudorandomly."""
    return xxhash64(xxhash64(lit(str(seed)), *keys))


def uniform(*keys: ColumnLike, seed: int | str = 0) -> Column:
    """Hash the keys to a uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(row_hash(*keys, seed=seed), 11) / float(1 << 53)


def hash_bucket(
    n_buckets: int | Column, *keys: ColumnLike, seed: int | str = 0
) -> Column:
    """Hash the keys to one of ``n_buckets`` equally likely buckets, numbered from 0."""
    return pmod(row_hash(*keys, seed=seed), n_buckets)
