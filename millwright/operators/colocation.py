"""Bucketed storage for large tables, so that repeated joins in an iterative fit shuffle only the other side."""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when

from millwright.functions.hashing import hash_bucket
from millwright.runtime import (
    collect_bounded,
    make_loop_checkpointer,
    scratch_path,
    get_tuning_setting,
    task_count,
)

_PIECE = "_piece"


def bucketed(df: DataFrame, num_buckets: int, *keys: str) -> DataFrame:
    """Checkpoint a DataFrame to sorted Parquet buckets, so that joining or grouping by ``keys`` needs no shuffle."""
    return _write_bucketed(
        df, scratch_path(df.sparkSession, "colocated"), num_buckets, keys
    )


def make_bucketed_checkpointer(
    num_buckets: int, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Create a loop checkpointer that keeps a table bucketed by its join ``key`` across iterations."""
    return make_loop_checkpointer(
        lambda df, path: _write_bucketed(
            df.repartition(num_buckets, key), path, num_buckets, [key]
        )
    )


def _write_bucketed(
    df: DataFrame, path: str, num_buckets: int, keys: Sequence[str]
) -> DataFrame:
    spark = df.sparkSession
    # Spark reads bucketing metadata only from a catalog. The DataFrame retains it, so the table can be dropped at once.
    table_name = f"millwright_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, *keys).sortBy(*keys).saveAsTable(
        table_name, "parquet", path=path
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@dataclass(frozen=True)
class Colocated:
    """A DataFrame stored in sorted Parquet buckets by key. Hot keys are salted; ``pieces`` is each key's salt count."""

    rows: DataFrame
    key: str
    pieces: Column

    @classmethod
    def by(cls, df: DataFrame, key: str, salt_by: str) -> "Colocated":
        """Bucket ``df`` by ``key``, reading it three times. ``salt_by`` must distinguish the rows within a key."""
        spark, row_count = df.sparkSession, df.count()
        target_buckets = max(
            math.ceil(row_count / get_tuning_setting(spark, "rowsPerBucket", 1 << 22)),
            task_count(spark),
        )
        num_buckets = min(
            target_buckets,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        rows_per_salt = max(
            math.ceil(row_count / num_buckets / 2),
            get_tuning_setting(spark, "minBlockRows", 1 << 15),
        )
        hot_keys_df = df.groupBy(key).count().filter(col("count") > rows_per_salt)
        num_salts = _pieces(
            key,
            collect_bounded(hot_keys_df, 2 * num_buckets, "hot keys"),
            rows_per_salt,
        )
        salted_df = df.withColumn(
            _PIECE, hash_bucket(num_salts, salt_by).cast("int")
        ).repartition(num_buckets, key, _PIECE)
        return cls(bucketed(salted_df, num_buckets, key, _PIECE), key, num_salts)

    def join(self, other: DataFrame, on: str) -> DataFrame:
        """Inner join with a DataFrame that has few rows per key, replicating its hot-key rows for every salt value."""
        if on != self.key:
            raise ValueError(f"The rows are stored by {self.key}, not by {on}.")
        replicated_df = other.withColumn(
            _PIECE, explode(sequence(lit(0), self.pieces - 1))
        )
        return self.rows.join(replicated_df, [on, _PIECE]).drop(_PIECE)


def _pieces(key: str, key_counts: list[tuple], rows_per_salt: int) -> Column:
    """Return each key's salt count, rounded up to a power of two so that only a few set lookups are needed."""
    tiers: dict[int, list] = {}
    for value, row_count in key_counts:
        tiers.setdefault(
            1 << math.ceil(math.log2(row_count / rows_per_salt)), []
        ).append(value)
    return coalesce(
        *[
            when(col(key).isin(values), count)
            for count, values in sorted(tiers.items())
        ],
        lit(1),
    )
