"""Upserts, updates and deletes on a Parquet table that rewrite only the affected partitions.

This is a dynamic partition overwrite. Spark's built-in version deletes each old partition before moving the new one
in, so a crash between the two steps loses rows that exist only in the table. Here the old partition is moved to a
backup location, and the next run completes any interrupted moves. The table is a plain directory with no log or index.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod, zeroifnull
from pyspark.sql.types import StructType

from millwright.columns import ColumnLike, Names, as_column, as_list, quoted
from millwright.operators.lookup import join_group_stats
from millwright.operators.selection import delete_where, update_where
from millwright.runtime import hadoop_path, create_local_df, make_loop_checkpointer
from millwright.sources.stored import (
    COMPLETE_MARKER,
    STAGING_SUFFIX,
    list_folder,
    write_staged,
    swap,
    versions_path,
)


@dataclass(frozen=True)
class KeyBuckets:
    """Range bucketing on an integer derived from the key: ``width`` values per range, modulo ``count`` buckets.

    Ranges keep sequentially issued keys in a small number of partitions. For keys with no such order, pass a hash.
    """

    number: ColumnLike
    width: int = 1
    count: int = 4096

    @property
    def name(self) -> str:
        """The partition column name. It encodes the bucket layout to prevent merges that use a different one."""
        return f"bucket_{self.count}_by_{self.width}"

    def column(self) -> Column:
        number = zeroifnull(as_column(self.number).cast("long"))
        return pmod(call_function("div", number, lit(self.width)), self.count)


def _extra_fields(schema: StructType, other: StructType) -> StructType:
    """Return the fields of ``schema`` that are not in ``other``, comparing names case-insensitively."""
    other_names = {name.lower() for name in other.names}
    return StructType(
        [field for field in schema if field.name.lower() not in other_names]
    )


def _align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Match shared columns to the order, casing and types of ``schema``, and place any extra columns last."""
    input_cols = {name.lower() for name in rows.columns}
    fields = [
        *[field for field in schema if field.name.lower() in input_cols],
        *_extra_fields(rows.schema, schema),
    ]
    return rows.select(
        *[
            col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


class BucketedTable:
    """A table with one row per value of ``keys``, including null. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Names, buckets: KeyBuckets
    ):
        self.spark = spark
        self.path = path
        self.keys = as_list(keys)
        self.buckets = buckets
        self._pin_changes = make_loop_checkpointer()
        self._written: set[str] = set()
        versions_dir = versions_path(spark, path)
        for name in list_folder(spark, versions_dir):
            if name.endswith(STAGING_SUFFIX):
                self._move_in(f"{versions_dir}/{name}")
        if not all(
            name.startswith(f"{buckets.name}=") for name in self._partitions(path)
        ):
            raise FileExistsError(
                f"{path} holds files that are not partitioned by {buckets.name}."
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read all rows, excluding the partition column."""
        return self._rows_of(self._partitions(self.path), schema)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        unique_keys: bool = False,
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(stored, changes)``, evaluating ``changes`` only once.

        The default is an idempotent upsert: each change sets its columns in the row with the same key and leaves the
        other columns unchanged. As in SQL MERGE, it rejects duplicate keys in ``changes``. If keys are known to be
        unique, for example after grouping by them, ``unique_keys`` skips the scan and shuffles needed for that check.

        Values are cast to the stored column types. New columns are null in existing rows, and plain Parquet readers
        need ``mergeSchema`` to see them. Raises ``ValueError`` if ``merge_fn`` drops a stored column.
        """
        bucket = self.buckets.column()
        bucket_col = self.buckets.name
        observation = Observation() if unique_keys else None
        if observation:
            changes = changes.observe(
                observation, collect_set(bucket).alias(bucket_col)
            )
        changes = self._pin_changes(changes)
        partitions = self._partitions(self.path)
        if not (
            affected_partitions := self._touched_by(
                changes, observation, once_per_key=merge_fn is None
            )
        ):
            return
        partitions_to_rewrite = sorted(affected_partitions.intersection(partitions))
        schema = self._schema_of(partitions_to_rewrite or partitions[:1])
        stored = self._rows_of(
            partitions_to_rewrite,
            StructType([*schema, *_extra_fields(changes.schema, schema)]),
        )
        merged = _align_to_schema(
            (merge_fn or self._replaced)(stored, _align_to_schema(changes, schema)),
            schema,
        )
        if missing_cols := _extra_fields(schema, merged.schema).names:
            raise ValueError(
                f"The combined rows lack the stored columns {missing_cols}."
            )

        def write_partitions(folder: str) -> None:
            merged.withColumn(bucket_col, bucket).hint(
                "rebalance", bucket_col
            ).write.partitionBy(bucket_col).parquet(folder)
            for empty_partition in affected_partitions.difference(
                self._partitions(folder)
            ):
                merged.limit(0).write.parquet(f"{folder}/{empty_partition}")

        staging_dir = write_staged(self.spark, self.path, write_partitions)
        # Delete this run's own versions, or a stream would leave a backup per batch. Earlier runs' are always kept.
        for partition in affected_partitions & self._written:
            self._remove(f"{self.path}/{partition}")
        self._move_in(staging_dir)
        self._remove(staging_dir)
        self._written |= affected_partitions

    def update_where(self, condition: Column | str, /, **assignments: object) -> None:
        """Update matching rows, as in SQL UPDATE, rewriting only the partitions that contain them.

        Values are cast to the column types. Key columns cannot be updated because they determine a row's partition.
        """
        if (df := self._stored()) is None:
            return
        if invalid_cols := sorted(
            set(assignments) - set(df.columns).difference(self.keys)
        ):
            raise ValueError(
                f"Only stored columns other than the keys can be assigned, not {invalid_cols}."
            )
        cast_values = {
            name: lit(value).cast(df.schema[name].dataType)
            for name, value in assignments.items()
        }
        self.merge(
            df.filter(condition),
            lambda stored, _: update_where(stored, condition, **cast_values),
        )

    def delete_where(self, condition: Column | str) -> None:
        """Delete matching rows, as in SQL DELETE, rewriting only the partitions that contain them."""
        if (df := self._stored()) is not None:
            self.merge(
                df.filter(condition), lambda stored, _: delete_where(stored, condition)
            )

    def _schema_of(self, partitions: list[str]) -> StructType:
        """Return the merged schema of all files in the given partitions."""
        paths = [f"{self.path}/{partition}" for partition in partitions]
        return (
            self.spark.read.parquet(*paths, mergeSchema=True).schema
            if paths
            else StructType()
        )

    def _stored(self) -> DataFrame | None:
        """Read the whole table with its merged schema, or return None if it has no partitions."""
        partitions = self._partitions(self.path)
        return (
            self._rows_of(partitions, self._schema_of(partitions))
            if partitions
            else None
        )

    def _touched_by(
        self, changes: DataFrame, observation: Observation | None, once_per_key: bool
    ) -> set[str]:
        """Return the affected partitions, from the ``observation`` made while checkpointing or else from a scan."""
        bucket_col = self.buckets.name
        if observation:
            return {f"{bucket_col}={bucket}" for bucket in observation.get[bucket_col]}
        grouped = changes.groupBy(
            self.buckets.column().alias(bucket_col),
            *(self.keys if once_per_key else ()),
        )
        max_counts = dict(
            grouped.agg(F.count("*").alias("_rows"))
            .groupBy(bucket_col)
            .max("_rows")
            .collect()
        )
        if once_per_key and any(count > 1 for count in max_counts.values()):
            raise ValueError(
                f"Several changes have the same {self.keys}; drop repeats or say how to combine them."
            )
        return {f"{bucket_col}={bucket}" for bucket in max_counts}

    def _replaced(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = join_group_stats(
            stored, changes.select(*self.keys), self.keys, "left_anti"
        )
        if omitted_cols := _extra_fields(stored.schema, changes.schema).names:
            changes = join_group_stats(
                changes,
                stored.select(*self.keys, *map(quoted, omitted_cols)),
                self.keys,
                "left",
            )
        return unchanged.unionByName(changes)

    def _partitions(self, folder: str) -> list[str]:
        return [
            name
            for name in list_folder(self.spark, folder)
            if not name.startswith(("_", "."))
        ]

    def _rows_of(self, partitions: list[str], schema: StructType | str) -> DataFrame:
        paths = [f"{self.path}/{partition}" for partition in partitions]
        return (
            self.spark.read.load(paths, "parquet", schema)
            if paths
            else create_local_df(self.spark, [], schema)
        )

    def _move_in(self, staging_dir: str) -> None:
        if COMPLETE_MARKER in list_folder(self.spark, staging_dir):
            for name in self._partitions(staging_dir):
                swap(
                    self.spark,
                    f"{staging_dir}/{name}",
                    f"{self.path}/{name}",
                    f"{staging_dir.removesuffix(STAGING_SUFFIX)}/{name}",
                )

    def _remove(self, owned_dir: str) -> None:
        file_system, location = hadoop_path(self.spark, owned_dir)
        file_system.delete(location, True)
