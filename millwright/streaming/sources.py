"""File-based streaming sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.runtime import hadoop_path, get_tuning_setting, task_count
from millwright.sources.stored import exists, publish_folder
from millwright.sources.tables import nan_to_null

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stream_session(
    spark: SparkSession, state_on_disk: bool = False
) -> SparkSession:
    """Create a session that inherits this session's config and isolates streaming settings from other jobs.

    Streaming queries have no adaptive query execution: they keep one state store per initial shuffle partition. Set
    ``state_on_disk`` to keep unbounded state in RocksDB, where a micro-batch's cost depends only on the keys it accesses.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", task_count(spark))
    for name, value in _ROCKSDB_STATE_STORE_CONF.items() if state_on_disk else ():
        session.conf.set(name, value)
    return session


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
    **options,
) -> DataFrame:
    """Stream files as they arrive in a directory, limiting the bytes per micro-batch.

    Producers must add complete files rather than append to existing ones.
    """
    max_bytes = get_tuning_setting(spark, "streamBatchBytes", task_count(spark) << 27)
    trigger_bytes = max(
        min(max_bytes, max_bytes if batch_bytes is None else batch_bytes), 1
    )
    return nan_to_null(
        spark.readStream.load(
            path, file_format, schema, maxBytesPerTrigger=trigger_bytes, **options
        )
    )


def replay_as_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    order_col: str,
    staging_dir: str,
    min_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table in at least ``min_batches`` micro-batches, ordered by ``order_col``, to test a streaming job.

    The rows are copied once to ``staging_dir``, range-partitioned by that column, with file modification times set in
    the same order. To backfill without the copy, pass the table's own directory to ``read_file_stream``.
    """
    source_df = spark.read.load(path, "parquet", schema)

    def write_ordered_files(output_dir: str) -> None:
        num_files = max(source_df.rdd.getNumPartitions(), min_batches)
        source_df.repartitionByRange(
            num_files, order_col, source_df.columns[0]
        ).sortWithinPartitions(order_col).write.parquet(output_dir)
        file_system, pattern = hadoop_path(spark, f"{output_dir}/part-*")
        for status in file_system.globStatus(pattern):
            part_number = int(status.getPath().getName().split("-")[1])
            file_system.setTimes(status.getPath(), 1_000 * (part_number + 1), -1)

    if not exists(spark, staging_dir):
        publish_folder(spark, staging_dir, write_ordered_files)
    file_system, staging_path = hadoop_path(spark, staging_dir)
    return read_file_stream(
        spark,
        staging_dir,
        schema,
        batch_bytes=file_system.getContentSummary(staging_path).getLength()
        // min_batches,
    )
