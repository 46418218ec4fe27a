"""Execution helpers for checkpointing, bounded collects and concurrent Spark jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyarrow import fs
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object-store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def open_file(uri: str) -> pa.NativeFile:
    """Open a file URI listed by Spark. Uses PyArrow, so it also works on executors."""
    file_system, location = fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
    return file_system.open_input_file(location)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory from ``spark.checkpoint.dir`` or the SparkContext.

    Falls back to a temporary directory in local mode only. Also sets the directory on the SparkContext if unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millwright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's checkpoint subdirectory, which is deleted on exit."""
    app_dir = f"{get_checkpoint_dir(spark).rstrip('/')}/millwright-{spark.sparkContext.applicationId}"
    file_system, path = hadoop_path(spark, app_dir)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return f"{app_dir}/{name}-{uuid.uuid4().hex}"


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the checkpoint directory and read it back.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size statistics, so it can
    choose between a broadcast join and a shuffle join.
    """
    return _checkpoint_to_path(df, scratch_path(df.sparkSession, "pinned"))


def _checkpoint_to_path(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_loop_checkpointer(
    checkpoint_func: Callable[[DataFrame, str], DataFrame] = _checkpoint_to_path,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function like ``checkpoint_to_parquet`` for a single DataFrame that is updated in a loop.

    Each call deletes the previous checkpoint once the new one has been written.
    """
    checkpoint_paths = []

    def checkpoint_iteration(df: DataFrame) -> DataFrame:
        path = scratch_path(df.sparkSession, "step")
        checkpointed = checkpoint_func(df, path)
        if checkpoint_paths:
            file_system, previous_path = hadoop_path(
                df.sparkSession, checkpoint_paths.pop()
            )
            file_system.delete(previous_path, True)
        checkpoint_paths.append(path)
        return checkpointed

    return checkpoint_iteration


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. An already cached DataFrame stays cached."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for CPU-bound work."""
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    # Cap the count in local mode, since Spark's default of 200 shuffle partitions is meant for a cluster.
    return min(num_tasks, 4 * cores) if is_local(spark) else num_tasks


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work. Large scans are returned unchanged.

    Spark creates about one split per core even for small inputs, but the rows may be skewed into a few of them.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() <= 2 * cores else df


def get_tuning_setting(spark: SparkSession, name: str, default: int) -> int:
    """A tuning value, read from the session setting ``spark.millwright.<name>``."""
    return int(spark.conf.get(f"spark.millwright.{name}", str(default)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame with known size statistics from driver-side rows. NaN is converted to null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    rows = list(rows)
    columns = [
        pa.array([row[i] for row in rows], field.type, from_pandas=True)
        for i, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(pa.table(columns, schema=arrow_schema), spark_schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return rows


def bounded_iterations(max_iterations: int, description: str) -> Iterator[int]:
    """Yield iteration numbers for a loop that breaks on convergence, raising ``RuntimeError`` if they run out."""
    yield from range(max_iterations)
    raise RuntimeError(f"{description} did not converge in {max_iterations} steps.")


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T], threads: int = 8
) -> list[R]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs run concurrently."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
