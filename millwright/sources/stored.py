"""Job outputs stored as plain directories that any reader can open.

Spark's overwrite mode deletes the target before writing, so a failed rerun loses the previous output and a job cannot
overwrite a table that it also reads. Here new data is staged in a sibling ``_versions`` directory and then swapped
with the old data, which stays there until the owner cleans it up.
"""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwright.runtime import hadoop_path, create_local_df, scratch_path

COMPLETE_MARKER = "_COMPLETE"
STAGING_SUFFIX = ".new"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, location = hadoop_path(spark, path)
    return file_system.exists(location)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, location = hadoop_path(spark, folder)
    statuses = file_system.listStatus(location) if file_system.exists(location) else []
    return sorted(status.getPath().getName() for status in statuses)


def versions_path(spark: SparkSession, path: str) -> str:
    """Return the directory that holds the staged and previous versions of ``path``."""
    file_system, location = hadoop_path(spark, path)
    return f"{file_system.makeQualified(location).getParent().toString()}/_versions/{location.getName()}"


def write_staged(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a new staging directory for ``path``, mark it complete, and return its path."""
    staged = f"{versions_path(spark, path)}/{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}{STAGING_SUFFIX}"
    write_fn(staged)
    file_system, marker = hadoop_path(spark, f"{staged}/{COMPLETE_MARKER}")
    file_system.createNewFile(marker)
    return staged


def swap(spark: SparkSession, staged: str, path: str, superseded: str) -> None:
    """Move a staging directory to ``path``, first moving any existing data to ``superseded``."""
    for move in [(path, superseded)] * exists(spark, path) + [(staged, path)]:
        (file_system, source), (_, destination) = (
            hadoop_path(spark, move_path) for move_path in move
        )
        if not (
            file_system.mkdirs(destination.getParent())
            and file_system.rename(source, destination)
        ):
            raise OSError(f"Could not rename {source} to {destination}.")


def publish_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace a directory with the output of ``write_fn``. Fail if it is non-empty and has no completion marker."""
    if not exists(spark, f"{path}/{COMPLETE_MARKER}") and list_folder(spark, path):
        raise FileExistsError(f"{path} holds files that were not published there.")
    staged = write_staged(spark, path, write_fn)
    swap(spark, staged, path, staged.removesuffix(STAGING_SUFFIX))


def publish(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read the result back. ``df`` may itself be derived from ``path``."""
    spark = df.sparkSession
    publish_folder(
        spark,
        path,
        df.write.format(file_format).options(**options).partitionBy(*partition_by).save,
    )
    return spark.read.load(path, file_format, df.schema, **options).to(
        df.schema.toNullable()
    )


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist."""
    return (
        spark.read.load(path, "parquet", schema)
        if exists(spark, path)
        else create_local_df(spark, [], schema)
    )


class JobOutput:
    """The output directory for a job's named tables, reports and models. Concurrent writers are not supported.

    Without a ``root``, outputs go to the application's scratch directory and last only until the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a stored table. If ``schema`` is given, a missing table is returned as an empty DataFrame."""
        path = self.path(name)
        return (
            read_or_empty(self.spark, path, schema)
            if schema
            else self.spark.read.parquet(path)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write a plain Parquet directory, replacing the previous run's output, and read it back."""
        return publish(df, self.path(name))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the whole table."""
        df.write.parquet(self.path(name), mode="append")
        return self.read(name, df.schema)

    def insert_absent(self, name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the rows whose key is not already in the table."""
        return self.append(
            name,
            df.join(self.read(name, df.schema), list(keys), "left_anti").select(
                *df.columns
            ),
        )

    def save_model(self, name: str, model) -> None:
        """Save any object with a ``save(path)`` method, replacing the previous run's model."""
        publish_folder(self.spark, self.path(name), model.save)

    def model_path(self, name: str) -> str:
        """Return the path of a saved model, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.has(name):
            raise FileNotFoundError(f"No model is stored at {self.path(name)}")
        return self.path(name)
