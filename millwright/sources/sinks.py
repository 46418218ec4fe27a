"""File writers and helpers for publishing results to Spark SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from millwright.columns import Names, as_list
from millwright.runtime import hadoop_path
from millwright.sources.files import read_csv
from millwright.sources.stored import publish

# Options that round-trip every string exactly, including whitespace, quotes and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_csv_options(
    sep: str = ",", header: bool = True, null: str = "", compression: str = "none"
) -> dict:
    """Build the options for writing delimited text and reading it back."""
    return {
        **LOSSLESS_CSV_OPTIONS,
        "sep": sep,
        "header": header,
        "nullValue": null,
        "compression": compression,
    }


def write_csv(
    df: DataFrame, path: str, n_files: int | None = None, **layout
) -> DataFrame:
    """Write delimited text, replacing the previous export, and read it back. See ``build_csv_options``."""
    return publish(
        df.repartition(n_files) if n_files else df,
        path,
        "csv",
        **build_csv_options(**layout),
    )


def write_partitioned(df: DataFrame, path: str, partition_by: Names) -> DataFrame:
    """Publish Parquet partitioned on ``partition_by``, so that later reads can prune partitions.

    Rebalancing writes each small partition as one file and splits large partitions across as many tasks as needed.
    """
    partition_cols = as_list(partition_by)
    return publish(
        df.hint("rebalance", *partition_cols), path, partition_by=partition_cols
    )


def write_compact(df: DataFrame, path: str, n_files: int | None = None) -> DataFrame:
    """Publish Parquet as ``n_files`` files or, by default, as files of Spark's advisory partition size."""
    return publish(df.repartition(n_files) if n_files else df.hint("rebalance"), path)


def compact_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    schema: StructType | str,
    n_files: int | None = None,
    **csv_options,
) -> DataFrame:
    """Compact many delimited files with the same layout into a few typed Parquet files."""
    return write_compact(
        read_csv(spark, source, schema, **csv_options), target, n_files
    )


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Register a DataFrame as a temporary view or, if ``path`` is given, as an external table stored there.

    Replaces any temporary view or external table called ``name`` and returns ``spark.table(name)``. Raises
    ``ValueError`` for a managed table, since dropping it would delete its files.
    """
    spark = df.sparkSession
    result_df = publish(df, path) if path else df
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is taken by something that was not published under it."
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    if path:
        file_system, location = hadoop_path(spark, path)
        spark.catalog.createTable(
            name,
            file_system.makeQualified(location).toString(),
            "parquet",
            result_df.schema,
        )
    else:
        result_df.createOrReplaceTempView(name)
    return spark.table(name)


def sql(
    spark: SparkSession,
    query: str,
    params: Mapping[str, object] | None = None,
    **dfs: DataFrame,
) -> DataFrame:
    """Run SQL over DataFrames referenced as ``{name}``. Values are bound to ``:name`` markers, never interpolated.

    Lists are bound as arrays, so ``array_contains(:models, mdl_nm)`` acts as an IN list of any length.
    """
    args = {
        name: lit(list(v)) if isinstance(v, (list, tuple)) else v
        for name, v in (params or {}).items()
    }
    return spark.sql(query, args, **dfs)
