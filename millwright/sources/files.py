"""Readers for CSV, JSON and text files on any file system supported by Spark."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StringType, StructField, StructType

from millwright.columns import quoted
from millwright.functions.strings import file_stem
from millwright.runtime import checkpoint_to_parquet


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_string_schema(schema: StructType) -> StructType:
    return StructType([StructField(field.name, StringType()) for field in schema])


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    sep: str = ",",
    header: bool = True,
    encoding: str = "UTF-8",
    na_values: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read delimited files. If ``schema`` is omitted, it is inferred at the cost of a second pass."""
    reader = spark.read.options(
        sep=sep, header=header, encoding=encoding, escape='"'
    ).options(**options)
    if len(na_values) <= 1:
        return reader.csv(
            path,
            schema,
            inferSchema=schema is None,
            nullValue=next(iter(na_values), None),
        )
    if schema is None:
        raise ValueError("Several null markers need a declared schema.")
    target_schema = _to_struct_type(schema)
    raw = reader.csv(path, _to_string_schema(target_schema)).replace(
        list(na_values), None
    )
    return raw.select(
        *[col(quoted(field.name)).try_cast(field.dataType) for field in target_schema]
    )


def read_csv_dirty(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    converters: Mapping[str, Callable[[Column], Column]] | None = None,
    **options,
) -> tuple[DataFrame, DataFrame]:
    """Read delimited files, returning the parsed rows and the raw ``line`` of each record with the wrong field count.

    Each column's converter, if any, is applied before casting. Values that still cannot be cast become null.
    """
    target_schema = _to_struct_type(schema)
    read_schema = _to_string_schema(target_schema).add("_line", StringType())
    raw = checkpoint_to_parquet(
        read_csv(spark, path, read_schema, columnNameOfCorruptRecord="_line", **options)
    )
    converted = raw.withColumns(
        {
            name: convert(col(quoted(name)))
            for name, convert in (converters or {}).items()
        }
    )
    typed_columns = [
        col(quoted(field.name)).try_cast(field.dataType) for field in target_schema
    ]
    is_valid = col("_line").isNull()
    return converted.filter(is_valid).select(*typed_columns), raw.filter(
        ~is_valid
    ).select(col("_line").alias("line"))


def read_files_tagged(
    spark: SparkSession, glob: str, tag_column: str = "source_file", **csv_options
) -> DataFrame:
    """Read delimited files that share a schema, tagging each row with its source file name without the extension."""
    return read_csv(spark, glob, **csv_options).withColumn(
        tag_column, file_stem("_metadata.file_name")
    )


def read_common_columns(
    spark: SparkSession, paths: Sequence[str], **csv_options
) -> DataFrame:
    """Union CSV extracts with schema drift, keeping only their common columns. Pass one path per schema."""
    extracts = [read_csv(spark, path, **csv_options) for path in paths]
    common_columns = [
        quoted(name)
        for name in extracts[0].columns
        if all(name in other.columns for other in extracts)
    ]
    return reduce(
        DataFrame.unionByName, [extract.select(*common_columns) for extract in extracts]
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read plain or compressed JSON Lines, or one document per file with ``multiline``. Drops malformed records."""
    return spark.read.json(path, schema, multiLine=multiline, mode="DROPMALFORMED")


def read_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Read text files as one row per line, with columns ``file_name`` and ``line``.

    With ``whole_file``, return one row per file with ``file_id``, ``file_name`` and ``body``. This mode suits small
    files and produces the schema expected by the parsers in ``sources.formats``.
    """
    df = spark.read.text(path, wholetext=whole_file)
    if not whole_file:
        return df.select("_metadata.file_name", col("value").alias("line"))
    file_id = xxhash64("_metadata.file_path").alias("file_id")
    return df.select(file_id, "_metadata.file_name", col("value").alias("body"))
