"""Parsers for DataFrames that hold one small file per row in the ``body`` column.

Each file is parsed within its own row, so headers are attached to data lines without a shuffle and each file can have
a different layout. Other input columns, such as ``file_id``, are passed through.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    btrim,
    col,
    concat,
    explode,
    get,
    instr,
    lit,
    lower,
    ltrim,
    map_from_entries,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from millwright.functions.nested import bind, evaluate_once, parse_json_object
from millwright.functions.strings import split_lines, strip


def split_fields(line: Column, sep: str = ",", quoting: bool = False) -> Column:
    """Split a delimited line into fields. With ``quoting``, quoted fields may contain separators and doubled quotes."""
    escaped_sep = re.escape(sep)
    if not quoting:
        return split(line, escaped_sep)
    pattern = rf'((?:"[^"]*+")*+[^{escaped_sep}]*+){escaped_sep}'
    fields = regexp_extract_all(concat(line, lit(sep)), lit(pattern), 1)
    return transform(
        fields,
        lambda field: when(
            field.startswith('"'),
            replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"')),
        ).otherwise(field),
    )


def parse_delimited_rows(
    files_df: DataFrame, sep: str = ",", quoting: bool = False
) -> DataFrame:
    """Parse delimited files into one row per non-empty data line, with its ``fields`` and the file's ``header``.

    The first line is the header. Its names are trimmed and lowercased, and inner spaces become underscores.
    """
    lines_df = files_df.withColumn("_lines", split_lines("body")).drop("body")
    raw_header = split_fields(
        ltrim(get("_lines", 0), lit("\N{BYTE ORDER MARK}")), sep, quoting
    )
    header = transform(raw_header, lambda name: translate(lower(strip(name)), " ", "_"))
    return (
        lines_df.withColumn("header", header)
        .withColumn("_line", explode(F.slice("_lines", 2, array_size("_lines"))))
        .filter(col("_line") != "")
        .withColumn("fields", evaluate_once(split_fields(col("_line"), sep, quoting)))
        .drop("_lines", "_line")
    )


def get_field_by_name(name: str, na_values: Sequence[str] = ("",)) -> Column:
    """Look up a ``parse_delimited_rows`` field by header name. Return null if it is missing or in ``na_values``."""
    value = get("fields", (array_position("header", name) - 1).cast("int"))
    return when(~value.isin(list(na_values)), value)


def parse_json_documents(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Replace a JSON string column with ``document``, parsed using ``schema``. Malformed JSON becomes null."""
    return df.withColumn(
        "document", evaluate_once(parse_json_object(json_col, schema))
    ).drop(json_col)


def _parse_record_map(record: Column, separator: str, unknown_key: str) -> Column:
    def parse_entry(line: Column) -> Column:
        sep_pos = instr(line, separator)
        return struct(
            when(sep_pos > 0, substr(line, lit(1), sep_pos - 1))
            .otherwise(unknown_key)
            .alias("key"),
            when(sep_pos > 0, substr(line, sep_pos + len(separator)))
            .otherwise(line)
            .alias("value"),
        )

    def deduplicate_by_key(entries: Column) -> Column:
        return bind(
            entries["key"],
            lambda keys: F.filter(
                entries, lambda e, i: array_position(keys, e.key) == i + 1
            ),
        )

    reversed_lines = reverse(array_remove(split_lines(record), ""))
    return map_from_entries(
        bind(transform(reversed_lines, parse_entry), deduplicate_by_key)
    )


def parse_key_value_records(
    files_df: DataFrame, separator: str = ": ", unknown_key: str = "unknown"
) -> DataFrame:
    """Parse each block of non-empty ``key: value`` lines into a row with a 1-based ``record_no`` and a ``record`` map.

    Duplicate keys keep their last value. A line without the separator is stored under ``unknown_key``.
    """
    text = btrim(replace("body", lit("\r\n"), lit("\n")), lit("\n"))
    blocks = array_remove(split(text, r"\n{2,}"), "")
    return (
        files_df.select("*", posexplode(blocks).alias("record_no", "record"))
        .withColumn("record_no", col("record_no") + 1)
        .withColumn("record", _parse_record_map(col("record"), separator, unknown_key))
        .drop("body")
    )


def read_records(
    spark: SparkSession, path: str, record_sep: str = "\n\n", kv_sep: str = ": "
) -> DataFrame:
    """Read files of ``key: value`` records separated by blank lines, with either LF or CRLF line endings.

    Files are split across tasks at ``record_sep``, so pass a CRLF blank line for very large CRLF files.
    """
    blocks = explode(split("value", r"(?:\r?\n){2,}")).alias("run")
    records_df = spark.read.text(path, lineSep=record_sep).select(
        "_metadata.file_name", blocks
    )
    record = _parse_record_map(col("run"), kv_sep, "unknown").alias("record")
    return records_df.filter(col("run").rlike(r"\S")).select("file_name", record)


def _fasta_columns(entry: Column) -> list[Column]:
    header = regexp_extract(entry, r"\A[^\r\n]*", 0)
    return [
        substring_index(header, " ", 1).alias("seq_id"),
        nullif(strip(get(split(header, " ", 2), 1)), lit("")).alias("description"),
        upper(regexp_replace(entry, r"(?U)\A[^\n]+|\s+", "")).alias("sequence"),
    ]


def parse_fasta_records(files_df: DataFrame) -> DataFrame:
    """Parse FASTA records into rows of ``seq_no`` (1-based), ``seq_id``, ``description`` and uppercase ``sequence``."""
    entries = split(concat(lit("\n"), col("body")), "\n>")
    return (
        files_df.select("*", posexplode(entries).alias("seq_no", "_entry"))
        .filter(col("seq_no") > 0)
        .select("*", *_fasta_columns(col("_entry")))
        .drop("body", "_entry")
    )


def read_fasta(spark: SparkSession, glob: str) -> DataFrame:
    """Read FASTA files of any size, splitting them at record boundaries."""
    entries_df = spark.read.text(glob, lineSep="\n>").filter(col("value").rlike(r"\S"))
    return entries_df.select(
        "_metadata.file_name", *_fasta_columns(regexp_replace("value", r"\A>", ""))
    )
