"""Data profiling and rule-based data quality checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from millwright.columns import Names, as_list, quoted
from millwright.functions.conditional import present
from millwright.operators.sets import union_all
from millwright.runtime import create_local_df


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the ``null_count`` and ``null_pct`` of every column in a single pass."""
    null_counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(quoted(name))).alias("null_count"),
        )
        for name in df.columns
    ]
    return (
        df.agg(array(*null_counts).alias("columns"), F.count("*").alias("rows"))
        .select(inline("columns"), "rows")
        .select(
            "column_name",
            "null_count",
            try_divide(100 * col("null_count"), "rows").alias("null_pct"),
        )
    )


def null_shares(df: DataFrame) -> dict[str, float]:
    """Return the null percentage by column name. All percentages are 0 for an empty table."""
    return {row.column_name: row.null_pct or 0.0 for row in null_profile(df).collect()}


def profile(df: DataFrame) -> DataFrame:
    """Profile each column's type, nulls, exact distinct count and mode. Ties go to the smallest string value."""
    string_values = array(*[col(quoted(name)).cast("string") for name in df.columns])
    value_counts = (
        df.select(posexplode(string_values).alias("column_no", "value"))
        .groupBy("column_no", "value")
        .count()
    )
    count = col("count")
    is_null = isnull("value")
    stats = value_counts.groupBy("column_no").agg(
        F.sum(count).alias("rows"),
        F.sum(when(is_null, count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(when(~is_null, struct((-count).alias("negated"), "value"))).alias("top"),
    )
    schema_rows = [
        (index, name, dtype) for index, (name, dtype) in enumerate(df.dtypes)
    ]
    schema_df = create_local_df(
        df.sparkSession,
        schema_rows,
        "column_no int, column_name string, data_type string",
    )
    return schema_df.join(stats, "column_no", "left").select(
        "column_name",
        "data_type",
        zeroifnull("null_count").alias("null_count"),
        try_divide(100 * zeroifnull("null_count"), "rows").alias("null_pct"),
        zeroifnull("distinct_count").alias("distinct_count"),
        col("top.value").alias("top_value"),
        zeroifnull(-col("top.negated")).alias("top_count"),
    )


@dataclass(frozen=True)
class RowRule:
    """A row-level constraint. ``offends`` is true for rows that violate it."""

    columns: list[str]
    offends: Column


@dataclass(frozen=True)
class KeyRule:
    """A uniqueness constraint or, with ``parent_keys``, a foreign key constraint. Keys containing a null pass."""

    columns: list[str]
    parent_keys: DataFrame | None = None

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the violating keys and their row ``count``. Both sides are pre-aggregated to avoid join skew."""
        key_counts = df.filter(present(*self.columns)).groupBy(*self.columns).count()
        if self.parent_keys is None:
            return key_counts.filter("count > 1")
        return key_counts.join(
            self.parent_keys.toDF(*self.columns).distinct(), self.columns, "left_anti"
        )


def has_columns(*columns: str) -> RowRule:
    """Require the table to have the given columns."""
    return RowRule(list(columns), lit(False))


def not_null(column: str) -> RowRule:
    """Require the column to be non-null."""
    return RowRule([column], isnull(column))


def in_range(column: str, low: float, high: float) -> RowRule:
    """Require values to be between ``low`` and ``high``, inclusive."""
    return RowRule([column], ~col(column).between(low, high))


def in_set(column: str, allowed: Sequence) -> RowRule:
    """Require values to be in ``allowed``."""
    return RowRule([column], ~col(column).isin(list(allowed)))


def unique(columns: Names) -> KeyRule:
    """Require the key to be unique."""
    return KeyRule(as_list(columns))


def refers_to(
    columns: Names, parent: DataFrame, parent_columns: Names = ()
) -> RowRule | KeyRule:
    """Require the foreign key to exist in ``parent``. All non-null keys fail if a referenced column is missing."""
    fk_cols = as_list(columns)
    ref_cols = as_list(parent_columns) or fk_cols
    return (
        KeyRule(fk_cols, parent.select(*ref_cols))
        if set(ref_cols) <= set(parent.columns)
        else RowRule(fk_cols, present(*fk_cols))
    )


def expect(df: DataFrame, rules: Mapping[str, RowRule | KeyRule]) -> DataFrame:
    """Validate ``df``, returning one row per rule with ``checked`` and ``failed`` row counts and a ``passed`` flag.

    All row rules run in a single pass. A rule on a missing column fails for every row without stopping the others.
    """
    valid_rules = {
        name: rule
        for name, rule in rules.items()
        if set(rule.columns) <= set(df.columns)
    }
    key_rules = {
        name: rule for name, rule in valid_rules.items() if isinstance(rule, KeyRule)
    }

    def count_failures(name: str) -> Column:
        if name in key_rules:
            return lit(0).cast("long")
        return (
            count_if(valid_rules[name].offends) if name in valid_rules else F.count("*")
        )

    results = array(
        *[
            struct(lit(name).alias("rule"), count_failures(name).alias("failed"))
            for name in rules
        ]
    )
    parts = [
        df.agg(results.alias("results"), F.count("*").alias("checked")).select(
            inline("results"), "checked"
        )
    ]
    for name, rule in key_rules.items():
        parts.append(
            rule.offenders(df).select(
                lit(name).alias("rule"), col("count").alias("failed")
            )
        )
    totals = (
        union_all(parts)
        .groupBy("rule")
        .agg(F.sum("checked").alias("checked"), F.sum("failed").alias("failed"))
    )
    return totals.withColumn("passed", col("failed") == 0)


def check_keys(
    df: DataFrame, key: Names, parents: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Check that the primary key is non-null and unique, and that each foreign key exists in its parent table."""
    rules = {f"{column}_not_null": not_null(column) for column in as_list(key)} | {
        "key_unique": unique(key)
    }
    return expect(
        df,
        rules
        | {
            f"{column}_known": refers_to(column, parent)
            for column, parent in (parents or {}).items()
        },
    )
