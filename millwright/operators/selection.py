"""Operators for selecting columns, filtering and sampling rows, and updating values."""

import re
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType

from millwright.columns import Names, Order, as_list, quoted
from millwright.functions.conditional import any_of, is_true
from millwright.functions.hashing import hash_bucket, row_hash, uniform
from millwright.operators.sorting import mark_first
from millwright.operators.windows import row_number


def _as_expression(value: Column | str) -> Column:
    return expr(value) if isinstance(value, str) else value


def select_columns(
    df: DataFrame,
    names: Names = (),
    dtype: type[DataType] | None = None,
    like: str | None = None,
    positions: Sequence[int] = (),
) -> DataFrame:
    """Select columns by name, position, data type (such as ``NumericType``) or name substring."""
    selected = [*as_list(names), *[df.columns[i] for i in positions]]
    selected += [
        field.name for field in df.schema if dtype and isinstance(field.dataType, dtype)
    ]
    selected += [name for name in df.columns if like and like in name]
    return df.select(*map(quoted, dict.fromkeys(selected)))


def drop_rename(
    df: DataFrame, drop: Names = (), mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop and rename columns. Unlike Spark, raise ``KeyError`` if a column does not exist."""
    missing_columns = {*as_list(drop), *(mapping or {})} - set(df.columns)
    if missing_columns:
        raise KeyError(f"No such columns: {sorted(missing_columns)}")
    return df.drop(*as_list(drop)).withColumnsRenamed(dict(mapping or {}))


def clean_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing whitespace and dots with underscores."""
    names = [re.sub(r"[\s.]", "_", name.strip().lower()) for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Cleaning gives two columns the same name: {names}")
    return df.toDF(*names)


def derive(df: DataFrame, **expressions: Column | str) -> DataFrame:
    """Add columns from Column expressions or SQL strings. Each expression can reference earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, _as_expression(expression))
    return df


def filter_rows(df: DataFrame, *conditions: Column | str) -> DataFrame:
    """Keep rows that satisfy all conditions, given as Column expressions or SQL strings."""
    for condition in conditions:
        df = df.where(condition)
    return df


def filter_membership(
    df: DataFrame,
    column: str,
    values: Sequence | None = None,
    between: tuple | None = None,
    negate: bool = False,
) -> DataFrame:
    """Keep rows whose value is in a list or inclusive range. ``negate`` keeps all other rows, including nulls."""
    is_member = (
        col(column).between(*between)
        if values is None
        else col(column).isin(list(values))
    )
    return df.where(~is_member | isnull(column) if negate else is_member)


def filter_text(
    df: DataFrame, column: str, pattern: str, mode: str = "contains"
) -> DataFrame:
    """Filter on a string column. ``mode`` is ``contains``, ``startswith``, ``endswith``, ``like`` or ``regex``."""
    text = col(column)
    predicates = {
        "contains": text.contains,
        "startswith": text.startswith,
        "endswith": text.endswith,
        "like": text.like,
        "regex": text.rlike,
    }
    return df.where(predicates[mode](pattern))


def filter_any(
    df: DataFrame, columns: Names = (), test: Callable[[Column], Column] = isnull
) -> DataFrame:
    """Keep rows where any of ``columns`` (default: all) satisfies the predicate ``test`` (default: is null)."""
    return df.where(
        any_of(test(col(quoted(name))) for name in as_list(columns) or df.columns)
    )


def slice_rows(
    df: DataFrame, order_by: Order, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Apply a Python slice to the sorted rows, avoiding the single-task bottleneck of ``offset`` and ``limit``."""
    start_index, stop_index, _ = slice(start, stop).indices(df.count())
    return (
        row_number(df, (), order_by, "_row")
        .where(col("_row").between(start_index + 1, stop_index))
        .drop("_row")
    )


def slice_time(df: DataFrame, ts: str, start: str, end: str | None = None) -> DataFrame:
    """Filter to an inclusive range of partial dates, such as ``2017-06`` to ``2018``. Supports predicate pushdown."""
    lower_bound = pd.Period(start).start_time
    upper_bound = (pd.Period(end or start) + 1).start_time
    dtype = df.schema[ts].dataType
    return df.where(
        (col(ts) >= lit(str(lower_bound)).cast(dtype))
        & (col(ts) < lit(str(upper_bound)).cast(dtype))
    )


def replace_values(
    df: DataFrame, mapping: Mapping, columns: Names = (), regex: bool = False
) -> DataFrame:
    """Replace exact values, or pattern matches in strings if ``regex`` is set. Other values are unchanged."""
    if not regex:
        return df.replace(dict(mapping), subset=as_list(columns) or None)
    names = as_list(columns) or [name for name, dtype in df.dtypes if dtype == "string"]
    for pattern, replacement in mapping.items():
        df = df.withColumns(
            {name: regexp_replace(quoted(name), pattern, replacement) for name in names}
        )
    return df


def cast_columns(
    df: DataFrame, types: Mapping[str, str], errors: str = "raise"
) -> DataFrame:
    """Cast columns to the given types. Invalid values fail the job, or become null with ``errors="coerce"``."""

    def cast_column(name: str, dtype: str) -> Column:
        value = col(quoted(name))
        converted = value.try_cast(dtype)
        if errors == "coerce":
            return converted
        message = concat(lit(f"{name} is not a valid {dtype}: "), value.cast("string"))
        return when(
            converted.isNull() & value.isNotNull(), raise_error(message)
        ).otherwise(converted)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in types.items()}
    )


def update_where(
    df: DataFrame, condition: Column | str, **assignments: object
) -> DataFrame:
    """Update matching rows with SQL UPDATE semantics.

    All assignments are evaluated against the original row. Rows where the condition is null are unchanged.
    """
    predicate = _as_expression(condition)
    return df.withColumns(
        {
            name: when(predicate, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(df: DataFrame, condition: Column | str) -> DataFrame:
    """Delete matching rows. As in SQL DELETE, rows where the condition is null are kept."""
    return df.where(~is_true(_as_expression(condition)))


def sample_rows(
    df: DataFrame,
    key: Names,
    n: int | None = None,
    frac: float | None = None,
    replace: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of exactly ``n`` rows or roughly ``frac`` of them. ``key`` must be unique."""
    if (n is None) == (frac is None):
        raise ValueError("Give either n or frac.")
    keys = as_list(key)
    if n is None and not replace:
        return df.where(uniform(*keys, seed=seed) < frac)
    hashed_df = df.withColumn("_lot", row_hash(*keys, seed=seed))
    if not replace:
        return (
            mark_first(hashed_df, ["_lot", *keys], n, "_drawn")
            .where("_drawn")
            .drop("_lot", "_drawn")
        )
    numbered_df = row_number(hashed_df, (), ["_lot", *keys], "_row").drop("_lot")
    row_count = df.count()
    draws_df = df.sparkSession.range(round(frac * row_count) if n is None else n)
    sample_indices_df = draws_df.select(
        (hash_bucket(max(row_count, 1), "id", seed=seed) + 1).alias("_row")
    )
    return numbered_df.join(sample_indices_df, "_row").drop("_row")
