"""Helpers for running Python user-defined functions (UDFs). Prefer built-in expressions where possible."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, pandas_udf, struct, udf, udtf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.columns import ColumnLike, Names, as_list, quoted
from millwright.operators.aggregates import group_aggregate
from millwright.runtime import task_count

MAX_GROUP_ROWS = 5_000_000
_NULLABLE_TYPES = {pa.int32(): pd.Int32Dtype(), pa.int64(): pd.Int64Dtype()}


def pipe(df: DataFrame, *steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a sequence of transformations to a DataFrame. Use ``functools.partial`` to bind operator parameters."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def apply_scalar(column: ColumnLike, function: Callable, dtype: str) -> Column:
    """Apply a function to each non-null value using an Arrow-optimized Python UDF."""
    return udf(
        lambda value: None if value is None else function(value), dtype, useArrow=True
    )(column)


def apply_vectorized(
    columns: Iterable[ColumnLike], function: Callable[..., pd.Series], dtype: str
) -> Column:
    """Apply a function as a pandas UDF, with one Series per column. It must process each row independently."""

    def run(*series: pd.Series) -> pd.Series:
        return pd.Series(function(*series))

    return pandas_udf(run, dtype)(*as_list(columns))


def _as_pandas(rows: pa.RecordBatch | pa.Table) -> pd.DataFrame:
    """Convert Arrow data to pandas using nullable integer dtypes.

    Spark's own conversion casts integer columns that contain nulls to floats, which loses precision.
    """
    return rows.to_pandas(types_mapper=_NULLABLE_TYPES.get)


def _arrow_schema(schema: StructType | str) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _as_arrow(rows: pd.DataFrame, schema: pa.Schema) -> pa.Table:
    pdf = (
        rows
        if set(schema.names) <= set(rows.columns)
        else rows.set_axis(schema.names, axis=1)
    )
    return pa.table(
        [
            pa.array(pdf[field.name], from_pandas=True).cast(field.type)
            for field in schema
        ],
        schema=schema,
    )


def map_partitions(
    df: DataFrame,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each batch of rows, passed as a pandas DataFrame."""
    arrow_schema = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result_pdf in filter(len, map(function, map(_as_pandas, batches))):
            yield from _as_arrow(result_pdf, arrow_schema).to_batches()

    return df.mapInArrow(run, schema)


def flat_map(
    df: DataFrame,
    function: Callable[[Row], Iterable[tuple]],
    schema: str,
    keep: Names = (),
) -> DataFrame:
    """Expand each row into zero or more rows using a Python UDTF in a lateral join.

    Columns in ``keep`` are passed through to every output row without being serialized to Python. The function receives
    the remaining columns as a named tuple, with None for null.
    """

    class FlatMapUDTF:
        def eval(self, row: Row) -> Iterator[tuple]:
            yield from map(tuple, function(row))

    passthrough_cols = as_list(keep)
    input_struct = struct(
        *[quoted(name) for name in df.columns if name not in passthrough_cols]
    ).alias("_argument")
    expanded_df = udtf(FlatMapUDTF, returnType=schema)(col("_argument").outer())
    return (
        df.select(*map(quoted, passthrough_cols), input_struct)
        .lateralJoin(expanded_df)
        .drop("_argument")
    )


def _check_group_sizes(df: DataFrame, by: Names, max_rows: int) -> None:
    if not df.groupBy(*as_list(by)).count().where(col("count") > max_rows).isEmpty():
        raise ValueError(
            f"A group has over {max_rows} rows, too many for one task; use aggregate_mergeable."
        )


def apply_groups(
    df: DataFrame,
    by: Names,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply a function to each group as a pandas DataFrame, after checking that no group exceeds ``max_rows``."""
    _check_group_sizes(df, by, max_rows)
    arrow_schema = _arrow_schema(schema)

    def run(group: pa.Table) -> pa.Table:
        result_pdf = function(_as_pandas(group))
        return (
            _as_arrow(result_pdf, arrow_schema)
            if len(result_pdf)
            else arrow_schema.empty_table()
        )

    return df.groupBy(*as_list(by)).applyInArrow(run, schema)


def aggregate_custom(
    df: DataFrame,
    by: Names,
    column: Names,
    function: Callable[..., object],
    dtype: str = "double",
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate a column per group with a pandas UDF, after checking that no group exceeds ``max_rows``.

    With multiple columns, the function receives one Series per column and the result is named after the first.
    """
    _check_group_sizes(df, by, max_rows)

    def run(*series: pd.Series) -> object:
        return function(*series)

    keys, columns = as_list(by), as_list(column)
    repartitioned_df = (
        df.repartition(task_count(df.sparkSession), *keys) if keys else df
    )
    return repartitioned_df.groupBy(*keys).agg(
        pandas_udf(run, dtype)(*columns).alias(columns[0])
    )


def aggregate_mergeable(
    df: DataFrame,
    by: Names,
    partial_agg: Callable[[pd.DataFrame], Mapping[str, float]],
    merge_ops: Mapping[str, str],
    **final_exprs: Column,
) -> DataFrame:
    """Compute a custom aggregate over groups of any size in three phases: partial, merge and final.

    ``partial_agg`` reduces a group's rows within one batch to named numeric values before any shuffle. ``merge_ops``
    specifies how each is merged (``sum``, ``min``, ``max`` or ``product``), and ``final_exprs`` derive the output
    columns from the merged values. For arbitrary state or merge logic, see ``folds.fold_groups``.
    """
    keys = as_list(by)
    schema = df.select(
        *keys, *[lit(None).cast("double").alias(name) for name in merge_ops]
    ).schema

    def aggregate_batch(batch: pd.DataFrame) -> pd.DataFrame:
        groups = batch.groupby(keys, dropna=False) if keys else [((), batch)]
        rows = [
            dict(zip(keys, key)) | dict(partial_agg(group)) for key, group in groups
        ]
        return pd.DataFrame(rows, columns=schema.names, dtype=object)

    merge_aggs = {name: (name, op) for name, op in merge_ops.items()}
    merged_df = group_aggregate(
        map_partitions(df, aggregate_batch, schema), keys, **merge_aggs
    )
    return merged_df.select(
        *keys, *[expr.alias(name) for name, expr in final_exprs.items()]
    )
