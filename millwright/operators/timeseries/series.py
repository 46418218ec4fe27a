"""Series DataFrames: one row per time series, with its values in the array column ``y``.

Spark first aggregates the raw rows to one value per period, so series length is bounded by the number of periods
rather than the number of readings. Models are then fitted to batches of series in parallel across the cluster.
Functions that take a series DataFrame pass all its other columns through.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from millwright.columns import Names, as_list
from millwright.functions.conditional import present
from millwright.operators.lookup import join_group_stats
from millwright.operators.timeseries.periods import parse_frequency
from millwright.runtime import task_count

_VALUES_PER_BATCH = 16_384

BatchFit = Callable[[list[np.ndarray]], Sequence[Sequence[tuple]]]


def to_series(
    df: DataFrame,
    by: Names,
    ts: str,
    agg_expr: Column,
    freq: str = "day",
    span: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group, where ``y`` holds ``agg_expr`` for each period and missing periods are filled with 0.

    ``first_period`` and ``last_period`` give the series bounds. They come from the group's own data, or from ``span``,
    a single-row DataFrame with a start and an end time. A group with no rows in that span is all zeros.
    """
    keys = as_list(by)
    frequency = parse_frequency(freq)
    first, last = col("_first"), col("_last")
    points = (
        df.where(present(ts) | lit(span is not None))
        .groupBy(*keys, frequency.number(ts).alias("number"))
        .agg(zeroifnull(agg_expr).cast("double").alias("value"))
        .repartition(task_count(df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("number", "value"))).alias("_points"))
    )
    if span is None:
        points = points.withColumns(
            {
                "_first": array_min("_points.number"),
                "_last": array_max("_points.number"),
            }
        )
    else:
        points = join_group_stats(
            points,
            span.select(*map(frequency.number, span.columns)).toDF("_first", "_last"),
        ).where(present(first))
        points = points.withColumn(
            "_points",
            F.filter("_points", lambda point: point["number"].between(first, last)),
        )

    def zero_fill_gap(period_number: Column, index: Column) -> Column:
        previous = coalesce(get("_points", index - 1)["number"], first - 1)
        return array_repeat(lit(0.0), (period_number - previous - 1).cast("int"))

    chunks = transform(
        "_points",
        lambda point, i: array_append(
            zero_fill_gap(point["number"], i), point["value"]
        ),
    )
    y = concat(flatten(chunks), zero_fill_gap(last + 1, size("_points")))
    bounds = [
        frequency.label(first).alias("first_period"),
        frequency.label(last).alias("last_period"),
    ]
    return points.select(*keys, *bounds, y.alias("y"))


def series_keys(series: DataFrame) -> list[str]:
    """Return the key and metadata column names, i.e. every column except ``y``."""
    return [name for name in series.columns if name != "y"]


def explode_series(series: DataFrame) -> DataFrame:
    """Explode to long format: one row per period, with its 1-based index ``t`` and its ``observed`` value."""
    points = series.select(*series_keys(series), posexplode("y").alias("t", "observed"))
    return points.withColumn("t", col("t") + 1)


def _batch_by_length(lengths: list[int]) -> Iterator[list[int]]:
    """Yield size-bounded batches of series indices, sorted by length to avoid padding short series to a long one."""
    batch = []
    for i in sorted(range(len(lengths)), key=lengths.__getitem__):
        if batch and (len(batch) + 1) * lengths[i] > _VALUES_PER_BATCH:
            yield batch
            batch = []
        batch.append(i)
    if batch:
        yield batch


def map_series(series: DataFrame, fit_batch: BatchFit, schema: str) -> DataFrame:
    """Apply a NumPy function to batches of series. It returns rows matching ``schema`` per series; NaN becomes null."""
    result_type = ArrayType(StructType.fromDDL(schema))
    arrow_type = to_arrow_type(result_type)

    def fit_arrow_batch(arrays: pa.Array) -> pa.Array:
        values = [np.asarray(y, float) for y in arrays.to_numpy(zero_copy_only=False)]
        results = {}
        with np.errstate(all="ignore"):
            for batch in _batch_by_length([len(y) for y in values]):
                results.update(zip(batch, fit_batch([values[i] for i in batch])))
        return pa.array(
            [results[i] for i in range(len(values))], arrow_type, from_pandas=True
        )

    return series.select(
        *series_keys(series), inline(arrow_udf(fit_arrow_batch, result_type)("y"))
    )
