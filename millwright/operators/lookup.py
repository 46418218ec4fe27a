"""Helpers for joining group statistics back to rows and exploding integer ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct

from millwright.columns import Names, as_list, quoted

_RANGE_CHUNK = 1 << 16


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Names = (), how: str = "left"
) -> DataFrame:
    """Join ``stats``, which has one row per group, to the rows of ``df``.

    The library uses this in place of whole-group windows: the statistics benefit from map-side partial aggregation,
    and Spark either broadcasts them or splits skewed join partitions. The join is null-safe. Without ``by``, ``stats``
    is a single row, passed as a scalar subquery.
    """
    keys = as_list(by)
    if not keys:
        stats_row = stats.select(struct(*map(quoted, stats.columns))).scalar()
        return (
            df.withColumn("_figures", stats_row)
            .select("*", "_figures.*")
            .drop("_figures")
        )
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(stats.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def explode_range(
    df: DataFrame, name: str, start: Column, stop: Column, step: int = 1
) -> DataFrame:
    """Explode each row over the integer range from ``start`` to ``stop`` inclusive. Requires ``start <= stop``.

    The range is exploded in chunks, so even billions of values are never materialized in a single array.
    """
    stride = step * _RANGE_CHUNK
    chunk_start = col("_chunk")
    chunks = df.withColumn(
        "_chunk", explode(sequence(start.cast("long"), stop, lit(stride)))
    )
    values = sequence(
        chunk_start, least(chunk_start + (stride - step), stop), lit(step)
    )
    return chunks.withColumn(name, explode(values)).drop("_chunk")
