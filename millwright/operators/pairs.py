"""Pairwise operations, such as sparse matrix products, partitioned into tiles of bounded size."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwright.columns import Names, as_list
from millwright.functions.hashing import hash_bucket
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting, task_count

_BLOCK_ITEMS = 4_096


def co_occurring_pairs(
    df: DataFrame, key: Names, item: str, tile_size: int | None = None
) -> DataFrame:
    """Return one row per item pair within each ``key``, with the non-key columns in structs ``a`` and ``b``.

    Items must be unique within a key, and ``a`` holds the smaller one. Aggregate the result immediately, so that pairs
    are combined map-side instead of being shuffled individually.

    A self-join would generate all pairs of a hot key in one task. Instead, large keys are split into tiles of about
    ``tile_size`` items, and the tile pairs are distributed across the cluster. No pairs are capped or dropped.
    """
    spark = df.sparkSession
    keys = as_list(key)
    size = tile_size or get_tuning_setting(spark, "pairTileSize", 256)
    hot_keys = checkpoint_to_parquet(
        df.groupBy(*keys)
        .agg(ceil(count("*") / size).alias("_tiles"))
        .where("_tiles > 1")
    )
    members = collect_list(struct(*[name for name in df.columns if name not in keys]))
    tiles = (
        df.join(hot_keys, keys, "left")
        .fillna(1, ["_tiles"])
        .withColumn("_tile", hash_bucket(col("_tiles"), item))
        .repartition(task_count(spark), *keys, "_tile")
        .groupBy(*keys, "_tile")
        .agg(F.max("_tiles").alias("_tiles"), members.alias("_members"))
    )
    tile_pairs = tiles.select(
        *keys, col("_members").alias("a"), col("_members").alias("b")
    )
    if not hot_keys.isEmpty():
        other_tile_ids = explode(
            array_remove(sequence(lit(0), col("_tiles") - 1), col("_tile"))
        )
        replicated = tiles.where("_tiles > 1").withColumn("_partner", other_tile_ids)
        join_keys = [*keys, "_row", "_column"]
        left = replicated.select(*keys, "_tile", "_partner", "_members").toDF(
            *join_keys, "a"
        )
        right = replicated.select(*keys, "_partner", "_tile", "_members").toDF(
            *join_keys, "b"
        )
        left, right = (
            side.repartition(task_count(spark), *join_keys) for side in (left, right)
        )
        tile_pairs = tile_pairs.unionByName(
            left.join(right.hint("merge"), join_keys).select(*keys, "a", "b")
        )
    pairs = tile_pairs.withColumn("a", explode("a")).withColumn("b", explode("b"))
    return pairs.where(col("a")[item] < col("b")[item])


def product_sums(df: DataFrame, key: str, item: str, value: str) -> DataFrame:
    """Compute the dot product ``total`` over shared keys for each pair of co-occurring items ``_a`` and ``_b``.

    ``_a`` is the smaller item. Items must be unique within a key, and the input is scanned several times.

    Small keys generate pairs locally and aggregate them map-side, so a popular item causes no skew. Pairs from hot keys
    are never shuffled: items are hashed into blocks, each key sends its two item lists to each block pair, and that
    tile's task computes the final totals. A downstream top-k therefore shuffles only the top rows of each task.
    """
    num_tasks = task_count(df.sparkSession)
    rows = df.select(
        col(key).alias("key"),
        col(item).alias("item"),
        col(value).cast("double").alias("value"),
    )
    hot_keys = checkpoint_to_parquet(
        rows.groupBy("key")
        .count()
        .where(col("count") > get_tuning_setting(df.sparkSession, "pairTileSize", 256))
    )
    small_key_totals = (
        co_occurring_pairs(rows.join(hot_keys, "key", "left_anti"), "key", "item")
        .groupBy(col("a.item").alias("_a"), col("b.item").alias("_b"))
        .agg(F.sum(col("a.value") * col("b.value")).alias("total"))
    )
    max_items_per_key = hot_keys.agg(F.max("count")).first()[0]
    if max_items_per_key is None:
        return small_key_totals

    num_blocks = max(
        math.isqrt(8 * num_tasks), math.ceil(max_items_per_key / _BLOCK_ITEMS)
    )
    item_lists = (
        rows.join(hot_keys, "key", "left_semi")
        .groupBy("key", hash_bucket(num_blocks, "item").alias("block"))
        .agg(collect_list(struct("item", "value")).alias("members"))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
    )
    left = item_lists.where("block <= partner").selectExpr(
        "key", "block AS low", "partner AS high", "members AS a"
    )
    right = item_lists.where("partner <= block").selectExpr(
        "key", "partner AS low", "block AS high", "members AS b"
    )
    block_ids = hash_bucket(num_blocks, "_a"), hash_bucket(num_blocks, "_b")
    # Route each partial total to its tile as two single-item lists whose values multiply to that total.
    partial_totals = small_key_totals.select(
        least(*block_ids),
        greatest(*block_ids),
        array(struct(col("_a").alias("item"), col("total").alias("value"))),
        array(struct(col("_b").alias("item"), lit(1.0).alias("value"))),
    )
    return (
        left.join(right.hint("merge"), ["key", "low", "high"])
        .select("low", "high", "a", "b")
        .union(partial_totals)
        .repartition(num_tasks, "low", "high")
        .withColumn("a", explode("a"))
        .withColumn("b", explode("b"))
        .where("low < high OR a.item < b.item")
        .groupBy(
            "low",
            "high",
            least("a.item", "b.item").alias("_a"),
            greatest("a.item", "b.item").alias("_b"),
        )
        .agg(F.sum(col("a.value") * col("b.value")).alias("total"))
        .drop("low", "high")
    )


def _replicate_to_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    tile_rows: tuple[int, int],
    size_col: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Hash each row of both DataFrames to one shard of its key, and replicate it for every shard of the other side."""

    def count_shards(side: DataFrame, rows_per_shard: int, shard_col: str) -> DataFrame:
        return side.groupBy(*keys).agg(
            ceil(F.sum(size_col or lit(1)) / rows_per_shard).alias(f"{shard_col}s")
        )

    def shard_and_replicate(
        side: DataFrame, shard_col: str, other_col: str
    ) -> DataFrame:
        return (
            side.join(shard_counts, keys)
            .withColumn(shard_col, hash_bucket(col(f"{shard_col}s"), *side.columns))
            .select(
                *side.columns,
                shard_col,
                explode(sequence(lit(0), col(f"{other_col}s") - 1)).alias(other_col),
            )
            .repartition(
                task_count(left.sparkSession), *keys, "_left_shard", "_right_shard"
            )
        )

    shard_counts = checkpoint_to_parquet(
        count_shards(left, tile_rows[0], "_left_shard").join(
            count_shards(right, tile_rows[1], "_right_shard"), keys
        )
    )
    return shard_and_replicate(
        left, "_left_shard", "_right_shard"
    ), shard_and_replicate(right, "_right_shard", "_left_shard")


def join_in_tiles(left: DataFrame, right: DataFrame, key: Names) -> DataFrame:
    """Perform a many-to-many inner join in tiles, distributing each key's pairs across tasks.

    Spark detects skew from input bytes, which is a poor predictor of output size. Both inputs are scanned twice.
    Aggregate the result immediately, so that pairs are combined map-side.
    """
    keys = as_list(key)
    shard_cols = ["_left_shard", "_right_shard"]
    tile_size = get_tuning_setting(left.sparkSession, "pairTileSize", 256)
    left, right = _replicate_to_tiles(left, right, keys, (tile_size, tile_size))
    return left.join(right.hint("merge"), [*keys, *shard_cols]).drop(*shard_cols)


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    key: Names,
    tile_rows: tuple[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    size_col: str | None = None,
) -> DataFrame:
    """Cogroup by key in tiles of about ``tile_rows`` rows per side, covering each left-right row pair exactly once.

    ``func`` reduces one tile. Rows should be distinct, since they are hash-partitioned into tiles. Both inputs are
    scanned twice. For rows that pack several records, ``size_col`` names the record count column in both inputs.
    """
    keys = as_list(key)
    sides = _replicate_to_tiles(left, right, keys, tile_rows, size_col)
    left_tiles, right_tiles = (
        side.toDF(*side.columns).groupBy(*keys, "_left_shard", "_right_shard")
        for side in sides
    )
    empty_table = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).empty_table()
    return left_tiles.cogroup(right_tiles).applyInArrow(
        lambda a, b: func(a, b) if len(a) and len(b) else empty_table, schema
    )
