"""Balanced sharding that limits data movement on resharding, using consistent hashing with bounded loads.

Each shard has many virtual nodes on a hash ring, and a row maps to the first node clockwise. Once a shard is full, its
overflow goes clockwise to the first shard with spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). Spark sums
the load on each arc of the ring, overflow is routed using only those totals, and each row's cumulative load within its
arc then determines its shard.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from millwright.columns import ColumnLike, as_column, quoted
from millwright.functions.hashing import row_hash
from millwright.operators.blocks import Blocks, RunningAggregate, position
from millwright.runtime import create_local_df, checkpoint_to_parquet, task_count

MAX_NODES = 1 << 20


@dataclass(frozen=True)
class Ring:
    """A hash ring storing each virtual node's position, shard and replica index, in clockwise order."""

    points: np.ndarray
    shards: np.ndarray
    replicas: np.ndarray

    @classmethod
    def of(cls, num_shards: int, virtual_nodes: int) -> "Ring":
        """Build a ring. The positions of a shard's nodes are independent of the number of shards."""
        if min(num_shards, virtual_nodes) < 1 or num_shards * virtual_nodes > MAX_NODES:
            raise ValueError(
                f"A ring needs from 1 to {MAX_NODES} virtual nodes in all."
            )
        nodes = list(product(range(num_shards), range(virtual_nodes)))
        points = np.array(
            [xxhash.xxh64_intdigest(b"%d/%d" % node) for node in nodes], np.uint64
        ).view(np.int64)
        order = np.argsort(points, kind="stable")
        return cls(points[order], *np.array(nodes)[order].T)

    def arc(self, point: ColumnLike) -> Column:
        """Return the index of the first node at or after ``point`` on the ring."""
        points = self.points

        def find_successors(values: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(points, values.to_numpy()) % len(points))

        return arrow_udf(find_successors, "long")(point)

    def route(
        self, loads: dict[int, int], capacities: list[int]
    ) -> list[tuple[int, int, int, int]]:
        """Allocate ranges of each arc's load to shards, returning ``(arc, start, stop, shard)`` tuples.

        Every shard is filled from its own arcs first, so overflow never displaces rows from their primary shard.
        """
        owners = self.shards.tolist()
        remaining = list(capacities)
        allocated = dict.fromkeys(loads, 0)
        routes = []

        def allocate(arc: int, node: int) -> None:
            shard = owners[node % len(owners)]
            if amount := min(remaining[shard], loads[arc] - allocated[arc]):
                routes.append((arc, allocated[arc], allocated[arc] + amount, shard))
                remaining[shard] -= amount
                allocated[arc] += amount

        arcs = sorted(loads, key=lambda arc: (self.replicas[arc], owners[arc]))
        for arc in arcs:
            allocate(arc, arc)
        for arc in arcs:
            node = arc
            while allocated[arc] < loads[arc]:
                node += 1
                allocate(arc, node)
        return routes


def capacities(total_load: int, num_shards: int, slack: float) -> list[int]:
    """Split the load into shard capacities that differ by at most one, adding a ``slack`` fraction of headroom."""
    base, remainder = divmod(total_load, num_shards)
    return [
        base + (shard < remainder) + math.ceil(slack * total_load / num_shards)
        for shard in range(num_shards)
    ]


def assign_shards(
    df: DataFrame,
    key: ColumnLike,
    num_shards: int,
    group: ColumnLike | None = None,
    weight: ColumnLike | None = None,
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` (position in the shard) columns, both zero-based and contiguous.

    Without ``slack``, shard row counts differ by at most one. With it, fewer rows move when shards or rows are added.
    If ``weight`` is given, such as a size in bytes, total weight is balanced instead, and a shard can exceed its
    capacity by less than one row's weight. Null weights and weights below 1 are treated as 1.

    Rows in the same ``group`` (the key by default) hash to the same ring position. They are co-located unless the shard
    fills up, so even a heavily skewed group is distributed evenly. Null is a valid key and group. Ties are broken by
    key, and duplicate rows each get their own slot. No other columns are inspected, so empty and very long texts need
    no special handling. Empty input returns no rows.
    """
    if slack < 0:
        raise ValueError("The slack must not be negative.")
    spark = df.sparkSession
    ring = Ring.of(num_shards, virtual_nodes)
    input_cols = [col(quoted(name)) for name in df.columns]
    load = greatest(
        as_column(lit(1) if weight is None else weight).cast("long"), lit(1)
    )
    hashed = df.select(
        struct(*input_cols),
        row_hash(key if group is None else group),
        row_hash(key),
        load,
    )
    ring_cols = {"arc": ring.arc("point"), "serial": monotonically_increasing_id()}
    rows = checkpoint_to_parquet(
        hashed.toDF("row", "point", "turn", "load").withColumns(ring_cols)
    )

    # Safe to collect and broadcast: at most one row per virtual node, plus at most one extra route per shard.
    loads = dict(rows.groupBy("arc").sum("load").collect())
    routes = ring.route(loads, capacities(sum(loads.values()), num_shards, slack))
    routes_df = broadcast(
        create_local_df(spark, routes, "arc long, start long, stop long, shard int")
    )
    ranked = Blocks.of(rows, "arc", ["point", "turn", "serial"]).add(
        place=position(), so_far=RunningAggregate("sum", "load")
    )
    assigned = checkpoint_to_parquet(
        ranked.frame()
        .join(routes_df, "arc")
        .filter("start <= so_far - load AND so_far - load < stop")
    )

    sizes = assigned.groupBy("shard", "arc").agg(
        count("*").alias("rows"), F.max("place").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("shard").orderBy("arc"))
    slot_offsets = broadcast(
        sizes.select("shard", "arc", (cumulative_rows - col("last") - 1).alias("shift"))
    )
    output_cols = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned.join(slot_offsets, ["shard", "arc"]).select(
        *output_cols, "shard", expr("place + shift AS slot")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard``, with files and rows ordered by ``slot``."""
    sort_cols = "shard", "slot"
    sorted_df = df.repartitionByRange(
        task_count(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_df.write.partitionBy("shard").parquet(path)
