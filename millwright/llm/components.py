"""Connected components using only joins and aggregations."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from millwright.runtime import make_loop_checkpointer


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(nodes, col("low") == col("node")).select(
        "high", least("low", "lowest").alias("low")
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges.join(nodes, col("high") == col("node")).select(
        source.alias("high"), col("lowest").alias("low")
    )


def star_connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by its smallest node.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until each component is a single star. The number
    of steps is polylogarithmic in the component size, and the edge count never grows. Neighbours are aggregated rather
    than collected into lists, and both sides of each join are materialized, so Spark can split a high-degree node
    across tasks. Self-loops and edges with a null endpoint are ignored, and edges are deduplicated.
    """
    valid_edges = edge_list.toDF("a", "b").filter(col("a") != col("b"))
    edges = valid_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    checkpoint_edges = make_loop_checkpointer()
    checkpoint_nodes = make_loop_checkpointer()
    for step in cycle((_large_star, _small_star)):
        edges = checkpoint_edges(edges.distinct())
        by_node = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbor)"
        ).groupBy("node")
        nodes = checkpoint_nodes(
            by_node.agg(F.min("neighbor").alias("lowest"), count("*").alias("degree"))
        )
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return nodes.select("node", least("node", "lowest").alias("component"))
        edges = step(edges, nodes)
