"""Graph operators on edge lists and adjacency lists."""

from collections.abc import Mapping
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    greatest,
    least,
    posexplode,
    struct,
    when,
)

from millwright.functions.conditional import present
from millwright.functions.hashing import row_hash
from millwright.operators.aggregates import group_aggregate
from millwright.operators.windows import group_transform
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting


def neighbor_label_counts(
    adjacency_df: DataFrame,
    node: str,
    label: str,
    neighbors: str,
    labels_to_count: Mapping[str, str],
) -> DataFrame:
    """Return each node with its minimum ``label`` and its incoming edge counts by source label.

    ``labels_to_count`` maps output columns to labels. Self-loops are ignored. Each row's label is emitted with its
    edges, so a single aggregation is enough and high-degree nodes are partially aggregated on the map side.
    """
    other_nodes = F.filter(neighbors, lambda neighbor: neighbor != col(node))
    exploded_df = adjacency_df.select(
        label, posexplode(concat(array(node), other_nodes)).alias("_slot", node)
    )
    is_source = col("_slot") == 0
    counts = {
        name: count_if(~is_source & (col(label) == value))
        for name, value in labels_to_count.items()
    }
    return group_aggregate(
        exploded_df, node, **{label: F.min(when(is_source, col(label)))}, **counts
    )


def route_flows(
    trips_df: DataFrame, origin: str, destination: str, **aggregates: Column
) -> DataFrame:
    """Compute ``trip_qty`` and any additional ``aggregates`` for each origin-destination pair.

    ``two_way_qty`` is the total for both directions, with self-loops counted once.
    """
    flows_df = group_aggregate(
        trips_df.where(present(origin, destination)),
        [origin, destination],
        trip_qty=F.count("*"),
        **aggregates,
    )
    undirected_window = Window.partitionBy(
        least(origin, destination), greatest(origin, destination)
    )
    return flows_df.select(
        origin,
        destination,
        "trip_qty",
        F.sum("trip_qty").over(undirected_window).alias("two_way_qty"),
        *aggregates,
    )


def _label_small_graph(edges: pd.DataFrame) -> pd.DataFrame:
    nodes, endpoints = np.unique(edges[["a", "b"]].to_numpy(), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
        np.minimum.at(root, root[endpoints].max(1), root[endpoints].min(1))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge's endpoints so that ``a`` < ``b``, drop self-loops and deduplicate."""
    ordered_df = edges.toDF("a", "b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return checkpoint_to_parquet(ordered_df.where("a <> b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by the smallest node in it.

    Nodes with no edge to another node are omitted.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node with the lowest hash
    among itself and its neighbours. Each iteration removes a roughly constant fraction of the nodes, regardless of
    graph diameter. Once at most ``smallGraphEdges`` edges remain, they are processed in a single task.
    """
    graph_df = _canonicalize_edges(edges)
    merge_dfs = []
    for iteration in count():
        if graph_df.count() <= get_tuning_setting(
            edges.sparkSession, "smallGraphEdges", 200_000
        ):
            break
        incident_edges_df = graph_df.select(
            explode(array("a", "b")).alias("node"), "a", "b"
        )
        min_hash_endpoint = least(
            *[
                struct(
                    row_hash(endpoint, seed=iteration).alias("lot"),
                    col(endpoint).alias("node"),
                )
                for endpoint in "ab"
            ]
        )
        merge_dfs.append(
            checkpoint_to_parquet(
                group_aggregate(
                    incident_edges_df, "node", into=F.min(min_hash_endpoint)["node"]
                )
            )
        )
        graph_df = _canonicalize_edges(
            graph_df.join(merge_dfs[-1].toDF("a", "new_a"), "a")
            .join(merge_dfs[-1].toDF("b", "new_b"), "b")
            .select("new_a", "new_b")
        )
    labels_df = graph_df.groupBy().applyInPandas(
        _label_small_graph, graph_df.toDF("node", "component").schema
    )
    for merge_df in reversed(merge_dfs):
        resolved_df = merge_df.join(labels_df.toDF("into", "component"), "into", "left")
        labels_df = checkpoint_to_parquet(
            resolved_df.select("node", coalesce("component", "into").alias("component"))
        )
    if not merge_dfs:
        return labels_df
    min_node_df = group_transform(labels_df, "component", smallest=F.min("node"))
    return min_node_df.select("node", col("smallest").alias("component"))
