"""Exact grid-based DBSCAN in two or three dimensions (based on Gan and Tao, 2015).

Cells are small enough that all points in a cell are neighbours of each other. Points in a dense cell are therefore core
points without any distance check, and clusters are connected components of cells rather than of points. Only points in
sparse cells need a neighbourhood search, which avoids a quadratic number of comparisons in dense regions.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    signum,
    struct,
    when,
)

from millwright.functions.conditional import case_when
from millwright.functions.nested import array_literal
from millwright.functions.numbers import sum_columns
from millwright.operators.aggregates import group_aggregate, group_having
from millwright.operators.lookup import join_group_stats
from millwright.operators.sets import union_all
from millwright.operators.similarity.graphs import connected_components
from millwright.operators.windows import group_transform
from millwright.runtime import checkpoint_to_parquet


class _Grid:
    """Column names and expressions for coordinates ``x<i>`` and cell indices ``c<i>``; right-side columns end in ``_b``."""

    def __init__(self, dimensions: int, eps: float):
        self.eps = eps
        self.side = eps / math.sqrt(dimensions) * (1 - 1e-9)
        self.axes = [f"x{i}" for i in range(dimensions)]
        self.cell = [f"c{i}" for i in range(dimensions)]
        self.other_cell = [f"{name}_b" for name in self.cell]
        candidate_offsets = product(range(-2, 3), repeat=dimensions)
        self.offsets = [
            offset
            for offset in candidate_offsets
            if self.side * math.hypot(*[max(abs(d) - 1, 0) for d in offset]) <= eps
        ]

    def within_eps(self, deltas) -> Column:
        return sum_columns(delta * delta for delta in deltas) <= self.eps * self.eps

    def are_neighbors(self) -> Column:
        return self.within_eps(col(axis) - col(f"{axis}_b") for axis in self.axes)

    def around(
        self, left: DataFrame, right: DataFrame, one_way: bool = False
    ) -> DataFrame:
        """Join rows whose cells are within ``eps``. With ``one_way``, skip same-cell and mirrored cell pairs."""
        offsets = [
            offset
            for offset in self.offsets
            if not one_way or offset > (0,) * len(offset)
        ]
        exploded_df = left.withColumn(
            "_step", explode(array_literal(offsets, "array<int>"))
        )
        exploded_df = exploded_df.withColumns(
            {
                f"{name}_b": col(name) + col("_step")[i]
                for i, name in enumerate(self.cell)
            }
        )
        return exploded_df.drop("_step").join(_add_b_suffix(right), self.other_cell)


def _add_b_suffix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"{name}_b" for name in df.columns])


def _gap_along_axis(points: str, other_points: str, axis: str) -> Column:
    """Return the minimum of ``points`` minus the maximum of ``other_points`` along an axis."""
    return array_min(col(points)[axis]) - array_max(col(other_points)[axis])


def _connect_dense_cells(points_df: DataFrame, grid: _Grid) -> DataFrame:
    """Return edges between dense cells that have a pair of points within ``eps`` of each other.

    Most cell pairs are resolved from their extreme points or bounding boxes. For the rest, only the point closest to the
    other cell on each axis-parallel line is compared. With integer coordinates, the cell width bounds their number.
    """
    extreme_points = array(
        *[
            agg_func(struct(*grid.axes), axis)
            for axis in grid.axes
            for agg_func in (min_by, max_by)
        ]
    )
    cells_df = checkpoint_to_parquet(
        group_aggregate(points_df, [*grid.cell, "label"], rim=extreme_points)
    )
    bbox_gaps = [
        greatest(
            _gap_along_axis("rim", "rim_b", axis),
            _gap_along_axis("rim_b", "rim", axis),
            lit(0.0),
        )
        for axis in grid.axes
    ]
    extremes_within_eps = exists(
        "rim",
        lambda p: exists(
            "rim_b", lambda q: grid.within_eps(p[a] - q[a] for a in grid.axes)
        ),
    )
    candidates_df = grid.around(cells_df, cells_df, one_way=True).filter(
        grid.within_eps(bbox_gaps)
    )
    pairs_df = checkpoint_to_parquet(
        candidates_df.withColumn("touching", extremes_within_eps).drop("rim", "rim_b")
    )
    edges_df = pairs_df.filter("touching").select("label", "label_b")
    unresolved_df = pairs_df.filter("NOT touching")
    if unresolved_df.isEmpty():
        return edges_df
    offsets = [col(f"{name}_b") - col(name) for name in grid.cell]
    separating_axis = case_when((offset != 0, i) for i, offset in enumerate(offsets))
    line_key = array(
        *[when(separating_axis != i, col(axis)) for i, axis in enumerate(grid.axes)]
    )
    projection = case_when(
        (offset != 0, col(axis) * signum(offset))
        for axis, offset in zip(grid.axes, offsets)
    )

    def get_boundary_points(cell_cols: list[str], agg_func) -> DataFrame:
        cell_points_df = unresolved_df.join(
            points_df.select(*grid.cell, *grid.axes).toDF(*cell_cols, *grid.axes),
            cell_cols,
        )
        boundary_df = cell_points_df.groupBy("label", "label_b", line_key).agg(
            agg_func(struct(*grid.axes), projection).alias("point")
        )
        return boundary_df.select("label", "label_b", "point.*")

    right_boundary_df = get_boundary_points(grid.other_cell, min_by).withColumnsRenamed(
        {axis: f"{axis}_b" for axis in grid.axes}
    )
    matched_df = (
        get_boundary_points(grid.cell, max_by)
        .join(right_boundary_df, ["label", "label_b"])
        .filter(grid.are_neighbors())
    )
    return edges_df.unionByName(matched_df.select("label", "label_b"))


def dbscan(
    df: DataFrame, key: str, coordinates: Sequence[str], eps: float, min_points: int
) -> DataFrame:
    """Run DBSCAN and return each row's unique ``key``, ``kind`` (core, border or noise) and ``cluster_id``.

    A core point has at least ``min_points`` rows within ``eps``, including itself. A cluster's ID is the smallest key
    among its core points. A border point is assigned to the neighbouring cluster with the smallest ID.
    """
    if not 1 <= len(coordinates) <= 3:
        raise ValueError("The grid method suits at most three dimensions.")
    grid = _Grid(len(coordinates), float(eps))
    points_df = df.select(
        key, *[col(name).cast("double") for name in coordinates]
    ).toDF(key, *grid.axes)
    distinct_df = group_aggregate(
        points_df, grid.axes, qty=count("*"), first=F.min(key)
    )
    distinct_df = distinct_df.withColumns(
        {cell: floor(col(axis) / grid.side) for cell, axis in zip(grid.cell, grid.axes)}
    )
    distinct_df = checkpoint_to_parquet(
        group_transform(distinct_df, grid.cell, full=F.sum("qty") >= min_points)
    )
    sparse_df = distinct_df.filter("NOT full")
    neighbors_df = grid.around(sparse_df, distinct_df).filter(grid.are_neighbors())
    sparse_core_df = group_having(
        neighbors_df,
        distinct_df.columns,
        col("around") >= min_points,
        around=F.sum("qty_b"),
    )
    core_df = checkpoint_to_parquet(
        distinct_df.filter("full").unionByName(sparse_core_df.drop("around"))
    )
    core_df = checkpoint_to_parquet(
        group_transform(core_df, grid.cell, label=F.min("first"))
    )

    # Each cell is labelled with its smallest core key. Two cells share an edge if they have neighbouring core points.
    core_labels_df = core_df.select(*grid.axes, "label")
    neighbor_labels_df = checkpoint_to_parquet(
        grid.around(sparse_df, core_df)
        .filter(grid.are_neighbors())
        .select(*grid.axes, "label_b")
        .distinct()
    )
    sparse_edges_df = neighbor_labels_df.join(core_labels_df, grid.axes).select(
        "label", "label_b"
    )
    dense_edges_df = _connect_dense_cells(core_df.filter("full"), grid)
    clusters_df = connected_components(
        sparse_edges_df.unionByName(dense_edges_df)
    ).toDF("label", "component")

    candidate_labels_df = union_all(
        {True: core_labels_df, False: neighbor_labels_df.toDF(*core_labels_df.columns)},
        "is_core",
    )
    assignments_df = group_aggregate(
        candidate_labels_df.join(clusters_df, "label", "left"),
        grid.axes,
        is_core=F.max("is_core"),
        cluster_id=F.min(coalesce("component", "label")),
    )
    point_type = (
        when(col("is_core"), "core").when(~col("is_core"), "border").otherwise("noise")
    )
    return join_group_stats(points_df, assignments_df, grid.axes).select(
        key, point_type.alias("kind"), "cluster_id"
    )
