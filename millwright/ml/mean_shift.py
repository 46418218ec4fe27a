"""Exact mean-shift clustering with a flat kernel, for many groups of 2D points.

Duplicate points are aggregated into weights, and seeds that reach the same position are deduplicated. If a group's
point count fits in one task, its seeds are split across several tasks that each iterate to convergence in memory.
Larger groups are processed together in Spark, one iteration per job, over tiles of bounded size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
)

from millwright.columns import Names, as_list, desc
from millwright.functions.nested import bind
from millwright.functions.numbers import exact_sum
from millwright.operators.aggregates import group_aggregate
from millwright.operators.cleaning import deduplicate
from millwright.operators.pairs import cogroup_in_tiles
from millwright.operators.windows import group_transform
from millwright.runtime import (
    bounded_iterations,
    make_loop_checkpointer,
    checkpoint_to_parquet,
    get_tuning_setting,
    task_count,
)

_MAX_STEPS = 1_000
_MAX_MODES = 1_000_000
_EPSILON = 1e-9
_LOOKUP_BATCH_SIZE = 100_000
_SEEDS_PER_TASK = 4_096
_MAX_TASKS_PER_GROUP = 64


def _as_matrix(table: pa.Table, *names: str) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names]).astype(float)


def _make_radius_aggregator(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, radius: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function computing the weighted count, x sum and y sum of the points within ``radius`` of each centre.

    Points are grouped by x with prefix sums over y, so a radius query costs two lookups per distinct x value in range,
    regardless of how many points it matches.
    """
    unique_x, x_idx = np.unique(x, return_inverse=True)
    unique_y, y_idx = np.unique(y, return_inverse=True)
    stride = len(unique_y) + 1
    order = np.argsort(x_idx * stride + y_idx)
    sorted_keys = (x_idx * stride + y_idx)[order]
    cum_counts, cum_y_sums = (
        np.append(0, np.cumsum(values[order])) for values in (weights, weights * y)
    )
    search_radius = radius + _EPSILON

    def sum_within_radius(centres: np.ndarray) -> np.ndarray:
        x_starts = np.searchsorted(unique_x, centres[:, 0] - search_radius)
        x_counts = (
            np.searchsorted(unique_x, centres[:, 0] + search_radius, "right") - x_starts
        )
        if x_counts.sum() > _LOOKUP_BATCH_SIZE and len(centres) > 1:
            return np.vstack(
                [sum_within_radius(batch) for batch in np.array_split(centres, 2)]
            )
        centre_idx = np.repeat(np.arange(len(centres)), x_counts)
        lookup_idx = (
            np.arange(len(centre_idx))
            + (x_starts + x_counts - np.cumsum(x_counts))[centre_idx]
        )
        half_chord = np.sqrt(
            np.maximum(
                search_radius * search_radius
                - np.square(unique_x[lookup_idx] - centres[centre_idx, 0]),
                0,
            )
        )
        low = np.searchsorted(
            sorted_keys,
            lookup_idx * stride
            + np.searchsorted(unique_y, centres[centre_idx, 1] - half_chord),
        )
        high = np.searchsorted(
            sorted_keys,
            lookup_idx * stride
            + np.searchsorted(unique_y, centres[centre_idx, 1] + half_chord, "right"),
        )
        counts = cum_counts[high] - cum_counts[low]
        partial_sums = (
            counts,
            counts * unique_x[lookup_idx],
            cum_y_sums[high] - cum_y_sums[low],
        )
        return np.column_stack(
            [np.bincount(centre_idx, sums, len(centres)) for sums in partial_sums]
        ).astype(float)

    return sum_within_radius


def _find_modes(
    seeds: np.ndarray, sum_within_radius: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Shift the seeds until they converge and return the x, y and support of each distinct mode."""
    modes = []
    for _ in bounded_iterations(_MAX_STEPS, "Mean shift"):
        sums = sum_within_radius(seeds)
        means = sums[:, 1:] / sums[:, :1]
        converged = np.abs(means - seeds).max(1) <= _EPSILON
        modes.append(np.column_stack([means, sums[:, 0]])[converged])
        seeds = np.unique(means[~converged], axis=0)
        if not len(seeds):
            break
    return np.unique(np.vstack(modes), axis=0)


def _find_modes_in_memory(
    points: DataFrame, keys: list[str], radius: float
) -> DataFrame:
    """Find the modes of groups whose ``_size`` is known to fit in one task.

    Seeds are assigned to tasks by x bucket so that nearby seeds can be deduplicated as they converge.
    """

    def find_group_modes(group: pa.Table) -> pa.Table:
        sum_within_radius = _make_radius_aggregator(
            *_as_matrix(group, "x", "y", "qty").T, radius
        )
        modes = _find_modes(
            _as_matrix(group.filter(group["_starts_here"]), "x", "y"), sum_within_radius
        )
        key_cols = {key: group[key].take([0] * len(modes)) for key in keys}
        return pa.table(key_cols | dict(zip(("x", "y", "support"), modes.T.copy())))

    n_tasks = least(ceil(col("_size") / _SEEDS_PER_TASK), lit(_MAX_TASKS_PER_GROUP))
    return (
        points.withColumn("_task", explode(sequence(lit(0), n_tasks - 1)))
        .withColumn(
            "_starts_here", pmod(floor(2 * col("x") / radius), n_tasks) == col("_task")
        )
        .repartition(task_count(points.sparkSession), *keys, "_task")
        .groupBy(*keys, "_task")
        .applyInArrow(
            find_group_modes,
            points.select(*keys, "x", "y", col("x").alias("support")).schema,
        )
    )


def _find_modes_distributed(
    points: DataFrame, keys: list[str], radius: float, tile_rows: int
) -> DataFrame:
    """Find the modes of groups of any size, cogrouping each seed with the points in its own and adjacent x buckets."""

    def compute_partial_sums(seeds: pa.Table, tile: pa.Table) -> pa.Table:
        sum_within_radius = _make_radius_aggregator(
            *_as_matrix(tile, "x", "y", "qty").T, radius
        )
        sums = sum_within_radius(_as_matrix(seeds, "x", "y"))
        return pa.table(
            {name: seeds[name] for name in point_keys}
            | dict(zip(("support", "x_sum", "y_sum"), sums.T.copy()))
        )

    point_keys = [*keys, "x", "y"]
    x_bucket = floor(col("x") / (radius * 1.001))
    bucketed_points = points.select(*point_keys, "qty", x_bucket.alias("strip"))
    schema = points.select(
        *point_keys, *[col("x").alias(name) for name in ("support", "x_sum", "y_sum")]
    ).schema
    means = {
        f"new_{axis}": exact_sum(f"{axis}_sum") / F.sum("support") for axis in "xy"
    }
    seeds, checkpoint_iteration = points.select(*point_keys), make_loop_checkpointer()
    modes = seeds.withColumn("support", lit(0.0)).filter("false")
    for _ in bounded_iterations(_MAX_STEPS, "Mean shift"):
        replicated_seeds = seeds.withColumn(
            "strip", explode(sequence(x_bucket - 1, x_bucket + 1))
        )
        sums = cogroup_in_tiles(
            replicated_seeds,
            bucketed_points,
            [*keys, "strip"],
            (min(tile_rows, 8 * _SEEDS_PER_TASK), tile_rows),
            compute_partial_sums,
            schema,
        )
        shifted_seeds = group_aggregate(
            sums, point_keys, support=F.sum("support"), **means
        )
        converged = hypot(col("new_x") - col("x"), col("new_y") - col("y")) <= _EPSILON
        position = [F.round(f"new_{axis}", 10).alias(axis) for axis in "xy"]
        shifted_seeds = shifted_seeds.select(
            *keys, *position, when(converged, col("support")).alias("support")
        )
        state = checkpoint_iteration(shifted_seeds.unionByName(modes).distinct())
        seeds, modes = state.filter("support IS NULL").select(
            *point_keys
        ), state.filter("support IS NOT NULL")
        if seeds.isEmpty():
            return modes


def _suppress_nearby_modes(modes: np.ndarray, radius: float) -> list[list[float]]:
    """Select modes in descending order of support, dropping any within ``radius`` of one already selected."""
    remaining = modes[
        np.lexsort((modes[:, 1], np.round(modes[:, 0], 9), modes[:, 2]))[::-1], :2
    ]
    selected = []
    while len(remaining):
        selected.append(remaining[0].tolist())
        remaining = remaining[
            np.hypot(*(remaining - remaining[0]).T) > radius + _EPSILON
        ]
    return selected


def mean_shift(points: DataFrame, by: Names, radius: float) -> DataFrame:
    """Add a ``cluster`` column that assigns each point to the nearest unsuppressed mode in its group.

    Expects one row per distinct ``x``, ``y`` in each group, with its weight in ``qty``.
    """
    keys = as_list(by)
    max_task_points = get_tuning_setting(
        points.sparkSession, "meanShiftTaskPoints", 500_000
    )
    points_with_size = checkpoint_to_parquet(
        group_transform(points, keys, _size=count("*"))
    )
    modes = _find_modes_in_memory(
        points_with_size.filter(col("_size") <= max_task_points), keys, radius
    )
    large_groups = points_with_size.filter(col("_size") > max_task_points)
    if not large_groups.isEmpty():
        large_group_modes = _find_modes_distributed(
            large_groups, keys, radius, max_task_points
        )
        if (
            not large_group_modes.groupBy(*keys)
            .count()
            .filter(col("count") > _MAX_MODES)
            .isEmpty()
        ):
            raise ValueError(
                f"A group has over {_MAX_MODES} modes, too many for one task; use a larger radius."
            )
        modes = modes.unionByName(large_group_modes)

    def select_centres(group_modes: pa.Table) -> pa.Table:
        selected = _suppress_nearby_modes(
            _as_matrix(group_modes, "x", "y", "support"), radius
        )
        return pa.table(
            {key: group_modes[key][:1] for key in keys} | {"_modes": [selected]}
        )

    schema = points.select(
        *keys, lit(None).cast("array<array<double>>").alias("_modes")
    ).schema
    centres = checkpoint_to_parquet(
        modes.repartition(task_count(points.sparkSession), *keys)
        .groupBy(*keys)
        .applyInArrow(select_centres, schema)
    )
    distances = transform(
        "_modes", lambda mode: hypot(mode[0] - col("x"), mode[1] - col("y"))
    )
    nearest_idx = bind(
        distances, lambda values: array_position(values, array_min(values)) - 1
    )
    return points_with_size.join(centres, keys).select(
        *points.columns, nearest_idx.alias("cluster")
    )


def _weighted_variance(axis: str) -> Column:
    mean, mean_square = (
        F.sum(col("qty") * F.pow(axis, power)) / F.sum("qty") for power in (1, 2)
    )
    return when(F.min(axis) < F.max(axis), mean_square - mean * mean).otherwise(0.0)


def group_compactness(
    df: DataFrame,
    by: Names,
    x: str,
    y: str,
    radius: float,
    min_rows: int = 25,
    min_fraction: float = 0.9,
) -> DataFrame:
    """Return the ``row_qty`` and ``compactness`` of each group with at least ``min_rows`` rows.

    If the largest mean-shift cluster has at least ``min_rows`` rows and ``min_fraction`` of the group, compactness is
    ``radius`` divided by the larger of the cluster's x and y standard deviations, or null if its points are identical.
    Otherwise, compactness is 0.
    """
    keys = as_list(by)
    coords_df = df.select(
        *keys, col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    )
    points = group_transform(
        checkpoint_to_parquet(
            group_aggregate(coords_df, coords_df.columns, qty=count("*"))
        ),
        keys,
        row_qty=F.sum("qty"),
    )
    clusters = group_aggregate(
        mean_shift(points.filter(col("row_qty") >= min_rows), keys, radius),
        [*keys, "row_qty", "cluster"],
        size=F.sum("qty"),
        variance=greatest(_weighted_variance("x"), _weighted_variance("y")),
    )
    is_dominant = (col("size") >= min_rows) & (
        col("size") / col("row_qty") >= min_fraction
    )
    compactness = when(
        is_dominant, try_divide(lit(radius), sqrt("variance"))
    ).otherwise(0.0)
    return deduplicate(clusters, keys, [desc("size"), "cluster"]).select(
        *keys, "row_qty", compactness.alias("compactness")
    )
