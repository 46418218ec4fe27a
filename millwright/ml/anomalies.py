"""Anomaly detection with kernel density estimation and isolation forests."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    explode,
    floor,
    inline,
    lit,
    sequence,
    when,
)

from millwright.columns import Order
from millwright.functions.hashing import hash_bucket, uniform
from millwright.functions.nested import array_literal
from millwright.functions.numbers import sum_columns
from millwright.functions.vectors import rowwise, to_matrix
from millwright.operators.sorting import mark_first
from millwright.operators.stats.moments import table_moments
from millwright.runtime import checkpoint_to_parquet, task_count

_GRID_STEPS_PER_BANDWIDTH = 8
_KERNEL_RADIUS = 5
_CORNERS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def flag_top_fraction(df: DataFrame, order_by: Order, fraction: float) -> DataFrame:
    """Mark exactly the first ``fraction`` of rows in the given order as ``flagged``, rounding the count up."""
    checkpointed_df = checkpoint_to_parquet(df)
    return mark_first(
        checkpointed_df,
        order_by,
        math.ceil(
            checkpointed_df.count() * Fraction(fraction).limit_denominator(1_000_000)
        ),
        "flagged",
    )


def _explode_corners() -> Column:
    return inline(
        array_literal(
            [{"di": di, "dj": dj} for di, dj in _CORNERS], "struct<di: int, dj: int>"
        )
    )


def _bilinear_weight(di: Column | int, dj: Column | int) -> Column:
    """Return a row's bilinear weight for one corner of its grid cell, given its offsets ``_u``, ``_v`` in the cell."""
    return F.abs(1 - col("_u") - di) * F.abs(1 - col("_v") - dj)


def _gaussian_blur(grid: DataFrame, axis: str) -> DataFrame:
    """Convolve the grid's ``mass`` with a Gaussian kernel along one axis."""
    radius = _KERNEL_RADIUS * _GRID_STEPS_PER_BANDWIDTH
    weight = exp(-F.pow(col("step") / _GRID_STEPS_PER_BANDWIDTH, 2) / 2)
    return (
        grid.withColumn("step", explode(sequence(lit(-radius), lit(radius))))
        .withColumn(axis, col(axis) + col("step"))
        .groupBy("_i", "_j")
        .agg(F.sum(col("mass") * weight).alias("mass"))
    )


def kernel_density(
    df: DataFrame, x_col: str, y_col: str, bandwidth: float = 1.0
) -> DataFrame:
    """Add a ``density`` column with the Gaussian kernel density estimate over two standardized columns.

    Uses linear binning instead of a pairwise sum: each row's weight is split across the four nearest nodes of a fine,
    sparse grid, the grid is blurred one axis at a time, and each row's density is interpolated from it. The cost is
    linear in the row count, and the error is under 1% wherever the density is non-negligible.
    """
    moments = table_moments(df, [x_col, y_col])
    scales = moments.inverse_std * _GRID_STEPS_PER_BANDWIDTH / bandwidth
    u, v = (
        (col(name) - float(mean)) * float(scale)
        for name, mean, scale in zip((x_col, y_col), moments.mean, scales)
    )
    binned_df = df.withColumns(
        {"_i": floor(u), "_j": floor(v), "_u": u - floor(u), "_v": v - floor(v)}
    )
    i, j, di, dj = map(col, ("_i", "_j", "di", "dj"))
    nodes = (
        binned_df.select(i, j, "_u", "_v", _explode_corners())
        .groupBy((i + di).alias("_i"), (j + dj).alias("_j"))
        .agg(F.sum(_bilinear_weight(di, dj)).alias("mass"))
    )
    cells = checkpoint_to_parquet(
        _gaussian_blur(_gaussian_blur(nodes, "_i"), "_j")
        .select("*", _explode_corners())
        .groupBy((i - di).alias("_i"), (j - dj).alias("_j"))
        .agg(
            array(
                *[F.max(when((di == p) & (dj == q), col("mass"))) for p, q in _CORNERS]
            ).alias("_corners")
        )
    )
    interpolated_mass = sum_columns(
        col("_corners")[n] * _bilinear_weight(*corner)
        for n, corner in enumerate(_CORNERS)
    )
    density = interpolated_mass / (
        max(moments.n, 1) * 2 * math.pi * bandwidth * bandwidth
    )
    return binned_df.join(cells, ["_i", "_j"]).select(
        *df.columns, density.alias("density")
    )


def density_anomalies(
    df: DataFrame,
    key_col: str,
    x_col: str,
    y_col: str,
    fraction: float = 0.05,
    bandwidth: float = 1.0,
) -> DataFrame:
    """Return each key's ``density``, with the lowest ``fraction`` of rows ``flagged``. Ties go to the smallest key."""
    return flag_top_fraction(
        kernel_density(df, x_col, y_col, bandwidth).select(key_col, "density"),
        ["density", key_col],
        fraction,
    )


def _mean_path_length(size: int) -> float:
    """Return the expected path length in a random tree built from ``size`` points."""
    return (
        2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size
        if size > 2
        else float(size == 2)
    )


def _grow_tree(
    sample: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, np.ndarray]:
    """Build an isolation tree in heap order, rooted at index 1. Below a leaf, all rows go left until ``max_depth``."""
    feature = np.zeros(2**max_depth, np.int64)
    threshold = np.full(2**max_depth, np.inf)
    path_length = np.zeros(2**max_depth)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        splittable_features = (
            np.flatnonzero((rows != rows[0]).any(0))
            if depth < max_depth and len(rows) > 1
            else []
        )
        if not len(splittable_features):
            path_length[(node << (max_depth - depth)) - 2**max_depth] = (
                depth + _mean_path_length(len(rows))
            )
            continue
        feature[node] = splittable_features[rng.integers(len(splittable_features))]
        values = rows[:, feature[node]]
        threshold[node] = rng.uniform(values.min(), values.max())
        right_mask = values > threshold[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    return {"feature": feature, "threshold": threshold, "length": path_length}


def isolation_scores(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    num_trees: int = 100,
    sample_size: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add an isolation forest ``anomaly_score`` (Liu, Ting and Zhou, 2008). Rows with shorter paths score higher.

    Each tree is fitted in a task on its own random sample, as the algorithm prescribes. The forest, whose size depends
    only on ``num_trees`` and ``sample_size``, then scores every row.
    """
    num_rows = max(df.count(), 1)
    rows_per_tree = min(sample_size, num_rows)
    max_depth = max(math.ceil(math.log2(rows_per_tree)), 1)
    # Oversample candidate rows by about 2x; each tree then keeps those with the lowest random values.
    expected_draws_per_row = num_trees * (2 * rows_per_tree + 32) / num_rows
    draws_per_row = (
        num_trees
        if expected_draws_per_row > num_trees / 2
        else math.ceil(expected_draws_per_row)
    )
    sampled_df = df.select(
        key_col,
        vector_col,
        explode(sequence(lit(0), lit(draws_per_row - 1))).alias("tree"),
    )
    sampled_df = sampled_df.withColumn("lot", uniform(key_col, "tree", seed=seed))
    if expected_draws_per_row <= num_trees / 2:
        sampled_df = sampled_df.filter(
            col("lot") < expected_draws_per_row / draws_per_row
        ).withColumn("tree", hash_bucket(num_trees, "lot"))

    def fit_tree(candidates: pa.Table) -> pa.Table:
        candidates, tree_id = candidates.sort_by("lot"), candidates["tree"][0].as_py()
        sample_indices = np.sort(
            np.unique(candidates[key_col].to_numpy(), return_index=True)[1]
        )[:rows_per_tree]
        tree = _grow_tree(
            to_matrix(candidates[vector_col])[sample_indices],
            max_depth,
            np.random.default_rng([seed, tree_id]),
        )
        return pa.table(
            {"tree": [tree_id], **{name: [values] for name, values in tree.items()}}
        )

    schema = (
        "tree long, feature array<long>, threshold array<double>, length array<double>"
    )
    fitted_trees = (
        sampled_df.repartition(task_count(df.sparkSession), "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, schema)
        .toArrow()
        .sort_by("tree")
    )
    forest = list(
        zip(
            to_matrix(fitted_trees["feature"]).astype(np.int64),
            to_matrix(fitted_trees["threshold"]),
            to_matrix(fitted_trees["length"]),
        )
    )

    def score_rows(rows: np.ndarray) -> np.ndarray:
        flat_values = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        total_path_lengths = np.zeros(len(rows))
        for feature, threshold, path_length in forest:
            node = np.ones(len(rows), np.int64)
            for _ in range(max_depth):
                node += node + (
                    flat_values.take(row_offsets + feature.take(node))
                    > threshold.take(node)
                )
            total_path_lengths += path_length.take(node - 2**max_depth)
        return 2 ** (
            -total_path_lengths / len(forest) / (_mean_path_length(rows_per_tree) or 1)
        )

    return df.withColumn("anomaly_score", rowwise(score_rows, vector_col))
