"""Flat and hierarchical clustering of dense vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, xxhash64

from millwright.columns import Names
from millwright.functions.conditional import case_when, map_values
from millwright.functions.nested import array_literal, evaluate_once
from millwright.functions.vectors import dot, to_matrix
from millwright.ml.estimators import ConstantModel
from millwright.ml.splits import checkpoint_for_training
from millwright.operators.stats.moments import sum_over_batches, vector_moments
from millwright.runtime import map_concurrently

_INIT_AXES = 4
# Offsets of the initial split planes along each axis, in standard deviations from the mean.
_INIT_SPLIT_OFFSETS = (0, -1, 1, -2.5, 2.5)
_MIN_GAIN = 0.01


def fit_kmeans(
    rows: DataFrame, ks: Sequence[int], seed: int = 0, **params
) -> list[Transformer]:
    """Fit a k-means model on ``features`` for each ``k``, capping ``k`` at the number of distinct vectors."""
    distinct_count = rows.select(xxhash64("features")).distinct().limit(max(ks)).count()

    def fit(k: int) -> Transformer:
        return (
            KMeans(k=min(k, distinct_count), seed=seed, **params).fit(rows)
            if distinct_count > 1
            else ConstantModel(0)
        )

    return map_concurrently(rows.sparkSession, fit, ks)


def kmeans(
    df: DataFrame,
    key: Names,
    vector: str,
    ks: Sequence[int],
    seed: int = 0,
    max_iter: int = 20,
) -> DataFrame:
    """Return one row per input row and ``k``, with its zero-based ``cluster``. Models are fitted concurrently."""
    clustered_df = checkpoint_for_training(
        df.withColumn("features", array_to_vector(vector)), key
    )
    for k, model in zip(ks, fit_kmeans(clustered_df, ks, seed, maxIter=max_iter)):
        clustered_df = model.transform(clustered_df).withColumnRenamed(
            "prediction", f"_cluster_{k}"
        )
    unpivot_expr = stack(
        lit(len(ks)), *[expr for k in ks for expr in (lit(k), col(f"_cluster_{k}"))]
    )
    return clustered_df.select(*df.columns, unpivot_expr.alias("k", "cluster"))


def ward_cluster_labels(
    centroids: np.ndarray, sizes: np.ndarray, ks: Sequence[int]
) -> dict[int, np.ndarray]:
    """Run Ward linkage on a small set of weighted points, returning zero-based labels for at most ``k`` clusters per ``k``."""
    centroids, sizes, labels = (
        centroids.copy(),
        sizes.astype(float),
        np.arange(len(sizes)),
    )

    def compute_merge_costs(i: int) -> np.ndarray:
        costs = (
            np.square(centroids - centroids[i]).sum(1)
            * sizes
            * sizes[i]
            / (sizes + sizes[i])
        )
        return np.where((sizes > 0) & (np.arange(len(sizes)) != i), costs, np.inf)

    costs = np.array([compute_merge_costs(i) for i in range(len(sizes))])
    labels_by_k = {}
    for k in sorted(ks, reverse=True):
        while np.count_nonzero(sizes) > k:
            target, source = sorted(np.unravel_index(costs.argmin(), costs.shape))
            centroids[target] = np.average(
                centroids[[target, source]], axis=0, weights=sizes[[target, source]]
            )
            sizes[target], sizes[source], labels[labels == source] = (
                sizes[target] + sizes[source],
                0,
                target,
            )
            costs[source], costs[:, source] = np.inf, np.inf
            costs[target] = costs[:, target] = compute_merge_costs(target)
        labels_by_k[k] = np.unique(labels, return_inverse=True)[1]
    return labels_by_k


def _find_best_split_plane(cluster_df: DataFrame, vector: str) -> np.ndarray | None:
    """Return the offset and normal of the best 2-means split plane, or None if all vectors are identical.

    Several candidate planes, initialized perpendicular to the principal axes, are refined in the same passes over the
    data. Some start in the tails so that a small group of outliers can be split off.
    """
    moments = vector_moments(cluster_df, vector)
    if moments is None or np.trace(moments.scatter) <= 0:
        return None
    variances, axes = np.linalg.eigh(moments.scatter / moments.n)
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(len(axes))])
    top_axes = list(zip(np.sqrt(variances.clip(0)), axes.T))[-_INIT_AXES:]
    planes = np.array(
        [
            [-moments.mean @ axis - offset * std, *axis]
            for std, axis in top_axes
            for offset in _INIT_SPLIT_OFFSETS
        ]
    )
    gains = np.zeros(len(planes))

    def sum_positive_side(batch: pa.RecordBatch) -> np.ndarray:
        points = to_matrix(batch[0])
        return (planes[:, :1] + planes[:, 1:] @ points.T > 0) @ np.insert(
            points - moments.mean, 0, 1, axis=1
        )

    while True:
        sums = sum_over_batches(
            cluster_df.select(vector), sum_positive_side, planes.size
        ).reshape(planes.shape)
        is_valid_split = (sums[:, 0] > 0) & (sums[:, 0] < moments.n)
        if not is_valid_split.any():
            return None
        counts = sums[is_valid_split, :1]
        totals = sums[is_valid_split, 1:]
        previous_gains = gains[is_valid_split]
        pos_means = totals / counts
        neg_means = -totals / (moments.n - counts)
        gains = (totals * (pos_means - neg_means)).sum(1)
        if (gains - previous_gains).max() <= _MIN_GAIN * gains.max():
            return planes[is_valid_split][np.argmax(gains >= (1 - 1e-9) * gains.max())]
        planes = np.column_stack(
            [
                -(
                    (pos_means - neg_means)
                    * (moments.mean + (pos_means + neg_means) / 2)
                ).sum(1),
                pos_means - neg_means,
            ]
        )


def hierarchical_clusters(df: DataFrame, vector: str, ks: Sequence[int]) -> DataFrame:
    """Add nested cluster labels as ``cluster_<k>`` for each ``k``, capped at the number of distinct vectors.

    Bisecting k-means splits the rows into at least four times as many leaf clusters as the largest ``k``. An early split
    may divide a natural cluster, so the hierarchy is built by merging the leaves with Ward linkage.
    """
    clustered_df, num_leaves, splittable_ids = df.withColumn("_part", lit(0)), 1, [0]

    def get_leaf_rows(leaf_id: int) -> DataFrame:
        return clustered_df.filter(col("_part") == leaf_id)

    while splittable_ids and num_leaves < 4 * max(ks):
        planes = map_concurrently(
            df.sparkSession,
            lambda leaf_id: _find_best_split_plane(get_leaf_rows(leaf_id), vector),
            splittable_ids,
        )
        splits = {
            leaf_id: plane.tolist()
            for leaf_id, plane in zip(splittable_ids, planes)
            if plane is not None
        }
        split_conditions = [
            (col("_part") == leaf_id)
            & (dot(vector, array_literal(normal, "double")) + offset > 0)
            for leaf_id, (offset, *normal) in splits.items()
        ]
        new_ids = range(num_leaves, num_leaves + len(splits))
        clustered_df = clustered_df.withColumn(
            "_part",
            evaluate_once(case_when(zip(split_conditions, new_ids), col("_part"))),
        )
        num_leaves, splittable_ids = new_ids.stop, [*splits, *new_ids]
    leaf_moments = map_concurrently(
        df.sparkSession,
        lambda leaf_id: vector_moments(get_leaf_rows(leaf_id), vector),
        range(num_leaves),
    )
    nonempty_leaves = {
        leaf_id: moments for leaf_id, moments in enumerate(leaf_moments) if moments
    }
    if not nonempty_leaves:
        return df.withColumns({f"cluster_{k}": lit(0) for k in ks})
    labels_by_k = ward_cluster_labels(
        np.array([m.mean for m in nonempty_leaves.values()]),
        np.array([m.n for m in nonempty_leaves.values()]),
        ks,
    )
    label_cols = {
        f"cluster_{k}": map_values(
            "_part", dict(zip(nonempty_leaves, labels_by_k[k].tolist()))
        )
        for k in ks
    }
    return clustered_df.withColumns(label_cols).drop("_part")
