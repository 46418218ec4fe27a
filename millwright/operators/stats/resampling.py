"""Bootstrap confidence intervals and permutation tests over the full dataset.

Rows are hashed into blocks instead of being duplicated per replicate, and each block computes a partial sum for every
replicate. Random number generators are seeded per block, so reruns and task retries are deterministic.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    percentile,
    pmod,
    stddev_samp,
    struct,
    to_json,
    try_divide,
    when,
)

from millwright.columns import Names, as_list
from millwright.functions.conditional import present
from millwright.functions.hashing import hash_bucket, row_hash
from millwright.functions.numbers import exact_sum
from millwright.operators.aggregates import group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.runtime import create_local_df, checkpoint_to_parquet, task_count

_BOOTSTRAP_BLOCK_VALUES = 1_024
_SHUFFLE_BLOCK_ROWS = 1_024
_MAX_SHUFFLE_BLOCKS = 1 << 18
_RESAMPLES_PER_PERMUTATION = 4


def bootstrap_ci(
    df: DataFrame,
    column: str,
    by: Names = (),
    replicates: int = 2_500,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``n`` and ``mean``, with the bootstrap ``std_error``, ``ci_low`` and ``ci_high``.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample. Rows with equal values share one
    draw, so the cost scales with the number of distinct values.
    """
    keys = as_list(by)
    value_counts = checkpoint_to_parquet(
        df.where(present(column))
        .groupBy(*keys, col(column).cast("double").alias("value"))
        .count()
    )
    group_stats = group_aggregate(
        value_counts,
        keys,
        n=F.sum("count"),
        mean=exact_sum(col("value") * col("count")) / F.sum("count"),
        _blocks=ceil(count("*") / _BOOTSTRAP_BLOCK_VALUES),
    ).withColumn("_group", row_hash(to_json(struct(*keys)), seed=seed))

    def resample_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("value")
        group_id = int(block["_group"].iloc[0])
        block_id = int(block["_block"].iloc[0])
        rng = np.random.default_rng([group_id % 2**64, block_id])
        weights = rng.poisson(block["count"].to_numpy(), (replicates, len(block)))
        partial_sums = {
            "size": weights.sum(1),
            "total": weights @ block["value"].to_numpy(),
        }
        return pd.DataFrame(
            {"_group": group_id, "replicate": np.arange(replicates), **partial_sums}
        )

    replicate_means = (
        join_group_stats(value_counts, group_stats, keys)
        .select(
            "_group",
            hash_bucket(col("_blocks"), "value").alias("_block"),
            "value",
            "count",
        )
        .repartition(task_count(df.sparkSession), "_group", "_block")
        .groupBy("_group", "_block")
        .applyInPandas(
            resample_block, "_group long, replicate long, size long, total double"
        )
        .groupBy("_group", "replicate")
        .agg(try_divide(exact_sum("total"), F.sum("size")).alias("resampled"))
    )
    ci_bounds = {
        "ci_low": percentile("resampled", (1 - level) / 2),
        "ci_high": percentile("resampled", (1 + level) / 2),
    }
    bootstrap_stats = group_aggregate(
        replicate_means, "_group", std_error=stddev_samp("resampled"), **ci_bounds
    )
    return group_stats.join(bootstrap_stats, "_group").drop("_group", "_blocks")


def hypergeometric(
    rng: np.random.Generator, n_left: int, n_right: int, sample_sizes: np.ndarray
) -> np.ndarray:
    """Draw the number of rows in each sample that come from the left group. Exact for any population size.

    Each iteration takes a Bernoulli sample of roughly the target size from both groups. If it is too small, it is
    accepted and the remainder is drawn from the unsampled rows; if it is too large, it becomes the new population.
    Either way, the size error shrinks to about its square root.
    """
    populations = np.full((len(sample_sizes), 2), [n_left, n_right])
    remaining = sample_sizes.copy()
    left_counts = np.zeros_like(sample_sizes)
    active = np.flatnonzero(sample_sizes)
    while len(active):
        sampled = rng.binomial(
            populations[active],
            (remaining[active] / populations[active].sum(1))[:, None],
        )
        accepted = sampled.sum(1) <= remaining[active]
        left_counts[active] += sampled[:, 0] * accepted
        remaining[active] -= sampled.sum(1) * accepted
        populations[active] = np.where(
            accepted[:, None], populations[active] - sampled, sampled
        )
        active = active[remaining[active] > 0]
    return left_counts


def _labels_in_block(
    block_id: int, block_offsets: np.ndarray, n_labels: int, shuffles: int, seed: int
) -> np.ndarray:
    """Return the number of labels assigned to a block in each permutation.

    Labels are allocated by repeatedly bisecting the range of blocks. Each split has its own seed, so all blocks
    compute the same split without coordination, and their counts sum to exactly ``n_labels``.
    """
    low = 0
    high = len(block_offsets) - 1
    counts = np.full(shuffles, n_labels)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left_counts = hypergeometric(
            rng,
            block_offsets[mid] - block_offsets[low],
            block_offsets[high] - block_offsets[mid],
            counts,
        )
        low, high, counts = (
            (low, mid, left_counts)
            if block_id < mid
            else (mid, high, counts - left_counts)
        )
    return counts


def _random_subset_sums(
    rows: DataFrame, n: int, subset_size: int, shuffles: int, seed: int
) -> DataFrame:
    """For each ``shuffle``, return the ``total`` of ``value`` over a uniformly random subset of the ``n`` rows.

    Within a block, the subset is a circular slice of a random permutation, starting at a random offset. Its sum is a
    difference of two prefix sums, so one permutation can be reused for several resamples. Rows are assigned to blocks
    by the hash in ``lot``.
    """
    block_count = min(
        math.ceil(n / _SHUFFLE_BLOCK_ROWS), math.isqrt(n) // 4 + 1, _MAX_SHUFFLE_BLOCKS
    )
    permutation_count = math.ceil(shuffles / _RESAMPLES_PER_PERMUTATION)
    blocks = rows.select(pmod("lot", block_count).alias("block"), "value")
    block_sizes = dict(blocks.groupBy("block").count().collect())
    block_offsets = np.cumsum(
        [0, *[block_sizes.get(block_id, 0) for block_id in range(block_count)]]
    )

    def sample_block_sums(block: pd.DataFrame) -> pd.DataFrame:
        block_id = int(block["block"].iloc[0])
        values = np.sort(block["value"].to_numpy())
        sample_sizes = _labels_in_block(
            block_id, block_offsets, subset_size, shuffles, seed
        )
        rng = np.random.default_rng([seed, block_id, block_id])
        starts = rng.integers(len(values), size=shuffles)
        totals = np.empty(shuffles)
        for permutation_index in range(permutation_count):
            prefix_sums = np.concatenate(
                [[0], np.cumsum(np.tile(rng.permutation(values), 2))]
            )
            batch = slice(permutation_index, None, permutation_count)
            totals[batch] = (
                prefix_sums[starts[batch] + sample_sizes[batch]]
                - prefix_sums[starts[batch]]
            )
        return pd.DataFrame({"shuffle": np.arange(shuffles), "total": totals})

    return (
        blocks.repartition(task_count(rows.sparkSession), "block")
        .groupBy("block")
        .applyInPandas(sample_block_sums, "shuffle long, total double")
        .groupBy("shuffle")
        .agg(F.sum("total").alias("total"))
    )


def permutation_test(
    df: DataFrame,
    key: Names,
    column: str,
    group: str,
    levels: tuple,
    shuffles: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return one row with ``n_a``, ``n_b``, ``mean_diff``, ``shuffles`` and the difference's one-sided ``p_value``.

    Each permutation reassigns the two labels across all rows, preserving both group sizes. ``key`` identifies a row.
    """
    valid_df = df.where(present(column) & col(group).isin(list(levels)))
    rows = checkpoint_to_parquet(
        valid_df.select(row_hash(*as_list(key), seed=seed), column, group).toDF(
            "lot", "value", "level"
        )
    )
    a, b = (when(col("level") == level, col("value")) for level in levels)
    stats_df = rows.agg(
        count(a), count(b), exact_sum(a), exact_sum(b), F.max(F.abs("value"))
    )
    n_a, n_b, sum_a, sum_b, max_abs_value = stats_df.first()
    mean_diff = p_value = None
    if n_a and n_b:
        n = n_a + n_b
        mean = (sum_a + sum_b) / n
        subset_sums = _random_subset_sums(
            rows.withColumn("value", col("value") - mean), n, n_a, shuffles, seed
        )
        # The mean difference increases with the first group's sum, so comparing sums is enough. Ties are included.
        observed = sum_a - n_a * mean - 1e-12 * max_abs_value * math.sqrt(n)
        mean_diff = sum_a / n_a - sum_b / n_b
        p_value = subset_sums.where(col("total") >= observed).count() / shuffles
    schema = "n_a long, n_b long, mean_diff double, shuffles int, p_value double"
    return create_local_df(
        df.sparkSession, [(n_a, n_b, mean_diff, shuffles, p_value)], schema
    )
