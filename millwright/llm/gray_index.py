"""Hamming-distance self-join of 64-bit fingerprints using a Gray-order tree (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. Each tree node covers a range of the sorted fingerprints
and stores a ``mask`` of the bits they all share and the ``pattern`` of those bits. Masks only gain bits with depth, so
the distance between two nodes accumulates; once it exceeds the threshold, all pairs of their members are pruned.

The lower levels of the tree are stored in pages, which tasks search with NumPy. The upper levels are one DataFrame
each, traversed with joins to find candidate page pairs. Pages are range partitions of the sort order, so dense regions
produce more pages rather than larger ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
)

from millwright.runtime import checkpoint_to_parquet, get_tuning_setting, task_count

_FANOUT_BITS = 4
_PAIRS_PER_BATCH = 1 << 14


def gray_rank(fingerprint: Column) -> Column:
    """Return a code's position in the reflected Gray sequence. The sequence is cyclic, so signed order preserves it."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprint = fingerprint.bitwiseXOR(shiftrightunsigned(fingerprint, shift))
    return fingerprint


def _build_mask_tree(
    page: np.ndarray, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build a binary tree over a page and return the masks and patterns of each level, root first."""
    levels = [(~np.zeros_like(page), page)]
    for _ in range(depth):
        masks, patterns = levels[0]
        left = np.arange(0, len(masks), 2)
        right = np.minimum(left + 1, len(masks) - 1)
        parent_masks = masks[left] & masks[right] & ~(patterns[left] ^ patterns[right])
        levels.insert(0, (parent_masks, patterns[left] & parent_masks))
    return levels


def iter_close_pairs(
    left: np.ndarray, right: np.ndarray, max_distance: int, same_page: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs within ``max_distance``, across two pages or within one if ``same_page`` is set."""
    depth = (max(len(left), len(right)) - 1).bit_length()
    left_tree = _build_mask_tree(left.view(np.uint64), depth)
    right_tree = _build_mask_tree(right.view(np.uint64), depth)
    stack = [
        (
            0,
            np.zeros(1, np.intp),
            np.zeros(1, np.intp),
            np.zeros(1, np.uint64),
            np.zeros(1, np.uint8),
        )
    ]
    while stack:
        level, a, b, compared_bits, distance = stack.pop()
        (left_masks, left_patterns), (right_masks, right_patterns) = (
            left_tree[level],
            right_tree[level],
        )
        known_bits = left_masks[a] & right_masks[b]
        distance = distance + np.bitwise_count(
            (left_patterns[a] ^ right_patterns[b]) & known_bits & ~compared_bits
        )
        candidates = np.flatnonzero(distance <= max_distance)
        if level == depth:
            yield a[candidates], b[candidates]
            continue
        for start in range(0, len(candidates), _PAIRS_PER_BATCH):
            parents = candidates[start : start + _PAIRS_PER_BATCH]
            child_a = (2 * a[parents, None] + [0, 0, 1, 1]).ravel()
            child_b = (2 * b[parents, None] + [0, 1, 0, 1]).ravel()
            is_valid = (child_a < len(left_tree[level + 1][0])) & (
                child_b < len(right_tree[level + 1][0])
            )
            if same_page:
                is_valid &= child_a <= child_b
            parents = np.repeat(parents, 4)[is_valid]
            stack.append(
                (
                    level + 1,
                    child_a[is_valid],
                    child_b[is_valid],
                    known_bits[parents],
                    distance[parents],
                )
            )


def _spanning_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int, same_page: bool
) -> pa.RecordBatch:
    """Run union-find on two pages' close pairs and return an edge from each fingerprint to its component's minimum."""
    values, node_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(values))
    for i, j in iter_close_pairs(left, right, max_distance, same_page):
        a, b = node_ids[i], node_ids[len(left) + j]
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
    non_root = values != values[root]
    return pa.record_batch({"a": values[non_root], "b": values[root[non_root]]})


def _build_pages(fingerprints: DataFrame) -> DataFrame:
    """Range-partition by Gray rank into rows of ``page``, ``members`` and their AND (``all``) and OR (``any``)."""
    spark = fingerprints.sparkSession
    min_pages = math.ceil(
        fingerprints.count() / get_tuning_setting(spark, "fingerprintsPerPage", 1 << 17)
    )
    ranked = fingerprints.select(
        gray_rank(col("fingerprint")).alias("rank"), "fingerprint"
    )
    return checkpoint_to_parquet(
        ranked.repartitionByRange(
            max(min_pages, math.isqrt(4 * task_count(spark))), "rank"
        )
        .withColumn("page", spark_partition_id())
        .groupBy("page")
        .agg(
            sort_array(collect_list(struct("rank", "fingerprint")))[
                "fingerprint"
            ].alias("members"),
            bit_and("fingerprint").alias("all"),
            bit_or("fingerprint").alias("any"),
        )
    )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the page pairs ``a <= b`` that the upper levels of the tree cannot prune."""
    spark = pages.sparkSession
    last_page = pages.agg(F.max("page")).first()[0] or 0
    pairs = spark.range(1, numPartitions=1).select(lit(0).alias("a"), lit(0).alias("b"))
    for shift in reversed(range(0, last_page.bit_length(), _FANOUT_BITS)):
        nodes = pages.groupBy(shiftright("page", shift)).agg(
            bitwise_not(bit_and("all").bitwiseXOR(bit_or("any"))), bit_and("all")
        )
        for side in "ab":
            first_child = shiftleft(side, _FANOUT_BITS)
            children = pairs.withColumn(
                side,
                explode(sequence(first_child, first_child + (1 << _FANOUT_BITS) - 1)),
            )
            pairs = children.join(
                nodes.toDF(side, f"mask_{side}", f"pattern_{side}"), side
            )
        min_distance = expr("bit_count((pattern_a ^ pattern_b) & mask_a & mask_b)")
        pairs = pairs.filter(
            (col("a") <= col("b")) & (min_distance <= max_distance)
        ).select("a", "b")
    return pairs


def build_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges ``a``, ``b`` between distinct ``fingerprint`` values, preserving the connectivity of close pairs.

    A pair is close if its Hamming distance is at most ``max_distance``. Every close pair is found, but each task
    returns only a local spanning forest, so a dense cluster produces one edge per member rather than one per pair.
    """

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right, same_page in zip(*batch.columns):
                edges = _spanning_edges(
                    left.values.to_numpy(),
                    right.values.to_numpy(),
                    max_distance,
                    same_page.as_py(),
                )
                if len(edges):
                    yield edges

    pages = _build_pages(fingerprints)
    members = pages.select("page", "members")
    num_partitions = task_count(pages.sparkSession)
    return (
        _candidate_page_pairs(pages, max_distance)
        .repartition(num_partitions, "a")
        .join(members.toDF("a", "left").hint("merge"), "a")
        .repartition(num_partitions, "b")
        .join(members.toDF("b", "right").hint("merge"), "b")
        .select("left", "right", (col("a") == col("b")).alias("same"))
        .mapInArrow(search_page_pairs, "a long, b long")
    )
