"""Deterministic splits and folds, based on row keys and a seed and independent of row order and partitioning."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, sequence, when

from millwright.columns import Names, as_list
from millwright.functions.hashing import row_hash, uniform
from millwright.operators.blocks import Blocks, group_size, position
from millwright.runtime import get_checkpoint_dir

MAX_TRAINING_TASKS = 200_000


def random_split(
    key: Names, test_fraction: float, labelled: Column | None = None, seed: int = 0
) -> Column:
    """Return a column that assigns approximately ``test_fraction`` of the rows to ``test`` and the rest to ``train``.

    Rows that fail the optional ``labelled`` condition are marked ``unlabelled``.
    """
    split = when(uniform(*as_list(key), seed=seed) < test_fraction, "test").otherwise(
        "train"
    )
    return split if labelled is None else when(labelled, split).otherwise("unlabelled")


def with_random_rank(
    df: DataFrame, key: Names, by: Names = (), seed: int = 0
) -> DataFrame:
    """Add ``draw_no``, each row's zero-based random rank within its group, and ``group_size``."""
    hashed_df = df.withColumn("_lot", row_hash(*as_list(key), seed=seed))
    ranked_df = (
        Blocks.of(hashed_df, by, ["_lot", *as_list(key)])
        .add(draw_no=position(), group_size=group_size())
        .frame()
    )
    return ranked_df.withColumn("draw_no", col("draw_no") - 1).drop("_lot")


def train_test_split(
    df: DataFrame,
    key: Names,
    test_fraction: float,
    stratify: Names = (),
    n_folds: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add a ``split`` column that holds out exactly ``test_fraction`` of each stratum, rounded to the nearest row.

    If ``n_folds`` is set, also add a zero-based ``fold`` that divides the training rows evenly.
    """
    n_test = floor(
        lit(test_fraction).cast("decimal(12,11)") * col("group_size") + expr("0.5BD")
    )
    is_test = col("draw_no") < n_test
    columns = {"split": when(is_test, "test").otherwise("train")}
    if n_folds:
        columns["fold"] = when(~is_test, col("draw_no") % n_folds).cast("int")
    return (
        with_random_rank(df, key, stratify, seed)
        .withColumns(columns)
        .drop("draw_no", "group_size")
    )


def assign_folds(
    df: DataFrame, key: Names, n_folds: int, stratify: Names = (), seed: int = 0
) -> DataFrame:
    """Assign each row a random zero-based ``fold``. Within each stratum, fold sizes differ by at most one."""
    return train_test_split(df, key, 0.0, stratify, n_folds, seed).drop("split")


def repeated_splits(
    df: DataFrame, key: Names, repetitions: int, test_fraction: float, seed: int = 0
) -> DataFrame:
    """Replicate the rows per ``repetition``, each with a new random ``split`` holding out ``test_fraction``, rounded up."""
    replicated_df = df.withColumn(
        "repetition", explode(sequence(lit(0), lit(repetitions - 1)))
    )
    is_test = col("draw_no") < lit(test_fraction).cast("decimal(12,11)") * col(
        "group_size"
    )
    ranked_df = with_random_rank(
        replicated_df, ["repetition", *as_list(key)], "repetition", seed
    )
    return ranked_df.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "draw_no", "group_size"
    )


def checkpoint_for_training(
    df: DataFrame, key: Names, rows: int | None = None, rows_per_task: int = 50_000
) -> DataFrame:
    """Checkpoint the data with a partitioning and sort order that depend only on the keys and the row count.

    MLlib generates random numbers per partition, so a seeded fit needs this layout to be reproducible. Pass the row
    count as ``rows``, if known, to avoid an extra count.
    """
    get_checkpoint_dir(df.sparkSession)
    n_partitions = min(
        math.ceil((df.count() if rows is None else rows) / rows_per_task),
        MAX_TRAINING_TASKS,
    )
    return (
        df.repartition(max(n_partitions, 2), *as_list(key))
        .sortWithinPartitions(*as_list(key))
        .checkpoint()
    )
