"""Resampling for imbalanced classes. Apply to training data only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, zip_with

from millwright.columns import Names
from millwright.functions.hashing import hash_bucket, uniform
from millwright.ml.splits import with_random_rank
from millwright.operators.similarity.neighbors import nearest_neighbors
from millwright.runtime import checkpoint_to_parquet


def balanced_copies(
    df: DataFrame, key_cols: Names, label_col: str, method: str = "over", seed: int = 0
) -> DataFrame:
    """Add the number of ``copies`` of each row needed to resample its class to the largest or smallest class size.

    ``method`` is ``over`` to oversample or ``under`` to undersample. The column can be used directly as sample weights.
    """
    target_agg = {"over": F.max, "under": F.min}[method]
    ranked_df = with_random_rank(df, key_cols, label_col, seed).withColumn(
        "_target", df.groupBy(label_col).count().agg(target_agg("count")).scalar()
    )
    copies = expr("_target DIV group_size + IF(draw_no < _target % group_size, 1, 0)")
    return ranked_df.withColumn("copies", copies).drop(
        "_target", "draw_no", "group_size"
    )


def rebalance(
    df: DataFrame, key_cols: Names, label_col: str, method: str = "over", seed: int = 0
) -> DataFrame:
    """Randomly oversample or undersample rows so that all classes are the same size."""
    sampled_df = balanced_copies(df, key_cols, label_col, method, seed).filter(
        "copies > 0"
    )
    return sampled_df.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def smote(
    minority_df: DataFrame,
    key_col: str,
    vector_col: str,
    num_samples: int,
    k: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Generate ``num_samples`` rows by interpolating between a ``base`` row and one of its ``k`` nearest neighbors.

    Rows also include a 1-based ``sample_no``, the ``neighbor``, the random interpolation factor ``gap`` and the new
    vector. The neighbor search is exact. Base rows are picked round-robin in random order, so all are used about
    equally often.
    """
    vectors_df = checkpoint_to_parquet(minority_df.select(key_col, vector_col))
    num_rows = vectors_df.count()
    sample_no = col("sample_no")
    samples_df = minority_df.sparkSession.range(
        1, max(num_samples, 0) + 1 if num_rows > 1 else 1
    ).toDF("sample_no")
    samples_df = samples_df.withColumns(
        {
            "draw_no": sample_no % max(num_rows, 1),
            "position": hash_bucket(
                max(min(k, num_rows - 1), 1), sample_no, seed=f"neighbor {seed}"
            )
            + 1,
            "gap": uniform(sample_no, seed=f"gap {seed}"),
        }
    )
    neighbors_df = nearest_neighbors(
        vectors_df, vectors_df, key_col, vector_col, k
    ).join(with_random_rank(vectors_df, key_col, seed=seed), key_col)
    pairs_df = samples_df.join(
        neighbors_df.join(vectors_df.toDF("neighbor", "_towards"), "neighbor"),
        ["draw_no", "position"],
    )
    interpolated = zip_with(
        vector_col, "_towards", lambda start, end: start + col("gap") * (end - start)
    )
    return pairs_df.select(
        sample_no,
        col(key_col).alias("base"),
        "neighbor",
        "gap",
        interpolated.alias(vector_col),
    )
