"""Embedding analytics: PCA, clustering and nearest-neighbour classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millwright.functions.vectors import is_finite_vector
from millwright.ml.clustering import kmeans
from millwright.ml.decomposition import pca
from millwright.ml.metrics import cluster_quality
from millwright.ml.neighbors import knn_predict
from millwright.operators.similarity.matrices import column_reduce
from millwright.runtime import create_local_df, checkpoint_to_parquet
from millwright.sources.tables import read_table

DIMENSIONS = 64


def load_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the embeddings that have the expected dimension and only finite values."""
    return read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding", DIMENSIONS)
    )


def embedding_pca(spark: SparkSession, data_dir: str, components: int = 3) -> DataFrame:
    """Compute the top principal components of the embeddings, with per-dimension means and explained variance."""
    model = pca(
        load_valid_embeddings(spark, data_dir),
        "embedding",
        components,
        min_rows=components + 1,
    )
    rows = []
    for component, (loadings, variance) in enumerate(
        zip(model.loadings, model.variances) if model else (), start=1
    ):
        ratio = variance / model.total_variance if model.total_variance else None
        rows += [
            (component, dim, model.mean[dim], loading, variance, ratio)
            for dim, loading in enumerate(loadings)
        ]
    stats_schema = "dim_mean double, loading double, explained_variance double, explained_ratio double"
    return create_local_df(spark, rows, f"component int, dim int, {stats_schema}")


def cluster_count_selection(
    spark: SparkSession, data_dir: str, counts: Sequence[int] = range(2, 10)
) -> DataFrame:
    """Run k-means for each candidate cluster count and compute quality metrics for choosing k."""
    assignments = checkpoint_to_parquet(
        kmeans(load_valid_embeddings(spark, data_dir), "vec_id", "embedding", counts)
    )
    scores = checkpoint_to_parquet(
        cluster_quality(assignments, "embedding", "cluster", truth="label", by="k")
    )
    return assignments.select("k", "vec_id", "cluster").join(scores, "k")


def knn_vote(spark: SparkSession, data_dir: str, neighbors: int = 5) -> DataFrame:
    """Classify each vector by majority vote of its exact k-nearest neighbours."""
    vectors = load_valid_embeddings(spark, data_dir)
    return knn_predict(vectors, vectors, "vec_id", "embedding", "label", neighbors)


def embedding_label_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean embedding (class centroid) for each label."""
    return column_reduce(
        load_valid_embeddings(spark, data_dir), "embedding", "mean", "label"
    )
