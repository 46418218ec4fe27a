"""K-nearest-neighbour classification and regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    transform,
)

from millwright.functions.conditional import present
from millwright.functions.vectors import array_sum
from millwright.operators.similarity.neighbors import nearest_neighbors


def knn_predict(
    train_df: DataFrame,
    queries: DataFrame,
    key: str,
    vector: str,
    label: str,
    k: int,
    regression: bool = False,
) -> DataFrame:
    """Return each query's exact ``neighbor_ids``, their ``mean_distance`` and the prediction.

    A row is never its own neighbour, and unlabelled training rows are excluded. See ``predict_from_neighbors`` for the
    prediction columns.
    """
    labelled_df = train_df.filter(present(label))
    predictions = predict_from_neighbors(
        nearest_neighbors(queries, labelled_df, key, vector, k),
        labelled_df,
        key,
        label,
        regression,
    )
    return predictions.withColumn(
        "mean_distance", array_sum("distances") / size("distances")
    ).drop("distances")


def predict_from_neighbors(
    neighbors: DataFrame,
    train_df: DataFrame,
    key: str,
    label: str,
    regression: bool = False,
) -> DataFrame:
    """Aggregate search results into each query's ``neighbor_ids`` and ``distances``, nearest first, and its prediction.

    For classification, ``predicted`` is the most frequent label, with ties broken by the smallest label, and ``votes``
    is its count. For ``regression``, ``predicted`` is the mean label.
    """
    labelled_neighbors = neighbors.join(
        train_df.select(key, label).toDF("neighbor", "label"), "neighbor"
    )
    nearest_df = labelled_neighbors.groupBy(key).agg(
        sort_array(
            collect_list(struct("position", "neighbor", "distance", "label"))
        ).alias("nearest")
    )
    labels = col("nearest.label")
    n_neighbors = size("nearest")
    if regression:
        prediction_cols = [(array_sum(labels) / n_neighbors).alias("predicted")]
    else:
        candidates = transform(
            labels,
            lambda value: struct(
                size(array_remove(labels, value)).alias("against"), value.alias("label")
            ),
        )
        best_candidate = array_min(candidates)
        prediction_cols = [
            best_candidate["label"].alias("predicted"),
            (n_neighbors - best_candidate["against"]).alias("votes"),
        ]
    neighbor_cols = col("nearest.neighbor").alias("neighbor_ids"), col(
        "nearest.distance"
    ).alias("distances")
    return nearest_df.select(key, *neighbor_cols, *prediction_cols)
