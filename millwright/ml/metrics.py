"""Classification, regression and clustering metrics. Use ``by`` to evaluate many models or folds at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    grouping_id,
    lit,
    log,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    stack,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
    zip_with,
)

from millwright.columns import ColumnLike, Names, as_column, as_list, desc
from millwright.functions.conditional import present
from millwright.functions.numbers import clip, ratio_or_zero
from millwright.functions.vectors import squared_distances
from millwright.operators.aggregates import group_aggregate
from millwright.operators.blocks import Blocks, WindowFrame, RunningAggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.sorting import top_k_per_group
from millwright.operators.windows import group_transform, shift
from millwright.runtime import checkpoint_to_parquet


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Names = ()
) -> DataFrame:
    """Return the row count, ``qty``, for each observed pair of true and predicted class."""
    return group_aggregate(df, [*as_list(by), label, prediction], qty=count("*"))


def classification_report(
    confusion_df: DataFrame, label: str, prediction: str, by: Names = ()
) -> DataFrame:
    """Compute per-class counts, ``class_precision``, ``class_recall`` and ``f1`` from a confusion matrix.

    Undefined metrics are 0. Each row also includes the overall ``accuracy`` and the ``mean_recall`` over classes with
    nonzero support.
    """
    qty = col("qty")
    zero = lit(0).cast("long")
    correct = when(col(label) == col(prediction), qty).otherwise(zero)
    count_cols = ["support", "predicted_qty", "correct_qty"]
    stacked_counts = stack(
        lit(2), col(label), qty, zero, correct, col(prediction), zero, qty, zero
    )
    class_metrics = group_aggregate(
        confusion_df.select(*as_list(by), stacked_counts.alias(label, *count_cols)),
        [*as_list(by), label],
        **{name: F.sum(name) for name in count_cols},
        class_precision=ratio_or_zero(F.sum("correct_qty"), F.sum("predicted_qty")),
        class_recall=ratio_or_zero(F.sum("correct_qty"), F.sum("support")),
        f1=ratio_or_zero(
            2 * F.sum("correct_qty"), F.sum("support") + F.sum("predicted_qty")
        ),
    )
    mean_recall = avg(when(col("support") > 0, col("class_recall")))
    return group_transform(
        class_metrics,
        by,
        accuracy=ratio_or_zero(F.sum("correct_qty"), F.sum("support")),
        mean_recall=mean_recall,
    )


def log_loss(true_class_probability: ColumnLike) -> Column:
    """Return an aggregate expression for the mean negative log probability of the true class."""
    return -avg(log(clip(true_class_probability, 1e-15, 1.0)))


def _roc_counts(df: DataFrame, label: str, score: str, by: Names) -> DataFrame:
    """Count ``ones`` and ``zeros`` per threshold, with cumulative counts at or above it and group totals.

    Groups that do not contain both classes are dropped.
    """
    scored_df = df.filter(present(score)).withColumn("threshold", col(score))
    class_counts = {
        "ones": count_if(col(label) == 1),
        "zeros": count_if(col(label) == 0),
    }
    blocks = Blocks.of(
        checkpoint_to_parquet(
            group_aggregate(scored_df, [*as_list(by), "threshold"], **class_counts)
        ),
        by,
        desc("threshold"),
    ).add(
        tp=RunningAggregate("sum", "ones"),
        fp=RunningAggregate("sum", "zeros"),
        positives=RunningAggregate("sum", "ones", WindowFrame.GROUP),
        negatives=RunningAggregate("sum", "zeros", WindowFrame.GROUP),
    )
    return blocks.frame().filter("positives > 0 AND negatives > 0")


def _auc_expr() -> Column:
    return expr("sum(zeros / negatives * (tp - ones / 2) / positives)")


def roc_auc(df: DataFrame, label: str, score: str, by: Names = ()) -> DataFrame:
    """Compute the exact ``auc`` per group for a 0/1 label, giving half credit to tied scores."""
    return group_aggregate(_roc_counts(df, label, score, by), by, auc=_auc_expr())


def roc_curve(df: DataFrame, label: str, score: str, by: Names = ()) -> DataFrame:
    """Compute the ROC curve for a 0/1 label: ``tpr`` and ``fpr`` at each ``threshold``, plus the ``auc``.

    Both classes must be present. ``is_cutoff`` marks the threshold where sensitivity is closest to specificity, using
    exact arithmetic and breaking ties by the highest threshold.
    """
    tp, fp, positives, negatives = map(col, ("tp", "fp", "positives", "negatives"))
    imbalance = F.abs(
        tp.cast("decimal(16,0)") * negatives
        - (negatives - fp).cast("decimal(16,0)") * positives
    )
    best_threshold = F.max(struct(-imbalance, "threshold"))["threshold"]
    curve = group_transform(
        checkpoint_to_parquet(_roc_counts(df, label, score, by)),
        by,
        auc=_auc_expr(),
        _cutoff=best_threshold,
    )
    is_cutoff = (col("threshold") == col("_cutoff")).alias("is_cutoff")
    return curve.select(
        *as_list(by),
        "threshold",
        (tp / positives).alias("tpr"),
        (fp / negatives).alias("fpr"),
        "auc",
        is_cutoff,
    )


def macro_roc(curves: DataFrame, curve_key: str) -> DataFrame:
    """Macro-average ``roc_curve`` results: the mean ``tpr`` at each distinct ``fpr``, using the top of vertical steps.

    Each curve is piecewise linear. Running sums of the intercept and slope deltas give the mean at every point, which
    avoids joining each curve to the other curves' points.
    """
    points = curves.select(curve_key, "fpr", "tpr").union(
        curves.select(curve_key, lit(0.0), lit(0.0))
    )
    steps = checkpoint_to_parquet(
        group_aggregate(points, [curve_key, "fpr"], foot=F.min("tpr"), top=F.max("tpr"))
    )
    steps_with_next = shift(
        steps.withColumn("point", struct("fpr", "foot")),
        "point",
        curve_key,
        desc("fpr"),
        name="next",
    )
    slope = zeroifnull((col("next.foot") - col("top")) / (col("next.fpr") - col("fpr")))
    segments = steps_with_next.withColumn("slope", slope).withColumn(
        "intercept", col("top") - col("slope") * col("fpr")
    )
    deltas = segments.selectExpr(
        "stack(2, fpr, intercept, slope, next.fpr, -intercept, -slope) AS (fpr, a, b)"
    )
    net_deltas = checkpoint_to_parquet(
        group_aggregate(deltas, "fpr", dropna=True, a=F.sum("a"), b=F.sum("b"))
    )
    running_sums = (
        Blocks.of(net_deltas, (), "fpr")
        .add(intercept=RunningAggregate("sum", "a"), slope=RunningAggregate("sum", "b"))
        .frame()
    )
    mean_tpr = (col("intercept") + col("slope") * col("fpr")) / max(
        steps.filter("fpr = 0").count(), 1
    )
    return running_sums.select("fpr", F.round(mean_tpr, 10).alias("tpr"))


def optimal_cutoff(df: DataFrame, label: str, score: str, by: Names = ()) -> DataFrame:
    """Return each group's ``roc_curve`` point where sensitivity is closest to specificity, with the ``auc``."""
    return roc_curve(df, label, score, by).filter("is_cutoff").drop("is_cutoff")


def regression_metrics(
    df: DataFrame, label: str, prediction: ColumnLike, by: Names = (), worst: int = 0
) -> DataFrame:
    """Compute ``n``, ``mae``, ``mse``, ``rmse``, ``max_error``, ``mean_cubed_error``, ``rmsle`` and ``r2``.

    If ``worst`` is set, also return ``worst_mae``, the mean of the ``worst`` largest absolute errors.
    """
    errors_df = df.withColumn("_error", F.abs(col(label) - as_column(prediction)))
    error = col("_error")
    mse = avg(F.pow("_error", 2))
    metrics_df = group_aggregate(
        errors_df,
        by,
        n=count(label),
        mae=avg(error),
        mse=mse,
        rmse=sqrt(mse),
        max_error=F.max(error),
        mean_cubed_error=avg(F.pow(error, 3)),
        rmsle=sqrt(avg(F.pow(log1p(label) - log1p(prediction), 2))),
        r2=1 - try_divide(mse, var_pop(label)),
    )
    if not worst:
        return metrics_df
    return join_group_stats(
        metrics_df,
        group_aggregate(
            top_k_per_group(errors_df, by, desc("_error"), worst, "_row"),
            by,
            worst_mae=avg(error),
        ),
        by,
    )


def adjusted_rand(df: DataFrame, cluster: str, truth: str, by: Names = ()) -> DataFrame:
    """Compute the ``adjusted_rand`` index between two labellings, ignoring rows where either label is missing."""
    keys = as_list(by)
    contingency_df = (
        df.filter(present(cluster, truth)).groupBy(*keys, cluster, truth).count()
    )
    grouping_sets = [
        [*keys, *label_cols]
        for label_cols in ([cluster, truth], [cluster], [truth], [])
    ]
    size = F.sum("count").cast("double")
    pair_counts = contingency_df.groupingSets(grouping_sets, *keys, cluster, truth).agg(
        grouping_id().alias("level"), (size * (size - 1) / 2).alias("pairs")
    )
    joint_pairs, cluster_pairs, truth_pairs, total_pairs = (
        F.sum(when(col("level") == level, col("pairs"))) for level in range(4)
    )
    expected_pairs = try_divide(cluster_pairs * truth_pairs, total_pairs)
    return group_aggregate(
        pair_counts,
        keys,
        adjusted_rand=coalesce(
            try_divide(
                joint_pairs - expected_pairs,
                (cluster_pairs + truth_pairs) / 2 - expected_pairs,
            ),
            lit(1.0),
        ),
    )


def cluster_quality(
    df: DataFrame, vector: str, cluster: str, truth: str | None = None, by: Names = ()
) -> DataFrame:
    """Compute ``wcss``, the squared-distance silhouette ``silhouette_sq`` and, if ``truth`` is set, ``adjusted_rand``.

    A row's mean squared distance to a cluster's points equals its squared distance to the centroid plus the cluster's
    variance, so no pairwise distances are needed.
    """
    keys = as_list(by)
    exploded_df = df.select(*keys, cluster, posexplode(vector).alias("at", "value"))
    dimension_stats = group_aggregate(
        exploded_df,
        [*keys, cluster, "at"],
        size=count("*"),
        mean=avg("value"),
        variance=var_pop("value"),
    )
    centroid = sort_array(collect_list(struct("at", "mean")))["mean"]
    clusters = group_aggregate(
        dimension_stats,
        [*keys, cluster],
        size=F.max("size"),
        centre=centroid,
        variance=F.sum("variance"),
    )
    cluster_list = collect_list(
        struct(col(cluster).alias("id"), "size", "centre", "variance")
    )
    summary = checkpoint_to_parquet(
        group_aggregate(
            clusters,
            keys,
            _clusters=cluster_list,
            wcss=F.sum(col("size") * col("variance")),
        )
    )

    def compute_cluster_distance(
        cluster_stats: Column, centroid_sq_dist: Column
    ) -> Column:
        is_own_cluster = cluster_stats["id"] == col(cluster)
        mean_sq_dist = centroid_sq_dist + cluster_stats["variance"]
        mean_excluding_self = try_divide(
            mean_sq_dist * cluster_stats["size"], cluster_stats["size"] - 1
        )
        return struct(
            when(is_own_cluster, mean_excluding_self).alias("own"),
            when(~is_own_cluster, mean_sq_dist).alias("other"),
        )

    a = array_min("_reach.own")
    b = array_min("_reach.other")
    distances_df = (
        join_group_stats(df, summary, keys)
        .withColumn("_to_centres", squared_distances(vector, "_clusters.centre"))
        .withColumn(
            "_reach", zip_with("_clusters", "_to_centres", compute_cluster_distance)
        )
    )
    scores = group_aggregate(
        distances_df,
        keys,
        wcss=F.max("wcss"),
        silhouette_sq=avg(ratio_or_zero(b - a, greatest(a, b))),
    )
    return (
        join_group_stats(scores, adjusted_rand(df, cluster, truth, keys), keys)
        if truth
        else scores
    )
