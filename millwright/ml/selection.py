"""Feature selection and split threshold search."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lit,
    rint,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from millwright.columns import desc
from millwright.functions.distributions import f_p_value
from millwright.ml.estimators import with_features
from millwright.ml.linear import LinearModel, fit_logistic_regression
from millwright.operators.aggregates import group_aggregate
from millwright.operators.blocks import Blocks, WindowFrame, RunningAggregate
from millwright.operators.cleaning import deduplicate
from millwright.operators.sorting import top_k_per_group
from millwright.operators.stats.moments import table_moments
from millwright.operators.windows import group_transform
from millwright.runtime import create_local_df, checkpoint_to_parquet


def _unpivot_features(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    numeric_df = df.select(label, *[col(name).cast("double") for name in features])
    return numeric_df.unpivot(label, list(features), "feature", "value")


def select_univariate(
    df: DataFrame, features: Sequence[str], label: str, k: int, score: str = "f_stat"
) -> DataFrame:
    """Score each ``feature`` against a class label, with its rank in ``position`` and the top ``k`` ``selected``.

    ``score`` sets the ranking statistic: the ANOVA ``f_stat``, whose p-value is ``f_p``, or ``chi2``, which treats
    values as counts and is null for a feature with a negative value. Features must have no missing values.
    """
    n = col("n")
    mean = col("mean")
    grand_mean = col("overall")
    agg_exprs = {
        "n": count("*"),
        "mean": avg("value"),
        "variance": var_pop("value"),
        "low": F.min("value"),
    }
    class_stats = checkpoint_to_parquet(
        group_aggregate(
            _unpivot_features(df, features, label), ["feature", label], **agg_exprs
        )
    )
    ss_between = F.sum(n * (mean - grand_mean) * (mean - grand_mean))
    n_classes = count("*")
    scores = group_aggregate(
        group_transform(class_stats, "feature", overall=F.sum(n * mean) / F.sum(n)),
        "feature",
        f_stat=try_divide(
            ss_between * F.sum(n - 1), F.sum(n * col("variance")) * (n_classes - 1)
        ),
        chi2=when(F.min("low") >= 0, try_divide(ss_between, F.max(grand_mean))),
        dof_between=n_classes - 1,
        dof_within=F.sum(n - 1),
    )
    all_features_df = create_local_df(
        df.sparkSession, [(name,) for name in features], "feature string"
    ).join(scores, "feature", "left")
    ranked_df = top_k_per_group(
        all_features_df, (), [desc(score), "feature"], len(features)
    )
    f_p = f_p_value("f_stat", "dof_between", "dof_within").alias("f_p")
    return ranked_df.select(
        "feature",
        "f_stat",
        f_p,
        "chi2",
        "position",
        (col("position") <= k).alias("selected"),
    )


def eliminate_features(
    df: DataFrame, features: Sequence[str], label: str, n_to_select: int, c: float = 1.0
) -> DataFrame:
    """Run recursive feature elimination with logistic regression until ``n_to_select`` features remain.

    Each iteration drops the feature with the smallest absolute standardized coefficient and refits. ``ranking`` is 1
    for selected features and highest for the first one dropped; ``coef`` comes from the last fit that included the
    ``feature``. The result is empty unless both classes of the 0/1 label are present.
    """
    moments = table_moments(df, [*features, label])
    results = []
    if 0 < (positive_rate := moments.mean[-1]) < 1:
        standardized = {
            name: (col(name) - float(m)) * float(s)
            for name, m, s in zip(features, moments.mean, moments.inverse_std)
        }
        remaining = list(features)
        model = LinearModel(
            math.log(positive_rate / (1 - positive_rate)), np.zeros(len(features))
        )
        while True:
            model = fit_logistic_regression(
                df, [standardized[name] for name in remaining], label, c, start=model
            )
            if len(remaining) <= n_to_select:
                break
            drop_idx = int(np.argmin(np.round(np.abs(model.coefs), 11)))
            results.append(
                (
                    remaining.pop(drop_idx),
                    len(remaining) - n_to_select + 2,
                    model.coefs[drop_idx],
                )
            )
            model = LinearModel(model.intercept, np.delete(model.coefs, drop_idx))
        results += [(name, 1, coef) for name, coef in zip(remaining, model.coefs)]
    return create_local_df(
        df.sparkSession, results, "feature string, ranking int, coef double"
    )


def select_by_model(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    estimator: Estimator,
    k: int | None = None,
) -> DataFrame:
    """Fit a tree-based model and return the ``importance`` of each ``feature``.

    ``selected`` marks the top ``k`` features or, if ``k`` is not set, those with at least the mean importance.
    """
    importances = estimator.fit(
        with_features(df, features, label)
    ).featureImportances.toArray()
    threshold = importances.mean() if k is None else np.sort(importances)[-k]
    return create_local_df(
        df.sparkSession,
        zip(features, importances, importances >= threshold),
        "feature string, importance double, selected boolean",
    )


def split_scores(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Find the best tree split ``threshold`` for each ``feature``, with its ``score``, ``n_left`` and ``n_right``.

    The score is the size-weighted population standard deviation of the target on both sides. Every distinct value
    except the largest is evaluated using running sums, with ties broken by the smallest threshold. Features must have
    no missing values.
    """
    moments = table_moments(df, [target])
    y = col(target) - float(moments.mean[0])
    agg_exprs = {"qty": count("*"), "total": F.sum(y), "squares": F.sum(y * y)}
    value_stats = checkpoint_to_parquet(
        group_aggregate(
            _unpivot_features(df, features, target), ["feature", "value"], **agg_exprs
        )
    )
    left_sums = {f"left_{stat}": RunningAggregate("sum", stat) for stat in agg_exprs}
    right_sums = {
        f"right_{stat}": RunningAggregate("sum", stat, WindowFrame.ONWARD)
        for stat in agg_exprs
    }
    candidates = (
        Blocks.of(value_stats, "feature", "value")
        .add(**left_sums, **right_sums)
        .frame()
    )
    candidates = candidates.withColumns(
        {f"right_{stat}": col(f"right_{stat}") - col(stat) for stat in agg_exprs}
    ).filter("right_qty > 0")

    def compute_weighted_std(side: str):
        qty, total, sum_squares = (col(f"{side}_{stat}") for stat in agg_exprs)
        return when(
            qty > 1, sqrt(greatest(qty * sum_squares - total * total, lit(0.0)))
        ).otherwise(0.0)

    scored_df = candidates.withColumn(
        "score",
        (compute_weighted_std("left") + compute_weighted_std("right"))
        / max(moments.n, 1),
    )
    quantized_df = scored_df.withColumn(
        "_level", rint(col("score") * (1e11 / (float(moments.std[0]) or 1.0)))
    )
    best_splits = deduplicate(quantized_df, "feature", ["_level", "value"]).select(
        "feature", "value", "score", "left_qty", "right_qty"
    )
    return best_splits.toDF("feature", "threshold", "score", "n_left", "n_right")
