"""Cross-validation, hyperparameter search and learning curves. Independent fits run concurrently."""

import random
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import product
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from millwright.columns import Order
from millwright.functions.numbers import sum_columns
from millwright.ml.estimators import fit_or_constant, with_score
from millwright.ml.gaussians import DiscriminantAnalysis, feature_moments
from millwright.operators.sets import union_all
from millwright.operators.stats.moments import Moments, grouped_moments, table_moments
from millwright.operators.windows import row_number
from millwright.runtime import cached, map_concurrently, create_local_df


def _class_moments_excluding_fold(
    fold: int, moments: Mapping[tuple, Moments]
) -> dict[float, Moments]:
    """Merge moments keyed by fold and class into per-class moments, excluding ``fold``."""
    class_moments = {}
    for (other_fold, label), fold_moments in moments.items():
        if other_fold not in (fold, None):
            class_moments[label] = (
                class_moments[label] + fold_moments
                if label in class_moments
                else fold_moments
            )
    return class_moments


def _fit_fold_models(
    df: DataFrame, models: Mapping[str, Estimator], folds: int
) -> dict[tuple[str, int], Transformer]:
    needs_moments = any(
        isinstance(model, DiscriminantAnalysis) for model in models.values()
    )
    moments = feature_moments(df, ["fold", "label"]) if needs_moments else {}
    label_ranges = df.groupBy("fold").agg(F.min("label"), F.max("label")).collect()
    labels = [
        {
            label
            for other_fold, *bounds in label_ranges
            if other_fold != fold
            for label in bounds
        }
        - {None}
        for fold in range(folds)
    ]
    trainable_folds = [fold for fold in range(folds) if len(labels[fold]) > 1]

    def fit_fold(name: str, fold: int) -> Transformer:
        if (
            isinstance(models[name], DiscriminantAnalysis)
            and len(class_moments := _class_moments_excluding_fold(fold, moments)) > 1
        ):
            return models[name].from_moments(class_moments)
        return fit_or_constant(
            models[name], df.filter(col("fold") != fold), labels[fold]
        )

    def fit_fold_batch(name: str, fold_ids: list[int]) -> list[Transformer]:
        if len(fold_ids) > 1:
            return models[name].fit_subsets(
                df, [col("fold") != fold for fold in fold_ids]
            )
        return [fit_fold(name, fold) for fold in fold_ids]

    tasks = []
    for name, model in models.items():
        batched_folds = trainable_folds if hasattr(model, "fit_subsets") else []
        tasks += [
            (name, batched_folds),
            *((name, [fold]) for fold in range(folds) if fold not in batched_folds),
        ]
    fitted = map_concurrently(
        df.sparkSession, lambda task: fit_fold_batch(*task), tasks
    )
    return {
        (name, fold): model
        for (name, fold_ids), batch in zip(tasks, fitted)
        for fold, model in zip(fold_ids, batch)
    }


def predict_out_of_fold(
    df: DataFrame, models: Mapping[str, Estimator], folds: int
) -> DataFrame:
    """Add a column named after each model with its ``score`` and ``prediction``, trained on the other ``fold``s only.

    Moments are additive, so all discriminant analysis models for all folds are fitted in a single pass. Estimators
    that implement ``fit_subsets`` share their passes across folds. Each fit scans the input several times, so it is
    cached until the last fit completes.
    """
    with cached(df) as train_df:
        fitted = _fit_fold_models(train_df, models, folds)

    def score_fold(fold: int) -> DataFrame:
        fold_df = df.filter(col("fold") == fold)
        for name in models:
            fold_df = with_score(fold_df, fitted[name, fold], name)
        return fold_df

    return union_all([score_fold(fold) for fold in range(folds)])


def cross_validate(
    df: DataFrame, models: Mapping[str, Estimator], folds: int
) -> DataFrame:
    """Unpivot ``predict_out_of_fold`` to one row per input row and ``model``, with ``score`` and ``prediction``."""
    id_cols = [name for name in df.columns if name != "features"]
    unpivoted = predict_out_of_fold(df, models, folds).unpivot(
        id_cols, list(models), "model", "result"
    )
    return unpivoted.select("model", *id_cols, "result.*")


class SearchResult(NamedTuple):
    """The best parameters, the model refitted with them, and a DataFrame of scores per parameter combination."""

    best: dict
    model: Transformer
    results: DataFrame


def tune(
    df: DataFrame,
    estimator_factory: Callable[..., Estimator],
    grid: Mapping[str, Sequence],
    folds: int,
    metric: Column | None = None,
    n_random: int | None = None,
    seed: int = 0,
) -> SearchResult:
    """Run a cross-validated grid search, or a random search over ``n_random`` combinations, and refit the best model.

    Each candidate is built with ``estimator_factory(**params)``. ``metric`` aggregates ``label`` and ``prediction``
    so that higher is better; the default is accuracy. Ties go to the first combination. With a single parameter, the
    results table is a validation curve.
    """
    param_sets = [dict(zip(grid, values)) for values in product(*grid.values())]
    param_sets = (
        random.Random(seed).sample(param_sets, min(n_random, len(param_sets)))
        if n_random
        else param_sets
    )
    metric = (
        avg((col("label") == col("prediction")).cast("double"))
        if metric is None
        else metric
    )
    candidates = {
        f"setting_{i}": estimator_factory(**params)
        for i, params in enumerate(param_sets)
    }
    fold_metrics = (
        cross_validate(df, candidates, folds)
        .groupBy("model", "fold")
        .agg(metric)
        .collect()
    )
    if not fold_metrics:
        raise ValueError("There are no rows to tune on.")
    scores = [
        [score for model, _, score in sorted(fold_metrics) if model == name]
        for name in candidates
    ]
    rows = [
        (*params.values(), fold_scores, sum(fold_scores) / len(fold_scores))
        for params, fold_scores in zip(param_sets, scores)
    ]
    best_params = param_sets[max(range(len(rows)), key=lambda i: rows[i][-1])]
    schema = df.sparkSession.createDataFrame(
        rows, [*grid, "fold_scores", "mean_score"]
    ).schema
    return SearchResult(
        best_params,
        estimator_factory(**best_params).fit(df),
        create_local_df(df.sparkSession, rows, schema),
    )


def learning_curve(
    train: DataFrame,
    test: DataFrame,
    order_by: Order,
    features: Sequence[str],
    target: str,
    fractions: Sequence[Fraction],
) -> DataFrame:
    """Fit least squares on each fraction of the ordered training data.

    Returns ``n_train``, ``train_r2`` and ``test_r2`` per ``step``. The training sets are nested, so all fits come from
    a single pass that computes the moments of the segments between consecutive cutoffs.
    """
    columns = [*features, target]
    total = train.count()
    sizes = [int(total * fraction) for fraction in fractions]
    membership_count = sum_columns(
        (col("row_number") <= size).cast("int") for size in sizes
    )
    segment_moments = grouped_moments(
        row_number(train, (), order_by), columns, [membership_count]
    )
    test_moments = table_moments(test, columns)
    rows = []
    for step, size in enumerate(sizes):
        min_count = sum(other >= size for other in sizes)
        train_moments = sum(
            (
                moments
                for (count,), moments in segment_moments.items()
                if count >= min_count
            ),
            Moments.empty(len(columns)),
        )
        fit = train_moments.least_squares()
        rows.append(
            (step, size, fit and train_moments.r2(*fit), fit and test_moments.r2(*fit))
        )
    return create_local_df(
        train.sparkSession,
        rows,
        "step int, n_train long, train_r2 double, test_r2 double",
    )
