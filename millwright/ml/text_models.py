"""Text vectorization, classification and clustering. Models are stored as DataFrames to scale to any vocabulary."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    exp,
    explode,
    get,
    lit,
    log1p,
    posexplode,
    sqrt,
    stack,
    transform,
    when,
    zeroifnull,
)

from millwright.columns import desc
from millwright.functions.hashing import uniform
from millwright.functions.nested import bind
from millwright.functions.numbers import snap_to_zero
from millwright.functions.vectors import array_sum
from millwright.operators.aggregates import group_aggregate
from millwright.operators.colocation import make_bucketed_checkpointer
from millwright.operators.similarity.matrices import multiply_sparse_dense
from millwright.operators.sorting import top_k, top_k_per_group
from millwright.operators.text.counts import word_count
from millwright.operators.text.term_matrix import TermMatrix
from millwright.operators.text.weights import TfIdf
from millwright.runtime import (
    collect_bounded,
    bounded_iterations,
    create_local_df,
    make_loop_checkpointer,
    checkpoint_to_parquet,
    task_count,
)

MAX_CLASSES = 1_000
_MAX_STEPS = 500


def count_vectorize(
    train: DataFrame, tokens: str, size: int, binary: bool = False
) -> CountVectorizerModel:
    """Build a bag-of-words vectorizer over the ``size`` most frequent training tokens.

    The output column is ``features``. Frequency ties are broken by code point order.
    """
    top_terms = (
        top_k(word_count(train, tokens), [desc("occurrences"), "term"], size)
        .toArrow()["term"]
        .to_pylist()
    )
    # MLlib requires a non-empty vocabulary, so fall back to an empty string for an empty corpus.
    return CountVectorizerModel.from_vocabulary(
        top_terms or [""], inputCol=tokens, outputCol="features", binary=binary
    )


def hash_vectorize(tokens: str, size: int = 1 << 18, binary: bool = False) -> HashingTF:
    """Build a vectorizer that hashes all tokens into ``features`` and needs no vocabulary or training."""
    return HashingTF(
        inputCol=tokens, outputCol="features", numFeatures=size, binary=binary
    )


def _elementwise_array(width: int, template: str, **params: np.ndarray) -> Column:
    """Build an array column by formatting a SQL template with each index ``{i}`` and the ``params`` at that index."""
    literals = [
        {name: f"double('{param[i]}')" for name, param in params.items()}
        for i in range(width)
    ]
    return array(
        *[F.expr(template.format(i=i, **args)) for i, args in enumerate(literals)]
    ).cast("array<double>")


def _elementwise_sums(df: DataFrame, width: int, *templates: str) -> np.ndarray:
    """Sum each SQL template over all rows, for each array index."""
    return np.array(
        df.agg(
            *[
                _elementwise_array(width, f"zeroifnull(sum({expr}))")
                for expr in templates
            ]
        ).collect()[0]
    )


@dataclass(frozen=True)
class TermBayes:
    """Multinomial naive Bayes for a 0/1 label on long-format term weights.

    The model is stored as a DataFrame, so it scales to any vocabulary size.
    """

    prior_log_odds: float
    evidence: DataFrame

    @classmethod
    def fit(
        cls,
        weights: DataFrame,
        examples: DataFrame,
        key: str,
        label: str,
        smoothing: float = 1.0,
    ) -> "TermBayes":
        """Fit on rows of ``key``, ``term`` and ``weight``, weighting ``examples`` by their ``copies`` column."""
        class_counts = dict(examples.groupBy(label).sum("copies").collect())
        weight_sums = {
            f"mass_{c}": F.sum(
                when(col(label) == c, col("weight") * col("copies")).otherwise(0)
            )
            + smoothing
            for c in (0, 1)
        }
        terms = checkpoint_to_parquet(
            group_aggregate(weights.join(examples, key), "term", **weight_sums)
        )
        total_0, total_1 = terms.agg(*map(F.sum, weight_sums)).first()
        log_odds = F.log(col("mass_1") / lit(total_1)) - F.log(
            col("mass_0") / lit(total_0)
        )
        return cls(
            math.log(class_counts.get(1, 1e-9) / class_counts.get(0, 1e-9)),
            terms.select("term", log_odds.alias("log_odds")),
        )

    def score(self, df: DataFrame, weights: DataFrame, key: str) -> DataFrame:
        """Add each row's ``probability`` of class 1. Out-of-vocabulary terms are ignored."""
        sums = group_aggregate(
            weights.join(self.evidence, "term"),
            key,
            _odds=F.sum(col("weight") * col("log_odds")),
        )
        probability = 1 / (1 + exp(-self.prior_log_odds - zeroifnull("_odds")))
        return (
            df.join(sums, key, "left")
            .withColumn("probability", probability)
            .drop("_odds")
        )

    def telling_terms(self, k: int) -> DataFrame:
        """Return the ``k`` most predictive terms for each ``label``, ranked by log odds."""
        by_label = stack(
            lit(2), lit(0), -col("log_odds"), lit(1), col("log_odds")
        ).alias("label", "log_odds")
        return top_k_per_group(
            self.evidence.select("term", by_label),
            "label",
            [desc("log_odds"), "term"],
            k,
        )


def class_probabilities(
    train: DataFrame, df: DataFrame, key: str, tokens: str, label: str
) -> DataFrame:
    """Return the multinomial naive Bayes ``probability`` for each input row and training class (``candidate``).

    Uses training class frequencies as priors and add-one (Laplace) smoothing. Out-of-vocabulary terms are ignored.
    """
    class_counts = dict(
        sorted(
            collect_bounded(
                train.groupBy(label).count().dropna(), MAX_CLASSES, "classes"
            )
        )
    )
    k = len(class_counts)
    classes = lit(list(class_counts)).cast(
        f"array<{train.schema[label].dataType.simpleString()}>"
    )
    occurrences = train.select(
        (array_position(classes, col(label)) - 1).alias("class"),
        explode(tokens).alias("term"),
    )
    term_counts = checkpoint_to_parquet(
        occurrences.groupBy("term").agg(
            _elementwise_array(k, "count_if(class = {i}) + 1").alias("q")
        )
    )
    (totals,) = _elementwise_sums(term_counts, k, "q[{i}]")
    log_likelihoods = term_counts.withColumn(
        "q", _elementwise_array(k, "ln(q[{i}] / {total})", total=totals)
    )
    entries = df.select(
        col(key).alias("text"), explode(tokens).alias("term"), lit(1.0).alias("value")
    )
    log_joint = _elementwise_array(
        k, "zeroifnull(_logs[{i}]) + ln({size})", size=list(class_counts.values())
    )
    odds = bind(
        array_max("_logs"),
        lambda max_log: transform("_logs", lambda log: exp(log - max_log)),
    )
    return (
        df.join(
            multiply_sparse_dense(entries, log_likelihoods, "term", "text", k).toDF(
                key, "_logs"
            ),
            key,
            "left",
        )
        .withColumn("_logs", log_joint)
        .withColumn("_odds", odds)
        .withColumn("_total", array_sum("_odds"))
        .select("*", posexplode("_odds").alias("_class", "_own"))
        .select(
            *df.columns,
            get(classes, "_class").alias("candidate"),
            F.expr("_own / _total AS probability"),
        )
    )


def _fit_svm_weights(
    matrix: TermMatrix, signs: DataFrame, width: int, c: float, tolerance: float
) -> DataFrame:
    """Fit term weights ``q`` for several L2-regularised squared-hinge SVMs using nonlinear conjugate gradient.

    Each document row stores its ``sign``, ``margin`` and the margin's ``slope`` along the search direction. Each term
    row stores its ``weight``, ``gradient`` and search ``direction``. An iteration multiplies by the matrix and by its
    transpose, then runs a Newton line search. ``scale`` is a diagonal preconditioner based on each term's curvature;
    without it, the most frequent terms would dictate the step size. The matrix and the terms are bucketed, so an
    iteration shuffles only the two products and their inputs.
    """
    zeros = _elementwise_array(width, "0")
    step = np.zeros(width)
    checkpoint_texts = make_loop_checkpointer()
    checkpoint_terms = make_bucketed_checkpointer(
        task_count(signs.sparkSession), "term"
    )
    texts = checkpoint_texts(signs.withColumns({"margin": zeros, "slope": zeros}))
    ones = matrix.terms().withColumn("q", _elementwise_array(1, "1"))
    sum_squares = matrix.sums(
        ones, "term", "term", 1, lambda _, values, q: q * values**2
    )
    preconditioner = sum_squares.select(
        "term", (1 / (1 + 2 * c * col("q")[0])).alias("scale")
    )
    terms = preconditioner.withColumns(
        dict.fromkeys(["weight", "gradient", "direction"], zeros)
    )
    initial_grad_sq = prev_grad_sq = None
    for _ in bounded_iterations(_MAX_STEPS, "The margin classifier"):
        texts = texts.withColumn(
            "margin",
            _elementwise_array(width, "margin[{i}] + {step} * slope[{i}]", step=step),
        ).drop("slope")
        residuals = texts.select(
            "text",
            _elementwise_array(
                width, "sign[{i}] * greatest(1 - sign[{i}] * margin[{i}], 0)"
            ).alias("q"),
        )
        terms = checkpoint_terms(
            matrix.sums(residuals, "text", "term", width)
            .join(terms.withColumnRenamed("gradient", "last"), "term")
            .withColumn(
                "weight",
                _elementwise_array(
                    width, "weight[{i}] + {step} * direction[{i}]", step=step
                ),
            )
            .withColumn(
                "gradient",
                _elementwise_array(width, f"weight[{{i}}] - {2 * c} * q[{{i}}]"),
            )
            .drop("q")
        )
        terms = terms.withColumn(
            "scaled", _elementwise_array(width, "scale * gradient[{i}]")
        )
        scaled_exprs = [
            f"scaled[{{i}}] * {name}[{{i}}]"
            for name in ("gradient", "last", "direction", "scaled")
        ]
        dir_exprs = "direction[{i}] * gradient[{i}]", "direction[{i}] * direction[{i}]"
        grad_sq, scaled_dot_prev, scaled_dot_dir, scaled_sq, dir_dot_grad, dir_sq = (
            _elementwise_sums(terms, width, *scaled_exprs, *dir_exprs)
        )
        initial_grad_sq, prev_grad_sq = (
            (grad_sq, grad_sq)
            if initial_grad_sq is None
            else (initial_grad_sq, prev_grad_sq)
        )
        if (grad_sq <= tolerance**2 * initial_grad_sq + 1e-20).all():
            return terms.select("term", col("weight").alias("q"))
        beta = np.maximum(grad_sq - scaled_dot_prev, 0) / np.maximum(
            prev_grad_sq, 1e-300
        )
        prev_grad_sq = grad_sq
        next_direction = _elementwise_array(
            width, "{keep} * direction[{i}] - scaled[{i}]", keep=beta
        )
        terms = terms.withColumn("direction", next_direction).drop("last", "scaled")
        slopes = matrix.sums(
            terms.select("term", col("direction").alias("q")), "term", "text", width
        )
        texts = checkpoint_texts(texts.join(slopes.toDF("text", "slope"), "text"))
        (curvature,) = _elementwise_sums(
            texts, width, "if(sign[{i}] * margin[{i}] < 1, pow(slope[{i}], 2), 0)"
        )
        dir_sq = scaled_sq - 2 * beta * scaled_dot_dir + beta**2 * dir_sq
        step = (grad_sq - beta * dir_dot_grad) / np.maximum(
            dir_sq + 2 * c * curvature, 1e-300
        )


def classify_multilabel(
    train: DataFrame,
    df: DataFrame,
    key: str,
    tokens: str,
    labels: Sequence[str],
    c: float = 1.0,
    tolerance: float = 0.05,
) -> DataFrame:
    """Add ``<label>_margin`` for each 0/1 label, using linear SVMs trained on the full TF-IDF matrix.

    Training stops once the norm of every preconditioned gradient falls to ``tolerance`` times its initial value.
    """
    tfidf = TfIdf.fit(train, tokens)

    def build_design_matrix(documents: DataFrame) -> TermMatrix:
        return TermMatrix.of_counts(documents, key, tokens).weighted(
            tfidf, intercept=True
        )

    signs = train.select(key, array(*[2.0 * col(label) - 1 for label in labels])).toDF(
        "text", "sign"
    )
    weights = _fit_svm_weights(
        build_design_matrix(train), signs, len(labels), c, tolerance
    )
    margins = (
        build_design_matrix(df)
        .sums(weights, "term", "text", len(labels))
        .toDF(key, "_margins")
    )
    margin_cols = {
        f"{label}_margin": F.round(zeroifnull(get("_margins", i)), 9)
        for i, label in enumerate(labels)
    }
    return (
        df.join(margins, key, "left")
        .withColumns(margin_cols)
        .select(*df.columns, *margin_cols)
    )


def _assign_clusters(
    texts: np.ndarray, values: np.ndarray, centres: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's squared distances to the current centroids and the index of its nearest previous one.

    ``centres`` holds the current centroids followed by the previous ones, and ``lengths`` their squared norms.
    """
    dot_products = np.array(
        [np.bincount(texts, values * centroid) for centroid in centres]
    )
    sq_dists, prev_sq_dists = np.split(
        np.round(1 - 2 * dot_products + np.where(lengths > 0, lengths, 4)[:, None], 12),
        2,
    )
    return sq_dists, prev_sq_dists.argmin(0)


def _distance_contributions(
    texts: np.ndarray, values: np.ndarray, centres: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Emit each document's cluster and squared distances to its assigned and nearest centroids at its first entry."""
    sq_dists, clusters = _assign_clusters(texts, values, centres, lengths)
    stats = np.array(
        [clusters, sq_dists[clusters, np.arange(len(clusters))], sq_dists.min(0)]
    )
    return stats.take(texts, axis=1) * np.diff(texts, prepend=-1)


def _centroid_contributions(
    texts: np.ndarray, values: np.ndarray, centres: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each entry's contribution to the next cluster sums, cluster sizes and count of reassigned documents."""
    sq_dists, clusters = _assign_clusters(texts, values, centres, lengths)
    nearest = sq_dists.argmin(0)
    is_first = np.diff(texts, prepend=-1)
    is_member = nearest[texts] == np.arange(len(sq_dists))[:, None]
    return np.vstack(
        [
            is_member * values,
            is_member * is_first,
            (nearest != clusters)[texts] * is_first,
        ]
    )


def cluster_texts(
    df: DataFrame, key: str, tokens: str, k: int, seed: int = 0, tolerance: float = 0.01
) -> tuple[DataFrame, DataFrame]:
    """Run k-means on TF-IDF vectors. Return each document's ``cluster`` and ``distance``, and long-format centroids.

    Lloyd's algorithm runs until at most a ``tolerance`` fraction of documents is closer to another centroid than to
    its own. Empty clusters, at initialization or later, are seeded with a document sampled in proportion to squared
    distance (k-means++). Documents with no tokens are excluded.

    Iterations do not persist or shuffle per-document state. Each term's ``q`` holds the current centroids followed by
    the previous iteration's, from which each task recomputes its cluster assignments.
    """
    tfidf = TfIdf.fit(df, tokens)
    matrix = TermMatrix.of_counts(
        df.filter(col(key).isNotNull()), key, tokens
    ).weighted(tfidf)
    centroids, sq_norms = tfidf.frequencies.select(
        "term", _elementwise_array(2 * k, "0").alias("q")
    ), np.zeros(2 * k)
    checkpoint_centroids = make_loop_checkpointer()
    checkpoint_sums = make_loop_checkpointer()
    cluster_stats = None

    def compute_assignments() -> DataFrame:
        distances = matrix.sums(
            centroids,
            "term",
            "text",
            3,
            partial(_distance_contributions, lengths=sq_norms),
        )
        return distances.selectExpr(
            "text", "int(q[0]) AS cluster", "q[1] AS gap", "q[2] AS least_gap"
        )

    def compute_cluster_stats() -> tuple[DataFrame, np.ndarray, float]:
        sums = checkpoint_sums(
            matrix.sums(
                centroids,
                "term",
                "term",
                2 * k + 1,
                partial(_centroid_contributions, lengths=sq_norms),
            )
        )
        (counts,) = _elementwise_sums(sums, k + 1, f"q[{k} + {{i}}]")
        return sums, counts[:k], counts[k]

    for iteration in bounded_iterations(_MAX_STEPS, "k-means"):
        sampling_key = -log1p(-uniform("text", seed=f"{seed} {iteration}")) / col(
            "least_gap"
        )
        sampled_row = (
            None
            if sq_norms[:k].all()
            else compute_assignments()
            .filter("least_gap > 0")
            .orderBy(sampling_key, "text")
            .first()
        )
        if sampled_row:
            sampled_df = create_local_df(
                df.sparkSession,
                [(sampled_row.text,)],
                df.select(col(key).alias("text")).schema,
            )
            one_hot = _elementwise_array(
                k, "{only}", only=np.eye(k)[sq_norms[:k].argmin()]
            )
            sums = matrix.sums(sampled_df.withColumn("q", one_hot), "text", "term", k)
            updated = _elementwise_array(k, "last[{i}] + zeroifnull(q[{i}])")
        else:
            sums, sizes, _ = cluster_stats or compute_cluster_stats()
            updated = _elementwise_array(
                k, "zeroifnull(q[{i}]) / {size}", size=sizes.clip(1)
            )
        joined = centroids.select("term", F.slice("q", 1, k).alias("last")).join(
            sums, "term", "left"
        )
        centroids = checkpoint_centroids(
            joined.select("term", concat(updated, "last").alias("q"))
        )
        sq_norms = np.append(
            _elementwise_sums(centroids, k, "pow(q[{i}], 2)"), sq_norms[:k]
        )
        cluster_stats = None if sampled_row else compute_cluster_stats()
        if cluster_stats and cluster_stats[2] <= tolerance * sizes.sum():
            break
    distance = sqrt(snap_to_zero(F.abs("gap"), 1e-13)).alias("distance")
    means = centroids.select(
        posexplode(F.slice("q", 1, k)).alias("cluster", "mean_weight"), "term"
    )
    assignments = compute_assignments().select(
        col("text").alias(key), "cluster", distance
    )
    return assignments, means.filter("mean_weight > 0").select(
        "cluster", "term", "mean_weight"
    )
