"""Topic models over the full vocabulary. Each returns rows of ``topic``, ``position``, ``term`` and ``weight``.

Topics are stored as a DataFrame with a weight vector ``q`` per ``term``. Each pass over the corpus sends the weights to
the persisted document blocks, fits each document's topic mixture within its task without storing it, and aggregates
the documents' contributions to the next weights by term.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, transform, try_divide

from millwright.columns import desc
from millwright.functions.hashing import uniform
from millwright.functions.vectors import rowwise
from millwright.operators.sorting import top_k_per_group
from millwright.operators.text.term_matrix import TermMatrix
from millwright.operators.text.weights import TfIdf
from millwright.runtime import (
    bounded_iterations,
    make_loop_checkpointer,
    checkpoint_to_parquet,
)

_MAX_STEPS = 500
_INNER_ITERATIONS = 20


def _init_random_topics(matrix: TermMatrix, k: int, seed: int) -> DataFrame:
    weights = array(*[uniform("term", seed=f"{seed} {topic}") for topic in range(k)])
    observed_terms = matrix.sums(
        matrix.terms().withColumn("q", array(lit(1.0))), "term", "term", 1
    )
    return checkpoint_to_parquet(observed_terms.withColumn("q", weights))


def _column_sums(df: DataFrame, expressions: Sequence[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(*[f"zeroifnull(sum({expr}))" for expr in expressions]).collect()[
            0
        ],
        float,
    )


def _top_terms(topics: DataFrame, divisors: np.ndarray, n_terms: int) -> DataFrame:
    weights = array(
        *[
            F.round(try_divide(col("q")[i], lit(divisor)), 12)
            for i, divisor in enumerate(divisors)
        ]
    )
    exploded = topics.select(
        "term", posexplode(weights).alias("topic", "weight")
    ).filter("weight > 0")
    top_terms = top_k_per_group(exploded, "topic", [desc("weight"), "term"], n_terms)
    return top_terms.select("topic", "position", "term", "weight")


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` to four digits, using three recurrence steps and the asymptotic series."""
    return (x + 2.5 + 1 / (24 * (x + 2.5))) * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _expected_counts(
    texts: np.ndarray, counts: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Run the E-step: fit each document's topic mixture and return each entry's expected count per topic."""
    prior = 1 / len(weights)
    likelihoods = _exp_digamma(weights + prior) / _exp_digamma(totals)[:, None] + 1e-100
    joint = likelihoods
    for _ in range(_INNER_ITERATIONS):
        expected = joint * (counts / joint.sum(0))
        mixtures = np.array(
            [np.bincount(texts, topic_counts) for topic_counts in expected]
        )
        joint = likelihoods * _exp_digamma(mixtures + prior).take(texts, axis=1)
    return expected


def topics_lda(
    df: DataFrame,
    key: str,
    tokens: str,
    k: int,
    terms: int = 20,
    passes: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Fit latent Dirichlet allocation with batch variational Bayes. Weights are term probabilities within a topic."""
    matrix = TermMatrix.of_counts(df, key, tokens)
    topics = _init_random_topics(matrix, k, seed).withColumn(
        "q", transform("q", lambda weight: weight + 1)
    )
    smoothed = [f"q[{topic}] + 1 / {k}" for topic in range(k)]
    checkpoint_topics = make_loop_checkpointer()
    for _ in range(passes):
        e_step = partial(_expected_counts, totals=_column_sums(topics, smoothed))
        topics = checkpoint_topics(matrix.sums(topics, "term", "term", k, e_step))
    return _top_terms(
        topics.withColumn("q", array(*map(F.expr, smoothed))),
        _column_sums(topics, smoothed),
        terms,
    )


def _solve_nnls(gram: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by coordinate descent for multiple targets, one per column."""
    factors = np.zeros(products.shape)
    for _ in range(_INNER_ITERATIONS):
        for i in np.flatnonzero(np.diag(gram) > 0):
            factors[i] = np.maximum(
                factors[i] + (products[i] - gram[i] @ factors) / gram[i, i], 0
            )
    return factors


def _nmf_sufficient_stats(
    texts: np.ndarray, values: np.ndarray, weights: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Return each entry times its document's fitted topic mixture, then its contribution to the mixture Gram matrix.

    Assumes that document vectors have unit L2 norm.
    """
    mixtures = _solve_nnls(
        gram, np.array([np.bincount(texts, values * topic) for topic in weights])
    )[:, texts]
    scaled = mixtures * values
    return np.vstack([scaled, *[scaled * row for row in scaled]])


def topics_nmf(
    df: DataFrame,
    key: str,
    tokens: str,
    k: int,
    terms: int = 20,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Fit non-negative matrix factorization on TF-IDF with alternating least squares. Topics have unit L2 norm."""
    matrix = TermMatrix.of_counts(df, key, tokens).weighted(TfIdf.fit(df, tokens))
    gram_exprs = [f"q[{a}] * q[{b}]" for a in range(k) for b in range(k)]
    topics = _init_random_topics(matrix, k, seed).withColumn(
        "q", transform("q", lambda weight: weight**4)
    )
    gram = _column_sums(topics, gram_exprs).reshape(k, k)
    explained = 0.0
    checkpoint_sums = make_loop_checkpointer()
    checkpoint_topics = make_loop_checkpointer()
    for _ in bounded_iterations(_MAX_STEPS, "The factorization"):
        sums = checkpoint_sums(
            matrix.sums(
                topics,
                "term",
                "term",
                k + k * k,
                partial(_nmf_sufficient_stats, gram=gram),
            )
        )
        mixture_gram = _column_sums(
            sums, [f"q[{i}]" for i in range(k, k + k * k)]
        ).reshape(k, k)
        refitted = rowwise(
            lambda rows, bound_gram=mixture_gram: _solve_nnls(bound_gram, rows.T).T,
            "products",
            "array<double>",
        )
        topics = checkpoint_topics(
            sums.select("term", F.slice("q", 1, k).alias("products")).withColumn(
                "q", refitted
            )
        )
        *gram_values, cross_term = _column_sums(
            topics,
            [*gram_exprs, " + ".join(f"q[{i}] * products[{i}]" for i in range(k))],
        )
        gram = np.reshape(gram_values, (k, k))
        prev_explained = explained
        explained = 2 * cross_term - (gram * mixture_gram).sum()
        if explained - prev_explained <= tolerance * explained:
            return _top_terms(topics, np.sqrt(np.diag(gram)), terms)
