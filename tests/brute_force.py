"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import regex


def _upper_tail(log_density, x: float) -> float:
    """Integrate a density from ``x`` to infinity using the trapezoidal rule on a log scale."""
    offsets = np.exp(np.arange(-40, 40, 0.01))
    return float((np.exp(log_density(x + offsets)) * offsets).sum() * 0.01)


def t_two_sided_p_value(t: float, dof: float) -> float:
    log_normalizer = (
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    )
    return 2 * _upper_tail(
        lambda x: log_normalizer - (dof + 1) / 2 * np.log1p(x * x / dof), abs(t)
    )


def gamma_tail(x: float, shape: float) -> float:
    return _upper_tail(lambda v: (shape - 1) * np.log(v) - v - math.lgamma(shape), x)


def binomial_tail(successes: int, trials: int, rate: float) -> float:
    def log_pmf(k: int) -> float:
        log_binomial_coef = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return log_binomial_coef + k * math.log(rate) + (trials - k) * math.log1p(-rate)

    return sum(math.exp(log_pmf(k)) for k in range(successes, trials + 1))


def anova_f(groups: list[np.ndarray]) -> float:
    pooled = np.concatenate(groups)
    ms_between = sum(len(g) * (g.mean() - pooled.mean()) ** 2 for g in groups) / (
        len(groups) - 1
    )
    return ms_between / (
        sum(g.var() * len(g) for g in groups) / (len(pooled) - len(groups))
    )


def auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def r2(actual: np.ndarray, predicted: np.ndarray) -> float:
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(np.square(b - row).sum(1)) for row in a])


def words(text: str | None, min_length: int = 1) -> list[str]:
    return [
        word
        for word in regex.findall(r"[\p{L}\p{N}_]+", (text or "").lower())
        if len(word) >= min_length
    ]


def tfidf_matrix(texts: pd.Series) -> pd.DataFrame:
    """Return L2-normalized TF-IDF rows, keeping the input index and omitting texts with no terms."""
    counts = {
        key: Counter(tokens)
        for key, text in texts.items()
        if (tokens := words(text, 2))
    }
    vocabulary = {
        term: i for i, term in enumerate(sorted(set().union(*counts.values())))
    }
    matrix = np.zeros((len(counts), len(vocabulary)))
    for row, term_counts in zip(matrix, counts.values()):
        row[[vocabulary[term] for term in term_counts]] = list(term_counts.values())
    matrix *= np.log((1 + len(texts)) / (1 + np.count_nonzero(matrix, axis=0))) + 1
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return pd.DataFrame(matrix, list(counts), list(vocabulary))


def mean_shift_labels(points: np.ndarray, bandwidth: float) -> np.ndarray:
    centroids = points
    while True:
        is_neighbor = distances(centroids, points) <= bandwidth + 1e-9
        shifted = is_neighbor @ points / is_neighbor.sum(1, keepdims=True)
        if np.abs(shifted - centroids).max() < 1e-9:
            break
        centroids = np.unique(shifted, axis=0)
    modes = []
    for _, *mode in sorted(
        zip(is_neighbor.sum(1), *np.round(centroids, 9).T), reverse=True
    ):
        if all(math.dist(mode, other) > bandwidth + 1e-9 for other in modes):
            modes.append(mode)
    return distances(points, np.array(modes)).argmin(1)


def isolation_scores(points: np.ndarray, num_trees: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    path_lengths = np.zeros(len(points))

    def average_path_length(n: int) -> float:
        return 2 * sum(1 / i for i in range(1, n)) - 2 * (n - 1) / n

    def grow_tree(sample: np.ndarray, point_indices: np.ndarray, depth: int) -> None:
        if depth == 8 or (sample == sample[0]).all():
            path_lengths[point_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.integers(points.shape[1])
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for compare in (np.less_equal, np.greater):
            grow_tree(
                sample[compare(sample[:, feature], threshold)],
                point_indices[compare(points[point_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(num_trees):
        grow_tree(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
    return 2 ** (-path_lengths / num_trees / average_path_length(256))


def ward_clusters(points: np.ndarray, k: int) -> list[list[int]]:
    clusters = [[i] for i in range(len(points))]
    while len(clusters) > k:
        centroids = np.array([points[c].mean(0) for c in clusters])
        sizes = np.array([len(c) for c in clusters])
        merge_costs = distances(centroids, centroids) ** 2 / np.add.outer(
            1 / sizes, 1 / sizes
        )
        np.fill_diagonal(merge_costs, np.inf)
        i, j = sorted(np.unravel_index(merge_costs.argmin(), merge_costs.shape))
        clusters[i] += clusters.pop(j)
    return clusters


def longest_common_subsequence(a: str, b: str) -> int:
    row = np.zeros(len(b) + 1, int)
    symbols = np.array(list(b), str)
    for symbol in a:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (symbols == symbol))
        )
    return int(row[-1])


def arma_residuals(series, ar, ma) -> np.ndarray:
    residuals = []
    for t, value in enumerate(series):
        ar_term = sum(c * series[t - i] for i, c in enumerate(ar[:t], 1) if c)
        residuals.append(
            value
            - ar_term
            - sum(c * residuals[t - j] for j, c in enumerate(ma[:t], 1) if c)
        )
    return np.array(residuals)


def alignment_runs(a: str, b: str) -> list[tuple]:
    """Return the match, delete and insert runs of an optimal alignment, using the full table of suffix LCS lengths."""
    lcs = np.zeros((len(a) + 1, len(b) + 1), np.int16)
    symbols = np.array(list(map(ord, b)))
    for i in reversed(range(len(a))):
        candidates = np.maximum(
            lcs[i + 1, :-1], lcs[i + 1, 1:] + (symbols == ord(a[i]))
        )
        lcs[i, :-1] = np.maximum.accumulate(candidates[::-1])[::-1]
    runs, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        can_delete = i < len(a) and lcs[i + 1, j] == lcs[i, j]
        op = (
            "match"
            if a[i : i + 1] == b[j : j + 1]
            else "delete" if can_delete else "insert"
        )
        if not runs or runs[-1][1] != op:
            runs.append([len(runs) + 1, op, i, j, ""])
        runs[-1][4] += b[j] if op == "insert" else a[i]
        i, j = i + (op != "insert"), j + (op != "delete")
    return list(map(tuple, runs))
