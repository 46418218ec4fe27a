"""Toxicity severity scoring using cumulative-link ordinal regression (McCullagh, 1980) on hashed word features.

A text's latent score is the sum of its feature weights, and ordered thresholds divide the scores into grades:
P(grade > j) = sigmoid(score - threshold j). The expected severity is the sum of these probabilities.
"""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from millwright.columns import ColumnLike
from millwright.functions.hashing import row_hash
from millwright.llm.support import (
    code_points,
    counts_to_offsets,
    iter_text_chunks,
    readable,
    run_starts,
)
from millwright.runtime import checkpoint_to_parquet

NUM_FEATURES = 1 << 22
MAX_GRADE = 100

_STEM_LENGTH = 4
_PRIOR_LOG_ODDS = -6.0
_MIN_RELEVANCE = 0.05


def _word_character_mask() -> np.ndarray:
    """Return a mask of BMP letters, marks and digits. Higher code points are clipped to the last entry (False)."""
    return np.array(
        [unicodedata.category(chr(code))[0] in "LMN" for code in range(1 << 16)]
    )


def _hashed(terms: pa.Array) -> np.ndarray:
    return (
        np.fromiter(
            map(xxhash.xxh32_intdigest, terms.cast(pa.binary()).to_pylist()), np.int64
        )
        % NUM_FEATURES
    )


def _hash_features(texts: list[str], is_word_char: np.ndarray) -> pa.ListArray:
    """Return the distinct hashed features of each text. Words are dictionary-encoded so each is hashed only once."""

    def normalize_text(text: str) -> str:
        codes = code_points(text.casefold())
        return (
            np.where(is_word_char.take(codes, mode="clip"), codes, 32)
            .tobytes()
            .decode("utf-32-le")
            .strip()
        )

    words = pc.ascii_split_whitespace(
        pa.array([normalize_text(text) or None for text in texts], pa.string())
    )
    encoded, rows = (
        words.flatten().dictionary_encode(),
        pc.list_parent_indices(words).to_numpy(),
    )
    vocabularies = encoded.dictionary, pc.utf8_slice_codeunits(
        encoded.dictionary, 0, _STEM_LENGTH
    )
    flat_idx = np.sort(
        np.concatenate(
            [
                rows * NUM_FEATURES + _hashed(terms)[encoded.indices]
                for terms in vocabularies
            ]
        )
    )
    rows, features = np.divmod(flat_idx[run_starts(flat_idx)], NUM_FEATURES)
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(rows, minlength=len(texts))),
        features.astype(np.int32),
    )


def text_features(text: ColumnLike) -> Column:
    """Return the distinct hashes of all case-folded words in the full text and of their four-character stems."""
    is_word_char = _word_character_mask()

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_hash_features(chunk, is_word_char) for chunk in iter_text_chunks(texts)]
        )

    return arrow_udf(extract_features, "array<int>")(readable(text))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _row_sums(features: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    return np.bincount(
        pc.list_parent_indices(features).to_numpy(),
        weights[features.flatten().to_numpy()],
        len(features),
    )


def _estimate_feature_relevance(
    features: pa.ChunkedArray, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features that may predict toxicity, with the relevance probability and precision of each."""
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for chunk, labels in zip(
        features.chunks,
        np.split(is_toxic, np.cumsum([len(chunk) for chunk in features.chunks])),
    ):
        for label in (0, 1):
            np.add.at(
                counts[label],
                chunk.filter(labels == label).flatten().to_numpy(),
                np.int32(1),
            )
    observed_features = np.flatnonzero(counts.any(0))
    counts, doc_freq = counts[:, observed_features], counts[:, observed_features].sum(0)
    expected = np.outer([1 - is_toxic.mean(), is_toxic.mean()], doc_freq)
    log_bayes_factor = (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        0
    ) - np.log(doc_freq) / 2
    relevance = _sigmoid(log_bayes_factor + _PRIOR_LOG_ODDS)
    is_relevant = relevance >= _MIN_RELEVANCE
    return (
        observed_features[is_relevant],
        relevance[is_relevant],
        (counts[1] / doc_freq)[is_relevant],
    )


def _nonzero_indices(
    features: pa.ChunkedArray, selected_features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-zero (row, column) indices of the binary document-term matrix for the selected features."""
    feature_to_column = np.full(NUM_FEATURES, -1, np.int32)
    feature_to_column[selected_features] = np.arange(len(selected_features))
    rows, columns = [], []
    for chunk, row_offset in zip(
        features.chunks, counts_to_offsets([len(chunk) for chunk in features.chunks])
    ):
        column_idx = feature_to_column[chunk.flatten().to_numpy()]
        rows.append(
            row_offset + pc.list_parent_indices(chunk).to_numpy()[column_idx >= 0]
        )
        columns.append(column_idx[column_idx >= 0])
    return np.concatenate(rows), np.concatenate(columns)


def _assign_severity_grades(
    toxic_feature_counts: np.ndarray, is_toxic: np.ndarray, num_grades: int
) -> np.ndarray:
    """Bin toxic examples into ``num_grades`` quantiles by their number of toxic features."""
    bin_edges = np.quantile(
        toxic_feature_counts[is_toxic], np.arange(1, num_grades) / num_grades
    )
    return np.where(is_toxic, 1 + np.searchsorted(bin_edges, toxic_feature_counts), 0)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search until the relative improvement is at most 1e-6."""
    loss, gradient = objective(params)
    history = []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction *= step @ grad_diff / max(grad_diff @ grad_diff, 1e-300)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (
            not (trial := objective(params + direction))[0]
            <= loss + 1e-4 * gradient @ direction
        ):
            direction /= 2
        if loss - trial[0] <= 1e-6 * loss:
            return params + direction
        if direction @ (trial[1] - gradient) > 0:
            history = [*history[-5:], (direction, trial[1] - gradient)]
        params, (loss, gradient) = params + direction, trial


@dataclass(frozen=True)
class SeverityModel:
    """Fitted ordinal model: ``features`` with non-zero ``weights``, training ``grades`` and their ``thresholds``."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def from_examples(
        cls,
        features: pa.ChunkedArray,
        labels: np.ndarray,
        num_toxic_grades: int,
        l2_penalty: float,
    ) -> "SeverityModel":
        """Fit the model by maximizing the likelihood under a sparse prior.

        Each weight's prior scale is the probability that its feature is relevant to the labels. Features with
        negligible relevance get zero weight, so the many benign words in a long text cannot inflate its score.
        """
        if len(np.unique(labels)) < 2:
            return cls(
                np.empty(0, int),
                np.empty(0),
                labels.max(initial=0, keepdims=True),
                np.empty(0),
            )
        is_toxic = labels > labels.min()
        selected_features, prior_scales, precision = _estimate_feature_relevance(
            features, is_toxic
        )
        rows, columns = _nonzero_indices(features, selected_features)

        def sum_by_row(weights: np.ndarray) -> np.ndarray:
            return np.bincount(rows, weights[columns], len(labels))

        if labels.max() == 1:
            labels = _assign_severity_grades(
                sum_by_row((prior_scales > 0.5) & (precision > 0.9)),
                is_toxic,
                num_toxic_grades,
            )
        grades, grade_idx = np.unique(labels, return_inverse=True)
        num_thresholds = len(grades) - 1

        def compute_thresholds(params: np.ndarray) -> np.ndarray:
            return np.cumsum([params[0], *np.logaddexp(0, params[1:num_thresholds])])

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            bounds = np.r_[-np.inf, compute_thresholds(params), np.inf]
            scores = sum_by_row(prior_scales * params[num_thresholds:])
            lower_margin = scores - bounds[grade_idx]
            upper_margin = bounds[grade_idx + 1] - scores
            gap = np.diff(bounds)[grade_idx]
            loss = (
                np.logaddexp(0, -lower_margin)
                + np.logaddexp(0, -upper_margin)
                - np.log(-np.expm1(-gap))
            )
            gap_term = np.exp(-gap) / -np.expm1(-gap)
            grad_lower = _sigmoid(-lower_margin) + gap_term
            grad_upper = -_sigmoid(-upper_margin) - gap_term
            grad_thresholds = (
                np.bincount(grade_idx, grad_lower)[1:]
                + np.bincount(grade_idx, grad_upper)[:-1]
            )
            grad_gaps = (
                np.cumsum(grad_thresholds[::-1])[::-1]
                * np.r_[1, _sigmoid(params[1:num_thresholds])]
            )
            residual_sums = np.bincount(
                columns, (grad_lower + grad_upper)[rows], len(selected_features)
            )
            grad_weights = (
                l2_penalty * params[num_thresholds:] - prior_scales * residual_sums
            )
            return (
                loss.sum()
                + l2_penalty / 2 * params[num_thresholds:] @ params[num_thresholds:],
                np.r_[grad_gaps, grad_weights],
            )

        fitted_params = _minimize_lbfgs(
            objective, np.zeros(num_thresholds + len(prior_scales))
        )
        return cls(
            selected_features,
            prior_scales * fitted_params[num_thresholds:],
            grades,
            compute_thresholds(fitted_params),
        )

    def assess(self, features: list[pa.ListArray]) -> pa.StructArray:
        """Score chunks of hashed features. See ``severity`` for the output fields."""
        weights = np.zeros(NUM_FEATURES, np.float32)
        weights[self.features] = self.weights
        prob_above = _sigmoid(
            np.concatenate([_row_sums(chunk, weights) for chunk in features])[:, None]
            - self.thresholds
        )
        prob_at_least = np.insert(prob_above, 0, 1, axis=1)
        columns = {
            "probability": (prob_at_least * (self.grades > 0)).max(1),
            "expected_severity": prob_at_least @ np.diff(self.grades, prepend=0),
            "grade": self.grades[(prob_above >= 0.5).sum(1)].astype(np.int32),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def severity(self, text: ColumnLike) -> Column:
        """Score the full text as a struct of ``probability`` (grade > 0), ``expected_severity`` and median ``grade``.

        Null or empty text is scored as text with no known words. The result depends only on ``text``, so duplicate
        rows get the same score, and other columns and empty DataFrames need no special handling.
        """
        is_word_char = _word_character_mask()

        def predict_severity(texts: pa.Array) -> pa.Array:
            return self.assess(
                [
                    _hash_features(chunk, is_word_char)
                    for chunk in iter_text_chunks(texts)
                ]
            )

        return arrow_udf(
            predict_severity,
            "struct<probability: double, expected_severity: double, grade: int>",
        )(readable(text))


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    num_toxic_grades: int = 3,
    l2_penalty: float = 0.03,
) -> SeverityModel:
    """Fit a severity model on documents labelled from 0 (non-toxic) to at most ``MAX_GRADE``.

    With binary labels, toxic documents are split into ``num_toxic_grades`` grades by their number of features strongly
    associated with the toxic label. Training uses the full text of the ``max_examples`` labelled documents with the
    lowest key hashes. Null keys and out-of-range labels are dropped. Rows are deduplicated by key, keeping the maximum
    grade and maximum text. With only one distinct grade the model always predicts it, and with none it predicts 0.
    Other columns are ignored.
    """
    labels_df = labels.select(col(key), col(label).cast("int")).toDF("id", "grade")
    grades_df = (
        labels_df.filter(col("grade").between(0, MAX_GRADE))
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
    )
    texts_df = docs.select(col(key), col(text)).toDF("id", "text")
    sample_df = checkpoint_to_parquet(
        grades_df.join(texts_df.select("id").distinct(), "id")
        .orderBy(row_hash("id"), "id")
        .limit(max_examples)
    )
    train_df = (
        texts_df.join(broadcast(sample_df), "id")
        .groupBy("id", "grade")
        .agg(F.max("text").alias("text"))
    )
    examples = train_df.select(
        "grade", text_features("text").alias("features")
    ).toArrow()
    return SeverityModel.from_examples(
        examples["features"], examples["grade"].to_numpy(), num_toxic_grades, l2_penalty
    )
