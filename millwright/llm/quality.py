"""Document quality classification by regularised quadratic discriminant analysis (Friedman, 1989) of text features."""

import math
import operator
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col

from millwright.columns import ColumnLike
from millwright.functions.vectors import from_matrix, to_matrix
from millwright.llm.support import code_points, iter_texts, readable
from millwright.runtime import get_tuning_setting

QUALITY_FEATURES = (
    "capitals among letters",
    "digits among characters",
    "words that repeat the one before",
    "word pairs seen earlier",
    "characters in lines seen earlier",
    "prose punctuation per word",
    "other symbols per word",
    "length of words",
    "number of words",
)

_OTHER_LETTER, _CAPITAL, _DIGIT, _SPACE, _PROSE, _SYMBOL = range(6)
# Common prose punctuation in Latin and East Asian scripts.
_PROSE_PUNCTUATION = ".,;:?'\"()-‘’“”«»–—¿。、，：；？「」（）"
_SMOOTHING_WORDS = 8


def _character_classes() -> np.ndarray:
    """Build a character class lookup table for the BMP. The last entry, a symbol, covers all higher code points."""
    by_category = {"L": _OTHER_LETTER, "M": _OTHER_LETTER, "N": _DIGIT}

    def classify(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in _PROSE_PUNCTUATION:
            return _PROSE
        return (
            _CAPITAL
            if character.isupper()
            else by_category.get(unicodedata.category(character)[0], _SYMBOL)
        )

    return np.array([classify(chr(code)) for code in range(1 << 16)], np.uint8)


def _extract_features(text: str, class_lookup: np.ndarray) -> list[float]:
    """Compute the ``QUALITY_FEATURES`` of a text, each scaled to roughly [0, 1].

    Ratios are smoothed as if a few plain words were appended, so one unusual word cannot make a short text an outlier.
    Ratios that occasionally rise in good texts (from a name, phone number or repeated line) are squared to shorten
    their tails.
    """
    char_classes = class_lookup.take(code_points(text), mode="clip")
    other_letters, capitals, digits, spaces, punctuation, symbols = np.bincount(
        char_classes, minlength=6
    ).tolist()
    words, lines = text.split(), text.split("\n")
    smoothed_words = len(words) + _SMOOTHING_WORDS
    smoothed_letters = other_letters + capitals + 5 * _SMOOTHING_WORDS
    ratios = (
        capitals / smoothed_letters,
        digits / (digits + smoothed_letters),
        sum(map(operator.eq, words, words[1:])) / smoothed_words,
        (len(words[1:]) - len(set(zip(words, words[1:])))) / smoothed_words,
        (sum(map(len, lines)) - sum(map(len, set(lines))))
        / (len(text) + 6 * _SMOOTHING_WORDS),
    )
    return [
        *[ratio**2 for ratio in ratios],
        math.log1p(punctuation / smoothed_words) / 2,
        math.log1p(symbols / smoothed_words),
        math.log((len(text) - spaces + 5 * _SMOOTHING_WORDS) / smoothed_words) / 4,
        math.log(smoothed_words) / 20,
    ]


def _build_feature_matrix(texts: pa.Array, class_lookup: np.ndarray) -> np.ndarray:
    return np.array(
        [_extract_features(text, class_lookup) for text in iter_texts(texts)]
    ).reshape(-1, len(QUALITY_FEATURES))


def quality_features(text: ColumnLike) -> Column:
    """Return the scaled ``QUALITY_FEATURES`` of the full text as an array column. Null text is treated as empty."""
    class_lookup = _character_classes()

    def featurize_batch(texts: pa.Array) -> pa.Array:
        return from_matrix(_build_feature_matrix(texts, class_lookup))

    return arrow_udf(featurize_batch, "array<double>")(readable(text))


@dataclass(frozen=True)
class QualityModel:
    """A classifier with one Gaussian for low-quality documents and one for high-quality documents.

    ``whiteners`` holds the inverse Cholesky factors of the covariances, and ``log_weights`` holds the log priors minus
    half the log determinants. Both are precomputed, so scoring takes one small matrix product per class.
    """

    means: np.ndarray
    whiteners: np.ndarray
    log_weights: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> "QualityModel":
        """Fit the model from per-class sums of the outer products of ``[1, *features]`` rows."""
        counts = moments[:, 0, 0]
        num_features = moments.shape[1] - 1
        # A class with no examples reuses the other class's distribution, so only the priors affect the score.
        moments = np.where(counts[:, None, None] > 0, moments, moments.sum(0))
        sample_sizes = np.maximum(moments[:, :1, :1], 1)
        means = moments[:, 0, 1:] / sample_sizes[:, 0]
        class_cov = (
            moments[:, 1:, 1:] / sample_sizes - means[:, :, None] * means[:, None, :]
        )
        blended_cov = (1 - pooling) * class_cov + pooling * (
            class_cov * sample_sizes
        ).sum(0) / sample_sizes.sum()
        mean_var = np.trace(blended_cov, axis1=1, axis2=2)[:, None, None] / num_features
        factors = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov
            + (shrinkage * mean_var + 1e-6) * np.eye(num_features)
        )
        half_log_determinants = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
        return cls(
            means, np.linalg.inv(factors), np.log(counts + 1) - half_log_determinants
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each feature row's probability of high quality, from the difference of the class log densities."""
        log_p_low, log_p_high = (
            log_weight - np.square((features - mean) @ whitener.T).sum(1) / 2
            for mean, whitener, log_weight in zip(
                self.means, self.whiteners, self.log_weights
            )
        )
        return np.exp(-np.logaddexp(0, log_p_low - log_p_high))

    def score(self, text: ColumnLike) -> Column:
        """Return the probability, from 0 to 1, that the full text is high quality. Null text is treated as empty.

        The score depends only on the text column, so duplicate rows get the same score, and other columns and empty
        inputs need no special handling.
        """
        class_lookup = _character_classes()

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(_build_feature_matrix(texts, class_lookup))
            )

        return arrow_udf(score_batch, "double")(readable(text))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on all documents that ``labels`` marks as 1 (high quality) or 0 (low quality).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards a scaled identity matrix
    by ``shrinkage``, so it is invertible even with one example. Null keys and other label values are ignored. Duplicate
    labels count once, conflicting labels once per class, and duplicate documents once per occurrence. With fewer than
    two classes, every text scores the smoothed fraction of high-quality examples. Other columns are ignored.

    Text is never shuffled. If the label count is small enough, labels are broadcast and features are computed only for
    labelled documents. Otherwise, features are computed for all documents before the join. Each task then aggregates
    its features into partial moments.
    """
    dim = len(QUALITY_FEATURES) + 1

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((2, dim, dim))
        for batch in batches:
            rows, classes = (
                np.insert(to_matrix(batch["statistics"]), 0, 1, axis=1),
                batch["label"].to_numpy(),
            )
            moments += [
                rows[classes == value].T @ rows[classes == value] for value in (0, 1)
            ]
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    valid_labels = (
        labels.select(col(key), col(label).cast("int"))
        .toDF("id", "label")
        .filter("label IN (0, 1)")
        .distinct()
    )
    texts = docs.select(col(key), col(text)).toDF("id", "text")
    features = quality_features("text").alias("statistics")
    if valid_labels.count() <= get_tuning_setting(
        docs.sparkSession, "broadcastLabels", 1_000_000
    ):
        examples = texts.join(broadcast(valid_labels), "id").select("label", features)
    else:
        examples = texts.select("id", features).join(valid_labels, "id")
    moments = np.zeros(2 * dim * dim)
    partial_moments = examples.mapInArrow(
        compute_partial_moments, "cell long, total double"
    )
    for cell, total in partial_moments.groupBy("cell").sum("total").collect():
        moments[cell] = total
    return QualityModel.from_moments(moments.reshape(2, dim, dim), pooling, shrinkage)
