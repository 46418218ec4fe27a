"""Tests for word vector queries on synthetic vectors, compared with a dense NumPy reference."""

import numpy as np
import pytest

from millwright.ml.word_questions import most_similar, odd_one_out
from tests.support import assert_same_rows

WORDS = [f"w{number:02}" for number in range(60)]
VECTORS = np.random.default_rng(3).normal(size=(60, 5)) * np.arange(1, 61)[:, None]
UNIT_VECTORS = dict(
    zip(WORDS, VECTORS / np.linalg.norm(VECTORS, axis=1, keepdims=True))
)
CLUSTERED_WORDS = sorted(WORDS, key=lambda word: -UNIT_VECTORS[word][0])[:20]

SCHEMA = "id long, plus array<string>, minus array<string>"
QUESTIONS = [
    (1, ["w01", "w02"], ["w03"]),
    (1, ["w01", "w02"], ["w03"]),
    (None, ["w02", "w01"], ["w03"]),
    (2, ["w04", "w04", "w05", "w06", "unknown", None, "zero", "infinite"], None),
    (3, CLUSTERED_WORDS, []),
    (4, ["w07"], ["w07"]),
    (5, None, ["w08"]),
    (6, ["unknown"], []),
    (7, [], None),
]


@pytest.fixture
def vectors(frame):
    invalid_rows = [("zero", [0.0] * 5), ("infinite", [np.inf] * 5), ("absent", None)]
    return frame(
        "word string, vector array<double>",
        [*zip(WORDS, VECTORS.tolist()), *invalid_rows],
    )


def expected_cosine_similarities(
    positive: list | None, negative: list | None
) -> dict[str, float]:
    target = sum(UNIT_VECTORS.get(word, 0) for word in positive or []) - sum(
        UNIT_VECTORS.get(word, 0) for word in negative or []
    )
    norm = np.linalg.norm(target)
    return (
        {
            word: round(float(vector @ target / norm), 9)
            for word, vector in UNIT_VECTORS.items()
        }
        if norm
        else {}
    )


def test_most_similar_returns_top_k_excluding_query_words(frame, vectors):
    expected = []
    for key, positive, negative in QUESTIONS:
        query_words = {*(positive or []), *(negative or [])}
        candidates = sorted(
            (-cosine, word)
            for word, cosine in expected_cosine_similarities(positive, negative).items()
            if word not in query_words
        )
        expected += [
            (key, rank, word, -neg_cosine)
            for rank, (neg_cosine, word) in enumerate(candidates[:3], 1)
        ]
    assert_same_rows(
        most_similar(vectors, frame(SCHEMA, QUESTIONS), "id", "plus", "minus", 3),
        expected,
        rel=1e-6,
    )


def test_odd_one_out_returns_least_similar_word(frame, vectors):
    expected = []
    for key, words, _ in QUESTIONS:
        if scores := [
            (cosine, word)
            for word, cosine in expected_cosine_similarities(words, None).items()
            if word in words
        ]:
            expected.append((key, *min(scores)[::-1]))
    assert_same_rows(
        odd_one_out(vectors, frame(SCHEMA, QUESTIONS), "id", "plus"), expected, rel=1e-6
    )


@pytest.mark.parametrize("ask", [most_similar, odd_one_out])
def test_empty_vocabulary_returns_no_rows(frame, vectors, ask):
    assert ask(vectors.limit(0), frame(SCHEMA, QUESTIONS), "id", "plus").isEmpty()
