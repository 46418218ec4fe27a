"""Tests for skip-gram context pairs, gradients and training on synthetic sentences."""

import random
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from millwright.ml.word_vectors import (
    SkipGram,
    analogies,
    context_pairs,
    gradients,
    unit_vectors,
    word2vec,
    word_drift,
)
from tests.support import assert_same_rows

SENTENCES_SCHEMA = "words array<string>"


def make_sentences(count: int) -> list[tuple]:
    """Generate sentences with a noun between two context words that encode its kind (one of 6) and form (one of 4)."""
    rng = random.Random(0)
    nouns = ((rng.randrange(6), rng.randrange(4)) for _ in range(count))
    return [
        (f"kind{a}{rng.choice('xyz')} noun{a}{b} form{b}{rng.choice('xyz')}".split(),)
        for a, b in nouns
    ]


def test_context_pairs_are_distance_weighted_within_each_sentence(frame):
    texts = [list("abcab"), list("aa"), ["c"], [], None]
    expected = Counter()
    for text in filter(None, texts):
        for i, j in np.ndindex(len(text), len(text)):
            if 0 < abs(i - j) <= 3:
                expected[text[i], text[j]] += (4 - abs(i - j)) / 3
    assert_same_rows(
        context_pairs(frame(SENTENCES_SCHEMA, zip(texts)), "words", 3),
        [(*p, w) for p, w in expected.items()],
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    vectors = [rng.normal(size=(num_rows, 4)) for num_rows in (3, 3, 2)]
    weights = rng.random(3)

    def log_likelihood(words, contexts, noise) -> float:
        positive = -np.logaddexp(0, -(words * contexts).sum(1))
        negative = -np.logaddexp(0, words @ noise.T)
        return weights @ (positive + 5 * negative.mean(1))

    for matrix_index, gradient in enumerate(gradients(*vectors, weights, 5 * weights)):
        for index in np.ndindex(gradient.shape):
            perturbed = [matrix.copy() for matrix in vectors]
            perturbed[matrix_index][index] += 1e-6
            assert (
                log_likelihood(*perturbed) - log_likelihood(*vectors)
            ) / 1e-6 == approx(gradient[index], abs=1e-4)


def test_vectors_trained_in_small_shards_solve_analogies(frame, settings):
    settings({"spark.millwright.wordsPerShard": 14})
    vectors = word2vec(
        frame(SENTENCES_SCHEMA, make_sentences(6000)),
        "words",
        size=16,
        window=1,
        common_share=1.0,
    )
    expected = {
        (f"noun{a}0", f"noun{a}{b}", f"noun{a + 1}0"): f"noun{a + 1}{b}"
        for a in range(5)
        for b in (1, 2, 3)
    }
    assert [np.linalg.norm(row.vector) for row in vectors.collect()] == approx([1] * 54)
    assert {
        (row.a, row.b, row.c): row.word
        for row in analogies(vectors, list(expected)).collect()
    } == expected


def test_training_is_sharded_and_independent_of_row_order_and_partitioning(
    frame, settings
):
    class MemoryLimitedSkipGram(SkipGram):
        def _train(self, key, model, pairs, step):
            if len(model) > 54:
                raise MemoryError("A task holds over half of the vectors.")
            return super()._train(key, model, pairs, step)

    settings({"spark.millwright.wordsPerShard": 18})
    rows = make_sentences(400)
    input_dfs = frame(SENTENCES_SCHEMA, rows), frame(
        SENTENCES_SCHEMA, rows[::-1]
    ).repartition(5)
    first, second = (
        sorted(MemoryLimitedSkipGram(size=4, epochs=1).fit(df, "words").collect())
        for df in input_dfs
    )
    assert len(first) == 2 * 54 and first == second


@pytest.mark.parametrize(
    "texts, min_count, words",
    [([], 1, ""), (["a", ""], 1, "a"), (["abca", "cd"], 2, "ac")],
)
def test_every_word_meeting_min_count_gets_a_vector(frame, texts, min_count, words):
    vectors = word2vec(
        frame(SENTENCES_SCHEMA, zip(map(list, texts))),
        "words",
        size=3,
        epochs=1,
        min_count=min_count,
    )
    assert sorted(
        row.word for row in vectors.collect() if np.isfinite(row.vector).all()
    ) == list(words)


def test_incremental_training_embeds_new_words_and_updates_words_with_changed_context(
    frame,
):
    """The new corpus omits kind 4, renames noun31, and uses noun00 only in place of noun53."""
    replacements = {"noun31": "novel", "noun53": "noun00"}
    filtered = [
        words
        for (words,) in make_sentences(6000)
        if words[1] != "noun00" and not words[1].startswith("noun4")
    ]
    new_corpus = frame(
        SENTENCES_SCHEMA,
        [([replacements.get(word, word) for word in words],) for words in filtered],
    )
    estimator = SkipGram(size=16, window=1, common_share=1.0, epochs=4)
    base_model = estimator.fit(frame(SENTENCES_SCHEMA, make_sentences(6000)), "words")
    updated_model = estimator.fit(new_corpus, "words", base_model)

    drift = dict(word_drift(base_model, updated_model).collect())
    vectors = dict(unit_vectors(updated_model).collect())
    assert updated_model.count() == 2 * 55 and drift.pop("novel") is None
    assert [drift[word] for word in ("noun40", "kind4x", "noun31", "noun53")] == approx(
        [0] * 4, abs=1e-12
    )
    assert drift.pop("noun00") > 2 * max(drift.values())
    assert (
        max(drift, key=lambda word: np.dot(vectors[word], vectors["novel"])) == "noun31"
    )
    with pytest.raises(ValueError, match="8 components"):
        SkipGram(size=8).fit(new_corpus, "words", base_model)
