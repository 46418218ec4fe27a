"""Test the materialized term matrix and the models trained on it, using synthetic texts."""

from pathlib import Path

import pytest
from pyspark.sql.functions import explode, expr, lit

from millwright.ml.text_models import classify_multilabel, cluster_texts
from millwright.ml.topics import topics_lda, topics_nmf
from millwright.ml.word_questions import odd_one_out
from millwright.operators.similarity.matrices import multiply_sparse_dense
from millwright.operators.text.term_matrix import TermMatrix
from millwright.operators.text.weights import TfIdf
from millwright.runtime import checkpoint_to_parquet
from tests.support import assert_same_rows

TEXTS, WORDS_EACH = 2_000, 200
NUM_ENTRIES = TEXTS * WORDS_EACH


@pytest.fixture(scope="module")
def corpus(spark):
    """Return texts of distinct words, drawn from a separate 251-word vocabulary for each of the two ``flag`` values."""
    word_id_expr = "(id + place * (1 + id % 250)) % 251"
    words_expr = f"transform(sequence(1, {WORDS_EACH}), place -> concat('w', id % 2, '_', {word_id_expr})) AS words"
    return checkpoint_to_parquet(
        spark.range(TEXTS, numPartitions=2).selectExpr(
            "id", "int(id % 2) AS flag", words_expr
        )
    )


@pytest.fixture
def shuffled_bytes(spark, corpus, settings):
    """Disable automatic broadcast joins and return a function that sums the sizes of the test's shuffle files."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        files = [
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ]
        return {file: spark._jvm.java.io.File(str(file)).length() for file in files}

    existing_files = get_shuffle_file_sizes()
    return lambda: sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def test_multi_block_products_match_long_format_products(frame, settings):
    settings({"spark.millwright.tokensPerBlock": 7})
    rows = [(i, [f"w{i * j % 11}" for j in range(i % 9)]) for i in range(30)]
    rows += [
        (3, ["w3", "é", ""]),
        (4, None),
        (None, ["w1"]),
        (None, ["w2", None]),
        (40, ["unlearned"]),
    ]
    texts = frame("text long, words array<string>", rows)
    model = TfIdf.fit(texts.filter("text < 20"), "words")
    weights = model.transform(texts, "text", "words").selectExpr(
        "text", "term", "weight AS value"
    )
    entries = checkpoint_to_parquet(
        weights.union(texts.select("text", lit(""), lit(1.0)))
    )
    matrix = TermMatrix.of_counts(texts, "text", "words").weighted(
        model, intercept=True
    )
    assert matrix.blocks.count() > 10
    factors = {
        "term": frame(
            "term string, q array<double>",
            [(w, [1.0, len(w) - 0.5]) for w in ("", "é", "w1", "w2", "w3")],
        ),
        "text": frame(
            "text long, q array<double>",
            [(i, [1.0, (i or 0) / 2]) for i in (3, None, *range(25))],
        ),
    }
    for on, by in ("term", "text"), ("text", "term"):
        assert_same_rows(
            matrix.sums(factors[on], on, by, 2),
            multiply_sparse_dense(entries, factors[on], on, by, 2),
        )


def test_clustering_does_not_shuffle_matrix_entries(corpus, shuffled_bytes):
    assignments, _ = cluster_texts(corpus, "id", "words", 2)
    assert len(assignments.collect()) == TEXTS and shuffled_bytes() < 3 * NUM_ENTRIES


def test_odd_one_out_does_not_shuffle_a_vector_per_token(corpus, shuffled_bytes):
    vocabulary = corpus.select(explode("words").alias("word")).distinct()
    vectors = vocabulary.withColumn(
        "vector", expr("transform(sequence(1, 8), i -> sin(hash(word, i)))")
    )
    assert (
        len(odd_one_out(vectors, corpus, "id", "words").collect()) == TEXTS
        and shuffled_bytes() < 3 * NUM_ENTRIES
    )


def test_margin_classifiers_do_not_shuffle_matrix_entries(corpus, shuffled_bytes):
    predictions = (
        classify_multilabel(corpus, corpus, "id", "words", ["flag"])
        .select("flag", "flag_margin")
        .collect()
    )
    assert len(predictions) == TEXTS and all(
        (margin > 0) == flag for flag, margin in predictions
    )
    assert shuffled_bytes() < 3 * NUM_ENTRIES


@pytest.mark.parametrize("learn", [topics_lda, topics_nmf])
def test_topic_models_do_not_shuffle_matrix_entries(corpus, shuffled_bytes, learn):
    assert (
        len(learn(corpus, "id", "words", 2).collect()) == 2 * 20
        and shuffled_bytes() < 3 * NUM_ENTRIES
    )
