"""Tests for the quality and severity models, using reference formulas and held-out accuracy."""

import math
import unicodedata
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import regex
import xxhash
from pyspark.sql.functions import col, when

from millwright.llm import queries
from millwright.llm.quality import QualityModel, fit_quality
from millwright.llm.toxicity import SeverityModel, fit_severity
from tests.support import assert_same_rows, get_tables_root


def join_held_out_labels(spark, result_df, data_dir: str) -> pd.DataFrame:
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").toDF(
        "doc_id", "good", "flagged"
    )
    return result_df.join(labels_df.where(queries.held_out()), "doc_id").toPandas()


def test_quality_score_matches_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + shift
        for n, shift in ((40, 0), (160, 1))
    ]
    moments = np.array(
        [
            rows.T @ rows
            for rows in (np.insert(samples, 0, 1, axis=1) for samples in classes)
        ]
    )
    class_covs = [np.cov(samples.T, bias=True) for samples in classes]
    points = rng.normal(size=(20, 3))
    densities = []
    for rows, covariance in zip(classes, class_covs):
        blended_cov = 0.7 * covariance + 0.3 * (
            0.2 * class_covs[0] + 0.8 * class_covs[1]
        )
        shrunk_cov = 0.9 * blended_cov + 0.1 * np.trace(blended_cov) / 3 * np.eye(3)
        centred = points - rows.mean(0)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(1)
        densities.append(
            (len(rows) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    actual = QualityModel.from_moments(moments, 0.3, 0.1).probabilities(points)
    assert actual == pytest.approx(densities[1] / sum(densities), abs=1e-5)


@pytest.mark.parametrize("few_labels", [0, 1000])
def test_quality_model_handles_edge_cases(docs, cluttered, prose, settings, few_labels):
    settings({"spark.millwright.broadcastLabels": few_labels})
    rows = [
        *[(key, prose(60)) for key in range(20)],
        *[(key, "BUY!! $$$ " * key) for key in range(20, 30)],
    ]
    edge_cases = [
        (30, None),
        (31, ""),
        (None, "no key"),
        (32, "\0🙂" * 500_000),
        (33, prose(90)),
        rows[0],
    ]
    labels = [(key, int(key < 20)) for key, _ in rows] + [
        (0, 1),
        (30, 0),
        (31, None),
        (None, 1),
        (33, 7),
        (99, 0),
    ]
    model = fit_quality(
        docs(rows + edge_cases), cluttered("doc_id long, quality int", labels)
    )
    scores = dict(
        docs(rows + edge_cases).select("doc_id", model.score("text")).collect()
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[30] == scores[31]
    assert scores[25] < 0.01 and scores[33] > 0.99
    assert docs([]).select(model.score("text")).collect() == []


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0.5), ([(1, 1)], 2 / 3), ([(1, 0), (1, 0), (2, 0)], 0.25)]
)
def test_quality_score_falls_back_to_smoothed_prior_when_class_is_missing(
    docs, frame, marks, share
):
    docs_df = docs([(1, "some words"), (2, "OTHER!!")])
    model = fit_quality(docs_df, frame("doc_id long, quality int", marks))
    assert_same_rows(docs_df.select(model.score("text")), [(share,)] * 2, rel=1e-6)


def test_quality_scores(spark):
    data_dir = f"{get_tables_root()}/sf0.1"
    rows = join_held_out_labels(
        spark, queries.quality_scores(spark, data_dir), data_dir
    )
    assert rows.held_out.all()
    assert rows.predicted[rows.good == 1].mean() > 0.99
    assert rows.predicted[rows.good == 0].mean() < 0.05


def test_held_out_labels_do_not_leak_into_quality_model(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label = when(queries.held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    models = [
        queries.train_quality_model(spark, str(data_dir))
        for data_dir in (corpus_dir, tmp_path)
    ]
    assert models[0].means == pytest.approx(models[1].means)


def test_ordinal_regression_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(2)
    weights = np.array([1.0, 2.0, 3.0, -1.5])
    thresholds = np.array([1.0, 2.5, 4.0])
    feature_mask = rng.random((20_000, 4)) < 0.4
    grades = np.array([0, 1, 2, 5])[
        np.searchsorted(thresholds, feature_mask @ weights + rng.logistic(size=20_000))
    ]
    features = pa.array([np.flatnonzero(row) for row in feature_mask])
    model = SeverityModel.from_examples(
        pa.chunked_array([features[:500], features[500:]]), grades, 3, 0.03
    )
    assert model.weights == pytest.approx(weights, abs=0.12)
    assert model.thresholds == pytest.approx(thresholds, abs=0.12)
    expected_severity = model.assess([features]).field("expected_severity").to_numpy()
    assert expected_severity[feature_mask[:, 2]].mean() == pytest.approx(
        grades[feature_mask[:, 2]].mean(), abs=0.05
    )


def test_severity_model_handles_edge_cases(docs, cluttered, prose):
    # Use nonsense words as placeholders for toxic terms.
    toxic_terms = ["grubnik", "snarlop", "fizzwit"]
    rows = [
        (
            key,
            " ".join(
                [prose(30), *np.roll(toxic_terms, key // 9)[: max(key % 9 - 5, 0)]]
            ),
        )
        for key in range(450)
    ]
    edge_cases = [
        (500, None),
        (501, ""),
        (None, "GRUBNIK!"),
        (502, prose(200_000)),
        (503, f"{prose(200_000)} snarlop"),
    ]
    labels = [(key, int(key % 9 > 5)) for key, _ in rows] + [
        (8, 0),
        (500, 0),
        (501, None),
        (None, 1),
        (502, -1),
    ]
    docs_df = docs(rows + edge_cases + rows[:9])
    model = fit_severity(
        docs_df, cluttered("doc_id long, toxic int", labels), max_examples=400
    )
    predictions = dict(docs_df.select("doc_id", model.severity("text")).collect())
    assert [
        predictions[key].grade for key in (5, 6, 7, 8, 500, 501, None, 502, 503)
    ] == [0, 1, 2, 3, 0, 0, 1, 0, 1]
    assert [
        predictions[key].expected_severity for key in (5, 6, 7, 8)
    ] == pytest.approx([0, 1, 2, 3], abs=0.2)
    assert docs([]).select(model.severity("text")).collect() == []


@pytest.mark.parametrize(
    ("marks", "result"), [([], (0.0, 0.0, 0)), ([(1, 2)], (1.0, 2.0, 2))]
)
def test_severity_is_constant_with_fewer_than_two_grades(docs, frame, marks, result):
    docs_df = docs([(1, "some words")])
    model = fit_severity(docs_df, frame("doc_id long, toxic int", marks))
    assert tuple(docs_df.select(model.severity("text")).first()[0]) == result


def test_toxicity_grades(spark):
    data_dir = f"{get_tables_root()}/sf0.1"
    rows = join_held_out_labels(
        spark, queries.toxicity_grades(spark, data_dir), data_dir
    )
    assert rows.toxic[(rows.flagged == 1) & (rows.good == 1)].mean() > 0.95
    assert rows.toxic[rows.flagged == 0].mean() < 0.01


def reference_text_features(text: str) -> list[float]:
    words, lines = text.split(), text.split("\n")
    bigrams = list(pairwise(words))
    non_whitespace = "".join(words)
    category_counts = Counter(
        "prose" if c in ".,;:?'\"()-‘’“”«»–—¿" else unicodedata.category(c)[0]
        for c in non_whitespace
    )
    smoothed_word_count = len(words) + 8
    smoothed_letter_count = category_counts["L"] + category_counts["M"] + 40
    symbol_count = len(non_whitespace) - sum(
        category_counts[category] for category in ("L", "M", "N", "prose")
    )
    duplicate_line_chars = sum(
        len(line) * (count - 1) for line, count in Counter(lines).items()
    )
    return [
        (sum(map(str.isupper, text)) / smoothed_letter_count) ** 2,
        (category_counts["N"] / (category_counts["N"] + smoothed_letter_count)) ** 2,
        (sum(a == b for a, b in bigrams) / smoothed_word_count) ** 2,
        ((len(bigrams) - len(set(bigrams))) / smoothed_word_count) ** 2,
        (duplicate_line_chars / (len(text) + 48)) ** 2,
        math.log(1 + category_counts["prose"] / smoothed_word_count) / 2,
        math.log(1 + symbol_count / smoothed_word_count),
        math.log((len(non_whitespace) + 40) / smoothed_word_count) / 4,
        math.log(smoothed_word_count) / 20,
    ]


def test_quality_job_matches_local_reference_fit(spark, corpus_dir, corpus):
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet").set_index("doc_id").quality
    held_out = np.array([zlib.crc32(str(key).encode()) % 5 == 0 for key, _ in corpus])
    x = np.array([reference_text_features(text) for _, text in corpus])
    y = labels.reindex([key for key, _ in corpus])
    classes = [x[(y == label) & ~held_out] for label in (0, 1)]
    log_scores = []
    pooled_cov = np.average(
        [np.cov(rows.T, bias=True) for rows in classes], 0, list(map(len, classes))
    )
    for rows in classes:
        blended_cov = 0.95 * np.cov(rows.T, bias=True) + 0.05 * pooled_cov
        centred = x - rows.mean(0)
        shrunk_cov = 0.9 * blended_cov + (
            0.1 * np.trace(blended_cov) / 9 + 1e-6
        ) * np.eye(9)
        distances = (centred @ np.linalg.inv(shrunk_cov) * centred).sum(1)
        log_scores.append(
            math.log(len(rows) + 1) - (distances + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    scores = np.exp(log_scores[1] - np.logaddexp(*log_scores))
    expected = zip(
        [key for key, _ in corpus], held_out, scores, (scores >= 0.3).astype(int)
    )
    assert_same_rows(queries.quality_scores(spark, corpus_dir), expected, rel=1e-5)


def test_toxicity_job_matches_reference_scoring_with_same_weights(
    spark, corpus_dir, corpus
):
    docs_df, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_severity(docs_df, labels_df.where(~queries.held_out()))
    weights = dict(zip(model.features, model.weights))
    expected = []
    for key, text in corpus:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.casefold())
        features = {
            xxhash.xxh32_intdigest(term.encode()) % 2**22
            for word in words
            for term in (word, word[:4])
        }
        linear_score = sum(weights.get(feature, 0) for feature in features)
        cumulative_probs = [
            1 / (1 + math.exp(linear_score - threshold))
            for threshold in model.thresholds
        ] + [1]
        median = next(
            grade for grade, prob in zip(model.grades, cumulative_probs) if prob > 0.5
        )
        expected.append(
            (
                key,
                median > 0,
                1 - cumulative_probs[0],
                model.grades @ np.diff([0, *cumulative_probs]),
                median,
            )
        )
    assert len(model.grades) > 2
    assert_same_rows(queries.toxicity_grades(spark, corpus_dir), expected, rel=1e-3)
