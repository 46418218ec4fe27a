"""Test streaming logistic regression. The reviews defined in this module are synthetic."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pytest import approx

from millwright.functions.text import tokenize
from millwright.plans import streams
from millwright.streaming.gradient import (
    GradientDescentConfig,
    OnlineLogisticRegression,
)
from tests.support import assert_same_rows

REVIEWS = streams.INPUTS["reviews"][0]


def reviews(review_ids: range) -> list[tuple]:
    samples = [
        (5.0, "good good tea"),
        (1.0, "bad tea"),
        (4.0, "so good"),
        (2.0, None),
        (None, "unrated"),
    ]
    return [(i, datetime(2020, 1, 1), *samples[i % 5]) for i in review_ids]


def test_stream_sentiment_sgd(run, db):
    result = run(streams.stream_sentiment_sgd)
    labeled_df = db.sql(
        "SELECT review_id, (score > 3)::INT AS label, text FROM reviews WHERE score IS NOT NULL"
    ).df()
    assert_same_rows(result[["review_id", "label"]], labeled_df[["review_id", "label"]])
    test = result[result.split == "test"]
    assert 0.16 < len(test) / len(result) < 0.24
    assert (test.label == test.predicted).mean() > max(
        test.label.mean(), 1 - test.label.mean(), 0.75
    ) + 0.1
    assert (
        result.merge(labeled_df).groupby("text", dropna=False).probability.nunique()
        == 1
    ).all()


def test_gradient_descent_matches_python_reference(frame):
    config = GradientDescentConfig(places=64, passes=2)
    rows = [(i, int(score > 3), text) for i, _, score, text in reviews(range(4))] * 9
    train_df = frame("turn long, label int, text string", rows).withColumn(
        "hashed", config.hashed(tokenize("text"))
    )
    shard = train_df.toArrow().sort_by("turn")
    weights = defaultdict(float, {64: 0.3})
    sq_gradient_sums = defaultdict(float, {64: 2.0})
    actual = config.through(
        shard,
        frame("place long, weight double, squares double", [(64, 0.3, 2.0)]).toArrow(),
    )
    for start in [0, 16, 32] * 2:
        gradients = Counter()
        for row in shard[start : start + 16].to_pylist():
            counts = Counter(row["hashed"][:-1])
            x = {
                idx: count / math.hypot(*counts.values())
                for idx, count in counts.items()
            } | {64: 1}
            error = (
                1 / (1 + math.exp(-sum(weights[idx] * x[idx] for idx in x)))
                - row["label"]
            )
            gradients.update(
                {idx: error * x[idx] + config.penalty * weights[idx] for idx in x}
            )
        for idx, gradient in gradients.items():
            sq_gradient_sums[idx] += gradient**2
            weights[idx] -= (
                config.rate * gradient / math.sqrt(sq_gradient_sums[idx] + 1e-12)
            )
    assert dict(
        zip(actual["place"].to_pylist(), actual["weight"].to_pylist())
    ) == approx(dict(weights))


def test_training_resumes_from_saved_weights_regardless_of_partitioning(
    spark, frame, settings, tmp_path
):
    settings({"spark.millwright.examplesPerDescent": 10})
    batches = [
        [(i, i % 2, words[i % 2]) for i in range(60)]
        for words in (("bad", "good"), ("stale", "fresh"))
    ]
    test_df = frame("text string", zip(["good", "fresh", "bad", "stale"]))
    scores = []
    for num_partitions in (1, 7):
        for batch_id, rows in enumerate(batches):
            model = OnlineLogisticRegression(spark, f"{tmp_path}/{num_partitions}")
            batch_df = frame("id long, y int, text string", rows).repartition(
                num_partitions
            )
            model.learn(batch_df, batch_id, "id", tokenize("text"), "y")
        scores.append(
            [
                row[0]
                for row in test_df.select(model.probability(tokenize("text"))).collect()
            ]
        )
    assert scores[0] == scores[1] and min(scores[0][:2]) > 0.6 > 0.4 > max(
        scores[0][2:]
    )


@pytest.fixture
def learned(spark, frame, tmp_path):
    """Return a function that appends reviews to a named stream's source directory and runs the job on it."""

    def run(name: str, rows: list[tuple]) -> list:
        frame(REVIEWS, rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}/arrivals", mode="append"
        )
        scored_df = streams.stream_sentiment_sgd(
            spark, "unused", f"{tmp_path}/{name}/arrivals", tmp_path / name
        )
        return sorted(scored_df.collect())

    return run


def test_training_skips_replayed_batches_and_test_split(spark, learned, tmp_path):
    learned("steady", reviews(range(50)))
    baseline = learned("steady", reviews(range(50, 100)))
    test_ids = {row.review_id for row in baseline if row.split == "test"}
    flipped = [
        (i, day, 6 - score if i in test_ids else score, text)
        for i, day, score, text in reviews(range(100))
    ]
    learned("stopped", flipped[:50])
    for commit in (tmp_path / "stopped/checkpoint/commits").iterdir():
        commit.unlink()
    restarted = learned("stopped", flipped[50:])
    assert test_ids and [row.probability for row in restarted] == [
        row.probability for row in baseline
    ]
    assert spark.read.parquet(f"{tmp_path}/stopped/weights").agg(
        F.count("*"), F.max("batch_id")
    ).first() == (5, 1)


def test_returns_no_rows_without_labeled_reviews(learned):
    assert learned("empty", reviews(range(4, 5))) == []
