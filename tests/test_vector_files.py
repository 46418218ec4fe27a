"""Tests for the word2vec file formats. All words and vectors are synthetic; some files are deliberately corrupted."""

import random
import struct

import numpy as np
import pytest

from millwright.plans.text_models import review_word_hints
from millwright.sources.vector_files import (
    SCHEMA,
    read_binary_vectors,
    read_text_vectors,
    write_text_vectors,
)
from tests.support import assert_same_rows


def make_adversarial_records(count: int) -> list[tuple[str, bytes]]:
    """Generate words of widely varying length, each with three floats whose bytes are mostly spaces and newlines."""
    rng = random.Random(count)
    return [
        (f"é{i}" * rng.choice([1, 1, 20]), bytes(rng.choices(b"  \nab", k=12)))
        for i in range(count)
    ]


def encode_word2vec_binary(
    records: list[tuple[str, bytes]], terminator: bytes = b"\n"
) -> bytes:
    return b"%d 3\n" % len(records) + b"".join(
        word.encode() + b" " + vector + terminator for word, vector in records
    )


@pytest.mark.parametrize(
    "count, range_bytes, ending",
    [(0, 9, b"\n"), (5, 7, b"\n"), (5, 7, b""), (60, 53, b""), (60, 1 << 20, b"\n")],
)
def test_reads_binary_vectors_across_split_boundaries(
    spark, settings, tmp_path, count, range_bytes, ending
):
    settings({"spark.millwright.vectorFileRangeBytes": range_bytes})
    records = make_adversarial_records(count)
    path = tmp_path / "a model.bin"
    path.write_bytes(encode_word2vec_binary(records, ending))
    vectors_df = read_binary_vectors(spark, str(path))
    assert [
        (word, struct.pack("<3f", *vector)) for word, vector in vectors_df.collect()
    ] == records
    assert (vectors_df.rdd.getNumPartitions() > 1) == (count > 0 and range_bytes < 100)


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-5], lambda data: data + b"more", lambda data: b"1" + data],
)
def test_rejects_corrupt_binary_file(spark, tmp_path, damage):
    (tmp_path / "model.bin").write_bytes(
        damage(encode_word2vec_binary(make_adversarial_records(4)))
    )
    with pytest.raises(ValueError, match="damaged"):
        read_binary_vectors(spark, f"{tmp_path}/model.bin")


def test_text_round_trip_is_lossless_and_part_files_share_one_header(
    spark, frame, tmp_path
):
    vectors = np.random.default_rng(0).normal(size=(4, 2)).astype(
        np.float32
    ) * np.float32([1, 1e-20])
    rows = list(zip(["7", "été", "new york", None], vectors.tolist()))
    write_text_vectors(frame(SCHEMA, rows).repartition(3), f"{tmp_path}/model")
    lines = "".join(
        file.read_text() for file in sorted(tmp_path.glob("model/part-*"))
    ).splitlines()
    assert lines[0] == "3 2" and len(lines) == 4
    assert dict(read_text_vectors(spark, f"{tmp_path}/model").collect()) == dict(
        [*rows[:2], ("new_york", rows[2][1])]
    )


def test_reads_headerless_text_with_trailing_spaces(spark, tmp_path):
    (tmp_path / "model.txt").write_bytes(b"a 1 -2.5 \r\n\n12 3 4e0\n")
    assert_same_rows(
        read_text_vectors(spark, f"{tmp_path}/model.txt"),
        [("a", [1.0, -2.5]), ("12", [3.0, 4.0])],
    )


def test_review_word_hints_uses_pretrained_vectors(spark, frame, tmp_path):
    model = {"tea": (2, 0, 0), "chai": (3, 4, 0), "bolt": (0, 0, 1)}
    (tmp_path / "model.bin").write_bytes(
        encode_word2vec_binary(
            [(word, struct.pack("<3f", *v)) for word, v in model.items()]
        )
    )
    reviews = [(1, "Tea!", "tea bolt tea"), (2, None, "unheard of")]
    frame("review_id long, summary string, text string", reviews).write.parquet(
        f"{tmp_path}/reviews.parquet"
    )
    hints_df = review_word_hints(
        spark, str(tmp_path), terms=1, vectors_path=f"{tmp_path}/model.bin"
    )
    assert_same_rows(
        hints_df,
        [(1, "search_term", 1, "chai", 0.6), (1, "odd_word", 1, "bolt", 5**-0.5)],
        rel=1e-6,
    )


def test_empty_model_round_trip(spark, frame, tmp_path):
    write_text_vectors(frame(SCHEMA, []), f"{tmp_path}/model")
    assert read_text_vectors(spark, f"{tmp_path}/model").isEmpty()
