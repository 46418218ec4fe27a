"""Tests for suffix-array passage deduplication, validated against a brute-force lookup of all windows."""

import hashlib
import random

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.passages import (
    PassageIndex,
    remove_repeated_spans,
    with_repeated_spans,
)
from millwright.llm.suffix_arrays import SuffixEntryLayout, LeveledSuffixIndex
from tests.llm import brute_force
from tests.support import assert_same_rows


def expected_spans(rows, min_length: int = 50) -> list[tuple]:
    return [
        (key, spans)
        for (key, _), spans in zip(rows, brute_force.repeated_spans(rows, min_length))
    ]


def make_overlapping_texts(count: int, alphabet: str) -> list[tuple[int, str]]:
    """Generate rows with unsorted IDs that mix random text, periodic text and substrings of a shared source."""
    rng = random.Random(count)
    source = "".join(rng.choices(alphabet, k=600))

    def make_chunk() -> str:
        start = rng.randrange(500)
        noise = "".join(rng.choices(alphabet, k=rng.randint(1, 30)))
        return rng.choice(
            [
                source[start : start + rng.randint(20, 90)],
                noise,
                noise[:3] * rng.randint(5, 60),
            ]
        )

    return [
        (key, "".join(make_chunk() for _ in range(rng.randint(0, 8))))
        for key in rng.sample(range(-99, 999), count)
    ]


@pytest.mark.parametrize("length", [1, 7, 8, 13, 50, 51])
@pytest.mark.parametrize("alphabet", ["a\0", "abcdefgh é€"])
def test_leveled_index_finds_all_repeated_windows(length, alphabet):
    rows = make_overlapping_texts(50, alphabet)
    layout = SuffixEntryLayout(length)
    index = LeveledSuffixIndex(layout, batch_size=16)
    for key, text in rows:
        for entries in layout.entries([(key, 0, text.encode())]):
            index.add(layout.unpack(layout.pack(entries)))
            sizes = [len(array).bit_length() for array in index.arrays]
            assert sizes == sorted(set(sizes), reverse=True)
    index.settle()
    assert all((array[1:] >= array[:-1]).all() for array in index.arrays)
    actual = {
        (key, i)
        for key, _, start, end in np.concatenate(index.take_spans()).tolist()
        for i in range(start, end)
    }
    assert actual == {
        (key, i)
        for key, spans in expected_spans(rows, length)
        for span in spans
        for i in range(*span)
    }


def test_level_restored_after_add_is_matched_against_new_entries():
    layout = SuffixEntryLayout(50)
    text = bytes(random.Random(0).choices(range(97, 123), k=200))
    previous_index = LeveledSuffixIndex(layout, batch_size=1)
    index = LeveledSuffixIndex(layout, batch_size=1)
    previous_index.add(np.concatenate(list(layout.entries([(1, 0, text)]))))
    previous_index.settle()
    index.add(
        np.concatenate(list(layout.entries([(2, 0, b"<<<" + text[20:120] + b">")])))
    )
    index.restore(*previous_index.arrays)
    index.settle()
    actual = {
        (key, i)
        for key, _, start, end in np.concatenate(index.take_spans()).tolist()
        for i in range(start, end)
    }
    assert actual == {(2, i) for i in range(3, 103)}


def test_with_repeated_spans_handles_edge_case_rows(docs, prose):
    long_text = prose(20_000)
    window = "0123456789" * 4 + "abcdefghij"
    shared = prose(20)
    rows = [
        (5, long_text),
        (6, "<" + long_text[1000:120_000] + ">"),
        (7, "a" * 100_000),
        (8, "b" + "a" * 70_000 + "b"),
        (1, None),
        (2, ""),
        (10, window),
        (11, window[:-1]),
        (12, f"[{window}]{window}{window}"),
        (13, "x" * 10 + window[:25]),
        (14, window[25:] + "y" * 40),
        (20, shared + shared),
        (20, shared + shared),
        (21, shared),
        (21, shared),
        (21, prose(20)),
        (None, shared),
    ]
    assert_same_rows(
        with_repeated_spans(docs(rows)).select("doc_id", "spans"), expected_spans(rows)
    )


def test_high_frequency_line_is_partitioned_by_window(frame, prose):
    line = "This line stands in every text, alas."
    rows = [(key, f"{prose(4)} {line} {prose(4)}") for key in range(12_000)]
    df = frame("doc_id long, text string", rows)
    index = PassageIndex.sized_for(df)
    assert index.crowded
    assert_same_rows(
        index.with_repeats(df).select("doc_id", "spans"), expected_spans(rows)
    )


def test_incremental_batches_with_saved_index_match_full_run(
    spark, docs, settings, tmp_path
):
    settings({"spark.millwright.suffixesPerShard": 256})
    rows = sorted(make_overlapping_texts(90, "abcdefgh "))
    index = PassageIndex(50, shards=3).extended(docs(rows[:30]))
    index.extended(docs(rows[30:60]), folder=f"{tmp_path}/index")
    result_df = PassageIndex.load(spark, f"{tmp_path}/index").with_repeats(
        docs(rows[60:])
    )
    assert_same_rows(result_df.select("doc_id", "spans"), expected_spans(rows)[60:])


def test_updating_saved_index_shuffles_only_new_batch(
    spark, frame, docs, settings, tmp_path, capsys
):
    settings({"spark.millwright.suffixesPerShard": 256})
    rows = sorted(make_overlapping_texts(80, "abcdefgh "))
    index_dir = f"{tmp_path}/last month's"
    index = PassageIndex(50, shards=5).extended(docs(rows[:40]), folder=index_dir)
    updated_df = index._updated(
        frame("document long, version long, text binary", [(1000, 0, b"abc" * 40)]),
        range(5),
    )
    updated_df.collect()
    updated_df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        plan.count("Exchange") == 1
        and plan.index("Union") < plan.index("Exchange")
        and "Bucketed: true" in plan
    )
    with pytest.raises(FileExistsError):
        index.extended(docs(rows[40:]), folder=index_dir)

    # If Spark does shuffle the saved levels, they may arrive after the new batch.
    settings({"spark.sql.sources.bucketing.enabled": "false"})
    assert_same_rows(
        index.with_repeats(docs(rows[40:])).select("doc_id", "spans"),
        expected_spans(rows)[40:],
    )


@pytest.mark.parametrize(
    "shards, frames, capacity",
    [(5000, 8192, 1 << 19), (12_700_000, 4096, 1 << 19), (70, 5, 64)],
)
def test_handles_more_shards_than_tasks(docs, settings, shards, frames, capacity):
    settings(
        {
            "spark.millwright.suffixFramesPerBatch": frames,
            "spark.millwright.suffixesPerShard": capacity,
        }
    )
    rows = make_overlapping_texts(120, "abcdefgh ")
    result_df = PassageIndex(50, shards).with_repeats(docs(rows))
    assert_same_rows(result_df.select("doc_id", "spans"), expected_spans(rows))


def test_frames_per_batch_are_bounded_regardless_of_shard_count(spark, frame, prose):
    index = PassageIndex(50, 12_700_000)
    docs_df = frame(
        "document long, version long, text string", [(1, 0, prose(150_000))]
    )
    binary_df = docs_df.withColumn("text", docs_df.text.cast("binary"))
    frames_df = index._suffix_arrays(
        binary_df, range(index.shards), 1 << 18, index._runs(spark)[0]
    ).dropna(subset="entries")
    assert (
        frames_df.count()
        <= 4096
        < sum(
            len(SuffixEntryLayout(50).unpack(row.entries))
            for row in frames_df.collect()
        )
        / 10
    )


def test_remove_repeated_spans_preserves_columns_and_utf8_boundaries(docs, prose):
    shared = prose(20)
    # The accented characters share their first UTF-8 byte, so the match ends mid-character.
    rows = [
        (1, f"{shared}é"),
        (2, f"start:{shared}è end"),
        (3, shared),
        (4, None),
        (5, ""),
    ]
    assert_same_rows(
        remove_repeated_spans(docs(rows)),
        docs([rows[0], (2, "start: end"), (4, None), (5, "")]),
    )


def test_remove_repeated_spans_handles_empty_input(docs):
    assert remove_repeated_spans(docs([])).isEmpty()


def test_repeated_passages_matches_brute_force(spark, corpus_dir, corpus):
    expected = []
    for (key, text), spans in zip(corpus, brute_force.repeated_spans(corpus, 50)):
        size = len(text.encode())
        retained_bytes = b"".join(brute_force.kept_runs(text, spans))
        expected.append(
            (
                key,
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)
