"""Tests for fuzzy benchmark matching, validated against dynamic-programming edit distance."""

import random

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings, strategies

from millwright.llm import queries
from millwright.llm.decontamination import (
    BenchmarkMatcher,
    decontaminate,
    drop_residual_contamination,
    substring_distance,
    with_benchmark_matches,
)
from millwright.llm.piece_table import PieceTable
from millwright.llm.support import code_points
from tests.llm import brute_force
from tests.support import assert_same_rows


@settings(deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    strategies.text("abé", min_size=1, max_size=150),
    strategies.text("abé", max_size=200),
)
def test_bit_parallel_distance_matches_brute_force(pattern, text):
    assert substring_distance(pattern, text) == brute_force.substring_distance(
        pattern, text
    )


@pytest.mark.parametrize("size", [0, 3, 70_000])
def test_piece_table_finds_each_occurrence_once(size):
    rng = random.Random(size)
    text = "".join(rng.choices("a\0🙂", k=size))
    short_pieces = {
        "".join(rng.choices("a\0🙂", k=rng.randint(1, 6))) for _ in range(30)
    }
    pieces = [*sorted(short_pieces), text[32_760:32_776] or "absent"]
    actual = [
        hit
        for ends, piece_ids in PieceTable(pieces).hits(code_points(text))
        for hit in zip(ends, piece_ids)
    ]
    candidates = ((end, idx) for end in range(size) for idx in range(len(pieces)))
    assert sorted(actual) == [
        (end, idx) for end, idx in candidates if text.endswith(pieces[idx], 0, end + 1)
    ]


@settings(deadline=None, max_examples=300, suppress_health_check=[HealthCheck.too_slow])
@given(
    strategies.lists(strategies.text("aš\0", min_size=1, max_size=60), max_size=4),
    strategies.lists(strategies.text("aš\0", max_size=120), max_size=4),
    strategies.sampled_from([0, 0.1, 0.2, 0.6]),
)
def test_matcher_handles_repetitive_texts_with_low_byte_collisions(
    items, texts, error_rate
):
    for text, matches in zip(
        texts,
        BenchmarkMatcher(enumerate(items), error_rate).matches(texts),
        strict=True,
    ):
        distances = {
            key: brute_force.substring_distance(item, text)
            for key, item in enumerate(items)
        }
        expected = {
            key: edits
            for key, edits in distances.items()
            if edits <= len(items[key]) * error_rate + 1e-9
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize("length", [19, 39, 49, 69, 79, 259])
@pytest.mark.parametrize("edit", ["", "#", "#{}"])
def test_matcher_finds_item_from_any_single_unedited_piece(length, edit):
    item = "".join(random.Random(length).choices("abcdefghijklmnop", k=length))
    num_pieces = length // 10 + 1
    midpoints = [length * piece // num_pieces + 4 for piece in range(num_pieces)]
    texts = [
        "".join(
            edit.format(char) if pos in midpoints and pos != intact_pos else char
            for pos, char in enumerate(item)
        )
        for intact_pos in midpoints
    ]
    expected = [
        [
            {
                "item_id": 0,
                "distance": brute_force.substring_distance_vectorized(item, text),
            }
        ]
        for text in texts
    ]
    assert BenchmarkMatcher([(0, item)], 0.1).matches(texts) == expected


def test_shared_prefix_does_not_trigger_extra_distance_computations(prose):
    prefix = prose(8)
    items = [f"{prefix} {random.Random(key).randbytes(60).hex()}" for key in range(300)]
    matcher = BenchmarkMatcher(enumerate(items), 0.1)
    actual = matcher.matches(
        [f"{prose(20)} {prefix} {prose(40)}" for _ in range(50)] + [items[7][:-3]]
    )
    assert actual == [[]] * 50 + [[{"item_id": 7, "distance": 3}]]
    assert matcher.measured == 1


@pytest.mark.parametrize("error_rate", [0, 0.03, 0.1, 0.25])
@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh日🙂"])
def test_matcher_returns_exactly_the_items_within_edit_threshold(error_rate, alphabet):
    rng = random.Random(2)

    def make_noise(size: int) -> str:
        return "".join(rng.choices(alphabet, k=size))

    def mutate(item: str) -> str:
        for _ in range(int(len(item) * error_rate) + rng.randint(0, 2)):
            pos = rng.randrange(len(item) + 1)
            item = (
                item[:pos]
                + make_noise(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return item

    items = [make_noise(size) for size in (5, 20, 45, 64, 110)]
    texts = [
        make_noise(rng.choice([0, 9])) + mutate(item) + make_noise(rng.choice([0, 9]))
        for item in items * 8
    ]
    actual = BenchmarkMatcher(enumerate(items), error_rate).matches(texts)
    for text, matches in zip(texts, actual):
        distances = {
            key: brute_force.substring_distance(item, text)
            for key, item in enumerate(items)
        }
        expected = {
            key: edits
            for key, edits in distances.items()
            if edits <= len(items[key]) * error_rate
        }
        assert {match["item_id"]: match["distance"] for match in matches} == expected


@pytest.mark.parametrize("block_chars", [100, 10_000])
def test_handles_edge_case_rows_with_single_or_multiple_benchmark_blocks(
    docs, cluttered, prose, settings, block_chars
):
    settings({"spark.millwright.benchmarkBlockChars": block_chars})
    # Synthetic benchmark questions.
    first = "Which river runs through the made-up town?"
    second = "How many legs have seven spiders?"
    items = [(1, first), (1, first), (2, first), (None, second), (3, None), (4, " \n")]
    benchmark_df = cluttered("item_id long, text string", items)
    rows = [
        (1, f"{prose(200_000)} WHICH  river\nruns thru the made-up town?"),
        (2, second),
        (2, second),
        (3, None),
        (None, ""),
        (5, first[:21]),
        (6, first[21:]),
    ]
    expected = [
        (1, [(1, 3), (2, 3)]),
        (2, [(None, 0)]),
        (2, [(None, 0)]),
        (3, []),
        (None, []),
        (5, []),
        (6, []),
    ]
    assert_same_rows(
        with_benchmark_matches(docs(rows), benchmark_df).select("doc_id", "matches"),
        expected,
    )
    assert_same_rows(decontaminate(docs(rows), benchmark_df), docs(rows[3:]))


def test_decontaminate_handles_empty_inputs(docs, frame):
    benchmark_df = frame("item_id long, text string", [(1, "anything")])
    assert decontaminate(docs([]), benchmark_df).isEmpty()
    assert decontaminate(docs([(1, "anything")]), benchmark_df.limit(0)).count() == 1


def test_benchmark_leaks_flags_contaminated_documents(spark, corpus_dir, corpus):
    items = pq.read_table(f"{corpus_dir}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        key for key, text in corpus if any(item in text for item in items)
    }
    fragments = [
        item[start : start + 20]
        for item in items
        for start in range(0, len(item) - 20, 20)
    ]
    partial_match_ids = {
        key for key, text in corpus if any(fragment in text for fragment in fragments)
    }
    result = queries.benchmark_leaks(spark, corpus_dir).collect()
    assert len(result) == len(corpus)
    assert (
        set()
        < exact_match_ids
        <= {row.doc_id for row in result if row.contaminated}
        <= partial_match_ids
    )


def test_benchmark_leaks_matches_brute_force_on_all_columns(
    spark, frame, corpus, tmp_path
):
    rng = random.Random(4)
    texts = [text for _, text in corpus if 400 < len(text) < 1500][:50]
    items = [text[100 : rng.randrange(130, 300)] for text in texts[:12]]

    def mutate(item: str) -> str:
        rate = rng.choice([0, 0.05, 0.1, 0.15])
        return "".join(
            rng.choice(["", "#", f"{c}#"]) if rng.random() < rate else c.swapcase()
            for c in item
        )

    texts = [
        f"{mutate(rng.choice(items))} {text} {mutate(rng.choice(items))}"
        for text in texts[8:]
    ]
    frame("item_id long, text string", enumerate(items)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    frame("doc_id long, text string", enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    norm_items, norm_texts = (
        [" ".join(text.casefold().split()) for text in strings]
        for strings in (items, texts)
    )
    expected = []
    for key, text in enumerate(norm_texts):
        distances = [
            brute_force.substring_distance_vectorized(item, text) for item in norm_items
        ]
        matches = [
            idx
            for idx, item in enumerate(norm_items)
            if distances[idx] <= len(item) // 10
        ]
        expected.append(
            (
                key,
                bool(matches),
                len(matches),
                min([distances[i] for i in matches], default=None),
                matches,
            )
        )
    assert {row[2] for row in expected} >= {0, 1, 2}
    assert_same_rows(queries.benchmark_leaks(spark, str(tmp_path)), expected)


def test_rejects_short_items_unless_min_item_chars_is_lowered(docs, frame):
    docs_df = docs([(1, "Nothing"), (2, "else")])
    benchmark_df = frame("item_id long, text string", [(7, " No\n")])
    with pytest.raises(ValueError, match=r"Items \[7\]"):
        decontaminate(docs_df, benchmark_df)
    assert_same_rows(
        decontaminate(docs_df, benchmark_df, min_item_chars=1), docs([(2, "else")])
    )


def test_residual_contamination_is_checked_against_originals_by_key(docs, frame, prose):
    item = prose(60)
    original_df = docs(
        [(1, item), (2, item), (3, item), (3, None), (4, item[:150]), (None, item)]
    )
    clean_rows = [
        (2, item[-49:]),
        (3, None),
        (3, ""),
        (4, item[:150]),
        (5, item[:150]),
        (None, item[:150]),
    ]
    trimmed_df = docs(
        [(1, item[100:].upper())] * 2 + [(3, prose(100_000) + item[:60]), *clean_rows]
    )
    assert_same_rows(
        drop_residual_contamination(
            trimmed_df, original_df, frame("item_id long, text string", [(None, item)])
        ),
        docs(clean_rows),
    )
