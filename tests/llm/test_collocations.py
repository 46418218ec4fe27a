"""Tests for the HAT-trie, phrase counts and collocations against brute-force counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings as examples
from hypothesis import strategies as st

from millwright.llm import queries, queries_sql
from millwright.llm.collocations import (
    score_cohesion,
    find_collocations,
    drop_subsumed_phrases,
)
from millwright.llm.hat_trie import HashContainer, Counts, HatTrie, merge_runs
from millwright.llm.phrase_counts import count_phrases
from tests.llm import brute_force
from tests.support import assert_same_rows, connect_duckdb

TEXTS_SCHEMA = "lang string, text string"
PHRASES_SCHEMA = "group string, words array<string>, count long"


def make_unit_counts(phrases) -> Counts:
    return Counts.of(
        np.array(phrases, np.uint32).reshape(-1, 3), np.ones(len(phrases), np.int64)
    )


def listed(run: Counts) -> list[tuple]:
    return list(zip(map(tuple, run.phrases.tolist()), run.counts.tolist()))


def make_skewed_texts(num_rows: int) -> list[tuple]:
    """Generate ``(lang, text)`` rows from a small vocabulary in which one word makes up about a third of tokens."""
    rng = random.Random(3)
    words = ["the"] * 6 + [
        "of",
        "Of",
        "new",
        "york",
        "É",
        "é",
        "a\0",
        "a",
        "\xa0",
        "日本",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?!"]

    def make_text() -> str:
        sampled_words = [
            rng.choice([*words, f"rare{rng.randrange(400)}"])
            for _ in range(rng.randrange(60))
        ]
        return "".join(word + rng.choice(separators) for word in sampled_words).rstrip()

    return [
        (rng.choice(["en", "en", "und", None, ""]), make_text())
        for _ in range(num_rows)
    ]


@examples(deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(*[st.sampled_from([0, 1, 1, 1, 2, 256, 2**32 - 1])] * 3),
            max_size=60,
        ),
        max_size=5,
    )
)
def test_spilled_runs_are_sorted_and_merge_to_exact_counts(batches):
    trie, runs = HatTrie(3, container_keys=2), []
    for batch in batches:
        trie.add(make_unit_counts(batch))
        runs.append(trie.spill(keep=5))
        assert trie.size <= 5
    runs.append(trie.spill())
    assert all(listed(run) == sorted(dict(listed(run)).items()) for run in runs)
    assert listed(merge_runs(runs)) == sorted(
        Counter(phrase for batch in batches for phrase in batch).items()
    )


def test_full_container_bursts_and_hot_key_gets_trie_node():
    trie = HatTrie(3, container_keys=8)
    trie.add(
        make_unit_counts(
            [(7, i, 0) for i in range(40)] + [(i, 1, 1) for i in range(10, 30)]
        )
    )
    nodes = {
        word: child
        for word, child in zip(trie.first_words, trie.children)
        if isinstance(child, HatTrie)
    }
    assert list(nodes) == [7] and nodes[7].size == 40 and nodes[7].width == 2
    assert all(
        child.size <= 8
        for child in trie.children + nodes[7].children
        if isinstance(child, HashContainer)
    )


@pytest.mark.parametrize(
    "keys, pieces, max_words",
    [(1 << 20, 1024, 4), (200, 4, 4), (600, 1024, 5), (40, 16, 2)],
)
def test_counts_are_exact_with_skew_spills_and_multiple_merge_passes(
    frame, settings, keys, pieces, max_words
):
    settings(
        {
            "spark.millwright.phrasesPerTask": keys,
            "spark.millwright.phraseRunPieces": pieces,
        }
    )
    rows = make_skewed_texts(200)
    phrases_df, _ = count_phrases(
        frame(TEXTS_SCHEMA, rows).repartition(5), "text", "lang", max_words, min_count=3
    )
    expected = brute_force.phrase_counts(rows, max_words)
    assert_same_rows(
        phrases_df, [(*key, count) for key, count in expected.items() if count >= 3]
    )


def test_collocations_handle_edge_cases_ties_and_conflicting_columns(cluttered):
    repetitive_rows = [
        ("de", "x" * 3_000_000 + " ab cd" * 200_000),
        ("fr", "la la la la la"),
    ]
    rows = [
        *make_skewed_texts(60),
        *[("fr", "b a. z é; z z")] * 3,
        ("fr", None),
        ("es", ""),
        (None, " .. "),
        *repetitive_rows,
    ]
    actual = find_collocations(cluttered(TEXTS_SCHEMA, rows), min_count=2, top=25)
    assert_same_rows(actual, brute_force.collocations(rows, 2, 25))


def test_collocations_match_hand_computed_example(frame):
    rows = [("en", "New York City")] * 4 + [
        ("en", "new york, city"),
        ("en", "new. old"),
    ]
    expected = [("en", 1, "new york city", 4, 6, 4, 17, 800_000)]
    assert_same_rows(
        find_collocations(frame(TEXTS_SCHEMA, rows), min_count=2), expected
    )


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "too few words")]])
def test_result_is_empty_when_no_phrase_meets_min_count(frame, rows):
    assert find_collocations(frame(TEXTS_SCHEMA, rows)).isEmpty()


def test_products_beyond_64_bits_stay_exact(frame):
    large_count = 2**62 + 1
    counts = {
        "a": large_count + 7,
        "b": large_count + 2,
        "c": large_count,
        "a b": large_count,
        "b c": large_count - 1,
        "a b c": -(-80 * (large_count - 1) // 100) - 1,
    }
    scored_df = score_cohesion(
        frame(
            PHRASES_SCHEMA,
            [("en", phrase.split(), count) for phrase, count in counts.items()],
        )
    )
    assert {" ".join(row.words): row.score for row in scored_df.collect()}[
        "a b"
    ] == 999_999
    assert (
        drop_subsumed_phrases(scored_df, 80).count() == 3
        and drop_subsumed_phrases(scored_df, 79).count() == 1
    )


def test_collocations_job_matches_brute_force_and_reference_sql(spark, corpus_dir):
    db = connect_duckdb(corpus_dir)
    actual = queries.phrase_collocations(spark, corpus_dir).collect()
    assert len(actual) > 100
    assert_same_rows(
        actual,
        brute_force.collocations(
            db.sql("SELECT lang, text FROM documents").fetchall(), 30, 2000
        ),
    )
    assert_same_rows(actual, db.sql(queries_sql.PHRASE_COLLOCATIONS))
