"""Tests for blocked posting lists and top-k BM25 search, validated against exhaustive scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest

from millwright.llm import queries, queries_sql
from millwright.llm.lexical_search import LexicalIndex
from millwright.llm.posting_blocks import (
    SEPARATORS,
    TopKCollector,
    BM25Scorer,
    Segment,
    build_segment,
)
from millwright.llm.words import Words
from tests.llm import brute_force
from tests.support import assert_same_rows, connect_duckdb

ITEMS_SCHEMA = "item_id long, text string"


def make_topic_texts(count: int, seed: int = 0) -> list[tuple[int, str]]:
    """Generate (id, text) rows that share one word and draw the rest from one of seven topic vocabularies."""
    rng = random.Random(seed)
    words = (
        [f"t{i % 7}w{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(20, 40))]
        for i in range(count)
    )
    return [(i, " ".join(["all", *topic_words])) for i, topic_words in enumerate(words)]


@pytest.fixture(scope="module")
def segment() -> Segment:
    ids, texts = zip(*make_topic_texts(700))
    words = Words.of([text.encode() for text in texts], SEPARATORS)
    return Segment(
        build_segment(
            pa.array(ids),
            words,
            BM25Scorer(700, len(words.starts), 20, 50),
            block_size=16,
        )
    )


def test_blocks_cluster_similar_documents(segment):
    assert segment.terms[0].as_py() == b"all"
    topics = segment.rows[:700] % 7
    blocks = segment.blocks[:700]
    assert (
        sum(np.bincount(topics[blocks == block]).max() for block in set(blocks))
        > 0.8 * 700
    )


def test_block_summary_is_max_impact_rounded_up(segment):
    dense = np.zeros(len(segment.terms) * 700, np.int64)
    dense[segment.cells] = segment.impacts
    for term, summaries in enumerate(segment.summaries):
        postings = slice(*segment.offsets[term : term + 2])
        for block, summary in enumerate(summaries):
            block_rows = segment.rows[postings][segment.blocks[postings] == block]
            assert np.array_equal(
                summary,
                np.ceil(dense.reshape(-1, 700)[: term + 1, block_rows].max(1) / 3922),
            )


def test_search_skips_most_blocks_and_returns_exact_top_k(segment):
    terms = np.arange(12)
    weights = np.array([50, *range(900, 2000, 100)])
    top_hits = TopKCollector(3)
    all_hits = TopKCollector(1000)
    segment.search(terms, weights, top_hits)
    assert segment.skipped > segment.visited > 0
    segment.search(terms, weights, all_hits)
    assert all_hits.held.shape[1] == 700 and np.array_equal(
        top_hits.held, all_hits.held[:, :3]
    )


@pytest.mark.parametrize(
    "k, saturation, length_percent", [(1, 20, 50), (7, 12, 100), (5, 0, 0)]
)
def test_search_matches_brute_force_across_segments_and_passes(
    frame, settings, k, saturation, length_percent
):
    small_limits = {
        "segmentBytes": 9000,
        "postingsPerBlock": 3,
        "queryTermsPerPass": 150,
    }
    settings(
        {f"spark.millwright.{name}": value for name, value in small_limits.items()}
    )
    rows = make_topic_texts(400)
    items = make_topic_texts(20, seed=1) + [(50, "t0w1 t1w1 all"), (51, "t3w2")]
    docs_df = frame("doc_id long, text string", rows).repartition(2)
    index = LexicalIndex.of(
        docs_df, saturation=saturation, length_percent=length_percent
    )
    expected = brute_force.bm25_search(rows, items, k, saturation, length_percent)
    assert_same_rows(index.search(frame(ITEMS_SCHEMA, items), "item_id", k=k), expected)


def test_search_handles_edge_case_rows_ties_and_column_name_collisions(
    docs, cluttered, prose
):
    duplicates = [(9000 - i, "Same old_text") for i in range(5000)]
    long_text = prose(200_000)
    rows = [
        *duplicates,
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "É é x9"),
        (4, "É é x9"),
        (4, "É é x9"),
        (5, long_text),
    ]
    items = [
        (1, "TEXT text"),
        (1, "TEXT text"),
        (2, None),
        (3, ""),
        (None, "É"),
        (4, "x9"),
        (4, "old"),
        (5, "unseen"),
    ]
    items += [(6, long_text)]
    result_df = LexicalIndex.of(docs(rows).coalesce(1)).search(
        cluttered(ITEMS_SCHEMA, items), "item_id", k=4
    )
    assert_same_rows(result_df, brute_force.bm25_search(rows, items, 4))


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_search_returns_no_rows_for_empty_corpus_or_queries(docs, frame, rows, items):
    assert (
        LexicalIndex.of(docs(rows))
        .search(frame(ITEMS_SCHEMA, items), "item_id")
        .isEmpty()
    )


def test_saved_index_returns_hand_computed_scores(spark, docs, frame, tmp_path):
    LexicalIndex.of(docs([(1, "tea tea jam"), (2, "jam")]), folder=str(tmp_path))
    result_df = LexicalIndex.load(spark, str(tmp_path)).search(
        frame(ITEMS_SCHEMA, [(7, "Tea, jam")]), "item_id"
    )
    assert_same_rows(
        result_df, [(7, 1, 1, 693 * 444_444 + 182 * 285_714), (7, 2, 2, 182 * 400_000)]
    )


def test_benchmark_search_matches_brute_force_and_sql(spark, corpus_dir, corpus):
    db = connect_duckdb(corpus_dir)
    actual = queries.benchmark_search(spark, corpus_dir).collect()
    assert_same_rows(
        actual, brute_force.bm25_search(corpus, db.sql("FROM benchmark").fetchall(), 50)
    )
    assert_same_rows(actual, db.sql(queries_sql.BENCHMARK_SEARCH))
