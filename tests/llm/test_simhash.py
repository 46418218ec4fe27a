"""Tests for SimHash fingerprints, the Gray-order index and connected components, validated against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from millwright.llm import queries
from millwright.llm.components import star_connected_components
from millwright.llm.gray_index import iter_close_pairs, gray_rank, build_hamming_edges
from millwright.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.support import assert_same_rows


def make_fingerprint_chains(num_chains: int, chain_length: int) -> list[int]:
    """Generate signed 64-bit fingerprints in chains whose neighbours have a Hamming distance of one to three."""
    rng, values = random.Random(1), set()
    for _ in range(num_chains):
        value = rng.getrandbits(64)
        for _ in range(chain_length):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                value ^= 1 << bit
            values.add(value - 2**63)
    return sorted(values | {0, -1, 2**63 - 1, -(2**63)})


def test_gray_rank_inverts_gray_code(frame):
    ranks = make_fingerprint_chains(5, 5)
    codes_df = frame("rank long", zip(ranks)).select(
        "rank", expr("rank ^ shiftrightunsigned(rank, 1)").alias("code")
    )
    assert_same_rows(codes_df.select("rank", gray_rank(col("code"))), zip(ranks, ranks))


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_iter_close_pairs_matches_brute_force(max_distance):
    values = np.array(make_fingerprint_chains(30, 20))
    for left, right, self_join in [
        (values, values, True),
        (values[:3], values, False),
        (values[::2], values[1::2], False),
    ]:
        is_close = (
            np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
        )
        actual = [
            pair
            for a, b in iter_close_pairs(left, right, max_distance, self_join)
            for pair in zip(a, b)
        ]
        assert sorted(actual) == list(
            zip(*np.nonzero(np.triu(is_close) if self_join else is_close))
        )


def test_hamming_edges_preserve_connectivity_across_pages(frame, settings):
    settings({"spark.millwright.fingerprintsPerPage": 25})
    values = make_fingerprint_chains(25, 25)
    edges = build_hamming_edges(frame("fingerprint long", zip(values)), 2).collect()
    assert brute_force.components(values, edges) == brute_force.hamming_components(
        values, 2
    )


def test_connected_components_handles_chains_stars_and_degenerate_edges(frame):
    edges = (
        [(i, i + 1) for i in range(12)]
        + [(i, 200) for i in range(100, 160)]
        + [(301, 300), (300, 301)]
    )
    result_df = star_connected_components(
        frame("x long, y long", [*edges, (400, 400), (401, None), (None, None)])
    )
    assert_same_rows(
        result_df,
        brute_force.components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_groups_and_deduplicates_edge_case_rows(docs, prose):
    long_text, text = prose(70_000), prose(30)
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (9, long_text.upper().replace("Ü", "ü").replace("É", "é")),
        (4, None),
        (5, ""),
        (2, " \t\x0b\x0c\r\n"),
        (10, "one"),
        (11, "ONE"),
        (12, "one\xa0two"),
        (13, "É"),
        (14, "é"),
        (20, text),
        (20, text),
        (20, long_text),
        (None, text),
        (None, "no key"),
        (None, "no key"),
        (-1, "a b c d"),
    ]
    groups = near_duplicate_groups(docs(rows)).collect()
    assert_same_rows(
        [(key, value % 2**64, group) for key, value, group in groups],
        brute_force.simhash_groups(rows),
    )
    deduped_df = drop_near_duplicates(docs(rows))
    assert deduped_df.columns == docs([]).columns
    assert_same_rows(
        deduped_df, docs([rows[i] for i in (1, 5, 6, 8, 9, 10, 11, 15, 17)])
    )


def test_drop_near_duplicates_handles_empty_input(docs):
    assert drop_near_duplicates(docs([])).isEmpty()


def test_simhash_groups_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (key, f"{value:016x}", group)
        for key, value, group in brute_force.simhash_groups(corpus)
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_dir), expected)
