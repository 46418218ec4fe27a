"""Tests for consistent hashing with bounded loads, validated against sequential shard assignment."""

import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from millwright.functions.hashing import row_hash
from millwright.llm import queries
from millwright.llm.sharding import Ring, assign_shards, capacities, write_shards


def assign_shards_sequentially(
    points: dict, num_shards: int, virtual_nodes: int, slack: float = 0.0
) -> dict:
    """Map each key to a shard given its (ring position, tiebreaker). Overflow keys probe clockwise in a second pass."""
    ring = Ring.of(num_shards, virtual_nodes)
    remaining = capacities(len(points), num_shards, slack)
    assignments = {}
    num_nodes = len(ring.points)
    primary = {
        key: bisect_left(ring.points, point) % num_nodes
        for key, (point, _) in points.items()
    }
    sorted_keys = sorted(
        points,
        key=lambda key: (
            ring.replicas[primary[key]],
            ring.shards[primary[key]],
            points[key],
        ),
    )
    for max_probes in (1, num_nodes):
        for key in [key for key in sorted_keys if key not in assignments]:
            candidates = (
                ring.shards[(primary[key] + step) % num_nodes]
                for step in range(max_probes)
            )
            if (
                shard := next((shard for shard in candidates if remaining[shard]), None)
            ) is not None:
                assignments[key] = shard
                remaining[shard] -= 1
    return assignments


def collect_shard_assignments(assigned_df, key_col: str = "id") -> dict:
    rows = assigned_df.collect()
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, i) for s in sorted(sizes) for i in range(sizes[s])
    ]
    return {row[key_col]: row.shard for row in rows}


@pytest.mark.parametrize(
    "shards, virtual_nodes, slack", [(8, 1, 0.0), (5, 16, 0.1), (1, 3, 0.0)]
)
def test_skewed_group_overflows_clockwise(
    spark, settings, shards, virtual_nodes, slack
):
    settings({"spark.millwright.minBlockRows": 20})
    df = spark.range(1003).withColumn("g", expr("IF(id % 3 = 0, -1, id DIV 2)"))
    points = {
        key: tuple(hashes)
        for key, *hashes in df.select("id", row_hash("g"), row_hash("id")).collect()
    }
    actual = collect_shard_assignments(
        assign_shards(df, "id", shards, "g", slack=slack, virtual_nodes=virtual_nodes)
    )
    assert actual == assign_shards_sequentially(points, shards, virtual_nodes, slack)
    assert max(Counter(actual.values()).values()) < (1 + slack) * 1003 / shards + 2


def test_adding_shard_or_rows_reassigns_few_keys(spark):
    baseline = collect_shard_assignments(assign_shards(spark.range(20_000), "id", 8))
    with_extra_shard = collect_shard_assignments(
        assign_shards(spark.range(20_000).repartition(3), "id", 9)
    )
    with_extra_rows = collect_shard_assignments(
        assign_shards(spark.range(21_000), "id", 8)
    )
    assert sum(
        baseline[key] != with_extra_shard[key] for key in baseline
    ) < 1.5 / 9 * len(baseline)
    assert sum(baseline[key] != with_extra_rows[key] for key in baseline) < 0.02 * len(
        baseline
    )


def test_weighted_loads_are_balanced_within_one_row_weight(spark):
    df = spark.range(3000).withColumn(
        "bytes", expr("CASE id WHEN 0 THEN NULL ELSE id * id % 997 END")
    )
    loads = Counter()
    for key, shard in collect_shard_assignments(
        assign_shards(df, "id", 6, weight="bytes", virtual_nodes=4)
    ).items():
        loads[shard] += max(key * key % 997, 1)
    assert len(loads) == 6 and max(loads.values()) < loads.total() / 6 + 997


@pytest.mark.parametrize("size", [0, 2, 7])
def test_preserves_columns_and_assigns_unique_slots_to_edge_case_rows(docs, size):
    rows = [
        (1, "a"),
        (1, "a"),
        (None, None),
        (None, None),
        (2, ""),
        (3, "x" * 2_000_000),
        (4, "a"),
    ][:size]
    df = docs(rows).withColumns(
        {name: lit(-1) for name in ("row", "arc", "load", "Slot", "_block")}
    )
    assigned_df = assign_shards(df, "doc_id", 3, group="text")
    collect_shard_assignments(assigned_df)
    assert assigned_df.columns == [*df.drop("shard", "slot").columns, "shard", "slot"]
    assert Counter(assigned_df.drop("shard", "slot").collect()) == Counter(
        df.drop("shard", "slot").collect()
    )
    assert Counter(row.shard for row in assigned_df.collect()) == Counter(
        i % 3 for i in range(size)
    )


def test_write_shards_sorts_rows_by_slot(spark, tmp_path):
    write_shards(assign_shards(spark.range(90), "id", 3), f"{tmp_path}/out")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_document_shards_assigns_every_document(spark, corpus_dir, corpus):
    result_df = queries.document_shards(spark, corpus_dir)
    metadata = {tuple(row) for row in result_df.drop("shard", "slot").collect()}
    assert metadata == {
        (key, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for key, text in corpus
    }
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    hashed_rows = docs_df.select(
        "doc_id", row_hash(xxhash64("text")), row_hash("doc_id")
    ).collect()
    actual = collect_shard_assignments(result_df, "doc_id")
    assert actual == assign_shards_sequentially(
        {key: tuple(hashes) for key, *hashes in hashed_rows}, 8, 256
    )
    assert Counter(actual.values()) == Counter(i % 8 for i in range(len(corpus)))
