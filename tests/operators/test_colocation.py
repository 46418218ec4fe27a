"""Tests for joins against a table that is pre-partitioned by the join key."""

import pytest
from pyspark.sql.functions import spark_partition_id

from millwright.operators.colocation import Colocated
from tests.support import assert_same_rows


def test_join_shuffles_only_other_side_and_splits_hot_key(spark, settings, capsys):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.millwright.minBlockRows": 10,
        }
    )
    skewed_df = spark.range(4000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 500 END AS term", "id"
    )
    weights_df = spark.range(-5, 400).selectExpr(
        "nullif(id, -1) AS term", "id * 2 AS weight"
    )
    tables_before = spark.catalog.listTables()
    joined_df = Colocated.by(skewed_df, "term", "id").join(weights_df, "term")
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_same_rows(joined_df, skewed_df.join(weights_df, "term"))
    partition_sizes = (
        joined_df.filter("term = 0").groupBy(spark_partition_id()).count().collect()
    )
    assert max(size for _, size in partition_sizes) < 1200
    assert spark.catalog.listTables() == tables_before


def test_join_handles_empty_table_and_rejects_mismatched_key(spark):
    colocated = Colocated.by(
        spark.range(0).selectExpr("id AS term", "id"), "term", "id"
    )
    assert colocated.join(spark.range(3).toDF("term"), "term").isEmpty()
    with pytest.raises(ValueError, match="stored by term"):
        colocated.join(spark.range(3), "id")
