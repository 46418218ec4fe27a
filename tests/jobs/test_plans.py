"""Test the physical plan properties that the library relies on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from millwright.operators.joins import join_anti, join_cross, join_semi
from millwright.operators.quality import refers_to
from millwright.operators.selection import slice_time
from millwright.operators.similarity.neighbors import nearest_neighbors
from millwright.operators.similarity.ratings import cosine_neighbors
from millwright.operators.sorting import top_k, top_k_per_group
from millwright.operators.text.weights import tfidf
from millwright.operators.windows import group_transform
from millwright.plans import landing, texts
from millwright.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    """Return a function that captures a DataFrame's physical plan as text (the executed plan once collected)."""

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "job",
    [
        landing.flatten_build_records,
        landing.case_counts_daily,
        texts.review_top_bigrams,
    ],
)
def test_parsing_uses_no_python_udfs(spark, data_dir, plan, job):
    assert not re.search("Python|Pandas|Arrow", plan(job(spark, data_dir)))


@pytest.mark.parametrize("job", [texts.html_table_cells, texts.page_headlines])
def test_html_parsing_uses_python_udf_only_to_decode_entities(
    spark, data_dir, plan, job
):
    assert set(re.findall(r"\w+Python \[\w+", plan(job(spark, data_dir)))) == {
        "ArrowEvalPython [decode"
    }


def test_parent_keys_are_deduplicated_before_shuffle(spark, plan):
    violations_df = refers_to(
        "id", spark.range(9).selectExpr("id % 2 AS parent"), "parent"
    ).offenders(spark.range(3))
    assert re.search(
        r"HashAggregate\(keys=\[id#\w+\], functions=\[\]", plan(violations_df)
    )


def test_top_k_prunes_before_shuffle(spark, plan):
    df = spark.range(100).withColumn("g", col("id") % 3)
    assert re.search(
        "WindowGroupLimit .* Partial", plan(top_k_per_group(df, "g", "id", 2))
    )
    assert "TakeOrderedAndProject" in plan(top_k(df, "g", 2))


def test_skewed_user_pairs_are_generated_aggregated_and_pruned_in_one_stage(
    spark, plan
):
    ratings_df = spark.range(600).selectExpr(
        "IF(id < 300, 0, id DIV 2) AS user", "id % 300 AS item", "3D AS rating"
    )
    physical_plan = plan(cosine_neighbors(ratings_df, "item", "user", "rating", 2))
    stage_plan = re.search(
        r"WindowGroupLimit [^\n]* Partial(.*?)Exchange", physical_plan, re.DOTALL
    )[1]
    assert "HashAggregate" in stage_plan and stage_plan.count("Generate explode") == 2


def test_nearest_neighbors_shuffles_packed_matrices(spark, plan):
    df = spark.range(2_000).selectExpr("id", "array(sin(id), cos(3 * id)) AS v")
    physical_plan = plan(nearest_neighbors(df, df, "id", "v", 2), "formatted")
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput (.*)", physical_plan))
    assert "matrix#" in shuffle_inputs and "vector#" not in shuffle_inputs


def test_tfidf_shuffles_by_document_once_for_large_vocabulary(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(9).selectExpr(
        "id", "array('brake', string(id), 'brake') AS terms"
    )
    assert plan(tfidf(df, "id", "terms")).count("Exchange hashpartitioning(id#") == 1


def test_global_aggregate_and_cross_join_avoid_join_and_window_operators(spark, plan):
    df = group_transform(
        join_cross(spark.range(9), spark.range(3).toDF("g")), (), total=F.sum("id")
    )
    assert not re.search("Join|Cartesian|Window", plan(df))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: group_transform(df, "g", total=F.sum("id")),
        lambda df: join_semi(df, df, "g"),
        lambda df: join_anti(df, df.where("g > 0"), "g"),
    ],
)
def test_skew_join_splits_hot_key_when_broadcast_is_unavailable(spark, plan, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    result = operator(
        session.range(30_000, numPartitions=8).withColumn(
            "g", expr("IF(id % 3 = 0, id, 0)")
        )
    )
    result.collect()
    assert "skew=true" in plan(result)
