"""Extract collocations, such as names and idioms, and rank them using exact phrase counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    expr,
    isnull,
    struct,
    when,
)

from millwright.columns import ColumnLike, desc
from millwright.llm.phrase_counts import count_phrases
from millwright.operators.sorting import top_k_per_group
from millwright.runtime import checkpoint_to_parquet

_MILLION = 1_000_000


def _widen_count(name: str) -> Column:
    """Cast a count column to decimal so that multiplication cannot overflow."""
    return col(name).cast("decimal(20, 0)")


def score_cohesion(phrases: DataFrame) -> DataFrame:
    """Return each multi-word phrase with its ``score``: the minimum Dice coefficient over all splits, in millionths.

    ``first_count`` and ``rest_count`` are the prefix and suffix counts at that split; ties go to the earliest split.
    ``phrases`` has ``group``, ``words`` and ``count`` columns, and must include every phrase's prefixes and suffixes.
    """
    splits = phrases.filter("size(words) > 1").withColumn(
        "cut", expr("explode(sequence(1, size(words) - 1))")
    )
    stack_expr = "stack(2, true, slice(words, 1, cut), false, slice(words, cut + 1, size(words))) AS (is_first, part)"
    part_counts = phrases.selectExpr("group", "words AS part", "count AS part_count")
    sides = {"first_count": col("is_first"), "rest_count": ~col("is_first")}
    return (
        splits.selectExpr("*", stack_expr)
        .join(part_counts, ["group", "part"])
        .groupBy("group", "words", "count", "cut")
        .agg(
            *[
                F.max(when(condition, col("part_count"))).alias(name)
                for name, condition in sides.items()
            ]
        )
        .withColumn(
            "score",
            call_function(
                "div",
                2 * _MILLION * _widen_count("count"),
                sum(map(_widen_count, sides)),
            ),
        )
        .groupBy("group", "words", "count")
        .agg(F.min(struct("score", "cut", *sides)).alias("weakest"))
        .select(
            "group",
            "words",
            "count",
            "weakest.first_count",
            "weakest.rest_count",
            "weakest.score",
        )
    )


def drop_subsumed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that accounts for at least ``percent`` percent of their ``count``."""
    enclosing_counts = (
        phrases.filter("size(words) > 2")
        .withColumn("size", expr("explode(sequence(2, size(words) - 1))"))
        .withColumn("start", expr("explode(sequence(1, size(words) - size + 1))"))
        .groupBy("group", F.slice("words", col("start"), col("size")).alias("words"))
        .agg(F.max("count").alias("enclosing"))
    )
    not_subsumed = isnull("enclosing") | (
        100 * _widen_count("enclosing") < percent * _widen_count("count")
    )
    return (
        phrases.join(enclosing_counts, ["group", "words"], "left")
        .filter(not_subsumed)
        .drop("enclosing")
    )


def find_collocations(
    docs: DataFrame,
    text: ColumnLike = "text",
    group: ColumnLike = "lang",
    max_words: int = 4,
    min_count: int = 30,
    fragment_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` frequent phrases per ``group`` by ``score_cohesion``, excluding fragments of longer phrases.

    Each row has the 1-based ``rank``, the ``phrase``, its ``count``, its prefix and suffix counts, the group's
    ``total`` word count and the ``score``. Ties are broken by descending count, then by byte order. A null group maps
    to ``und``, null and empty texts contribute no words, texts are never truncated, and duplicate rows are each
    counted. Other columns are not read, and empty input returns no rows.
    """
    phrases, totals = count_phrases(docs, text, group, max_words, min_count)
    filtered = drop_subsumed_phrases(
        checkpoint_to_parquet(score_cohesion(phrases)), fragment_percent
    )
    candidates = checkpoint_to_parquet(
        filtered.withColumn("phrase", array_join("words", " ")).drop("words")
    )
    ranked = top_k_per_group(
        candidates, "group", [desc("score"), desc("count"), "phrase"], top, "rank"
    )
    output_cols = ["phrase", "count", "first_count", "rest_count", "total", "score"]
    return ranked.join(totals, "group").select(
        "group", col("rank").cast("long"), *output_cols
    )
