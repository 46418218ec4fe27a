"""Word, n-gram and co-occurrence counts. ``tokens`` is an array column, usually from ``functions.text``."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    when,
    zeroifnull,
)

from millwright.columns import ColumnLike, Names, as_list, desc
from millwright.functions.text import ngrams, token_counts
from millwright.operators.aggregates import group_aggregate
from millwright.operators.sorting import top_k_per_group
from millwright.runtime import checkpoint_to_parquet, get_tuning_setting, task_count


def _text_size_metrics(text: str) -> dict[str, Column]:
    unterminated_line = ((col(text) != "") & ~col(text).endswith("\n")).cast("int")
    return {
        "characters": length(text),
        "words": regexp_count(text, lit(r"\S+")),
        "lines": octet_length(text)
        - octet_length(replace(text, lit("\n")))
        + unterminated_line,
    }


def corpus_stats(df: DataFrame, text: str, by: Names = ()) -> DataFrame:
    """Count the total ``characters``, whitespace-delimited ``words`` and ``lines``."""
    return group_aggregate(
        df,
        by,
        **{
            name: zeroifnull(F.sum(metric))
            for name, metric in _text_size_metrics(text).items()
        },
    )


def word_count_with_stats(
    df: DataFrame, text: str, tokens: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute ``word_count`` and ``corpus_stats`` in one pass by aggregating the size metrics as three extra terms."""
    metrics = _text_size_metrics(text)
    terms = concat(lit(list(metrics)), coalesce(tokens, array()))
    terms_df = df.select(array(*metrics.values()).alias("sizes"), terms.alias("terms"))
    counts = checkpoint_to_parquet(
        terms_df.select("sizes", posexplode_outer("terms").alias("at", "term"))
        .groupBy((col("at") < len(metrics)).alias("is_size"), "term")
        .agg(
            F.sum(
                when(col("at") < len(metrics), get("sizes", "at")).otherwise(1)
            ).alias("occurrences")
        )
    )
    totals = {
        name: zeroifnull(F.sum(when(col("term") == name, col("occurrences"))))
        for name in metrics
    }
    return counts.filter("NOT is_size").drop("is_size"), group_aggregate(
        counts.filter("is_size"), (), **totals
    )


def word_count(
    df: DataFrame, tokens: ColumnLike, by: Names = (), k: int | None = None
) -> DataFrame:
    """Count the ``occurrences`` of each ``term``, optionally keeping the top ``k`` per group with their ``position``."""
    terms_df = df.select(*as_list(by), explode(tokens).alias("term"))
    counts = group_aggregate(terms_df, terms_df.columns, occurrences=count("*"))
    return (
        counts
        if k is None
        else top_k_per_group(counts, by, [desc("occurrences"), "term"], k)
    )


def ngram_count(
    df: DataFrame,
    tokens: ColumnLike,
    n: int,
    by: Names = (),
    k: int | None = None,
    per_document: bool = False,
) -> DataFrame:
    """Apply ``word_count`` to n-grams. With ``per_document``, count each n-gram at most once per document."""
    return word_count(
        df,
        array_distinct(ngrams(tokens, n)) if per_document else ngrams(tokens, n),
        by,
        k,
    )


def term_offsets(df: DataFrame, tokens: ColumnLike, terms: Iterable[str]) -> DataFrame:
    """Return one row per occurrence of a selected ``term`` with its 0-based ``offset``, for a dispersion plot."""
    return df.select("*", posexplode(tokens).alias("offset", "term")).filter(
        col("term").isin(list(terms))
    )


def cooccurrence(df: DataFrame, tokens: Column) -> DataFrame:
    """Compute the upper triangle of the co-occurrence matrix X^T X, where X is the document-term count matrix.

    ``weight`` is the entry for ``term_a`` and ``term_b``; ``share_a`` and ``share_b`` divide it by their diagonal
    entries. Documents with the same bag of words are expanded into pairs only once. Each bag is split into tiles that
    are distributed across tasks, so very long documents are parallelized too, and products are aggregated map-side.
    """
    tile_size = get_tuning_setting(df.sparkSession, "pairTileSize", 256)
    a, b = col("a"), col("b")
    tiles = (
        df.groupBy(token_counts(tokens).alias("bag"))
        .count()
        .withColumn(
            "start",
            explode(sequence(lit(1), greatest(size("bag"), lit(1)), lit(tile_size))),
        )
        .select("count", F.slice("bag", col("start"), size("bag")).alias("rest"))
        .repartition(task_count(df.sparkSession), "rest")
    )
    matrix = checkpoint_to_parquet(
        tiles.select("*", posexplode(F.slice("rest", 1, tile_size)).alias("i", "a"))
        .select("*", posexplode("rest").alias("j", "b"))
        .filter("i <= j")
        .groupBy(a["term"].alias("term_a"), b["term"].alias("term_b"))
        .agg(F.sum(col("count") * a["term_count"] * b["term_count"]).alias("weight"))
    )
    diagonal = checkpoint_to_parquet(
        matrix.filter("term_a = term_b").select("term_a", "weight")
    )
    pairs = matrix.filter("term_a <> term_b")
    for side in "ab":
        pairs = pairs.join(diagonal.toDF(f"term_{side}", "own"), f"term_{side}")
        pairs = pairs.withColumn(f"share_{side}", col("weight") / col("own")).drop(
            "own"
        )
    return pairs.select("term_a", "term_b", "weight", "share_a", "share_b")


def anagram_groups(df: DataFrame, tokens: ColumnLike) -> DataFrame:
    """Find groups of two or more distinct ``words`` with the same ``letters``, with the group size as ``word_qty``."""
    return (
        df.select(explode(tokens).alias("word"))
        .distinct()
        .groupBy(array_join(sort_array(split("word", "")), "").alias("letters"))
        .agg(
            count("*").cast("int").alias("word_qty"),
            sort_array(collect_list("word")).alias("words"),
        )
        .filter("word_qty > 1")
    )
