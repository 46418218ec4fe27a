"""Lexicon-based sentiment scoring and named entity extraction."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    collect_list,
    get,
    inline,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from millwright.columns import ColumnLike
from millwright.functions.nested import bind
from millwright.operators.aggregates import group_aggregate
from millwright.runtime import create_local_df


def lexicon_sentiment(
    df: DataFrame,
    key: str,
    tokens: ColumnLike,
    lexicon: Mapping[str, float] | DataFrame,
) -> DataFrame:
    """Return the total ``sentiment_score``, its polarity as ``category`` and matched word ``offsets`` per ``key``.

    ``lexicon`` is a dictionary, or a DataFrame of any size with one (word, score) row per word.
    """
    if isinstance(lexicon, Mapping):
        dtype = (
            "int"
            if all(isinstance(score, int) for score in lexicon.values())
            else "double"
        )
        lexicon = create_local_df(
            df.sparkSession, lexicon.items(), f"word string, score {dtype}"
        )
    words_df = df.select(key, posexplode_outer(tokens).alias("_offset", "_word"))
    scored_df = words_df.join(lexicon.toDF("_word", "_score"), "_word", "left")
    total_score = zeroifnull(F.sum("_score")).cast(lexicon.dtypes[1][1])
    return group_aggregate(
        # Drop unmatched words, but always keep the first token so that every document produces a row.
        scored_df.filter(col("_score").isNotNull() | (zeroifnull("_offset") == 0)),
        key,
        sentiment_score=total_score,
        category=when(total_score > 0, "positive")
        .when(total_score < 0, "negative")
        .otherwise("neutral"),
        offsets=sort_array(
            collect_list(when(col("_score").isNotNull(), col("_offset")))
        ),
    )


def entity_spans(df: DataFrame, tagged_tokens: ColumnLike) -> DataFrame:
    """Return one row per span of consecutive tagged tokens, with its ``entity_name`` and last tag as ``entity_type``.

    ``tagged_tokens`` is an array of ``(token, tag)`` structs, where a null tag marks a token outside any entity.
    """

    def extract_spans(tokens: Column) -> Column:
        def find_boundaries(direction: int) -> Column:
            def get_boundary_index(token: Column, i: Column) -> Column:
                return when(
                    token["tag"].isNotNull()
                    & get(tokens, i + direction)["tag"].isNull(),
                    i,
                )

            return array_compact(transform(tokens, get_boundary_index))

        def build_span(start: Column, end: Column) -> Column:
            name = array_join(F.slice(tokens, start + 1, end - start + 1)["token"], " ")
            return struct(
                name.alias("entity_name"), tokens[end]["tag"].alias("entity_type")
            )

        return zip_with(find_boundaries(-1), find_boundaries(1), build_span)

    return df.select("*", inline(bind(tagged_tokens, extract_spans)))
