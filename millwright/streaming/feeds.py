"""Parsing and filtering for a streaming feed of JSON messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    json_object_keys,
    lower,
)

from millwright.sources.formats import parse_json_documents

# Notices and truncated messages have fewer top-level keys than this.
MIN_MESSAGE_KEYS = 11


def extract_original_messages(
    df: DataFrame, json_col: str, keyword: str, language: str
) -> DataFrame:
    """Keep complete, non-repost messages in ``language`` containing ``keyword``; replace ``json_col`` with ``text``."""
    complete_df = df.filter(
        array_size(array_distinct(json_object_keys(json_col))) >= MIN_MESSAGE_KEYS
    )
    message = col("document")
    return (
        parse_json_documents(
            complete_df, json_col, "text string, lang string, retweeted boolean"
        )
        .filter(
            (message["lang"] == language)
            & ~message["retweeted"]
            & lower(message["text"]).contains(keyword.lower())
        )
        .withColumn("text", message["text"])
        .drop("document")
    )
