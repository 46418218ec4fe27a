"""Bernoulli naive Bayes on hashed tokens. Counts are additive, so streaming and batch training give the same model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    crc32,
    exp,
    explode,
    lit,
    log,
    log1p,
    transform,
    zeroifnull,
)

from millwright.columns import desc
from millwright.operators.aggregates import group_aggregate
from millwright.operators.cleaning import deduplicate
from millwright.operators.joins import join_cross

BUCKETS = 1 << 20
_CLASS_TOTAL_BUCKET = -1


def _buckets(tokens: Column, num_buckets: int) -> Column:
    """Explode a text into its distinct hash buckets, plus a sentinel bucket used to count the texts in each class."""
    hashed = transform(
        tokens, lambda token: (crc32(token.cast("binary")) % num_buckets).cast("int")
    )
    return explode(array_append(array_distinct(hashed), _CLASS_TOTAL_BUCKET)).alias(
        "bucket"
    )


def count_texts_by_bucket(
    stream_df: DataFrame, label_col: str, tokens: Column, num_buckets: int = BUCKETS
) -> DataFrame:
    """Keep a running count of ``texts`` per label and ``bucket``. State size is bounded by labels times buckets."""
    return group_aggregate(
        stream_df.select(label_col, _buckets(tokens, num_buckets)),
        [label_col, "bucket"],
        texts=count("*"),
    )


def fit_bernoulli_nb(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Compute ``bucket_texts``, ``class_texts`` and the Laplace-smoothed ``log_prob`` per label and observed bucket."""
    is_total = col("bucket") == _CLASS_TOTAL_BUCKET
    class_totals_df = counts_df.filter(is_total).select(
        label_col, col("texts").alias("class_texts")
    )
    label_buckets_df = join_cross(
        counts_df.filter(~is_total).select("bucket").distinct(), class_totals_df
    ).join(counts_df, [label_col, "bucket"], "left")
    bucket_texts = zeroifnull("texts")
    log_prob = log((bucket_texts + 1) / (col("class_texts") + 2)).alias("log_prob")
    return label_buckets_df.select(
        label_col, "bucket", bucket_texts.alias("bucket_texts"), "class_texts", log_prob
    )


def predict_bernoulli_nb(
    model_df: DataFrame,
    label_col: str,
    df: DataFrame,
    key: str,
    tokens: Column,
    num_buckets: int = BUCKETS,
) -> DataFrame:
    """Return the most likely label for each ``key`` as ``predicted``. Buckets unseen in training are ignored."""
    log_prob_absent = log1p(-exp("log_prob"))
    intercepts_df = group_aggregate(
        model_df,
        label_col,
        bucket=lit(_CLASS_TOTAL_BUCKET),
        evidence=log(F.max("class_texts")) + F.sum(log_prob_absent),
    )
    weights_df = model_df.select(
        label_col, "bucket", (col("log_prob") - log_prob_absent).alias("evidence")
    ).unionByName(intercepts_df)
    scores_df = group_aggregate(
        df.select(key, _buckets(tokens, num_buckets)).join(weights_df, "bucket"),
        [key, label_col],
        total=F.sum("evidence"),
    )
    return deduplicate(scores_df, key, [desc("total"), label_col]).select(
        key, col(label_col).alias("predicted")
    )
