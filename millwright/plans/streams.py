"""Streaming jobs on meter readings, a message feed and reviews.

Each job processes the Parquet files available in the ``source`` directory, updates its output tables and stops. Rerun
it with the same ``output`` to resume. Without a ``source``, it replays the warehouse table in several micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when, xxhash64

from millwright.columns import Names
from millwright.functions.conditional import present
from millwright.functions.text import remove_stopwords, tokenize
from millwright.ml.splits import random_split
from millwright.operators.aggregates import group_aggregate
from millwright.operators.text.counts import word_count
from millwright.runtime import get_tuning_setting
from millwright.sources.merging import BucketedTable, KeyBuckets
from millwright.sources.stored import JobOutput
from millwright.sources.tables import SCHEMAS, read_parquet, table_path
from millwright.streaming import feeds, readings, training
from millwright.streaming.gradient import OnlineLogisticRegression
from millwright.streaming.sinks import (
    deduplicate_stream,
    append_stream_to_table,
    upsert_stream_to_table,
)
from millwright.streaming.sources import (
    read_file_stream,
    replay_as_stream,
    create_stream_session,
)

# Maps each input table to its file schema and arrival-order column.
INPUTS = {
    "plant_readings": (SCHEMAS["plant_readings"], "received_ts"),
    "feed_lines": (SCHEMAS["feed_lines"], "line_id"),
    "reviews": (
        "review_id long, review_time timestamp_ntz, score double, text string",
        "review_time",
    ),
}

# Noise tokens from reposts and URLs, plus the most common function words.
FEED_STOP_WORDS = (
    "rt t co https amp a and at for i in is it my on the this with".split()
)


def _read_input_stream(
    job_output: JobOutput,
    data_dir: str,
    table: str,
    source: str | None,
    state_on_disk: bool = False,
) -> DataFrame:
    schema, arrival_col = INPUTS[table]
    session = create_stream_session(job_output.spark, state_on_disk)
    if source:
        return read_file_stream(session, source, schema)
    return replay_as_stream(
        session,
        table_path(data_dir, table),
        schema,
        arrival_col,
        job_output.path("replayed_input"),
    )


def _upsert_stream_aggregates(
    job_output: JobOutput,
    name: str,
    aggregates: DataFrame,
    keys: Names,
    buckets: KeyBuckets,
) -> DataFrame:
    """Upsert ``aggregates``, which must be grouped by ``keys``, into a bucketed table and return the table."""
    table = BucketedTable(job_output.spark, job_output.path(name), keys, buckets)
    return upsert_stream_to_table(
        aggregates, table, job_output.path("checkpoint"), unique_keys=True
    )


def _read_deduplicated_readings(
    job_output: JobOutput, data_dir: str, source: str | None
) -> DataFrame:
    return deduplicate_stream(
        _read_input_stream(
            job_output, data_dir, "plant_readings", source, state_on_disk=True
        ),
        "reading_id",
    )


def stream_readings_ingest(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append each reading to ``readings`` exactly once, regardless of late or duplicate delivery."""
    job_output = JobOutput(spark, output)
    return append_stream_to_table(
        _read_deduplicated_readings(job_output, data_dir, source),
        job_output.path("readings"),
        job_output.path("checkpoint"),
    )


def stream_running_stats(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert each meter's minimum, maximum and latest value into ``meter_stats``, for a live chart."""
    job_output = JobOutput(spark, output)
    stream = _read_input_stream(job_output, data_dir, "plant_readings", source)
    stats = readings.running_stats(stream, "meter_id", "ts", "reading_id", "value")
    return _upsert_stream_aggregates(
        job_output,
        "meter_stats",
        stats,
        "meter_id",
        KeyBuckets("meter_id", width=1 << 20, count=256),
    )


def stream_reading_windows(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    lateness: str = "24 hours",
    output: str | None = None,
) -> DataFrame:
    """Aggregate each plant's power use over six-hour windows sliding every three hours, and upsert into ``windows``.

    Late readings are excluded from the result and counted in ``late_readings``. Windows are never finalized, so file
    arrival time and order do not matter. Each micro-batch rewrites only the affected weekly buckets.
    """
    group_cols = ["plant_location", "late"]
    agg_exprs = {
        "readings": count("value"),
        "total": F.sum("value"),
        "peak": F.max("value"),
        "arrivals": count("*"),
    }
    job_output = JobOutput(spark, output)
    is_late = readings.is_late("ts", "received_ts", lateness)
    flagged_readings = _read_deduplicated_readings(
        job_output, data_dir, source
    ).withColumn("late", is_late)
    windows = readings.aggregate_sliding_windows(
        flagged_readings, group_cols, "ts", "6 hours", "3 hours", **agg_exprs
    )
    weekly_buckets = KeyBuckets(unix_date(col("window_start").cast("date")), width=7)
    stored_windows = _upsert_stream_aggregates(
        job_output, "windows", windows, [*group_cols, "window_start"], weekly_buckets
    )
    windows_per_reading = 2
    late_qty = (F.sum("arrivals") / windows_per_reading).cast("long")
    job_output.publish(
        "late_readings",
        group_aggregate(
            stored_windows.filter("late"), "plant_location", late_qty=late_qty
        ),
    )
    return stored_windows.filter("NOT late AND readings > 0").drop("late", "arrivals")


def _read_original_texts(
    job_output: JobOutput,
    data_dir: str,
    source: str | None,
    keyword: str,
    language: str,
) -> DataFrame:
    lines = _read_input_stream(
        job_output, data_dir, "feed_lines", source, state_on_disk=True
    )
    return deduplicate_stream(
        feeds.extract_original_messages(lines, "line", keyword, language).select(
            "text", "line_id"
        ),
        "text",
    )


def stream_feed_originals(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    keyword: str = "quorvane",
    language: str = "en",
    output: str | None = None,
) -> DataFrame:
    """Append complete, original messages about a brand to ``texts``, deduplicated by text, and return the table."""
    job_output = JobOutput(spark, output)
    texts = _read_original_texts(job_output, data_dir, source, keyword, language)
    return append_stream_to_table(
        texts, job_output.path("texts"), job_output.path("checkpoint")
    )


def stream_feed_term_counts(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    keyword: str = "quorvane",
    language: str = "en",
    output: str | None = None,
) -> DataFrame:
    """Count the terms in original messages about a brand, and upsert the running totals into ``term_counts``."""
    job_output = JobOutput(spark, output)
    texts = _read_original_texts(job_output, data_dir, source, keyword, language)
    words = remove_stopwords(tokenize("text"), FEED_STOP_WORDS)
    buckets = KeyBuckets(
        xxhash64("term"), count=get_tuning_setting(spark, "termBuckets", 4)
    )
    return _upsert_stream_aggregates(
        job_output, "term_counts", word_count(texts, words), "term", buckets
    )


def stream_sentiment_training(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Incrementally train a naive Bayes sentiment model on hashed tokens, storing its counts in ``model_counts``."""
    job_output = JobOutput(spark, output)
    rated_reviews = _read_input_stream(job_output, data_dir, "reviews", source).filter(
        present("score")
    )
    labelled = rated_reviews.withColumn(
        "sentiment", when(col("score") > 3, "positive").otherwise("negative")
    )
    counts = training.count_texts_by_bucket(labelled, "sentiment", tokenize("text"))
    stored_counts = _upsert_stream_aggregates(
        job_output,
        "model_counts",
        counts,
        ["sentiment", "bucket"],
        KeyBuckets("bucket", 1 << 19),
    )
    model = training.fit_bernoulli_nb(stored_counts, "sentiment")
    return model.withColumnsRenamed(
        {"bucket_texts": "bucket_reviews", "class_texts": "class_reviews"}
    )


def stream_sentiment_sgd(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Train an online logistic regression sentiment model, and score all rated reviews with its latest ``weights``.

    Scores above 3 get ``label`` 1. The 20% of reviews whose ``split`` is ``test`` are held out from training.
    """

    def add_label_and_split(reviews: DataFrame) -> DataFrame:
        training_cols = {
            "label": (col("score") > 3).cast("int"),
            "split": random_split("review_id", 0.2),
        }
        return reviews.filter(present("score")).withColumns(training_cols)

    job_output = JobOutput(spark, output)
    terms = tokenize("text", "term")
    model = OnlineLogisticRegression(spark, job_output.path("weights"))
    train_stream = add_label_and_split(
        _read_input_stream(job_output, data_dir, "reviews", source)
    ).filter("split = 'train'")
    model.follow(
        train_stream, "review_id", terms, "label", job_output.path("checkpoint")
    )
    reviews = add_label_and_split(
        read_parquet(
            spark,
            source or table_path(data_dir, "reviews"),
            schema=INPUTS["reviews"][0],
        )
    )
    scored = reviews.select(
        "review_id", "label", "split", model.probability(terms).alias("probability")
    )
    return scored.withColumn("predicted", (col("probability") > 0.5).cast("int"))
