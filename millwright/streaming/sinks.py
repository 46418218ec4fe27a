"""Streaming sinks that write Parquet tables readable by plain Spark.

Appends use Spark's file sink, whose metadata log commits each micro-batch exactly once. Aggregates are upserted by key.
They hold the full current values, so replaying a micro-batch after a restart is idempotent. Each table must be written
by a single stream with a single checkpoint.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from millwright.sources.merging import BucketedTable
from millwright.sources.stored import read_or_empty


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Process all available data in micro-batches, then stop. The next call resumes from the checkpoint."""
    writer.option("checkpointLocation", checkpoint_path).trigger(
        availableNow=True
    ).start().awaitTermination()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, without a watermark. Use ``create_stream_session`` with ``state_on_disk=True``.

    Each task deduplicates its Arrow batches before the shuffle to reduce skew from hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates([key])


def append_stream_to_table(
    stream_df: DataFrame, path: str, checkpoint_path: str
) -> DataFrame:
    """Append all available rows of a stream to a Parquet table and return the table."""
    run_available_now(
        stream_df.writeStream.format("parquet").option("path", path), checkpoint_path
    )
    return read_or_empty(stream_df.sparkSession, path, stream_df.schema)


def upsert_stream_to_table(
    agg_df: DataFrame,
    table: BucketedTable,
    checkpoint_path: str,
    unique_keys: bool = False,
) -> DataFrame:
    """Run a streaming aggregation on all available data, upsert each micro-batch's updates, and return the table.

    Set ``unique_keys`` when the aggregation groups by the table's keys, to skip deduplicating each micro-batch.
    """
    writer = agg_df.writeStream.outputMode("update")
    run_available_now(
        writer.foreachBatch(
            lambda batch_df, _: table.merge(batch_df, unique_keys=unique_keys)
        ),
        checkpoint_path,
    )
    return table.read(agg_df.schema)
