"""Test stream deduplication. All test data is synthetic."""

from millwright.streaming.sinks import deduplicate_stream
from millwright.streaming.sources import read_file_stream, create_stream_session
from tests.support import assert_same_rows


def test_deduplicate_stream_uses_one_state_lookup_per_distinct_key_including_null(
    spark, frame, tmp_path
):
    schema = "id long, value double"
    input_dir = f"{tmp_path}/arrivals"
    output_dir = f"{tmp_path}/kept"
    rows = [(1, 5.0), (1, 6.0), (None, 7.0), (None, 8.0), (2, None), (2, None)]
    frame(schema, rows).coalesce(1).write.parquet(input_dir)
    stream = deduplicate_stream(
        read_file_stream(
            create_stream_session(spark, state_on_disk=True), input_dir, schema
        ),
        "id",
    )
    query = stream.writeStream.trigger(availableNow=True).start(
        output_dir, checkpointLocation=f"{tmp_path}/checkpoint"
    )
    query.awaitTermination()
    assert_same_rows(spark.read.parquet(output_dir), [(1, 5.0), (None, 7.0), (2, None)])
    assert query.lastProgress.stateOperators[0].customMetrics["rocksdbGetCount"] == 3
