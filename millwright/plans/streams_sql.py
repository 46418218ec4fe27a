"""DuckDB SQL equivalents of the streaming jobs' final results, once all input has been processed."""

from millwright.plans.inputs_sql import READINGS, WORDS
from millwright.plans.streams import FEED_STOP_WORDS

STREAM_READINGS_INGEST = "SELECT DISTINCT * FROM plant_readings"

STREAM_RUNNING_STATS = """
SELECT meter_id, min(value) AS min_value, max(value) AS max_value, max(ts) AS latest_ts,
       last(value ORDER BY ts, reading_id) AS latest_value
FROM plant_readings WHERE value IS NOT NULL GROUP BY meter_id
"""

STREAM_READING_WINDOWS = f"""
SELECT plant_location, time_bucket(INTERVAL 3 HOUR, ts) - to_hours(back) AS window_start, count(*) AS readings,
       fsum(value) AS total, max(value) AS peak
FROM {READINGS}, (VALUES (0), (3)) shifts(back)
WHERE value IS NOT NULL AND received_ts <= ts + INTERVAL 24 HOUR GROUP BY ALL
"""

STREAM_FEED_ORIGINALS = """
SELECT message ->> 'text' AS text, min(line_id) AS line_id
FROM (SELECT line_id, try_cast(line AS JSON) AS message FROM feed_lines)
WHERE len(json_keys(message)) > 10 AND (message ->> 'lang') = 'en'
    AND json_extract(message, '$.retweeted')::VARCHAR = 'false'
  AND contains(lower(message ->> 'text'), 'quorvane')
GROUP BY 1
"""

STREAM_FEED_TERM_COUNTS = f"""
SELECT term, count(*) AS occurrences FROM (SELECT unnest({WORDS}) AS term FROM ({STREAM_FEED_ORIGINALS}))
WHERE term NOT IN {tuple(FEED_STOP_WORDS)} GROUP BY term
"""
