"""DuckDB SQL equivalents of the time series jobs for readings and events."""

from millwright.plans.inputs_sql import READINGS

_METER_ORDER = "PARTITION BY meter_id ORDER BY ts, reading_id"

READINGS_RESAMPLE = f"""
WITH slots AS (
    SELECT plant_location, unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS slot
    FROM plant_readings GROUP BY plant_location
),
labelled AS (
    SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain,
           unnest([slot, slot::DATE, slot::DATE + (7 - isodow(slot))::INT, last_day(slot)]) AS period
    FROM slots
)
SELECT plant_location, grain, period, count(value) AS readings, coalesce(fsum(value), 0) AS total,
       first(value ORDER BY ts, reading_id) AS first_reading,
       first(value ORDER BY ts DESC NULLS LAST, reading_id DESC) AS last_reading
FROM labelled
LEFT JOIN (SELECT *, date_trunc('hour', ts) AS slot FROM {READINGS}
    WHERE value IS NOT NULL) USING (plant_location, slot)
GROUP BY ALL
"""

READINGS_GAP_FILL = f"""
WITH numbered AS (SELECT *, row_number() OVER ({_METER_ORDER}) AS i, lag(value) OVER ({_METER_ORDER}) AS previous
    FROM {READINGS}),
known AS (SELECT meter_id, i, value FROM numbered WHERE value IS NOT NULL)
SELECT reading_id, r.meter_id, r.value, coalesce(r.value, previous) AS "forward", b.value AS "backward",
       coalesce(a.value + (b.value - a.value) * (r.i - a.i) / nullif(b.i - a.i, 0), a.value) AS interpolated
FROM numbered r
ASOF LEFT JOIN known a ON a.meter_id = r.meter_id AND a.i <= r.i
ASOF LEFT JOIN known b ON b.meter_id = r.meter_id AND b.i >= r.i
"""

READINGS_ASOF_GRID = """
WITH known AS (SELECT meter_id, ts, arg_max(value, reading_id) AS latest FROM plant_readings
    WHERE value IS NOT NULL GROUP BY ALL),
ticks AS (
    SELECT meter_id, unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts), INTERVAL 6 HOUR)) AS tick
    FROM known GROUP BY meter_id
)
SELECT ticks.meter_id, tick, latest AS value, ts AS reading_ts, ts = tick AS on_tick
FROM ticks ASOF JOIN known ON known.meter_id = ticks.meter_id AND ts <= tick
"""

READINGS_ROLLING = f"""
WITH numbered AS (
    SELECT *, row_number() OVER w AS i, lag(value) OVER w AS prev_value, max(value) OVER w AS running_max,
           avg(value) OVER (w ROWS 4 PRECEDING) AS recent_mean, max(value) OVER (w ROWS 4 PRECEDING) AS recent_max
    FROM {READINGS} WHERE value IS NOT NULL WINDOW w AS ({_METER_ORDER})
)
SELECT r.reading_id, r.meter_id, r.prev_value, r.value - r.prev_value AS change,
       if(r.i >= 5, r.recent_mean, NULL) AS mean_5, if(r.i >= 5, r.recent_max, NULL) AS max_5,
       count(*) AS count_5d, favg(o.value) AS mean_5d, r.running_max
FROM numbered r JOIN numbered o ON o.meter_id = r.meter_id AND o.i <= r.i AND o.ts > r.ts - INTERVAL 5 DAY GROUP BY ALL
"""

CONTROL_CHART = f"""
WITH steps AS (SELECT *, abs(value - lag(value) OVER ({_METER_ORDER})) AS step FROM {READINGS} WHERE value IS NOT NULL),
limits AS (SELECT meter_id, favg(value) AS center, 3 * favg(step) / 1.128 AS reach FROM steps GROUP BY ALL)
SELECT reading_id, meter_id, ts, value, center, center - reach AS lcl, center + reach AS ucl
FROM steps JOIN limits USING (meter_id) WHERE reach > 0 AND abs(value - center) > reach
"""

EVENT_LOCAL_CALENDAR = """
WITH zoned AS (SELECT *, timezone('America/New_York', timezone('UTC', ts)) AS local_ts FROM events WHERE ts IS NOT NULL)
SELECT event_id, local_ts, (isodow(local_ts) - 1)::INT AS weekday, weekofyear(local_ts)::INT AS iso_week,
       year(local_ts) || 'Q' || quarter(local_ts) AS quarter_label, local_ts::DATE = last_day(local_ts) AS is_month_end,
       make_timestamp(round_even(epoch_us(local_ts) / 3600000000, 0)::BIGINT * 3600000000) AS nearest_hour,
       (epoch_us(e.ts) - epoch_us(p.ts)) // 1000000 AS gap_seconds
FROM zoned e ASOF LEFT JOIN (SELECT DISTINCT user_id, ts FROM zoned) p ON p.user_id = e.user_id AND p.ts < e.ts
"""

PLANT_WEEK_SHEET = f"""
WITH days AS (
    SELECT plant_location, ts::DATE + (7 - isodow(ts))::INT AS week_end, lower(strftime(ts, '%a')) AS day,
           isodow(ts) AS day_no, fsum(value) AS power, count(*)::DOUBLE AS readings
    FROM {READINGS} WHERE value IS NOT NULL AND ts >= '2023-01-01' AND ts < '2023-05-01' GROUP BY ALL
),
cells AS (
    SELECT *, max(v) OVER (PARTITION BY plant_location, week_end, measure) AS top
    FROM (SELECT *, unnest(['power', 'readings']) AS measure, unnest([power, readings]) AS v FROM days)
)
SELECT plant_location, week_end, measure,
       {", ".join(f"max(v) FILTER (day = '{day}') AS {day}" for day in "mon tue wed thu fri sat sun".split())},
       sum(v) AS week_total, avg(v) AS day_mean,
       sum(if(day_no > 5, v, 0)) / nullif(week_total, 0) AS weekend_share,
       arg_min(day, day_no) FILTER (v >= top - 1e-6) AS top_day,
       row_number() OVER (ORDER BY week_end, plant_location, measure) AS position
FROM cells GROUP BY plant_location, week_end, measure
"""
