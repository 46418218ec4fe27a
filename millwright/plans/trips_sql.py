"""DuckDB SQL equivalents of the bike-share jobs."""

from millwright.plans.inputs_sql import TRIPS

TRIP_HOURLY_PROFILE = f"""
SELECT usertype, isodow(starttime) > 5 AS weekend, hour(starttime)::INT AS start_hour, count(*) AS trip_qty,
       count(DISTINCT starttime::DATE) AS active_days, trip_qty / active_days AS mean_trips
FROM {TRIPS} GROUP BY 1, 2, 3
"""

ROUTE_FLOWS = f"""
WITH flows AS (
    SELECT from_station_id AS a, to_station_id AS b, count(*) AS qty, avg(tripduration / 60) AS mean_minutes
    FROM {TRIPS} WHERE to_station_id IS NOT NULL GROUP BY ALL
)
SELECT f.a AS from_station_id, f.b AS to_station_id, f.qty AS trip_qty, f.qty + coalesce(back.qty, 0) AS two_way_qty,
       f.mean_minutes
FROM flows f LEFT JOIN flows back ON back.a = f.b AND back.b = f.a AND back.a <> back.b
"""

HOLIDAY_RIDERSHIP = f"""
WITH rides AS (SELECT usertype, starttime::DATE AS trip_date, trip_id FROM {TRIPS}),
daily AS (
    SELECT usertype, trip_date, count(trip_id) AS trip_qty
    FROM (SELECT unnest(generate_series(min(trip_date), max(trip_date), INTERVAL 1 DAY))::DATE AS trip_date FROM rides)
    CROSS JOIN (SELECT DISTINCT usertype FROM rides) LEFT JOIN rides USING (usertype, trip_date) GROUP BY ALL
),
weighted AS (
    SELECT d.*, o.trip_qty AS other, exp(-pow((o.trip_date - d.trip_date + 0.5) / 3, 2) / 2) AS weight
    FROM daily d JOIN daily o ON o.usertype = d.usertype AND o.trip_date - d.trip_date BETWEEN -7 AND 6
),
holidays AS (
    SELECT d + CASE isodow(d) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS observed, CASE
        WHEN (month(d), day(d)) = (1, 1) THEN 'New Year''s Day'
        WHEN (month(d), day(d)) = (7, 4) THEN 'Independence Day'
        WHEN (month(d), day(d)) = (11, 11) THEN 'Veterans Day'
        WHEN (month(d), day(d)) = (12, 25) THEN 'Christmas Day'
        WHEN (month(d), isodow(d), ceil(day(d) / 7)) = (1, 1, 3) THEN 'Martin Luther King Jr. Day'
        WHEN (month(d), isodow(d), ceil(day(d) / 7)) = (2, 1, 3) THEN 'Presidents'' Day'
        WHEN (month(d), isodow(d), month(d + 7)) = (5, 1, 6) THEN 'Memorial Day'
        WHEN (month(d), isodow(d), ceil(day(d) / 7)) = (9, 1, 1) THEN 'Labor Day'
        WHEN (month(d), isodow(d), ceil(day(d) / 7)) = (10, 1, 2) THEN 'Columbus Day'
        WHEN (month(d), isodow(d), ceil(day(d) / 7)) = (11, 4, 4) THEN 'Thanksgiving Day' END AS holiday_name
    FROM (SELECT DISTINCT trip_date + unnest(range(-4, 5))::INT AS d FROM daily) WHERE holiday_name IS NOT NULL
)
SELECT usertype, trip_date, trip_qty, CASE WHEN count(*) >= 7 THEN sum(other * weight) / sum(weight) END AS smoothed,
       (trip_date - observed)::INT AS holiday_offset, holiday_name
FROM weighted LEFT JOIN holidays ON trip_date - observed BETWEEN -2 AND 1 GROUP BY ALL
"""

TRIP_DURATION_HISTOGRAM = f"""
WITH timed AS (
    SELECT tripduration AS x, year(starttime) - birthyear AS age, min(tripduration) OVER () AS low,
           max(tripduration) OVER () - min(tripduration) OVER () AS span, floor(sqrt(count(*) OVER ())) AS k
    FROM {TRIPS} WHERE tripduration IS NOT NULL
),
binned AS (
    SELECT *, least(coalesce(floor((x - low) * k / nullif(span, 0)), 0), k - 1)::INT AS bin,
           CASE WHEN age BETWEEN 1 AND 25 THEN '1-25' WHEN age BETWEEN 26 AND 40 THEN '26-40'
                WHEN age BETWEEN 41 AND 60 THEN '41-60' WHEN age BETWEEN 61 AND 120 THEN '61-120'
                    ELSE 'unknown' END AS age_band
    FROM timed
)
SELECT age_band, bin, low + bin * span / k AS bin_low, low + (bin + 1) * span / k AS bin_high, count(*) AS trip_qty,
       count(*) / sum(count(*)) OVER (PARTITION BY age_band) AS share
FROM binned GROUP BY 1, 2, 3, 4
"""

DURATION_DENSITY = f"""
WITH timed AS (SELECT usertype, tripduration / 60 AS x FROM {TRIPS} WHERE tripduration IS NOT NULL),
widths AS (SELECT usertype, stddev_samp(x) * pow(count(*), -0.2) AS h FROM timed GROUP BY ALL HAVING min(x) < max(x)),
curves AS (
    SELECT usertype, g, h, avg(exp(-pow((g - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM timed JOIN widths USING (usertype) CROSS JOIN range(121) grid(g) GROUP BY ALL
)
SELECT usertype, g::INT AS grid_minute, h AS bandwidth, if(height < 1e-12, 0, height) AS density FROM curves
"""

BIKE_FIRST_LAST_TRIPS = f"""
SELECT trip_id, bikeid, starttime, from_station_id, to_station_id FROM {TRIPS} WHERE bikeid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY bikeid ORDER BY starttime, trip_id) IN (1, count(*) OVER (PARTITION BY bikeid))
"""

STATION_LAPLACIAN = f"""
WITH links AS (
    SELECT unnest([from_station_id, to_station_id]) AS a, unnest([to_station_id, from_station_id]) AS b
    FROM {TRIPS} WHERE from_station_id <> to_station_id
)
SELECT a AS station_a, b AS station_b, -count(*) AS entry FROM links GROUP BY a, b
UNION ALL SELECT a, a, count(*) FROM links GROUP BY a
"""
