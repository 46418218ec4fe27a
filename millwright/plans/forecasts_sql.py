"""DuckDB equivalents of the time series diagnostics that can be expressed in SQL."""

from millwright.plans.inputs_sql import DAILY_METER_SERIES

SEASONAL_DECOMPOSE = f"""
WITH trended AS (
    SELECT *, CASE WHEN t BETWEEN 4 AND n - 3
                   THEN avg(y) OVER (PARTITION BY meter_id ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END
                       AS trend
    FROM {DAILY_METER_SERIES} WHERE n >= 14
),
pattern AS (
    SELECT meter_id, t % 7 AS phase, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY meter_id) AS seasonal
    FROM trended GROUP BY 1, 2
)
SELECT d.meter_id, reading_date, y AS observed, trend, seasonal, y - trend - seasonal AS residual
FROM trended d JOIN pattern p ON p.meter_id = d.meter_id AND phase = t % 7
"""

# Fit using the polynomial basis 1, u, v, which is orthogonal over t = 1..n.
POLYNOMIAL_TREND = f"""
WITH basis AS (SELECT *, t - (n + 1) / 2 AS u, u * u - (n * n - 1) / 12 AS v FROM {DAILY_METER_SERIES} WHERE n >= 4),
fits AS (
    SELECT meter_id, n, (n + 1) / 2 AS middle, avg(y) AS a, regr_slope(y, u) AS b, regr_slope(y, v) AS c2,
           CASE WHEN min(y) < max(y) THEN regr_r2(y, u) + regr_r2(y, v) END AS r2
    FROM basis GROUP BY 1, 2
)
SELECT meter_id, n::INT AS days, a - b * middle + c2 * (middle * middle - (n * n - 1) / 12) AS c0,
       b - 2 * c2 * middle AS c1, c2, r2, c0 + c1 * (n + 7) + c2 * (n + 7) * (n + 7) AS week_ahead
FROM fits
"""

METER_DAILY_CHANGES = f"""
WITH changes AS (
    SELECT meter_id, reading_date, y AS observed, y - lag(y, 7) OVER (PARTITION BY meter_id ORDER BY t) AS weekly_change
    FROM {DAILY_METER_SERIES} WHERE n > 7
),
scored AS (
    SELECT *, (weekly_change - avg(weekly_change) OVER w) / nullif(stddev_samp(weekly_change) OVER w, 0) AS z
    FROM changes WINDOW w AS (PARTITION BY meter_id)
)
SELECT *, coalesce(abs(z) > 3, false) AS is_outlier FROM scored
"""

DAILY_CHANGE_NORMALITY = f"""
WITH changes AS (
    SELECT meter_id, y / nullif(lag(y) OVER (PARTITION BY meter_id ORDER BY t), 0) - 1 AS change
    FROM {DAILY_METER_SERIES}
),
scored AS (
    SELECT *, abs(change - avg(change) OVER meter) / stddev_samp(change) OVER meter AS z
    FROM changes WHERE change IS NOT NULL WINDOW meter AS (PARTITION BY meter_id)
)
SELECT meter_id, count(*)::INT AS changes, avg(change) AS mean_change, stddev_samp(change) AS std_change,
       avg((z < 1)::INT) AS within_1, avg((z < 2)::INT) AS within_2, avg((z < 3)::INT) AS within_3,
       quantile_cont(z, 0.68) AS z_68, quantile_cont(z, 0.95) AS z_95, quantile_cont(z, 0.997) AS z_997,
       max(z) < 4 AS all_within_4
FROM scored GROUP BY meter_id HAVING max(change) - min(change) > 1e-9
"""
