"""DuckDB SQL equivalents of the reliability jobs."""

from millwright.plans.inputs_sql import CLAIMS, VEHICLES

VEHICLE_LIFETIMES = f"""(
    SELECT v.vin_sk, mdl_yr, mdl_nm, min(ro_dt) IS NOT NULL AS failed,
           (coalesce(min(ro_dt), (SELECT max(ro_dt) FROM claims)) - min(rtl_sls_dt))::INT AS dtf
    FROM {VEHICLES} v LEFT JOIN claims c ON c.vin_sk = v.vin_sk AND ro_dt > rtl_sls_dt
    WHERE rtl_sls_dt < (SELECT max(ro_dt) FROM claims) GROUP BY 1, 2, 3
)"""


def _ranked_failures_sql(partition_by: str) -> str:
    return f"""(
        SELECT *, (n + 1) * (1 - product(r / (r + 1)) OVER (PARTITION BY {partition_by} ORDER BY r DESC)) AS adj_rank
        FROM (
            SELECT *, count(*) OVER (PARTITION BY {partition_by}) AS n,
                   row_number() OVER (PARTITION BY {partition_by} ORDER BY dtf DESC, failed, vin_sk DESC) AS r
            FROM {VEHICLE_LIFETIMES}
        ) WHERE failed
    )"""


WEIBULL_PLOT_POSITIONS = f"""
SELECT vin_sk, mdl_nm, dtf, r AS rev_rank, adj_rank, (adj_rank - 0.3) / (n + 0.4) AS median_rank
FROM {_ranked_failures_sql("mdl_nm")}
"""

WEIBULL_RANK_REGRESSION = f"""
WITH points AS (
    SELECT *, ln(dtf) AS y, ln(-ln(1 - (adj_rank - 0.3) / (n + 0.4))) AS x FROM {_ranked_failures_sql("mdl_yr, mdl_nm")}
),
fits AS (
    SELECT mdl_yr, mdl_nm, max(n) AS units, count(*) AS failures, 1 / regr_slope(y, x) AS shape,
           exp(regr_intercept(y, x)) AS scale, regr_r2(y, x) AS r2
    FROM points GROUP BY ALL HAVING count(DISTINCT dtf) >= 3
)
SELECT *, scale * gamma(1 + 1 / shape) AS mean_life, scale * pow(ln(2), 1 / shape) AS median_life,
       CASE WHEN shape > 1 THEN scale * pow(1 - 1 / shape, 1 / shape) ELSE 0 END AS mode_life,
       scale * scale * (gamma(1 + 2 / shape) - pow(gamma(1 + 1 / shape), 2)) AS life_variance
FROM fits
"""

KAPLAN_MEIER = f"""
WITH bins AS (
    SELECT mdl_nm, ceil(dtf / 30)::INT AS bin, count(*) FILTER (l.failed) AS failed,
           count(*) FILTER (NOT l.failed) AS suspended
    FROM {VEHICLE_LIFETIMES} l GROUP BY 1, 2
),
risks AS (SELECT *, (sum(failed + suspended) OVER (PARTITION BY mdl_nm ORDER BY bin DESC))::BIGINT AS at_risk
    FROM bins),
curve AS (SELECT *, product(1 - failed / at_risk) OVER (PARTITION BY mdl_nm ORDER BY bin) AS survival FROM risks)
SELECT *, -ln(nullif(survival, 0)) AS hazard FROM curve
"""

CROW_AMSAA_FORECAST = f"""
WITH starts AS (SELECT mdl_yr, mdl_nm, min(rtl_sls_dt) AS first_sale FROM {VEHICLES} GROUP BY ALL),
observed AS (
    SELECT *, unnest(generate_series(1, date_diff('month', first_sale, (SELECT max(ro_dt) FROM claims)))) AS t
    FROM starts
),
counts AS (
    SELECT mdl_yr, mdl_nm, t, count(*) FILTER (date_diff('month', first_sale, ro_dt) < t) AS actual
    FROM observed LEFT JOIN (SELECT * FROM {CLAIMS} JOIN {VEHICLES} USING (vin_sk)) USING (mdl_yr, mdl_nm) GROUP BY ALL
),
fits AS (
    SELECT mdl_yr, mdl_nm, regr_slope(ln(actual), ln(t)) AS beta, exp(regr_intercept(ln(actual), ln(t))) AS lambda_hat
    FROM counts WHERE actual > 0 GROUP BY ALL HAVING count(*) >= 2
)
SELECT mdl_yr, mdl_nm, t::INT AS t, actual, lambda_hat * pow(t, beta) AS forecast, beta, lambda_hat
FROM fits CROSS JOIN range(1, 181) horizon(t) LEFT JOIN counts USING (mdl_yr, mdl_nm, t)
"""

COMPONENT_MEDIAN_RANKS = f"""
SELECT *, (rank - 0.3::DOUBLE) / (units + 0.4::DOUBLE) AS median_rank
FROM (
    SELECT clm_sk, fail_part_no, days_to_fail,
           row_number() OVER (PARTITION BY fail_part_no ORDER BY days_to_fail, clm_sk) AS rank,
           count(*) OVER (PARTITION BY fail_part_no) AS units
    FROM {CLAIMS} WHERE fail_part_no IS NOT NULL AND days_to_fail IS NOT NULL
)
"""
