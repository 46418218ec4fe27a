"""DuckDB SQL equivalents of the feature engineering jobs that can be expressed in SQL."""

from millwright.plans.inputs_sql import CLAIMS, COMPLETE_CLAIMS

CLAIM_FEATURE_TABLE = f"""
WITH marked AS (SELECT *, coalesce(ro_dt < DATE '2022-01-01', false) AS is_train FROM {CLAIMS}),
filled AS (
    SELECT *, coalesce(miles_to_fail, (SELECT median(miles_to_fail) FROM marked WHERE is_train)) AS m,
           coalesce(labor_hours, (SELECT median(labor_hours) FROM marked WHERE is_train)) AS h
    FROM marked
),
learned AS (
    SELECT avg(m) AS mean, stddev_pop(m) AS std, quantile_cont(m, [0, 0.25, 0.5, 0.75, 1]) AS q,
           coalesce(list_sort(list_distinct(list(text_cluster_family))), []) AS levels
    FROM filled WHERE is_train
)
SELECT clm_sk, is_train, (m - mean) / if(std = 0, 1, std) AS miles_standard,
       (m - q[1]) / if(q[5] = q[1], 1, q[5] - q[1]) AS miles_minmax,
       (m - q[3]) / if(q[4] = q[2], 1, q[4] - q[2]) AS miles_robust,
       [m, h, m * m, m * h, h * h] AS poly, list_position(levels, text_cluster_family) - 1 AS family_code,
       [(l IS NOT DISTINCT FROM text_cluster_family)::INT FOR l IN levels] AS family_onehot
FROM filled, learned
"""

BEST_SPLIT_SCORES = f"""
WITH sides AS (
    SELECT feature, threshold, count(*) OVER below AS n_left, stddev_pop(usd_remb_clm_amt) OVER below AS std_left,
           count(*) OVER above AS n_from, stddev_pop(usd_remb_clm_amt) OVER above AS std_from
    FROM {COMPLETE_CLAIMS}
    UNPIVOT (threshold FOR feature IN (days_to_fail, miles_to_fail, labor_hours, labor_cost_usd, handling_cost_usd))
    WINDOW below AS (PARTITION BY feature ORDER BY threshold), above AS (PARTITION BY feature ORDER BY threshold DESC)
    QUALIFY row_number() OVER (PARTITION BY feature, threshold) = 1
),
splits AS (
    SELECT *, lead(n_from) OVER w AS n_right, lead(std_from) OVER w AS std_right
    FROM sides WINDOW w AS (PARTITION BY feature ORDER BY threshold)
)
SELECT feature, threshold, (n_left * std_left + n_right * std_right) / (n_left + n_right) AS score, n_left, n_right
FROM splits WHERE n_right > 0 QUALIFY row_number() OVER (PARTITION BY feature ORDER BY score, threshold) = 1
"""

IMPUTE_HOURS_BY_NEIGHBORS = f"""
WITH placed AS (
    SELECT clm_sk, labor_hours AS h, labor_cost_usd AS x, handling_cost_usd AS y FROM {CLAIMS} WHERE x + y IS NOT NULL
),
nearest AS (
    SELECT a.clm_sk, b.h FROM placed a, placed b WHERE a.h IS NULL AND b.h IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.clm_sk ORDER BY sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)),
    b.clm_sk) <= 5
)
SELECT clm_sk, coalesce(max(c.labor_hours), avg(h)) AS labor_hours, max(c.labor_hours) IS NULL AS was_missing
FROM {CLAIMS} c LEFT JOIN nearest USING (clm_sk) GROUP BY clm_sk
"""
