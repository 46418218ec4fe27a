"""DuckDB SQL equivalents of the claim statistics jobs that can be expressed in SQL."""

from millwright.plans.inputs_sql import CLAIMS, MEASURE_LIST, COMPLETE_CLAIMS, VEHICLES

CLAIM_AMOUNT_OUTLIERS = f"""
WITH amounts AS (
    SELECT clm_sk, fail_part_no, usd_remb_clm_amt AS amount FROM {CLAIMS}
    WHERE fail_part_no IS NOT NULL AND usd_remb_clm_amt IS NOT NULL
),
boxes AS (
    SELECT fail_part_no, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3, avg(amount) AS mean,
           stddev_samp(amount) AS std
    FROM amounts GROUP BY ALL HAVING min(amount) < max(amount)
),
scored AS (
    SELECT clm_sk, fail_part_no, amount, (amount - mean) / std AS z,
           amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS beyond_fence
    FROM amounts JOIN boxes USING (fail_part_no)
)
SELECT *, min(amount) FILTER (NOT beyond_fence) OVER w AS whisker_low,
       max(amount) FILTER (NOT beyond_fence) OVER w AS whisker_high
FROM scored WINDOW w AS (PARTITION BY fail_part_no) QUALIFY beyond_fence OR abs(z) > 3
"""

CLAIM_CORRELATIONS = f"""
WITH cells AS (
    SELECT clm_sk, measure, x FROM (SELECT * FROM {CLAIMS} LEFT JOIN {VEHICLES} USING (vin_sk))
    UNPIVOT INCLUDE NULLS (x FOR measure IN ({MEASURE_LIST}, horsepower, weight, mpg))
),
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS n, covar_samp(a.x, b.x) AS covariance,
           nullif(corr(a.x, b.x), 'NaN') AS correlation
    FROM cells a JOIN cells b ON a.clm_sk = b.clm_sk AND a.measure <> b.measure GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY measure_a ORDER BY correlation DESC NULLS LAST, measure_b))::INT
       AS partner_rank
FROM pairs
"""

MILEAGE_ECDF = f"""
WITH shares AS (
    SELECT mdl_nm, miles_to_fail, cume_dist() OVER (PARTITION BY mdl_nm ORDER BY miles_to_fail) AS ecdf,
           sqrt(ln(40) / (2 * count(*) OVER (PARTITION BY mdl_nm))) AS reach
    FROM {CLAIMS} JOIN {VEHICLES} USING (vin_sk) WHERE miles_to_fail IS NOT NULL
)
SELECT mdl_nm, miles_to_fail, count(*) AS claim_qty, ecdf, greatest(ecdf - reach, 0) AS band_low,
       least(ecdf + reach, 1) AS band_high
FROM shares GROUP BY ALL
"""

CLAIM_MEASURES_BY_MODEL = f"""
SELECT mdl_nm, column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.25) AS p25, median(x) AS p50, quantile_cont(x, 0.75) AS p75
FROM (SELECT * FROM {COMPLETE_CLAIMS} JOIN {VEHICLES} USING (vin_sk)) UNPIVOT (x FOR column_name IN ({MEASURE_LIST}))
GROUP BY 1, 2
"""

MILEAGE_RATE_BY_MODEL = f"""
SELECT mdl_nm, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2,
       sqrt(var_pop(y) * (1 - r2) / (n - 2) / var_pop(x)) AS std_error
FROM (SELECT mdl_nm, days_to_fail AS x, miles_to_fail AS y FROM {CLAIMS} JOIN {VEHICLES} USING (vin_sk))
WHERE x IS NOT NULL AND y < 999999 GROUP BY mdl_nm
"""

COMPONENT_TYPICAL_AMOUNT = f"""
WITH amounts AS (
    SELECT clm_sk, fail_part_no, strftime(ro_dt, '%Y-%m') AS ro_mth, usd_remb_clm_amt AS amount FROM {CLAIMS}
    WHERE usd_remb_clm_amt IS NOT NULL
)
SELECT fail_part_no, ro_mth, count(DISTINCT a.clm_sk) AS n, median((a.amount + b.amount) / 2) AS typical_amt,
       median(a.amount) FILTER (a.clm_sk = b.clm_sk) AS median_amt, max(a.amount) - min(a.amount) AS amt_range
FROM amounts a JOIN amounts b USING (fail_part_no, ro_mth)
WHERE a.clm_sk <= b.clm_sk
GROUP BY ALL
"""
