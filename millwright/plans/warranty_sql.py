"""DuckDB SQL equivalents of the warranty reports."""

from millwright.plans.inputs_sql import CLAIMS, PART_COST, VEHICLES
from millwright.plans.warranty import MAINLAND_STATES

WARRANTY_MONTHLY_EXTRACT = f"""
WITH facts AS (
    SELECT mdl_yr, mdl_nm, fctry_cd, rtl_sls_dt AS happened, af_off_dt,
           (rtl_sls_dt < DATE '9999-12-01')::INT AS sale, 1 AS vehicle, 0 AS claim, 0::DOUBLE AS amount
    FROM {VEHICLES}
    UNION ALL
    SELECT mdl_yr, mdl_nm, fctry_cd, ro_dt, af_off_dt, 0, 0, 1, coalesce(usd_remb_clm_amt, 0)
    FROM {CLAIMS} JOIN {VEHICLES} USING (vin_sk)
    WHERE ro_dt IS NOT NULL AND camp_cd IS NULL AND left(clm_no, 1) NOT IN ('T', 'R')
      AND fail_part_no NOT IN ('TCHV', 'TCAV') AND fail_part_no NOT LIKE '08%'
      AND subl_01_cd IS DISTINCT FROM 'GW' AND subl_02_cd IS DISTINCT FROM 'GW'
      AND clm_sk IN (SELECT clm_sk FROM replacements WHERE repl_part_qty > 0 AND adj_part_qty > 0)
)
SELECT mdl_yr, mdl_nm, fctry_cd, strftime(happened, '%Y-%m') AS ro_mth, strftime(af_off_dt, '%Y-%m') AS af_mth,
       sum(sale)::BIGINT AS sale_qty, sum(vehicle)::BIGINT AS veh_qty, sum(claim)::BIGINT AS claim_qty,
       fsum(amount) AS claim_amt
FROM facts GROUP BY ALL
"""

CUMULATIVE_DEFECT_RATE = f"""
WITH summary AS ({WARRANTY_MONTHLY_EXTRACT}),
active AS (SELECT * FROM summary WHERE sale_qty + claim_qty > 0),
report AS (SELECT DISTINCT ro_mth FROM active WHERE ro_mth < (SELECT max(ro_mth) FROM active)),
totals AS (
    SELECT mdl_yr, mdl_nm, fctry_cd, report.ro_mth,
           sum(sale_qty)::BIGINT AS cum_sales, sum(claim_qty)::BIGINT AS cum_claims
    FROM report JOIN active ON active.ro_mth <= report.ro_mth GROUP BY ALL
)
SELECT mdl_yr, mdl_nm, fctry_cd, ro_mth,
       (row_number() OVER (PARTITION BY mdl_yr, mdl_nm, fctry_cd ORDER BY ro_mth) - 1)::INT AS mfss,
       cum_sales, cum_claims, 100 * cum_claims / cum_sales AS defect_rate
FROM totals WHERE cum_sales > 0
"""

BUILD_MONTH_DEFECT_RATE = f"""
SELECT mdl_yr, mdl_nm, fctry_cd, af_mth, sum(s.sale_qty)::BIGINT AS sale_qty, sum(s.claim_qty)::BIGINT AS claim_qty,
       100 * sum(s.claim_qty) / sum(s.sale_qty) AS defect_rate
FROM ({WARRANTY_MONTHLY_EXTRACT}) s GROUP BY ALL HAVING sum(s.sale_qty) > 0
"""

STATE_DEFECT_CLASSES = f"""
WITH counts AS (
    SELECT mdl_nm, upper(trim(state_cd, ' ')) AS state_cd, count(DISTINCT vin_sk) AS sold,
           count(DISTINCT clm_sk) AS claimed
    FROM {VEHICLES} LEFT JOIN claims USING (vin_sk) WHERE rtl_sls_dt < DATE '9999-12-01' GROUP BY 1, 2
),
rates AS (
    SELECT mdl_nm, state_cd, coalesce(sold, 0) AS sale_qty, coalesce(claimed, 0) AS claim_qty,
           coalesce(100 * claimed / sold, 0) AS defect_rate
    FROM (SELECT DISTINCT mdl_nm, unnest({MAINLAND_STATES}) AS state_cd FROM vehicle_models)
    LEFT JOIN counts USING (mdl_nm, state_cd)
)
SELECT *, coalesce(5 * claim_qty * first(sale_qty) OVER w // nullif(sale_qty * first(claim_qty) OVER w, 0), 0)::INT
          AS color_class
FROM rates WINDOW w AS (PARTITION BY mdl_nm ORDER BY defect_rate DESC, state_cd)
"""

CLAIM_HEATMAP = f"""
WITH built AS (
    SELECT clm_sk, fail_part_no, strftime(af_off_dt, '%Y-%m') AS af_mth
    FROM {CLAIMS} JOIN vehicles USING (vin_sk) WHERE fail_part_no IS NOT NULL
),
parts AS (
    SELECT fail_part_no, count(*) AS total_qty,
           (row_number() OVER (ORDER BY count(*) DESC, fail_part_no))::INT AS part_rank
    FROM built GROUP BY fail_part_no
)
SELECT fail_part_no, af_mth, part_rank, count(clm_sk) AS qty, total_qty
FROM parts CROSS JOIN (SELECT DISTINCT af_mth FROM built) LEFT JOIN built USING (fail_part_no, af_mth)
WHERE part_rank <= 50 GROUP BY ALL
"""

CLAIM_COST_LINES = f"""
WITH lines AS (
    SELECT *, (row_number() OVER (PARTITION BY clm_sk ORDER BY repl_part_no NULLS LAST))::INT AS row_num
    FROM replacements
)
SELECT clm_sk, row_num, repl_part_no, if(row_num = 1, {PART_COST}, 0) AS part_cost,
       if(row_num = 1, labor_cost_usd, 0) AS labor_cost, if(row_num = 1, handling_cost_usd, 0) AS handling_cost,
       if(row_num = 1, usd_remb_clm_amt, 0) AS total_cost
FROM lines JOIN {CLAIMS} USING (clm_sk)
"""

WARRANTY_DATA_CHECKS = """
WITH verdicts(rule, offends) AS (
    SELECT 'claims_columns', false FROM claims
    UNION ALL SELECT 'claims_key_unique', count(*) OVER (PARTITION BY clm_sk) > 1 FROM claims
    UNION ALL SELECT 'claims_vin_not_null', vin_sk IS NULL FROM claims
    UNION ALL SELECT 'claims_date_not_null', ro_dt IS NULL FROM claims
    UNION ALL SELECT 'claims_miles_range', miles_to_fail NOT BETWEEN 0 AND 500000 FROM claims
    UNION ALL SELECT 'claims_vehicle_known', vin_sk NOT IN (SELECT vin_sk FROM vehicles) FROM claims
    UNION ALL SELECT 'vehicles_vin_unique', count(*) OVER (PARTITION BY vin) > 1 FROM vehicles
    UNION ALL SELECT 'vehicles_model_known', mto_sk NOT IN (SELECT mto_sk FROM vehicle_models) FROM vehicles
    UNION ALL SELECT 'vehicle_models_year_range', mdl_yr NOT BETWEEN 2009 AND 2023 FROM vehicle_models
    UNION ALL SELECT 'replacements_claim_known', clm_sk NOT IN (SELECT clm_sk FROM claims) FROM replacements
    UNION ALL SELECT 'replacements_dest_in_set', vhcl_dest_cd NOT IN ('US', 'CA', 'EX') FROM replacements
)
SELECT rule, count(*) AS checked, count(*) FILTER (offends) AS failed, failed = 0 AS passed FROM verdicts GROUP BY rule
"""

COMPONENT_COST_PARETO = f"""
WITH parts AS (
    SELECT fail_part_no, count(*) AS claim_qty, round(fsum(usd_remb_clm_amt), 2) AS total_amt,
           list_sum(max(usd_remb_clm_amt, 5)) / fsum(usd_remb_clm_amt) AS top5_share,
           first(clm_sk ORDER BY usd_remb_clm_amt DESC, clm_sk) AS costliest_clm_sk
    FROM {CLAIMS} WHERE fail_part_no IS NOT NULL AND usd_remb_clm_amt > 0 GROUP BY fail_part_no
)
SELECT fail_part_no, (row_number() OVER w)::INT AS cost_rank, claim_qty, total_amt,
       sum(total_amt) OVER w / sum(total_amt) OVER () AS cum_share, top5_share, costliest_clm_sk
FROM parts WINDOW w AS (ORDER BY total_amt DESC, fail_part_no)
"""

CLAIM_COST_WATERFALL = f"""
WITH yearly AS (
    SELECT year(ro_dt)::INT AS ro_year, coalesce(fsum({PART_COST}), 0) AS p,
           coalesce(fsum(labor_cost_usd), 0) AS l, coalesce(fsum(handling_cost_usd), 0) AS h,
           coalesce(fsum(usd_remb_clm_amt), 0) AS net
    FROM {CLAIMS} WHERE ro_dt IS NOT NULL GROUP BY ALL
)
SELECT ro_year, i::INT AS step_no, ['parts', 'labor', 'handling', 'other', 'net'][i] AS step,
       round([p, l, h, net - p - l - h, net][i], 2) AS amount, round([0, p, p + l, p + l + h, 0][i], 2) AS start_level,
       round([p, p + l, p + l + h, net, net][i], 2) AS end_level
FROM yearly, range(1, 6) steps(i)
"""

CLAIMS_DATABASE_COPY = (
    "SELECT DISTINCT clm_sk, dealer_no, ro_dt, usd_remb_clm_amt, contdesc FROM claims"
)

DEALER_COST_FIGURES = f"""
SELECT dealer_no, count(*) AS n, avg(amount) AS mean, stddev_samp(amount) / sqrt(n) AS std_error,
       first(clm_sk ORDER BY amount DESC, clm_sk) AS largest_clm_sk, max(amount) AS largest_amt,
       list_sum(max(amount, 5)) / sum(amount) AS top_share
FROM (SELECT *, usd_remb_clm_amt AS amount FROM {CLAIMS}) WHERE amount > 0 GROUP BY dealer_no
"""

COMPANION_REPLACEMENTS = f"""
SELECT fail_part_no, shrt_part_no, count(*) AS claim_qty, sum(granted)::BIGINT AS granted_qty
FROM (SELECT clm_sk, shrt_part_no, sum(adj_part_qty) AS granted FROM replacements WHERE adj_part_qty > 0 GROUP BY ALL)
JOIN {CLAIMS} USING (clm_sk) WHERE shrt_part_no <> fail_part_no GROUP BY ALL
"""

CLAIM_PARTS_RECONCILIATION = f"""
WITH lines AS (
    SELECT clm_sk, count(*) AS line_qty, sum(repl_part_qty)::BIGINT AS asked_qty,
           sum(adj_part_qty)::BIGINT AS granted_qty, list(shrt_part_no) AS parts
    FROM replacements GROUP BY clm_sk
)
SELECT clm_sk,
       CASE WHEN c.clm_sk IS NULL THEN 'no_claim' WHEN line_qty IS NULL THEN 'no_lines' ELSE 'matched' END AS status,
       fail_part_no, {PART_COST} AS part_cost, coalesce(line_qty, 0) AS line_qty, asked_qty, granted_qty,
       part_cost / nullif(granted_qty, 0) AS unit_cost, list_contains(parts, fail_part_no) AS failed_part_listed
FROM {CLAIMS} c FULL JOIN lines USING (clm_sk)
"""

VARIANT_YEARLY_CHANGE = f"""
SELECT mto_sk, mdl_yr, mdl_nm, fctry_cd, trim_nm, sum(sign)::BIGINT AS claim_change,
       fsum(sign * coalesce(usd_remb_clm_amt, 0)) AS cost_change
FROM vehicle_models LEFT JOIN (
    SELECT *, CASE year(ro_dt) WHEN 2022 THEN 1 WHEN 2021 THEN -1 END AS sign FROM {CLAIMS} JOIN vehicles USING (vin_sk)
) USING (mto_sk)
GROUP BY ALL
"""
