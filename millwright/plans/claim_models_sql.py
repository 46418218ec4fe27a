"""DuckDB SQL equivalents of the classifier reports that can be expressed in SQL."""

from millwright.plans.inputs_sql import CLAIMS

SYMPTOM_RULE_REPORT = f"""
WITH reviewed AS (
    SELECT symp_class_nm AS truth, text_cluster_family AS code, coalesce(ro_dt < DATE '2022-01-01', false) AS older
    FROM {CLAIMS} WHERE symp_class_nm IS NOT NULL
),
rules AS (
    SELECT code, first(truth ORDER BY qty DESC, truth) AS guess
    FROM (SELECT code, truth, count(*) AS qty FROM reviewed WHERE older GROUP BY ALL) GROUP BY code
),
fallback AS (SELECT truth AS usual FROM reviewed WHERE older GROUP BY truth ORDER BY count(*) DESC, truth LIMIT 1),
tested AS (SELECT truth, coalesce(guess, usual) AS given FROM reviewed LEFT JOIN rules USING (code), fallback
    WHERE NOT older)
SELECT symp_class_nm, count(*) FILTER (truth = symp_class_nm) AS support,
       count(*) FILTER (given = symp_class_nm) AS predicted_qty,
       count(*) FILTER (truth = symp_class_nm AND given = truth) AS correct_qty,
       coalesce(correct_qty / nullif(predicted_qty, 0), 0) AS class_precision,
       coalesce(correct_qty / nullif(support, 0), 0) AS class_recall,
       coalesce(2 * class_precision * class_recall / nullif(class_precision + class_recall, 0), 0) AS f1,
       avg((given = truth)::INT) AS accuracy
FROM (SELECT DISTINCT unnest([truth, given]) AS symp_class_nm FROM tested), tested GROUP BY symp_class_nm
"""

SAFETY_ROC_CUTOFF = f"""
WITH counts AS (
    SELECT DISTINCT usd_remb_clm_amt AS threshold, sum(final_target) OVER w AS tp, sum(1 - final_target) OVER w AS fp,
           sum(final_target) OVER () AS p, sum(1 - final_target) OVER () AS n
    FROM {CLAIMS} WHERE final_target IN (0, 1) AND usd_remb_clm_amt IS NOT NULL
    WINDOW w AS (ORDER BY usd_remb_clm_amt DESC)
),
strips AS (
    SELECT *, (fp - lag(fp, 1, 0) OVER w) * (tp + lag(tp, 1, 0) OVER w) AS area
    FROM counts WHERE p > 0 AND n > 0 WINDOW w AS (ORDER BY threshold DESC)
)
SELECT threshold, tp / p AS tpr, fp / n AS fpr, sum(area) OVER () / (2 * p * n) AS auc,
       row_number() OVER (ORDER BY abs(tp * n - (n - fp) * p), threshold DESC) = 1 AS is_cutoff
FROM strips
"""
