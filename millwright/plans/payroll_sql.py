"""DuckDB SQL equivalents of the payroll jobs."""

TEACHER_PAY_REPORT = """
WITH listings AS (
    SELECT DISTINCT salary_year, district_name, county,
           median(pay_amount / (days_worked * hours_worked_per_day)) OVER w AS median_hrly_rate,
           median(pay_amount) OVER w AS median_pay, count(*) OVER w AS teacher_count
    FROM staff_pay
    WHERE job_description = 'Teacher Assignment' AND days_worked >= 180 AND hours_worked_per_day >= 7
      AND district_name IS NOT NULL AND pay_amount IS NOT NULL
    WINDOW w AS (PARTITION BY salary_year, district_name)
)
SELECT salary_year,
       (row_number() OVER (PARTITION BY salary_year ORDER BY median_pay DESC, district_name, county))::INT AS position,
       * EXCLUDE salary_year
FROM listings QUALIFY position <= 20
"""

STAFF_PAY_CORRECTIONS = """
SELECT pay_id, upper(trim(last_name, ' ')) AS last_name, upper(trim(first_name, ' ')) AS first_name,
       CASE WHEN job_description IN ('Teacher Assignment', 'Classroom Aide') THEN 'teaching'
            WHEN job_description IN ('Bus Operator', 'Custodian') THEN 'support'
            WHEN job_description = 'Principal' THEN 'leadership' END AS job_group,
       days_worked, nullif(hours_worked_per_day, 0) AS hours_worked_per_day, pay_amount,
       pay_amount > favg(pay_amount) OVER () AS above_mean
FROM staff_pay WHERE days_worked IS DISTINCT FROM 0
"""

STAFF_PAY_RANKS = """
WITH totals AS (
    SELECT salary_year, district_name, employee_id, round(fsum(pay_amount), 2) AS pay FROM staff_pay
    WHERE district_name IS NOT NULL AND pay_amount IS NOT NULL GROUP BY ALL
),
quartiles AS (SELECT salary_year, quantile_cont(pay, [0.25, 0.5, 0.75]) AS edges FROM totals GROUP BY ALL),
earlier AS (SELECT salary_year + 1 AS salary_year, district_name, employee_id, pay AS last_pay FROM totals)
SELECT salary_year, district_name, employee_id, pay, (rank() OVER by_pay + count(*) OVER by_pay) / 2 AS avg_rank,
       (dense_rank() OVER by_pay)::INT AS dense_pay_rank, pay / nullif(avg(pay) OVER district, 0) AS ratio_to_mean,
       1 + (edges[1] < pay)::INT + (edges[2] < pay)::INT + (edges[3] < pay)::INT AS pay_quartile,
       pay - last_pay AS pay_raise
FROM totals JOIN quartiles USING (salary_year) LEFT JOIN earlier USING (salary_year, district_name, employee_id)
WINDOW district AS (PARTITION BY salary_year, district_name),
       by_pay AS (PARTITION BY salary_year, district_name ORDER BY pay DESC)
QUALIFY count(*) OVER district >= 5
"""

DISTRICT_PAY_BY_JOB = """
SELECT district_name, salary_year,
       avg(pay_amount) FILTER (job_description IN ('Teacher Assignment', 'Classroom Aide')) AS teaching,
       avg(pay_amount) FILTER (job_description IN ('Bus Operator', 'Custodian')) AS support,
       avg(pay_amount) FILTER (job_description = 'Principal') AS leadership
FROM staff_pay WHERE district_name IS NOT NULL GROUP BY ALL
"""
