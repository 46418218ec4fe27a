"""DuckDB SQL equivalents of the order reports."""

REVENUE_MIX_TREND = """
WITH used AS (
    SELECT n_name, year(o_orderdate) AS yr, strftime(o_orderdate, '%Y-%m') AS order_month, o_totalprice AS price
    FROM orders JOIN customer ON o_custkey = c_custkey
    JOIN (SELECT DISTINCT n_nationkey, n_name FROM nation) ON c_nationkey = n_nationkey
    WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
),
years AS (SELECT yr, min(order_month) AS opening, max(order_month) AS closing FROM used GROUP BY yr),
grouped AS (
    SELECT *, if(round(fsum(price) FILTER (order_month = closing) OVER own, 2)
               > round(fsum(price) FILTER (order_month = opening) OVER own, 2), 'Up', 'Down') AS revenue_group
    FROM used JOIN years USING (yr) WINDOW own AS (PARTITION BY yr, n_name)
),
nations AS (
    SELECT n_name, order_month, count(*) AS order_qty, fsum(price) AS revenue, avg(price) AS mean_revenue, revenue_group
    FROM grouped GROUP BY ALL
),
sides AS (
    SELECT order_month, revenue_group, count(*) AS group_order_qty, avg(price) AS group_mean_revenue
    FROM grouped GROUP BY ALL
),
whole AS (SELECT order_month, fsum(price) AS overall_revenue, avg(price) AS overall_mean_revenue FROM used GROUP BY ALL)
FROM nations JOIN sides USING (order_month, revenue_group) JOIN whole USING (order_month)
"""
