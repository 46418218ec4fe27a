"""DuckDB SQL reference implementations of the parking citation jobs."""

from millwright.plans.inputs_sql import ISSUE_DATE, file_lines_sql

_UNPIVOTED_CELLS = """(
    SELECT * FROM (SELECT row_no, COLUMNS(* EXCLUDE row_no)::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)"""

CITATIONS_CLEAN_PUBLISH = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM citations),
cells AS (
    SELECT *, avg((cell IS NULL)::INT) OVER (PARTITION BY column_name) AS empty,
           count(*) OVER (PARTITION BY column_name, cell) AS seen
    FROM {_UNPIVOTED_CELLS}
),
top_color AS (
    SELECT if(seen = 1, 'Other', cell) FROM cells WHERE column_name = 'vehicle_color' AND cell IS NOT NULL
    ORDER BY seen DESC, cell LIMIT 1
),
cleaned AS (
    SELECT map(list(column_name), list(CASE
        WHEN empty >= 0.5 THEN NULL
        WHEN column_name = 'vehicle_color' THEN CASE WHEN cell IS NULL THEN (FROM top_color) WHEN seen = 1 THEN 'Other'
            ELSE cell END
        WHEN column_name = 'plate_type' THEN if(cell IN ('PAS', 'COM'), cell, 'Other')
        ELSE coalesce(cell, 'Unknown') END)) AS r
    FROM cells GROUP BY row_no HAVING NOT bool_or(cell IS NULL AND empty < 0.05 AND column_name <> 'vehicle_color')
),
dated AS (SELECT r, try_strptime(r['issue_date'], '%m/%d/%Y')::DATE AS issue_date FROM cleaned)
SELECT r['summons_number']::BIGINT AS summons_number, r['plate_id'] AS plate_id, r['plate_type'] AS plate_type,
       issue_date,
       strftime(issue_date, '%Y%m') AS month_year, r['violation_description'] AS violation_description,
       r['violation_county'] AS violation_county, r['intersecting_street'] AS intersecting_street,
       r['vehicle_make'] AS vehicle_make, r['vehicle_color'] AS vehicle_color,
       try_cast(r['vehicle_year'] AS INT) AS vehicle_year
FROM dated WHERE issue_date > DATE '2014-01-01' AND issue_date <= DATE '2017-12-31'
"""

CITATIONS_COLUMN_PROFILE = f"""
WITH numbered AS (SELECT 0 AS row_no, * FROM citations),
counts AS (SELECT column_name, cell, count(*) AS qty FROM {_UNPIVOTED_CELLS} GROUP BY ALL)
SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
       ELSE 'bigint' END AS data_type,
       sum(if(cell IS NULL, qty, 0))::BIGINT AS null_count, 100 * null_count / sum(qty) AS null_pct,
       count(cell) AS distinct_count, first(cell ORDER BY cell IS NULL, qty DESC, cell) AS top_value,
       max(if(cell IS NULL, 0, qty)) AS top_count
FROM counts JOIN (DESCRIBE citations) USING (column_name) GROUP BY 1, 2
"""

CITATIONS_LATEST_MERGE = """
SELECT summons_number, fiscal_year, issue_date, plate_id, violation_code, vehicle_color,
       count(*) OVER (PARTITION BY summons_number) AS versions
FROM citations
QUALIFY 1 = row_number() OVER (
    PARTITION BY summons_number ORDER BY fiscal_year DESC, issue_date, plate_id, violation_code, vehicle_color
)
"""

CITATIONS_RETENTION = f"""
SELECT fiscal_year, count(*) AS summonses, count(plate_id) FILTER (fiscal_year < 2016 IS NOT TRUE) AS with_plate
FROM ({CITATIONS_LATEST_MERGE})
WHERE fiscal_year < 2015 IS NOT TRUE
GROUP BY fiscal_year
"""

CITATION_MONTHLY_TREND = f"""
WITH calendar AS (
    SELECT strftime(d, '%Y%m') AS month_year,
           (count(*) FILTER (isodow(d) <= 5) - [1, 1, 0, 0, 1, 0, 1, 0, 1, 1, 3, 2][month(min(d))])::INT AS working_days
    FROM range(DATE '2014-01-01', DATE '2017-07-01', INTERVAL 1 DAY) dates(d) GROUP BY 1
),
tickets AS (SELECT strftime({ISSUE_DATE}, '%Y%m') AS month_year, count(*) AS qty FROM citations GROUP BY 1),
weather AS (
    SELECT split_part(line, ',', 1) AS month_year, avg(try_cast(split_part(line, ',', 2) AS DOUBLE)) AS mean_temp
    FROM {file_lines_sql("weather")} GROUP BY 1
),
monthly AS (
    SELECT *, coalesce(qty, 0) AS citation_qty
    FROM calendar LEFT JOIN tickets USING (month_year) LEFT JOIN weather USING (month_year)
)
SELECT month_year, citation_qty, citation_qty / nullif(lag(citation_qty) OVER w, 0) - 1 AS pct_change,
       (citation_qty + lag(citation_qty) OVER w + lag(citation_qty, 2) OVER w) / 3 AS moving_avg, working_days,
       mean_temp,
       (SELECT nullif(corr(citation_qty, mean_temp), 'NaN') FROM monthly) AS temp_corr
FROM monthly WINDOW w AS (ORDER BY month_year)
"""

CITATIONS_TO_STAR = """
SELECT summons_number, lpad(violation_code::VARCHAR, greatest(3, length(violation_code::VARCHAR))::INT, '0')
       AS violation_code,
       dense_rank() OVER (ORDER BY vehicle_make, vehicle_body_type, vehicle_color) AS vehicle_key,
       dense_rank() OVER (ORDER BY violation_county, street_name) AS place_key,
       vehicle_make, vehicle_body_type, vehicle_color, violation_county, street_name
FROM citations
"""

CITATION_CROSSTAB_MARGINS = """
WITH tickets AS (
    SELECT registration_state AS s, plate_type AS p, count(*) OVER (PARTITION BY registration_state) AS in_state,
           count(*) OVER (PARTITION BY plate_type) AS in_type, count(*) OVER () AS overall
    FROM citations WHERE registration_state IS NOT NULL AND plate_type IS NOT NULL
)
SELECT ['cell', 'state', 'type', 'grand'][grouping(s, p) + 1] AS level, coalesce(s, 'All') AS registration_state,
       coalesce(p, 'All') AS plate_type, count(*) AS qty,
       count(*) / if(s IS NULL, max(overall), max(in_state)) AS share_of_state,
       count(*) / if(p IS NULL, max(overall), max(in_type)) AS share_of_type, count(*) / max(overall) AS share_of_all
FROM tickets GROUP BY CUBE (s, p) HAVING count(*) > 0
"""

PLATE_TURNOVER = """
WITH plates AS (
    SELECT DISTINCT registration_state, fiscal_year, plate_id, true AS seen FROM citations
    WHERE registration_state IS NOT NULL AND plate_id IS NOT NULL
)
SELECT registration_state, fiscal_year, count(*) FILTER (a.seen AND b.seen) AS returning_plates,
       count(*) FILTER (b.seen IS NULL) AS new_plates, count(*) FILTER (a.seen IS NULL) AS gone_plates,
       count(*) AS all_plates
FROM plates a
FULL JOIN (SELECT * REPLACE (fiscal_year + 1 AS fiscal_year)
    FROM plates) b USING (registration_state, fiscal_year, plate_id)
WHERE fiscal_year IN (SELECT fiscal_year FROM citations) GROUP BY ALL
"""

CITATION_HOTSPOTS = """
WITH RECURSIVE points AS (
    SELECT summons_number AS id, pos_x::BIGINT AS x, pos_y::BIGINT AS y FROM citations WHERE x + y IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY summons_number ORDER BY pos_x, pos_y) = 1
),
near AS (
    SELECT p.id AS a, q.id AS b FROM points p JOIN points q ON q.x BETWEEN p.x - 200 AND p.x + 200
    WHERE (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= 40000
),
core AS (SELECT a AS id FROM near GROUP BY a HAVING count(*) >= 10),
links AS (SELECT * FROM near WHERE a IN (FROM core) AND b IN (FROM core)),
reached(root, b) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION SELECT root, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS summons_number,
       CASE WHEN a IN (FROM core) THEN 'core' WHEN min(root) IS NULL THEN 'noise' ELSE 'border' END AS kind,
       min(root) AS cluster_id
FROM near LEFT JOIN reached USING (b) GROUP BY a
"""

CITATION_HOUR_TABLE = """
WITH written AS (SELECT try_strptime(issue_date || ' ' || violation_time || 'M', '%m/%d/%Y %I%M%p') AS t
    FROM citations),
tickets AS (SELECT *, isodow(t) AS d, 1 / count(*) OVER (PARTITION BY isodow(t)) AS s FROM written WHERE t IS NOT NULL)
SELECT hour(t)::INT AS hour, sum(if(d = 1, s, 0)) AS monday, sum(if(d = 2, s, 0)) AS tuesday,
       sum(if(d = 3, s, 0)) AS wednesday, sum(if(d = 4, s, 0)) AS thursday, sum(if(d = 5, s, 0)) AS friday,
       sum(if(d = 6, s, 0)) AS saturday, sum(if(d = 7, s, 0)) AS sunday
FROM tickets GROUP BY 1
"""
