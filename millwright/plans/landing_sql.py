"""DuckDB SQL equivalents of the landing file ingestion jobs."""

from millwright.plans.inputs_sql import file_lines_sql, whole
from millwright.plans.landing import COMMERCIAL_CLASSES


def _json_files_sql(folder: str) -> str:
    return f"(SELECT file_id, try_cast(body AS JSON) AS doc FROM landed_files WHERE folder = '{folder}')"


def _shipment_field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


SHIPMENTS_TO_PARQUET = rf"""
WITH lines AS {file_lines_sql("shipments")},
headers AS (
    SELECT file_id, [replace(lower(trim(h)), ' ', '_') FOR h IN string_split(line, ',')] AS header FROM lines
    WHERE line_no = 1
),
bodies AS (
    SELECT *, [if(f IN ('', 'NULL', 'null'), NULL, f) FOR f IN string_split(line, ',')] AS fields FROM lines
    WHERE line_no > 1
)
SELECT regexp_replace(file_name, '\.[^.]*$', '') AS source_file,
       {_shipment_field_sql("supp_no")} AS supp_no, {_shipment_field_sql("asn_no")} AS asn_no,
       try_strptime({_shipment_field_sql("actual_dt")}, '%Y-%m-%d')::DATE AS actual_dt,
       {_shipment_field_sql("actual_time")} AS actual_time, {_shipment_field_sql("trlr_no")} AS trlr_no,
       try_strptime({_shipment_field_sql("trlr_arr_dt")}, '%Y-%m-%d')::DATE AS trlr_arr_dt,
       {_shipment_field_sql("trlr_arr_time")} AS trlr_arr_time,
       {whole(_shipment_field_sql("ordered_qty"), "INT")} AS ordered_qty,
       {whole(_shipment_field_sql("asn_part_qty"), "INT")} AS asn_part_qty,
       {whole(_shipment_field_sql("part_unld_qty"), "INT")} AS part_unld_qty
FROM bodies JOIN headers USING (file_id) WHERE len(fields) = len(header)
"""

_BUILD_DATA = "(SELECT record_id, json_extract(try_cast(doc AS JSON), '$.buildData') AS b FROM build_records)"

FLATTEN_BUILD_RECORDS = f"""
SELECT record_id, b ->> 'vin' AS vin, b ->> 'buildDate' AS build_date, try_cast(b ->> 'year' AS INT) AS model_year,
       b ->> 'make' AS make, b ->> 'model' AS model, b ->> 'plantName' AS plant_name, b ->> 'trimLevel' AS trim_level,
       b ->> '$.dealer.countryCode' AS country_code,
       try_cast(b ->> '$.configuration.radio.capable' AS BOOLEAN) AS radio_capable,
       try_cast(b ->> '$.configuration.phone.capable' AS BOOLEAN) AS phone_capable,
       b ->> '$.invoice.currencyCode' AS currency_code, try_cast(b ->> '$.invoice.price.msrp' AS DOUBLE) AS msrp,
       o ->> 'orderCode' AS order_code, o ->> 'orderType' AS order_type, f ->> 'featureCode' AS feature_code,
       f ->> 'engineerDescription' AS description, f ->> 'familyEngineerDescription' AS family,
       f ->> 'featureGroupType' AS group_type
FROM (
    SELECT *, unnest(json_extract(b, '$.features[*]')) AS f
    FROM (SELECT *, unnest(json_extract(b, '$.invoice.orders[*]')) AS o FROM {_BUILD_DATA})
)
"""

EQUIPMENT_PIVOT = f"""
WITH features AS (
    SELECT *, f ->> 'featureGroupType' AS kind, f ->> 'engineerDescription' AS described
    FROM (SELECT *, unnest(json_extract(b, '$.features[*]')) AS f FROM {_BUILD_DATA})
)
SELECT record_id, b ->> 'vin' AS vin, try_cast(b ->> 'year' AS INT) AS model_year, b ->> 'model' AS model,
       count(*)::INT AS feature_count, min(described) FILTER (kind = 'ENGINE') AS engine,
       min(described) FILTER (kind = 'TRANSMISSION') AS transmission,
       min(described) FILTER (kind = 'DRIVETRAIN') AS drivetrain
FROM features GROUP BY ALL HAVING bool_or(kind IN ('ENGINE', 'TRANSMISSION', 'DRIVETRAIN'))
"""

COMPLAINT_API_LOAD = f"""
SELECT file_id, hit_no::INT AS hit_no, hit ->> '_id' AS complaint_id,
       hit ->> '$._source.date_received' AS date_received,
       hit ->> '$._source.state' AS state, hit ->> '$._source.product' AS product,
       hit ->> '$._source.company' AS company,
       hit ->> '$._source.complaint_what_happened' AS complaint_what_happened
FROM (
    SELECT file_id, unnest(hits) AS hit, generate_subscripts(hits, 1) AS hit_no
    FROM (SELECT file_id, json_extract(doc, '$.hits.hits[*]') AS hits FROM {_json_files_sql("complaint_api")})
)
"""

LABOR_SERIES_LOAD = rf"""
WITH points AS (
    SELECT file_id, s ->> 'seriesID' AS series_id, unnest(json_extract(s, '$.data[*]')) AS p
    FROM (SELECT file_id, unnest(json_extract(doc, '$.Results.series[*]')) AS s FROM {_json_files_sql("labor_series")})
)
SELECT file_id, series_id, make_date((p ->> 'year')::INT, right(p ->> 'period', 2)::INT, 1) AS year_month,
       try_cast(p ->> 'value' AS DOUBLE) AS value,
       CASE WHEN year_month BETWEEN '2001-03-01' AND '2001-11-01' THEN '2001'
            WHEN year_month BETWEEN '2007-12-01' AND '2009-06-01' THEN '2007'
            WHEN year_month BETWEEN '2020-02-01' AND '2020-04-01' THEN '2020' END AS recession
FROM points WHERE regexp_full_match(p ->> 'year', '\d\d\d\d') AND regexp_full_match(p ->> 'period', 'M(0[1-9]|1[012])')
"""

CASE_COUNTS_DAILY = f"""
WITH lines AS (
    SELECT *, [trim(f, '"') FOR f IN regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM {file_lines_sql("case_counts")}
),
cells AS (
    SELECT l.fields[2] AS country, unnest(l.fields[5:]) AS cell, unnest(h.fields[5:]) AS heading
    FROM lines l JOIN lines h ON h.file_id = l.file_id AND h.line_no = 1 WHERE l.line_no > 1
),
totals AS (
    SELECT country, try_strptime(heading, ['%m/%d/%y', '%m/%d/%Y'])::DATE AS report_date,
           coalesce(sum({whole("cell")}), 0)::BIGINT AS cum_qty
    FROM cells WHERE country <> '' AND cell IS NOT NULL AND heading IS NOT NULL GROUP BY ALL
)
SELECT *, cum_qty - lag(cum_qty) OVER (PARTITION BY country ORDER BY report_date) AS new_qty FROM totals
"""

REVIEW_DUMP_LOAD = rf"""
WITH lines AS (
    SELECT *, strpos(line, ': ') AS cut, sum((line = '')::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS run
    FROM {file_lines_sql("review_dumps")}
),
entries AS (
    SELECT file_id, run, if(cut > 0, left(line, cut - 1), 'unknown') AS k,
           arg_max(if(cut > 0, substr(line, cut + 2), line), line_no) AS v
    FROM lines WHERE line <> '' GROUP BY ALL
),
records AS (SELECT file_id, run, map(list(k), list(v)) AS r FROM entries GROUP BY ALL),
typed AS (
    SELECT *, try_cast(r['review/score'] AS DOUBLE) AS score,
           [try_cast(n AS DOUBLE) FOR n IN string_split(regexp_extract(r['review/helpfulness'], '^\d+/\d+$'), '/')]
               AS votes
    FROM records
)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY run))::INT AS record_no,
       r['product/productId'] AS product_id, r['review/userId'] AS user_id, score,
       make_timestamp({whole("r['review/time']")} * 1000000) AS review_time,
       CASE WHEN score > 3 THEN 'positive' WHEN score <= 3 THEN 'negative' END AS sentiment,
       coalesce(votes[2] >= 1 AND votes[1] > 0.75 * votes[2], false) AS helpful,
       r['review/text'] AS text, r['unknown'] AS unknown_line
FROM typed
"""

BROADCAST_COMMERCIAL_RATIO = rf"""
WITH logs AS (
    SELECT f[2] AS channel, trim(f[4], ' ') IN {tuple(COMMERCIAL_CLASSES)} AS commercial,
           CASE WHEN regexp_matches(f[5], '^\d\d:\d\d:\d\d')
                THEN f[5][1:2]::INT * 3600 + f[5][4:5]::INT * 60 + f[5][7:8]::INT ELSE 0 END AS lasted
    FROM (SELECT string_split(line, '|') AS f FROM {file_lines_sql("broadcast")} WHERE line_no > 1)
    WHERE len(f) = 5 AND f[2] <> ''
)
SELECT channel, sum(if(commercial, lasted, 0))::BIGINT AS duration_commercial, sum(lasted)::BIGINT AS duration_total,
       coalesce(duration_commercial / nullif(duration_total, 0), 0) AS commercial_ratio
FROM logs GROUP BY channel
"""

FRIEND_AFFILIATIONS = f"""
WITH lines AS (
    SELECT f[1] AS person, nullif(f[2], '') AS team, f[3:] AS friends
    FROM (SELECT [trim(x, ' ') FOR x IN string_split(line, ',')] AS f FROM {file_lines_sql("friends")})
    WHERE len(f) >= 2 AND f[1] <> ''
),
mentions AS (
    SELECT friend AS person, count(*) FILTER (team = 'Herons') AS herons, count(*) FILTER (team = 'Otters') AS otters
    FROM (SELECT person AS author, team, unnest(friends) AS friend FROM lines)
    WHERE friend NOT IN ('', author) GROUP BY friend
)
SELECT person, team, coalesce(herons, 0) AS herons, coalesce(otters, 0) AS otters
FROM (SELECT person, min(team) AS team FROM lines GROUP BY person) FULL JOIN mentions USING (person)
"""
