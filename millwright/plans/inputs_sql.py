"""SQL fragments that several of the DuckDB restatements share."""

CLAIMS = "(SELECT DISTINCT * FROM claims)"
READINGS = "(SELECT DISTINCT * FROM plant_readings)"
TRIPS = "(SELECT DISTINCT * FROM trips)"
VEHICLES = "(SELECT * FROM vehicles JOIN vehicle_models USING (mto_sk))"

MEASURE_LIST = "days_to_fail, miles_to_fail, labor_hours, labor_cost_usd, handling_cost_usd, usd_remb_clm_amt"
COMPLETE_CLAIMS = f"(SELECT * FROM {CLAIMS} WHERE list_count([{MEASURE_LIST}]) = 6)"

PART_COST = "try_cast(translate(part_cost_usd, '$,', '') AS DOUBLE)"
ISSUE_DATE = "try_strptime(issue_date, '%m/%d/%Y')::DATE"
WORDS = r"regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN_]+')"

DAILY_METER_SERIES = f"""(
    WITH daily AS (SELECT meter_id, ts::DATE AS reading_date, fsum(value) AS y FROM {READINGS} GROUP BY ALL),
    calendar AS (
        SELECT meter_id, unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE
               AS reading_date
        FROM daily GROUP BY meter_id
    )
    SELECT meter_id, reading_date, coalesce(y, 0) AS y, count(*) OVER (PARTITION BY meter_id) AS n,
           row_number() OVER (PARTITION BY meter_id ORDER BY reading_date) AS t
    FROM calendar LEFT JOIN daily USING (meter_id, reading_date)
)"""


def file_lines_sql(folder: str) -> str:
    """The lines of the downloaded files of a folder, numbered from 1 within each file."""
    return rf"""(
        SELECT file_id, file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files WHERE folder = '{folder}')
    )"""


def whole(text: str, dtype: str = "BIGINT") -> str:
    """Text read as a whole number, or null."""
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?\d+ *') THEN try_cast({text} AS {dtype}) END"
