"""Build dirty test tables with extra nulls, NaNs, duplicate rows, and hot keys covering a third of their table."""

from pathlib import Path

import duckdb

# Columns excluded from null and NaN injection.
NON_NULL_COLUMNS = {
    "vehicle_models": "mto_sk mdl_yr fctry_cd mdl_nm dest_cd",
    "vehicles": "vin_sk vin mto_sk af_off_dt rtl_sls_dt",
    "claims": "clm_sk clm_no dealer_no load_ts",
    "replacements": "clm_sk",
    "build_records": "record_id",
    "plant_readings": "reading_id meter_id plant_location ts received_ts",
    "citations": "summons_number fiscal_year",
    "trips": "trip_id starttime from_station_id usertype",
    "staff_pay": "pay_id employee_id salary_year",
    "reviews": "review_id product_id review_time",
    "feed_lines": "line_id received_ts line",
    "landed_files": "file_id folder file_name fetched_ts",
    "orders": "o_orderkey",
    "customer": "c_custkey",
    "nation": "n_nationkey",
    "events": "event_id",
    "documents": "doc_id",
    "embeddings": "vec_id",
    "pages": "page_id",
    "labels": "doc_id",
}

HOT_KEYS = {
    "claims": {"fail_part_no": "'12345'"},
    "replacements": {"clm_sk": "7"},
    "plant_readings": {"meter_id": "2"},
    "citations": {"plate_id": "'BLANK'"},
    "trips": {"from_station_id": "'HUB-01'", "to_station_id": "'T0000-01'"},
    "staff_pay": {"district_name": "'Central'"},
    "orders": {"o_custkey": "5"},
    "events": {"user_id": "3"},
}

TABLES_WITH_DUPLICATES = [
    "claims",
    "replacements",
    "plant_readings",
    "citations",
    "trips",
    "events",
    "nation",
]


def write_dirty_tables(source_dir: str, target_dir: Path) -> str:
    """Write the dirty tables and return their directory. Duplicate rows in the source remain duplicates."""
    connection = duckdb.connect()
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = connection.sql(f"FROM '{source_dir}/{name}.parquet'")
        key = non_null_columns.split()[0]
        select_exprs = []
        for column, dtype in zip(table.columns, map(str, table.types)):
            expr = column
            hash_expr = f"md5_number_lower({key} || '{column}')"
            if hot_key := HOT_KEYS.get(name, {}).get(column):
                expr = (
                    f"if(md5_number_lower({key}::VARCHAR) % 3 = 0, {hot_key}, {expr})"
                )
            if column not in non_null_columns.split():
                missing_value = "'NaN'" if dtype == "DOUBLE" else "NULL"
                expr = f"CASE {hash_expr} % 100 WHEN 0 THEN NULL WHEN 1 THEN {missing_value} ELSE {expr} END"
            select_exprs.append(f"{expr} AS {column}")
        query = f"SELECT {', '.join(select_exprs)} FROM '{source_dir}/{name}.parquet' original"
        duplicates_sql = (
            f"UNION ALL {query} WHERE original.{key} % 17 = 0"
            if name in TABLES_WITH_DUPLICATES
            else ""
        )
        connection.execute(
            f"COPY ({query} {duplicates_sql}) TO '{target_dir}/{name}.parquet'"
        )
    return str(target_dir)
