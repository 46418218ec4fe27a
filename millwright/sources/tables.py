"""Schemas and readers for the jobs' Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from millwright.columns import quoted
from millwright.runtime import repartition_small_scan

SCHEMAS = {
    "vehicle_models": """
        mto_sk long, mdl_yr int, fctry_cd string, mdl_nm string, dest_cd string, trim_nm string, cylinders int,
        horsepower double, weight double, mpg double""",
    "vehicles": "vin_sk long, vin string, mto_sk long, af_off_dt date, rtl_sls_dt date, state_cd string",
    "claims": """
        clm_sk long, clm_no string, vin_sk long, dealer_no string, ro_dt date, load_ts timestamp_ntz,
        fail_part_no string, camp_cd string, subl_01_cd string, subl_02_cd string, days_to_fail int, miles_to_fail int,
        part_cost_usd string, labor_hours double, labor_cost_usd double, handling_cost_usd double,
        usd_remb_clm_amt double, contdesc string, text_cluster_family string, symp_class_nm string, final_target int""",
    "replacements": """
        clm_sk long, repl_part_no string, shrt_part_no string, repl_part_qty int, adj_part_qty int,
        vhcl_dest_cd string""",
    "build_records": "record_id long, doc string",
    "plant_readings": """
        reading_id long, meter_id long, plant_location string, ts timestamp_ntz, received_ts timestamp_ntz,
        value double""",
    "citations": """
        summons_number long, fiscal_year int, plate_id string, registration_state string, plate_type string,
        issue_date string, violation_time string, violation_code int, violation_description string,
        violation_county string, street_name string, intersecting_street string, vehicle_body_type string,
        vehicle_make string, vehicle_color string, vehicle_year int, pos_x int, pos_y int""",
    "trips": """
        trip_id long, starttime timestamp_ntz, stoptime timestamp_ntz, bikeid string, tripduration double,
        from_station_id string, to_station_id string, usertype string, gender string, birthyear int""",
    "staff_pay": """
        pay_id long, employee_id long, salary_year int, last_name string, first_name string, district_name string,
        county string, job_description string, days_worked int, hours_worked_per_day double, pay_amount double""",
    "reviews": """
        review_id long, product_id long, user_id long, score double, helpfulness string, review_time timestamp_ntz,
        summary string, text string""",
    "feed_lines": "line_id long, received_ts timestamp_ntz, line string",
    "landed_files": """
        file_id long, folder string, file_name string, fetched_ts timestamp_ntz, body string, packed binary""",
    "orders": """
        o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string""",
    "customer": "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "events": "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string",
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns, so that missing values have a single representation."""
    floats = [
        (name, dtype) for name, dtype in df.dtypes if dtype in ("float", "double")
    ]
    return df.withColumns(
        {
            name: expr(f"nanvl({quoted(name)}, CAST(NULL AS {dtype}))")
            for name, dtype in floats
        }
    )


def read_parquet(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (),
    schema: str | None = None,
) -> DataFrame:
    """Read a Parquet file, directory or glob, replacing NaN with null. The schema is inferred if not given."""
    df = spark.read.load(path, "parquet", schema)
    return nan_to_null(df.select(*columns) if columns else df)


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table with its declared schema, optionally selecting only ``columns``."""
    return read_parquet(spark, table_path(data_dir, name), columns, SCHEMAS[name])


def distinct_claims(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``clm_sk`` and the given columns of each warranty claim, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "claims", "clm_sk", *columns).distinct()


def distinct_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``reading_id`` and the given columns of each meter reading, deduplicating redelivered rows."""
    return read_table(
        spark, data_dir, "plant_readings", "reading_id", *columns
    ).distinct()


def distinct_trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``trip_id`` and the given columns of each trip, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "trips", "trip_id", *columns).distinct()


def landed_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read one folder's downloaded files: ``file_id``, ``file_name``, ``fetched_ts`` and ``body`` or ``packed``."""
    return repartition_small_scan(
        read_table(spark, data_dir, "landed_files").filter(col("folder") == folder)
    )
