"""School payroll: the yearly pay report, corrections and rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, trim, try_divide, upper
from pyspark.sql.types import StructType

from millwright.columns import desc
from millwright.functions.conditional import map_values, present
from millwright.functions.numbers import clip, exact_sum
from millwright.operators.aggregates import bin_quantile, group_aggregate
from millwright.operators.lookup import join_group_stats
from millwright.operators.reshape import pivot_table
from millwright.operators.selection import delete_where, update_where
from millwright.operators.sorting import ranked_report
from millwright.operators.windows import rank_of_value, value_ranks
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.sinks import build_csv_options, write_csv
from millwright.sources.stored import JobOutput
from millwright.sources.tables import read_table

TEACHER_SCHEMA = """
    salary_year int, district_name string, county string, days_worked int, hours_worked_per_day double,
    pay_amount double
"""
NULL_MARKER = r"\N"

JOB_GROUPS = {
    "Teacher Assignment": "teaching",
    "Classroom Aide": "teaching",
    "Bus Operator": "support",
    "Custodian": "support",
    "Principal": "leadership",
}


def extract_teachers(spark: SparkSession, data_dir: str, job_output: JobOutput) -> None:
    """Write the teacher payroll rows to a staging CSV for the pay report."""
    teachers = read_table(spark, data_dir, "staff_pay").filter(
        col("job_description") == "Teacher Assignment"
    )
    write_csv(
        teachers.select(*StructType.fromDDL(TEACHER_SCHEMA).names),
        job_output.path("teachers"),
        null=NULL_MARKER,
    )


def rank_districts(job_output: JobOutput, top: int = 20) -> DataFrame:
    """Rank each year's districts by median full-time teacher pay, reading only the CSV from ``extract_teachers``."""
    teachers = job_output.spark.read.load(
        job_output.path("teachers"),
        "csv",
        TEACHER_SCHEMA,
        **build_csv_options(null=NULL_MARKER),
    )
    full_time = teachers.filter(
        "days_worked >= 180 AND hours_worked_per_day >= 7"
    ).filter(present("district_name", "pay_amount"))
    medians = {
        "median_hrly_rate": expr("pay_amount / (days_worked * hours_worked_per_day)"),
        "median_pay": col("pay_amount"),
    }
    order_by = [desc("median_pay"), "district_name", "county"]
    report = ranked_report(
        full_time, "salary_year", "district_name", medians, "county", order_by, top
    )
    return report.select(
        "salary_year",
        "position",
        "district_name",
        "county",
        *medians,
        col("row_qty").alias("teacher_count"),
    )


def teacher_pay_report(
    spark: SparkSession, data_dir: str, top: int = 20, output: str | None = None
) -> DataFrame:
    """Run the teacher pay ETL and publish each year's highest-paying districts as ``top_districts``."""
    job_output = JobOutput(spark, output)
    extract_teachers(spark, data_dir, job_output)
    return job_output.publish("top_districts", rank_districts(job_output, top))


def staff_pay_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply idempotent corrections to the stored ``payroll`` table, initializing it from the source on the first run.

    Delete rows with zero days worked, standardize names, replace zero hours with null, and add the job group and a
    flag for above-mean pay.
    """
    job_output = JobOutput(spark, output)
    payroll = (
        job_output.read("payroll")
        if job_output.has("payroll")
        else read_table(spark, data_dir, "staff_pay")
    )
    valid_rows = delete_where(payroll, "days_worked = 0")
    mean_pay = clip(
        try_divide(exact_sum("pay_amount"), count("pay_amount")),
        F.min("pay_amount"),
        F.max("pay_amount"),
    )
    corrected = update_where(
        valid_rows, "hours_worked_per_day = 0", hours_worked_per_day=None
    ).withColumns(
        {
            "last_name": upper(trim("last_name")),
            "first_name": upper(trim("first_name")),
            "job_group": map_values("job_description", JOB_GROUPS),
            "above_mean": col("pay_amount") > valid_rows.agg(mean_pay).scalar(),
        }
    )
    output_cols = [
        "pay_id",
        "last_name",
        "first_name",
        "job_group",
        "days_worked",
        "hours_worked_per_day",
        "pay_amount",
        "above_mean",
    ]
    return job_output.publish("payroll", corrected).select(*output_cols)


def staff_pay_ranks(
    spark: SparkSession, data_dir: str, min_staff: int = 5
) -> DataFrame:
    """Compute the district rank, yearly quartile and year-over-year change of each employee's annual pay."""
    district_keys = ["salary_year", "district_name"]
    pay_records = read_table(spark, data_dir, "staff_pay").filter(
        present("district_name", "pay_amount")
    )
    totals = checkpoint_to_parquet(
        group_aggregate(
            pay_records,
            [*district_keys, "employee_id"],
            pay=F.round(exact_sum("pay_amount"), 2),
        )
    )
    prev_year_window = (
        Window.partitionBy("district_name", "employee_id")
        .orderBy("salary_year")
        .rangeBetween(-1, -1)
    )
    with_quartile = bin_quantile(totals, "pay", 4, "salary_year", "pay_quartile")
    with_raise = with_quartile.withColumn(
        "pay_raise", F.round(col("pay") - F.max("pay").over(prev_year_window), 2)
    )
    ranks = value_ranks(totals, "pay", district_keys, descending=True).filter(
        col("n") >= min_staff
    )
    ranks = join_group_stats(
        ranks,
        group_aggregate(totals, district_keys, payroll=exact_sum("pay")),
        district_keys,
    )
    return with_raise.join(ranks, [*district_keys, "pay"]).select(
        *totals.columns,
        rank_of_value("average").alias("avg_rank"),
        rank_of_value("dense").cast("int").alias("dense_pay_rank"),
        try_divide("pay", col("payroll") / col("n")).alias("ratio_to_mean"),
        "pay_quartile",
        "pay_raise",
    )


def district_pay_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pay per district and year, pivoted to one column per job group."""
    pay_records = read_table(spark, data_dir, "staff_pay").withColumn(
        "job_group", map_values("job_description", JOB_GROUPS)
    )
    job_groups = list(dict.fromkeys(JOB_GROUPS.values()))
    return pivot_table(
        pay_records.filter(present("district_name")),
        ["district_name", "salary_year"],
        "job_group",
        "pay_amount",
        names=job_groups,
    )
