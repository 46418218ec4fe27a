"""Parking citation jobs: clean, merge and analyze the yearly extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    col,
    concat,
    count,
    date_format,
    expr,
    format_string,
    isnotnull,
    isnull,
    lag,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    year,
)

from millwright.functions.conditional import present
from millwright.functions.dates import date_parts, parse_date, parse_datetime
from millwright.functions.nested import evaluate_once
from millwright.functions.numbers import parse_decimal
from millwright.functions.strings import zero_pad
from millwright.ml.dbscan import dbscan
from millwright.operators.aggregates import group_aggregate
from millwright.operators.cleaning import clean_by_null_tier, collapse_rare, deduplicate
from millwright.operators.joins import Dimension, enrich, join_semi, normalize_to_star
from millwright.operators.lookup import join_group_stats
from millwright.operators.quality import profile
from millwright.operators.reshape import crosstab, margins
from millwright.operators.sets import turnover
from millwright.operators.stats.significance import brown_forsythe, welch_t_test
from millwright.operators.timeseries.holidays import working_days
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.formats import parse_delimited_rows, get_field_by_name
from millwright.sources.merging import BucketedTable, KeyBuckets
from millwright.sources.sinks import write_csv, write_partitioned
from millwright.sources.stored import JobOutput
from millwright.sources.tables import landed_files, read_table

MAIN_PLATE_TYPES = ("PAS", "COM")
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

# Number of public holidays that fall on working days, by month of the year.
HOLIDAYS_PER_MONTH = {1: 1, 2: 1, 5: 1, 7: 1, 9: 1, 10: 1, 11: 3, 12: 2}

PUBLISHED_COLUMNS = [
    "summons_number",
    "plate_id",
    "plate_type",
    "issue_date",
    "month_year",
    "violation_description",
    "violation_county",
    "intersecting_street",
    "vehicle_make",
    "vehicle_color",
    "vehicle_year",
]

DIMENSIONS = {
    "vehicle_key": ["vehicle_make", "vehicle_body_type", "vehicle_color"],
    "place_key": ["violation_county", "street_name"],
}


def _issue_date() -> Column:
    return parse_date("issue_date", "MM/dd/yyyy")


def citations_clean_publish(
    spark: SparkSession,
    data_dir: str,
    after: str = "2014-01-01",
    through: str = "2017-12-31",
    output: str | None = None,
) -> DataFrame:
    """Clean the combined extracts based on each column's null rate and write ``citations``, partitioned by month.

    Uncommon plate types and colors that occur only once are mapped to Other. Returns the main columns read back from
    the written table; any column dropped for its high null rate is returned as null.
    """
    raw = read_table(spark, data_dir, "citations")
    cleaned = clean_by_null_tier(raw, use_commonest="vehicle_color")
    if "plate_type" in cleaned.columns:
        cleaned = collapse_rare(cleaned, "plate_type", keep=MAIN_PLATE_TYPES)
    if "vehicle_color" in cleaned.columns:
        cleaned = collapse_rare(cleaned, "vehicle_color", counted_on=raw)
    filtered = (
        cleaned.withColumn(
            "issue_date",
            (
                _issue_date()
                if "issue_date" in cleaned.columns
                else lit(None).cast("date")
            ),
        )
        .filter((col("issue_date") > after) & (col("issue_date") <= through))
        .withColumn("month_year", date_format("issue_date", "yyyyMM"))
    )
    published = write_partitioned(
        filtered, JobOutput(spark, output).path("citations"), "month_year"
    )
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in raw.dtypes
        if name not in published.columns
    }
    return published.withColumns(missing_cols).select(*PUBLISHED_COLUMNS)


def citations_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw extracts: null count, distinct count and most frequent value per column."""
    return profile(read_table(spark, data_dir, "citations"))


def _summons_table(job_output: JobOutput, bucket_width: int) -> BucketedTable:
    buckets = KeyBuckets("summons_number", bucket_width)
    return BucketedTable(
        job_output.spark, job_output.path("summonses"), "summons_number", buckets
    )


def citations_latest_merge(
    spark: SparkSession,
    data_dir: str,
    fiscal_years: Sequence[int] = (),
    bucket_width: int = 1 << 22,
    output: str | None = None,
) -> DataFrame:
    """Upsert yearly extracts (all by default) into the ``summonses`` table, keeping the latest version of each summons.

    Each stored row tracks its source row count per extract, so the merge is idempotent and independent of the order
    in which extracts are loaded. If an extract has grown, its new count replaces the stored one.

    The table is range-partitioned into buckets of ``bucket_width`` summons numbers. Numbers are issued sequentially,
    so an extract rewrites only the partitions for its own year and for the summonses that it corrects.
    """
    value_cols = ["issue_date", "plate_id", "violation_code", "vehicle_color"]
    precedence = struct(
        -col("fiscal_year"),
        *[key for name in value_cols for key in (isnull(name), col(name))],
    )
    latest_aggs = {
        "fiscal_year": F.max("fiscal_year"),
        **{name: F.min(precedence)[name] for name in value_cols},
    }
    tickets = read_table(spark, data_dir, "citations")
    if fiscal_years:
        tickets = tickets.filter(col("fiscal_year").isin(list(fiscal_years)))
    incoming = group_aggregate(
        tickets.withColumn("extract", col("fiscal_year")),
        ["summons_number", "extract"],
        **latest_aggs,
        extracts=array(struct("extract", count("*").alias("versions"))),
    ).drop("extract")

    def merge_versions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        unioned = existing.withColumn("new", lit(False)).union(
            updates.withColumn("new", lit(True))
        )
        stored, new = (
            expr(f"flatten(collect_list(extracts) FILTER (WHERE {cond}))")
            for cond in ("NOT new", "new")
        )
        retained = F.filter(
            "stored", lambda entry: ~array_contains("new.extract", entry["extract"])
        )
        merged = group_aggregate(
            unioned, "summons_number", **latest_aggs, stored=stored, new=new
        )
        return merged.select(
            "summons_number",
            *latest_aggs,
            sort_array(concat(retained, "new")).alias("extracts"),
        )

    table = _summons_table(JobOutput(spark, output), bucket_width)
    table.merge(incoming, merge_versions)
    version_count = aggregate(
        "extracts.versions", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return table.read(incoming.schema).select(
        "summons_number", *latest_aggs, version_count.alias("versions")
    )


def citations_retention(
    spark: SparkSession,
    data_dir: str,
    keep_from: int = 2015,
    plates_from: int = 2016,
    bucket_width: int = 1 << 22,
    output: str | None = None,
) -> DataFrame:
    """Apply the retention policy to the ``summonses`` table in place and count the remaining rows per fiscal year.

    Summonses last seen before ``keep_from`` are deleted, and ``plate_id`` is nulled for those before ``plates_from``.
    Only affected partitions are rewritten, so a rerun rewrites none. If the table does not exist, it is first built
    from the extracts. Old partition versions remain under ``_versions`` until the table owner clears that directory.
    """
    job_output = JobOutput(spark, output)
    table = _summons_table(job_output, bucket_width)
    if not job_output.has("summonses"):
        citations_latest_merge(
            spark, data_dir, bucket_width=bucket_width, output=job_output.root
        )
    table.delete_where(col("fiscal_year") < keep_from)
    table.update_where(
        (col("fiscal_year") < plates_from) & isnotnull("plate_id"), plate_id=None
    )
    retained = table.read("fiscal_year int, plate_id string")
    return group_aggregate(
        retained, "fiscal_year", summonses=count("*"), with_plate=count("plate_id")
    )


def citation_monthly_trend(
    spark: SparkSession,
    data_dir: str,
    first: str = "2014-01-01",
    last: str = "2017-06-01",
    output: str | None = None,
) -> DataFrame:
    """Compute monthly ticket volume with its growth, moving average, working days and correlation with temperature.

    The result is also exported as gzipped, pipe-delimited text under ``monthly_trend``.
    """
    calendar = sequence(
        to_date(lit(first)), to_date(lit(last)), expr("INTERVAL 1 MONTH")
    )
    months = (
        spark.tvf.explode(calendar)
        .toDF("month")
        .withColumn("month_year", date_format("month", "yyyyMM"))
    )
    daily_counts = (
        read_table(spark, data_dir, "citations").groupBy("issue_date").count()
    )
    monthly_counts = group_aggregate(
        daily_counts.withColumn("month", trunc(_issue_date(), "month")),
        "month",
        citation_qty=F.sum("count"),
    )
    stations = parse_delimited_rows(
        landed_files(spark, data_dir, "weather").select("body")
    ).withColumn("month_year", get_field_by_name("monthyear"))
    weather = group_aggregate(
        stations, "month_year", mean_temp=avg(parse_decimal(get_field_by_name("temp")))
    )
    monthly = (
        months.join(monthly_counts, "month", "left")
        .join(weather, "month_year", "left")
        .fillna(0, ["citation_qty"])
    )
    # Unpartitioned windows are safe here because there is only one row per month.
    month_window = Window.orderBy("month")
    rolling_window = month_window.rowsBetween(-2, 0)
    global_window = Window.partitionBy()
    trend = monthly.select(
        "month_year",
        "citation_qty",
        (try_divide("citation_qty", lag("citation_qty").over(month_window)) - 1).alias(
            "pct_change"
        ),
        when(
            count("*").over(rolling_window) == 3,
            avg("citation_qty").over(rolling_window),
        ).alias("moving_avg"),
        working_days("month", HOLIDAYS_PER_MONTH).alias("working_days"),
        "mean_temp",
        _pearson("citation_qty", "mean_temp", global_window).alias("temp_corr"),
    )
    path = JobOutput(spark, output).path("monthly_trend")
    return write_csv(
        trend, path, n_files=1, sep="|", header=False, null="NULL", compression="gzip"
    )


def _pearson(x: str, y: str, rows: WindowSpec) -> Column:
    return try_divide(
        regr_sxy(y, x).over(rows),
        sqrt(regr_sxx(y, x).over(rows) * regr_syy(y, x).over(rows)),
    )


def vehicle_age_tests(
    spark: SparkSession, data_dir: str, newest_year: int = 2018
) -> DataFrame:
    """Compare the age variance (Brown-Forsythe) and mean age (Welch) of ticketed passenger and commercial vehicles."""
    tickets = read_table(spark, data_dir, "citations").filter(
        col("plate_type").isin(*MAIN_PLATE_TYPES)
        & col("vehicle_year").between(1, newest_year)
    )
    ages = checkpoint_to_parquet(
        tickets.select(
            "plate_type", (year(_issue_date()) - col("vehicle_year")).alias("age")
        ).filter("age >= 0")
    )
    variance_test = brown_forsythe(ages, "age", "plate_type").select(
        col("f_stat").alias("bf_f"), col("p_value").alias("bf_p")
    )
    summary_cols = ["n_pas", "n_com", "mean_pas", "mean_com"]
    welch_cols = ["welch_t", "welch_df", "welch_p"]
    mean_test = welch_t_test(ages, "age", "plate_type", MAIN_PLATE_TYPES).toDF(
        *summary_cols, *welch_cols
    )
    return join_group_stats(mean_test, variance_test).select(
        *summary_cols, *variance_test.columns, *welch_cols
    )


def citations_to_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the tickets as a star schema (``fact``, ``vehicle`` and ``place``) and return the denormalized rows."""
    attributes = [name for columns in DIMENSIONS.values() for name in columns]
    padded_code = zero_pad("violation_code", 3).alias("violation_code")
    fact, dimensions = normalize_to_star(
        read_table(spark, data_dir, "citations").select(
            "summons_number", padded_code, *attributes
        ),
        DIMENSIONS,
    )
    job_output = JobOutput(spark, output)
    published_dims = [
        Dimension(job_output.publish(key.removesuffix("_key"), table), key)
        for key, table in dimensions.items()
    ]
    return enrich(job_output.publish("fact", fact), published_dims).select(
        *fact.columns, *attributes
    )


def citation_crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by registration state and plate type, with marginal totals and each count's share of them."""
    state_col = "registration_state"
    type_col = "plate_type"
    counts = group_aggregate(
        read_table(spark, data_dir, "citations"),
        [state_col, type_col],
        dropna=True,
        tickets=count("*"),
    )
    table = checkpoint_to_parquet(
        margins(
            counts,
            state_col,
            type_col,
            levels=("cell", "state", "type", "grand"),
            qty=F.sum("tickets"),
        )
    )

    def compute_share(column: str, subtotal_level: str) -> Column:
        return col("qty") / F.max("qty").over(
            Window.partitionBy(column, col("level").isin("cell", subtotal_level))
        )

    return table.withColumns(
        {
            "share_of_state": compute_share(state_col, "state"),
            "share_of_type": compute_share(type_col, "type"),
            "share_of_all": col("qty") / table.agg(F.max("qty")).scalar(),
        }
    )


def plate_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning, new and churned ticketed plates year over year, by state."""
    tickets = read_table(
        spark, data_dir, "citations", "registration_state", "fiscal_year", "plate_id"
    )
    changes = turnover(
        tickets.filter(present("registration_state", "plate_id")),
        "plate_id",
        "fiscal_year",
        "registration_state",
    )
    count_cols = [
        col(status).alias(f"{status}_plates")
        for status in ("returning", "new", "gone", "all")
    ]
    return join_semi(changes, tickets, "fiscal_year").select(
        "registration_state", "fiscal_year", *count_cols
    )


def citation_hotspots(
    spark: SparkSession, data_dir: str, metres: float = 200, min_tickets: int = 10
) -> DataFrame:
    """Find arbitrarily shaped ticket hotspots with DBSCAN and label the remaining summonses as noise."""
    coord_cols = ["pos_x", "pos_y"]
    points = read_table(
        spark, data_dir, "citations", "summons_number", *coord_cols
    ).filter(present(*coord_cols))
    return dbscan(
        checkpoint_to_parquet(deduplicate(points, "summons_number", coord_cols)),
        "summons_number",
        coord_cols,
        metres,
        min_tickets,
    )


def citation_hour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate tickets by hour and day of the week, as a share of each day's total."""
    issued_at = parse_datetime(
        format_string("%s %sM", "issue_date", "violation_time"), "MM/dd/yyyy hhmma"
    )
    tickets = read_table(spark, data_dir, "citations").withColumn(
        "written", evaluate_once(issued_at)
    )
    time_parts = tickets.select(*date_parts("written", ["hour", "day_name"]))
    return crosstab(
        time_parts,
        "hour",
        "day_name",
        "column",
        {day: day.lower() for day in DAY_NAMES},
    )
