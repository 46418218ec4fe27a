"""Ingestion jobs for landed files: archives, CSVs with schema drift, API responses, web pages and text dumps."""

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    array_size,
    arrays_overlap,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    get,
    inline,
    isnull,
    lag,
    length,
    lit,
    make_date,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    substring,
    trim,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DateType, IntegralType, StructType

from millwright.functions.conditional import any_of, is_true, present
from millwright.functions.dates import from_epoch, parse_date, parse_duration
from millwright.functions.nested import evaluate_once, map_access
from millwright.functions.numbers import (
    UNSIGNED_DECIMAL,
    parse_decimal,
    parse_number,
    parse_integer,
)
from millwright.functions.strings import file_stem, regex_group, split_lines, strip
from millwright.operators.aggregates import (
    conditional_share,
    group_aggregate,
    group_having,
)
from millwright.operators.cleaning import deduplicate
from millwright.operators.joins import join_anti, tag_intervals
from millwright.operators.reshape import flatten_nested
from millwright.operators.similarity.graphs import neighbor_label_counts
from millwright.operators.stats.curves import fit_curves
from millwright.operators.text.pages import html_table_rows
from millwright.runtime import checkpoint_to_parquet, repartition_small_scan
from millwright.sources.archives import read_archive_lines, unpack_lines
from millwright.sources.files import read_text
from millwright.sources.formats import (
    parse_delimited_rows,
    parse_json_documents,
    parse_key_value_records,
    get_field_by_name,
)
from millwright.sources.sinks import write_compact, write_csv
from millwright.sources.stored import JobOutput
from millwright.sources.tables import landed_files, read_table

# Owner complaint record layout: the expected field count and the 1-based positions of the fields used.
COMPLAINT_FIELD_COUNT = 49
COMPLAINT_FIELDS = {
    "cmplid": 1,
    "make": 4,
    "model": 5,
    "model_year": 6,
    "crash": 7,
    "fail_date": 8,
    "fire": 9,
    "injured": 10,
    "deaths": 11,
    "description": 20,
    "police_report": 22,
    "medical_attention": 48,
    "towed": 49,
}

SHIPMENT_SCHEMA = (
    "supp_no string, asn_no string, actual_dt date, actual_time string, trlr_no string, trlr_arr_dt date, "
    "trlr_arr_time string, ordered_qty int, asn_part_qty int, part_unld_qty int"
)

BUILD_DOCUMENT_SCHEMA = """buildData struct<
    vin: string, buildDate: string, year: double, make: string, model: string, plantName: string, trimLevel: string,
    dealer: struct<countryCode: string>,
    configuration: struct<radio: struct<capable: boolean>, phone: struct<capable: boolean>>,
    invoice: struct<
        currencyCode: string, price: struct<msrp: double>, orders: array<struct<orderCode: string, orderType: string>>
    >,
    features: array<struct<
        featureCode: string, engineerDescription: string, familyEngineerDescription: string, featureGroupType: string
    >>
>"""

# Maps flattened build document paths to output column names.
BUILD_COLUMNS = {
    "buildDate": "build_date",
    "year": "model_year",
    "plantName": "plant_name",
    "trimLevel": "trim_level",
    "dealer_countryCode": "country_code",
    "configuration_radio_capable": "radio_capable",
    "configuration_phone_capable": "phone_capable",
    "invoice_currencyCode": "currency_code",
    "invoice_price_msrp": "msrp",
    "invoice_orders_orderCode": "order_code",
    "invoice_orders_orderType": "order_type",
    "features_featureCode": "feature_code",
    "features_engineerDescription": "description",
    "features_familyEngineerDescription": "family",
    "features_featureGroupType": "group_type",
}

EQUIPMENT_COLUMNS = {
    "ENGINE": "engine",
    "TRANSMISSION": "transmission",
    "DRIVETRAIN": "drivetrain",
}

SEARCH_RESPONSE_SCHEMA = """hits struct<hits: array<struct<
    _id: string,
    _source: struct<date_received: string, state: string, product: string, company: string,
    complaint_what_happened: string>
>>>"""

SERIES_RESPONSE_SCHEMA = """Results struct<series: array<struct<
    seriesID: string, data: array<struct<year: string, period: string, value: string>>
>>>"""

# Start and end months of US recessions since 2000.
RECESSIONS = {
    "2001": ("2001-03-01", "2001-11-01"),
    "2007": ("2007-12-01", "2009-06-01"),
    "2020": ("2020-02-01", "2020-04-01"),
}

# Broadcast log program classes that count as advertising.
COMMERCIAL_CLASSES = ["COM", "PRC", "PGI", "PRO", "LOC", "SPO", "MER", "SOL"]


def _load_file_bodies(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return landed_files(spark, data_dir, folder).select("file_id", "body")


def _parse_owner_complaints(lines: DataFrame) -> DataFrame:
    """Parse lines into columns, keeping the archive's ``readable`` flag and marking malformed lines as ``skipped``."""
    field_cols = {
        name: nullif(get("fields", position - 1), lit(""))
        for name, position in COMPLAINT_FIELDS.items()
    }
    count_cols = {
        name: zeroifnull(parse_integer(name, "int")) for name in ("injured", "deaths")
    }
    return (
        lines.filter("line IS DISTINCT FROM ''")
        .withColumn("fields", evaluate_once(split("line", "\t")))
        .withColumns(
            {**field_cols, "skipped": array_size("fields") != COMPLAINT_FIELD_COUNT}
        )
        .withColumns(count_cols)
    )


def serious_complaints_export(
    spark: SparkSession,
    data_dir: str,
    make: str = "QUORVANE",
    since: str = "201603",
    archive_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one make's recent owner complaints that involve injury, death, a crash, a fire, a police report or towing.

    Writes CSV to ``serious_complaints``. Unreadable archives and malformed lines are counted in ``load_report`` without
    failing the job. Reads the landed archives by default. If ``archive_folder`` is set, reads archives of any size from
    that folder and uses path hashes as file IDs.
    """
    member_options = "*.txt", "iso-8859-1"
    if archive_folder:
        lines = read_archive_lines(spark, archive_folder, *member_options).withColumn(
            "file_id", xxhash64("archive")
        )
    else:
        lines = unpack_lines(
            landed_files(spark, data_dir, "complaints"), *member_options
        )
    complaints = _parse_owner_complaints(lines)
    has_incident = any_of(
        col(flag) == "Y"
        for flag in ("crash", "fire", "police_report", "medical_attention", "towed")
    )
    is_serious = has_incident | (col("injured") > 0) | (col("deaths") > 0)
    matches_filter = (
        (col("make") == make) & (col("fail_date") >= str(since)) & is_serious
    )
    is_corrupt = col("skipped") | ~col("readable")
    columns = [
        "file_id",
        "cmplid",
        "model",
        "model_year",
        "fail_date",
        "injured",
        "deaths",
        "description",
    ]
    candidates = checkpoint_to_parquet(
        complaints.filter(matches_filter | is_corrupt).select(
            *columns, "readable", "skipped"
        )
    )

    job_output = JobOutput(spark, output)
    error_counts = {
        "unreadable_archives": count_if(~col("readable")),
        "skipped_lines": count_if("skipped"),
    }
    job_output.publish("load_report", group_aggregate(candidates, (), **error_counts))
    valid_complaints = candidates.filter(~is_corrupt).select(*columns)
    write_csv(valid_complaints, job_output.path("serious_complaints"))
    return valid_complaints


def _try_cast_text(text: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DateType):
        return parse_date(text, "yyyy-MM-dd")
    return (
        parse_integer(text, dtype.simpleString())
        if isinstance(dtype, IntegralType)
        else text.try_cast(dtype)
    )


def shipments_to_parquet(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None = None,
    schema: str = SHIPMENT_SCHEMA,
    output: str | None = None,
) -> DataFrame:
    """Compact small shipment CSV files with inconsistent column order and header spelling into one typed table.

    Reads ``csv_folder`` if set, otherwise the landed files. The table is published as ``shipments``. Lines with the
    wrong field count are skipped and counted in ``load_report``.
    """
    files = (
        read_text(spark, csv_folder, whole_file=True)
        if csv_folder
        else landed_files(spark, data_dir, "shipments")
    )
    rows = parse_delimited_rows(
        files.select(file_stem("file_name").alias("source_file"), "body")
    )
    is_valid = size("fields") == size("header")
    columns = [
        _try_cast_text(
            get_field_by_name(f.name, ("", "NULL", "null")), f.dataType
        ).alias(f.name)
        for f in StructType.fromDDL(schema)
    ]
    job_output = JobOutput(spark, output)
    job_output.publish(
        "load_report",
        group_aggregate(
            rows, (), loaded_lines=count_if(is_valid), skipped_lines=count_if(~is_valid)
        ),
    )
    return write_compact(
        rows.filter(is_valid).select("source_file", *columns),
        job_output.path("shipments"),
    )


def _load_build_records(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = parse_json_documents(
        repartition_small_scan(read_table(spark, data_dir, "build_records")),
        "doc",
        BUILD_DOCUMENT_SCHEMA,
    )
    return documents.select("record_id", "document.buildData.*").withColumn(
        "year", col("year").try_cast("int")
    )


def flatten_build_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten vehicle build documents into one row per invoice order and feature, skipping malformed documents."""
    return flatten_nested(_load_build_records(spark, data_dir)).withColumnsRenamed(
        BUILD_COLUMNS
    )


def equipment_pivot(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str] = EQUIPMENT_COLUMNS
) -> DataFrame:
    """Pivot selected equipment types into columns. ``columns`` maps feature types to column names.

    Each record's features are stored in a single row, so the pivot needs no shuffle.
    """

    def get_description(feature_type: str) -> Column:
        return array_min(
            F.filter(
                "features", lambda feature: feature["featureGroupType"] == feature_type
            )["engineerDescription"]
        )

    matching_records = _load_build_records(spark, data_dir).filter(
        arrays_overlap("features.featureGroupType", lit(list(columns)))
    )
    return matching_records.select(
        "record_id",
        "vin",
        col("year").alias("model_year"),
        "model",
        size("features").alias("feature_count"),
        *[
            get_description(feature_type).alias(name)
            for feature_type, name in columns.items()
        ],
    )


def _parse_complaint_hits(files: DataFrame) -> DataFrame:
    return (
        parse_json_documents(files, "body", SEARCH_RESPONSE_SCHEMA)
        .select("file_id", posexplode("document.hits.hits").alias("at", "hit"))
        .select(
            "file_id",
            (col("at") + 1).alias("hit_no"),
            col("hit._id").alias("complaint_id"),
            "hit._source.*",
        )
    )


def complaint_api_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append consumer complaints from stored search responses to the ``complaints`` table and return the table.

    Files whose rows are already in the table are skipped, so reruns and restarts are idempotent.
    """
    files = _load_file_bodies(spark, data_dir, "complaint_api")
    job_output = JobOutput(spark, output)
    existing_complaints = job_output.read(
        "complaints", _parse_complaint_hits(files).schema
    )
    return job_output.append(
        "complaints",
        _parse_complaint_hits(join_anti(files, existing_complaints, "file_id")),
    )


def labor_series_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse stored labor statistics responses into monthly values and tag recession months.

    Responses that are malformed or contain no series are listed in ``rejected_responses``.
    """
    responses = parse_json_documents(
        _load_file_bodies(spark, data_dir, "labor_series"),
        "body",
        SERIES_RESPONSE_SCHEMA,
    )
    all_series = col("document.Results.series")
    rejection_reason = when(isnull("document"), "malformed").when(
        zeroifnull(array_size(all_series)) == 0, "no series"
    )
    JobOutput(spark, output).publish(
        "rejected_responses",
        responses.select("file_id", rejection_reason.alias("problem")).dropna(),
    )
    month_start = make_date(
        col("year").cast("int"), substring("period", 2, 2).cast("int"), lit(1)
    )
    monthly_values = (
        responses.select("file_id", inline(all_series))
        .select("file_id", col("seriesID").alias("series_id"), inline("data"))
        .filter(
            col("year").rlike(r"\A\d{4}\z")
            & col("period").rlike(r"\AM(0[1-9]|1[0-2])\z")
        )
        .select(
            "file_id",
            "series_id",
            month_start.alias("year_month"),
            parse_decimal("value").alias("value"),
        )
    )
    return tag_intervals(monthly_values, "year_month", RECESSIONS, "recession")


def case_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot files with one column per date into daily cumulative and new case counts per country.

    Dates are read from each file's own header.
    """
    first_date_index = 4
    rows = parse_delimited_rows(
        _load_file_bodies(spark, data_dir, "case_counts"), quoting=True
    )
    date_slices = [
        F.slice(name, first_date_index + 1, size(name)).alias(name)
        for name in ("header", "fields")
    ]
    unpivoted = rows.select(
        get("fields", 1).alias("country"), inline(arrays_zip(*date_slices))
    ).filter("country <> '' AND fields IS NOT NULL")
    report_date = parse_date(
        regexp_replace("header", r"/(\d\d)\z", "/20$1"), "M/d/yyyy"
    )
    totals = group_aggregate(
        unpivoted.withColumn("report_date", evaluate_once(report_date)),
        ["country", "report_date"],
        dropna=True,
        cum_qty=zeroifnull(F.sum(parse_integer("fields"))),
    )
    return totals.withColumn(
        "new_qty",
        col("cum_qty")
        - lag("cum_qty").over(Window.partitionBy("country").orderBy("report_date")),
    )


def logistic_growth(
    t: np.ndarray, plateau: np.ndarray, rate: np.ndarray, midpoint: np.ndarray
) -> np.ndarray:
    """Evaluate the logistic growth curve at ``t``."""
    return plateau / (1 + np.exp(-rate * (t - midpoint)))


def _logistic_initial_params(t: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    rates = np.array([-100, -10, 3, 10, 30, 100]) / np.ptp(t)
    return {
        "plateau": y[np.abs(y).argmax()],
        "rate": rates,
        "midpoint": np.quantile(t, np.linspace(0.05, 0.95, 7)),
    }


def case_growth_curves(
    spark: SparkSession,
    data_dir: str,
    formula: Callable[..., np.ndarray] = logistic_growth,
    start: Mapping[str, float] | Callable = _logistic_initial_params,
) -> DataFrame:
    """Fit ``formula`` (logistic growth by default) to each country's cumulative cases over days since its first report.

    Countries with fewer than ten distinct totals are excluded. See ``fit_curves`` for the initial parameter values in
    ``start``. Failed fits yield nulls.
    """
    totals = checkpoint_to_parquet(case_counts_daily(spark, data_dir).drop("new_qty"))
    aggregations = {
        "different": count_distinct("cum_qty"),
        "first_date": F.min("report_date"),
    }
    eligible_countries = group_having(
        totals, "country", col("different") >= 10, **aggregations
    )
    observations = totals.join(eligible_countries, "country").withColumn(
        "t", datediff("report_date", "first_date")
    )
    return fit_curves(observations, "t", "cum_qty", "country", formula, start)


def roster_stats_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scrape player season statistics from stored team pages into the ``player_stats`` table and return the table.

    Deduplicates by player, season and team, keeping the earliest valid row. Later fetches never overwrite it.
    """
    key_cols = ["player_id", "season", "team"]
    name, season, team, games, field_goals, points = (
        strip(get("cells", i)["text"]) for i in range(6)
    )
    field_goal_pattern = rf"\A({UNSIGNED_DECIMAL})-({UNSIGNED_DECIMAL})\z"
    player_cols = {
        "player_id": regex_group(
            get("cells", 0)["markup"], r"<[aA]\s[^>]*?/id/(\d+)"
        ).try_cast("long"),
        "season": season,
        "team": team,
        "player_name": name,
        "games": parse_integer(games, "int"),
        "fg_made": regex_group(field_goals, field_goal_pattern, 1).cast("double"),
        "fg_tried": regex_group(field_goals, field_goal_pattern, 2).cast("double"),
        "points": parse_decimal(points),
    }
    rows = html_table_rows(
        landed_files(spark, data_dir, "rosters").select(
            "file_id", "fetched_ts", "body"
        ),
        "body",
    )
    players = rows.filter(
        col("row_class").contains("player") & (size("cells") == 6)
    ).withColumns(player_cols)
    deduplicated = deduplicate(
        players.filter(present(*player_cols)),
        key_cols,
        ["fetched_ts", "file_id", "row_in_page"],
    )
    return JobOutput(spark, output).insert_absent(
        "player_stats", deduplicated.select(*player_cols, "file_id"), key_cols
    )


def review_dump_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse review text dumps into the typed ``reviews`` table, tagged by sentiment and helpfulness.

    Also publishes the ``reviews_per_score`` and ``helpfulness`` summary tables.
    """
    records = parse_key_value_records(
        _load_file_bodies(spark, data_dir, "review_dumps")
    )
    score = parse_decimal(map_access("record", "review/score"))
    votes = map_access("record", "review/helpfulness")
    parsed_reviews = records.select(
        "file_id",
        "record_no",
        map_access("record", "product/productId").alias("product_id"),
        map_access("record", "review/userId").alias("user_id"),
        score.alias("score"),
        from_epoch(parse_integer(map_access("record", "review/time")), "second").alias(
            "review_time"
        ),
        when(score > 3, "positive").when(score <= 3, "negative").alias("sentiment"),
        is_true(
            votes.rlike(r"\A\d+/\d+\z") & (parse_number(votes, "ratio") > 0.75)
        ).alias("helpful"),
        map_access("record", "review/text").alias("text"),
        map_access("record", "unknown").alias("unknown_line"),
    )
    job_output = JobOutput(spark, output)
    reviews = job_output.publish("reviews", parsed_reviews)
    job_output.publish(
        "reviews_per_score", group_aggregate(reviews, "score", review_qty=count("*"))
    )
    job_output.publish(
        "helpfulness",
        group_aggregate(
            reviews, "helpful", mean_score=avg("score"), mean_length=avg(length("text"))
        ),
    )
    return reviews


def broadcast_commercial_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of advertising time to total logged airtime for each channel."""
    rows = parse_delimited_rows(
        _load_file_bodies(spark, data_dir, "broadcast"), "|"
    ).filter(size("fields") == 5)
    logs = rows.select(
        get("fields", 1).alias("channel"),
        trim(get("fields", 3)).alias("program_class"),
        parse_duration(get("fields", 4)).alias("seconds"),
    )
    ratios = conditional_share(
        logs.filter("channel <> ''"),
        "channel",
        "seconds",
        col("program_class").isin(COMMERCIAL_CLASSES),
    )
    return ratios.toDF(
        "channel", "duration_commercial", "duration_total", "commercial_ratio"
    )


def friend_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's team and the number of fans of each team who list that person as a friend.

    Each input line is a comma-separated name, team and list of friends.
    """
    lines = _load_file_bodies(spark, data_dir, "friends").select(
        explode(split_lines("body")).alias("line")
    )
    rows = lines.select(
        evaluate_once(split(trim("line"), " *, *")).alias("fields")
    ).filter(size("fields") >= 2)
    adjacency = rows.select(
        get("fields", 0).alias("person"),
        nullif(get("fields", 1), lit("")).alias("team"),
        array_remove(F.slice("fields", 3, size("fields")), "").alias("friends"),
    )
    return neighbor_label_counts(
        adjacency.filter("person <> ''"),
        "person",
        "team",
        "friends",
        {"herons": "Herons", "otters": "Otters"},
    )
