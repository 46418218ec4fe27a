"""Bike-share trip analytics: ridership patterns, routes and trip durations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    log,
    minute,
    stack,
    struct,
    to_date,
    year,
)

from millwright.functions.conditional import bin_fixed, present
from millwright.functions.numbers import snap_to_zero
from millwright.ml.decomposition import pca
from millwright.ml.gaussians import gaussian_mixture
from millwright.ml.mean_shift import group_compactness
from millwright.operators.aggregates import group_aggregate, histogram
from millwright.operators.similarity import graphs
from millwright.operators.similarity.matrices import matrix_multiply
from millwright.operators.stats import resampling
from millwright.operators.stats.descriptive import kde, qq_points
from millwright.operators.stats.significance import (
    ks_test,
    normality_omnibus,
    rank_tests,
)
from millwright.operators.timeseries.holidays import tag_holidays
from millwright.operators.timeseries.periods import fill_calendar, seasonal_profile
from millwright.operators.windows import rolling_gaussian
from millwright.runtime import checkpoint_to_parquet
from millwright.sources.tables import distinct_trips, read_table

ROUTE = ["from_station_id", "to_station_id"]


def _load_trips_with_duration(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load deduplicated trips that have a ``tripduration`` (in seconds) and add a ``minutes`` column."""
    trips = distinct_trips(spark, data_dir, "tripduration", *columns).filter(
        present("tripduration")
    )
    return trips.withColumn("minutes", col("tripduration") / 60)


def _load_trips_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_trips(spark, data_dir, "usertype", "starttime").withColumn(
        "trip_date", to_date("starttime")
    )


def trip_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean trip count by hour of day and user type, separately for weekdays and weekends."""
    profile = seasonal_profile(
        _load_trips_with_date(spark, data_dir),
        "starttime",
        ["weekend", "hour"],
        "usertype",
    )
    return profile.withColumnsRenamed(
        {"hour": "start_hour", "qty": "trip_qty", "daily_mean": "mean_trips"}
    )


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-way and two-way trip counts and the mean duration for each route."""
    trips = distinct_trips(spark, data_dir, *ROUTE, "tripduration")
    return graphs.route_flows(trips, *ROUTE, mean_minutes=avg("tripduration") / 60)


def holiday_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips per user type, add a 14-day Gaussian rolling mean and tag days on or near public holidays."""
    counts = checkpoint_to_parquet(
        group_aggregate(
            _load_trips_with_date(spark, data_dir),
            ["usertype", "trip_date"],
            trip_qty=count("*"),
        )
    )
    daily = checkpoint_to_parquet(
        fill_calendar(
            counts, "trip_date", "day", "usertype", {"trip_qty": 0}, shared_span=True
        )
    )
    smoothed = rolling_gaussian(
        daily, "trip_qty", "usertype", "trip_date", n=14, std=3, min_periods=7
    )
    return tag_holidays(smoothed, "trip_date", offsets=(-2, -1, 0, 1))


def trip_day_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 3
) -> DataFrame:
    """Separate commuting and leisure days with a Gaussian mixture on two principal components of the hourly profile."""
    group_keys = ["usertype", "trip_date"]
    hourly_counts = array(*[count_if(col("hour") == hour) for hour in range(24)])
    trips = _load_trips_with_date(spark, data_dir).withColumn(
        "hour", F.hour("starttime")
    )
    daily_profiles = checkpoint_to_parquet(
        group_aggregate(
            trips, group_keys, total_rides=count("*"), profile=hourly_counts
        )
    )
    pca_model = pca(daily_profiles, "profile", 2)
    projected = daily_profiles.withColumn(
        "scores", pca_model.project("profile") if pca_model else lit([0.0, 0.0])
    )
    score_columns = [col("scores")[i].alias(f"pc{i + 1}") for i in range(2)]
    clustered = gaussian_mixture(projected, group_keys, "scores", clusters)
    return clustered.select(
        *group_keys,
        "total_rides",
        *score_columns,
        "cluster",
        "probability",
        "log_density",
    )


def commuter_route_compactness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify commuter routes by how tightly member trips cluster in start time and duration.

    Features are scaled so that ten minutes of start time equal one minute of duration.
    """
    trips = (
        _load_trips_with_duration(spark, data_dir, *ROUTE, "usertype", "starttime")
        .filter("usertype = 'Member'")
        .filter(present(*ROUTE))
    )
    points = trips.withColumn(
        "start", (F.hour("starttime") * 60 + minute("starttime")) / 10
    )
    return group_compactness(
        points, ROUTE, "start", "minutes", radius=5.0
    ).withColumnRenamed("row_qty", "trip_qty")


def trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of trip duration for each rider age band."""
    age_band = bin_fixed(
        year("starttime") - col("birthyear"),
        [0, 25, 40, 60, 120],
        ["1-25", "26-40", "41-60", "61-120"],
    )
    trips = _load_trips_with_duration(spark, data_dir, "starttime", "birthyear")
    banded_trips = checkpoint_to_parquet(
        trips.select(
            coalesce(age_band, lit("unknown")).alias("age_band"), "tripduration"
        )
    )
    bins = histogram(banded_trips, "tripduration", "sqrt", "age_band")
    result = bins.select(
        "age_band",
        "tripduration_bin",
        "tripduration_low",
        "tripduration_high",
        "qty",
        "share",
    )
    return result.toDF("age_band", "bin", "bin_low", "bin_high", "trip_qty", "share")


def duration_distribution_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four distributions to trip duration per user type and return their parameters and Q-Q plot points."""
    trips = _load_trips_with_duration(spark, data_dir, "usertype").filter(
        "tripduration > 0"
    )
    families = ["normal", "lognormal", "gamma", "rayleigh"]
    points = qq_points(
        trips,
        "tripduration",
        families,
        [pct / 100 for pct in range(1, 100)],
        "usertype",
    )
    pct = F.round(col("prob") * 100).cast("int").alias("pct")
    return points.select(
        "usertype", "family", pct, "param1", "param2", "sample_q", "fitted_q"
    )


def duration_density(
    spark: SparkSession, data_dir: str, last_minute: int = 120
) -> DataFrame:
    """Compute a kernel density estimate of trip duration per user type on a one-minute grid."""
    curves = kde(
        _load_trips_with_duration(spark, data_dir, "usertype"),
        "minutes",
        range(last_minute + 1),
        "usertype",
    )
    density = snap_to_zero("density", 1e-12).alias("density")
    return curves.select(
        "usertype", col("point").cast("int").alias("grid_minute"), "bandwidth", density
    )


def duration_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare member and casual trip durations at each origin station using nonparametric rank tests."""
    trips = _load_trips_with_duration(spark, data_dir, "from_station_id", "usertype")
    results = rank_tests(
        trips, "tripduration", "usertype", ("Member", "Casual"), "from_station_id"
    )
    return results.withColumnsRenamed({"n_a": "n_member", "n_b": "n_casual"})


def bootstrap_mean_interval(
    spark: SparkSession, data_dir: str, replicates: int = 2_500, seed: int = 0
) -> DataFrame:
    """Compute the bootstrap standard error and 95% confidence interval of mean trip duration per user type."""
    return resampling.bootstrap_ci(
        _load_trips_with_duration(spark, data_dir, "usertype"),
        "tripduration",
        "usertype",
        replicates,
        seed=seed,
    )


def permutation_test(
    spark: SparkSession, data_dir: str, shuffles: int = 10_000, seed: int = 0
) -> DataFrame:
    """Run a permutation test of whether female riders take significantly longer trips than male riders."""
    trips = _load_trips_with_duration(spark, data_dir, "gender")
    result = resampling.permutation_test(
        trips, "trip_id", "tripduration", "gender", ("Female", "Male"), shuffles, seed
    )
    return result.withColumnsRenamed({"n_a": "n_female", "n_b": "n_male"})


def duration_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test trip durations for log-normality per user type using the omnibus and Lilliefors statistics."""
    log_durations = checkpoint_to_parquet(
        _load_trips_with_duration(spark, data_dir, "usertype").select(
            "usertype", log("tripduration").alias("log_seconds")
        )
    )
    ks_results = ks_test(log_durations, "log_seconds", by="usertype").drop("n")
    return normality_omnibus(log_durations, "log_seconds", "usertype").join(
        ks_results, "usertype"
    )


def bike_first_last_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's first and last trip, showing when it entered service and its last known location."""
    trip = struct("starttime", "trip_id", *ROUTE)
    first_and_last = array_distinct(array(F.min(trip), F.max(trip)))
    bikes = group_aggregate(
        read_table(spark, data_dir, "trips"), "bikeid", dropna=True, ends=first_and_last
    )
    return bikes.select("bikeid", inline("ends")).select(
        "trip_id", "bikeid", "starttime", *ROUTE
    )


def station_laplacian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip-weighted Laplacian of the station graph from its incidence matrix, for network analysis."""
    routes = (
        distinct_trips(spark, data_dir, *ROUTE)
        .filter("from_station_id <> to_station_id")
        .groupBy(*ROUTE)
        .count()
    )
    endpoints = stack(lit(2), col(ROUTE[0]), lit(-1), col(ROUTE[1]), lit(1)).alias(
        "station", "sign"
    )
    incidence = checkpoint_to_parquet(
        routes.select(struct(*ROUTE).alias("route"), "count", endpoints)
    )
    weighted_incidence = incidence.select(
        "route", "station", col("sign") * col("count")
    )
    return matrix_multiply(
        incidence.select("station", "route", "sign"), weighted_incidence
    ).toDF("station_a", "station_b", "entry")
