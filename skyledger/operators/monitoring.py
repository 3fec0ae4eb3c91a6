"""Feed monitoring: completeness, latency, freshness and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from skyledger.operators import spans
from skyledger.operators.quality import REFRESH_DELAY_SECONDS

_POLLS_PER_HOUR = 60
_HOURS_PER_BLOCK = 1000
# Minimum number of consecutive minutes without a reading that counts as an outage.
OUTAGE_MINUTES = 60


def hourly_completeness(silver: DataFrame) -> DataFrame:
    """Return the fraction of expected readings received per hour, from each city's first hour to its last.

    The calendar is generated in blocks and repartitioned before being exploded into hours, so gap
    filling over a long history runs in parallel.
    """
    hour = F.col("hour")
    hourly_counts = silver.groupBy(
        "city_id", period_number("event_timestamp", HOUR).alias("hour")
    ).count()
    block_counts = hourly_counts.groupBy(
        "city_id", F.floor(hour / _HOURS_PER_BLOCK).alias("block")
    ).agg(F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("counts"))
    hour_bounds = hourly_counts.groupBy("city_id").agg(
        F.min(hour).alias("first"), F.max(hour).alias("last")
    )
    block_range = F.sequence(
        *(F.floor(F.col(bound) / _HOURS_PER_BLOCK) for bound in ("first", "last"))
    )
    calendar = hour_bounds.withColumn("block", F.explode(block_range)).repartition(
        "city_id", "block"
    )

    block_start = F.col("block") * _HOURS_PER_BLOCK
    hour_range = F.sequence(
        F.greatest("first", block_start),
        F.least("last", block_start + _HOURS_PER_BLOCK - 1),
    )
    filled = calendar.join(block_counts, ["city_id", "block"], "left").withColumn(
        "hour", F.explode(hour_range)
    )
    count = F.coalesce(F.try_element_at("counts", hour), F.lit(0))
    return filled.select(
        "city_id",
        period_start(hour, HOUR).alias("hour_window"),
        count.alias("reading_count"),
        (count / _POLLS_PER_HOUR).alias("completeness"),
    )


def city_freshness(
    silver: DataFrame, cities: DataFrame, stale_after_seconds: int = HOUR
) -> DataFrame:
    """Classify each listed or reporting city as live, stale or never seen, as of the latest reading overall."""
    latest_per_city = silver.groupBy("city_id").agg(
        F.max("event_timestamp").alias("last_reading")
    )
    max_timestamp = latest_per_city.agg(F.max("last_reading")).scalar()
    all_cities = cities.select("city_id", "city_name").join(
        latest_per_city, "city_id", "full"
    )
    with_micros = all_cities.withColumn(
        "age_micros", micros_between("last_reading", max_timestamp)
    )
    with_age = with_micros.withColumn(
        "age_seconds", F.expr(f"age_micros DIV {MICROS_PER_SECOND}")
    ).drop("age_micros")
    age = F.col("age_seconds")
    status = (
        F.when(age.isNull(), "never")
        .when(age > stale_after_seconds, "stale")
        .otherwise("live")
    )
    return with_age.withColumn("status", status)


def stuck_observations(silver: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which a city's polls all returned the same observation."""
    runs = spans.collapse_runs(silver.filter(F.isnotnull("api_dt")), "api_dt")
    long_runs = runs.filter(
        micros_between("started_at", "ended_at") >= min_seconds * MICROS_PER_SECOND
    )
    return long_runs.select(
        "city_id", "started_at", "ended_at", "api_dt", "reading_count"
    )


def name_history(silver: DataFrame) -> DataFrame:
    """Return the periods during which each city reported under the same name."""
    return spans.collapse_runs(silver, "city_name").select(
        "city_id", "started_at", "ended_at", "city_name", "reading_count"
    )


def compute_landing_delays(history: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Compute latency statistics per landing date and count files that arrived too late for their refresh."""
    timestamped = history.filter(F.isnotnull("event_timestamp"))
    files = timestamped.select("source_file", "event_timestamp", "landed_at").distinct()
    delay = micros_between("event_timestamp", "landed_at") / MICROS_PER_SECOND
    percentiles = F.percentile_approx(delay, [0.5, 0.99], int(1 / rank_error))
    return files.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count("*").alias("file_count"),
        F.count_if(delay > REFRESH_DELAY_SECONDS).alias("late_count"),
        percentiles[0].alias("p50_delay"),
        percentiles[1].alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def distinct_observations(bronze: DataFrame, standard_error: float = 0.01) -> DataFrame:
    """Return the row count and approximate distinct observation count per day."""
    timestamped = bronze.dropna(subset=["event_timestamp", "api_dt"])
    estimate = F.approx_count_distinct(F.xxhash64("city_id", "api_dt"), standard_error)
    return timestamped.groupBy(utc_date("event_timestamp").alias("event_date")).agg(
        F.count("*").alias("row_count"), estimate.alias("observation_estimate")
    )


def reported_minutes(bronze: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Return one row per city and day listing the minutes with a reading (at most 1,440).

    If given, ``existing`` holds rows from a previous result, whose minutes are merged in.
    """
    group_keys = schemas.CITY_DAYS.names
    minute = period_number("event_timestamp", MINUTE).alias("minute")
    reports = bronze.filter(F.isnotnull("event_timestamp")).select(*group_keys, minute)
    if existing is not None:
        reports = reports.unionByName(
            existing.select(*group_keys, F.explode("minutes").alias("minute"))
        )
    return reports.groupBy(group_keys).agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.sort_array(F.collect_set("minute")).alias("minutes"),
    )


def get_previous_reports(daily_reports: DataFrame) -> DataFrame:
    """For each row of `reported_minutes`, return the city's previous reporting date and its last minute."""
    city_window = Window.partitionBy("city_id").orderBy("ingest_date")
    return daily_reports.select(
        *schemas.CITY_DAYS.names,
        F.lag("ingest_date").over(city_window).alias("previous_date"),
        F.lag("last_minute").over(city_window).alias("previous_minute"),
    )


def detect_outages(
    daily_reports: DataFrame, previous_reports: DataFrame | None = None
) -> DataFrame:
    """Find outages that end on the days in a `reported_minutes` result.

    If those days cover only part of the history, pass the `get_previous_reports` result for the full history.
    """
    previous_reports = (
        get_previous_reports(daily_reports)
        if previous_reports is None
        else previous_reports
    )
    joined = daily_reports.join(previous_reports, schemas.CITY_DAYS.names)
    lagged_minutes = F.concat(F.array("previous_minute"), "minutes")
    minute_pairs = F.arrays_zip(
        lagged_minutes.alias("before"), F.col("minutes").alias("after")
    )
    gaps = F.filter(
        minute_pairs, lambda pair: pair["after"] - pair["before"] > OUTAGE_MINUTES
    )
    before, after = F.col("before"), F.col("after")
    return joined.select("city_id", F.inline(gaps)).select(
        "city_id",
        period_start(before, MINUTE).alias("last_seen"),
        period_start(after, MINUTE).alias("resumed_at"),
        (after - before - 1).alias("missing_minutes"),
    )
