"""Hourly, daily and per-city aggregations of the silver table."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import weather
from skyledger.functions.arithmetic import round_half_away
from skyledger.functions.times import utc_date, utc_hour, utc_hour_of_day
from skyledger.operators.ranking import get_top_row_per_group

# Maps each hourly measure to its aggregate function and source column in silver.
_HOURLY_MEASURES = {
    "avg_temp": (F.avg, "temperature_celsius"),
    "max_temp": (F.max, "temperature_celsius"),
    "min_temp": (F.min, "temperature_celsius"),
    "avg_feels_like": (F.avg, "feels_like_celsius"),
    "avg_humidity": (F.avg, "humidity_pct"),
    "avg_wind_speed": (F.avg, "wind_speed_mps"),
    "max_gust": (F.max, "wind_gust_mps"),
    "avg_pressure": (F.avg, "pressure_hpa"),
    "total_rain_mm": (F.sum, "rain_1h_mm"),
    "total_snow_mm": (F.sum, "snow_1h_mm"),
    "avg_cloud_cover": (F.avg, "cloud_cover_pct"),
    "avg_heat_index": (F.avg, "heat_index"),
}


def aggregate_by_city_hour(
    silver: DataFrame, *extra_keys: str, **measures: Column
) -> DataFrame:
    """Aggregate by ``city_id`` and ``hour_window``, the start of the UTC hour."""
    grouped = silver.groupBy(
        "city_id", *extra_keys, utc_hour("event_timestamp").alias("hour_window")
    )
    return grouped.agg(*(measure.alias(name) for name, measure in measures.items()))


def aggregate_hourly_temperatures(silver: DataFrame) -> DataFrame:
    """Return the unrounded mean ``temperature`` per city and hour."""
    return aggregate_by_city_hour(silver, temperature=F.avg("temperature_celsius"))


def aggregate_hourly_weather(silver: DataFrame) -> DataFrame:
    """Build the gold hourly table. The dominant labels come from each hour's earliest reading.

    Rain and snow are summed even though each reading reports a full hour of precipitation. See
    `hourly_modes_and_rain` for values that do not scale with the polling frequency.
    """
    return aggregate_by_city_hour(
        silver, "city_name", "country", **_build_hourly_aggregations()
    )


@cache
def _build_hourly_aggregations() -> dict[str, Column]:
    measures = {
        name: round_half_away(agg_func(source_col), 2)
        for name, (agg_func, source_col) in _HOURLY_MEASURES.items()
    }
    # Aggregating strings would force a sort aggregate instead of a hash aggregate, so take the
    # earliest reading's numeric values and derive the labels afterwards.
    temperature, humidity, wind = (
        F.min_by(source_col, "event_timestamp")
        for source_col in ("temperature_celsius", "humidity_pct", "wind_speed_mps")
    )
    return {
        **measures,
        "dominant_comfort": weather.comfort_level(temperature, humidity, wind),
        "dominant_temp_category": weather.temp_category(temperature),
        "reading_count": F.count("*"),
    }


def hourly_modes_and_rain(silver: DataFrame) -> DataFrame:
    """Return the most frequent labels and mean reported rain and snow, at the grain of the hourly table."""
    return aggregate_by_city_hour(
        silver,
        "city_name",
        "country",
        modal_comfort=_most_frequent("comfort_level", weather.COMFORT_LEVELS),
        modal_temp_category=_most_frequent("temp_category", weather.TEMP_CATEGORIES),
        rain_mm=F.avg("rain_1h_mm"),
        snow_mm=F.avg("snow_1h_mm"),
        reading_count=F.count("*"),
    )


def _most_frequent(column: str, labels: tuple[str, ...]) -> Column:
    """Compute the mode using one counter per label, breaking ties alphabetically."""
    sorted_labels = sorted(labels)
    counts = F.array(*(F.count_if(F.col(column) == label) for label in sorted_labels))
    return F.element_at(
        F.lit(sorted_labels), F.array_position(counts, F.array_max(counts)).cast("int")
    )


def get_latest_per_city(silver: DataFrame) -> DataFrame:
    """Return the latest reading for each city (the gold snapshot)."""
    return get_top_row_per_group(
        silver.selectExpr(*schemas.SNAPSHOT.names), ["city_id"], ("event_timestamp",)
    )


def daily_summary(scored: DataFrame) -> DataFrame:
    """Summarize weather per city and day. Hours are weighted equally, regardless of their reading counts."""
    # Negate the timestamp so that max() picks the earliest occurrence of the highest temperature.
    peak = F.struct(
        "temperature_celsius", (-F.unix_micros("event_timestamp")).alias("earliness")
    )
    hourly = aggregate_by_city_hour(
        scored,
        min_temp=F.min("temperature_celsius"),
        peak=F.max(peak),
        avg_temp=F.avg("temperature_celsius"),
        rain_mm=F.avg("rain_1h_mm"),
        max_gust=F.max("wind_gust_mps"),
        reading_count=F.count("*"),
        anomaly_count=F.count_if("is_anomaly"),
    )
    return hourly.groupBy("city_id", utc_date("hour_window").alias("event_date")).agg(
        F.min("min_temp").alias("min_temp"),
        F.max("peak")["temperature_celsius"].alias("max_temp"),
        F.timestamp_micros(-F.max("peak")["earliness"]).alias("max_temp_at"),
        F.avg("avg_temp").alias("avg_temp"),
        F.sum("rain_mm").alias("rain_mm"),
        F.max("max_gust").alias("max_gust"),
        F.count("*").alias("hours_covered"),
        F.sum("reading_count").alias("reading_count"),
        F.sum("anomaly_count").alias("anomaly_count"),
    )


def daily_hottest(silver: DataFrame, places: int = 3) -> DataFrame:
    """Rank the hottest cities of each day, breaking ties by ascending ``city_id``."""
    grouped = silver.groupBy(F.col("ingest_date").alias("event_date"), "city_id")
    daily_highs = grouped.agg(F.max("temperature_celsius").alias("max_temp"))
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("max_temp"), "city_id"
    )
    rank = F.row_number().over(rank_window).alias("heat_rank")
    return daily_highs.select("event_date", rank, "city_id", "max_temp").filter(
        F.col("heat_rank") <= places
    )


def diurnal_profile(silver: DataFrame) -> DataFrame:
    """Return each city's typical temperature and daylight by UTC hour of day.

    Dates are weighted equally in the mean temperature.
    """
    hourly = aggregate_by_city_hour(
        silver,
        temperature=F.avg("temperature_celsius"),
        in_daylight=F.count_if("is_daytime"),
        daylight_known=F.count("is_daytime"),
    )
    return hourly.groupBy(
        "city_id", utc_hour_of_day("hour_window").alias("hour_of_day")
    ).agg(
        F.count("*").alias("day_count"),
        F.avg("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
        F.try_divide(F.sum("in_daylight"), F.sum("daylight_known")).alias(
            "daytime_share"
        ),
    )


def wind_rose(silver: DataFrame) -> DataFrame:
    """Return wind frequency and speed per city and compass sector, excluding invalid bearings."""
    with_sector = silver.withColumn(
        "sector", weather.compass_sector(F.col("wind_direction_deg"))
    )
    grouped = with_sector.filter(F.isnotnull("sector")).groupBy("city_id", "sector")
    reading_count = F.count("*")
    return grouped.agg(
        reading_count.alias("reading_count"),
        (
            reading_count / F.sum(reading_count).over(Window.partitionBy("city_id"))
        ).alias("share"),
        F.avg("wind_speed_mps").alias("avg_wind_speed"),
        F.max("wind_gust_mps").alias("max_gust"),
    )


def temperature_percentiles(silver: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each city's 5th, 50th and 95th temperature percentile with a mergeable sketch."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    percentiles = F.percentile_approx(
        "temperature_celsius", list(quantiles.values()), int(1 / rank_error)
    )
    return silver.groupBy("city_id").agg(
        F.count("*").alias("reading_count"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )
