"""Parse the provider's nested API responses into flat readings."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.conditions import any_null, first_match
from skyledger.functions.json_text import json_type, parse_object
from skyledger.functions.times import (
    MICROS_PER_SECOND,
    format_iso,
    utc_hour,
    utc_minute,
)
from skyledger.operators.joins import join_lookup_table

# Rejection reasons, in order of precedence.
REJECT_REASONS = ("unknown_city", "failed_request", "malformed", "bad_field")

# The provider's response schema. Values are variants to distinguish quoted numbers from JSON numbers.
_RESPONSE_SCHEMA = """
    coord struct<lat: variant, lon: variant>,
    weather variant,
    main struct<temp: variant, feels_like: variant, temp_min: variant, temp_max: variant,
                pressure: variant, humidity: variant>,
    visibility variant,
    wind struct<speed: variant, deg: variant, gust: variant>,
    rain struct<`1h`: variant>,
    snow struct<`1h`: variant>,
    clouds struct<`all`: variant>,
    dt variant,
    sys struct<country: variant, sunrise: variant, sunset: variant>
"""

# Maps each reading field to its path in the response. Response timestamps are in epoch seconds.
_RESPONSE_PATHS = {
    "country": "sys.country",
    "latitude": "coord.lat",
    "longitude": "coord.lon",
    "temperature_celsius": "main.temp",
    "feels_like_celsius": "main.feels_like",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "humidity_pct": "main.humidity",
    "pressure_hpa": "main.pressure",
    "visibility_meters": "visibility",
    "cloud_cover_pct": "clouds.all",
    "wind_speed_mps": "wind.speed",
    "wind_direction_deg": "wind.deg",
    "wind_gust_mps": "wind.gust",
    "rain_1h_mm": "rain.1h",
    "snow_1h_mm": "snow.1h",
    "weather_main": "weather[0].main",
    "weather_description": "weather[0].description",
    "weather_icon": "weather[0].icon",
    "sunrise_utc": "sys.sunrise",
    "sunset_utc": "sys.sunset",
    "api_dt": "dt",
}
# The provider omits these fields when there is nothing to report.
_ZERO_IF_ABSENT = {
    "visibility_meters",
    "wind_direction_deg",
    "wind_gust_mps",
    "rain_1h_mm",
    "snow_1h_mm",
}
# Epoch second bounds for years 1 to 9999, the range an ISO 8601 string can represent.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_requests(requests: DataFrame, cities: DataFrame) -> DataFrame:
    """Deduplicate requests and parse each into reading fields and a rejection ``reason``, if any.

    Split the result with `get_accepted_readings` and `rejected_requests`.
    """
    deduplicated = requests.select(schemas.REQUESTS.names).dropDuplicates(
        ["request_id"]
    )
    city_lookup = cities.select("city_id", "city_name", F.lit(True).alias("is_listed"))
    joined = join_lookup_table(
        deduplicated, city_lookup, "city_id", spread_by="request_id", how="left"
    )
    parsed = joined.withColumn(
        "response",
        parse_object(F.col("payload"), _RESPONSE_SCHEMA, allow_non_numbers=False),
    )
    reject_conditions = (
        F.col("is_listed").isNull(),
        F.col("http_status").isNull() | (F.col("http_status") >= 400),
        F.col("response").isNull(),
        any_null(_RESPONSE_PATHS),
    )
    reason = first_match(dict(zip(REJECT_REASONS, reject_conditions, strict=True)))
    validated = parsed.withColumns(_extract_reading_fields()).withColumn(
        "reason", reason
    )
    # The raw payload dominates row size, so keep it only for quarantined requests.
    pruned = validated.withColumn(
        "payload", F.when(F.isnotnull("reason"), F.col("payload"))
    )
    return pruned.drop("response", "is_listed")


def get_accepted_readings(parsed: DataFrame) -> DataFrame:
    """Convert accepted requests to readings in the landing schema.

    ``ingestion_id`` is a hash of the request ID, so it is stable across task and job retries.
    """
    accepted = parsed.filter(F.isnull("reason")).withColumnRenamed(
        "fetched_at", "event_timestamp"
    )
    return accepted.withColumns(_build_landed_fields()).selectExpr(
        *schemas.LANDED_READING.names
    )


def rejected_requests(parsed: DataFrame) -> DataFrame:
    """Return rejected requests unchanged, each with its rejection reason."""
    return parsed.filter(F.isnotnull("reason")).select(schemas.REJECTED_REQUESTS.names)


def count_hourly_failures(parsed: DataFrame) -> DataFrame:
    """Return hourly counts of rejected requests by reason, and of city-minutes in which every request failed."""
    reason = F.col("reason")
    minute_counts = parsed.groupBy(
        "city_id", utc_minute("fetched_at").alias("minute")
    ).agg(
        F.count("*").alias("requests"),
        F.count(reason).alias("rejected"),
        *(F.count_if(reason == name).alias(name) for name in REJECT_REASONS),
    )
    return minute_counts.groupBy(utc_hour("minute").alias("hour_window")).agg(
        F.sum("requests").alias("request_count"),
        *(F.sum(name).alias(name) for name in REJECT_REASONS),
        (F.sum("rejected") / F.sum("requests")).alias("failure_rate"),
        F.count_if(F.col("rejected") == F.col("requests")).alias("lost_city_minutes"),
    )


@cache
def _extract_reading_fields() -> dict[str, Column]:
    return {
        name: _extract_reading_field(name, path)
        for name, path in _RESPONSE_PATHS.items()
    }


def _extract_reading_field(name: str, path: str) -> Column:
    """Extract and cast the value at ``path``; null if required but missing, of the wrong type or out of range."""
    field_path, bracket, path_suffix = path.partition("[")
    value = F.col(f"response.{field_path}")
    if bracket:
        value = F.try_variant_get(value, f"$[{path_suffix}", "variant")

    data_type = schemas.READING[name].dataType
    if data_type == schemas.STRING:
        return F.when(json_type(value) == "string", value.cast("string"))
    number = value.cast("double")
    if data_type == schemas.TIMESTAMP:
        timestamp = F.timestamp_micros(
            F.rint(number * MICROS_PER_SECOND).cast("bigint")
        )
        converted = F.when(number.between(*_EPOCH_RANGE), timestamp)
    else:
        converted = number.try_cast(data_type)
    typed_value = F.when(json_type(value) == "number", converted)
    return (
        typed_value.when(json_type(value) == "null", 0)
        if name in _ZERO_IF_ABSENT
        else typed_value
    )


@cache
def _build_landed_fields() -> dict[str, Column]:
    timestamp_fields = (
        field.name for field in schemas.READING if field.dataType == schemas.TIMESTAMP
    )
    iso_columns = {name: format_iso(F.col(name)) for name in timestamp_fields}
    return {"ingestion_id": F.md5(F.col("request_id").cast("string")), **iso_columns}
