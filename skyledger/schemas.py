"""Explicit schemas for all inputs and stored tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Build a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


# A single weather observation for one city, as recorded by the poller.
READING = struct(
    ingestion_id=STRING,
    city_id=STRING,
    city_name=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temperature_celsius=DOUBLE,
    feels_like_celsius=DOUBLE,
    temp_min=DOUBLE,
    temp_max=DOUBLE,
    humidity_pct=INT,
    pressure_hpa=INT,
    visibility_meters=INT,
    cloud_cover_pct=INT,
    wind_speed_mps=DOUBLE,
    wind_direction_deg=INT,
    wind_gust_mps=DOUBLE,
    rain_1h_mm=DOUBLE,
    snow_1h_mm=DOUBLE,
    weather_main=STRING,
    weather_description=STRING,
    weather_icon=STRING,
    sunrise_utc=TIMESTAMP,
    sunset_utc=TIMESTAMP,
    event_timestamp=TIMESTAMP,
    api_dt=TIMESTAMP,
)

# A reading in a landing zone JSON file, where timestamps are ISO 8601 strings.
LANDED_READING = struct(
    **{
        field.name: STRING if field.dataType == TIMESTAMP else field.dataType
        for field in READING
    }
)

CITIES = struct(city_id=STRING, city_name=STRING, lat=DOUBLE, lon=DOUBLE)
REQUESTS = struct(
    request_id=LONG,
    city_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    payload=STRING,
)
LANDED_FILES = struct(source_file=STRING, landed_at=TIMESTAMP, body=STRING)
READING_HISTORY = struct(READING, source_file=STRING, landed_at=TIMESTAMP)

REJECTED_REQUESTS = struct(REQUESTS, reason=STRING)
REJECTED_FILES = struct(LANDED_FILES, reason=STRING)

BRONZE = struct(READING, source_file=STRING, ingest_date=DATE, ingest_hour=INT)
PATH_DATES = struct(path_date=STRING, ingest_date=DATE)
FEATURES = struct(
    heat_index=DOUBLE,
    wind_direction_label=STRING,
    is_daytime=BOOLEAN,
    comfort_level=STRING,
    temp_category=STRING,
)
SILVER = struct(BRONZE, FEATURES)
DEAD_LETTERS = struct(SILVER, is_valid=BOOLEAN)
CITY_DAYS = select_fields(BRONZE, "city_id", "ingest_date")
CITY_MINUTES = struct(CITY_DAYS, minute_set=ArrayType(LONG))
SILVER_DAYS = struct(CITY_DAYS, reading_count=LONG)

HOURLY_KEY = struct(
    select_fields(SILVER, "city_id", "city_name", "country"), hour_window=TIMESTAMP
)
HOURLY = struct(
    HOURLY_KEY,
    avg_temp=DOUBLE,
    max_temp=DOUBLE,
    min_temp=DOUBLE,
    avg_feels_like=DOUBLE,
    avg_humidity=DOUBLE,
    avg_wind_speed=DOUBLE,
    max_gust=DOUBLE,
    avg_pressure=DOUBLE,
    total_rain_mm=DOUBLE,
    total_snow_mm=DOUBLE,
    avg_cloud_cover=DOUBLE,
    avg_heat_index=DOUBLE,
    dominant_comfort=STRING,
    dominant_temp_category=STRING,
    reading_count=LONG,
)
SCORES = struct(
    rolling_avg_temp=DOUBLE,
    rolling_std_temp=DOUBLE,
    temp_z_score=DOUBLE,
    anomaly_type=STRING,
    is_anomaly=BOOLEAN,
)
ANOMALIES = struct(SILVER, SCORES)
SNAPSHOT = select_fields(
    SILVER,
    "city_id",
    "city_name",
    "country",
    "latitude",
    "longitude",
    "temperature_celsius",
    "feels_like_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_mps",
    "wind_direction_label",
    "weather_main",
    "weather_description",
    "rain_1h_mm",
    "comfort_level",
    "temp_category",
    "heat_index",
    "is_daytime",
    "event_timestamp",
)
SHOWN_READING = select_fields(
    SILVER,
    "source_file",
    "event_timestamp",
    "city_name",
    "temperature_celsius",
    "comfort_level",
    "weather_description",
)
SNAPSHOT_HISTORY = struct(
    struct(city_id=STRING, valid_from=TIMESTAMP, valid_to=TIMESTAMP), SHOWN_READING
)

ALERTS = select_fields(
    ANOMALIES,
    "city_id",
    "event_timestamp",
    "city_name",
    "anomaly_type",
    "temperature_celsius",
    "temp_z_score",
    "wind_speed_mps",
    "rain_1h_mm",
)
# Minute values are minutes since the Unix epoch.
REPORTED_MINUTES = struct(
    CITY_DAYS, first_minute=LONG, last_minute=LONG, minutes=ArrayType(LONG)
)
GAPS = struct(
    city_id=STRING, last_seen=TIMESTAMP, resumed_at=TIMESTAMP, missing_minutes=LONG
)
RUN_METRICS = struct(
    run_at=TIMESTAMP,
    new_rows=LONG,
    bronze_rows=LONG,
    duplicate_count=LONG,
    valid_count=LONG,
    invalid_count=LONG,
)
BATCH_METRICS = struct(
    struct(batch_number=LONG, landed_through=TIMESTAMP),
    select_fields(RUN_METRICS, *RUN_METRICS.names[1:]),
    stream_batch_id=LONG,
)
DAY_TOTALS = struct(ingest_date=DATE, valid_count=LONG, invalid_count=LONG)
FORECAST = struct(
    city_id=STRING, hour_window=TIMESTAMP, horizon=INT, predicted_temp=DOUBLE
)
FINISHED_STAGES = struct(run_id=STRING, stage=STRING, files_found=LONG)
