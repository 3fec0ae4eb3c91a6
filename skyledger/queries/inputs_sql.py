"""DuckDB reference SQL for each layer, kept deliberately simple and shared by the other SQL modules.

Each layer builder takes the query for the upstream layer and returns the query for its own layer.
"""

from __future__ import annotations

DEDUP_ORDER_BY = "event_timestamp DESC, ingestion_id DESC, source_file DESC"

RULES = {
    "temperature": "temperature_celsius BETWEEN -90 AND 60",
    "humidity": "humidity_pct BETWEEN 0 AND 100",
    "pressure": "pressure_hpa BETWEEN 870 AND 1084",
    "wind": "wind_speed_mps >= 0",
    "city_name": "coalesce(city_name, '') <> ''",
    "event_timestamp": "event_timestamp IS NOT NULL",
}
IS_VALID = f"({' AND '.join(RULES.values())})"

FEATURES = """
    if(temperature_celsius >= 27 AND humidity_pct >= 40,
       temperature_celsius + 0.33::DOUBLE * humidity_pct / 100 - 4, temperature_celsius) AS heat_index,
    if(wind_direction_deg BETWEEN 0 AND 315,
       ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W'][greatest(wind_direction_deg - 1, 0) // 45 + 1],
       'NW') AS wind_direction_label,
    sunrise_utc <= event_timestamp AND event_timestamp <= sunset_utc AS is_daytime,
    CASE WHEN temperature_celsius BETWEEN 18 AND 26 AND humidity_pct BETWEEN 30 AND 60
              AND wind_speed_mps < 5 THEN 'Comfortable'
         WHEN temperature_celsius > 35 THEN 'Extreme Heat'
         WHEN temperature_celsius < 0 THEN 'Freezing'
         WHEN humidity_pct > 80 THEN 'Very Humid'
         ELSE 'Moderate' END AS comfort_level,
    CASE WHEN temperature_celsius < 0 THEN 'Freezing'
         WHEN temperature_celsius <= 10 THEN 'Cold'
         WHEN temperature_celsius <= 20 THEN 'Cool'
         WHEN temperature_celsius <= 30 THEN 'Warm'
         WHEN temperature_celsius <= 40 THEN 'Hot'
         ELSE 'Extreme' END AS temp_category
"""


def select_utc_sql(*columns: str) -> str:
    """Build SQL that selects columns as naive UTC timestamps, regardless of the connection's time zone."""
    return ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )


def round_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds half away from zero, with a tolerance of 1e-9."""
    return f"round({expr} + if({expr} < 0, -1e-9, 1e-9), {decimals})"


def build_bronze_sql(readings_sql: str) -> str:
    """Build SQL that converts typed readings to the bronze schema."""
    return f"""
        SELECT * EXCLUDE (landed_at) REPLACE (nullif(city_name, '') AS city_name),
               event_timestamp::DATE AS ingest_date, hour(event_timestamp)::INT AS ingest_hour
        FROM ({readings_sql})"""


def build_validated_sql(bronze_sql: str) -> str:
    """Build SQL that keeps the latest reading per city and minute, adding features and ``is_valid``."""
    return f"""
        SELECT *, {FEATURES}, {IS_VALID} AS is_valid FROM ({bronze_sql})
        QUALIFY row_number() OVER (
            PARTITION BY city_id, date_trunc('minute', event_timestamp) ORDER BY {DEDUP_ORDER_BY}) = 1"""


def build_silver_sql(bronze_sql: str) -> str:
    """Build SQL for the deduplicated readings that pass validation."""
    return f"SELECT * EXCLUDE (is_valid) FROM ({build_validated_sql(bronze_sql)}) WHERE is_valid"


def build_hourly_sql(silver_sql: str) -> str:
    """Build SQL that aggregates readings by city and hour."""
    return f"""
        SELECT city_id, city_name, country, date_trunc('hour', event_timestamp) AS hour_window,
               {round_sql("avg(temperature_celsius)", 2)} AS avg_temp,
               {round_sql("max(temperature_celsius)", 2)} AS max_temp,
               {round_sql("min(temperature_celsius)", 2)} AS min_temp,
               {round_sql("avg(feels_like_celsius)", 2)} AS avg_feels_like,
               {round_sql("avg(humidity_pct)", 2)} AS avg_humidity,
               {round_sql("avg(wind_speed_mps)", 2)} AS avg_wind_speed,
               {round_sql("max(wind_gust_mps)", 2)} AS max_gust,
               {round_sql("avg(pressure_hpa)", 2)} AS avg_pressure,
               {round_sql("sum(rain_1h_mm)", 2)} AS total_rain_mm,
               {round_sql("sum(snow_1h_mm)", 2)} AS total_snow_mm,
               {round_sql("avg(cloud_cover_pct)", 2)} AS avg_cloud_cover,
               {round_sql("avg(heat_index)", 2)} AS avg_heat_index,
               arg_min(comfort_level, event_timestamp) AS dominant_comfort,
               arg_min(temp_category, event_timestamp) AS dominant_temp_category,
               count(*) AS reading_count
        FROM ({silver_sql}) GROUP BY ALL"""


def build_scored_sql(silver_sql: str, window_frame: str) -> str:
    """Build SQL that computes each row's z-score over a sliding window frame and flags anomalies."""
    return f"""
        SELECT *,
               if(rolling_std_temp > 0, (temperature_celsius - rolling_avg_temp) / rolling_std_temp, 0)
                   AS temp_z_score,
               CASE WHEN temp_z_score > 2.5 THEN 'Unusual Heat'
                    WHEN temp_z_score < -2.5 THEN 'Unusual Cold'
                    WHEN wind_speed_mps > 20 THEN 'High Wind Alert'
                    WHEN rain_1h_mm > 50 THEN 'Heavy Rain Alert' END AS anomaly_type,
               anomaly_type IS NOT NULL AS is_anomaly
        FROM (SELECT *, count(*) OVER frame AS frame_rows,
                     avg(temperature_celsius) OVER frame AS rolling_avg_temp,
                     stddev_samp(temperature_celsius) OVER frame
                         * (min(temperature_celsius) OVER frame < max(temperature_celsius) OVER frame)::INT
                         AS rolling_std_temp
              FROM ({silver_sql})
              WINDOW frame AS (PARTITION BY city_id ORDER BY event_timestamp {window_frame}))"""


def build_anomalies_sql(silver_sql: str) -> str:
    """Build SQL for the gold anomalies table."""
    return f"SELECT * EXCLUDE (frame_rows) FROM ({build_scored_sql(silver_sql, 'ROWS 1440 PRECEDING')})"


def build_snapshot_sql(silver_sql: str) -> str:
    """Build SQL for the latest reading per city, including ``city_id``."""
    return f"""
        SELECT DISTINCT ON (city_id)
               city_id, city_name, country, latitude, longitude, temperature_celsius, feels_like_celsius,
               humidity_pct, pressure_hpa, wind_speed_mps, wind_direction_label, weather_main,
               weather_description, rain_1h_mm, comfort_level, temp_category, heat_index, is_daytime,
               event_timestamp
        FROM ({silver_sql}) ORDER BY city_id, event_timestamp DESC"""


HISTORY = f"""
    SELECT * REPLACE ({select_utc_sql("sunrise_utc", "sunset_utc", "event_timestamp", "api_dt", "landed_at")})
    FROM readings"""
BRONZE = build_bronze_sql(HISTORY)
VALIDATED_READINGS = build_validated_sql(BRONZE)
SILVER = build_silver_sql(BRONZE)
HOURLY = build_hourly_sql(SILVER)
ANOMALIES = build_anomalies_sql(SILVER)
SNAPSHOT = build_snapshot_sql(SILVER)

CITY_HOURS = f"""
    SELECT city_id, date_trunc('hour', event_timestamp) AS hour_window, count(*) AS reading_count,
           avg(temperature_celsius) AS temperature, avg(rain_1h_mm) AS rain_mm
    FROM ({SILVER}) GROUP BY ALL"""

CITIES_WITHIN_RADIUS = """
    WITH reporting AS (SELECT * FROM cities WHERE city_id IN (SELECT city_id FROM readings))
    SELECT a.city_id, b.city_id AS nearby_id
    FROM reporting a JOIN reporting b
      ON 6371 * acos(least(1, sin(radians(a.lat)) * sin(radians(b.lat))
             + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lon - b.lon)))) <= 150
     AND abs(a.lat - b.lat) < 2"""
