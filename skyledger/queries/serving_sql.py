"""DuckDB reference SQL for the dashboard queries."""

from __future__ import annotations

from skyledger.queries.inputs_sql import HOURLY, SNAPSHOT, round_sql

_SUMMARY_COLUMNS = "city_name, temperature_celsius, comfort_level, weather_description"


def build_live_conditions_sql(snapshot_sql: str) -> str:
    """Build SQL for the live conditions table, hottest first."""
    return f"""
        SELECT city_name, {round_sql("temperature_celsius", 1)} AS temp_c, humidity_pct AS humidity,
               wind_speed_mps AS wind_mps, wind_direction_label AS wind_dir, weather_description,
               comfort_level, if(is_daytime, 'Day', 'Night') AS time_of_day
        FROM ({snapshot_sql}) ORDER BY temperature_celsius DESC"""


CURRENT_CONDITIONS = (
    f"SELECT {_SUMMARY_COLUMNS}, is_daytime FROM ({SNAPSHOT}) ORDER BY 1"
)

HOTTEST_CITIES = f"SELECT {_SUMMARY_COLUMNS} FROM ({SNAPSHOT}) ORDER BY 2 DESC"

TEMPERATURE_TREND = (
    f"SELECT city_name, hour_window, avg_temp FROM ({HOURLY}) ORDER BY 2"
)

CURRENT_TEMPERATURE = f"SELECT city_name, temperature_celsius, temp_category FROM ({SNAPSHOT}) ORDER BY 2 DESC"

COMFORT_CITY_COUNTS = (
    f"SELECT comfort_level, count(*) AS city_count FROM ({SNAPSHOT}) GROUP BY ALL"
)

LIVE_CONDITIONS = build_live_conditions_sql(SNAPSHOT)

RAINFALL_BY_CITY = f"""
    SELECT city_name, sum(total_rain_mm) AS total_rainfall_mm FROM ({HOURLY}) GROUP BY ALL ORDER BY 2 DESC"""

LIVE_TABLE_WIDGET = (
    f"SELECT *, count(*) AS row_count FROM ({LIVE_CONDITIONS}) GROUP BY ALL"
)

RAINFALL_WIDGET = f"SELECT *, 1::BIGINT AS distinct_cities FROM ({RAINFALL_BY_CITY})"

COMFORT_PIE_WIDGET = f"""
    SELECT city_count, count(*) AS distinct_comfort_levels FROM ({COMFORT_CITY_COUNTS}) GROUP BY ALL"""

TREND_WIDGET = f"SELECT city_name, hour_window, sum(avg_temp) AS sum_avg_temp FROM ({HOURLY}) GROUP BY ALL"
