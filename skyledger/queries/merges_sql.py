"""DuckDB reference SQL for the merge queries, using full recomputation instead of incremental updates."""

from __future__ import annotations

from skyledger.queries.ingestion_sql import LOADED_FILES
from skyledger.queries.inputs_sql import (
    ANOMALIES,
    BRONZE,
    HOURLY,
    IS_VALID,
    VALIDATED_READINGS,
    SILVER,
    build_anomalies_sql,
    build_hourly_sql,
    build_silver_sql,
    build_snapshot_sql,
)
from skyledger.queries.serving_sql import build_live_conditions_sql

MERGED_BRONZE = f"""
    WITH loaded AS MATERIALIZED ({LOADED_FILES})
    SELECT DISTINCT * FROM ({BRONZE}) ANTI JOIN loaded USING (source_file)
    UNION ALL SELECT * FROM loaded"""

MERGED_SILVER = build_silver_sql(MERGED_BRONZE)

MERGED_SNAPSHOT = build_snapshot_sql(MERGED_SILVER)

HOURLY_CHANGES = f"""
    WITH before AS MATERIALIZED ({HOURLY}), after AS MATERIALIZED ({build_hourly_sql(MERGED_SILVER)})
    SELECT *, 'inserted' AS change_type
    FROM after ANTI JOIN before USING (city_id, city_name, country, hour_window)
    UNION ALL
    SELECT *, 'deleted' FROM before ANTI JOIN after USING (city_id, city_name, country, hour_window)
    UNION ALL
    SELECT *, 'updated'
    FROM (FROM after EXCEPT FROM before) SEMI JOIN before USING (city_id, city_name, country, hour_window)
    UNION ALL
    SELECT *, 'unchanged' FROM (FROM after INTERSECT FROM before)"""

FLAG_CHANGES = f"""
    SELECT city_id, event_minute, old_type, new_type,
           CASE WHEN old_type IS NULL THEN 'raised' WHEN new_type IS NULL THEN 'withdrawn'
                ELSE 'changed' END AS change_type
    FROM (SELECT city_id, date_trunc('minute', event_timestamp) AS event_minute, anomaly_type AS old_type
          FROM ({ANOMALIES}))
    FULL JOIN (SELECT city_id, date_trunc('minute', event_timestamp) AS event_minute, anomaly_type AS new_type
               FROM ({build_anomalies_sql(MERGED_SILVER)})) USING (city_id, event_minute)
    WHERE old_type IS DISTINCT FROM new_type"""

WIDGETS_AFTER_MERGE = f"""
    WITH silver AS MATERIALIZED ({MERGED_SILVER}),
         snapshot AS ({build_snapshot_sql("FROM silver")}), hourly AS ({build_hourly_sql("FROM silver")})
    SELECT 'current_temperature' AS widget, city_name, temperature_celsius, temp_category FROM snapshot
    UNION ALL BY NAME
    SELECT 'widget_live_counts' AS widget, *, count(*) AS row_count
    FROM ({build_live_conditions_sql("FROM snapshot")}) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'widget_rainfall' AS widget, city_name, sum(total_rain_mm) AS total_rainfall_mm,
           1::BIGINT AS distinct_cities
    FROM hourly GROUP BY city_name
    UNION ALL BY NAME
    SELECT 'widget_comfort_pie' AS widget, city_count, count(*) AS distinct_comfort_levels
    FROM (SELECT count(*) AS city_count FROM snapshot GROUP BY comfort_level) GROUP BY city_count
    UNION ALL BY NAME
    SELECT 'widget_hourly_trend' AS widget, city_name, hour_window, sum(avg_temp) AS sum_avg_temp
    FROM hourly GROUP BY ALL"""

_LAST_DAY = f"FROM ({SILVER}) QUALIFY event_timestamp >= max(event_timestamp) OVER () - INTERVAL 24 HOUR"

BACKFILLED_SCORES = f"""
    SELECT city_id, event_timestamp, before.temp_z_score AS z_before, after.temp_z_score AS z_after,
           before.anomaly_type AS type_before, after.anomaly_type AS type_after
    FROM ({build_anomalies_sql(_LAST_DAY)}) before JOIN ({ANOMALIES}) after USING (city_id, event_timestamp)"""

REPAIRED_DEAD_LETTERS = f"""
    SELECT * FROM (
        SELECT screened.* EXCLUDE (is_valid) REPLACE (cities.city_name AS city_name)
        FROM ({VALIDATED_READINGS}) screened JOIN cities USING (city_id) WHERE screened.city_name IS NULL)
    WHERE {IS_VALID}"""
