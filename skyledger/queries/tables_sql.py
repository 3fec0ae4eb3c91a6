"""DuckDB reference SQL for the queries that build tables."""

from __future__ import annotations

from skyledger import schemas
from skyledger.queries import ingestion_sql
from skyledger.queries.inputs_sql import (
    ANOMALIES,
    FEATURES,
    HISTORY,
    HOURLY,
    IS_VALID,
    VALIDATED_READINGS,
    SNAPSHOT,
    DEDUP_ORDER_BY,
    build_bronze_sql,
    build_hourly_sql,
    build_validated_sql,
    build_silver_sql,
    build_snapshot_sql,
)
from skyledger.queries.serving_sql import build_live_conditions_sql

DEDUPLICATED = f"SELECT {', '.join(schemas.BRONZE.names)} FROM ({VALIDATED_READINGS})"

READING_FEATURES = f"SELECT source_file, {FEATURES} FROM ({HISTORY})"

DEAD_LETTERS = f"SELECT * FROM ({VALIDATED_READINGS}) WHERE NOT is_valid"

PUBLISHED_SNAPSHOT = f"SELECT * EXCLUDE (city_id) FROM ({SNAPSHOT})"

SHOWN_READINGS = f"""
    WITH arrived AS (
            SELECT *, {FEATURES}, {IS_VALID} AS is_valid,
                   date_trunc('hour', landed_at - INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND)
                       + INTERVAL 65 MINUTE AS first_run
            FROM ({HISTORY})),
         runs AS (SELECT DISTINCT city_id, first_run AS valid_from FROM arrived),
         winners AS (
            SELECT * FROM runs JOIN arrived USING (city_id) WHERE first_run <= valid_from
            QUALIFY row_number() OVER (
                PARTITION BY city_id, valid_from, date_trunc('minute', event_timestamp) ORDER BY {DEDUP_ORDER_BY}) = 1),
         latest AS (
            SELECT DISTINCT ON (city_id, valid_from) * FROM winners WHERE is_valid ORDER BY event_timestamp DESC),
         changes AS (
            SELECT * FROM runs LEFT JOIN latest USING (city_id, valid_from)
            QUALIFY source_file IS DISTINCT FROM lag(source_file) OVER (PARTITION BY city_id ORDER BY valid_from))
    SELECT city_id, valid_from, lead(valid_from) OVER (PARTITION BY city_id ORDER BY valid_from) AS valid_to,
           {", ".join(schemas.SHOWN_READING.names)}
    FROM changes QUALIFY source_file IS NOT NULL"""

GOLD_SUMMARY = f"""
    SELECT (SELECT count(*) FROM ({HOURLY})) AS hourly_rows, count(*) AS scored_rows,
           count(anomaly_type) AS flagged_rows, count(DISTINCT city_id) AS cities
    FROM ({ANOMALIES})"""

REGISTERED_TABLES = f"""
    SELECT 'snapshot' AS table_name, count(*) AS row_count, 18 AS column_count FROM ({SNAPSHOT})
    UNION ALL SELECT 'hourly', count(*), 19 FROM ({HOURLY})
    UNION ALL SELECT 'anomalies', count(*), 39 FROM ({ANOMALIES})"""

LAYER_SIZES = f"""
    WITH bronze AS MATERIALIZED ({ingestion_sql.LOADED_FILES}),
         screened AS ({build_validated_sql("FROM bronze")}),
         silver AS (FROM screened WHERE is_valid)
    SELECT 'raw' AS layer, count(*) AS row_count FROM landing_files
    UNION ALL SELECT 'rejected', count(*) FROM ({ingestion_sql.REJECTED_FILES})
    UNION ALL SELECT 'bronze', count(*) FROM bronze
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'dead_letters', count(*) FROM screened WHERE NOT is_valid
    UNION ALL SELECT 'hourly', count(*) FROM ({build_hourly_sql("FROM silver")})
    UNION ALL SELECT 'anomalies', count(*) FROM silver
    UNION ALL SELECT 'snapshot', count(DISTINCT city_id) FROM silver"""

LOAD_REPORT = f"""
    WITH bronze AS MATERIALIZED ({ingestion_sql.LOADED_FILES}),
         screened AS ({build_validated_sql("FROM bronze")}),
         silver AS (FROM screened WHERE is_valid)
    SELECT 'city_rows' AS check_name, layer, city_name, count(*) AS row_count
    FROM (SELECT 'bronze' AS layer, city_name FROM bronze UNION ALL SELECT 'silver', city_name FROM silver)
    GROUP BY layer, city_name
    UNION ALL BY NAME
    SELECT 'layer_rows' AS check_name, * FROM ({LAYER_SIZES}) WHERE layer NOT IN ('raw', 'rejected')
    UNION ALL BY NAME
    SELECT 'validity' AS check_name, count(*) FILTER (is_valid) AS valid_count,
           count(*) FILTER (NOT is_valid) AS invalid_count
    FROM screened
    UNION ALL BY NAME
    SELECT 'hottest' AS check_name, rank() OVER (ORDER BY temperature_celsius DESC)::INT AS heat_rank,
           city_name, temperature_celsius, comfort_level, weather_description
    FROM ({build_snapshot_sql("FROM silver")})"""

_TIMESTAMP_FIELDS = [
    field.name for field in schemas.READING if field.dataType == schemas.TIMESTAMP
]
_READINGS_FROM_PAYLOADS = f"""
    SELECT * REPLACE ({", ".join(f"{name}::TIMESTAMP AS {name}" for name in _TIMESTAMP_FIELDS)}),
           ingestion_id AS source_file, NULL AS landed_at
    FROM ({ingestion_sql.LANDED_READINGS})"""

LIVE_CONDITIONS_FROM_PAYLOADS = build_live_conditions_sql(
    build_snapshot_sql(build_silver_sql(build_bronze_sql(_READINGS_FROM_PAYLOADS)))
)
