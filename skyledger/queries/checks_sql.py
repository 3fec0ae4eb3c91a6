"""Reference DuckDB SQL for the data-quality queries."""

from __future__ import annotations

from skyledger.queries.inputs_sql import (
    BRONZE,
    CITIES_WITHIN_RADIUS,
    CITY_HOURS,
    HISTORY,
    HOURLY,
    IS_VALID,
    RULES,
    VALIDATED_READINGS,
    SILVER,
    DEDUP_ORDER_BY,
)

LAYER_COUNTS = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count FROM readings
    UNION ALL SELECT unnest(['silver', 'anomalies']), count(*) FROM ({SILVER})
    UNION ALL SELECT 'dead_letters', count(*) FROM ({VALIDATED_READINGS}) WHERE NOT is_valid
    UNION ALL SELECT 'hourly', count(*) FROM ({HOURLY})
    UNION ALL SELECT 'snapshot', count(DISTINCT city_id) FROM ({SILVER})"""

RECORDS_PER_CITY = f"""
    SELECT layer, city_name, count(*) AS record_count
    FROM (SELECT 'bronze' AS layer, city_name FROM ({BRONZE}) UNION ALL SELECT 'silver', city_name FROM ({SILVER}))
    GROUP BY ALL ORDER BY layer, city_name NULLS FIRST"""

COMFORT_DISTRIBUTION = f"SELECT comfort_level, count(*) AS reading_count FROM ({SILVER}) GROUP BY 1 ORDER BY 1"

CATEGORY_DISTRIBUTION = f"SELECT temp_category, count(*) AS reading_count FROM ({SILVER}) GROUP BY 1 ORDER BY 1"

DUPLICATE_COUNTS = f"""
    SELECT count(*) AS total_rows, count(DISTINCT (city_id, date_trunc('minute', event_timestamp))) AS kept_rows,
           total_rows - kept_rows AS removed_rows
    FROM ({HISTORY})"""

_BROKEN_RULE_EXPRS = ", ".join(
    f"if({rule}, NULL, '{name}')" for name, rule in RULES.items()
)

BROKEN_RULES = f"""
    SELECT source_file, city_id, event_timestamp, is_valid, concat_ws(',', {_BROKEN_RULE_EXPRS}) AS broken_rules
    FROM ({VALIDATED_READINGS})"""

VALIDITY_COUNTS = f"""
    SELECT count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (NOT is_valid) AS invalid_count
    FROM ({VALIDATED_READINGS})"""

ENRICHED_SAMPLE = f"""
    SELECT city_name, temperature_celsius, humidity_pct, heat_index, comfort_level, temp_category,
           wind_direction_label, is_daytime
    FROM ({SILVER}) ORDER BY ingestion_id, source_file LIMIT 5"""

METRICS_PER_RUN = f"""
    WITH arrived AS (
            SELECT *, {IS_VALID} AS is_valid,
                   date_trunc('hour', landed_at - INTERVAL 5 MINUTE - INTERVAL 1 MICROSECOND)
                       + INTERVAL 65 MINUTE AS first_run
            FROM ({HISTORY})),
         minutes AS (
            SELECT run_at, count(*) FILTER (first_run = run_at) AS new_rows, count(*) AS seen,
                   arg_max(is_valid, (event_timestamp, ingestion_id, source_file)) AS is_valid
            FROM (SELECT DISTINCT first_run AS run_at FROM arrived) JOIN arrived ON first_run <= run_at
            GROUP BY run_at, city_id, date_trunc('minute', event_timestamp))
    SELECT run_at, sum(new_rows)::BIGINT AS new_rows, sum(seen)::BIGINT AS bronze_rows,
           sum(seen - 1)::BIGINT AS duplicate_count, count(*) FILTER (is_valid) AS valid_count,
           count(*) FILTER (NOT is_valid) AS invalid_count
    FROM minutes GROUP BY run_at"""

_FAILURES_PER_RULE = " UNION ALL ".join(
    f"""SELECT city_id, '{name}' AS rule_name, count(*) FILTER (NOT ({rule})) AS failed_rows,
               count(*) AS checked_rows
        FROM screened GROUP BY city_id"""
    for name, rule in RULES.items()
)

RULE_FAILURES = f"""
    WITH screened AS MATERIALIZED ({VALIDATED_READINGS})
    SELECT *, failed_rows / checked_rows AS failure_rate FROM ({_FAILURES_PER_RULE}) WHERE failed_rows > 0"""

EVICTED_READINGS = f"""
    SELECT * FROM (
        SELECT city_id, date_trunc('minute', event_timestamp) AS event_minute, source_file AS invalid_file
        FROM ({VALIDATED_READINGS}) WHERE NOT is_valid)
    JOIN (
        SELECT city_id, date_trunc('minute', event_timestamp) AS event_minute,
               first(source_file ORDER BY {DEDUP_ORDER_BY}) AS valid_file,
               first(temperature_celsius ORDER BY {DEDUP_ORDER_BY}) AS valid_temperature,
               count(DISTINCT source_file) AS valid_files
        FROM ({HISTORY}) WHERE {IS_VALID} GROUP BY ALL)
    USING (city_id, event_minute)"""

RECONCILIATION = f"""
    SELECT city_id, ingest_date AS event_date, count(*) FILTER (is_valid IS NULL) AS bronze_rows,
           bronze_rows - count(is_valid) AS duplicate_rows, count(*) FILTER (NOT is_valid) AS dead_letter_rows,
           count(*) FILTER (is_valid) AS silver_rows, silver_rows AS scored_rows,
           silver_rows AS hourly_readings, true AS is_balanced
    FROM (SELECT city_id, ingest_date, is_valid FROM ({VALIDATED_READINGS})
          UNION ALL SELECT city_id, ingest_date, NULL FROM ({BRONZE}))
    GROUP BY city_id, ingest_date"""

HOURLY_COMPLETENESS = f"""
    WITH hours AS ({CITY_HOURS})
    SELECT city_id, hour_window, coalesce(hours.reading_count, 0) AS reading_count,
           coalesce(hours.reading_count, 0) / 60 AS completeness
    FROM (SELECT city_id, unnest(generate_series(min(hour_window), max(hour_window), INTERVAL 1 HOUR))
                     AS hour_window
          FROM hours GROUP BY city_id)
    LEFT JOIN hours USING (city_id, hour_window)"""

CITY_FRESHNESS = f"""
    SELECT city_id, city_name, last_reading,
           (epoch_us(max(last_reading) OVER ()) - epoch_us(last_reading)) // 1000000 AS age_seconds,
           CASE WHEN last_reading IS NULL THEN 'never' WHEN age_seconds > 3600 THEN 'stale'
                ELSE 'live' END AS status
    FROM cities
    FULL JOIN (SELECT city_id, max(event_timestamp) AS last_reading FROM ({SILVER}) GROUP BY 1) USING (city_id)"""

NAME_HISTORY = f"""
    SELECT city_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, city_name,
           count(*) AS reading_count
    FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY event_timestamp)
                    - row_number() OVER (PARTITION BY city_id, city_name ORDER BY event_timestamp) AS run
          FROM ({SILVER}))
    GROUP BY city_id, city_name, run"""

STUCK_OBSERVATIONS = f"""
    SELECT city_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, api_dt,
           count(*) AS reading_count
    FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY event_timestamp)
                    - row_number() OVER (PARTITION BY city_id, api_dt ORDER BY event_timestamp) AS run
          FROM ({SILVER}) WHERE api_dt IS NOT NULL)
    GROUP BY city_id, api_dt, run HAVING ended_at >= started_at + INTERVAL 60 MINUTE"""

NEIGHBOUR_TEMPERATURES = f"""
    WITH hours AS MATERIALIZED ({CITY_HOURS})
    SELECT own.city_id, own.hour_window, own.temperature AS city_temp, count(*) AS neighbour_count,
           median(other.temperature) AS neighbour_temp,
           round(abs(city_temp - neighbour_temp), 6) > 5 AS is_suspect
    FROM hours own
    JOIN ({CITIES_WITHIN_RADIUS}) pairs ON pairs.city_id = own.city_id AND pairs.nearby_id <> own.city_id
    JOIN hours other ON other.city_id = pairs.nearby_id AND other.hour_window = own.hour_window
    GROUP BY 1, 2, 3 HAVING neighbour_count >= 2"""
