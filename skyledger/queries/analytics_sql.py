"""Reference DuckDB SQL for the weather analytics queries."""

from __future__ import annotations

from skyledger.queries.inputs_sql import (
    ANOMALIES,
    CITIES_WITHIN_RADIUS,
    CITY_HOURS,
    SILVER,
    SNAPSHOT,
    build_scored_sql,
)

FLAGGED_READINGS = f"""
    SELECT city_name, event_timestamp, temperature_celsius, temp_z_score, anomaly_type
    FROM ({ANOMALIES}) WHERE is_anomaly"""

TRAILING_DAY_SCORES = f"""
    SELECT city_id, event_timestamp, temperature_celsius, frame_rows, rolling_avg_temp, rolling_std_temp,
           temp_z_score, anomaly_type, is_anomaly
    FROM ({build_scored_sql(SILVER, "RANGE INTERVAL 24 HOUR PRECEDING")})"""

EPISODES = f"""
    WITH marked AS (
            SELECT *, if(anomaly_type = lag(anomaly_type) OVER series
                         AND event_timestamp <= lag(event_timestamp) OVER series + INTERVAL 60 MINUTE,
                         0, 1) AS begins
            FROM ({ANOMALIES}) WINDOW series AS (PARTITION BY city_id ORDER BY event_timestamp)),
         numbered AS (SELECT *, sum(begins) OVER (PARTITION BY city_id ORDER BY event_timestamp) AS episode
                      FROM marked)
    SELECT city_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, anomaly_type,
           count(*) AS reading_count,
           CASE anomaly_type WHEN 'Unusual Heat' THEN max(temperature_celsius)
                             WHEN 'Unusual Cold' THEN min(temperature_celsius)
                             WHEN 'High Wind Alert' THEN max(wind_speed_mps)
                             ELSE max(rain_1h_mm) END AS peak_value
    FROM numbered WHERE is_anomaly GROUP BY city_id, episode, anomaly_type"""

SYSTEMS = f"""
    WITH RECURSIVE
        cells AS MATERIALIZED (
            SELECT *, row_number() OVER (ORDER BY hour_window, city_id, anomaly_type) AS cell
            FROM (SELECT DISTINCT city_id, date_trunc('hour', event_timestamp) AS hour_window, anomaly_type
                  FROM ({ANOMALIES}) SEMI JOIN cities USING (city_id) WHERE is_anomaly)),
        links AS MATERIALIZED (
            SELECT a.cell, b.cell AS linked
            FROM cells a JOIN ({CITIES_WITHIN_RADIUS}) USING (city_id)
            JOIN cells b ON b.city_id = nearby_id AND b.anomaly_type = a.anomaly_type
                        AND abs(date_diff('hour', a.hour_window, b.hour_window)) <= 1),
        reach(cell, reached) AS (
            SELECT cell, cell FROM cells
            UNION SELECT reach.cell, linked FROM reach JOIN links ON links.cell = reached)
    SELECT own.city_id, own.hour_window, own.anomaly_type, min(other.hour_window) AS system_start,
           arg_min(other.city_id, other.cell) AS system_city_id, count(*) AS system_cells,
           count(DISTINCT other.city_id) AS system_cities
    FROM cells own JOIN reach USING (cell) JOIN cells other ON other.cell = reached GROUP BY ALL"""

HOURLY_MODES_AND_RAIN = f"""
    SELECT city_id, city_name, country, hour_window,
           first(comfort_level ORDER BY same_comfort DESC, comfort_level) AS modal_comfort,
           first(temp_category ORDER BY same_category DESC, temp_category) AS modal_temp_category,
           avg(rain_1h_mm) AS rain_mm, avg(snow_1h_mm) AS snow_mm, count(*) AS reading_count
    FROM (SELECT *,
                 count(*) OVER (PARTITION BY city_id, city_name, country, hour_window, comfort_level)
                     AS same_comfort,
                 count(*) OVER (PARTITION BY city_id, city_name, country, hour_window, temp_category)
                     AS same_category
          FROM (SELECT *, date_trunc('hour', event_timestamp) AS hour_window FROM ({SILVER})))
    GROUP BY ALL"""

DAILY_SUMMARY = f"""
    SELECT city_id, event_date, min_temp, max_temp, max_temp_at, avg_temp, rain_mm, max_gust, hours_covered,
           reading_count, anomaly_count
    FROM (SELECT city_id, ingest_date AS event_date, min(temperature_celsius) AS min_temp,
                 max(temperature_celsius) AS max_temp,
                 first(event_timestamp ORDER BY temperature_celsius DESC, event_timestamp) AS max_temp_at,
                 max(wind_gust_mps) AS max_gust, count(*) AS reading_count, count(anomaly_type) AS anomaly_count
          FROM ({ANOMALIES}) GROUP BY ALL)
    JOIN (SELECT city_id, hour_window::DATE AS event_date, avg(temperature) AS avg_temp,
                 sum(rain_mm) AS rain_mm, count(*) AS hours_covered
          FROM ({CITY_HOURS}) GROUP BY ALL)
    USING (city_id, event_date)"""

DAILY_HOTTEST = f"""
    SELECT ingest_date AS event_date,
           row_number() OVER (PARTITION BY ingest_date ORDER BY max(temperature_celsius) DESC, city_id)::INT
               AS heat_rank,
           city_id, max(temperature_celsius) AS max_temp
    FROM ({SILVER}) GROUP BY ingest_date, city_id QUALIFY heat_rank <= 3"""

DIURNAL_PROFILE = f"""
    SELECT * FROM (
        SELECT city_id, hour(hour_window)::INT AS hour_of_day, count(*) AS day_count,
               avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
        FROM ({CITY_HOURS}) GROUP BY ALL)
    JOIN (SELECT city_id, ingest_hour AS hour_of_day, avg(is_daytime::INT) AS daytime_share
          FROM ({SILVER}) GROUP BY ALL)
    USING (city_id, hour_of_day)"""

WIND_ROSE = f"""
    SELECT city_id, sector, count(*) AS reading_count,
           count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS share,
           avg(wind_speed_mps) AS avg_wind_speed, max(wind_gust_mps) AS max_gust
    FROM ({SILVER})
    JOIN (VALUES ('N', 0, 22), ('NE', 23, 67), ('E', 68, 112), ('SE', 113, 157), ('S', 158, 202),
                 ('SW', 203, 247), ('W', 248, 292), ('NW', 293, 337), ('N', 338, 360)) sectors(sector, low, high)
      ON wind_direction_deg BETWEEN low AND high
    GROUP BY city_id, sector"""

TEMPERATURE_HEATMAP = f"""
    SELECT (floor(latitude / 5) * 5)::INT AS cell_lat, (floor(longitude / 5) * 5)::INT AS cell_lon,
           count(*) AS city_count, avg(temperature_celsius) AS avg_temp, min(temperature_celsius) AS min_temp,
           max(temperature_celsius) AS max_temp,
           first(city_name ORDER BY temperature_celsius DESC, city_name) AS hottest_city
    FROM ({SNAPSHOT}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL"""

ROLLING_RAINFALL = f"""
    SELECT city_id, hour_window, rain_mm, sum(rain_mm) OVER past_day AS rain_24h_mm,
           count(*) OVER past_day AS hours_covered
    FROM ({CITY_HOURS})
    WINDOW past_day AS (PARTITION BY city_id ORDER BY hour_window RANGE INTERVAL 23 HOUR PRECEDING)"""

FILLED_MINUTES = f"""
    WITH minutes AS (
            SELECT city_id, date_trunc('minute', event_timestamp) AS event_minute, temperature_celsius
            FROM ({SILVER})),
         steps AS (
            SELECT *, date_diff('minute', event_minute, lead(event_minute) OVER series) AS step,
                   lead(temperature_celsius) OVER series - temperature_celsius AS rise
            FROM minutes WINDOW series AS (PARTITION BY city_id ORDER BY event_minute))
    SELECT *, false AS is_filled FROM minutes
    UNION ALL
    SELECT city_id, event_minute + to_minutes(ahead), temperature_celsius + rise * ahead / step, true
    FROM (SELECT *, unnest(range(1, step)) AS ahead FROM steps WHERE step BETWEEN 2 AND 10)"""
