"""DuckDB reference SQL for the ingestion queries."""

from __future__ import annotations

from skyledger import schemas
from skyledger.queries.inputs_sql import BRONZE, build_bronze_sql, select_utc_sql

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _parse_json_object_sql(column: str) -> str:
    return f"CASE WHEN json_valid({column}) THEN if(json_type({column}) = 'OBJECT', {column}::JSON, NULL) END"


def _timestamp_to_iso_sql(timestamp_expr: str) -> str:
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


def _epoch_to_iso_sql(json_path: str) -> str:
    return _timestamp_to_iso_sql(
        f"make_timestamp(((doc ->> '$.{json_path}')::DOUBLE * 1e6)::BIGINT)"
    )


VALIDATED_REQUESTS = f"""
    SELECT *,
           CASE WHEN city_name IS NULL THEN 'unknown_city'
                WHEN coalesce(http_status, 400) >= 400 THEN 'failed_request'
                WHEN doc IS NULL THEN 'malformed'
                WHEN NOT list_bool_and(
                    [coalesce(kind = 'VARCHAR', false) FOR kind IN json_type(doc, [
                        '$.sys.country', '$.weather[0].main', '$.weather[0].description',
                        '$.weather[0].icon'])]
                    || [coalesce(kind IN {_NUMBER_TYPES}, false) FOR kind IN json_type(doc, [
                        '$.coord.lat', '$.coord.lon', '$.main.temp', '$.main.feels_like',
                        '$.main.temp_min', '$.main.temp_max', '$.main.humidity', '$.main.pressure',
                        '$.clouds.all', '$.wind.speed', '$.sys.sunrise', '$.sys.sunset', '$.dt'])]
                    || [coalesce(kind = 'NULL' OR kind IN {_NUMBER_TYPES}, true) FOR kind IN json_type(doc, [
                        '$.visibility', '$.wind.deg', '$.wind.gust', '$.rain.1h', '$.snow.1h'])]
                ) THEN 'bad_field' END AS reason
    FROM (SELECT DISTINCT request_id, city_id, {select_utc_sql("fetched_at")}, http_status, payload,
                 {_parse_json_object_sql("payload")} AS doc, city_name
          FROM provider_payloads LEFT JOIN cities USING (city_id))"""

LANDED_READINGS = f"""
    WITH accepted AS MATERIALIZED (SELECT * FROM ({VALIDATED_REQUESTS}) WHERE reason IS NULL)
    SELECT md5(request_id::VARCHAR) AS ingestion_id, city_id, city_name,
           doc ->> '$.sys.country' AS country,
           (doc ->> '$.coord.lat')::DOUBLE AS latitude,
           (doc ->> '$.coord.lon')::DOUBLE AS longitude,
           (doc ->> '$.main.temp')::DOUBLE AS temperature_celsius,
           (doc ->> '$.main.feels_like')::DOUBLE AS feels_like_celsius,
           (doc ->> '$.main.temp_min')::DOUBLE AS temp_min,
           (doc ->> '$.main.temp_max')::DOUBLE AS temp_max,
           trunc((doc ->> '$.main.humidity')::DOUBLE)::INT AS humidity_pct,
           trunc((doc ->> '$.main.pressure')::DOUBLE)::INT AS pressure_hpa,
           coalesce(trunc((doc ->> '$.visibility')::DOUBLE)::INT, 0) AS visibility_meters,
           trunc((doc ->> '$.clouds.all')::DOUBLE)::INT AS cloud_cover_pct,
           (doc ->> '$.wind.speed')::DOUBLE AS wind_speed_mps,
           coalesce(trunc((doc ->> '$.wind.deg')::DOUBLE)::INT, 0) AS wind_direction_deg,
           coalesce((doc ->> '$.wind.gust')::DOUBLE, 0) AS wind_gust_mps,
           coalesce((doc ->> '$.rain.1h')::DOUBLE, 0) AS rain_1h_mm,
           coalesce((doc ->> '$.snow.1h')::DOUBLE, 0) AS snow_1h_mm,
           doc ->> '$.weather[0].main' AS weather_main,
           doc ->> '$.weather[0].description' AS weather_description,
           doc ->> '$.weather[0].icon' AS weather_icon,
           {_epoch_to_iso_sql("sys.sunrise")} AS sunrise_utc,
           {_epoch_to_iso_sql("sys.sunset")} AS sunset_utc,
           {_timestamp_to_iso_sql("fetched_at")} AS event_timestamp,
           {_epoch_to_iso_sql("dt")} AS api_dt
    FROM accepted"""

REJECTED_REQUESTS = f"SELECT * EXCLUDE (doc, city_name) FROM ({VALIDATED_REQUESTS}) WHERE reason IS NOT NULL"

POLL_FAILURE_RATES = f"""
    SELECT date_trunc('hour', fetched_at) AS hour_window, count(*) AS request_count,
           count(*) FILTER (reason = 'unknown_city') AS unknown_city,
           count(*) FILTER (reason = 'failed_request') AS failed_request,
           count(*) FILTER (reason = 'malformed') AS malformed,
           count(*) FILTER (reason = 'bad_field') AS bad_field,
           count(reason) / count(*) AS failure_rate,
           count(DISTINCT (city_id, date_trunc('minute', fetched_at)))
               - count(DISTINCT (city_id, date_trunc('minute', fetched_at))) FILTER (reason IS NULL)
               AS lost_city_minutes
    FROM ({VALIDATED_REQUESTS}) GROUP BY ALL"""


def _cast_field_sql(name: str) -> str:
    text_expr = f"(doc ->> '$.{name}')"
    json_expr = f"(doc -> '$.{name}')::VARCHAR"
    is_missing = (
        f"""coalesce({json_expr}, 'null') IN ('null', 'false', '""', '[]', '{{}}')"""
    )
    number_expr = f"CASE WHEN {is_missing} THEN 0 WHEN {json_expr} = 'true' THEN 1 ELSE try_cast({text_expr} AS DOUBLE) END"
    timestamp_tz_expr = rf"if(regexp_matches({text_expr}, ':.*(Z|[+-][\d:]+)$'), {text_expr}, {text_expr} || 'Z')"
    return {
        schemas.STRING: f"if({is_missing}, '', {text_expr})",
        schemas.DOUBLE: number_expr,
        schemas.INT: f"try_cast(trunc({number_expr}) AS INT)",
        schemas.TIMESTAMP: f"make_timestamp(epoch_us(try_cast({timestamp_tz_expr} AS TIMESTAMPTZ)))",
    }[schemas.READING[name].dataType]


_DOCUMENTS = f"SELECT source_file, {select_utc_sql('landed_at')}, body, {_parse_json_object_sql('body')} AS doc FROM landing_files"
_NUMERIC_FIELDS = [
    field.name
    for field in schemas.READING
    if field.dataType in (schemas.DOUBLE, schemas.INT)
]

VALIDATED_FILES = f"""
    SELECT {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in schemas.READING.names)},
           source_file, landed_at, body,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN {" OR ".join(f"{name} IS NULL" for name in _NUMERIC_FIELDS)} THEN 'bad_number' END AS reason
    FROM ({_DOCUMENTS})"""

LOADED_FILES = build_bronze_sql(
    f"SELECT * EXCLUDE (body, reason) FROM ({VALIDATED_FILES}) WHERE reason IS NULL"
)

REJECTED_FILES = f"SELECT source_file, landed_at, body, reason FROM ({VALIDATED_FILES}) WHERE reason IS NOT NULL"

SCHEMA_DRIFT = f"""
    SELECT field_name,
           CASE WHEN kind IS NULL THEN 'absent' WHEN kind IN {_NUMBER_TYPES} THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
           list_contains({schemas.READING.names}, field_name) AS is_known,
           count(*) AS file_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM (SELECT *, json_type(doc, '$."' || field_name || '"') AS kind
          FROM (SELECT *, unnest(list_distinct(json_keys(doc) || {schemas.READING.names})) AS field_name
                FROM ({_DOCUMENTS}) WHERE doc IS NOT NULL))
    GROUP BY ALL"""

RETAINED_FILES = f"""
    SELECT source_file, landed_at::DATE AS landed_date,
           (max(landed_at::DATE) OVER () - landed_at::DATE)::INT AS age_days
    FROM ({_DOCUMENTS}) QUALIFY age_days <= 30"""

FOLDER_MANIFEST = f"""
    SELECT coalesce(array_to_string(string_split(source_file, '/')[:-2], '/'), '') AS folder,
           count(*) AS file_count, sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes,
           min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM ({_DOCUMENTS}) GROUP BY 1"""

_DIFFERING_FIELDS = ", ".join(
    f"if(landed.{name} IS DISTINCT FROM stored.{name}, '{name}', NULL)"
    for name in sorted(schemas.READING.names)
)

AUDITED_FILES = f"""
    SELECT source_file, landed_at, status, if(status = 'changed', differing, NULL) AS changed_fields,
           status != 'current' AND source_file NOT IN (SELECT source_file FROM ({RETAINED_FILES})) AS lost_on_expiry
    FROM (SELECT source_file, landed_at, concat_ws(',', {_DIFFERING_FIELDS}) AS differing,
                 CASE WHEN landed.source_file IS NULL THEN 'rejected' WHEN stored.source_file IS NULL THEN 'not_loaded'
                      WHEN differing != '' THEN 'changed' ELSE 'current' END AS status
          FROM ({_DOCUMENTS}) LEFT JOIN ({LOADED_FILES}) landed USING (source_file)
          LEFT JOIN (SELECT DISTINCT * FROM ({BRONZE})) AS stored USING (source_file))"""
