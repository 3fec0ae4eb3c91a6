"""Test data builders. All cities, readings and provider responses in the tests are synthetic."""

from __future__ import annotations

import itertools
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.operators import bronze, silver

# Two hours before month end, so that short series cross both a day and a month boundary.
START = datetime(2025, 1, 31, 22, tzinfo=UTC)

_INPUT_SCHEMAS = {
    "cities": schemas.CITIES,
    "provider_payloads": schemas.REQUESTS,
    "landing_files": schemas.LANDED_FILES,
    "readings": schemas.READING_HISTORY,
}
_id_counter = itertools.count()


def time_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(**offset)


def make_reading(event_time: datetime | None = START, **changes) -> dict:
    """Build a valid reading with a unique ingestion ID and source file."""
    reading_id = next(_id_counter)
    return {
        "ingestion_id": f"id-{reading_id:07}",
        "city_id": "1",
        "city_name": "Aldby",
        "country": "XA",
        "latitude": 50.0,
        "longitude": 10.0,
        "temperature_celsius": 15.0,
        "feels_like_celsius": 14.0,
        "temp_min": 13.0,
        "temp_max": 17.0,
        "humidity_pct": 70,
        "pressure_hpa": 1010,
        "visibility_meters": 9000,
        "cloud_cover_pct": 40,
        "wind_speed_mps": 3.0,
        "wind_direction_deg": 200,
        "wind_gust_mps": 5.0,
        "rain_1h_mm": 0.0,
        "snow_1h_mm": 0.0,
        "weather_main": "Cloud",
        "weather_description": "thin cloud",
        "weather_icon": "c1",
        "sunrise_utc": time_at(hours=-15),
        "sunset_utc": time_at(hours=1),
        "event_timestamp": event_time,
        "api_dt": event_time,
        "source_file": f"inbox/{reading_id:07}.json",
        "landed_at": (event_time or START) + timedelta(seconds=2),
    } | changes


def make_document(row: dict, **changes) -> str:
    """Serialize a reading as a landing zone JSON document."""
    fields = {name: row[name] for name in schemas.READING.names} | changes
    return json.dumps(fields, default=datetime.isoformat, ensure_ascii=False)


def landed_file(row: dict, **changes) -> dict:
    """Build the landed file record for a reading."""
    return {
        "source_file": row["source_file"],
        "landed_at": row["landed_at"],
        "body": make_document(row),
    } | changes


def make_response(**changes) -> dict:
    """Build a valid provider response."""
    return {
        "coord": {"lon": 10.0, "lat": 50.0},
        "weather": [{"main": "Cloud", "description": "thin cloud", "icon": "c1"}],
        "main": {
            "temp": 15.5,
            "feels_like": 14,
            "temp_min": 13,
            "temp_max": 17,
            "pressure": 1010,
            "humidity": 70,
        },
        "visibility": 9000,
        "wind": {"speed": 3.0, "deg": 200, "gust": 5.0},
        "clouds": {"all": 40},
        "dt": 1738360800,
        "sys": {"country": "XA", "sunrise": 1738306800, "sunset": 1738364400},
        "name": "Aldby Centre",
    } | changes


def request(payload: dict | str | None, **changes) -> dict:
    """Build a request record with a unique ID and the given response payload."""
    payload_text = json.dumps(payload) if isinstance(payload, dict) else payload
    row = {
        "request_id": next(_id_counter),
        "city_id": "1",
        "fetched_at": START,
        "http_status": 200,
        "payload": payload_text,
    }
    return row | changes


def make_city(
    city_id: str = "1", city_name: str = "Aldby", lat: float = 50.0, lon: float = 10.0
) -> dict:
    """Build a row for the cities table."""
    return {"city_id": city_id, "city_name": city_name, "lat": lat, "lon": lon}


def make_df(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_bronze_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    """Create a bronze DataFrame from readings."""
    return bronze.as_bronze(make_df(spark, readings, schemas.READING_HISTORY))


def make_silver_df(spark: SparkSession, readings: list[dict]) -> DataFrame:
    """Create a silver DataFrame of the valid, deduplicated readings."""
    return silver.filter_valid_rows(
        silver.deduplicate_and_validate(make_bronze_df(spark, readings))
    )


def make_landed_df(spark: SparkSession, files: list[dict]) -> DataFrame:
    """Create a DataFrame of landed files with the landing zone schema."""
    return make_df(spark, files, schemas.LANDED_FILES)


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column as a list."""
    return [row[column] for row in collect_records(df, *order_by)]


def write_rows(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write rows as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory; omitted tables are written empty."""
    for name, schema in _INPUT_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def list_data_files(table_path: str) -> set[Path]:
    """List a table's data files."""
    return set(Path(table_path.removeprefix("file:")).rglob("part-*"))


def list_partition_files(table_path: str, *partition_prefixes: str) -> set[Path]:
    """List a table's data files under partition directories whose names start with any of the prefixes."""
    return {
        file
        for file in list_data_files(table_path)
        if any(part.startswith(partition_prefixes) for part in file.parts)
    }
