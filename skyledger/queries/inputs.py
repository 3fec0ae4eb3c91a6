"""Readers for the input tables in a data directory and the layers derived from them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.operators import anomalies, bronze, rollups, silver
from skyledger.session import tune_session
from skyledger.sources.catalog import DEFAULT_SCHEMA, CatalogSchema
from skyledger.sources.lake import Lake, Layout
from skyledger.sources.landing import ArchiveLandingZone
from skyledger.sources.scratch import ScratchSpace, materialize, reserve_temp_path

_MAIN_MEASURES = (
    "city_id",
    "city_name",
    "event_timestamp",
    "temperature_celsius",
    "wind_speed_mps",
    "wind_gust_mps",
    "rain_1h_mm",
)


class Inputs:
    """Reader for the ``cities``, ``provider_payloads``, ``landing_files`` and ``readings`` Parquet tables.

    Layers are derived lazily, so each query reads only the columns it needs.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = tune_session(spark)
        self.data_dir = data_dir

    def cities(self) -> DataFrame:
        """Read the city lookup table."""
        return self._read("cities", schemas.CITIES)

    def requests(self) -> DataFrame:
        """Read the provider's response to each request."""
        return self._read("provider_payloads", schemas.REQUESTS)

    def landing(self) -> ArchiveLandingZone:
        """Return the landing zone backed by the Parquet archive of landed files."""
        return ArchiveLandingZone(self.spark, f"{self.data_dir}/landing_files.parquet")

    def history(self) -> DataFrame:
        """Read the typed historical readings, including their source file and landing time."""
        return self._read("readings", schemas.READING_HISTORY)

    def bronze(self) -> DataFrame:
        """Return the historical readings in the bronze schema."""
        return bronze.as_bronze(self.history())

    def screened(self, scratch: ScratchSpace | None = None) -> DataFrame:
        """Deduplicate by city and minute, keeping invalid rows. Passing ``scratch`` reduces the shuffle."""
        return silver.deduplicate_and_validate(self.bronze(), scratch=scratch)

    def silver(self, scratch: ScratchSpace | None = None) -> DataFrame:
        """Return the deduplicated readings that pass validation."""
        return silver.filter_valid_rows(self.screened(scratch))

    def hourly(self) -> DataFrame:
        """Return hourly weather aggregates per city."""
        return rollups.aggregate_hourly_weather(self.silver())

    def scored(self) -> DataFrame:
        """Return the main silver measures with anomaly scores and flags.

        Scoring scans its input more than once, so the selected columns are materialized first.
        """
        return anomalies.score(materialize(self.silver().select(*_MAIN_MEASURES)))

    def snapshot(self) -> DataFrame:
        """Return the latest valid reading for each city."""
        return rollups.get_latest_per_city(
            silver.filter_valid_rows(
                silver.deduplicate_and_validate(
                    silver.filter_snapshot_candidates(self.bronze())
                )
            )
        )

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table_name}.parquet"
        )


def new_lake(spark: SparkSession, layout: Layout = Layout.BY_CITY) -> Lake:
    """Create an empty temporary lake for one query. It exists until the application ends."""
    return Lake(spark, reserve_temp_path(spark, "lake"), layout)


def new_catalog(spark: SparkSession) -> CatalogSchema:
    """Return a uniquely named catalog schema so queries do not overwrite each other's tables."""
    return CatalogSchema(spark, f"{DEFAULT_SCHEMA}_{uuid.uuid4().hex[:12]}")
