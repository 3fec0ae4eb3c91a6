"""Ingestion queries for landing provider responses and loading landed files into bronze."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import bronze, landing, payloads
from skyledger.plans import layers
from skyledger.queries.inputs import Inputs, new_lake
from skyledger.sources.landing import ArchiveLandingZone, JsonLinesLandingZone
from skyledger.sources.scratch import reserve_temp_path


def land_provider_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten provider responses, land them as JSON partitioned by date and city, and read them back."""
    inputs = Inputs(spark, data_dir)
    landing_zone = JsonLinesLandingZone(spark, reserve_temp_path(spark, "landing"))
    layers.land_payloads(
        new_lake(spark), inputs.requests(), inputs.cities(), landing_zone
    )
    return landing_zone.readings()


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that cannot be parsed into readings, each with its rejection reason."""
    inputs = Inputs(spark, data_dir)
    quarantine = new_lake(spark).rejected_requests
    quarantine.replace(
        payloads.rejected_requests(
            payloads.parse_requests(inputs.requests(), inputs.cities())
        )
    )
    return quarantine.read()


def poll_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly provider reliability: failures by cause, and city-minutes that no retry recovered."""
    inputs = Inputs(spark, data_dir)
    return payloads.count_hourly_failures(
        payloads.parse_requests(inputs.requests(), inputs.cities())
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine landed files that cannot be loaded, each with its rejection reason and raw text."""
    quarantine = new_lake(spark).rejected_files
    quarantine.replace(
        bronze.rejected_files(
            bronze.parse_files(Inputs(spark, data_dir).landing().read())
        )
    )
    return quarantine.read()


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in landed files to show what the fixed schema drops or fills in."""
    return landing.detect_schema_drift(Inputs(spark, data_dir).landing().read())


def raw_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date | None = None,
    days: int = landing.RETENTION_DAYS,
) -> DataFrame:
    """List the landed files that the retention policy keeps. Nothing is deleted."""
    return landing.filter_retained_files(
        Inputs(spark, data_dir).landing().listing(), as_of, days
    )


def landing_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that are missing from the history or differ from it, and flag those retention would drop."""
    inputs = Inputs(spark, data_dir)
    return landing.audit_bronze_load(inputs.landing().read(), inputs.history())


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed files into an archive by landing date, and return a per-folder manifest."""
    archive = ArchiveLandingZone(spark, reserve_temp_path(spark, "archive"))
    archive.add(Inputs(spark, data_dir).landing().read())
    return landing.build_folder_manifest(archive.read())
