"""Queries that build, write and register the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators import quality, silver, time_travel
from skyledger.plans import layers
from skyledger.plans.refresh import refresh
from skyledger.queries.inputs import Inputs, new_catalog, new_lake
from skyledger.sources.landing import JsonLinesLandingZone
from skyledger.sources.scratch import ScratchSpace, reserve_temp_path


def dedup_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove retries and duplicates from bronze, keeping the latest reading per city and minute."""
    return silver.deduplicate(Inputs(spark, data_dir).bronze())


def reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five derived features for every reading, including invalid ones."""
    return silver.enrich(Inputs(spark, data_dir).history()).select(
        "source_file", *schemas.FEATURES.names
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver and dead-letter tables and return silver (one valid reading per city and minute)."""
    lake = new_lake(spark)
    layers.build_silver(lake, Inputs(spark, data_dir).bronze(), is_stored=True)
    return lake.silver.read()


def silver_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated readings that fail validation."""
    table = new_lake(spark).dead_letters
    table.replace(silver.dead_letters(Inputs(spark, data_dir).screened()))
    return table.read()


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return hourly weather aggregates per city."""
    lake = new_lake(spark)
    layers.build_gold(lake, Inputs(spark, data_dir).silver(), ["hourly"])
    return lake.hourly.read()


def gold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every silver reading with its rolling baseline, z-score and anomaly flag."""
    lake = new_lake(spark)
    with ScratchSpace(spark) as scratch:
        layers.build_gold(
            lake, scratch.store(Inputs(spark, data_dir).silver()), ["anomalies"]
        )
    return lake.anomalies.read()


def gold_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest valid reading for each city."""
    lake = new_lake(spark)
    lake.snapshot.replace(Inputs(spark, data_dir).snapshot())
    return layers.read_published_table(lake, "snapshot")


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each city's snapshot as of each hourly refresh, using only data landed by that time."""
    table = new_lake(spark).snapshot_history
    table.replace(time_travel.snapshot_history(Inputs(spark, data_dir).history()))
    return table.read()


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three gold tables from one stored silver table and return summary counts."""
    lake = new_lake(spark)
    lake.silver.replace(Inputs(spark, data_dir).silver())
    layers.build_gold(lake)
    return quality.gold_summary(
        lake.hourly.read(), lake.anomalies.read(), lake.snapshot.read()
    )


def register_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the gold tables in the catalog and return their row and column counts."""
    lake = new_lake(spark)
    catalog = new_catalog(spark)
    with ScratchSpace(spark) as scratch:
        layers.build_gold(lake, Inputs(spark, data_dir).silver(scratch))
    layers.register_gold(lake, catalog)
    return catalog.describe()


def hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every layer from the landed files and return the row count per layer."""
    return refresh(
        Inputs(spark, data_dir).landing(), new_lake(spark), new_catalog(spark)
    )


def payloads_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end from provider responses and return the dashboard's live conditions."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark)
    catalog = new_catalog(spark)
    landing_zone = JsonLinesLandingZone(spark, reserve_temp_path(spark, "landing"))
    layers.land_payloads(lake, inputs.requests(), inputs.cities(), landing_zone)
    refresh(landing_zone, lake, catalog)
    return layers.serve_dashboard(catalog)["live_conditions"]
