"""Data-quality reports for the lake layers and the source feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import monitoring, quality, regions
from skyledger.plans import layers
from skyledger.plans.refresh import refresh
from skyledger.queries.inputs import Inputs, new_catalog, new_lake


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each layer, derived from the reading history."""
    inputs = Inputs(spark, data_dir)
    return quality.derive_layer_counts(inputs.bronze(), inputs.screened())


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a lake from the landed files and report row counts by layer and city, validity and the hottest cities."""
    lake = new_lake(spark)
    catalog = new_catalog(spark)
    with lake.listings.kept():
        refresh(Inputs(spark, data_dir).landing(), lake, catalog)
        return layers.verify_load(lake, catalog)


def records_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per city name in bronze and silver."""
    inputs = Inputs(spark, data_dir)
    return quality.records_per_city(
        {"bronze": inputs.bronze(), "silver": inputs.silver()}
    )


def comfort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver readings per comfort level."""
    return quality.label_distribution(Inputs(spark, data_dir).silver(), "comfort_level")


def temp_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver readings per temperature category."""
    return quality.label_distribution(Inputs(spark, data_dir).silver(), "temp_category")


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by per-minute deduplication."""
    return quality.duplicate_counts(Inputs(spark, data_dir).history())


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each deduplicated reading is valid and which rules it violates."""
    return quality.find_rule_violations(Inputs(spark, data_dir).screened())


def validity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated readings that pass and fail validation."""
    return quality.validity_counts(Inputs(spark, data_dir).screened())


def enriched_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of five enriched readings."""
    return quality.enriched_sample(Inputs(spark, data_dir).silver())


def quality_metrics_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the duplicate, valid and invalid counts for each hourly run."""
    table = new_lake(spark).run_metrics
    table.replace(quality.compute_run_metrics(Inputs(spark, data_dir).history()))
    return table.read()


def rule_failures_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts and rates per city and validation rule."""
    return quality.rule_failures(Inputs(spark, data_dir).screened())


def evicted_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city-minutes missing from silver because deduplication kept an invalid retry over a valid reading."""
    return quality.evicted_valid_readings(Inputs(spark, data_dir).history())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers and reconcile row counts per city and day to check for lost or double-counted readings."""
    bronze = Inputs(spark, data_dir).bronze()
    lake = new_lake(spark)
    layers.build_silver(lake, bronze, is_stored=True)
    layers.build_gold(lake, tables=["hourly", "anomalies"])
    return layers.audit(lake, bronze)


def hourly_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of the 60 expected readings each city delivered per hour, including empty hours."""
    return monitoring.hourly_completeness(Inputs(spark, data_dir).silver())


def city_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cities as live, stale or never seen, including reporting cities missing from the catalogue."""
    inputs = Inputs(spark, data_dir)
    return monitoring.city_freshness(inputs.silver(), inputs.cities())


def city_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's name history. The dashboard groups by name, so a rename splits a city's time series."""
    return monitoring.name_history(Inputs(spark, data_dir).silver())


def stuck_observation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of an hour or more in which the provider kept returning the same observation."""
    return monitoring.stuck_observations(Inputs(spark, data_dir).silver())


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with its neighbours' to catch plausible but incorrect values."""
    inputs = Inputs(spark, data_dir)
    return regions.neighbour_temperature_check(inputs.silver(), inputs.cities())


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate landing delay statistics per day."""
    return monitoring.compute_landing_delays(Inputs(spark, data_dir).history())


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct observations polled each day to reveal redundant polling."""
    return monitoring.distinct_observations(Inputs(spark, data_dir).history())
