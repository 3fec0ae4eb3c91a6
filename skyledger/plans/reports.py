"""Registry of named reports built from a lake's stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models import clipping, forecast, rain
from skyledger.operators import (
    anomalies,
    dashboard,
    monitoring,
    quality,
    regions,
    rollups,
    series,
)
from skyledger.plans import layers
from skyledger.sources.lake import Lake

# Maps each report name to its operator, followed by the names of the operator's inputs.
REPORTS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "layer_counts": (quality.layer_counts, "layers"),
    "records_per_city": (quality.records_per_city, "reading_layers"),
    "validity_counts": (quality.validity_counts, "screened"),
    "duplicate_counts": (quality.duplicate_counts, "bronze"),
    "evicted_valid_readings": (quality.evicted_valid_readings, "bronze", "rules"),
    "distinct_observations": (monitoring.distinct_observations, "bronze"),
    "rule_failures": (quality.rule_failures, "screened", "rules"),
    "comfort_distribution": (
        partial(quality.label_distribution, label="comfort_level"),
        "silver",
    ),
    "temp_category_distribution": (
        partial(quality.label_distribution, label="temp_category"),
        "silver",
    ),
    "enriched_sample": (quality.enriched_sample, "silver"),
    "hourly_completeness": (monitoring.hourly_completeness, "silver"),
    "city_freshness": (monitoring.city_freshness, "silver", "cities"),
    "city_name_history": (monitoring.name_history, "silver"),
    "stuck_observations": (monitoring.stuck_observations, "silver"),
    "neighbour_temperatures": (regions.neighbour_temperature_check, "silver", "cities"),
    "hourly_modes_and_rain": (rollups.hourly_modes_and_rain, "silver"),
    "daily_hottest": (rollups.daily_hottest, "silver"),
    "diurnal_profile": (rollups.diurnal_profile, "silver"),
    "wind_rose": (rollups.wind_rose, "silver"),
    "temperature_percentiles": (rollups.temperature_percentiles, "silver"),
    "rolling_rainfall": (series.rolling_rainfall, "silver"),
    "filled_minutes": (series.fill_minute_gaps, "silver"),
    "clipped_baseline": (clipping.clipped_baseline, "silver"),
    "rain_backtest": (rain.backtest, "silver"),
    "forecast_backtest": (forecast.backtest, "hourly_temperatures"),
    "flagged_anomalies": (anomalies.flagged_readings, "anomalies"),
    "anomaly_episodes": (anomalies.episodes, "anomalies"),
    "anomaly_systems": (regions.anomaly_systems, "anomalies", "cities"),
    "daily_summary": (rollups.daily_summary, "anomalies"),
    "current_conditions": (dashboard.current_conditions, "snapshot"),
    "hottest_cities": (dashboard.hottest_cities, "snapshot"),
    "widgets": (dashboard.all_widget_rows, "snapshot", "hourly"),
    "temperature_heatmap": (regions.temperature_heatmap, "snapshot"),
    "gold_summary": (quality.gold_summary, "hourly", "anomalies", "snapshot"),
}


class MissingCatalogueError(ValueError):
    """Raised when a report requires the city catalogue and none was provided."""


def build_report(name: str, lake: Lake, cities: DataFrame | None = None) -> DataFrame:
    """Build the named report by applying its operator to the stored tables."""
    operator, *input_names = REPORTS[name]
    if "cities" in input_names and cities is None:
        raise MissingCatalogueError(f"The report {name} needs the city catalogue.")
    input_loaders = {
        "cities": lambda: cities,
        "rules": lambda: lake.rules,
        "bronze": lake.bronze.read,
        "layers": lambda: layers.read_stored_layers(lake),
        "reading_layers": lambda: {
            "bronze": lake.bronze.read(),
            "silver": lake.silver.read(),
        },
        "screened": lambda: lake.silver.read()
        .withColumn("is_valid", F.lit(True))
        .union(lake.dead_letters.read()),
        "silver": lake.silver.read,
        "hourly_temperatures": lambda: rollups.aggregate_hourly_temperatures(
            lake.silver.read()
        ),
        "hourly": lake.hourly.read,
        "anomalies": lake.anomalies.read,
        "snapshot": lake.snapshot.read,
    }
    return operator(*(input_loaders[input_name]() for input_name in input_names))
