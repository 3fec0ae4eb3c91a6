"""Weather analytics queries over the silver and scored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.operators import anomalies, regions, rollups, series
from skyledger.queries.inputs import Inputs


def flagged_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flagged reading with its city, timestamp, temperature, z-score and anomaly type."""
    return anomalies.flagged_readings(Inputs(spark, data_dir).scored())


def anomalies_trailing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings against a trailing 24-hour window, so outages and slow polling do not widen the baseline."""
    scored = anomalies.flag_anomalies(
        anomalies.trailing_baseline(Inputs(spark, data_dir).silver())
    )
    return scored.select(
        "city_id",
        "event_timestamp",
        "temperature_celsius",
        "frame_rows",
        *schemas.SCORES.names,
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat, cold, wind and rain episodes with their length and peak value."""
    return anomalies.episodes(Inputs(spark, data_dir).scored())


def anomaly_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster anomalies across nearby cities and adjacent hours, so that each storm is counted once."""
    inputs = Inputs(spark, data_dir)
    return regions.anomaly_systems(inputs.scored(), inputs.cities())


def hourly_modes_and_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's most frequent labels, with rain and snow averaged across polls to avoid overcounting."""
    return rollups.hourly_modes_and_rain(Inputs(spark, data_dir).silver())


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather summary row per city and day."""
    return rollups.daily_summary(Inputs(spark, data_dir).scored())


def daily_hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three hottest cities for each day."""
    return rollups.daily_hottest(Inputs(spark, data_dir).silver())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's typical temperature and daylight share by hour of day."""
    return rollups.diurnal_profile(Inputs(spark, data_dir).silver())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's wind readings by compass sector."""
    return rollups.wind_rose(Inputs(spark, data_dir).silver())


def temperature_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current temperatures on a five-degree grid for a world map."""
    return regions.temperature_heatmap(Inputs(spark, data_dir).snapshot())


def rolling_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rolling 24-hour rainfall, which reveals accumulation that the one-hour alert misses."""
    return series.rolling_rainfall(Inputs(spark, data_dir).silver())


def minute_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's per-minute temperature, interpolated across gaps of up to ten minutes."""
    return series.fill_minute_gaps(Inputs(spark, data_dir).silver())


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate temperature percentiles for each city over its full history."""
    return rollups.temperature_percentiles(Inputs(spark, data_dir).silver())
