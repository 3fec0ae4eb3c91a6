"""Model training and inference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import clipping, forecast, outliers, rain, weather_types
from skyledger.operators.rollups import aggregate_hourly_temperatures
from skyledger.queries.inputs import Inputs, new_lake


def clipped_temperature_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperature mean and standard deviation after iterative sigma clipping."""
    return clipping.clipped_baseline(Inputs(spark, data_dir).silver())


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each city's temperature forecast for the next 24 hours."""
    return forecast.publish(
        new_lake(spark), aggregate_hourly_temperatures(Inputs(spark, data_dir).silver())
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast for the held-out last day with actuals and a persistence baseline."""
    return forecast.backtest(
        aggregate_hourly_temperatures(Inputs(spark, data_dir).silver())
    )


def rain_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rain probability for each hour of the held-out last day from the previous hour."""
    return rain.backtest(Inputs(spark, data_dir).silver())


def weather_type_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each city and hour to one of five weather type clusters."""
    return weather_types.classify(new_lake(spark), Inputs(spark, data_dir).silver())


def multivariate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's outlier score within its city from temperature, humidity, pressure and wind."""
    return outliers.detect(new_lake(spark), Inputs(spark, data_dir).silver())
