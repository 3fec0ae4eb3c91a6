"""Queries for the dashboard's datasets and widgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboard
from skyledger.plans import layers
from skyledger.queries.inputs import Inputs, new_catalog, new_lake


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current conditions, sorted by city name."""
    return dashboard.current_conditions(Inputs(spark, data_dir).snapshot())


def hottest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the snapshot in the catalog and query it to rank all cities by current temperature."""
    lake = new_lake(spark)
    catalog = new_catalog(spark)
    lake.snapshot.replace(Inputs(spark, data_dir).snapshot())
    layers.register_gold(lake, catalog, ["snapshot"])
    return dashboard.hottest_cities(catalog.table("snapshot"))


def hourly_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per city and hour in chronological order."""
    return dashboard.get_hourly_temperature_trend(Inputs(spark, data_dir).hourly())


def current_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's current temperature and temperature category, hottest first."""
    return dashboard.get_current_temperature(Inputs(spark, data_dir).snapshot())


def comfort_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cities by current comfort level."""
    return dashboard.count_cities_by_comfort_level(Inputs(spark, data_dir).snapshot())


def live_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live conditions table, hottest first."""
    return dashboard.get_live_conditions(Inputs(spark, data_dir).snapshot())


def rainfall_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rainfall per city name, highest first."""
    return dashboard.sum_rainfall_by_city(Inputs(spark, data_dir).hourly())


def widget_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return live conditions with row counts for the table widget."""
    return dashboard.build_live_table_widget(live_conditions(spark, data_dir))


def widget_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall totals for the bar chart widget, with the measure that sets each bar's colour."""
    return dashboard.build_rainfall_widget(rainfall_by_city(spark, data_dir))


def widget_comfort_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of comfort levels per city count for the pie chart widget."""
    return dashboard.build_comfort_pie_widget(comfort_city_counts(spark, data_dir))


def widget_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one temperature point per city name and hour for the line chart widget."""
    return dashboard.build_trend_widget(hourly_temperature_trend(spark, data_dir))
