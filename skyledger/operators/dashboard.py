"""Dashboard datasets and widgets, computed from the gold snapshot and hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import round_half_away
from skyledger.operators.joins import union_all

_HEADLINE_COLUMNS = (
    "city_name",
    "temperature_celsius",
    "comfort_level",
    "weather_description",
)


def _sort_by_temperature_desc(snapshot: DataFrame) -> DataFrame:
    return snapshot.orderBy(F.desc("temperature_celsius"))


def current_conditions(snapshot: DataFrame) -> DataFrame:
    """Return each city's current conditions, sorted by city name."""
    return snapshot.select(*_HEADLINE_COLUMNS, "is_daytime").orderBy("city_name")


def hottest_cities(snapshot: DataFrame) -> DataFrame:
    """Return all cities sorted by current temperature, hottest first."""
    return _sort_by_temperature_desc(snapshot).select(*_HEADLINE_COLUMNS)


def rank_cities_by_temperature(snapshot: DataFrame) -> DataFrame:
    """Return the `hottest_cities` rows, unsorted, with ``heat_rank``: 1 plus the number of strictly hotter cities.

    Cities are ranked within one-degree buckets, so only the bucket counts go through a single partition.
    """
    bucketed_df = snapshot.select(
        *_HEADLINE_COLUMNS, F.floor("temperature_celsius").alias("degree")
    )
    hotter_count = F.sum("count").over(Window.orderBy(F.desc("degree"))) - F.col(
        "count"
    )
    offsets_df = (
        bucketed_df.groupBy("degree")
        .count()
        .select("degree", hotter_count.alias("hotter"))
    )
    rank = F.col("hotter") + F.rank().over(
        Window.partitionBy("degree").orderBy(F.desc("temperature_celsius"))
    )
    return bucketed_df.join(offsets_df, "degree").select(
        rank.cast("int").alias("heat_rank"), *_HEADLINE_COLUMNS
    )


def get_current_temperature(snapshot: DataFrame) -> DataFrame:
    """Return the current temperature and its category per city, hottest first."""
    return _sort_by_temperature_desc(snapshot).select(
        "city_name", "temperature_celsius", "temp_category"
    )


def count_cities_by_comfort_level(snapshot: DataFrame) -> DataFrame:
    """Count the cities currently at each comfort level."""
    return snapshot.groupBy("comfort_level").agg(F.count("*").alias("city_count"))


def get_live_conditions(snapshot: DataFrame) -> DataFrame:
    """Return the live conditions table, hottest first. A null ``is_daytime`` is shown as night."""
    return _sort_by_temperature_desc(snapshot).select(
        "city_name",
        round_half_away(F.col("temperature_celsius"), 1).alias("temp_c"),
        F.col("humidity_pct").alias("humidity"),
        F.col("wind_speed_mps").alias("wind_mps"),
        F.col("wind_direction_label").alias("wind_dir"),
        "weather_description",
        "comfort_level",
        F.when(F.col("is_daytime"), "Day").otherwise("Night").alias("time_of_day"),
    )


def get_hourly_temperature_trend(hourly: DataFrame) -> DataFrame:
    """Return the mean temperature per city and hour, in chronological order."""
    return hourly.select("city_name", "hour_window", "avg_temp").orderBy("hour_window")


def sum_rainfall_by_city(hourly: DataFrame) -> DataFrame:
    """Return total rainfall per city name, highest first."""
    totals_df = hourly.groupBy("city_name").agg(
        F.sum("total_rain_mm").alias("total_rainfall_mm")
    )
    return totals_df.orderBy(F.desc("total_rainfall_mm"))


def build_datasets(snapshot: DataFrame, hourly: DataFrame) -> dict[str, DataFrame]:
    """Build the five dashboard datasets, keyed by name."""
    return {
        "current_temperature": get_current_temperature(snapshot),
        "comfort_city_counts": count_cities_by_comfort_level(snapshot),
        "live_conditions": get_live_conditions(snapshot),
        "hourly_temperature_trend": get_hourly_temperature_trend(hourly),
        "rainfall_by_city": sum_rainfall_by_city(hourly),
    }


def build_live_table_widget(conditions_df: DataFrame) -> DataFrame:
    """Group `get_live_conditions` output by all columns and count the rows in each group."""
    return conditions_df.groupBy(conditions_df.columns).agg(
        F.count("*").alias("row_count")
    )


def build_rainfall_widget(rainfall_df: DataFrame) -> DataFrame:
    """Build bar chart data from `sum_rainfall_by_city`, with the distinct city count used to colour the bars."""
    grouped = rainfall_df.groupBy("city_name", "total_rainfall_mm")
    return grouped.agg(F.count_distinct("city_name").alias("distinct_cities"))


def build_comfort_pie_widget(city_counts_df: DataFrame) -> DataFrame:
    """Count the distinct comfort levels per city count in `count_cities_by_comfort_level` output."""
    grouped = city_counts_df.groupBy("city_count")
    return grouped.agg(
        F.count_distinct("comfort_level").alias("distinct_comfort_levels")
    )


def build_trend_widget(trend_df: DataFrame) -> DataFrame:
    """Aggregate `get_hourly_temperature_trend` output by city name and hour, summing cities that share a name."""
    return trend_df.groupBy("city_name", "hour_window").agg(
        F.sum("avg_temp").alias("sum_avg_temp")
    )


def build_widgets(snapshot: DataFrame, hourly: DataFrame) -> dict[str, DataFrame]:
    """Build the data for the five widgets, keyed by name. The temperature bar widget uses its dataset unchanged."""
    return {
        "current_temperature": get_current_temperature(snapshot),
        "widget_live_counts": build_live_table_widget(get_live_conditions(snapshot)),
        "widget_rainfall": build_rainfall_widget(sum_rainfall_by_city(hourly)),
        "widget_comfort_pie": build_comfort_pie_widget(
            count_cities_by_comfort_level(snapshot)
        ),
        "widget_hourly_trend": build_trend_widget(get_hourly_temperature_trend(hourly)),
    }


def all_widget_rows(snapshot: DataFrame, hourly: DataFrame) -> DataFrame:
    """Union all `build_widgets` outputs, tagging each row with its ``widget``. Missing columns are null."""
    return union_all(
        df.select(F.lit(name).alias("widget"), "*")
        for name, df in build_widgets(snapshot, hourly).items()
    )
