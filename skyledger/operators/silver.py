"""From bronze to silver: deduplicate, validate, enrich and split."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import weather
from skyledger.functions.conditions import all_of
from skyledger.functions.times import utc_minute
from skyledger.operators.joins import (
    KEYS_LIMIT_BYTES,
    fits_broadcast,
    join_lookup_table,
    semi_join,
    anti_join,
)
from skyledger.operators.minutes import find_duplicate_minutes
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.sources.scratch import ScratchSpace, materialize

# Deduplication keeps the reading that sorts highest by these columns for each city and minute.
DEDUP_ORDER_COLUMNS = ("event_timestamp", "ingestion_id", "source_file")


@cache
def validation_rules(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the validation conditions by rule name. A condition that evaluates to null counts as a failure."""
    conditions = {
        "temperature": F.col("temperature_celsius").between(*rules.temperature_range),
        "humidity": F.col("humidity_pct").between(*rules.humidity_range),
        "pressure": F.col("pressure_hpa").between(*rules.pressure_range),
        "wind": F.col("wind_speed_mps") >= 0,
        "city_name": F.col("city_name") != "",
        "event_timestamp": F.isnotnull("event_timestamp"),
    }
    return {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in conditions.items()
    }


def is_valid(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a boolean column that is true when a reading passes every validation rule."""
    return all_of(validation_rules(rules).values())


@cache
def _build_feature_columns() -> dict[str, Column]:
    temperature = F.col("temperature_celsius")
    humidity = F.col("humidity_pct")
    timestamp_columns = map(F.col, ("event_timestamp", "sunrise_utc", "sunset_utc"))
    return {
        "heat_index": weather.heat_index(temperature, humidity),
        "wind_direction_label": weather.wind_direction_label(
            F.col("wind_direction_deg")
        ),
        "is_daytime": weather.is_daytime(*timestamp_columns),
        "comfort_level": weather.comfort_level(
            temperature, humidity, F.col("wind_speed_mps")
        ),
        "temp_category": weather.temp_category(temperature),
    }


def deduplicate(bronze: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Keep the latest reading per city and minute. Readings with a null timestamp form one group per city.

    With ``scratch``, the minutes with duplicates are found first, and only their readings are shuffled.
    ``bronze`` is then scanned more than once, and the result is only usable while the scratch space exists.
    If the duplicate keys are too large to broadcast, all readings are shuffled once and the result is materialized.
    """
    if scratch is not None:
        duplicate_keys_df = scratch.store(find_duplicate_minutes(bronze))
        if fits_broadcast(duplicate_keys_df, KEYS_LIMIT_BYTES):
            deduped_df = deduplicate(
                semi_join(bronze, F.broadcast(duplicate_keys_df))
            ).hint("rebalance", "ingest_date")
            return anti_join(bronze, F.broadcast(duplicate_keys_df)).union(
                scratch.pack(deduped_df)
            )
        return scratch.pack(deduplicate(bronze))
    dedup_keys = [utc_minute("event_timestamp"), "city_id"]
    # city_name only breaks ties between a repaired reading and its copy with a null name.
    return get_top_row_per_group(
        bronze, dedup_keys, (*DEDUP_ORDER_COLUMNS, "city_name")
    )


def validate(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``is_valid`` column."""
    return readings.withColumn("is_valid", is_valid(rules))


def enrich(readings: DataFrame) -> DataFrame:
    """Add heat index, compass label, daytime flag, comfort level and temperature category."""
    return readings.withColumns(_build_feature_columns())


def deduplicate_and_validate(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Return the latest reading per city and minute, enriched and flagged with ``is_valid``.

    Deduplication runs before validation, so a later invalid reading supersedes a valid one in the same minute.
    See `deduplicate` for ``scratch``.
    """
    return validate(enrich(deduplicate(bronze, scratch)), rules)


def filter_valid_rows(screened: DataFrame) -> DataFrame:
    """Return the readings that passed validation, as silver rows."""
    return screened.filter("is_valid").drop("is_valid")


def dead_letters(screened: DataFrame) -> DataFrame:
    """Return the readings that failed validation."""
    return screened.filter("NOT is_valid")


def count_by_city_day(silver: DataFrame) -> DataFrame:
    """Count the rows per city and day."""
    return silver.groupBy(schemas.CITY_DAYS.names).agg(
        F.count("*").alias("reading_count")
    )


def filter_snapshot_candidates(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drop the bronze rows that are too old to become or supersede their city's latest silver row.

    If a day's last reading is valid, it is guaranteed to reach silver, so earlier rows can be pruned. Finding
    that cutoff takes one small aggregation and avoids shuffling the full history to build a snapshot.
    A city without such a day keeps all its rows.
    """
    event_time = F.col("event_timestamp")
    passes_rules = is_valid(rules)
    daily_df = bronze.groupBy(schemas.CITY_DAYS.names).agg(
        F.max(F.when(passes_rules, event_time)).alias("last_valid"),
        F.max(F.when(~passes_rules, event_time)).alias("last_invalid"),
    )
    days_ending_valid_df = daily_df.filter(
        "last_invalid IS NULL OR last_valid > last_invalid"
    )
    cutoffs_df = materialize(
        days_ending_valid_df.groupBy("city_id").agg(F.max("last_valid").alias("cutoff"))
    )
    joined_df = join_lookup_table(
        bronze, cutoffs_df, "city_id", spread_by="source_file", how="left"
    )
    return joined_df.filter("cutoff IS NULL OR event_timestamp >= cutoff").select(
        bronze.columns
    )


def repair_names(
    invalid: DataFrame, cities: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fill null city names in dead letters from the city catalogue and return those now valid as silver rows."""
    missing_name_df = invalid.filter(F.isnull("city_name")).drop("city_name")
    repaired_df = join_lookup_table(
        missing_name_df,
        cities.select("city_id", "city_name"),
        "city_id",
        spread_by="source_file",
    )
    return repaired_df.filter(is_valid(rules)).selectExpr(*schemas.SILVER.names)
