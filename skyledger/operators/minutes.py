"""Minute bitmaps, stored as one row per city and day to keep them small enough to broadcast.

A ``minute_set`` holds one bitmask per UTC hour, with one bit per minute. A null set matches the whole day.
Readings with a null timestamp map to the first minute of the null date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import DAY, MINUTE

_MINUTE_OF_DAY = f"coalesce(pmod(unix_seconds(event_timestamp), {DAY}) div {MINUTE}, 0)"
_MINUTES_PER_QUARTER_HOUR = 15


def build_minute_sets(readings: DataFrame) -> DataFrame:
    """Return the ``minute_set`` of minutes with a reading for each ``city_id`` and ``ingest_date``."""
    return _aggregate_minute_sets(_select_minute_of_day(readings))


def find_duplicate_minutes(readings: DataFrame) -> DataFrame:
    """Like `build_minute_sets`, but for minutes with multiple readings per city. False positives are rare.

    To reduce shuffle size, each 15-minute bucket is packed into one long with a 4-bit counter per minute. If a
    counter overflows, the counters no longer sum to the row count and every minute in the bucket is included.
    """
    bucket_start = F.expr(f"minute - minute % {_MINUTES_PER_QUARTER_HOUR} AS start")
    packed_counts = F.expr(
        f"try_sum(shiftleft(1L, 4 * int(minute % {_MINUTES_PER_QUARTER_HOUR}))) AS tally"
    )
    buckets = (
        _select_minute_of_day(readings)
        .groupBy(*schemas.CITY_DAYS.names, bucket_start)
        .agg(packed_counts, F.count("*").alias("total"))
    )
    counters = [
        f"(shiftright(tally, {4 * offset}) & 15)"
        for offset in range(_MINUTES_PER_QUARTER_HOUR)
    ]
    checked = buckets.withColumn(
        "is_exact", F.expr(f"total <=> {' + '.join(counters)}")
    )
    minute_counts = checked.selectExpr(
        "*", f"posexplode(array({', '.join(counters)})) AS (place, readings)"
    )
    duplicates = minute_counts.filter("readings > 1 OR NOT is_exact")
    return _aggregate_minute_sets(
        duplicates.selectExpr(*schemas.CITY_DAYS.names, "start + place AS minute")
    )


def in_minute_set_sql(minute_set: str) -> str:
    """Return a SQL predicate that checks whether a reading's minute is in the given minute set column."""
    return f"coalesce(bit_get({minute_set}[int({_MINUTE_OF_DAY} div 60)], int({_MINUTE_OF_DAY} % 60)) = 1, true)"


def _select_minute_of_day(readings: DataFrame) -> DataFrame:
    return readings.selectExpr(*schemas.CITY_DAYS.names, f"{_MINUTE_OF_DAY} AS minute")


def _aggregate_minute_sets(minutes: DataFrame) -> DataFrame:
    bits = minutes.selectExpr(
        "*", "minute div 60 AS hour", "shiftleft(1L, int(minute % 60)) AS bit"
    )
    hour_masks_sql = ", ".join(
        f"bit_or(if(hour = {hour}, bit, 0L))" for hour in range(24)
    )
    return bits.groupBy(schemas.CITY_DAYS.names).agg(
        F.expr(f"array({hour_masks_sql}) AS minute_set")
    )
