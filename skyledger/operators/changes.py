"""Find the city-days affected by a change to silver, and diff the resulting gold tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import utc_minute
from skyledger.operators.joins import union_all


def days_to_rescore(
    day_counts_df: DataFrame, changed_days_df: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return the city-days needed to recompute the anomaly scores affected by ``changed_days_df``.

    ``is_stale`` marks days whose scores may be outdated: changed days, and days that start fewer
    than ``lookback_rows`` rows after one. The other returned days supply their baseline rows.
    ``day_counts_df`` holds silver row counts per city and day after the change.
    """
    last_change_end = F.max(F.when(F.col("is_chosen"), F.col("end"))).over(
        _city_window("ingest_date")
    )
    is_stale = F.coalesce(
        F.col("start") - last_change_end < lookback_rows, F.lit(False)
    )
    days_df = _with_row_offsets(day_counts_df, changed_days_df).withColumn(
        "is_stale", is_stale
    )
    return _select_with_baseline_days(days_df, "is_stale", lookback_rows).select(
        *schemas.CITY_DAYS.names, "is_stale"
    )


def baseline_days(
    day_counts_df: DataFrame, days_df: DataFrame, lookback_rows: int
) -> DataFrame:
    """Return the additional city-days that contain any of the ``lookback_rows`` rows before a day in ``days_df``."""
    required_df = _select_with_baseline_days(
        _with_row_offsets(day_counts_df, days_df), "is_chosen", lookback_rows
    )
    return required_df.filter("NOT is_chosen").select(schemas.CITY_DAYS.names)


def _with_row_offsets(day_counts_df: DataFrame, target_days_df: DataFrame) -> DataFrame:
    """Return all days of the target cities, with ``is_chosen`` and cumulative ``start`` and ``end`` row offsets."""
    counts_df = day_counts_df.join(target_days_df, "city_id", "left_semi").withColumn(
        "is_chosen", F.lit(False)
    )
    targets_df = target_days_df.withColumns(
        {"reading_count": F.lit(0), "is_chosen": F.lit(True)}
    )
    by_city_day = union_all([counts_df, targets_df]).groupBy(schemas.CITY_DAYS.names)
    totals_df = by_city_day.agg(
        F.sum("reading_count").alias("size"), F.max("is_chosen").alias("is_chosen")
    )
    offsets_df = totals_df.withColumn(
        "end", F.sum("size").over(_city_window("ingest_date"))
    )
    return offsets_df.withColumn("start", F.col("end") - F.col("size"))


def _select_with_baseline_days(
    offsets_df: DataFrame, flag_col: str, lookback_rows: int
) -> DataFrame:
    """Select days where ``flag_col`` is true, and days that end fewer than ``lookback_rows`` rows before one."""
    next_start = F.min(F.when(F.col(flag_col), F.col("start"))).over(
        _city_window(F.desc("ingest_date"))
    )
    return offsets_df.withColumn(
        "is_needed", next_start - F.col("end") < lookback_rows
    ).filter("is_needed")


def _city_window(order_by: Column | str) -> WindowSpec:
    return Window.partitionBy("city_id").orderBy(order_by)


def row_changes(old_df: DataFrame, new_df: DataFrame, keys: list[str]) -> DataFrame:
    """Diff two versions of a table on non-null join keys and add ``change_type``.

    The change type is inserted, deleted, updated or unchanged. Deleted rows retain their old values.
    """
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    joined_df = old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), keys, "full"
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    diff_df = joined_df.withColumns(
        {"shown": F.coalesce(new, old), "change_type": change_type}
    )
    return diff_df.select(*keys, "shown.*", "change_type")


def flags_by_minute(scored_df: DataFrame) -> DataFrame:
    """Return the ``city_id``, ``event_minute`` and ``anomaly_type`` of each flagged reading."""
    minute = utc_minute("event_timestamp").alias("event_minute")
    return scored_df.filter("is_anomaly").select("city_id", minute, "anomaly_type")


def flag_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the flags raised, changed or withdrawn between two results of `flags_by_minute`."""
    joined_df = old_df.withColumnRenamed("anomaly_type", "old_type").join(
        new_df.withColumnRenamed("anomaly_type", "new_type"),
        ["city_id", "event_minute"],
        "full",
    )
    old, new = F.col("old_type"), F.col("new_type")
    change_type = (
        F.when(old.isNull(), "raised")
        .when(new.isNull(), "withdrawn")
        .otherwise("changed")
    )
    return joined_df.filter(~old.eqNullSafe(new)).withColumn("change_type", change_type)
