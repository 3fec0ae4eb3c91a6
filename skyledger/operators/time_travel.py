"""Reconstruct the live snapshot as of each hourly refresh from the readings' landing times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import utc_minute, utc_month
from skyledger.operators import silver
from skyledger.operators.joins import union_all
from skyledger.operators.quality import next_refresh_time
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.sources.scratch import materialize


def snapshot_history(history_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the SCD Type 2 history of each city's snapshot reading; ``valid_to`` is null for the current row.

    The snapshot is not rebuilt for every run. A city's reading can only change in a run that changes
    the deduplication result for one of its minutes. It is then the latest of the valid readings that are
    never superseded (a running maximum) and the few that are still active but superseded later.
    Windows partitioned by city alone therefore process at most one row per hour.
    """
    intervals_df = materialize(_compute_validity_intervals(history_df, rules))
    runs_df = intervals_df.groupBy("city_id", "run_at").agg(
        F.max(F.when(F.isnull("until"), F.col("reading"))).alias("reading")
    )
    city_window = Window.partitionBy("city_id").orderBy("run_at")
    running_max_df = runs_df.withColumn("reading", F.max("reading").over(city_window))
    snapshots_df = (
        union_all([running_max_df, _find_superseded_readings(intervals_df)])
        .groupBy("city_id", "run_at")
        .agg(F.max("reading").alias("reading"))
    )

    source_file = F.col("reading.source_file")
    changes_df = snapshots_df.withColumn(
        "is_change", ~source_file.eqNullSafe(F.lag(source_file).over(city_window))
    ).filter("is_change")
    versions_df = changes_df.select(
        "city_id",
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(city_window).alias("valid_to"),
        "reading.*",
    )
    return versions_df.filter(F.isnotnull("source_file")).select(
        schemas.SNAPSHOT_HISTORY.names
    )


def _compute_validity_intervals(history_df: DataFrame, rules: Rules) -> DataFrame:
    """Return the interval ``[run_at, until)`` in which deduplication keeps a row. ``reading`` is null if invalid."""
    columns = [
        *silver.DEDUP_ORDER_COLUMNS,
        *(
            name
            for name in schemas.SHOWN_READING.names
            if name not in silver.DEDUP_ORDER_COLUMNS
        ),
    ]
    readings_df = silver.enrich(
        history_df.filter(F.isnotnull("event_timestamp"))
    ).select(
        "city_id",
        utc_minute("event_timestamp").alias("minute"),
        next_refresh_time().alias("run_at"),
        F.struct(*silver.DEDUP_ORDER_COLUMNS).alias("rank"),
        F.when(silver.is_valid(rules), F.struct(*columns)).alias("reading"),
    )
    candidates_df = get_top_row_per_group(
        readings_df, ["city_id", "minute", "run_at"], ("rank",)
    )
    minute_window = Window.partitionBy("city_id", "minute").orderBy("run_at")
    previous_max_rank = F.max("rank").over(
        minute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions_df = candidates_df.withColumn(
        "wins", F.coalesce(F.col("rank") > previous_max_rank, F.lit(True))
    ).filter("wins")
    return versions_df.select(
        "city_id",
        "run_at",
        F.lead("run_at").over(minute_window).alias("until"),
        "reading",
    )


def _find_superseded_readings(intervals_df: DataFrame) -> DataFrame:
    """Return the valid readings active in each run but superseded later, via a range join keyed by city and month."""
    superseded_df = intervals_df.filter("reading IS NOT NULL AND until IS NOT NULL")
    interval_groups = superseded_df.withColumnRenamed("run_at", "since").groupBy(
        "city_id", "since", "until"
    )
    latest_df = interval_groups.agg(F.max("reading").alias("reading"))
    month_offsets = F.sequence(
        F.lit(0), F.months_between(utc_month("until"), utc_month("since")).cast("int")
    )
    by_month_df = latest_df.withColumn("ahead", F.explode(month_offsets))
    by_month_df = by_month_df.withColumn(
        "month", F.add_months(utc_month("since"), "ahead")
    )
    runs_df = intervals_df.select(
        "city_id", "run_at", utc_month("run_at").alias("month")
    ).distinct()
    active_df = runs_df.join(by_month_df, ["city_id", "month"]).filter(
        "since <= run_at AND run_at < until"
    )
    return active_df.select("city_id", "run_at", "reading")
