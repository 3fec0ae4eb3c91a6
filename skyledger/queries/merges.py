"""Queries that incrementally update stored tables.

The historical readings are the lake's initial state. The landed files contain the new, late-arriving
and corrected readings that are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import DAY, MICROS_PER_SECOND, micros_between
from skyledger.operators import bronze, changes, dashboard
from skyledger.plans import layers, updates
from skyledger.queries.inputs import Inputs, new_catalog, new_lake
from skyledger.sources.lake import Lake, Layout
from skyledger.sources.scratch import ScratchSpace, materialize


def bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed files into bronze by path and return the full bronze table."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark, Layout.BY_DAY)
    _store_bronze(inputs, lake)
    updates.merge_bronze(lake, inputs.landing().read())
    return lake.bronze.read()


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the (city, day) pairs affected by the landed files and return the full silver table."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_history(inputs)
    updates.merge_files(lake, inputs.landing().read(), gold=[])
    return lake.silver.read()


def gold_hourly_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the hourly table and label each row as inserted, updated, deleted or unchanged."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_history(inputs, "hourly")
    before_df = materialize(lake.hourly.read())
    updates.merge_files(lake, inputs.landing().read(), gold=["hourly"])
    return changes.row_changes(before_df, lake.hourly.read(), schemas.HOURLY_KEY.names)


def gold_anomalies_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the anomalies table and return the flags that were raised, changed or withdrawn."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_history(inputs, "anomalies")
    before_df = materialize(changes.flags_by_minute(lake.anomalies.read()))
    updates.merge_files(lake, inputs.landing().read(), gold=["anomalies"])
    return changes.flag_changes(
        before_df, changes.flags_by_minute(lake.anomalies.read())
    )


def gold_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert snapshot rows for the cities affected by the landed files and return the full snapshot."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake_with_history(inputs, "snapshot")
    updates.merge_files(lake, inputs.landing().read(), gold=["snapshot"])
    return lake.snapshot.read()


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into a catalog-registered lake and return the rows of all five widgets."""
    inputs = Inputs(spark, data_dir)
    catalog = new_catalog(spark)
    lake = create_lake_with_history(inputs, *layers.GOLD_TABLES)
    layers.link_gold(lake, catalog)
    layers.link_gold(
        lake, catalog, changed=updates.merge_files(lake, inputs.landing().read())
    )
    return dashboard.all_widget_rows(catalog.table("snapshot"), catalog.table("hourly"))


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last day's anomaly scores before and after backfilling the older history."""
    lake = new_lake(spark, Layout.BY_DAY)

    def read_scores(suffix: str) -> DataFrame:
        score_exprs = (f"temp_z_score AS z_{suffix}", f"anomaly_type AS type_{suffix}")
        return lake.anomalies.read().selectExpr(
            "city_id", "event_timestamp", *score_exprs
        )

    with ScratchSpace(spark) as scratch:
        silver_df = Inputs(spark, data_dir).silver(scratch)
        max_event_time = F.timestamp_micros(
            F.lit(silver_df.agg(F.max(F.unix_micros("event_timestamp"))).first()[0])
        )
        is_recent = (
            micros_between("event_timestamp", max_event_time) <= DAY * MICROS_PER_SECOND
        )
        updates.add_readings(lake, silver_df.filter(is_recent), gold=["anomalies"])
        before_df = materialize(read_scores("before"))
        updates.add_readings(lake, silver_df.filter(~is_recent), gold=["anomalies"])
    comparison_df = before_df.join(read_scores("after"), ["city_id", "event_timestamp"])
    return comparison_df.select(
        "city_id", "event_timestamp", "z_before", "z_after", "type_before", "type_after"
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead letters that only need a city name from the lookup table into silver and return them."""
    inputs = Inputs(spark, data_dir)
    lake = new_lake(spark, Layout.BY_DAY)
    layers.build_silver(lake, inputs.bronze(), is_stored=True)
    return updates.replay_dead_letters(lake, inputs.cities(), gold=[])


def _store_bronze(inputs: Inputs, lake: Lake) -> None:
    with ScratchSpace(inputs.spark) as scratch:
        layers.store_bronze(lake, bronze.deduplicate_files(inputs.bronze(), scratch))


def create_lake_with_history(inputs: Inputs, *gold: str) -> Lake:
    """Create a lake with bronze, silver and the given gold tables built from the historical readings."""
    lake = new_lake(inputs.spark, Layout.BY_DAY)
    _store_bronze(inputs, lake)
    layers.build_silver(lake)
    if gold:
        layers.build_gold(lake, tables=gold)
    return lake
