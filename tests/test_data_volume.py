"""Tests that shuffle and write volumes stay close to the size of the changed data. All readings are synthetic."""

from __future__ import annotations

from functools import partial
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import bronze, landing, minutes, silver
from skyledger.plans import layers, updates
from skyledger.queries import checks, merges, tables
from skyledger.queries.inputs import Inputs
from skyledger.sources.lake import Lake, Layout
from skyledger.sources.landing import create_file_stream_reader
from skyledger.sources.scratch import ScratchSpace, materialize
from skyledger.sources.tables import Scope, Table
from skyledger.streaming import jobs
from tests.building import (
    time_at,
    make_bronze_df,
    list_data_files,
    landed_file,
    make_landed_df,
    make_reading,
    collect_records,
    values,
)
from tests.comparing import assert_equals_rebuild, assert_same_rows

CITIES, DAYS = 8, 4
ROW_COUNT = CITIES * DAYS * 1440


@pytest.fixture(scope="module")
def history(spark):
    """Return one bronze reading per city and minute, in arrival order."""
    start = int(time_at(hours=2).timestamp())
    overrides = {
        "ingestion_id": F.expr("md5(string(id))"),
        "source_file": F.expr("concat('inbox/', sha(string(id)), '.json')"),
        "city_id": F.expr(f"string(id % {CITIES})"),
        "event_timestamp": F.expr(f"timestamp_seconds({start} + id div {CITIES} * 60)"),
        "temperature_celsius": F.expr("double(id % 37)"),
    }
    df = spark.range(0, ROW_COUNT, 1, DAYS).crossJoin(
        F.broadcast(make_bronze_df(spark, [make_reading()]))
    )
    return materialize(bronze.as_bronze(df.withColumns(overrides)))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), Layout.BY_DAY, buckets=1)


@pytest.fixture
def shuffles(spark, history):
    """Measure a job's shuffle bytes relative to one full shuffle of the history, with auto-broadcast disabled."""

    def measure_shuffle_bytes(job):
        context, totals = spark._jsc.sc(), []
        for step in (lambda: None, job):
            step()
            context.listenerBus().waitUntilEmpty()
            totals.append(
                context.statusStore().executorSummary("driver").totalShuffleWrite()
            )
        return totals[1] - totals[0]

    full_shuffle_bytes = measure_shuffle_bytes(
        lambda: materialize(history.repartition("source_file"))
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield lambda job: measure_shuffle_bytes(job) / full_shuffle_bytes
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def sample_readings(history):
    return history.filter("startswith(ingestion_id, '00')")


def test_partition_rewrite_does_not_shuffle_unchanged_rows(
    spark, lake, history, shuffles
):
    lake.bronze.replace(history)
    corrected_df = history.filter("city_id = '0'").withColumn(
        "temperature_celsius", F.lit(-1.0)
    )
    with ScratchSpace(spark) as scratch:
        scope = Scope.of_city_days(corrected_df, scratch)
        assert shuffles(lambda: lake.bronze.replace_scope(scope, corrected_df)) < 0.3
    assert_same_rows(
        lake.bronze.read(), history.filter("city_id != '0'").union(corrected_df)
    )


def test_unclustered_input_writes_one_zstd_file_per_partition(lake, history):
    lake.bronze.replace(history.repartition(20))
    codecs = [
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in list_data_files(lake.bronze.path)
    ]
    assert codecs == ["ZSTD"] * DAYS


def test_scoring_and_rescoring_shuffle_full_rows_once(spark, lake, history, shuffles):
    layers.build_silver(lake, history.subtract(sample_readings(history)))
    assert shuffles(lambda: layers.build_gold(lake, tables=["anomalies"])) < 1.8
    layers.build_silver(lake, history)
    with ScratchSpace(spark) as scratch:
        scope = Scope.of_city_days(sample_readings(history), scratch)
        assert shuffles(lambda: updates._rescore(lake, scope, scratch)) < 1.8
    assert_equals_rebuild(lake, history, "anomalies")


def test_upserting_corrected_files_does_not_shuffle_bronze(
    spark, lake, history, shuffles
):
    layers.store_bronze(lake, history)
    corrected_df = sample_readings(history).withColumn(
        "temperature_celsius", F.lit(-1.0)
    )
    with ScratchSpace(spark) as scratch:
        assert (
            shuffles(lambda: updates._upsert_bronze(lake, corrected_df, scratch)) < 0.3
        )
    assert_same_rows(
        lake.bronze.read(),
        history.subtract(sample_readings(history)).union(corrected_df),
    )


def make_invalid_retries(readings_df):
    """Return invalid retries that supersede the given readings during deduplication."""
    overrides = {
        "event_timestamp": F.expr("event_timestamp + INTERVAL 5 SECONDS"),
        "source_file": F.expr("concat('retry/', source_file)"),
        "pressure_hpa": F.lit(0),
    }
    return readings_df.withColumns(overrides)


def test_silver_build_and_merge_shuffle_only_duplicate_minutes(lake, history, shuffles):
    layers.store_bronze(lake, history)
    assert shuffles(lambda: layers.build_silver(lake)) < 0.4
    retries_df = make_invalid_retries(sample_readings(history))
    assert shuffles(lambda: updates.merge_readings(lake, retries_df, gold=[])) < 0.4
    assert_equals_rebuild(
        lake, history.union(retries_df), "silver", "dead_letters", "silver_days"
    )


@pytest.mark.parametrize("limit_bytes", [0, 10**8])
def test_deduplication_is_identical_with_and_without_broadcast(
    spark, awkward_dir, monkeypatch, limit_bytes
):
    monkeypatch.setattr(silver, "KEYS_LIMIT_BYTES", limit_bytes)
    near_epoch_rows = [
        make_reading(time_at(seconds=offset - time_at().timestamp()))
        for offset in (-60.5, -60, -0.5, 0, 59.5, 60)
    ]
    bronze_df = (
        Inputs(spark, awkward_dir)
        .bronze()
        .union(make_bronze_df(spark, near_epoch_rows))
    )
    with ScratchSpace(spark) as scratch:
        assert_same_rows(
            silver.deduplicate(bronze_df, scratch), silver.deduplicate(bronze_df)
        )


def test_pending_day_without_minutes_is_fully_recomputed(spark, lake):
    bronze_df = make_bronze_df(
        spark, [make_reading(), make_reading(time_at(minutes=61))]
    )
    layers.store_bronze(lake, bronze_df)
    bronze_df.select(schemas.CITY_DAYS.names).write.parquet(lake.pending_days.path)
    updates.merge_readings(lake, bronze_df.limit(0), gold=[])
    assert_equals_rebuild(lake, bronze_df, "silver", "silver_days")


def test_hourly_aggregates_are_computed_once_per_update(spark, lake):
    with mock.patch.object(
        Table, "replace_scope", autospec=True, side_effect=Table.replace_scope
    ) as replace_spy:
        updates.add_readings(
            lake, make_bronze_df(spark, [make_reading()]), gold=["hourly"]
        )
    (hourly_df,) = (
        call.args[2]
        for call in replace_spy.call_args_list
        if call.args[0] == lake.hourly
    )
    assert "Aggregate" not in hourly_df._jdf.queryExecution().analyzed().toString()
    assert lake.hourly.read().count() == 1


def test_batches_do_not_shuffle_unique_readings_or_stored_days(lake, history, shuffles):
    retries_df = make_invalid_retries(sample_readings(history))
    for batch_df in (history, retries_df):
        assert shuffles(partial(updates.add_readings, lake, batch_df, gold=[])) < 0.4
    assert_equals_rebuild(
        lake, history.union(retries_df), "silver", "dead_letters", "silver_days"
    )


def test_file_deduplication_shuffles_only_duplicate_files(
    spark, lake, history, shuffles
):
    stale_df = sample_readings(history).withColumn(
        "event_timestamp", F.expr("event_timestamp - INTERVAL 30 DAYS")
    )
    loaded_df = history.union(sample_readings(history)).union(
        bronze.as_bronze(stale_df)
    )
    with ScratchSpace(spark) as scratch:
        assert (
            shuffles(
                lambda: layers.store_bronze(
                    lake, bronze.deduplicate_files(loaded_df, scratch)
                )
            )
            < 0.4
        )
    assert_same_rows(lake.bronze.read(), history)


@pytest.fixture
def history_dir(history, tmp_path):
    landed_df = history.withColumn("landed_at", F.col("event_timestamp"))
    landed_df.select(schemas.READING_HISTORY.names).write.parquet(
        str(tmp_path / "readings.parquet")
    )
    return str(tmp_path)


def test_backfill_shuffles_full_rows_only_for_scoring(
    spark, lake, history_dir, shuffles
):
    with mock.patch.object(merges, "new_lake", return_value=lake):
        assert shuffles(lambda: merges.history_backfill(spark, history_dir)) < 3
    assert lake.anomalies.read().count() == ROW_COUNT


def test_audit_shuffles_only_history_still_in_landing_zone(spark, history, shuffles):
    current_row, stale_row = (
        row | {"landed_at": time_at()} for row in collect_records(history.limit(2))
    )
    landed_df = make_landed_df(
        spark,
        [
            *map(
                landed_file,
                (current_row, stale_row | {"temp_max": 99.0}, make_reading()),
            )
        ],
    )
    statuses = []
    assert (
        shuffles(
            lambda: statuses.extend(
                values(landing.audit_bronze_load(landed_df, history), "status")
            )
        )
        < 0.3
    )
    assert sorted(statuses) == ["changed", "current", "not_loaded"]


def test_gold_registration_uses_zstd_and_shuffles_only_for_scoring_and_partitioning(
    spark, catalog, history_dir, shuffles
):
    with mock.patch.object(tables, "new_catalog", return_value=catalog):
        assert shuffles(lambda: tables.register_gold_tables(spark, history_dir)) < 2.9
    assert catalog.table("anomalies").count() == ROW_COUNT
    assert all(".zstd." in file for file in catalog.table("anomalies").inputFiles())


def test_compaction_shuffles_rows_once(spark, tmp_path, history, shuffles):
    table = Lake(spark, str(tmp_path)).bronze
    for part in range(2):
        table.append(history.filter(f"pmod(hash(source_file), 2) = {part}"))
    partition_count = len(table.partitions())
    reports = []
    assert shuffles(lambda: reports.append(table.compact())) < 1.4
    assert reports == [(2 * partition_count, ROW_COUNT, partition_count, ROW_COUNT)]
    assert_same_rows(table.read(), history)


def test_layer_reconciliation_does_not_copy_stored_history(spark, history_dir):
    row_counts, original_pack = [], ScratchSpace.pack

    def pack_and_count(scratch, df):
        packed_df = original_pack(scratch, df)
        row_counts.append(packed_df.count())
        return packed_df

    with mock.patch.object(ScratchSpace, "pack", pack_and_count):
        reconciliation_df = checks.layer_reconciliation(spark, history_dir)
    assert sum(row_counts) == 0
    assert reconciliation_df.agg(
        F.sum("scored_rows"), F.every("is_balanced")
    ).first() == (ROW_COUNT, True)


def test_snapshot_upsert_does_not_shuffle_stored_days(lake, history, shuffles):
    layers.store_bronze(lake, history)
    layers.build_silver(lake)
    layers.build_gold(lake, tables=["snapshot"])
    retries_df = make_invalid_retries(sample_readings(history))
    assert (
        shuffles(lambda: updates.merge_readings(lake, retries_df, gold=["snapshot"]))
        < 0.4
    )
    assert_equals_rebuild(lake, history.union(retries_df), "snapshot")


def test_alert_update_shuffles_full_rows_only_for_scoring(lake, history, shuffles):
    assert shuffles(lambda: updates.add_readings(lake, history, gold=["alerts"])) < 2.2
    assert_equals_rebuild(lake, history, "alerts")


def test_batch_metrics_do_not_shuffle_full_rows(lake, history, shuffles):
    batch_df = history.withColumn("landed_at", F.col("event_timestamp")).select(
        schemas.READING_HISTORY.names
    )
    assert shuffles(lambda: updates.add_counted_readings(lake, batch_df, 0)) < 0.4
    assert lake.batch_metrics.read().select(
        "new_rows", "duplicate_count", "valid_count"
    ).collect() == [(ROW_COUNT, 0, ROW_COUNT)]


def test_hourly_update_does_not_shuffle_full_rows(lake, history, shuffles):
    assert shuffles(lambda: updates.add_readings(lake, history, gold=["hourly"])) < 0.4
    assert_equals_rebuild(lake, history, "hourly")


def test_streaming_to_silver_does_not_shuffle_full_rows(
    spark, lake, history, history_dir, shuffles
):
    stream_df = (
        create_file_stream_reader(spark)
        .schema(schemas.READING_HISTORY)
        .parquet(f"{history_dir}/readings.parquet")
    )
    assert (
        shuffles(
            lambda: jobs.start_table_updates(
                bronze.as_bronze(stream_df), lake, gold=[]
            ).awaitTermination()
        )
        < 0.4
    )
    assert_equals_rebuild(lake, history, "silver")


def test_snapshot_update_does_not_shuffle_full_rows(lake, history, shuffles):
    assert (
        shuffles(lambda: updates.add_readings(lake, history, gold=["snapshot"])) < 0.4
    )
    assert_equals_rebuild(lake, history, "snapshot")


@pytest.mark.parametrize(("chosen", "tasks"), [(None, 8), ("256m", 1)])
def test_history_partitions_are_sized_for_in_memory_sort_unless_configured(
    spark, tmp_path, chosen, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    if chosen:
        session.conf.set("spark.sql.files.maxPartitionBytes", chosen)
    # A dummy file with no data is enough because the scan is planned but never executed.
    with (tmp_path / "readings.parquet").open("wb") as file:
        file.truncate(256 * 1024 * 1024)
    assert Inputs(session, str(tmp_path)).history().rdd.getNumPartitions() == tasks


def count_scratch_rows(job, column):
    """Run a job and count the rows it writes to scratch space from DataFrames that have the given column."""
    row_counts, original_pack = [], ScratchSpace.pack

    def pack_and_count(scratch, df):
        packed_df = original_pack(scratch, df)
        row_counts.append(packed_df.count() if column in packed_df.columns else 0)
        return packed_df

    with mock.patch.object(ScratchSpace, "pack", pack_and_count):
        job()
    return sum(row_counts)


def test_alert_update_copies_only_previously_scored_days(lake, history):
    is_early = F.col("event_timestamp") < time_at(hours=14)
    updates.add_readings(lake, history.filter(is_early), gold=["alerts"])
    add_remaining = partial(
        updates.add_readings, lake, history.filter(~is_early), gold=["alerts"]
    )
    assert count_scratch_rows(add_remaining, "temp_z_score") == ROW_COUNT // DAYS
    assert_equals_rebuild(lake, history, "anomalies", "alerts")


def test_batch_with_metrics_copies_only_minutes_with_existing_readings(lake, history):
    retries_df = make_invalid_retries(sample_readings(history))
    retry_count = retries_df.count()
    updates.add_readings(lake, sample_readings(history), gold=[])
    batch_df = history.union(retries_df).withColumn(
        "landed_at", F.col("event_timestamp")
    )
    add_batch = partial(
        updates.add_counted_readings,
        lake,
        batch_df.select(schemas.READING_HISTORY.names),
        0,
    )
    assert count_scratch_rows(add_batch, "source_file") == 2 * retry_count
    assert lake.batch_metrics.read().select(
        "valid_count", "invalid_count"
    ).collect() == [(ROW_COUNT - retry_count, retry_count)]
    assert_equals_rebuild(
        lake, history.union(retries_df), "silver", "dead_letters", "silver_days"
    )


def test_day_spanning_many_tasks_is_written_without_shuffle(
    spark, lake, history, shuffles
):
    city_df = history.filter("city_id = '0'").withColumn(
        "ingest_date", F.lit(time_at().date())
    )
    single_day_df = spark.range(0, 10, 1, 10).crossJoin(F.broadcast(city_df)).drop("id")
    assert shuffles(lambda: lake.bronze.append(single_day_df)) < 0.1
    assert len(list_data_files(lake.bronze.path)) == 10
    assert lake.bronze.read().count() == 10 * ROW_COUNT // CITIES


def test_deduplicated_rows_are_reused_without_shuffle_above_broadcast_limit(
    spark, history, shuffles, monkeypatch
):
    monkeypatch.setattr(silver, "KEYS_LIMIT_BYTES", 0)
    with ScratchSpace(spark) as scratch:
        deduplicated_df = silver.deduplicate(
            history.union(sample_readings(history)), scratch
        )
        assert shuffles(lambda: scratch.store(deduplicated_df)) == 0
        assert_same_rows(deduplicated_df, history)


def test_finding_duplicate_minutes_does_not_shuffle_one_row_per_minute(
    history, shuffles
):
    assert shuffles(lambda: materialize(minutes.find_duplicate_minutes(history))) < 0.02


def test_snapshot_keeps_latest_retry_regardless_of_duplicate_count(spark, lake):
    bronze_df = make_bronze_df(
        spark,
        [
            make_reading(
                time_at(minutes=minute, seconds=retry / 10),
                city_id=f"{minute}-{retry_count}",
            )
            for minute in (0, 13, 14)
            for retry_count in (1, 2, 15, 16, 17, 128, 257)
            for retry in range(retry_count)
        ],
    )
    updates.add_readings(lake, bronze_df, gold=["snapshot"])
    assert lake.silver.read().count() == 21
    assert_equals_rebuild(lake, bronze_df, "silver", "snapshot")
