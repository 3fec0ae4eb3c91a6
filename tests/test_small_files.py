"""Tests that jobs limit listing and scan overhead in a lake with one file per city and day. All data is synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from skyledger.queries import checks
from skyledger.sources.lake import Lake
from skyledger.sources.landing import ArchiveLandingZone
from skyledger.sources.tables import Scope
from tests.building import (
    time_at,
    make_bronze_df,
    landed_file,
    make_landed_df,
    make_reading,
)


@pytest.fixture
def landing(spark, tmp_path):
    archive = ArchiveLandingZone(spark, str(tmp_path / "landing_files.parquet"))
    make_landed_df(
        spark,
        [landed_file(make_reading(time_at(minutes=minute))) for minute in range(3)],
    ).write.parquet(archive.root)
    return archive


@pytest.fixture
def times_listed():
    with mock.patch.object(
        DataFrameReader, "load", autospec=True, side_effect=DataFrameReader.load
    ) as load_spy:
        yield lambda table: sum(
            call.kwargs.get("basePath") == table.path
            for call in load_spy.call_args_list
        )


def test_listing_cache_is_invalidated_on_write_and_context_exit(spark, lake):
    first_df, second_df = (
        make_bronze_df(spark, [make_reading(time_at(hours=hours))]) for hours in (0, 48)
    )
    table = lake.bronze
    writes = [
        (lambda: table.append(first_df), 1),
        (lambda: table.append(second_df), 2),
        (lambda: table.remove_scope(Scope(first_df.select("source_file"))), 1),
        (lambda: table.replace(first_df.union(second_df)), 2),
        (table.clear, 0),
    ]
    with lake.listings.kept():
        for write, expected_count in writes:
            write()
            assert table.read().count() == expected_count
    Lake(spark, lake.root).bronze.append(first_df)
    assert table.read().count() == 1


def test_verification_reuses_file_listings_from_load(
    spark, tmp_path, landing, lake, times_listed
):
    with mock.patch.object(checks, "new_lake", return_value=lake):
        report_df = checks.load_verification(spark, str(tmp_path))
    assert report_df.filter("check_name = 'validity'").first().valid_count == 3
    assert [times_listed(table) for table in (lake.bronze, lake.silver)] == [1, 1]


def test_scan_task_count_is_capped_for_many_small_files(spark, lake):
    max_tasks = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    lake.bronze.replace(
        make_bronze_df(
            spark, [make_reading(city_name=f"Town {i}") for i in range(2 * max_tasks)]
        )
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    try:
        bronze_df = lake.bronze.read()
        assert (bronze_df.rdd.getNumPartitions(), bronze_df.count()) == (
            max_tasks,
            2 * max_tasks,
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
