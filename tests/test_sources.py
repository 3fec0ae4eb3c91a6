"""Tests for landing zones, tables, the catalog and scratch space."""

from __future__ import annotations

import dataclasses
import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.plans import layers
from skyledger.rules import Rules
from skyledger.sources import filesystem, scratch
from skyledger.sources.folder_scan import UnreachableFolderError
from skyledger.sources.lake import Lake, LakeError, Layout
from skyledger.sources.landing import (
    ArchiveLandingZone,
    JsonLinesLandingZone,
    JsonFileLandingZone,
)
from skyledger.sources.tables import Scope, Table
from tests import awkward
from tests.building import (
    time_at,
    make_city,
    list_data_files,
    list_partition_files,
    make_df,
    landed_file,
    make_landed_df,
    make_reading,
    collect_records,
    request,
    make_response,
    values,
)
from tests.stopping import InjectedFailure

FIRST = date(2025, 1, 31)
SECOND = date(2025, 2, 1)
SPECIAL_CHARS_NAME = "../O'Hara {x}: 100% \\ é*"


def test_json_file_zone_reads_recursively_regardless_of_file_name(spark, tmp_path):
    contents = {
        "top.json": b"{}",
        "date=2025-01-31/city=Å b+c%20/a.json.part": '{\n\t"x": "霧"}\r\n'.encode(),
        "date=2025-01-31/_hidden.gz": b"plain",
        "replay/a/b/c/d/.empty": b"",
        "replay/a/latin-1": b"\xe9",
    }
    for index, (name, content) in enumerate(contents.items()):
        path = tmp_path / "zóne #1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, time_at(days=index).timestamp()))

    zone = JsonFileLandingZone(spark, f"{tmp_path}/zóne #1/")
    expected_bodies = ["{}", '{\n\t"x": "霧"}\r\n', "plain", "", None]
    assert collect_records(zone.read(), "landed_at") == [
        {"source_file": name, "landed_at": time_at(days=index), "body": body}
        for index, (name, body) in enumerate(
            zip(contents, expected_bodies, strict=True)
        )
    ]
    assert values(zone.read(since=time_at(days=4)), "source_file") == [
        "replay/a/latin-1"
    ]


def test_filesystem_unsupported_by_arrow_raises_instead_of_reading_partially(
    spark, tmp_path
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.weather.link./zone", tmp_path.as_uri()
    )
    with pytest.raises(UnreachableFolderError, match="viewfs"):
        JsonFileLandingZone(spark, "viewfs://weather/zone").read()


def test_missing_landing_directory_raises(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        JsonFileLandingZone(spark, str(tmp_path / "misspelt")).read().count()


def test_landing_partitions_by_date_and_city_and_deduplicates_requests(
    spark, lake, tmp_path
):
    zone = JsonLinesLandingZone(spark, str(tmp_path / "landing zone"))
    cities_df = make_df(spark, awkward.CITIES, schemas.CITIES)
    requests = [
        request(make_response()),
        request(None),
        request(make_response(), city_id="10", fetched_at=time_at(hours=2)),
    ]
    layers.land_payloads(
        lake, make_df(spark, requests[:2], schemas.REQUESTS), cities_df, zone
    )
    counts = layers.land_payloads(
        lake, make_df(spark, requests * 2, schemas.REQUESTS), cities_df, zone
    )

    assert counts == {"requests": 3, "accepted": 2, "rejected": 1}
    assert lake.rejected_requests.read().count() == 1
    paths = [
        name.partition("#")[0]
        for name in values(zone.read(), "source_file", "source_file")
    ]
    partition_dirs = [str(Path(path).parent) for path in paths]
    assert partition_dirs == [
        "date=2025-01-31/city=Aldby",
        "date=2025-02-01/city=Åkerö ヴェル",
    ]
    assert all((Path(zone.root) / path).is_file() for path in paths)


def test_landing_avoids_rereading_json_and_is_idempotent_after_index_failure(
    spark, lake, tmp_path
):
    zone = JsonLinesLandingZone(spark, str(tmp_path / "zone"))
    cities_df = make_df(spark, [make_city(city_name="霧" * 200)], schemas.CITIES)
    requests = [request(make_response()) for _ in range(3)]

    def land_requests(count):
        layers.land_payloads(
            lake, make_df(spark, requests[:count], schemas.REQUESTS), cities_df, zone
        )

    land_requests(1)
    with mock.patch.object(
        JsonLinesLandingZone,
        "readings",
        side_effect=AssertionError("landed JSON was read"),
    ):
        land_requests(2)
    with mock.patch.object(
        JsonLinesLandingZone, "_index", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        land_requests(3)
    land_requests(3)
    assert values(zone.readings(), "city_name") == ["霧" * 200] * 3


def test_archive_retains_expired_files_and_upserts_rewritten_files(spark, tmp_path):
    archive = ArchiveLandingZone(spark, str(tmp_path / "archive"))
    expired = landed_file(make_reading(time_at(days=-40)))
    original = landed_file(make_reading(source_file="rewritten"))
    unreadable = landed_file(make_reading(), body=None)
    archive.add(make_landed_df(spark, [expired, unreadable, original]))
    archive_files = list_data_files(archive.root)
    archive.add(make_landed_df(spark, [unreadable, original]))
    assert list_data_files(archive.root) == archive_files

    rewritten = original | {"landed_at": time_at(days=1), "body": ""}
    with mock.patch.object(
        Table, "remove_scope", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure):
        archive.add(make_landed_df(spark, [unreadable, rewritten]))
    assert rewritten in collect_records(archive.read())
    archive.add(make_landed_df(spark, [unreadable, rewritten]))
    assert collect_records(archive.read(), "source_file") == [
        expired,
        unreadable,
        rewritten,
    ]


@pytest.fixture(params=["parquet", "orc"])
def table(spark, tmp_path, request):
    schema = StructType.fromDDL(
        "id int, ingest_date date, city_name string, value string"
    )
    return Table(
        spark,
        str(tmp_path / "table"),
        schema,
        ("ingest_date", "city"),
        file_format=request.param,
    )


def read_rows(table, dates=None):
    return [tuple(row.values()) for row in collect_records(table.read(dates), "id")]


def test_table_round_trips_special_partition_values_and_filters_by_date(spark, table):
    rows = [
        (1, FIRST, "007", "a"),
        (2, SECOND, SPECIAL_CHARS_NAME, "b"),
        (3, None, None, "c"),
        (4, SECOND, "Aldby ", "d"),
    ]
    assert read_rows(table) == []
    table.replace(make_df(spark, rows, table.schema))
    assert read_rows(table) == rows
    assert read_rows(table, ["2025-01-31", "1999-01-01", None]) == [rows[0], rows[2]]
    assert read_rows(table, ["1999-01-01"]) == read_rows(table, []) == []


def test_failed_replace_preserves_existing_rows_and_cleans_up_staging(
    spark, table, tmp_path
):
    table.replace(make_df(spark, [(1, FIRST, "Aldby", "a")], table.schema))
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            table.read().withColumn(
                "value", F.raise_error("fails on purpose").cast("string")
            )
        )
    assert read_rows(table) == [(1, FIRST, "Aldby", "a")]
    assert os.listdir(tmp_path) == ["table"]


def test_failed_swap_preserves_staged_rows_and_reports_staging_path(
    spark, table, tmp_path
):
    table.replace(
        make_df(
            spark, [(1, FIRST, "Aldby", "a"), (2, SECOND, "Aldby", "b")], table.schema
        )
    )
    with mock.patch.object(
        filesystem, "move_content", side_effect=InjectedFailure
    ), pytest.raises(InjectedFailure) as exc_info:
        table.replace(table.read().withColumn("value", F.upper("value")))
    (staging_dir,) = tmp_path.glob("table.new-*")
    assert str(staging_dir) in exc_info.value.__notes__[0]

    filesystem.move_content(spark, str(staging_dir), table.path)
    assert read_rows(table) == [(1, FIRST, "Aldby", "A"), (2, SECOND, "Aldby", "B")]


def test_replace_scope_rewrites_only_affected_partitions(spark, table):
    other_partition_row = (1, FIRST, "Bystander", "a")
    same_partition_row = (2, FIRST, "Aldby", "b")
    old_rows = [
        (3, FIRST, "Aldby", "old"),
        (4, FIRST, SPECIAL_CHARS_NAME, "old"),
        (5, None, None, "old"),
    ]
    table.replace(
        make_df(
            spark, [other_partition_row, same_partition_row, *old_rows], table.schema
        )
    )
    (unaffected_file,) = list_partition_files(table.path, "city=Bystander")

    new_rows = [(3, SECOND, "Aldby", "moved"), (6, SECOND, "Aldby", "new")]
    scope = Scope(make_df(spark, [(3,), (4,), (5,), (6,)], "id int"))
    for _ in range(2):
        table.replace_scope(scope, make_df(spark, new_rows, table.schema))
        assert read_rows(table) == [other_partition_row, same_partition_row, *new_rows]
    assert unaffected_file in list_data_files(table.path)


def test_compaction_merges_files_only_for_given_dates(spark, table):
    rows = [
        (1, FIRST, "Aldby", "a"),
        (2, SECOND, "Aldby", "b"),
        (3, FIRST, "Aldby", "c"),
        (4, SECOND, "Aldby", "d"),
    ]
    table.append(make_df(spark, rows[:2], table.schema))
    table.append_missing(make_df(spark, rows, table.schema), "id")
    assert table.compact(["2025-01-31"], target_bytes=1) == (2, 2, 2, 2)
    assert table.compact(["2025-01-31"]) == (2, 2, 1, 2)
    assert read_rows(table) == rows
    assert [
        len(list_partition_files(table.path, f"ingest_date={day}"))
        for day in (FIRST, SECOND)
    ] == [1, 2]

    compacted_files = list_partition_files(table.path, f"ingest_date={FIRST}")

    def clear_partitions_and_fail(_table, replacement_df, **_options):
        table._empty_partitions(replacement_df.select(*table.partition_by).distinct())
        raise InjectedFailure

    with mock.patch.object(
        Table, "_overwrite_partitions", clear_partitions_and_fail
    ), pytest.raises(InjectedFailure):
        table.compact()
    assert table.compact()[2:] == (2, 4)
    assert read_rows(table) == rows and compacted_files < list_data_files(table.path)


def test_replace_drops_old_partitions_even_in_dynamic_overwrite_mode(spark, table):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table.replace(make_df(spark, [(1, FIRST, "Aldby", "old")], table.schema))
        table.replace(make_df(spark, [(2, SECOND, "Aldby", "new")], table.schema))
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert read_rows(table) == [(2, SECOND, "Aldby", "new")]


def test_lake_persists_settings_and_rejects_layout_mismatch(spark, tmp_path):
    with pytest.raises(LakeError, match="no lake"):
        Lake(spark, str(tmp_path), must_exist=True)
    created = Lake(spark, str(tmp_path), Layout.BY_DAY, "orc")
    high_altitude_rules = Rules(pressure_range=(600, 1084))
    Lake(spark, str(tmp_path), rules=high_altitude_rules)
    reopened = Lake(spark, str(tmp_path), must_exist=True)
    assert (reopened.silver, reopened.rules) == (created.silver, high_altitude_rules)
    with pytest.raises(LakeError, match="by-day"):
        Lake(spark, str(tmp_path), Layout.BY_CITY)


def test_link_resolves_relative_path_and_updates_table_location(
    spark, catalog, table, tmp_path
):
    catalog.create_if_absent()
    catalog.link("named", table, table.schema.names)
    other_table = dataclasses.replace(
        table, path=os.path.relpath(tmp_path / "other one")
    )
    other_table.replace(make_df(spark, [(1, FIRST, "Aldby", "a")], table.schema))
    catalog.link("named", other_table, table.schema.names)
    assert values(catalog.table("named"), "id") == [1]


def test_catalog_switches_between_copy_and_link_without_modifying_source_table(
    spark, catalog, table
):
    catalog.create_if_absent()
    table.replace(make_df(spark, [(1, FIRST, SPECIAL_CHARS_NAME, "old")], table.schema))
    catalog.replace("named", table.read())
    catalog.link("named", table, table.schema.names)
    assert values(catalog.table("named"), "city_name") == [SPECIAL_CHARS_NAME]

    table.replace(make_df(spark, [(2, SECOND, "007", "new")], table.schema))
    catalog.link("named", table, table.schema.names)
    assert values(catalog.table("named"), "city_name") == ["007"]

    table.append(
        make_df(
            spark,
            [(3, FIRST, SPECIAL_CHARS_NAME + "${x}", "new"), (4, None, None, "new")],
            table.schema,
        )
    )
    catalog.link("named", table, table.schema.names, changed=["2025-01-31", None])
    assert values(catalog.table("named"), "city_name", "id") == [
        "007",
        SPECIAL_CHARS_NAME + "${x}",
        None,
    ]

    for _ in range(2):
        catalog.replace("named", spark.range(3))
    assert collect_records(catalog.describe()) == [
        {"table_name": "named", "row_count": 3, "column_count": 1}
    ]
    assert [row[0] for row in read_rows(table)] == [2, 3, 4]


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.ScratchSpace(spark) as scratch_space:
        scratch_file = scratch_space.store(spark.range(1).coalesce(1)).inputFiles()[0]
        assert scratch.get_checkpoint_dir(spark).removeprefix("file:") in scratch_file
    assert not filesystem.exists(spark, scratch_file)
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
