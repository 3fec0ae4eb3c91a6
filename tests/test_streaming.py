"""Tests that streaming output matches batch output regardless of batch boundaries, arrival order and restarts."""

from __future__ import annotations

import time
import uuid
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.operators.bronze import as_bronze
from skyledger.plans import layers, updates
from skyledger.sources.lake import Lake, Layout
from skyledger.sources.landing import (
    ArchiveLandingZone,
    JsonLinesLandingZone,
    JsonFileLandingZone,
    create_file_stream_reader,
)
from skyledger.streaming import jobs
from tests import awkward
from tests.building import (
    time_at,
    make_bronze_df,
    make_city,
    make_document,
    make_df,
    landed_file,
    make_reading,
    collect_records,
    request,
    make_response,
    values,
    write_rows,
)
from tests.comparing import assert_equals_rebuild, assert_same_rows
from tests.stopping import inject_write_failure


class StreamInputDirectory:
    """A streaming source directory to which tests write batches of rows as Parquet files."""

    def __init__(self, spark, directory: Path, schema) -> None:
        directory.mkdir()
        self.folder, self.schema = directory, schema
        self.stream = (
            create_file_stream_reader(spark).schema(schema).parquet(str(directory))
        )

    def deliver(self, rows: list[dict]) -> None:
        write_rows(self.folder / f"{uuid.uuid4().hex}.parquet", rows, self.schema)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "feed", schemas.READING_HISTORY)


@pytest.mark.parametrize("layout", Layout)
def test_out_of_order_batches_with_replay_match_full_rebuild(
    spark, tmp_path, feed, layout
):
    lake = Lake(spark, str(tmp_path / "lake"), layout)
    rows = awkward.readings()
    gold_tables = [*layers.GOLD_TABLES, "alerts"]

    def run_stream():
        jobs.start_table_updates(
            as_bronze(feed.stream), lake, gold_tables
        ).awaitTermination()

    feed.deliver(rows[400:])
    run_stream()
    feed.deliver(rows[:500])
    with inject_write_failure(lake.dead_letters, "replace_scope"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    run_stream()
    assert_equals_rebuild(
        lake,
        make_bronze_df(spark, rows),
        "silver",
        "dead_letters",
        "silver_days",
        *gold_tables,
    )


def test_late_flagged_reading_retracts_next_day_alert_until_superseded(lake, feed):
    steps = [
        (make_reading(time_at(minutes=130), wind_speed_mps=25.0), time_at(minutes=130)),
        (make_reading(time_at(minutes=110), wind_speed_mps=25.0), time_at(minutes=110)),
        (
            make_reading(time_at(minutes=110, seconds=9), pressure_hpa=0),
            time_at(minutes=130),
        ),
    ]
    for row, expected_alert_time in steps:
        feed.deliver([row])
        jobs.start_table_updates(
            as_bronze(feed.stream), lake, ["alerts"]
        ).awaitTermination()
        assert values(lake.alerts.read(), "event_timestamp") == [expected_alert_time]


def test_late_rows_split_shorten_and_close_gaps(lake, feed):
    def ingest_and_get_gaps(*minutes):
        feed.deliver(
            [
                make_reading(None),
                *(
                    make_reading(time_at(minutes=minute, seconds=30), pressure_hpa=0)
                    for minute in minutes
                ),
            ]
        )
        jobs.start_outage_tracking(as_bronze(feed.stream), lake).awaitTermination()
        return [
            tuple(row.values())
            for row in collect_records(lake.gaps.read(), "last_seen")
        ]

    def make_gap(last_seen, resumed):
        return (
            "1",
            time_at(minutes=last_seen),
            time_at(minutes=resumed),
            resumed - last_seen - 1,
        )

    assert ingest_and_get_gaps() == []
    assert ingest_and_get_gaps(0, 61, 121, 100_000) == [
        make_gap(0, 61),
        make_gap(121, 100_000),
    ]
    assert ingest_and_get_gaps(50_000) == [
        make_gap(0, 61),
        make_gap(121, 50_000),
        make_gap(50_000, 100_000),
    ]
    assert ingest_and_get_gaps(1, 130, 130) == [
        make_gap(130, 50_000),
        make_gap(50_000, 100_000),
    ]


def test_landing_deduplicates_requests_across_batches_and_replays(
    spark, lake, tmp_path
):
    request_feed = StreamInputDirectory(spark, tmp_path / "requests", schemas.REQUESTS)
    zone = JsonLinesLandingZone(spark, str(tmp_path / "zone"))
    valid = request(make_response())
    invalid = request(None)
    late = request(make_response(), fetched_at=time_at(days=-400))

    def run_stream():
        jobs.start_payload_landing(
            request_feed.stream,
            make_df(spark, [make_city()], schemas.CITIES),
            zone,
            lake,
        ).awaitTermination()

    request_feed.deliver([valid, invalid])
    with inject_write_failure(lake.rejected_requests, "append_missing"), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    request_feed.deliver([valid, invalid, late])
    run_stream()
    assert values(lake.rejected_requests.read(), "request_id") == [
        invalid["request_id"]
    ]
    jobs.start_bronze_load(zone, lake).awaitTermination()
    assert values(lake.bronze.read(), "event_timestamp", "event_timestamp") == [
        time_at(days=-400),
        time_at(),
    ]


def write_landing_file(zone, name, content):
    path = Path(zone.root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_json_file_stream_matches_batch_load_regardless_of_file_name(
    spark, lake, tmp_path
):
    zone = JsonFileLandingZone(spark, str(tmp_path / "zone"))
    batch_lake = Lake(spark, str(tmp_path / "rebuilt"))
    file_names = [
        "date=2025-01-31/city=Å b+c%20/1.json",
        "_a.json",
        ".b.json",
        "half-written.json",
    ]
    rows = [
        *(make_reading(source_file=name) for name in file_names),
        make_reading(None, source_file="_folder/2.json.part"),
    ]
    for row in rows[:2]:
        write_landing_file(zone, row["source_file"], make_document(row).encode())
    # These files are intentionally malformed.
    malformed_files = {
        "latin-1.json": b'{"city_name": "\xe9"}',
        "empty.json": b"",
        "half-written.json": b"{",
    }
    for name, content in malformed_files.items():
        write_landing_file(zone, name, content)
    with inject_write_failure(lake.bronze, "append"), pytest.raises(
        StreamingQueryException
    ):
        jobs.start_bronze_load(zone, lake).awaitTermination()
    for row in rows[2:]:
        write_landing_file(zone, row["source_file"], make_document(row).encode())

    layers.load_bronze(batch_lake, zone.read())
    assert values(batch_lake.rejected_files.read(), "source_file", "source_file") == [
        "empty.json",
        "latin-1.json",
    ]
    for _ in range(2):
        jobs.start_bronze_load(zone, lake).awaitTermination()
        assert_same_rows(lake.bronze.read(), make_bronze_df(spark, rows))
        assert_same_rows(lake.rejected_files.read(), batch_lake.rejected_files.read())


def test_running_query_discovers_json_files_added_after_start(spark, lake, tmp_path):
    zone = JsonFileLandingZone(spark, str(tmp_path / "zone"))
    Path(zone.root).mkdir()
    query = jobs.start_bronze_load(zone, lake, interval="1 second")
    try:
        write_landing_file(zone, ".late.json", make_document(make_reading()).encode())
        deadline = time.monotonic() + 120
        while lake.bronze.read().isEmpty() and time.monotonic() < deadline:
            query.awaitTermination(1)
    finally:
        query.stop()
    assert values(lake.bronze.read(), "source_file") == [".late.json"]


def test_writes_one_metrics_row_per_batch_despite_replay(spark, lake, feed):
    batches = [
        [
            make_reading(),
            make_reading(time_at(minutes=1)),
            make_reading(time_at(minutes=1)),
        ],
        [make_reading(time_at(seconds=9), pressure_hpa=0)],
    ]
    feed.deliver(batches[0])
    with inject_write_failure(lake.batch_metrics, "append"), pytest.raises(
        StreamingQueryException
    ):
        jobs.start_silver_updates_with_metrics(feed.stream, lake).awaitTermination()
    for rows in (batches[1], []):
        feed.deliver(rows)
        jobs.start_silver_updates_with_metrics(feed.stream, lake).awaitTermination()
    updates.add_counted_readings(
        lake, make_df(spark, batches[1], schemas.READING_HISTORY), batch_id=1
    )
    metrics = [
        tuple(row.values())
        for row in collect_records(lake.batch_metrics.read(), "batch_number")
    ]
    assert metrics == [
        (1, time_at(seconds=62), 3, 3, 1, 2, 0, 0),
        (2, time_at(seconds=11), 1, 4, 2, 1, 1, 1),
    ]


def test_file_merge_upserts_latest_file_version_into_bronze_and_silver(
    spark, lake, tmp_path
):
    archive_feed = StreamInputDirectory(
        spark, tmp_path / "archive", schemas.LANDED_FILES
    )
    row = make_reading()

    def merge_and_get_temperatures(*temperatures):
        archive_feed.deliver(
            [
                landed_file(
                    row | {"temperature_celsius": t, "landed_at": time_at(hours=t)}
                )
                for t in temperatures
            ]
        )
        jobs.start_file_merge(
            ArchiveLandingZone(spark, str(archive_feed.folder)), lake, gold=[]
        ).awaitTermination()
        return values(lake.bronze.read(), "temperature_celsius") + values(
            lake.silver.read(), "temperature_celsius"
        )

    assert merge_and_get_temperatures(1.0) == [1.0, 1.0]
    assert merge_and_get_temperatures(3.0, 2.0) == [3.0, 3.0]
