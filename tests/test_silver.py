"""Tests for deduplication, validation and the silver job."""

from __future__ import annotations

import math

import pytest

from skyledger.operators import silver
from skyledger.plans import layers
from skyledger.rules import Rules
from tests.building import time_at, make_bronze_df, make_reading, values
from tests.comparing import assert_equals_rebuild


def get_source_files(df):
    return set(values(df, "source_file"))


def test_validation_accepts_boundary_values_and_rejects_out_of_range(spark):
    cases = {
        "temperature_celsius": {
            -90.0: True,
            60.0: True,
            -90.01: False,
            60.01: False,
            math.nan: False,
            None: False,
        },
        "humidity_pct": {0: True, 100: True, -1: False, 101: False},
        "pressure_hpa": {870: True, 1084: True, 869: False, 1085: False},
        "wind_speed_mps": {0.0: True, -0.01: False, math.nan: True},
        "city_name": {" ": True, "": False, None: False},
        "event_timestamp": {None: False},
        "city_id": {"": True},
    }
    rows = [
        make_reading(**{column: value})
        for column, outcomes in cases.items()
        for value in outcomes
    ]
    expected = [outcome for outcomes in cases.values() for outcome in outcomes.values()]
    assert (
        values(silver.validate(make_bronze_df(spark, rows)), "is_valid", "source_file")
        == expected
    )


def test_validation_ranges_are_configurable(spark):
    high_altitude_df = make_bronze_df(spark, [make_reading(pressure_hpa=650)])
    assert values(
        silver.deduplicate_and_validate(
            high_altitude_df, Rules(pressure_range=(600, 1084))
        ),
        "is_valid",
    ) == [True]


def test_deduplicate_keeps_latest_per_minute_and_breaks_ties_by_id_then_file(spark):
    rows = [
        make_reading(time_at(seconds=5), ingestion_id="z"),
        make_reading(time_at(seconds=59), ingestion_id="a", source_file="later"),
        make_reading(time_at(minutes=1), ingestion_id="Z", source_file="z"),
        make_reading(time_at(minutes=1), ingestion_id="a", source_file="greater id"),
        make_reading(time_at(minutes=2), ingestion_id="a", source_file="a"),
        make_reading(time_at(minutes=2), ingestion_id="a", source_file="greater file"),
        make_reading(time_at(minutes=2), city_id="", source_file="other city"),
        make_reading(None, ingestion_id="a"),
        make_reading(None, ingestion_id="b", source_file="no time"),
    ]
    retained_files = values(
        silver.deduplicate(make_bronze_df(spark, rows * 2)),
        "source_file",
        "source_file",
    )
    assert retained_files == [
        "greater file",
        "greater id",
        "later",
        "no time",
        "other city",
    ]


def test_invalid_retry_evicts_the_valid_reading(spark):
    rows = [
        make_reading(time_at(seconds=5)),
        make_reading(time_at(seconds=59), pressure_hpa=0, source_file="retry"),
    ]
    validated_df = silver.deduplicate_and_validate(make_bronze_df(spark, rows))
    assert get_source_files(silver.filter_valid_rows(validated_df)) == set()
    assert get_source_files(silver.dead_letters(validated_df)) == {"retry"}


def test_snapshot_candidates_exclude_rows_before_last_valid_end_of_day_reading(spark):
    excluded_rows = [
        make_reading(time_at(days=-9)),
        make_reading(time_at(days=-5, minutes=-1)),
        make_reading(None),
    ]
    candidate_rows = [
        make_reading(time_at(days=-5)),
        make_reading(time_at(days=-1)),
        make_reading(time_at(days=-1, seconds=1), pressure_hpa=0),
        make_reading(time_at(), pressure_hpa=0),
        make_reading(time_at()),
        make_reading(time_at(days=-9), city_id="never ends well"),
        make_reading(
            time_at(days=-9, minutes=1), city_id="never ends well", pressure_hpa=0
        ),
    ]
    assert get_source_files(
        silver.filter_snapshot_candidates(
            make_bronze_df(spark, excluded_rows + candidate_rows)
        )
    ) == {row["source_file"] for row in candidate_rows}


@pytest.mark.parametrize("copies", [1, 20_000], ids=["usual day", "flooded day"])
def test_silver_job_writes_tables_and_counts_every_row(spark, lake, copies):
    reading = make_reading()
    bronze_df = make_bronze_df(
        spark,
        [
            reading,
            make_reading(time_at(days=1)),
            make_reading(None),
            *[reading] * copies,
        ],
    )
    assert layers.build_silver(lake, bronze_df) == {
        "duplicates": copies,
        "valid": 2,
        "invalid": 1,
    }
    assert_equals_rebuild(lake, bronze_df, "silver", "dead_letters", "silver_days")


def test_rebuild_from_valid_rows_clears_stale_dead_letters(spark, lake):
    layers.build_silver(
        lake,
        make_bronze_df(
            spark, [make_reading(pressure_hpa=0), make_reading(time_at(days=-1))]
        ),
    )
    layers.build_silver(lake, make_bronze_df(spark, [make_reading(source_file="new")]))
    assert get_source_files(lake.dead_letters.read()) == set()
    assert get_source_files(lake.silver.read()) == {"new"}
