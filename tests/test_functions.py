"""Tests for the column expressions, with a focus on boundary values."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from skyledger.functions import geo, times, weather
from skyledger.functions.arithmetic import round_half_away
from skyledger.functions.json_text import is_json_object
from tests.building import time_at, make_df, values


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against ``cases``, a mapping of arguments to expected results."""

    def assert_cases(
        function, arg_types: str, cases: dict, tolerance: float | None = None
    ) -> None:
        schema = ", ".join(
            f"a{index} {data_type}" for index, data_type in enumerate(arg_types.split())
        )
        df = make_df(
            spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
        )
        results = values(
            df.select(function(*map(F.col, df.columns)).alias("result")), "result"
        )
        expected = (
            cases
            if tolerance is None
            else pytest.approx(cases, abs=tolerance, nan_ok=True)
        )
        assert dict(zip(cases, results, strict=True)) == expected

    return assert_cases


def test_heat_index_applies_only_when_warm_and_humid(check):
    cases = {
        (27.0, 40): 23.132,
        (30.0, 100): 26.33,
        (26.9, 90): 26.9,
        (30.0, 39): 30.0,
        (math.nan, 50): math.nan,
    }
    check(weather.heat_index, "double int", cases, tolerance=1e-12)


def test_wind_label_sectors_start_at_compass_points(check):
    cases = {
        0: "N",
        45: "N",
        46: "NE",
        90: "NE",
        135: "E",
        180: "SE",
        181: "S",
        270: "SW",
        315: "W",
        316: "NW",
    }
    check(
        weather.wind_direction_label,
        "int",
        cases | {360: "NW", -1: "NW", 2**31 - 1: "NW", None: "NW"},
    )


def test_compass_sectors_are_centred_on_compass_points(check):
    cases = {
        0: "N",
        22: "N",
        23: "NE",
        67: "NE",
        68: "E",
        202: "S",
        203: "SW",
        337: "NW",
        338: "N",
        360: "N",
    }
    check(weather.compass_sector, "int", cases | {-1: None, 361: None})


def test_is_daytime_has_inclusive_bounds_and_handles_nulls(check):
    sunrise = time_at(hours=0)
    noon = time_at(hours=6)
    sunset = time_at(hours=12)
    cases = {
        (sunrise, sunrise, sunset): True,
        (sunset, sunrise, sunset): True,
        (time_at(microseconds=-1), sunrise, sunset): False,
        (sunset, None, noon): False,
        (noon, None, sunset): None,
        (None, sunrise, sunset): None,
    }
    check(weather.is_daytime, "timestamp timestamp timestamp", cases)


def test_comfort_level_uses_first_matching_rule(check):
    cases = {
        (18.0, 30, 4.9): "Comfortable",
        (26.0, 60, 0.0): "Comfortable",
        (18.0, 30, 5.0): "Moderate",
        (20.0, 50, math.nan): "Moderate",
        (0.0, 80, 0.0): "Moderate",
        (35.0, 81, 0.0): "Very Humid",
        (36.0, 90, 0.0): "Extreme Heat",
        (math.nan, 90, 0.0): "Extreme Heat",
        (-1.0, 90, 0.0): "Freezing",
    }
    check(weather.comfort_level, "double int double", cases)


def test_temp_category_upper_bounds_are_inclusive(check):
    cases = {
        -0.1: "Freezing",
        0.0: "Cold",
        10.0: "Cold",
        20.0: "Cool",
        30.0: "Warm",
        40.0: "Hot",
    }
    just_above = {
        math.nextafter(10.0 * (n + 1), 99): band
        for n, band in enumerate(["Cool", "Warm", "Hot", "Extreme"])
    }
    edge_cases = {
        -math.inf: "Freezing",
        math.inf: "Extreme",
        1e300: "Extreme",
        math.nan: "Extreme",
        None: "Extreme",
    }
    check(weather.temp_category, "double", cases | just_above | edge_cases)


def test_rounds_half_away_from_zero_within_tolerance(check):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675 - 5e-10: 2.68,
        2.675 - 5e-9: 2.67,
        -0.004: 0.0,
        1e300: 1e300,
    }
    check(
        lambda x: round_half_away(x, 2),
        "double",
        cases | {-math.inf: -math.inf, math.nan: math.nan},
        tolerance=0,
    )


def test_parse_iso_accepts_all_supported_formats(check):
    timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    iso_strings = [
        "2025-03-09T02:30:00+00:00",
        "2025-03-09T02:30:00Z",
        "2025-03-09t02:30:00z",
        "2025-03-09T02:30:00",
        "2025-03-09 02:30",
        "2025-03-09T08:00:00+05:30",
        "2025-03-09T08:00+0530",
        "2025-03-08T23:30:00-03",
        "20250309T023000Z",
    ]
    cases = dict.fromkeys(iso_strings, timestamp) | {
        "2025-03-09": timestamp.replace(hour=0, minute=0),
        "2025-03-09T02:30:00,5": timestamp.replace(microsecond=500_000),
        "2025-03-09T02:30:00.123456789Z": timestamp.replace(microsecond=123_456),
    }
    invalid = [
        "",
        "pending",
        "12:00",
        "2025",
        "now",
        "1741487400",
        "2025-02-30T00:00:00Z",
        "2025-03-09T25:00",
        None,
    ]
    check(times.parse_iso, "string", cases | dict.fromkeys(invalid))


def test_format_iso_emits_six_fractional_digits_or_none(check):
    in_session_dst_gap = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    timestamps = [
        time_at(),
        time_at(microseconds=120),
        in_session_dst_gap,
        datetime(1969, 1, 1, 0, 0, 0, 5, UTC),
    ]
    check(
        times.format_iso,
        "timestamp",
        {timestamp: timestamp.isoformat() for timestamp in timestamps},
    )


def test_date_and_hour_use_utc_and_floor_pre_epoch_timestamps(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC)
    check(
        times.utc_hour,
        "timestamp",
        {
            pre_epoch: pre_epoch.replace(minute=0, second=0, microsecond=0),
            time_at(minutes=29): time_at(),
        },
    )
    check(
        times.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), time_at(hours=2): date(2025, 2, 1), None: None},
    )
    check(times.utc_hour_of_day, "timestamp", {pre_epoch: 23, time_at(hours=2): 0})


def test_is_json_object_requires_exactly_one_object(check):
    valid = ["{}", ' \n{"a": 1, "a": [{"b": "]"}]}\t', '{"a": NaN}']
    # Deliberately malformed or non-object JSON.
    invalid = ["", " ", "null", "5", "[{}]", "{}{}", "{},{}", "{}]", "{} x"]
    invalid += ['{"a": 1', '{"a": 1,}', "{'a': 1}", '{"a": "x\n}']
    check(
        is_json_object,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False),
    )


def test_great_circle_distance_across_antimeridian_and_pole(check):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    cases = {
        (0.0, 179.5, 0.0, -179.5): km_per_degree,
        (89.0, 0.0, 89.0, 180.0): 2 * km_per_degree,
        (5.0, 0.0, -5.0, 180.0): 180 * km_per_degree,
    }
    check(geo.great_circle_km, "double double double double", cases, tolerance=1e-3)
