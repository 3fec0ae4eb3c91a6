"""Tests for rolling scores, anomaly flags, episodes and alerts, including across time bucket boundaries."""

from __future__ import annotations

import math
import random
import statistics
from datetime import timedelta

import pytest

from skyledger.functions.times import DAY
from skyledger.operators import anomalies
from skyledger.operators.anomalies import COLD, HEAT, RAIN, WIND
from skyledger.rules import Rules
from tests.building import (
    time_at,
    make_reading,
    collect_records,
    make_silver_df,
    values,
)


def make_series(temperatures, city_id="1"):
    return [
        make_reading(time_at(minutes=m), city_id=city_id, temperature_celsius=t)
        for m, t in enumerate(temperatures)
    ]


def make_irregular_series():
    """Generate bursts and isolated readings over two years, giving a mix of dense, sparse and empty months."""
    rng = random.Random(3)
    timestamp = time_at()
    rows = []
    for _ in range(150):
        timestamp += rng.choice(
            [timedelta(minutes=1)] * 8 + [timedelta(days=1), timedelta(days=45)]
        )
        rows.append(make_reading(timestamp, temperature_celsius=rng.uniform(-90, 60)))
    return rows


def assert_rolling_statistics(scored_df, frames):
    rows = collect_records(scored_df, "event_timestamp")
    assert [row["frame_rows"] for row in rows] == [len(frame) for frame in frames]
    assert [row["rolling_avg_temp"] for row in rows] == pytest.approx(
        [*map(statistics.mean, frames)], abs=1e-11
    )
    stddevs = [statistics.stdev(frame) if len(frame) > 1 else None for frame in frames]
    assert [row["rolling_std_temp"] for row in rows] == pytest.approx(
        stddevs, abs=1e-11
    )


@pytest.mark.parametrize("preceding", [1, 7, 40, 1440])
def test_row_frames_match_brute_force(spark, preceding):
    rows = make_irregular_series()
    temperatures = [row["temperature_celsius"] for row in rows]
    frames = [
        temperatures[max(0, end - preceding) : end + 1] for end in range(len(rows))
    ]
    scored_df = anomalies.rolling_baseline(
        make_silver_df(spark, rows + make_series([0.0] * 9, "2")), preceding
    )
    assert_rolling_statistics(scored_df.filter("city_id = '1'"), frames)


@pytest.mark.parametrize("days", [1, 100])
def test_range_frames_match_brute_force(spark, days):
    rows = make_irregular_series()

    def get_frame_ending_at(end):
        return [
            r["temperature_celsius"]
            for r in rows
            if end - timedelta(days) <= r["event_timestamp"] <= end
        ]

    frames = [get_frame_ending_at(row["event_timestamp"]) for row in rows]
    assert_rolling_statistics(
        anomalies.trailing_baseline(make_silver_df(spark, rows), days * DAY), frames
    )


def test_day_frame_has_microsecond_precision(spark):
    rows = [
        make_reading(time_at()),
        make_reading(time_at(days=1)),
        make_reading(time_at(days=2, microseconds=1)),
    ]
    assert values(
        anomalies.trailing_baseline(make_silver_df(spark, rows)),
        "frame_rows",
        "event_timestamp",
    ) == [1, 2, 1]


def test_stddev_is_exactly_zero_after_outlier_leaves_frame(spark):
    scored_rows = collect_records(
        anomalies.score(
            make_silver_df(spark, make_series([-89.9] + [0.1 + 0.2] * 1441))
        ),
        "event_timestamp",
    )
    assert (scored_rows[0]["rolling_std_temp"], scored_rows[0]["temp_z_score"]) == (
        None,
        0.0,
    )
    assert scored_rows[1440]["rolling_std_temp"] > 2
    assert (
        scored_rows[1441]["rolling_std_temp"],
        scored_rows[1441]["temp_z_score"],
    ) == (0.0, 0.0)


def test_first_matching_flag_takes_precedence_and_temperature_requires_nine_readings(
    spark,
):
    cases = [
        (7, {"temperature_celsius": 40.0}, None),
        (8, {"temperature_celsius": 40.0, "wind_speed_mps": 25.0}, HEAT),
        (8, {"temperature_celsius": 0.0, "rain_1h_mm": 60.0}, COLD),
        (8, {"wind_speed_mps": 25.0, "rain_1h_mm": 60.0}, WIND),
        (0, {"wind_speed_mps": math.nan}, WIND),
        (0, {"rain_1h_mm": 50.01}, RAIN),
        (0, {"wind_speed_mps": 20.0, "rain_1h_mm": 50.0}, None),
    ]
    rows = []
    for i, (baseline_count, overrides, _) in enumerate(cases):
        rows += [
            *make_series([15.0] * baseline_count, str(i)),
            make_reading(time_at(hours=1), city_id=str(i), **overrides),
        ]
    scored_df = anomalies.score(make_silver_df(spark, rows)).filter("ingest_hour = 23")
    assert values(scored_df, "anomaly_type", "city_id") == [
        expected for _, _, expected in cases
    ]


def test_thresholds_are_configurable(spark):
    scored_df = anomalies.score(
        make_silver_df(spark, [make_reading()]), Rules(max_wind_speed_mps=2)
    )
    assert values(scored_df, "anomaly_type") == [WIND]


@pytest.mark.parametrize(
    "change", [{"baseline_rows": 0}, {"temperature_range": (-90, 330)}]
)
def test_rejects_invalid_scoring_rules(change):
    with pytest.raises(ValueError):
        Rules(**change)


@pytest.fixture
def gusts(spark):
    """Return scored readings with high winds before, across and after the month boundary at minute 120."""
    speeds = {
        time_at(): 21,
        time_at(minutes=1): 3,
        time_at(minutes=60): 22,
        time_at(minutes=119): 30,
        time_at(minutes=179): 23,
    }
    speeds |= {
        time_at(minutes=239, microseconds=1): 24,
        time_at(minutes=240): 3,
        time_at(minutes=241): 25,
    }
    return anomalies.score(
        make_silver_df(
            spark, [make_reading(t, wind_speed_mps=float(s)) for t, s in speeds.items()]
        )
    )


def test_normal_reading_or_long_gap_ends_episode(gusts):
    episodes_df = anomalies.episodes(gusts).select(
        "started_at", "ended_at", "reading_count", "peak_value"
    )
    assert [
        tuple(row.values()) for row in collect_records(episodes_df, "started_at")
    ] == [
        (time_at(), time_at(), 1, 21.0),
        (time_at(minutes=60), time_at(minutes=179), 3, 30.0),
        (
            time_at(minutes=239, microseconds=1),
            time_at(minutes=239, microseconds=1),
            1,
            24.0,
        ),
        (time_at(minutes=241), time_at(minutes=241), 1, 25.0),
    ]


def test_alerts_are_suppressed_until_flag_is_clear_for_an_hour(gusts):
    alert_timestamps = values(
        anomalies.alerts(gusts), "event_timestamp", "event_timestamp"
    )
    assert alert_timestamps == [time_at(), time_at(minutes=239, microseconds=1)]
