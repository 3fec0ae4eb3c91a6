"""Test the models against brute-force results, on held-out data and with insufficient data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import clipping, forecast, outliers, rain, weather_types
from skyledger.queries import inputs_sql, learning
from skyledger.queries.inputs import Inputs
from tests.building import (
    time_at,
    make_df,
    make_reading,
    collect_records,
    make_silver_df,
    values,
)
from tests.comparing import assert_same_rows, run_sql

HOURLY_SCHEMA = "city_id string, hour_window timestamp, temperature double"


def wave(hour):
    return 10 + 6 * math.sin(2 * math.pi * (hour - 5) / 24)


def test_forecast_beats_persistence_baseline_on_held_out_day(spark, medium_dir):
    backtest_df = learning.forecast_backtest(spark, medium_dir)
    expected_sql = f"""
        WITH hours AS (SELECT *, max(hour_window) OVER () - INTERVAL 24 HOUR AS cutoff FROM ({inputs_sql.CITY_HOURS}))
        SELECT city_id, hour_window, date_diff('hour', cutoff, hour_window)::INT AS horizon,
               temperature AS actual_temp, baseline_temp
        FROM hours JOIN (SELECT city_id, arg_max(temperature, hour_window) AS baseline_temp
                         FROM hours WHERE hour_window <= cutoff GROUP BY 1 HAVING count(*) >= 24) USING (city_id)
        WHERE hour_window > cutoff"""
    assert_same_rows(
        backtest_df.drop("predicted_temp"), run_sql(expected_sql, medium_dir)
    )
    errors = forecast.compute_errors(backtest_df).first()
    assert errors.tested_hours >= 400
    assert errors.model_error < 0.5 * errors.baseline_error


def test_held_out_hours_do_not_leak_into_forecast(spark):
    def predictions(shift):
        hourly_rows = [
            ("1", time_at(hours=hour), wave(hour) + shift * (hour >= 48))
            for hour in range(72)
        ]
        return values(
            forecast.backtest(make_df(spark, hourly_rows, HOURLY_SCHEMA)),
            "predicted_temp",
            "horizon",
        )

    assert (
        predictions(shift=30)
        == predictions(shift=0)
        == pytest.approx([*map(wave, range(48, 72))], abs=0.3)
    )


def test_published_forecast_covers_every_city_with_enough_history(spark, lake):
    hourly_rows = [("wave", time_at(hours=-hour), wave(-hour)) for hour in range(24)]
    hourly_rows += [("too few", time_at(hours=-hour), 5.0) for hour in range(23)]
    hourly_rows += [
        ("once a day, long ago", time_at(days=-4000 - day), 7.0) for day in range(24)
    ]
    published = collect_records(
        forecast.publish(lake, make_df(spark, hourly_rows, HOURLY_SCHEMA)),
        "city_id",
        "horizon",
    )

    assert [
        (row["city_id"], row["horizon"], row["hour_window"]) for row in published
    ] == [
        (city_id, hour, time_at(hours=hour))
        for city_id in ("once a day, long ago", "wave")
        for hour in range(1, 25)
    ]
    expected = [7.0] * 24 + [*map(wave, range(1, 25))]
    assert [row["predicted_temp"] for row in published] == pytest.approx(
        expected, abs=0.3
    )
    assert lake.load_model("temperature_forecast").count() == 2


def test_rain_model_beats_base_rate_on_held_out_day(spark, medium_dir):
    examples_sql = f"""
        WITH hours AS (SELECT city_id, date_trunc('hour', event_timestamp) AS hour_window,
                              bool_or(rain_1h_mm > 0) AS rained FROM ({inputs_sql.SILVER}) GROUP BY ALL)
        SELECT *, hour_window > (SELECT max(hour_window) FROM hours) - INTERVAL 24 HOUR AS is_test
        FROM hours SEMI JOIN (SELECT city_id, hour_window + INTERVAL 1 HOUR AS hour_window FROM hours)
        USING (city_id, hour_window)"""
    backtest_df = learning.rain_next_hour(spark, medium_dir)
    expected = run_sql(
        f"SELECT * EXCLUDE (is_test) FROM ({examples_sql}) WHERE is_test", medium_dir
    )
    assert_same_rows(backtest_df.drop("rain_probability"), expected)

    base_rate = run_sql(
        f"SELECT avg(rained::INT) FROM ({examples_sql}) WHERE NOT is_test", medium_dir
    )[0][0].as_py()
    errors = rain.errors(backtest_df, base_rate).first()
    assert errors.model_error < 0.6 * errors.baseline_error
    assert all(
        0 <= probability <= 1 for probability in values(backtest_df, "rain_probability")
    )


def test_target_hour_does_not_leak_into_rain_probability(spark):
    def predict_last_hour(last_rain_mm):
        rainfall = [1.0 if hour % 12 < 4 else 0.0 for hour in range(120)] + [
            last_rain_mm
        ]
        silver_df = make_silver_df(
            spark,
            [
                make_reading(time_at(hours=hour), rain_1h_mm=mm)
                for hour, mm in enumerate(rainfall)
            ],
        )
        return values(rain.backtest(silver_df), "rain_probability", "hour_window")[-1]

    assert predict_last_hour(0.0) == pytest.approx(predict_last_hour(9.0))


@pytest.mark.parametrize(
    "falls",
    [[1.0, 0.0, 1.0], [0.0] * 30, [2.0] * 30, [0.0, math.nan, math.inf, -5.0] * 10],
    ids=["nothing to train on", "always dry", "always wet", "impossible amounts"],
)
def test_rain_probability_stays_in_range_with_degenerate_training_data(spark, falls):
    silver_df = make_silver_df(
        spark,
        [
            make_reading(time_at(hours=hour), rain_1h_mm=mm)
            for hour, mm in enumerate(falls)
        ],
    )
    probabilities = values(rain.backtest(silver_df), "rain_probability")
    assert len(probabilities) == min(24, len(falls) - 1)
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_weather_type_clusters_are_compact_and_converged(spark, lake, medium_dir):
    silver_df = Inputs(spark, medium_dir).silver()
    hourly_df = weather_types.hourly_means(silver_df)
    labeled_pdf = (
        weather_types.classify(lake, silver_df)
        .join(hourly_df, ["city_id", "hour_window", "reading_count"])
        .toPandas()
    )
    assert len(labeled_pdf) == run_sql(inputs_sql.CITY_HOURS, medium_dir).num_rows

    points = labeled_pdf[list(weather_types.MEASURES)].to_numpy()
    points, labels = (points - points.mean(0)) / points.std(0), labeled_pdf[
        "weather_type"
    ].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster_id].mean(0) for cluster_id in range(5)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.45 * (points**2).sum()
    saved_model = weather_types.WeatherTypeModel.from_table(
        lake.load_model("weather_types")
    )
    assert np.allclose(saved_model.centres, centroids, atol=0.05)


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_each_distinct_point_gets_own_cluster_regardless_of_frequency(
    spark, lake, distinct
):
    temperatures = [0.0] * 500 + [0.001, 0.002, 0.003, 50.0][: distinct - 1]
    rows = [
        make_reading(time_at(hours=hour), temperature_celsius=t)
        for hour, t in enumerate(temperatures)
    ]
    rows.append(make_reading(time_at(hours=-1), wind_speed_mps=math.inf))
    labels = values(
        weather_types.classify(lake, make_silver_df(spark, rows)), "weather_type"
    )
    assert (len(labels), set(labels)) == (len(temperatures), set(range(distinct)))


def test_mahalanobis_distances_match_brute_force_and_exclude_degenerate_cities(
    spark, lake
):
    rng = random.Random(6)

    def make_random_readings(city_id, count):
        return [
            make_reading(
                time_at(minutes=minute),
                city_id=city_id,
                humidity_pct=humidity,
                pressure_hpa=rng.randint(990, 1030),
            )
            | {
                "temperature_celsius": 30 - humidity / 4 + rng.gauss(0, 1),
                "wind_speed_mps": rng.uniform(0, 9),
            }
            for minute, humidity in enumerate(rng.choices(range(20, 100), k=count))
        ]

    scored_groups = [
        make_random_readings("large", 200),
        make_random_readings("just enough", 30),
    ]
    scored_groups[0][7] |= {"temperature_celsius": 25.0, "humidity_pct": 95}
    excluded_rows = [
        *make_random_readings("too few", 29),
        make_reading(time_at(days=1), city_id="too few", wind_speed_mps=math.nan),
    ]
    excluded_rows += [
        row | {"wind_speed_mps": 0.1} for row in make_random_readings("constant", 40)
    ]
    excluded_rows += [
        row | {"temperature_celsius": row["humidity_pct"] / 3}
        for row in make_random_readings("dependent", 40)
    ]

    expected = {}
    for rows in scored_groups:
        points = np.array(
            [[row[name] for name in outliers.FEATURE_COLUMNS] for row in rows]
        )
        centred = points - points.mean(0)
        distances = (centred @ np.linalg.inv(np.cov(points.T)) * centred).sum(1)
        expected |= {
            (row["city_id"], row["event_timestamp"]): d
            for row, d in zip(rows, distances, strict=True)
        }

    actual = collect_records(
        outliers.detect(
            lake,
            make_silver_df(
                spark, [*scored_groups[0], *scored_groups[1], *excluded_rows]
            ),
        )
    )
    assert {
        (r["city_id"], r["event_timestamp"]): r["squared_distance"] for r in actual
    } == pytest.approx(expected, 1e-9)
    assert [
        (r["city_id"], r["event_timestamp"]) for r in actual if r["is_outlier"]
    ] == [("large", time_at(minutes=7))]


def test_squared_distances_sum_to_degrees_of_freedom_per_city(spark, small_dir):
    grouped_by_city = learning.multivariate_anomalies(spark, small_dir).groupBy(
        "city_id"
    )
    ratios = values(
        grouped_by_city.agg(
            (F.sum("squared_distance") / (F.count("*") - 1)).alias("ratio")
        ),
        "ratio",
    )
    assert len(ratios) > 10
    assert ratios == pytest.approx([4.0] * len(ratios))


def test_clipping_stops_after_ten_iterations_or_at_zero_variance(spark):
    temperatures_by_city = {
        "spike": [0.1] * 20 + [40.0],
        "tower": [0.0] * 20 + [50 / 4**exponent for exponent in range(13)],
        "two": [1.0, 3.0],
    }
    rows = [
        make_reading(
            time_at(minutes=minute), city_id=city_id, temperature_celsius=temperature
        )
        for city_id, temperatures in temperatures_by_city.items()
        for minute, temperature in enumerate(temperatures)
    ]
    baselines_df = clipping.clipped_baseline(make_silver_df(spark, rows))
    spike_stats, geometric_stats, two_point_stats = (
        row[1:] for row in baselines_df.orderBy("city_id").collect()
    )
    retained_temps = sorted(temperatures_by_city["tower"])[:-10]
    assert spike_stats == (21, 20, 0.1, 0.0, 1)
    assert geometric_stats == pytest.approx(
        (33, 23, np.mean(retained_temps), np.std(retained_temps, ddof=1), 10), rel=1e-9
    )
    assert two_point_stats == pytest.approx((2, 2, 2.0, math.sqrt(2), 0))
