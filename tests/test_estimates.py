"""Tests that sketch-based estimates match exact results within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from skyledger.operators import monitoring
from skyledger.queries import analytics, checks
from skyledger.queries.inputs_sql import HISTORY, SILVER
from tests.building import collect_records, values
from tests.comparing import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(sql, data_dir):
    table = run_sql(sql, data_dir)
    return dict(
        zip(table[0].to_pylist(), map(np.array, table[1].to_pylist()), strict=True)
    )


def assert_quantile(estimate, sample, quantile, rank_error):
    assert sample.min() <= estimate <= sample.max()
    assert (sample < estimate).sum() <= (quantile + rank_error) * len(sample) + 1
    assert (sample <= estimate).sum() >= (quantile - rank_error) * len(sample) - 1


def test_temperature_percentiles(spark, data_dir):
    samples = query_exact_values(
        f"SELECT city_id, list(temperature_celsius) FROM ({SILVER}) GROUP BY 1",
        data_dir,
    )
    rows = collect_records(analytics.approx_temperature_percentiles(spark, data_dir))
    assert {row["city_id"]: row["reading_count"] for row in rows} == {
        key: len(s) for key, s in samples.items()
    }
    for row in rows:
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_quantile(row[name], samples[row["city_id"]], quantile, 0.01)


def test_landing_delays(spark, data_dir):
    sql = f"""
        SELECT landed_at::DATE, list((epoch_us(landed_at) - epoch_us(event_timestamp)) / 1e6)
        FROM (SELECT DISTINCT * FROM ({HISTORY}) WHERE event_timestamp IS NOT NULL) GROUP BY 1"""
    samples = query_exact_values(sql, data_dir)
    rows = collect_records(checks.approx_landing_delay(spark, data_dir))
    assert sorted(row["landed_date"] for row in rows) == sorted(samples)
    for row in rows:
        delays = samples[row["landed_date"]]
        assert (row["file_count"], row["late_count"], row["max_delay"]) == (
            len(delays),
            sum(delays > 300),
            max(delays),
        )
        assert_quantile(row["p50_delay"], delays, 0.5, 0.002)
        assert_quantile(row["p99_delay"], delays, 0.99, 0.002)


def test_distinct_observations(spark, data_dir):
    sql = f"""
        SELECT event_timestamp::DATE, [count(*), count(DISTINCT (city_id, api_dt))]
        FROM ({HISTORY}) WHERE event_timestamp IS NOT NULL AND api_dt IS NOT NULL GROUP BY 1"""
    counts = query_exact_values(sql, data_dir)
    rows = collect_records(checks.approx_distinct_observations(spark, data_dir))
    assert sorted(row["event_date"] for row in rows) == sorted(counts)
    for row in rows:
        total, distinct = counts[row["event_date"]]
        assert row["row_count"] == total
        assert row["observation_estimate"] == pytest.approx(distinct, rel=0.05, abs=2)


def test_high_cardinality_estimate_is_accurate_and_ignores_duplicates(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 500) AS city_id",
        "timestamp_seconds(id DIV 500) AS api_dt",
        "api_dt AS event_timestamp",
    )
    estimates, estimates_with_duplicates = (
        values(monitoring.distinct_observations(source_df), "observation_estimate")
        for source_df in (df, df.union(df.filter("city_id < '3'")).repartition(5))
    )
    assert estimates == estimates_with_duplicates == pytest.approx([200_000], rel=0.05)
