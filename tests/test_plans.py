"""Tests that the physical query plans scale to large datasets."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from skyledger import schemas
from skyledger.operators import anomalies, bronze, payloads
from skyledger.plans import layers
from skyledger.queries import analytics, checks, ingestion, serving, tables
from skyledger.queries.inputs import Inputs
from tests.building import time_at, make_bronze_df, make_reading


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def inputs(spark, small_dir):
    return Inputs(spark, small_dir)


def list_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.poll_failure_rates,
        ingestion.landing_schema_drift,
        ingestion.raw_retention,
        checks.city_freshness,
        checks.hourly_completeness,
        checks.neighbour_temperature_check,
        analytics.anomaly_episodes,
        analytics.daily_city_summary,
        analytics.minute_gap_fill,
        serving.widget_live_counts,
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_or_nested_loop_joins(
    spark, small_dir, plan_of, query
):
    plan = " ".join(list_operators(plan_of(query(spark, small_dir))))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_partial_deduplication_runs_before_single_shuffle(inputs, plan_of):
    operators = list_operators(plan_of(inputs.silver()))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_silver_job_reads_bronze_and_counts_rows_in_single_pass(spark, lake, inputs):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    counts = layers.build_silver(
        lake, inputs.bronze().mapInArrow(count_rows, schemas.BRONZE)
    )
    assert rows_read.value == sum(counts.values()) == inputs.bronze().count()
    assert (counts["valid"], counts["invalid"]) == (
        lake.silver.read().count(),
        lake.dead_letters.read().count(),
    )


def test_history_is_deduplicated_once_for_layer_counts_and_for_anomalies(
    spark, small_dir, plan_of
):
    assert (
        list_operators(plan_of(checks.layer_counts(spark, small_dir))).count("Window")
        == 1
    )
    with mock.patch.object(anomalies, "score", wraps=anomalies.score) as score_spy:
        tables.gold_anomalies(spark, small_dir)
    assert "Window" not in list_operators(plan_of(score_spy.call_args.args[0]))


def test_reports_prune_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(checks.duplicate_counts(spark, small_dir))
    assert "ReadSchema: struct<city_id:string,event_timestamp:timestamp>" in plan
    assert "weather_description" not in plan_of(
        serving.rainfall_by_city(spark, small_dir)
    )


def test_hourly_table_uses_hash_aggregation(inputs, plan_of):
    assert "SortAggregate" not in list_operators(plan_of(inputs.hourly()))


def test_scoring_uses_cumulative_windows_per_span_and_shuffles_full_rows_once(
    lake, inputs, plan_of
):
    lake.silver.replace(inputs.silver())
    plan = plan_of(anomalies.score(lake.silver.read()))
    window_specs = re.findall(
        r"sum\(_units#\d+\) windowspecdefinition\((\w+)#\d+, (\w+)#.*?RowFrame, (\w+)",
        plan,
    )
    assert set(window_specs) == {("city_id", "_span", "unboundedpreceding")}
    assert len(re.findall(r"\) Exchange\nInput.*weather_description", plan)) == 1


def test_filter_pushdown_does_not_duplicate_json_parsing(inputs, plan_of):
    bronze_plan = plan_of(
        bronze.select_valid_rows(bronze.parse_files(inputs.landing().read()))
    )
    payload_plan = plan_of(
        payloads.get_accepted_readings(
            payloads.parse_requests(inputs.requests(), inputs.cities())
        )
    )
    assert bronze_plan.count("from_json(StructField(ingestion_id,StringType") == 1
    assert payload_plan.count("from_json(StructField(coord") == 1


def test_read_by_date_lists_only_requested_partitions(spark, lake):
    lake.bronze.replace(
        make_bronze_df(spark, [make_reading(time_at(days=day)) for day in range(5)])
    )
    (file,) = lake.bronze.read(["2025-02-02"]).inputFiles()
    assert "ingest_date=2025-02-02" in file
