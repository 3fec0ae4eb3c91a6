"""Tests that query results match their reference SQL."""

from __future__ import annotations

import pytest

from skyledger.queries import (
    analytics,
    analytics_sql,
    checks,
    checks_sql,
    ingestion,
    ingestion_sql,
    inputs_sql,
    learning,
    learning_sql,
    merges,
    merges_sql,
    serving,
    serving_sql,
    tables,
    tables_sql,
)
from tests.building import values
from tests.comparing import assert_matches_sql, run_sql

SQL_BY_QUERY = {
    ingestion.land_provider_payloads: ingestion_sql.LANDED_READINGS,
    ingestion.payload_rejects: ingestion_sql.REJECTED_REQUESTS,
    ingestion.poll_failure_rates: ingestion_sql.POLL_FAILURE_RATES,
    ingestion.landing_rejects: ingestion_sql.REJECTED_FILES,
    ingestion.landing_schema_drift: ingestion_sql.SCHEMA_DRIFT,
    ingestion.raw_retention: ingestion_sql.RETAINED_FILES,
    ingestion.landing_compaction: ingestion_sql.FOLDER_MANIFEST,
    ingestion.landing_load_audit: ingestion_sql.AUDITED_FILES,
    tables.dedup_per_minute: tables_sql.DEDUPLICATED,
    tables.reading_features: tables_sql.READING_FEATURES,
    tables.silver_build: inputs_sql.SILVER,
    tables.silver_dead_letters: tables_sql.DEAD_LETTERS,
    tables.gold_hourly: inputs_sql.HOURLY,
    tables.gold_anomalies: inputs_sql.ANOMALIES,
    tables.gold_snapshot: tables_sql.PUBLISHED_SNAPSHOT,
    tables.snapshot_history: tables_sql.SHOWN_READINGS,
    tables.gold_build: tables_sql.GOLD_SUMMARY,
    tables.register_gold_tables: tables_sql.REGISTERED_TABLES,
    tables.hourly_refresh: tables_sql.LAYER_SIZES,
    tables.payloads_to_dashboard: tables_sql.LIVE_CONDITIONS_FROM_PAYLOADS,
    merges.bronze_merge: merges_sql.MERGED_BRONZE,
    merges.silver_merge: merges_sql.MERGED_SILVER,
    merges.gold_hourly_merge: merges_sql.HOURLY_CHANGES,
    merges.gold_anomalies_rescore: merges_sql.FLAG_CHANGES,
    merges.gold_snapshot_upsert: merges_sql.MERGED_SNAPSHOT,
    merges.dashboard_refresh: merges_sql.WIDGETS_AFTER_MERGE,
    merges.history_backfill: merges_sql.BACKFILLED_SCORES,
    merges.dead_letter_replay: merges_sql.REPAIRED_DEAD_LETTERS,
    checks.layer_counts: checks_sql.LAYER_COUNTS,
    checks.load_verification: tables_sql.LOAD_REPORT,
    checks.records_per_city: checks_sql.RECORDS_PER_CITY,
    checks.comfort_distribution: checks_sql.COMFORT_DISTRIBUTION,
    checks.temp_category_distribution: checks_sql.CATEGORY_DISTRIBUTION,
    checks.duplicate_counts: checks_sql.DUPLICATE_COUNTS,
    checks.validate_ranges: checks_sql.BROKEN_RULES,
    checks.validity_counts: checks_sql.VALIDITY_COUNTS,
    checks.enriched_sample: checks_sql.ENRICHED_SAMPLE,
    checks.quality_metrics_per_run: checks_sql.METRICS_PER_RUN,
    checks.rule_failures_by_city: checks_sql.RULE_FAILURES,
    checks.evicted_valid_readings: checks_sql.EVICTED_READINGS,
    checks.layer_reconciliation: checks_sql.RECONCILIATION,
    checks.hourly_completeness: checks_sql.HOURLY_COMPLETENESS,
    checks.city_freshness: checks_sql.CITY_FRESHNESS,
    checks.city_name_history: checks_sql.NAME_HISTORY,
    checks.stuck_observation_runs: checks_sql.STUCK_OBSERVATIONS,
    checks.neighbour_temperature_check: checks_sql.NEIGHBOUR_TEMPERATURES,
    serving.current_conditions: serving_sql.CURRENT_CONDITIONS,
    serving.hottest_cities: serving_sql.HOTTEST_CITIES,
    serving.hourly_temperature_trend: serving_sql.TEMPERATURE_TREND,
    serving.current_temperature: serving_sql.CURRENT_TEMPERATURE,
    serving.comfort_city_counts: serving_sql.COMFORT_CITY_COUNTS,
    serving.live_conditions: serving_sql.LIVE_CONDITIONS,
    serving.rainfall_by_city: serving_sql.RAINFALL_BY_CITY,
    serving.widget_live_counts: serving_sql.LIVE_TABLE_WIDGET,
    serving.widget_rainfall: serving_sql.RAINFALL_WIDGET,
    serving.widget_comfort_pie: serving_sql.COMFORT_PIE_WIDGET,
    serving.widget_hourly_trend: serving_sql.TREND_WIDGET,
    analytics.flagged_anomalies: analytics_sql.FLAGGED_READINGS,
    analytics.anomalies_trailing_day: analytics_sql.TRAILING_DAY_SCORES,
    analytics.anomaly_episodes: analytics_sql.EPISODES,
    analytics.anomaly_systems: analytics_sql.SYSTEMS,
    analytics.hourly_modes_and_rain: analytics_sql.HOURLY_MODES_AND_RAIN,
    analytics.daily_city_summary: analytics_sql.DAILY_SUMMARY,
    analytics.daily_hottest_cities: analytics_sql.DAILY_HOTTEST,
    analytics.diurnal_profile: analytics_sql.DIURNAL_PROFILE,
    analytics.wind_rose: analytics_sql.WIND_ROSE,
    analytics.temperature_heatmap: analytics_sql.TEMPERATURE_HEATMAP,
    analytics.rolling_rainfall: analytics_sql.ROLLING_RAINFALL,
    analytics.minute_gap_fill: analytics_sql.FILLED_MINUTES,
    learning.clipped_temperature_baseline: learning_sql.CLIPPED_BASELINE,
}
QUERIES_WITHOUT_SQL = [
    checks.approx_landing_delay,
    checks.approx_distinct_observations,
    analytics.approx_temperature_percentiles,
    learning.forecast_temperature,
    learning.forecast_backtest,
    learning.rain_next_hour,
    learning.weather_type_clusters,
    learning.multivariate_anomalies,
]


def name_of(query) -> str:
    return query.__name__


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=name_of)
def test_query_matches_reference_sql(spark, query, small_dir, awkward_dir, empty_dir):
    assert_matches_sql(
        spark, query, SQL_BY_QUERY[query], small_dir, awkward_dir, empty_dir
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=name_of)
def test_approximate_and_model_queries_return_no_rows_for_empty_input(
    spark, empty_dir, query
):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (checks.records_per_city, "city_name"),
        (checks.comfort_distribution, "comfort_level"),
        (checks.temp_category_distribution, "temp_category"),
        (serving.current_conditions, "city_name"),
        (serving.hottest_cities, "temperature_celsius"),
        (serving.current_temperature, "temperature_celsius"),
        (serving.live_conditions, "temp_c"),
    ],
)
def test_sort_order_matches_reference_sql(spark, awkward_dir, query, column):
    assert (
        values(query(spark, awkward_dir), column)
        == run_sql(SQL_BY_QUERY[query], awkward_dir)[column].to_pylist()
    )


def test_trend_is_sorted_by_hour_and_rainfall_by_total_descending(spark, awkward_dir):
    hours = values(serving.hourly_temperature_trend(spark, awkward_dir), "hour_window")
    totals = values(serving.rainfall_by_city(spark, awkward_dir), "total_rainfall_mm")
    assert hours == sorted(hours)
    assert totals == sorted(totals, reverse=True)
