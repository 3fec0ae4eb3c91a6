"""Tests that jobs produce correct results when all executor state is lost between steps."""

from __future__ import annotations

from skyledger.operators.components import connected_components
from skyledger.plans import layers
from skyledger.sources.scratch import ScratchSpace
from tests.building import time_at, make_bronze_df, make_reading
from tests.comparing import assert_equals_rebuild
from tests.stopping import simulate_executor_loss_before


def test_iterative_job_recovers_from_checkpoints(spark, monkeypatch):
    simulate_executor_loss_before(spark, monkeypatch, ScratchSpace, "store")
    edges_df = spark.range(38).selectExpr("id AS a", "id + 2 AS b")
    component_sizes_df = (
        connected_components(spark.range(40).toDF("node"), edges_df)
        .groupBy("component")
        .count()
    )
    assert [row["count"] for row in component_sizes_df.collect()] == [20, 20]


def test_silver_is_fully_written_after_cache_loss(spark, lake, monkeypatch):
    simulate_executor_loss_before(spark, monkeypatch, layers, "side_by_side")
    bronze_df = make_bronze_df(
        spark,
        [
            make_reading(time_at(seconds=20 * i), pressure_hpa=860 + i)
            for i in range(30)
        ],
    )
    layers.build_silver(lake, bronze_df)
    assert_equals_rebuild(lake, bronze_df, "silver", "dead_letters", "silver_days")
