"""Fault injection helpers for simulating write failures and executor loss."""

from __future__ import annotations

from contextlib import AbstractContextManager
from unittest import mock

from skyledger.sources.tables import Table, create_empty_df


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""


def inject_write_failure(
    target: Table, method: str, truncate: bool = False
) -> AbstractContextManager:
    """Make a write to the target table fail, optionally truncating it first to simulate an interrupted overwrite."""
    original = getattr(Table, method)
    replace = Table.replace

    def fail_write(table: Table, *args, **kwargs):
        if table.path != target.path:
            return original(table, *args, **kwargs)
        if truncate:
            replace(table, create_empty_df(table.spark, table.schema))
        raise InjectedFailure

    return mock.patch.object(Table, method, fail_write)


def simulate_executor_loss_before(spark, monkeypatch, target, name):
    """Patch a function to drop all shuffle output and cached blocks before each call, and return its call log."""
    original = getattr(target, name)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    calls = []

    def call_after_executor_loss(*args, **kwargs):
        calls.append(args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, call_after_executor_loss)
    return calls
