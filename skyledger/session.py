"""Helpers for creating and tuning a Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Avoid recompiling the same few hundred plan fragments in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("skyledger")
    builder = builder.config(map={**_NEW_SESSION_SETTINGS, **(extra_conf or {})})
    if master is not None:
        builder = builder.master(master)
    return tune_session(builder.getOrCreate())


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the project's Spark SQL defaults without overriding values set by the user."""
    defaults = {
        # Split a hot city's skewed partition even when an aggregation follows the join.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Partitioned write cost depends on directory count rather than size, so keep small shuffles parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Tasks sort their input for partitioned writes, and readings take ten times their on-disk size
        # in memory. Spark's default of 128 MB would spill.
        "spark.sql.files.maxPartitionBytes": "32m",
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small but expensive DataFrame with an explicit count so AQE does not coalesce it.

    Uses the core count or the configured number of shuffle partitions, whichever is larger.
    """
    return rows.repartition(_get_task_count(rows.sparkSession, per_core=1), *keys)


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan of many small files to a few tasks per core, or to the shuffle partition count if larger.

    Spark assigns only a few files to each task, however small they are. A subsequent shuffle creates one
    block per map task and shuffle partition, and both counts grow with the table.
    """
    return df.coalesce(_get_task_count(df.sparkSession, per_core=4))


def _get_task_count(spark: SparkSession, per_core: int) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(per_core * spark.sparkContext.defaultParallelism, shuffle_partitions)


def side_by_side(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    Waits for all jobs before returning or raising, so no write is left running after a failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
