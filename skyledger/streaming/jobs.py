"""Structured Streaming jobs.

These jobs accept arbitrarily late readings, so they use no watermark. They also avoid the state
store, which would grow unbounded without one. State lives in the stored tables instead: each
micro-batch is applied by an idempotent batch job, so replaying a batch after a restart still gives
exactly-once results.

Each function starts a query and returns it. With an ``interval`` such as ``"1 minute"`` the query
runs until it is stopped; without one it processes the available data and terminates. In both cases
the next run resumes from the checkpoint stored in the lake.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators import bronze
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.plans import layers, updates
from skyledger.session import cached
from skyledger.sources.catalog import CatalogSchema
from skyledger.sources.lake import Lake
from skyledger.sources.landing import (
    JsonLinesLandingZone,
    LandingZone,
    JsonFileLandingZone,
)


def start_payload_landing(
    requests_df: DataFrame,
    cities_df: DataFrame,
    landing: JsonLinesLandingZone,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Write exactly one reading per valid request to the landing zone and quarantine invalid requests."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        layers.land_payloads(lake, batch_df, cities_df, landing)

    return _start_query("land_payloads", requests_df, process_batch, lake, interval)


def start_bronze_load(
    landing: LandingZone,
    lake: Lake,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append newly landed files to bronze and quarantine those that cannot be parsed."""

    def process_batch(landed_df: DataFrame) -> None:
        with cached(bronze.parse_files(landed_df)) as parsed_df:
            updates.append_files(lake, parsed_df)

    return _start_landing_query(
        "load_bronze", landing, process_batch, lake, interval, max_files_per_batch
    )


def start_table_updates(
    bronze_df: DataFrame,
    lake: Lake,
    gold: Collection[str] = layers.GOLD_TABLES,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update silver, the dead-letter table and the given gold tables from a bronze stream.

    ``gold`` may also include ``alerts``, the table of readings that mark the start of an anomaly.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates.add_readings(lake, batch_df, gold)

    return _start_query("maintain_tables", bronze_df, process_batch, lake, interval)


def start_silver_updates_with_metrics(
    history_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update silver and the dead-letter table from a stream of typed readings with ``landed_at``.

    Each batch adds a row to ``lake.batch_metrics`` with the cumulative duplicate, valid and invalid counts.
    """
    return _start_query(
        "maintain_counted_silver",
        history_df,
        partial(updates.add_counted_readings, lake),
        lake,
        interval,
    )


def start_outage_tracking(
    bronze_df: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the table of reporting gaps; late-arriving rows shorten, split or close gaps."""
    return _start_query(
        "track_outages",
        bronze_df,
        lambda batch_df, _: updates.track_outages(lake, batch_df),
        lake,
        interval,
    )


def start_landing_to_gold(
    landing: LandingZone,
    lake: Lake,
    catalog: CatalogSchema,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
    with_alerts: bool = False,
) -> StreamingQuery:
    """Process newly landed files through bronze and silver into the gold tables registered in the catalog."""
    gold = (*layers.GOLD_TABLES, "alerts") if with_alerts else layers.GOLD_TABLES

    def process_batch(landed_df: DataFrame) -> None:
        with cached(bronze.parse_files(landed_df)) as parsed_df:
            updates.append_files(lake, parsed_df)
            changed = updates.propagate_bronze_changes(
                lake, bronze.select_valid_rows(parsed_df), gold
            )
        layers.link_gold(lake, catalog, changed)

    layers.link_gold(lake, catalog)
    return _start_landing_query(
        "landing_to_gold", landing, process_batch, lake, interval, max_files_per_batch
    )


def start_file_merge(
    landing: LandingZone,
    lake: Lake,
    gold: Collection[str] = layers.GOLD_TABLES,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert landed files by path, so that rewritten files correct the stored layers."""
    process_batch = partial(updates.merge_files, lake, gold=gold)
    return _start_landing_query(
        "merge_files", landing, process_batch, lake, interval, max_files_per_batch
    )


def _start_landing_query(
    name: str,
    landing: LandingZone,
    process_batch: Callable[[DataFrame], object],
    lake: Lake,
    interval: str | None,
    max_files_per_batch: int | None,
) -> StreamingQuery:
    """Start a query over landed documents, deduplicating each batch to the latest version per path.

    Individual JSON files are discovered by a distributed listing and packed into the lake's inbox,
    which is the streaming source. This way no file is missed, and the checkpoint tracks packed files
    rather than one file per reading. With an interval, a rate source forces a micro-batch on every
    trigger, and the landing directory is polled again at the end of each batch.
    """
    uses_inbox = isinstance(landing, JsonFileLandingZone)
    should_poll = uses_inbox and interval is not None
    if uses_inbox:
        lake.inbox.take_from(landing)
    documents_df = (lake.inbox if uses_inbox else landing).stream(max_files_per_batch)
    if uses_inbox:
        heartbeat_df = lake.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        documents_df = documents_df.unionByName(
            heartbeat_df.select(), allowMissingColumns=True
        )

    def process_latest_files(batch_df: DataFrame, _batch_id: int) -> None:
        landed_df = batch_df.filter(F.isnotnull("source_file"))
        if not landed_df.isEmpty():
            process_batch(
                get_top_row_per_group(landed_df, ["source_file"], ("landed_at",))
            )
        if should_poll:
            lake.inbox.take_from(landing)

    return _start_query(name, documents_df, process_latest_files, lake, interval)


def _start_query(
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    lake: Lake,
    interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=lake.stream_progress_path(name))
