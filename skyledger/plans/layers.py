"""Full-load jobs for each layer: landing, bronze, silver, gold and the catalog."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import (
    anomalies,
    bronze,
    dashboard,
    payloads,
    quality,
    rollups,
    silver,
)
from skyledger.session import cached, side_by_side
from skyledger.sources.catalog import CatalogSchema
from skyledger.sources.lake import Lake, Layout
from skyledger.sources.landing import JsonLinesLandingZone
from skyledger.sources.scratch import ScratchSpace
from skyledger.sources.tables import Dates

GOLD_TABLES = ("hourly", "anomalies", "snapshot")
# The columns each gold table exposes in the catalog, regardless of which job registered it. A managed
# table has its partition column last. The snapshot's ``city_id`` is only used as its upsert key.
REGISTERED_COLUMNS = {
    "hourly": schemas.HOURLY.names,
    "anomalies": [
        *(name for name in schemas.ANOMALIES.names if name != "ingest_date"),
        "ingest_date",
    ],
    "snapshot": [name for name in schemas.SNAPSHOT.names if name != "city_id"],
}

Counts = dict[str, int]

_log = logging.getLogger(__name__)


def land_payloads(
    lake: Lake, requests: DataFrame, cities: DataFrame, landing: JsonLinesLandingZone
) -> Counts:
    """Write a reading to the landing zone for each valid request and quarantine the rest. Idempotent."""
    with cached(payloads.parse_requests(requests, cities)) as parsed_df:
        request_count, rejected_count = parsed_df.agg(
            F.count("*"), F.count("reason")
        ).first()
        side_by_side(
            lake.spark,
            partial(landing.add, payloads.get_accepted_readings(parsed_df)),
            partial(
                lake.rejected_requests.append_missing,
                payloads.rejected_requests(parsed_df),
                "request_id",
            ),
        )
    return _log_counts(
        "landing",
        requests=request_count,
        accepted=request_count - rejected_count,
        rejected=rejected_count,
    )


def load_bronze(lake: Lake, landed_df: DataFrame, fill_missing: bool = True) -> Counts:
    """Overwrite bronze with the parseable landed files, and the quarantine table with the rest."""
    with cached(bronze.parse_files(landed_df, fill_missing)) as parsed_df:
        file_count, rejected_count = parsed_df.agg(
            F.count("*"), F.count("reason")
        ).first()
        side_by_side(
            lake.spark,
            partial(store_bronze, lake, bronze.select_valid_rows(parsed_df)),
            partial(lake.rejected_paths.replace, bronze.rejected_files(parsed_df)),
        )
    return _log_counts(
        "bronze",
        files_found=file_count,
        rows_loaded=file_count - rejected_count,
        files_rejected=rejected_count,
    )


def store_bronze(lake: Lake, bronze_rows: DataFrame) -> None:
    """Overwrite bronze and the file index used by later merges."""
    lake.bronze_paths.replace(bronze_rows)


def build_silver(
    lake: Lake, bronze_rows: DataFrame | None = None, is_stored: bool = False
) -> Counts:
    """Rebuild the silver and dead-letter tables from ``bronze_rows``, defaulting to the stored bronze table.

    Deduplication shuffles only the readings with duplicate keys, which requires several scans. The input
    is materialized first unless it is already cheap to rescan: either it is read from the large files of a
    lake partitioned by day, or ``is_stored`` marks ``bronze_rows`` as a scan of large files that do not
    change during the job.
    """
    bronze_df = lake.bronze.read() if bronze_rows is None else bronze_rows
    is_cheap_to_reread = (
        lake.layout is Layout.BY_DAY if bronze_rows is None else is_stored
    )
    with ScratchSpace(lake.spark) as scratch:
        if not is_cheap_to_reread:
            bronze_df = scratch.pack(bronze_df)
        validated_df = silver.deduplicate_and_validate(bronze_df, lake.rules, scratch)
        silver_df = silver.filter_valid_rows(validated_df)
        *_, input_count, (deduped_count, valid_count) = side_by_side(
            lake.spark,
            partial(lake.silver.replace, silver_df),
            partial(lake.dead_letters.replace, silver.dead_letters(validated_df)),
            partial(lake.silver_days.replace, silver.count_by_city_day(silver_df)),
            bronze_df.count,
            validated_df.agg(F.count("*"), F.count_if("is_valid")).first,
        )
    return _log_counts(
        "silver",
        duplicates=input_count - deduped_count,
        valid=valid_count,
        invalid=deduped_count - valid_count,
    )


def build_gold(
    lake: Lake,
    silver_df: DataFrame | None = None,
    tables: Collection[str] = GOLD_TABLES,
) -> Counts:
    """Rebuild the given gold tables from ``silver_df``, defaulting to the stored silver table."""
    source = lake.silver.read() if silver_df is None else silver_df
    builders = {
        "hourly": _build_hourly,
        "anomalies": _build_anomalies,
        "snapshot": _build_snapshot,
    }
    table_counts = side_by_side(
        lake.spark, *(partial(builders[name], lake, source) for name in tables)
    )
    return _log_counts(
        "gold",
        **{name: value for counts in table_counts for name, value in counts.items()},
    )


def _build_hourly(lake: Lake, source: DataFrame) -> Counts:
    lake.hourly.replace(rollups.aggregate_hourly_weather(source))
    return {"hourly_rows": lake.hourly.read().count()}


def _build_anomalies(lake: Lake, source: DataFrame) -> Counts:
    lake.anomalies.replace(
        anomalies.score(source, lake.rules, lake.anomalies.city_bucket), by_city=True
    )
    if lake.alerts.exists():
        lake.alerts.replace(anomalies.alerts(lake.anomalies.read()))
    scored_count, flagged_count = (
        lake.anomalies.read().agg(F.count("*"), F.count_if("is_anomaly")).first()
    )
    return {"scored_rows": scored_count, "flagged_rows": flagged_count}


def _build_snapshot(lake: Lake, source: DataFrame) -> Counts:
    lake.snapshot.replace(rollups.get_latest_per_city(source))
    return {"cities": lake.snapshot.read().count()}


def read_published_table(lake: Lake, table_name: str) -> DataFrame:
    """Read a gold table with its public schema. The snapshot's ``city_id`` is only an upsert key, so it is dropped."""
    if table_name == "snapshot":
        return lake.snapshot.read().drop("city_id")
    return {"hourly": lake.hourly, "anomalies": lake.anomalies}[table_name].read()


def register_gold(
    lake: Lake, catalog: CatalogSchema, tables: Collection[str] = GOLD_TABLES
) -> None:
    """Copy the given gold tables into managed catalog tables.

    The anomalies table is partitioned by ``ingest_date``. The hourly table has no suitable partition
    column, so it is sorted by time instead, which lets time-range queries skip row groups.
    """

    def copy_table(name: str) -> None:
        df = read_published_table(lake, name).select(REGISTERED_COLUMNS[name])
        if name == "anomalies":
            catalog.replace(name, df.hint("rebalance", "ingest_date"), ["ingest_date"])
        else:
            catalog.replace(name, df.orderBy("hour_window") if name == "hourly" else df)

    catalog.create_if_absent()
    side_by_side(lake.spark, *(partial(copy_table, name) for name in tables))


def link_gold(lake: Lake, catalog: CatalogSchema, changed: Dates | None = None) -> None:
    """Register the gold tables after an update, without copying their history.

    The hourly and anomalies tables are registered as views over the stored tables. If they are already
    views and all new readings fall on the ``changed`` dates, only those dates are checked.
    """
    register_gold(lake, catalog, ["snapshot"])
    catalog.link("hourly", lake.hourly, REGISTERED_COLUMNS["hourly"], changed)
    catalog.link("anomalies", lake.anomalies, REGISTERED_COLUMNS["anomalies"], changed)


def serve_dashboard(catalog: CatalogSchema) -> dict[str, DataFrame]:
    """Build the dashboard datasets and widgets from catalog tables and create ``dashboard_<name>`` temp views."""
    snapshot_df = catalog.table("snapshot")
    hourly_df = catalog.table("hourly")
    views = dashboard.build_datasets(snapshot_df, hourly_df) | dashboard.build_widgets(
        snapshot_df, hourly_df
    )
    for name, df in views.items():
        df.createOrReplaceTempView(f"dashboard_{name}")
    return views


def read_stored_layers(lake: Lake) -> dict[str, DataFrame]:
    """Read the bronze, silver, dead-letter and gold tables, keyed by name."""
    return {
        name: getattr(lake, name).read()
        for name in ("bronze", "silver", "dead_letters", *GOLD_TABLES)
    }


def verify_load(lake: Lake, catalog: CatalogSchema) -> DataFrame:
    """Run post-load checks on the stored tables and the registered snapshot; see `quality.build_load_report`."""
    return quality.build_load_report(
        read_stored_layers(lake),
        dashboard.rank_cities_by_temperature(catalog.table("snapshot")),
    )


def audit(lake: Lake, bronze_rows: DataFrame | None = None) -> DataFrame:
    """Reconcile the stored layers per city and day against ``bronze_rows``, defaulting to the stored bronze table."""
    bronze_df = lake.bronze.read() if bronze_rows is None else bronze_rows
    layer_dfs = (
        table.read()
        for table in (lake.silver, lake.dead_letters, lake.anomalies, lake.hourly)
    )
    return quality.reconcile(bronze_df, *layer_dfs)


def _log_counts(layer: str, **counts: int) -> Counts:
    _log.info(
        "%s: %s", layer, ", ".join(f"{name}={value}" for name, value in counts.items())
    )
    return counts
