"""Command-line interface, with one subcommand per scheduled or manually triggered job."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.models import forecast, outliers, weather_types
from skyledger.operators import bronze, rollups
from skyledger.operators.landing import (
    build_folder_manifest,
    audit_bronze_load,
    filter_retained_files,
    detect_schema_drift,
)
from skyledger.plans import layers, reports, updates
from skyledger.plans.refresh import refresh
from skyledger.session import get_spark
from skyledger.sources import filesystem
from skyledger.sources.catalog import DEFAULT_SCHEMA, CatalogSchema
from skyledger.sources.folder_scan import UnreachableFolderError
from skyledger.sources.lake import Lake, LakeError, Layout
from skyledger.sources.landing import (
    ArchiveLandingZone,
    JsonLinesLandingZone,
    LandingZone,
    JsonFileLandingZone,
)
from skyledger.sources.scratch import materialize
from skyledger.streaming import jobs

_LANDING_FORMATS = {
    "files": JsonFileLandingZone,
    "lines": JsonLinesLandingZone,
    "archive": ArchiveLandingZone,
}
_LANDING_VIEWS = {
    "drift": lambda zone: detect_schema_drift(zone.read()),
    "folders": lambda zone: build_folder_manifest(zone.read()),
    "retained": lambda zone: filter_retained_files(zone.listing()),
}
_MODELS = {
    "forecast": lambda lake, silver_df: forecast.publish(
        lake, rollups.aggregate_hourly_temperatures(silver_df)
    ),
    "weather_types": weather_types.classify,
    "outliers": outliers.detect,
}
_MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        return arguments.command(spark or get_spark(), arguments) or 0
    except (
        FileNotFoundError,
        UnreachableFolderError,
        LakeError,
        reports.MissingCatalogueError,
    ) as error:
        parser.error(str(error))


def _land(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Flatten provider responses and write them to the landing zone as JSON Lines."""
    requests_df = spark.read.schema(schemas.REQUESTS).parquet(arguments.requests)
    zone = JsonLinesLandingZone(spark, arguments.landing)
    layers.land_payloads(
        _open_lake(spark, arguments), requests_df, _read_cities(spark, arguments), zone
    )


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rebuild every layer from the landing zone."""
    catalog = CatalogSchema(spark, arguments.schema)
    _show(
        refresh(
            _open_landing(spark, arguments),
            _open_lake(spark, arguments),
            catalog,
            arguments.run_id,
        )
    )


def _merge(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Merge new, late-arriving and corrected files into the stored layers, preserving history."""
    landing = _open_landing(spark, arguments)
    lake = _open_lake(spark, arguments)
    updates.merge_files(lake, landing.read(arguments.since))
    layers.link_gold(lake, CatalogSchema(spark, arguments.schema))


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Backfill the stored layers with typed historical readings, and rescore subsequent data."""
    lake = _open_lake(spark, arguments)
    history_df = spark.read.schema(schemas.READING_HISTORY).parquet(arguments.readings)
    updates.merge_readings(lake, bronze.deduplicate_files(bronze.as_bronze(history_df)))
    layers.link_gold(lake, CatalogSchema(spark, arguments.schema))


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Stream newly landed files through every layer, and raise alerts."""
    landing = _open_landing(spark, arguments)
    lake = _open_lake(spark, arguments)
    catalog = CatalogSchema(spark, arguments.schema)
    query = jobs.start_landing_to_gold(
        landing,
        lake,
        catalog,
        arguments.interval,
        arguments.max_files,
        with_alerts=True,
    )
    query.awaitTermination()


def _replay(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Replay dead-letter records that are only missing a city name into silver and gold."""
    lake = _open_lake(spark, arguments, must_exist=True)
    repaired_df = updates.replay_dead_letters(lake, _read_cities(spark, arguments))
    layers.link_gold(lake, CatalogSchema(spark, arguments.schema))
    _show(repaired_df.agg(F.count("*").alias("repaired_rows")))


def _archive_landing(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Archive landed files without deleting the originals."""
    archive = ArchiveLandingZone(spark, arguments.archive)
    landing = _open_landing(spark, arguments)
    if isinstance(landing, JsonFileLandingZone):
        archive.take_from(landing, arguments.since)
    else:
        archive.add(landing.read(arguments.since))


def _compact_tables(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Compact the small files appended by incremental updates, for the given dates (default: all)."""
    lake = _open_lake(spark, arguments, must_exist=True)
    dates = arguments.dates and [date.isoformat() for date in arguments.dates]
    for table_name in ("bronze", "silver", "dead_letters", "hourly", "anomalies"):
        print(
            table_name,
            getattr(lake, table_name).compact(
                dates, arguments.file_megabytes * 1024 * 1024
            ),
        )


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Reconcile the stored layers; show or write the mismatched city-days, and fail if there are any."""
    unbalanced_df = materialize(
        layers.audit(_open_lake(spark, arguments, must_exist=True)).filter(
            "NOT is_balanced"
        )
    )
    _write_or_show(unbalanced_df, arguments)
    count = unbalanced_df.count()
    print(f"{count} city days do not add up." if count else "Every city day adds up.")
    return int(count > 0)


def _report_unloaded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show or write landed files that are missing from bronze or differ in version, expiring files first."""
    landed_df = materialize(_open_landing(spark, arguments).read())
    audit_df = audit_bronze_load(
        landed_df, _open_lake(spark, arguments, must_exist=True).bronze.read()
    )
    _write_or_show(
        audit_df.filter("status != 'current'").orderBy(
            F.desc("lost_on_expiry"), "landed_at"
        ),
        arguments,
    )


def _verify(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show or write post-load checks: row counts per layer and city, validity, and the hottest cities."""
    _write_or_show(
        layers.verify_load(
            _open_lake(spark, arguments, must_exist=True),
            _register_catalog(spark, arguments),
        ),
        arguments,
    )


def _dashboard(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show the dashboard's datasets and widgets, or write each to a subfolder named after it."""
    for name, df in layers.serve_dashboard(_register_catalog(spark, arguments)).items():
        print(name)
        _write_or_show(df, arguments, name)


def _report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Preview a report on the stored tables, or write the full result."""
    cities_df = _read_cities(spark, arguments) if arguments.cities else None
    _write_or_show(
        reports.build_report(
            arguments.name, _open_lake(spark, arguments, must_exist=True), cities_df
        ),
        arguments,
    )


def _inspect(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Show or write a landing zone's schema drift, folder manifest, or files kept by the retention policy."""
    _write_or_show(
        _LANDING_VIEWS[arguments.view](_open_landing(spark, arguments)), arguments
    )


def _train(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Train a model on the silver table, save it to the lake, and show or write its results."""
    lake = _open_lake(spark, arguments, must_exist=True)
    _write_or_show(_MODELS[arguments.model](lake, lake.silver.read()), arguments)


def _open_lake(
    spark: SparkSession, arguments: argparse.Namespace, must_exist: bool = False
) -> Lake:
    layout = arguments.layout and Layout(arguments.layout)
    return Lake(
        spark,
        arguments.lake,
        layout,
        arguments.format,
        buckets=arguments.buckets,
        must_exist=must_exist,
    )


def _register_catalog(
    spark: SparkSession, arguments: argparse.Namespace
) -> CatalogSchema:
    """Return the gold catalog schema, re-registering its tables if needed (e.g. without a metastore)."""
    catalog = CatalogSchema(spark, arguments.schema)
    if not catalog.has_table("snapshot"):
        layers.link_gold(_open_lake(spark, arguments, must_exist=True), catalog)
    return catalog


def _open_landing(spark: SparkSession, arguments: argparse.Namespace) -> LandingZone:
    if not filesystem.exists(spark, arguments.landing):
        raise FileNotFoundError(f"There is no landing zone at {arguments.landing}.")
    return _LANDING_FORMATS[arguments.form](spark, arguments.landing)


def _read_cities(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return spark.read.schema(schemas.CITIES).parquet(arguments.cities)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _write_or_show(
    df: DataFrame, arguments: argparse.Namespace, subfolder: str = ""
) -> None:
    if arguments.out:
        df.write.parquet(f"{arguments.out}/{subfolder}")
    else:
        _show(df)


def utc_time(text: str) -> datetime.datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=datetime.UTC)


_OPTIONS = {
    "name": {"choices": list(reports.REPORTS)},
    "view": {"choices": list(_LANDING_VIEWS)},
    "model": {"choices": list(_MODELS)},
    "--out": {"help": "new folder for the whole result as Parquet"},
    "--with-cities": {
        "dest": "cities",
        "help": "Parquet table of the city catalogue, which some reports need",
    },
    "--landing": {"required": True, "help": "root folder of the landing zone"},
    "--form": {
        "choices": list(_LANDING_FORMATS),
        "default": "files",
        "help": "form of the landing zone",
    },
    "--lake": {"required": True, "help": "root folder of the stored tables"},
    "--layout": {
        "choices": [layout.value for layout in Layout],
        "help": "of a new lake (default: by-city)",
    },
    "--format": {
        "choices": ["parquet", "orc"],
        "help": "of a new lake (default: parquet)",
    },
    "--buckets": {
        "type": int,
        "help": "buckets of cities in a new lake by day (default: 8)",
    },
    "--file-megabytes": {
        "type": int,
        "default": 128,
        "help": "size up to which files are joined",
    },
    "--schema": {
        "default": DEFAULT_SCHEMA,
        "help": "catalog schema of the gold tables",
    },
    "--requests": {"required": True, "help": "Parquet table of provider responses"},
    "--cities": {"required": True, "help": "Parquet table of the city catalogue"},
    "--readings": {"required": True, "help": "Parquet table of typed readings"},
    "--archive": {"required": True, "help": "root folder of the archive"},
    "--run-id": {"help": "give a stopped run's id to resume it"},
    "--since": {
        "type": utc_time,
        "help": "read only the files that landed at or after this time",
    },
    "--dates": {
        "nargs": "+",
        "type": datetime.date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "--interval": {
        "help": "time between batches, such as '1 minute'; without it, stop when caught up"
    },
    "--max-files": {
        "type": int,
        "help": "most files, or packs of loose files, in one batch",
    },
}
_LANDING_OPTIONS = ("--landing", "--form")
_LAKE_OPTIONS = ("--lake", "--layout", "--format", "--buckets")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "land": (_land, ("--requests", "--cities", "--landing", *_LAKE_OPTIONS)),
    "refresh": (_refresh, (*_LANDING_OPTIONS, *_LAKE_OPTIONS, "--schema", "--run-id")),
    "merge": (_merge, (*_LANDING_OPTIONS, *_LAKE_OPTIONS, "--schema", "--since")),
    "backfill": (_backfill, ("--readings", *_LAKE_OPTIONS, "--schema")),
    "stream": (
        _stream,
        (*_LANDING_OPTIONS, *_LAKE_OPTIONS, "--schema", "--interval", "--max-files"),
    ),
    "replay": (_replay, ("--cities", *_LAKE_OPTIONS, "--schema")),
    "compact": (_archive_landing, (*_LANDING_OPTIONS, "--archive", "--since")),
    "tidy": (_compact_tables, (*_LAKE_OPTIONS, "--dates", "--file-megabytes")),
    "audit": (_audit, (*_LAKE_OPTIONS, "--out")),
    "unloaded": (_report_unloaded, (*_LANDING_OPTIONS, *_LAKE_OPTIONS, "--out")),
    "verify": (_verify, (*_LAKE_OPTIONS, "--schema", "--out")),
    "dashboard": (_dashboard, (*_LAKE_OPTIONS, "--schema", "--out")),
    "report": (_report, ("name", *_LAKE_OPTIONS, "--with-cities", "--out")),
    "inspect": (_inspect, ("view", *_LANDING_OPTIONS, "--out")),
    "train": (_train, ("model", *_LAKE_OPTIONS, "--out")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser
