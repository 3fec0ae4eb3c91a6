"""Table paths and partition layouts under a data lake's root directory."""

from __future__ import annotations

import json
from dataclasses import asdict
from enum import Enum
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.rules import DEFAULT_RULES, Rules
from skyledger.sources import filesystem
from skyledger.sources.folders import NUM_CITY_SLOTS, FileListingCache
from skyledger.sources.landing import ArchiveLandingZone
from skyledger.sources.path_index import PathIndex
from skyledger.sources.tables import Table


class Layout(Enum):
    """Partitioning strategy for the four large tables."""

    # Partition bronze and silver by date and city name, and gold by month and city name. Single-city queries
    # and late-data rewrites touch only that city's files, but a city-day partition holds only 1,440 rows.
    BY_CITY = "by-city"
    # Partition all four by date, then by city bucket. Files stay large and the partition count stays low
    # regardless of the number of cities. A late reading rewrites one bucket for each affected date.
    BY_DAY = "by-day"


class LakeError(ValueError):
    """Raised when a lake is missing or its settings are invalid or incompatible."""


class _Settings(NamedTuple):
    layout: Layout = Layout.BY_CITY
    file_format: str = "parquet"
    rules: Rules = DEFAULT_RULES
    buckets: int = 8

    @classmethod
    def from_text(cls, text: str) -> _Settings:
        config = json.loads(text)
        if "buckets" not in config:
            raise LakeError(
                "This lake has the folders of an earlier version. Backfill a new one from its bronze."
            )
        return cls(
            Layout(config["layout"]),
            config["format"],
            Rules.from_json(config["rules"]),
            config["buckets"],
        )

    def to_text(self) -> str:
        config = {
            "layout": self.layout.value,
            "format": self.file_format,
            "buckets": self.buckets,
        }
        return json.dumps(config | {"rules": asdict(self.rules)}, indent=2)


class Lake:
    """All tables stored under one root directory. Each table supports only one writer at a time.

    A new lake defaults to the by-city layout, Parquet and the default rules. For the by-day layout,
    ``buckets`` is the number of city buckets, which defaults to 8 and must divide 64. Settings are
    persisted at the root and can be omitted when reopening the lake. Only the rules can be changed
    later, which requires rebuilding silver and gold.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout | None = None,
        file_format: str | None = None,
        *,
        rules: Rules | None = None,
        buckets: int | None = None,
        must_exist: bool = False,
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root).rstrip("/")
        overrides = {
            "layout": layout,
            "file_format": file_format,
            "rules": rules,
            "buckets": buckets,
        }
        self.layout, self.file_format, self.rules, self.buckets = self._settle(
            overrides, must_exist
        )
        self.listings = FileListingCache()

        table = self._table
        by_city = self.layout is Layout.BY_CITY
        reading_partition_cols = ("ingest_date", "city" if by_city else "bucket")
        hourly_partition_cols = ("month", "city") if by_city else ("date", "bucket")
        anomaly_partition_cols = (
            ("month", "city") if by_city else reading_partition_cols
        )

        self.rejected_requests = table(
            "quarantine/requests",
            schemas.REJECTED_REQUESTS,
            "date",
            dated_by="fetched_at",
        )
        self.rejected_files = table(
            "quarantine/files", schemas.REJECTED_FILES, "date", dated_by="landed_at"
        )
        self.bronze = table("bronze/readings", schemas.BRONZE, *reading_partition_cols)
        self.bronze_paths = PathIndex(
            self.bronze, table("bronze/path_dates", schemas.PATH_DATES)
        )
        self.rejected_paths = PathIndex(
            self.rejected_files, table("quarantine/path_dates", schemas.PATH_DATES)
        )

        self.silver = table("silver/readings", schemas.SILVER, *reading_partition_cols)
        self.dead_letters = table(
            "silver/dead_letters", schemas.DEAD_LETTERS, "ingest_date"
        )
        # Row counts per city and day, used by incremental updates to select which silver dates to read.
        self.silver_days = table("silver/days", schemas.SILVER_DAYS, "month")

        self.hourly = table(
            "gold/hourly",
            schemas.HOURLY,
            *hourly_partition_cols,
            dated_by="hour_window",
        )
        self.anomalies = table(
            "gold/anomalies", schemas.ANOMALIES, *anomaly_partition_cols
        )
        self.snapshot = table("gold/snapshot", schemas.SNAPSHOT)
        self.snapshot_history = table(
            "gold/snapshot_history",
            schemas.SNAPSHOT_HISTORY,
            "month",
            dated_by="valid_from",
        )
        self.alerts = table(
            "gold/alerts", schemas.ALERTS, "date", dated_by="event_timestamp"
        )
        self.forecast = table("gold/forecast", schemas.FORECAST)

        self.run_metrics = table("monitoring/run_metrics", schemas.RUN_METRICS)
        self.batch_metrics = table("monitoring/batch_metrics", schemas.BATCH_METRICS)
        # One row per date, so batch metrics can be aggregated without scanning the full history.
        self.day_totals = table("monitoring/day_totals", schemas.DAY_TOTALS)
        self.gaps = table(
            "monitoring/gaps", schemas.GAPS, "month", dated_by="resumed_at"
        )
        self.reported_minutes = table(
            "monitoring/reported_minutes", schemas.REPORTED_MINUTES, "ingest_date"
        )

        # State needed to resume an interrupted job.
        self.pending_days = table("progress/pending_days", schemas.CITY_MINUTES)
        self.finished_stages = table(
            "progress/finished_stages", schemas.FINISHED_STAGES
        )
        # Individual files discovered by streaming jobs, packed into the archives those jobs read.
        self.inbox = ArchiveLandingZone(spark, f"{self.root}/progress/inbox")

    def save_model(self, name: str, params_df: DataFrame) -> DataFrame:
        """Overwrite a model's parameter table and return the saved copy."""
        table = self._table(f"models/{name}", params_df.schema)
        table.replace(params_df)
        return table.read()

    def load_model(self, name: str) -> DataFrame:
        """Load the most recently saved parameters for the named model."""
        return self.spark.read.load(f"{self.root}/models/{name}", self.file_format)

    def stream_progress_path(self, name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/progress/streams/{name}"

    def _table(
        self,
        subdir: str,
        schema: StructType,
        *partition_by: str,
        dated_by: str | None = None,
    ) -> Table:
        path = f"{self.root}/{subdir}"
        has_large_partitions = partition_by == ("ingest_date", "bucket")
        storage_args = partition_by, dated_by, self.file_format, self.buckets
        return Table(
            self.spark,
            path,
            schema,
            *storage_args,
            spares_shuffles=has_large_partitions,
            listings=self.listings,
        )

    def _settle(self, overrides: dict[str, Any], must_exist: bool) -> _Settings:
        """Merge overrides into the stored or default settings, validate them and persist any changes."""
        path = f"{self.root}/_lake.json"
        stored = None
        if filesystem.exists(self.spark, path):
            stored = _Settings.from_text(filesystem.read_text(self.spark, path))
        elif must_exist:
            raise LakeError(f"There is no lake at {self.root}.")

        settings = (stored or _Settings())._replace(
            **{key: value for key, value in overrides.items() if value}
        )
        if settings.buckets < 1 or NUM_CITY_SLOTS % settings.buckets:
            raise LakeError(f"The number of buckets must divide {NUM_CITY_SLOTS}.")
        if stored and settings._replace(rules=stored.rules) != stored:
            layout_description = f"{stored.layout.value} in {stored.file_format}, with {stored.buckets} buckets"
            raise LakeError(
                f"The lake at {self.root} is laid out {layout_description}."
            )
        if settings != stored:
            filesystem.write_text(self.spark, path, settings.to_text())
        return settings
