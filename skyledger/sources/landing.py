"""Landing zones, where readings arrive as JSON before ingestion.

Every landing zone type returns one row per document, with the columns ``source_file``,
``landed_at`` and ``body``.
"""

from __future__ import annotations

import datetime
import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skyledger import schemas
from skyledger.functions.times import utc_date
from skyledger.sources import filesystem, folder_scan
from skyledger.sources.folders import CITY_PARTITION_EXPR, list_partition_paths
from skyledger.sources.path_index import PathIndex
from skyledger.sources.scratch import ScratchSpace
from skyledger.sources.tables import (
    Dates,
    Scope,
    Table,
    collect_distinct_dates,
    create_empty_df,
)

_FILE_VERSION_COLUMNS = ["source_file", "landed_at"]
_INGESTION_ID_SCHEMA = schemas.select_fields(schemas.LANDED_READING, "ingestion_id")


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def _filter_landed_since(df: DataFrame, since: datetime.datetime | None) -> DataFrame:
    return df if since is None else df.filter(F.col("landed_at") >= since)


@dataclass(frozen=True)
class LandingZone(ABC):
    """Base class for a landing zone stored under ``root``."""

    spark: SparkSession
    root: str

    @abstractmethod
    def read(self, since: datetime.datetime | None = None) -> DataFrame:
        """Read all documents, or only those that landed at or after ``since``."""

    def listing(self) -> DataFrame:
        """Return ``source_file`` and ``landed_at`` for every document."""
        return self.read().drop("body")


class JsonFileLandingZone(LandingZone):
    """Landing zone with one document per file, as written by a poller. Files can have any name and size.

    Spark's file sources are not used because they skip empty files and names that start with ``.`` or
    ``_``. Streaming jobs read the archive written by `ArchiveLandingZone.take_from` instead.
    """

    def listing(self) -> DataFrame:
        return folder_scan.list_files(self.spark, self.root)

    def read(self, since: datetime.datetime | None = None) -> DataFrame:
        return folder_scan.read_files(
            _filter_landed_since(self.listing(), since), self.root
        )


class JsonLinesLandingZone(LandingZone):
    """Landing zone with one document per line, partitioned as ``date=YYYY-MM-DD/city=NAME``.

    A document's ``source_file`` is its file path followed by ``#`` and a hash of the line. The hidden
    ``_index`` directory stores the IDs of landed readings, partitioned by hour.
    """

    def add(self, readings_df: DataFrame) -> None:
        """Append readings, skipping any whose ``ingestion_id`` has already landed.

        Duplicates are checked against the index only. While the index lags behind the data, a marker
        file lists the affected dates, and any call that finds dates listed there reindexes them first.
        """
        self._catch_up_index()
        hours = collect_distinct_dates(readings_df, _event_hour())
        dates = list({hour and hour.partition("T")[0] for hour in hours})
        index_paths = list_partition_paths(
            self.spark, f"{self.root}/_index/ids", "hour", hours
        )
        if index_paths:
            existing_ids_df = self.spark.read.schema(_INGESTION_ID_SCHEMA).parquet(
                *index_paths
            )
            readings_df = readings_df.join(existing_ids_df, "ingestion_id", "left_anti")
        event_date = F.substring_index("event_timestamp", "T", 1)
        partitioned_df = readings_df.withColumns(
            {"date": event_date, "city": F.expr(CITY_PARTITION_EXPR)}
        ).hint("rebalance", "date", "city")

        filesystem.write_text(self.spark, self._lagging_note, json.dumps(dates))
        partitioned_df.write.partitionBy("date", "city").json(self.root, mode="append")
        self._index(readings_df)

    def readings(self, dates: Dates | None = None) -> DataFrame:
        """Return the readings written by `add`, optionally limited to ``dates``."""
        partition_paths = list_partition_paths(self.spark, self.root, "date", dates)
        if not partition_paths:
            return create_empty_df(self.spark, schemas.LANDED_READING)
        return self.spark.read.json(
            partition_paths, schemas.LANDED_READING, recursiveFileLookup=True
        )

    def read(self, since: datetime.datetime | None = None) -> DataFrame:
        return _filter_landed_since(
            self._as_documents(
                self.spark.read.text(self.root, recursiveFileLookup=True)
            ),
            since,
        )

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of landed documents."""
        return self._as_documents(
            create_file_stream_reader(self.spark, max_files_per_batch).text(self.root)
        )

    @property
    def _lagging_note(self) -> str:
        return f"{self.root}/_index/lagging_dates"

    def _catch_up_index(self) -> None:
        if not filesystem.exists(self.spark, self._lagging_note):
            if filesystem.exists(self.spark, f"{self.root}/date=*"):
                self._index(self.readings())
        elif pending_dates := json.loads(
            filesystem.read_text(self.spark, self._lagging_note) or "[]"
        ):
            self._index(self.readings(pending_dates))

    def _index(self, readings_df: DataFrame) -> None:
        ids_df = readings_df.select("ingestion_id", _event_hour().alias("hour")).hint(
            "rebalance", "hour"
        )
        ids_df.write.partitionBy("hour").parquet(
            f"{self.root}/_index/ids", mode="append"
        )
        filesystem.write_text(self.spark, self._lagging_note, "")

    def _as_documents(self, lines_df: DataFrame) -> DataFrame:
        prefix = filesystem.qualify_path(self.spark, self.root).rstrip("/")
        # The metadata path is a URI, so escape plus signs to stop url_decode from turning them into spaces.
        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return lines_df.select(
            F.concat_ws(
                "#", F.substr(path, F.lit(len(prefix) + 2)), F.md5("value")
            ).alias("source_file"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("body"),
        )


class ArchiveLandingZone(LandingZone):
    """Landed files compacted into Parquet, with one row per file holding its path, landing time and body."""

    def add(self, files_df: DataFrame) -> None:
        """Upsert new or modified files into the archive, retaining files that have expired at the source.

        A modified file's new version is appended before the old one is deleted, so an interruption
        loses no data. Retrying with the same files then removes the old version.
        """
        with ScratchSpace(self.spark) as scratch:
            incoming_df = scratch.store(files_df)
            self._pack(incoming_df, lambda df: df, scratch)

    def take_from(
        self, zone: JsonFileLandingZone, since: datetime.datetime | None = None
    ) -> None:
        """Upsert files from ``zone`` as `add` does, reading only file versions that are not yet archived."""
        with ScratchSpace(self.spark) as scratch:
            listing_df = scratch.store(_filter_landed_since(zone.listing(), since))
            self._pack(
                listing_df, lambda df: folder_scan.read_files(df, zone.root), scratch
            )

    def read(self, since: datetime.datetime | None = None) -> DataFrame:
        archived_df = self.spark.read.schema(schemas.LANDED_FILES).parquet(
            self.root, recursiveFileLookup=True
        )
        return _filter_landed_since(archived_df, since)

    def stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of archived documents.

        Missing files are ignored: a rewrite may delete a Parquet file, but its remaining rows arrive in a new one.
        """
        reader = create_file_stream_reader(self.spark, max_files_per_batch).option(
            "ignoreMissingFiles", True
        )
        return reader.schema(schemas.LANDED_FILES).parquet(self.root)

    def _pack(
        self,
        incoming_df: DataFrame,
        load_bodies: Callable[[DataFrame], DataFrame],
        scratch: ScratchSpace,
    ) -> None:
        table = Table(
            self.spark, self.root, schemas.LANDED_FILES, ("date",), "landed_at"
        )
        index = PathIndex(
            table,
            Table(self.spark, f"{self.root}/_index/path_dates", schemas.PATH_DATES),
        )
        table_existed = table.exists()
        path_scope = index.scope_of(incoming_df)
        archived_df = table.read(path_scope.dates).select(_FILE_VERSION_COLUMNS)
        index.announce(incoming_df)
        table.append(
            load_bodies(
                incoming_df.join(archived_df, _FILE_VERSION_COLUMNS, "left_anti")
            )
        )
        if table_existed:
            stale_df = archived_df.join(incoming_df, "source_file", "left_semi").join(
                incoming_df, _FILE_VERSION_COLUMNS, "left_anti"
            )
            if dates := collect_distinct_dates(stale_df, utc_date("landed_at")):
                table.remove_scope(Scope(scratch.store(stale_df), dates))


def _event_hour() -> Column:
    return F.substring_index("event_timestamp", ":", 1)
