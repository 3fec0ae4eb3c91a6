"""Index for looking up rows by source file without a full table scan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import semi_join, anti_join
from skyledger.sources.tables import Scope, Table, collect_distinct_dates


@dataclass(frozen=True)
class PathIndex:
    """Maps the landing zone date in each ``source_file`` path to the dates of ``table`` that contain its rows.

    ``entries`` has one row per pair of dates. It may contain extra pairs, but never omits one.
    """

    table: Table
    entries: Table

    def scope_of(self, files_df: DataFrame) -> Scope:
        """Return the scope of rows matching the paths in ``files_df``. Without an index, it spans all dates."""
        paths_df = files_df.select("source_file")
        if not self.entries.exists():
            return Scope(paths_df)
        matched_entries_df = semi_join(
            self.entries.read(), paths_df.select(_extract_path_date()).distinct()
        )
        return Scope(
            paths_df, collect_distinct_dates(matched_entries_df, F.col("ingest_date"))
        )

    def announce(self, df: DataFrame) -> None:
        """Index rows before they are written to the table. Does nothing if the table exists without an index."""
        new_entries_df = anti_join(self._pairs(df), self.entries.read())
        if not self.table.exists() or (
            self.entries.exists() and not new_entries_df.isEmpty()
        ):
            self.entries.append(new_entries_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and rebuild the index."""
        self.table.replace(df)
        self.entries.replace(self._pairs(self.table.read()))

    def _pairs(self, df: DataFrame) -> DataFrame:
        return (
            self.table.with_folder_columns(df)
            .select(_extract_path_date(), "ingest_date")
            .distinct()
        )


def _extract_path_date() -> Column:
    """Extract the date from ``source_file``, or an empty string if the path has none."""
    return F.regexp_extract("source_file", r"date=(\d{4}-\d\d-\d\d)", 1).alias(
        "path_date"
    )
