"""Partitioned tables that support overwrite, append and scoped upsert."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.functions.times import utc_date
from skyledger.operators.joins import (
    KEYS_LIMIT_BYTES,
    estimate_json_bytes,
    semi_join,
    anti_join,
    union_all,
)
from skyledger.session import cached, coalesce_scan
from skyledger.sources import filesystem
from skyledger.sources.folders import (
    CITY_PARTITION_EXPR,
    CITY_SLOT_EXPR,
    NUM_CITY_SLOTS,
    FileListingCache,
    list_partition_paths,
    parse_partition_value,
)
from skyledger.sources.scratch import COMPRESSION, ScratchSpace

# Dates as ``YYYY-MM-DD``; a None entry matches rows with a null timestamp.
Dates = Sequence[str | None]

TARGET_FILE_BYTES = 128 * 1024 * 1024

# A write skips the shuffle only if the average rows per file and files per partition are within these limits.
MIN_FILE_ROWS = 1000
MAX_FILES_PER_PARTITION = 8
# Large partitions are written by more tasks, so allow one extra file per this many rows.
ROWS_PER_ADDITIONAL_FILE = 10_000

_DIGEST_BYTES = 32
_ALL_SLOTS = -1
_PARTITION_COLUMN_TYPES = {
    "date": schemas.DATE,
    "month": schemas.DATE,
    "city": schemas.STRING,
    "bucket": schemas.INT,
}


def collect_distinct_dates(df: DataFrame, date_col: Column) -> Dates:
    """Collect the distinct dates in ``df``. The result grows with the date range, not the data volume."""
    return [
        value for (value,) in df.select(date_col.cast("string")).distinct().collect()
    ]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).filter(F.lit(False))


@dataclass(frozen=True)
class Scope:
    """The subset of a table affected by a change.

    A row is in scope if it matches a row of ``keys`` on every column of ``keys``. ``dates`` (None for
    all dates) and the ``city_slots`` bitmask cover all such rows, so other partitions can be pruned.
    ``is_small`` means the keys are known to be small enough to broadcast, which avoids shuffling
    the table for the join.
    """

    keys: DataFrame
    dates: Dates | None = None
    city_slots: int = _ALL_SLOTS
    is_small: bool = False

    @classmethod
    def of(cls, keys: DataFrame) -> Scope:
        """Build a scope from keys that include ``city_id`` and ``ingest_date``."""
        slot_mask_expr = F.expr(f"coalesce(bit_or(shiftleft(1L, {CITY_SLOT_EXPR})), 0)")
        dates_expr = F.expr("collect_set(coalesce(string(ingest_date), ''))")
        dates, city_slots, size_bytes = keys.agg(
            dates_expr, slot_mask_expr, estimate_json_bytes()
        ).first()
        return cls(
            keys,
            [date or None for date in dates],
            city_slots,
            size_bytes <= KEYS_LIMIT_BYTES,
        )

    @classmethod
    def of_city_days(cls, df: DataFrame, scratch: ScratchSpace) -> Scope:
        """Build a scope from a snapshot of the distinct ``city_id`` and ``ingest_date`` pairs in ``df``."""
        return cls.of(scratch.store(df.select(schemas.CITY_DAYS.names).distinct()))

    def with_keys(self, keys: DataFrame, is_small: bool = False) -> Scope:
        """Return a copy with different keys, whose matching rows must be in the same partitions."""
        return dataclasses.replace(self, keys=keys, is_small=is_small)

    @property
    def join_keys(self) -> DataFrame:
        """The keys for the right side of a join, with a broadcast hint if they are small."""
        return F.broadcast(self.keys) if self.is_small else self.keys


class CompactionStats(NamedTuple):
    """File and row counts of the scanned partitions before and after compaction."""

    files_before: int
    rows_before: int
    files_after: int
    rows_after: int


@dataclass(frozen=True)
class Table:
    """A directory of Parquet or ORC files with a fixed schema.

    Besides schema columns, ``partition_by`` accepts these derived columns, stored only in partition paths:

    * ``date`` or ``month`` (first day of the month): derived from the UTC date of the ``dated_by``
      timestamp column if set, otherwise from ``ingest_date``
    * ``city``: a path-safe form of ``city_name``; the data files keep the original name
    * ``bucket``: the hash of ``city_id``, mapped to one of ``buckets`` values

    With ``spares_shuffles``, a write makes an extra pass over its input to check whether it is already
    clustered by the partition columns. If so, the input is written without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None
    file_format: str = "parquet"
    buckets: int = 1
    spares_shuffles: bool = False
    listings: FileListingCache = dataclasses.field(
        default_factory=FileListingCache, compare=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.path)

    def read(
        self, dates: Dates | None = None, city_slots: int = _ALL_SLOTS
    ) -> DataFrame:
        """Read the table, optionally filtered by date. A table that does not exist reads as empty.

        Rows for cities outside ``city_slots`` may be pruned.
        """
        stored_df = self._scan(dates, city_slots)
        if stored_df is None:
            return create_empty_df(self.spark, self.schema)
        if dates is not None:
            stored_df = stored_df.filter(_is_any_of(F.col("ingest_date"), dates))
        df = stored_df.selectExpr(*self.schema.names)
        return coalesce_scan(df) if "city" in self.partition_by else df

    def read_scope(self, scope: Scope) -> DataFrame:
        """Read the stored rows that are in scope."""
        return self.in_scope(self.read(scope.dates, scope.city_slots), scope)

    def in_scope(self, df: DataFrame, scope: Scope) -> DataFrame:
        """Filter ``df`` to the rows that would be in scope if stored in this table."""
        return semi_join(self.with_folder_columns(df), scope.join_keys).selectExpr(
            *self.schema.names
        )

    def replace(self, df: DataFrame, by_city: bool = False) -> None:
        """Overwrite the entire table with ``df``, even if ``df`` is empty.

        The data is written to a staging directory next to the table and swapped in only after the
        write succeeds, so ``df`` may be derived from this table. If the swap itself fails, any
        unmoved files remain in the staging directory, which is named in the error.

        Set ``by_city`` to skip the shuffle when ``df`` is already partitioned by the table's period and by
        city (`city_bucket` for bucketed tables), so that few tasks write to each table partition.
        """
        self._replace(
            self._writer(df, rebalance=not (by_city and self._has_city_folders))
        )

    @property
    def _has_city_folders(self) -> bool:
        return bool({"city", "bucket"} & set(self.partition_by))

    def _replace(self, writer: DataFrameWriter) -> None:
        with ScratchSpace(self.spark, beside=self.path) as staging:
            writer.save(staging.folder)
            with staging.kept_on_failure(), self.listings.changing(self.path):
                if self.exists():
                    # A partitioned overwrite with no rows leaves no data files.
                    empty_writer = create_empty_df(
                        self.spark, schemas.CITY_DAYS
                    ).write.partitionBy("ingest_date")
                    empty_writer.save(
                        self.path,
                        self.file_format,
                        "overwrite",
                        partitionOverwriteMode="static",
                    )
                filesystem.move_content(self.spark, staging.folder, self.path)

    def clear(self) -> None:
        """Truncate the table."""
        writer = self._writer(create_empty_df(self.spark, self.schema), rebalance=False)
        self._save(writer, mode="overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame, by_city: bool = False) -> None:
        """Append ``df`` without modifying existing files. See `replace` for ``by_city``."""
        self._save(
            self._writer(df, rebalance=not (by_city and self._has_city_folders)),
            mode="append",
        )

    def append_missing(self, df: DataFrame, key: str) -> None:
        """Idempotently append the rows whose ``key`` is not already stored for the dates in ``df``."""
        dates = collect_distinct_dates(
            self.with_folder_columns(df), F.col("ingest_date")
        )
        if dates:
            self.append(df.join(self.read(dates).select(key), key, "left_anti"))

    def replace_scope(self, scope: Scope, df: DataFrame) -> None:
        """Replace the stored rows in scope with ``df``, applying inserts, updates and deletes.

        A partition is rewritten only if an existing row is updated or deleted; insert-only partitions
        are appended to. Both arguments are evaluated multiple times during the write, so they must
        not be derived from this table.
        """
        stored_df = self._scan(scope.dates, scope.city_slots)
        if stored_df is None:
            self.append(df)
        elif self.partition_by:
            self._change_partitions(stored_df, scope, self.with_folder_columns(df))
        else:
            self.replace(self._union(anti_join(stored_df, scope.join_keys), df))

    def remove_scope(self, scope: Scope) -> None:
        """Delete the rows in scope by rewriting the affected partitions."""
        self.replace_scope(scope, create_empty_df(self.spark, self.schema))

    def compact(
        self, dates: Dates | None = None, target_bytes: int = TARGET_FILE_BYTES
    ) -> CompactionStats:
        """Compact the partitions for ``dates`` that have more files than their size requires.

        Their rows are first copied to a backup table next to this one. If the job is interrupted while
        Spark swaps a partition, the next compaction restores it from the backup.
        """
        backup = Table(
            self.spark,
            f"{self.path}.compacting",
            self.schema,
            (),
            self.dated_by,
            self.file_format,
        )
        if not backup.read().isEmpty():
            existing_partitions = self._scan(None).select(*self.partition_by).distinct()
            self.append(
                anti_join(self.with_folder_columns(backup.read()), existing_partitions)
            )

        # Merging files reduces their total size, so a large partition may need a second pass.
        pass_totals = []
        while (stored_df := self._scan(dates)) is not None:
            with cached(self._file_counts(stored_df, target_bytes)) as counts:
                *totals, excess_files = (
                    counts.agg(*map(F.sum, ("files", "rows", "surplus")))
                    .fillna(0)
                    .first()
                )
                # A session limit on records per file may prevent the excess from ever reaching zero.
                is_done = not excess_files or totals in pass_totals
                pass_totals.append(totals)
                if is_done:
                    return CompactionStats(*pass_totals[0], *pass_totals[-1])
                fragmented = counts.filter("surplus > 0").select(
                    "partition_id", "wanted_files"
                )
                backup._replace(
                    backup._file_writer(
                        backup._as_stored(
                            coalesce_scan(self._in_partitions(stored_df, fragmented))
                        )
                    )
                )
                df = self.with_folder_columns(backup.read())
                df = df.join(
                    F.broadcast(fragmented),
                    self._partition_id() == F.col("partition_id"),
                )
                repartitioned_df = df.repartition(
                    "partition_id", F.pmod(self._row_digest(), F.col("wanted_files"))
                )
                self._overwrite_partitions(repartitioned_df, rebalance=False)
            backup.clear()
        return CompactionStats(0, 0, 0, 0)

    def partitions(self, dates: Dates | None = None) -> list[tuple[str | None, ...]]:
        """Return the partition values covering ``dates`` (all if None) without listing other dates' directories."""
        root_paths = self._top_folders(dates)
        from_table_root = root_paths == [self.path]
        partitions = [
            (path, () if from_table_root else (parse_partition_value(path),))
            for path in root_paths
        ]
        for name in self.partition_by[0 if from_table_root else 1 :]:
            partitions = [
                (f"{path}/{subdir}", (*values, parse_partition_value(subdir)))
                for path, values in partitions
                for subdir in filesystem.names(self.spark, f"{path}/{name}=*")
            ]
        return [values for _, values in partitions]

    def with_folder_columns(self, df: DataFrame) -> DataFrame:
        """Add ``ingest_date`` and the derived partition columns to ``df`` if they are missing."""
        existing_columns = df.columns
        if self.dated_by and "ingest_date" not in existing_columns:
            df = df.withColumn("ingest_date", utc_date(self.dated_by))
        missing_exprs = [
            f"{expr} AS {name}"
            for name, expr in self.folder_rules.items()
            if name not in existing_columns
        ]
        return df.selectExpr("*", *missing_exprs) if missing_exprs else df

    @property
    def folder_rules(self) -> dict[str, str]:
        """The SQL expression for each derived partition column."""
        exprs = {
            "date": "ingest_date",
            "month": "trunc(ingest_date, 'month')",
            "city": CITY_PARTITION_EXPR,
            "bucket": f"{CITY_SLOT_EXPR} % {self.buckets}",
        }
        return {
            name: exprs[name]
            for name in self.partition_by
            if name not in self.schema.names
        }

    @property
    def city_bucket(self) -> Column | None:
        """The bucket expression for ``city_id``, or None if the table is not bucketed."""
        return (
            F.expr(self.folder_rules["bucket"])
            if "bucket" in self.folder_rules
            else None
        )

    @property
    def stored_schema(self) -> StructType:
        """The table schema plus the derived partition columns."""
        return schemas.struct(
            self.schema,
            **{name: _PARTITION_COLUMN_TYPES[name] for name in self.folder_rules},
        )

    def _change_partitions(
        self, stored_df: DataFrame, scope: Scope, new_df: DataFrame
    ) -> None:
        old_df = semi_join(stored_df, scope.join_keys)
        with ScratchSpace(self.spark) as scratch:
            changes = scratch.store(self._partition_changes(old_df, new_df))
            change_types, unchanged_count = changes.selectExpr(
                "collect_set(change)", "sum(if(change = 'grows', old_rows, 0))"
            ).first()
            if "grows" in change_types:
                append_partitions = changes.filter("change = 'grows'")
                inserts_df = self._in_partitions(new_df, append_partitions)
                if unchanged_count:
                    old_hashes = self._in_partitions(old_df, append_partitions).select(
                        self._row_digest().alias("known_digest")
                    )
                    old_hashes = (
                        F.broadcast(old_hashes)
                        if unchanged_count * _DIGEST_BYTES <= KEYS_LIMIT_BYTES
                        else old_hashes
                    )
                    inserts_df = inserts_df.join(
                        old_hashes,
                        self._row_digest() == F.col("known_digest"),
                        "left_anti",
                    )
                self.append(inserts_df)
            if set(change_types) <= {"grows"}:
                return

            rewrite_partitions = changes.filter("change != 'grows'")
            retained_df = anti_join(
                self._in_partitions(stored_df, rewrite_partitions), scope.join_keys
            )
            empty_partitions = None
            if "shrinks" in change_types:
                retained_partitions = retained_df.select(
                    self._partition_id().alias("partition_id")
                ).distinct()
                delete_only_partitions = changes.filter("change = 'shrinks'")
                empty_partitions = scratch.store(
                    delete_only_partitions.join(
                        retained_partitions, "partition_id", "left_anti"
                    )
                )
            merged_df = self._by_folder(
                retained_df, self._in_partitions(new_df, rewrite_partitions)
            )
            self._overwrite_partitions(merged_df, rebalance=False)
            if empty_partitions is not None:
                self._empty_partitions(empty_partitions)

    def _partition_changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the partitions where ``new_df`` differs from ``old_df``, with the type of ``change``.

        The type is ``grows`` for inserts only, ``shrinks`` if ``new_df`` has no rows there, and otherwise ``differs``.
        """
        key_columns = [*self.partition_by, self._row_digest().alias("digest")]
        combined_df = old_df.select(*key_columns, F.lit(False).alias("is_new")).union(
            new_df.select(*key_columns, F.lit(True))
        )
        grouped = combined_df.groupBy(*self.partition_by, "digest")
        counts = grouped.agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        change_type = F.expr(
            "CASE WHEN sum(after) = 0 THEN 'shrinks' WHEN any(before > 0 AND before != after) THEN 'differs'"
            " WHEN any(before = 0) THEN 'grows' END AS change"
        )
        changes = counts.groupBy(*self.partition_by).agg(
            change_type, F.sum("before").alias("old_rows")
        )
        return changes.filter(F.isnotnull("change")).withColumn(
            "partition_id", self._partition_id()
        )

    def _file_counts(self, stored_df: DataFrame, target_bytes: int) -> DataFrame:
        partition_id = self._partition_id().alias("partition_id")
        metadata_df = stored_df.select(
            partition_id, "_metadata.file_name", "_metadata.file_size"
        )
        file_stats = coalesce_scan(metadata_df).groupBy(metadata_df.columns).count()
        counts = file_stats.groupBy("partition_id").agg(
            F.count("*").alias("files"),
            F.sum("count").alias("rows"),
            F.ceil(F.sum("file_size") / target_bytes).alias("wanted_files"),
        )
        return counts.withColumn("surplus", F.expr("greatest(files - wanted_files, 0)"))

    def _partition_id(self) -> Column:
        return _digest(self.partition_by)

    def _row_digest(self) -> Column:
        return _digest(self.schema.names)

    def _in_partitions(self, df: DataFrame, partitions: DataFrame) -> DataFrame:
        """Filter ``df`` to the given partitions.

        The join key depends only on partition columns, so Spark can use it for partition pruning.
        The broadcast holds one ID per partition, which is smaller than the table's file listing.
        """
        partition_ids = F.broadcast(partitions.select("partition_id"))
        return df.join(
            partition_ids, self._partition_id() == F.col("partition_id"), "left_semi"
        )

    def _overwrite_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the partitions in ``df``. Old files remain until job commit, so retried tasks can read them."""
        self._save(
            self._writer(df, rebalance),
            mode="overwrite",
            partitionOverwriteMode="dynamic",
        )

    def _empty_partitions(self, partitions: DataFrame) -> None:
        """Truncate the given partitions.

        Dynamic overwrite skips partitions with no output, so each gets a marker file that readers ignore.
        """
        markers_df = partitions.select(*self.partition_by, F.lit("").alias("value"))
        writer = markers_df.write.partitionBy(*self.partition_by).option(
            "mapreduce.output.basename", "_emptied"
        )
        self._save(
            writer, format="text", mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def _save(self, writer: DataFrameWriter, **options: str) -> None:
        with self.listings.changing(self.path):
            writer.save(self.path, **options)

    def _union(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return left_df.selectExpr(*self.schema.names).union(
            right_df.selectExpr(*self.schema.names)
        )

    def _top_folders(self, dates: Dates | None) -> list[str]:
        top_column = self.partition_by[0] if self.partition_by else ""
        if top_column == "month" and dates is not None:
            dates = [date and f"{date[:-2]}01" for date in dates]
        return list_partition_paths(
            self.spark,
            self.path,
            top_column,
            dates if top_column in ("ingest_date", "date", "month") else None,
        )

    def _scan(
        self, dates: Dates | None, city_slots: int = _ALL_SLOTS
    ) -> DataFrame | None:
        """Read all rows in the partitions covering the dates and city slots, or return None if there are no files."""
        if not (paths := self._top_folders(dates)):
            return None
        load_df = partial(
            self.spark.read.load,
            paths,
            self.file_format,
            self.stored_schema,
            basePath=self.path,
        )
        stored_df = (
            self.listings.scan(self.path, load_df)
            if paths == [self.path]
            else load_df()
        )
        if "bucket" in self.partition_by and city_slots != _ALL_SLOTS:
            buckets = {
                slot % self.buckets
                for slot in range(NUM_CITY_SLOTS)
                if city_slots >> slot & 1
            }
            stored_df = stored_df.filter(F.col("bucket").isin(buckets))
        return self.with_folder_columns(stored_df)

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        """Build a writer for ``df``, sorting by city and event time if the table has those columns.

        A city's consecutive readings are similar, so this order compresses better in files and later shuffles.
        """
        output_df = self._by_folder(df) if rebalance else self._as_stored(df)
        if {"city_id", "event_timestamp"} <= set(self.schema.names):
            output_df = output_df.sortWithinPartitions(
                *self.partition_by, "city_id", "event_timestamp"
            )
        return self._file_writer(output_df)

    def _file_writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).option("compression", COMPRESSION)
        return writer.partitionBy(*self.partition_by)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self.with_folder_columns(df).selectExpr(*self.stored_schema.names)

    def _by_folder(self, *dfs: DataFrame) -> DataFrame:
        """Union the DataFrames, rebalancing those not known to be clustered by the partition columns.

        Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
        """
        clustered_dfs, unclustered_dfs = [], []
        for df in map(self._as_stored, dfs):
            (
                clustered_dfs
                if self.spares_shuffles and self._is_grouped(df)
                else unclustered_dfs
            ).append(df)
        if unclustered_dfs:
            clustered_dfs.append(
                union_all(unclustered_dfs).hint("rebalance", *self.partition_by)
            )
        return union_all(clustered_dfs)

    def _is_grouped(self, df: DataFrame) -> bool:
        task_partitions = df.select(
            F.spark_partition_id().alias("task"), self._partition_id().alias("folder")
        )
        rows_per_file = task_partitions.groupBy("task", "folder").count()
        num_files, num_partitions, num_rows = rows_per_file.agg(
            F.count("*"), F.approx_count_distinct("folder"), F.sum("count")
        ).first()
        if not num_files:
            return False
        return num_files <= min(
            num_rows / MIN_FILE_ROWS,
            num_partitions * MAX_FILES_PER_PARTITION
            + num_rows / ROWS_PER_ADDITIONAL_FILE,
        )


def _digest(columns: Sequence[str]) -> Column:
    """Hash the columns, adding a null indicator for each because ``xxhash64`` skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def _is_any_of(date_col: Column, dates: Dates) -> Column:
    is_match = date_col.cast("string").isin(
        [date for date in dates if date is not None]
    )
    return is_match | date_col.isNull() if None in dates else is_match
