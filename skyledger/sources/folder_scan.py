"""Distributed listing and reading of directories that contain many small files.

Spark's file sources collect the full file listing on the driver before reading, and they skip
empty files and names that start with a dot or an underscore. A landing directory has one file per
reading and none may be missed, so this module builds the listing as a DataFrame on the executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.session import repartition_for_parallelism
from skyledger.sources import filesystem

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_COLUMNS = "source_file string, is_folder boolean, modified_micros bigint"
_ENTRY_SCHEMA = pa.schema(
    {"source_file": pa.string(), "is_folder": pa.bool_(), "modified_micros": pa.int64()}
)
# One listing stage per directory level: root, date and city.
_LISTING_STAGES = 3
_FILES_PER_BATCH = 512
# Reads of small remote files are latency-bound, so run them concurrently.
_MAX_CONCURRENT_REQUESTS = 16


class UnreachableFolderError(OSError):
    """Raised when Arrow has no working client for a directory's file system."""


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List files recursively, returning ``source_file`` (relative to ``root``) and ``landed_at``."""
    entries_df = spark.sql(
        "SELECT '' AS source_file, true AS is_folder, 0L AS modified_micros"
    )
    for stage in range(1, _LISTING_STAGES + 1):
        expand = partial(
            _expand_folders, resolve_arrow_uri(spark, root), stage == _LISTING_STAGES
        )
        entries_df = (
            repartition_for_parallelism(entries_df, "source_file")
            if stage > 1
            else entries_df
        ).mapInArrow(expand, _ENTRY_COLUMNS)
    files_df = entries_df.filter(~F.col("is_folder"))
    return files_df.select(
        "source_file", F.timestamp_micros("modified_micros").alias("landed_at")
    )


def read_files(files_df: DataFrame, root: str) -> DataFrame:
    """Add a ``body`` column with each file's text, or null if the file is missing or not valid UTF-8."""
    output_schema = "source_file string, landed_at timestamp, body string"
    return repartition_for_parallelism(files_df, "source_file").mapInArrow(
        partial(_add_bodies, resolve_arrow_uri(files_df.sparkSession, root)),
        output_schema,
    )


def resolve_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert a Hadoop path to an Arrow URI and check that Arrow can open its file system."""
    uri = quote(filesystem.qualify_path(spark, root), safe=":/@").replace(
        "s3a://", "s3://", 1
    )
    try:
        _open_filesystem(uri)
    except (OSError, pa.ArrowException) as error:
        raise UnreachableFolderError(f"Arrow cannot reach {root}: {error}") from error
    return uri


def _open_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    storage, base_path = fs.FileSystem.from_uri(uri)
    return storage, base_path.rstrip("/") + "/"


def _expand_folders(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory entry with its contents, passing file entries through unchanged."""
    storage, base_path = _open_filesystem(uri)
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            if not entry["is_folder"]:
                entries.append(entry)
                continue
            # Retention may delete a subdirectory at any time, but a missing root is an error.
            relative_dir = entry["source_file"]
            selector = fs.FileSelector(
                base_path + relative_dir,
                allow_not_found=bool(relative_dir),
                recursive=recursive,
            )
            for info in storage.get_file_info(selector):
                entries.append(
                    {
                        "source_file": info.path.removeprefix(base_path),
                        "is_folder": info.type == fs.FileType.Directory,
                        "modified_micros": (info.mtime_ns or 0) // 1000,
                    }
                )
                if len(entries) >= _FILES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _add_bodies(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    storage, base_path = _open_filesystem(uri)
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                paths = [base_path + path for path in chunk["source_file"].to_pylist()]
                bodies = list(pool.map(partial(_read_text, storage), paths))
                yield chunk.append_column("body", pa.array(bodies, pa.string()))


def _read_text(storage: fs.FileSystem, path: str) -> str | None:
    """Return a file's text, or None if it is missing or not valid UTF-8.

    Other errors may be transient, so they propagate and Spark retries the task.
    """
    try:
        with storage.open_input_stream(path, compression=None) as stream:
            return stream.read().decode("utf-8")
    except (FileNotFoundError, UnicodeDecodeError):
        return None
