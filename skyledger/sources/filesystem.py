"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def move_content(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of ``source`` to ``target``, skipping names that already exist there, e.g. ``_SUCCESS``."""
    (fs, source_path), (_, target_path) = get_filesystem_and_path(
        spark, source
    ), get_filesystem_and_path(spark, target)
    moves = [(source_path, target_path)]
    if fs.exists(target_path):
        existing_names = set(names(spark, f"{target}/*"))
        path_cls = spark._jvm.org.apache.hadoop.fs.Path
        entries = {
            (entry := status.getPath()).getName(): entry
            for status in fs.listStatus(source_path)
        }
        moves = [
            (entry, path_cls(target_path, name))
            for name, entry in entries.items()
            if name not in existing_names
        ]
    for src, dst in moves:
        if not fs.rename(src, dst):
            raise OSError(f"Could not move {src} to {dst}.")
    spark.catalog.refreshByPath(target)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(content))
