"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A result written there outlives the executor that computed it, cuts the lineage of iterative jobs,
and stays readable while the table it came from is being rewritten.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import is_single_machine
from skyledger.sources import filesystem

# Hexadecimal IDs and paths make up most of a reading's size, and Spark's default codec cannot compress them.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Falls back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/skyledger/{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory under the checkpoint directory. It is deleted on application exit."""
    temp_dir = generate_unique_path(spark, label)
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def reserve_temp_path(spark: SparkSession, label: str) -> str:
    """Return a temporary path that does not exist yet and is deleted on application exit."""
    return f"{create_temp_dir(spark, label)}/{label}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary storage and read it back. The result is valid until the application exits."""
    return _write_and_reload(
        df.sparkSession, df, reserve_temp_path(df.sparkSession, "result")
    )


class ScratchSpace:
    """Context manager that provides a temporary directory for intermediate results and deletes it on exit.

    It is located under the checkpoint directory, or next to ``beside`` when staging data for that path.
    """

    def __init__(self, spark: SparkSession, beside: str | None = None) -> None:
        self._spark = spark
        self._is_kept = False
        self.folder = (
            f"{beside.rstrip('/')}.new-{uuid.uuid4().hex}"
            if beside
            else generate_unique_path(spark, "scratch")
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the scratch directory and read it back. The result is valid until the context exits."""
        return _write_and_reload(self._spark, df, f"{self.folder}/{uuid.uuid4().hex}")

    def pack(self, df: DataFrame) -> DataFrame:
        """Like `store`, but use the same compression codec as stored tables."""
        return _write_and_reload(
            self._spark, df, f"{self.folder}/{uuid.uuid4().hex}", COMPRESSION
        )

    @contextmanager
    def kept_on_failure(self) -> Iterator[None]:
        """Preserve the scratch directory on failure and add its path to the exception.

        Use this while the directory holds the only copy of some rows.
        """
        try:
            yield
        except BaseException as error:
            self._is_kept = True
            error.add_note(
                f"The rows that have not been moved are kept in {self.folder}."
            )
            raise

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._is_kept:
            fs, hadoop_path = filesystem.get_filesystem_and_path(
                self._spark, self.folder
            )
            fs.delete(hadoop_path, True)


def _write_and_reload(
    spark: SparkSession, df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
