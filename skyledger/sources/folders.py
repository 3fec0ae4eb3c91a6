"""Partition directory naming, and helpers for finding partitions without listing the whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources import filesystem

# Cities are hashed into this many slots, one per bit of a long. Each table maps the slots to buckets.
NUM_CITY_SLOTS = 64
CITY_SLOT_EXPR = f"pmod(hash(city_id), {NUM_CITY_SLOTS})"

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Use the city name if it is a safe partition value, otherwise a prefix plus a hash.
# Escaping can triple the byte length, and directory names are usually limited to 255 bytes.
CITY_PARTITION_EXPR = f"""if(
    octet_length(city_name) BETWEEN 1 AND 80 AND city_name != '{_NULL_PARTITION_VALUE}' AND NOT contains(city_name, chr(0)),
    city_name,
    concat(replace(left(city_name, 16), chr(0), ''), '~', hex(xxhash64(city_name))))"""


def list_partition_paths(
    spark: SparkSession, root: str, column: str, values: Sequence[str | None] | None
) -> list[str]:
    """Return the existing ``column=VALUE`` partition paths for the given dates or hours.

    If ``values`` is None, return just the root, provided it exists.
    """
    if values is None:
        return [root] if filesystem.exists(spark, root) else []
    pattern = f"{root}/{column}={{{','.join({value or _NULL_PARTITION_VALUE for value in values})}}}"
    return [f"{root}/{dir_name}" for dir_name in filesystem.names(spark, pattern)]


def parse_partition_value(partition_path: str) -> str | None:
    """Return the decoded value of a ``column=VALUE`` directory, or None for the null partition."""
    value = partition_path.rpartition("/")[2].partition("=")[2]
    return None if value == _NULL_PARTITION_VALUE else unquote(value)


class FileListingCache:
    """Cache of full-table scans, used to reuse their file listings.

    Creating a scan makes the executors list every directory and return an entry per file. Inside
    `kept`, this happens once per table version. No other job may write to the table in the meantime.
    """

    def __init__(self) -> None:
        self._scans: dict[str, DataFrame] | None = None

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Enable scan caching for the duration of the context. Contexts may be nested."""
        previous_scans = self._scans
        self._scans = {} if previous_scans is None else previous_scans
        try:
            yield
        finally:
            self._scans = previous_scans

    def scan(self, path: str, create_scan: Callable[[], DataFrame]) -> DataFrame:
        """Return the cached scan of the table at ``path``, creating one on a cache miss."""
        scans = {} if self._scans is None else self._scans
        if (scan_df := scans.get(path)) is None:
            scan_df = scans[path] = create_scan()
        return scan_df

    @contextmanager
    def changing(self, path: str) -> Iterator[None]:
        """Wrap a table write and invalidate its cached scan on exit, even if the write fails."""
        try:
            yield
        finally:
            if self._scans is not None:
                self._scans.pop(path, None)
