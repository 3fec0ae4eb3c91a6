"""Join and union helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.minutes import in_minute_set_sql

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
# Key sets get a higher limit because broadcasting them avoids shuffling an entire table.
KEYS_LIMIT_BYTES = 2 * BROADCAST_LIMIT_BYTES
_NUM_SALT_BUCKETS = 64


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match a row of ``keys_df`` on all its columns, using null-safe equality.

    A ``minute_set`` key column matches readings whose minute is in the set.
    """
    return _join_on_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, using the same join condition as `semi_join`."""
    return _join_on_keys(df, keys_df, "left_anti")


def approx_semi_join(keys_df: DataFrame, df: DataFrame) -> DataFrame:
    """Return the keys present in ``df``, with very rare false positives. Only hashes are shuffled from ``df``."""
    key_hash = F.xxhash64(*keys_df.columns)
    return keys_df.join(
        df.select(key_hash.alias("_digest")), key_hash == F.col("_digest"), "left_semi"
    )


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    prefixed_keys_df = keys_df.toDF(*(f"_key_{key}" for key in keys_df.columns))
    condition = " AND ".join(
        (
            in_minute_set_sql(f"_key_{key}")
            if key == "minute_set"
            else f"{key} <=> _key_{key}"
        )
        for key in keys_df.columns
    )
    return df.join(prefixed_keys_df, F.expr(condition), how)


def estimate_json_bytes() -> Column:
    """Return an aggregate expression for a table's size in bytes when serialised as JSON."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether ``df`` is small enough to broadcast, using its JSON size, which overestimates memory use."""
    return df.agg(estimate_json_bytes()).first()[0] <= limit_bytes


def join_lookup_table(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
    broadcast: bool | None = None,
) -> DataFrame:
    """Join a lookup table with one row per ``join_key``, avoiding skew from hot keys.

    The lookup table is broadcast if it is small enough; pass ``broadcast`` to reuse an earlier
    `fits_broadcast` result. Otherwise the join is salted with a hash of the ``spread_by`` column,
    and the lookup table is replicated for each salt bucket.
    """
    if fits_broadcast(lookup_df) if broadcast is None else broadcast:
        return df.join(F.broadcast(lookup_df), join_key, how)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(spread_by), F.lit(_NUM_SALT_BUCKETS))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it would broadcast them.
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )
