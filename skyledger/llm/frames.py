"""Sampling and join helpers that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import fits_broadcast

# One salt per bit of a long, so a key's salts fit in a single bitmask.
_NUM_SALTS = 64
_SAMPLE_HASH_RANGE = 2**52


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest hash of ``keys``, independent of partitioning."""
    key_hash = F.pmod(F.xxhash64(*keys), F.lit(_SAMPLE_HASH_RANGE))
    # Pre-filter by hash to keep the final top-k small, regardless of the number of partitions.
    fraction = min(1.0, (1.1 * limit + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash)
        .limit(limit)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Measure ``df`` and add a broadcast hint if it is small enough. Otherwise a join shuffles it."""
    return F.broadcast(df) if fits_broadcast(df) else df


def salts_used(salt_by: str) -> Column:
    """Aggregate the salts present in a group into the bitmask required by `join_summary`."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_by))
    ).alias("salts")


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to their group's summary row, salting the join to spread skewed keys across tasks.

    ``summary_df`` must include the `salts_used` column and is replicated only for those salts, so it
    never has more rows than ``df``, even if nearly all groups are tiny.
    """
    active_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.bit_get("salts", salt) == 1,
    )
    replicated_df = summary_df.withColumn("salt", F.explode(active_salts)).drop("salts")
    return (
        df.withColumn("salt", _salt(salt_by))
        .join(replicated_df, [*join_keys, "salt"], how)
        .drop("salt")
    )


def _salt(salt_by: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("salt"), salt_by), F.lit(_NUM_SALTS)).cast("int")
