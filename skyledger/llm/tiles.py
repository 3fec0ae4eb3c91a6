"""Partition pairwise comparisons within groups, handling heavily skewed group sizes.

A group that fits in one block forms a single tile. An oversized group is hash-partitioned into
blocks, and each pair of blocks forms a tile. Every pair of members is therefore compared in exactly
one task of bounded size, without materialising pairs as rows.

Each member of an oversized group is first compared with a representative member, the hub. Members
close to the hub are marked *settled*: their relationship to each other is known, so comparisons
between their blocks are skipped. A large group of near-duplicates therefore takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import broadcast_if_small, join_summary, salts_used
from skyledger.llm.tasks import add_columns
from skyledger.sources.scratch import ScratchSpace

TILE_KEYS = ("group", "first_block", "second_block")


@dataclass(frozen=True)
class BlockSize:
    """Target row count and total payload size of a block."""

    rows: int = 2048
    payload_bytes: int = 8 * 1024 * 1024

    def load(self, payload_bytes: Column) -> Column:
        """Return the fraction of a block that a member uses, capped at 0.5 so that any two members fit."""
        return F.least(
            F.greatest(F.lit(1 / self.rows), payload_bytes / self.payload_bytes),
            F.lit(0.5),
        ).alias("load")


class Tiling(NamedTuple):
    """Members with their `TILE_KEYS` and ``block`` columns, and settled members with their ``hub``."""

    tiles: DataFrame
    settled: DataFrame


def cut_into_tiles(
    members_df: DataFrame,
    is_close: Callable[[pa.Array, pa.Array], np.ndarray],
    scratch: ScratchSpace,
) -> Tiling:
    """Assign tiles to materialised rows with ``group``, ``id``, ``payload``, ``load`` and ``centrality`` columns.

    The hub is the member with the highest centrality, with ties broken by smallest id. ``is_close``
    receives the member payloads and the corresponding hub payloads.
    """
    hub = F.min_by("id", F.struct(-F.col("centrality"), "id")).alias("hub")
    group_stats_df = members_df.groupBy("group").agg(
        F.sum("load").alias("blocks"), hub, salts_used("id")
    )
    large_groups_df = scratch.store(
        group_stats_df.filter(F.col("blocks") > 1).drop("blocks")
    )
    single_tile_cols = dict.fromkeys(
        ("block", "first_block", "second_block"), F.lit(0).cast("long")
    )
    if large_groups_df.isEmpty():
        return Tiling(
            members_df.withColumns(single_tile_cols),
            members_df.withColumn("hub", F.col("id")).limit(0),
        )

    large_groups_df = broadcast_if_small(large_groups_df)
    large_df = members_df.join(large_groups_df, "group")
    hubs_df = (
        large_df.filter(F.col("id") == F.col("hub"))
        .groupBy("group", "salts")
        .agg(F.min("payload").alias("of_hub"))
    )
    with_hub_df = join_summary(large_df.drop("salts"), hubs_df, ["group"], "id")
    flagged_df = add_columns(
        with_hub_df,
        "is_settled boolean",
        lambda *pair: [is_close(*pair)],
        "payload",
        "of_hub",
    )
    flagged_df = scratch.store(flagged_df.drop("of_hub"))
    small_df = members_df.join(large_groups_df, "group", "left_anti").withColumns(
        single_tile_cols
    )
    return Tiling(
        small_df.unionByName(_assign_tiles(flagged_df).select(small_df.columns)),
        flagged_df.filter("is_settled"),
    )


def _assign_tiles(flagged_df: DataFrame) -> DataFrame:
    """Pair unsettled blocks (numbered first) with all blocks, and settled blocks only with unsettled ones."""
    is_settled = F.col("is_settled")
    block_counts_df = flagged_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_settled, F.col("load")).otherwise(0))).alias(
            "open_blocks"
        ),
        F.ceil(F.sum(F.when(is_settled, F.col("load")).otherwise(0))).alias(
            "settled_blocks"
        ),
        salts_used("id"),
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(is_settled, open_blocks + F.pmod(id_hash, settled_blocks)).otherwise(
        F.pmod(id_hash, open_blocks)
    )
    num_partners = F.when(is_settled, open_blocks).otherwise(
        open_blocks + settled_blocks
    )
    return (
        join_summary(
            flagged_df, block_counts_df.filter(open_blocks > 0), ["group"], "id"
        )
        .withColumn("block", block)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_partners - 1))
        )
        .withColumns(
            {
                "first_block": F.least("block", "partner"),
                "second_block": F.greatest("block", "partner"),
            }
        )
    )
