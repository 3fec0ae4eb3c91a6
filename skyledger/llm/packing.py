"""Bulk-synchronous best-fit packing of a corpus into training sequences.

Sequential best-fit-decreasing processes pieces in descending length order and places each in the
smallest gap (the remaining capacity of a sequence) that fits it. This module places pieces in
parallel, in supersteps:

1. Pending pieces and the gaps of open sequences are range-partitioned and sorted by descending size.
2. A scan in that order pushes gaps onto a stack, and each piece pops the top one: the smallest free
   gap that fits it. Pieces competing for a gap are therefore assigned by rank. The stack is never
   materialized. Its depth at each row is a prefix sum, and each piece matches the preceding row at
   the same depth, so the scan parallelizes across any number of tasks.
3. Gaps shrink by the length of their assigned pieces. Unmatched pieces are retried in the next superstep.

New sequences are opened only when a lower bound shows that the pending pieces require them. A gap
that fits the longest pending piece n times accepts n pieces at once, so even sequences of a
thousand tiny pieces fill in a few supersteps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tokens import DocumentEncoder, cut_into_pieces
from skyledger.operators.joins import union_all
from skyledger.sources.scratch import ScratchSpace, materialize

# Entry kinds, in tie-break order for entries of equal size.
_GAP, _WAITING, _PLACED = range(3)


class _Runs(NamedTuple):
    """Run-length encoding of the sorted entries by partition, size and kind, in sort order.

    There are at most two runs per possible size plus one per partition, regardless of corpus size.
    """

    part: np.ndarray
    size: np.ndarray
    kind: np.ndarray
    entries: np.ndarray
    first_position: np.ndarray


def pack_documents(
    docs: DataFrame, max_tokens: int = 1024, encoder: DocumentEncoder | None = None
) -> DataFrame:
    """Split documents with `cut_into_pieces`, then add ``sequence_id`` and ``offset`` with `assign_sequences`."""
    return assign_sequences(cut_into_pieces(docs, max_tokens, encoder), max_tokens)


def assign_sequences(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset``.

    The pieces of a sequence are contiguous from offset 0 and total at most ``max_tokens``.
    Duplicate rows are packed as separate pieces. Input order affects the placement of equal-length
    pieces, but not the number of sequences. Both columns are null if the length is null or outside
    1 to ``max_tokens``. Existing output columns are overwritten, and empty input produces empty
    output.
    """
    keyed_df = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("row"),
            F.col("length").cast("long").alias("size"),
            F.monotonically_increasing_id().alias("key"),
        )
    )
    # No two pieces longer than half a sequence fit together, so each starts its own sequence and is never moved.
    is_short = F.coalesce(F.col("size").between(1, max_tokens // 2), F.lit(False))
    is_long = F.col("size").between(max_tokens // 2 + 1, max_tokens)
    new_sequence_id = 2 * F.col("key")
    gaps_df = (
        keyed_df.filter(is_long)
        .select(*_gap_columns(new_sequence_id, max_tokens - F.col("size")))
        .filter("size > 0")
    )
    short_df = keyed_df.filter(is_short)
    placements_df = _assign_placements(
        union_all(
            [gaps_df, short_df.select(F.lit(_WAITING).alias("kind"), "size", "key")]
        ),
        max_tokens,
    )
    long_or_invalid_df = keyed_df.filter(~is_short).withColumns(
        {
            "sequence_id": F.when(is_long, new_sequence_id),
            "offset": F.when(is_long, F.lit(0).cast("long")),
        }
    )
    return long_or_invalid_df.unionByName(short_df.join(placements_df, "key")).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output by sequence into ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _assign_placements(entries_df: DataFrame, max_tokens: int) -> DataFrame:
    """Run supersteps until every piece is placed, and return ``key``, ``sequence_id`` and ``offset``."""
    entries_df = entries_df.withColumn("offset", F.lit(None).cast("long"))
    placed_dfs, n_opened = [], 0
    with ScratchSpace(entries_df.sparkSession) as scratch:
        while True:
            sorted_df = scratch.store(_range_partition_and_sort(entries_df))
            placed_dfs.append(
                sorted_df.filter(F.col("kind") == _PLACED).select(
                    "key", "sequence_id", "offset"
                )
            )
            active_df = sorted_df.filter(F.col("kind") != _PLACED)
            runs = _count_runs(active_df)
            if _WAITING not in runs.kind:
                return materialize(union_all(placed_dfs))
            n_new = _min_new_sequences(runs, max_tokens)
            active_df, runs = _with_empty_sequences(
                active_df, runs, range(n_opened, n_opened + n_new), max_tokens
            )
            n_opened += n_new
            min_length = int(runs.size[runs.kind == _WAITING].min())
            gaps_df = active_df.filter(F.col("kind") == _GAP).select(
                "kind", "size", "sequence_id"
            )
            entries_df = _update_gaps(
                gaps_df, _match_pieces_to_gaps(active_df, runs), max_tokens
            ).filter(F.col("size") >= min_length)


def _gap_columns(sequence_id: Column, size: Column) -> list[Column]:
    return [
        F.lit(_GAP).alias("kind"),
        size.cast("long").alias("size"),
        sequence_id.alias("sequence_id"),
    ]


def _range_partition_and_sort(entries_df: DataFrame) -> DataFrame:
    """Sort by a total order, so skewed sizes span partitions and row positions are stable across task retries."""
    sort_keys = (
        F.col("kind") == _PLACED,
        F.desc("size"),
        "kind",
        F.coalesce("key", "sequence_id"),
    )
    sorted_df = entries_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.withColumns(
        {"part": F.spark_partition_id(), "position": F.monotonically_increasing_id()}
    )


def _count_runs(active_df: DataFrame) -> _Runs:
    counts_df = active_df.groupBy("part", "size", "kind").agg(
        F.count("*"), F.min("position").alias("first")
    )
    return _Runs(
        *(column.to_numpy() for column in counts_df.toArrow().sort_by("first").columns)
    )


def _min_new_sequences(runs: _Runs, max_tokens: int) -> int:
    """Return a lower bound on the new sequences needed for pieces over half the maximum pending length.

    Pieces of at least a given length each need a slot of that length, and their total token count
    must fit in gaps of at least that length.
    """
    sizes = np.arange(max_tokens + 1)
    gap_counts, pending_counts = counts = np.zeros((2, max_tokens + 1), np.int64)
    np.add.at(counts, (runs.kind, runs.size), runs.entries)
    lengths = np.flatnonzero(pending_counts)
    lower_bound = 0
    for length in lengths[2 * lengths > lengths[-1]]:
        slot_deficit = pending_counts[length:].sum() - gap_counts @ (sizes // length)
        token_deficit = (pending_counts[length:] - gap_counts[length:]) @ sizes[length:]
        lower_bound = max(
            lower_bound,
            -(-slot_deficit // (max_tokens // length)),
            -(-token_deficit // max_tokens),
        )
    return int(lower_bound)


def _with_empty_sequences(
    active_df: DataFrame, runs: _Runs, indices: range, max_tokens: int
) -> tuple[DataFrame, _Runs]:
    """Add empty sequences with odd ids. They are the largest gaps, so they form the first run."""
    if not indices:
        return active_df, runs
    new_gaps_df = active_df.sparkSession.range(indices.start, indices.stop).select(
        *_gap_columns(2 * F.col("id") + 1, F.lit(max_tokens)),
        F.lit(-1).alias("part"),
        F.col("id").alias("position"),
    )
    new_run = (-1, max_tokens, _GAP, len(indices), indices.start)
    return union_all([active_df, new_gaps_df]), _Runs(
        *(np.insert(column, 0, value) for column, value in zip(runs, new_run))
    )


def _match_pieces_to_gaps(active_df: DataFrame, runs: _Runs) -> DataFrame:
    """Return each pending piece with the ``sequence_id`` of its matched gap, or null if unmatched."""
    max_length = runs.size[runs.kind == _WAITING].max()
    step = np.where(runs.kind == _GAP, np.maximum(runs.size // max_length, 1), -1)
    depth_after = np.cumsum(step * runs.entries)
    prefix_sums = pa.table(
        {
            **runs._asdict(),
            "step": step,
            "height_before": depth_after - step * runs.entries,
            "lowest_later": np.minimum.accumulate(depth_after[::-1])[::-1],
        }
    )
    joined_df = active_df.join(
        F.broadcast(active_df.sparkSession.createDataFrame(prefix_sums)),
        ["part", "size", "kind"],
    )

    # A gap pushes one stack level per slot. Skip levels that are never popped, since no piece matches them.
    depth = F.col("height_before") + F.col("step") * (
        F.col("position") - F.col("first_position")
    )
    is_gap = F.col("kind") == _GAP
    min_level = F.when(is_gap, F.greatest(depth, "lowest_later") + 1).otherwise(depth)
    max_level = F.when(is_gap, depth + F.col("step")).otherwise(depth)
    levels_df = joined_df.filter(min_level <= max_level).withColumn(
        "level", F.explode(F.sequence(min_level, max_level))
    )

    # Gaps and pieces alternate within a level, and each level has at most one row per run.
    matched_sequence_id = F.lag("sequence_id").over(
        Window.partitionBy("level").orderBy("part", "position")
    )
    return levels_df.select(
        "kind", "size", "key", matched_sequence_id.alias("sequence_id")
    ).filter(~is_gap)


def _update_gaps(gaps_df: DataFrame, pieces: DataFrame, max_tokens: int) -> DataFrame:
    """Assign an offset to each matched piece and subtract its length from the gap."""
    is_gap = F.col("kind") == _GAP
    is_matched = F.col("sequence_id").isNotNull()
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(~is_matched, F.col("key"))
    )
    ordered_window = sequence_window.orderBy("kind", F.desc("size"), "key")
    delta = F.when(is_gap, F.col("size")).otherwise(-F.col("size"))
    running_capacity = F.sum(delta).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    final_capacity = F.sum(delta).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return union_all([gaps_df, pieces]).select(
        F.when(~is_gap & is_matched, _PLACED).otherwise(F.col("kind")).alias("kind"),
        F.when(is_gap, final_capacity).otherwise(F.col("size")).alias("size"),
        "key",
        "sequence_id",
        F.when(
            ~is_gap & is_matched, max_tokens - running_capacity - F.col("size")
        ).alias("offset"),
    )
