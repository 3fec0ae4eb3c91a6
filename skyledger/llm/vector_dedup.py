"""Detect near-duplicate embeddings with a random projection forest.

Each tree recursively splits the vectors at the median of a random projection. Vectors near the median
spill into both children (Dasgupta and Sinha, 2013), so similar vectors are rarely separated in one
tree, and almost never in all of them.

Every tree shuffles every vector, so trees use sketches quantized to one byte per dimension. Sketches
in the same leaf are compared, allowing for worst-case quantization error, and merged into candidate
groups. Only candidates are shuffled at full precision. Exact cosine similarity then determines the
links between them, from which connected components are computed.

Quantile splits stay balanced even in dense clusters, so leaves stay small. The top levels of a tree,
whose cells are too large for one task, are built with Spark: quantiles are estimated from a bounded sample
of each cell, then all its vectors are routed to child cells. Smaller cells are processed in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import (
    label_components,
    hash_ids,
    spanning_forest,
    union_find,
)
from skyledger.llm.frames import broadcast_if_small, join_summary, salts_used
from skyledger.llm.tasks import (
    Columns,
    add_columns,
    lengths_to_bounds,
    unflatten_bytes,
    map_batches,
    map_groups,
    flatten_utf8,
)
from skyledger.llm.tiles import TILE_KEYS, BlockSize, cut_into_tiles
from skyledger.operators.joins import fits_broadcast, join_lookup_table, union_all
from skyledger.sources.scratch import ScratchSpace, materialize

# Maximum number of tree levels fitted from one sample of a cell.
_SAMPLED_LEVELS = 6
_ROUNDING_MARGIN = 1e-9
_MAX_QUANTIZED_VALUE = 127


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters. ``spill`` is the fraction of a node's vectors assigned to both children.

    A task holds at most ``cell_rows`` vectors. Splits for a larger cell are fitted on a sample of about
    ``sample_rows`` vectors and applied to the whole cell.
    """

    min_cosine: float = 0.93
    trees: int = 12
    spill: float = 0.1
    leaf_rows: int = 256
    cell_rows: int = 16_384
    sample_rows: int = 4096
    block: BlockSize = BlockSize()

    def __post_init__(self) -> None:
        # With any of these out of range, cells would never become small enough for one task.
        if (
            not 0 <= self.spill < 1
            or min(self.trees, self.leaf_rows, self.cell_rows) < 1
            or self.sample_rows < 2
        ):
            raise ValueError(
                "spill must lie in [0, 1), sample_rows be at least 2, and the other counts at least 1."
            )

    def expected_recall(self, n_rows: int) -> float:
        """Estimate a lower bound on recall for pairs exactly at the threshold, given ``n_rows`` vectors.

        A split separates a pair only if the spill band lies entirely between their projections. This
        assumes uniformly distributed vectors; those concentrated in one direction are separated more often.
        """
        normal = NormalDist()
        distance = max(math.sqrt(2 - 2 * self.min_cosine), _ROUNDING_MARGIN)
        band = 2 * normal.inv_cdf((1 + self.spill) / 2) / distance
        separation_prob = (
            2 * normal.pdf(0) * distance * (normal.pdf(band) - band * normal.cdf(-band))
        )
        tree_recall = (1 - separation_prob) ** self.levels(n_rows, self.leaf_rows)
        return 1 - (1 - tree_recall) ** self.trees

    def levels(self, n_rows: int, target_rows: int) -> int:
        """Return the tree depth needed to reduce a node from ``n_rows`` to ``target_rows``."""
        return max(math.ceil(math.log(target_rows / n_rows, (1 + self.spill) / 2)), 0)


def find_duplicates(
    embeddings: DataFrame,
    within: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    They must have the same dimension and, if ``within`` is set, the same value in that column.
    ``component_id`` is the smallest ``vec_id`` in the connected component found by the forest, and ``kept``
    flags that vector. ``n_links`` is a vector's exact number of links to others in its component.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are rows with a null ``within`` value or a null ``vec_id``; the latter get a null
    ``component_id`` and are kept. Rows sharing a ``vec_id`` are treated as one vector, using the valid
    embedding with the lowest hash. Other columns are ignored, and empty input yields no rows.
    """
    vectors = _prepare_vectors(embeddings, within)
    with ScratchSpace(embeddings.sparkSession) as scratch:
        quantized = add_columns(
            vectors,
            "sketch binary",
            lambda payloads: [quantize_vectors(payloads)],
            "payload",
        )
        min_by_digest = F.min(F.struct("digest", "scope", "sketch")).alias("least")
        sketches = scratch.store(
            quantized.groupBy("id").agg(min_by_digest).select("id", "least.*")
        )
        dedup_aggs = (
            F.min("id").alias("original"),
            F.count("*").alias("copies"),
            salts_used("id"),
        )
        deduplicated = scratch.store(
            sketches.groupBy("digest", "scope", "sketch").agg(*dedup_aggs)
        )
        representatives = deduplicated.withColumnRenamed("original", "id")

        cells = _assign_cells(representatives, settings, scratch)
        candidate_edges = map_groups(
            cells, ["cell"], "a long, b long", partial(_link_leaves, settings)
        )
        candidate_groups = label_components(candidate_edges, scratch).withColumnRenamed(
            "component_id", "group"
        )
        candidate_groups = scratch.store(
            candidate_groups.join(
                representatives.select("id", "digest", "copies"), "id"
            )
        )
        candidates = vectors.join(
            broadcast_if_small(candidate_groups), ["id", "digest"]
        ).select(
            *("group", "id", "payload", "copies"),
            F.col("copies").alias("centrality"),
            settings.block.load(8 * F.size("payload")),
        )
        components = _verify(scratch.store(candidates.distinct()), settings, scratch)

        duplicate_groups = deduplicated.filter("copies > 1").select(
            "digest", "original", "copies", "salts"
        )
        exact_duplicates = join_summary(
            sketches.select("id", "digest"), duplicate_groups, ["digest"], "id"
        )
        ids = embeddings.select(F.col("vec_id").cast("long").alias("id"))
        ids = ids.join(
            exact_duplicates.select("id", "original", "copies"), "id", "left"
        )
        return materialize(
            _propagate_to_duplicates(
                ids.withColumn("original", F.coalesce("original", "id")), components
            )
        )


def quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Quantize each vector to int8 using absmax scaling."""
    values = vectors.flatten().to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    bounds = lengths_to_bounds(lengths)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), bounds[:-1]), lengths)
    return unflatten_bytes(
        np.rint(values / max_abs * _MAX_QUANTIZED_VALUE).astype(np.int8), bounds
    )


def dequantize_sketches(sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode equal-length sketches into unit vectors and the maximum angular error of each."""
    codes = (
        flatten_utf8(sketches)[0]
        .view(np.int8)
        .reshape(len(sketches), -1)
        .astype(np.float64)
    )
    norms = np.linalg.norm(codes, axis=1)
    # The rounding error is at most 0.5 per dimension.
    return codes / norms[:, None], np.arcsin(
        np.minimum(math.sqrt(codes.shape[1]) / 2 / norms, 1)
    )


def _prepare_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return valid vectors as ``id``, ``payload`` and ``scope``, the blocking key shared by comparable vectors.

    A 128-bit ``digest`` identifies exact duplicates within a scope.
    """
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    scope_label = F.lit("") if within is None else F.col(within).cast("string")
    valid_vectors = embeddings.filter(
        is_finite & F.exists(vector, lambda value: value != 0)
    ).select(
        F.col("vec_id").cast("long").alias("id"),
        F.concat(F.size(vector).cast("string"), F.lit(":"), scope_label).alias("scope"),
        vector.alias("payload"),
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "scope", "payload").alias(half)
            for half in ("high", "low")
        )
    )
    return valid_vectors.dropna(subset=["id", "scope"]).withColumn("digest", digest)


def _propagate_to_duplicates(ids: DataFrame, components: DataFrame) -> DataFrame:
    """Propagate each representative's result to its exact duplicates, adding the links among those duplicates."""
    results = components.join(ids.groupBy("original").agg(salts_used("id")), "original")
    component_id = F.coalesce("component_id", "original")
    return join_summary(ids, results, ["original"], "id", "left").select(
        F.col("id").alias("vec_id"),
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _assign_cells(
    representatives: DataFrame, settings: ForestSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per sketch and assigned ``cell``. The cell key consists of its path, tree and scope."""
    roots = F.array(
        *(F.concat(F.lit(f"{tree}:"), "scope") for tree in range(settings.trees))
    )
    pending = representatives.select(F.explode(roots).alias("cell"), "id", "sketch")
    finished = []
    while True:
        oversized_cells = scratch.store(
            pending.groupBy("cell").count().filter(F.col("count") > settings.cell_rows)
        )
        if oversized_cells.isEmpty():
            return union_all([*finished, pending])
        with_counts = join_lookup_table(
            pending,
            oversized_cells,
            "cell",
            "id",
            "left",
            fits_broadcast(oversized_cells),
        )
        finished.append(with_counts.filter(F.col("count").isNull()).drop("count"))
        sample = with_counts.filter(
            F.pmod(F.xxhash64("cell", "id"), F.col("count")) < settings.sample_rows
        )
        splits = scratch.store(
            map_groups(
                sample,
                ["cell"],
                "cell string, cuts binary",
                partial(_fit_splits, settings),
            )
        )
        routed = map_batches(
            join_lookup_table(pending, splits, "cell", "id"),
            pending.schema.toDDL(),
            _route_to_child_cells,
        )
        pending = scratch.store(routed)


def _unit_vectors(payloads: pa.Array) -> np.ndarray:
    vectors = (
        payloads.flatten().to_numpy().astype(np.float64).reshape(len(payloads), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _project_vectors(
    cell_batch: pa.RecordBatch, vectors: np.ndarray, levels: int
) -> np.ndarray:
    """Project a cell's unit vectors onto one random direction per level, seeded by the cell key.

    A small id-based jitter breaks ties, so even vectors that differ only by rounding can be split.
    """
    seed = xxhash.xxh3_64_intdigest(cell_batch["cell"][0].as_py().encode())
    directions = np.random.default_rng(seed).standard_normal((levels, vectors.shape[1]))
    return directions @ vectors.T + hash_ids(cell_batch["id"].to_numpy(), seed) * (
        _ROUNDING_MARGIN / 2**64
    )


def _split_nodes(
    nodes: Sequence[np.ndarray], values: np.ndarray, thresholds: Sequence[np.ndarray]
) -> list[np.ndarray]:
    children = (
        (node[values[node] <= high], node[values[node] > low])
        for node, (low, high) in zip(nodes, thresholds)
    )
    return [child for pair in children for child in pair]


def _build_spill_tree(
    projections: np.ndarray, spill: float
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Build the tree level by level. Return each leaf's row indices and each internal node's two split thresholds."""
    nodes, thresholds = [np.arange(projections.shape[1])], []
    for values in projections:
        quantiles = [
            np.quantile(
                values[node] if len(node) else 0.0, [(1 - spill) / 2, (1 + spill) / 2]
            )
            for node in nodes
        ]
        nodes = _split_nodes(nodes, values, quantiles)
        thresholds += quantiles
    return nodes, thresholds


def _fit_splits(
    settings: ForestSettings, sample: pa.RecordBatch
) -> Sequence[np.ndarray]:
    # Target a cell size below the limit to allow for sampling error.
    levels = min(
        settings.levels(
            sample["count"][0].as_py(), max(settings.cell_rows * 3 // 4, 1)
        ),
        _SAMPLED_LEVELS,
    )
    vectors, _ = dequantize_sketches(sample["sketch"])
    _, thresholds = _build_spill_tree(
        _project_vectors(sample, vectors, levels), settings.spill
    )
    return np.array([sample["cell"][0].as_py()], object), np.array(
        [np.array(thresholds).tobytes()], object
    )


def _route_to_child_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for cell in batch["cell"].unique():
            cell_batch = batch.filter(pc.equal(batch["cell"], cell))
            thresholds = np.frombuffer(cell_batch["cuts"][0].as_py()).reshape(-1, 2)
            vectors, _ = dequantize_sketches(cell_batch["sketch"])
            nodes = [np.arange(len(cell_batch))]
            for values in _project_vectors(
                cell_batch, vectors, len(thresholds).bit_length()
            ):
                nodes = _split_nodes(nodes, values, thresholds[len(nodes) - 1 :])
            child_keys = np.repeat(
                [f"{i}.{cell.as_py()}" for i in range(len(nodes))],
                list(map(len, nodes)),
            )
            row_indices = np.concatenate(nodes)
            yield child_keys.astype(object), cell_batch["id"].take(
                row_indices
            ), cell_batch["sketch"].take(row_indices)


def _link_leaves(
    settings: ForestSettings, cell: pa.RecordBatch
) -> Sequence[np.ndarray]:
    """Build a cell's subtree, compare sketches within each leaf, and link each vector to its candidate group's root."""
    ids, (vectors, angular_errors) = cell["id"].to_numpy(), dequantize_sketches(
        cell["sketch"]
    )
    leaves, _ = _build_spill_tree(
        _project_vectors(cell, vectors, settings.levels(len(cell), settings.leaf_rows)),
        settings.spill,
    )
    leaf_edges = []
    for leaf in leaves:
        max_angle = min(
            math.acos(settings.min_cosine) + 2 * angular_errors[leaf].max(initial=0),
            math.pi,
        )
        left, right = np.nonzero(
            vectors[leaf] @ vectors[leaf].T >= math.cos(max_angle) - _ROUNDING_MARGIN
        )
        leaf_edges.append(
            union_find(ids[leaf[left[left < right]]], ids[leaf[right[left < right]]])
        )
    return union_find(*map(np.concatenate, zip(*leaf_edges)))


def _verify(
    candidates: DataFrame, settings: ForestSettings, scratch: ScratchSpace
) -> DataFrame:
    """Verify candidate groups by exact cosine; return ``component_id`` and ``n_links`` per linked ``original``.

    ``n_links`` includes the exact duplicates of linked vectors. Two vectors within half the threshold
    angle of their group's hub are linked without a direct comparison.
    """
    half_angle_cosine = math.sqrt((1 + settings.min_cosine) / 2) + _ROUNDING_MARGIN

    def is_near_hub(payloads: pa.Array, hubs: pa.Array) -> np.ndarray:
        lengths = pc.list_value_length(payloads).to_numpy()
        is_near = np.zeros(len(payloads), bool)
        for rows in (
            np.flatnonzero(lengths == length) for length in np.unique(lengths)
        ):
            cosines = (
                _unit_vectors(payloads.take(rows)) * _unit_vectors(hubs.take(rows))
            ).sum(axis=1)
            is_near[rows] = cosines >= half_angle_cosine
        return is_near

    tiles, near_hub = cut_into_tiles(candidates, is_near_hub, scratch)
    tile_edges = map_groups(
        tiles,
        TILE_KEYS,
        "a long, b long, n long",
        partial(_verify_tile, settings.min_cosine),
    )
    totals = near_hub.groupBy("group").agg(
        F.sum("copies").alias("total"), salts_used("id")
    )
    hub_edges = join_summary(near_hub, totals, ["group"], "id").select(
        "id", "hub", F.col("total") - F.col("copies")
    )
    verified_edges = scratch.store(tile_edges.union(hub_edges))
    link_counts = verified_edges.groupBy(F.col("a").alias("id")).agg(
        F.sum("n").alias("n_links")
    )
    return link_counts.join(
        label_components(verified_edges, scratch), "id"
    ).withColumnRenamed("id", "original")


def _verify_tile(min_cosine: float, tile: pa.RecordBatch) -> Sequence[np.ndarray]:
    """Return each vector's id, its parent id in a spanning forest of the tile's links, and its link count."""
    vectors = _unit_vectors(tile["payload"])
    copies = tile["copies"].to_numpy()
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[name][0].as_py()) for name in TILE_KEYS[1:]
    )
    is_linked = vectors[left] @ vectors[right].T >= min_cosine
    if tile["first_block"][0] == tile["second_block"][0]:
        is_linked = np.triu(is_linked, 1)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left] += is_linked @ copies[right]
    link_counts[right] += copies[left] @ is_linked

    is_adjacent = np.zeros((len(tile), len(tile)), bool)
    is_adjacent[np.ix_(left, right)] = is_linked
    is_adjacent |= is_adjacent.T
    parent_idx, child_idx = spanning_forest(
        len(tile), lambda row, others: others[is_adjacent[row, others]]
    ).T
    ids = tile["id"].to_numpy()
    parent_ids = ids.copy()
    parent_ids[child_idx] = ids[parent_idx]
    return ids, parent_ids, link_counts
