"""Connected components in a small number of passes, each labelled with its minimum vertex id."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import join_summary, salts_used
from skyledger.llm.tasks import Columns, map_batches
from skyledger.sources.scratch import ScratchSpace

# Takes a row index and candidate row indices, and returns the candidates similar to that row.
Matcher = Callable[[int, np.ndarray], np.ndarray]


def label_components(
    edges_df: DataFrame, scratch: ScratchSpace, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return each vertex ``id`` in the ``a``-``b`` edges with ``component_id``, the minimum id in its component.

    Each task contracts about ``links_per_task`` edges with union-find. A vertex assigned several roots
    creates edges between them, which are contracted recursively. Roots are chosen at random, so the graph
    shrinks geometrically regardless of topology. The result is valid for the lifetime of ``scratch``.
    """

    def label_graph(
        graph_df: DataFrame, num_edges: int, min_ids_df: DataFrame | None, depth: int
    ) -> DataFrame:
        coalesced_df = graph_df.coalesce(max(-(-num_edges // links_per_task), 1))
        contracted_df = map_batches(
            coalesced_df,
            "id long, root long",
            partial(_contract, links_per_task, depth),
        )
        # A vertex has at most one root per chunk of edges.
        roots_df = scratch.store(
            contracted_df.groupBy("id").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        members_df = roots_df.select("id", F.col("roots")[0].alias("root"))
        labelled_df = (
            members_df.withColumn("smallest", F.col("id"))
            if min_ids_df is None
            else members_df.join(min_ids_df, "id")
        )
        components_df = labelled_df.groupBy("root").agg(
            F.min("smallest").alias("component_id"), salts_used("id")
        )

        root_edges_df = roots_df.filter(F.size("roots") > 1).select(
            F.col("roots")[0].alias("a"), F.explode("roots").alias("b")
        )
        root_edges_df = root_edges_df.filter("a != b").distinct()
        if num_root_edges := root_edges_df.count():
            components_df = scratch.store(components_df)
            merged_df = label_graph(
                root_edges_df,
                num_root_edges,
                components_df.selectExpr("root AS id", "component_id AS smallest"),
                depth + 1,
            )
            components_df = components_df.join(
                merged_df.toDF("root", "merged_id"), "root", "left"
            )
            components_df = scratch.store(
                components_df.withColumn(
                    "component_id", F.coalesce("merged_id", "component_id")
                )
            )
        return join_summary(members_df, components_df, ["root"], "id").select(
            "id", "component_id"
        )

    stored_edges_df = scratch.store(edges_df.select("a", "b").filter("a != b"))
    return label_graph(stored_edges_df, stored_edges_df.count(), None, 0)


def union_find(
    src: np.ndarray, dst: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertices and their roots. A component's root is its vertex with the lowest seeded hash."""
    endpoints = np.concatenate([src, dst])
    _, first_indices, inverse = np.unique(
        hash_ids(endpoints, seed), return_index=True, return_inverse=True
    )
    parent = np.arange(len(first_indices))
    left = inverse[: len(src)]
    right = inverse[len(src) :]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return endpoints[first_indices], endpoints[first_indices[parent]]


def spanning_forest(num_rows: int, matcher: Matcher) -> np.ndarray:
    """Return the edges of a spanning forest of the similarity graph, comparing each row only with unvisited rows."""
    edges: list[tuple[int, int]] = []
    unvisited, frontier = np.arange(num_rows), []
    while len(unvisited) > (0 if frontier else 1):
        if not frontier:
            frontier = [int(unvisited[0])]
            unvisited = unvisited[1:]
        row = frontier.pop()
        if neighbours := matcher(row, unvisited).tolist():
            edges += [(row, neighbour) for neighbour in neighbours]
            frontier += neighbours
            unvisited = np.delete(unvisited, np.searchsorted(unvisited, neighbours))
    return np.array(edges, np.int64).reshape(-1, 2)


def hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids to unsigned 64-bit integers without collisions, using the SplitMix64 finalizer."""
    hashes = ids.astype(np.int64).view(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (seed + 1) % 2**64
    )
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return hashes


def _contract(
    links_at_once: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    def contract_buffer(buffer: list[pa.RecordBatch]) -> Columns:
        return union_find(
            *(column.to_numpy() for column in pa.concat_batches(buffer).columns), seed
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= links_at_once:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)
