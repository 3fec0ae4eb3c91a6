"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.scratch import ScratchSpace, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``, given undirected ``a``-``b`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration relabels every node
    with the lowest-hashing ID among itself and its neighbours, then drops self-loops. The number of
    iterations is logarithmic regardless of graph topology, the edge list never grows, and a
    high-degree node costs only a partial aggregate.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        label_mappings = []
        remaining = scratch.store(_normalize_edges(edges))
        while not remaining.isEmpty():
            labels = scratch.store(
                _min_hash_neighbours(remaining, seed=len(label_mappings))
            )
            label_mappings.append(labels)
            remaining = scratch.store(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(remaining, "a", labels), "b", labels)
                )
            )

        # Compose the mappings in reverse so that each join is bounded by the size of that iteration's mapping.
        mapping_stack = [
            nodes.select("node", F.col("node").alias("name")),
            *label_mappings,
        ]
        final_labels = mapping_stack.pop()
        while mapping_stack:
            final_labels = _relabel_nodes(mapping_stack.pop(), "name", final_labels)
        return materialize(
            final_labels.select("node", F.col("name").alias("component"))
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")).alias("name"),
        F.least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(F.min_by("name", "hash").alias("name"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    new_labels = labels.select(
        F.col("node").alias(column), F.col("name").alias("new_name")
    )
    relabelled = df.join(new_labels, column, "left").withColumn(
        column, F.coalesce("new_name", column)
    )
    return relabelled.drop("new_name")
