"""Near-duplicate document detection with circulant MinHash.

Classical MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two
(Li and Li, 2022): the first permutes the shingles, and coordinate k is their minimum under the second,
circularly shifted by k positions. The job narrows the candidates in stages that each shuffle less data:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Assign representatives that match on a whole signature band to the same LSH bucket.
3. Within buckets, merge documents into candidate groups if enough signature coordinates match. All
   members of an oversized bucket, e.g. one caused by boilerplate, are merged without comparison.
4. Split oversized groups where their texts share none of their rarest shingles (prefix filtering).
5. Shuffle only the texts in candidate groups and verify links with exact Jaccard similarity on the
   full shingle sets.

Steps 3 and 5 run in `tiles` and emit only the links needed to connect each component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import Matcher, label_components, spanning_forest
from skyledger.llm.frames import broadcast_if_small, join_summary, salts_used
from skyledger.llm.tasks import (
    Columns,
    add_columns,
    lengths_to_bounds,
    map_batches,
    map_groups,
    iter_slices,
    flatten_utf8,
    normalized_text,
)
from skyledger.llm.tiles import TILE_KEYS, BlockSize, Tiling, cut_into_tiles
from skyledger.operators.joins import fits_broadcast
from skyledger.sources.scratch import ScratchSpace, materialize

# Number of shingle hash bits that the permutations operate on.
_SLOT_BITS = 21
_SHINGLES_PER_STEP = 256
# Odd constant near 2**64 divided by the golden ratio, used to combine word hashes into a shingle hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Probability that signature comparison rejects a pair exactly at the similarity threshold.
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-7


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The default false negative rate is 2.4e-6 at the threshold and negligible at 0.8."""

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0
    block: BlockSize = BlockSize()

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_rows


def find_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their `shingles` is at least the threshold.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``kept`` marks
    that document.

    Texts that are null or have no words are never linked. Neither are rows with a null ``doc_id``,
    which get a null ``component_id`` and are kept. Rows sharing a ``doc_id`` count as one document, linked
    through any of their texts. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        normalized_text().cast("binary").alias("payload"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        schema = "n_shingles long, digest binary, signature binary"
        sketches = scratch.store(
            add_columns(
                texts, schema, partial(_compute_sketches, settings), "payload"
            ).drop("payload")
        )
        unique_docs, exact_links = _deduplicate_exact(
            sketches.filter("id IS NOT NULL AND n_shingles > 0"), scratch
        )

        candidates = scratch.store(_with_shared_buckets(unique_docs, settings))
        bucket_members = candidates.withColumn("group", F.explode("buckets")).drop(
            "buckets"
        )
        bucket_tiling = cut_into_tiles(
            bucket_members,
            lambda signatures, _: np.ones(len(signatures), bool),
            scratch,
        )
        candidate_links = _build_links(
            bucket_tiling, partial(_signature_matcher, _min_signature_matches(settings))
        )
        groups = label_components(candidate_links, scratch).withColumnRenamed(
            "component_id", "group"
        )
        groups = scratch.store(
            groups.join(candidates.select("id", "centrality").distinct(), "id")
        )

        group_members = texts.join(broadcast_if_small(groups), "id").distinct()
        group_members = scratch.store(
            group_members.select("*", settings.block.load(F.octet_length("payload")))
        )
        group_members = _split_oversized_groups(group_members, settings, scratch)
        group_tiling = cut_into_tiles(
            group_members, partial(_is_similar_to_hub, settings), scratch
        )
        verified_links = _build_links(group_tiling, partial(_set_matcher, settings))

        components = label_components(verified_links.unionByName(exact_links), scratch)
        component_id = F.coalesce("component_id", "id")
        labelled = sketches.join(components, "id", "left").select(
            F.col("id").alias("doc_id"),
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("id")).alias("kept"),
        )
        return materialize(labelled)


def drop_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by `find_duplicates` with all their columns, one per non-null ``doc_id``."""
    doc_counts = (
        find_duplicates(docs, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(doc_counts.filter(~F.col("kept") | (F.col("count") > 1)))

    def join_on_doc_id(lookup: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(lookup.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    repeated_id_rows = join_on_doc_id(duplicates.filter("kept"), "left_semi")
    return join_on_doc_id(duplicates, "left_anti").union(
        repeated_id_rows.dropDuplicates(["doc_id"])
    )


def shingles(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams.

    The text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    num_shingles = max(len(words) - shingle_words + 1, 1)
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_words, len(words))):
        shingle_hashes += word_hashes[offset : offset + num_shingles]
        shingle_hashes *= _HASH_MULTIPLIER
    shingle_hashes.sort()
    return shingle_hashes[np.append(True, shingle_hashes[1:] != shingle_hashes[:-1])]


def signature(hashes: np.ndarray, settings: MinHashSettings) -> np.ndarray:
    """Compute the MinHash signature: the minimum over shingles for each circular shift of the second permutation."""
    initial_perm, shifted_perms = permutations(settings.seed, settings.coordinates)
    slots = initial_perm[hashes >> np.uint64(64 - _SLOT_BITS)]
    minima = np.full(settings.coordinates, 2**_SLOT_BITS, np.int32)
    for start in range(0, len(slots), _SHINGLES_PER_STEP):
        np.minimum(
            minima,
            shifted_perms[slots[start : start + _SHINGLES_PER_STEP]].min(axis=0),
            out=minima,
        )
    return minima


@lru_cache(maxsize=1)
def permutations(seed: int, coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and a view whose column k is the second permutation shifted by k."""
    rng = np.random.default_rng(seed)
    first, second = (rng.permutation(2**_SLOT_BITS).astype(np.int32) for _ in range(2))
    return first, np.lib.stride_tricks.sliding_window_view(
        np.append(second, second[: coordinates - 1]), coordinates
    )


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> Columns:
    """Compute each text's shingle count, shingle set digest and b-bit MinHash signature.

    Only the lowest byte of each coordinate is kept (Li and König, 2010), which can only add matches.
    """
    shingle_sets = [
        shingles(text, settings.shingle_words) for text in texts.to_pylist()
    ]
    signatures = [
        signature(hashes, settings).astype(np.uint8).tobytes()
        for hashes in shingle_sets
    ]
    return (
        list(map(len, shingle_sets)),
        [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
        signatures,
    )


def _deduplicate_exact(
    sketches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-ID document for each distinct shingle set, and the links to its duplicates."""
    aggregates = (F.min("id").alias("a"), F.count("*").alias("n"), salts_used("id"))
    unique_sets = scratch.store(
        sketches.groupBy("digest", "signature").agg(*aggregates)
    )
    duplicated_sets = unique_sets.filter(F.col("n") > 1).select("digest", "a", "salts")
    links = join_summary(
        sketches.select("digest", F.col("id").alias("b")),
        duplicated_sets,
        ["digest"],
        "b",
    )
    return unique_sets.select(
        F.col("a").alias("id"), "digest", "signature"
    ), links.select("a", "b")


def _with_shared_buckets(
    unique_docs: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return documents that share an LSH bucket, with their ``buckets`` (at most one per band) and signature.

    Buckets with identical members are deduplicated. A document's ``centrality`` is the total size of its
    shared buckets, which is highest at the centre of a near-duplicate cluster.
    """
    width = settings.band_rows
    bands = (
        F.substring("signature", start + 1, width)
        for start in range(0, settings.coordinates, width)
    )
    bucket_keys = (
        F.xxhash64(F.lit(band_index), band) for band_index, band in enumerate(bands)
    )
    banded = unique_docs.select(
        "id", "digest", F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    members_hash = F.bit_xor(F.xxhash64("digest")).alias("roster")
    shared = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), members_hash, salts_used("id"))
        .filter("size > 1")
    )
    by_membership = shared.groupBy("roster", "size", "salts")
    unique_buckets = by_membership.agg(
        F.min("bucket").alias("bucket"), F.sum("size").alias("met")
    )
    return (
        join_summary(banded.drop("digest"), unique_buckets, ["bucket"], "id")
        .groupBy("id")
        .agg(F.collect_set("bucket").alias("buckets"), F.sum("met").alias("centrality"))
        .join(unique_docs.select("id", F.col("signature").alias("payload")), "id")
        .select("*", settings.block.load(F.lit(settings.coordinates)))
    )


def _split_oversized_groups(
    members: DataFrame, settings: MinHashSettings, scratch: ScratchSpace
) -> DataFrame:
    """Split groups larger than a block by prefix filtering, preserving all similar pairs (Chaudhuri et al., 2006).

    Shingles are ranked by document frequency within a group. The intersection of two texts ranks at or
    above their rarest common shingle, so for a similar pair that fraction of each text meets the threshold.
    A text is therefore linked only through shingles rare enough to satisfy this, and dropped if it has none.
    Shingles that occur in exactly the same texts are ranked as one entry, with their count as its ``weight``.
    """
    group_loads = members.groupBy("group").agg(F.sum("load").alias("blocks"))
    oversized = scratch.store(group_loads.filter(F.col("blocks") > 1).select("group"))
    if oversized.isEmpty():
        return members
    oversized = broadcast_if_small(oversized)
    to_split = members.join(oversized, "group", "left_semi")

    texts = to_split.select(
        "payload", "group", "id", F.xxhash64("id", "payload").alias("holder")
    )
    schema = "group long, id long, holder long, size long, shingle long"
    postings = map_batches(
        texts, schema, partial(_explode_shingles, settings.shingle_words)
    )
    postings = postings.withColumn("shingle", F.xxhash64("group", "shingle"))
    aggregates = (
        F.count("*").alias("holders"),
        F.bit_xor("holder").alias("roster"),
        F.min("id").alias("a"),
    )
    shared = (
        postings.groupBy("shingle")
        .agg(*aggregates, salts_used("id"))
        .filter("holders > 1")
    )
    by_membership = shared.groupBy("holders", "roster", "a", "salts")
    stats = scratch.store(
        by_membership.agg(
            F.min("shingle").alias("shingle"), F.count("*").alias("weight")
        ).drop("roster")
    )

    if fits_broadcast(stats):
        weighted_postings = postings.join(F.broadcast(stats.drop("salts")), "shingle")
    else:
        weighted_postings = join_summary(
            postings, stats.hint("merge"), ["shingle"], "id"
        )
    frequency_window = Window.partitionBy("holder").orderBy(
        F.desc("holders"), "shingle"
    )
    weighted_postings = weighted_postings.withColumn(
        "above", F.sum("weight").over(frequency_window)
    )
    prefix_postings = weighted_postings.filter(
        100 * F.col("above") >= settings.threshold_percent * F.col("size")
    )
    subgroups = label_components(
        prefix_postings.select("a", F.col("id").alias("b")).distinct(), scratch
    )
    regrouped = scratch.store(
        to_split.drop("group").join(
            subgroups.withColumnRenamed("component_id", "group"), "id"
        )
    )
    return members.join(oversized, "group", "left_anti").unionByName(regrouped)


def _explode_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Explode each ``payload`` into one row per shingle: the other columns, the set size and the shingle hash."""
    for chunk in (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in iter_slices(batch["payload"])
    ):
        shingle_sets = [
            shingles(text, shingle_words) for text in chunk["payload"].to_pylist()
        ]
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        doc_columns = [
            *(column.to_numpy() for column in chunk.drop_columns("payload").columns),
            sizes,
        ]
        yield *(np.repeat(values, sizes) for values in doc_columns), np.concatenate(
            shingle_sets
        ).view(np.int64)


def _is_similar_to_hub(
    settings: MinHashSettings, texts: pa.Array, hubs: pa.Array
) -> np.ndarray:
    encoded_hubs = hubs.dictionary_encode()
    is_similar = np.zeros(len(texts), bool)
    for code in range(len(encoded_hubs.dictionary)):
        rows = np.flatnonzero(encoded_hubs.indices.to_numpy() == code)
        matcher = _set_matcher(
            settings,
            pa.concat_arrays(
                [texts.take(rows), encoded_hubs.dictionary[code : code + 1]]
            ),
        )
        is_similar[rows[matcher(len(rows), np.arange(len(rows)))]] = True
    return is_similar


def _build_links(
    tiling: Tiling, make_matcher: Callable[[pa.Array], Matcher]
) -> DataFrame:
    """Build ``a``-``b`` links from ``tiling.settled`` members to their hubs, plus a spanning forest per tile."""

    def link_tile(tile: pa.RecordBatch) -> Sequence[np.ndarray]:
        return (
            tile["id"]
            .to_numpy()[spanning_forest(len(tile), make_matcher(tile["payload"]))]
            .T
        )

    tile_links = map_groups(
        tiling.tiles.select(*TILE_KEYS, "id", "payload"),
        TILE_KEYS,
        "a long, b long",
        link_tile,
    )
    return tile_links.union(tiling.settled.select("hub", "id"))


def _min_signature_matches(settings: MinHashSettings) -> int:
    """Return how many coordinates must match, given the allowed false negative rate at the threshold."""
    n = settings.coordinates
    p = settings.threshold_percent / 100
    binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
    return sum(
        cdf <= _SIGNATURE_FALSE_NEGATIVE_RATE for cdf in accumulate(binomial_pmf)
    )


def _signature_matcher(least_agreement: int, payloads: pa.Array) -> Matcher:
    signatures = flatten_utf8(payloads)[0].reshape(len(payloads), -1)

    def find_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        match_counts = (
            (signatures[candidates] == signatures[row])
            .view(np.uint8)
            .sum(axis=1, dtype=np.uint16)
        )
        return candidates[match_counts >= least_agreement]

    return find_similar


def _set_matcher(settings: MinHashSettings, texts: pa.Array) -> Matcher:
    """Build a matcher that compares shingle sets by exact Jaccard similarity.

    Shingles unique to one text in the tile cannot be in an intersection, so texts with too many are pruned early.
    """
    shingle_sets = [
        shingles(text, settings.shingle_words) for text in texts.to_pylist()
    ]
    sizes = np.array([len(hashes) for hashes in shingle_sets])
    _, codes, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    shared_codes = [
        doc_codes[doc_freqs[doc_codes] > 1]
        for doc_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    shared_sizes = np.array([len(doc_codes) for doc_codes in shared_codes])
    in_row = np.zeros(len(doc_freqs), bool)

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlap
            >= settings.threshold_percent * (sizes[row] + sizes[candidates] - overlap)
        ]

    def find_similar(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_jaccard(
            row, candidates, np.minimum(shared_sizes[row], shared_sizes[candidates])
        )
        if not len(candidates):
            return candidates
        in_row[shared_codes[row]] = True
        is_common = in_row[
            np.concatenate(
                [shared_codes[candidate] for candidate in candidates.tolist()]
            )
        ]
        in_row[shared_codes[row]] = False
        return filter_by_jaccard(
            row,
            candidates,
            np.add.reduceat(
                is_common,
                lengths_to_bounds(shared_sizes[candidates])[:-1],
                dtype=np.int64,
            ),
        )

    return find_similar
