"""Test text and vector near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import minhash, queries, queries_sql, vector_dedup
from skyledger.llm.components import label_components
from skyledger.llm.tiles import BlockSize, cut_into_tiles
from skyledger.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    find_component_ids,
)
from tests.stopping import simulate_executor_loss_before

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def shingle_set(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def mutate_text(text, num_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def assert_matches_sql(result, sql, table_name, path):
    connection = duckdb.connect()
    connection.read_parquet(path).create_view(table_name)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())


def test_minhash_matches_brute_force_when_groups_exceed_block_size(spark, monkeypatch):
    simulate_executor_loss_before(spark, monkeypatch, ScratchSpace, "store")
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\n\twords ",
        "Ünï",
        "ünï",
        "a b c d",
        "a b c d e",
    ]
    texts += [LONG_TEXT, mutate_text(LONG_TEXT, 100, rng), *[generate_text(1, 40)] * 50]
    texts += [
        mutate_text(generate_text(2, 150), rng.randint(0, 8), rng) for _ in range(120)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, 25)}" for seed in range(60)
    ]
    texts += [
        " ".join(unique_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    # Threshold boundary: the first pair shares exactly 75 of 100 shingles, the second pair 74.
    texts += [
        generate_text(4, 104),
        generate_text(4, 79),
        generate_text(5, 104),
        generate_text(5, 78),
    ]
    rng.shuffle(texts)

    shingles = list(map(shingle_set, texts))
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(shingles)), 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n and 100 * n >= 75 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    component_ids = find_component_ids(range(len(texts)), edges)
    docs = make_documents_df(spark, texts, id=texts, payload=texts, component_id=texts)
    rows = minhash.find_duplicates(
        docs, minhash.MinHashSettings(block=BlockSize(rows=16))
    ).collect()
    assert sorted(rows) == [
        (doc_id, len(shingles[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in component_ids.items()
    ]


@pytest.mark.parametrize("is_small", [True, False])
def test_shared_boilerplate_causes_no_tile_skew_or_missed_duplicates(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(minhash, "fits_broadcast", lambda df: is_small)
    boilerplate = generate_text(0, 64)
    rng = random.Random(1)
    texts = [
        " ".join([boilerplate, *(f"w{doc_id}x{position}" for position in range(40))])
        for doc_id in range(1500)
    ]
    # These two truncated copies share exactly 75 and 74 of their originals' 100 shingles.
    texts += [" ".join(texts[0].split()[:79]), " ".join(texts[1].split()[:78])]
    texts += [mutate_text(texts[doc_id], 1, rng) for doc_id in range(2, 12)]
    original_ids = {1500 + doc_id: doc_id for doc_id in (0, *range(2, 12))}
    tile_row_counts = []

    def tile_and_record_counts(*args):
        tiling = cut_into_tiles(*args)
        tile_row_counts.append(
            tuple(
                tiling.tiles.selectExpr(
                    "count(*)", "count_if(second_block > 0)"
                ).first()
            )
        )
        return tiling

    monkeypatch.setattr(minhash, "cut_into_tiles", tile_and_record_counts)
    result = minhash.find_duplicates(
        make_documents_df(spark, texts),
        minhash.MinHashSettings(block=BlockSize(rows=32)),
    )
    assert (
        dict(result.filter("NOT kept").select("doc_id", "component_id").collect())
        == original_ids
    )
    (_, replicated_signatures), (compared_texts, replicated_texts) = tile_row_counts
    assert replicated_signatures == replicated_texts == 0 and compared_texts <= 24


def test_text_query_matches_sql(spark, small_dir):
    result = queries.text_duplicates(spark, small_dir)
    assert_matches_sql(
        result,
        queries_sql.TEXT_DUPLICATES,
        "documents",
        f"{small_dir}/documents.parquet",
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, ["a b", "a b", "A  B", "a b", None, None], [1, 1, 2, None, 3, 4]
    )
    conflicting_df = docs.selectExpr("1 AS kept", "2 AS kept", "3 AS count", "*")
    expected = [(1, "a b"), (None, "a b"), (3, None), (4, None)]
    assert Counter(
        map(tuple, minhash.drop_duplicates(conflicting_df).collect())
    ) == Counter((1, 2, 3, *row) for row in expected)


def test_signature_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    settings = minhash.MinHashSettings()
    initial, shifted = minhash.permutations(settings.seed, settings.coordinates)
    assert np.array_equal(np.sort(initial), np.sort(shifted[:, 0])) and len(
        np.unique(initial)
    ) == len(initial)
    assert np.array_equal(shifted[:, 7], np.roll(shifted[:, 0], -7))

    def compute_signature(text):
        return minhash.signature(minhash.shingles(text.encode(), 5), settings)

    estimates = [
        np.mean(
            compute_signature(generate_text(seed, 404))
            == compute_signature(generate_text(seed, 304))
        )
        for seed in range(200)
    ]
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) <= 1.15 * math.sqrt(0.75 * 0.25 / settings.coordinates)


def test_forest_recalls_brute_force_pairs_when_cells_exceed_task_size(
    spark, monkeypatch
):
    simulate_executor_loss_before(spark, monkeypatch, ScratchSpace, "store")
    rng = np.random.default_rng(0)
    base, orthogonal = np.linalg.qr(rng.normal(size=(700, 32, 2)))[0].transpose(2, 0, 1)
    cosines = rng.uniform(0.92, 0.95, (700, 1))
    cluster = base[0] + rng.normal(size=(400, 32)) * rng.uniform(0, 0.07, (400, 1))
    vectors = np.vstack(
        [
            base,
            3 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal),
            cluster,
            [cluster[0]] * 30,
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    component_ids = find_component_ids(range(len(vectors)), zip(*np.nonzero(adjacency)))

    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "embedding": vectors.tolist()})
    )
    settings = vector_dedup.ForestSettings(
        leaf_rows=32, cell_rows=300, block=BlockSize(rows=64)
    )
    rows = collect_by_id(vector_dedup.find_duplicates(df, settings=settings), "vec_id")
    degrees = np.array([rows[vec_id].n_links for vec_id in component_ids])
    expected_degrees = adjacency.sum(axis=1) - 1
    assert all(degrees <= expected_degrees) and all(
        component_ids[row.component_id] == component_ids[row.vec_id]
        for row in rows.values()
    )
    assert (
        degrees[expected_degrees == 1].mean() >= 0.99
    ), "recall of lone pairs close to the threshold"
    assert degrees.sum() >= 0.999 * expected_degrees.sum()
    assert (
        np.mean(
            [row.component_id == component_ids[vec_id] for vec_id, row in rows.items()]
        )
        >= 0.99
    )


def test_deep_trees_reach_the_expected_recall(spark):
    num_pairs, rng = 10_000, np.random.default_rng(3)
    base, orthogonal = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    vectors = np.vstack([base, 0.9301 * base + math.sqrt(1 - 0.9301**2) * orthogonal])
    df = spark.createDataFrame(
        pa.table({"vec_id": range(2 * num_pairs), "embedding": vectors.tolist()})
    )
    settings = vector_dedup.ForestSettings(
        trees=2, leaf_rows=32, cell_rows=2000, sample_rows=1000
    )
    recall = (
        vector_dedup.find_duplicates(df, settings=settings).filter("NOT kept").count()
        / num_pairs
    )
    assert -0.01 <= recall - settings.expected_recall(2 * num_pairs) <= 0.06
    assert vector_dedup.ForestSettings().expected_recall(10**10) >= 0.95


@pytest.mark.parametrize(
    "setting", [{"spill": 1.0}, {"spill": -0.1}, {"trees": 0}, {"sample_rows": 0}]
)
def test_rejects_invalid_forest_settings(setting):
    with pytest.raises(ValueError, match="must lie in"):
        vector_dedup.ForestSettings(**setting)


@pytest.mark.parametrize("length", [1, 2, 64, 3000])
def test_quantized_sketch_stays_within_angular_error_bound(length):
    rng = np.random.default_rng(length)
    worst_case_vector = np.append(127, np.full(length - 1, 0.4999))
    vectors = np.vstack(
        [
            rng.normal(size=(200, length)),
            rng.standard_cauchy((200, length)),
            worst_case_vector,
        ]
    )
    sketches = vector_dedup.quantize_vectors(pa.array(vectors.tolist()))
    unit_vectors, error_bounds = vector_dedup.dequantize_sketches(sketches)
    cosines = (unit_vectors * vectors).sum(axis=1) / np.linalg.norm(vectors, axis=1)
    assert {len(sketch) for sketch in sketches.to_pylist()} == {length}
    assert all(cosines >= np.cos(error_bounds) - 1e-12)


def test_borderline_pairs_use_exact_cosine_similarity(spark):
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.normal(size=(100, 64, 2)))[0].transpose(2, 0, 1)
    above_threshold = np.arange(100) % 2 == 0
    cosines = np.where(above_threshold, 0.93 + 1e-10, 0.93 - 1e-10)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    df = spark.createDataFrame(
        pa.table({"vec_id": range(200), "embedding": vectors.tolist()})
    )
    expected = [
        (
            (vec_id, 1, vec_id % 100, vec_id < 100)
            if above_threshold[vec_id % 100]
            else (vec_id, 0, vec_id, True)
        )
        for vec_id in range(200)
    ]
    assert sorted(vector_dedup.find_duplicates(df).collect()) == expected


def test_duplicate_ids_resolve_to_a_single_vector(spark):
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [0.0, 1.0], 1),
        (1, None, 1),
        (2, [1.0, 0.1], 1),
        (3, [0.1, 1.0], 1),
    ]
    actual = sorted(
        map(
            tuple,
            vector_dedup.find_duplicates(
                spark.createDataFrame(rows, VECTOR_SCHEMA)
            ).collect(),
        )
    )
    assert actual[:3] == [(1, 1, 1, True)] * 3
    assert actual[3:] in (
        [(2, 1, 1, False), (3, 0, 3, True)],
        [(2, 0, 2, True), (3, 1, 1, False)],
    )


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (3, [1e300, 1e300], 1),
        (4, [1e-310] * 2, 1),
    ]
    expected += [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (4, 3, 1, False),
    ]
    df = spark.createDataFrame([*rows, (None, [1.0, 1.0], 1)], VECTOR_SCHEMA)
    conflicting_df = df.withColumns(
        {name: F.lit("clashing") for name in ("id", "scope", "n_links")}
    )
    actual = vector_dedup.find_duplicates(conflicting_df, within="label").collect()
    assert Counter(map(tuple, actual)) == Counter([*expected, (None, 0, None, True)])


def test_vector_query_matches_sql(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 300)] + rng.normal(
        0, 0.25, (300, 16)
    )
    rows = [
        (vec_id, vector, vec_id % 3) for vec_id, vector in enumerate(vectors.tolist())
    ]
    spark.createDataFrame(rows, VECTOR_SCHEMA.replace("double", "float")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = queries.embedding_duplicates(spark, str(tmp_path))
    parquet_glob = f"{tmp_path}/embeddings.parquet/*.parquet"
    assert_matches_sql(
        result, queries_sql.EMBEDDING_DUPLICATES, "embeddings", parquet_glob
    )


def test_empty_table_has_no_duplicate_vectors(spark):
    assert (
        vector_dedup.find_duplicates(spark.createDataFrame([], VECTOR_SCHEMA)).collect()
        == []
    )


def test_labels_connected_components_across_tasks(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-(2**62), 2**62, 2**20), 400)
    chain = zip(ids[:150], ids[1:150])
    star = ((ids[200], leaf) for leaf in ids[201:350])
    edges = [*chain, *star, *zip(ids[350::2], ids[351::2])]
    rng.shuffle(edges)
    with ScratchSpace(spark) as scratch:
        components_df = label_components(
            spark.createDataFrame(edges, "a long, b long"), scratch, links_per_task=70
        )
        assert dict(components_df.collect()) == find_component_ids(
            {node for edge in edges for node in edge}, edges
        )


def test_bounded_tiles_cover_each_pair_once_unless_both_members_match_hub(spark):
    rows = [
        (int(i >= 200), i, b"close" if i % 10 < 8 else b"far", 0.05, 0)
        for i in range(205)
    ]
    members = spark.createDataFrame(
        rows, "group long, id long, payload binary, load double, centrality long"
    )
    with ScratchSpace(spark) as scratch:
        tiling = cut_into_tiles(
            members,
            lambda payloads, hubs: np.equal(payloads.to_pylist(), hubs.to_pylist()),
            scratch,
        )
        tile_rows = tiling.tiles.collect()
        hub_matched_ids = {row.id for row in tiling.settled.collect()}
    tiles = defaultdict(list)
    for row in tile_rows:
        tiles[row.group, row.first_block, row.second_block].append(row)
    pair_counts = Counter(
        frozenset((left.id, right.id))
        for (_, *blocks), tile in tiles.items()
        for left, right in combinations(tile, 2)
        if sorted((left.block, right.block)) == blocks
    )
    pairs = (
        frozenset(pair)
        for group in (range(200), range(200, 205))
        for pair in combinations(group, 2)
    )
    assert len(hub_matched_ids) == 160 and max(map(len, tiles.values())) <= 60
    assert pair_counts == Counter(pair for pair in pairs if not pair <= hub_matched_ids)
