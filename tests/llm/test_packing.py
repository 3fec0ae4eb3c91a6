"""Test tokenization, chunking and packing against the reference tokenizer and sequential best-fit decreasing."""

from __future__ import annotations

import bisect
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import packing, queries, token_shards
from skyledger.llm.tokens import DocumentEncoder, vocabulary_file
from skyledger.sources.scratch import ScratchSpace
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_table,
)
from tests.stopping import simulate_executor_loss_before


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder()


def encode_texts(encoder, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    chunks = (
        ids
        for encoded_batch in encoder.pieces([batch], 10**9)
        for ids in encoded_batch.ids.to_pylist()
    )
    return [np.frombuffer(ids, "<u4").tolist() for ids in chunks]


def best_fit_remaining_capacities(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(remaining, length)
        bisect.insort(
            remaining,
            (remaining.pop(index) if index < len(remaining) else capacity) - length,
        )
    return remaining


def count_contiguous_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    return len(sequences)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from([*"as'.,1é \n\t\xa0 😀", "  ", "<|endoftext|>"])).map(
            "".join
        )
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, ["x", *texts]) == [
        ids_of(text) for text in ["x", *texts]
    ]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = vocabulary_file("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(DocumentEncoder(path, end_id=49_407), texts) == [
        [*encoding.ids, 49_407] for encoding in expected
    ]


def test_query_packs_all_tokens_as_efficiently_as_sequential_best_fit(
    spark, small_dir, ids_of
):
    rows = queries.packed_pieces(spark, small_dir).collect()
    expected = []
    for doc in read_sample_table(small_dir, "documents"):
        ids = np.array(ids_of(doc["text"]), "<u4")
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *reversed(range(len(ids), 0, -1024))])
        ):
            expected.append(
                (
                    doc["doc_id"],
                    chunk_index,
                    start,
                    end - start,
                    zlib.crc32(ids[start:end].tobytes()),
                )
            )
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    ) == sorted(expected)
    assert (
        count_contiguous_sequences(rows, 1024)
        <= len(best_fit_remaining_capacities([row.length for row in rows], 1024)) + 1
    )


def test_tiny_and_equal_length_chunks_pack_in_few_supersteps_despite_executor_loss(
    spark, monkeypatch
):
    supersteps = simulate_executor_loss_before(
        spark, monkeypatch, ScratchSpace, "store"
    )
    lengths = [1] * 3000 + [70] * 40 + [35] * 90 + [100, 0, 101, None]
    chunks_df = spark.createDataFrame(
        [(length, "x", "y", "z") for length in lengths],
        ["length", "key", "row", "offset"],
    )
    rows = packing.assign_sequences(chunks_df, 100).collect()

    assert Counter((row.length, row.key, row.row) for row in rows) == Counter(
        (length, "x", "y") for length in lengths
    )
    assert {
        row.length for row in rows if row.sequence_id is None and row.offset is None
    } == {0, 101, None}
    assigned_rows = [row for row in rows if row.sequence_id is not None]
    assert count_contiguous_sequences(assigned_rows, 100) == len(
        best_fit_remaining_capacities(lengths[:-3], 100)
    )
    assert len(supersteps) <= 5


def test_edge_case_documents_round_trip_through_packing(spark, ids_of):
    texts = [None, "", generate_text(1, 900), generate_text(1, 900), "no id"]
    ids = [0, 1, 2, 2, None]
    packed = packing.pack_documents(
        make_documents_df(spark, texts, ids).withColumn("length", F.lit("clashing")), 64
    )
    rows = packed.collect()
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed).collect()
    }
    assert count_contiguous_sequences(rows, 64) == len(sequences)
    assert sum(row.length for row in rows) == sum(len(ids_of(text)) for text in texts)
    for row in rows:
        chunk_tokens = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[
            row.offset :
        ][: row.length]
        assert (
            chunk_tokens.tolist()
            == ids_of(texts[ids.index(row.doc_id)])[row.start :][: row.length]
        )


def test_empty_table_produces_no_sequences_or_shards(spark, tmp_path):
    assert packing.pack_documents(make_documents_df(spark, [])).collect() == []
    assert (
        token_shards.write_shards(make_documents_df(spark, []), str(tmp_path)).collect()
        == []
    )
    assert token_shards.read_sequences(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_sorted_list_reference(capacity):
    lengths = np.array(random.Random(capacity).choices(range(1, capacity + 1), k=500))
    offsets = token_shards.best_fit_decreasing(lengths, capacity)
    positions = [
        position
        for offset, length in zip(offsets, lengths)
        for position in range(offset, offset + length)
    ]
    assert len(set(positions)) == len(positions) and all(
        offsets % capacity + lengths <= capacity
    )
    assert sorted(
        capacity - np.bincount(offsets // capacity, lengths)
    ) == best_fit_remaining_capacities(lengths, capacity)


@pytest.mark.parametrize(("padding_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_documents_round_trip_through_shards(
    spark, tmp_path, ids_of, padding_id, id_type
):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(generate_text(seed, 7 * seed) for seed in range(30)),
        "twice",
        "twice",
        "no id",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    docs = make_documents_df(spark, texts, ids, ids_=texts, length=texts)
    output_dir = str(tmp_path / "with space")
    manifest = token_shards.write_shards(
        docs, output_dir, 128, padding_id=padding_id, shard_tokens=100_000
    ).collect()

    chunks_by_doc = defaultdict(list)
    for row in token_shards.read_sequences(spark, output_dir).collect():
        input_ids = np.frombuffer(row.input_ids, id_type)
        positions = np.frombuffer(row.position_ids, "<u2")
        assert (len(input_ids), row.cu_seqlens[0], row.cu_seqlens[-1]) == (
            128,
            0,
            row.n_tokens,
        )
        assert set(input_ids[row.n_tokens :]) <= {padding_id}
        for doc_id, doc_offset, (start, end) in zip(
            row.doc_ids, row.starts, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            chunks_by_doc[doc_id].append((doc_offset, input_ids[start:end].tolist()))
    restored = {
        doc_id: [token_id for _, chunk in sorted(chunks) for token_id in chunk]
        for doc_id, chunks in chunks_by_doc.items()
    }
    assert restored == {
        doc_id: ids_of(text) * ids.count(doc_id) for doc_id, text in zip(ids, texts)
    }

    assert sum(shard.n_tokens for shard in manifest) == sum(map(len, restored.values()))
    for shard in manifest:
        with np.load(f"{output_dir}/{shard.file}") as arrays:
            assert (
                arrays["input_ids"].shape
                == arrays["position_ids"].shape
                == (shard.n_sequences, 128)
            )
        assert shard.n_tokens < 100_000 + 128
    with pytest.raises(AnalysisException):
        token_shards.write_shards(docs, output_dir)
