"""Tests for SentencePiece encoding against the sentencepiece library and a brute-force reference."""

from __future__ import annotations

import itertools
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from skyledger.llm import queries, sentence_pieces
from skyledger.llm.memo import MemoCache
from skyledger.llm.sentence_pieces import SentencePieceModel, StreamingViterbi
from skyledger.llm.tokens import vocabulary_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_table,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(vocabulary_file("piece_bpe_32k.model"))
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel()


def test_query_token_ids_match_library_and_round_trip(spark, small_dir, library):
    rows = collect_by_id(queries.sentencepiece_ids(spark, small_dir))
    expected = {
        doc["doc_id"]: library.encode(doc["text"])
        for doc in read_sample_table(small_dir, "documents")
    }
    assert {doc_id: row.ids for doc_id, row in rows.items()} == expected
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in rows.values())


def test_edge_case_texts_round_trip(spark, library):
    for row in sentence_pieces.decode(
        sentence_pieces.encode(make_documents_df(spark, [*EDGE_CASE_TEXTS, "a▁b"]))
    ).collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")
    checked_rows = sentence_pieces.encode_with_round_trip_check(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "a▁b"])
    ).collect()
    assert [row.text for row in checked_rows if not row.round_trip] == ["a▁b"]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text() | st.text("ab .-=\nthein", max_size=200), min_size=1, max_size=4)
)
def test_bpe_encoding_matches_library_on_arbitrary_text(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_encoding_matches_library(tmp_path):
    # Use the public vocabulary with synthetic scores that are exactly representable in float32.
    rng = random.Random(0)
    proto = ModelProto.FromString(vocabulary_file("piece_bpe_32k.model").read_bytes())
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(4096, 40_000) / 4096
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    texts = [generate_text(seed, 30) for seed in range(20)] + [
        "naïve 😀 \U00020000 internationalisation"
    ]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert SentencePieceModel(path).encode(pa.array(texts)).to_pylist() == expected


def test_viterbi_finds_highest_scoring_segmentation():
    rng = random.Random(1)
    pieces = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("ab", repeat=size)
    ]
    for _ in range(30):
        scores = {
            piece: -rng.randint(1, 30)
            for piece in pieces
            if len(piece) == 1 or rng.random() < 0.6
        }

        @cache
        def get_best_score(suffix):
            candidates = [
                score + get_best_score(suffix[len(piece) :])
                for piece, score in scores.items()
                if suffix.startswith(piece)
            ]
            return max(candidates, default=0)

        text = "".join(rng.choices("ab", k=120))
        segmentation = list(StreamingViterbi(scores, by_merges=False).pieces(text))
        assert "".join(segmentation) == text
        assert sum(scores[piece] for piece in segmentation) == get_best_score(text)


@pytest.mark.parametrize("by_merges", [False, True])
def test_viterbi_emits_pieces_incrementally_on_unbounded_input(by_merges):
    chars_read = itertools.count()
    char_stream = (letter for letter, _ in zip(itertools.cycle("abc"), chars_read))
    viterbi = StreamingViterbi(
        {"a": -5, "b": -5, "c": -5, "ab": -1, "abc": -2}, by_merges
    )
    assert list(itertools.islice(viterbi.pieces(char_stream), 1000)) == ["abc"] * 1000
    assert next(chars_read) <= 3000 + 3 * 3


def test_invalid_ids_decode_to_placeholders(spark, library):
    word_ids = library.encode("hi")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None],
        [*word_ids, 32_000],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded_df = sentence_pieces.decode(
        spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    )
    assert [row.decoded for _, row in sorted(collect_by_id(decoded_df).items())] == [
        "",
        "",
        "hi",
        "hi ⁇ ",
        "hi ⁇ ",
        "�",
    ]


def test_memo_cache_returns_same_results_after_eviction():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int32())

    words = pa.array([b"a", b"bb", b"a", b"ccc"], pa.large_binary())
    for capacity, expected_misses in ((1000, 3), (10, 6)):
        cache_misses.clear()
        memo = MemoCache(compute_lengths, capacity)
        assert memo(words).to_pylist() == memo(words).to_pylist() == [1, 2, 1, 3]
        assert len(cache_misses) == expected_misses
