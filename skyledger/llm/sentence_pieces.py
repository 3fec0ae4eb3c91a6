"""SentencePiece encoding with streaming Viterbi search, and decoding.

The search makes a single pass over the text. For each character boundary it stores a backpointer for
the best path ending there. Lookback is limited to the maximum piece length, so only paths ending
within that window remain active. Once all active paths converge on a boundary, the token ids before
it are final: they are committed and their backpointers are discarded.

In a unigram model, the best path maximises the sum of piece scores. A BPE model uses merge ranks
instead, but a sequence of pieces is its encoding if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023). The search allows only those transitions, so it
produces exactly the same ids as the merge algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from skyledger.llm.memo import MemoCache, byte_pairs, encode_by_segment
from skyledger.llm.tasks import (
    Columns,
    add_columns,
    lengths_to_bounds,
    unflatten_bytes,
    flatten_utf8,
    normalized_text,
)
from skyledger.llm.tokens import vocabulary_file

_PIECE = ModelProto.SentencePiece
# SentencePiece's space marker, and the penalty subtracted from the lowest piece score for unknown characters.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHED_STEPS = 2**18


class StreamingViterbi:
    """Segments a character stream into pieces from a scored vocabulary."""

    def __init__(self, scores: dict[str, float], by_merges: bool) -> None:
        self._scores = scores
        self._by_merges = by_merges
        self._window = max(map(len, scores))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # Intern the prefixes so that the caches share one copy of each string.
        self._prefixes = {
            (prefix := piece[:end]): prefix
            for piece in scores
            for end in range(len(piece) + 1)
        }
        self._advance = lru_cache(_CACHED_STEPS)(self._pieces_ending)
        self._may_follow = lru_cache(_CACHED_STEPS)(self._stay_apart)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece once it is final. Out-of-vocabulary characters become single-character pieces."""
        advance = self._advance
        is_valid_transition = self._may_follow
        window = self._window
        # Both lists start at the last committed boundary. A piece's length serves as its backpointer.
        last_pieces, path_scores, suffix = [""], [0.0], ""
        for character in characters:
            suffix, candidates = advance(suffix + character)
            if self._by_merges:
                for piece, offset, score in candidates:
                    if -offset <= len(last_pieces) and is_valid_transition(
                        last_pieces[offset], piece
                    ):
                        break
            else:
                paths = (
                    (path_scores[offset] + score, -offset, piece)
                    for piece, offset, score in candidates
                )
                score, _, piece = max(paths)
            last_pieces.append(piece)
            path_scores.append(score)
            if len(last_pieces) > 2 * window and (
                boundary := self._convergence(last_pieces)
            ):
                yield from self._path_to(boundary, last_pieces)
                del last_pieces[:boundary], path_scores[:boundary]
        yield from self._path_to(len(last_pieces) - 1, last_pieces)

    def _convergence(self, last_pieces: list[str]) -> int:
        """Return the latest boundary at or before the window start that no later backpointer crosses."""
        boundary = len(last_pieces) - self._window
        end = len(last_pieces) - 1
        while end > boundary > 0:
            boundary = min(boundary, end - len(last_pieces[end]))
            end -= 1
        return max(boundary, 0)

    @staticmethod
    def _path_to(boundary: int, last_pieces: list[str]) -> list[str]:
        path = []
        while boundary > 0:
            path.append(last_pieces[boundary])
            boundary -= len(last_pieces[boundary])
        return path[::-1]

    def _pieces_ending(
        self, text: str
    ) -> tuple[str, tuple[tuple[str, int, float], ...]]:
        """Return the longest suffix that is a piece prefix, and the pieces that end ``text``, longest first."""
        suffixes = [
            self._prefixes[text[start:]]
            for start in range(len(text) + 1)
            if text[start:] in self._prefixes
        ]
        pieces = [
            suffix for suffix in suffixes if len(suffix) > 1 and suffix in self._scores
        ] + [text[-1]]
        return suffixes[0], tuple(
            (p, -len(p), self._scores.get(p, self._unknown_score)) for p in pieces
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE merges (highest score first, leftmost on ties) reproduce the two pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        merge_scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
            del merge_scores[index]
            if index > 0:
                merge_scores[index - 1] = get_score(
                    symbols[index - 1] + symbols[index], -math.inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(
                    symbols[index] + symbols[index + 1], -math.inf
                )
        return symbols[-1] == right


class SentencePieceModel:
    """A unigram or BPE model loaded from a file. Requires byte fallback and no user-defined pieces."""

    def __init__(self, model_file: str | Path | None = None) -> None:
        self._serialized = Path(
            model_file or vocabulary_file("piece_bpe_32k.model")
        ).read_bytes()
        model = ModelProto.FromString(self._serialized)
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not trainer_spec.byte_fallback
        ):
            raise ValueError(
                "Only unigram and BPE models with byte fallback are supported."
            )
        if any(
            piece.type in (_PIECE.USER_DEFINED, _PIECE.UNUSED) for piece in model.pieces
        ):
            raise ValueError(
                "Models with user-defined or unused pieces are not supported."
            )
        self._by_merges = trainer_spec.model_type == TrainerSpec.BPE
        self._adds_space = normalizer_spec.add_dummy_prefix
        self._unknown_id = trainer_spec.unk_id
        self._scores: dict[str, float] = {}
        self._piece_ids: dict[str, tuple[int]] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces = [b""] * len(model.pieces)
        self._surfaces[trainer_spec.unk_id] = trainer_spec.unk_surface.encode()
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == _PIECE.NORMAL:
                text = piece.piece.replace(_SPACE_MARK, " ")
                self._scores[text], self._piece_ids[text] = piece.score, (piece_id,)
                self._surfaces[piece_id] = text.encode()
            elif piece.type == _PIECE.BYTE:
                byte = int(piece.piece.strip("<>"), 16)
                self._byte_ids[byte], self._surfaces[piece_id] = piece_id, bytes([byte])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalize = self._normalizer.normalize
        marker = _SPACE_MARK.encode()
        normalized = [
            normalize(text).replace(marker, b" ")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data, bounds = flatten_utf8(pa.array(normalized, pa.large_binary()))
        can_split = np.zeros(len(data), bool)
        can_split[1:] = self._in_no_piece[byte_pairs(data)]
        return encode_by_segment(data, bounds, can_split, self._memo)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self._unknown_id,
        )
        data, piece_bounds = flatten_utf8(self._surface_array.take(flat_ids))
        texts = unflatten_bytes(
            data,
            piece_bounds[
                lengths_to_bounds(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        if not self._adds_space:
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _search(self, segments: pa.Array) -> pa.ListArray:
        ids: list[int] = []
        bounds = [0]
        get_piece_ids = self._piece_ids.get
        tokenize = self._viterbi.pieces
        for segment in segments.cast(pa.large_string()).to_numpy(zero_copy_only=False):
            for piece in tokenize(segment):
                ids += get_piece_ids(piece) or [
                    self._byte_ids[byte] for byte in piece.encode()
                ]
            bounds.append(len(ids))
        return pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32()))

    @cached_property
    def _in_no_piece(self) -> np.ndarray:
        """Lookup table of byte pairs that span a character boundary and do not occur in any piece.

        All paths converge between these bytes regardless of context, so the search result for each
        segment between two such split points can be cached.
        """
        table = np.ones((256, 256), bool)
        table[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            table[first, second] = False
        return table.ravel()

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        return StreamingViterbi(self._scores, self._by_merges)

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._search)

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())


def encode(docs: DataFrame, model_file: str | Path | None = None) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, without BOS or EOS tokens.

    Null or empty text produces no ids. Rows are encoded independently, regardless of other columns
    or duplicates. An existing ``ids`` column is overwritten. Empty input returns an empty DataFrame.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_file))
    return add_columns(
        docs,
        "ids array<int>",
        lambda texts: [model.value.encode(texts)],
        normalized_text(),
    )


def encode_with_round_trip_check(
    docs: DataFrame, model_file: str | Path | None = None
) -> DataFrame:
    """Add ``ids`` as in `encode`, plus ``round_trip``: whether decoding reproduces the text exactly.

    Both steps run in one Python worker, which uses less memory than chaining `encode` and `decode`.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_file))

    def encode_and_verify(texts: pa.Array) -> Columns:
        ids = model.value.encode(texts)
        return ids, pc.equal(model.value.decode(ids), texts.cast(pa.large_binary()))

    return add_columns(
        docs, "ids array<int>, round_trip boolean", encode_and_verify, normalized_text()
    )


def decode(encoded_df: DataFrame, model_file: str | Path | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, overwriting any existing column of that name.

    The result is the original text after model normalisation, which always converts U+2581 to a space.
    Null or empty arrays decode to an empty string, and control ids produce no output. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = encoded_df.sparkSession.sparkContext.broadcast(
        SentencePieceModel(model_file)
    )
    decoded_df = add_columns(
        encoded_df, "decoded binary", lambda ids: [model.value.decode(ids)], "ids"
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )
