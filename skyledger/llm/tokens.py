"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.memo import MemoCache, byte_pairs, encode_by_segment
from skyledger.llm.tasks import (
    lengths_to_bounds,
    unflatten_bytes,
    map_batches,
    iter_slices,
    flatten_utf8,
    normalized_text,
)

ID_TYPE = np.dtype("<u4")
_TEXTS_PER_CALL = 4096
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


def vocabulary_file(name: str) -> Path:
    """Resolve a vocabulary file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass the path of a vocabulary file, or set TOKENIZER_DIR to the folder of {name}."
        )
    return Path(os.environ["TOKENIZER_DIR"], name)


class Pieces(NamedTuple):
    """Columnar batch with one row per document chunk; see `cut_into_pieces`."""

    doc_id: pa.Array
    piece: np.ndarray
    start: np.ndarray
    length: np.ndarray
    ids: pa.Array


class DocumentEncoder:
    """Encodes texts with a ``tokenizers`` file, appending ``end_id`` to each as the only added special token."""

    def __init__(
        self, tokenizer_file: str | Path | None = None, end_id: int = 2
    ) -> None:
        self._definition = Path(
            tokenizer_file or vocabulary_file("byte_bpe_50k.json")
        ).read_text("utf-8")
        self.end_id = end_id

    @property
    def largest_id(self) -> int:
        """Upper bound (inclusive) on the token ids of an encoded document."""
        return max(self.end_id, *self._tokenizer.get_vocab().values())

    def pieces(
        self, batches: Iterable[pa.RecordBatch], max_tokens: int
    ) -> Iterator[Pieces]:
        """Tokenize batches of ``doc_id`` and ``text`` into chunks aligned to the end of each document."""
        for batch in batches:
            for slice_start, slice_end in iter_slices(batch["text"]):
                encoded = self._encode(batch["text"][slice_start:slice_end])
                bounds = encoded.offsets.to_numpy()
                ids = np.insert(
                    encoded.values.to_numpy().astype(ID_TYPE), bounds[1:], self.end_id
                )
                token_counts = np.diff(bounds).astype(np.int64) + 1
                chunk_counts = -(-token_counts // max_tokens)
                doc_idx = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
                chunk_idx = (
                    np.arange(len(doc_idx)) - lengths_to_bounds(chunk_counts)[doc_idx]
                )
                end = (
                    token_counts[doc_idx]
                    - (chunk_counts[doc_idx] - 1 - chunk_idx) * max_tokens
                )
                length = np.minimum(end, max_tokens)
                packed_ids = unflatten_bytes(
                    ids, lengths_to_bounds(length) * ID_TYPE.itemsize
                )
                yield Pieces(
                    batch["doc_id"].take(slice_start + doc_idx),
                    chunk_idx,
                    end - length,
                    length,
                    packed_ids,
                )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cut_tables is None:
            return self._encode_whole(texts)
        data, bounds = flatten_utf8(texts)
        pairs = byte_pairs(data)
        split_before, split_within = self._cut_tables
        can_split = np.zeros(len(data), bool)
        can_split[:-1] = split_before[pairs]
        can_split[1:] |= split_within[pairs]
        return encode_by_segment(data, bounds, can_split, self._memo)

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string()).to_pylist()
        batches = (
            strings[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(strings), _TEXTS_PER_CALL)
        )
        encode = self._tokenizer.encode_batch_fast
        ids = (
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        )
        return pa.array(ids, pa.list_(pa.int32()), size=len(strings))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._encode_whole)

    @cached_property
    def _cut_tables(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Lookup tables of the byte pairs that a plain byte-level tokenizer always splits before or within.

        Such a tokenizer splits before a space followed by a visible character, and after the last letter
        of a word. Returns None for other tokenizers, where no split point can be assumed safe.
        """
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_plain = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            not is_plain
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or config["model"].get("dropout")
        ):
            return None
        needs_context = any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if needs_context or any(" " in token["content"] for token in added_tokens):
            return None
        split_before, split_within = np.zeros((2, 256, 256), bool)
        split_before[ord(" "), ord("!") :] = True
        split_before[ord(" "), _SPACE_LEAD_BYTES] = False
        letters = list(string.ascii_letters.encode())
        split_within[letters, :128] = True
        split_within[:, letters] = False
        for token in added_tokens:
            content = np.frombuffer(token["content"].encode(), np.uint8)
            split_before[ord(" "), content[0]] = split_within[
                content[:-1], content[1:]
            ] = False
        return split_before.ravel(), split_within.ravel()


def encoder_input(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id`` and ``text`` columns expected by `DocumentEncoder.pieces`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), normalized_text().alias("text")
    )


def cut_into_pieces(
    docs: DataFrame, max_tokens: int, encoder: DocumentEncoder | None = None
) -> DataFrame:
    """Return one row per token chunk: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    A document with at most ``max_tokens`` tokens, including its end token, yields one chunk. Longer ones
    are split into chunks of that size, and only the first may be shorter. ``start`` is the chunk's token
    offset in the document. ``ids`` holds little-endian unsigned 32-bit integers.

    Null or empty text yields only the end token. Every row is treated as a document, even if its
    ``doc_id`` is null or duplicated. Other columns are ignored, and empty input yields no chunks.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1.")
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder or DocumentEncoder())
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        encoder_input(docs),
        schema,
        lambda batches: encoder_bc.value.pieces(batches, max_tokens),
    )
