"""Compression-based language identification.

Each language has a prediction by partial matching (PPM) model (Cleary and Witten, 1984) over UTF-8
bytes, with escape method C and exclusions (Moffat, 1990). A byte is encoded in the longest context in
which it was observed, after one escape from each longer known context. Counts are fixed after training,
so a byte's code length depends only on the preceding bytes and is computed once per distinct n-gram.

An n-gram is packed into an integer: a leading 1 followed by its bytes, oldest first.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.tasks import (
    Columns,
    add_columns,
    map_batches,
    flatten_utf8,
    normalized_text,
)
from skyledger.sources.scratch import ScratchSpace

UNDETERMINED = "und"
# Padding byte that never occurs in UTF-8. It provides context for a text's first bytes and is never encoded.
_START = 0xFF
_MAX_ORDER = 6
_BYTES_PER_WINDOW = 2**21


class ContextTree(NamedTuple):
    """One language's PPM contexts of every order, stored as sorted arrays with code lengths in bits."""

    grams: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from counts of distinct n-grams. ``grams`` must include every suffix of each n-gram."""
        sort_indices = np.argsort(grams)
        grams = grams[sort_indices]
        counts = counts[sort_indices]
        contexts, starts, num_symbols = np.unique(
            grams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, starts) + num_symbols
        probs = counts / np.repeat(totals, num_symbols)

        # After an escape, the context's symbols are excluded from the next shorter context. This scales all
        # remaining probabilities by the same factor, so it can be included in the escape's code length.
        lengths = np.searchsorted(
            256 ** np.arange(1, _MAX_ORDER + 2), grams, side="right"
        )
        backoff_probs = probs[np.searchsorted(grams, _last_bytes(grams, lengths - 1))]
        excluded_mass = np.add.reduceat(
            np.where(lengths > 1, backoff_probs, 1 / 256), starts
        )
        return cls(
            grams,
            -np.log2(probs),
            contexts,
            np.log2(totals / num_symbols * (1 - excluded_mass)),
        )

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(order + 1, 0, -1):
            suffixes = _last_bytes(grams[pending], length)
            indices, has_symbol = _search_sorted(self.grams, suffixes)
            bits[pending[has_symbol]] += self.symbol_bits[indices[has_symbol]]
            pending = pending[~has_symbol]
            indices, has_context = _search_sorted(
                self.contexts, suffixes[~has_symbol] >> 8
            )
            bits[pending[has_context]] += self.escape_bits[indices[has_context]]
        # Bytes unseen even in the empty context fall back to a uniform distribution.
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The maximum context length in bytes and the context trees, keyed by language."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per language and one column per text."""
        bits = np.zeros((len(self.trees), len(texts)))
        for grams, rows, starts in _iter_ngram_batches(texts, self.order):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            # Sorted lookups are several times faster.
            lookup_indices = np.argsort(unique_grams)
            lookup_indices = lookup_indices[
                unique_grams[lookup_indices] & 0xFF != _START
            ]
            gram_bits = np.zeros(len(unique_grams))
            for language_index, tree in enumerate(self.trees.values()):
                gram_bits[lookup_indices] = tree.code_lengths(
                    unique_grams[lookup_indices], self.order
                )
                bits[language_index, rows] += np.add.reduceat(gram_bits[codes], starts)
        return bits


def fit(docs: DataFrame, order: int = 4, max_entries: int = 4_000_000) -> LanguageModel:
    """Fit a model by counting the byte n-grams of each full ``text``, grouped by ``lang``.

    All documents are counted, but the model is capped at ``max_entries`` (context, symbol) pairs,
    split evenly across languages. If a language exceeds its share, its rarest contexts are pruned and
    their bytes are encoded in shorter contexts. Rows with a null ``lang`` or no text are ignored.
    Rows are not deduplicated.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must lie between 0 and {_MAX_ORDER}.")
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), normalized_text()
    )
    batch_counts = map_batches(
        labelled, "lang string, gram long, n long", partial(_count_grams, order)
    )
    suffixes = F.array(
        *(F.col("gram") % 256**length + 256**length for length in range(1, order + 2))
    )
    counts = (
        batch_counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("gram", F.explode(suffixes))
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    context_total = F.sum("n").over(Window.partitionBy("lang", F.shiftright("gram", 8)))
    with ScratchSpace(docs.sparkSession) as scratch:
        tiered_counts = scratch.store(
            counts.withColumn("tier", F.floor(F.log2(context_total)))
        )
        entries = (
            _prune_contexts(tiered_counts, max_entries)
            .select("lang", "gram", "n")
            .toArrow()
        )
    trees = {}
    for language in sorted(entries["lang"].unique().to_pylist()):
        lang_entries = entries.filter(pc.field("lang") == language)
        trees[language] = ContextTree.from_counts(
            lang_entries["gram"].to_numpy(), lang_entries["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` columns computed from the full ``text``.

    The prediction is the language with the shortest code length, with ties broken by name. ``score``
    is its posterior probability under a uniform prior. A high ``bits_per_byte`` indicates junk or a
    language missing from the training data. A text that is null or has no letters gets ``und``, 0 and
    null, as does every text if the model has no languages.

    Rows are scored independently, regardless of other columns or duplicates. Existing columns with
    these names are overwritten, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, bits_per_byte double"
    return add_columns(
        docs,
        schema,
        lambda texts: _predict(broadcast_model.value, texts),
        normalized_text(),
    )


def _predict(model: LanguageModel, texts: pa.Array) -> Columns:
    if not model.trees:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), [None] * len(texts)
    bits = model.code_lengths(texts)
    min_bits = bits.min(axis=0)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return (
        pc.if_else(
            has_letter,
            pa.array(list(model.trees)).take(bits.argmin(axis=0)),
            UNDETERMINED,
        ),
        pc.if_else(has_letter, 1 / np.exp2(min_bits - bits).sum(axis=0), 0.0),
        pc.if_else(
            has_letter,
            min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1),
            None,
        ),
    )


def _iter_ngram_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of (n-grams, source row indices, start offset of each row in the batch).

    The n-grams have ``order + 1`` bytes and no leading 1. Those ending in ``_START`` are padding between texts.
    """
    prefix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (bytes([_START] * order), b"")
    )
    data, bounds = flatten_utf8(
        pc.binary_join_element_wise(prefix, texts.cast(pa.large_binary()), separator)
    )
    padded = np.concatenate([data, np.full(8, _START, np.uint8)])
    uint64_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    for start in range(0, len(data), _BYTES_PER_WINDOW):
        grams = (
            uint64_view[start : start + _BYTES_PER_WINDOW] >> np.uint64(8 * (7 - order))
        ).view(np.int64)
        batch_bounds = np.clip(bounds - start, 0, len(grams))
        rows = np.flatnonzero(np.diff(batch_bounds))
        yield grams, rows, batch_bounds[rows]


def _count_grams(order: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for languages, texts in (batch.columns for batch in batches):
        for language in languages.unique():
            for grams, _, _ in _iter_ngram_batches(
                texts.filter(pc.equal(languages, language)), order
            ):
                unique_grams, counts = (
                    field.to_numpy() for field in pc.value_counts(grams).flatten()
                )
                is_valid = unique_grams & 0xFF != _START
                yield pa.repeat(language, int(is_valid.sum())), unique_grams[
                    is_valid
                ], counts[is_valid]


def _prune_contexts(tiered_counts: DataFrame, max_entries: int) -> DataFrame:
    """Keep each language's most frequent context tiers. Suffixes of a retained context are also retained."""
    is_root = F.col("gram") < 2 * 256
    num_languages = tiered_counts.filter(is_root).select("lang").distinct().count()
    if 256 * num_languages > max_entries:
        raise ValueError(
            f"{num_languages} languages need max_entries of at least {256 * num_languages}."
        )
    tier_window = Window.partitionBy("lang").orderBy(F.desc("tier"))
    tiers = tiered_counts.filter(~is_root).groupBy("lang", "tier").count()
    tiers = tiers.withColumn("total", F.sum("count").over(tier_window))
    retained_tiers = tiers.filter(
        F.col("total") <= max_entries // max(num_languages, 1) - 256
    )
    # Safe to broadcast: at most 64 tiers per language, and the language count was checked above.
    joined = tiered_counts.join(F.broadcast(retained_tiers), ["lang", "tier"], "left")
    return joined.filter(is_root | F.col("total").isNotNull())


def _last_bytes(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return grams & 256**length - 1 | 256**length


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
