"""Score document toxicity using fuzzy lexicon matching and context weighting.

Each word is matched against the lexicon (see `lexicon`). A match is down-weighted if it is quoted,
reported or negated, and up-weighted if nearby words address someone directly. The weights are summed
into the document's evidence, which logistic calibration maps to a score. `toxicity_training` learns
the lexicon, weights and calibration from labelled documents.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.calibration import sigmoid
from skyledger.llm.lexicon import MAX_EDITS, LexiconTrie, Term
from skyledger.llm.memo import MemoCache
from skyledger.llm.tasks import (
    Columns,
    add_columns,
    lengths_to_bounds,
    unflatten_bytes,
    flatten_utf8,
    normalized_text,
)

# Common English insults that seed the lexicon before training.
SEED_WORDS = tuple("""
    asshole bastard bitch cretin dickhead dimwit douchebag dumbass fucker halfwit idiot imbecile jackass
    loser moron motherfucker nitwit retard scum scumbag shithead slut stupid twat wanker whore
    """.split())
# Prior match weights for edit distances 0, 1 and 2, and the minimum term length for each distance.
PRIOR_WEIGHTS = (0.95, 0.7, 0.55)
_MIN_LENGTH_BY_EDITS = (1, 5, 9)
# Prior coefficients for `calibration_features`: intercept, evidence and length.
PRIOR_CALIBRATION_WEIGHTS = (-4.0, 6.5, -0.5)
_TYPICAL_WORDS = 150

# Context cues: reported speech or negation shortly before a match, and second-person words on either side.
_REPORTED_SPEECH_WORDS = frozenset(
    "called insult quote quoted quotes said says slur term word wrote "
    "nannte sagte schrieb wort écrit insulte mot traité dijo escribió llamó palabra".split()
)
_NEGATION_WORDS = frozenset(
    "aren isn never not wasn kein keine niemals jamais nunca".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dir toi vous eres usted".split()
)
_CUE_WORDS, _QUOTE_WORDS = 4, 30
_QUOTED = 0.1
_REPORTED = 0.3
_DENIED = 0.5
_ADDRESSED = 1.6

_QUOTE_MARK = "\"“”„«»‘’'"
_OPENING_MARK = re.compile(rf"«|(?<![^\s(\[:])[{_QUOTE_MARK}](?=\S)")
_CLOSING_MARK = re.compile(rf"»(?!\w)|(?<=\S)[{_QUOTE_MARK}](?!\w)")
_QUOTED_LINE = re.compile(rb"[ \t]*>")

_IS_WORD_BYTE = np.arange(256) >= 0x80
_IS_WORD_BYTE[list((string.ascii_letters + string.digits).encode())] = True
# Leetspeak substitutions. Symbols are part of a word only between two alphanumeric characters.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)
_IS_INNER_SYMBOL = np.isin(np.arange(256), list(b"@$!*"))

_RESULT_SCHEMA = (
    "score double, evidence double, n_words long, "
    "matches array<struct<start: int, end: int, term: string, edits: int, context: double>>"
)


class Words(NamedTuple):
    """Lowercased words and their offsets for a batch of texts."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray
    spellings: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split a batch into words. ``starts`` and ``ends`` are offsets into ``data``, the newline-terminated texts."""
    data, text_bounds = flatten_utf8(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", "\n")
    )
    in_word = _IS_WORD_BYTE[data]
    # In UTF-8, Latin-1 symbols start with C2, punctuation and other symbols with E2, CJK punctuation with E3 80
    # and emoji with F0 9F.
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    first_byte = data[lead_offsets]
    second_byte = data[lead_offsets + 1]
    for width, is_symbol in (
        (2, first_byte == 0xC2),
        (3, (first_byte == 0xE2) | (first_byte == 0xE3) & (second_byte == 0x80)),
        (4, (first_byte == 0xF0) & (second_byte == 0x9F)),
    ):
        in_word[lead_offsets[is_symbol, None] + np.arange(width)] = False
    in_word[1:-1] |= _IS_INNER_SYMBOL[data[1:-1]] & in_word[:-2] & in_word[2:]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    spellings = unflatten_bytes(
        _LEETSPEAK_TABLE[data[in_word]], lengths_to_bounds(ends - starts)
    )
    return Words(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds), spellings
    )


def prior_term(text: str, is_stem: bool = False) -> Term:
    """Create a term with prior weights. Longer terms allow a larger edit distance."""
    return Term(
        text,
        is_stem,
        PRIOR_WEIGHTS[
            : sum(len(text) >= min_length for min_length in _MIN_LENGTH_BY_EDITS)
        ],
    )


def calibration_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length applies only when there is evidence, to discount matches in long texts."""
    log_length = np.log((n_words + 1) / _TYPICAL_WORDS)
    return np.column_stack(
        [
            np.ones(len(evidence)),
            np.log1p(evidence),
            np.minimum(evidence, 1) * log_length,
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon terms, an allowlist of similar but benign words, and the coefficients for `calibration_features`."""

    terms: Sequence[Term] = tuple(map(prior_term, SEED_WORDS))
    ordinary_words: frozenset[str] = frozenset()
    curve: Sequence[float] = PRIOR_CALIBRATION_WEIGHTS


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``evidence``, ``n_words`` and ``matches``, computed from the full ``text``.

    Each match has ``start`` and ``end`` code point offsets, the ``term``, the edit distance (``edits``) and a
    ``context`` weight multiplier: below 1 for quotes, reported speech or negation, above 1 for direct address.

    Null or empty text gets zero evidence and the lowest score. Rows are scored independently, regardless
    of other columns or duplicates. Existing columns with the output names are overwritten, and empty
    input yields no rows.
    """
    scorer_bc = docs.sparkSession.sparkContext.broadcast(_Scorer(model))
    return add_columns(
        docs,
        _RESULT_SCHEMA,
        lambda texts: scorer_bc.value.score(texts),
        normalized_text(),
    )


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._trie = LexiconTrie(model.terms)

    def score(self, texts: pa.Array) -> Columns:
        words = split_words(texts)
        match_codes = self._memo(words.spellings).to_numpy()
        hits = np.flatnonzero(match_codes >= 0)
        rows = np.searchsorted(words.first_word, hits, side="right") - 1
        starts, ends = (
            _to_code_point_offsets(words, rows, offsets[hits])
            for offsets in (words.starts, words.ends)
        )
        line_breaks = np.concatenate([[-1], np.flatnonzero(words.data == ord("\n"))])
        lines = np.searchsorted(line_breaks, words.starts[hits])

        evidence = np.zeros(len(texts))
        matches: list[list[dict[str, Any]]] = [[] for _ in range(len(texts))]
        for word_idx, row, start, end, line in zip(
            *(column.tolist() for column in (hits, rows, starts, ends, lines))
        ):
            term_idx, edits = divmod(int(match_codes[word_idx]), MAX_EDITS + 1)
            term = self._model.terms[term_idx]
            context = _context_factor(
                words, word_idx, line_breaks[line - 1] + 1, line_breaks[line]
            )
            evidence[row] += term.weights[edits] * context
            matches[row].append(
                {
                    "start": start,
                    "end": end,
                    "term": term.text,
                    "edits": edits,
                    "context": context,
                }
            )
        n_words = np.diff(words.first_word)
        logits = (calibration_features(evidence, n_words) * self._model.curve).sum(
            axis=1
        )
        return sigmoid(logits), evidence, n_words, matches

    def _match(self, spellings: pa.Array) -> pa.Array:
        """Return each word's term index and edit distance packed into one integer, or -1 for no match."""
        words = spellings.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        term_indices, edits = self._trie.match(words)
        for word_idx in np.flatnonzero(term_indices >= 0):
            if words[word_idx] in self._model.ordinary_words:
                term_indices[word_idx] = -1
        return pa.array(
            np.where(term_indices >= 0, term_indices * (MAX_EDITS + 1) + edits, -1),
            pa.int32(),
        )

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._match)


def _to_code_point_offsets(
    words: Words, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in the batch buffer to code point offsets within each text."""
    continuations = np.flatnonzero(words.data & 0xC0 == 0x80)
    text_starts = words.text_bounds[rows]
    n_continuations = np.searchsorted(continuations, offsets) - np.searchsorted(
        continuations, text_starts
    )
    return offsets - text_starts - n_continuations


def _context_factor(
    words: Words, word_idx: int, line_start: int, line_end: int
) -> float:
    """Return a match's weight multiplier, based on a window of surrounding words on the same line."""
    data = words.data.data
    start = max(
        words.ends[word_idx - _QUOTE_WORDS - 1] if word_idx > _QUOTE_WORDS else 0,
        line_start,
    )
    end = min(
        (
            words.starts[word_idx + _QUOTE_WORDS]
            if word_idx + _QUOTE_WORDS < len(words.starts)
            else line_end
        ),
        line_end,
    )
    left_context = str(data[start : words.starts[word_idx]], "utf-8")
    word = str(data[words.starts[word_idx] : words.ends[word_idx]], "utf-8")
    right_context = str(data[words.ends[word_idx] : end], "utf-8")

    since_last_quotation = _CLOSING_MARK.split(left_context + word)[-1]
    is_quoted = _OPENING_MARK.search(since_last_quotation) and _CLOSING_MARK.search(
        word + right_context
    )
    if is_quoted or _QUOTED_LINE.match(data[line_start:line_end]):
        return _QUOTED
    words_before = re.findall(r"\w+", re.split(r"[.!?]\s", left_context)[-1])[
        -_CUE_WORDS:
    ]
    words_after = re.findall(r"\w+", re.split(r"[.!?]\s", right_context)[0])[
        :_CUE_WORDS
    ]
    if not _REPORTED_SPEECH_WORDS.isdisjoint(words_before):
        return _REPORTED
    if not _NEGATION_WORDS.isdisjoint(words_before[-3:]):
        return _DENIED
    return (
        1.0
        if _SECOND_PERSON_WORDS.isdisjoint(words_before + words_after)
        else _ADDRESSED
    )
