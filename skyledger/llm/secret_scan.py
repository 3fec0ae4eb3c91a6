"""Detect credentials in text with a character-level CNN.

High-recall regex rules generate candidates. The network scores each candidate together with its
surrounding context, which distinguishes a key from a checksum of the same format. Logits are
calibrated to probabilities on a holdout set, which is also used to select a threshold for each
candidate kind that meets the target recall.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.calibration import fit_logistic, sigmoid, threshold_for_recall
from skyledger.llm.char_cnn import CharCnn
from skyledger.llm.frames import bounded_sample
from skyledger.llm.spans import mask_spans, rows_matching
from skyledger.llm.tasks import (
    Columns,
    add_columns,
    lengths_to_bounds,
    map_batches,
    normalized_text,
)
from skyledger.session import cached

CHARS_BEFORE, CHARS_AFTER = 32, 16
_CHARS_PER_WINDOW = 48
# The characters just before a value may contain its key name, so pool them separately from earlier context.
_ZONE_WIDTHS = (CHARS_BEFORE // 2, CHARS_BEFORE // 2, _CHARS_PER_WINDOW, CHARS_AFTER)
_CALIBRATION_FOLDS = 4
_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int, value_start: int, score: double, base: boolean>>"


class _Rule(NamedTuple):
    """A rule that selects matches of ``pattern`` whose group 1 (the secret) has at least ``min_length`` characters.

    ``hint`` is an RE2 prefilter that every candidate satisfies. Matches of a ``base`` rule are always reported.
    """

    kind: str
    pattern: re.Pattern[str]
    hint: str
    min_length: int
    base: bool = False


_KEY_WORDS = "password|passwd|secret|token|api_?key"
_NAME_PARTS = "auth|cred|key|pass|pwd|secret|token"
_TOKEN_CHARS = "[A-Za-z0-9+/_-]"
_RULES = (
    _Rule(
        kind="assign",
        pattern=re.compile(
            rf"""(?ai)(?:{_KEY_WORDS})["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        hint="[:=]",
        min_length=8,
        base=True,
    ),
    _Rule(
        kind="access",
        pattern=re.compile("(AKIA[A-Z0-9]+)"),
        hint="AKIA",
        min_length=16,
        base=True,
    ),
    _Rule(
        kind="hex",
        pattern=re.compile("([0-9a-f]{32,})"),
        hint="[0-9a-f]{32}",
        min_length=32,
        base=True,
    ),
    _Rule(
        kind="key_block",
        pattern=re.compile(
            r"(?<=[A-Z]-----)\s++([A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]++)*+)(?=\s*+-----END)"
        ),
        hint="-----END",
        min_length=32,
    ),
    _Rule(
        kind="url_password",
        pattern=re.compile(r"://[^\s:/@]*+:([^\s/@]++)(?=@)"),
        hint="://",
        min_length=4,
    ),
    # A long token containing both a letter and a digit, plus the dot-separated segments of a signed token.
    _Rule(
        kind="token",
        pattern=re.compile(
            rf"(?<!{_TOKEN_CHARS})(?={_TOKEN_CHARS}{{16}})(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])"
            rf"({_TOKEN_CHARS}++(?:\.{_TOKEN_CHARS}{{16,}}+)*+=?=?)"
        ),
        hint="[A-Za-z][+/_-]*[0-9]|[0-9][+/_-]*[A-Za-z]",
        min_length=16,
    ),
    _Rule(
        kind="setting",
        pattern=re.compile(
            rf"""(?ai)(?:{_NAME_PARTS})\w{{0,16}}+["']?\x20*+[:=]\x20*+["']?([^\s"',;]+)"""
        ),
        hint="[:=]",
        min_length=6,
    ),
)
_RULE_ORDER = {rule.kind: index for index, rule in enumerate(_RULES)}


class Candidate(NamedTuple):
    """A candidate span and the start offset of its secret value."""

    kind: str
    start: int
    end: int
    value_start: int
    base: bool

    def in_context(self, text: str) -> tuple[str, str, str]:
        """Return the model input as (left context, value, right context)."""
        before = text[max(self.value_start - CHARS_BEFORE, 0) : self.value_start]
        return (
            before,
            text[self.value_start : self.end],
            text[self.end : self.end + CHARS_AFTER],
        )


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its calibration (intercept, slope) and per-kind thresholds."""

    network: CharCnn
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    def probabilities(self, findings: Sequence[tuple[str, str, str]]) -> np.ndarray:
        """Return the calibrated probability that each (before, value, after) finding is a secret."""
        intercept, slope = self.calibration
        return sigmoid(intercept + slope * _max_logits(self.network, findings))


def fit(
    findings_df: DataFrame,
    recall: float = 0.98,
    max_findings: int = 20_000,
    epochs: int = 6,
) -> SecretModel:
    """Train on labelled findings: ``kind``, ``before``, ``value``, ``after`` and the boolean ``is_secret``.

    Up to ``max_findings`` distinct findings are sampled by hash. A quarter of their values are held out
    to calibrate the model and select thresholds that meet the target ``recall``. A kind with too few
    holdout secrets to establish that recall falls back to the global threshold; if there are also too
    few overall, every candidate is reported. Thresholds are capped at 0.5. Findings with no value or
    label are ignored, and null context is treated as empty.
    """
    valid_df = findings_df.filter(
        F.col("is_secret").isNotNull() & (F.col("value") != "")
    ).select(
        F.coalesce("kind", F.lit("")).alias("kind"),
        F.right(F.coalesce("before", F.lit("")), F.lit(CHARS_BEFORE)).alias("before"),
        "value",
        F.left(F.coalesce("after", F.lit("")), F.lit(CHARS_AFTER)).alias("after"),
        "is_secret",
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        yield [[pickle.dumps(_train(batches, recall, epochs))]]

    # Train in a single task. Unlike on the driver, NumPy is single-threaded there,
    # which is faster for such small matrices and makes the weights deterministic.
    with cached(valid_df.distinct()) as distinct_df:
        sample_df = bounded_sample(
            distinct_df, max_findings, *distinct_df.columns
        ).coalesce(1)
        model_row = map_batches(sample_df, "model binary", train_partition).first()
    return pickle.loads(model_row.model) if model_row else _train([], recall, epochs)


def find(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``spans``: ``kind``, ``start``, ``end``, ``value_start``, ``score`` and ``base`` of each secret in ``text``.

    Every candidate is scored. Base spans (assignments to well-known names, access key ids and long
    hexadecimal strings) are kept regardless of score and may overlap if their kinds differ. Other
    spans must score at or above the threshold for their kind. Spans are sorted by start offset,
    then by rule order.

    Null or empty text produces no spans. Rows are scanned independently, regardless of other columns
    or duplicates. An existing ``spans`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return add_columns(
        docs, _SPANS_SCHEMA, lambda texts: [_scan(texts, model)], normalized_text()
    )


def redact(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``spans`` (see `find`) and ``redacted``, the text with secrets masked as ``[KIND]``. Nulls are preserved."""

    def scan_and_mask(texts: pa.Array) -> Columns:
        spans = _scan(texts, model)
        return spans, mask_spans(texts, spans, "value_start")

    scanned_df = add_columns(
        docs, f"{_SPANS_SCHEMA}, redacted string", scan_and_mask, normalized_text()
    )
    return scanned_df.withColumn("redacted", F.coalesce("redacted", "text"))


def find_candidates(texts: pa.Array) -> Iterator[tuple[int, str, Candidate]]:
    """Yield (row index, text, candidate) tuples, skipping non-base matches fully covered by earlier rules."""
    candidate_rows = rows_matching(texts, "|".join(rule.hint for rule in _RULES))
    candidate_texts = texts.take(candidate_rows)
    rows_by_rule = [
        set(candidate_rows[rows_matching(candidate_texts, rule.hint)].tolist())
        for rule in _RULES
    ]
    for row, text in zip(candidate_rows.tolist(), candidate_texts.to_pylist()):
        is_covered = bytearray(len(text))
        for rule in (rule for rule, rows in zip(_RULES, rows_by_rule) if row in rows):
            for match in rule.pattern.finditer(text):
                start, end = match.span(1)
                if end - start >= rule.min_length and (
                    rule.base or not all(is_covered[start:end])
                ):
                    is_covered[start:end] = b"\1" * (end - start)
                    yield row, text, Candidate(
                        rule.kind,
                        match.start() if rule.base else start,
                        end,
                        start,
                        rule.base,
                    )


def _train(
    batches: Iterable[pa.RecordBatch], recall: float, epochs: int
) -> SecretModel:
    rows = sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())
    kinds = np.array([row[0] for row in rows], str)
    findings = [row[1:4] for row in rows]
    is_secret = np.array([row[4] for row in rows], bool)
    is_holdout = np.array(
        [
            zlib.crc32(value.encode()) % _CALIBRATION_FOLDS == 0
            for _, value, _ in findings
        ],
        bool,
    )

    network = CharCnn(_ZONE_WIDTHS)
    if not is_holdout.all():
        char_codes, bounds = _encode_windows(list(compress(findings, ~is_holdout)))
        network.train(
            char_codes, np.repeat(is_secret[~is_holdout], np.diff(bounds)), epochs
        )

    logits = _max_logits(network, list(compress(findings, is_holdout)))
    kinds = kinds[is_holdout]
    is_secret = is_secret[is_holdout]
    intercept, slope = fit_logistic(
        np.column_stack([np.ones_like(logits), logits]), is_secret, (0, 1), stiffness=1
    )
    scores = sigmoid(intercept + slope * logits)
    global_threshold = threshold_for_recall(scores[is_secret], recall) or 0.0
    thresholds = {}
    for kind in _RULE_ORDER:
        kind_threshold = threshold_for_recall(
            scores[is_secret & (kinds == kind)], recall
        )
        thresholds[kind] = min(
            global_threshold if kind_threshold is None else kind_threshold, 0.5
        )
    return SecretModel(network, (float(intercept), float(slope)), thresholds)


def _scan(texts: pa.Array, model: SecretModel) -> list[list[dict[str, Any]]]:
    candidates = sorted(
        find_candidates(texts),
        key=lambda item: (item[2].start, _RULE_ORDER[item[2].kind]),
    )
    scores = model.probabilities(
        [candidate.in_context(text) for _, text, candidate in candidates]
    )
    spans: list[list[dict[str, Any]]] = [[] for _ in range(len(texts))]
    for (row, _, candidate), score in zip(candidates, scores.tolist()):
        if candidate.base or score >= model.thresholds[candidate.kind]:
            spans[row].append({**candidate._asdict(), "score": round(score, 4)})
    return spans


def _max_logits(
    network: CharCnn, findings: Sequence[tuple[str, str, str]]
) -> np.ndarray:
    char_codes, bounds = _encode_windows(findings)
    return np.maximum.reduceat(network.logits(char_codes), bounds[:-1])


def _encode_windows(
    findings: Sequence[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the network's input matrix and the row offsets of each finding.

    Long values are split into multiple windows to avoid truncation. Each window uses the full value's context.
    """
    rows, window_counts = [], []
    for before, value, after in findings:
        last = max(len(value) - _CHARS_PER_WINDOW, 0)
        windows = [
            value[start : start + _CHARS_PER_WINDOW]
            for start in [*range(0, last, _CHARS_PER_WINDOW), last]
        ]
        left, right = before.rjust(CHARS_BEFORE, "\0"), after.ljust(CHARS_AFTER, "\0")
        rows += [
            left + window.ljust(_CHARS_PER_WINDOW, "\0") + right for window in windows
        ]
        window_counts.append(len(windows))
    char_codes = np.frombuffer("".join(rows).encode("ascii", "replace"), np.uint8)
    return char_codes.reshape(
        -1, CHARS_BEFORE + _CHARS_PER_WINDOW + CHARS_AFTER
    ), lengths_to_bounds(window_counts)
