"""Test language identification against a reference PPM coder and on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import language, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_table,
)

TRAINING = [
    (generate_text(1, 300), "aa"),
    (generate_text(2, 300), "aa"),
    ("Grüße aus Köln, größer als schön. " * 3, "bb"),
    ("Grüße aus Köln, größer als schön. " * 3, "cc"),
    ("ignored", None),
    (None, "dd"),
    ("", "ee"),
]


@pytest.fixture(scope="module")
def training(spark):
    texts, languages = zip(*TRAINING)
    return make_documents_df(spark, texts, lang=list(languages), gram=list(languages))


@pytest.fixture(scope="module")
def model(training):
    return language.fit(training, order=3)


def iter_byte_contexts(text, order):
    history = [None] * order
    for byte in text.encode():
        yield byte, [
            tuple(history[len(history) - length :]) for length in range(order, -1, -1)
        ]
        history.append(byte)


def reference_code_length(training, text, order):
    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        step
        for training_text in training
        for step in iter_byte_contexts(training_text, order)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text, order):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model, monkeypatch):
    monkeypatch.setattr(language, "_BYTES_PER_WINDOW", 257)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(3, 200),
        "Köln grüßt",
    ]
    assert list(model.trees) == ["aa", "bb", "cc"]
    for lang, bits in zip(model.trees, model.code_lengths(pa.array(texts))):
        training_texts = [text for text, label in TRAINING if label == lang]
        assert bits == pytest.approx(
            [reference_code_length(training_texts, text, 3) for text in texts]
        )


def test_pruned_tree_stays_normalized_and_identifies_language(training, model):
    pruned = language.fit(training, order=3, max_entries=3 * (256 + 150))
    text = pa.array([TRAINING[0][0]])
    assert (
        model.code_lengths(text)[0]
        < pruned.code_lengths(text)[0]
        < pruned.code_lengths(text)[1]
    )
    for context in (b" ba", b"xyz", b"e k"):
        probabilities = np.exp2(
            -pruned.trees["aa"].code_lengths(
                int.from_bytes(context) * 256 + np.arange(256), 3
            )
        )
        assert probabilities.sum() == pytest.approx(1)


def test_ties_break_alphabetically_and_texts_without_letters_are_undetermined(
    spark, model
):
    rows = collect_by_id(
        language.identify(
            make_documents_df(
                spark, [generate_text(9, 9), "schön, Köln", None, "", "12 + 3 😀"]
            ),
            model,
        )
    )
    assert [rows[doc_id].lang_pred for doc_id in range(5)] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert [rows[doc_id].score for doc_id in range(5)] == pytest.approx(
        [1, 0.5, 0, 0, 0]
    )


def test_model_fitted_on_empty_table_predicts_undetermined(spark, training):
    assert (
        language.identify(
            make_documents_df(spark, ["text"]), language.fit(training.limit(0))
        )
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    rows = collect_by_id(queries.languages(spark, medium_dir))
    docs = read_sample_table(medium_dir, "documents")
    is_correct = [
        rows[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if rows[doc["doc_id"]].held_out
    ]
    assert len(rows) == len(docs) and len(is_correct) > len(docs) / 4
    assert sum(is_correct) / len(is_correct) >= 0.99
    assert all(0 <= row.score <= 1 for row in rows.values())
