"""Test quality metrics against a Python reference and likelihood-ratio scoring on held-out documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from skyledger.llm import quality, queries
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_table,
)

NEUTRAL_MODEL = quality.QualityModel((0,))


def reference_metrics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fuzzed = [
        "".join(rng.choices([*"aAb  \n\n\t\r\v\f#<é😀\xa0\x85"], k=rng.randint(0, 400)))
        for _ in range(300)
    ]
    words = [f"w{i}" for i in range(80)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:25],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "spam " * 60_000,
        *map(" ".join, boundary_cases),
        *fuzzed,
    ]
    for row in quality.judge(make_documents_df(spark, texts), NEUTRAL_MODEL).collect():
        expected = reference_metrics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept != row.base_failed


def test_score_is_multinomial_log_likelihood_ratio_per_ngram(spark):
    trusted_docs = make_documents_df(spark, ["good"] * 3 + ["poor", None])
    model = quality.fit(
        trusted_docs, make_documents_df(spark, ["good", "poor"] * 4), smoothing=1e-9
    )
    rows = collect_by_id(
        quality.judge(make_documents_df(spark, ["good", "poor", "unseen", ""]), model)
    )
    expected = [math.log(1.5), math.log(0.5), 0, 0]
    assert [rows[doc_id].log_ratio for doc_id in range(4)] == pytest.approx(
        expected, abs=1e-3
    )


def test_score_threshold_is_inclusive(spark):
    docs = make_documents_df(spark, [generate_text(1, 60)])
    assert quality.judge(docs, quality.QualityModel((-500,))).first().kept
    assert not quality.judge(docs, quality.QualityModel((-501,))).first().kept


def test_empty_trusted_corpus_yields_zero_weights(spark):
    assert set(
        quality.fit(
            make_documents_df(spark, []), make_documents_df(spark, ["some words"])
        ).weights
    ) == {0}


def test_classifies_held_out_documents_correctly(spark, medium_dir):
    docs, labels = (
        queries.read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = queries.quality_model(docs, labels.where(~queries.is_held_out()))
    predictions = (
        quality.judge(docs.where(queries.is_held_out()), model)
        .where("NOT base_failed")
        .join(labels, "doc_id")
    )
    assert {
        (row.quality, row.kept)
        for row in predictions.select("quality", "kept").collect()
    } == {(0, False), (1, True)}


def test_query_scores_all_documents_without_python_udfs_or_shuffles(spark, small_dir):
    result = queries.quality_verdicts(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result._jdf.queryExecution().executedPlan().toString(),
    )
    expected = {
        doc["doc_id"]: list(reference_metrics(doc["text"]).values())
        for doc in read_sample_table(small_dir, "documents")
    }
    rows = collect_by_id(result)
    assert {doc_id: list(row[1:7]) for doc_id, row in rows.items()} == expected
    for label in read_sample_table(small_dir, "labels"):
        assert rows[label["doc_id"]].kept == (
            label["quality"] == 1 and not rows[label["doc_id"]].base_failed
        )
