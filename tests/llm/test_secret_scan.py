"""Tests for secret scanning. All credentials are synthetic and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import string

import numpy as np
import pytest

from skyledger.llm import queries, secret_findings, secret_scan
from skyledger.llm.calibration import fit_logistic, sigmoid, threshold_for_recall
from skyledger.llm.char_cnn import CharCnn
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_sample_table,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def random_token(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_base_spans_match_reference_regexes(
    spark, small_dir, tmp_path, secret_model, monkeypatch
):
    monkeypatch.setattr(queries, "secret_model", lambda _: secret_model)
    rng = random.Random(0)
    parts = [
        *"=:= \"'\né😀Z",
        "Token",
        "API_KEY",
        "apikey",
        "toKen",
        "secret=",
        "AKIA",
        "Q7" * 6,
        "0a1b" * 4,
        "ab",
    ]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=30)) for _ in range(800))]
    texts += [doc["text"] for doc in read_sample_table(small_dir, "documents")]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_by_id(queries.secrets(spark, str(tmp_path)))
    kinds_seen = set()
    for doc_id, text in enumerate(texts):
        findings = []
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items():
            matches = [
                match
                for match in re.finditer(pattern, text or "")
                if len(match[group]) >= min_length
            ]
            assert rows[doc_id][f"n_{kind}"] == len(matches)
            findings += [(kind, *match.span()) for match in matches]
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in sorted(findings, key=lambda span: span[1])
        ]
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(rows[doc_id].spans.split(","))
        kinds_seen |= {kind for kind, _, _ in findings}
    assert kinds_seen == set(REFERENCE_RULES)


def test_model_uses_context_to_separate_secrets_from_false_positives(
    spark, secret_model
):
    value = random_token(1, 28)
    body = "\n".join(random_token(line, 64) for line in range(25))
    expected = {
        f"use ghp_{random_token(2, 36)} to log in": "use [TOKEN] to log in",
        f"Authorization: Bearer {value}": "Authorization: Bearer [TOKEN]",
        f'signing_key = "{value}"': 'signing_key = "[TOKEN]"',
        f'checksum = "{value}"': None,
        "pwd: Wombat4711!": "pwd: [SETTING]",
        "pwd: ${DB_PASSWORD}": None,
        "postgres://app:Xk29vQp4zL@db1.invalid/x": "postgres://app:[URL_PASSWORD]@db1.invalid/x",
        "see summer_market_2024_sample.png": None,
        f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END": "-----BEGIN PRIVATE KEY-----\n[KEY_BLOCK]\n-----END",
        f"-----BEGIN CERTIFICATE-----\n{body}\n-----END CERTIFICATE-----": None,
        f'é token = "{"0a1b" * 10}" 😀': 'é token = "[ASSIGN]" 😀',
        "password=xxxxxxxx": "password=[ASSIGN]",
        f"{LONG_TEXT} {'q' * 300_000} password={random_token(3, 300_000)}": f"{LONG_TEXT} {'q' * 300_000} password=[ASSIGN]",
    }
    rows = secret_scan.redact(
        make_documents_df(spark, [*expected, None]), secret_model
    ).collect()
    assert [
        row.redacted[-60:]
        for row in rows
        if row.redacted != (expected.get(row.text) or row.text)
    ] == []


def test_thresholds_maintain_recall_on_held_out_findings(sample_docs, secret_model):
    train_df = secret_findings.generate_synthetic_findings(sample_docs)
    held_out = (
        secret_findings.generate_synthetic_findings(sample_docs, plantings=13_000)
        .subtract(train_df)
        .collect()
    )
    probabilities = secret_model.probabilities(
        [(row.before, row.value, row.after) for row in held_out]
    )
    is_secret = np.array([row.is_secret for row in held_out])
    reported = probabilities >= [secret_model.thresholds[row.kind] for row in held_out]
    assert reported[is_secret].mean() >= 0.97
    assert is_secret[reported].mean() >= 0.9
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.02)


def test_thresholds_are_zero_without_valid_training_findings(spark):
    rows = [(None, None, None, None, True), ("token", "a", "b", "c", None)]
    schema = "kind string, before string, value string, after string, is_secret boolean"
    assert set(
        secret_scan.fit(spark.createDataFrame(rows, schema)).thresholds.values()
    ) == {0.0}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn((4, 6, 3))
    codes = rng.integers(0, 128, (5, 13))
    labels = np.array([0, 1, 1, 0, 1])
    network.parameters = {
        name: value.astype(float) for name, value in network.parameters.items()
    }

    def compute_perturbed_loss(name, delta):
        network.parameters[name] += delta
        logits = network.logits(codes)
        network.parameters[name] -= delta
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(codes, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        difference = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2
        assert difference == pytest.approx(np.sum(gradient * step), rel=1e-4)


def test_calibration_recovers_known_weights_and_recall_threshold_requires_enough_positives():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(20_000), rng.normal(size=20_000)])
    labels = rng.random(20_000) < sigmoid(features @ [-1, 3])
    assert fit_logistic(features, labels, (0, 1), stiffness=1) == pytest.approx(
        [-1, 3], abs=0.15
    )
    assert threshold_for_recall(np.arange(1, 100), 0.98) == 2
    assert threshold_for_recall(np.arange(48), 0.98) is None
