"""Test PII detection and redaction. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re

from skyledger.llm import pii, queries
from skyledger.llm.__main__ import main
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_sample_table,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    weighted_digits = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        13 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def test_base_spans_match_reference_patterns(spark, small_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"a_@..  -+(é٣😀",
        "@b.c",
        "1.",
        "0255",
        "256",
        "+49",
        "4111",
        "1111 1111 1111",
        "4111111111111111",
    ]
    fuzzed = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    texts = [*EDGE_CASE_TEXTS, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1.1", *fuzzed]
    texts += [doc["text"] for doc in read_sample_table(small_dir, "documents")]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_by_id(queries.personal_data(spark, str(tmp_path)))
    kinds_seen = set()
    for doc_id, text in enumerate(texts):
        spans = []
        for kind, (pattern, is_valid) in REFERENCE_RULES.items():
            matches = [
                match
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            assert rows[doc_id][f"n_{kind}"] == len(matches)
            spans += [f"{kind}:{match.start()}:{match.end()}" for match in matches]
            kinds_seen |= {kind} if matches else set()
        assert (
            rows[doc_id].base_sha256
            == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert rows[doc_id].spans.startswith(",".join(spans))
    assert kinds_seen == set(REFERENCE_RULES)


def test_redaction_uses_validators_and_context_words(spark):
    expected = {
        "Pay to GB82 WEST 1234 5698 7654 32 today": "Pay to [IBAN] today",
        "Pay to GB83 WEST 1234 5698 7654 32 today": None,
        "BE68 5390 0754 7034 BIC GKCCBEBB": "[IBAN] BIC GKCCBEBB",
        "visa 4111 1111 1111 1111 12 31": "visa [EMBEDDED_CARD] 12 31",
        "visa 4111 1111 1111 1112": None,
        "SSN 078-05-1120": "SSN [SSN]",
        "SSN 666-05-1120": None,
        "order 078-05-1120": None,
        "routing 011000015": "routing [ROUTING_NUMBER]",
        "about 011000015 grains": None,
        "call (202) 555-0143": "call [NATIONAL_PHONE]",
        "scores 202 555 0143": None,
        "host 2001:db8::8a2e:370:7334 at 12:30:45": "host [IPV6] at 12:30:45",
        "version 1.2.3.4": "version [IP]",
        "😀 tel +1 (202) 555-0143, jo@10.0.0.1.example": "😀 tel [PHONE], [EMAIL]",
    }
    rows = {
        row.text: row
        for row in pii.redact(
            make_documents_df(spark, [*expected, None, "server 1.2.3.4"])
        ).collect()
    }
    assert {text: rows[text].redacted for text in expected} == {
        text: redacted or text for text, redacted in expected.items()
    }
    assert rows[None].redacted is None
    assert (
        rows["version 1.2.3.4"].spans[0].score
        < 0.5
        < rows["server 1.2.3.4"].spans[0].score
    )


def test_detects_pii_after_long_repetitive_prefixes(spark):
    prefixes = [
        "a" * 400_000,
        "7" * 400_000,
        "0" * 400_000 + ".1.1",
        "1 " * 200_000,
        "a.@" * 100_000,
        "+1" + " " * 400_000,
    ]
    rows = (
        pii.find(
            make_documents_df(
                spark, [f"{prefix} x 9.9.9.9 jo@example.org" for prefix in prefixes]
            )
        )
        .select("spans")
        .collect()
    )
    assert [[span.kind for span in row.spans] for row in rows] == [
        ["email", "ip"]
    ] * len(prefixes)


def test_cli_writes_all_result_rows(spark, small_dir, tmp_path):
    main(["personal_data", "--data", small_dir, "--out", f"{tmp_path}/found"], spark)
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(
        read_sample_table(small_dir, "documents")
    )
