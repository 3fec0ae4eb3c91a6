"""Test the edge-case behavior shared by all per-document operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.llm import language, pii, quality, secret_scan, sentence_pieces, toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "ids decoded score evidence matches spans redacted n_words KEPT base_failed log_ratio lang_pred col".split()


@pytest.fixture(scope="module")
def operators(spark, secret_model):
    language_model = language.fit(
        make_documents_df(spark, [generate_text(1, 50), "zzz qqq"], lang=["aa", "bb"])
    )
    return {
        "sentence_pieces": lambda docs: sentence_pieces.decode(
            sentence_pieces.encode(docs)
        ),
        "toxicity": lambda docs: toxicity.score(docs, toxicity.ToxicityModel()),
        "pii": pii.redact,
        "quality": lambda docs: quality.judge(docs, quality.QualityModel((-3, 5))),
        "secrets": lambda docs: secret_scan.redact(docs, secret_model),
        "language": lambda docs: language.identify(docs, language_model),
    }


@pytest.mark.parametrize(
    "name", ["sentence_pieces", "toxicity", "pii", "quality", "secrets", "language"]
)
def test_operator_processes_rows_independently(spark, operators, name):
    transform = operators[name]
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, *[generate_text(5, 80)] * 3]
    ids = [*range(len(texts) - 3), 77, 77, None]
    docs = make_documents_df(spark, texts, ids, place=list(range(len(texts))))
    conflicting_df = docs.withColumns(
        {column: F.lit(None).cast("date") for column in CONFLICTING_COLUMNS}
    )

    empty_result = transform(docs.filter("place < 0"))
    added_columns = empty_result.columns[len(docs.columns) :]
    assert empty_result.collect() == []

    result = transform(conflicting_df)
    assert len({column.lower() for column in result.columns}) == len(result.columns)
    assert (
        result.select(added_columns).dtypes == empty_result.select(added_columns).dtypes
    )
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    rows = sorted(result.collect(), key=lambda row: row.place)
    assert [(row.doc_id, row.text) for row in rows] == list(zip(ids, texts))
    outputs = [
        [row[column] for column in added_columns if column != "redacted"]
        for row in rows
    ]
    assert outputs[0] == outputs[1], "a null text is an empty one"
    assert (
        outputs[-3] == outputs[-2] == outputs[-1]
    ), "repeated and null ids change nothing"


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"),
        F.lit(b"ok \xff\xfe ok").cast("string").alias("text"),
    )
    decoded = sentence_pieces.decode(sentence_pieces.encode(docs)).select("decoded")
    assert decoded.first().decoded == "ok �� ok"
