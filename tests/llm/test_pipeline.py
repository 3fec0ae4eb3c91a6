"""Test the corpus pipeline. All insults and credentials are synthetic."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.tokens import vocabulary_file
from tests.llm.corpora import LONG_TEXT, make_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def write_tables(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_packed_tokens_reflect_filtering_deduplication_and_redaction(
    spark, tmp_path, secret_model, monkeypatch
):
    monkeypatch.setattr(queries, "secret_model", lambda _: secret_model)
    clean_texts = [generate_text(seed, 300) for seed in range(30)]
    text_with_secret = f"{generate_text(40, 300)} password=Zq81mVx07Lw2 end"
    rejected_texts = [
        generate_text(41, 20),
        generate_text(42, 10) * 20,
        " | ".join(generate_text(43, 300).split()),
        f"{generate_text(44, 300)} you stupid idiot, you moron",
        clean_texts[0],
        f"{clean_texts[1]} and a few more words",
        None,
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(20)]
    data_dir = write_tables(
        spark,
        tmp_path,
        make_documents_df(spark, [*clean_texts, text_with_secret, *rejected_texts]),
        labels,
    )

    tokens_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    decode = Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json"))).decode
    expected = [*clean_texts, text_with_secret.replace("Zq81mVx07Lw2", "[ASSIGN]")]
    assert {tokens[-1] for tokens in tokens_by_doc.values()} == {2}
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == dict(enumerate(expected))


def test_filter_stages_preserve_schema_and_handle_edge_cases(
    spark, tmp_path, secret_model, monkeypatch
):
    monkeypatch.setattr(queries, "secret_model", lambda _: secret_model)
    text_with_secret = f"{generate_text(3, 60)} token: Zq81mVx07Lw2"
    texts = [
        None,
        "",
        "",
        LONG_TEXT,
        generate_text(1, 60),
        generate_text(1, 60),
        generate_text(2, 60),
        text_with_secret,
    ]
    ids = [0, 1, 2, 3, 4, 4, None, 7]
    conflicting_columns = {
        name: F.lit(name)
        for name in (
            "kept",
            "score",
            "row",
            "count",
            "spans",
            "redacted",
            "dotted.name",
        )
    }
    docs = make_documents_df(spark, texts, ids).withColumns(
        {"n_chars": F.length("text").cast("long"), **conflicting_columns}
    )
    docs = docs.select(F.lit(None).cast("string").alias("lang"), "*")
    data_dir = write_tables(spark, tmp_path, docs, [(4, None, None)])
    docs = queries.read_table(spark, data_dir, "documents")

    expected_ids_by_stage = [ids[3:], ids, [0, 1, 2, 3, 4, None, 7], ids]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        result = stage(spark, docs, data_dir)
        rows = result.collect()
        assert result.dtypes == docs.dtypes, name
        assert Counter(row.doc_id for row in rows) == Counter(expected_ids), name
        for row in rows:
            original = texts[ids.index(row.doc_id)]
            is_redacted = name == "secret_scan" and original == text_with_secret
            assert row.text == (
                text_with_secret.replace("Zq81mVx07Lw2", "[ASSIGN]")
                if is_redacted
                else original
            )
            assert row.n_chars == (None if row.text is None else len(row.text))
            assert all(row[column] == column for column in conflicting_columns)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_documents_df(spark, []), [])
        ).collect()
        == []
    )
