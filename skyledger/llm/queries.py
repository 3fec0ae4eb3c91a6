"""Predefined queries with the signature ``query(spark, data_dir)``, each over a full table in that directory.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    language,
    minhash,
    packing,
    pii,
    quality,
    secret_findings,
    secret_scan,
    sentence_pieces,
    token_shards,
    tokens,
    toxicity,
    toxicity_training,
    vector_dedup,
)
from skyledger.llm.frames import broadcast_if_small
from skyledger.llm.spans import format_spans
from skyledger.sources.scratch import create_temp_dir

TOXIC_SCORE = 0.7
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the test split: the third of the documents held out from classifier training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Fit the language identification model on the training split."""
    return language.fit(docs.filter(~is_held_out()))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Fit the quality model on documents labelled high quality against the full corpus."""
    trusted_ids_df = broadcast_if_small(
        labels.filter(F.col("quality") == 1).select("doc_id")
    )
    return quality.fit(
        trusted=docs.select("doc_id", "text").join(
            trusted_ids_df, "doc_id", "left_semi"
        ),
        raw=docs,
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the training split."""
    return toxicity_training.fit(docs, labels.filter(~is_held_out()))


def secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Fit the secret detection model on synthetic findings, since the dataset has no reviewed findings."""
    return secret_scan.fit(secret_findings.generate_synthetic_findings(docs))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = sentence_pieces.encode_with_round_trip_check(
        read_table(spark, data_dir, "documents")
    )
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trip"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched terms."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(
        docs, toxicity_model(docs, read_table(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("matches").cast("long").alias("n_matches"),
        F.array_join(F.array_distinct("matches.term"), ",").alias("terms"),
    )


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of packed token ids, then read the sequences back."""
    shard_dir = create_temp_dir(spark, "shards")
    token_shards.write_shards(read_table(spark, data_dir, "documents"), shard_dir)
    return token_shards.read_sequences(spark, shard_dir)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    return _build_span_report(
        pii.find(read_table(spark, data_dir, "documents")),
        ("email", "ip", "card", "phone"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component within its label."""
    return vector_dedup.find_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to high-quality documents and filter result."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = quality.judge(
        docs, quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        secret_scan.find(docs, secret_model(docs)), ("assign", "access", "hex")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    pieces = tokens.cut_into_pieces(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS
    )
    return packing.assign_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using models fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = language.identify(docs, language_model(docs))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return minhash.find_duplicates(read_table(spark, data_dir, "documents"))


def _build_span_report(scanned_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256)
    all_spans = format_spans(F.col("spans"))
    return scanned_df.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest.alias("base_sha256"),
        all_spans.alias("spans"),
    )
