"""Pipeline from a raw corpus to packed training sequences: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. A stage processes the full output of the previous stage and fits
its model on those documents. All stages except the last preserve the input columns. See the operators'
docstrings for how nulls, empty texts and duplicate rows are handled; empty input gives empty output.

When run as a script, the pipeline persists each stage's output and can resume an interrupted run.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import minhash, packing, quality, queries, secret_scan, toxicity
from skyledger.llm.stages import run_stages
from skyledger.session import get_spark
from skyledger.sources.scratch import ScratchSpace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or classified as low quality. Null and empty texts count as short."""
    model = queries.quality_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return quality.judge(_nest_columns(docs), model).filter("kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score at or above the threshold. Null and empty texts are kept."""
    model = queries.toxicity_model(docs, queries.read_table(spark, sf_dir, "labels"))
    return (
        toxicity.score(_nest_columns(docs), model)
        .filter(F.col("score") < queries.TOXIC_SCORE)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, with the smallest ``doc_id``. Texts without words are all kept."""
    return minhash.drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    scanned_df = secret_scan.redact(_nest_columns(docs), queries.secret_model(docs))
    redacted_row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    return scanned_df.select(
        F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a training sequence."""
    return packing.pack_documents(docs, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline in the output directory, and print each stage's row counts."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the stages' results; name it again to resume",
    )
    arguments = parser.parse_args(argv)
    for result in run_stages(
        spark or get_spark(), STAGES, arguments.data, arguments.out
    ):
        print(
            f"{result.name}: {result.rows_in:,} rows in, {result.rows_out:,} out, in {result.folder}"
        )


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct so an operator's output columns cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
