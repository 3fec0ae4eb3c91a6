"""Tests for running pipeline stages and resuming after a failure."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm.stages import run_stages
from tests.llm.corpora import make_documents_df


def with_text(spark, docs, data_dir):
    return docs.filter("text != ''")


def in_capitals(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def failing_in_tasks(spark, docs, data_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("text") == "b", F.raise_error("stopped")).otherwise(F.col("text")),
    )


STAGES = [("filter", with_text), ("change", in_capitals)]


@pytest.fixture
def data_dir(spark, tmp_path):
    make_documents_df(spark, ["a", None, "", "b"]).write.parquet(
        f"{tmp_path}/data/documents.parquet"
    )
    return f"{tmp_path}/data"


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir, tmp_path):
    output_dir = f"{tmp_path}/out"
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(
            spark,
            [("filter", with_text), ("change", failing_in_tasks)],
            data_dir,
            output_dir,
        )
    assert os.path.isdir(f"{output_dir}/1_filter") and not os.path.exists(
        f"{output_dir}/2_change"
    )

    results = run_stages(
        spark,
        [("filter", failing_in_tasks), ("change", in_capitals)],
        data_dir,
        output_dir,
    )
    assert results == [
        ("filter", 4, 2, f"{output_dir}/1_filter"),
        ("change", 2, 2, f"{output_dir}/2_change"),
    ]
    assert sorted(
        row.text for row in spark.read.parquet(results[-1].folder).collect()
    ) == ["A", "B"]


def test_rejects_output_dir_from_different_run(spark, data_dir, small_dir, tmp_path):
    run_stages(spark, STAGES, data_dir, f"{tmp_path}/out")
    for stages, source_dir in ((STAGES[::-1], data_dir), (STAGES, small_dir)):
        with pytest.raises(ValueError, match="other data or of other stages"):
            run_stages(spark, stages, source_dir, f"{tmp_path}/out")


def test_empty_stage_output_preserves_schema(spark, data_dir, tmp_path):
    stages = [
        ("nothing", lambda spark, docs, data_dir: docs.filter(F.lit(False))),
        *STAGES,
    ]
    results = run_stages(spark, stages, data_dir, f"{tmp_path}/out")
    assert [(result.rows_in, result.rows_out) for result in results] == [
        (4, 0),
        (0, 0),
        (0, 0),
    ]


def test_cli_reports_row_counts_per_stage(
    spark, data_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", STAGES)
    corpus_pipeline.main(["--data", data_dir, "--out", f"{tmp_path}/out"], spark)
    assert capsys.readouterr().out.splitlines() == [
        f"filter: 4 rows in, 2 out, in {tmp_path}/out/1_filter",
        f"change: 2 rows in, 2 out, in {tmp_path}/out/2_change",
    ]
