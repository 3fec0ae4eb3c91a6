"""Run a resumable pipeline of stages over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.queries import read_table
from skyledger.sources import filesystem
from skyledger.sources.scratch import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class StageResult(NamedTuple):
    """A stage's input and output row counts and its Parquet output directory."""

    name: str
    rows_in: int
    rows_out: int
    folder: str


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
) -> list[StageResult]:
    """Run named stages on ``documents`` in ``data_dir``, each reading the previous stage's saved output.

    Output is written to a sibling staging directory and moved to ``out_dir/<number>_<name>`` only once
    complete. Stages with existing output are skipped, so repeating the call resumes an interrupted run.
    An ``out_dir`` created for a different ``data_dir`` or stage list is rejected; use a new one if the
    source tables have changed. Empty input still passes through every stage.
    """
    _claim_output_dir(
        spark,
        out_dir,
        "\n".join(
            [filesystem.qualify_path(spark, data_dir), *(name for name, _ in stages)]
        ),
    )
    docs = read_table(spark, data_dir, "documents")
    results = []
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = f"{out_dir.rstrip('/')}/{stage_number}_{name}"
        if not filesystem.exists(spark, stage_dir):
            with ScratchSpace(spark, beside=stage_dir) as staging:
                stage(spark, docs, data_dir).write.parquet(staging.folder)
                filesystem.move_content(spark, staging.folder, stage_dir)
        rows_in = results[-1].rows_out if results else docs.count()
        docs = spark.read.parquet(stage_dir)
        results.append(StageResult(name, rows_in, docs.count(), stage_dir))
    return results


def _claim_output_dir(spark: SparkSession, out_dir: str, run_signature: str) -> None:
    signature_path = f"{out_dir}/_recipe"
    if not filesystem.exists(spark, signature_path):
        filesystem.write_text(spark, signature_path, run_signature)
    elif filesystem.read_text(spark, signature_path) != run_signature:
        raise ValueError(
            f"{out_dir} holds a run over other data or of other stages; see {signature_path}."
        )
