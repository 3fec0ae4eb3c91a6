"""Test that saving and loading models preserves predictions. All insults and credentials are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from skyledger.llm import language, models, quality, queries, toxicity
from skyledger.llm.__main__ import main
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 80),
    "zzz qqq",
    "you grümblers, you stupld loner",
    "auth: Zq81mVx07Lw2Zq81mVx0",
]


@pytest.fixture(scope="module")
def fitted(spark, secret_model):
    docs = make_documents_df(
        spark, [generate_text(1, 50), "zzz qqq"], lang=["aa", "b/b é"]
    )
    terms = (
        toxicity.prior_term("grümbl", is_stem=True),
        *toxicity.ToxicityModel().terms,
    )
    return {
        "language": language.fit(docs),
        "no_language": language.LanguageModel(4, {}),
        "quality": quality.fit(docs.filter("lang = 'aa'"), docs),
        "toxicity": toxicity.ToxicityModel(
            terms, frozenset({"loner"}), (-3.1, 1 / 3, 0.0)
        ),
        "secrets": secret_model,
    }


@pytest.mark.parametrize(
    "kind", ["language", "no_language", "quality", "toxicity", "secrets"]
)
def test_loaded_model_streaming_output_matches_fitted_model_batch_output(
    spark, tmp_path, fitted, kind
):
    docs = make_documents_df(spark, TEXTS).coalesce(1)
    path = f"{tmp_path}/my models/{kind}"
    docs.write.parquet(f"{tmp_path}/arrived")
    models.save(spark, fitted[kind], path)

    predictions = models.apply(
        spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/arrived"),
        models.load(spark, path),
    )
    writer = predictions.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/judged", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/judged")) == collect_by_id(
        models.apply(docs, fitted[kind])
    )


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    models.save(spark, quality.QualityModel((1, 2)), f"{tmp_path}/model")
    with pytest.raises(FileExistsError):
        models.save(spark, quality.QualityModel((3, 4)), f"{tmp_path}/model")
    assert models.load(spark, f"{tmp_path}/model") == quality.QualityModel((1, 2))


def test_load_rejects_format_version_mismatch(spark, tmp_path, monkeypatch):
    models.save(spark, toxicity.ToxicityModel(), f"{tmp_path}/model")
    monkeypatch.setattr(models, "FORMAT_VERSION", models.FORMAT_VERSION + 1)
    with pytest.raises(ValueError, match="Fit the model again"):
        models.load(spark, f"{tmp_path}/model")


def test_load_rejects_pickled_content(spark, tmp_path):
    np.savez(
        tmp_path / "model.npz",
        description=np.array({"version": models.FORMAT_VERSION}, object),
    )
    with pytest.raises(ValueError, match="allow_pickle"):
        models.load(spark, f"{tmp_path}/model.npz")


def test_cli_fit_and_apply_match_query_results(spark, small_dir, tmp_path):
    main(["fit", "quality", "--data", small_dir, "--out", f"{tmp_path}/model"], spark)
    main(
        [
            "apply",
            "--model",
            f"{tmp_path}/model",
            "--data",
            small_dir,
            "--out",
            f"{tmp_path}/judged",
        ],
        spark,
    )
    expected = queries.quality_verdicts(spark, small_dir)
    assert collect_by_id(
        spark.read.parquet(f"{tmp_path}/judged").select(expected.columns)
    ) == collect_by_id(expected)
