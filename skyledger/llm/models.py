"""Persistence for fitted models, so that later batches and streams are scored consistently.

A saved model is a single ``.npz`` file containing its arrays and a JSON ``description``. The format
does not use pickle, so loading a third-party model does not execute arbitrary code.
"""

from __future__ import annotations

import io
import json
import posixpath
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import language, quality, secret_scan, toxicity
from skyledger.llm.char_cnn import CharCnn
from skyledger.llm.lexicon import Term
from skyledger.sources.folder_scan import resolve_arrow_uri

Model = (
    language.LanguageModel
    | quality.QualityModel
    | toxicity.ToxicityModel
    | secret_scan.SecretModel
)

# Increment whenever an operator interprets saved values differently, e.g. after a hash function change.
FORMAT_VERSION = 1

_OPERATORS = {
    language.LanguageModel: language.identify,
    quality.QualityModel: quality.judge,
    toxicity.ToxicityModel: toxicity.score,
    secret_scan.SecretModel: secret_scan.redact,
}


def apply(docs: DataFrame, model: Model) -> DataFrame:
    """Add the model's output columns. All operators are stateless and shuffle-free, so ``docs`` may be a stream."""
    return _OPERATORS[type(model)](docs, model)


def save(spark: SparkSession, model: Model, path: str) -> None:
    """Write a model to a new file. Raise if the path exists, since earlier results may depend on that model."""
    filesystem, file_path = fs.FileSystem.from_uri(resolve_arrow_uri(spark, path))
    if filesystem.get_file_info(file_path).type != fs.FileType.NotFound:
        raise FileExistsError(f"{path} exists already.")
    description, arrays = _serialize_model(model)
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer,
        description=json.dumps({"version": FORMAT_VERSION, **description}),
        **arrays,
    )
    filesystem.create_dir(posixpath.dirname(file_path))
    with filesystem.open_output_stream(file_path, compression=None) as stream:
        stream.write(buffer.getbuffer())


def load(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save`, reproducing its results exactly. Raise on a `FORMAT_VERSION` mismatch."""
    filesystem, file_path = fs.FileSystem.from_uri(resolve_arrow_uri(spark, path))
    with filesystem.open_input_stream(file_path, compression=None) as stream:
        arrays = dict(np.load(io.BytesIO(stream.read()), allow_pickle=False))
    description = json.loads(arrays.pop("description").item())
    if description["version"] != FORMAT_VERSION:
        raise ValueError(
            f"{path} has format {description['version']}, not {FORMAT_VERSION}. Fit the model again."
        )
    return _deserialize_model(description, arrays)


def _serialize_model(model: Model) -> tuple[dict[str, Any], Mapping[str, np.ndarray]]:
    match model:
        case language.LanguageModel(order, trees):
            arrays = {
                f"{field}_{index}": values
                for index, tree in enumerate(trees.values())
                for field, values in tree._asdict().items()
            }
            return {
                "kind": "language",
                "order": order,
                "languages": list(trees),
            }, arrays
        case quality.QualityModel(weights):
            return {"kind": "quality"}, {"weights": np.array(weights)}
        case toxicity.ToxicityModel(terms, words, curve):
            return {
                "kind": "toxicity",
                "terms": terms,
                "ordinary_words": sorted(words),
                "curve": curve,
            }, {}
        case secret_scan.SecretModel(network, calibration, thresholds):
            settings = {
                "zones": network.zone_widths,
                "calibration": calibration,
                "thresholds": dict(thresholds),
            }
            return {"kind": "secrets", **settings}, network.parameters
    raise TypeError(f"Not a model: {type(model).__name__}")


def _deserialize_model(
    description: Mapping[str, Any], arrays: Mapping[str, np.ndarray]
) -> Model:
    match description:
        case {"kind": "language", "order": order, "languages": names}:
            trees = {
                name: language.ContextTree(
                    *(
                        arrays[f"{field}_{index}"]
                        for field in language.ContextTree._fields
                    )
                )
                for index, name in enumerate(names)
            }
            return language.LanguageModel(order, trees)
        case {"kind": "quality"}:
            return quality.QualityModel(tuple(arrays["weights"].tolist()))
        case {
            "kind": "toxicity",
            "terms": terms,
            "ordinary_words": words,
            "curve": curve,
        }:
            lexicon = tuple(
                Term(text, is_stem, tuple(weights)) for text, is_stem, weights in terms
            )
            return toxicity.ToxicityModel(lexicon, frozenset(words), tuple(curve))
        case {
            "kind": "secrets",
            "zones": zones,
            "calibration": calibration,
            "thresholds": thresholds,
        }:
            network = CharCnn(zones)
            network.parameters = {name: arrays[name] for name in network.parameters}
            return secret_scan.SecretModel(network, tuple(calibration), thresholds)
    raise ValueError(f"Not the description of a model: {sorted(description)}")
