"""Fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pytest

from skyledger.llm import queries


@pytest.fixture(scope="session")
def sample_docs(spark, small_dir):
    return queries.read_table(spark, small_dir, "documents")


@pytest.fixture(scope="session")
def secret_model(sample_docs):
    return queries.secret_model(sample_docs)


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Use three partitions to limit Python task startup overhead while still splitting groups across tasks."""
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
