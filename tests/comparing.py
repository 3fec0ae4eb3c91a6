"""Assertion helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import anomalies, rollups, silver
from skyledger.session import side_by_side
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import materialize

INPUT_TABLES = ("cities", "provider_payloads", "landing_files", "readings")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    sql: str,
    *data_dirs: str,
) -> None:
    """Assert that a Spark query matches the reference SQL for each data directory, checked concurrently."""

    def compare(data_dir: str) -> None:
        with _add_note_on_error(f"with the tables in {data_dir}"):
            assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))

    side_by_side(spark, *(partial(compare, data_dir) for data_dir in data_dirs))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows are equal, ignoring row order, with a floating-point tolerance of 1e-9."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )


def _sort_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    exact_columns = {
        n: c
        for n, c in columns.items()
        if not (pa.types.is_floating(c.type) or pa.types.is_nested(c.type))
    }
    rounded_columns = {
        n: pc.round(c, 6) for n, c in columns.items() if pa.types.is_floating(c.type)
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return pa.table(columns).take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_equals_rebuild(lake: Lake, bronze_df: DataFrame, *tables: str) -> None:
    """Assert that the named lake tables match a full rebuild from ``bronze_df``."""
    validated_df = materialize(silver.deduplicate_and_validate(bronze_df, lake.rules))
    silver_df = silver.filter_valid_rows(validated_df)
    builders = {
        "silver": lambda: silver_df,
        "dead_letters": lambda: silver.dead_letters(validated_df),
        "silver_days": lambda: silver.count_by_city_day(silver_df),
        "hourly": lambda: rollups.aggregate_hourly_weather(silver_df),
        "anomalies": lambda: anomalies.score(silver_df, lake.rules),
        "snapshot": lambda: rollups.get_latest_per_city(silver_df),
        "alerts": lambda: anomalies.alerts(anomalies.score(silver_df, lake.rules)),
    }

    def compare(name: str) -> None:
        with _add_note_on_error(f"in the table {name}"):
            assert_same_rows(getattr(lake, name).read(), builders[name]())

    side_by_side(
        lake.spark,
        *(partial(compare, name) for name in tables or builders.keys() - {"alerts"}),
    )


@contextmanager
def _add_note_on_error(note: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        error.add_note(note)
        raise
