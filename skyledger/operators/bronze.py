"""Parse landed JSON documents into typed bronze rows."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from skyledger import schemas
from skyledger.functions.conditions import any_null, first_match
from skyledger.functions.json_text import parse_object
from skyledger.functions.times import parse_iso, utc_date, utc_hour_of_day
from skyledger.operators.joins import KEYS_LIMIT_BYTES, fits_broadcast
from skyledger.operators.ranking import get_top_row_per_group
from skyledger.sources.scratch import ScratchSpace

# Read fields as strings: a typed parse would lose quoted numbers and fractional values in int fields.
_FIELDS_AS_TEXT = schemas.struct(**dict.fromkeys(schemas.READING.names, schemas.STRING))

# The parser's string representations of JSON values that are treated as missing.
_EMPTY_LITERALS = ("false", "[]", "{}")
# The parser's string representations of other non-digit literals that map to a number.
_NUMERIC_LITERALS = {
    "true": 1.0,
    '"NaN"': math.nan,
    '"Infinity"': math.inf,
    '"-Infinity"': -math.inf,
}
# Matches type suffixes and hex notation that Java would parse as numbers, e.g. 72F or 0x1p3.
_NOT_DECIMAL = r"[0-9.][dDfFxX]"


def parse_files(raw_df: DataFrame, fill_missing: bool = True) -> DataFrame:
    """Parse each landed document into a row with typed fields and a rejection ``reason``, if any.

    Absent, null, false or empty values default to 0 or an empty string, or to null if
    ``fill_missing`` is false. Split the result with `select_valid_rows` and `rejected_files`.
    """
    parsed_df = raw_df.withColumn(
        "document", parse_object(F.col("body"), _FIELDS_AS_TEXT)
    )
    typed_df = parsed_df.withColumns(_typed_fields())
    validated_df = typed_df.withColumn("reason", _reject_reason())
    if not fill_missing:
        nullable_fields = {
            name: F.when(~_is_missing(name), F.col(name))
            for name in schemas.READING.names
        }
        validated_df = validated_df.withColumns(nullable_fields)
    # The raw body dominates row size, so keep it only for quarantined rows.
    return validated_df.withColumn(
        "body", F.when(F.isnotnull("reason"), F.col("body"))
    ).drop("document")


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return successfully parsed documents as bronze rows."""
    return as_bronze(parsed_df.filter(F.isnull("reason")))


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the raw documents that failed to parse, each with its rejection reason."""
    return parsed_df.filter(F.isnotnull("reason")).select(schemas.REJECTED_FILES.names)


def as_bronze(readings_df: DataFrame) -> DataFrame:
    """Conform typed readings with a ``source_file`` column to the bronze schema."""
    return readings_df.withColumns(_partition_fields()).selectExpr(
        *schemas.BRONZE.names
    )


def deduplicate_files(df: DataFrame, scratch: ScratchSpace | None = None) -> DataFrame:
    """Deduplicate bronze rows from files that were loaded more than once.

    With ``scratch``, only rows with a duplicate path hash are shuffled and compared. ``df`` is then
    scanned more than once, and the result is valid only for the lifetime of the scratch space.
    """
    if scratch is not None:
        path_hash = F.xxhash64("source_file")
        dup_hashes_df = scratch.store(
            df.groupBy(path_hash.alias("_digest"))
            .count()
            .filter("count > 1")
            .drop("count")
        )
        if fits_broadcast(dup_hashes_df, KEYS_LIMIT_BYTES):
            candidates_df, unique_df = (
                df.join(F.broadcast(dup_hashes_df), path_hash == F.col("_digest"), how)
                for how in ("semi", "anti")
            )
            return unique_df.union(
                scratch.pack(
                    deduplicate_files(candidates_df).hint("rebalance", "ingest_date")
                )
            )
    return get_top_row_per_group(df, ["source_file"], ("event_timestamp",))


@cache
def _partition_fields() -> dict[str, Column]:
    return {
        "city_name": F.nullif(F.col("city_name"), F.lit("")),
        "ingest_date": utc_date("event_timestamp"),
        "ingest_hour": utc_hour_of_day("event_timestamp"),
    }


@cache
def _typed_fields() -> dict[str, Column]:
    return {field.name: _typed_field(field) for field in schemas.READING}


@cache
def _reject_reason() -> Column:
    numeric_columns = (
        field.name
        for field in schemas.READING
        if field.dataType in (schemas.DOUBLE, schemas.INT)
    )
    return first_match(
        {"malformed": F.isnull("document"), "bad_number": any_null(numeric_columns)}
    )


def _typed_field(field: StructField) -> Column:
    """Cast a field to its schema type. Invalid numbers become null; int fields are truncated."""
    raw_value = F.col(f"document.{field.name}")
    if field.dataType == schemas.TIMESTAMP:
        return parse_iso(raw_value)
    if field.dataType == schemas.STRING:
        return F.when(_is_missing(field.name), "").otherwise(raw_value)
    numeric_value = (
        F.when(_is_missing(field.name), 0.0)
        .when(
            _is_literal(field.name, *_NUMERIC_LITERALS), _numeric_literals()[raw_value]
        )
        .when(~raw_value.rlike(_NOT_DECIMAL), raw_value.try_cast("double"))
    )
    return numeric_value.try_cast(field.dataType)


@cache
def _numeric_literals() -> Column:
    return F.map_from_arrays(
        F.lit(list(_NUMERIC_LITERALS)), F.lit(list(_NUMERIC_LITERALS.values()))
    )


def _is_missing(name: str) -> Column:
    return F.expr(f"coalesce(document.{name}, '') = ''") | _is_literal(
        name, *_EMPTY_LITERALS
    )


def _is_literal(name: str, *literals: str) -> Column:
    """Check for non-string ``literals``, re-parsing the rare matches to distinguish ``false`` from ``"false"``.

    With ``AND`` in place of ``if``, Spark would hoist that parse and run it for every row.
    """
    literals_sql = ", ".join(f"'{literal}'" for literal in literals)
    json_type_sql = f"schema_of_variant(from_json(body, '{name} variant').{name})"
    return F.expr(
        f"if(document.{name} IN ({literals_sql}), {json_type_sql} != 'STRING', false)"
    )
