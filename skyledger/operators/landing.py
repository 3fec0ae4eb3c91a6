"""Maintenance and audit reports for the landing zone."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.json_text import json_type, parse_object
from skyledger.functions.times import utc_date
from skyledger.operators.bronze import deduplicate_files, parse_files
from skyledger.operators.joins import KEYS_LIMIT_BYTES, fits_broadcast, approx_semi_join
from skyledger.sources.scratch import materialize

RETENTION_DAYS = 30


def filter_retained_files(
    landed: DataFrame, as_of: datetime.date | None = None, days: int = RETENTION_DAYS
) -> DataFrame:
    """Return files at most ``days`` old on ``as_of``, which defaults to the latest landing date."""
    file_dates = landed.select(
        "source_file", utc_date("landed_at").alias("landed_date")
    )
    reference_date = (
        file_dates.agg(F.max("landed_date")).scalar() if as_of is None else F.lit(as_of)
    )
    file_ages = file_dates.withColumn(
        "age_days", F.datediff(reference_date, "landed_date")
    )
    return file_ages.filter(F.col("age_days") <= days)


def audit_bronze_load(
    landed: DataFrame, bronze: DataFrame, days: int = RETENTION_DAYS
) -> DataFrame:
    """Check whether ``bronze`` matches the current contents of each landed file.

    ``status`` is rejected, not_loaded, changed or current, and ``changed_fields`` lists the fields that differ.
    ``lost_on_expiry`` flags files that are not current and that `filter_retained_files` would exclude.
    """
    field_names = sorted(schemas.READING.names)
    city_name = F.expr("nullif(city_name, '') AS city_name")
    fields = F.struct(city_name, *(name for name in field_names if name != "city_name"))
    files = parse_files(landed).select(
        "source_file", "landed_at", "reason", fields.alias("landed")
    )
    # Bronze holds far more history than the landing zone, so shuffle full rows only for files still present.
    paths = materialize(approx_semi_join(landed.select("source_file"), bronze))
    paths = F.broadcast(paths) if fits_broadcast(paths, KEYS_LIMIT_BYTES) else paths
    matched_bronze = deduplicate_files(bronze.join(paths, "source_file", "left_semi"))
    joined = files.join(
        matched_bronze.select("source_file", fields.alias("stored")),
        "source_file",
        "left",
    )
    diff = F.concat_ws(
        ",",
        *(
            F.expr(f"if(landed.{name} <=> stored.{name}, NULL, '{name}')")
            for name in field_names
        ),
    )
    status = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(F.isnull("stored"), "not_loaded")
        .when(F.col("differing") != "", "changed")
        .otherwise("current")
    )
    age_days = F.datediff(
        landed.agg(F.max(utc_date("landed_at"))).scalar(), utc_date("landed_at")
    )
    with_status = joined.withColumn("differing", diff).withColumn("status", status)
    return with_status.select(
        "source_file",
        "landed_at",
        "status",
        F.when(F.col("status") == "changed", F.col("differing")).alias(
            "changed_fields"
        ),
        ((F.col("status") != "current") & (age_days > days)).alias("lost_on_expiry"),
    )


def build_folder_manifest(landed: DataFrame) -> DataFrame:
    """Return the file count, total bytes, and first and last landing times for each source folder."""
    folder = F.regexp_extract("source_file", r"(?s)^(.*)/", 1)
    return landed.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("file_count"),
        F.sum(F.coalesce(F.octet_length("body"), F.lit(0))).alias("body_bytes"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def detect_schema_drift(landed: DataFrame) -> DataFrame:
    """Count files by top-level key and JSON type, including missing reading fields.

    Nearly all documents share a few schemas, so they are aggregated by schema first and only the
    distinct schemas are exploded into keys.
    """
    document = parse_object(F.col("body"), "map<string, variant>")
    documents = landed.select("landed_at", document.alias("document")).filter(
        F.isnotnull("document")
    )
    schema_counts = documents.groupBy(
        F.map_keys("document").alias("keys"),
        F.transform(F.map_values("document"), json_type).alias("types"),
    ).agg(
        F.count("*").alias("file_count"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )

    known_fields = F.lit(schemas.READING.names)
    fields = schema_counts.withColumn(
        "field_name", F.explode(F.array_union("keys", known_fields))
    )
    # For duplicate keys, use the type of the last occurrence.
    reverse_index = F.array_position(F.reverse("keys"), F.col("field_name")).cast("int")
    field_type = F.when(
        reverse_index > 0, F.element_at("types", -reverse_index)
    ).otherwise("absent")
    return fields.groupBy("field_name", field_type.alias("json_type")).agg(
        F.array_contains(known_fields, F.col("field_name")).alias("is_known"),
        F.sum("file_count").alias("file_count"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
