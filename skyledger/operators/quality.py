"""Data quality metrics and row count reconciliation across pipeline layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    utc_date,
    utc_hour,
    utc_minute,
)
from skyledger.operators.joins import union_all
from skyledger.operators.silver import DEDUP_ORDER_COLUMNS, is_valid, validation_rules
from skyledger.rules import DEFAULT_RULES, Rules

# The hourly refresh starts this long after the hour, to let the hour's last files land.
REFRESH_DELAY_SECONDS = 5 * MINUTE


def layer_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named layer, including empty layers."""
    return union_all(
        df.agg(F.lit(name).alias("layer"), F.count("*").alias("row_count"))
        for name, df in layers.items()
    )


def derive_layer_counts(bronze: DataFrame, screened: DataFrame) -> DataFrame:
    """Like `layer_counts`, but derive downstream counts in one pass over ``screened`` without building the layers."""
    hourly_counts = screened.groupBy(
        "city_id", "city_name", "country", utc_hour("event_timestamp")
    ).agg(
        F.count_if("is_valid").alias("valid"),
        F.count_if(~F.col("is_valid")).alias("invalid"),
    )
    has_valid_rows = F.col("valid") > 0
    counts = hourly_counts.agg(
        _sum_or_zero("valid").alias("silver"),
        _sum_or_zero("invalid").alias("dead_letters"),
        F.count_if(has_valid_rows).alias("hourly"),
        _sum_or_zero("valid").alias("anomalies"),
        F.count_distinct(F.when(has_valid_rows, F.col("city_id"))).alias("snapshot"),
    )
    return layer_counts({"bronze": bronze}).union(
        counts.unpivot([], None, "layer", "row_count")
    )


def build_load_report(
    layers: Mapping[str, DataFrame], ranked_cities: DataFrame
) -> DataFrame:
    """Combine the post-load checks into one table, labelled by ``check_name``.

    ``layer_rows`` counts each layer, ``city_rows`` counts bronze and silver by city name, ``validity`` counts
    silver and dead-letter rows, and ``hottest`` lists the ranked cities. Columns a check does not use are null.
    """
    city_counts = records_per_city(
        {name: layers[name] for name in ("bronze", "silver")}
    )
    screened = (
        layers["silver"]
        .selectExpr("true AS is_valid")
        .union(layers["dead_letters"].select("is_valid"))
    )
    checks = {
        "city_rows": city_counts.withColumnRenamed("record_count", "row_count"),
        "layer_rows": layer_counts(layers),
        "validity": validity_counts(screened),
        "hottest": ranked_cities,
    }
    return union_all(
        df.select(F.lit(name).alias("check_name"), "*") for name, df in checks.items()
    )


def next_refresh_time(landed_at_col: str = "landed_at") -> Column:
    """Return the start time of the first hourly refresh at or after the landing time."""
    landed_micros = F.unix_micros(landed_at_col)
    wait_micros = F.pmod(
        REFRESH_DELAY_SECONDS * MICROS_PER_SECOND - landed_micros,
        F.lit(HOUR * MICROS_PER_SECOND),
    )
    return F.timestamp_micros(landed_micros + wait_micros)


def records_per_city(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts grouped and sorted by layer and city name."""
    city_names = union_all(
        df.select(F.lit(name).alias("layer"), "city_name")
        for name, df in layers.items()
    )
    counts = city_names.groupBy("layer", "city_name").agg(
        F.count("*").alias("record_count")
    )
    return counts.orderBy("layer", "city_name")


def label_distribution(silver: DataFrame, label: str) -> DataFrame:
    """Return reading counts grouped and sorted by the ``label`` column."""
    return silver.groupBy(label).agg(F.count("*").alias("reading_count")).orderBy(label)


def enriched_sample(silver: DataFrame, size: int = 5) -> DataFrame:
    """Return a deterministic sample for inspection. Ingestion IDs are random, so taking the smallest is unbiased."""
    sample = silver.orderBy("ingestion_id", "source_file").limit(size)
    return sample.select(
        "city_name",
        "temperature_celsius",
        "humidity_pct",
        "heat_index",
        "comfort_level",
        "temp_category",
        "wind_direction_label",
        "is_daytime",
    )


def duplicate_counts(bronze: DataFrame) -> DataFrame:
    """Return the total, kept and removed row counts for deduplication."""
    minute_counts = bronze.groupBy("city_id", utc_minute("event_timestamp")).count()
    total_rows = _sum_or_zero("count")
    kept_rows = F.count("*")
    return minute_counts.agg(
        total_rows.alias("total_rows"),
        kept_rows.alias("kept_rows"),
        (total_rows - kept_rows).alias("removed_rows"),
    )


def validity_counts(screened: DataFrame) -> DataFrame:
    """Count the deduplicated readings that pass and fail validation."""
    valid = F.col("is_valid")
    return screened.agg(
        F.count_if(valid).alias("valid_count"),
        F.count_if(~valid).alias("invalid_count"),
    )


def gold_summary(
    hourly: DataFrame, anomalies: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Return one row with the gold table row counts and the number of anomalous readings."""
    counts = union_all(
        [
            hourly.agg(F.count("*").alias("hourly_rows")),
            anomalies.agg(
                F.count("*").alias("scored_rows"),
                F.count_if("is_anomaly").alias("flagged_rows"),
            ),
            snapshot.agg(F.count("*").alias("cities")),
        ]
    )
    return counts.agg(*(_sum_or_zero(name).alias(name) for name in counts.columns))


def find_rule_violations(
    screened: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each deduplicated reading's validity flag and a comma-separated list of the rules it violates."""
    violations = F.concat_ws(
        ",", *(F.when(~rule, name) for name, rule in validation_rules(rules).items())
    )
    return screened.select(
        "source_file",
        "city_id",
        "event_timestamp",
        "is_valid",
        violations.alias("broken_rules"),
    )


def rule_failures(screened: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return failure counts and rates per city and rule. A reading is counted for every rule it violates."""
    conditions = validation_rules(rules)
    city_counts = screened.groupBy("city_id").agg(
        F.count("*").alias("checked_rows"),
        *(F.count_if(~condition).alias(name) for name, condition in conditions.items()),
    )
    failures = city_counts.unpivot(
        ["city_id", "checked_rows"], list(conditions), "rule_name", "failed_rows"
    )
    rate = (F.col("failed_rows") / F.col("checked_rows")).alias("failure_rate")
    return failures.filter("failed_rows > 0").select(
        "city_id", "rule_name", "failed_rows", "checked_rows", rate
    )


def evicted_valid_readings(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find minutes missing from silver because deduplication chose an invalid reading over a valid one."""
    candidate = F.struct(*DEDUP_ORDER_COLUMNS, "temperature_celsius")
    validated = bronze.filter(F.isnotnull("event_timestamp")).withColumn(
        "is_valid", is_valid(rules)
    )
    valid = F.col("is_valid")
    best_per_minute = validated.groupBy(
        "city_id", utc_minute("event_timestamp").alias("event_minute")
    ).agg(
        F.max(F.when(~valid, candidate)).alias("best_invalid"),
        F.max(F.when(valid, candidate)).alias("best_valid"),
        F.count_distinct(F.when(valid, F.col("source_file"))).alias("valid_files"),
    )
    return best_per_minute.filter("best_invalid > best_valid").selectExpr(
        "city_id",
        "event_minute",
        "best_invalid.source_file AS invalid_file",
        "best_valid.source_file AS valid_file",
        "best_valid.temperature_celsius AS valid_temperature",
        "valid_files",
    )


def compute_run_metrics(history: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute duplicate, valid and invalid counts as of each hourly run, from rows with ``landed_at``.

    To avoid reprocessing the history for every run, each city-minute contributes a delta to the runs
    in which it receives rows. The deltas are aggregated to one row per run and summed cumulatively.
    """
    arrivals = history.groupBy(
        "city_id",
        utc_minute("event_timestamp").alias("minute"),
        next_refresh_time().alias("run_at"),
    ).agg(
        F.count("*").alias("new_rows"),
        F.max(
            F.struct(*DEDUP_ORDER_COLUMNS, is_valid(rules).cast("int").alias("valid"))
        ).alias("best"),
    )

    minute_window = Window.partitionBy("city_id", "minute").orderBy("run_at")
    states = arrivals.withColumn("valid", F.max("best").over(minute_window)["valid"])
    changes = states.withColumn("valid_before", F.lag("valid").over(minute_window))
    run_deltas = changes.groupBy("run_at").agg(
        F.sum("new_rows").alias("new_rows"),
        F.count_if(F.isnull("valid_before")).alias("new_minutes"),
        (F.sum("valid") - _sum_or_zero("valid_before")).alias("valid_change"),
    )

    cumulative_window = Window.orderBy("run_at")
    total_rows, kept_rows, valid_rows = (
        F.sum(name).over(cumulative_window)
        for name in ("new_rows", "new_minutes", "valid_change")
    )
    return run_deltas.select(
        "run_at",
        "new_rows",
        total_rows.alias("bronze_rows"),
        (total_rows - kept_rows).alias("duplicate_count"),
        valid_rows.alias("valid_count"),
        (kept_rows - valid_rows).alias("invalid_count"),
    )


def reconcile(
    bronze: DataFrame,
    silver: DataFrame,
    dead_letters: DataFrame,
    anomalies: DataFrame,
    hourly: DataFrame,
) -> DataFrame:
    """Reconcile row counts across layers for each city and day.

    Duplicates are counted directly in bronze rather than inferred by subtraction, so missing rows are detected.
    """
    minute_counts = bronze.groupBy(
        "city_id", utc_minute("event_timestamp").alias("minute")
    ).count()
    counts = union_all(
        [
            minute_counts.selectExpr(
                "city_id",
                "minute AS at",
                "count AS bronze_rows",
                "count - 1 AS duplicate_rows",
            ),
            dead_letters.selectExpr(
                "city_id", "event_timestamp AS at", "1 AS dead_letter_rows"
            ),
            silver.selectExpr("city_id", "event_timestamp AS at", "1 AS silver_rows"),
            anomalies.selectExpr(
                "city_id", "event_timestamp AS at", "1 AS scored_rows"
            ),
            hourly.selectExpr(
                "city_id", "hour_window AS at", "reading_count AS hourly_readings"
            ),
        ]
    )
    by_city_day = counts.groupBy("city_id", utc_date("at").alias("event_date"))
    totals = by_city_day.agg(
        *(
            _sum_or_zero(name).alias(name)
            for name in counts.drop("city_id", "at").columns
        )
    )
    is_balanced = F.expr(
        "bronze_rows = duplicate_rows + dead_letter_rows + silver_rows"
        " AND silver_rows = scored_rows AND silver_rows = hourly_readings"
    )
    return totals.withColumn("is_balanced", is_balanced)


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
