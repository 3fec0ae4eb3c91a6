"""Rolling temperature baselines, anomaly flags, and the episodes and alerts derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.conditions import first_match
from skyledger.functions.times import DAY, HOUR, MICROS_PER_SECOND, micros_between
from skyledger.operators import spans
from skyledger.rules import DEFAULT_RULES, Rules

# Anomaly types, in order of precedence.
HEAT = "Unusual Heat"
COLD = "Unusual Cold"
WIND = "High Wind Alert"
RAIN = "Heavy Rain Alert"

# Maximum gap between flagged readings in the same event.
SAME_EVENT_SECONDS = HOUR

_UNITS_PER_DEGREE = 1e12


def score(
    silver: DataFrame, rules: Rules = DEFAULT_RULES, city_group: Column | None = None
) -> DataFrame:
    """Score and flag every silver row against its city's rolling baseline, which includes the row itself.

    The result is partitioned by city and month. With ``city_group``, an expression over ``city_id``, each
    task covers only a few groups and months, so a write partitioned by group needs no further shuffle.
    """
    return flag_anomalies(
        rolling_baseline(silver, rules.baseline_rows, city_group), rules
    ).drop("frame_rows")


def rolling_baseline(
    silver: DataFrame,
    lookback_rows: int = DEFAULT_RULES.baseline_rows,
    city_group: Column | None = None,
) -> DataFrame:
    """Add the count, mean and sample standard deviation over each row and the ``lookback_rows`` before it."""
    df = spans.with_preceding_rows(
        silver, "event_timestamp", lookback_rows, "temperature_celsius"
    )
    window = spans.span_window("event_timestamp")
    if city_group is not None:
        df = df.withColumn("_group", city_group).repartitionByRange(
            "_span", "_group", "city_id"
        )
        window = spans.span_window("event_timestamp", "_group")
    return _with_frame_statistics(
        df,
        through_row=window.rowsBetween(Window.unboundedPreceding, 0),
        before_frame=window.rowsBetween(Window.unboundedPreceding, -lookback_rows - 1),
    ).drop("_group")


def trailing_baseline(silver: DataFrame, seconds: int = DAY) -> DataFrame:
    """Add the `rolling_baseline` statistics over a trailing window of ``seconds``, with inclusive bounds."""
    df = spans.with_preceding_seconds(silver, "event_timestamp", seconds)
    window = spans.span_window("_micros")
    baseline_df = _with_frame_statistics(
        df.withColumn("_micros", F.unix_micros("event_timestamp")),
        through_row=window.rangeBetween(Window.unboundedPreceding, 0),
        before_frame=window.rangeBetween(
            Window.unboundedPreceding, -seconds * MICROS_PER_SECOND - 1
        ),
    )
    return baseline_df.drop("_micros")


def _with_frame_statistics(
    rows: DataFrame, through_row: WindowSpec, before_frame: WindowSpec
) -> DataFrame:
    """Add window frame statistics, computing each sum as the difference of two running sums.

    Spark re-aggregates a sliding frame for every row, 1,441 steps each; a running sum takes one.
    The sums are exact integers, in units of 1e-12 degrees, so equal temperatures have a standard
    deviation of exactly 0 and scores are bit-identical regardless of partitioning or batching.
    """

    def frame_total(agg_expr: Column) -> Column:
        return agg_expr.over(through_row) - F.coalesce(
            agg_expr.over(before_frame), F.lit(0)
        )

    scaled_temp = (
        F.rint(F.col("temperature_celsius") * _UNITS_PER_DEGREE)
        .cast("bigint")
        .cast("decimal(14, 0)")
    )
    scaled_df = rows.withColumns(
        {"_units": scaled_temp, "_square": scaled_temp * scaled_temp}
    )
    sums_df = scaled_df.withColumns(
        {
            "frame_rows": frame_total(F.count("*")),
            "_sum": frame_total(F.sum("_units")),
            "_squares": frame_total(F.sum("_square")),
        }
    )
    n = F.col("frame_rows")
    total = F.col("_sum")
    sum_of_squares = F.col("_squares")
    variance = (n * sum_of_squares - total * total).cast("double") / (n * (n - 1))
    statistics = {
        "rolling_avg_temp": total.cast("double") / (n * _UNITS_PER_DEGREE),
        "rolling_std_temp": F.when(n > 1, F.sqrt(variance) / _UNITS_PER_DEGREE),
    }
    return (
        spans.drop_overlap_rows(sums_df)
        .withColumns(statistics)
        .drop("_units", "_square", "_sum", "_squares")
    )


def flag_anomalies(baseline_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``temp_z_score``, ``anomaly_type`` and ``is_anomaly``. A zero or null standard deviation scores 0."""
    deviation = F.col("temperature_celsius") - F.col("rolling_avg_temp")
    z_score = F.coalesce(F.try_divide(deviation, "rolling_std_temp"), F.lit(0.0))
    anomaly_type = first_match(
        {
            HEAT: F.col("temp_z_score") > rules.max_z_score,
            COLD: F.col("temp_z_score") < -rules.max_z_score,
            WIND: F.col("wind_speed_mps") > rules.max_wind_speed_mps,
            RAIN: F.col("rain_1h_mm") > rules.max_rain_1h_mm,
        }
    )
    classified_df = baseline_df.withColumn("temp_z_score", z_score).withColumn(
        "anomaly_type", anomaly_type
    )
    return classified_df.withColumn("is_anomaly", F.isnotnull("anomaly_type"))


def flagged_readings(scored: DataFrame) -> DataFrame:
    """Return the city, timestamp, temperature, z-score and anomaly type of every flagged reading."""
    output_columns = (
        "city_name",
        "event_timestamp",
        "temperature_celsius",
        "temp_z_score",
        "anomaly_type",
    )
    return scored.filter("is_anomaly").select(*output_columns)


def episodes(scored: DataFrame) -> DataFrame:
    """Group consecutive readings with the same anomaly type into episodes, each with its most extreme value."""
    anomaly_type = F.col("anomaly_type")
    metric = (
        F.when(anomaly_type == WIND, F.col("wind_speed_mps"))
        .when(anomaly_type == RAIN, F.col("rain_1h_mm"))
        .otherwise(F.col("temperature_celsius"))
    )
    sign = F.when(anomaly_type == COLD, -1).otherwise(1)
    episodes_df = spans.collapse_runs(
        scored, "anomaly_type", sign * metric, SAME_EVENT_SECONDS
    )
    peak = (sign * F.col("peak")).alias("peak_value")
    return episodes_df.select(
        "city_id", "started_at", "ended_at", "anomaly_type", "reading_count", peak
    )


def alerts(scored: DataFrame) -> DataFrame:
    """Return flagged readings whose city had no anomaly of the same type in the preceding hour."""
    flagged_df = scored.filter("is_anomaly").select(schemas.ALERTS.names)
    with_overlap_df = spans.with_preceding_seconds(
        flagged_df, "event_timestamp", SAME_EVENT_SECONDS
    )
    previous_timestamp = F.lag("event_timestamp").over(
        spans.span_window("event_timestamp", "anomaly_type")
    )
    is_repeat = (
        micros_between(previous_timestamp, "event_timestamp")
        <= SAME_EVENT_SECONDS * MICROS_PER_SECOND
    )
    marked_df = with_overlap_df.withColumn(
        "is_repeat", F.coalesce(is_repeat, F.lit(False))
    )
    return spans.drop_overlap_rows(marked_df).filter("NOT is_repeat").drop("is_repeat")
