"""Regular-interval and rolling time series per city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, MINUTE, period_number, period_start
from skyledger.operators import spans
from skyledger.operators.rollups import aggregate_by_city_hour


def rolling_rainfall(silver: DataFrame) -> DataFrame:
    """Return each reported hour's rainfall and the rolling total over that hour and the preceding 23 clock hours."""
    lookback_seconds = 23 * HOUR
    hourly_df = aggregate_by_city_hour(silver, rain_mm=F.avg("rain_1h_mm"))
    spans_df = spans.with_preceding_seconds(hourly_df, "hour_window", lookback_seconds)
    rolling_window = spans.span_window("second").rangeBetween(-lookback_seconds, 0)
    totals_df = spans_df.withColumn(
        "second", F.unix_seconds("hour_window")
    ).withColumns(
        {
            "rain_24h_mm": F.sum("rain_mm").over(rolling_window),
            "hours_covered": F.count("*").over(rolling_window),
        }
    )
    return spans.drop_overlap_rows(totals_df).drop("second")


def fill_minute_gaps(silver: DataFrame, max_step_minutes: int = 10) -> DataFrame:
    """Return per-minute temperatures, linearly interpolated between readings at most ``max_step_minutes`` apart."""
    minute = F.col("minute")
    temperature = F.col("temperature_celsius")
    readings_df = silver.withColumn("minute", period_number("event_timestamp", MINUTE))
    spans_df = spans.with_preceding_seconds(
        readings_df, "event_timestamp", max_step_minutes * MINUTE
    )
    window = spans.span_window("minute")
    deltas_df = spans_df.withColumns(
        {
            "step": minute - F.lag(minute).over(window),
            "rise": temperature - F.lag(temperature).over(window),
        }
    )

    # Explode each reading into its own minute plus, if the gap is short enough, the missing minutes before it.
    step, minutes_back = F.col("step"), F.col("back")
    fill_count = F.when(step <= max_step_minutes, step - 1).otherwise(0)
    minutes_df = spans.drop_overlap_rows(deltas_df).withColumn(
        "back", F.explode(F.sequence(F.lit(0), fill_count))
    )
    interpolated = temperature - F.col("rise") * minutes_back / step
    return minutes_df.select(
        "city_id",
        period_start(minute - minutes_back, MINUTE).alias("event_minute"),
        F.when(minutes_back > 0, interpolated)
        .otherwise(temperature)
        .alias("temperature_celsius"),
        (minutes_back > 0).alias("is_filled"),
    )
