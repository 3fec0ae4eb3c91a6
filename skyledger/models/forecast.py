"""24-hour temperature forecast per city.

Each city's daily seasonality is modelled as ``level + a cos(hour) + b sin(hour)``, fitted by least
squares with exponentially decaying weights. The city's recent residual is added to the seasonal
component and damped over the forecast horizon. The fit needs only weighted sums, so all cities
are trained in a single aggregation.

The ``hours`` input has columns ``city_id``, ``hour_window`` and the hourly mean ``temperature``.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.arithmetic import round_half_away
from skyledger.functions.times import HOUR, period_number, period_start
from skyledger.operators.joins import join_lookup_table
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import ScratchSpace, materialize

HORIZON_HOURS = 24
MIN_TRAINING_HOURS = 24

# Half-lives in hours for the seasonal fit weights, the recent residual weights,
# and the damping of that residual over the forecast horizon.
_SEASONAL_HALF_LIFE = 72
_RESIDUAL_HALF_LIFE = 2
_DAMPING_HALF_LIFE = 8
# Shrinks the seasonal amplitude for cities that are polled at only a few times of day.
_RIDGE_PENALTY = 0.01
# Forecasts are clamped to the city's observed range, extended by this many degrees on each side.
_MARGIN = 5.0

_log = logging.getLogger(__name__)


def fit(hours: DataFrame) -> DataFrame:
    """Fit the model and return one row of parameters per city with enough training data."""
    hour = F.col("hour")
    temperature = F.col("temperature")
    indexed_df = hours.withColumn("hour", period_number("hour_window", HOUR))
    city_stats_df = indexed_df.groupBy("city_id").agg(
        F.max(hour).alias("last_hour"), F.count("*").alias("hours")
    )
    eligible_df = city_stats_df.filter(F.col("hours") >= MIN_TRAINING_HOURS).drop(
        "hours"
    )

    age = F.col("last_hour") - hour
    features_df = join_lookup_table(
        indexed_df, eligible_df, "city_id", spread_by="hour"
    ).withColumns(
        {
            "t": temperature,
            **dict(zip("cs", _daily_harmonics(hour), strict=True)),
            "weight": F.pow(0.5, age / _SEASONAL_HALF_LIFE),
            "recent_weight": F.pow(0.5, age / _RESIDUAL_HALF_LIFE),
        }
    )

    def weighted_mean(value_expr: str, weight_col: str = "weight") -> Column:
        return F.expr(f"sum({weight_col} * {value_expr}) / sum({weight_col})")

    def weighted_covariance(x: str, y: str) -> Column:
        return weighted_mean(f"{x} * {y}") - weighted_mean(x) * weighted_mean(y)

    moments_df = features_df.groupBy("city_id", "last_hour").agg(
        F.min(temperature).alias("lowest"),
        F.max(temperature).alias("highest"),
        F.max_by(temperature, hour).alias("last_temperature"),
        *(weighted_mean(name).alias(name) for name in "tcs"),
        *(
            weighted_mean(name, "recent_weight").alias(f"recent_{name}")
            for name in "tcs"
        ),
        *(
            (weighted_covariance(name, name) + _RIDGE_PENALTY).alias(name + name)
            for name in "cs"
        ),
        *(weighted_covariance(x, y).alias(x + y) for x, y in ("cs", "ct", "st")),
    )
    return moments_df.selectExpr(
        "city_id",
        "last_hour",
        "last_temperature",
        "lowest",
        "highest",
        "(ct * ss - st * cs) / (cc * ss - cs * cs) AS cos_amplitude",
        "(st * cc - ct * cs) / (cc * ss - cs * cs) AS sin_amplitude",
        "t - cos_amplitude * c - sin_amplitude * s AS level",
        "recent_t - level - cos_amplitude * recent_c - sin_amplitude * recent_s AS departure",
    )


def predict(model_df: DataFrame, origin_hour: int) -> DataFrame:
    """Add ``horizon``, ``hour_window`` and ``predicted_temp`` for each hour after ``origin_hour``.

    Predictions are rounded to four decimals so that summation order does not affect reruns.
    """
    horizons_df = model_df.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_HOURS)))
    )
    hour = F.col("horizon").cast("bigint") + origin_hour
    cosine, sine = _daily_harmonics(hour)
    seasonal = (
        F.col("level") + F.col("cos_amplitude") * cosine + F.col("sin_amplitude") * sine
    )
    estimate = seasonal + F.col("departure") * F.pow(
        0.5, (hour - F.col("last_hour")) / _DAMPING_HALF_LIFE
    )
    clamped = F.least(
        F.greatest(estimate, F.col("lowest") - _MARGIN), F.col("highest") + _MARGIN
    )
    return horizons_df.withColumns(
        {
            "hour_window": period_start(hour, HOUR),
            "predicted_temp": round_half_away(clamped, 4),
        }
    )


def publish(lake: Lake, hours: DataFrame) -> DataFrame:
    """Train on the full history, save the model, and overwrite the forecast table using the saved model."""
    with ScratchSpace(lake.spark) as scratch:
        history_df = scratch.store(hours)
        model_df = lake.save_model("temperature_forecast", fit(history_df))
        lake.forecast.replace(
            predict(model_df, latest_hour(history_df)).select(schemas.FORECAST.names)
        )
    return lake.forecast.read()


def backtest(hours: DataFrame) -> DataFrame:
    """Hold out the last day and return its predictions, actuals and persistence baseline."""
    with ScratchSpace(hours.sparkSession) as scratch:
        history_df = scratch.store(hours)
        cutoff = latest_hour(history_df) - HORIZON_HOURS
        is_training = period_number("hour_window", HOUR) <= cutoff
        predictions_df = predict(fit(history_df.filter(is_training)), cutoff)
        comparison_df = predictions_df.join(
            history_df.filter(~is_training), ["city_id", "hour_window"]
        ).selectExpr(
            "city_id",
            "hour_window",
            "horizon",
            "temperature AS actual_temp",
            "last_temperature AS baseline_temp",
            "predicted_temp",
        )
        results_df = materialize(comparison_df)
    _log.info("temperature forecast: %s", compute_errors(results_df).first().asDict())
    return results_df


def compute_errors(results_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and the baseline from `backtest` results."""
    return results_df.selectExpr(
        "count(*) AS tested_hours",
        "avg(abs(predicted_temp - actual_temp)) AS model_error",
        "avg(abs(baseline_temp - actual_temp)) AS baseline_error",
    )


def latest_hour(hours: DataFrame) -> int:
    """Return the latest ``hour_window`` as hours since the epoch, or 0 if there is none."""
    return hours.agg(period_number(F.max("hour_window"), HOUR)).first()[0] or 0


def _daily_harmonics(hour: Column) -> tuple[Column, Column]:
    angle = (hour % 24) * (2 * math.pi / 24)
    return F.cos(angle), F.sin(angle)
