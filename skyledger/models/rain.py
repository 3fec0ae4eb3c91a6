"""Next-hour rain probability per city, from a single logistic regression trained on all cities."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, period_number, period_start
from skyledger.models.forecast import latest_hour
from skyledger.operators.rollups import aggregate_by_city_hour
from skyledger.sources.scratch import ScratchSpace, materialize

TEST_HOURS = 24

_log = logging.getLogger(__name__)


def build_hourly_features(silver: DataFrame) -> DataFrame:
    """Compute, per city and hour, the label ``rained`` and the features ``signs`` used to predict the next hour."""

    def latest_value(column: str) -> Column:
        return F.max_by(column, "event_timestamp")

    def clamp(value: Column, upper_bound: int) -> Column:
        return F.greatest(F.least(value, F.lit(upper_bound)), F.lit(0))

    is_raining = F.col("rain_1h_mm") > 0
    features = (
        F.avg(is_raining.cast("int")),
        latest_value("rain_1h_mm") > 0,
        F.log1p(clamp(latest_value("rain_1h_mm"), 100)),
        clamp(latest_value("cloud_cover_pct"), 100),
        latest_value("humidity_pct"),
        latest_value("pressure_hpa"),
        latest_value("temperature_celsius") > 0,
    )
    return aggregate_by_city_hour(
        silver,
        rained=F.max(is_raining),
        signs=F.array(*(c.cast("double") for c in features)),
    )


def build_examples(features_df: DataFrame) -> DataFrame:
    """Join each hour's label to the previous hour's features, where both hours have data."""
    next_hour = period_start(period_number("hour_window", HOUR) + 1, HOUR)
    lagged_df = features_df.select("city_id", next_hour.alias("hour_window"), "signs")
    return features_df.drop("signs").join(lagged_df, ["city_id", "hour_window"])


def backtest(silver: DataFrame) -> DataFrame:
    """Train on all but the last day and predict ``rain_probability`` for the held-out examples."""
    with ScratchSpace(silver.sparkSession) as scratch:
        features_df = scratch.store(build_hourly_features(silver))
        is_training = (
            period_number("hour_window", HOUR) <= latest_hour(features_df) - TEST_HOURS
        )
        labelled_df = scratch.store(build_examples(features_df)).withColumns(
            {
                "features": array_to_vector("signs"),
                "label": F.col("rained").cast("double"),
            }
        )
        train_df = labelled_df.filter(is_training)
        test_df = labelled_df.filter(~is_training)
        base_rate = train_df.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        predictions_df = _train_and_predict(train_df, test_df, base_rate)
        results_df = materialize(
            predictions_df.select(
                "city_id", "hour_window", "rained", "rain_probability"
            )
        )
    _log.info("chance of rain: %s", errors(results_df, base_rate).first().asDict())
    return results_df


def _train_and_predict(
    train_df: DataFrame, test_df: DataFrame, base_rate: float
) -> DataFrame:
    if base_rate in (0.0, 1.0):
        # The training set is empty or has a single class, so fall back to the base rate.
        return test_df.withColumn("rain_probability", F.lit(base_rate))
    # With so few features, Newton steps need far fewer passes over the data than gradient steps.
    glm = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, tol=1e-2, predictionCol="rain_probability"
    )
    return glm.fit(train_df).transform(test_df)


def errors(results_df: DataFrame, base_rate: float) -> DataFrame:
    """Compute the Brier score of the model and of a constant ``base_rate`` baseline from `backtest` results."""
    label = F.col("rained").cast("double")
    return results_df.agg(
        F.count("*").alias("tested_hours"),
        F.avg((F.col("rain_probability") - label) ** 2).alias("model_error"),
        F.avg((label - base_rate) ** 2).alias("baseline_error"),
    )
