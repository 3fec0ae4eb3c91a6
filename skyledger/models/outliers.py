"""Per-city multivariate outlier detection using Mahalanobis distance.

Each city's covariance matrix is factorised once by LDL decomposition. Scoring a reading then takes a
few multiplications in generated code, without inverting a matrix or moving a city's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import is_finite
from skyledger.functions.conditions import all_of
from skyledger.operators.joins import join_lookup_table
from skyledger.sources.lake import Lake

FEATURE_COLUMNS = (
    "temperature_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_mps",
)
MIN_READINGS = 30
MIN_CORRELATION_DETERMINANT = 1e-6
# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_DISTANCE = 18.47

_FEATURE_INDICES = range(len(FEATURE_COLUMNS))


def fit(silver: DataFrame) -> DataFrame:
    """Fit a model for each city that has enough rows and no constant feature.

    Each row holds the ``mean``, sample ``covariance`` and ``correlation_determinant``, the
    entries ``l10``, ``l20``, ``l21``... of L below the diagonal, and the diagonal ``d0``... of D.
    """
    covariance = F.array(
        *(
            F.array(*(F.covar_samp(*sorted((x, y))) for y in FEATURE_COLUMNS))
            for x in FEATURE_COLUMNS
        )
    )
    all_features_vary = all_of(F.min(name) < F.max(name) for name in FEATURE_COLUMNS)
    by_city = _select_valid_features(silver).groupBy("city_id")
    city_stats_df = by_city.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)).alias("mean"),
        covariance.alias("covariance"),
        ((F.count("*") >= MIN_READINGS) & all_features_vary).alias("is_fitted"),
    )
    return _factorise(city_stats_df.filter("is_fitted").drop("is_fitted"))


def score(silver: DataFrame, model_df: DataFrame) -> DataFrame:
    """Compute each reading's ``squared_distance`` from its city's mean, skipping cities with collinear features."""
    determinant = F.col("correlation_determinant")
    usable_df = model_df.filter(
        is_finite(determinant) & (determinant >= MIN_CORRELATION_DETERMINANT)
    ).drop("covariance")
    joined_df = join_lookup_table(
        _select_valid_features(silver),
        usable_df,
        "city_id",
        spread_by="event_timestamp",
    )

    # Forward substitution: each residual is the part of a feature not explained by the preceding features.
    residuals = []
    for i, name in enumerate(FEATURE_COLUMNS):
        explained = sum(
            F.col(f"l{i}{k}") * residual for k, residual in enumerate(residuals)
        )
        residuals.append(F.col(name) - F.col("mean")[i] - explained)
    squared_distance = sum(
        residual**2 / F.col(f"d{i}") for i, residual in enumerate(residuals)
    )
    scored_df = joined_df.select(
        "city_id", "event_timestamp", squared_distance.alias("squared_distance")
    )
    return scored_df.withColumn(
        "is_outlier", F.col("squared_distance") > OUTLIER_DISTANCE
    )


def detect(lake: Lake, silver: DataFrame) -> DataFrame:
    """Fit and save each city's model, then score the readings with the saved model."""
    return score(silver, lake.save_model("city_covariance", fit(silver)))


def _select_valid_features(silver: DataFrame) -> DataFrame:
    return silver.select("city_id", "event_timestamp", *FEATURE_COLUMNS).filter(
        is_finite(F.col("wind_speed_mps"))
    )


def _factorise(df: DataFrame) -> DataFrame:
    def residual_sql(i: int, j: int) -> str:
        return " - ".join(
            [f"covariance[{i}][{j}]", *(f"l{i}{k} * l{j}{k} * d{k}" for k in range(j))]
        )

    for j in _FEATURE_INDICES:
        df = df.withColumn(f"d{j}", F.expr(residual_sql(j, j)))
        df = df.selectExpr(
            "*",
            *(
                f"try_divide({residual_sql(i, j)}, d{j}) AS l{i}{j}"
                for i in _FEATURE_INDICES[j + 1 :]
            ),
        )
    determinant_sql = " * ".join(
        f"try_divide(d{j}, covariance[{j}][{j}])" for j in _FEATURE_INDICES
    )
    return df.withColumn("correlation_determinant", F.expr(determinant_sql))
