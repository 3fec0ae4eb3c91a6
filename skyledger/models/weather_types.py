"""K-means clustering of hourly conditions into weather types."""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import is_finite
from skyledger.functions.conditions import all_of
from skyledger.operators.rollups import aggregate_by_city_hour
from skyledger.sources.lake import Lake
from skyledger.sources.scratch import materialize

MEASURES = (
    "temperature_celsius",
    "humidity_pct",
    "pressure_hpa",
    "wind_speed_mps",
    "cloud_cover_pct",
)
TYPE_COUNT = 5

# A smaller standard deviation is floating-point noise in the hourly means; treat the feature as constant.
_NEGLIGIBLE_DEVIATION = 1e-9


@dataclass(frozen=True)
class WeatherTypeModel:
    """Scaling parameters for `MEASURES`, and the cluster centres in standardised units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def from_table(cls, model_df: DataFrame) -> WeatherTypeModel:
        """Load the model from the single-row DataFrame produced by `to_table`."""
        return cls(**model_df.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame."""
        vector_type = pa.list_(pa.float64())
        schema = pa.schema(
            {
                "means": vector_type,
                "scales": vector_type,
                "centres": pa.list_(vector_type),
            }
        )
        return spark.createDataFrame(pa.Table.from_pylist([vars(self)], schema))

    def standardise(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``point``, the array of standardised features."""
        scaling = zip(MEASURES, self.means, self.scales, strict=True)
        return hourly_df.withColumn(
            "point",
            F.array(*((F.col(name) - mean) * scale for name, mean, scale in scaling)),
        )

    def assign(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``weather_type``, the index of the nearest cluster centre, and the ``squared_distance`` to it."""
        distances = (
            F.expr(
                " + ".join(
                    f"pow(point[{axis}] - ({coordinate!r}D), 2)"
                    for axis, coordinate in enumerate(centre)
                )
            )
            for centre in self.centres
        )
        scored_df = self.standardise(hourly_df).withColumn(
            "distances", F.array(*distances)
        )
        min_distance = F.array_min("distances")
        cluster_id = (F.array_position("distances", min_distance) - 1).cast("int")
        return scored_df.withColumns(
            {"weather_type": cluster_id, "squared_distance": min_distance}
        ).drop("distances")


def hourly_means(silver: DataFrame) -> DataFrame:
    """Average each feature per city and hour, keeping only hours where all means are finite."""
    hourly_df = aggregate_by_city_hour(
        silver, reading_count=F.count("*"), **{name: F.avg(name) for name in MEASURES}
    )
    return hourly_df.filter(all_of(is_finite(F.col(name)) for name in MEASURES))


def fit(
    hourly_df: DataFrame, num_clusters: int = TYPE_COUNT, seed: int = 7
) -> WeatherTypeModel:
    """Fit ``num_clusters`` clusters to `hourly_means` output; fewer only if there are fewer distinct points."""
    means, stddevs = hourly_df.agg(
        F.array(*map(F.avg, MEASURES)), F.array(*map(F.stddev_pop, MEASURES))
    ).first()
    scales = [
        1 / stddev if (stddev or 0) > _NEGLIGIBLE_DEVIATION else 0.0
        for stddev in stddevs
    ]
    model = WeatherTypeModel(
        [mean or 0.0 for mean in means], scales, [[0.0] * len(MEASURES)]
    )
    if not any(scales):
        return model

    features_df = model.standardise(hourly_df).select(
        array_to_vector("point").alias("features")
    )
    kmeans_model = KMeans(k=num_clusters, seed=seed, maxIter=50, tol=0.01).fit(
        features_df
    )
    model = replace(
        model,
        centres=sorted(centre.tolist() for centre in kmeans_model.clusterCenters()),
    )
    return _reseed_empty_clusters(model, hourly_df, num_clusters)


def _reseed_empty_clusters(
    model: WeatherTypeModel, hourly_df: DataFrame, num_clusters: int
) -> WeatherTypeModel:
    """Reseed clusters that k-means left missing or empty, using the points farthest from their centres."""
    while True:
        assigned_df = model.assign(hourly_df)
        used_cluster_ids, farthest_point, max_distance = assigned_df.agg(
            F.collect_set("weather_type"),
            F.max_by("point", "squared_distance"),
            F.max("squared_distance"),
        ).first()
        centres = [model.centres[cluster_id] for cluster_id in sorted(used_cluster_ids)]
        if len(centres) == num_clusters or max_distance <= _NEGLIGIBLE_DEVIATION**2:
            return replace(model, centres=centres)
        model = replace(model, centres=sorted([*centres, farthest_point]))


def classify(lake: Lake, silver: DataFrame) -> DataFrame:
    """Fit and save the model, then assign a weather type to every city-hour. Type 0 is the coldest."""
    hourly_df = materialize(hourly_means(silver))
    model = WeatherTypeModel.from_table(
        lake.save_model("weather_types", fit(hourly_df).to_table(lake.spark))
    )
    return model.assign(hourly_df).select(
        "city_id", "hour_window", "reading_count", "weather_type"
    )
