"""Compute an outlier-robust temperature baseline per city using sigma clipping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import fits_broadcast, join_lookup_table, union_all
from skyledger.sources.scratch import ScratchSpace, materialize


def clipped_baseline(
    silver: DataFrame, max_deviations: float = 2.5, max_passes: int = 10
) -> DataFrame:
    """Iteratively remove each city's temperature outliers and return statistics for the remaining readings.

    The silver table is scanned once and aggregated to counts per city and temperature. Each pass joins
    those counts to per-city statistics, processing only cities that still have out-of-bounds values.
    ``rounds`` is the number of passes that removed readings for the city.
    """
    temperature = F.col("temperature")
    clip_threshold = max_deviations * F.col("baseline_std")

    def is_within_bounds(col_name: str) -> Column:
        return F.abs(F.col(col_name) - F.col("baseline_temp")) <= clip_threshold

    with ScratchSpace(silver.sparkSession) as scratch:
        counts = scratch.store(
            silver.groupBy(
                "city_id", F.col("temperature_celsius").alias("temperature")
            ).count()
        )
        initial_means = counts.groupBy("city_id").agg(
            F.avg(temperature).alias("baseline_temp")
        )
        pass_stats = [
            scratch.store(
                _summarize_temperatures(
                    join_lookup_table(
                        counts, initial_means, "city_id", spread_by="temperature"
                    )
                )
            )
        ]
        # Later passes have the same schema and fewer cities, so one broadcast size check is enough.
        can_broadcast = fits_broadcast(pass_stats[0])

        while len(pass_stats) <= max_passes:
            unconverged = pass_stats[-1].filter(
                ~is_within_bounds("lowest") | ~is_within_bounds("highest")
            )
            if unconverged.isEmpty():
                break
            joined = join_lookup_table(
                counts,
                unconverged,
                "city_id",
                spread_by="temperature",
                broadcast=can_broadcast,
            )
            inliers = joined.filter(
                temperature.between(F.col("lowest"), F.col("highest"))
                & is_within_bounds("temperature")
            )
            pass_stats.append(scratch.store(_summarize_temperatures(inliers)))

        # Each pass over a city removes readings, so the row with the lowest kept_count is its final result.
        baselines = (
            union_all(pass_stats)
            .groupBy("city_id")
            .agg(
                F.max("kept_count").alias("reading_count"),
                F.min("kept_count").alias("kept_count"),
                F.min_by("baseline_temp", "kept_count").alias("baseline_temp"),
                F.min_by("baseline_std", "kept_count").alias("baseline_std"),
                (F.count("*") - 1).cast("int").alias("rounds"),
            )
        )
        return materialize(baselines)


def _summarize_temperatures(counts: DataFrame) -> DataFrame:
    """Compute per-city statistics from temperature counts, centering on the previous mean to keep the sums small."""
    sums = (
        counts.withColumn("offset", F.expr("temperature - baseline_temp"))
        .groupBy("city_id")
        .agg(
            F.expr("sum(count) AS kept_count"),
            F.expr("min(temperature) AS lowest"),
            F.expr("max(temperature) AS highest"),
            F.expr("min(baseline_temp) AS origin"),
            F.expr("sum(count * offset) AS total"),
            F.expr("sum(count * offset * offset) AS squares"),
        )
    )
    return sums.selectExpr(
        "city_id",
        "kept_count",
        "lowest",
        "highest",
        "if(lowest = highest, lowest, origin + total / kept_count) AS baseline_temp",
        """CASE WHEN kept_count = 1 THEN NULL WHEN lowest = highest THEN 0D
           ELSE sqrt(greatest(squares - total * total / kept_count, 0) / (kept_count - 1)) END AS baseline_std""",
    )
