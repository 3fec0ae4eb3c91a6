"""Spatial analysis of weather across neighbouring cities.

Cities with an identical set of cities within the radius are interchangeable, so they map to one shared
site. Hourly joins use the site as the join key, which avoids pairwise city joins within dense clusters.
Distances are computed only on the city catalogue, which does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.arithmetic import round_half_away
from skyledger.functions.geo import great_circle_km, position_km
from skyledger.functions.times import HOUR, period_number, period_start, utc_month
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup_table
from skyledger.operators.rollups import aggregate_hourly_temperatures
from skyledger.session import repartition_for_parallelism
from skyledger.sources.scratch import materialize

NEIGHBOUR_KM = 150.0
MIN_NEIGHBOURS = 2

_AXES = ("x", "y", "z")


def find_sites_within_radius(
    sites: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Pair each ``site`` with every ``nearby_site`` within ``radius_km``, including itself.

    Sites are bucketed into a 3D grid with a cell size equal to the radius, and compared only with sites
    in the same or adjacent cells. This also works at the poles and across the antimeridian.
    """
    position = position_km(F.col("site.lat"), F.col("site.lon"))
    grid_coords = {
        axis: F.floor(km / radius_km) for axis, km in zip(_AXES, position, strict=True)
    }
    bucketed = (
        repartition_for_parallelism(sites.select("site"), "site")
        .distinct()
        .withColumns(grid_coords)
    )

    candidates = bucketed.withColumnRenamed("site", "nearby_site")
    for axis in _AXES:
        candidates = candidates.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    distance = great_circle_km(
        *map(F.col, ("site.lat", "site.lon", "nearby_site.lat", "nearby_site.lon"))
    )
    return (
        bucketed.join(candidates, list(_AXES))
        .filter(distance <= radius_km)
        .select("site", "nearby_site")
    )


def assign_shared_sites(
    cities: DataFrame, readings: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Assign each listed city in ``readings`` a ``site``: the minimum coordinates with the same neighbourhood."""
    active_cities = cities.join(
        readings.select("city_id").distinct(), "city_id", "left_semi"
    )
    city_sites = active_cities.select("city_id", F.struct("lat", "lon").alias("site"))
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "nearby_site")) for seed in (1, 2))
    digests = (
        find_sites_within_radius(city_sites, radius_km)
        .groupBy("site")
        .agg(F.struct(*hashes).alias("digest"))
    )
    shared_sites = digests.withColumn(
        "shared", F.min("site").over(Window.partitionBy("digest"))
    )
    return materialize(
        city_sites.join(shared_sites, "site").select(
            "city_id", F.col("shared").alias("site")
        )
    )


def _replicate_to_nearby_sites(
    df: DataFrame, timestamp: Column, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Replicate each row to every nearby ``site``. The join key includes the month to partition long histories."""
    with_month = df.withColumn("month", utc_month(timestamp))
    pairs = (
        with_month.select("site", "month")
        .distinct()
        .join(find_sites_within_radius(sites, radius_km), "site")
    )
    return (
        with_month.join(pairs, ["site", "month"])
        .drop("site", "month")
        .withColumnRenamed("nearby_site", "site")
    )


def neighbour_temperature_check(
    silver: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_KM,
    max_difference: float = 5.0,
) -> DataFrame:
    """Compare each city's hourly temperature with the median temperature of its neighbours.

    Temperatures near a site, including those of its own cities, are sorted once per hour. Excluding one
    value shifts the median by at most one position, so the middle three give every leave-one-out median.
    Each array has one entry per nearby city, so its size is bounded by the catalogue, not the history.
    """
    temperatures = materialize(aggregate_hourly_temperatures(silver))
    sites = assign_shared_sites(cities, temperatures, radius_km)
    hourly = join_lookup_table(temperatures, sites, "city_id", spread_by="hour_window")
    replicated = _replicate_to_nearby_sites(
        hourly, F.col("hour_window"), sites, radius_km
    )
    neighbour_count = F.count("*") - 1
    lower_median_index = F.greatest(F.ceil(neighbour_count / 2), F.lit(1)).cast("int")
    neighbourhoods = replicated.groupBy("site", "hour_window").agg(
        neighbour_count.alias("neighbour_count"),
        F.slice(
            F.sort_array(F.collect_list("temperature")), lower_median_index, 3
        ).alias("middle"),
    )

    city_temp = F.col("temperature")
    middle = F.col("middle")

    def get_neighbour_temp(index: int) -> Column:
        return F.when(F.get(middle, index) < city_temp, F.get(middle, index)).otherwise(
            F.get(middle, index + 1)
        )

    is_odd = F.col("neighbour_count") % 2 == 1
    median = F.when(is_odd, get_neighbour_temp(0)).otherwise(
        (get_neighbour_temp(0) + get_neighbour_temp(1)) / 2
    )
    eligible_neighbourhoods = neighbourhoods.filter(
        F.col("neighbour_count") >= MIN_NEIGHBOURS
    )
    return hourly.join(eligible_neighbourhoods, ["site", "hour_window"]).select(
        "city_id",
        "hour_window",
        city_temp.alias("city_temp"),
        "neighbour_count",
        median.alias("neighbour_temp"),
        (round_half_away(F.abs(city_temp - median), 6) > max_difference).alias(
            "is_suspect"
        ),
    )


def anomaly_systems(
    scored: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_KM
) -> DataFrame:
    """Cluster anomalous city-hours into regional systems and attach the system's summary to each.

    A cell is a (listed city, hour, anomaly type) tuple. Cells of the same type share an edge if they are
    at most one hour and ``radius_km`` apart. A system is a connected component of this graph.
    """
    hour = period_number("event_timestamp", HOUR).alias("hour")
    anomalies = materialize(
        scored.filter("is_anomaly").select("city_id", hour, "anomaly_type").distinct()
    )
    sites = assign_shared_sites(cities, anomalies, radius_km)
    cells = join_lookup_table(anomalies, sites, "city_id", spread_by="hour")

    node_keys = ["site", "hour", "anomaly_type"]
    # Materialize the generated node IDs so that task retries cannot change them afterwards.
    nodes = materialize(
        cells.select(node_keys)
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    edge_candidates = _replicate_to_nearby_sites(
        nodes, period_start(F.col("hour"), HOUR), sites, radius_km
    ).selectExpr(
        "node AS a", "site", "explode(array(hour, hour + 1)) AS hour", "anomaly_type"
    )
    edges = edge_candidates.join(nodes, node_keys).selectExpr("a", "node AS b")
    members = cells.join(
        nodes.join(connected_components(nodes, edges), "node"), node_keys
    )

    first_cell = F.min(F.struct("hour", "city_id"))
    systems = members.groupBy("component").agg(
        period_start(first_cell["hour"], HOUR).alias("system_start"),
        first_cell["city_id"].alias("system_city_id"),
        F.count("*").alias("system_cells"),
        F.count_distinct("city_id").alias("system_cities"),
    )
    return join_lookup_table(
        members, materialize(systems), "component", spread_by="node"
    ).select(
        "city_id",
        period_start(F.col("hour"), HOUR).alias("hour_window"),
        "anomaly_type",
        *systems.drop("component").columns,
    )


def temperature_heatmap(snapshot: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Aggregate current temperatures into grid cells, each keyed by its south-west corner."""
    in_bounds = snapshot.filter(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    cell_lat, cell_lon = (
        (F.floor(F.col(coordinate) / cell_degrees) * cell_degrees).cast("int")
        for coordinate in ("latitude", "longitude")
    )
    temperature = F.col("temperature_celsius")
    return in_bounds.groupBy(
        cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")
    ).agg(
        F.count("*").alias("city_count"),
        F.avg(temperature).alias("avg_temp"),
        F.min(temperature).alias("min_temp"),
        F.max(temperature).alias("max_temp"),
        F.min(F.struct(-temperature, "city_name"))["city_name"].alias("hottest_city"),
    )
