"""Tests for the join helpers, the site radius search and connected components."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import joins, regions
from skyledger.operators.components import connected_components
from tests.building import make_city, make_df, values
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(600).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 10, 1)) AS key"
    )
    lookup_df = spark.range(8).selectExpr("id AS key", "id * 10 AS value")
    salted_df = joins.join_lookup_table(
        skewed_df, lookup_df, "key", spread_by="id", how=how, broadcast=False
    )
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how))


def test_broadcast_size_check_counts_bytes_not_rows(spark):
    df = spark.range(2).select(F.repeat(F.lit("é"), 500).alias("name"))
    assert joins.fits_broadcast(df, limit_bytes=2100)
    assert not joins.fits_broadcast(df, limit_bytes=2000)


def test_semi_and_anti_joins_are_null_safe(spark):
    df = make_df(spark, [(1, None), (2, "a"), (3, "b")], "id int, key string")
    keys_df = make_df(spark, [(None,), ("a",), ("a",)], "key string")
    assert values(joins.semi_join(df, keys_df), "id", "id") == [1, 2]
    assert values(joins.anti_join(df, keys_df), "id") == [3]


def test_radius_search_matches_brute_force(spark):
    rng = random.Random(5)
    sites = [(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(60)]
    sites += [
        (rng.uniform(60, 64), (rng.uniform(175, 185) + 180) % 360 - 180)
        for _ in range(60)
    ]
    sites += [(rng.uniform(-90, -87), rng.uniform(-180, 180)) for _ in range(60)]

    def compute_distance_km(a, b):
        (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
        cosine = math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(
            lat_b
        ) * math.cos(lon_a - lon_b)
        return 6371 * math.acos(min(1.0, cosine))

    sites_df = make_df(spark, sites * 2, "lat double, lon double").select(
        F.struct("lat", "lon").alias("site")
    )
    actual_pairs = sorted(
        (tuple(a), tuple(b))
        for a, b in regions.find_sites_within_radius(sites_df).collect()
    )
    assert actual_pairs == sorted(
        (a, b) for a in sites for b in sites if compute_distance_km(a, b) <= 150
    )


def test_only_cities_with_identical_neighbours_share_a_site(spark):
    cluster = [make_city(f"cluster {i}", lat=i / 100, lon=0.0) for i in range(20)]
    other_cities = [
        make_city("edge", lat=1.0, lon=0.0),
        make_city("beyond", lat=2.0, lon=0.0),
        make_city("silent", lat=-1.3, lon=0.0),
    ]
    cities_df = make_df(spark, cluster + other_cities, schemas.CITIES)
    site_by_city = dict(
        regions.assign_shared_sites(
            cities_df, cities_df.filter("city_id != 'silent'")
        ).collect()
    )
    assert site_by_city == {row["city_id"]: (0.0, 0.0) for row in cluster} | {
        "edge": (1.0, 0.0),
        "beyond": (2.0, 0.0),
    }


def test_connected_components_of_long_chain_star_ring_and_isolated_nodes(spark):
    chain = [(node, node + 1) for node in range(299)]
    star = [(300, node) for node in range(301, 400)]
    ring = [(400 + i, 400 + (i + 1) % 10) for i in range(10)]
    edges_df = make_df(spark, chain + star + ring * 2 + [(410, 410)], "a long, b long")
    labelled_df = connected_components(spark.range(412).toDF("node"), edges_df)
    components_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    expected = [range(300), range(300, 400), range(400, 410), [410], [411]]
    assert sorted(values(components_df, "nodes")) == [list(nodes) for nodes in expected]
