"""Laws and bounds for jobs whose result has no single exact SQL form."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brume import jobs
from brume.operators import approx, geo, packing
from brume.operators.snapshots import documents
from brume.operators.unnest import unnest
from brume.schemas import MEASURES
from brume.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unnesting_packed_payloads_gives_the_lake_back(spark, data_root, scale):
    lake = read_table(spark, f"{data_root}/{scale}", "weather_lake")
    packed = packing.pack_payloads(lake)
    docs = documents(packed.withColumn("run_date", F.lit(None).cast("date")).withColumn("fetched_at", F.lit(None).cast("timestamp")))
    back = unnest(docs).select("date", "city", "source", *MEASURES)
    want = Counter(tuple(r) for r in lake.select("date", "city", "source", *MEASURES).collect())
    got = Counter(tuple(r) for r in back.collect())
    assert got == want
    sizes = {(r["source"], r["city"]): r["n_days"] for r in packed.collect()}
    exact = Counter((r["source"], r["city"]) for r in lake.select("source", "city").collect())
    assert sizes == dict(exact)


def _brute_components(points, d_km):
    parent = {c: c for c, _, _ in points}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def dist(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for i, a in enumerate(points):
        for b in points[i + 1:]:
            if dist(a, b) <= d_km:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c, _, _ in points:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


@pytest.mark.parametrize("d_km", [5.0, 60.0])
def test_neighbour_components_match_all_pairs(spark, sf_dir, d_km):
    loc = read_table(spark, sf_dir, "locations")
    pts = [(r["city"], r["lat"], r["lon"]) for r in loc.where("lat IS NOT NULL AND lon IS NOT NULL").collect()]
    want = _brute_components(pts, d_km)
    got = {r["city"]: (r["component"], r["size"]) for r in geo.neighbour_components(loc, d_km).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_answers_hold_their_bounds(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    lake = read_table(spark, tables, "weather_lake")
    vals = {}
    for r in lake.where("precipitation_sum IS NOT NULL").select("city", "precipitation_sum").collect():
        vals.setdefault(r["city"], []).append(r["precipitation_sum"])
    for r in approx.precipitation_quantiles(lake).collect():
        v = vals.get(r["city"], [])
        assert r["n"] == len(v)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            if not v:
                assert got is None
                continue
            n = len(v)
            assert got in v
            assert sum(x < got for x in v) <= q * n + 0.01 * n
            assert sum(x <= got for x in v) >= q * n - 0.01 * n
    raw = read_table(spark, tables, "raw_payloads")
    exact = {(r["source"], r["run_date"]): r for r in raw.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("city").alias("cities")).collect()}
    for r in approx.distinct_cities_per_run(raw).collect():
        e = exact[(r["source"], r["run_date"])]
        assert r["lines"] == e["lines"] and abs(r["cities"] - e["cities"]) <= 0.02 * e["cities"]
    total = raw.count()
    counts = Counter(r["city"] for r in raw.select("city").collect())
    heavy = {r["city"]: r for r in approx.heavy_cities(raw).collect()}
    for c, n in counts.items():
        if n >= 0.01 * total:
            assert c in heavy
        if n < 0.009 * total:
            assert c not in heavy
    for c, r in heavy.items():
        assert abs(r["lines"] - counts[c]) <= 0.001 * total and r["total"] == total


def test_heavy_cities_finds_the_probed_city(spark, sf_dir):
    top = jobs.approx_heavy_cities(spark, sf_dir).orderBy(F.col("lines").desc()).first()
    assert top["city"] == "mont_aubrelle"


def test_long_chain_of_neighbours_is_one_region(spark):
    from tests.helpers import locations_df

    # Made-up points 0.05° of longitude apart at 45°N (about 3.9 km): one chain.
    pts = [(f"p{i:03d}", 45.0, 1.0 + 0.05 * i) for i in range(40)] + [("lonely", 40.0, 1.0)]
    got = {r["city"]: (r["component"], r["size"]) for r in geo.neighbour_components(locations_df(spark, pts), 5.0).collect()}
    assert all(got[f"p{i:03d}"] == ("p000", 40) for i in range(40))
    assert got["lonely"] == ("lonely", 1)


def test_dense_cluster_and_far_points(spark):
    from tests.helpers import locations_df

    # Made-up points: 30 within a few hundred metres, and two 20 km away from them and each other.
    pts = [(f"c{i:02d}", 48.0 + 0.0001 * i, 2.0 + 0.0001 * i) for i in range(30)]
    pts += [("east", 48.0, 2.27), ("north", 48.18, 2.0)]
    got = {r["city"]: (r["component"], r["size"]) for r in geo.neighbour_components(locations_df(spark, pts), 5.0).collect()}
    assert all(got[f"c{i:02d}"] == ("c00", 30) for i in range(30))
    assert got["east"] == ("east", 1) and got["north"] == ("north", 1)


def test_neighbours_across_the_date_line_and_the_pole(spark):
    from tests.helpers import locations_df

    # Made-up points 2 to 4 km apart whose longitudes differ by 180° or more, and one far from all.
    pts = [("west", 10.0, -179.99), ("east", 10.0, 179.99), ("pole_a", 89.99, 0.0), ("pole_b", 89.99, 180.0), ("far", -89.99, 0.0)]
    got = {r["city"]: r["component"] for r in geo.neighbour_components(locations_df(spark, pts), 5.0).collect()}
    assert got == {"west": "east", "east": "east", "pole_a": "pole_a", "pole_b": "pole_a", "far": "far"}
