"""Geography: response drift from requested coordinates, and neighbour regions."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.geo import EARTH_RADIUS_KM, haversine_km
from brume.functions.text import slug
from brume.operators.snapshots import CURRENT_SNAPSHOTS_SQL
from brume.sources import hadoop
from brume.workspace import new_folder


def coordinate_drift(locations: DataFrame, docs: DataFrame) -> DataFrame:
    """Per current snapshot: km between the registry's coordinates and the response's grid point."""
    reg = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        slug("city").alias("city"), "lat", "lon"
    )
    j = docs.select("source", "run_date", "city", "doc.latitude", "doc.longitude").join(reg, "city")
    return j.select(
        "source",
        "run_date",
        "city",
        haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")).alias("distance_km"),
    )


AXES = ["_x", "_y", "_z"]


def _with_cells(points: DataFrame, d_km: float) -> DataFrame:
    """Add the cube ``_x, _y, _z`` that holds each point of the globe.

    A cube's diagonal is just under the straight line that belongs to ``d_km``, so any
    two of its points are at most that far apart, at the poles and across ±180° too, and
    a neighbour is at most two cubes away along each axis.
    """
    side = 0.999 * 2 * math.sin(min(d_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) / math.sqrt(3.0)
    lat, lon = F.radians("lat"), F.radians("lon")
    place = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    return points.select("*", *[F.floor(c / side).alias(axis) for axis, c in zip(AXES, place)])


def cell_links(cells: DataFrame, d_km: float) -> DataFrame:
    """Distinct pairs of different cells holding two points at most ``d_km`` apart.

    Points of one cell are all within ``d_km`` of each other, so only points
    of different nearby cells are compared, and the comparisons collapse to
    one row per linked cell pair.
    """
    # Half of the surrounding cubes: the other half meets this one from its own side.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    offsets = F.array(*[F.struct(*[F.lit(n).alias(axis) for n, axis in zip(s, AXES)]) for s in steps])
    cid = F.concat_ws(":", *AXES)
    probes = cells.select(
        cid.alias("ca"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"), F.explode(offsets).alias("o"), *AXES
    ).select("ca", "a_lat", "a_lon", *[(F.col(axis) + F.col(f"o.{axis}")).alias(axis) for axis in AXES])
    homes = cells.select(cid.alias("cb"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), *AXES)
    near = probes.join(homes.hint("merge"), AXES).where(
        haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(d_km)
    )
    return near.select(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).distinct()


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id reachable from it.

    Each round sends every vertex's label across its edges, keeps the minimum,
    and then lets each vertex adopt its label's own label (pointer jumping),
    which shortens long chains.  Labels only decrease and are bounded below,
    so the loop ends after at most the graph's diameter in rounds.  Each
    round is written to the shared folder and read back: the lineage stays short, and
    the planner sees real sizes, where its estimates would multiply from round to
    round.  Joins are merges: a broadcast would send the labels through the driver in every round.  Returns ``(id, component)``.
    """
    spark = vertices.sparkSession
    links, held = new_folder(spark, "links"), new_folder(spark, "labels")
    und = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = _written(und, links)
    labels = _written(vertices.select(F.col("id"), F.col("id").alias("component")), held)
    while True:
        proposed = (
            und.join(labels.withColumnRenamed("id", "a").hint("merge"), "a")
            .groupBy(F.col("b").alias("id"))
            .agg(F.min("component").alias("_p"))
        )
        step = labels.join(proposed.hint("merge"), "id", "left").select(
            "id", F.least("component", F.coalesce("_p", "component")).alias("component")
        )
        following = new_folder(spark, "labels")
        jumped = _written(
            step.join(step.select(F.col("id").alias("component"), F.col("component").alias("_c2")).hint("merge"), "component", "left")
            .select("id", F.least("component", F.coalesce("_c2", "component")).alias("component")),
            following,
        )
        changed = (
            jumped.join(labels.withColumnRenamed("component", "_old").hint("merge"), "id")
            .where(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        hadoop.delete(spark, held)
        labels, held = jumped, following
        if changed == 0:
            hadoop.delete(spark, links)
            return labels


def neighbour_components(locations: DataFrame, d_km: float = 5.0) -> DataFrame:
    """Regions of registry locations chained by neighbours at most ``d_km`` apart.

    One row per location with both coordinates: its component (the smallest
    city text in it) and the component's size.  Connectivity is computed on
    cubes across the globe (each is already connected), linked when two
    of their points are close enough, so no list of point pairs is built.
    """
    pts = locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("city", "lat", "lon")
    cells = _with_cells(pts, d_km).withColumn("cell", F.concat_ws(":", *AXES))
    labels = connected_components(cells.select(F.col("cell").alias("id")).distinct(), cell_links(cells, d_km))
    located = cells.select("city", "cell").join(labels.withColumnRenamed("id", "cell").hint("merge"), "cell")
    regions = located.groupBy("component").agg(F.min("city").alias("_name"), F.count(F.lit(1)).alias("size"))
    return located.join(regions.hint("merge"), "component").select("city", F.col("_name").alias("component"), "size")


# Reference SQL (DuckDB): km from each current snapshot's grid point to its registry coordinates.
COORDINATE_DRIFT_SQL = f"""
WITH cur AS ({CURRENT_SNAPSHOTS_SQL}),
reg AS (SELECT replace(lower(city), ' ', '_') AS city, lat, lon FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
j AS (
  SELECT source, run_date, cur.city, lat, lon,
         CAST(json_extract(payload, '$.latitude') AS DOUBLE) AS y, CAST(json_extract(payload, '$.longitude') AS DOUBLE) AS x
  FROM cur JOIN reg ON reg.city = cur.city
)
SELECT source, run_date, city,
  2 * 6371.0 * asin(least(1.0, sqrt(power(sin((radians(y) - radians(lat)) / 2), 2)
     + cos(radians(lat)) * cos(radians(y)) * power(sin((radians(x) - radians(lon)) / 2), 2)))) AS distance_km
FROM j
"""


# Reference SQL (DuckDB): regions by brute force over all pairs, then transitive closure.
NEIGHBOR_COMPONENTS_SQL = """
WITH RECURSIVE pts AS (
  SELECT city, lat, lon FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL
),
links AS (
  SELECT a.city AS x, b.city AS y FROM pts a JOIN pts b ON a.city <> b.city
  WHERE 2 * 6371.0 * asin(least(1.0, sqrt(power(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * power(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 5.0
),
reach(src, dst) AS (
  SELECT city, city FROM pts
  UNION
  SELECT r.src, l.y FROM reach r JOIN links l ON l.x = r.dst
)
SELECT src AS city, min(dst) AS component, count(DISTINCT dst) AS size FROM reach GROUP BY src
"""
