"""The location registry: read it with a declared schema and derive slugs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.functions.text import slug
from brume.schemas import LOCATIONS


class SlugCollisionError(ValueError):
    """Two registry names map to the same slug, so they would share one folder."""


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-kept ``city,lat,lon`` CSV with a header, never inferring types."""
    return spark.read.schema(LOCATIONS).option("header", True).option("mode", "FAILFAST").csv(path)


def with_slugs(locations: DataFrame) -> DataFrame:
    """``city, slug, lat, lon``: every registry row, its name untouched."""
    return locations.select("city", slug("city").alias("slug"), "lat", "lon")


def slug_collisions(locations: DataFrame) -> DataFrame:
    """Slugs held by two or more registry rows, with the names that share them."""
    return (
        locations.select(slug("city").alias("slug"), "city")
        .groupBy("slug")
        .agg(F.count("*").alias("n_names"), F.array_sort(F.collect_list("city")).alias("names"))
        .where(F.col("n_names") >= 2)
    )


def check_no_collisions(locations: DataFrame) -> None:
    """Fail, naming the slugs, when two registry rows share one."""
    bad = slug_collisions(locations).select("slug").orderBy("slug").collect()
    if bad:
        names = ", ".join(r["slug"] for r in bad)
        raise SlugCollisionError(f"registry names collide on slug(s): {names}")


def checked_registry(locations: DataFrame) -> DataFrame:
    """:func:`with_slugs` after :func:`check_no_collisions` has passed."""
    check_no_collisions(locations)
    return with_slugs(locations)


def fetchable(locations: DataFrame) -> DataFrame:
    """Registry rows with both coordinates, named by slug: the cities a run fetches."""
    return (
        locations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(slug("city").alias("city"), "lat", "lon")
    )


# Reference SQL (DuckDB) for the registry jobs.
LOCATION_SCAN_SQL = """
SELECT city, replace(lower(city), ' ', '_') AS slug, lat, lon FROM locations
"""

REGISTRY_SLUG_COLLISIONS_SQL = """
SELECT replace(lower(city), ' ', '_') AS slug, count(*) AS n_names, list_sort(list(city)) AS names
FROM locations GROUP BY 1 HAVING count(*) >= 2
"""
