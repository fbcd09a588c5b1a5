"""What the lake held after each run, and which observations it still lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.merge import feed_priority, pick_first
from brume.operators.snapshots import UNNESTED_DAYS_SQL
from brume.schemas import ARCHIVE, MEASURES
from brume.sources.registry import check_no_collisions, fetchable

KEY = ["date", "city"]
VALUES = ["source", *MEASURES]


def version_history(days: DataFrame, lake: DataFrame) -> DataFrame:
    """Every version of each (date, city) as the runs in ``days`` are loaded onto ``lake`` in order.

    ``valid_from`` is the run that wrote a version (NULL for the lake's own rows) and
    ``valid_to`` the run that replaced it (NULL while current).  A run that brings what
    the key's only row already holds opens no version.  The report of any past run
    reads the versions with ``valid_from`` up to it and ``valid_to`` after it.

    Where both inputs lie by city in equally many partitions (see ``by_city``), no daily row
    is shuffled.  Lake rows without a date or city are left out.
    """
    in_order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_first("run_date"))
    best = pick_first(days.where("run_date IS NOT NULL"), [*KEY, "run_date"], [feed_priority("source"), F.col("position")])
    loaded = best.select(*KEY, "run_date", F.struct(*VALUES).alias("held"))
    # A run that repeats the one before opens no version whatever the lake held: such rows need not meet the lake's.
    repeats = F.lag("held").over(in_order).eqNullSafe(F.col("held"))
    loaded = loaded.withColumn("repeats", repeats).where("NOT repeats").drop("repeats")
    own = lake.select(*KEY, F.lit(None).cast("date").alias("run_date"), F.struct(*VALUES).alias("held"))
    steps = own.unionByName(loaded).withColumns(
        {"n_own": F.count_if(F.col("run_date").isNull()).over(in_order), "before": F.lag("held").over(in_order)}
    )
    # Several rows of a key differ from any single one that a run brings.
    versions = steps.where("run_date IS NULL OR n_own > 1 OR NOT before <=> held")
    first_run = F.min("run_date").over(Window.partitionBy(*KEY))
    valid_to = F.when(F.col("run_date").isNull(), first_run).otherwise(F.lead("run_date").over(in_order))
    versions = versions.select(*KEY, "held.*", F.col("run_date").alias("valid_from"), valid_to.alias("valid_to"))
    return versions.where("valid_from IS NOT NULL OR (date IS NOT NULL AND city IS NOT NULL)")


def backfill_requests(locations: DataFrame, lake: DataFrame) -> DataFrame:
    """The archive requests that complete the lake's observations, one per city and run of missing days.

    Every registry city with coordinates should have an archive row for each day from the
    lake's first to its last observed one; a forecast row does not count, an archive row
    without values does.  Fails when registry slugs collide.
    """
    check_no_collisions(locations)
    observed = F.col("source") == ARCHIVE
    first, last = lake.agg(F.min("date"), F.max(F.when(observed, F.col("date")))).first()
    cities = fetchable(locations)
    edges = F.array(F.date_sub(F.lit(first).cast("date"), 1), F.date_add(F.lit(last).cast("date"), 1))
    known = lake.where(observed).select("city", "date").distinct()
    marks = known.unionByName(cities.select("city", F.explode(edges).alias("date")))
    following = F.lead("date").over(Window.partitionBy("city").orderBy("date"))
    gaps = marks.withColumn("next", following).where(F.datediff("next", "date") > 1)
    return gaps.join(cities, "city").select(
        "city",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        F.date_add("date", 1).alias("start_date"),
        F.date_sub("next", 1).alias("end_date"),
    )


# Reference SQL (DuckDB): all versions, found by comparing each run's row with the one before.
VERSION_HISTORY_SQL = f"""
WITH days AS ({UNNESTED_DAYS_SQL}),
batches AS (
  SELECT * FROM days
  QUALIFY row_number() OVER (PARTITION BY run_date, date, city
          ORDER BY CASE source WHEN 'archive' THEN 0 ELSE 1 END, position) = 1
),
single AS (
  SELECT date, city, any_value(source) AS s, any_value(temperature_2m_max) AS x,
         any_value(temperature_2m_min) AS m, any_value(precipitation_sum) AS p
  FROM weather_lake GROUP BY date, city HAVING count(*) = 1
),
compared AS (
  SELECT b.*, lag(b.run_date) OVER w IS NULL AS is_first,
    lag(b.source) OVER w IS NOT DISTINCT FROM b.source
    AND lag(b.temperature_2m_max) OVER w IS NOT DISTINCT FROM b.temperature_2m_max
    AND lag(b.temperature_2m_min) OVER w IS NOT DISTINCT FROM b.temperature_2m_min
    AND lag(b.precipitation_sum) OVER w IS NOT DISTINCT FROM b.precipitation_sum AS as_before,
    s.s IS NOT DISTINCT FROM b.source AND s.x IS NOT DISTINCT FROM b.temperature_2m_max
    AND s.m IS NOT DISTINCT FROM b.temperature_2m_min AND s.p IS NOT DISTINCT FROM b.precipitation_sum AS as_lake
  FROM batches b LEFT JOIN single s ON s.date = b.date AND s.city = b.city
  WINDOW w AS (PARTITION BY b.date, b.city ORDER BY b.run_date)
),
opened AS (SELECT * FROM compared WHERE NOT CASE WHEN is_first THEN as_lake ELSE as_before END),
replaced AS (SELECT date, city, min(run_date) AS valid_to FROM opened GROUP BY date, city)
SELECT l.date, l.city, l.source, l.temperature_2m_max, l.temperature_2m_min, l.precipitation_sum,
       CAST(NULL AS DATE) AS valid_from, r.valid_to
FROM weather_lake l LEFT JOIN replaced r ON r.date = l.date AND r.city = l.city
UNION ALL
SELECT date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum,
       run_date, lead(run_date) OVER (PARTITION BY date, city ORDER BY run_date)
FROM opened
"""

# Reference SQL (DuckDB): every city and day without an archive row, joined into runs.
BACKFILL_REQUESTS_SQL = """
WITH calendar AS (
  SELECT CAST(unnest(generate_series(min(date), max(date) FILTER (source = 'archive'), INTERVAL 1 DAY)) AS DATE) AS date
  FROM weather_lake
),
cities AS (SELECT replace(lower(city), ' ', '_') AS city, lat, lon FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
missing AS (
  SELECT c.*, d.date FROM cities c CROSS JOIN calendar d
  WHERE NOT EXISTS (SELECT 1 FROM weather_lake l WHERE l.source = 'archive' AND l.city = c.city AND l.date = d.date)
),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS run FROM missing)
SELECT city, lat AS latitude, lon AS longitude, min(date) AS start_date, max(date) AS end_date
FROM runs GROUP BY city, lat, lon, run
"""
