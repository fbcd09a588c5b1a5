"""Completeness and consistency checks across the registry, landing zone and lake."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.dates import feed_window
from brume.functions.instants import utc_day
from brume.functions.text import slug
from brume.operators.merge import MERGE_RUN_BATCH_SQL
from brume.operators.snapshots import (
    CURRENT_SNAPSHOTS_SQL,
    SNAPSHOT_KEY,
    STATUS_NO_DAILY,
    STATUS_NO_DAYS,
    with_status,
)
from brume.schemas import ARCHIVE, FEEDS, FORECAST, MEASURES, REQUEST_DAILY, REQUEST_TIMEZONE
from brume.sources.lake import distinct_partition_keys
from brume.sources.registry import check_no_collisions, fetchable

SOURCES = (ARCHIVE, FORECAST)


def _feeds_column() -> F.Column:
    """An array of one struct per feed, exploded to fan a row out over the feeds."""
    return F.array(*[F.struct(F.lit(f.name).alias("name"), F.lit(i).alias("idx")) for i, f in enumerate(FEEDS)])


def request_fanout(locations: DataFrame, run_date: dt.date) -> DataFrame:
    """One fetch request per fetchable registry city and feed for ``run_date``.

    Fails when registry slugs collide.  Each location row is fanned out over
    the fixed feed list by a generator, not a join.
    """
    check_no_collisions(locations)
    rd = F.lit(run_date)
    fan = fetchable(locations).select("city", "lat", "lon", F.explode(_feeds_column()).alias("f"))
    start = end = None
    for i, feed in enumerate(FEEDS):
        s, e = feed_window(feed, rd)
        start = F.when(F.col("f.idx") == i, s) if start is None else start.when(F.col("f.idx") == i, s)
        end = F.when(F.col("f.idx") == i, e) if end is None else end.when(F.col("f.idx") == i, e)
    return fan.select(
        F.col("f.name").alias("source"),
        rd.alias("run_date"),
        "city",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(REQUEST_DAILY).alias("daily"),
        F.lit(REQUEST_TIMEZONE).alias("timezone"),
    )


def _run_dates_array(raw: DataFrame) -> F.Column:
    # The landed run dates are bounded by the number of days, never by rows.
    dates = [r["run_date"] for r in raw.select("run_date").distinct().collect()]
    return F.array(*[F.lit(d) for d in sorted(dates)]) if dates else F.array().cast("array<date>")


def expected_snapshots(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Every landed run date × feed × fetchable registry slug."""
    return (
        fetchable(locations)
        .select("city", F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"))
        .select("source", F.explode(_run_dates_array(raw)).alias("run_date"), "city")
    )


def missing_payloads(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Expected (source, run_date, city) snapshots with no landed line at all."""
    landed = raw.select(*SNAPSHOT_KEY).distinct()
    return expected_snapshots(locations, raw).join(landed, list(SNAPSHOT_KEY), "left_anti")


def run_audit(locations: DataFrame, raw: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per landed run date and feed: fan-out, landing, validation and lateness.

    ``docs`` are the parsed current snapshots of ``raw``.
    """
    expected = fetchable(locations).count()
    slugs = locations.select(slug("city").alias("city")).distinct().withColumn("_known", F.lit(True))
    grid = raw.select("run_date").distinct().select(
        "run_date", F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source")
    )
    landed = (
        raw.groupBy("source", "run_date", "city")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(utc_day("fetched_at") > F.col("run_date")).alias("_late"),
        )
        .join(slugs, "city", "left")
        .groupBy("source", "run_date")
        .agg(
            F.sum("_lines").alias("landed_lines"),
            F.count(F.lit(1)).alias("cities"),
            F.count_if(F.col("_known").isNull()).alias("unknown_cities"),
            F.sum("_late").alias("late_lines"),
        )
    )
    d = with_status(docs)
    validated = d.groupBy("source", "run_date").agg(
        F.count_if(F.col("status") == STATUS_NO_DAILY).alias("rejected"),
        F.count_if(F.col("status") == STATUS_NO_DAYS).alias("empty"),
        F.sum(F.when(F.col("status") == "ok", F.size(F.col("doc.daily")["time"])).otherwise(0)).alias("day_rows"),
    )
    out = grid.join(landed, ["source", "run_date"], "left").join(validated, ["source", "run_date"], "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "source",
        "run_date",
        F.lit(expected).cast("long").alias("expected"),
        *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in
          ("landed_lines", "cities", "unknown_cities", "rejected", "empty", "day_rows", "late_lines")],
    )


def orphan_cities(locations: DataFrame, lake: DataFrame, raw: DataFrame) -> DataFrame:
    """Cities with lake rows or landed lines but no registry entry, with their volumes."""
    slugs = locations.select(slug("city").alias("city")).distinct()
    lake_side = lake.groupBy("city").agg(F.count(F.lit(1)).alias("lake_rows"), F.max("date").alias("last_lake_date"))
    raw_side = raw.groupBy("city").agg(F.count(F.lit(1)).alias("raw_rows"), F.max("run_date").alias("last_run_date"))
    both = lake_side.join(raw_side, "city", "full_outer").join(slugs, "city", "left_anti")
    return both.select(
        "city",
        F.coalesce("lake_rows", F.lit(0)).cast("long").alias("lake_rows"),
        "last_lake_date",
        F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"),
        "last_run_date",
    )


def extra_variables(docs: DataFrame) -> DataFrame:
    """How many current snapshots carry each daily variable, and whether it is required."""
    daily = F.col("doc.daily")
    keys = docs.where(daily.isNotNull() & (F.size(daily) > 0)).select(
        F.explode(F.array_distinct(F.map_keys(daily))).alias("variable")
    )
    return (
        keys.where(F.col("variable") != "time")
        .groupBy("variable")
        .agg(F.count(F.lit(1)).alias("n_documents"))
        .withColumn("required", F.col("variable").isin(*MEASURES))
    )


def partition_grid(lake: DataFrame, batch: DataFrame) -> DataFrame:
    """Lake keys in the batch's dates × cities grid, flagged when the batch rewrites them."""
    dates, cities = distinct_partition_keys(batch)
    keys = batch.select("date", "city").distinct().withColumn("in_batch", F.lit(True))
    grid = (
        lake.select("date", "city")
        .join(dates, "date", "left_semi")
        .join(cities, "city", "left_semi")
        .distinct()
    )
    return grid.join(keys, ["date", "city"], "left").select(
        "date", "city", F.coalesce("in_batch", F.lit(False)).alias("in_batch")
    )


def lake_changes(lake: DataFrame, batch: DataFrame) -> DataFrame:
    """Per batch key: what the load does to the lake (insert, same or update)."""
    m = list(MEASURES)
    per_key = (
        lake.join(batch.select("date").distinct(), "date", "left_semi")
        .groupBy("date", "city")
        .agg(
            F.count(F.lit(1)).alias("lake_rows"),
            F.first(F.struct(F.col("source").alias("l_source"), *[F.col(c).alias("l_" + c) for c in m])).alias("l"),
        )
    )
    j = batch.join(per_key, ["date", "city"], "left")
    lake_rows = F.coalesce(F.col("lake_rows"), F.lit(0)).cast("long")
    same = F.col("source").eqNullSafe(F.col("l.l_source"))
    for c in m:
        same = same & F.col(c).eqNullSafe(F.col("l.l_" + c))
    change = F.when(lake_rows == 0, F.lit("insert")).when((lake_rows == 1) & same, F.lit("same")).otherwise(F.lit("update"))
    return j.select("date", "city", change.alias("change"), lake_rows.alias("lake_rows"), "source", *m)


# Reference SQL (DuckDB) for the audits.  Slugs: lower case, spaces to '_'.

REQUEST_FANOUT_SQL = """
SELECT f.source, DATE '2024-02-10' AS run_date, replace(lower(city), ' ', '_') AS city,
       lat AS latitude, lon AS longitude,
       CAST(DATE '2024-02-10' + f.s AS DATE) AS start_date, CAST(DATE '2024-02-10' + f.e AS DATE) AS end_date,
       'temperature_2m_max,temperature_2m_min,precipitation_sum' AS daily, 'Europe/Paris' AS timezone
FROM locations, (VALUES ('archive', -30, -1), ('forecast', 0, 7)) f(source, s, e)
WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

MISSING_PAYLOADS_SQL = """
WITH reg AS (SELECT replace(lower(city), ' ', '_') AS city FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
exp AS (
  SELECT s.source, r.run_date, reg.city
  FROM reg, (SELECT DISTINCT run_date FROM raw_payloads) r, (VALUES ('archive'), ('forecast')) s(source)
)
SELECT * FROM exp
WHERE NOT EXISTS (SELECT 1 FROM raw_payloads p WHERE p.source = exp.source AND p.run_date = exp.run_date AND p.city = exp.city)
"""

RUN_AUDIT_SQL = f"""
WITH cur AS ({CURRENT_SNAPSHOTS_SQL}),
st AS (
  SELECT source, run_date, city,
    CASE WHEN json_type(payload, '$.daily') IS DISTINCT FROM 'OBJECT' OR json_keys(payload, '$.daily') = [] THEN 'no_daily'
         WHEN coalesce(json_array_length(payload, '$.daily.time'), 0) = 0 THEN 'no_days' ELSE 'ok' END AS status,
    coalesce(json_array_length(payload, '$.daily.time'), 0) AS n
  FROM cur
),
grid AS (SELECT run_date, s.source FROM (SELECT DISTINCT run_date FROM raw_payloads), (VALUES ('archive'), ('forecast')) s(source)),
slugs AS (SELECT DISTINCT replace(lower(city), ' ', '_') AS city FROM locations)
SELECT g.source, g.run_date,
  (SELECT count(*) FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL) AS expected,
  (SELECT count(*) FROM raw_payloads p WHERE p.source = g.source AND p.run_date = g.run_date) AS landed_lines,
  (SELECT count(DISTINCT city) FROM raw_payloads p WHERE p.source = g.source AND p.run_date = g.run_date) AS cities,
  (SELECT count(DISTINCT city) FROM raw_payloads p WHERE p.source = g.source AND p.run_date = g.run_date
      AND city NOT IN (SELECT city FROM slugs)) AS unknown_cities,
  (SELECT count(*) FROM st WHERE st.source = g.source AND st.run_date = g.run_date AND status = 'no_daily') AS rejected,
  (SELECT count(*) FROM st WHERE st.source = g.source AND st.run_date = g.run_date AND status = 'no_days') AS empty,
  (SELECT coalesce(sum(n), 0) FROM st WHERE st.source = g.source AND st.run_date = g.run_date AND status = 'ok') AS day_rows,
  (SELECT count(*) FROM raw_payloads p WHERE p.source = g.source AND p.run_date = g.run_date
      AND CAST(timezone('UTC', p.fetched_at) AS DATE) > p.run_date) AS late_lines
FROM grid g
"""

ORPHAN_CITIES_SQL = """
WITH slugs AS (SELECT DISTINCT replace(lower(city), ' ', '_') AS city FROM locations),
l AS (SELECT city, count(*) AS lake_rows, max(date) AS last_lake_date FROM weather_lake GROUP BY city),
r AS (SELECT city, count(*) AS raw_rows, max(run_date) AS last_run_date FROM raw_payloads GROUP BY city)
SELECT coalesce(l.city, r.city) AS city, coalesce(lake_rows, 0) AS lake_rows, last_lake_date,
       coalesce(raw_rows, 0) AS raw_rows, last_run_date
FROM l FULL OUTER JOIN r ON l.city = r.city
WHERE coalesce(l.city, r.city) NOT IN (SELECT city FROM slugs)
"""

EXTRA_VARIABLES_SQL = f"""
WITH cur AS ({CURRENT_SNAPSHOTS_SQL}),
k AS (
  SELECT unnest(list_distinct(json_keys(payload, '$.daily'))) AS variable FROM cur
  WHERE json_type(payload, '$.daily') = 'OBJECT'
)
SELECT variable, count(*) AS n_documents,
       variable IN ('temperature_2m_max', 'temperature_2m_min', 'precipitation_sum') AS required
FROM k WHERE variable <> 'time' GROUP BY variable
"""

PARTITION_GRID_SQL = f"""
WITH batch AS ({MERGE_RUN_BATCH_SQL})
SELECT DISTINCT l.date, l.city,
  EXISTS (SELECT 1 FROM batch b WHERE b.date = l.date AND b.city = l.city) AS in_batch
FROM weather_lake l
WHERE l.date IN (SELECT date FROM batch) AND l.city IN (SELECT city FROM batch)
"""

LAKE_CHANGES_FOR_RUN_SQL = f"""
WITH batch AS ({MERGE_RUN_BATCH_SQL}),
k AS (
  SELECT b.date, b.city, count(l.city) AS lake_rows,
    bool_or(l.source IS NOT DISTINCT FROM b.source
            AND l.temperature_2m_max IS NOT DISTINCT FROM b.temperature_2m_max
            AND l.temperature_2m_min IS NOT DISTINCT FROM b.temperature_2m_min
            AND l.precipitation_sum IS NOT DISTINCT FROM b.precipitation_sum) AS eq
  FROM batch b LEFT JOIN weather_lake l ON l.date = b.date AND l.city = b.city
  GROUP BY b.date, b.city
)
SELECT b.date, b.city,
  CASE WHEN k.lake_rows = 0 THEN 'insert' WHEN k.lake_rows = 1 AND k.eq THEN 'same' ELSE 'update' END AS change,
  k.lake_rows, b.source, b.temperature_2m_max, b.temperature_2m_min, b.precipitation_sum
FROM batch b JOIN k USING (date, city)
"""
