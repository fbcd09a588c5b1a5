"""Current snapshots and document checks.

A feed, run date and city can have many landed lines: identical repeats,
re-fetches later the same day, lines that landed days late, and the flagship
location that is probed all day.  Exactly one counts, the latest fetched.

Picking it is an aggregation with a map-side partial step, so a location that
holds a large share of all lines is collapsed inside each map task before the
shuffle and never lands whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.payload import cell_is_bad, daily_keys, parse_payload
from brume.schemas import MEASURES

SNAPSHOT_KEY = ("source", "run_date", "city")

#: Lines that one task unnests and compares; their daily rows take some tens of MB.
LINES_PER_TASK = 10_000

STATUS_OK = "ok"
STATUS_NO_DAILY = "no_daily"
STATUS_NO_DAYS = "no_days"


def current_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (source, run_date, city): the latest fetched line, plus ``n_lines``.

    Lines equal in key and ``fetched_at`` are identical copies, so the pick is
    unique.  ``n_lines`` counts every landed line of the key, repeats included.
    """
    return raw.groupBy(*SNAPSHOT_KEY).agg(
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("payload", "fetched_at").alias("payload"),
        F.count(F.lit(1)).alias("n_lines"),
    ).select(*SNAPSHOT_KEY, "fetched_at", "payload", "n_lines")


def by_city(snapshots: DataFrame, lines: int) -> DataFrame:
    """``snapshots``, of about ``lines`` rows, with all those of a city in one task.

    Daily rows that compete for a city's days then meet without another shuffle.  A line
    is far smaller than its daily rows, so the number of tasks follows the lines: tasks
    sized by the bytes shuffled would each have to sort many times as much.
    """
    return snapshots.repartition(lines // LINES_PER_TASK + 1, "city")


def documents_by_city(raw: DataFrame, lines: int | None = None) -> DataFrame:
    """The parsed current snapshots of ``raw``, those of a city in one task.

    ``lines`` is the number of rows of ``raw``, for callers that know it.
    """
    return documents(by_city(current_snapshots(raw), raw.count() if lines is None else lines))


def documents(snapshots: DataFrame) -> DataFrame:
    """Parse each snapshot's payload: adds ``doc`` (latitude, longitude, elevation, daily)."""
    return snapshots.withColumn("doc", parse_payload("payload"))


def _status(daily) -> F.Column:
    return (
        F.when(daily.isNull() | (F.size(daily) == 0), F.lit(STATUS_NO_DAILY))
        .when(F.coalesce(F.size(daily["time"]), F.lit(0)) <= 0, F.lit(STATUS_NO_DAYS))
        .otherwise(F.lit(STATUS_OK))
    )


def with_status(docs: DataFrame) -> DataFrame:
    """Add ``status``: ``no_daily`` when daily is absent, null or ``{}``;
    ``no_days`` when ``daily.time`` is empty (or absent); else ``ok``."""
    return docs.withColumn("status", _status(F.col("doc.daily")))


def loadable(docs: DataFrame) -> DataFrame:
    """Documents whose ``daily`` is a non-empty object (they may still have no days)."""
    daily = F.col("doc.daily")
    return docs.where(daily.isNotNull() & (F.size(daily) > 0))


def rejected(docs: DataFrame) -> DataFrame:
    """Documents without daily data, with the reason, for the quarantine."""
    daily = F.col("doc.daily")
    return docs.where(daily.isNull() | (F.size(daily) == 0)).select(
        *SNAPSHOT_KEY,
        "fetched_at",
        F.lit(STATUS_NO_DAILY).alias("reason"),
        "payload",
    )


def validation_report(docs: DataFrame) -> DataFrame:
    """The quarantine report: per document its status, day count, bad cells and variables."""
    d = with_status(docs)
    daily = F.col("doc.daily")
    ok = F.col("status") == STATUS_OK
    bad_cells = F.lit(0)
    for m in MEASURES:
        bad_cells = bad_cells + F.coalesce(F.size(F.filter(daily[m], cell_is_bad)), F.lit(0))
    missing = F.array(*[F.when(~F.map_contains_key(daily, m), F.lit(m)) for m in sorted(MEASURES)])
    return d.select(
        *SNAPSHOT_KEY,
        "fetched_at",
        "status",
        F.when(ok, F.size(daily["time"])).otherwise(F.lit(0)).cast("int").alias("n_days"),
        F.when(daily.isNull(), F.lit(0)).otherwise(bad_cells).cast("int").alias("bad_cells"),
        F.when(daily.isNull() | (F.size(daily) == 0), F.array(*[F.lit(m) for m in sorted(MEASURES)]))
        .otherwise(F.filter(missing, lambda x: x.isNotNull()))
        .alias("missing_measures"),
        daily_keys(daily).alias("variables"),
    )


def measure_presence(docs: DataFrame, *keys: str) -> DataFrame:
    """One row (per ``keys``): for each required measure, how many loadable documents carry it."""
    daily = F.col("doc.daily")
    return loadable(docs).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.count_if(F.map_contains_key(daily, m)).alias(m) for m in MEASURES],
    )


# Reference SQL (DuckDB) for the current snapshot of every key.
CURRENT_SNAPSHOTS_SQL = """
SELECT source, run_date, city, max(fetched_at) AS fetched_at,
       arg_max(payload, fetched_at) AS payload, count(*) AS n_lines
FROM raw_payloads
GROUP BY source, run_date, city
"""

# Reference SQL (DuckDB) for the validation report of every current snapshot.
PAYLOAD_VALIDATION_SQL = f"""
WITH cur AS ({CURRENT_SNAPSHOTS_SQL}),
d AS (
  SELECT *, json_extract(payload, '$.daily') AS daily FROM cur
),
k AS (
  SELECT *,
    CASE WHEN daily IS NULL OR json_type(daily) <> 'OBJECT' OR json_keys(daily) = [] THEN 'no_daily'
         WHEN coalesce(json_array_length(daily, '$.time'), 0) = 0 THEN 'no_days'
         ELSE 'ok' END AS status,
    CASE WHEN daily IS NULL OR json_type(daily) <> 'OBJECT' THEN []::VARCHAR[] ELSE json_keys(daily) END AS keys
  FROM d
)
SELECT k.source, k.run_date, k.city, k.fetched_at, k.status,
  CAST(CASE WHEN status = 'ok' THEN json_array_length(daily, '$.time') ELSE 0 END AS INTEGER) AS n_days,
  CAST(CASE WHEN status = 'no_daily' THEN 0 ELSE
    coalesce(len(list_filter(json_extract(daily, '$.temperature_2m_max[*]'), lambda c: json_type(c) = 'VARCHAR')), 0)
    + coalesce(len(list_filter(json_extract(daily, '$.temperature_2m_min[*]'), lambda c: json_type(c) = 'VARCHAR')), 0)
    + coalesce(len(list_filter(json_extract(daily, '$.precipitation_sum[*]'), lambda c: json_type(c) = 'VARCHAR')), 0)
    END AS INTEGER) AS bad_cells,
  list_sort(list_filter(['precipitation_sum', 'temperature_2m_max', 'temperature_2m_min'],
            lambda m: status = 'no_daily' OR NOT list_contains(keys, m))) AS missing_measures,
  list_sort(list_filter(keys, lambda x: x <> 'time')) AS variables
FROM k
"""


def cell_sql(name: str) -> str:
    p = f"'$.daily.{name}[' || position || ']'"
    return (
        f"CASE WHEN json_type(payload, {p}) IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract(payload, {p}) AS DOUBLE) END AS {name}"
    )


# Reference SQL (DuckDB) for every current snapshot unnested into daily rows.
UNNESTED_DAYS_SQL = f"""
WITH cur AS ({CURRENT_SNAPSHOTS_SQL}),
pos AS (
  SELECT source, run_date, city, fetched_at, payload,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.daily.time'), 0) AS BIGINT))) AS position
  FROM cur
  WHERE json_type(payload, '$.daily') = 'OBJECT'
)
SELECT source, run_date, city, fetched_at, CAST(position AS INTEGER) AS position,
  CAST(substr(json_extract_string(payload, '$.daily.time[' || position || ']'), 1, 10) AS DATE) AS date,
  {cell_sql("temperature_2m_max")},
  {cell_sql("temperature_2m_min")},
  {cell_sql("precipitation_sum")},
  {cell_sql("windspeed_10m_max")},
  CAST(json_extract(payload, '$.longitude') AS DOUBLE) AS longitude,
  CAST(json_extract(payload, '$.latitude') AS DOUBLE) AS latitude,
  CAST(json_extract(payload, '$.elevation') AS DOUBLE) AS altitude
FROM pos
"""
