"""Merge the feeds of a run into one row per (date, city), observations first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.operators.snapshots import UNNESTED_DAYS_SQL
from brume.schemas import FEEDS, LAKE_COLUMNS, MEASURES


class EmptyBatchError(RuntimeError):
    """A load found no rows in either feed; the lake is left untouched."""


class MissingMeasureError(ValueError):
    """A required measure is absent from every document of a batch."""


def feed_priority(source: Column | str = "source") -> Column:
    """Rank of a feed when both give a row: archive (observations) before forecast."""
    c = F.col(source) if isinstance(source, str) else source
    expr = None
    for feed in FEEDS:
        expr = (F.when(c == feed.name, F.lit(feed.priority)) if expr is None
                else expr.when(c == feed.name, F.lit(feed.priority)))
    return expr.otherwise(F.lit(len(FEEDS)))


def pick_first(rows: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep, per ``keys``, the first row by ``order``; the whole row wins.

    Planned as a window with a group limit.  Rows that lie together by some of ``keys``
    (as those of ``documents_by_city`` do) are not shuffled; others are reduced to the
    best row per key in each map task first.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def checked_date() -> Column:
    """The date of a daily row, failing on one without."""
    missing = F.raise_error(F.concat(F.lit("a daily row has no date: "), F.coalesce("city", F.lit("?")))).cast("date")
    return F.coalesce("date", missing)


def _dated(days: DataFrame) -> DataFrame:
    return days.withColumn("date", checked_date())


def latest_run_first() -> list[Column]:
    """Order in which the rows of many runs compete for a (date, city)."""
    return [F.col("run_date").desc(), feed_priority("source"), F.col("position")]


def merge_batch(days: DataFrame) -> DataFrame:
    """One run's merged batch in lake columns.

    Per (date, city) the archive row wins over the forecast row, then the
    lower position; the winning row is kept whole, even with NULL measures,
    and values are never combined across rows.  A row without a date is an
    error.
    """
    rows = _dated(days)
    best = pick_first(rows, ["date", "city"], [feed_priority("source"), F.col("position")])
    return best.select(*LAKE_COLUMNS)


def merge_runs(days: DataFrame, columns: Sequence[str] = LAKE_COLUMNS) -> DataFrame:
    """Merge the batches of many runs: per (date, city) the latest run's batch row.

    This is what applying the runs one by one in ascending run-date order
    leaves, computed in one pass.
    """
    rows = _dated(days)
    best = pick_first(rows, ["date", "city"], latest_run_first())
    return best.select(*[F.col(f"`{c}`") for c in columns], "run_date")


def check_batch(presence_row, n_rows: int) -> None:
    """Fail on an empty batch or a required measure absent from every document."""
    if n_rows == 0 or presence_row is None or presence_row["documents"] == 0:
        raise EmptyBatchError("the batch has no rows in either feed; the lake was not touched")
    missing = [m for m in MEASURES if presence_row[m] == 0]
    if missing:
        raise MissingMeasureError(
            "measure(s) absent from every document of the batch: " + ", ".join(missing)
        )




# Reference SQL (DuckDB): the merged batch of run 2024-02-10, archive first.
MERGE_RUN_BATCH_SQL = f"""
WITH days AS ({UNNESTED_DAYS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, city
           ORDER BY CASE source WHEN 'archive' THEN 0 ELSE 1 END, position) AS rn
  FROM days WHERE run_date = DATE '2024-02-10' AND date IS NOT NULL
)
SELECT date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum,
       windspeed_10m_max, longitude, latitude, altitude
FROM ranked WHERE rn = 1
"""

# Reference SQL (DuckDB): every run merged, the latest run winning per key.
MERGED_RUNS_SQL = f"""
WITH days AS ({UNNESTED_DAYS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, city
           ORDER BY run_date DESC, CASE source WHEN 'archive' THEN 0 ELSE 1 END, position) AS rn
  FROM days WHERE date IS NOT NULL
)
SELECT date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum,
       windspeed_10m_max, longitude, latitude, altitude, run_date
FROM ranked WHERE rn = 1
"""
