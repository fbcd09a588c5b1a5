"""Data-quality checks on the landed documents.

* Observation lag: observations arrive late, so the newest days of an archive
  document are often empty.  Per current archive snapshot, how many days
  before the run date its newest complete observation lies.
* Measure inversions: daily rows whose minimum exceeds their maximum, which
  a forecast occasionally produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.operators.snapshots import UNNESTED_DAYS_SQL
from brume.schemas import MEASURES


def observation_lag(days: DataFrame) -> DataFrame:
    """Per current archive snapshot: last listed day, last complete day and the lag in days.

    A day is complete when all three measures are non-null.  ``lag_days`` is
    the run date minus the last complete day (NULL when no day is complete).
    """
    complete = F.lit(True)
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    per_doc = days.where(F.col("source") == "archive").groupBy("run_date", "city").agg(
        F.max("date").alias("last_listed"),
        F.max(F.when(complete, F.col("date"))).alias("last_complete"),
        F.count_if(~complete).alias("incomplete_days"),
    )
    return per_doc.select(
        "run_date",
        "city",
        "last_listed",
        "last_complete",
        F.datediff("run_date", "last_complete").cast("int").alias("lag_days"),
        "incomplete_days",
    )


def measure_inversions(days: DataFrame) -> DataFrame:
    """Daily rows of current snapshots whose minimum is above their maximum."""
    return days.where(F.col("temperature_2m_min") > F.col("temperature_2m_max")).select(
        "source",
        "run_date",
        "city",
        "position",
        "date",
        "temperature_2m_max",
        "temperature_2m_min",
        (F.col("temperature_2m_min") - F.col("temperature_2m_max")).alias("excess"),
    )


# Reference SQL (DuckDB) for the quality checks.
OBSERVATION_LAG_SQL = f"""
WITH days AS ({UNNESTED_DAYS_SQL}),
a AS (
  SELECT *, temperature_2m_max IS NOT NULL AND temperature_2m_min IS NOT NULL
            AND precipitation_sum IS NOT NULL AS complete
  FROM days WHERE source = 'archive'
)
SELECT run_date, city, max(date) AS last_listed, max(date) FILTER (WHERE complete) AS last_complete,
       CAST(run_date - max(date) FILTER (WHERE complete) AS INTEGER) AS lag_days,
       count(*) FILTER (WHERE NOT complete) AS incomplete_days
FROM a GROUP BY run_date, city
"""

MEASURE_INVERSIONS_SQL = f"""
SELECT source, run_date, city, position, date, temperature_2m_max, temperature_2m_min,
       temperature_2m_min - temperature_2m_max AS excess
FROM ({UNNESTED_DAYS_SQL}) WHERE temperature_2m_min > temperature_2m_max
"""
