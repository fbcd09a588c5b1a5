"""Load runs behind rules that each daily row has to keep.

Rows are checked before the feeds of a day compete, so an unsound observation leaves
the day to a sound forecast, or to what the lake holds already.  Unsound rows go to a
quarantine with their run date and the rules they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brume.operators.merge import checked_date, latest_run_first
from brume.operators.snapshots import UNNESTED_DAYS_SQL, documents_by_city
from brume.operators.unnest import unnest
from brume.schemas import LAKE_COLUMNS, MEASURES
from brume.sources import hadoop
from brume.sources.lake import replace_keys
from brume.workspace import new_folder


def broken_rules() -> dict[str, Column]:
    """The rules for a daily row: a name, and what breaks it."""
    return {
        "inverted": F.col("temperature_2m_min") > F.col("temperature_2m_max"),
        "negative": F.col("precipitation_sum") < 0,
        "no_values": F.coalesce(*MEASURES).isNull(),
    }


def checked_days(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """The daily rows of all runs that a guarded load writes, with ``reasons`` and ``sound``: every
    row that breaks one of ``rules``, and of the others the one that wins its (date, city)."""
    reasons = F.array_compact(F.array(*[F.when(breaks, F.lit(name)) for name, breaks in sorted(rules.items())]))
    days = unnest(documents_by_city(raw)).withColumn("reasons", reasons).withColumn("sound", F.size("reasons") == 0)
    days = days.withColumn("date", F.when(F.col("sound"), checked_date()).otherwise(F.col("date")))
    place = F.row_number().over(Window.partitionBy("date", "city", "sound").orderBy(*latest_run_first()))
    return days.withColumn("place", place).where("NOT sound OR place = 1").drop("place")


def load_sound_rows(spark: SparkSession, raw: DataFrame, lake_root: str, quarantine_root: str, rules: dict[str, Column] | None = None) -> None:
    """Load every run of ``raw`` onto the lake in ascending order, sound rows only.

    Per (date, city) the latest run with a sound row wins, archive before forecast, then the
    earlier position.  Rows that break ``rules`` (default: ``broken_rules``) are written to
    ``quarantine_root``, partitioned by run date, with ``reasons`` in ascending order; loading
    the runs again replaces theirs.
    """
    stage = new_folder(spark, "checked-days")
    checked_days(raw, rules or broken_rules()).write.parquet(stage)
    days = spark.read.parquet(stage)
    unsound = days.where("NOT sound").drop("sound").hint("rebalance", "run_date")
    unsound.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(quarantine_root)
    replace_keys(spark, lake_root, days.where("sound").select(*LAKE_COLUMNS))
    hadoop.delete(spark, stage)


# Reference SQL (DuckDB): the lake and the quarantine after loading every run's sound rows.
GUARDED_LOAD_SQL = f"""
WITH days AS (
  SELECT *, list_filter([CASE WHEN temperature_2m_min > temperature_2m_max THEN 'inverted' END,
      CASE WHEN precipitation_sum < 0 THEN 'negative' END,
      CASE WHEN coalesce(temperature_2m_max, temperature_2m_min, precipitation_sum) IS NULL THEN 'no_values' END],
    lambda x: x IS NOT NULL) AS reasons
  FROM ({UNNESTED_DAYS_SQL})
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY date, city
             ORDER BY run_date DESC, CASE source WHEN 'archive' THEN 0 ELSE 1 END, position) AS rn
    FROM days WHERE len(reasons) = 0
  ) WHERE rn = 1
),
lake AS (
  SELECT date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum FROM weather_lake l
  WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.date = l.date AND b.city = l.city)
  UNION ALL
  SELECT date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum FROM best
)
SELECT 'lake' AS part, CAST(NULL AS DATE) AS run_date, *, []::VARCHAR[] AS reasons FROM lake
UNION ALL
SELECT 'quarantine', run_date, date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum, reasons
FROM days WHERE len(reasons) > 0
"""
