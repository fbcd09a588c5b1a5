"""The landing zone: every fetched response as one raw line.

Lines are kept in a Parquet table partitioned by feed (``source``) and
``run_date``, clustered by city.  Landing appends: a re-fetch adds a newer line
that later wins on ``fetched_at``, so a failed or repeated fetch never
destroys what is already there.  Nothing here deletes raw lines: old runs are
listed for removal, or left out of a copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.schemas import RAW
from brume.sources import hadoop

RAW_COLUMNS = tuple(f.name for f in RAW.fields)


def land(lines: DataFrame, root: str) -> None:
    """Append raw lines (``source, run_date, city, fetched_at, payload``) to the landing zone.

    Lines are grouped by partition with the REBALANCE hint, so AQE splits a
    large run (or one swollen by a location probed all day) over several
    tasks and files instead of landing it in one, with no sampling pass.
    """
    (
        lines.select(*RAW_COLUMNS)
        .hint("rebalance", "source", "run_date")
        .sortWithinPartitions("source", "run_date", "city", "fetched_at")
        .write.mode("append")
        .option("compression", "snappy")
        .partitionBy("source", "run_date")
        .parquet(root)
    )


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines; partition filters on ``source`` and ``run_date`` prune folders."""
    if not hadoop.exists(spark, root):
        return spark.createDataFrame([], RAW)
    return spark.read.schema(RAW).parquet(root).select(*RAW_COLUMNS)


def expired(spark: SparkSession, root: str, cutoff: dt.date) -> list[str]:
    """Run-date folders strictly before ``cutoff``, for the landing zone's owner to remove."""
    return [
        f"{root}/{source}/{run}"
        for source in hadoop.list_dirs(spark, root)
        if source.startswith("source=")
        for run in hadoop.list_dirs(spark, f"{root}/{source}")
        if run.startswith("run_date=") and dt.date.fromisoformat(run.split("=", 1)[1]) < cutoff
    ]


def retain(spark: SparkSession, root: str, kept_root: str, cutoff: dt.date) -> None:
    """Copy the lines of run dates from ``cutoff`` on to a new landing zone; the old one stays as it is."""
    land(read_landing(spark, root).where(F.col("run_date") >= F.lit(cutoff)), kept_root)


# Reference SQL (DuckDB): the landing zone after expiring runs before 2024-02-20.
RAW_RETENTION_SQL = """
SELECT source, run_date, city, fetched_at, payload FROM raw_payloads WHERE run_date >= DATE '2024-02-20'
"""
