"""Load landed snapshots into the lake.

A load reads only its run's partition of the landing zone, keeps the current
snapshot per feed and city, unnests and merges the feeds (archive first),
checks the batch, quarantines documents without daily data, and replaces the
batch's keys in the lake.  Replaying many runs is one set-based job: per
(date, city) the latest run's row wins, which is what loading the runs one by
one in ascending order leaves.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.operators.merge import (
    MERGE_RUN_BATCH_SQL,
    MERGED_RUNS_SQL,
    EmptyBatchError,
    MissingMeasureError,
    check_batch,
    merge_batch,
    merge_runs,
)
from brume.operators.snapshots import current_snapshots, documents, documents_by_city, measure_presence, rejected
from brume.operators.unnest import unnest
from brume.schemas import LAKE, LAKE_COLUMNS, LOAD_RUNS, MEASURES
from brume.sources import hadoop, landing
from brume.sources.folders import replace_folders
from brume.sources.lake import conform, kept_rows, read_lake, replace_keys, write_table
from brume.sources.staging import read_staged, staged_columns, staged_headers
from brume.workspace import new_folder


@dataclass
class LoadResult:
    """What a load did."""

    run_dates: list[dt.date]
    rows_written: int = 0
    rejected_documents: int = 0
    expired: list[str] = field(default_factory=list)
    replaced: str | None = None


def run_documents(raw: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Parsed current snapshots, of one run date when given (pruned at the scan)."""
    lines = raw if run_date is None else raw.where(F.col("run_date") == F.lit(run_date))
    return documents(current_snapshots(lines))


def run_batch(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """The merged batch of one run in lake columns (lazy, unchecked)."""
    return merge_batch(unnest(run_documents(raw, run_date)))


def staged_batch(spark: SparkSession, raw: DataFrame, run_date: dt.date) -> DataFrame:
    """The merged batch of one run written once to the shared folder and read back
    (no checks), for callers that read it more than once."""
    stage = new_folder(spark, "batch")
    run_batch(raw, run_date).write.mode("overwrite").parquet(stage)
    return spark.read.schema(LAKE).parquet(stage).select(*LAKE_COLUMNS)


def _checked_stage(spark: SparkSession, docs: DataFrame, run_date: dt.date, stage: str) -> DataFrame:
    presence = measure_presence(docs).first()
    check_batch(presence, 1 if presence and presence["documents"] else 0)
    merge_batch(unnest(docs)).write.mode("overwrite").parquet(stage)
    batch = spark.read.schema(LAKE).parquet(stage).select(*LAKE_COLUMNS)
    if batch.isEmpty():
        raise EmptyBatchError(f"run {run_date} gives no rows; the lake was not touched")
    return batch


def checked_batch(spark: SparkSession, raw: DataFrame, run_date: dt.date) -> DataFrame:
    """The merged batch of one run, staged to the shared folder after its checks pass.

    Fails with ``EmptyBatchError`` or ``MissingMeasureError`` before anything
    is written.
    """
    docs = run_documents(raw, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _checked_stage(spark, docs, run_date, new_folder(spark, "batch"))
    finally:
        docs.unpersist()


def quarantine(docs: DataFrame, root: str, run_date: dt.date | None = None) -> int:
    """Write documents without daily data, with their reason, partitioned by run date;
    return how many there were.

    With ``run_date``, ``docs`` are that run's, and its earlier rejects are replaced
    even if none is left.
    """
    bad = rejected(docs)
    if run_date is None:
        rows = bad.hint("rebalance", "run_date").write.option("partitionOverwriteMode", "dynamic")
        rows.mode("overwrite").partitionBy("run_date").parquet(root)
    else:
        bad.drop("run_date").write.mode("overwrite").parquet(f"{root.rstrip('/')}/run_date={run_date.isoformat()}")
    return bad.count()


def daily_load(
    spark: SparkSession,
    raw: DataFrame,
    lake_root: str,
    run_date: dt.date,
    *,
    scope: str = "keys",
    quarantine_root: str | None = None,
    landing_root: str | None = None,
    keep_days: int = 0,
) -> LoadResult:
    """Load run ``run_date`` into the lake at ``lake_root``.

    The run's documents are parsed once and kept (memory and disk) for the
    checks, the quarantine and the batch.  ``scope="keys"`` replaces only
    the batch's (date, city) keys; ``"grid"`` clears the whole dates × cities
    grid of the batch first.  Rejected documents go to ``quarantine_root``
    when given.  With ``landing_root``, the result names the landing folders older than
    ``run_date - keep_days``, which may go now that the lake is written.
    """
    stage = new_folder(spark, "batch")
    docs = run_documents(raw, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = _checked_stage(spark, docs, run_date, stage)
        result = LoadResult([run_date])
        if quarantine_root:
            result.rejected_documents = quarantine(docs, quarantine_root, run_date)
    finally:
        docs.unpersist()
    result.rows_written = replace_keys(spark, lake_root, batch, scope=scope)
    hadoop.delete(spark, stage)
    if landing_root:
        result.expired = landing.expired(spark, landing_root, run_date - dt.timedelta(days=keep_days))
    return result


def _replace_grid_folders(spark: SparkSession, batch: DataFrame, lake_root: str) -> None:
    """Write the batch's dates anew, without the folders of its dates × cities grid that it has no row for."""
    stage = new_folder(spark, "grid")
    dates = [r["date"] for r in batch.select("date").distinct().collect()]  # the days of one run
    old = read_lake(spark, lake_root).where(F.col("date").isin(dates))
    kept_rows(old, batch, scope="grid").unionByName(batch).write.partitionBy("date").parquet(stage)
    rows = spark.read.schema(LAKE).parquet(stage)
    for date in dates:
        own = rows.where(F.col("date") == F.lit(date)).drop("date").hint("rebalance", "city")
        own.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("city").parquet(f"{lake_root.rstrip('/')}/date={date}")
    hadoop.delete(spark, stage)


def load_city_folders(spark: SparkSession, raw: DataFrame, lake_root: str, run_date: dt.date, *, scope: str = "keys") -> LoadResult:
    """Load one run into a lake that keeps one folder per date and city.

    A folder holds all rows of its key, so the batch's folders take the place of the old
    ones and no other file is read or changed.  The result names where the old ones lie now
    (``replaced``), for their owner to remove.  With ``scope="grid"`` the other folders of the
    batch's dates × cities grid go, too; then the batch's dates are written anew, and
    loading again repairs a load that stopped half-way.  Checks and merge are those of
    :func:`daily_load`.
    """
    stage = new_folder(spark, "batch")
    docs = run_documents(raw, run_date).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        batch = _checked_stage(spark, docs, run_date, stage)
    finally:
        docs.unpersist()
    result = LoadResult([run_date], rows_written=batch.count())
    if scope == "grid":
        _replace_grid_folders(spark, batch, lake_root)
    else:
        result.replaced = replace_folders(spark, batch, lake_root)
    hadoop.delete(spark, stage)
    return result


def replay_runs(
    spark: SparkSession,
    raw: DataFrame,
    lake_root: str,
    *,
    after: dt.date | None = None,
    until: dt.date | None = None,
) -> LoadResult:
    """Apply every landed run with ``after < run_date <= until`` onto the lake.

    The result equals loading the runs one by one in ascending run-date
    order: per (date, city) the row of the latest run wins, whatever its
    source or NULLs.  Splitting the range across submissions, in ascending
    order, gives the same lake.  Runs without any daily data are passed over; a
    run that lacks a measure in every document fails before the lake is touched.
    """
    lines = raw
    if after is not None:
        lines = lines.where(F.col("run_date") > F.lit(after))
    if until is not None:
        lines = lines.where(F.col("run_date") <= F.lit(until))
    stage = new_folder(spark, "replay")
    docs = documents_by_city(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = measure_presence(docs, "run_date").orderBy("run_date").collect()  # one row per run
        for run in runs:
            check_batch(run, run["documents"])
        merge_runs(unnest(docs)).write.parquet(stage)
    finally:
        docs.unpersist()
    staged = spark.read.parquet(stage)
    run_dates = [r["run_date"] for r in runs]
    result = LoadResult(run_dates)
    if run_dates:
        result.rows_written = replace_keys(spark, lake_root, staged.select(*LAKE_COLUMNS))
    hadoop.delete(spark, stage)
    return result


def last_succeeded_load(runs: DataFrame) -> dt.date | None:
    """The latest run date with a succeeded ``load`` entry; stopped runs do not count."""
    row = (
        runs.where(
            (F.col("job") == "load")
            & (F.col("status") == "succeeded")
            & F.col("finished_at").isNotNull()
        )
        .agg(F.max("run_date").alias("d"))
        .first()
    )
    return row["d"] if row else None


def log_runs(spark: SparkSession, log_root: str, run_dates: list[dt.date], started: dt.datetime) -> None:
    """Append one succeeded ``load`` entry per run date to the run log."""
    if not run_dates:
        return
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    existing = spark.read.schema(LOAD_RUNS).parquet(log_root) if hadoop.exists(spark, log_root) else None
    base = 0
    if existing is not None:
        m = existing.agg(F.max("run_id")).first()[0]
        base = (m or 0) + 1
    rows = [
        (base + i, d, "load", started, finished, "succeeded") for i, d in enumerate(sorted(run_dates))
    ]
    spark.createDataFrame(rows, LOAD_RUNS).coalesce(1).write.mode("append").parquet(log_root)


def resume_after_stop(
    spark: SparkSession, raw: DataFrame, lake_root: str, log_root: str
) -> LoadResult:
    """Load, in order, every landed run later than the last succeeded load, then log them.

    Rows of a stopped attempt (NULL status or finish) count as not loaded.
    Running it again once it has finished finds nothing later and changes
    nothing.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    runs = spark.read.schema(LOAD_RUNS).parquet(log_root)
    last = last_succeeded_load(runs)
    result = replay_runs(spark, raw, lake_root, after=last)
    log_runs(spark, log_root, result.run_dates, started)
    return result


def initial_lake(spark: SparkSession, lake: DataFrame, root: str) -> None:
    """Write ``lake`` (any subset of lake columns) as a new date-partitioned lake."""
    write_table(conform(lake, LAKE), root, dynamic=False)


_LAKE_OUT = """date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum,
       windspeed_10m_max, longitude, latitude, altitude"""
_LEGACY_OUT = """date, city, source, temperature_2m_max, temperature_2m_min, precipitation_sum,
       CAST(NULL AS DOUBLE) AS windspeed_10m_max, longitude, latitude, altitude"""

# Reference SQL (DuckDB): the lake after loading run 2024-02-10, key scope.
DAILY_LOAD_SQL = f"""
WITH batch AS ({MERGE_RUN_BATCH_SQL})
SELECT {_LEGACY_OUT} FROM weather_lake l
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.date = l.date AND b.city = l.city)
UNION ALL
SELECT {_LAKE_OUT} FROM batch
"""

# Reference SQL (DuckDB): the lake after loading run 2024-02-10, grid scope.
LAKE_REPLACE_GRID_SQL = f"""
WITH batch AS ({MERGE_RUN_BATCH_SQL})
SELECT {_LEGACY_OUT} FROM weather_lake l
WHERE l.date NOT IN (SELECT date FROM batch) OR l.city NOT IN (SELECT city FROM batch)
UNION ALL
SELECT {_LAKE_OUT} FROM batch
"""

# Reference SQL (DuckDB): the lake after replaying every landed run in order.
BACKFILL_RUN_DATES_SQL = f"""
WITH merged AS ({MERGED_RUNS_SQL})
SELECT {_LEGACY_OUT} FROM weather_lake l
WHERE NOT EXISTS (SELECT 1 FROM merged b WHERE b.date = l.date AND b.city = l.city)
UNION ALL
SELECT {_LAKE_OUT} FROM merged
"""

# Reference SQL (DuckDB): the lake after loading every run later than the last succeeded load.
RESUME_AFTER_STOP_SQL = f"""
WITH last AS (
  SELECT max(run_date) AS l FROM load_runs
  WHERE job = 'load' AND status = 'succeeded' AND finished_at IS NOT NULL
),
merged AS (
  SELECT * FROM ({MERGED_RUNS_SQL.replace("FROM days WHERE date IS NOT NULL",
    "FROM days WHERE date IS NOT NULL AND (run_date > (SELECT l FROM last) OR (SELECT l FROM last) IS NULL)")})
)
SELECT {_LEGACY_OUT} FROM weather_lake l
WHERE NOT EXISTS (SELECT 1 FROM merged b WHERE b.date = l.date AND b.city = l.city)
UNION ALL
SELECT {_LAKE_OUT} FROM merged
"""


def load_staged_run(
    spark: SparkSession,
    staging_root: str,
    lake_root: str,
    run_date: dt.date,
    *,
    scope: str = "keys",
) -> LoadResult:
    """Load one run from its staged CSV files (both feeds) into the lake.

    Rows are merged archive first, then by position.  Fails before writing
    when both feeds are empty, or when no staged file has a column for a required
    measure; a column without values is no error.
    """
    archive, forecast = ((spark, staging_root, feed, run_date, staged_headers(spark, staging_root, feed, run_date)) for feed in ("archive", "forecast"))
    rows = read_staged(*archive).unionByName(read_staged(*forecast))
    stage = new_folder(spark, "staged-batch")
    rows.write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    if staged.isEmpty():
        raise EmptyBatchError(f"no staged rows for run {run_date}; the lake was not touched")
    columns = staged_columns(*archive) | staged_columns(*forecast)
    missing = [m for m in MEASURES if m not in columns]
    if missing:
        raise MissingMeasureError("measure(s) absent from every staged file: " + ", ".join(missing))
    batch_stage = new_folder(spark, "staged-batch")
    merge_batch(staged).write.mode("overwrite").parquet(batch_stage)
    batch = spark.read.schema(LAKE).parquet(batch_stage).select(*LAKE_COLUMNS)
    result = LoadResult([run_date])
    result.rows_written = replace_keys(spark, lake_root, batch, scope=scope)
    hadoop.delete(spark, stage)
    hadoop.delete(spark, batch_stage)
    return result
