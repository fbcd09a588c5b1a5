"""Streaming jobs that follow the landing zone as lines arrive.

The landing zone (Parquet, partitioned by feed and run date) is read as a file
stream.  Progress lives in a checkpoint folder, so a restart resumes after
the last committed micro-batch: no line is lost and none is counted twice.

What a job has learnt so far lies in partitioned tables with one row per city
and day, run or hour.  A micro-batch reads and rewrites only the partitions its
lines touch, and doing so again after a stop gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.functions.dates import iso_day
from brume.functions.instants import utc_day, utc_hour
from brume.operators.merge import merge_runs
from brume.operators.snapshots import SNAPSHOT_KEY, by_city, cell_sql, current_snapshots, documents
from brume.operators.unnest import day_cells, geography, typed_days, unnest
from brume.schemas import ALL_MEASURES, FORECAST, GEO_COLUMNS, LAKE, LAKE_COLUMNS, MEASURES, RAW
from brume.sources import hadoop
from brume.sources.lake import conform, read_lake, replace_keys
from brume.sources.registry import fetchable
from brume.workspace import new_folder


def read_landing_stream(spark: SparkSession, landing_root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing zone as a stream of raw lines, partition columns included."""
    reader = spark.readStream.schema(RAW).option("basePath", landing_root)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_root).select(*[f.name for f in RAW.fields])


def _follow(rows: DataFrame, checkpoint: str, name: str, each: Callable[[DataFrame], None], mode: str = "append") -> None:
    """Hand every micro-batch to ``each`` until the landing zone is consumed."""
    writer = rows.writeStream.outputMode(mode).foreachBatch(lambda batch, _epoch: each(batch))
    writer.option("checkpointLocation", checkpoint).queryName(name).trigger(availableNow=True).start().awaitTermination()


def _staged(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` written once and read back, with its folder, for steps that read it more than once."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def _stored(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    if hadoop.exists(spark, root):
        return spark.read.schema(schema).parquet(root).select(*schema.names)
    return spark.createDataFrame([], schema).limit(0)  # with the limit Spark knows that it is empty and leaves out joins with it


def _upsert(rows: DataFrame, root: str, partition: str, keys: Sequence[str]) -> None:
    """Replace the rows of the same ``keys`` in the table at ``root``; they lie in the same ``partition``."""
    rows, folder = _staged(rows, "upsert")
    touched = [r[0] for r in rows.select(partition).distinct().collect()]  # days or runs of one micro-batch
    _replace(rows, root, partition, keys, touched)
    hadoop.delete(rows.sparkSession, folder)


def _replace(rows: DataFrame, root: str, partition: str, keys: Sequence[str], touched: list) -> None:
    """``_upsert`` for ``rows`` that are staged already and lie in the partitions ``touched``."""
    old = _stored(rows.sparkSession, root, rows.schema).where(F.col(partition).isin(touched))
    new = old.join(rows, list(keys), "left_anti").unionByName(rows)
    new.hint("rebalance", partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(root)


# --- monitors: the state store and the table hold one row per group and city


def _by_city(lines: DataFrame, group: Sequence[str], day: str, output_root: str, checkpoint: str, name: str, *sums) -> DataFrame:
    """Keep ``sums`` per ``group`` and city in a table partitioned by ``day``, one of the group's columns."""
    keys = [*group, "city"]
    counts = lines.groupBy(*keys).agg(*sums)
    _follow(counts, checkpoint, name, lambda batch: _upsert(batch, output_root, day, keys), "update")
    return _stored(lines.sparkSession, output_root, counts.schema)


def landing_counts_hourly(
    spark: SparkSession, landing_root: str, output_root: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Lines and distinct cities per feed and UTC hour of landing, kept current."""
    lines = read_landing_stream(spark, landing_root, files_per_trigger)
    lines = lines.select("source", "city", utc_hour("fetched_at").alias("hour"), utc_day("fetched_at").alias("day"))
    counts = _by_city(lines, ["source", "hour", "day"], "day", output_root, checkpoint, "landing_counts_hourly", F.count(F.lit(1)).alias("n"))
    return counts.groupBy("source", "hour").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("cities"))


def late_arrivals(
    spark: SparkSession, landing_root: str, output_root: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Per feed and run date, lines landed after the run date's UTC day ended."""
    lines = read_landing_stream(spark, landing_root, files_per_trigger)
    late = lines.withColumn("_delay", F.datediff(utc_day("fetched_at"), F.col("run_date"))).where(F.col("_delay") > 0)
    sums = F.count(F.lit(1)).alias("n"), F.max("_delay").alias("delay")
    counts = _by_city(late, ["source", "run_date"], "run_date", output_root, checkpoint, "late_arrivals", *sums)
    return counts.groupBy("source", "run_date").agg(
        F.sum("n").alias("late_lines"),
        F.count(F.lit(1)).alias("cities"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


def run_completeness(
    spark: SparkSession,
    locations: DataFrame,
    landing_root: str,
    output_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per feed and run date: registry cities expected, landed and missing."""
    registry = fetchable(locations).select("city")
    expected = F.lit(registry.count())
    lines = read_landing_stream(spark, landing_root, files_per_trigger)
    landed = _by_city(lines, ["source", "run_date"], "run_date", output_root, checkpoint, "run_completeness", F.count(F.lit(1)).alias("n"))
    known = landed.join(registry.distinct().withColumn("_known", F.lit(True)), "city", "left")
    counts = known.groupBy("source", "run_date").agg(F.count("_known").alias("landed"))
    return counts.select("source", "run_date", expected.alias("expected"), "landed", (expected - F.col("landed")).alias("missing"))


def latest_forecast(
    spark: SparkSession, landing_root: str, output_root: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Per (city, date), the newest forecast: that of the greatest run date which lists the date.

    Of a run's lines for a city only the latest fetched counts, even where it lists
    fewer days or none.  So the stored table has one row per run and city with all
    days of that line, and a newer line replaces it whole.
    """
    lines = read_landing_stream(spark, landing_root, files_per_trigger).where(F.col("source") == FORECAST)
    day = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("date", T.DateType()), *(T.StructField(m, T.DoubleType()) for m in MEASURES)])
    schema = T.StructType([RAW["run_date"], RAW["city"], RAW["fetched_at"], T.StructField("days", T.ArrayType(day))])

    def store(batch: DataFrame) -> None:
        newest = current_snapshots(batch)
        old = _stored(spark, output_root, schema).select("run_date", "city", F.col("fetched_at").alias("_stored"))
        old = old.where(F.col("run_date").isin([r[0] for r in batch.select("run_date").distinct().collect()]))
        newest = newest.join(old, ["run_date", "city"], "left").where("_stored IS NULL OR fetched_at >= _stored")
        days = unnest(documents(newest), keep=("run_date", "city")).groupBy("run_date", "city").agg(F.collect_list(F.struct(*day.names)).alias("days"))
        rows = newest.select("run_date", "city", "fetched_at").join(days, ["run_date", "city"], "left")
        _upsert(rows, output_root, "run_date", ["run_date", "city"])

    _follow(lines, checkpoint, "latest_forecast", store)
    each = _stored(spark, output_root, schema).select("city", "run_date", F.inline("days")).where("date IS NOT NULL")
    best = each.groupBy("city", "date").agg(F.max_by(F.struct("run_date", *MEASURES), F.struct("run_date", -F.col("position"))).alias("best"))
    return best.select("city", "date", "best.*")


# --- the lake

_GEO = [LAKE[c] for c in GEO_COLUMNS]
_CELLS = T.StructType([T.StructField("position", T.IntegerType()), T.StructField("t", T.StringType()), *(T.StructField(m, T.DoubleType()) for m in ALL_MEASURES)])
_LINES = T.StructType(
    [*(RAW[c] for c in SNAPSHOT_KEY), RAW["fetched_at"], *_GEO, T.StructField("first", T.DateType()), T.StructField("last", T.DateType()), T.StructField("days", T.ArrayType(_CELLS))]
)


def raw_to_lake(
    spark: SparkSession,
    landing_root: str,
    lake_root: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    base: DataFrame | None = None,
) -> DataFrame:
    """Keep the lake current as lines land, late ones included.

    ``base`` is the lake as it stood before the stream started (lake
    columns); keys that no landed run lists any more fall back to it.

    Beside its progress, ``checkpoint`` keeps a table of the lines that count now: one row
    for each feed, run and city with the days that it lists.  A newer line affects the dates
    that it or its predecessor lists.  Only lines that list days in that span are read
    again, and their rows compete as in a replay: the latest run wins, archive before
    forecast, then position.  The lake then equals replaying every run in ascending order
    onto ``base``, however the lines are split into micro-batches or the stream is restarted.
    """
    lines = read_landing_stream(spark, landing_root, files_per_trigger)
    known_root, former = f"{checkpoint.rstrip('/')}/counting-lines", f"{checkpoint.rstrip('/')}/known-lines"
    if hadoop.exists(spark, former):
        raise ValueError(f"{checkpoint} is of an earlier version, which kept its lines in another form; start with a new checkpoint folder")

    def load(batch: DataFrame) -> None:
        known = _stored(spark, known_root, _LINES)
        runs = dict(batch.groupBy("run_date").count().collect())  # lines of each run in this micro-batch
        before = known.where(F.col("run_date").isin(list(runs))).select(*SNAPSHOT_KEY, F.col("fetched_at").alias("_known"), F.col("days.t").alias("_listed"))
        newer = current_snapshots(batch).join(before, list(SNAPSHOT_KEY), "left").where("_known IS NULL OR fetched_at >= _known")
        parsed = documents(newer).select(*SNAPSHOT_KEY, "fetched_at", "_listed", *geography(), day_cells().alias("days"))
        dates = F.transform("days.t", iso_day)
        now, now_folder = _staged(parsed.withColumns({"first": F.array_min(dates), "last": F.array_max(dates)}), "stream-lines")

        none = F.array().cast("array<string>")
        either = F.array_distinct(F.transform(F.array_union(F.coalesce("days.t", none), F.coalesce("_listed", none)), iso_day))
        keys, keys_folder = _staged(now.select("city", F.explode(either).alias("date")).where("date IS NOT NULL").distinct(), "stream-keys")
        first, last, n_keys = keys.agg(F.min("date"), F.max("date"), F.count(F.lit(1))).first()
        folders = [now_folder, keys_folder]
        if first is not None:
            others = known.where((F.col("last") >= F.lit(first)) & (F.col("first") <= F.lit(last))).join(now, list(SNAPSHOT_KEY), "left_anti")
            compete = others.unionByName(now.select(*_LINES.names))
            spread = by_city(compete, known.count() + sum(runs.values())).select(*SNAPSHOT_KEY, *GEO_COLUMNS, F.inline("days"))
            # Of days outside the batch's keys only some of the lines are here; the join drops them.
            best = merge_runs(typed_days(spread, SNAPSHOT_KEY).where("date IS NOT NULL")).select(*LAKE_COLUMNS).join(keys, ["date", "city"], "left_semi")
            best, best_folder = _staged(best, "stream-best")
            folders.append(best_folder)
            if base is not None and best.count() < n_keys:  # some days are in no landed run any more
                lost = keys.join(best, ["date", "city"], "left_anti")
                rest, rest_folder = _staged(conform(base, LAKE).join(lost, ["date", "city"], "left_semi"), "stream-rest")
                folders.append(rest_folder)
                best = best.unionByName(rest)
            replace_keys(spark, lake_root, best, keys=keys)
        # Last, so that after a stop before this point the old lines' dates are still known.
        _replace(now.select(*_LINES.names), known_root, "run_date", SNAPSHOT_KEY, list(runs))
        for folder in folders:
            hadoop.delete(spark, folder)

    _follow(lines, checkpoint, "raw_to_lake", load)
    return read_lake(spark, lake_root)


# Reference SQL (DuckDB) for what each stream holds once the landing zone is consumed.

STREAM_LANDING_COUNTS_HOURLY_SQL = """
SELECT source, CAST(time_bucket(INTERVAL 1 HOUR, timezone('UTC', fetched_at)) AS TIMESTAMP) AS hour,
       count(*) AS lines, count(DISTINCT city) AS cities
FROM raw_payloads GROUP BY ALL
"""

STREAM_LATE_ARRIVALS_SQL = """
SELECT source, run_date, count(*) AS late_lines, count(DISTINCT city) AS cities,
       CAST(max(CAST(timezone('UTC', fetched_at) AS DATE) - run_date) AS INTEGER) AS max_delay_days
FROM raw_payloads WHERE CAST(timezone('UTC', fetched_at) AS DATE) > run_date
GROUP BY source, run_date
"""

STREAM_RUN_COMPLETENESS_SQL = """
WITH reg AS (SELECT DISTINCT replace(lower(city), ' ', '_') AS city FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL),
k AS (SELECT DISTINCT source, run_date FROM raw_payloads),
l AS (SELECT source, run_date, count(DISTINCT city) AS landed FROM raw_payloads WHERE city IN (SELECT city FROM reg) GROUP BY ALL)
SELECT k.source, k.run_date, (SELECT count(*) FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL) AS expected,
       coalesce(l.landed, 0) AS landed,
       (SELECT count(*) FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL) - coalesce(l.landed, 0) AS missing
FROM k LEFT JOIN l USING (source, run_date)
"""

STREAM_LATEST_FORECAST_SQL = f"""
WITH lines AS (
  SELECT run_date, city, max(fetched_at) AS fetched_at, arg_max(payload, fetched_at) AS payload
  FROM raw_payloads WHERE source = 'forecast' GROUP BY run_date, city
),
pos AS (
  SELECT run_date, city, fetched_at, payload,
         unnest(range(CAST(coalesce(json_array_length(payload, '$.daily.time'), 0) AS BIGINT))) AS position
  FROM lines
),
d AS (
  SELECT run_date, city, fetched_at, position,
    CAST(substr(json_extract_string(payload, '$.daily.time[' || position || ']'), 1, 10) AS DATE) AS date,
    {cell_sql("temperature_2m_max")}, {cell_sql("temperature_2m_min")}, {cell_sql("precipitation_sum")}
  FROM pos
)
SELECT city, date, run_date, temperature_2m_max, temperature_2m_min, precipitation_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY run_date DESC, position) AS rn FROM d
) WHERE rn = 1
"""
