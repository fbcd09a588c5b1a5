"""The weather lake: a Parquet table partitioned by ``date``, rows clustered by city.

One folder per date (not per date and city) keeps the file count proportional
to the days covered rather than to the rows.  Loads replace keys by rewriting
only the date partitions a batch touches, with a dynamic partition overwrite:
the new files are written to a job staging folder and the touched partitions
are swapped in at commit, so readers never see a half-written partition and a
job that fails before its commit leaves the lake as it was.  Loads are
idempotent, so a rerun after a failure during the commit repairs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brume.schemas import LAKE
from brume.sources import hadoop


#: Keys that every task may hold at once while their rows are replaced: some MB.
KEYS_TO_BROADCAST = 100_000


def conform(df: DataFrame, schema: T.StructType = LAKE) -> DataFrame:
    """Select ``schema``'s columns in order, casting, and NULL-filling absent ones."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_table_at(spark: SparkSession, root: str, schema: T.StructType = LAKE) -> DataFrame:
    """Read a date-partitioned table; an absent folder reads as empty."""
    if not hadoop.exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*[f"`{f.name}`" for f in schema.fields])


def read_lake(spark: SparkSession, root: str) -> DataFrame:
    """The lake's rows with the library's lake schema."""
    return read_table_at(spark, root, LAKE)


def _clustered(df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]) -> DataFrame:
    # REBALANCE groups rows by partition value and lets AQE split an oversized
    # date over several tasks and merge small ones, without the extra pass a
    # range partitioner needs to sample its bounds.
    return df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *cluster_by)


def write_table(
    df: DataFrame,
    root: str,
    *,
    mode: str = "overwrite",
    partition_by: Sequence[str] = ("date",),
    cluster_by: Sequence[str] = ("city",),
    dynamic: bool = True,
) -> None:
    """Write ``df`` under ``root`` partitioned by ``partition_by``, sorted by ``cluster_by``.

    With ``dynamic`` an overwrite replaces only the partitions ``df`` holds.
    """
    (
        _clustered(df, partition_by, cluster_by)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .parquet(root)
    )


def create_lake(df: DataFrame, root: str) -> None:
    """Write a whole lake from ``df``; columns absent from ``df`` are NULL."""
    write_table(conform(df, LAKE), root, dynamic=False)


class SwapError(RuntimeError):
    """A table built beside the old one could not take its place; the old one is still there."""


def swap_in(spark: SparkSession, building: str, root: str) -> str | None:
    """Put the finished table at ``building`` in the place of ``root`` by two renames.

    Readers see the whole old table or the whole new one.  The old one is moved aside
    for its owner to remove; returns its new path, or None if there was none.
    """
    previous = f"{root.rstrip('/')}.previous-{uuid.uuid4().hex}" if hadoop.exists(spark, root) else None
    if previous and not hadoop.rename(spark, root, previous):
        raise SwapError(f"could not move {root} aside; nothing swapped")
    if not hadoop.rename(spark, building, root):
        if previous:
            hadoop.rename(spark, previous, root)
        raise SwapError(f"could not move the new table into {root}; the old one is back")
    return previous


def _batch_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    return batch.select(*keys).distinct()


def distinct_partition_keys(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The batch's distinct dates and distinct cities: the two sides of its key grid."""
    return batch.select("date").distinct(), batch.select("city").distinct()


def kept_rows(
    old: DataFrame,
    batch: DataFrame,
    *,
    scope: str = "keys",
    keys: Sequence[str] = ("date", "city"),
) -> DataFrame:
    """Rows of ``old`` that survive loading ``batch``.

    ``scope="keys"`` drops only the batch's own (date, city) keys.
    ``scope="grid"`` drops every key in the batch's dates × cities grid,
    including pairs the batch lacks, which is how a cleanup that removes the
    whole product of dates and cities behaves.
    """
    if scope == "keys":
        return old.join(_batch_keys(batch, keys), list(keys), "left_anti")
    if scope == "grid":
        d, c = distinct_partition_keys(batch)
        dates = d.withColumn("_in_dates", F.lit(True))
        cities = c.withColumn("_in_cities", F.lit(True))
        return (
            old.join(dates, "date", "left")
            .join(cities, "city", "left")
            .where(F.col("_in_dates").isNull() | F.col("_in_cities").isNull())
            .drop("_in_dates", "_in_cities")
        )
    raise ValueError(f"unknown scope {scope!r}; use 'keys' or 'grid'")


def replace_keys(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    *,
    schema: T.StructType = LAKE,
    scope: str = "keys",
    keys: DataFrame | None = None,
) -> int:
    """Replace the rows of ``batch``'s keys in the table at ``root``; return the batch's rows.

    With ``keys`` (a ``date, city`` DataFrame covering the batch's keys), every
    lake row of those keys is dropped, including keys the batch no longer
    holds.  Only the date partitions of the affected keys are read and rewritten (a
    partition filter at the scan); every other partition is untouched.  ``batch`` should already be materialised (the plans stage
    it), since it is read more than once.
    """
    batch = conform(batch, schema)
    rows = dict(batch.groupBy("date").count().collect())  # one number per day, here and for the keys
    dates = list(rows) if keys is None else [r["date"] for r in keys.select("date").distinct().collect()]
    if not dates:
        return 0
    old = read_table_at(spark, root, schema).where(F.col("date").isin(dates))
    if scope == "keys" and sum(rows.values()) > KEYS_TO_BROADCAST:
        old = old.hint("merge")  # Spark goes by the size of compressed files and would broadcast millions of keys
    kept = kept_rows(old, batch, scope=scope) if keys is None else old.join(keys, ["date", "city"], "left_anti")
    # Dates the keys touch that keep no row: a dynamic overwrite only replaces
    # the partitions its output holds, so these are overwritten empty below.
    # They are found before the write, among the dates that the batch lacks.
    emptied = [d for d in dates if d not in rows]
    if emptied:
        left = {r["date"] for r in kept.where(F.col("date").isin(emptied)).select("date").distinct().collect()}
        emptied = [d for d in emptied if d not in left]
    write_table(kept.unionByName(batch), root, mode="overwrite", dynamic=True)
    _overwrite_emptied_dates(spark, root, emptied, schema)
    return sum(rows.values())


def _overwrite_emptied_dates(spark: SparkSession, root: str, dates: list, schema: T.StructType) -> None:
    """Overwrite the partitions of ``dates`` with an empty result (no rows, same columns)."""
    if not dates:
        return
    data_schema = T.StructType([f for f in schema.fields if f.name != "date"])
    for d in dates:
        path = f"{root.rstrip('/')}/date={d.isoformat()}"
        if hadoop.exists(spark, path):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(path)
