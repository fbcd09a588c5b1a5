"""Fetch a run's requests over several sessions, none asked again once it is answered.

Answers are kept in a table.  A session asks only for what has no answer there and stores
what it learns slice by slice, so one that stops loses no more than the slice it was at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.sources import fetch as fetching
from brume.sources import hadoop
from brume.sources.fetch import RESPONSE
from brume.workspace import new_folder

_KEY = ["source", "run_date", "city"]


def latest_answers(spark: SparkSession, answers_root: str) -> DataFrame:
    """For each request the outcome of its last attempt."""
    if not hadoop.exists(spark, answers_root):
        return spark.createDataFrame([], RESPONSE)
    rest = [c for c in RESPONSE.names if c not in _KEY]
    answers = spark.read.schema(RESPONSE).parquet(answers_root)
    return answers.groupBy(*_KEY).agg(F.max_by(F.struct(*rest), "attempts").alias("last")).select(*_KEY, "last.*").select(*RESPONSE.names)


def open_requests(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Requests never made, or whose last attempt found the service busy, failing or silent,
    with ``made``, the number of attempts so far.  A refusal and a broken document are answers."""
    last = answers.select(*_KEY, "status", "attempts").withColumn("_known", F.lit(True))
    unanswered = "_known IS NULL OR status IS NULL OR status = 429 OR status >= 500"
    return requests.join(last, _KEY, "left").where(unanswered).select(*requests.columns, F.coalesce("attempts", F.lit(0)).alias("made"))


def ask_open_requests(
    spark: SparkSession,
    requests: DataFrame,
    answers_root: str,
    fetcher: Callable[[DataFrame], DataFrame] = fetching.fetch,
    slices: int = 4,
) -> DataFrame:
    """Make the open requests and add their answers to the table at ``answers_root``.

    ``fetcher`` turns requests into responses, see ``brume.sources.fetch.fetch``.  Returns the last
    answer of every request of the table.
    """
    stage = new_folder(spark, "open-requests")
    open_requests(requests, latest_answers(spark, answers_root)).withColumn("_slice", F.pmod(F.xxhash64(*_KEY), F.lit(slices))).write.parquet(stage)
    todo = spark.read.parquet(stage)
    for i in range(slices):
        fetcher(todo.where(F.col("_slice") == i).drop("_slice")).write.mode("append").parquet(answers_root)
    hadoop.delete(spark, stage)
    return latest_answers(spark, answers_root)
