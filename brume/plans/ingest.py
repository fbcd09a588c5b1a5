"""Fetch and land one run, and the daily entry point that also loads it.

A ``fetcher`` turns a request DataFrame into a response DataFrame (see
``brume.sources.fetch.RESPONSE``); the default, ``brume.sources.fetch.fetch``,
fetches over HTTP on the executors.  ``functools.partial`` sets its options, such
as another service's ``endpoints``.  Responses are materialised once, so task retries or later stages
never call the service again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from brume.operators.audit import request_fanout
from brume.plans.load import LoadResult, daily_load
from brume.schemas import ARCHIVE, FORECAST
from brume.sources import fetch as fetching
from brume.sources import hadoop, landing
from brume.sources.fetch import RESPONSE
from brume.workspace import new_folder

Fetcher = Callable[[DataFrame], DataFrame]


class FetchFailedError(RuntimeError):
    """Some requests of a run produced no document and partial runs are not allowed."""


def fetch_feed(locations: DataFrame, run_date: dt.date, source: str, fetcher: Fetcher = fetching.fetch) -> DataFrame:
    """Responses of one feed for every fetchable registry city."""
    reqs = request_fanout(locations, run_date).where(f"source = '{source}'")
    return fetcher(reqs)


def fetch_forecast(locations: DataFrame, run_date: dt.date, fetcher: Fetcher = fetching.fetch) -> DataFrame:
    return fetch_feed(locations, run_date, FORECAST, fetcher)


def fetch_archive(locations: DataFrame, run_date: dt.date, fetcher: Fetcher = fetching.fetch) -> DataFrame:
    return fetch_feed(locations, run_date, ARCHIVE, fetcher)


@dataclass
class Ingested:
    run_date: dt.date
    landed: int
    failed: int
    failures_path: str


def ingest_snapshots(
    spark: SparkSession,
    locations: DataFrame,
    run_date: dt.date,
    landing_root: str,
    *,
    fetcher: Fetcher = fetching.fetch,
    failures_root: str | None = None,
) -> Ingested:
    """Fetch both feeds for every registry city and land each whole response as a raw line.

    Responses are written once to a staging folder, then the successes are
    appended to the landing zone and the failures recorded.
    """
    stage = new_folder(spark, "responses")
    fetcher(request_fanout(locations, run_date)).write.parquet(stage)
    responses = spark.read.schema(RESPONSE).parquet(stage)
    landing.land(fetching.landed_lines(responses), landing_root)
    fail_path = failures_root or new_folder(spark, "fetch-failures")
    failed = fetching.failures(responses)
    failed.write.mode("append").parquet(fail_path)
    result = Ingested(
        run_date,
        landed=fetching.landed_lines(responses).count(),
        failed=failed.count(),
        failures_path=fail_path,
    )
    hadoop.delete(spark, stage)
    return result


def daily_run(
    spark: SparkSession,
    locations: DataFrame,
    run_date: dt.date,
    landing_root: str,
    lake_root: str,
    *,
    fetcher: Fetcher = fetching.fetch,
    allow_partial: bool = False,
    quarantine_root: str | None = None,
) -> tuple[Ingested, LoadResult]:
    """Fetch, land, normalise and load one run.

    A run with failed fetches stops before the lake is touched, unless
    ``allow_partial`` is set.
    """
    ingested = ingest_snapshots(spark, locations, run_date, landing_root, fetcher=fetcher)
    if ingested.failed and not allow_partial:
        raise FetchFailedError(f"{ingested.failed} request(s) failed; see {ingested.failures_path}")
    loaded = daily_load(
        spark,
        landing.read_landing(spark, landing_root),
        lake_root,
        run_date,
        quarantine_root=quarantine_root,
        landing_root=landing_root,
    )
    return ingested, loaded
