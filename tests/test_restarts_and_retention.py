"""Retention, resuming after a stopped load, and a stream restarted mid-way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brume.plans import load
from brume.schemas import LOAD_RUNS
from brume.sources import landing
from brume.sources.lake import read_lake
from brume.sources.tables import read_table
from brume.streaming import landing as streams
from brume.workspace import new_folder
from tests.compare import diff, duck


def test_retention_keeps_the_cutoff_day_and_later(spark, sf_dir):
    raw = read_table(spark, sf_dir, "raw_payloads")
    root = new_folder(spark, "test-landing")
    landing.land(raw, root)
    cutoff = dt.date(2024, 2, 20)
    kept_root = new_folder(spark, "test-landing")
    landing.retain(spark, root, kept_root, cutoff - dt.timedelta(days=2))
    left = landing.read_landing(spark, kept_root)
    assert landing.read_landing(spark, root).count() == raw.count()
    old = raw.where(F.col("run_date") < F.lit(dt.date(2024, 2, 18))).select("source", "run_date").distinct()
    assert len(landing.expired(spark, root, dt.date(2024, 2, 18))) == old.count()
    assert left.agg(F.min("run_date")).first()[0] == dt.date(2024, 2, 18)
    assert left.count() == raw.where(F.col("run_date") >= F.lit(dt.date(2024, 2, 18))).count()


def test_resume_logs_each_run_and_then_does_nothing(spark, sf_dir):
    raw = read_table(spark, sf_dir, "raw_payloads")
    lake_root = new_folder(spark, "test-lake")
    load.initial_lake(spark, read_table(spark, sf_dir, "weather_lake"), lake_root)
    log_root = new_folder(spark, "test-log")
    read_table(spark, sf_dir, "load_runs").write.parquet(log_root)
    first = load.resume_after_stop(spark, raw, lake_root, log_root)
    runs = [r["run_date"] for r in raw.select("run_date").distinct().orderBy("run_date").collect()]
    assert first.run_dates == runs
    log = spark.read.schema(LOAD_RUNS).parquet(log_root)
    logged = log.where("job = 'load' AND status = 'succeeded'").select("run_date").distinct().count()
    assert logged == len(runs) + 1  # the run loaded before the stop, plus every resumed one
    assert log.select("run_id").distinct().count() == log.count()
    before = sorted(tuple(r) for r in read_lake(spark, lake_root).collect())
    second = load.resume_after_stop(spark, raw, lake_root, log_root)
    assert second.run_dates == []
    assert sorted(tuple(r) for r in read_lake(spark, lake_root).collect()) == before


def test_stream_restarted_half_way_gives_the_replayed_lake(spark, sf_dir):
    raw = read_table(spark, sf_dir, "raw_payloads")
    lake_root = new_folder(spark, "test-lake")
    load.initial_lake(spark, read_table(spark, sf_dir, "weather_lake"), lake_root)
    landing_root, ckpt = new_folder(spark, "test-landing"), new_folder(spark, "test-ckpt")
    middle = raw.agg(F.percentile_approx(F.unix_seconds("fetched_at"), 0.5)).first()[0]
    early = raw.where(F.unix_seconds("fetched_at") <= middle)
    late = raw.where(F.unix_seconds("fetched_at") > middle)
    landing.land(early, landing_root)
    streams.raw_to_lake(spark, landing_root, lake_root, ckpt, files_per_trigger=8)
    landing.land(late, landing_root)
    out = streams.raw_to_lake(spark, landing_root, lake_root, ckpt, files_per_trigger=8)
    only_spark, only_sql = diff(out, duck(sf_dir), load.BACKFILL_RUN_DATES_SQL)
    assert not only_spark and not only_sql


def test_stream_repairs_days_a_later_refetch_drops(spark):
    from tests.helpers import T0, d, doc, lake_df, raw_df

    # Made-up run: the first line lists three days, a later re-fetch of the same run lists one.
    r = d("2024-03-01")
    first = raw_df(spark, [("archive", r, "x", T0, doc(["2024-02-27", "2024-02-28", "2024-02-29"],
                                                       [1.0, 2.0, 3.0], [0.0] * 3, [0.0] * 3))])
    later = raw_df(spark, [("archive", r, "x", T0.replace(hour=9), doc(["2024-02-29"], [9.0], [0.0], [0.0]))])
    base = lake_df(spark, [(d("2024-02-27"), "x", "forecast", 7.0, 0.0, 0.0, None, None, None)])
    lake_root = new_folder(spark, "test-lake")
    load.initial_lake(spark, base, lake_root)
    landing_root, ckpt = new_folder(spark, "test-landing"), new_folder(spark, "test-ckpt")
    landing.land(first, landing_root)
    streams.raw_to_lake(spark, landing_root, lake_root, ckpt, base=base)
    landing.land(later, landing_root)
    out = {r["date"]: (r["source"], r["temperature_2m_max"]) for r in
           streams.raw_to_lake(spark, landing_root, lake_root, ckpt, base=base).collect()}
    assert out == {d("2024-02-27"): ("forecast", 7.0), d("2024-02-29"): ("archive", 9.0)}
