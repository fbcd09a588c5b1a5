"""The physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import datetime as dt

from brume import jobs
from brume.operators import geo
from brume.operators import snapshots as snap
from brume.plans import load
from brume.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_snapshots_combine_before_the_shuffle(spark, sf_dir):
    p = _plan(snap.current_snapshots(read_table(spark, sf_dir, "raw_payloads")))
    assert "partial_max_by" in p and "Exchange" in p
    assert p.index("partial_max_by") > p.index("Exchange")  # partial step sits below the exchange


def test_run_batch_prunes_the_run_at_the_scan(spark, sf_dir):
    p = _plan(load.run_batch(read_table(spark, sf_dir, "raw_payloads"), dt.date(2024, 2, 10)))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2024-02-10)]" in p


def test_top_k_needs_no_global_sort(spark, sf_dir):
    p = _plan(jobs.hottest_days(spark, sf_dir))
    assert "TakeOrderedAndProject" in p


def test_reports_read_only_the_columns_they_use(spark, sf_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = _plan(jobs.monthly_city_summary(spark, sf_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = p[p.index("ReadSchema: "):].split("\n")[0]
    assert "precipitation_sum" in schema
    assert "source" not in schema and "longitude" not in schema and "altitude" not in schema


def test_no_python_in_core_jobs(spark, sf_dir):
    for job in (jobs.unnest_payloads, jobs.merge_run_batch, jobs.seven_day_mean_max, jobs.forecast_error_by_city):
        p = _plan(job(spark, sf_dir))
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_lake_reads_for_a_load_prune_to_the_batch_dates(spark, sf_dir):
    from pyspark.sql import functions as F

    from brume.sources.lake import create_lake, read_lake
    from brume.workspace import new_folder

    root = new_folder(spark, "test-lake")
    create_lake(read_table(spark, sf_dir, "weather_lake"), root)
    lo, hi = dt.date(2024, 1, 20), dt.date(2024, 1, 25)
    scan = read_lake(spark, root).where(F.col("date").between(lo, hi))
    p = _plan(scan)
    assert "PartitionFilters: [isnotnull(date" in p and "2024-01-20" in p and "2024-01-25" in p
    assert scan.select("date").distinct().count() == 6


def test_region_labels_do_not_pass_through_the_driver(spark):
    points = spark.createDataFrame([("a", 48.0, 2.0), ("b", 48.01, 2.01), ("c", 50.0, 2.0)], "city string, lat double, lon double")
    links = geo.cell_links(geo._with_cells(points, 5.0), 5.0)
    assert "Broadcast" not in links._jdf.queryExecution().toString()
    assert "Broadcast" not in geo.neighbour_components(points)._jdf.queryExecution().toString()
