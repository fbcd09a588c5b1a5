"""Entry points: each job reads the project's tables from a folder and returns a DataFrame.

``tables_dir`` holds ``locations``, ``raw_payloads``, ``weather_lake`` and
``load_runs`` as Parquet.  Jobs that write (loads, serving, retention,
compaction) work on copies they create under the session's shared scratch
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brume.operators import approx, audit, forecast, geo, history, packing, reports, series
from brume.operators import snapshots as snap
from brume.operators.unnest import unnest
from brume.plans import load as loads
from brume.plans import normalize as norm
from brume.plans import serve
from brume.schemas import ARCHIVE, FORECAST, MEASURES
from brume.sources import hadoop, landing
from brume.sources.lake import read_lake
from brume.sources.registry import checked_registry, slug_collisions
from brume.sources.tables import read_table
from brume.workspace import new_folder

DEFAULT_RUN_DATE = dt.date(2024, 2, 10)
DEFAULT_RETENTION_DATE = dt.date(2024, 2, 20)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.documents(snap.current_snapshots(_t(spark, tables_dir, "raw_payloads")))


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest(_docs(spark, tables_dir))


def _days_by_city(spark: SparkSession, tables_dir: str, lines: int | None = None) -> DataFrame:
    """The daily rows for jobs that compare those of a city's days."""
    return unnest(snap.documents_by_city(_t(spark, tables_dir, "raw_payloads"), lines))


def _seed_lake(spark: SparkSession, tables_dir: str) -> str:
    root = new_folder(spark, "lake")
    loads.initial_lake(spark, _t(spark, tables_dir, "weather_lake"), root)
    return root


def _seed_landing(spark: SparkSession, tables_dir: str) -> str:
    root = new_folder(spark, "landing")
    landing.land(_t(spark, tables_dir, "raw_payloads"), root)
    return root


# --- registry and requests -------------------------------------------------


def location_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with slugs; fails when two names share a slug."""
    return checked_registry(_t(spark, tables_dir, "locations"))


def registry_slug_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry names that share a slug, to fix before any fetch writes two cities into one folder."""
    return slug_collisions(_t(spark, tables_dir, "locations"))


def request_fanout(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One fetch request per fetchable registry city and feed for a run date."""
    return audit.request_fanout(_t(spark, tables_dir, "locations"), run_date)


def missing_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected (feed, run date, city) snapshots that never landed, as a failed fetch leaves them."""
    return audit.missing_payloads(_t(spark, tables_dir, "locations"), _t(spark, tables_dir, "raw_payloads"))


def run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per landed run date and feed: fan-out, landing, validation and lateness counts."""
    raw = _t(spark, tables_dir, "raw_payloads")
    return audit.run_audit(_t(spark, tables_dir, "locations"), raw, snap.documents(snap.current_snapshots(raw)))


# --- landing zone and snapshots --------------------------------------------


def _load_and_expire(spark: SparkSession, tables_dir: str, run_date: dt.date, keep_days: int = 0) -> tuple[str, str]:
    """Load a run onto a copy of the lake, then remove from a copy of the landing zone the runs
    over ``keep_days`` older.  A load that fails raises before anything is removed.  Returns both copies."""
    lake_root, landing_root = _seed_lake(spark, tables_dir), _seed_landing(spark, tables_dir)
    loaded = loads.daily_load(
        spark,
        landing.read_landing(spark, landing_root),
        lake_root,
        run_date,
        quarantine_root=new_folder(spark, "quarantine"),
        landing_root=landing_root,
        keep_days=keep_days,
    )
    for folder in loaded.expired:  # inside the copy made above
        hadoop.delete(spark, folder)
    return lake_root, landing_root


def raw_retention(
    spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RETENTION_DATE, keep_days: int = 0
) -> DataFrame:
    """The landing zone once run ``run_date`` is loaded and runs over ``keep_days`` older have expired."""
    _, landing_root = _load_and_expire(spark, tables_dir, run_date, keep_days)
    return landing.read_landing(spark, landing_root)


def current_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one landed line that counts per feed, run date and city: the latest fetched."""
    return snap.current_snapshots(_t(spark, tables_dir, "raw_payloads"))


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation report; rejected documents are written to a quarantine first.

    The report is staged in the shared folder while the parsed documents are
    kept, so each payload is parsed once for both outputs.
    """
    from pyspark import StorageLevel

    docs = _docs(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loads.quarantine(docs, new_folder(spark, "quarantine"))
        stage = new_folder(spark, "validation")
        snap.validation_report(docs).write.parquet(stage)
    finally:
        docs.unpersist()
    return spark.read.parquet(stage)


def unnest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current snapshot unnested into typed daily rows, one per array position."""
    return _days(spark, tables_dir)


def extra_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current snapshots carry each daily variable, required or extra."""
    return audit.extra_variables(_docs(spark, tables_dir))


def _normalize(spark: SparkSession, tables_dir: str, source: str, run_date: dt.date) -> DataFrame:
    root = new_folder(spark, "staging")
    norm.normalize_run(
        spark, _t(spark, tables_dir, "raw_payloads"), _t(spark, tables_dir, "locations"), source, run_date, root
    )
    return norm.normalize(_t(spark, tables_dir, "raw_payloads"), source, run_date)


def normalize_forecast(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One run's forecast snapshots as staged daily rows (also written as CSV with reports)."""
    return _normalize(spark, tables_dir, FORECAST, run_date)


def normalize_archive(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """One run's archive snapshots as staged daily rows (also written as CSV with reports)."""
    return _normalize(spark, tables_dir, ARCHIVE, run_date)


# --- loads -----------------------------------------------------------------


def merge_run_batch(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """The checked, merged batch of one run, exactly as a load writes it."""
    return loads.checked_batch(spark, _t(spark, tables_dir, "raw_payloads"), run_date)


def daily_load(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Load one run onto a copy of the lake, with a quarantine; older raw snapshots expire afterwards."""
    lake_root, _ = _load_and_expire(spark, tables_dir, run_date)
    return read_lake(spark, lake_root)


def lake_replace_grid(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Load one run clearing the batch's whole dates × cities grid, then read the lake back."""
    lake_root = _seed_lake(spark, tables_dir)
    loads.daily_load(spark, _t(spark, tables_dir, "raw_payloads"), lake_root, run_date, scope="grid")
    return read_lake(spark, lake_root)


def backfill_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every landed run in ascending order onto a copy of the lake and read it back."""
    lake_root = _seed_lake(spark, tables_dir)
    loads.replay_runs(spark, _t(spark, tables_dir, "raw_payloads"), lake_root)
    return read_lake(spark, lake_root)


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every run after the last succeeded load onto a copy of the lake, logging each run."""
    lake_root = _seed_lake(spark, tables_dir)
    log_root = new_folder(spark, "load-runs")
    _t(spark, tables_dir, "load_runs").coalesce(1).write.parquet(log_root)
    loads.resume_after_stop(spark, _t(spark, tables_dir, "raw_payloads"), lake_root, log_root)
    return read_lake(spark, lake_root)


def guarded_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every run's sound rows onto a copy of the lake; that lake, and the rows held back with their reasons."""
    from brume.plans import guarded

    lake_root, quarantine_root = _seed_lake(spark, tables_dir), new_folder(spark, "unsound-rows")
    guarded.load_sound_rows(spark, _t(spark, tables_dir, "raw_payloads"), lake_root, quarantine_root)
    columns = ["date", "city", "source", *MEASURES]
    kept = read_lake(spark, lake_root).select(
        F.lit("lake").alias("part"), F.lit(None).cast("date").alias("run_date"), *columns, F.array().cast("array<string>").alias("reasons")
    )
    return kept.union(spark.read.parquet(quarantine_root).select(F.lit("quarantine"), "run_date", *columns, "reasons"))


def lake_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each lake day had from run to run, so that past reports can be reproduced."""
    lines = _t(spark, tables_dir, "raw_payloads").count()
    lake = snap.by_city(_t(spark, tables_dir, "weather_lake"), lines)  # dealt out like the days, so that they meet in place
    return history.version_history(_days_by_city(spark, tables_dir, lines), lake)


def backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive requests that complete the lake's observations."""
    return history.backfill_requests(_t(spark, tables_dir, "locations"), _t(spark, tables_dir, "weather_lake"))


def lake_changes_for_run(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Per batch key of one run: insert, same or update against the lake, for downstream merges."""
    batch = loads.run_batch(_t(spark, tables_dir, "raw_payloads"), run_date)
    return audit.lake_changes(_t(spark, tables_dir, "weather_lake"), batch)


def partition_grid(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Lake keys in a run's dates × cities grid, flagged when the batch rewrites them."""
    batch = loads.run_batch(_t(spark, tables_dir, "raw_payloads"), run_date)
    return audit.partition_grid(_t(spark, tables_dir, "weather_lake"), batch)


# --- serving ---------------------------------------------------------------


def publish_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the serving table from the whole lake and write its three reports."""
    out = serve.publish_and_report(
        spark,
        _t(spark, tables_dir, "weather_lake"),
        new_folder(spark, "serving"),
        reports_root=new_folder(spark, "reports"),
    )
    return out.serving


def serving_merge(spark: SparkSession, tables_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Upsert one run's merged batch into a serving table instead of reloading it."""
    root = new_folder(spark, "serving")
    serve.refresh_serving(spark, _t(spark, tables_dir, "weather_lake"), root)
    batch = loads.staged_batch(spark, _t(spark, tables_dir, "raw_payloads"), run_date)
    return serve.serving_merge(spark, root, batch)


# --- lake reports ----------------------------------------------------------


def _lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "weather_lake")


def hottest_days(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k hottest city-days by daily maximum (k = 5)."""
    return reports.hottest_days(_lake(spark, tables_dir), k)


def coldest_nights(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k coldest city-days by daily minimum (k = 10)."""
    return reports.coldest_nights(_lake(spark, tables_dir), k)


def avg_precipitation_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily precipitation per city, ranked from the highest mean."""
    return reports.avg_precipitation_by_city(_lake(spark, tables_dir))


def avg_max_temperature_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily maximum per city over all days, ranked from the highest mean."""
    return reports.avg_max_temperature_by_city(_lake(spark, tables_dir))


def hottest_day_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's highest daily maximum with its earliest date and source."""
    return reports.hottest_day_per_city(_lake(spark, tables_dir))


def monthly_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and month: days, mean extremes, total precipitation and wet days."""
    return reports.monthly_city_summary(_lake(spark, tables_dir))


def daily_extremes_across_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the hottest and coldest city and their values."""
    return reports.daily_extremes_across_cities(_lake(spark, tables_dir))


def seven_day_mean_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of the daily maximum per city and day."""
    return reports.seven_day_mean_max(_lake(spark, tables_dir))


def latest_observed_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city: last observed day, last observed maximum, last day and forecast days after."""
    return reports.latest_observed_day(_lake(spark, tables_dir))


def source_mix_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, observation and forecast row counts, cities and NULL maxima."""
    return reports.source_mix_by_date(_lake(spark, tables_dir))


def lake_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake (date, city) keys holding more than one row."""
    return reports.lake_key_conflicts(_lake(spark, tables_dir))


def same_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model grid points shared by two or more cities."""
    return reports.same_grid_cells(_lake(spark, tables_dir))


def orphan_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities with lake rows or landed lines but no registry entry."""
    return audit.orphan_cities(
        _t(spark, tables_dir, "locations"), _lake(spark, tables_dir), _t(spark, tables_dir, "raw_payloads")
    )


def pack_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows packed back into one response-shaped document per feed and city."""
    return packing.pack_payloads(_lake(spark, tables_dir))


# --- series ----------------------------------------------------------------


def data_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days inside each city's lake series."""
    return series.data_gaps(_lake(spark, tables_dir))


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's longest run of dry days."""
    return series.dry_spells(_lake(spark, tables_dir))


def frost_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of two or more frost days per city, with its coldest minimum."""
    return series.frost_spells(_lake(spark, tables_dir))


def gap_fill_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A complete daily maximum series per city, missing days interpolated linearly."""
    return series.gap_fill_linear(_lake(spark, tables_dir))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maxima more than five MADs from their city's median."""
    return series.temperature_anomalies(_lake(spark, tables_dir))


# --- forecast skill --------------------------------------------------------


def forecast_error_by_lead_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast maximum against observation: pairs, MAE and bias per lead day."""
    return forecast.error_by_lead_day(_days_by_city(spark, tables_dir))


def forecast_error_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast maximum against observation: pairs, MAE, bias and worst error per city."""
    return forecast.error_by_city(_days_by_city(spark, tables_dir))


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's forecast maximum changed from run to run, per city."""
    return forecast.forecast_revisions(_days_by_city(spark, tables_dir))


def archive_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed values that changed between the runs that fetched them."""
    return forecast.archive_revisions(_days_by_city(spark, tables_dir))


def forecast_bias_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the least-squares line from forecast to observed maximum, with RMSE."""
    return forecast.bias_correction(_days_by_city(spark, tables_dir))


# --- geography and approximations ------------------------------------------


def coordinate_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per current snapshot, km between the requested and the returned coordinates."""
    return geo.coordinate_drift(_t(spark, tables_dir, "locations"), _docs(spark, tables_dir))


def neighbor_components(spark: SparkSession, tables_dir: str, d_km: float = 5.0) -> DataFrame:
    """Registry locations grouped into regions of neighbours at most d_km apart."""
    return geo.neighbour_components(_t(spark, tables_dir, "locations"), d_km)


def approx_precipitation_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, approximate median and 90th percentile of daily precipitation."""
    return approx.precipitation_quantiles(_lake(spark, tables_dir))


def approx_distinct_cities_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and run date, lines landed and approximate distinct cities."""
    return approx.distinct_cities_per_run(_t(spark, tables_dir, "raw_payloads"))


def approx_heavy_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least 1% of landed lines, with their counts."""
    return approx.heavy_cities(_t(spark, tables_dir, "raw_payloads"))


# --- streaming -------------------------------------------------------------

def _stream_paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str, str]:
    return _seed_landing(spark, tables_dir), new_folder(spark, f"{name}-out"), new_folder(spark, f"{name}-ckpt")


def stream_raw_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a copy of the lake current by following the landing zone as a stream."""
    from brume.streaming import landing as streams

    lake_root = _seed_lake(spark, tables_dir)
    landing_root, _, ckpt = _stream_paths(spark, tables_dir, "raw-to-lake")
    return streams.raw_to_lake(
        spark, landing_root, lake_root, ckpt, None, base=_lake(spark, tables_dir)
    )


def stream_landing_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct cities landed per feed and UTC hour, followed as a stream."""
    from brume.streaming import landing as streams

    return streams.landing_counts_hourly(
        spark, *_stream_paths(spark, tables_dir, "hourly"), None
    )


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines landed after their run date ended, per feed and run date, followed as a stream."""
    from brume.streaming import landing as streams

    return streams.late_arrivals(spark, *_stream_paths(spark, tables_dir, "late"), None)


def stream_latest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest forecast per city and day, maintained as forecast lines stream in."""
    from brume.streaming import landing as streams

    return streams.latest_forecast(spark, *_stream_paths(spark, tables_dir, "latest"), None)


def stream_run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry cities expected, landed and missing per feed and run date, as a stream."""
    from brume.streaming import landing as streams

    return streams.run_completeness(
        spark, _t(spark, tables_dir, "locations"), *_stream_paths(spark, tables_dir, "completeness"),
        None,
    )


# --- models ----------------------------------------------------------------


def wet_day_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each forecast day is observed wet, from a logistic regression."""
    from brume.operators import learn

    scores, _ = learn.wet_day_classifier(_days_by_city(spark, tables_dir))
    return scores


def next_day_max_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted next-day observed maximum per city from recent days and the latest forecast."""
    from brume.operators import learn

    scores, _ = learn.next_day_max_model(_days_by_city(spark, tables_dir), _lake(spark, tables_dir))
    return scores


def climate_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Cities grouped by climate profile with k-means (k = 4)."""
    from brume.operators import learn

    return learn.climate_clusters(_lake(spark, tables_dir), k)


# --- data quality ----------------------------------------------------------


def observation_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive snapshot, how far behind the run date its newest complete observation lies."""
    from brume.operators import quality

    return quality.observation_lag(_days(spark, tables_dir))


def measure_inversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rows whose minimum exceeds their maximum."""
    from brume.operators import quality

    return quality.measure_inversions(_days(spark, tables_dir))
