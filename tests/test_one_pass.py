"""Daily rows are parsed once and meet by city, without being shuffled or sorted whole."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from brume.operators import forecast, history, merge, snapshots
from brume.operators.unnest import unnest
from brume.plans import guarded
from brume.schemas import LAKE, RAW
from brume.sources import lake, landing
from brume.streaming import landing as streams

DAY = dt.date(2024, 3, 1)


def _line(run: int, city: str, source: str, values: list, first: int = 0):
    """A landed line made up for these tests."""
    days = [(DAY + dt.timedelta(first + i)).isoformat() for i in range(len(values))]
    daily = {"time": days, "temperature_2m_max": values, "temperature_2m_min": [0.5] * len(values), "precipitation_sum": [0.0] * len(values)}
    at = dt.datetime(2024, 3, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(run)
    return source, DAY + dt.timedelta(run), city, at, json.dumps({"latitude": 1.0, "longitude": 2.0, "elevation": 3.0, "daily": daily})


@pytest.fixture
def raw(spark):
    lines = [_line(r, c, s, [10.0 + (r > 1), None, 12.5]) for r in range(4) for c in ("a", "b") for s in ("archive", "forecast")]
    return spark.createDataFrame(lines, RAW)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles_after_unnesting(df) -> int:
    return _plan(df).split("Generate inline")[0].count("Exchange")


def test_documents_are_parsed_once(raw):
    assert _plan(unnest(snapshots.documents(raw))).count("from_json(") == 1


def test_archive_revisions_shuffle_lines_not_days(raw):
    found = forecast.archive_revisions(unnest(snapshots.documents_by_city(raw)))
    assert _shuffles_after_unnesting(found) == 0
    assert {(r["city"], r["date"], r["measure"], r["runs"], r["last_value"]) for r in found.collect()} == {(c, DAY, "temperature_2m_max", 4, 11.0) for c in ("a", "b")}


def test_all_variables_and_guarded_rows_compete_without_a_shuffle(raw):
    assert _shuffles_after_unnesting(merge.merge_runs(unnest(snapshots.documents_by_city(raw)))) == 0
    days = guarded.checked_days(raw, guarded.broken_rules())
    assert _shuffles_after_unnesting(days) == 0
    assert days.where("sound").count() == 6 and days.where("NOT sound").count() == 0


def test_versions_leave_out_repeats_before_the_shuffle(spark, raw):
    lake = spark.createDataFrame([(DAY, "a", "archive", 10.0, 0.5, 0.0, None, 1.0, 2.0, 3.0)], LAKE)
    found = history.version_history(unnest(snapshots.documents_by_city(raw)), lake)
    assert any("lag(" in part.rpartition("Exchange")[2] for part in _plan(found).split("Generate inline")[:-1])
    runs = [DAY + dt.timedelta(r) for r in range(4)]
    versions = {(r["temperature_2m_max"], r["valid_from"], r["valid_to"]) for r in found.where(F.col("date") == DAY).where("city = 'a'").collect()}
    assert versions == {(10.0, None, runs[2]), (11.0, runs[2], None)}


def test_versions_meet_the_lake_without_shuffling_days(spark, raw):
    # Made up: city a's day is in the lake as the first run brings it, city b's twice, city c's has no run, and one row has no city.
    rows = [(DAY, c, "archive", 10.0, 0.5, 0.0, None, 1.0, 2.0, 3.0) for c in ("a", "b", "b", "c", None)]
    lines = raw.count()
    lake = snapshots.by_city(spark.createDataFrame(rows, LAKE), lines)
    found = history.version_history(unnest(snapshots.documents_by_city(raw, lines)), lake)
    assert _plan(found).count("Generate inline") == 1
    assert "Exchange" not in _plan(found).split("Union")[0] and _shuffles_after_unnesting(found) == 1  # the lake's own
    first, third = DAY, DAY + dt.timedelta(2)
    versions = sorted((r["city"], r["temperature_2m_max"], str(r["valid_from"]), str(r["valid_to"])) for r in found.where(F.col("date") == DAY).collect())
    a = [("a", 10.0, "None", str(third)), ("a", 11.0, str(third), "None")]
    b = [("b", 10.0, str(first), str(third)), *[("b", 10.0, "None", str(first))] * 2, ("b", 11.0, str(third), "None")]
    assert versions == [*a, *b, ("c", 10.0, "None", "None")]


def test_lake_stream_keeps_one_row_for_each_line(spark, raw, tmp_path):
    root, lake, progress = (str(tmp_path / name) for name in ("landing", "lake", "progress"))
    landing.land(raw, root)
    streams.raw_to_lake(spark, root, lake, progress)
    # Made up: the last run is fetched again and lists one day only, so the run before it gives the others.
    again = _line(3, "a", "archive", [9.0])
    landing.land(spark.createDataFrame([(*again[:3], again[3] + dt.timedelta(hours=1), again[4])], RAW), root)
    rows = streams.raw_to_lake(spark, root, lake, progress).where("city = 'a'").collect()
    assert {(r["date"], r["source"], r["temperature_2m_max"]) for r in rows} == {
        (DAY, "archive", 9.0), (DAY + dt.timedelta(1), "forecast", None), (DAY + dt.timedelta(2), "forecast", 12.5)
    }
    assert spark.read.parquet(f"{progress}/counting-lines").count() == 16


def test_lake_stream_reads_the_old_lake_only_for_days_that_no_run_lists_any_more(spark, raw, tmp_path):
    root, lake, progress = (str(tmp_path / name) for name in ("landing", "lake", "progress"))
    landing.land(raw, root)
    old = [(DAY + dt.timedelta(i), "a", "archive", 7.0, 0.5, 0.0, None, 1.0, 2.0, 3.0) for i in range(3)]
    base = spark.createDataFrame(old, LAKE)
    unread = base.withColumn("city", F.when(F.col("temperature_2m_max") > 0, F.raise_error(F.lit("read"))).otherwise(F.col("city")))
    assert streams.raw_to_lake(spark, root, lake, progress, base=unread).count() == 6
    # Made up: every line of city a is fetched again, now with the first day only, and every one of city b without days.
    again = [_line(r, c, s, [9.0] if c == "a" else []) for r in range(4) for c in ("a", "b") for s in ("archive", "forecast")]
    landing.land(spark.createDataFrame([(*x[:3], x[3] + dt.timedelta(hours=1), x[4]) for x in again], RAW), root)
    rows = streams.raw_to_lake(spark, root, lake, progress, base=base).collect()
    assert sorted((r["date"], r["city"], r["temperature_2m_max"]) for r in rows) == [(DAY + dt.timedelta(i), "a", 7.0 if i else 9.0) for i in range(3)]


def test_dates_that_keep_no_row_are_emptied(spark, tmp_path):
    root, days = str(tmp_path / "lake"), [DAY + dt.timedelta(i) for i in range(4)]
    lake.create_lake(spark.createDataFrame([(d, c, "archive", 1.0, 0.5, 0.0, None, 1.0, 2.0, 3.0) for d in days for c in ("a", "b")], LAKE), root)
    keys = spark.createDataFrame([(days[0], "a"), (days[1], "a"), (days[1], "b"), (days[2], "a"), (days[2], "b")], "date date, city string")
    batch = spark.createDataFrame([(days[2], "a", "forecast", 2.0, 0.5, 0.0, None, 1.0, 2.0, 3.0)], LAKE)
    assert lake.replace_keys(spark, root, batch, keys=keys) == 1
    left = sorted((r["date"], r["city"], r["source"]) for r in lake.read_lake(spark, root).collect())
    assert left == [(days[0], "b", "archive"), (days[2], "a", "forecast"), (days[3], "a", "archive"), (days[3], "b", "archive")]


def test_many_keys_are_not_broadcast(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(DAY, c, "archive", 1.0, 0.5, 0.0, None, 1.0, 2.0, 3.0) for c in ("a", "b")], LAKE)
    plans, write = [], lake.write_table
    monkeypatch.setattr(lake, "write_table", lambda df, *args, **kw: plans.append(_plan(df)) or write(df, *args, **kw))
    for most in (2, 1):
        monkeypatch.setattr(lake, "KEYS_TO_BROADCAST", most)
        root = str(tmp_path / str(most))
        write(rows, root)
        batch = rows.where("city = 'a'").unionByName(rows.where("city = 'a'").withColumn("city", F.lit("c")))
        assert lake.replace_keys(spark, root, batch) == 2
        assert sorted(r["city"] for r in lake.read_lake(spark, root).collect()) == ["a", "b", "c"]
    assert "SortMergeJoin" in plans[1] and "BroadcastExchange" not in plans[1]
