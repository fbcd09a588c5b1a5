"""Merging feeds and replacing lake keys: priority, guards, idempotence and scopes."""

from __future__ import annotations

import pytest

from brume.operators.merge import EmptyBatchError, MissingMeasureError
from brume.plans import load
from brume.sources.lake import conform, read_lake, write_table
from brume.workspace import new_folder
from tests.helpers import T0, d, doc, lake_df, raw_df

RD = d("2024-03-01")


def _raw(spark):
    # Made-up feeds that overlap on 2024-02-29: the archive row must win whole.
    arch = doc(["2024-02-28", "2024-02-29"], [11.0, None], [3.0, None], [2.0, None])
    fc = doc(["2024-02-29", "2024-03-01"], [30.0, 14.0], [9.0, 5.0], [9.0, 4.0])
    return raw_df(spark, [("archive", RD, "port_neuf", T0, arch), ("forecast", RD, "port_neuf", T0, fc)])


def _lake(spark, rows):
    root = new_folder(spark, "test-lake")
    load.initial_lake(spark, lake_df(spark, rows), root)
    return root


def test_archive_row_wins_whole_even_when_null(spark):
    batch = {r["date"]: r for r in load.run_batch(_raw(spark), RD).collect()}
    assert batch[d("2024-02-29")]["source"] == "archive"
    assert batch[d("2024-02-29")]["temperature_2m_max"] is None
    assert batch[d("2024-03-01")]["source"] == "forecast"
    assert len(batch) == 3


def test_load_replaces_only_batch_keys_and_is_idempotent(spark):
    root = _lake(spark, [
        (d("2024-02-29"), "port_neuf", "forecast", 1.0, 0.0, 0.0, None, None, None),
        (d("2024-02-29"), "other", "forecast", 2.0, 0.0, 0.0, None, None, None),
        (d("2024-01-01"), "port_neuf", "archive", 3.0, 0.0, 0.0, None, None, None),
    ])
    load.daily_load(spark, _raw(spark), root, RD)
    first = sorted(tuple(r) for r in read_lake(spark, root).collect())
    load.daily_load(spark, _raw(spark), root, RD)
    second = sorted(tuple(r) for r in read_lake(spark, root).collect())
    assert first == second
    keys = {(r[0], r[1]) for r in first}
    assert (d("2024-02-29"), "other") in keys and (d("2024-01-01"), "port_neuf") in keys
    assert len(first) == 5


def test_grid_scope_deletes_pairs_the_batch_lacks(spark):
    # The sparse batch: three of the four date × city pairs.
    rows = [("archive", RD, "city1", T0, doc(["2024-06-01", "2024-06-02"], [1.0, 1.0], [0.0, 0.0], [0.0, 0.0])),
            ("archive", RD, "city2", T0, doc(["2024-06-01"], [2.0], [0.0], [0.0]))]
    lake_rows = [(d(x), c, "forecast", 9.0, 0.0, 0.0, None, None, None)
                 for x in ("2024-06-01", "2024-06-02") for c in ("city1", "city2")]
    keys_root, grid_root = _lake(spark, lake_rows), _lake(spark, lake_rows)
    load.daily_load(spark, raw_df(spark, rows), keys_root, RD)
    load.daily_load(spark, raw_df(spark, rows), grid_root, RD, scope="grid")
    kept = {(r["date"], r["city"]): r["source"] for r in read_lake(spark, keys_root).collect()}
    grid = {(r["date"], r["city"]): r["source"] for r in read_lake(spark, grid_root).collect()}
    assert kept[(d("2024-06-02"), "city2")] == "forecast" and len(kept) == 4
    assert (d("2024-06-02"), "city2") not in grid and len(grid) == 3


def test_empty_batch_fails_and_leaves_lake(spark):
    root = _lake(spark, [(d("2024-01-01"), "a", "archive", 1.0, 0.0, 0.0, None, None, None)])
    raw = raw_df(spark, [("archive", RD, "a", T0, doc([], daily=None))])
    with pytest.raises(EmptyBatchError):
        load.daily_load(spark, raw, root, RD)
    assert read_lake(spark, root).count() == 1


def test_measure_missing_everywhere_fails_naming_it(spark):
    root = _lake(spark, [(d("2024-01-01"), "a", "archive", 1.0, 0.0, 0.0, None, None, None)])
    raw = raw_df(spark, [("archive", RD, "a", T0, doc(["2024-02-28"], [1.0], [0.0], None))])
    with pytest.raises(MissingMeasureError, match="precipitation_sum"):
        load.daily_load(spark, raw, root, RD)


def test_replay_equals_sequential_loads_and_splits(spark):
    # Two runs: the later run's forecast replaces the earlier run's observation of 03-02.
    r1, r2 = d("2024-03-01"), d("2024-03-02")
    rows = [
        ("archive", r1, "x", T0, doc(["2024-02-29"], [1.0], [0.0], [0.0])),
        ("forecast", r1, "x", T0, doc(["2024-03-01", "2024-03-02"], [2.0, 3.0], [0.0, 0.0], [0.0, 0.0])),
        ("archive", r2, "x", T0, doc(["2024-03-01"], [4.0], [0.0], [0.0])),
        ("forecast", r2, "x", T0, doc(["2024-03-02"], [5.0], [0.0], [0.0])),
    ]
    raw = raw_df(spark, rows)
    seq, whole, split = _lake(spark, []), _lake(spark, []), _lake(spark, [])
    load.daily_load(spark, raw, seq, r1)
    load.daily_load(spark, raw, seq, r2)
    load.replay_runs(spark, raw, whole)
    load.replay_runs(spark, raw, split, until=r1)
    load.replay_runs(spark, raw, split, after=r1)
    def as_set(root):
        return sorted(tuple(r) for r in read_lake(spark, root).collect())

    assert as_set(seq) == as_set(whole) == as_set(split)
    got = {r["date"]: (r["source"], r["temperature_2m_max"]) for r in read_lake(spark, whole).collect()}
    assert got[d("2024-03-01")] == ("archive", 4.0) and got[d("2024-03-02")] == ("forecast", 5.0)


def test_batch_does_not_depend_on_order_or_partitioning(spark, sf_dir):
    from pyspark.sql import functions as F

    from brume.sources.tables import read_table

    raw = read_table(spark, sf_dir, "raw_payloads")
    base = sorted(tuple(r) for r in load.run_batch(raw, d("2024-02-10")).collect())
    for n, seed in ((1, 1), (13, 2), (29, 3)):
        shuffled = raw.orderBy(F.rand(seed)).repartition(n)
        again = sorted(tuple(r) for r in load.run_batch(shuffled, d("2024-02-10")).collect())
        assert again == base


def test_grid_scope_clears_city_folders_too(spark):
    # Made-up lake: the batch lists both dates and both cities, but not every pair.
    old = lake_df(spark, [(d(f"2024-02-2{i}"), c, "forecast", 1.0, 0.0, 0.0, None, None, None) for i in (7, 8, 9) for c in ("a b", "é=1", "z")])
    raw = raw_df(spark, [("archive", d("2024-03-01"), "a b", T0, doc(["2024-02-28"], [5.0], [0.0], [0.0])),
                         ("archive", d("2024-03-01"), "é=1", T0, doc(["2024-02-29"], [6.0], [0.0], [0.0]))])
    by_date, by_city = new_folder(spark, "test-lake"), new_folder(spark, "test-lake")
    load.initial_lake(spark, old, by_date)
    write_table(conform(old), by_city, partition_by=("date", "city"), cluster_by=(), dynamic=False)
    load.daily_load(spark, raw, by_date, d("2024-03-01"), scope="grid")
    want = sorted(map(str, read_lake(spark, by_date).collect()))
    for _ in range(2):
        load.load_city_folders(spark, raw, by_city, d("2024-03-01"), scope="grid")
        assert sorted(map(str, read_lake(spark, by_city).collect())) == want
    assert len(want) == 7


def test_staged_measure_without_values_loads_but_an_absent_one_fails(spark):
    # Made-up staged files: one column is empty everywhere.
    def write(**columns) -> str:
        root = new_folder(spark, "test-staging")
        row = {"city": "city", "position": "0", "date": "2024-02-29", "temperature_2m_max": "1.5", "temperature_2m_min": "0.5", **columns}
        table = spark.createDataFrame([tuple(row.values())], ", ".join(f"{c} string" for c in row))
        table.write.option("header", True).csv(f"{root}/source=archive/run_date=2024-03-01/city=x")
        return root

    lake_root = new_folder(spark, "test-lake")
    load.load_staged_run(spark, write(precipitation_sum=None), lake_root, d("2024-03-01"))
    row = read_lake(spark, lake_root).first()
    assert (row["city"], row["temperature_2m_max"], row["precipitation_sum"]) == ("x", 1.5, None)
    with pytest.raises(MissingMeasureError, match="precipitation_sum"):
        load.load_staged_run(spark, write(), lake_root, d("2024-03-01"))
