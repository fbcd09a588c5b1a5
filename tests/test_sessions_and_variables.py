"""Fetching over several sessions, lakes that gain columns, and tables that change whole or not at all."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from brume import jobs
from brume.operators.audit import request_fanout
from brume.plans import load, sessions, variables
from brume.sources import fetch, hadoop, landing
from brume.sources.lake import read_lake
from brume.workspace import new_folder
from tests.helpers import T0, d, lake_df, locations_df, raw_df

RUN = d("2024-03-01")


class Service:
    """A made-up service: city 2 is busy until its fifth attempt, 3 refuses, 4 sends half a document."""

    def __init__(self):
        self.asked = {}

    def __call__(self, url: str, request: dict):
        n = self.asked[request["city"], request["source"]] = self.asked.get((request["city"], request["source"]), request["made"]) + 1
        return {"2": (200, "{}") if n >= 5 else (503, ""), "3": (400, ""), "4": (200, "{")}.get(request["city"], (200, '{"n": 1}'))


def test_sessions_ask_only_for_what_lacks_an_answer(spark):
    requests = request_fanout(locations_df(spark, [(str(i), 1.0, 2.0) for i in range(6)]), RUN)
    root, asked = new_folder(spark, "test-answers"), []

    def fetcher(open_requests):
        asked.extend((r["city"], r["made"]) for r in open_requests.where("source = 'archive'").collect())
        return fetch.fetch(open_requests, transport=Service(), backoff=0, retries=2, repeat_incomplete=False)

    def stops(open_requests):
        if len(asked) > 2:
            raise KeyboardInterrupt
        return fetcher(open_requests)

    with pytest.raises(KeyboardInterrupt):
        sessions.ask_open_requests(spark, requests, root, stops)
    first = len(asked)
    assert 2 < first < 6
    for _ in range(3):
        last = sessions.ask_open_requests(spark, requests, root, fetcher)
    assert sorted(asked) == sorted([(str(i), 0) for i in range(6)] + [("2", 3)])
    got = {r["city"]: (r["attempts"], r["status"], r["payload"]) for r in last.where("source = 'archive'").collect()}
    whole = (1, 200, '{"n": 1}')
    assert got == {"0": whole, "1": whole, "2": (5, 200, "{}"), "3": (1, 400, None), "4": (1, 200, None), "5": whole}


def line(day: str, **cells) -> str:
    return json.dumps({"latitude": 1.0, "daily": {"time": [day], **{k.replace("_dot_", "."): [v] for k, v in cells.items()}}})


def test_a_new_variable_becomes_a_column(spark):
    lake_root, variables_root = new_folder(spark, "test-lake"), new_folder(spark, "test-variables")
    load.initial_lake(spark, lake_df(spark, [(d("2024-01-01"), "x", "archive", 7.0, 0.0, 0.5, None, None, None)]), lake_root)
    first = raw_df(spark, [("archive", d("2024-03-01"), "x", T0, line("2024-02-28", temperature_2m_max=1.0, wind=3.0))])
    second = raw_df(spark, [("archive", d("2024-03-02"), "x", T0, line("2024-02-29", snow_dot_sum=4.0, wind="n/a"))])
    assert variables.load_runs(spark, first, lake_root, variables_root) == [("wind", RUN)]
    for new in ([("snow.sum", d("2024-03-02"))], []):
        assert variables.load_runs(spark, second, lake_root, variables_root) == new
    lake = variables.read_all_variables(spark, lake_root, variables_root)
    assert {"wind", "snow.sum"} < set(lake.columns)
    got = sorted((str(r["date"]), r["variable"], r["value"]) for r in variables.long_form(lake).collect())
    old = [("2024-01-01", "precipitation_sum", 0.5), ("2024-01-01", "temperature_2m_max", 7.0), ("2024-01-01", "temperature_2m_min", 0.0)]
    assert got == [*old, ("2024-02-28", "temperature_2m_max", 1.0), ("2024-02-28", "wind", 3.0), ("2024-02-29", "snow.sum", 4.0)]


def test_variables_are_found_without_shuffling_documents(spark):
    # Made up: a newer line takes the place of a broken one and of one with another variable; the last documents have no daily data.
    later = T0 + dt.timedelta(hours=1)
    lines = [
        ("archive", RUN, "x", T0, '{"daily": {"time": ["2024-02-28"], "half'), ("archive", RUN, "x", later, line("2024-02-28", wind=1.0)),
        ("archive", RUN, "y", T0, line("2024-02-28", gone=1.0)), ("archive", RUN, "y", later, line("2024-02-28", temperature_2m_max=1.0)),
        ("archive", d("2024-03-02"), "x", T0, line("2024-02-29", snow_dot_sum=None, wind=2.0)),
        *(("forecast", RUN, str(i), T0, text) for i, text in enumerate(["{}", '{"daily": null}', '{"daily": {}}'])),
    ]
    raw = raw_df(spark, lines)
    found = variables.brought_variables(raw)
    assert "from_json" in found._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]
    assert {r["variable"]: r["run_date"] for r in found.collect()} == {"wind": RUN, "temperature_2m_max": RUN, "snow.sum": d("2024-03-02")}
    lake_root, variables_root = new_folder(spark, "test-lake"), new_folder(spark, "test-variables")
    assert variables.load_runs(spark, raw, lake_root, variables_root) == [("snow.sum", d("2024-03-02")), ("wind", RUN)]
    broken = raw_df(spark, [("archive", RUN, "z", T0, '{"daily": {"time": ["2024-02-28"], "rain": [1.0], "half')])
    with pytest.raises(Exception, match="(?i)malformed"):
        variables.load_runs(spark, broken, lake_root, variables_root)
    assert {r["variable"] for r in variables.known_variables(spark, variables_root).collect()} == {"wind", "snow.sum"}


def test_a_variable_named_like_a_column_is_an_error(spark):
    raw = raw_df(spark, [("archive", RUN, "x", T0, line("2024-02-28", City=1.0))])
    with pytest.raises(ValueError, match="city"):
        variables.load_runs(spark, raw, new_folder(spark, "test-lake"), new_folder(spark, "test-variables"))


def test_raw_snapshots_expire_only_after_the_load(spark, sf_dir, monkeypatch):
    made = []
    seed = jobs._seed_landing
    monkeypatch.setattr(jobs, "_seed_landing", lambda *a: made.append(seed(*a)) or made[-1])
    kept = jobs.raw_retention(spark, sf_dir, d("2024-02-20"), keep_days=1)
    assert kept.selectExpr("min(run_date)").first()[0] == d("2024-02-19")
    monkeypatch.setattr(load, "replace_keys", lambda *a, **k: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.raw_retention(spark, sf_dir, d("2024-02-20"))
    assert landing.read_landing(spark, made[-1]).selectExpr("min(run_date)").first()[0] == d("2024-02-10")
