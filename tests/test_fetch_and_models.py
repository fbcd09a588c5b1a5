"""The distributed fetch with an in-process transport, and the models on held-out days."""

from __future__ import annotations

import json
from functools import partial
from types import SimpleNamespace

import pytest
from brume.operators.unnest import unnest
from brume.operators.snapshots import current_snapshots, documents
from brume.plans import ingest
from brume.sources import fetch, hadoop, landing
from brume.sources.tables import read_table
from brume.workspace import new_folder
from tests.helpers import d, locations_df


class FakeTransport:
    """Answers like the weather service with an invented one-day document; fails for one city."""

    def __call__(self, url: str, request: dict):
        if "latitude=9.0" in url:
            return 503, "unavailable"
        return 200, json.dumps({"latitude": 1.0, "longitude": 2.0, "daily": {"time": ["2024-03-01"],
                                "temperature_2m_max": [1.0], "temperature_2m_min": [0.0], "precipitation_sum": [0.0]}})


def test_fetch_records_each_request_and_failures(spark):
    loc = locations_df(spark, [("A", 1.0, 2.0), ("B", 9.0, 2.0), ("C", None, 1.0)])
    t = FakeTransport()

    def fetcher(reqs):
        return fetch.fetch(reqs, transport=t, parallelism=2, backoff=0)

    root = new_folder(spark, "test-landing")
    res = ingest.ingest_snapshots(spark, loc, d("2024-03-01"), root, fetcher=fetcher)
    assert (res.landed, res.failed) == (2, 2)
    landed = landing.read_landing(spark, root).collect()
    assert {(r["source"], r["city"]) for r in landed} == {("archive", "a"), ("forecast", "a")}
    errs = spark.read.parquet(res.failures_path).collect()
    assert {r["city"] for r in errs} == {"b"} and all(r["error"] == "HTTP 503" for r in errs)


def test_failed_requests_stop_the_run_before_the_lake(spark):
    loc = locations_df(spark, [("A", 1.0, 2.0), ("B", 9.0, 2.0)])
    lake_root = new_folder(spark, "test-lake")
    fetcher = partial(fetch.fetch, transport=FakeTransport(), backoff=0)
    with pytest.raises(ingest.FetchFailedError):
        ingest.daily_run(spark, loc, d("2024-03-01"), new_folder(spark, "test-landing"), lake_root, fetcher=fetcher)
    assert not hadoop.exists(spark, lake_root)


def test_a_request_is_asked_again_unless_refused():
    # Made-up answers: busy, broken off, then whole; and a refusal.
    answers = iter([(429, "wait"), (200, '{"daily": {'), (200, '{"daily": {}}')])
    assert fetch.ask(lambda url, request: next(answers), "", {}, 3, 0) == (200, '{"daily": {}}', None)
    answers = iter([(400, "no")])
    assert fetch.ask(lambda url, request: next(answers), "", {}, 3, 0) == (400, None, "HTTP 400")


def test_http_transport_keeps_its_connection_until_it_fails(monkeypatch):
    opened = []

    class Connection:
        """Made-up connection that breaks at its third request."""

        def __init__(self, host, timeout):
            opened.append(host)
            self.asked = 0

        def request(self, method, path):
            self.asked += 1
            if self.asked == 3:
                raise ConnectionResetError("closed")

        def getresponse(self):
            return SimpleNamespace(status=200, read=lambda: b"{}")

    monkeypatch.setattr(fetch.http.client, "HTTPSConnection", Connection)
    transport = fetch.HttpTransport()
    for _ in range(4):
        assert fetch.ask(transport, "https://weather.invalid/v1?x=1", {}, 1, 0) == (200, "{}", None)
    assert opened == ["weather.invalid"] * 2


def test_request_url_carries_the_window(spark):
    from brume.operators.audit import request_fanout

    row = request_fanout(locations_df(spark, [("A", 1.5, -2.0)]), d("2024-03-01")).where("source='forecast'").first()
    url = fetch.request_url("https://example.invalid/v1/forecast", row.asDict())
    assert "start_date=2024-03-01" in url and "end_date=2024-03-08" in url
    assert "timezone=Europe%2FParis" in url and "latitude=1.5" in url


def _days(spark, sf_dir):
    return unnest(documents(current_snapshots(read_table(spark, sf_dir, "raw_payloads"))))
