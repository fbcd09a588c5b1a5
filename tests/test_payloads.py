"""Unnesting and validating response documents, one edge case at a time."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from brume.operators import snapshots as snap
from brume.operators.unnest import unnest
from tests.helpers import T0, d, doc, raw_df

RD = d("2024-03-01")


def _days(spark, payloads):
    rows = [("archive", RD, f"c{i}", T0, p) for i, p in enumerate(payloads)]
    return unnest(snap.documents(snap.current_snapshots(raw_df(spark, rows))))


def test_one_row_per_position_with_geo(spark):
    out = _days(spark, [doc(["2024-02-28", "2024-02-29"], [11.0, 12.5], [3.0, 4.0], [2.0, None])]).orderBy("position").collect()
    assert [r["date"] for r in out] == [d("2024-02-28"), d("2024-02-29")]
    assert [r["position"] for r in out] == [0, 1]
    assert out[1]["precipitation_sum"] is None and out[1]["temperature_2m_max"] == 12.5
    assert all(r["altitude"] == 12.0 and r["longitude"] == -1.5 for r in out)


@pytest.mark.parametrize("daily", [False, None, {}])
def test_document_without_daily_gives_no_rows(spark, daily):
    assert _days(spark, [doc([], daily=daily)]).count() == 0


def test_empty_arrays_give_no_rows(spark):
    assert _days(spark, [doc([], [], [], [])]).count() == 0


def test_text_nan_and_missing_cells_are_null(spark):
    # Made-up document with text cells where numbers belong.
    p = doc(["2024-02-28T00:00", "2024-02-29"], ["n/a", 5.0], ["NaN", None], None, elev=None)
    rows = _days(spark, [p]).orderBy("position").collect()
    assert rows[0]["date"] == d("2024-02-28")
    assert rows[0]["temperature_2m_max"] is None and rows[0]["temperature_2m_min"] is None
    assert rows[1]["temperature_2m_max"] == 5.0
    assert all(r["precipitation_sum"] is None and r["altitude"] is None for r in rows)


def test_numbers_in_quotes_are_text(spark):
    # Made-up cells of every JSON type.
    cells = ["7.5", 8.25, 3, None, True, [1], 1e3, "1e3"]
    p = doc(["2024-02-28"] * len(cells), cells, [0.0] * len(cells), [0.0] * len(cells))
    rows = _days(spark, [p]).orderBy("position").collect()
    assert [r["temperature_2m_max"] for r in rows] == [None, 8.25, 3.0, None, None, None, 1000.0, None]
    docs = snap.documents(snap.current_snapshots(raw_df(spark, [("archive", RD, "x", T0, p)])))
    assert snap.validation_report(docs).first()["bad_cells"] == 4


def test_extra_variable_is_kept(spark):
    p = doc(["2024-02-28"], [1.0], [0.0], [0.0], extra={"windspeed_10m_max": [7.5]})
    assert _days(spark, [p]).first()["windspeed_10m_max"] == 7.5


def test_day_listed_twice_gives_two_rows(spark):
    p = doc(["2024-02-28", "2024-02-28"], [1.0, 2.0], [0.0, 0.0], [0.0, 0.0])
    assert _days(spark, [p]).count() == 2


def test_unequal_lengths_raise(spark):
    p = doc(["2024-02-28", "2024-02-29"], [1.0], [0.0, 0.0], [0.0, 0.0])
    with pytest.raises(PySparkException, match="unequal length"):
        _days(spark, [p]).collect()


def test_truncated_json_raises(spark):
    p = doc(["2024-02-28"], [1.0], [0.0], [0.0])[:-5]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        _days(spark, [p]).collect()


def test_latest_fetched_line_wins_and_counts_repeats(spark):
    older = doc(["2024-02-28"], [1.0], [0.0], [0.0])
    newer = doc(["2024-02-28"], [9.0], [0.0], [0.0])
    rows = [
        ("archive", RD, "c", T0, older),
        ("archive", RD, "c", T0, older),
        ("archive", RD, "c", T0.replace(hour=9), newer),
    ]
    cur = snap.current_snapshots(raw_df(spark, rows)).collect()
    assert len(cur) == 1 and cur[0]["payload"] == newer and cur[0]["n_lines"] == 3


def test_validation_report(spark):
    payloads = [
        doc(["2024-02-28"], ["n/a"], ["NaN"], [1.0]),
        doc([], daily=None),
        doc([], [], [], []),
        doc(["2024-02-28"], [1.0], None, [0.0], extra={"windspeed_10m_max": [3.0]}),
    ]
    rows = [("forecast", RD, f"c{i}", T0, p) for i, p in enumerate(payloads)]
    rep = {r["city"]: r for r in snap.validation_report(snap.documents(snap.current_snapshots(raw_df(spark, rows)))).collect()}
    assert (rep["c0"]["status"], rep["c0"]["n_days"], rep["c0"]["bad_cells"]) == ("ok", 1, 2)
    assert rep["c1"]["status"] == "no_daily" and rep["c1"]["missing_measures"] == [
        "precipitation_sum", "temperature_2m_max", "temperature_2m_min"]
    assert rep["c1"]["variables"] == []
    assert (rep["c2"]["status"], rep["c2"]["n_days"]) == ("no_days", 0)
    assert rep["c3"]["missing_measures"] == ["temperature_2m_min"]
    assert rep["c3"]["variables"] == ["precipitation_sum", "temperature_2m_max", "windspeed_10m_max"]
