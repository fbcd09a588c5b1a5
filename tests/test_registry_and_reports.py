"""Slugs, registry checks, fan-out windows and the three published reports."""

from __future__ import annotations

import pytest

from brume.operators import audit, reports
from brume.sources.registry import SlugCollisionError, checked_registry, slug_collisions
from tests.helpers import d, lake_df, locations_df


def test_slug_keeps_accents_hyphens_and_spaces(spark):
    # Invented registry names.
    loc = locations_df(spark, [("Le Havre", 1.0, 1.0), (" Nîmes", 1.0, 1.0), ("Saint-Étienne", 1.0, 1.0),
                                ("Mont  Sec", None, 2.0)])
    got = {r["city"]: r["slug"] for r in checked_registry(loc).collect()}
    assert got == {"Le Havre": "le_havre", " Nîmes": "_nîmes", "Saint-Étienne": "saint-étienne",
                   "Mont  Sec": "mont__sec"}


def test_colliding_slugs_fail_naming_them(spark):
    loc = locations_df(spark, [("Port Neuf", 1.0, 1.0), ("port_neuf", 2.0, 2.0), ("Brest", 3.0, 3.0)])
    with pytest.raises(SlugCollisionError, match="port_neuf"):
        checked_registry(loc).collect()
    rows = slug_collisions(loc).collect()
    assert [(r["slug"], r["n_names"], r["names"]) for r in rows] == [("port_neuf", 2, ["Port Neuf", "port_neuf"])]


@pytest.mark.parametrize(
    "run,fc,ar",
    [
        ("2024-01-23", ("2024-01-23", "2024-01-30"), ("2023-12-24", "2024-01-22")),
        ("2024-03-01", ("2024-03-01", "2024-03-08"), ("2024-01-31", "2024-02-29")),
        ("2024-12-28", ("2024-12-28", "2025-01-04"), ("2024-11-28", "2024-12-27")),
    ],
)
def test_request_windows(spark, run, fc, ar):
    loc = locations_df(spark, [("A", 1.0, 2.0), ("B", None, 2.0)])
    got = {r["source"]: (r["start_date"], r["end_date"]) for r in audit.request_fanout(loc, d(run)).collect()}
    assert got == {"forecast": (d(fc[0]), d(fc[1])), "archive": (d(ar[0]), d(ar[1]))}


def _merged(spark):
    # The merged rows of a small made-up run (after archive-first merging).
    rows = [
        ("2024-02-28", "port_neuf", "archive", 11.0, 3.0, 2.0),
        ("2024-02-29", "port_neuf", "archive", 12.5, 4.0, None),
        ("2024-02-28", "île-verte", "archive", 16.0, 6.5, 0.0),
        ("2024-02-29", "île-verte", "archive", None, None, None),
        ("2024-03-01", "port_neuf", "forecast", 14.0, 5.0, 4.0),
        ("2024-03-01", "île-verte", "forecast", 18.0, 7.0, 1.0),
        ("2024-03-01", "mont_sec", "forecast", 11.0, -2.5, None),
    ]
    return lake_df(spark, [(d(a), b, c, e, f, g, None, None, None) for a, b, c, e, f, g in rows])


def test_hottest_days_ties_by_date_then_city(spark):
    got = [(r["rank"], r["date"], r["city"], r["temperature_2m_max"]) for r in reports.hottest_days(_merged(spark)).collect()]
    assert got == [
        (1, d("2024-03-01"), "île-verte", 18.0),
        (2, d("2024-02-28"), "île-verte", 16.0),
        (3, d("2024-03-01"), "port_neuf", 14.0),
        (4, d("2024-02-29"), "port_neuf", 12.5),
        (5, d("2024-02-28"), "port_neuf", 11.0),
    ]


def test_mean_reports_rank_nulls_last(spark):
    pr = [(r["rank"], r["city"], r["mean_precipitation"]) for r in
          reports.avg_precipitation_by_city(_merged(spark)).orderBy("rank").collect()]
    assert pr == [(1, "port_neuf", 3.0), (2, "île-verte", 0.5), (3, "mont_sec", None)]
    mx = [(r["rank"], r["city"], r["mean_max"]) for r in
          reports.avg_max_temperature_by_city(_merged(spark)).orderBy("rank").collect()]
    assert mx == [(1, "île-verte", 17.0), (2, "port_neuf", 12.5), (3, "mont_sec", 11.0)]


def test_registry_csv_is_read_with_its_declared_types(spark, tmp_path):
    from brume.sources.registry import read_registry_csv

    # A made-up registry file with accents, a leading space and a missing coordinate.
    path = tmp_path / "cities.csv"
    path.write_text("city,lat,lon\nÎle-Verte,47.25,-1.5\n Nîmes,43.8367,4.3601\nMont  Sec,,2.0\n", encoding="utf-8")
    rows = {r["city"]: r for r in checked_registry(read_registry_csv(spark, str(path))).collect()}
    assert rows["Île-Verte"]["slug"] == "île-verte" and rows["Île-Verte"]["lon"] == -1.5
    assert rows[" Nîmes"]["slug"] == "_nîmes"
    assert rows["Mont  Sec"]["lat"] is None and rows["Mont  Sec"]["slug"] == "mont__sec"
