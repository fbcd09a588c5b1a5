"""Builders for small made-up inputs used by the unit tests."""

from __future__ import annotations

import datetime as dt
import json

from brume.schemas import LEGACY_LAKE, LOCATIONS, RAW

T0 = dt.datetime(2024, 3, 1, 5, 0, 0)


def doc(days, tmax=None, tmin=None, precip=None, *, lat=47.25, lon=-1.5, elev=12.0, extra=None, daily=True):
    """A response document (invented values) as one JSON line."""
    d = {"latitude": lat, "longitude": lon}
    if elev is not None:
        d["elevation"] = elev
    if daily is True:
        dd = {"time": days}
        for k, v in (("temperature_2m_max", tmax), ("temperature_2m_min", tmin), ("precipitation_sum", precip)):
            if v is not None:
                dd[k] = v
        dd.update(extra or {})
        d["daily"] = dd
    elif daily is not False:
        d["daily"] = daily
    return json.dumps(d)


def raw_df(spark, rows):
    """rows: (source, run_date, city, fetched_at, payload)."""
    return spark.createDataFrame(rows, RAW)


def lake_df(spark, rows):
    """rows: (date, city, source, tmax, tmin, precip, lon, lat, alt)."""
    return spark.createDataFrame(rows, LEGACY_LAKE)


def locations_df(spark, rows):
    return spark.createDataFrame(rows, LOCATIONS)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
