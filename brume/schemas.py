"""Declared schemas and the feed table.

Every reader in the library declares its schema instead of inferring it, so
that a file with a missing or extra column fails or fills with NULL in a
predictable way, and so that no job pays for an inference pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The three daily variables every lake row carries (°C, °C, mm).
MEASURES = ("temperature_2m_max", "temperature_2m_min", "precipitation_sum")

# Daily variable that some responses carry beyond the required three; the
# lake keeps it as an optional column.
EXTRA_MEASURES = ("windspeed_10m_max",)

ALL_MEASURES = MEASURES + EXTRA_MEASURES

# Geographic columns copied from each response onto its rows.
GEO_COLUMNS = ("longitude", "latitude", "altitude")

ARCHIVE = "archive"
FORECAST = "forecast"

LOCATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

RAW = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The response document as the library reads it.  ``daily`` is parsed as a
# map so that absent, extra and empty variables stay visible, and its cells
# keep the type the JSON gives them, so that text is told from a number and one bad
# cell never fails a whole document.
PAYLOAD = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("daily", T.MapType(T.StringType(), T.ArrayType(T.VariantType()))),
    ]
)

_MEASURE_FIELDS = [T.StructField(m, T.DoubleType()) for m in MEASURES]
_GEO_FIELDS = [T.StructField(g, T.DoubleType()) for g in GEO_COLUMNS]

# The lake as this library writes it: the columns older loads wrote, plus the optional
# extra variable.
LAKE = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("source", T.StringType()),
        *_MEASURE_FIELDS,
        T.StructField("windspeed_10m_max", T.DoubleType()),
        *_GEO_FIELDS,
    ]
)
LAKE_COLUMNS = tuple(f.name for f in LAKE.fields)

# The existing lake as older loads left it, without the optional variable.
LEGACY_LAKE = T.StructType([f for f in LAKE.fields if f.name != "windspeed_10m_max"])
LEGACY_LAKE_COLUMNS = tuple(f.name for f in LEGACY_LAKE.fields)

SERVING = T.StructType(
    [T.StructField("date", T.DateType()), T.StructField("city", T.StringType()), *_MEASURE_FIELDS]
)
SERVING_COLUMNS = tuple(f.name for f in SERVING.fields)

LOAD_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("job", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
    ]
)

REQUEST = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("daily", T.StringType()),
        T.StructField("timezone", T.StringType()),
    ]
)

SCHEMAS = {
    "locations": LOCATIONS,
    "raw_payloads": RAW,
    "weather_lake": LEGACY_LAKE,
    "load_runs": LOAD_RUNS,
}


@dataclass(frozen=True)
class Feed:
    """One upstream feed: where to fetch it and which days a run asks for.

    ``start_offset`` and ``end_offset`` are days relative to the run date,
    both inclusive.  ``priority`` orders feeds when both give a row for the
    same (date, city): the lower number wins.
    """

    name: str
    endpoint: str
    start_offset: int
    end_offset: int
    priority: int


# The two public endpoints of the weather service and their windows: the
# forecast covers the run date and the seven days after it (eight days), the
# archive the thirty days before the run date.
FEEDS = (
    Feed(ARCHIVE, "https://archive-api.open-meteo.com/v1/archive", -30, -1, 0),
    Feed(FORECAST, "https://api.open-meteo.com/v1/forecast", 0, 7, 1),
)

# Request parameters that do not vary by location.
REQUEST_TIMEZONE = "Europe/Paris"
REQUEST_DAILY = ",".join(MEASURES)
