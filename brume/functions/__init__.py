"""Column expressions used across the library.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from brume.functions.dates import archive_window, feed_window, forecast_window, iso_day
from brume.functions.payload import (
    daily_keys,
    parse_payload,
    to_measure,
    to_text,
)
from brume.functions.text import partition_path, partition_value, slug

__all__ = [
    "archive_window",
    "daily_keys",
    "feed_window",
    "forecast_window",
    "iso_day",
    "parse_payload",
    "partition_path",
    "partition_value",
    "slug",
    "to_measure",
    "to_text",
]
