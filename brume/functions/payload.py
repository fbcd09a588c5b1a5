"""Expressions over the landed JSON response documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brume.schemas import PAYLOAD

# FAILFAST turns a truncated or malformed document into a job error instead
# of a silent NULL row.
_JSON_OPTIONS = {"mode": "FAILFAST"}


def parse_payload(payload: Column | str) -> Column:
    """Parse a response into ``struct<latitude, longitude, elevation, daily>``.

    ``daily`` is a map from variable name to an array of JSON cells, which
    :func:`to_measure` and :func:`to_text` turn into columns' values.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, PAYLOAD, _JSON_OPTIONS)


def daily_keys(daily: Column) -> Column:
    """Sorted variable names of ``daily`` other than ``time``; empty when NULL."""
    keys = F.coalesce(F.map_keys(daily), F.array().cast("array<string>"))
    return F.array_sort(F.array_remove(keys, "time"))


def sent_variables(payload: Column | str) -> Column:
    """``daily_keys`` of a response that is still text, without its cells; empty for a malformed one."""
    return daily_keys(F.from_json(payload, "daily map<string, string>")["daily"])


def to_measure(cell: Column) -> Column:
    """The number in a JSON cell; NULL for null, text (``"7.5"`` too), true, false and anything nested."""
    value = F.try_variant_get(cell, "$", "double")
    number = ~F.schema_of_variant(cell).isin("STRING", "BOOLEAN") & (F.abs(value) < float("inf"))
    return F.when(number, value)


def to_text(cell: Column) -> Column:
    """The text in a JSON cell; NULL for null."""
    return F.try_variant_get(cell, "$", "string")


def cell_is_bad(cell: Column) -> Column:
    """True for a cell that holds something, but no number."""
    return ~F.is_variant_null(cell) & to_measure(cell).isNull()
