"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(name: Column | str) -> Column:
    """The folder-safe name of a city: lower case, each space turned into ``_``.

    Nothing else changes: accents, hyphens, leading and repeated spaces stay,
    so ``' Nîmes'`` gives ``'_nîmes'`` and ``'Saint-Étienne'`` gives
    ``'saint-étienne'``.  Each letter maps to one
    lower-case letter, whatever stands beside it.
    """
    c = F.col(name) if isinstance(name, str) else name
    return F.replace(F.lower(F.translate(c, "İΣ", "iσ")), F.lit(" "), F.lit("_"))


def partition_path(date: Column | str, city: Column | str) -> Column:
    """The ``date=<ISO day>/city=<slug>`` folder of a (date, city) key, for reports."""
    d = F.col(date) if isinstance(date, str) else date
    c = F.col(city) if isinstance(city, str) else city
    return F.format_string("date=%s/city=%s", F.date_format(d, "yyyy-MM-dd"), c)


def partition_value(path: Column | str, key: str) -> Column:
    """The value of folder ``<key>=<value>`` in a file path, percent-decoded; empty if absent."""
    value = F.regexp_extract(F.col(path) if isinstance(path, str) else path, f"/{key}=([^/]+)/", 1)
    for _ in range(2):  # folder names are escaped, and so is the path they stand in
        value = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return value
