"""Unnest response documents into typed daily rows, one per array position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.functions.dates import iso_day
from brume.functions.payload import to_measure, to_text
from brume.schemas import ALL_MEASURES

DAY_COLUMNS = ("position", "date", *ALL_MEASURES, "longitude", "latitude", "altitude")


def unnest(
    docs: DataFrame,
    keep: tuple[str, ...] = ("source", "run_date", "city", "fetched_at"),
    measures: Sequence[str] = ALL_MEASURES,
) -> DataFrame:
    """One row per position (from 0) of ``daily.time`` of each parsed document.

    ``date`` is the ISO day the time text begins with.  Each of ``measures`` is the
    number at that position, NULL for null, text, NaN or an absent array.
    Longitude, latitude and altitude (the document's elevation) repeat on
    every row.  Documents without daily data and empty arrays give no rows;
    a day listed twice gives two rows.  An array whose length differs from
    ``daily.time`` raises.

    Each document's arrays are typed once (``transform``), zipped by position
    and expanded with ``inline``, so the generated rows carry only scalars,
    never a copy of the document.
    """
    rows = docs.select(*keep, *geography(), F.inline(day_cells(measures)))
    return typed_days(rows, keep, measures)


def geography() -> list[F.Column]:
    """Longitude, latitude and altitude of a parsed document."""
    return [F.col("doc.longitude").alias("longitude"), F.col("doc.latitude").alias("latitude"), F.col("doc.elevation").alias("altitude")]


def day_cells(measures: Sequence[str] = ALL_MEASURES) -> F.Column:
    """The days of a parsed document as an array: ``position``, the time text ``t`` and the measures.

    NULL without daily data.  That is part of the expression because a filter would be
    moved below the parsing and parse each document again for every condition.
    """
    daily = F.col("doc.daily")
    n = F.size(daily["time"])

    def typed(m: str) -> F.Column:
        arr = daily[m]
        checked = F.when(
            arr.isNotNull() & (F.size(arr) != n),
            F.raise_error(F.lit(f"daily arrays of unequal length: {m}")),
        ).otherwise(arr)
        return F.coalesce(F.transform(checked, to_measure), F.array_repeat(F.lit(None).cast("double"), n))

    zipped = F.arrays_zip(
        F.sequence(F.lit(0), n - 1).alias("position"),
        F.transform(daily["time"], to_text).alias("t"),
        *[typed(m).alias(m) for m in measures],
    )
    has_days = daily.isNotNull() & (F.size(daily) > 0) & (F.coalesce(n, F.lit(0)) > 0)
    return F.when(has_days, zipped)


def typed_days(rows: DataFrame, keep: Sequence[str], measures: Sequence[str] = ALL_MEASURES) -> DataFrame:
    """Daily rows from the elements of ``day_cells``, with the day as a date."""
    return rows.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        iso_day("t").alias("date"),
        *[F.col(f"`{m}`") for m in measures],
        "longitude",
        "latitude",
        "altitude",
    )
