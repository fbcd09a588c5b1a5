"""Pack lake rows back into response-shaped JSON documents: the inverse of unnesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.schemas import MEASURES

M = list(MEASURES)


def _field(name: str):
    return lambda x: x[name]


def pack_payloads(rows: DataFrame) -> DataFrame:
    """One document per (source, city): ``daily`` arrays aligned by position, by date.

    Rows sharing a date keep one position each, ordered by the measures
    ascending with NULLs first.  Structs are collected (not bare columns) so
    NULL cells keep their place in every array.
    """
    g = rows.groupBy("source", "city").agg(
        F.array_sort(F.collect_list(F.struct("date", *M))).alias("_r")
    )
    daily = F.struct(
        F.transform("_r", lambda x: F.date_format(x["date"], "yyyy-MM-dd")).alias("time"),
        *[F.transform("_r", _field(m)).alias(m) for m in M],
    )
    return g.select(
        "source",
        "city",
        F.to_json(F.struct(daily.alias("daily")), {"ignoreNullFields": "false"}).alias("payload"),
        F.size("_r").cast("int").alias("n_days"),
    )
