"""Judge page captures by the URL lists that held when they were fetched.

Lists change: each dated entry puts a domain on a list or takes it off. Entries
become validity intervals, and an as-of join finds those that hold at the time of
each capture, for its host and the domains above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user and port; null if there is none."""
    found = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(F.lower(found), F.lit(".")), F.lit(""))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals ``(list, domain, since, until)`` from ``entries(list, domain, listed, at)``.

    An entry with ``listed`` true holds from ``at`` until the domain's next entry on the
    same list; ``until`` is null while it holds. Of entries at the same time, one that
    takes the domain off counts. Entries with a null field are ignored.
    """
    rows = entries.select("list", F.lower("domain").alias("domain"), "listed", "at").na.drop()
    rows = rows.groupBy("list", "domain", "at").agg(F.min("listed").alias("listed"))
    following = F.lead("at").over(Window.partitionBy("list", "domain").orderBy("at"))
    return rows.withColumn("until", following).where("listed").select("list", "domain", F.col("at").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures(page_id, url, fetched_at)`` with ``host``, ``blocked`` and ``hits``: the
    list entries that held at ``fetched_at`` (list, domain, since), sorted.

    Every capture stays, repeated ones too. One without a host or time is not blocked.
    Each host and time is looked up once, however many captures share it.
    """
    rows = captures.select("page_id", "url", "fetched_at", host(F.col("url")).alias("host"))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = rows.where("host IS NOT NULL AND fetched_at IS NOT NULL").select("host", "fetched_at").distinct().withColumn("domain", F.explode(above))
    held = validity(entries)
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = asked.join(held, (asked["domain"] == held["domain"]) & active).groupBy("host", "fetched_at").agg(F.sort_array(F.collect_set(F.struct("list", held["domain"], "since"))).alias("hits"))
    judged = rows.join(hits, ["host", "fetched_at"], "left")
    return judged.select("page_id", "url", "fetched_at", "host", F.col("hits").isNotNull().alias("blocked"), F.coalesce("hits", F.array().cast(hits.schema["hits"].dataType)).alias("hits"))
