"""Audit how text filters act on each other in every order.

Each filter leaves a table with the keys of the rows that fail it. A left-semi join
with one filter's table finds its failing rows, and left-anti joins with the others'
drop those that are gone before its turn. So one pass gives, for every set of filters
that may come first, what a filter still removes. Texts are read once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm import tables

KEY = ["id", "digest"]


def text_filters(text: Column) -> dict[str, Column]:
    """What fails a text: under 200 words (A), under half of them different (B), over 2 percent
    capital letters (C), a sign of markup or code (D). Words lie between ASCII white space."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """What each filter does in every order of all filters, for each part of ``rows``.

    ``rows`` holds ``id``, ``digest``, ``part``, ``good`` and ``toxic`` (both boolean);
    ``failing`` gives for each filter's name the ``id`` and ``digest`` of the rows that
    fail it. Keys must not be null; rows with the same key count one by one. Returns
    ``part``, ``filter_order`` (the names in a row), ``step`` (from 1) and, for that
    step's filter: ``kept`` after it, ``removed`` by it, ``redundant`` (fail it, but gone
    before), ``unique_fails`` (fail nothing else), ``good_lost``, ``toxic_lost`` and
    ``shapley`` (removed by it, summed over all orders). No rows give no parts.
    """
    names = sorted(failing)
    removed = rows.groupBy("part").agg(F.lit("").alias("filter"), F.lit(0).alias("before"), F.count(F.lit(1)).alias("n"), F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    for name in names:
        left = rows.join(failing[name].hint("merge"), KEY, "left_semi").withColumn("before", F.lit(0))
        for bit, other in enumerate(names):
            if other != name:
                gone = failing[other].select(*(F.col(k).alias(f"_{k}") for k in KEY)).hint("merge")
                left = left.withColumn("before", F.explode(F.array("before", F.col("before") + (1 << bit))))
                same = (F.col("id") == F.col("_id")) & (F.col("digest") == F.col("_digest"))
                left = left.join(gone, same & (F.col("before") >= 1 << bit), "left_anti")
        sums = (F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
        removed = removed.union(left.groupBy("part", "before").agg(*sums).select("part", F.lit(name), "before", "n", "good", "toxic"))

    def every_order(part: pd.DataFrame) -> pd.DataFrame:
        counts = {(r.filter, r.before): (r.n, r.good, r.toxic) for r in part.itertuples()}
        rest = {name: sum(1 << b for b, other in enumerate(names) if other != name) for name in names}
        weight = [factorial(k) * factorial(len(names) - 1 - k) for k in range(len(names))]
        shares = {name: sum(weight[before.bit_count()] * x[0] for (f, before), x in counts.items() if f == name) for name in names}
        found = []
        for order in permutations(names):
            kept, before = counts["", 0][0], 0
            for step, name in enumerate(order, 1):
                n, good, toxic = counts.get((name, before), (0, 0, 0))
                kept -= n
                fails, alone = (counts.get((name, b), (0,))[0] for b in (0, rest[name]))
                found.append((part["part"].iloc[0], "".join(order), step, kept, n, fails - n, alone, good, toxic, shares[name]))
                before |= 1 << names.index(name)
        return pd.DataFrame(found)

    # One group holds a row for each filter and set of filters before it, however large the part.
    return removed.groupBy("part").applyInPandas(every_order, "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long")


def audit_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``audit`` of ``text_filters`` and E, texts that a smaller ``doc_id`` has too, for
    each ``source`` of ``docs(doc_id, text, source)``, with ``labels(doc_id, quality, toxic)``.

    A null text or source counts as empty, a null ``doc_id`` as the smallest and without
    labels. If an id has several labels, one of good quality or toxic is enough. Other
    columns are ignored.
    """
    text = tables.whole_text(docs)
    with tables.scratch(docs.sparkSession) as own:
        facts = docs.select(
            F.coalesce("doc_id", F.lit(-(2**63))).alias("id"),
            F.unhex(F.md5(text.cast("binary"))).alias("digest"),
            F.coalesce("source", F.lit("")).alias("part"),
            *(fails.alias(name) for name, fails in text_filters(text).items()),
        )
        facts = own.stage(facts, "filter-facts")
        first = facts.groupBy("digest").agg(F.min("id").alias("id"))
        failing = {name: own.stage(facts.where(name).select(*KEY), f"failing-{name}") for name in "ABCD"}
        failing["E"] = own.stage(facts.select(*KEY).join(first.hint("merge"), KEY, "left_anti"), "failing-E")
        known = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
        rows = own.stage(facts.select(*KEY, "part").join(known.hint("merge"), "id", "left"), "audited-rows")
        return tables.stage(audit(rows, failing), "filter-audit")
