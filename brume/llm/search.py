"""Exact search for the largest inner products, by groups of vectors of like length.

A first group, the longest vectors, gives each query a score to beat. Divided by the
query's length, it is the length that a vector needs at least: groups of shorter ones
are not searched for the query. In any other group the score, the query's length and
the group's greatest length make a local cosine threshold. If that is high, a
vector must also lie near the query in its largest coordinate, which rules out
most of them; if it is low, only vectors too short for the score are left out.
What remains is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.llm import tables

#: Rows of the first group for each result wanted, at least.
FIRST = 50


def candidates(lengths: np.ndarray, directions: np.ndarray, query: np.ndarray, beat: float) -> np.ndarray:
    """Vectors of a group (numbers) that may score ``beat`` or more with the query.

    ``lengths`` descend; ``directions`` are the vectors at length 1.
    """
    size = np.linalg.norm(query)
    if not len(lengths) or beat <= 0 or not size:
        return np.arange(len(lengths))
    cosine = beat / (size * lengths[0]) - 1e-9
    if cosine > 1:
        return np.arange(0)
    long = int(np.searchsorted(-lengths, -beat / size * (1 - 1e-9), side="right"))
    if cosine < 0.5:
        return np.arange(long)
    # A unit vector at this cosine is within an angle of the query, and so is each coordinate.
    focus = int(np.argmax(np.abs(query)))
    middle, reach = np.arccos(np.clip(query[focus] / size, -1, 1)), np.arccos(cosine)
    low, high = np.cos(min(np.pi, middle + reach)), np.cos(max(0.0, middle - reach))
    own = directions[:long, focus]
    return np.flatnonzero((own >= low - 1e-9) & (own <= high + 1e-9))


def _matrix(vectors: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20, group_rows: int = 8192, query_rows: int = 2048) -> DataFrame:
    """For each row of ``queries(vec_id, vector)`` the ``k`` rows of ``vectors(vec_id, vector)``
    with the largest inner product, without the query's own id; ties go to smaller ids.

    Vectors are arrays of whole numbers (products below 2**53); shorter ones count as
    filled with zeros. Rows with a null vector take no part. Groups have about
    ``group_rows`` rows; the first has many times ``k`` where the table does, whatever
    their lengths, so that every query gets a score to beat. Returns ``query_id, rank,
    vec_id, score``.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    rows = vectors.where("vector IS NOT NULL").select("vec_id", "vector", length.alias("length"))
    # Groups of like length, a power of 1.1 each, from the longest on; large ones are split by a hash.
    rows = rows.withColumn("class", F.floor(F.log(F.greatest("length", F.lit(1e-9))) / float(np.log(1.1))))
    starts, tops, longest = [], [], 0  # a class's first group and number of groups; each group's greatest length; rows in group 0
    for kind, n in sorted(rows.groupBy("class").count().collect(), reverse=True):  # one row per class of lengths
        start, parts = (0 if longest < min(FIRST * k, group_rows) else len(tops)), -(-n // group_rows)
        starts.append((kind, start, parts))
        longest += n // parts if start == 0 else 0
        tops += [1.1 ** (kind + 1) * (1 + 1e-9)] * (start + parts - len(tops))
    spark, schema = queries.sparkSession, "query_id long, vec_id long, score long"
    numbers = F.broadcast(spark.createDataFrame(starts, "class long, start long, parts long"))
    rows = rows.join(numbers, "class").select("vec_id", "vector", "length", (F.col("start") + F.pmod(F.xxhash64("vec_id"), "parts")).alias("group"))
    asked = queries.where("vector IS NOT NULL").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    blocks = int(asked.count() // query_rows + 1)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("long"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            own, wanted = left["vector"].to_pylist(), right["query"].to_pylist()
            width = max(map(len, own + wanted))
            group, ask = _matrix(own, width), _matrix(wanted, width)
            lengths = np.linalg.norm(group, axis=1)
            order = np.argsort(-lengths, kind="stable")
            group, lengths, ids = group[order], lengths[order], left["vec_id"].to_numpy()[order]
            directions = group / np.maximum(lengths, 1e-300)[:, None]
            for query, query_id, beat in zip(ask, right["query_id"].to_numpy(), right["beat"].to_pylist()):
                near = candidates(lengths, directions, query, -np.inf if beat is None else beat)
                near = near[ids[near] != query_id]
                scores = group[near] @ query
                top = np.lexsort((ids[near], -scores))[:k]
                out.append((np.full(len(top), query_id), ids[near][top], scores[top].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    def search(vectors: DataFrame, wanted: DataFrame) -> DataFrame:
        """Blocks of queries meet groups: both are dealt to their pairs."""
        return vectors.groupBy("group", "block").cogroup(wanted.groupBy("group", "block")).applyInArrow(best, schema)

    everywhere = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    first = asked.select("*", F.lit(0).cast("long").alias("group"), F.lit(None).cast("double").alias("beat"))
    found = search(rows.where("group = 0").withColumn("block", everywhere), first)
    if len(tops) > 1:
        found = tables.stage(found, "first-products")
        beat = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("_n"), F.min("score").cast("double").alias("beat")).where(F.col("_n") >= k)
        size = F.sqrt(F.aggregate("query", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
        least = F.when((F.col("beat") > 0) & (size > 0), F.col("beat") / size * (1 - 1e-9)).otherwise(0.0)
        asked = asked.join(beat.select("query_id", "beat"), "query_id", "left").withColumn("least", least)
        # Only vectors and groups that are long enough for a query of the block are sent to it.
        needs = F.broadcast(asked.groupBy("block").agg(F.min("least").alias("least")))  # one row per block
        sent = rows.where("group > 0").withColumn("block", everywhere).join(needs, "block").where("length >= least").drop("least")
        heights = F.broadcast(spark.createDataFrame([(g, top) for g, top in enumerate(tops)], "group long, top double"))  # one row per group
        dealt = asked.withColumn("group", F.explode(F.expr(f"sequence(1L, {len(tops) - 1}L)"))).join(heights, "group").where("top >= least")
        found = found.union(search(sent, dealt.select("query_id", "query", "block", "group", "beat")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
