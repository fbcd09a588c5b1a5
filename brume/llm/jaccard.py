"""Groups of documents that are linked by the Jaccard similarity of their word shingles.

Two sets that reach the threshold differ in few shingles. So a document whose
shingles are mostly its own has no partner and leaves early. The others are
indexed by a prefix of their shingles, rarest first: rare shingles singly,
frequent ones in combinations of two, for which the prefix is extended so far
that linked documents share at least one entry. Pairs that share an entry are
then verified. Equal sets count once, and a pair is verified only if it would
join two groups, so a large group of copies costs a few pairs per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brume.llm import tables
from brume.llm.shingles import mix, shingle_hashes
from brume.operators.geo import connected_components

#: Longs of a parity sketch: bit i tells whether an odd number of shingles falls into class i.
_SKETCH = 16


def _ascii_lower(texts: pa.Array) -> list[bytes]:
    return [t.lower() for t in texts.cast(pa.binary()).to_pylist()]  # bytes.lower changes A to Z only


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for b in tables.slices(batches):
        hashes, bounds = shingle_hashes(_ascii_lower(b["text"]), words)
        yield b, [np.unique(hashes[i:j]) for i, j in zip(bounds, bounds[1:])]


def _misses(n: Column, percent: int) -> Column:
    """How many of its ``n`` shingles a document may lack in a partner."""
    return F.floor(n * (100 - percent) / F.lit(100))


def entries(ranked: list[tuple[int, int]], n: int, lone: int, percent: int, rare: int) -> list[int]:
    """Index entries of one document.

    ``ranked`` holds (documents with it, shingle) for its shared shingles, rarest
    first; ``n`` is its number of shingles and ``lone`` how many no other document has.
    Frequent shingles combine within classes, whose number follows the size band;
    near the lower edge of a band the document is indexed in the one below, too.
    """
    found = []
    for band in {n.bit_length(), (-(-n * percent // 100)).bit_length()}:
        classes, left = max(1, (1 << band) // 32), n * (100 - percent) // 100 - lone
        members: dict[int, list[int]] = {}
        for count, shingle in ranked:
            if left < 0:
                break
            if count <= rare:
                found.append(hash((band, shingle)))
                left -= 1
                continue
            own = members.setdefault(shingle % classes, [])
            left -= bool(own)  # each further one must be missing, too, for a class to have no combination in common
            own.append(shingle)
        found += [hash((band, a, b)) for own in members.values() for a, b in combinations(sorted(own), 2)]
    return found


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets may be similar enough, by their sizes and sketches (columns with those prefixes).

    Each class with different parity holds a shingle that only one of the two has,
    so no pair that is linked fails.
    """
    odd = [F.bit_count(F.col(f"{a}sketch")[i].bitwiseXOR(F.col(f"{b}sketch")[i])) for i in range(_SKETCH)]
    return sum(odd[1:], odd[0]) * (100 + percent) <= (F.col(f"{a}n") + F.col(f"{b}n")) * (100 - percent)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the similarity."""
    left, right = (sets.select(*(F.col(c).alias(f"{side}{c}") for c in ("id", "n", "sketch"))) for side in "ab")
    near = pairs.join(left, F.col("a") == F.col("aid")).join(right, F.col("b") == F.col("bid")).where(_may_link("a", "b", percent)).select("a", "b")
    whole = sets.select("id", "shingles")
    both = near.join(whole.toDF("a", "sa"), "a").join(whole.toDF("b", "sb"), "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return both.where(100 * common >= percent * (F.size("sa") + F.size("sb") - common)).select("a", "b")


def link_groups(docs: DataFrame, words: int = 5, percent: int = 80, rare: int = 32) -> DataFrame:
    """Group ``docs(doc_id, text)`` by links of at least ``percent`` percent similarity.

    Letters A-Z count as a-z. A text with fewer than ``words`` words is one shingle;
    one without words (or null) has none and links with nothing. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.
    Every link counts, whatever the size of a group. Other columns are ignored.
    """
    texts = docs.select("doc_id", tables.whole_text(docs).alias("text"))
    apart = max(1, 60 // (100 - percent))  # the first pass looks at one shingle in so many

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, found in _sets(batches, words):
            keys = [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None for s in found]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(keys, pa.int64())], names=["doc_id", "n", "key"])

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found in _sets(batches, words):
            keys = np.array([mix(s).sum(dtype=np.uint64) for s in found], np.uint64).view(np.int64)
            kept = [s[s % np.uint64(apart) == 0] for s in found]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64)), pa.array(np.repeat(keys, list(map(len, kept))))], names=["shingle", "key"])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, found in _sets(batches, words):
            sketches = []
            for s in found:
                parity = np.bincount((mix(s) % np.uint64(64 * _SKETCH)).astype(np.int64), minlength=64 * _SKETCH) & 1
                sketches.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(sketches, pa.list_(pa.int64())), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))],
                names=["id", "n", "sketch", "shingles"],
            )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, keys = [], []
            for row in b.to_pylist():
                own = set(entries([(x["count"], x["shingle"]) for x in row["ranked"]], row["n"], row["lone"], percent, rare))
                keys += own
                ids += [(row["lone"], row["id"])] * len(own)
            lone, ids = zip(*ids) if ids else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(lone, pa.int64())], names=["entry", "id", "lone"])

    with tables.scratch(docs.sparkSession) as own:
        sizes = tables.stage(texts.mapInArrow(measure, "doc_id long, n long, key long"), "set-sizes")
        seen = texts.mapInArrow(part, "shingle long, key long").groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("other"))
        lonely = seen.where(F.col("key") == F.col("other")).groupBy("key").agg(F.count(F.lit(1)).alias("lone"))
        first = sizes.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n"))
        alive = first.where("n > 1").join(lonely, "key", "left").where(F.coalesce("lone", F.lit(0)) <= _misses(F.col("n"), percent))
        sets = own.stage(texts.join(alive.select("doc_id"), "doc_id").mapInArrow(whole, "id long, n long, sketch array<long>, shingles array<long>"), "sets")

        each = sets.select("id", F.explode("shingles").alias("shingle"))
        counts = own.stage(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("count"), F.min("id").alias("id")), "shingle-counts")
        lonely = counts.where("count = 1").groupBy("id").agg(F.count(F.lit(1)).alias("lone"))
        left = sets.select("id", "n").join(lonely, "id", "left").select("id", "n", F.coalesce("lone", F.lit(0)).alias("lone"))
        left = own.stage(left.where(F.col("lone") <= _misses(F.col("n"), percent)), "candidates")
        ranked = (
            each.join(left, "id").join(counts.where("count > 1").select("shingle", "count"), "shingle")
            .groupBy("id").agg(F.first("n").alias("n"), F.first("lone").alias("lone"), F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        )
        posts = own.stage(ranked.mapInArrow(index, "entry long, id long, lone long"), "index")

        # The member with the fewest shingles of its own is most like the rest of its entry.
        middle = posts.groupBy("entry").agg(F.min(F.struct("lone", "id")).alias("_m"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
        stars = posts.join(middle.select("entry", F.col("_m.id").alias("m")), "entry").where("id != m")
        links = own.stage(_verified(stars.select(F.least("id", "m").alias("a"), F.greatest("id", "m").alias("b")).distinct(), sets, percent), "links")
        ids = posts.select("id").distinct()
        groups = own.stage(connected_components(ids, links), "groups")

        grouped = posts.select("entry", "id").join(groups, "id")
        mixed = grouped.groupBy("entry").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a != _b").select("entry")
        left, right = (
            grouped.join(mixed, "entry").join(sets.select("id", "n", "sketch"), "id").select(*(F.col(c).alias(f"{side}{c}") for c in ("entry", "id", "component", "n", "sketch")))
            for side in "ab"
        )
        apart = (F.col("aentry") == F.col("bentry")) & (F.col("acomponent") < F.col("bcomponent"))
        cross = left.join(right, apart & _may_link("a", "b", percent)).select(F.least("aid", "bid").alias("a"), F.greatest("aid", "bid").alias("b")).distinct()
        more = own.stage(_verified(cross, sets, percent), "more-links")
        groups = tables.stage(connected_components(ids, links.union(more)), "groups")

    kept = sizes.where("key IS NOT NULL").groupBy("key").agg(F.min("doc_id").alias("id"))
    named = kept.join(groups, "id", "left").select("key", F.coalesce("component", "id").alias("component_id"))
    return sizes.join(named, "key", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
