"""Remove blocks of lines that an earlier document already has.

Documents that share a run of lines long enough to go are compared: the first
document with the run and each later one. Patience diff aligns their lines, and
aligned blocks go from the later document. What is left is aligned again, since a
diff follows one order only and blocks may have moved. The first document keeps its
lines, so each removed line stays somewhere. Of documents with all lines equal only
the first is compared with others, so a group of copies costs no more than one document.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm import tables


#: Letters of scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Han.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def count_words(line: str) -> int:
    """Words between white space; in scripts without spaces, two letters more count as a word."""
    return len(line.split()) + (0 if line.isascii() else len(_UNSPACED.findall(line)) // 2)


def aligned(a: list, b: list) -> list[tuple[int, int]]:
    """Places in ``a`` and ``b`` of the lines that patience diff aligns, ascending."""
    found, parts = [], [(0, len(a), 0, len(b))]
    while parts:
        i, i_end, j, j_end = parts.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        at = {x: k for k, x in enumerate(b[j:j_end], j) if in_b[x] == 1 and in_a[x] == 1}
        # The longest run of such lines that ascends in both.
        tops, ends, before = [], [], {}
        for k, x in enumerate(a[i:i_end], i):
            if x in at:
                pile = bisect_left(tops, at[x])
                tops[pile:pile + 1], ends[pile:pile + 1] = [at[x]], [(k, at[x])]
                before[k, at[x]] = ends[pile - 1] if pile else None
        pair, chain = ends[-1] if ends else None, []
        while pair:
            chain.append(pair)
            pair = before[pair]
        if chain:
            marks = [(i, j), *reversed(chain), (i_end, j_end)]
            parts += [(x, x2, y, y2) for (x, y), (x2, y2) in zip(marks, marks[1:])]
    return sorted(found)


def blocks(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last place in the second document of each run without gaps."""
    runs = []
    for k, (i, j) in enumerate(pairs):
        if k and pairs[k - 1] == (i - 1, j - 1):
            runs[-1] = (runs[-1][0], j)
        else:
            runs.append((j, j))
    return runs


def common_blocks(old: list[int], new: list[int], words: list[int], least: int, shared: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last places in ``new`` of the blocks with ``least`` words or more that ``old`` has, too.

    The lines are aligned, and again without what has gone, until a diff finds no block. Runs of
    ``shared`` that are still there lie across the diff's order; each is aligned with its own place.
    """
    rest, found = list(new), []

    def take(pairs: list[tuple[int, int]]) -> bool:
        own = [(a, z) for a, z in blocks(pairs) if sum(words[a : z + 1]) >= least]
        for a, z in own:
            rest[a : z + 1] = [None] * (z + 1 - a)
        found.extend(own)
        return bool(own)

    while take(aligned(old, rest)):
        pass
    for a, z in shared:
        if any(x is not None for x in rest[a : z + 1]):
            run = new[a : z + 1]
            at = next((i for i, x in enumerate(old) if x == run[0] and old[i : i + len(run)] == run), None)
            if at is not None:
                take([(at + i, a + j) for i, j in aligned(old[at : at + len(run)], run)])
    return sorted(found)


def shortest_runs(words: list[int], least: int) -> list[tuple[int, int]]:
    """First and last places of the shortest runs of lines with ``least`` words that start or
    end at each line with words. Those inside a block cover all its lines with words."""
    total, found = [0, *accumulate(words)], set()
    for i, n in enumerate(words):
        if n:
            end, start = bisect_left(total, total[i] + least), bisect_right(total, total[i + 1] - least) - 1
            if end < len(total):
                found.add((i, end - 1))
            if start >= 0:
                found.add((start, i))
    return sorted(found)


def remove_common_blocks(docs: DataFrame, block_words: int = 20) -> DataFrame:
    """Delete from each text of ``docs(doc_id, text)`` the blocks of lines that an earlier
    document (smaller ``doc_id``; equal ids by text) has, line after line.

    Lines are compared without white space at their ends. A block goes if it has
    ``block_words`` words or more (see ``count_words``), however many documents have it. Returns ``doc_id``, ``text``, ``n_lines``,
    ``n_removed`` and ``earlier`` (ids of the documents that have the blocks; for a copy,
    the first document with the same lines). A null text stays null. Other columns are ignored.
    """
    rows = docs.select("doc_id", "text", F.struct(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64("text").alias("digest")).alias("key"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches):
            lines = [[x.strip() for x in t.split("\n")] for t in b["text"].to_pylist()]
            digests = [np.array([xxhash.xxh3_64_intdigest(x) - 2**63 for x in own], np.int64) for own in lines]
            words = [[count_words(x) for x in own] for own in lines]
            runs = [shortest_runs(own, block_words) for own in words]
            yield pa.RecordBatch.from_arrays(
                [
                    b["key"],
                    pa.array([xxhash.xxh3_128_digest("\n".join(own)) for own in lines], pa.binary()),
                    pa.array(digests, pa.list_(pa.int64())),
                    pa.array(words, pa.list_(pa.int32())),
                    pa.array([[xxhash.xxh3_64_intdigest(own[a : z + 1]) - 2**63 for a, z in at] for own, at in zip(digests, runs)], pa.list_(pa.int64())),
                    pa.array([[a for a, _ in at] for at in runs], pa.list_(pa.int32())),
                    pa.array([[z for _, z in at] for at in runs], pa.list_(pa.int32())),
                ],
                names=["key", "whole", "lines", "words", "run", "start", "end"],
            )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, starts, ends, earlier = [], [], [], []
            for row in b.to_pylist():
                shared = sorted((s["start"], s["end"]) for s in row["shared"])
                for first, last in common_blocks(row["old"], row["lines"], row["words"], block_words, shared):
                    keys.append(row["key"])
                    starts.append(first)
                    ends.append(last)
                    earlier.append(row["first"]["id"])
            yield pa.RecordBatch.from_arrays([pa.array(keys, b["key"].type), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(earlier, pa.int64())], names=["key", "start", "end", "earlier"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches):
            texts, sizes, removed, earlier = [], [], [], []
            for text, spans in zip(b["text"].to_pylist(), b["blocks"].to_pylist()):
                lines = [] if text is None else text.split("\n")
                gone = {i for s in spans or [] for i in range(s["start"], s["end"] + 1)}
                texts.append(text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone))
                sizes.append(len(lines))
                removed.append(len(gone))
                earlier.append(sorted({s["earlier"] for s in spans or []}))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(texts, pa.string()), pa.array(sizes, pa.int32()), pa.array(removed, pa.int32()), pa.array(earlier, pa.list_(pa.int64()))],
                names=["doc_id", "text", "n_lines", "n_removed", "earlier"],
            )

    key = "key struct<id: long, digest: long>"
    with tables.scratch(docs.sparkSession) as own:
        lines = own.stage(rows.where("text IS NOT NULL").select("key", "text").mapInArrow(split, f"{key}, whole binary, lines array<long>, words array<int>, run array<long>, start array<int>, end array<int>"), "lines")
        sizes = lines.select("key", "whole", F.size("lines").alias("n"), F.aggregate("words", F.lit(0), lambda a, x: a + x).alias("size"))
        originals = own.stage(lines.groupBy("whole").agg(F.min("key").alias("first")), "originals")
        copies = sizes.join(originals, "whole").where((F.col("key") != F.col("first")) & (F.col("size") >= block_words))
        copies = copies.select("key", F.lit(0).alias("start"), (F.col("n") - 1).alias("end"), F.col("first.id").alias("earlier"))
        lines = own.stage(lines.drop("whole").join(originals.select(F.col("first").alias("key")), "key", "left_semi"), "different-lines")
        each = lines.select("key", F.explode(F.arrays_zip("run", "start", "end")).alias("x")).select("key", "x.*")
        first = each.groupBy("run").agg(F.min("key").alias("first"), F.max("key").alias("_last")).where("first != _last").select("run", "first")
        pairs = each.join(first, "run").where("key != first").groupBy("key", "first").agg(F.collect_set(F.struct("start", "end")).alias("shared"))
        old = lines.select(F.col("key").alias("first"), F.col("lines").alias("old"))
        spans = pairs.hint("merge").join(old, "first").hint("merge").join(lines.select("key", "lines", "words"), "key").mapInArrow(align, f"{key}, start int, end int, earlier long")
        spans = tables.stage(spans.union(copies).distinct().groupBy("key").agg(F.collect_list(F.struct("start", "end", "earlier")).alias("blocks")), "blocks")
    schema = "doc_id long, text string, n_lines int, n_removed int, earlier array<long>"
    return rows.join(spans.hint("merge"), "key", "left").select("doc_id", "text", "blocks").mapInArrow(cut, schema)
