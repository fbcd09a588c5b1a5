"""Pack documents into training sequences by patterns of lengths.

The histogram of piece lengths is fitted by patterns, each a few lengths that
fill a sequence exactly. Non-negative least squares finds how often each
pattern should repeat; the counts are rounded down and what remains is packed
best-fit, longest first. All of that works on the histogram, which has at most
one entry per length; pieces then take their places by their number among the
pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.llm import tables, tokens


def pieces(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """Encode ``docs`` and cut what is longer than ``size``; the first piece takes the odd length.

    Besides the pieces' columns come ``part`` and ``nth``: the task that made the
    piece and its number among that task's pieces of the same length.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = tokens.byte_pair_encoder(tokenizer).encode, TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in tables.slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids += end
                total = len(ids) // 4
                start, length = 0, total % size or size
                for piece in range(-(-total // size)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)]), part, seen[length]))
                    seen[length] += 1
                    start, length = start + length, size
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    rows = docs.select("doc_id", tables.whole_text(docs).alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def patterns(counts: np.ndarray, size: int, each: int = 12) -> np.ndarray:
    """Patterns of two and three lengths that fill a sequence exactly, as rows of
    three lengths (0: none): every pair, and per length the ``each`` triples whose
    scarcest length is most common."""
    have = np.flatnonzero(counts)
    have = have[(have > 0) & (have < size)]
    pairs = have[(2 * have >= size) & (counts[size - have] > 0)]
    found = [np.stack((pairs, size - pairs, np.zeros_like(pairs)), axis=1)]
    for a in have[3 * have >= size]:
        b = have[(have <= a) & (2 * have >= size - a) & (have < size - a)]
        c = size - a - b
        b, c = b[counts[c] > 0], c[counts[c] > 0]
        best = np.argsort(-np.minimum(counts[b], counts[c]), kind="stable")[:each]
        found.append(np.stack((np.full(len(best), a), b[best], c[best]), axis=1))
    return np.concatenate(found)


def fit(counts: np.ndarray, found: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeat counts ``x >= 0`` that bring the patterns' lengths closest to ``counts``
    in least squares (accelerated projected gradient)."""
    x = y = np.zeros(len(found))
    if not len(found):
        return x
    used = found > 0
    uses = np.bincount(found[used], minlength=len(counts))
    step, t = 1 / (3 * max(1, uses.max())), 1.0
    for _ in range(rounds):
        rest = np.bincount(found.ravel(), np.repeat(y, 3), len(counts)) - counts
        rest[0] = 0
        new, t2 = np.maximum(0, y - step * rest[found].sum(axis=1)), (1 + (1 + 4 * t * t) ** 0.5) / 2
        x, y, t = new, new + (t - 1) / t2 * (new - x), t2
    return x


def plan(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in them, how many such): every counted piece has one place."""
    left, done = counts.astype(np.int64).copy(), []
    if left[size]:
        done.append(((size,), int(left[size])))
        left[size] = 0
    found = patterns(left, size)
    share = fit(left.astype(float), found)
    for i in np.argsort(-share, kind="stable"):
        lengths = found[i][found[i] > 0]
        kinds, times = np.unique(lengths, return_counts=True)
        repeat = min(int(share[i]), int((left[kinds] // times).min()))
        if repeat > 0:
            left[kinds] -= repeat * times
            done.append((tuple(int(x) for x in lengths), repeat))
    room: dict[int, list] = defaultdict(list)  # open sequences by the room left in them
    for length in np.flatnonzero(left)[::-1].tolist():
        n = int(left[length])
        while n:
            free = min((r for r, open_ in room.items() if r >= length and open_), default=None)
            if free is None:
                # Open sequences for these pieces alone; later, shorter ones fill them up.
                fits = size // length
                if n >= fits:
                    lengths, repeat, n = (length,) * fits, n // fits, n % fits
                else:
                    lengths, repeat, n = (length,) * n, 1, 0
            else:
                lengths, repeat = room[free].pop()
                if repeat > n:
                    room[free].append((lengths, repeat - n))
                    repeat = n
                lengths, n = (*lengths, length), n - repeat
            room[size - sum(lengths)].append((lengths, repeat))
    return done + [x for open_ in room.values() for x in open_]


def places(planned: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: their first number, and the sequence,
    offset and count per sequence that the run takes, sorted by length and number."""
    rows, taken, sequence = [], defaultdict(int), 0
    for lengths, repeat in planned:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            times = lengths.count(length)
            rows.append((length, taken[length], sequence, offset, times))
            taken[length] += repeat * times
            offset += length * times
        sequence += repeat
    rows.sort()
    return dict(zip(("length", "first", "sequence", "offset", "times"), np.array(rows, np.int64).reshape(-1, 5).T))


def pack(docs: DataFrame, tokenizer: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    A document is its ids and ``end_id``; a null text counts as empty, so each
    document has a piece. Returns per piece ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``. Repeated ``doc_id`` values are packed as
    separate documents, other columns are ignored, an empty table gives no rows.
    """
    cut = tables.stage(pieces(docs, tokenizer, end_id, size), "pieces")
    per_task = cut.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    runs = places(plan(counts, size))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = per_task.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base"))
    numbered = cut.join(base, ["part", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("nth") + F.col("_base")).alias("number"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = 1 << 44  # more than the pieces of any length
        keys = runs["length"] * wide + runs["first"]
        for b in batches:
            length, number = b["length"].to_numpy(), b["number"].to_numpy()
            run = np.searchsorted(keys, length * wide + number, side="right") - 1
            nth, slot = np.divmod(number - runs["first"][run], runs["times"][run])
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(runs["sequence"][run] + nth), pa.array(runs["offset"][run] + slot * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
