"""Find long byte strings that occur more than once in a corpus.

Every window of the wanted length has an anchor, its k-gram of smallest hash, so
equal windows meet at equal anchors. The windows of one anchor form a segment.
Segments that occur twice as a whole repeat in full; of the others only those
whose anchor occurs elsewhere can repeat in part, and these are indexed: a
run-compressed Burrows-Wheeler transform of the windows that meet, with samples
at run ends. A match that can't be extended to the left lies at such a run end,
so the matching statistics there give every long match. An anchor that many
different segments share is settled window by window instead, with counts that
combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm import tables
from brume.llm.shingles import _BYTE, mix

GRAM = 32
#: Positions in a slice of texts take so many low bits of an anchor's order.
_PLACE = 28


def anchors(texts: list[bytes], length: int) -> Iterator[tuple[int, int, int, int]]:
    """For each anchor in each text: number of the text, first and last start of its
    windows, and the anchor's hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    window = length - GRAM + 1
    if len(data) < length:
        return
    grams, step = _BYTE[data], 1
    factor = 0xD6E8FEB86659FD93
    while step < GRAM:
        grams = grams[:-step] * np.uint64(factor) + grams[step:]
        factor, step = factor * factor % 2**64, 2 * step
    grams = mix(grams)
    order = grams >> np.uint64(_PLACE) << np.uint64(_PLACE) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(order) // window) * window, np.iinfo(np.uint64).max)
    padded[: len(order)] = order
    blocks = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    best = (np.minimum(behind[:starts], ahead[window - 1 : window - 1 + starts]) & np.uint64((1 << _PLACE) - 1)).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    for i, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
        if b - a >= length:
            own = best[a : b - length + 1]
            cuts = np.flatnonzero(own[1:] != own[:-1]) + 1
            firsts, lasts = [0, *cuts.tolist()], [*(cuts - 1).tolist(), len(own) - 1]
            for first, last, gram in zip(firsts, lasts, grams[own[firsts]].view(np.int64).tolist()):
                yield i, first, last, gram


class SuffixRanks:
    """Order of all suffixes of byte strings by their first 4, 8, 16 and more letters."""

    def __init__(self, strings: list[bytes]):
        self.bounds = np.cumsum([0, *(len(s) + 1 for s in strings)])
        n = int(self.bounds[-1])
        self.text = np.frombuffer(b"\0".join([*strings, b"\0\0\0\0"]), np.uint8)
        self.left = np.append(np.repeat(self.bounds[1:] - 1, np.diff(self.bounds)) - np.arange(n), 0)  # letters up to the string's end
        # Each string ends in a sign of its own, before all letters.
        key = sum(np.where(self.left[:n] > i, self.text[i : n + i].astype(np.int64) + 1, 0) * 257 ** (3 - i) for i in range(4)) * (n + 1)
        short = np.flatnonzero(self.left[:n] < 4)
        key[short] += short + 1
        order = np.argsort(key, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = self._group_starts(key[order])
        self.ranks = {4: rank}
        while max(self.ranks) <= self.left.max(initial=0):
            size = max(self.ranks)
            self.ranks[2 * size] = self._doubled(self.ranks[size], size)
        self.whole = self.ranks[max(self.ranks)]

    @staticmethod
    def _group_starts(ranked: np.ndarray) -> np.ndarray:
        """For each value of a sorted array the place of the first equal one."""
        new = np.concatenate(([True], ranked[1:] != ranked[:-1]))
        return np.maximum.accumulate(np.where(new, np.arange(len(ranked)), 0))

    def _doubled(self, rank: np.ndarray, size: int) -> np.ndarray:
        """Ranks by twice as many letters; only suffixes that are not alone yet are sorted."""
        n = len(rank)
        live = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(live):
            return rank
        own = rank[live]
        key = own * (n + 1) + np.append(rank, 0)[np.minimum(live + size, n)]
        order = np.argsort(key, kind="stable")
        doubled = rank.copy()
        doubled[live[order]] = own[order] + self._group_starts(key[order]) - self._group_starts(own[order])
        return doubled

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common beginning of the suffixes at two places each."""
        done, top = np.zeros(len(a), np.int64), len(self.left) - 1
        for size in sorted(self.ranks, reverse=True):
            rank = np.append(self.ranks[size], -1)
            x, y = rank[np.minimum(a + done, top)], rank[np.minimum(b + done, top)]
            done[(x == y) & (x >= 0)] += size
        for _ in range(3):
            x, y = np.minimum(a + done, top), np.minimum(b + done, top)
            done[(self.text[x] == self.text[y]) & (self.left[x] > 0) & (self.left[y] > 0)] += 1
        return done


def _window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    factor = 0x9E3779B97F4A7C15
    powers, inverse, total = np.ones((3, len(text) + 1), np.uint64)
    np.cumprod(np.full(len(text), factor, np.uint64), out=powers[1:])
    np.cumprod(np.full(len(text), pow(factor, -1, 2**64), np.uint64), out=inverse[1:])
    total[0] = 0
    np.cumsum(_BYTE[text] * powers[:-1], out=total[1:])
    return mix((total[length:] - total[:-length]) * inverse[: len(total) - length])


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of the places in byte strings from which
    ``length`` bytes occur again.

    These places are in order of a hash of those bytes, then of the letters that follow.
    Kept are the runs' letters and samples at run ends: the last place of a run and the
    first of the next one, with the length that they share (their matching statistics).
    """

    def __init__(self, strings: list[bytes], length: int):
        self.bounds = np.cumsum([0, *map(len, strings)])
        text = np.frombuffer(b"".join(strings), np.uint8)
        sizes = np.maximum(0, np.diff(self.bounds) - length + 1)
        string = np.repeat(np.arange(len(strings)), sizes)
        offset = np.arange(len(string)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        place = self.bounds[string] + offset
        _, kind, times = np.unique(_window_hashes(text, length)[place] if len(place) else place, return_inverse=True, return_counts=True)
        again = times[kind] > 1
        string, offset, place, kind = string[again], offset[again], place[again], kind[again]
        used, own = np.unique(string, return_inverse=True)
        rest = SuffixRanks([strings[i][length:] for i in used])
        after = rest.bounds[own] + offset
        order = np.argsort(kind * (len(rest.left) + 1) + rest.whole[after], kind="stable")
        before = np.where(offset > 0, text[place - 1].astype(np.int16), -1)[order]
        change = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0))
        self.letters = before[np.concatenate(([0], change + 1))] if len(before) else before
        ends, starts = order[change], order[change + 1]
        same = kind[ends] == kind[starts]
        ends, starts = ends[same], starts[same]
        reach = length + rest.common(after[ends], after[starts])
        samples = np.concatenate((ends, starts))
        self.string, self.start, self.reach = string[samples], offset[samples], np.tile(reach, 2)

    def long_matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matches with another place that no byte before extends: number of the string,
        start and end. They cover every match of the index's length or more."""
        return self.string, self.start, self.start + self.reach


def _first_and_later(table: pa.Table, length: int) -> pa.Table:
    """Spans of the windows that occur again among the segments of ``table``, found by their
    index: ``stays`` where a window comes first, by id, digest and place."""
    table = table.sort_by([(c, "ascending") for c in ("id", "digest", "first")]).combine_chunks()
    strings = table["bytes"].to_pylist()
    bytes_before = np.cumsum([0, *map(len, strings)])
    sizes = np.diff(bytes_before) - length + 1
    before = np.cumsum([0, *sizes])  # windows before each segment
    string, start, end = RunLengthIndex(strings, length).long_matches()
    copied = np.flatnonzero(table["n"].to_numpy() > 1)
    marks = np.zeros(before[-1] + 1, np.int64)
    np.add.at(marks, np.concatenate((before[string] + start, before[copied])), 1)
    np.add.at(marks, np.concatenate((before[string] + end - length + 1, before[copied + 1])), -1)
    again = np.flatnonzero(np.cumsum(marks)[:-1] > 0)

    own = np.repeat(np.arange(len(strings)), sizes)
    hashes = _window_hashes(np.frombuffer(b"".join(strings), np.uint8), length)
    _, first = np.unique(hashes[again + (bytes_before - before)[own[again]]], return_index=True)
    kind = np.zeros(before[-1], np.int8)
    kind[again] = 1
    kind[again[first]] = 2
    cuts = np.flatnonzero((kind[1:] != kind[:-1]) | (own[1:] != own[:-1])) + 1
    starts, ends = np.concatenate(([0], cuts)), np.concatenate((cuts, [len(kind)]))
    found = kind[starts] > 0
    starts, ends = starts[found], ends[found]
    segment = own[starts]
    place = table["first"].to_numpy()[segment] - before[segment]
    columns = [table["id"].take(pa.array(segment)), table["digest"].take(pa.array(segment)), pa.array(place + starts), pa.array(place + ends - 1 + length), pa.array(kind[starts] == 2)]
    return pa.table(columns, names=["id", "digest", "start", "end", "stays"])


def repeated_spans(texts: DataFrame, own: tables.Scratch, length: int, most: int = 4096, shard_bytes: int = 1 << 20, keep_first: bool = False) -> DataFrame:
    """Spans ``(id, digest, start, end, stays)`` of ``texts(id, digest, text)`` that cover
    exactly the bytes in strings of ``length`` bytes that start anywhere else, too.

    With ``keep_first``, ``stays`` is true for the spans of strings that come first, by id,
    digest and place; it is false for all others. ``most`` bounds the different segments of
    one anchor that are indexed together; beyond it, windows are counted. ``length`` is
    from 32 to 1039.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches):
            raw = b["text"].cast(pa.binary()).to_pylist()
            rows = [(i, a, z, gram, xxhash.xxh3_64_intdigest(raw[i][a : z + length]) - 2**63) for i, a, z, gram in anchors(raw, length)]
            if rows:
                i, *rest = (np.array(c, np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays([b["id"].take(pa.array(i)), b["digest"].take(pa.array(i)), *map(pa.array, rest)], names=["id", "digest", "first", "last", "gram", "segment"])

    segments = own.stage(texts.mapInArrow(find, "id long, digest long, first long, last long, gram long, segment long"), "segments")
    kinds = segments.groupBy("gram", "segment").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "digest", "first", "last")).alias("one"))
    kinds = own.stage(kinds, "segment-kinds")
    met = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("_least")).where("kinds > 1" if keep_first else "kinds > 1 AND _least = 1").select("gram", "kinds")
    span = ("id", "digest", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    if keep_first:
        # The first segment of a kind stays, unless others share its anchor: then its windows are compared with theirs.
        again = kinds.where("n > 1").join(met, "gram", "left").select("gram", "segment", "one", "kinds")
        whole = segments.join(again, ["gram", "segment"]).select(*span, (F.struct("id", "digest", "first", "last") == F.col("one")).alias("stays"), "kinds")
        whole = whole.where("NOT stays OR kinds IS NULL").drop("kinds")
    else:
        whole = segments.join(kinds.where("n > 1").select("gram", "segment"), ["gram", "segment"]).select(*span, F.lit(False).alias("stays"))

    places = kinds.join(met, "gram").select("one.*", "gram", "n", "kinds")
    wanted = places.groupBy("id", "digest").agg(F.collect_list(F.struct("first", "last", "gram", "n", "kinds")).alias("cut"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches):
            rows = []
            for id_, digest, text, cuts in zip(b["id"].to_pylist(), b["digest"].to_pylist(), b["text"].cast(pa.binary()).to_pylist(), b["cut"].to_pylist()):
                rows += [(id_, digest, c["first"], c["gram"], c["n"], c["kinds"], text[c["first"] : c["last"] + length]) for c in cuts]
            kind = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kind)], names=["id", "digest", "first", "gram", "n", "kinds", "bytes"])

    schema = "id long, digest long, first long, gram long, n long, kinds long, bytes binary"
    pieces = own.stage(texts.join(wanted, ["id", "digest"]).mapInArrow(cut, schema), "segment-bytes")
    spans = "id long, digest long, start long, end long, stays boolean"

    def index(table: pa.Table) -> pa.Table:
        if keep_first:
            return _first_and_later(table, length)
        matches = RunLengthIndex(table["bytes"].to_pylist(), length).long_matches()
        string, start, end = (pa.array(x) for x in matches)
        first = table["first"].take(string).combine_chunks()
        return pa.table({"id": table["id"].take(string), "digest": table["digest"].take(string), "start": pc.add(first, start), "end": pc.add(first, end), "stays": pa.array([False] * len(first), pa.bool_())})

    few = pieces.where(F.col("kinds") <= most)
    shards = int(few.agg(F.sum(F.length("bytes"))).first()[0] or 0) // shard_bytes + 1
    indexed = few.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards))).groupBy("shard").applyInArrow(index, spans)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches, "bytes", 1 << 17):
            rows = []
            for id_, digest, first, gram, n, raw in zip(*(b[c].to_pylist() for c in ("id", "digest", "first", "gram", "n", "bytes"))):
                rows += [(id_, digest, first + i, gram, n, xxhash.xxh3_64_intdigest(raw[i : i + length]) - 2**63) for i in range(len(raw) - length + 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["id", "digest", "start", "gram", "n", "window"])

    each = pieces.where(F.col("kinds") > most).mapInArrow(windows, "id long, digest long, start long, gram long, n long, window long")
    place = F.struct("id", "digest", "start")
    again = each.groupBy("gram", "window").agg(F.sum("n" if keep_first else F.lit(1)).alias("_n"), F.min(place).alias("one")).where("_n > 1").select("gram", "window", "one")
    stays = place == F.col("one") if keep_first else F.lit(False)
    counted = each.join(again, ["gram", "window"]).select("id", "digest", "start", (F.col("start") + length).alias("end"), stays.alias("stays"))
    return whole.union(indexed).union(counted)


def _without(spans: list[tuple[int, int]], kept: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What ``spans`` cover and ``kept`` do not, both sorted by start."""
    left, at, k = [], 0, 0
    for start, end in spans:
        at = max(at, start)
        while at < end:
            while k < len(kept) and kept[k][1] <= at:
                k += 1
            if k == len(kept) or kept[k][0] >= end:
                left.append((at, end))
                at = end
            else:
                if kept[k][0] > at:
                    left.append((at, kept[k][0]))
                at = kept[k][1]
    return left


def remove_repeats(docs: DataFrame, length: int = 400, most: int = 4096, keep_first: bool = False) -> DataFrame:
    """Remove from every text of ``docs(doc_id, text)`` each byte that lies in a string
    of ``length`` bytes which also starts anywhere else, in the same text or another.
    With ``keep_first`` each such string stays whole where it comes first: in the document
    of smallest ``doc_id``, and there at its first place.

    Texts count as UTF-8 bytes, null as empty; matches stay within one text, and all
    are judged on the input. Returns ``doc_id``, ``kept`` (binary), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs). Other columns are ignored;
    equal rows count as repeats of each other. ``most`` is that of ``repeated_spans``.
    """
    text = tables.whole_text(docs)
    texts = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("id"), F.xxhash64(text).alias("digest"), text.alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches):
            rows = []
            for raw, spans in zip(b["text"].cast(pa.binary()).to_pylist(), b["spans"].to_pylist()):
                gone, first = ([(s["start"], s["end"]) for s in spans or [] if s["stays"] == stays] for stays in (False, True))
                kept, at, removed, runs = [], 0, 0, 0
                covered = -1
                for start, end in _without(gone, first) if first else gone:
                    if start > covered:
                        runs += 1
                        kept.append(raw[max(at, 0) : start])
                    removed += max(0, end - max(start, at))
                    at = covered = max(at, end)
                kept.append(raw[at:])
                rows.append((b"".join(kept), len(raw), removed, runs))
            ids = pa.array([None if i == -(2**63) else i for i in b["id"].to_pylist()], pa.int64())
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    with tables.scratch(docs.sparkSession) as own:
        spans = repeated_spans(texts, own, length, most, keep_first=keep_first).groupBy("id", "digest", "start", "stays").agg(F.max("end").alias("end"))
        spans = tables.stage(spans.groupBy("id", "digest").agg(F.sort_array(F.collect_list(F.struct("start", "end", "stays"))).alias("spans")), "repeats")
    marked = texts.join(spans, ["id", "digest"], "left").select("id", "text", "spans")
    return marked.mapInArrow(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def removal_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """``remove_repeats`` with a digest of the remaining bytes, ``kept_sha256``, and these as
    ``text``, where a letter that has lost some of its bytes shows as U+FFFD."""
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return remove_repeats(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)
