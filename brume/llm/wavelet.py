"""Token files: one wavelet matrix per shard of documents.

A shard's token ids are kept as bit planes, highest bit first. Each plane
holds one bit of every id, in the order that the planes above leave: ids with
a 0 first, then those with a 1. With counts of ones per block, a plane answers
rank and select, and so the file gives any token, counts an id in any range and
lists where it occurs without unpacking the shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brume.llm import tables, tokens

_BLOCK = 64  # bytes of a plane per count


class WaveletMatrix:
    """Bit planes of a sequence of unsigned integers, with rank and select."""

    def __init__(self, n: int, planes: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ones = []
        for plane in self.planes:
            padded = np.zeros(-(-len(plane) // _BLOCK) * _BLOCK, np.uint8)
            padded[: len(plane)] = plane
            each = np.bitwise_count(padded).reshape(-1, _BLOCK).sum(axis=1, dtype=np.int64)
            self.ones.append(np.concatenate(([0], np.cumsum(each))))
        self.zeros = [n - int(ones[-1]) for ones in self.ones]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Planes for ``ids``, all below ``2 ** bits``."""
        planes, left = [], ids.astype(np.uint16) if bits <= 16 else ids
        for level in reversed(range(bits)):
            one = (left & left.dtype.type(1 << level)).astype(bool)
            planes.append(np.packbits(one).tobytes())
            left = np.concatenate((left[~one], left[one]))
        return cls(len(ids), planes)

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.n, np.uint32)
        for level, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = np.unpackbits(plane, count=self.n).view(bool)
            above = np.empty_like(values)
            above[~one] = values[:zeros]
            above[one] = values[zeros:] | np.uint32(1 << level)
            values = above
        return values

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // (8 * _BLOCK)
        rest = np.unpackbits(self.planes[level][block * _BLOCK : -(-i // 8)], count=i - block * 8 * _BLOCK)
        return int(self.ones[level][block]) + int(rest.sum())

    def _select(self, level: int, bit: int, k: int) -> int:
        """Place of the ``k``-th (from 0) bit of that kind in a plane."""
        before = self.ones[level] if bit else np.arange(len(self.ones[level])) * 8 * _BLOCK - self.ones[level]
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK : (block + 1) * _BLOCK])
        return block * 8 * _BLOCK + int(np.flatnonzero(bits == bit)[k - before[block]])

    def __getitem__(self, i: int) -> int:
        value = 0
        for level in range(len(self.planes)):
            ones = self._rank(level, i)
            bit = self._rank(level, i + 1) - ones
            value, i = value << 1 | bit, self.zeros[level] + ones if bit else i - ones
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level in range(len(self.planes)):
            a, b = self._rank(level, start), self._rank(level, end)
            one = value >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs between two places."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def occurrences(self, value: int) -> list[int]:
        """Every place of ``value``, ascending."""
        if value >> len(self.planes):
            return []
        found = []
        for i in range(*self._range(value, 0, self.n)):
            for level in reversed(range(len(self.planes))):
                one = value >> (len(self.planes) - 1 - level) & 1
                i = self._select(level, one, i - self.zeros[level] if one else i)
            found.append(i)
        return found


SHARDS = "shard long, doc_ids binary, lengths binary, n_tokens long, planes array<binary>"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Encode ``docs(doc_id, text)`` and write one wavelet matrix per shard to ``folder``.

    Documents lie in ascending ``doc_id`` order over the shards (rows without an
    id first, equal ids by text); each ends with ``end_id``. A null text counts as
    empty. A shard takes whole documents until it has ``shard_tokens`` ids. Other
    columns of ``docs`` are ignored; an empty table gives no shards.
    """
    rows = docs.select("doc_id", tables.whole_text(docs).alias("text"))
    end = np.array([end_id], np.uint32).tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer).encode
        bits = max(encode.__self__.tokenizer.get_vocab_size(), end_id + 1).bit_length()
        # Ranges ascend with the partition's number, and so do the shards' numbers.
        shard, ids, doc_ids, size = TaskContext.get().partitionId() << 24, [], [], 0

        def packed() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), np.uint32)
            planes = [p.tobytes() for p in WaveletMatrix.build(flat, bits).planes]
            keys = pa.array(doc_ids, pa.int64())
            whole = np.asarray([-(2**63) if k is None else k for k in keys.to_pylist()], np.int64)
            lengths = np.array([len(i) // 4 for i in ids], np.uint32)
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "doc_ids": whole.tobytes(), "lengths": lengths.tobytes(), "n_tokens": len(flat), "planes": planes}],
                schema=pa.schema([("shard", pa.int64()), ("doc_ids", pa.binary()), ("lengths", pa.binary()), ("n_tokens", pa.int64()), ("planes", pa.list_(pa.binary()))]),
            )

        for batch in tables.slices(batches):
            for doc_id, own in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                ids.append(own + end)
                doc_ids.append(doc_id)
                size += len(own) // 4 + 1
                if size >= shard_tokens:
                    yield packed()
                    shard, ids, doc_ids, size = shard + 1, [], [], 0
        if ids:
            yield packed()

    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(build, SHARDS).write.option("compression", "zstd").parquet(folder)


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers)."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = batch.slice(row, 1).to_pylist()[0]
                raw = memoryview(WaveletMatrix(x["n_tokens"], x["planes"]).tokens().tobytes())
                keys, lengths = np.frombuffer(x["doc_ids"], np.int64), np.frombuffer(x["lengths"], np.uint32).astype(np.int64)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(keys), x["shard"])),
                        pa.array(keys, mask=keys == -(2**63)),
                        pa.array(starts),
                        pa.array(lengths),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    names=["shard", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    found = shards.mapInArrow(unpack, "shard long, doc_id long, start long, n_tokens long, ids_crc32 long")
    # Shards of one writing task share their upper bits: number those by task, then add up one row for each task.
    sizes = shards.select("shard", F.shiftright("shard", 24).alias("_task"), "n_tokens")
    earlier = (Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("_task").orderBy("shard").rowsBetween(*earlier)), F.lit(0))
    tasks = sizes.groupBy("_task").agg(F.sum("n_tokens").alias("_all"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_all").over(Window.orderBy("_task").rowsBetween(*earlier)), F.lit(0)).alias("_offset"))
    starts = sizes.select("shard", "_task", before.alias("_before")).join(tasks, "_task").select("shard", (F.col("_before") + F.col("_offset")).alias("_before"))
    return found.join(starts, "shard").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")
