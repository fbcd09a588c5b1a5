"""Document fingerprints by one-permutation MinHash.

Each shingle is hashed once; its high bits choose a bin, and a bin keeps its
smallest hash. An empty bin takes the value of a filled one, chosen by a random
order of its own that is the same for all documents (optimal densification). Each
value is mixed with the number of its bin, so that bins which share a value agree by
chance only one by one. The lowest bits are kept, packed; likeness corrects for
those that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm import tables
from brume.llm.shingles import mix, shingle_hashes

BINS, BITS = 512, 2

#: Bytes of text in a range of neighbouring documents, on average.
RANGE_BYTES = 32 << 20

#: A number for each bin, which sets its kept bits apart from those of other bins.
_SALT = mix(np.arange(1, BINS + 1, dtype=np.uint64))

#: For each empty bin (row) the rank of every bin as its substitute.
_ORDER = mix(np.arange(BINS * BINS, dtype=np.uint64) + np.uint64(1 << 40)).reshape(BINS, BINS).argsort(axis=1).argsort(axis=1).astype(np.uint16)


def fingerprints(texts: list[str], words: int = 5) -> list[bytes]:
    """Packed fingerprints of whole texts; a text without words has an empty one."""
    hashes, bounds = shingle_hashes([t.encode() for t in texts], words)
    found = []
    for a, b in zip(bounds, bounds[1:]):
        if a == b:
            found.append(b"")
            continue
        own = np.sort(hashes[a:b])
        bins = (own >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], bins[1:] != bins[:-1])))
        filled = bins[first]
        values = np.zeros(BINS, np.uint64)
        values[filled] = own[first]
        empty = np.ones(BINS, bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        values[empty] = own[first][_ORDER[np.ix_(empty, filled)].argmin(axis=1)]
        low = (mix(values ^ _SALT) & np.uint64(2**BITS - 1)).astype(np.uint8)
        found.append(np.packbits(low.reshape(-1, 1) >> np.arange(BITS, dtype=np.uint8) & 1).tobytes())
    return found


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common shingles, 0 to 1; two texts without words are alike."""
    if not a or not b:
        return float(a == b)
    apart = np.unpackbits(np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)).reshape(BINS, BITS).any(axis=1).mean()
    return float(max(0.0, 1 - apart / (1 - 2.0**-BITS)))


def compare_with_next(docs: DataFrame, words: int = 5) -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare.

    Documents follow in descending ``doc_id`` (nulls last, equal ids by text), the
    first after the last. The edited copy has its second half replaced by the
    beginning of the next document. A null text counts as empty; other columns are
    ignored. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.
    """
    spark = docs.sparkSession
    lowest = -(2**63)
    rows = docs.select(F.coalesce("doc_id", F.lit(lowest)).alias("key"), tables.whole_text(docs).alias("text"))
    # Ranges of ids, as many as the texts fill; the first document of each range also follows the range above.
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(3 * spark.sparkContext.defaultParallelism, -(-size // RANGE_BYTES))
    marks = rows.agg(F.percentile_approx("key", [i / n for i in range(1, n)], max(10_000, 10 * n))).first()[0] or []
    marks = np.unique(np.array(marks, np.int64))

    @F.pandas_udf("int")
    def range_of(key):
        import pandas as pd

        return pd.Series(np.searchsorted(marks, key.to_numpy()).astype(np.int32))

    heads = sorted(rows.groupBy(range_of("key").alias("r")).agg(F.max("key")).collect())  # one row per range
    above = {head: heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}
    keys = np.array(sorted(above), np.int64)
    targets = np.array([above[k] for k in keys.tolist()], np.int32)

    @F.pandas_udf("int")
    def follows(key):
        import pandas as pd

        at = np.minimum(np.searchsorted(keys, key.to_numpy()), len(keys) - 1)
        return pd.Series(np.where(keys[at] == key.to_numpy(), targets[at], -1).astype(np.int32))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        last = None  # the row before, which waits for its next document
        for b in tables.slices(batches):
            own = list(zip(b["r"].to_pylist(), b["next"].to_pylist(), b["key"].to_pylist(), b["text"].to_pylist(), fingerprints(b["text"].to_pylist(), words)))
            pairs = [(x, y) for x, y in zip([last, *own], own) if x and x[0] == y[0] and not x[1]]
            last = own[-1]
            edited = [x[3][: len(x[3]) - len(x[3]) // 2] + y[3][: len(x[3]) // 2] for x, y in pairs]
            out = [
                (None if x[2] == lowest else x[2], len(x[3]), hashlib.sha256(e.encode()).hexdigest(), x[4].hex(), f.hex(), likeness(x[4], f), likeness(x[4], y[4]))
                for (x, y), e, f in zip(pairs, edited, fingerprints(edited, words))
            ]
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    both = rows.withColumn("at", F.array(F.struct(range_of("key").alias("r"), F.lit(False).alias("next")), F.struct(follows("key").alias("r"), F.lit(True).alias("next"))))
    dealt = both.select("key", "text", F.inline("at")).where("r >= 0").repartitionById(n, "r").sortWithinPartitions("r", "next", F.desc("key"), "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.mapInArrow(compare, schema)
