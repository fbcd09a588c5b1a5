"""Byte-pair encoding and decoding with a public vocabulary file.

A word starts as a doubly linked list of byte symbols. A priority queue holds
the merge ranks of neighbouring pairs; the lowest rank merges first, the
leftmost of equal ones, and entries whose symbols have changed are skipped.
"""

from __future__ import annotations

import hashlib
import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from brume.llm import tables

#: How byte-level vocabularies split a text into words, as their public description states it.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others for the letters from U+0100 on."""
    letters, free = [], 256
    for b in range(256):
        shown = 33 <= b <= 126 or 161 <= b <= 172 or b >= 174
        letters.append(chr(b if shown else free))
        free += not shown
    return letters


class BytePairCodec:
    """Encode texts to ids and decode ids to text.

    Special tokens written in a text become their ids. ``most`` bounds the
    remembered words.
    """

    def __init__(self, vocabulary: str, most: int = 400_000):
        with open(vocabulary, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.start = [ids[c] for c in letters]
        self.merges = {}
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]):
            self.merges[ids[a], ids[b]] = (rank, ids[a + b])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(byte_of[c] for c in s) for s, i in ids.items() if s not in self.special}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self.words = regex.compile(WORDS)
        names = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None
        self.most, self.known = most, {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols, n = [self.start[b] for b in word], len(word)
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        queue = []

        def offer(i: int, j: int) -> None:
            if found := self.merges.get((symbols[i], symbols[j])):
                heapq.heappush(queue, (found[0], i, j, symbols[i], symbols[j], found[1]))

        for i in range(n - 1):
            offer(i, i + 1)
        while queue:
            _, i, j, a, b, merged = heapq.heappop(queue)
            if symbols[i] != a or symbols[j] != b or after[i] != j:
                continue  # a neighbour has merged meanwhile
            symbols[i], symbols[j] = merged, None
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [s for s in symbols if s is not None]

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        known, ids = self.known, []
        if len(known) > self.most:
            known.clear()
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.words.findall(part):
                if word not in known:
                    known[word] = self.merge(word.encode())
                ids += known[word]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids: their vocabulary strings in a row (invalid UTF-8 becomes U+FFFD)."""
        return b"".join(map(self.strings.__getitem__, ids)).decode(errors="replace")


_codecs: dict[str, BytePairCodec] = {}


def codec(vocabulary: str) -> BytePairCodec:
    """The codec of this Python worker, kept from task to task."""
    if vocabulary not in _codecs:
        _codecs[vocabulary] = BytePairCodec(vocabulary)
    return _codecs[vocabulary]


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array) of every text of ``docs``; a null text has no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for b in tables.slices(batches):
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([own.encode(t) for t in b["text"].to_pylist()], pa.list_(pa.int32()))], names=["doc_id", "ids"])

    return docs.select("doc_id", tables.whole_text(docs).alias("text")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array([own.decode(i or []) for i in b["ids"].to_pylist()], pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every text in one pass and return digests of both:
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (the decoded text in UTF-8). A null text counts as empty."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary)
        decimal = {i: str(i) for i in own.strings}
        for b in tables.slices(batches):
            ids = [own.encode(t) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    b["doc_id"],
                    pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(",".join(map(decimal.__getitem__, i)).encode()).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids], pa.string()),
                ],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select("doc_id", tables.whole_text(docs).alias("text"))
    return rows.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
