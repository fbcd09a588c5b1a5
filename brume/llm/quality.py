"""A quality classifier: logistic regression over hashed word n-grams.

A text is cut into words and runs of signs; these and their pairs are hashed to
columns, and a column's value is its share of the text. Follow-the-regularised-leader
updates learn from one labelled text at a time, with a step for each column that
shrinks as it learns, and keep weights at zero that don't pay. A score is the sparse
dot product of a text with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm import tables
from brume.llm.shingles import _BYTE, _SPACE, _power_table, mix

BITS = 20

# Bytes of white space (0), of words (1: letters, digits and all letters beyond ASCII) and of other signs (2).
_KIND = np.where(_SPACE, 0, 2).astype(np.uint8)
_KIND[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1


def columns(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed columns of all words and pairs, text by text, and where each text's begin
    (one more at the end). A word that repeats the one before counts as a repetition,
    whatever the word."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    first = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))).astype(np.int64)
    kind = np.concatenate(([0], _KIND[data])).astype(np.uint8)
    starts = np.flatnonzero((kind[1:] != kind[:-1]) & (kind[1:] > 0))
    if not len(starts):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    inside = kind[1:] > 0
    place = np.flatnonzero(inside)
    offsets = np.searchsorted(place, starts)
    lengths = np.diff(np.append(offsets, len(place)))
    within = np.arange(len(place)) - np.repeat(offsets, lengths)
    words = mix(np.add.reduceat(_BYTE[data[inside]] * _power_table(int(lengths.max()))[within], offsets))
    bounds = np.searchsorted(starts, first)
    again = np.concatenate(([False], words[1:] == words[:-1]))
    again[bounds[:-1][bounds[:-1] < len(words)]] = False
    words = np.where(again, np.uint64(1), words)
    pairs = mix(np.concatenate(([0], words[:-1])).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + words)
    pairs[bounds[:-1][bounds[:-1] < len(words)]] = 2  # the first word of a text has none before it
    found = np.stack((words, pairs), axis=1).ravel() >> np.uint64(64 - BITS)
    return found.astype(np.int32), 2 * bounds


def fit(rows: list[np.ndarray], good: np.ndarray, rate: float = 1.0, smooth: float = 0.1, sparse: float = 0.02, square: float = 0.05, passes: int = 5) -> np.ndarray:
    """Weights of all columns and, last, the constant, from each row's hashed columns.

    ``rate`` and ``smooth`` set the steps; ``sparse`` and ``square`` are the penalties on
    a weight's size and its square. Rows come in the given order, ``passes`` times.
    """
    size = (1 << BITS) + 1
    sums, squares = np.zeros(size), np.zeros(size)
    shares = []
    for row in rows:
        column, times = np.unique(row, return_counts=True)
        shares.append((np.append(column, size - 1), np.append(times / max(1, len(row)) ** 0.5, 1.0)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= sparse, 0, (np.sign(z) * sparse - z) / ((smooth + np.sqrt(squares[at])) / rate + square))

    for _ in range(passes):
        for (column, value), label in zip(shares, good):
            w = weights(column)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            sums[column] += slope - (np.sqrt(squares[column] + slope**2) - np.sqrt(squares[column])) / rate * w
            squares[column] += slope**2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, most: int = 5000) -> np.ndarray:
    """Fit on labelled texts: ``docs(doc_id, text)`` with ``labels(doc_id, quality)``.

    Takes at most ``most`` rows, chosen by a hash of ``doc_id``. Rows without a text or
    label are left out. Without any row, every score is 0.5.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in tables.slices(batches):
            found, bounds = columns(b["text"].cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["quality"], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found))], names=["doc_id", "quality", "columns"])

    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id").mapInArrow(read, "doc_id long, quality int, columns array<int>").toArrow()
    if not rows.num_rows:
        return np.zeros((1 << BITS) + 1)
    # Neighbouring ids are often alike; the hash that chose the rows also mixes them.
    order = np.argsort(mix(rows["doc_id"].to_numpy().astype(np.uint64)), kind="stable")
    found = rows["columns"].combine_chunks()
    bounds, flat = found.offsets.to_numpy(), found.values.to_numpy()
    return fit([flat[bounds[i] : bounds[i + 1]] for i in order], rows["quality"].to_numpy()[order] == 1)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: good quality likelier) of every whole text.

    A null text counts as empty, and an empty one gets the score of the constant alone.
    Other columns are ignored; repeated rows are scored alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # fixed size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for b in tables.slices(batches):
            found, bounds = columns(b["text"].cast(pa.binary()).to_pylist())
            total = np.concatenate(([0], np.cumsum(w[found], dtype=np.float64)))
            sums = (total[bounds[1:]] - total[bounds[:-1]]) / np.sqrt(np.maximum(1, np.diff(bounds))) + w[-1]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(sums, -500, 500))))], names=["doc_id", "score"])

    return docs.select("doc_id", tables.whole_text(docs).alias("text")).mapInArrow(read, "doc_id long, score double")
