"""A toxicity classifier that does not hold the mention of a group against a text.

Logistic regression over hashed words and word beginnings. Besides the labels it
learns from counterfactuals: in labelled texts an identity term is swapped for
another, and a change of the score is penalised. So the terms get nearly the same
weight, and a neutral sentence about one group scores like that about any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm import tables

#: Words that name groups of people, each set interchangeable in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("old", "young", "disabled", "deaf", "blind"),
)

BITS = 20
_WORD = regex.compile(r"\p{L}+")


def _features(word: str) -> tuple[int, ...]:
    """Hashed features of a lower-case word: itself and its first 5 to 8 letters."""
    own = {"=" + word, *(word[:n] for n in range(5, min(len(word), 8) + 1))}
    return tuple(xxhash.xxh3_64_intdigest(x) & (1 << BITS) - 1 for x in own)


class FeatureReader:
    """The distinct features of texts; remembers at most ``most`` words."""

    def __init__(self, most: int = 300_000):
        self.most, self.known = most, {}

    def __call__(self, text: str) -> np.ndarray:
        if len(self.known) > self.most:
            self.known.clear()
        found: set[int] = set()
        for word in set(_WORD.findall(text.lower())):
            if word not in self.known:
                self.known[word] = _features(word)
            found.update(self.known[word])
        return np.fromiter(found, np.int64, len(found))


def swaps(text: str) -> list[tuple[str, str]]:
    """Identity terms in a text, each with every term it can be swapped for."""
    words = set(_WORD.findall(text.lower()))
    return [(a, b) for terms in IDENTITY_TERMS for a in terms if a in words for b in terms if b != a]


def fit(rows: list[np.ndarray], toxic: np.ndarray, swapped: list[tuple[str, str]], penalty: float = 1.0, sparse: float = 1.5e-3, least: int = 5, rounds: int = 200) -> np.ndarray:
    """Weights of all features and, last, the constant.

    ``swapped`` lists the swaps found in the rows' texts; each adds the square of the
    score's change, times ``penalty``, to the mean loss. Both classes weigh the same.
    Features in fewer than ``least`` rows are left out, and ``sparse`` times the weights'
    sizes is added to the loss: few words tell, and long texts hold very many.
    """
    size = (1 << BITS) + 1
    column, every = np.concatenate(rows).astype(np.int32), np.arange(len(rows), dtype=np.int32)
    common = (np.bincount(column, minlength=size) >= least)[column]
    row = np.concatenate((np.repeat(every, [len(r) for r in rows])[common], every))
    column = np.concatenate((column[common], np.full(len(rows), size - 1, np.int32)))
    used, column = np.unique(column, return_inverse=True)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    pairs = {}
    for a, b in swapped:
        pairs[a, b] = pairs.get((a, b), 0) + 1 / len(rows)
    changes = []
    for (a, b), share in pairs.items():
        change = np.zeros(len(used))
        for features, sign in ((_features(b), 1.0), (_features(a), -1.0)):
            at = np.searchsorted(used, features)
            at = at[(at < len(used)) & (used[np.minimum(at, len(used) - 1)] == features)]
            np.add.at(change, at, sign)
        changes.append((change, share))
    w, squares = np.zeros(len(used)), np.full(len(used), 1e-12)
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(rows)), -30, 30)))
        slope = np.bincount(column, (weight * (score - toxic))[row], len(used))
        for change, share in changes:
            slope += 2 * penalty * share * (change @ w) * change
        squares += slope**2
        step = 0.3 / np.sqrt(squares)
        w -= step * slope
        w[:-1] = np.sign(w[:-1]) * np.maximum(0, np.abs(w[:-1]) - step[:-1] * sparse)
    full = np.zeros(size)
    full[used] = w
    return full


def train(docs: DataFrame, labels: DataFrame, most: int = 3000) -> np.ndarray:
    """Fit on labelled texts: ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    Takes at most ``most`` rows of either class, chosen by a hash of ``doc_id``. Rows
    without a text or label are left out. Without any row, every score is 0.5.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    of_class = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    chosen = F.broadcast(of_class[0].union(of_class[1]))  # twice ``most`` rows at most

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = FeatureReader()
        for b in tables.slices(batches):
            texts = b["text"].to_pylist()
            pairs = [[f"{x} {y}" for x, y in swaps(t)] for t in texts]
            yield pa.RecordBatch.from_arrays([b["toxic"], pa.array([features(t).astype(np.int32) for t in texts], pa.list_(pa.int32())), pa.array(pairs, pa.list_(pa.string()))], names=["toxic", "features", "swaps"])

    rows = docs.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id").mapInArrow(read, "toxic int, features array<int>, swaps array<string>").toArrow()
    if not rows.num_rows:
        return np.zeros((1 << BITS) + 1)
    swapped = [tuple(s.split(" ")) for pairs in rows["swaps"].to_pylist() for s in pairs]
    features = rows["features"].combine_chunks()
    each = np.split(features.flatten().to_numpy(), (features.offsets.to_numpy() - features.offsets[0].as_py())[1:-1])
    return fit(each, rows["toxic"].to_numpy() == 1, swapped)


def _scores(texts: list, features: FeatureReader, w: np.ndarray) -> np.ndarray:
    sums = np.array([w[features(t or "")].sum(dtype=np.float64) + w[-1] for t in texts])
    return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def below(docs: DataFrame, weights: np.ndarray, limit: float) -> DataFrame:
    """The rows of ``docs`` whose text scores less than ``limit``, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # fixed size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = FeatureReader()
        for b in tables.slices(batches):
            yield b.filter(pa.array(_scores(b["text"].to_pylist(), features, shared.value) < limit))

    return docs.mapInArrow(keep, docs.schema)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic likelier) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))  # fixed size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = FeatureReader()
        for b in tables.slices(batches):
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(_scores(b["text"].to_pylist(), features, shared.value))], names=["doc_id", "score"])

    return docs.select("doc_id", tables.whole_text(docs).alias("text")).mapInArrow(read, "doc_id long, score double")
