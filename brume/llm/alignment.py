"""Align the tokens that two tokenizers make of the same texts.

A text's tokens and bytes form an incidence matrix for each tokenizer. The product of
one with the other's transpose links the tokens that overlap; where both go on to a new
token at once, a group ends. Counts of ids by group form a second pair of matrices,
whose product gives how often each pair of ids shares a group. All matrices are kept
in compressed rows, and a row of a product is the sum of the rows that it selects.

Neither tokenizer joins a word with the space after it, so the parts of a text between
such spaces are aligned once each while they are remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brume.llm import tables, tokens

#: A pair of ids is one number: the first id times 2 ** SHIFT plus the second.
SHIFT = 20


class Counts:
    """A sparse matrix of counts in compressed rows."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.starts, self.columns, self.values = starts, columns, values

    @classmethod
    def build(cls, n_rows: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Counts:
        """Sum up the values of equal places, given in any order."""
        width = int(columns.max(initial=0)) + 1
        key = rows * width + columns
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))[: len(key)]
        sums = np.add.reduceat(values[order], new) if len(key) else values
        return cls(np.searchsorted(key[new], np.arange(n_rows + 1) * width), key[new] % width, sums)

    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def __matmul__(self, other: Counts) -> Counts:
        size = np.diff(other.starts)[self.columns]
        place = np.arange(size.sum()) + np.repeat(other.starts[self.columns] - (np.cumsum(size) - size), size)
        return self.build(len(self.starts) - 1, np.repeat(self.rows(), size), other.columns[place], np.repeat(self.values, size) * other.values[place])


def overlaps(a: np.ndarray, b: np.ndarray) -> Counts:
    """Shared bytes of tokens from two tokenizers, given the lengths of each one's tokens over the same bytes."""
    n = int(a.sum())
    ones = np.ones(n, np.int64)
    by_token = Counts(np.concatenate(([0], np.cumsum(a))), np.arange(n), ones)
    by_byte = Counts(np.arange(n + 1), np.repeat(np.arange(len(b)), b), ones)
    return by_token @ by_byte


def groups(links: Counts, n_second: int) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of either tokenizer: a new one starts where both have a new token."""
    first, second = links.rows(), links.columns
    group = np.concatenate(([0], np.cumsum((first[1:] != first[:-1]) & (second[1:] != second[:-1]))))[: len(first)]
    of_second = np.zeros(n_second, np.int64)
    of_second[second] = group
    return group[links.starts[:-1]], of_second


class Aligner:
    """Aligned tokens of whole texts; remembers at most ``most`` parts of texts."""

    def __init__(self, byte_vocabulary: str, piece_model: str, most: int = 400_000):
        from sentencepiece import SentencePieceProcessor

        encoding = tokens.byte_pair_encoder(byte_vocabulary).encoding
        self.first = encoding.encode_ordinary
        self.first_sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        pieces = SentencePieceProcessor(model_file=piece_model)
        self.second = pieces.encode
        self.space = pieces.piece_to_id("▁")
        names = ((pieces.id_to_piece(i), pieces.is_byte(i)) for i in range(pieces.get_piece_size()))
        self.pieces = [bytes([int(name[3:5], 16)]) if byte else name.replace("▁", " ").encode() for name, byte in names]
        self.second_sizes = np.array([len(p) for p in self.pieces])
        self.decimal = [str(i) for i in range(max(len(self.first_sizes), len(self.pieces)))]
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.figures = np.zeros((0, 6), np.int64)  # of each part: tokens of both, groups, overlaps, links, whether unlike
        self.starts, self.pairs, self.times = np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    @staticmethod
    def parts(text: str) -> list[str]:
        """Cut a text at each space after a word; a space before every part gives it back."""
        return re.split(r"(?<=\S) ", text) if text[:1] == " " or re.search(r"\s ", text) else text.split(" ")

    def _learn(self, parts: list[str]) -> None:
        whole = [(" " + p).encode() for p in parts]
        a, b = [self.first(" " + p) for p in parts], self.second(parts, num_threads=1)
        b = [ids or [self.space] for ids in b]  # an empty part is the space before it
        unlike = np.array([b"".join(map(self.pieces.__getitem__, ids)) != w for ids, w in zip(b, whole)])
        for i in np.flatnonzero(unlike):
            a[i], b[i] = [], []
        n_a, n_b = (np.array([len(ids) for ids in x]) for x in (a, b))
        part_a, part_b = (np.repeat(np.arange(len(parts)), n) for n in (n_a, n_b))
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        links = overlaps(self.first_sizes[a], self.second_sizes[b])
        group_a, group_b = groups(links, len(b))
        n_groups = int(group_a.max(initial=-1)) + 1
        part_of = np.zeros(n_groups, np.int64)
        part_of[group_a] = part_a

        terms, term = np.unique(part_a << SHIFT | a, return_inverse=True)
        by_group = Counts.build(n_groups, group_b, b, np.ones(len(b), np.int64))
        shared = Counts.build(len(terms), term, group_a, np.ones(len(a), np.int64)) @ by_group
        of = terms[shared.rows()]
        counts = [np.bincount(x, y, len(parts)).astype(np.int64) for x, y in ((part_of, None), (part_a[links.rows()], None), (of >> SHIFT, shared.values))]
        self.figures = np.concatenate((self.figures, np.stack((n_a * ~unlike, n_b * ~unlike, *counts, unlike), axis=1)))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(np.bincount(of >> SHIFT, minlength=len(parts)))))
        self.pairs = np.concatenate((self.pairs, (of & (1 << SHIFT) - 1) << SHIFT | shared.columns))
        self.times = np.concatenate((self.times, shared.values))

        # All ids in order of their groups, the first tokenizer's before the other's, each with the sign that follows.
        group, second = np.concatenate((group_a, group_b)), np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * group + second, kind="stable")
        group, second, part = group[order], second[order], np.concatenate((part_a, part_b))[order]
        sign = np.where(group[1:] != group[:-1], np.where(part[1:] != part[:-1], 3, 2), np.where(second[1:] != second[:-1], 1, 0))
        shown = [""] * (2 * len(order))
        shown[::2] = map(self.decimal.__getitem__, np.concatenate((a, b))[order].tolist())
        shown[1::2] = map(",|;\n".__getitem__, [*sign.tolist(), 3][: len(order)])
        rows = iter("".join(shown).split("\n"))
        self.texts += ["" if x else next(rows) for x in unlike]
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its tokens of both kinds, groups, overlaps and links, and the groups
        written out; then for all texts where their pairs of ids begin, the pairs and how
        often each is linked. A text that the second tokenizer alters has no tokens."""
        if len(self.known) > self.most:
            self._forget()
        parts = [self.parts(t) if t else [] for t in texts]
        if new := list(filterfalse(self.known.__contains__, dict.fromkeys(chain.from_iterable(parts)))):
            self._learn(new)
        numbers = [list(map(self.known.__getitem__, own)) for own in parts]
        own = np.fromiter(chain.from_iterable(numbers), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(x) for x in numbers])
        figures = np.stack([np.bincount(text, column, len(texts)).astype(np.int64) for column in self.figures[own].T], axis=1)
        like = figures[:, 5] == 0
        written = [";".join(map(self.texts.__getitem__, x)) if good else "" for x, good in zip(numbers, like)]
        uses = Counts.build(len(texts), text[like[text]], own[like[text]], np.ones(int(like[text].sum()), np.int64))
        linked = uses @ Counts(self.starts, self.pairs, self.times)
        return figures[:, :5] * like[:, None], written, linked.starts, linked.columns, linked.values


_aligners: dict[tuple[str, str], Aligner] = {}


def align(docs: DataFrame, byte_vocabulary: str, piece_model: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every whole text of ``docs(doc_id, text)``.

    ``byte_vocabulary`` is a byte-level vocabulary file, ``piece_model`` a piece model with byte
    fallback. Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_overlaps`` (pairs of
    tokens that share bytes), ``n_links`` (pairs that share a group), ``groups`` (their ids, as in
    ``a1,a2|b1;a3|b2``; with ``digest`` the SHA-256 of that) and ``links``: ``pair`` of ids, see
    ``SHIFT``, and ``times``. A text that is null, empty or altered by the piece model has zeros and
    empty values. Other columns are ignored; repeated rows stay.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = byte_vocabulary, piece_model
        if files not in _aligners:
            _aligners[files] = Aligner(*files)
        for b in tables.slices(batches):
            figures, written, starts, pairs, times = _aligners[files](b["text"].to_pylist())
            if digest:
                written = [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written]
            links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], *map(pa.array, figures.T), pa.array(written, pa.string()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), links)],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "groups", "links"],
            )

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, n_links long, groups string, links array<struct<pair: long, times: long>>")


def best_partners(docs: DataFrame, byte_vocabulary: str, piece_model: str, most: int = 1 << 18) -> DataFrame:
    """``align`` with a digest of the groups and, in place of ``links``, how usual they are.

    A pair of ids counts in how many rows it is linked. ``count_sum`` adds that up over a
    text's links, and ``n_best`` counts the links whose pair is the most usual one of its
    first id, ties included. Pairs with more than one in ``most`` of all counts, ``most``
    at the most, are looked up by broadcast, and the rarer ones by a shuffle.
    """
    with tables.scratch(docs.sparkSession) as own:
        rows = own.stage(align(docs, byte_vocabulary, piece_model, digest=True).withColumn("row", F.monotonically_increasing_id()), "aligned")
        each = rows.select("row", F.explode("links").alias("x")).select("row", "x.*")
        counts = own.stage(each.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).withColumn("first", F.shiftright("pair", SHIFT)), "pair-counts")
        total = counts.agg(F.sum("n")).first()[0] or 0
        top = F.broadcast(counts.groupBy("first").agg(F.max("n").alias("top")))  # one row for each id of the vocabulary
        usual = own.stage(counts.join(top, "first").select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair-ranks")
        frequent = F.col("n") * most > total
        found = each.join(F.broadcast(usual.where(frequent)), "pair", "left")
        rare = found.where("n IS NULL").select("row", "pair", "times").join(usual.where(~frequent).hint("merge"), "pair")
        sums = [F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
        known = found.where("n IS NOT NULL").select("row", "times", "n", "best").union(rare.select("row", "times", "n", "best"))
        scores = known.groupBy("row").agg(*sums)
        result = rows.drop("links").join(scores.hint("merge"), "row", "left").na.fill(0, ["n_best", "count_sum"])
        return tables.stage(result.drop("row"), "partners")
