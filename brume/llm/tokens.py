"""Encode whole texts with a tokenizer file, remembering the words already seen."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from operator import itemgetter

import numpy as np

from brume.llm.bpe import WORDS, byte_letters

_MARKS = tuple(",.!?;:")
#: How the lower-case vocabulary splits ASCII text into words.
_ASCII_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class CorpusEncoder:
    """Token ids of whole texts from a lower-case vocabulary with word ends.

    Its tokenizer drops white space and never joins what it parts, so the ids of a text
    are those of its parts in order, and each distinct part is encoded once while it is
    remembered (at most ``most`` parts, about 250 bytes each). A word end is written as a
    space here: then ``tiktoken``, which merges the same ranks faster than the tokenizers
    library, gives the same ids. Parts that need more than lower case go to that library.
    """

    def __init__(self, path: str, most: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ending = spec["model"]["end_of_word_suffix"]
        self.special = [t["content"].lower() for t in spec["added_tokens"]]
        names = {t["content"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in names:
                word = token.removesuffix(ending)
                ranks[bytes(byte_of[c] for c in word) + b" " * (word != token)] = i
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for token, i in ranks.items() if token.endswith(b" ")]] = True
        self.words = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.most = most
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.most:
            self.known = {"": b""}
        parts = [self._lower(t).replace("\n", " ").split(" ") for t in texts]
        self._learn(list(set().union(*parts).difference(self.known)))
        return [b"".join(itemgetter(*own, "")(self.known)) for own in parts]  # the empty part has no ids

    def _lower(self, text: str) -> str:
        """ASCII texts in lower case, unless that would make a special token."""
        low = text.lower() if text.isascii() else text
        return text if any(s in low for s in self.special) else low

    def _words(self, part: str) -> str | None:
        """The lower-case words of a part with spaces between them, or None if only the library can tell."""
        low = part.lower()
        if low.isalpha():
            found = low
        elif low[-1:] in _MARKS and low[:-1].isalpha():
            found = f"{low[:-1]} {low[-1]}"
        elif low.isascii() and not any(s in low for s in self.special):
            return " ".join(_ASCII_WORDS.findall(low))
        else:
            return None
        plain = part.isascii() or ("\u03a3" not in part and unicodedata.is_normalized("NFC", part))  # capital sigma has two small ones
        return found if plain else None

    def _learn(self, parts: list[str]) -> None:
        words = [p if p.isascii() and p.isalpha() and p.islower() else self._words(p) for p in parts]
        rest = [p for p, w in zip(parts, words) if w is None]
        self.known.update(zip(rest, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))))
        parts, words = [p for p, w in zip(parts, words) if w is not None], [w for w in words if w is not None]
        ids = np.array(self.words.encode_ordinary("".join([w + " " for w in words if w])), "<u4")
        ends = np.concatenate(([0], np.flatnonzero(self.last[ids]) + 1))
        counts = np.cumsum([0, *(w.count(" ") + 1 if w else 0 for w in words)])
        cuts, raw = (4 * ends[counts]).tolist(), ids.tobytes()
        self.known.update(zip(parts, [raw[a:b] for a, b in zip(cuts, cuts[1:])]))


_encoders: dict[str, CorpusEncoder] = {}
_byte_pairs: dict[str, BytePairEncoder] = {}


def encoder(path: str) -> CorpusEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = CorpusEncoder(path)
    return _encoders[path]


class BytePairEncoder:
    """Ids of a byte-level vocabulary file from tiktoken, which merges the same
    ranks faster than the tokenizers library and gives the same ids."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(byte_of[c] for c in s): i for s, i in spec["model"]["vocab"].items() if s not in special}
        self.encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, texts: list[str]) -> list[bytes]:
        """As ``CorpusEncoder.encode``."""
        return [self.encoding.encode_to_numpy(t, allowed_special="all").astype("<u4").tobytes() for t in texts]


def byte_pair_encoder(path: str) -> BytePairEncoder:
    """The byte-level encoder of this Python worker, kept from task to task."""
    if path not in _byte_pairs:
        _byte_pairs[path] = BytePairEncoder(path)
    return _byte_pairs[path]
