"""Quality scores, aligned tokens and the filter audit, on small made-up tables with odd rows."""

import random
import re
from collections import Counter
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brume.llm import alignment, filter_audit, quality, tokens
from brume.llm.bpe import byte_letters

WORDS = [a + b for a in ("sta", "ron", "mel", "ti", "quo", "ver") for b in ("da", "lin", "gor", "pu", "sem", "x", "bel")]


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) + r.choice(["", "", ",", ".\n"]) for _ in range(n))


# --- quality


def made_up_pages(n: int, seed: int) -> list[tuple]:
    """Made-up prose, and junk: signs between words, the same word again and again, capitals."""
    r, rows = random.Random(seed), []
    for i in range(n):
        text, kind = prose(r, r.randint(5, 200)), i % 6
        junk = {0: text.replace(" ", " ### "), 1: " ".join(w for w in text.split() for _ in range(3)), 2: text.upper().replace(" ", "!! ")}
        rows.append((i, junk.get(kind, text), int(kind > 2)))
    return rows


def test_quality_scores_tell_unseen_junk_from_prose(spark):
    seen, unseen = made_up_pages(400, 1), made_up_pages(300, 2)
    labels = spark.createDataFrame([(i, q) for i, _, q in seen] + [(0, None), (None, 1), (99999, 1)], "doc_id long, quality int")
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in seen] + [(5, None, "x")], "doc_id long, text string, columns string")
    weights = quality.train(docs, labels)
    rows = spark.createDataFrame([(i, t, 0.0) for i, t, _ in unseen] + [(-1, None, 0.0), (-2, "", 0.0), (None, "a", 0.0), (3, unseen[3][1], 0.0)], "doc_id long, text string, score double")
    scores = quality.score(rows, weights).collect()
    assert len(scores) == len(unseen) + 4 and all(0 <= r["score"] <= 1 for r in scores)
    by_id = {r["doc_id"]: r["score"] for r in scores}
    assert by_id[-1] == by_id[-2]
    right = [(by_id[i] >= 0.3) == (q == 1) for i, _, q in unseen]
    assert np.mean(right) > 0.97


def test_score_is_the_dot_product_of_column_shares(spark):
    weights = np.random.default_rng(3).normal(size=(1 << quality.BITS) + 1)
    texts = ["one two ### one", "", "x", "long " * 5000]
    got = {r["doc_id"]: r["score"] for r in quality.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), weights).collect()}
    for i, t in enumerate(texts):
        found, _ = quality.columns([t.encode()])
        total = sum(n * weights[c] for c, n in Counter(found.tolist()).items()) / max(1, len(found)) ** 0.5 + weights[-1]
        assert got[i] == pytest.approx(1 / (1 + np.exp(-total)), rel=1e-4, abs=1e-9)


def test_columns_do_not_depend_on_neighbours():
    texts = [t.encode() for t in ("a a b", "", "b", "### b!", " \n", "é é")]
    found, bounds = quality.columns(texts)
    for i, t in enumerate(texts):
        assert found[bounds[i] : bounds[i + 1]].tolist() == quality.columns([t])[0].tolist()


def test_quality_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    weights = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert not weights.any() and quality.score(docs, weights).collect() == []


# --- alignment


def spans(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = np.cumsum([len(p) for p in parts]).tolist()
    return list(zip([0, *ends], ends))


class Plain:
    """Aligns one text token by token."""

    def __init__(self):
        self.a = Tokenizer.from_file(tokens.vocabulary("byte_bpe_50k.json"))
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=tokens.vocabulary("piece_bpe_32k.model"))
        self.bytes = {c: b for b, c in enumerate(byte_letters())}

    def __call__(self, text: str | None) -> tuple[list[int], str, Counter]:
        nothing = [0] * 5, "", Counter()
        if not text:
            return nothing
        a, b, whole = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text), (" " + text).encode()
        in_a = [bytes(self.bytes[c] for c in self.a.id_to_token(i)) for i in a]
        in_b = [bytes.fromhex(self.b.id_to_piece(i)[3:5]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(in_a) != whole or b"".join(in_b) != whole:
            return nothing
        a, b = list(zip(a, spans(in_a))), list(zip(b, spans(in_b)))
        cuts = sorted({end for _, (_, end) in a} & {end for _, (_, end) in b})
        groups, links, overlaps = [], Counter(), 0
        a, b = a[::-1], b[::-1]
        for end in cuts:
            own = [[], []]
            for side, group in zip((a, b), own):
                while side and side[-1][1][1] <= end:
                    group.append(side.pop())
            groups.append("|".join(",".join(str(i) for i, _ in side) for side in own))
            for i, (p, q) in own[0]:
                for j, (x, y) in own[1]:
                    links[i, j] += 1
                    overlaps += max(p, x) < min(q, y)
        return [len(in_a), len(in_b), len(groups), overlaps, links.total()], ";".join(groups), links


def odd_texts() -> list:
    """Made-up texts of letters, signs and white space in unusual orders."""
    r = random.Random(5)
    letters = "ab A.,\n\t   　é日本語ह😀▁<s></s>\0\x1c\x85\r1234|=-"
    mixed = ["".join(r.choice(letters) for _ in range(r.randint(0, 40))) for _ in range(400)]
    return [None, "", " ", "  ", "\n", "a ", " a", "<|endoftext|> </s> <unk>", "haha" * 50 + " " + "=" * 333, *mixed, *(prose(r, 300) for _ in range(5)), prose(r, 40000), "one", "one"]


@pytest.mark.parametrize("most", [1, 40, 1 << 18])
def test_partners_of_tokens(spark, most):
    texts, plain = odd_texts(), Plain()
    want = [plain(t) for t in texts]
    count = Counter(pair for _, _, links in want for pair in links)
    top = Counter()
    for (a, _), n in count.items():
        top[a] = max(top[a], n)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    got = {r["doc_id"]: r for r in alignment.best_partners(docs, tokens.vocabulary("byte_bpe_50k.json"), tokens.vocabulary("piece_bpe_32k.model"), most).collect()}
    assert len(got) == len(texts)
    for i, (figures, groups, links) in enumerate(want):
        best = sum(n for (a, b), n in links.items() if count[a, b] == top[a])
        assert tuple(got[i]) == (i, *figures, sha256(groups.encode()).hexdigest() if groups else "", best, sum(n * count[p] for p, n in links.items()))


def test_links_and_groups_are_written_out(spark):
    texts, plain = odd_texts()[:60], Plain()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in alignment.align(docs, tokens.vocabulary("byte_bpe_50k.json"), tokens.vocabulary("piece_bpe_32k.model")).collect():
        _, groups, links = plain(texts[r["doc_id"]])
        assert r["groups"] == groups and {divmod(x["pair"], 1 << alignment.SHIFT): x["times"] for x in r["links"]} == links


def test_no_texts_to_align(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.best_partners(docs, tokens.vocabulary("byte_bpe_50k.json"), tokens.vocabulary("piece_bpe_32k.model")).collect() == []


# --- filter audit


def failures(docs: list[tuple]) -> list[set]:
    """The filters that each row of ``(doc_id, text, source)`` fails."""
    found = []
    for i, text, _ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        earlier = any((t or "") == text and (-1 if j is None else j) < (-1 if i is None else i) for j, t, _ in docs)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": earlier,
        }
        found.append({name for name, fails in tests.items() if fails})
    return found


def test_filters_in_every_order(spark):
    r = random.Random(6)
    unique = lambda n: " ".join(f"w{r.randrange(10**6)}" for _ in range(n))
    make = [lambda: unique(250), lambda: prose(r, 250), lambda: unique(199), lambda: unique(200), lambda: unique(220) + " |", lambda: unique(210).upper(), lambda: "", lambda: None, lambda: "　x\x1cy \n"]
    docs = [(i, r.choice(make)(), r.choice(["a", "b", "", None])) for i in range(120)]
    docs += [(i + 200, docs[i][1], r.choice("ab")) for i in range(0, 60, 2)] + [docs[0], docs[0], (None, unique(230), "a"), (None, None, "b")]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i in r.sample(range(260), 150)}
    fails, want = failures(docs), {}
    for part in {d[2] or "" for d in docs}:
        own = [(f, labels.get(d[0], (0, 0))) for d, f in zip(docs, fails) if (d[2] or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left, before = own, set()
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[name] += len(gone)
                redundant = sum(name in f and bool(f & before) for f, _ in own)
                alone = sum(f == {name} for f, _ in own)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, alone, sum(x[1][0] == 1 for x in gone), sum(x[1][1] == 1 for x in gone)]
                before.add(name)
        for (p, order, step), row in want.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    table = spark.createDataFrame([(*d, True, "x") for d in docs], "doc_id long, text string, source string, A boolean, part string").repartition(3)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_texts(table, known).collect()
    assert len(got) == len(want) and {tuple(r)[:3]: list(r)[3:] for r in got} == want


def test_audit_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_texts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
