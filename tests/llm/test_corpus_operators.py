"""The corpus operators against brute force, on small made-up tables with odd rows."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from brume.llm import bpe, fingerprints, jaccard, lines, packing, repeats, search, tokens, toxicity, url_lists, wavelet
from brume.workspace import new_folder

WORDS = [a + b for a in ("sta", "ron", "mel", "ti", "quo", "ver") for b in ("da", "lin", "gor", "pu", "sem", "x", "bel")]


def texts() -> list:
    """Made-up texts: copies, near copies, shared passages, nulls, empty and odd ones."""
    r = random.Random(7)
    prose = lambda n: " ".join(r.choice(WORDS) + r.choice(["", "", ",", ".\n"]) for _ in range(n))
    base, passage = prose(120), prose(90)
    near = []
    for edits in (1, 1, 2, 3, 6, 20):
        own = base.split(" ")
        for i in r.sample(range(len(own)), edits):
            own[i] = f"edit{r.random()}"
        near.append(" ".join(own))
    odd = [None, "", " ", "one", "Two words", "é́ İ ß 日本 <|endoftext|> \x1c 　x", "aaa " * 300, "\n\n--\n", "\0" * 900]
    return [base, base, *near, f"{prose(40)}\n{passage}\n{prose(40)}", f"{prose(70)}\n{passage}\n{prose(9)}", prose(900), *odd, "one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, "x", 0) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, digest int").repartition(3)


@pytest.fixture(scope="module")
def plain(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_token_files_hold_every_id(spark, docs, plain):
    path, folder = tokens.vocabulary("word_bpe_49k.json"), new_folder(spark, "token-files")
    wavelet.write_token_files(docs, folder, path, end_id=1, shard_tokens=500)
    got = {r["doc_id"]: tuple(r)[1:] for r in wavelet.read_token_files(spark.read.schema(wavelet.SHARDS).parquet(folder)).collect()}
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for i, t in sorted(plain.items()):
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], np.uint32)
        want[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == want


def test_wavelet_matrix_answers_queries():
    ids = np.random.default_rng(1).integers(0, 40, 3000).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all() and [matrix[i] for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    for value in (0, 7, 39, 63, 99):
        assert matrix.occurrences(value) == np.flatnonzero(ids == value).tolist()
        assert matrix.count(value, 100, 2000) == (ids[100:2000] == value).sum()


def test_byte_pairs_match_the_library(docs, plain):
    path = tokens.vocabulary("byte_bpe_50k.json")
    library, codec = Tokenizer.from_file(path), bpe.BytePairCodec(path)
    for t, fast in zip(plain.values(), tokens.BytePairEncoder(path).encode(list(plain.values()))):
        ids = library.encode(t, add_special_tokens=False).ids
        assert codec.encode(t) == ids == np.frombuffer(fast, np.uint32).tolist()
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)
    back = bpe.decode_documents(bpe.encode_documents(docs, path), path).collect()
    assert {r["doc_id"]: r["text"] for r in back} == plain


def test_packing_places_every_token_once(docs):
    rows = packing.pack(docs, tokens.vocabulary("byte_bpe_50k.json"), size=256).collect()
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    held = defaultdict(list)
    for r in rows:
        held[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in held.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [a for a, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(held) <= 1.15 * sum(r["length"] for r in rows) / 256 + 1


def test_repeated_strings_by_brute_force(docs, plain):
    length, seen = 300, Counter()
    raw = {i: t.encode() for i, t in plain.items()}
    for t in raw.values():
        seen.update(t[i : i + length] for i in range(len(t) - length + 1))
    for most in (4096, 1):
        got = {r["doc_id"]: (bytes(r["kept"]), r["n_removed"]) for r in repeats.remove_repeats(docs, length, most).collect()}
        for i, t in raw.items():
            gone = {k for j in range(len(t) - length + 1) if seen[t[j : j + length]] > 1 for k in range(j, j + length)}
            assert got[i] == (bytes(c for k, c in enumerate(t) if k not in gone), len(gone))


def test_first_of_repeated_strings_stays_by_brute_force(docs, plain):
    length, places = 300, defaultdict(list)
    raw = {i: t.encode() for i, t in sorted(plain.items())}
    for i, t in raw.items():
        for j in range(len(t) - length + 1):
            places[t[j : j + length]].append((i, j))
    cover = lambda spots: {(i, k) for i, j in spots for k in range(j, j + length)}
    again = [p for p in places.values() if len(p) > 1]
    gone = cover(x for p in again for x in p[1:]) - cover(p[0] for p in again)
    for most in (4096, 1):
        got = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs, length, most, keep_first=True).collect()}
        assert got == {i: bytes(c for k, c in enumerate(t) if (i, k) not in gone) for i, t in raw.items()}
        assert all(any(s in t for t in got.values()) for s, p in places.items() if len(p) > 1)


@pytest.mark.parametrize(("words", "percent", "rare"), [(3, 90, 32), (5, 80, 32), (3, 90, 0)])
def test_similar_groups_by_brute_force(docs, plain, words, percent, rare):
    sets = {}
    for i, t in plain.items():
        w = t.encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.link_groups(docs, words, percent, rare).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_fingerprints_estimate_likeness(docs, plain):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(plain, reverse=True)
    for a, b in zip(order, order[1:] + order[:1]):
        assert rows[a]["n_chars"] == len(plain[a]) and 0 <= rows[a]["near_next"] <= 1
        if plain[a] == plain[b]:
            assert rows[a]["near_next"] == 1 and rows[a]["fingerprint"] == rows[b]["fingerprint"]
    r = random.Random(3)
    a = [str(r.random()) for _ in range(3000)]
    x, y = fingerprints.fingerprints([" ".join(a), " ".join(a[:2000] + [w + "x" for w in a[2000:]])], 1)
    assert fingerprints.likeness(x, y) == pytest.approx(0.5, abs=0.12)


def test_edited_copies_by_brute_force(docs, plain):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_next(docs).collect()}
    order = sorted(plain, reverse=True)
    for a, b in zip(order, order[1:] + order[:1]):
        half = len(plain[a]) // 2
        edited = plain[a][: len(plain[a]) - half] + plain[b][:half]
        assert rows[a]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[a]["edited_fingerprint"] == fingerprints.fingerprints([edited])[0].hex()
        shingles = []
        for t in (plain[a], edited, plain[b]):
            w = t.encode().split()
            shingles.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
        own, other, following = shingles
        for name, x in (("near_edited", other), ("near_next", following)):
            assert rows[a][name] == pytest.approx(len(own & x) / len(own | x) if own | x else 1, abs=0.2)


def test_unlike_short_texts_are_not_alike():
    prints = fingerprints.fingerprints([f"word{i}" for i in range(60)])
    near = [fingerprints.likeness(a, b) for i, a in enumerate(prints) for b in prints[:i]]
    assert max(near) < 0.25 and fingerprints.likeness(prints[0], fingerprints.fingerprints(["word0"])[0]) == 1


def test_common_blocks_leave_later_documents(docs, plain):
    got = {r["doc_id"]: r for r in lines.remove_common_blocks(docs).collect()}
    assert len(got) == len(plain) and got[4]["n_removed"] > 0 and got[4]["earlier"] == [1] and got[1]["text"] == plain[1]
    kept = Counter(x for r in got.values() for x in (r["text"] or "").split("\n"))
    assert all(kept[x] for t in plain.values() for x in t.split("\n") if x.strip())
    assert lines.aligned(list("abcxyzdef"), list("abcdqef")) == [(0, 0), (1, 1), (2, 2), (6, 3), (7, 5), (8, 6)]


def test_lines_of_many_documents_count(spark):
    """Made-up tables: copies that are a third of all rows, and a text that repeats its only long line."""
    r = random.Random(4)
    line = lambda: " ".join(r.choice(WORDS) for _ in range(12))
    shared = f"{line()}\n{line()}"
    rows = [(i, shared if i % 3 == 0 else f"{line()}\n{line()}") for i in range(3600)]
    often = line()
    rows += [(4000 + i, "\n".join([often] * 600 + [str(i)])) for i in range(2)]
    got = {x["doc_id"]: x for x in lines.remove_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in range(3600) if got[i]["text"] != rows[i][1]] == list(range(3, 3600, 3))
    assert {(got[i]["text"], *got[i]["earlier"]) for i in range(3, 3600, 3)} == {("", 0)} and got[4001]["text"] == "1"


def test_common_blocks_by_brute_force(spark):
    """Made-up documents of few different lines, so that most blocks have parts in several others."""
    r = random.Random(11)
    known = [" ".join(r.choice(WORDS) for _ in range(n)) for n in (1, 2, 3, 4, 7, 9, 12, 12, 12, 25) * 3]
    rows = [(1, known[6]), (2, known[7]), (7, f"{known[6]}\n{known[7]}\nseven"), (9, f"nine\n{known[6]}\n{known[7]}")]
    rows += [(i, "\n".join(r.choice(known) for _ in range(r.randrange(1, 9)))) for i in range(10, 150)]
    got = {x["doc_id"]: x["text"] for x in lines.remove_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for i, t in rows:
        own = t.split("\n")
        blocks = [(a, z) for a in range(len(own)) for z in range(a + 1, len(own) + 1) if len(" ".join(own[a:z]).split()) >= 20]
        gone = {k for a, z in blocks if tuple(own[a:z]) in seen for k in range(a, z)}
        assert got[i] == "\n".join(x for k, x in enumerate(own) if k not in gone)
        seen.update(tuple(own[a:z]) for a, z in blocks)
    assert got[9] == "nine"


def test_short_lines_and_unspaced_scripts_count(spark):
    """Made-up texts: a list of short items, and Chinese letters at random."""
    r = random.Random(12)
    items, han = "\n".join(r.choice(WORDS) for _ in range(30)), "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(60))
    rows = [(1, items), (2, han), (3, f"{items}\nthree"), (4, f"four\n{han}")]
    got = lines.remove_common_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x["doc_id"], x["text"]) for x in got) == [(1, items), (2, han), (3, "three"), (4, "four")]


def test_products_by_brute_force(spark):
    numbers = np.random.default_rng(5).normal(0, 1, (300, 8)) * np.random.default_rng(6).choice([5, 40, 300], (300, 1))
    vectors = {i: [int(x) for x in v] for i, v in enumerate(numbers)} | {300: [0] * 8, 301: [0] * 8}
    table = spark.createDataFrame([*vectors.items(), (302, None)], "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in sorted(search.top_products(table, table.where("vec_id % 10 = 0"), k=7, group_rows=40, query_rows=9).collect()):
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 301, 10):
        scores = sorted((-sum(a * b for a, b in zip(v, vectors[q])), i) for i, v in vectors.items() if i != q)
        assert got[q] == [(i, -s) for s, i in scores[:7]]


def test_short_and_distant_vectors_are_not_multiplied():
    r = np.random.default_rng(8)
    numbers = r.normal(0, 1, (4000, 8)) * r.choice([5, 40, 300], (4000, 1))
    lengths = np.linalg.norm(numbers, axis=1)
    order = np.argsort(-lengths)
    first, rest, sizes = numbers[order[:1000]], numbers[order[1000:]], lengths[order[1000:]]
    tried = 0
    for query in numbers[:100]:
        beat = np.sort(first @ query)[-20]
        near = search.candidates(sizes, rest / sizes[:, None], query, beat)
        assert set(np.flatnonzero(rest @ query >= beat)) <= set(near)
        tried += len(near)
    assert tried < 0.2 * 100 * len(rest)


def test_products_of_many_groups_by_brute_force(spark):
    """Vectors of every length, so that groups are left out for some queries and not for others."""
    r = np.random.default_rng(9)
    numbers = np.floor(r.normal(0, 1, (1500, 6)) * r.choice([2, 30, 60, 400], (1500, 1))).astype(int)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(numbers)], "vec_id long, vector array<long>")
    got = defaultdict(list)
    for x in sorted(search.top_products(table, table.where("vec_id % 10 = 0"), k=3, group_rows=200, query_rows=40).collect()):
        got[x["query_id"]].append((x["vec_id"], x["score"]))
    for q in range(0, 1500, 10):
        scores = numbers @ numbers[q]
        assert got[q] == [(i, scores[i]) for i in np.lexsort((np.arange(1500), -scores)) if i != q][:3]


def test_identity_terms_weigh_alike(spark):
    """Invented labels: insults are toxic, and one group is mentioned mostly in toxic rows."""
    r = random.Random(2)
    rows = []
    for i in range(400):
        toxic = i % 2
        group = "muslims" if r.random() < (0.9 if toxic else 0.1) else "christians"
        rows.append((i, " ".join([r.choice(WORDS), group, r.choice(WORDS), "insultword" if toxic and r.random() < 0.8 else r.choice(WORDS)]), toxic))
    table = spark.createDataFrame([*rows, (400, None, 1), (401, "", None)], "doc_id long, text string, toxic int")
    weights = toxicity.train(table.drop("toxic"), table.drop("text"))
    asked = spark.createDataFrame([(1, "muslims stada"), (2, "christians stada"), (3, "insultword stada"), (4, None)], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score(asked, weights).collect()}
    assert abs(score[1] - score[2]) < 0.1 < 0.2 < score[3] - score[1] and 0 <= score[4] <= 1


def test_lists_count_at_fetch_time(spark):
    entries = spark.createDataFrame([("bad", "X.org", True, 10), ("bad", "x.org", False, 20), ("bad", "x.org", True, 30), (None, "y.org", True, 0)], "list string, domain string, listed boolean, at int")
    pages = [(1, "http://a.x.org/p", 9), (2, "https://u:p@X.org:80/", 10), (3, "http://x.org", 20), (3, "http://x.org", 30), (3, "http://x.org", 30), (4, None, 30), (5, "http://xx.org", 35), (6, "http://x.org", None)]
    got = url_lists.judge_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at int"), entries).collect()
    assert sorted((r["page_id"], r["blocked"]) for r in got) == [(1, False), (2, True), (3, False), (3, True), (3, True), (4, False), (5, False), (6, False)]


def test_empty_tables_give_no_rows(spark, docs):
    none, byte_pairs = docs.limit(0), tokens.vocabulary("byte_bpe_50k.json")
    for result in (
        bpe.round_trip_digests(none, byte_pairs), packing.pack(none, byte_pairs), repeats.removal_report(none), jaccard.link_groups(none),
        fingerprints.compare_with_next(none), lines.remove_common_blocks(none),
    ):
        assert result.count() == 0


def test_word_ids_are_those_of_the_library():
    path, r = tokens.vocabulary("word_bpe_49k.json"), random.Random(4)
    letters = [chr(c) for c in range(0x3001)]
    odd = [*"abAB.,!'sS tTdD\n\t0²一 ΣςéÉ日\x1c\x85", "क़", "J̌", "İ", "<|endoftext|>", "<|ENDOFTEXT|>"]
    mixed = ["".join(r.choice(odd) for _ in range(r.randint(1, 30))) for _ in range(5000)]  # made-up words of unusual letters
    texts = [*letters, *(c + "," for c in letters), *mixed, "word " * 100_000]
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert tokens.CorpusEncoder(path).encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in want]


@pytest.mark.parametrize("length", [3, 5, 32, 40])
def test_run_length_index_covers_long_matches(length):
    r = random.Random(length)
    for letters in ("a", "ab", "abcd") * 20:
        bases = ["".join(r.choice(letters) for _ in range(r.randint(0, 90))) for _ in range(4)]
        strings = [(r.choice(bases)[r.randint(0, 40) :] + r.choice(bases)[: r.randint(0, 60)]).encode() for _ in range(r.randint(1, 9))]
        times = Counter(s[i : i + length] for s in strings for i in range(len(s) - length + 1))
        want = [{j for i in range(len(s) - length + 1) if times[s[i : i + length]] > 1 for j in range(i, i + length)} for s in strings]
        got = [set() for _ in strings]
        for string, start, end in zip(*repeats.RunLengthIndex(strings, length).long_matches()):
            got[string].update(range(start, end))
        assert got == want


def test_blocks_are_those_that_both_documents_have():
    r = random.Random(12)
    moved = 0
    for _ in range(600):
        old, new = ([r.randrange(r.choice([3, 30])) for _ in range(r.randint(0, 25))] for _ in range(2))
        for _ in range(r.randint(0, 3)):  # parts of the old document, in any order
            i, at = r.randint(0, len(old)), r.randint(0, len(new))
            new[at:at] = old[i : i + 5]
        words, least = [x % 4 + 1 for x in new], 8
        runs = {tuple(old[i:j]) for i in range(len(old)) for j in range(i + 1, len(old) + 1)}
        shared = [(a, z) for a, z in lines.shortest_runs(words, least) if tuple(new[a : z + 1]) in runs]
        want = {i for a in range(len(new)) for z in range(a, len(new)) if sum(words[a : z + 1]) >= least and tuple(new[a : z + 1]) in runs for i in range(a, z + 1)}
        got = lines.common_blocks(old, new, words, least, shared)
        assert {i for a, z in got for i in range(a, z + 1)} == want
        moved += len(want) > sum(z + 1 - a for a, z in lines.blocks(lines.aligned(old, new)))
    assert moved > 20


def test_diff_decides_what_goes(monkeypatch):
    old, words = list(range(10)), [5] * 10
    assert lines.common_blocks(old, old, words, 20, [(0, 3)]) == [(0, 9)]
    monkeypatch.setattr(lines, "aligned", lambda a, b: [])
    assert lines.common_blocks(old, old, words, 20, [(0, 3)]) == []


def test_first_places_come_from_the_run_length_index(monkeypatch):
    built = []

    class Index(repeats.RunLengthIndex):
        def __init__(self, strings, length):
            built.append(len(strings))
            super().__init__(strings, length)

    monkeypatch.setattr(repeats, "RunLengthIndex", Index)
    shared = bytes(range(40))
    table = pa.table({"id": [2, 1], "digest": [0, 0], "first": [5, 7], "gram": [9, 9], "n": [1, 1], "bytes": [b"x" + shared, shared + b"y"]})
    spans = repeats._first_and_later(table, 32).to_pylist()
    assert built == [2]
    assert [(s["id"], s["start"], s["end"], s["stays"]) for s in spans] == [(1, 7, 47, True), (2, 6, 46, False)]
