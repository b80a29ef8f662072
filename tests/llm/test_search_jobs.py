"""Lexical search, secrets and spelling variants against plain versions, on rows made up here."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from revlens.llm import lexical_search, secrets, spelling

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranks(docs, queries, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs if doc_id is not None]
    n = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        found = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms_of(text)) if c[t])
            if score > 0:
                found.append((-score, doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, block", [(16_000_000, 20_000), (2_000, 10)])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells, block):
    """With few and with many groups of documents and of queries."""
    monkeypatch.setattr(lexical_search, "TABLE_CELLS", cells)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block)
    monkeypatch.setattr(lexical_search, "FIRST_DEPTH", 2)
    rng = random.Random(4)
    words = ["".join(rng.choices("abcÉé1", k=rng.randint(1, 4))) for _ in range(150)]
    text = lambda n: rng.choice(" -\n_").join(rng.choices(words, [1 / (i + 1) for i in range(150)], k=n))
    docs = list(enumerate(text(rng.randint(1, 80)) for _ in range(400)))
    docs += [(400 + i, docs[7][1]) for i in range(30)] + [(7, docs[8][1]), (500, None), (501, ""), (502, "--"), (None, text(9)), (503, text(20_000))]
    queries = [(i, text(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, ""), (22, "unheardof"), (23, docs[7][1])]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, rank string").repartition(5)
    asked = spark.createDataFrame([(*q, "clash") for q in queries], "item_id long, text string, score string")
    got = lexical_search.rank_documents(table, asked, 9).collect()
    assert sorted(map(tuple, got)) == plain_ranks(docs, queries, 9)
    assert lexical_search.rank_documents(table.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(table, asked.limit(0)).count() == 0


def test_search_stops_early():
    """One list of equal impacts ends the search long before the last place."""
    import numpy as np

    docs = np.arange(5000)
    counts = np.where(docs < 100, 9, 1)
    shard = lexical_search.Shard(docs, np.full(5000, 10), np.ones(5000, int), np.zeros(5000, np.int32), counts, 1, 5000, 50_000)
    scores, found = shard.search(np.array([0]), np.array([7]), 20, (np.empty(0, np.int64), np.empty(0, np.int64)))
    assert found.tolist() == list(range(20)) and (shard.seen_by == 1).sum() < 300


def plain_spans(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGN, text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


@pytest.fixture(scope="module")
def samples(spark):
    """Made-up random strings and identifiers."""
    rng = random.Random(9)
    parts = "get set user name file read write list index value count type error data path config parser build".split()
    ordinary = [rng.choice("_-").join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [(v, False) for v in ordinary + parts * 5] + [("".join(rng.choices(string.ascii_letters + string.digits, k=32)), True) for _ in range(300)]
    return spark.createDataFrame(rows + [(None, True), ("é", None), ("", False)], "value string, secret boolean")


def test_secrets_in_known_formats(spark, samples):
    texts = ["", None, "😀ü password: token: abcdefghijk", "PassWord='hunter2hunter2' api-key", "x" * 10 + "AKIA" + "A1" * 6 + "AKIA" + "0" * 11,
             "0a" * 16 + "g" + "0a" * 15 + "f", " ".join(f"api_key = k{i:09}" for i in range(1200)), "AKIA" + "B" * 100_000, "secret" + " " * 50_000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] + [(0, "token=12345678", "clash")], "doc_id long, text string, hex string")
    got = secrets.find_secrets(rows, secrets.train(samples)).collect()
    known = sorted((r["doc_id"], [tuple(s) for s in r["spans"] if s["kind"] < 3]) for r in got)
    assert known == sorted([(i, plain_spans(t or "")) for i, t in enumerate(texts)] + [(0, [(0, 0, 14)])])


def test_random_strings_stand_out(spark, samples):
    """Made-up keys without a known format, none of them among the samples."""
    rng = random.Random(10)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=24)) for _ in range(100)]
    names = ["_".join(rng.choices("user index config error value parser type count".split(), k=4)) for _ in range(100)]
    rows = [(i, f"call {name}(); é {key} end") for i, (key, name) in enumerate(zip(keys, names))]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), secrets.train(samples)).collect()
    spans = {r["doc_id"]: [rows[r["doc_id"]][1][s["start"]:s["end"]] for s in r["spans"]] for r in found}
    assert sum(key in spans[i] for i, key in enumerate(keys)) >= 97
    assert sum(len(s) for s in spans.values()) <= 101


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(3)
    bases = ["aaaaaaa", "aaaaaaaa", "abababab", "straße", "überaus", "ÿÿÿÿÿÿÿ"] + ["".join(rng.choices("abcé", k=rng.randint(7, 9))) for _ in range(60)]
    counts = Counter()
    for word in bases:
        n = rng.choice([1, 2, 30, 400])
        for _ in range(6):
            counts[word] += n
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abé") + word[i + rng.randint(0, 1):]])
            n = rng.choice([1, 2, 3, n // 10 + 1])
    words = spark.createDataFrame([(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)], "word string")
    kept = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    want = {}
    for w, n in kept.items():
        others = sorted((-m, v) for v, m in kept.items() if near(v, w))
        best = others[0] if others and -others[0][0] >= 10 * n else None
        want[w] = (best and best[1], n, len(others), best and -best[0])
    roots = {}
    for w in want:
        roots[w] = w
        while want[roots[w]][0]:
            roots[w] = want[roots[w]][0]
    got = {r["word"]: r for r in spelling.group_variants(words).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    assert {w: r["root"] for w, r in got.items()} == roots and sum(w != r for w, r in roots.items()) > 5
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_letter_runs(spark):
    rows = [(1, "Überaus-STRASSENÄ x1234567 ×abcdef÷ 😀abcdefg"), (2, None), (3, "")]
    got = spelling.letter_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["word"] for r in got.collect()) == sorted(["Überaus", "strassenÄ", "×abcdef÷", "abcdefg"])
