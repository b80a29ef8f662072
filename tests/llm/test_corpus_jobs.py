"""Corpus jobs against brute force, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import (extraction, fingerprints, labelled_pages, language_model, mixing, near_duplicates, neighbours,
                         packing, phrases, suffixes, toxicity)

DOCS = "doc_id long, text string, source string, n_chars long, runs string, spans string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents with copies, near copies, shared passages, blanks, nulls and long runs."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = prose(70)
    out = [prose(rng.randint(1, 200)) for _ in range(40)]
    out += [f"{prose(30)} {shared}\n{prose(20)}" for _ in range(6)] + [shared, out[3], out[3], None, "", "  \n", "x", "a " * 300, "a " * 310]
    near = out[7].split() + prose(100).split()
    out += [" ".join(near), " ".join(near[:-2] + ["new", "end"]), f"{shared} {shared}"]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "clash", "clash") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def without_repeats(texts, span, split, join):
    """What is left of each text if windows seen in an earlier document go."""
    seen, out = {}, {}
    for doc_id, text in texts:
        parts = split((text or "").encode())
        gone = [False] * len(parts)
        windows = [tuple(parts[i:i + span]) for i in range(len(parts) - span + 1)]
        for i, window in enumerate(windows):
            if seen.setdefault(window, doc_id) < doc_id:
                gone[i:i + span] = [True] * span
        kept = join([p for p, g in zip(parts, gone) if not g])
        out[doc_id] = (len(parts), sum(gone), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_phrases_and_bytes(docs, texts):
    got = phrases.remove_repeated_phrases(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == without_repeats(texts, 50, bytes.split, b" ".join)
    got = suffixes.remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == without_repeats(texts, 50, list, bytes)
    assert suffixes.remove_repeated_text(docs).columns == docs.columns


def test_loser_tree_merges_with_shared_prefixes():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 6))) for _ in range(rng.randint(0, 30))) for _ in range(7)]

    def coded(run):
        before = b""
        for s in run:
            yield s, len(os.path.commonprefix([before, s])), None
            before = s

    merged = [(s, shared) for s, shared, _ in suffixes.merge_runs([coded(r) for r in runs])]
    assert [s for s, _ in merged] == sorted(sum(runs, []))
    assert all(n == len(os.path.commonprefix([a, b])) for (a, _), (b, n) in zip(merged, merged[1:]))


def test_near_duplicates(docs, texts):
    sets = {}
    for doc_id, text in texts:
        words = (text or "").split()
        sets[doc_id] = {tuple(words[i:i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicate_groups(docs, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_pair_bounds_lose_no_link(spark):
    """Sets made around one base, most of them just above or just below 85 percent in common."""
    rng = np.random.default_rng(11)
    base = rng.integers(0, 2**64, 400, dtype=np.uint64)
    sets = []
    for size in rng.integers(20, 400, 8):
        for edits in rng.integers(0, size // 6 + 1, 20):
            kept = rng.permutation(base[:size])[edits:]
            sets.append(np.unique(np.append(kept, rng.integers(0, 2**64, rng.integers(0, edits + 1), dtype=np.uint64))))
    rows = [(i, i, bytearray(x.tobytes())) for i, x in enumerate(sets)]
    table = spark.createDataFrame(rows, "node long, component long, hashes binary")
    got = {(r["a"], r["b"]) for r in near_duplicates._rare_pairs(table, 85).collect()}
    alike = set()
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            common = len(np.intersect1d(x, y))
            if 100 * common >= 85 * (len(x) + len(y) - common):
                alike.add((b, a))
    assert len(alike) > 300 and alike <= got and len(got) < len(sets) ** 2 / 4


def test_packing_is_whole_and_gapless(docs, texts):
    from tokenizers import Tokenizer

    path = packing.tokenizer_path()
    rows = packing.pack_documents(docs, path, length=64, keep_ids=True).collect()
    tokenizer, pieces = Tokenizer.from_file(path), {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]] = pieces.get(r["doc_id"], b"") + bytes(r["ids"])
    for doc_id, text in texts:
        assert np.frombuffer(pieces[doc_id], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert ends.get(r["sequence_id"], 0) == r["offset"]
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64


def test_mix_meets_targets_and_repeats(docs):
    first, again = ({r["doc_id"]: r["copies"] for r in mixing.mix(docs, mixing.words_of("text")).collect()} for _ in range(2))
    assert first == again and max(first.values()) <= 2
    targets = mixing.source_targets(docs.select("source", mixing.words_of("text").alias("size")))
    total = targets.agg(F.sum("target"), F.sum("source_size"), F.max(F.col("target") / F.col("source_size"))).first()
    assert total[0] == pytest.approx(1.5 * total[1]) and total[2] <= 2


def test_markers_in_texts_have_their_own_id():
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(packing.tokenizer_path(), "rb") as f:
        definition = f.read()
    whole = Tokenizer.from_buffer(definition)
    # Made-up texts with markers within words, in capitals and repeated.
    texts = ["plain words", "a<|endoftext|>b end", "", "One <|startoftext|><|startoftext|> two", "<|ENDOFTEXT|> Ärger", "<|endoftext", "more words"]
    got = packing.WordTokenizer(definition).split(*packing.arrays.text_bytes(pa.array(texts)))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_language_model_counts_exactly(docs, texts):
    held_out = F.col("doc_id") % 5 == 1
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, held_out).collect()}
    lists = {i: [*(t or "").split(), None] for i, t in texts}
    counts = {}
    for i, words in lists.items():
        for w in words if i % 5 != 1 else ():
            counts[w] = counts.get(w, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, words in lists.items():
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["train_tokens"] == n and rows[i]["score"] < 0


@pytest.mark.parametrize("bits_each, tolerance", [(language_model.BITS_EACH, 1e-6), (1 << 18, 0.03)])
def test_language_model_knows_rare_words_and_pairs(docs, texts, monkeypatch, bits_each, tolerance):
    """With room in the filter for all repeated pairs, whose counts are then rounded, and for 512 entries."""
    monkeypatch.setattr(language_model, "BITS_EACH", bits_each)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    lists = {i: [None, *(t or "").split(), None] for i, t in texts}
    learned = [words for i, words in lists.items() if i % 5 != 1]
    counts = Counter(w for words in learned for w in words[1:])
    follow = Counter(p for words in learned for p in zip(words, words[1:]))
    for a, b in follow:
        rounded = language_model.TYPICAL[np.searchsorted(language_model.STEPS, follow[a, b], side="right") - 1]
        follow[a, b] = min(rounded, counts[a], counts[b])
    below = sum(counts.values()) + 0.5 * (len(counts) + 1)
    for i, words in lists.items():
        score = 0
        for a, b in zip(words, words[1:]):
            share = language_model.PAIR_SHARE * counts[a] / (counts[a] + language_model.PAIR_PRIOR)
            score += np.log10(share * follow[a, b] / max(1, counts[a]) + (1 - share) * (counts[b] + 0.5) / below)
        assert rows[i]["score"] == pytest.approx(score, rel=tolerance)


def test_fingerprints_follow_edits(docs, texts):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == len(texts)
    assert len({rows[i]["fingerprint"] for i, t in texts}) == len({t or "" for _, t in texts})
    long = [rows[i] for i, t in texts if t and len(set(t.split())) > 60]
    assert np.mean([r["near_edited"] for r in long]) > 0.4


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 12))
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 20):
        scores = (vectors[q] * vectors).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        assert [r["vec_id"] for r in got if r["query_id"] == q] == want
    assert len(got) == 15 * 20


def test_copied_queries_are_not_broadcast(spark):
    table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.rand(1), F.rand(2)).alias("embedding"))
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 5)
    assert len(found.collect()) == 15 * 5
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("share", [0.1, 0.25, 0.4, 0.7])
def test_toxicity_generalises(share):
    rng = np.random.default_rng(0)
    toxic = rng.random(4000) < share
    sets = [np.unique(np.append(rng.integers(100, 5000, 40), rng.integers(0, 10, 3) if t else [])).astype(np.int32) for t in toxic]
    confirmed = toxic & (rng.random(4000) < 0.5)
    model = toxicity.fit(sets[:3000] + [s for s, c in zip(sets[:3000], confirmed) if c],
                         np.append(np.zeros(3000, bool), np.ones(confirmed[:3000].sum(), bool)), share)
    weights = dict(zip(model.slots.tolist(), model.weights))
    found = np.array([sum(weights.get(s, 0) for s in x.tolist()) + model.bias > np.log(0.3 / 0.7) for x in sets[3000:]])
    assert (found == toxic[3000:]).mean() > 0.97


def test_pages(spark):
    model = extraction.train(labelled_pages.PAGES)
    page = ("<html><body><nav><a href='/'>Home</a></nav><article><h1>Tom &amp; Ann</h1><p>One<br>two  <b>three</b><p>Four"
            "</article><footer>Imprint</footer>")   # made up for the test, with tags left open
    table = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p" * 1000)], "page_id long, html string")
    got = {r["page_id"]: r["main_text"] for r in extraction.extract(table, model).collect()}
    assert got[1] == "Tom & Ann\n\nOne two three\n\nFour" and got[2] == got[3] == ""


def texts_of(source):
    return " ".join("".join(text for _, _, text in extraction.parse(source).texts).split())


def test_long_attribute_values_end_at_their_quote():
    image = "data:image/png;base64," + "iVBORw0K" * 2000   # made up for the test
    assert texts_of(f'<p>One <img src="{image}" alt="a > b"> two <a href="/x">three</a> four') == "One two three four"
    assert texts_of("<p title=it's>One</p> <p class='a>Two</p> <!-- three") == "One Two"
    assert texts_of('<a b=">" ' * 50_000 + ">One") == "One"


def test_only_hidden_elements_hide_text():
    page = ('<p>One<svg-icon name="a"></svg-icon> two <svg width="1"/> three <select-menu>four</select-menu>'
            '<svg><text>no</text></svg> five <SCRIPT>no</SCRIPT> six <svg/> seven <script/> no')
    assert texts_of(page) == "One two three four five six seven"


def test_a_frequent_line_among_different_words(spark, monkeypatch):
    """One line in every document, mostly with words of its own around it, and few words to an automaton."""
    monkeypatch.setattr(phrases, "AUTOMATON_WORDS", 3_000)
    rng = random.Random(8)
    line = " ".join(f"line{i}" for i in range(12))
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    texts = [(i, f"{own(i, 45)} {line} {own(-i, 45)}") for i in range(1, 1500)]
    texts += [(2000 + i, f"{own(i, 45)} {line} {own(-j, rng.randint(20, 45))}") for i, j in zip(range(1, 300), range(150, 450))]
    table = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    got = phrases.remove_repeated_phrases(table).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    want = without_repeats(texts, 50, bytes.split, b" ".join)
    assert {r[0]: tuple(r[1:]) for r in got} == want and sum(n > 0 for _, n, _ in want.values()) > 250


def test_cut_text_keeps_other_columns(docs, texts):
    """The same text as the digest query's, with every other column as it was."""
    cut = {r["doc_id"]: r for r in suffixes.remove_repeated_text(docs).collect()}
    kept = {r["doc_id"]: r for r in suffixes.remove_repeated_bytes(docs, keep_text=True).collect()}
    before = {r["doc_id"]: r for r in docs.collect()}
    assert len(cut) == len(texts)
    for i, row in cut.items():
        assert row["text"] == bytes(kept[i]["kept"]).decode("utf-8", "ignore")
        assert all(row[c] == before[i][c] for c in docs.columns if c != "text")


@pytest.mark.parametrize("article, rest", [("<article>{}</article>", "<section class='comments'>{}</section>"),
                                           ("<div id='content' class='post'>{}</div>", "<div class='comment-list'>{}</div>"),
                                           ("<main>{}</main>", "<aside class='sidebar'>{}</aside>")])
def test_articles_keep_lists_links_tables_and_headings(article, rest):
    """Made-up pages whose menus and comments are built of the same elements as their articles."""
    long = " ".join(["The bridge stays closed until the water falls."] * 5)
    inner = (f"<h1>Flood</h1><p>See <a href='/m'>the map</a> now.</p><h3>What to do</h3><ul><li>Stay in.</li><li>{long}</li>"
             f"<li><a href='/s'>Sand</a> helps</li></ul><h4>Levels</h4><table><tr><th>Day</th><td>12 cm</td></tr></table><h5>Said</h5>"
             f"<blockquote>It rained.</blockquote><h6>End</h6><p>{long}</p>")
    other = f"<h3>Comments</h3><ul><li>I saw it</li><li><p>{long}</p></li></ul><a href='/r'>Reply</a>"
    page = ("<html><body><nav class='menu'><ul><li><a href='/'>Home</a></li><li><a href='/l'>A long line about the market in town</a></li></ul></nav>"
            + article.format(inner) + rest.format(other) + "<footer><h4>Contact</h4><ul><li>Mail</li></ul></footer></body></html>")
    want = ["Flood", "See the map now.", "What to do", "Stay in.", long, "Sand helps", "Levels", "Day", "12 cm", "Said", "It rained.", "End", long]
    assert extraction.main_text(page, extraction.train(labelled_pages.PAGES)).split("\n\n") == want
