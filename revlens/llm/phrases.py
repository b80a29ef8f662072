"""Remove phrases that an earlier document already holds, with Aho-Corasick automata.

Phrases are 50 consecutive words. Passages around anchors that several documents share (see
``repeats``) are dealt into shards by the anchor and the words on its longer side, so that a frequent
line with different text around it is spread out. Each shard confirms which of its phrases recur,
compiles them into automata, and streams the passages of all documents through them, which gives
every occurrence of every recurring phrase.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from revlens.llm import arrays, repeats

SPAN = 50
WORDS = repeats.Elements(SPAN, 8, arrays.word_hashes)
# Words in the phrases of one automaton; it takes about 30 bytes for each. Every different one of them
# is a character there, of which there are 1.05 million.
AUTOMATON_WORDS = 1_000_000
# Passages searched together; the last anchor's come on top.
SHARD_PASSAGES = 10_000
# Words become characters from here on, above the surrogates. The first stands for all words that
# no phrase of the automaton has.
_FIRST_CHAR = 0xE000
_PASSAGES = "bucket int, gram long, doc_id long, key long, start int, words binary, spans binary"


def remove_repeated_phrases(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): what is left without repeated phrases.

    A word goes if a window of 50 words covering it also starts in a document with a smaller
    doc_id. Null and empty texts give zero counts and the hash of no bytes; texts under 50 words
    stay whole; rows that repeat a doc_id are judged one by one against smaller ids only.
    ``keep_text`` adds ``kept``, the remaining words joined by one space.
    """
    docs = docs.select("doc_id", "text")
    spans = _occurrences(repeats.with_parts(docs, repeats.shared_anchors(docs, WORDS), "runs"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch, 8 * arrays.SLICE_BYTES):
                yield _kept(part, keep_text)

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + (", kept string" if keep_text else "")
    return repeats.with_parts(docs, spans, "spans").mapInArrow(finish, schema)


def _kept(part: pa.RecordBatch, keep_text: bool) -> pa.RecordBatch:
    data, offsets = arrays.text_bytes(part.column("text"))
    rows = []
    for i, blobs in enumerate(part.column("spans").to_pylist()):
        text = data[offsets[i]:offsets[i + 1]].tobytes()
        words = text.split()
        n = len(words)
        gone = repeats.covered(blobs, text, n)
        if gone is not None:
            words = [words[k] for k in np.flatnonzero(~gone)]
        kept = b" ".join(words)
        rows.append((n, n - len(words), hashlib.sha256(kept).hexdigest()) + ((kept.decode(),) if keep_text else ()))
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"]
    columns = [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))]
    return pa.RecordBatch.from_arrays(columns, names=names[:len(columns)])


def _occurrences(asked: DataFrame) -> DataFrame:
    """Spans of words to remove, from documents with the runs that need a closer look."""
    buckets = 64 * int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = pa.schema([("bucket", pa.int32()), ("gram", pa.int64()), ("doc_id", pa.int64()), ("key", pa.int64()),
                        ("start", pa.int32()), ("words", pa.binary()), ("spans", pa.binary())])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every distinct passage of the task, from its smallest document. The others lose theirs."""
        first: dict[bytes, tuple[int, list[tuple[int, int, int]]]] = {}
        lost, size = defaultdict(list), 0
        for found in map(split_by_side, repeats.passages(batches, WORDS)):
            starts, ends, _ = arrays.word_spans(found.data, found.offsets)
            text = found.data.tobytes()
            bounds = zip(starts[found.first].tolist(), ends[found.end - 1].tolist())
            about = zip(found.gram.tolist(), found.doc_id.tolist(), found.key.tolist(), found.start.tolist())
            for (a, b), (gram, *p) in zip(bounds, about):
                words = b" ".join(text[a:b].split())
                known = first.get(words)
                if known is None or p[0] < known[1][0][0]:
                    first[words] = gram, [p]
                    size += 0 if known else len(words)
                    losing = known[1] if known else []
                elif p[0] == known[1][0][0]:
                    known[1].append(p)
                    continue
                else:
                    losing = [p]
                for doc_id, key, start in losing:
                    lost[doc_id].append((key, start, start + words.count(b" ") + 1))
            if size > 64 << 20:
                yield from rows(first, lost)
                first, lost, size = {}, defaultdict(list), 0
        yield from rows(first, lost)

    def rows(first, lost) -> Iterator[pa.RecordBatch]:
        out = [{"bucket": gram * buckets >> 64, "gram": gram - 2**63, "doc_id": doc_id, "key": key,
                "start": start, "words": words} for words, (gram, held) in first.items() for doc_id, key, start in held]
        out += [{"bucket": d % 65_536, "doc_id": d, "spans": np.array(x, np.int64).tobytes()} for d, x in lost.items()]
        for i in range(0, len(out), 10_000):
            yield pa.RecordBatch.from_pylist(out[i:i + 10_000], schema)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = defaultdict(lambda: defaultdict(list)), 0
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column("spans")))
            if known.num_rows:
                yield known.select(["doc_id", "spans"])
            for row in batch.filter(pc.is_null(batch.column("spans"))).to_pylist():
                if row["gram"] not in shard and size > SHARD_PASSAGES:
                    yield repeats.span_batch(search_shard(shard.values()))
                    shard, size = defaultdict(lambda: defaultdict(list)), 0
                shard[row["gram"]][row["words"]].append((row["doc_id"], row["key"], row["start"]))
                size += 1
        yield repeats.span_batch(search_shard(shard.values()))

    passages = asked.mapInArrow(send, _PASSAGES).repartition("bucket")
    return passages.sortWithinPartitions("gram").mapInArrow(locate, repeats.SPANS)


def search_shard(groups: Iterable[dict[bytes, list[tuple[int, int, int]]]]) -> list[tuple[int, int, int, int]]:
    """Stream passages through automata of the phrases that recur among them.

    Each group lists ``(doc_id, key, start)`` for every passage around one anchor. Returns
    ``(doc_id, key, start, end)`` for each recurring phrase in all documents but the first with it.
    """
    removed = []
    texts, phrases = [], {}
    for group in groups:
        if sum(map(len, group.values())) < 2:
            continue
        spelled = {tuple(words.split(b" ")): held for words, held in group.items()}
        recurring = _confirmed(spelled)
        if recurring:
            texts.extend(spelled.items())
            phrases.update(recurring)
    waiting = list(phrases.items())
    while waiting:
        chars: dict[bytes, str] = {}
        automaton, size = ahocorasick.Automaton(), 0
        while waiting and size + len(waiting[-1][0]) <= AUTOMATON_WORDS:
            phrase, doc_id = waiting.pop()
            size += len(phrase)
            automaton.add_word("".join([chars.get(w) or chars.setdefault(w, chr(_FIRST_CHAR + 1 + len(chars))) for w in phrase]),
                               (len(phrase), doc_id))
        automaton.make_automaton()
        other_word = chr(_FIRST_CHAR)
        for words, held in texts:
            for end, (length, doc_id) in automaton.iter("".join([chars.get(w, other_word) for w in words])):
                for other, key, start in held:
                    if other > doc_id:
                        removed.append((other, key, start + end + 1 - length, start + end + 1))
    return removed


def split_by_side(p: repeats.Passages) -> repeats.Passages:
    """Each passage as one or two: windows with most words after the anchor, and those with most before.

    All windows of a part hold the anchor and half of the other words on that side, which together
    become the part's anchor. Equal windows still have equal anchors, and none is in two parts.
    """
    half = (SPAN - WORDS.gram) // 2
    hashes, _ = arrays.word_hashes(p.data, p.offsets)
    last = p.end - SPAN
    after, before = last >= p.anchor - half, p.first < p.anchor - half
    first = np.concatenate((np.maximum(p.first, p.anchor - half)[after], p.first[before]))
    end = np.concatenate((p.end[after], np.minimum(last, p.anchor - half - 1)[before] + SPAN))
    anchor = np.concatenate((p.anchor[after], p.anchor[before] - half - 1))
    size = np.repeat((WORDS.gram + half, WORDS.gram + half + 1), (after.sum(), before.sum()))
    both = np.concatenate((np.flatnonzero(after), np.flatnonzero(before)))
    return repeats.Passages(p.data, p.offsets, p.doc_id[both], p.key[both], p.start[both] + first - p.first[both],
                            first, anchor, end, arrays.range_hashes(hashes, anchor, anchor + size))


def _confirmed(texts: dict[tuple, list]) -> dict[tuple, int]:
    """Phrases that recur in the passages around one anchor, with the first document to hold them.

    If all documents have the same passage, it is one long phrase; else each window is looked at.
    """
    if len(texts) == 1:
        return {text: min(h[0] for h in held) for text, held in texts.items()}
    first, times = {}, Counter()
    for text, held in texts.items():
        doc_id = min(h[0] for h in held)
        for i in range(len(text) - SPAN + 1):
            phrase = text[i:i + SPAN]
            times[phrase] += len(held)
            first[phrase] = min(first.get(phrase, doc_id), doc_id)
    return {phrase: first[phrase] for phrase, n in times.items() if n > 1}


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and hash of every document without the phrases of earlier documents."""
    return remove_repeated_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
