"""Score texts with a word-pair language model, its frequent pairs in a log-frequency Bloom filter.

Counts of words and word pairs are summed over the whole training text. Pairs are kept in Bloom
filters: each goes in once for every step of a rising scale that its count reaches, so a count is
read back by asking for one step after the other. The most frequent pairs are broadcast in a filter
of fixed size; all others are in one filter for each bucket of pairs, which grows with the text and
stays in its bucket. The most frequent words are broadcast with their exact counts, the others stay
in buckets too. What is broadcast covers every word and pair that could gather in one task.

Words and pairs of a slice of text that are not in the broadcast part are sent to their buckets, in
the order of the text. The answers come back in that order and meet their slice, which is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import arrays
from revlens.llm.components import stored

BUCKETS = 1024
FREQUENT_WORDS = 1 << 20
FILTER_BYTES = 1 << 24
PROBES = 10
BITS_EACH = 14
# Share of a word's probability that comes from the pair with the word before it, once that word
# is frequent; PAIR_PRIOR is the count at which it is half of that.
PAIR_SHARE = 0.25
PAIR_PRIOR = 5.0
END = np.uint64(0x5D1E5D1E5D1E5D1E)
# Buckets looked up together, and the words and pairs they should hold at most.
_WIDTH, _WORDS_TOGETHER, _PAIRS_TOGETHER = 8, 2_000_000, 16_000_000
# Pairs are looked up by at least so many bits more than count the different pairs: one in 4,096 is mistaken.
_SPARE_BITS = 12
# Tokens a task counts at a time.
_FLUSH = 1_500_000
# Bytes of text split and scored at once.
_SLICE = arrays.SLICE_BYTES // 4

# Counts an n-gram has to reach for each entry: every count at first, then steps of a quarter.
STEPS = np.unique(np.floor(1.25 ** np.arange(180)).astype(np.int64))
TYPICAL = np.append((STEPS[:-1] + STEPS[1:] - 1) / 2, STEPS[-1])


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of each text and its end mark, and each text's first one."""
    data, offsets = arrays.text_bytes(part.column("text"))
    words, first = arrays.word_hashes(arrays.LOWER[data], offsets)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def pairs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """48-bit hash, in the high bits, of each token with the one before it; a text's first token
    follows an end mark."""
    before = np.concatenate(([END], words[:-1]))
    before[first[:-1]] = END
    return arrays.mixed(before * np.uint64(0x9E3779B97F4A7C15) + words) & np.uint64(2**64 - 2**16)


def summed(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each weight over them."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = arrays.group_starts(keys)
    return keys[starts], *(np.add.reduceat(w[order], starts) if len(starts) else w[:0] for w in weights)


def packed(values: np.ndarray) -> bytes:
    return zlib.compress(arrays.pack(values), 1)


def unpacked(blob: bytes, dtype=np.int64) -> np.ndarray:
    return arrays.unpack(zlib.decompress(blob), dtype)


def ngram_counts(docs: DataFrame) -> DataFrame:
    """``kind, bucket, keys, trained, total``: one row for each bucket of words (kind 0) and pairs
    (kind 1). ``docs`` has ``text`` and ``train``; ``trained`` counts training text alone, and
    ``total``, for words only, all text."""

    def blocks(kind: int, keys, *counts) -> Iterator[pa.RecordBatch]:
        cuts = np.searchsorted(keys >> np.uint64(54), np.arange(BUCKETS + 1).astype(np.uint64))
        rows = [(kind, b, arrays.pack(np.diff(keys[i:j], prepend=np.uint64(0))), packed(counts[0][i:j]), packed(counts[1][i:j]) if kind == 0 else None)
                for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
        if rows:
            kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             names=["kind", "bucket", "keys", "trained", "total"])

    def flushed(parts) -> Iterator[pa.RecordBatch]:
        if parts:
            words, follow, train = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            yield from blocks(0, *summed(words, train.astype(np.int64), np.ones(len(words), np.int64)))
            yield from blocks(1, *summed(follow[train], np.ones(int(train.sum()), np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in arrays.text_slices(batch, _SLICE):
                words, first = tokens(part)
                train = np.repeat(part.column("train").to_numpy(zero_copy_only=False).astype(bool), np.diff(first))
                parts.append((words, pairs(words, first), train))
                size += len(words)
                if size > _FLUSH:
                    yield from flushed(parts)
                    size = 0
        yield from flushed(parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (kind, _), same in groupby(rows, lambda row: (row["kind"], row["bucket"])):
            same = list(same)
            keys = np.concatenate([np.cumsum(arrays.unpack(r["keys"], np.uint64)) for r in same])
            yield from blocks(kind, *summed(keys, *(np.concatenate([unpacked(r[c]) for r in same]) for c in ("trained", "total")[:2 - kind])))

    schema = "kind int, bucket int, keys binary, trained binary, total binary"
    return docs.select("text", "train").mapInArrow(count, schema).repartition("kind", "bucket").sortWithinPartitions("kind", "bucket").mapInArrow(add, schema)


class CountFilter:
    """Bloom filters of neighbouring buckets that give back counts on the scale of ``STEPS``.

    ``bits`` has a row for each bucket, from bucket ``start`` on. Pairs below ``least`` are not in
    it, so the first steps up to ``least`` are asked for together.
    """

    def __init__(self, bits: np.ndarray, least: int = 1, start: int = 0):
        self.bits, self.least, self.start, self.size = bits.ravel(), least, start, bits.shape[1] * 8

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """How many of ``STEPS`` the count of each key reaches; 0 for keys that are not in the filter."""
        out = np.zeros(len(keys), np.uint8)
        left = np.arange(len(keys))
        segments = ((keys >> np.uint64(54)).astype(np.int64) - self.start) * self.size
        for step, count in enumerate(STEPS):
            for probe in range(PROBES):
                at = segments[left] + filter_positions(keys[left], step, probe, self.size)
                left = left[(self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1]
            if not len(left):
                break
            if count >= self.least:
                out[left] = step + 1
        return out


def filter_positions(keys: np.ndarray, step: int, probe: int, size: int) -> np.ndarray:
    hashes = arrays.mixed(keys + np.uint64((step * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % 2**64))
    return (hashes % np.uint64(size)).astype(np.int64)


def filter_bits(keys: np.ndarray, n: np.ndarray, size: int) -> np.ndarray:
    """The filter, ``size`` bytes long, of one bucket's ``keys`` with their counts ``n``."""
    bits = np.zeros(size * 8, bool)
    for step, count in enumerate(STEPS):
        keys, n = keys[n >= count], n[n >= count]
        if not len(keys):
            break
        for probe in range(PROBES):
            bits[filter_positions(keys, step, probe, size * 8)] = True
    return np.packbits(bits, bitorder="little")


def divide_pairs(counts: DataFrame, size: int = FILTER_BYTES) -> tuple[int, int]:
    """The least count of pairs that fit a filter of ``size`` bytes together with all more frequent
    ones, and the bytes that each bucket's filter needs for its other pairs."""

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for trained in batch.column("trained"):
                reached = np.searchsorted(STEPS, unpacked(trained.as_buffer()), side="right")
                n = np.bincount(reached, minlength=len(STEPS) + 1)
                used = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used])], names=["steps", "n"])

    # Asking for two entries keeps false pairs rare, so pairs seen once are left to the buckets.
    least, entries = 2, 0
    sizes = counts.where("kind = 1").select("trained").mapInArrow(histogram, "steps long, n long").groupBy("steps").agg(F.sum("n").alias("n")).collect()
    for steps, n in sorted(((r["steps"], r["n"]) for r in sizes), reverse=True):
        entries += steps * n
        if entries * BITS_EACH > 8 * size:
            least = max(least, int(STEPS[steps]))   # one step more than those that no longer fit
            break
    others = sum(r["steps"] * r["n"] for r in sizes if r["steps"] and STEPS[r["steps"] - 1] < least)
    # Small buckets differ much in size, so each has room for some more.
    return least, ceil(others * BITS_EACH / 8 / BUCKETS) + 64


def build_filter(counts: DataFrame, least: int, size: int = FILTER_BYTES) -> CountFilter:
    """A filter of ``size`` bytes with the pairs seen ``least`` times or more in the training text."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, n = np.cumsum(arrays.unpack(row["keys"], np.uint64)), unpacked(row["trained"])
                bits = filter_bits(keys[n >= least], n[n >= least], size // BUCKETS)
                yield pa.RecordBatch.from_arrays([pa.array([row["bucket"]], pa.int32()), pa.array([bits.tobytes()])], names=["bucket", "bits"])

    bits = np.zeros((BUCKETS, size // BUCKETS), np.uint8)
    for row in counts.where("kind = 1").mapInArrow(fill, "bucket int, bits binary").toArrow().to_pylist():
        bits[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return CountFilter(bits, least)


def frequent_words(counts: DataFrame, most: int = FREQUENT_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Keys and training counts of the words that are most frequent in all text, ``most`` at most."""

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = 2 * most // BUCKETS
        for batch in batches:
            for row in batch.to_pylist():
                total = unpacked(row["total"])
                best = np.argsort(-total, kind="stable")[:share]
                keys = np.cumsum(arrays.unpack(row["keys"], np.uint64))[best].astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(unpacked(row["trained"])[best]), pa.array(total[best])], names=["key", "trained", "total"])

    found = counts.where("kind = 0").mapInArrow(top, "key long, trained long, total long").where("total > 4")
    found = found.orderBy(F.desc("total"), "key").limit(most).select("key", "trained").toArrow()
    keys = found["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["trained"].to_numpy()[order]


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for every row.

    Learns from the rows of ``docs`` (``doc_id``, ``text``) that are not ``held_out`` and scores
    all. Scores are log10 probabilities of the whole text with its end mark. Null and empty texts
    are an end mark alone. Repeated rows count, and are scored, each. ``base_score`` is the exact
    unigram model with half a count added for each word and for one unknown. ``score`` knows every
    word and pair of the training text; counts of pairs are rounded to the scale of the filters,
    and about one unknown pair in 1,000 is taken for one seen before.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(ngram_counts(docs.withColumn("train", ~F.col("held_out"))), "ngram-counts")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained = [unpacked(x.as_buffer()) for x in batch.column("trained")]
            yield pa.RecordBatch.from_arrays([batch.column("kind"), pa.array([int(t.sum()) for t in trained], pa.int64()),
                                              pa.array([int((t > 0).sum()) for t in trained], pa.int64())], names=["kind", "n", "v"])

    found = counts.select("kind", "trained").mapInArrow(sizes, "kind int, n long, v long").groupBy("kind").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    found = {r["kind"]: (r["n"], r["v"]) for r in found.collect()}
    n_train, distinct = found.get(0, (0, 0))
    below = n_train + 0.5 * (distinct + 1)
    load = max(distinct / _WORDS_TOGETHER, found.get(1, (0, 0))[1] / _PAIRS_TOGETHER, 1)
    width = int(min(_WIDTH, max(1, BUCKETS // load)))
    least, segment = divide_pairs(counts)
    frequent_pairs = build_filter(counts, least)
    shared = docs.sparkSession.sparkContext.broadcast((*frequent_words(counts), frequent_pairs))
    # Pairs are looked up by their highest bits, less those that their group of buckets has in common.
    own_bits = 54 + (width - 1).bit_length()
    sent_bytes = min(6, ceil((own_bits - 64 + found.get(1, (0, 0))[1].bit_length() + _SPARE_BITS) / 8))
    dropped = np.uint64(max(16, own_bits - 8 * sent_bytes))

    # Rows of kind 0 and 1 are what is known of words and pairs (no slice), ask for those of a slice of
    # text, or answer; kind 2 is the slice itself, with the bucket of each word and pair it asks for. Its
    # ``counts`` are those that occur, the most usual first, and ``keys`` has the place there of each word's.
    schema = "kind int, bucket int, part int, slice long, keys binary, counts binary, steps binary, first binary, asked array<binary>, ids array<long>, held_out array<boolean>"
    kinds = pa.schema([("kind", pa.int32()), ("bucket", pa.int32()), ("part", pa.int32()), ("slice", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()),
                       ("steps", pa.binary()), ("first", pa.binary()), ("asked", pa.list_(pa.binary())), ("ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_()))])

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                row = {"kind": r["kind"], "bucket": r["bucket"] // width, "part": r["bucket"]}
                if r["kind"] == 0:
                    row |= {"keys": r["keys"], "counts": r["trained"]}
                else:
                    keys, n = np.cumsum(arrays.unpack(r["keys"], np.uint64)), unpacked(r["trained"])
                    row["steps"] = filter_bits(keys[n < least] >> dropped << dropped, n[n < least], segment).tobytes()
                yield pa.RecordBatch.from_pylist([row], kinds)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, trained, of_pairs = shared.value
        # The last key ends every search; it has no count.
        keys, trained = np.append(keys, np.uint64(2**64 - 1)), np.append(trained, -1)
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in arrays.text_slices(batch, _SLICE):
                words, first = tokens(part)
                at = np.searchsorted(keys, words)
                count = np.where(keys[at] == words, trained[at], -1)
                follow, which = np.unique(pairs(words, first), return_inverse=True)
                steps = of_pairs.steps(follow)[which]
                name = (task << 32) + number
                rows, asked = [], []
                for kind, hashes in ((0, words[count < 0]), (1, follow[which[steps == 0]])):
                    group = ((hashes >> np.uint64(54)) // np.uint64(width)).astype(np.uint16)
                    asked.append(packed(group))
                    if kind:
                        hashes = (hashes - (group.astype(np.uint64) * np.uint64(width) << np.uint64(54))) >> dropped
                    order = np.argsort(group, kind="stable")
                    cuts = np.searchsorted(group[order], np.arange(BUCKETS // width + 2))
                    rows += [{"kind": kind, "bucket": b, "part": BUCKETS, "slice": name, "keys": arrays.pack(hashes[order[i:j]])[:(j - i) * (sent_bytes if kind else 8)]}
                             for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i]
                values, which, n = np.unique(count, return_inverse=True, return_counts=True)
                usual = np.argsort(-n, kind="stable")
                rows.append({"kind": 2, "bucket": (task + number) % BUCKETS, "slice": name, "counts": packed(values[usual]),
                             "keys": packed(np.argsort(usual).astype(np.uint32)[which]), "steps": packed(steps), "first": arrays.pack(first), "asked": asked, "ids": part.column("doc_id").to_pylist(), "held_out": part.column("held_out").to_pylist()})
                number += 1
                yield pa.RecordBatch.from_pylist(rows, kinds)

    def word_counts(told: list[dict], asked: list[dict]) -> Iterator[bytes | None]:
        keys = np.concatenate([*(np.cumsum(arrays.unpack(r["keys"], np.uint64)) for r in told), np.array([2**64 - 1], np.uint64)])
        trained = np.concatenate([*(unpacked(r["counts"]) for r in told), np.zeros(1, np.int64)])
        for r in asked:
            words = arrays.unpack(r["keys"], np.uint64)
            at = np.searchsorted(keys, words)
            found = np.where(keys[at] == words, trained[at], 0)
            yield packed(found) if found.any() else None

    def pair_steps(told: list[dict], asked: list[dict]) -> Iterator[bytes | None]:
        start = asked[0]["bucket"] * width
        bits = np.zeros((width, segment), np.uint8)
        for r in told:
            bits[r["part"] - start] = np.frombuffer(r["steps"], np.uint8)
        sizes = [len(r["keys"]) // sent_bytes for r in asked]
        keys = np.concatenate([arrays.unpack(r["keys"] + bytes(n * (8 - sent_bytes)), np.uint64) for r, n in zip(asked, sizes)])
        steps = CountFilter(bits, start=start).steps((keys << dropped) + np.uint64(start << 54))
        for found in np.split(steps, np.cumsum(sizes)[:-1]):
            yield found.tobytes() if found.any() else None

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Answer where a count is above zero. What is known of a bucket comes before what is asked of it."""
        bucket, told = None, []
        for batch in batches:
            slices = pc.equal(batch.column("kind"), 2)
            yield batch.filter(slices)
            answers = []
            for name, rows in groupby(batch.filter(pc.invert(slices)).select(range(7)).to_pylist(), lambda r: (r["kind"], r["bucket"])):
                if bucket != name:
                    bucket, told = name, []
                rows = list(rows)
                told += [r for r in rows if r["slice"] is None]
                asked = [r for r in rows if r["slice"] is not None]
                if asked:
                    found = (pair_steps if name[0] else word_counts)(told, asked)
                    answers += [{"kind": r["kind"], "bucket": r["bucket"], "slice": r["slice"], "counts": f} for r, f in zip(asked, found) if f]
            yield pa.RecordBatch.from_pylist(answers, kinds)

    def score(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        text = next(r for r in rows if r["kind"] == 2)
        first, steps = arrays.unpack(text["first"], np.int64), unpacked(text["steps"], np.uint8).copy()
        count = unpacked(text["counts"])[unpacked(text["keys"], np.uint32)]
        for kind, (values, places) in enumerate(((count, np.flatnonzero(count < 0)), (steps, np.flatnonzero(steps == 0)))):
            group = unpacked(text["asked"][kind], np.uint16)
            order = np.argsort(group, kind="stable")
            cuts = np.searchsorted(group[order], np.arange(BUCKETS // width + 2))
            values[places] = 0
            for r in rows:
                if r["kind"] == kind:
                    answer = np.frombuffer(r["counts"], np.uint8) if kind else unpacked(r["counts"])
                    values[places[order[cuts[r["bucket"]]:cuts[r["bucket"] + 1]]]] = answer
        before = np.concatenate(([0], count[:-1]))
        before[first[:-1]] = count[first[1:] - 1]   # an end mark
        # A filter can overstate a pair; it is no more frequent than either word.
        follow = np.minimum(np.append(0, TYPICAL)[steps], np.minimum(count, before))
        share = PAIR_SHARE * before / (before + PAIR_PRIOR)
        base = (count + 0.5) / below
        p = share * follow / np.maximum(before, 1) + (1 - share) * base
        n = len(first) - 1
        text_of = np.repeat(np.arange(n), np.diff(first))
        return pa.table({
            "doc_id": pa.array(text["ids"], pa.int64()), "held_out": pa.array(text["held_out"], pa.bool_()), "n_tokens": np.diff(first),
            "n_known": np.bincount(text_of[count > 0], minlength=n), "train_tokens": np.full(n, n_train, np.int64),
            "base_score": np.bincount(text_of, np.log10(base), n), "score": np.bincount(text_of, np.log10(p), n)})

    asked = docs.mapInArrow(ask, schema).union(counts.mapInArrow(known, schema)).repartition("kind", "bucket").sortWithinPartitions("kind", "bucket", "part")
    return asked.mapInArrow(look_up, schema).groupBy("slice").applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of them, by doc_id, is not learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
