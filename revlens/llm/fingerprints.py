"""Fingerprint texts so that equal passages give equal parts, wherever they stand.

Locally consistent parsing: neighbours in a sequence of names are told apart by deterministic coin
tossing, which turns them into small labels; each label that is smaller than both neighbours'
starts a phrase, and the phrase's hash is its name on the next level. Whether a phrase starts
depends on a few neighbours only, so all phrases inside a repeated passage get the same names,
except near its ends. The fingerprint is a fixed number of minima over all names from the chosen
levels, so the share of equal minima estimates the share of phrases in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import arrays

MINIMA = 64
# Phrases of level 2 and 3 span about ten to forty characters.
LEVELS = (2, 3)


def phrase_starts(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Indexes where phrases start. ``first`` has the start of each text's names, and the end."""
    if len(names) == 0:
        return np.empty(0, np.int64)
    opens = np.zeros(len(names), bool)
    opens[first[:-1][first[:-1] < first[1:]]] = True
    # Runs of one name are told apart by their length and become one element.
    opens_run = opens.copy()
    opens_run[1:] |= names[1:] != names[:-1]
    runs = np.flatnonzero(opens_run)
    labels = names[runs]
    opens = opens[runs]
    for _ in range(3):
        # The lowest bit that differs from the left neighbour, and its value: 64, 12, then 8 labels.
        before = np.concatenate(([~labels[0]], labels[:-1]))
        before[opens] = ~labels[opens]
        differ = labels ^ before
        low = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = 2 * low + ((labels >> low) & np.uint64(1))
    low = np.zeros(len(labels), bool)
    low[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:]) & ~opens[2:]
    # A phrase has at least two elements.
    low[1:] &= ~opens[:-1] & ~low[:-1]
    return runs[low | opens]


def phrase_names(data: np.ndarray, offsets: np.ndarray, levels: tuple[int, ...] = LEVELS) -> tuple[np.ndarray, np.ndarray]:
    """Names of all phrases of the given levels, and the text each is from."""
    names, first = arrays.mixed(arrays.byte_values(data)), offsets
    found, texts = [], []
    for level in range(1, max(levels) + 1):
        starts = phrase_starts(names, first)
        ends = np.append(starts[1:], len(names))
        names = arrays.range_hashes(names, starts, ends)
        first = np.searchsorted(starts, first)
        if level in levels:
            found.append(names)
            texts.append(np.repeat(np.arange(len(first) - 1), np.diff(first)))
    return np.concatenate(found), np.concatenate(texts)


def sketches(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``MINIMA`` 32-bit minima for each text; a text without phrases has the largest value."""
    names, texts = phrase_names(data, offsets)
    out = np.full((len(offsets) - 1) * MINIMA, 2**32 - 1, np.uint32)
    # One hash serves all minima: some bits choose which, the others compete. Empty ones borrow.
    np.minimum.at(out, texts * MINIMA + (names >> np.uint64(58)).astype(np.int64), (names & np.uint64(0xFFFFFFFE)).astype(np.uint32))
    out = out.reshape(-1, MINIMA)
    donors = np.random.default_rng(11).permuted(np.tile(np.arange(MINIMA), (MINIMA, 1)), axis=1)
    filled = out != 2**32 - 1
    for row in np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1)):
        empty = np.flatnonzero(~filled[row])
        asked = donors[empty]
        out[row, empty] = out[row, asked[np.arange(len(empty)), filled[row][asked].argmax(axis=1)]]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal minima, from 0 to 1."""
    return float((a == b).mean())


def fingerprint_text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """``docs`` in ranges of ascending doc_id, each followed by the first row of the next range
    (``extra``), so that every task knows the successor of all its rows. The last range ends with
    the first row of all."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts)))
    cuts = [int(c) for c in cuts]
    part = F.lit(0) if not cuts else F.size(F.filter(F.lit(cuts), lambda c: c < F.col("doc_id")))
    docs = docs.select("doc_id", "text", F.coalesce(part, F.lit(0)).alias("part"))
    # One id for each range reaches the driver.
    firsts = sorted((r["part"], r["doc_id"]) for r in docs.groupBy("part").agg(F.min("doc_id").alias("doc_id")).collect()
                    if r["doc_id"] is not None)
    if firsts:
        follows = [(d, firsts[i - 1][0]) for i, (_, d) in enumerate(firsts)]
        heads = F.broadcast(spark.createDataFrame(follows, "doc_id long, part int"))
        # Of rows that repeat the id, the smallest text is the successor.
        heads = docs.drop("part").join(heads, "doc_id").groupBy("doc_id", "part").agg(F.min("text").alias("text"))
        docs = docs.withColumn("extra", F.lit(False)).unionByName(heads.withColumn("extra", F.lit(True)))
    else:
        docs = docs.withColumn("extra", F.lit(False))
    return docs.repartition(parts, "part").sortWithinPartitions("part", "extra", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edit replaces the last quarter of a text by the beginning of the next document's, which
    shows how a fingerprint follows a partial change. ``near_edited`` compares a text with its
    edited copy, ``near_next`` with the next document. Null texts are empty; empty texts are alike
    with each other only. A row with a null doc_id comes first in order. A single document is its
    own successor.
    """
    import hashlib

    def compare(rows: list[tuple[int, str]], following: str) -> pa.RecordBatch:
        texts = [text for _, text in rows]
        edited = []
        for text, after in zip(texts, texts[1:] + [following]):
            n = len(text) // 4
            edited.append(text[:len(text) - n] + after[:n])
        whole = sketches(*arrays.text_bytes(pa.array(texts + [following])))
        changed = sketches(*arrays.text_bytes(pa.array(edited)))
        return pa.RecordBatch.from_arrays([
            pa.array([d for d, _ in rows], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([fingerprint_text(s) for s in whole[:-1]]), pa.array([fingerprint_text(s) for s in changed]),
            pa.array((whole[:-1] == changed).mean(axis=1)), pa.array((whole[:-1] == whole[1:]).mean(axis=1)),
        ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, part = [], 0, None
        for batch in batches:
            for doc_id, text, extra in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "extra"))):
                text = text or ""
                if rows and (extra or size > arrays.SLICE_BYTES):
                    yield compare(rows, text)
                    rows, size = [], 0
                if not extra:
                    rows.append((doc_id, text))
                    size += len(text)
        if rows:
            yield compare(rows, rows[0][1])

    return in_order_with_next(docs).select("doc_id", "text", "extra").mapInArrow(
        read, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return compare_with_edits(spark.read.parquet(f"{tables_dir}/documents.parquet"))
