"""Group near-duplicate documents: MinHash finds candidates, full shingle sets decide.

One hash of each shingle fills all bins of a signature: its high bits choose the bin, which keeps
the smallest hash. Empty bins borrow from a bin that a hash of their own number chooses, the same
for every document. Documents that agree in all bins of a band share a bucket.

A bucket of n documents gives n - 1 candidate pairs, a star around its smallest document. Where a
bucket still holds several components after that, links between its outer documents may be
missing. Its documents are compared once more, across components only, if they share one of their
rarest shingles: sets with enough in common can't differ in all of those, so no link is lost.
Bitmaps of the sets then rule out most pairs that differ too much, before full sets are fetched.
Documents with equal shingle sets are one node from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import arrays
from revlens.llm.components import components, stored

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
# Counters for shingle frequencies, 2 MB in all.
COUNTERS = 1 << 18
# Longs in the bitmap of a set.
BITMAP = 8
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(part: pa.RecordBatch, words_each: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; a shorter text is one shingle."""
    data, offsets = arrays.text_bytes(part.column("text"))
    words, first = arrays.word_hashes(arrays.LOWER[data], offsets)
    starts = np.arange(max(0, len(words) - words_each + 1))
    shingles = arrays.range_hashes(words, starts, starts + words_each)
    short = arrays.range_hashes(words, first[:-1], first[1:])
    for i, (a, b) in enumerate(zip(first.tolist(), first[1:].tolist())):
        if b - a >= words_each:
            hashes = np.sort(shingles[a:b - words_each + 1])
            yield hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
        else:
            yield short[i:i + (b > a)]


def _donors() -> np.ndarray:
    """For each bin, all bins in the order in which it asks them when it is empty."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def band_keys(hashes: np.ndarray, donors: np.ndarray) -> np.ndarray:
    """Bucket of a non-empty shingle set in each band."""
    bins = np.full(BINS, _EMPTY)
    # Hashes are sorted, so the first of each bin is its smallest.
    taken = (hashes >> np.uint64(57)).astype(np.int64)
    first = arrays.group_starts(taken)
    bins[taken[first]] = hashes[first]
    empty = np.flatnonzero(bins == _EMPTY)
    if len(empty):
        filled = bins != _EMPTY
        asked = donors[empty]
        bins[empty] = bins[asked[np.arange(len(empty)), filled[asked].argmax(axis=1)]]
    starts = np.arange(0, BINS, ROWS)
    return arrays.range_hashes(bins, starts, starts + ROWS) + starts.astype(np.uint64)


def signatures(docs: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, bands`` of every row; without words, the last two are null."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donors = _donors()
        for batch in batches:
            for part in arrays.text_slices(batch):
                rows = []
                for hashes in shingle_sets(part, words_each):
                    if len(hashes):
                        whole = int(np.bitwise_xor.reduce(arrays.mixed(hashes)).astype(np.int64))
                        rows.append((len(hashes), whole, band_keys(hashes, donors).astype(np.int64)))
                    else:
                        rows.append((0, None, None))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    names=["doc_id", "n_shingles", "set_hash", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash long, bands array<long>")


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their sets of
    ``words_each``-word shingles. ``component_id`` is the smallest doc_id that links lead to.
    Texts without words, null ones included, are linked with nothing. Rows that repeat a doc_id
    each get a result; if their texts differ, they still count as one document for links. A null
    doc_id is linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signatures(docs, words_each), "signatures")
    copies = signed.where("set_hash is not null and doc_id is not null").groupBy("n_shingles", "set_hash").agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    copies = stored(copies, "shingle-classes")
    members = copies.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    shared = shared.where("centre < last").drop("last")
    members = stored(members.join(shared, "bucket"), "buckets")
    sets = _stored_sets(docs, members.select("node").distinct(), words_each)

    links = _confirmed(members.select(F.col("centre").alias("a"), F.col("node").alias("b")), sets, percent)
    # Rows of one doc_id with different texts are joined here.
    links = links.union(signed.where("set_hash is not null").join(copies, ["n_shingles", "set_hash"])
                        .where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b")))
    found = stored(components(links), "components")
    labelled = members.join(found, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_nodes = stored(labelled.join(mixed, "bucket").select("node", "component").distinct(), "open-nodes")
    links = _confirmed(_rare_pairs(sets.join(open_nodes, "node"), percent), sets, percent)
    stars = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = stored(components(links.union(stars)), "components")

    found = found.select(F.col("node").alias("doc_id"), "component")
    component = F.coalesce("component", "doc_id")
    return signed.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def _stored_sets(docs: DataFrame, nodes: DataFrame, words_each: int) -> DataFrame:
    """``(node, hashes)``: the full shingle sets of the documents that share a bucket."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch):
                sets = [hashes.tobytes() for hashes in shingle_sets(part, words_each)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["node", "hashes"])

    chosen = docs.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id")
    # One text for each doc_id.
    return stored(chosen.mapInArrow(read, "node long, hashes binary").dropDuplicates(["node"]), "shingle-sets")


def _rare_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that share one of their rarest shingles.

    ``sets`` has ``node, hashes, component``. If two sets have ``percent`` in common, they share a
    shingle among the first ``n - ceil(n * percent / 100) + 1`` of each, in any order that is the
    same for all. Here rare ones come first, by counts in ``COUNTERS`` counters; shingles that
    share a counter cost time but no link.

    Two bounds drop pairs that can't be alike. What two sets share is at most what either has left
    from their first common shingle on. And a bit of a set's bitmap tells whether an odd number of
    its shingles fall on it, so each bit that differs between two bitmaps needs a shingle that only
    one of the sets has.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for value in batch.column("hashes"):
                counts += np.bincount(np.frombuffer(value.as_buffer(), np.uint64) % COUNTERS, minlength=COUNTERS)
        yield counter_blocks(counts.reshape(-1, 4096))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((COUNTERS // 4096, 4096), np.int64)
        for batch in batches:
            for block, values in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts[block] += np.frombuffer(values.as_buffer(), np.int64)
        yield counter_blocks(counts)

    def counter_blocks(counts: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(counts.any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([counts[i].tobytes() for i in used], pa.binary())],
                                          names=["block", "counts"])

    schema = "block int, counts binary"
    counts = np.zeros((COUNTERS // 4096, 4096), np.int64)
    for row in sets.select("hashes").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        counts[row["block"]] = np.frombuffer(row["counts"], np.int64)
    counts = counts.ravel()
    counts = sets.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, shingles, left, bitmaps = [], [], [], []
            for i, value in enumerate(batch.column("hashes")):
                hashes = np.frombuffer(value.as_buffer(), np.uint64)
                first = len(hashes) - -(-len(hashes) * percent // 100) + 1
                order = np.lexsort((hashes, counts.value[hashes % COUNTERS]))[:first]
                nodes.append(np.full(len(order), i))
                shingles.append(hashes[order].astype(np.int64))
                left.append(len(hashes) - np.arange(len(order)))
                odd = np.bincount((hashes >> np.uint64(32)).astype(np.int64) % (64 * BITMAP), minlength=64 * BITMAP) % 2 == 1
                bitmaps.append(np.packbits(odd).view(np.int64))
            if nodes:
                at = pa.array(np.concatenate(nodes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").take(at), batch.column("component").take(at), pa.array(np.concatenate(shingles)),
                     pc.divide(pc.binary_length(batch.column("hashes")), 8).cast(pa.int64()).take(at),
                     pa.array(np.concatenate(left)), pa.array(bitmaps, pa.list_(pa.int64())).take(at)],
                    names=["node", "component", "shingle", "n", "left", "bitmap"])

    rare = sets.select("node", "component", "hashes").mapInArrow(
        rarest, "node long, component long, shingle long, n long, left long, bitmap array<long>")
    # Only shingles that several components hold can link them.
    several = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = stored(rare.join(several.select("shingle"), "shingle"), "rare-shingles")
    one, other = rare.alias("one"), rare.alias("other")
    size = F.col("one.n") + F.col("other.n")
    differ = sum(F.bit_count(F.col("one.bitmap")[i].bitwiseXOR(F.col("other.bitmap")[i])) for i in range(BITMAP))
    alike = ((F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.node") < F.col("other.node"))
             & (F.col("one.component") != F.col("other.component"))
             & ((100 + percent) * F.least("one.left", "other.left") >= percent * size)
             & ((100 + percent) * differ <= (100 - percent) * size))
    return one.join(other, alike).select(F.col("one.node").alias("a"), F.col("other.node").alias("b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are alike enough."""

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.sort(np.concatenate((x, y)))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.where("a <> b").distinct()
    pairs = pairs.join(sets.select(F.col("node").alias("a"), F.col("hashes").alias("x")), "a")
    pairs = pairs.join(sets.select(F.col("node").alias("b"), F.col("hashes").alias("y")), "b")
    return stored(pairs.select("a", "b", "x", "y").mapInArrow(alike, "a long, b long"), "links")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 3-word shingles, 85 percent in common."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words_each=3, percent=85)
