"""Find where documents may share passages, without comparing documents with each other.

A window is ``span`` consecutive elements (bytes or words) of a document. Every window names one
anchor: the ``gram``-element sequence in it with the smallest hash, the first of equals. Equal
windows name equal anchors, so two documents can share a window only if they share its anchor.
The search therefore exchanges one small record for each anchor instead of the text, and only
passages around anchors of at least two documents go on to the exact comparison.

Three exchanges do it, none of which gathers a popular passage in one task: every task sends an
anchor, and later a passage, once, however many of its documents hold it.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm import arrays

_ANCHORS = "bucket int, known boolean, grams binary, docs binary, runs binary"
# Anchors a task sorts at a time.
_ANCHORS_AT_ONCE = 1_500_000


@dataclass(frozen=True)
class Elements:
    """What windows are made of.

    ``values(data, offsets)`` gives a 64-bit value for each element of a batch and the index of
    each document's first element.
    """

    span: int
    gram: int
    values: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass
class Runs:
    """Consecutive windows with one anchor: element indexes into the batch."""

    doc: np.ndarray      # row of the batch
    number: np.ndarray   # 0, 1, ... within the document
    first: np.ndarray    # start of the first window
    last: np.ndarray     # start of the last window
    anchor: np.ndarray   # start of the anchor
    gram: np.ndarray     # hash of the anchor


def window_runs(values: np.ndarray, first: np.ndarray, of: Elements) -> Runs:
    """All windows of a batch, as runs that share an anchor. Depends on window contents only."""
    n, width = len(values), of.span - of.gram + 1
    lengths = np.diff(first)
    if n < of.span or lengths.max(initial=0) < of.span:
        return Runs(*(np.empty(0, np.int64) for _ in range(5)), np.empty(0, np.uint64))
    starts = np.arange(n - of.gram + 1)
    grams = arrays.range_hashes(values, starts, starts + of.gram)
    # High half: hash; low half: place, so that the smallest key is the first of equal hashes.
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | starts.astype(np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    anchors = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(n + 1, np.int32)
    long = lengths >= of.span
    np.add.at(inside, first[:-1][long], 1)
    np.add.at(inside, first[1:][long] - of.span + 1, -1)
    inside = np.cumsum(inside)[:len(anchors)] > 0
    opens = inside.copy()
    opens[1:] &= (anchors[1:] != anchors[:-1]) | ~inside[:-1]
    begins = first[:-1][long]
    opens[begins] = True
    closes = inside.copy()
    closes[:-1] = inside[:-1] & (opens[1:] | ~inside[1:])
    a, b = np.flatnonzero(opens), np.flatnonzero(closes)
    doc = np.searchsorted(first, a, side="right") - 1
    number = np.arange(len(a)) - np.searchsorted(a, first[doc])
    return Runs(doc, number, a, b, anchors[a], grams[anchors[a]])


def shared_anchors(docs: DataFrame, of: Elements) -> DataFrame:
    """``(doc_id, runs)``: packed numbers of the runs whose anchor occurs in another document.

    ``docs`` has ``doc_id`` and ``text``. A document can appear in several rows.
    """
    buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in arrays.text_slices(batch):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                runs = window_runs(*of.values(*arrays.text_bytes(part.column("text"))), of)
                parts.append((runs.gram >> np.uint64(16), ids[runs.doc], runs.number.astype(np.uint32)))
                size += len(runs.doc)
                if size > _ANCHORS_AT_ONCE:
                    yield from _anchor_rows(*(np.concatenate(x) for x in zip(*parts)), buckets)
                    parts, size = [], 0
        if parts:
            yield from _anchor_rows(*(np.concatenate(x) for x in zip(*parts)), buckets)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, asked = [], []
        for batch in batches:
            for row in batch.to_pylist():
                docs_of, runs = arrays.unpack(row["docs"], np.int64), arrays.unpack(row["runs"], np.uint32)
                if row["known"]:
                    found.append((docs_of, runs))
                else:
                    asked.append((np.cumsum(arrays.unpack(row["grams"], np.uint64)), docs_of, runs))
        if asked:
            grams, docs_of, runs = (np.concatenate(x) for x in zip(*asked))
            order = np.argsort(grams)
            starts = arrays.group_starts(grams[order])
            docs_of, runs = docs_of[order], runs[order]
            several = np.minimum.reduceat(docs_of, starts) != np.maximum.reduceat(docs_of, starts)
            several = np.repeat(several, np.diff(np.append(starts, len(order))))
            found.append((docs_of[several], runs[several]))
        if found:
            docs_of, runs = (np.concatenate(x) for x in zip(*found))
            # One row for each part of the documents, not for each document.
            part = (arrays.mixed(docs_of.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            starts = arrays.group_starts(part[order])
            rows = [(int(part[order[i]]), arrays.pack(docs_of[order[i:j]]), arrays.pack(runs[order[i:j]]))
                    for i, j in zip(starts, np.append(starts[1:], len(order)))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary()))],
                                                 names=["part", "docs", "runs"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(arrays.unpack(row["docs"], np.int64), arrays.unpack(row["runs"], np.uint32))
                 for batch in batches for row in batch.to_pylist()]
        if found:
            docs_of, runs = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(docs_of, kind="stable")
            docs_of, runs = docs_of[order], runs[order]
            starts = arrays.group_starts(docs_of)
            ends = np.append(starts[1:], len(order))
            for k in range(0, len(starts), 10_000):
                blobs = [runs[i:j].tobytes() for i, j in zip(starts[k:k + 10_000], ends[k:k + 10_000])]
                yield pa.RecordBatch.from_arrays([pa.array(docs_of[starts[k:k + 10_000]]), pa.array(blobs, pa.binary())],
                                                 names=["doc_id", "runs"])

    parts = buckets // 8
    sent = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(send, _ANCHORS)
    matched = sent.repartition("bucket").mapInArrow(match, "part int, docs binary, runs binary")
    return matched.repartition("part").mapInArrow(gather, "doc_id long, runs binary")


def _anchor_rows(grams, docs, runs, buckets: int) -> Iterator[pa.RecordBatch]:
    """One record for each of the given anchors. Anchors of several documents here are known to be
    shared: the smallest document asks on their behalf, and the others' records go anywhere."""
    order = np.lexsort((docs, grams))
    grams, docs, runs = grams[order], docs[order], runs[order]
    starts = arrays.group_starts(grams)
    sizes = np.diff(np.append(starts, len(grams)))
    several = docs[starts] != docs[starts + sizes - 1]
    known = np.repeat(several, sizes)
    asks = ~known
    asks[starts] = True
    rows = []
    target = (grams >> np.uint64(16)) * np.uint64(buckets) >> np.uint64(32)
    asked = np.flatnonzero(asks)
    cuts = np.searchsorted(target[asked], np.arange(buckets + 1).astype(np.uint64))
    for bucket in range(buckets):
        part = asked[cuts[bucket]:cuts[bucket + 1]]
        if len(part):
            steps = np.diff(grams[part], prepend=np.uint64(0))
            rows.append((bucket, False, arrays.pack(steps), arrays.pack(docs[part]), arrays.pack(runs[part])))
    told = np.flatnonzero(known)
    told = told[np.argsort(docs[told], kind="stable")]
    salt = int(docs[0]) if len(docs) else 0
    for k, part in enumerate(np.array_split(told, max(1, len(told) // 50_000))):
        if len(part):
            rows.append(((salt + k) % buckets, True, b"", arrays.pack(docs[part]), arrays.pack(runs[part])))
    for i in range(0, len(rows), 256):
        columns = list(zip(*rows[i:i + 256]))
        kinds = [pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["bucket", "known", "grams", "docs", "runs"])


def with_parts(docs: DataFrame, parts: DataFrame, column: str) -> DataFrame:
    """``docs`` with the list of packed arrays that ``parts`` holds for each document, or null."""
    lists = parts.groupBy("doc_id").agg(F.collect_list(column).alias(column))
    return docs.join(lists, "doc_id", "left")


@dataclass
class Passages:
    """Windows around shared anchors of some documents: element indexes into ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    doc_id: np.ndarray
    key: np.ndarray      # tells apart different texts under one doc_id
    start: np.ndarray    # first element, counted from the start of its document
    first: np.ndarray
    anchor: np.ndarray
    end: np.ndarray
    gram: np.ndarray     # hash of the anchor


def passages(batches: Iterator[pa.RecordBatch], of: Elements) -> Iterator[Passages]:
    """The runs that the ``runs`` column lists, for a few documents at a time."""
    for batch in batches:
        asked = batch.filter(pc.is_valid(batch.column("runs")))
        for part in arrays.text_slices(asked):
            data, offsets = arrays.text_bytes(part.column("text"))
            values, first = of.values(data, offsets)
            runs = window_runs(values, first, of)
            begins = np.searchsorted(runs.doc, np.arange(part.num_rows + 1))
            chosen = []
            for doc, blobs in enumerate(part.column("runs").to_pylist()):
                numbers = np.unique(np.frombuffer(b"".join(blobs), np.uint32)).astype(np.int64)
                # Another text under the same doc_id may have had more runs.
                chosen.append(begins[doc] + numbers[numbers < begins[doc + 1] - begins[doc]])
            at = np.concatenate(chosen) if chosen else np.empty(0, np.int64)
            doc = runs.doc[at]
            keys = np.array([zlib.crc32(data[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64)
            ids = part.column("doc_id").to_numpy(zero_copy_only=False)
            yield Passages(data, offsets, ids[doc], keys[doc], runs.first[at] - first[doc], runs.first[at],
                           runs.anchor[at], runs.last[at] + of.span, runs.gram[at])


SPANS = "doc_id long, spans binary"


def spans_by_document(doc_id: np.ndarray, spans: np.ndarray) -> list[tuple[int, bytes]]:
    """``(doc_id, packed spans)`` from one ``(text key, start, end)`` row for each ``doc_id``."""
    order = np.argsort(doc_id, kind="stable")
    doc_id, spans = doc_id[order], np.ascontiguousarray(spans[order], np.int64)
    starts = arrays.group_starts(doc_id)
    return [(int(doc_id[a]), spans[a:b].tobytes()) for a, b in zip(starts, np.append(starts[1:], len(doc_id)))]


def span_batch(spans: list[tuple[int, int, int, int]] | np.ndarray) -> pa.RecordBatch:
    """Rows of ``SPANS`` from ``(doc_id, text key, start, end)``."""
    table = np.array(spans, np.int64).reshape(-1, 4)
    rows = spans_by_document(table[:, 0], table[:, 1:])
    return pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows], pa.int64()), pa.array([s for _, s in rows], pa.binary())],
                                      names=["doc_id", "spans"])


PACKED_SPANS = "part int, packed binary"


def pack_by_part(doc_id: np.ndarray, spans: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """``(part, packed rows)`` from one ``(text key, start, end)`` row for each ``doc_id``: a row for each
    part of the documents, however many documents there are."""
    part = (arrays.mixed(doc_id.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    table = np.column_stack((doc_id, spans))[order]
    starts = arrays.group_starts(part[order])
    for a, b in zip(starts, np.append(starts[1:], len(order))):
        yield int(part[order[a]]), arrays.pack(table[a:b].ravel())


def unpack_by_document(packed: DataFrame, parts: int) -> DataFrame:
    """``SPANS`` from rows of ``PACKED_SPANS``. A document can have several rows."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for blob in batch.column("packed").to_pylist():
                held.append(arrays.unpack(blob, np.int64).reshape(-1, 4))
                size += len(held[-1])
                if size > 200_000:
                    yield span_batch(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield span_batch(np.concatenate(held))

    return packed.repartition(parts, "part").mapInArrow(gather, SPANS)


def covered(blobs: list[bytes] | None, text: bytes, length: int) -> np.ndarray | None:
    """Which of a text's ``length`` elements the listed spans cover; None if they cover none."""
    if not blobs:
        return None
    spans = np.frombuffer(b"".join(blobs), np.int64).reshape(-1, 3)
    spans = spans[spans[:, 0] == zlib.crc32(text)]
    if len(spans) == 0:
        return None
    steps = np.bincount(spans[:, 1], minlength=length + 1) - np.bincount(spans[:, 2], minlength=length + 1)
    return np.cumsum(steps[:length]) > 0


def first_holders(contents: dict[bytes, int], span: int, size: int = 1) -> dict[bytes, int]:
    """The smallest document that holds each window of the given contents."""
    holders: dict[bytes, int] = {}
    for content, doc_id in contents.items():
        for i in range(0, len(content) - span * size + 1, size):
            window = content[i:i + span * size]
            if holders.get(window, doc_id) >= doc_id:
                holders[window] = doc_id
    return holders
