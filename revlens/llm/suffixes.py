"""Remove byte strings that an earlier document already holds, by merging sorted suffix runs.

A suffix array over all text would hold one suffix for each byte. Only suffixes that start at an
anchor shared by two documents (see ``repeats``) can matter, so those alone are sorted. Each task
sorts its suffixes and sends them as front-coded runs: for each suffix, the length of the prefix
it shares with the one before and the bytes that follow. A loser tree merges the runs and reuses
those lengths, so bytes known to be equal are never compared again. Equal suffixes and suffixes
with the same anchor then stand together, where the first document to hold each 50-byte window
is plain to see.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import arrays, repeats

SPAN = 50
BYTES = repeats.Elements(SPAN, 20, lambda data, offsets: (arrays.byte_values(data), offsets))
# Bytes of the longest passage around one anchor, up to a multiple of eight.
WIDTH = (2 * SPAN - BYTES.gram + 7) // 8 * 8
RUN_SUFFIXES = 200_000
_RUNS = ("bucket int, lengths binary, shared binary, rest binary, doc_ids binary, keys binary, "
         "starts binary, anchors binary, part int, packed binary")
_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeated_bytes(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): what is left without repeated byte strings.

    A byte goes if a 50-byte string covering it also starts in a document with a smaller doc_id.
    Null and empty texts give zero counts and the hash of no bytes; texts under 50 bytes stay
    whole; rows that repeat a doc_id are judged one by one against smaller ids only. Rows with a
    null doc_id stay as they are. ``keep_text`` adds ``kept``, the remaining bytes.
    """
    docs = docs.select("doc_id", "text")
    spans = _merged(repeats.with_parts(docs.select("doc_id", "text"), repeats.shared_anchors(docs, BYTES), "runs"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch, 8 * arrays.SLICE_BYTES):
                yield _kept(part, keep_text)

    schema = _RESULT + (", kept binary" if keep_text else "")
    return repeats.with_parts(docs, spans, "spans").mapInArrow(finish, schema)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` cut by the same rule and all other columns as they are.

    A character that loses some of its bytes goes whole. Null texts become empty.
    """
    spans = _merged(repeats.with_parts(docs.select("doc_id", "text"), repeats.shared_anchors(docs, BYTES), "runs"))
    # Other columns travel in a struct, whatever their names are. The text goes only once.
    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != "text"))
    whole = docs.select("doc_id", "text", others.alias("row"))
    joined = repeats.with_parts(whole, spans, "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch, 8 * arrays.SLICE_BYTES):
                texts = [text.decode("utf-8", "ignore") for text in _kept(part, True).column("kept").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "kept"])

    schema = joined.select("row").schema.add("kept", "string")
    return joined.mapInArrow(cut, schema).select(
        *(F.col("kept").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _kept(part: pa.RecordBatch, keep_text: bool) -> pa.RecordBatch:
    data, offsets = arrays.text_bytes(part.column("text"))
    rows = []
    for i, blobs in enumerate(part.column("spans").to_pylist()):
        text = data[offsets[i]:offsets[i + 1]]
        gone = repeats.covered(blobs, text, len(text))
        removed = runs = 0
        if gone is not None:
            removed, runs = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            text = text[~gone]
        row = (len(text) + removed, removed, runs, hashlib.sha256(text).hexdigest())
        rows.append(row + ((text.tobytes(),) if keep_text else ()))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    columns = [part.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))]
    return pa.RecordBatch.from_arrays(columns, names=names[:len(columns)])


def _merged(asked: DataFrame) -> DataFrame:
    """Spans of bytes to remove, from documents with the runs that need a closer look."""
    buckets = 8 * int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for p in repeats.passages(batches, BYTES):
            numbers = np.column_stack((p.doc_id, p.key, p.start, p.anchor - p.first, p.end - p.first))
            found.append((p.gram, rotated(p), numbers))
            size += len(numbers)
            if size > RUN_SUFFIXES:
                yield from _sorted_runs(found, buckets, parts)
                found, size = [], 0
        if size:
            yield from _sorted_runs(found, buckets, parts)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, bucket, held, size = [], None, [], 0

        def removed() -> Iterator[pa.RecordBatch]:
            """Spans of the runs at hand, once there are enough to send."""
            nonlocal held, size
            for spans in span_tables(merge_runs([decoded(r) for r in runs])):
                held.append(spans)
                size += len(spans)
                if size > 200_000:
                    yield packed(np.concatenate(held))
                    held, size = [], 0

        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column("packed")))
            if known.num_rows:
                yield known.select(["part", "packed"])
            for row in batch.filter(pc.is_null(batch.column("packed"))).to_pylist():
                if row["bucket"] != bucket:
                    yield from removed()
                    runs, bucket = [], row["bucket"]
                runs.append(row)
        yield from removed()
        if size:
            yield packed(np.concatenate(held))

    def packed(spans: np.ndarray) -> pa.RecordBatch:
        rows = zip(*repeats.pack_by_part(spans[:, 0], spans[:, 1:], parts))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, (pa.int32(), pa.binary()))], names=["part", "packed"])

    # Sorted by bucket, a task holds the runs of one bucket at a time.
    parts = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = asked.mapInArrow(send, _RUNS).repartition(parts, "bucket").sortWithinPartitions("bucket")
    return repeats.unpack_by_document(runs.mapInArrow(merge, repeats.PACKED_SPANS), parts)


def rotated(p: repeats.Passages) -> np.ndarray:
    """A row for each passage: the suffix from its anchor on, then the bytes before the anchor,
    then zeros."""
    places = np.arange(WIDTH)
    at = p.anchor[:, None] + places
    beyond = at >= p.end[:, None]
    at -= np.where(beyond, (p.end - p.first)[:, None], 0)
    inside = places < (p.end - p.first)[:, None]
    return np.where(inside, p.data[np.where(inside, at, 0)], 0).astype(np.uint8)


def _sorted_runs(found: list, buckets: int, parts: int) -> Iterator[pa.RecordBatch]:
    """A front-coded run for each bucket. Of equal suffixes, the smallest document's is sent; the
    other documents lose theirs, which needs no merge to know."""
    gram, table, numbers = (np.concatenate(x) for x in zip(*found))
    bucket = ((gram >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    doc_id, anchor, lengths = numbers[:, 0], numbers[:, 3], numbers[:, 4]
    order = np.lexsort((doc_id, anchor, lengths, *table.view(">u8").T[::-1], bucket))
    table, numbers, bucket = table[order], numbers[order], bucket[order]
    new = np.ones(len(table), bool)
    new[1:] = (table[1:] != table[:-1]).any(axis=1) | (numbers[1:, 3:] != numbers[:-1, 3:]).any(axis=1)
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    loses = numbers[:, 0] > numbers[first, 0]
    lost = numbers[loses]
    rows = [{"bucket": -1 - part, "part": part, "packed": spans} for part, spans in repeats.pack_by_part(
        lost[:, 0], np.column_stack((lost[:, 1], lost[:, 2], lost[:, 2] + lost[:, 4])), parts)]
    table, numbers, bucket = table[~loses], numbers[~loses], bucket[~loses]
    lengths = numbers[:, 4]
    starts = arrays.group_starts(bucket)
    shared = np.zeros(len(table), np.int64)
    differ = table[1:] != table[:-1]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)
    shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    shared[starts] = 0
    places = np.arange(WIDTH)
    rest = table[(places >= shared[:, None]) & (places < lengths[:, None])]
    ends = np.concatenate(([0], np.cumsum(lengths - shared)))
    for a, b in zip(starts, np.append(starts[1:], len(table))):
        columns = {name: arrays.pack(numbers[a:b, i]) for i, name in enumerate(("doc_ids", "keys", "starts", "anchors"))}
        rows.append({"bucket": int(bucket[a]), "lengths": arrays.pack(lengths[a:b].astype(np.uint16)),
                     "shared": arrays.pack(shared[a:b].astype(np.uint16)), "rest": pa.compress(rest[ends[a]:ends[b]].tobytes(), "zstd", asbytes=True), **columns})
    schema = pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in (
        "lengths", "shared", "rest", "doc_ids", "keys", "starts", "anchors")), ("part", pa.int32()), ("packed", pa.binary())])
    for i in range(0, len(rows), 1000):
        yield pa.RecordBatch.from_pylist(rows[i:i + 1000], schema)


def decoded(row: dict) -> Iterator[tuple[bytes, int, tuple]]:
    """``(suffix, prefix shared with the one before, (doc_id, key, start, anchor))`` in order."""
    numbers = [arrays.unpack(row[n], np.int64).tolist() for n in ("doc_ids", "keys", "starts", "anchors")]
    lengths, prefixes = (arrays.unpack(row[n], np.uint16).astype(np.int64) for n in ("lengths", "shared"))
    suffix, at, rest = b"", 0, pa.decompress(row["rest"], int((lengths - prefixes).sum()), "zstd", asbytes=True)
    for length, shared, *about in zip(lengths.tolist(), prefixes.tolist(), *numbers):
        end = at + length - shared
        suffix = suffix[:shared] + rest[at:end]
        at = end
        yield suffix, shared, about


def merge_runs(runs: list[Iterator[tuple[bytes, int, tuple]]]) -> Iterator[tuple[bytes, int, tuple]]:
    """Merge sorted runs into one, with the prefix each suffix shares with the one before it.

    Every contender carries the length of its common prefix with the last suffix that left the
    tree. The one that shares more comes first; only at equal lengths are bytes compared, and only
    from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    ended = (None, -1, None, -1)

    def following(i: int):
        return (*item, i) if i < len(runs) and (item := next(runs[i], None)) else ended

    def play(a, b):
        """Winner, and loser with the prefix it shares with the winner."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[0] is None:
            return a, b
        x, y, k = a[0], b[0], a[1]
        if x == y:
            return a, (y, len(y), b[2], b[3])
        end = min(len(x), len(y))
        while k < end and x[k] == y[k]:
            k += 1
        if k == len(x) or (k < len(y) and x[k] < y[k]):
            return a, (y, k, b[2], b[3])
        return b, (x, k, a[2], a[3])

    losers = [ended] * size
    level = [following(i) for i in range(size)]
    while len(level) > 1:
        half, nodes = len(level) // 2, []
        for i in range(half):
            winner, losers[half + i] = play(level[2 * i], level[2 * i + 1])
            nodes.append(winner)
        level = nodes
    winner = level[0]
    while winner[0] is not None:
        yield winner[:3]
        node = (winner[3] + size) // 2
        winner = following(winner[3])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def anchor_groups(suffixes) -> Iterator[dict[tuple[bytes, int], list]]:
    """Merged suffixes with one anchor: who holds each ``(suffix, bytes before the anchor)``."""
    group: dict[tuple[bytes, int], list] = {}
    for suffix, shared, about in suffixes:
        if shared < BYTES.gram and group:
            yield group
            group = {}
        group.setdefault((suffix, about[3]), []).append(about)
    if group:
        yield group


def span_tables(suffixes) -> Iterator[np.ndarray]:
    """Rows ``(doc_id, key, start, end)`` of what goes from merged suffixes, some at a time."""
    spans = []
    for group in anchor_groups(suffixes):
        for span in repeated_spans(group):
            spans.append(span)
            if len(spans) == 20_000:
                yield np.array(spans, np.int64)
                spans = []
    if spans:
        yield np.array(spans, np.int64)


def repeated_spans(group: dict[tuple[bytes, int], list]) -> Iterator[tuple[int, int, int, int]]:
    """``(doc_id, key, start, end)`` of what goes: every window, but for the first document with it."""
    if len(group) == 1:
        (suffix, _), held = next(iter(group.items()))
        first = min(about[0] for about in held)
        yield from ((doc_id, key, start, start + len(suffix)) for doc_id, key, start, _ in held if doc_id > first)
        return
    contents = {}
    for (suffix, anchor), held in group.items():
        cut = len(suffix) - anchor
        contents[suffix[cut:] + suffix[:cut]] = held
    holders = repeats.first_holders({c: min(about[0] for about in held) for c, held in contents.items()}, SPAN)
    for content, held in contents.items():
        firsts = [holders[content[i:i + SPAN]] for i in range(len(content) - SPAN + 1)]
        smallest = min(firsts)
        for doc_id, key, start, _ in held:
            if doc_id > smallest:
                end = 0
                for i, first in enumerate(firsts):
                    if first < doc_id and i >= end:
                        end = i + 1
                        while end < len(firsts) and firsts[end] < doc_id:
                            end += 1
                        yield doc_id, key, start + i, start + end - 1 + SPAN


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and hash of every document without the byte strings of earlier documents."""
    return remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
