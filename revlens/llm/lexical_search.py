"""Rank documents for a set of queries with the Best Position Algorithm.

Every task holds some documents at a time and keeps, for each query term, their impacts in
descending order. A search reads the lists of its terms from the top. Each document it meets is
looked up in the other lists at once, and the places found there count as seen. The best position
of a list is the last one before its first unseen place. Documents not met yet lie beyond all best
positions, so the impacts there bound their score. The search ends once that bound is strictly
below the k-th best score, which is often long before the last place read would allow it.

Scores are integers, so every run and every way of dealing out the documents gives the same ranks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm import arrays
from revlens.llm.components import stored

# Terms are runs of ASCII letters, digits and characters beyond ASCII.
IN_TERM = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
# Terms of the queries that are searched in one pass over the documents.
BLOCK_TERMS = 20_000
# Cells of the table that tells where a document stands in a term's list.
TABLE_CELLS = 16_000_000
# Partial results of one query are first merged in so many groups.
MERGE_GROUPS = 64
FIRST_DEPTH = 32
_POSTINGS = "docs binary, sizes binary, distinct binary, terms binary, counts binary"
_FOUND = "query int, part int, doc_id long, score long"


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``docs`` for each row of ``queries``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``. Only scores above
    0 count; equal scores are ordered by doc_id. Null and empty texts have no terms: such documents
    are never found and such queries find nothing. Rows that repeat a doc_id or an item_id are
    documents and queries of their own; rows with a null doc_id are left out.

    Queries are searched in blocks of about ``BLOCK_TERMS`` terms, so their number isn't bounded.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    item_type = queries.schema["item_id"].dataType.simpleString()
    results = [stored(_search_block(docs, block, item_type, k), "search-results") for block in _query_blocks(queries, item_type)]
    if not results:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results)


@dataclass
class Query:
    item_id: object
    terms: np.ndarray    # hashes of its different terms


def _query_blocks(queries: DataFrame, item_type: str) -> Iterator[list[Query]]:
    """Queries with terms, a few at a time."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch):
                hashes, _, first = term_hashes(*arrays.text_bytes(part.column("text")))
                terms = [np.unique(hashes[a:b]).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("item_id"), pa.array(terms, pa.binary())], names=["item_id", "terms"])

    block, size = [], 0
    for row in queries.select("item_id", "text").mapInArrow(send, f"item_id {item_type}, terms binary").toLocalIterator():
        terms = np.frombuffer(bytes(row["terms"]), np.uint64)
        if len(terms):
            block.append(Query(row["item_id"], terms))
            size += len(terms)
        if size >= BLOCK_TERMS:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and document of every term, and the index of each document's first term."""
    starts, ends, first = arrays.word_spans(data, offsets, IN_TERM)
    hashes = arrays.range_hashes(arrays.byte_values(arrays.LOWER[data]), starts, ends)
    return hashes, np.repeat(np.arange(len(offsets) - 1), np.diff(first)), first


def _search_block(docs: DataFrame, block: list[Query], item_type: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([q.terms for q in block]))
    postings = stored(_postings(docs, vocabulary), "postings")
    documents, all_terms, holders = _statistics(postings, len(vocabulary))
    searches = [_weighted(np.searchsorted(vocabulary, q.terms), documents, holders) for q in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in searches]
        for shard in _shards(batches, len(vocabulary), documents, all_terms):
            for i, (terms, weights) in enumerate(searches):
                best[i] = shard.search(terms, weights, k, best[i])
        sizes = [len(scores) for scores, _ in best]
        part = TaskContext.get().partitionId() % MERGE_GROUPS
        if sum(sizes):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.arange(len(best), dtype=np.int32), sizes)),
                pa.array(np.full(sum(sizes), part, np.int32)),
                pa.array(np.concatenate([ids for _, ids in best])),
                pa.array(np.concatenate([scores for scores, _ in best]))], names=["query", "part", "doc_id", "score"])

    found = postings.mapInArrow(search, _FOUND)
    for group in (["query", "part"], ["query"]):
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    items = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(block)], f"query int, item_id {item_type}")
    return found.join(F.broadcast(items), "query").select("item_id", "rank", "doc_id", "score")


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """One row for some documents: their ids, sizes, and how often they hold which query terms."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in arrays.text_slices(batch):
                hashes, doc, first = term_hashes(*arrays.text_bytes(part.column("text")))
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                asked = known[at] == hashes
                keys, counts = np.unique(doc[asked] * len(known) + at[asked], return_counts=True)
                distinct = np.bincount(keys // len(known), minlength=part.num_rows)
                columns = (part.column("doc_id").to_numpy(), np.diff(first), distinct, (keys % len(known)).astype(np.int32), counts)
                yield pa.RecordBatch.from_arrays([pa.array([arrays.pack(c)], pa.binary()) for c in columns],
                                                 names=["docs", "sizes", "distinct", "terms", "counts"])

    return docs.mapInArrow(send, _POSTINGS)


def _statistics(postings: DataFrame, terms: int) -> tuple[int, int, np.ndarray]:
    """Documents with a term, their terms in all, and how many documents hold each query term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(terms + 2, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = arrays.unpack(row["sizes"], np.int64)
                totals[:terms] += np.bincount(arrays.unpack(row["terms"], np.int32), minlength=terms)
                totals[terms:] += np.count_nonzero(sizes), sizes.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["term", "n"])

    totals = np.zeros(terms + 2, np.int64)
    counted = postings.select("sizes", "terms").mapInArrow(count, "term long, n long")
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _weighted(terms: np.ndarray, documents: int, holders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms that occur, with their weights: the rarer the higher."""
    terms = terms[holders[terms] > 0]
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holders[terms]]
    weights = np.array(weights, np.int64)
    return terms[weights > 0], weights[weights > 0]


def _shards(batches: Iterator[pa.RecordBatch], terms: int, documents: int, all_terms: int) -> Iterator[Shard]:
    """Impact lists of as many documents as fit the table at a time."""
    parts, held = [], 0
    kinds = (np.int64, np.int64, np.int64, np.int32, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            part = [arrays.unpack(row[c], kind) for c, kind in zip(("docs", "sizes", "distinct", "terms", "counts"), kinds)]
            if parts and (held + len(part[0])) * terms > TABLE_CELLS:
                yield Shard(*(np.concatenate(c) for c in zip(*parts)), terms, documents, all_terms)
                parts, held = [], 0
            parts.append(part)
            held += len(part[0])
    if parts:
        yield Shard(*(np.concatenate(c) for c in zip(*parts)), terms, documents, all_terms)


class Shard:
    """Impact lists over some documents."""

    def __init__(self, docs, sizes, distinct, terms, counts, n_terms: int, documents: int, all_terms: int):
        doc = np.repeat(np.arange(len(docs)), distinct)
        length = 50 + 50 * sizes * documents // max(all_terms, 1)
        impact = 1_000_000_000 * counts // (1000 * counts + 20 * length[doc])
        order = np.lexsort((-impact, terms))
        self.docs, self.doc = docs, doc[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Where a document stands in a term's list. Those that lack the term point to the 0 at the end.
        self.place = np.full((n_terms, len(docs)), -1, np.int32)
        self.place[terms[order], self.doc] = np.arange(len(order))
        self.impact = np.append(impact[order], 0)
        self.seen_by = np.zeros(len(self.impact), np.int64)
        self.searches = 0

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Scores and doc_ids of the ``k`` best among ``best`` and the documents here, best first."""
        self.searches += 1
        starts, ends = self.starts[terms], self.starts[terms + 1]
        held = ends > starts
        terms, weights, starts, ends = terms[held], weights[held], starts[held], ends[held]
        met = np.zeros(len(self.docs), bool)
        read, depth = starts, FIRST_DEPTH
        position = starts.copy()    # first unseen place of each list
        while (position < ends).any():
            until = np.minimum(starts + depth, ends)
            new = np.unique(np.concatenate([self.doc[a:b] for a, b in zip(read, until)]))
            new = new[~met[new]]
            met[new] = True
            places = self.place[terms[:, None], new]
            self.seen_by[places] = self.searches
            scores = weights @ self.impact[places]
            best = top(np.append(best[0], scores), np.append(best[1], self.docs[new]), k)
            for i, (a, b) in enumerate(zip(np.maximum(position, until), ends)):
                unseen = self.seen_by[a:b] != self.searches
                position[i] = a + unseen.argmax() if unseen.any() else b
            bound = (weights * self.impact[position - 1])[position < ends].sum()
            if len(best[0]) == k and bound < best[0][-1]:
                break
            read, depth = until, 4 * depth
        return best


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest positive scores with their ids; equal ones by id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[scores >= least], ids[scores >= least]
    order = np.lexsort((ids, -scores))[:k]
    order = order[scores[order] > 0]
    return scores[order], ids[order]


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each ``benchmark`` item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return rank_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), benchmark)
