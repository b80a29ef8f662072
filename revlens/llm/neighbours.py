"""Nearest neighbours by inner product: every query against every vector, in blocks.

Blocks of queries meet blocks of vectors as matrix products of 8-bit values. What the rounding can
change at most is known for each pair, so a pair is dropped only if it can't be among the nearest;
the rest is computed again from the original values. Results are therefore exact. Each task keeps
the best so far of its queries, and heaps merge the tasks' lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
_BLOCK = "dimension int, ids binary, vectors binary"


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` with finite, non-zero vectors of doubles; of rows that repeat an id,
    the smallest vector."""
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.where("vec_id is not null and embedding is not null").where(~bad)
    vectors = vectors.where(F.exists("embedding", lambda x: x != 0))
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def blocks(vectors: DataFrame, copies: int | None = None) -> DataFrame:
    """Rows that hold many vectors of one length each. Of equal vectors in a block, only the
    ``copies`` smallest ids are kept, if given."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            lists = batch.column("embedding")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
            for dimension in np.unique(lengths).tolist():
                of = np.flatnonzero(lengths == dimension)
                values = lists.take(pa.array(of)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
                step = max(1, BLOCK_BYTES // (8 * dimension))
                for a in range(0, len(of), step):
                    part_ids, part = ids[of[a:a + step]], values[a:a + step]
                    if copies:
                        keep = _few_copies(part_ids, part, copies)
                        part_ids, part = part_ids[keep], part[keep]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([dimension], pa.int32()), pa.array([part_ids.astype(np.int64).tobytes()]), pa.array([part.tobytes()])],
                        names=["dimension", "ids", "vectors"])

    return vectors.mapInArrow(gather, _BLOCK)


def _few_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    _, which = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, which.ravel()))
    which = which.ravel()[order]
    starts = np.searchsorted(which, which)
    return order[np.arange(len(order)) - starts < copies]


class Rounded:
    """Vectors as 8-bit values with a scale, and how far the rounding moved each."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        values = np.rint(vectors / self.scale[:, None])
        self.values = values.astype(np.int8)
        self.norm = np.linalg.norm(vectors, axis=1)
        self.error = np.linalg.norm(vectors - values * self.scale[:, None], axis=1)

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Approximate inner products of all pairs, and the largest possible error of each."""
        total = np.zeros((len(self.values), len(other.values)))
        # Sums of 1,024 products of 8-bit values are exact in single precision.
        for a in range(0, self.values.shape[1], 1024):
            total += self.values[:, a:a + 1024].astype(np.float32) @ other.values[:, a:a + 1024].astype(np.float32).T
        total *= np.outer(self.scale, other.scale)
        # x.y - x'.y' = x.(y - y') + (x - x').y', and |y'| is at most |y| + |y - y'|.
        error = np.outer(self.norm, other.error) + np.outer(self.error, other.norm + other.error)
        return total, error * (1 + 1e-9) + 1e-12 * np.outer(self.norm, other.norm)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows where ``is_query`` holds are compared with
    all others. Ties go to the smaller id. Null, zero and non-finite vectors take no part, and
    vectors are compared with those of their own length only. With fewer than ``k`` others, all
    are returned; without any, there is no row.
    """
    vectors = usable(vectors)
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Every block of queries goes to each task, every block of vectors to one.
    queries = blocks(vectors.where(is_query)).select(
        F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("task"), "dimension",
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    others = blocks(vectors, k + 1).withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)).cast("int"))
    # Always shuffled: a broadcast would gather the queries' copies for all tasks on the driver. Sizes are
    # estimated from before the copying, so the planner can't tell.
    tiles = queries.hint("merge").join(others, ["task", "dimension"]).select("dimension", "query_ids", "queries", "ids", "vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for i in range(batch.num_rows):
                dimension, query_ids, queries, ids, block = (c[i].as_py() for c in batch.columns)
                if found is None or found.key != (query_ids, dimension):
                    if found:
                        yield found.rows()
                    found = Best(query_ids, queries, dimension, k)
                found.add(np.frombuffer(ids, np.int64), np.frombuffer(block, np.float64).reshape(-1, dimension))
        if found:
            yield found.rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query, lists = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["query_id"] != query and lists:
                    yield ranked(query, lists)
                    lists = []
                query = row["query_id"]
                lists.append(zip([-s for s in row["scores"]], row["vec_ids"]))
        if lists:
            yield ranked(query, lists)

    def ranked(query: int, lists: list) -> pa.RecordBatch:
        best = list(islice(heapq.merge(*lists), k))
        return pa.RecordBatch.from_arrays(
            [pa.array([query] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
             pa.array([v for _, v in best], pa.int64()), pa.array([-s for s, _ in best], pa.float64())],
            names=["query_id", "rank", "vec_id", "score"])

    lists = tiles.mapInArrow(search, "query_id long, vec_ids array<long>, scores array<double>")
    return lists.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(
        merge, "query_id long, rank int, vec_id long, score double")


class Best:
    """The nearest vectors so far for a block of queries."""

    def __init__(self, query_ids: bytes, queries: bytes, dimension: int, k: int):
        self.key, self.k = (query_ids, dimension), k
        self.query_ids = np.frombuffer(query_ids, np.int64)
        self.queries = np.frombuffer(queries, np.float64).reshape(-1, dimension)
        self.rounded = Rounded(self.queries)
        self.ids = np.full((len(self.query_ids), k), -1)
        self.scores = np.full((len(self.query_ids), k), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        near, error = self.rounded.products(Rounded(vectors))
        near[self.query_ids[:, None] == ids] = -np.inf
        least = self.scores[:, -1]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(near - error, -self.k, axis=1)[:, -self.k])
        query, other = np.nonzero((near + error >= least[:, None]) & (near > -np.inf))
        scores = np.empty(len(query))
        for a in range(0, len(query), 50_000):
            part = slice(a, a + 50_000)
            scores[part] = (self.queries[query[part]] * vectors[other[part]]).sum(axis=1)
        held = np.nonzero(self.ids >= 0) if (self.ids >= 0).any() else (np.empty(0, np.int64),) * 2
        query, ids = np.concatenate((query, held[0])), np.concatenate((ids[other], self.ids[held]))
        scores = np.concatenate((scores, self.scores[held]))
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < self.k
        self.ids[:], self.scores[:] = -1, -np.inf
        self.ids[query[keep], rank[keep]], self.scores[query[keep], rank[keep]] = ids[keep], scores[keep]

    def rows(self) -> pa.RecordBatch:
        found = [(int(q), ids[s > -np.inf], s[s > -np.inf]) for q, ids, s in zip(self.query_ids, self.ids, self.scores)]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=["query_id", "vec_ids", "scores"])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
