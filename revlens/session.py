"""Session-level helpers: a shared work folder and size-checked broadcast joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest side, in estimated bytes, that a join may broadcast after counting its rows.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Reviews whose text one task reads. What is made of a text, such as vectors, takes many times its size.
REVIEWS_PER_TASK = 20_000
SENTENCES_PER_TASK = 100_000


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. Only a local session without
    that setting gets a private folder of its own, which is also made its checkpoint folder.
    """
    base = spark.sparkContext.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            spark.sparkContext.setCheckpointDir(base)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        base = tempfile.mkdtemp(prefix="revlens-")
        spark.sparkContext.setCheckpointDir(base)
    return f"{base.rstrip('/')}/revlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """Write a costly intermediate that several branches read to the work folder and read it back.

    Every call writes a folder of its own, so a later run sees tables as they are then. Executors
    can be lost without recomputing it.
    """
    path = work_dir(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(rows: DataFrame, count: int, *by: str, per_task: int | None = None) -> DataFrame:
    """``rows``, up to ``count`` (of reviews by default), dealt to tasks by columns: more rows make more tasks and not larger ones."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // (per_task or REVIEWS_PER_TASK)))
    return rows.repartition(tasks, *by)


def dealt_for_join(reviews: DataFrame, count: int, *by: str) -> DataFrame:
    """Up to ``count`` reviews dealt by columns that a join or grouping follows on.

    That would deal them anew to fewer and larger tasks if there were fewer than a shuffle has by default. Reviews
    that make no task too large are left to it.
    """
    spark = reviews.sparkSession
    if count <= REVIEWS_PER_TASK * spark.sparkContext.defaultParallelism:
        return reviews
    return reviews.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // REVIEWS_PER_TASK)), *by)


def broadcast_limit(spark: SparkSession) -> int:
    value = spark.conf.get("spark.revlens.broadcastMaxBytes", None)
    return int(value) if value else DEFAULT_BROADCAST_BYTES


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    row_bytes: int = 256,
    rows: int | None = None,
) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when its size fits the limit.

    ``rows`` is a known upper bound on the rows of ``small``; without it ``small`` is counted,
    so it should be cheap to count (stored or a small aggregate). Beyond the limit the join
    is left to the planner.
    """
    spark = big.sparkSession
    if rows is None:
        rows = small.count()
    if rows * row_bytes <= broadcast_limit(spark):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
