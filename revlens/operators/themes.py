"""Sort sentences into themes: clusters of their unit vectors, settled to a stated degree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from revlens.operators.groups import matrix
from revlens.operators.similarity import with_unit
from revlens.session import stored

# Share of sentences that may still be nearer another theme's mean when themes count as settled.
UNSETTLED = 0.002
# Two distances closer than this are equal.
TOLERANCE = 1e-6


def sentence_themes(vectors: DataFrame, id_cols: Sequence[str], k: int = 10, seed: int = 7) -> DataFrame:
    """Add ``theme`` and ``is_center`` to the rows of ``vectors`` with a non-zero ``vector``.

    There are ``k`` themes, or as many as there are different unit vectors if those are fewer, numbered
    from 1 by size. The centre of a theme is the row nearest its mean. k-means finds the themes; then
    means and themes are recomputed until all but a share of ``UNSETTLED`` are nearest their own mean.
    Each time the unit vectors are read once, and only sums leave the tasks.
    """
    units = stored(with_unit(vectors).where(F.col("unit").isNotNull()))
    features = units.select(array_to_vector("unit").alias("features"))
    first = units.select("unit").limit(1).collect()
    if not first:
        return units.drop("unit").withColumns({"theme": F.lit(1), "is_center": F.lit(True)})
    if k > 1:
        centers = np.array(KMeans(k=k, seed=seed, maxIter=30).fit(features).clusterCenters())
    else:
        centers = np.array([first[0]["unit"]])
    sizes, sums, _ = _summed(units, centers, centers)
    while True:
        # Themes are the rows nearest each of ``centers``; ``means`` are theirs.
        order = [i for i in np.argsort(-sizes, kind="stable") if sizes[i]]
        centers, means = centers[order], (sums[order].T / sizes[order]).T
        if len(means) < k:
            far = _placed(units, centers, means).where(F.col("_own") > TOLERANCE).orderBy(F.desc("_own"), *id_cols).select(*id_cols).limit(1)
            far = units.join(F.broadcast(far), list(id_cols), "left_semi").select("unit").first()
            if far:
                centers = np.vstack([means, far["unit"]])
                sizes, sums, _ = _summed(units, centers, centers)
                continue
        sizes, sums, unsettled = _summed(units, centers, means)
        if unsettled <= UNSETTLED * sizes.sum():
            break
        centers = means
    placed = _placed(units, centers, means)
    nearest = placed.groupBy("theme").agg(F.min(F.struct("_own", *id_cols)).alias("c"))
    placed = placed.join(F.broadcast(nearest), "theme")   # at most k rows
    is_center = F.lit(True)
    for column in id_cols:
        is_center = is_center & F.col(column).eqNullSafe(F.col(f"c.{column}"))
    return placed.withColumn("is_center", is_center).drop("_own", "c")


def _costs(units: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each mean."""
    return np.maximum(0.0, 1 + (means * means).sum(axis=1) - 2 * units @ means.T)


def _summed(units: DataFrame, centers: np.ndarray, means: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """How many rows are nearest each of ``means``, their sums, and how many rows are farther from the mean that
    belongs to their nearest of ``centers`` than from another."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums, unsettled = np.zeros(len(means), int), np.zeros(means.shape), 0
        for batch in batches:
            x = matrix(batch.column("unit"))
            cost = _costs(x, means)
            theme, own = cost.argmin(axis=1), _costs(x, centers).argmin(axis=1)
            # Square roots, as distances are compared and not their squares.
            unsettled += int((np.sqrt(cost[np.arange(len(x)), own]) > np.sqrt(cost.min(axis=1)) + TOLERANCE).sum())
            sizes += np.bincount(theme, minlength=len(means))
            sums += np.eye(len(means))[theme].T @ x
        yield pa.RecordBatch.from_pydict({"sizes": [sizes.tolist()], "sums": [sums.ravel().tolist()], "unsettled": [unsettled]})

    parts = units.select("unit").mapInArrow(add, "sizes array<long>, sums array<double>, unsettled long").collect()   # a row for each task
    return (np.sum([p["sizes"] for p in parts], axis=0), np.sum([p["sums"] for p in parts], axis=0).reshape(means.shape),
            sum(p["unsettled"] for p in parts))


def _placed(units: DataFrame, centers: np.ndarray, means: np.ndarray) -> DataFrame:
    """The rows with ``theme``, the place of the nearest of ``centers`` from 1, and ``_own``, the squared distance to its mean."""
    kept = units.drop("unit").schema
    names = kept.names

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("unit"))
            theme = _costs(x, centers).argmin(axis=1)
            own = _costs(x, means)[np.arange(len(x)), theme]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(theme + 1, pa.int32()), pa.array(own)],
                                             names=[*names, "theme", "_own"])

    return units.mapInArrow(place, StructType([*kept, StructField("theme", IntegerType()), StructField("_own", DoubleType())]))
