"""Exact spread, centre and neighbours of vector groups in time linear in the group size.

For a group of ``n`` vectors let ``m`` be the number of non-zero ones, ``u = v / |v|`` for each
of those and ``S`` the sum of all ``u``. Cosine distance is ``1 - u.w``, and 0 with a zero
vector, so by linearity of the dot product:

* total distance of a vector to its group = ``m - u.S`` (0 for a zero vector, self included),
* mean distance to the other vectors = total / (n - 1),
* average over ordered pairs of distinct vectors = ``(m^2 - |S|^2) / (n (n - 1))``.

``S`` is a per-group sum that partial aggregation computes before any shuffle, so a group
holding a large share of the rows costs no more than any other. Nothing compares pairs. Vectors
are arrays of numbers or sparse vectors (see ``functions.vectors``).

Where rows meet their group's sum or centre in a shuffled join, groups beyond ``ROWS_PER_TASK``
rows are split over several tasks, and rankings are made within those parts first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import vectors as vec
from revlens.functions.vectors import clamp_distance, dot, unit
from revlens.session import broadcast_limit, stored

# Rows of one group that meet its sum or centre in one task.
ROWS_PER_TASK = 500_000


def _round9(c: Column) -> Column:
    return F.round(c, 9)


def is_sparse(rows: DataFrame, column: str) -> bool:
    return isinstance(rows.schema[column].dataType.elementType, T.StructType)


def with_unit(vectors: DataFrame, vector: str = "vector") -> DataFrame:
    """Replace ``vector`` by ``unit``: scaled to length 1, or null for a zero vector."""
    scaled = vec.sparse_unit(vector) if is_sparse(vectors, vector) else unit(vector)
    return vectors.withColumn("unit", scaled).drop(vector)


def unit_dot(rows: DataFrame, dense: str) -> Column:
    """Dot product of ``unit``, of either kind, and a dense vector."""
    return vec.sparse_dot("unit", dense) if is_sparse(rows, "unit") else dot("unit", dense)


def group_stats(units: DataFrame, group_cols: Sequence[str], dim: int) -> DataFrame:
    """Per group: ``n`` rows, ``m`` non-zero, the unit sum ``S`` and ``avg_distance``.

    Whole vectors are summed by one aggregate, so the plan doesn't grow with ``dim``.
    """
    sums = _sparse_sums if is_sparse(units, "unit") else _dense_sums
    stats = sums(units, group_cols, dim)
    # In doubles, as the squares of large groups exceed 64-bit integers.
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    avg = clamp_distance((m * m - dot("S", "S")) / (n * (n - F.lit(1))))
    return stats.withColumn("avg_distance", F.when(n > 1, avg))


def _dense_sums(units: DataFrame, group_cols: Sequence[str], dim: int) -> DataFrame:
    dim = max(dim, 1)
    known = F.coalesce("unit", F.array().cast("array<double>"))
    padded = F.concat(known, F.array_repeat(F.lit(0.0), F.lit(dim) - F.size(known)))
    stats = units.select(*group_cols, "unit", array_to_vector(padded).alias("_padded")).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.count("unit").alias("m"), Summarizer.sum(F.col("_padded")).alias("S"))
    return stats.withColumn("S", vector_to_array("S"))


def _sparse_sums(units: DataFrame, group_cols: Sequence[str], dim: int) -> DataFrame:
    """Elements are summed by position. Two more positions count all rows and the non-zero ones."""
    def counter(i: int) -> Column:
        return F.array(F.struct(F.lit(i).alias("i"), F.lit(1.0).alias("x"))).cast(vec.SPARSE)

    elements = F.when(F.col("unit").isNull(), counter(dim)).otherwise(F.concat("unit", counter(dim), counter(dim + 1)))
    totals = units.select(*group_cols, F.inline(elements)).groupBy(*group_cols, "i").agg(F.sum("x").alias("x"))
    totals = totals.groupBy(*group_cols).agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("_sums"))
    totals = totals.withColumn("_sums", vec.densified("_sums", dim + 2))
    return totals.select(*group_cols, F.get("_sums", F.lit(dim)).cast("bigint").alias("n"),
                         F.get("_sums", F.lit(dim + 1)).cast("bigint").alias("m"), F.slice("_sums", 1, dim).alias("S"))


def average_distances(vectors: DataFrame, group_cols: Sequence[str], dim: int) -> DataFrame:
    """``(*group_cols, n, avg_distance)`` in one pass over the vectors."""
    return group_stats(with_unit(vectors), group_cols, dim).select(*group_cols, "n", "avg_distance")


def join_groups(rows: DataFrame, groups: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], row_bytes: int,
                group_bound: int | None = None, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Join ``groups``, one row for each group with its size ``n``, to the rows of the groups.

    ``groups`` is broadcast if it fits the session's limit. Otherwise both sides are shuffled, and a
    group of over ``rows_per_task`` rows is dealt to several tasks, its row in ``groups`` to each. The
    result's ``_part`` tells the parts of a group apart.
    """
    on = list(group_cols)
    if (groups.count() if group_bound is None else group_bound) * row_bytes <= broadcast_limit(rows.sparkSession):
        return rows.join(F.broadcast(groups), on).withColumn("_part", F.lit(0))
    parts = F.ceil(F.col("n") / rows_per_task).cast("int")
    # At most one row for every rows_per_task rows.
    large = groups.where(F.col("n") > rows_per_task).select(*on, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(large), on, "left")
    dealt = dealt.withColumn("_part", F.coalesce(F.pmod(F.xxhash64(*id_cols), F.col("_parts")).cast("int"), F.lit(0))).drop("_parts")
    copies = groups.withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copies, [*on, "_part"])


def first_in_groups(rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``rank``, first within the parts that
    ``join_groups`` dealt to tasks, then among what those hold."""
    for keys in ([*group_cols, "_part"], group_cols):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("rank", place).where(F.col("rank") <= k)
    return rows.drop("_part")


class GroupSpread:
    """Spread statistics of the vectors of each group, sharing one pass over the vectors.

    ``vectors`` holds the group columns, the id columns, a ``vector`` column and anything else to
    carry along. Unit vectors and group sums are stored, since several statistics read them;
    distances to the group are computed and stored once one is asked for. ``group_bound`` caps the
    number of groups where it is known (one product has at most two rating classes).
    """

    def __init__(self, vectors: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str],
                 dim: int | None = None, group_bound: int | None = None, rows_per_task: int = ROWS_PER_TASK):
        self.group_cols = list(group_cols)
        self.id_cols = list(id_cols)
        self.units = stored(with_unit(vectors))
        # Shorter vectors count as padded with zeros.
        self.dim = int(self.units.agg(F.max(F.size("unit"))).first()[0] or 0) if dim is None else dim
        self.stats = stored(group_stats(self.units, self.group_cols, self.dim))
        self._sizes = {"row_bytes": 8 * self.dim + 128, "group_bound": group_bound, "rows_per_task": rows_per_task}

    @cached_property
    def scored(self) -> DataFrame:
        """Each row with its group's ``n``, ``total_distance`` and ``mean_distance``."""
        joined = join_groups(self.units, self.stats.select(*self.group_cols, "n", "m", "S"), self.group_cols, self.id_cols, **self._sizes)
        total = F.when(F.col("unit").isNull(), F.lit(0.0)).otherwise(
            F.greatest(F.col("m") - unit_dot(joined, "S"), F.lit(0.0)))
        n = F.col("n")
        return stored(joined.withColumn("total_distance", total)
                      .withColumn("mean_distance", F.when(n > 1, F.col("total_distance") / (n - F.lit(1))))
                      .drop("m", "S"))

    def class_avg_distance(self) -> DataFrame:
        return self.stats.select(*self.group_cols, "n", "avg_distance")

    def total_distance(self) -> DataFrame:
        return self.scored.select(*self.group_cols, *self.id_cols, "n", "total_distance")

    def mean_distance(self) -> DataFrame:
        return self.scored.select(*self.group_cols, *self.id_cols, "mean_distance")

    @cached_property
    def _centers(self) -> DataFrame:
        order = [_round9(F.col("mean_distance")).asc_nulls_first(), *[F.col(c).asc() for c in self.id_cols]]
        nonzero = self.scored.where(F.col("unit").isNotNull())
        return stored(first_in_groups(nonzero, self.group_cols, order, 1).drop("rank"))

    def centers(self) -> DataFrame:
        """The medoid of each group: the non-zero row with the least mean distance, compared
        rounded to 9 places, ties by the id columns."""
        return self._centers

    def neighbours(self, k: int = 10) -> DataFrame:
        """Up to ``k`` non-zero rows nearest each centre, other than the centre row itself, ranked by
        distance rounded to 9 places and then the id columns. Returns the rows with ``rank`` and
        ``distance``."""
        centre = self.centers()
        direction = vec.densified("unit", self.dim) if is_sparse(centre, "unit") else F.col("unit")
        centre = centre.select(*self.group_cols, "n", *[F.col(c).alias(f"_c_{c}") for c in self.id_cols], direction.alias("_c_unit"))
        rows = self.scored.where(F.col("unit").isNotNull()).drop("n", "_part")
        rows = join_groups(rows, centre, self.group_cols, self.id_cols, **self._sizes)
        same = F.lit(True)
        for c in self.id_cols:
            same = same & (F.col(c) == F.col(f"_c_{c}"))
        rows = rows.where(~same).withColumn("distance", clamp_distance(F.lit(1.0) - unit_dot(rows, "_c_unit")))
        order = [_round9(F.col("distance")).asc(), *[F.col(c).asc() for c in self.id_cols]]
        return first_in_groups(rows, self.group_cols, order, k).drop("_c_unit", *[f"_c_{c}" for c in self.id_cols])
