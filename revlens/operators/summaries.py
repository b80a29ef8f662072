"""Sum up groups of sentences in a few of their own, which together point where all of them do."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from revlens.functions.vectors import dot, norm, scale_by, unit
from revlens.operators.groups import matrix, whole_groups
from revlens.operators.similarity import first_in_groups, join_groups, with_unit
from revlens.session import stored

# Shorter sums of unit vectors have no direction.
LEAST_LENGTH = 1e-9


def summarize(vectors: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows that sum up each group, with ``rank`` and ``coverage``; fewer if a group has fewer.

    ``vectors`` has a dense ``vector``, and in ``times`` how many equal rows each row stands for. Rows
    are chosen one after the other. Next comes the row that, added to those chosen so far, points most
    nearly where the whole group does: ``coverage`` is the cosine between the two sums of unit vectors,
    to 9 decimals. Ties go by the id columns. Zero vectors are left out.

    A step reads the unit vectors once. It carries one row for each group from step to step, and a
    large group is searched in parts.
    """
    on, ids = list(group_cols), F.struct(*id_cols)
    units = stored(with_unit(vectors).where("unit is not null"))
    dim = int(units.agg(F.max(F.size("unit"))).first()[0] or 0)
    groups = units.groupBy(*on).agg(F.count(F.lit(1)).alias("n"), Summarizer.sum(array_to_vector(scale_by("unit", F.col("times")))).alias("sum"))
    groups = groups.withColumn("sum", vector_to_array("sum"))
    aim = F.when(norm("sum") >= LEAST_LENGTH, unit("sum"))
    rows = units.drop("times")
    state = stored(groups.select(*on, "n", aim.alias("aim"), F.array().cast("array<double>").alias("chosen_sum"),
                                 F.array().cast(f"array<{units.select(ids).schema[0].dataType.simpleString()}>").alias("chosen")))
    steps = []
    for rank in range(1, k + 1):
        left = join_groups(rows, state, on, id_cols, row_bytes=16 * dim + 64 * rank + 128).where(~F.array_contains("chosen", ids))
        left = left.withColumn("chosen_sum", F.zip_with("chosen_sum", "unit", lambda total, x: F.coalesce(total, F.lit(0.0)) + x))
        length = norm("chosen_sum")
        cosine = F.when(F.col("aim").isNotNull() & (length >= LEAST_LENGTH), dot("chosen_sum", "aim") / length).otherwise(0.0)
        best = first_in_groups(left.withColumn("coverage", F.round(cosine, 9)), on, [F.desc("coverage"), *(F.asc(c) for c in id_cols)], 1)
        best = stored(best.withColumns({"rank": F.lit(rank), "chosen": F.concat("chosen", F.array(ids))}))
        steps.append(best.drop("unit", "n", "aim", "chosen_sum", "chosen"))
        state = best.select(*on, "n", "aim", "chosen_sum", "chosen")
    return reduce(DataFrame.unionByName, steps)


def summarize_small(vectors: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str], k: int = 10) -> DataFrame:
    """The same as ``summarize`` for groups that each fit in a row. All steps are made in one pass, and nothing is stored."""
    units = with_unit(vectors).where("unit is not null")
    kept = [c for c in units.columns if c not in (*group_cols, "times", "unit")]
    groups = units.groupBy(*group_cols).agg(F.collect_list(F.struct(*kept, "times", "unit")).alias("rows"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows, group in whole_groups(batches, "rows"):
            by_id = pa.table([pa.array(group), *(rows.field(c) for c in id_cols)], names=["", *id_cols])
            rows = rows.take(pc.sort_indices(by_id, [(c, "ascending") for c in by_id.column_names]))
            places, ranks, coverage = _chosen(matrix(rows.field("unit")), rows.field("times").to_numpy(), group, k)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(group[places])) for c in group_cols), *(rows.field(c).take(pa.array(places)) for c in kept),
                 pa.array(coverage), pa.array(ranks, pa.int32())], names=[*group_cols, *kept, "coverage", "rank"])

    fields = [*units.select(*group_cols, *kept).schema, StructField("coverage", DoubleType()), StructField("rank", IntegerType())]
    return groups.mapInArrow(choose, StructType(fields))


def _chosen(units: np.ndarray, times: np.ndarray, group: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, ranks and coverage of the rows chosen, of several groups side by side. Rows come by group and id."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    aim = np.add.reduceat(units * times[:, None], starts)
    length = np.linalg.norm(aim, axis=1, keepdims=True)
    aim = np.divide(aim, length, out=np.zeros_like(aim), where=length >= LEAST_LENGTH)
    total, left, steps = np.zeros_like(aim), np.ones(len(units), bool), []
    for rank in range(1, k + 1):
        sums = total[group] + units
        length = np.linalg.norm(sums, axis=1)
        cosine = np.divide((sums * aim[group]).sum(axis=1), length, out=np.zeros(len(units)), where=length >= LEAST_LENGTH)
        cosine = np.where(left, np.round(cosine, 9), -np.inf)
        best = np.flatnonzero(left & (cosine == np.maximum.reduceat(cosine, starts)[group]))
        best = best[np.unique(group[best], return_index=True)[1]]
        if not len(best):
            break
        steps.append((best, np.full(len(best), rank), cosine[best]))
        total[group[best]] += units[best]
        left[best] = False
    return tuple(np.concatenate(x) for x in zip(*steps))
