"""Reports from a written curated table, sparse vectors, and groups split over several tasks."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from revlens.functions import vectors
from revlens.operators import similarity as sim
from revlens.plans import similarity
from revlens.plans.common import curated
from tests.compare import spark_rows

# Made-up reviews: periods of listed abbreviations, repeated and wordless sentences.
BODIES = ["Mr. Smith sings. Nice!", "See vol. 2 of it", "Good good.\tNice\nindeed. !!!", "Nice! Nice. U.S. release, no. 5 is it."]


def _hashed(sentence, dim=512):
    out = np.zeros(dim)
    for token in "".join(c for c in sentence if c.isalnum() or c in "_ ").lower().split():
        h = int(hashlib.md5(token.encode()).hexdigest()[:8], 16)
        out[h % dim] += 1 - 2 * (h // dim % 2)
    return out


def test_plan_does_not_grow_with_the_vector(spark):
    """Group sums of 10 and of 5,000 elements have plans of the same size, for both kinds of vector."""
    for kind in ("array<double>", vectors.SPARSE):
        units = spark.createDataFrame([], f"g string, unit {kind}")
        sizes = [len(sim.group_stats(units, ["g"], dim)._jdf.queryExecution().optimizedPlan().toString()) for dim in (10, 5000)]
        assert abs(sizes[0] - sizes[1]) < 100


def test_large_groups_run_in_several_tasks(spark):
    rng = np.random.default_rng(2)
    rows = [("hot" if i % 4 else f"g{i % 40}", i, rng.normal(size=6).round(2).tolist()) for i in range(2000)]
    table = spark.createDataFrame(rows, "grp string, id int, vector array<double>")
    settings = {"spark.revlens.broadcastMaxBytes": "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    plain = sim.GroupSpread(table, ["grp"], ["id"])
    want = spark_rows(plain.neighbours(7).select("grp", "id", "rank", "distance")), spark_rows(plain.mean_distance())
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        split = sim.GroupSpread(table, ["grp"], ["id"], rows_per_task=100)
        joined = sim.join_groups(split.units, split.stats, ["grp"], ["id"], 100, rows_per_task=100)
        tasks = joined.where("grp = 'hot'").select(F.spark_partition_id()).distinct().count()
        got = spark_rows(split.neighbours(7).select("grp", "id", "rank", "distance")), spark_rows(split.mean_distance())
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert tasks > 4 and got == want


def test_average_alone_stores_no_vectors(spark, sf001, monkeypatch):
    """Jobs that only need averages make one pass over the vectors."""
    monkeypatch.setattr(sim, "stored", lambda df: (_ for _ in ()).throw(AssertionError("stored")))
    assert similarity.customer_sentence_spread(spark, sf001).count() > 0
    assert similarity.polarity_spread_gap(spark, sf001).count() > 0


def test_bodies_are_shuffled_once(spark, sf001):
    """Activity is decided on keys; bodies move only to meet the kept ones."""
    plan = curated(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "review_body" in line]
    assert len(scans) == 1
