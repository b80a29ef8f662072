"""Closed-form spread statistics against brute force on hand-made and random vectors."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revlens.operators.similarity import GroupSpread


def brute(vectors):
    """Mean distance per vector and class average over ordered distinct pairs."""
    vs = [np.array(v, dtype=float) for v in vectors]
    n = len(vs)

    def d(a, b):
        na, nb = np.linalg.norm(a), np.linalg.norm(b)
        if na == 0 or nb == 0:
            return 0.0
        return float(min(max(1 - a.dot(b) / (na * nb), 0.0), 2.0))

    totals = [sum(d(a, b) for b in vs) for a in vs]
    avg = sum(d(a, b) for (i, a), (j, b) in itertools.product(enumerate(vs), repeat=2) if i != j) / (n * (n - 1)) if n > 1 else None
    means = [t / (n - 1) if n > 1 else None for t in totals]
    return avg, means, d


def spread(spark, vectors):
    rows = [("g", i + 1, [float(x) for x in v]) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "grp string, id int, vector array<double>")
    return GroupSpread(df, ["grp"], ["id"])


CASES = [
    # (vectors, average, centre ids allowed, neighbours as (id, distance))
    ([(1, 0), (0, 1), (1, 1), (-1, 0)], 1.048816, {2}, [(3, 0.292893), (1, 1.0), (4, 1.0)]),
    ([(1, 0), (0, 1), (0, 0)], 0.333333, {1}, [(2, 1.0)]),
    ([(1, 0), (2, 0), (0, 1)], 0.666667, {1}, [(2, 0.0), (3, 1.0)]),
]


@pytest.mark.parametrize("vectors,avg,centre,near", CASES)
def test_hand_cases(spark, vectors, avg, centre, near):
    s = spread(spark, vectors)
    row = s.class_avg_distance().first()
    assert row["n"] == len(vectors) and round(row["avg_distance"], 6) == avg
    assert {r["id"] for r in s.centers().collect()} == centre
    got = [(r["id"], round(r["distance"], 6)) for r in s.neighbours(10).orderBy("rank").collect()]
    assert got == near


def test_singleton_group(spark):
    s = spread(spark, [(1, 0)])
    row = s.class_avg_distance().first()
    assert row["n"] == 1 and row["avg_distance"] is None
    c = s.centers().first()
    assert c["id"] == 1 and c["mean_distance"] is None
    assert s.neighbours(10).count() == 0


def test_padding_and_null_elements(spark):
    df = spark.createDataFrame([("g", 1, [1.0, None]), ("g", 2, [0.0, 1.0, 0.0]), ("g", 3, [1.0])],
                               "grp string, id int, vector array<double>")
    s = GroupSpread(df, ["grp"], ["id"])
    avg, means, _ = brute([(1, 0, 0), (0, 1, 0), (1, 0, 0)])
    assert abs(s.class_avg_distance().first()["avg_distance"] - avg) < 1e-9
    got = {r["id"]: r["mean_distance"] for r in s.mean_distance().collect()}
    assert all(abs(got[i + 1] - m) < 1e-9 for i, m in enumerate(means))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=2, max_size=9))
def test_closed_form_equals_brute_force(spark, vectors):
    avg, means, _ = brute(vectors)
    s = spread(spark, vectors)
    got = s.class_avg_distance().first()["avg_distance"]
    assert abs(got - avg) < 1e-9
    assert 0.0 <= got <= 2.0
    m = {r["id"]: r["mean_distance"] for r in s.mean_distance().collect()}
    assert all(abs(m[i + 1] - means[i]) < 1e-9 for i in range(len(vectors)))


def test_scaling_and_repartitioning_change_nothing(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(40, 5)).round(3).tolist()
    base = spread(spark, vectors).class_avg_distance().first()["avg_distance"]
    scaled = spread(spark, [[3 * x for x in v] for v in vectors]).class_avg_distance().first()["avg_distance"]
    rows = [("g", i + 1, v) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "grp string, id int, vector array<double>").repartition(7)
    shuffled = GroupSpread(df, ["grp"], ["id"]).class_avg_distance().first()["avg_distance"]
    assert abs(base - scaled) < 1e-9 and abs(base - shuffled) < 1e-9
