"""Scores that depend on each other, against dense equations, and rating periods, against all divisions."""

from itertools import combinations

import numpy as np
import pytest

from revlens.operators import fairness, periods, reviews as rv
from revlens.sources import tables


def current_rows(spark, folder):
    return rv.latest_review_versions(tables.read_feed(spark, folder))


def incidence(rows, *columns):
    """Sorted keys of each column, and which of them each row has."""
    out = []
    for column in columns:
        keys = sorted({r[column] for r in rows}, key=lambda k: (k is not None, k))
        at = {k: i for i, k in enumerate(keys)}
        out += [keys, np.eye(len(keys))[[at[r[column]] for r in rows]]]
    return out


def test_adjusted_ratings_solve_least_squares(spark, odd_dir):
    reviews = current_rows(spark, odd_dir)
    rows = [r for r in reviews.collect() if r["customer_id"] is not None and r["star_rating"] is not None]
    products, is_product, customers, is_customer = incidence(rows, "product_id", "customer_id")
    stars = np.array([r["star_rating"] for r in rows], float)
    x = np.hstack([is_product, is_customer])
    solution = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (stars - stars.mean()))
    got = {r["product_id"]: r for r in fairness.adjusted_ratings(reviews).collect()}
    assert set(got) == set(products)
    for i, product in enumerate(products):
        of_product = stars[is_product[:, i] == 1]
        assert got[product]["n_reviews"] == len(of_product) and got[product]["mean_rating"] == pytest.approx(of_product.mean())
        assert got[product]["adjusted_rating"] == pytest.approx(stars.mean() + solution[i], abs=1e-7)


def test_equal_ratings_stay(spark):
    reviews = spark.createDataFrame([(c, p, 4) for c in range(5) for p in "abc"] + [(None, "a", 1), (1, "d", None)], "customer_id long, product_id string, star_rating int")
    assert {(r["product_id"], r["adjusted_rating"]) for r in fairness.adjusted_ratings(reviews).collect()} == {("a", 4.0), ("b", 4.0), ("c", 4.0)}
    assert fairness.adjusted_ratings(reviews.limit(0)).collect() == []


def test_suspicion_solves_its_equations(spark, odd_dir):
    reviews, removals = current_rows(spark, odd_dir), tables.read_removals(spark, odd_dir)
    taken_down = {r["review_id"] for r in removals.collect() if (r["reason"] or "").strip().lower() in ("spam", "abuse", "incentivized")}
    rows = [r for r in reviews.collect() if r["customer_id"] is not None]
    customers, is_customer, _, is_product = incidence(rows, "customer_id", "product_id")
    bad = np.array([r["review_id"] in taken_down for r in rows], float)
    to_product = is_product.T @ is_customer / is_product.sum(axis=0)[:, None]
    to_customer = is_customer.T @ is_product / is_customer.sum(axis=0)[:, None]
    own = is_customer.T @ bad / is_customer.sum(axis=0)
    expected = np.linalg.solve(np.eye(len(customers)) - to_customer @ to_product / 2, own / 2)
    got = {r["customer_id"]: r for r in fairness.suspicion(reviews, removals).collect()}
    assert set(got) == set(customers) and bad.sum() > 0
    assert [got[c]["suspicion"] for c in customers] == pytest.approx(expected, abs=1e-8)
    assert sum(r["n_reviews"] * r["suspicion"] for r in got.values()) == pytest.approx(bad.sum())
    assert fairness.suspicion(reviews.limit(0), removals).collect() == []


def test_periods_are_the_cheapest_of_all(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{p}", f"2020-01-{d:02d}", int(s)) for p in range(30) for d in range(1, 9) for s in rng.integers(1, 6, rng.integers(0, 3)) // (1 + (d > 4))]
    rows += [("steady", f"2020-01-{d:02d}", 3) for d in range(1, 9)]
    reviews = spark.createDataFrame(rows + [("p1", None, 5), ("p1", "2020-01-01", None)], "product_id string, day string, star_rating int").withColumn("review_date", rv.F.to_date("day"))
    cost = 10 * np.var([s for _, _, s in rows])
    got = {}
    for r in periods.rating_periods(reviews).orderBy("product_id", "period").collect():
        got.setdefault(r["product_id"], []).append(r)
    for product in {p for p, _, _ in rows}:
        by_day = {}
        for _, day, s in (r for r in rows if r[0] == product):
            by_day.setdefault(day, []).append(s)
        days = sorted(by_day)
        divisions = [(0, *cut, len(days)) for n in range(len(days)) for cut in combinations(range(1, len(days)), n)]
        parts = lambda cut: [sum((by_day[d] for d in days[i:j]), []) for i, j in zip(cut, cut[1:])]
        best = min(divisions, key=lambda cut: (round(sum(np.var(p) * len(p) + cost for p in parts(cut)), 7), len(cut), cut))
        assert [str(r["first_date"]) for r in got[product]] == [days[i] for i in best[:-1]]
        assert [r["mean_rating"] for r in got[product]] == pytest.approx([np.mean(p) for p in parts(best)])
        assert [r["n_reviews"] for r in got[product]] == [len(p) for p in parts(best)]
    assert got["steady"][0]["change"] is None


@pytest.mark.parametrize("cost", [0.0, 0.5, 2.0])
def test_ties_prefer_few_periods_and_early_starts(cost):
    # One rating a day. Cutting after the first or before the last day is equally cheap.
    stars = np.array([1, 2, 1])
    starts = periods.cheapest_periods(np.ones(3, int), stars, stars**2, cost)
    assert starts == {0.0: [0, 1, 2], 0.5: [0], 2.0: [0]}[cost]
    stars = np.array([1, 3, 5])
    assert periods.cheapest_periods(np.ones(3, int), stars, stars**2, 3.0) == [0, 1]
