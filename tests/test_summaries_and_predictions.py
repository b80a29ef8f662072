"""Summaries, ratings by text and recommendations, against plain versions in NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import recommend, reviews as rv, sentences as st, summaries, text_rating
from revlens.plans import insights
from revlens.plans.common import class_tokens
from revlens.sources import tables


def word_table(spark, folder):
    return {r["word"]: np.array(r["vector"], float) for r in tables.read_word_vectors(spark, folder).collect()}


def mean_vector(tokens, words):
    known = [words[t] for t in tokens if t in words]
    return np.mean(known, axis=0) if known else None


def greedy(rows, k):
    """``(id, coverage)`` of the chosen among ``(id, tokens, unit)``."""
    aim, total, chosen, used = sum(u for _, _, u in rows), 0, [], set()
    length = lambda v: np.sqrt(v @ v)
    while len(chosen) < k:
        left = [(i, t, u) for i, t, u in rows if t not in used]
        if not left:
            break
        cosine = lambda u: 0.0 if min(length(total + u), length(aim)) < 1e-9 else round((total + u) @ aim / length(total + u) / length(aim), 9)
        coverage, at, tokens, unit = min(((-cosine(u), i, t, u) for i, t, u in left), key=lambda c: c[:2])
        chosen.append((at, -coverage))
        used.add(tokens)
        total = total + unit
    return chosen


def test_summaries_choose_greedily(spark, odd_dir):
    words, groups = word_table(spark, odd_dir), {}
    for r in class_tokens(spark, odd_dir).collect():
        v = mean_vector(r["tokens"], words)
        if v is not None and v.any():
            groups.setdefault((r["product_id"], r["polarity"]), []).append(((r["review_id"], r["sentence_pos"]), tuple(r["tokens"]), v / np.sqrt(v @ v)))
    got = {}
    for r in insights.summarize_product_reviews(spark, odd_dir, k=4).orderBy("rank").collect():
        got.setdefault((r["product_id"], r["polarity"]), []).append(((r["review_id"], r["sentence_pos"]), r["coverage"]))
    assert set(got) == set(groups) and len(groups) > 20
    for group, rows in groups.items():
        expected = greedy(rows, 4)
        assert [c for _, c in got[group]] == pytest.approx([c for _, c in expected], abs=2e-9)
        assert [i for i, _ in got[group]] == [i for i, _ in expected]


def test_summaries_of_opposite_sentences(spark):
    # Made-up vectors that cancel out have no direction, so ids decide. Large groups are searched in parts.
    rows = [("a", i, [x, 0.0], 1) for i, x in enumerate((1.0, -2.0))] + [("b", i, [1.0, float(i)], 1 + i) for i in range(5)] + [("c", 1, [0.0, 0.0], 3)]
    vectors = spark.createDataFrame(rows, "g string, i long, vector array<double>, times int")
    got = {(r["g"], r["rank"]): (r["i"], r["coverage"]) for r in summaries.summarize(vectors, ["g"], ["i"], 3).collect()}
    assert got["a", 1] == (0, 0.0) and got["a", 2] == (1, 0.0) and len(got) == 5
    spark.conf.set("spark.revlens.broadcastMaxBytes", "1")
    try:
        assert got == {(r["g"], r["rank"]): (r["i"], r["coverage"]) for r in summaries.summarize(vectors, ["g"], ["i"], 3).collect()}
    finally:
        spark.conf.unset("spark.revlens.broadcastMaxBytes")
    assert summaries.summarize(vectors.limit(0), ["g"], ["i"], 3).collect() == []


def least_loss(x, positive):
    """Newton's method on the logistic loss with both classes weighing half."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum())
    penalty = np.diag([0.01] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + penalty, x.T @ (weight * (p - positive)) + penalty @ w)
    return w


def test_text_polarity_minimises_the_loss(spark, odd_dir):
    reviews, vectors, words = rv.current_reviews(tables.read_feed(spark, odd_dir)), tables.read_word_vectors(spark, odd_dir), word_table(spark, odd_dir)
    tokens = {}
    for r in st.with_tokens(st.index_sentences(reviews)).collect():
        tokens.setdefault(r["review_id"], []).extend(r["tokens"])
    means = {i: v for i, t in tokens.items() if (v := mean_vector(t, words)) is not None}
    got = {r["review_id"]: r for r in text_rating.text_polarity(reviews, vectors).collect()}
    assert set(got) == set(means)
    rated = [i for i in means if got[i]["star_rating"] not in (None, 3)]
    w = least_loss(np.array([means[i] for i in rated]), np.array([got[i]["star_rating"] >= 4 for i in rated]))
    for i, r in got.items():
        p = 1 / (1 + np.exp(-(means[i] @ w[:-1] + w[-1])))
        against = None if r["star_rating"] in (None, 3) else 1 - p if r["star_rating"] >= 4 else p
        assert r["text_positive"] == pytest.approx(p, abs=1e-6)
        assert r["contradiction"] == (None if against is None else pytest.approx(against, abs=1e-6))
    one_class = text_rating.text_polarity(reviews.where("star_rating >= 3"), vectors)
    assert one_class.count() > 0 and one_class.where("text_positive is not null or contradiction is not null").count() == 0


def test_best_products_equal_all_comparisons(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK", 100)
    reviews = rv.latest_review_versions(tables.read_feed(spark, odd_dir)).where("customer_id is not null")
    mean, customers, products = recommend.learn_tastes(reviews.where("star_rating is not null"))
    known = {(r["customer_id"], r["product_id"]) for r in reviews.collect()}
    got = {}
    for r in recommend.best_products(mean, customers, products, reviews, 10).orderBy("rank").collect():
        got.setdefault(r["customer_id"], []).append((r["product_id"], r["predicted_rating"]))
    items = sorted(products.collect(), key=lambda p: p["product_id"])
    numbers, vectors = np.array([p["number"] for p in items]), np.array([p["vector"] for p in items])
    people = customers.collect()
    assert len(got) == len(people) > 500
    for c in people:
        ratings = np.round(mean + c["number"] + numbers + vectors @ np.array(c["vector"]), 9)
        order = (i for i in np.argsort(-ratings, kind="stable") if (c["customer_id"], items[i]["product_id"]) not in known)
        expected = [ratings[i] for i, _ in zip(order, range(10))]
        assert [r for _, r in got[c["customer_id"]]] == pytest.approx(expected, abs=2e-9)
        assert got[c["customer_id"]] == sorted(got[c["customer_id"]], key=lambda p: (-p[1], p[0]))
        assert not known & {(c["customer_id"], p) for p, _ in got[c["customer_id"]]}


def test_recommendations_predict_last_ratings(spark, sf001):
    got = insights.recommend_products(spark, sf001)
    reviews = rv.latest_review_versions(tables.read_feed(spark, sf001)).where("customer_id is not null and star_rating is not null")
    learned, held_out = recommend.split_last(reviews)
    mean = learned.agg(F.avg("star_rating")).first()[0]
    both = held_out.join(got.where("rank is null"), ["customer_id", "product_id"])
    error, plain, n = both.agg(F.sqrt(F.avg((F.col("star_rating") - F.col("predicted_rating")) ** 2)),
                               F.sqrt(F.avg((F.col("star_rating") - F.lit(mean)) ** 2)), F.count(F.lit(1))).first()
    print("error", error, "of the mean", plain)
    assert n == held_out.count() > 0 and error <= 1.05 * plain
    assert got.where("rank is not null").select("customer_id").distinct().count() == reviews.select("customer_id").distinct().count()
    assert recommend.recommend(reviews.limit(0)).collect() == []


def test_vectors_find_shared_tastes(spark):
    # Made-up ratings: even customers like even products, odd ones odd products.
    rng = np.random.default_rng(5)
    rows = [(f"r{c}-{p}", c, f"p{p:02d}", 5 if (c + p) % 2 == 0 else 1, c * 100 + p) for c in range(60) for p in range(30) if rng.random() < 0.6]
    reviews = spark.createDataFrame(rows, "review_id string, customer_id long, product_id string, star_rating int, loaded_at long")
    got = recommend.recommend(reviews, 3).where("rank is not null").collect()
    assert len(got) == 180 and np.mean([(r["customer_id"] + int(r["product_id"][1:])) % 2 == 0 for r in got]) > 0.97


def test_ratings_added_up_before_or_after_they_are_moved(spark, monkeypatch):
    ratings = spark.createDataFrame([(i % 9, f"p{i % 13}", 1 + i * i % 5) for i in range(200)], "customer_id long, product_id string, star_rating int")
    monkeypatch.setattr(recommend, "ROUNDS", 1)
    found = []
    for many in (17, 1000):
        monkeypatch.setattr(recommend, "MANY", many)
        _, customers, products = recommend.learn_tastes(ratings)
        found.append([np.array([[r["number"], *r["vector"]] for r in side.orderBy(key).collect()])
                      for side, key in ((customers, "customer_id"), (products, "product_id"))])
    assert found[0][0].shape == (9, 11) and found[0][1].shape == (13, 11)
    assert all(np.allclose(a, b, atol=1e-4) for other in found[1:] for a, b in zip(found[0], other))
