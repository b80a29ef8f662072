"""Curation on a hand-made review table, and the activity core against a plain fixed point."""

import random

from pyspark.sql import functions as F

from revlens.operators import activity, curate

# Made-up reviews for the test; one null user, one null body, one single-sentence body.
ROWS = [
    (1, "R01", "A", 5, "Great album. Love it."),
    (1, "R02", "A", 4, "One. Two. Three. Four."),
    (1, "R03", "B", 1, "Bad. Dull. Flat. Long. Slow. Weak. Thin. Loud. No."),
    (2, "R04", "A", 2, "Not for me. Sold it."),
    (2, "R05", "B", 3, "Fine. Just fine. Okay."),
    (2, "R06", "C", 5, "Rare find. Buy it."),
    (3, "R07", "A", 5, "Only one sentence"),
    (3, "R08", "B", 4, None),
    (4, "R09", "A", 5, "Café time! !!!"),
    (None, "R10", "B", 1, "No user. Dropped."),
]
SCHEMA = "customer_id bigint, review_id string, product_id string, star_rating int, review_body string"


def reviews(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_medians_and_curation(spark):
    df = reviews(spark)
    assert activity.median_reviews_per_user(df).first()[0] == 2.0
    assert activity.median_reviews_per_product(df).first()[0] == 4.0
    kept = sorted(r["review_id"] for r in curate.curate_reviews(df).collect())
    assert kept == ["R01", "R02", "R03", "R04", "R05"]
    fixed = sorted(r["review_id"] for r in curate.curate_reviews(df, 1, 2).collect())
    assert fixed == ["R01", "R02", "R03", "R04", "R05", "R09"]


def test_median_sentences_is_a_true_median(spark):
    cur = curate.curate_reviews(reviews(spark))
    users = {r[0]: r[1] for r in curate.median_sentences_per_user(cur).collect()}
    products = {r[0]: r[1] for r in curate.median_sentences_per_product(cur).collect()}
    assert users == {1: 4.0, 2: 2.5}
    assert products == {"A": 2.0, "B": 6.0}
    top = curate.top_users_by_median_sentences(cur).collect()
    assert [(r["rank"], r["customer_id"]) for r in top] == [(1, 1), (2, 2)]


def _core_by_loop(rows, a, b):
    keep = [r for r in rows if r[0] is not None]
    while True:
        uc, pc = {}, {}
        for r in keep:
            uc[r[0]] = uc.get(r[0], 0) + 1
            pc[r[2]] = pc.get(r[2], 0) + 1
        nxt = [r for r in keep if uc[r[0]] >= a and pc[r[2]] >= b]
        if len(nxt) == len(keep):
            return {r[1] for r in keep}
        keep = nxt


def test_kcore_matches_plain_fixed_point(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice([None, 1, 2, 3, 4, 5, 6, 7]), f"R{i:03d}", rnd.choice("PQRSTU"), 5, "A b. C d.")
            for i in range(120)]
    df = spark.createDataFrame(rows, SCHEMA)
    core = {r["review_id"] for r in curate.kcore_review_keys(df, 12, 18).collect()}
    assert core == _core_by_loop(rows, 12, 18)


def test_kcore_rounds_store_no_review_ids(spark, monkeypatch):
    kinds = []
    monkeypatch.setattr(curate, "stored", lambda df: kinds.append(dict(df.dtypes)) or df)
    curate.kcore_review_keys(reviews(spark), 1, 1)
    assert kinds and all(k == {"customer_id": "bigint", "product_id": "string", "review_id": "boolean"} for k in kinds)


def test_threshold_filters_drop_null_users(spark):
    df = reviews(spark)
    active = {r["review_id"] for r in curate.filter_active_users(df, 1).collect()}
    assert "R10" not in active and len(active) == 9
    popular = curate.filter_popular_products(df, 4)
    assert popular.columns == df.columns
    assert {r["product_id"] for r in popular.collect()} == {"A", "B"}
    assert popular.where(F.col("product_id") == "B").count() == 4
