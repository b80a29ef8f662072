"""Jobs that explain reviews, against SQL and hand-made rows."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import history, themes, words
from revlens.plans import activity, insights
from tests.compare import assert_same, spark_rows

CASES = {
    "review_version_history": (insights.review_version_history, insights.REVIEW_VERSION_HISTORY_SQL),
    "product_review_velocity": (insights.product_review_velocity, insights.PRODUCT_REVIEW_VELOCITY_SQL),
    "learn_abbreviations": (insights.learn_abbreviations, insights.LEARN_ABBREVIATIONS_SQL),
    "polarity_typical_words": (insights.polarity_typical_words, insights.POLARITY_TYPICAL_WORDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(name, spark, sf001, duck, odd_dir, duck_odd):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), duck, sql)
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_open_versions_are_the_current_reviews(spark, sf001):
    versions = insights.review_version_history(spark, sf001)
    current = activity.upsert_reviews_latest(spark, sf001)
    assert spark_rows(versions.where("valid_to is null").drop("version", "valid_to")) == spark_rows(current)
    # As of the last delivery, only takedowns since then make a difference.
    late = history.versions_as_of(versions, datetime(2100, 1, 1))
    assert late.count() == current.count()


def test_abbreviations_of_made_up_reviews(spark):
    bodies = ["Mr. A of the U.S. team. " * 5 + "So... (live). 3.50 the team mr. plays ", "The end.\tTHE team\nplays", None, ""]
    got = {r["abbreviation"]: (r["n_with_period"], r["n_without_period"]) for r in
           words.learn_abbreviations(spark.createDataFrame([(b,) for b in bodies], "review_body string")).collect()}
    assert got == {"mr": (6, 0), "u.s": (5, 0)}


def themes_of(spark, vectors, k):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id int, vector array<double>")
    return {r["id"]: r for r in themes.sentence_themes(table, ["id"], k).collect()}


def test_themes_are_settled(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(900, 8)) + np.eye(8)[rng.integers(0, 6, 900)] * 3)
    got = themes_of(spark, [*vectors.tolist(), [0.0] * 8], 10)
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    theme = np.array([got[i]["theme"] for i in range(900)])
    assert len(got) == 900 and set(theme) == set(range(1, 11)) and (np.diff(np.bincount(theme)[1:]) <= 0).all()
    means = np.array([units[theme == t].mean(axis=0) for t in range(1, 11)])
    far = np.linalg.norm(units[:, None] - means, axis=2)
    assert (far[np.arange(900), theme - 1] <= far.min(axis=1) + 1e-6).mean() >= 0.99
    for t in range(1, 11):
        centre = [i for i in range(900) if got[i]["is_center"] and theme[i] == t]
        assert len(centre) == 1 and far[centre[0], t - 1] <= far[theme == t, t - 1].min() + 1e-6


def test_themes_store_vectors_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(themes, "stored", lambda df, store=themes.stored: written.append(df) or store(df))
    assert len(themes_of(spark, np.random.default_rng(3).normal(size=(300, 4)).tolist(), 5)) == 300 and len(written) == 1


def test_few_different_vectors_give_few_themes(spark):
    got = themes_of(spark, [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.0, 1.0], [0.0, 3.0]], 4)
    assert [got[i]["theme"] for i in range(5)] == [2, 2, 1, 1, 1] and sum(r["is_center"] for r in got.values()) == 2
    assert themes_of(spark, [[0.0, 0.0]], 3) == {}


def test_every_negative_sentence_with_a_vector_has_a_theme(spark, sf001):
    got = insights.negative_sentence_themes(spark, sf001)
    assert got.columns == ["review_id", "sentence_pos", "product_id", "sentence", "theme", "is_center"]
    sizes = {r["theme"]: r for r in got.groupBy("theme").agg(F.count("*").alias("n"), F.count_if("is_center").alias("centres")).collect()}
    assert set(sizes) == set(range(1, 11)) and all(r["centres"] == 1 for r in sizes.values())
    assert got.select("review_id", "sentence_pos").distinct().count() == got.count() > 100
