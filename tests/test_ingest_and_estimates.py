"""Feed ingestion laws, approximate estimates, encoders and Word2Vec invariants."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import activity, word2vec
from revlens.operators import reviews as rv
from revlens.plans import activity as activity_jobs
from revlens.plans import word2vec as w2v_jobs
from revlens.plans.common import class_tokens
from revlens.schema import FEED_COLUMNS
from revlens.sources import ingest, tables


def test_ingest_partitions_every_distinct_row(spark, sf001):
    out = tempfile.mkdtemp(prefix="revlens-ingest-") + "/run"
    valid = ingest.ingest_review_feed(spark, sf001, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct = tables.read_feed(spark, sf001).distinct()
    assert valid.count() + quarantine.count() == distinct.count()
    assert valid.where(F.col("star_rating").isNull() | ~F.col("star_rating").between(1, 5)
                       | F.col("review_date").isNull()).count() == 0
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    both = valid.unionByName(quarantine.select(*FEED_COLUMNS))
    assert both.exceptAll(distinct).count() == 0 and distinct.exceptAll(both).count() == 0


def test_approximations_stay_within_bounds(spark, sf001):
    exact = activity_jobs.count_distinct_users(spark, sf001).first()[0]
    approx = activity_jobs.approx_distinct_users(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.1 * exact
    counts = [r[0] for r in activity_jobs.reviews_per_product(spark, sf001).select("review_count").collect()]
    m = activity_jobs.approx_median_reviews_per_product(spark, sf001).first()[0]
    n = len(counts)
    assert m in counts
    assert sum(c < m for c in counts) <= 0.51 * n and sum(c <= m for c in counts) >= 0.49 * n


def test_word2vec_vocabulary_and_repeatability(spark, sf001):
    from revlens.plans.common import busiest_product
    p = busiest_product(spark, sf001)
    tokens = class_tokens(spark, sf001, p).where(F.col("polarity") == "negative")
    model = word2vec.train_word2vec(tokens, num_partitions=1)
    vocab = {r[0] for r in word2vec.word_table(model).collect()}
    distinct = {t for r in tokens.select("tokens").collect() for t in r[0]}
    assert vocab == distinct
    again = word2vec.word_table(word2vec.train_word2vec(tokens, num_partitions=1))
    first = {r[0]: r[1] for r in word2vec.word_table(model).collect()}
    assert all(np.allclose(first[r[0]], r[1]) for r in again.collect())
    vecs = word2vec.sentence_vectors(tokens, model).limit(20).collect()
    for r in vecs:
        mean = np.mean([first[t] for t in r["tokens"]], axis=0)
        assert np.allclose(mean, r["vector"], atol=1e-6)
    report = {r["polarity"]: r for r in w2v_jobs.word2vec_similarity_report(spark, sf001, p).collect()}
    assert report["negative"]["n"] == tokens.count()
    assert 0.0 <= report["negative"]["avg_distance"] <= 2.0


def test_current_reviews_ignore_order_and_partitioning(spark, sf001):
    feed = tables.read_feed(spark, sf001)
    a = rv.latest_review_versions(feed)
    b = rv.latest_review_versions(feed.repartition(5).orderBy(F.rand(1)))
    assert a.count() == feed.select("review_id").distinct().count()
    assert a.exceptAll(b).count() == 0
