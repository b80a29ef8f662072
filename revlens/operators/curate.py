"""Curation: keep multi-sentence reviews of active users and popular products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import text
from revlens.operators.activity import reviews_per_key, top_k
from revlens.operators.reviews import filter_product, latest_review_versions
from revlens.schema import REVIEW_COLUMNS
from revlens.session import dealt_for_join, stored


def median_threshold(reviews: DataFrame, key: str) -> DataFrame:
    """One-row frame ``(t)``: the exact median reviews per ``key`` (null key a group)."""
    return reviews_per_key(reviews, key).agg(F.median("review_count").cast("double").alias("t"))


def qualified_keys(reviews: DataFrame, key: str, threshold: float | None) -> DataFrame:
    """Keys whose review count is at least ``threshold``, or the median count when it is None.

    The median stays in the plan as a one-row aggregate that joins the counts, so it never
    passes through the driver.
    """
    counts = reviews_per_key(reviews, key).where(F.col(key).isNotNull())
    if threshold is not None:
        return counts.where(F.col("review_count") >= F.lit(threshold)).select(key)
    t = median_threshold(reviews, key)
    return counts.join(F.broadcast(t), F.col("review_count") >= F.col("t")).select(key)


def deliveries(reviews: DataFrame) -> DataFrame:
    """``reviews`` with the time each version was delivered; without one, all were at once."""
    return reviews if "loaded_at" in reviews.columns else reviews.withColumn("loaded_at", F.lit(0).cast("timestamp"))


def review_keys(feed: DataFrame) -> DataFrame:
    """Key columns of the latest version of every review, stored: all that activity depends on."""
    return stored(latest_review_versions(deliveries(feed), ["review_id", "loaded_at", "customer_id", "product_id"]))


def reviews_of(feed: DataFrame, keys: DataFrame) -> DataFrame:
    """The review columns of the versions that ``keys`` (``review_id``, ``loaded_at``) name.

    This is the only step that moves bodies, once, and only those a filter on ``feed`` has left. As an
    equality, the test of times would become part of the join's key, and all versions would be moved again.
    """
    wanted = keys.select("review_id", F.col("loaded_at").alias("_kept"))
    named = deliveries(feed).join(wanted, "review_id").where(F.col("loaded_at").between(F.col("_kept"), F.col("_kept")))
    return latest_review_versions(named, REVIEW_COLUMNS)


def active_users(keys: DataFrame, min_reviews: float | None = None) -> DataFrame:
    """Keys of reviews whose non-null user has at least ``min_reviews`` reviews (default: the median)."""
    return keys.join(qualified_keys(keys, "customer_id", min_reviews), "customer_id", "left_semi")


def popular_products(keys: DataFrame, min_reviews: float | None = None) -> DataFrame:
    """Keys of reviews of products with at least ``min_reviews`` reviews (default: the median)."""
    return keys.join(qualified_keys(keys, "product_id", min_reviews), "product_id", "left_semi")


def filter_active_users(feed: DataFrame, min_reviews: float | None = None) -> DataFrame:
    return reviews_of(feed, active_users(review_keys(feed), min_reviews))


def filter_popular_products(feed: DataFrame, min_reviews: float | None = None) -> DataFrame:
    return reviews_of(feed, popular_products(review_keys(feed), min_reviews))


def curate_with_counts(
    feed: DataFrame,
    min_user: float | None = None,
    min_product: float | None = None,
    min_sentences: int = 2,
    abbreviations: Sequence[str] = (),
    keep_sentences: bool = False,
    product_id: str | None = None,
) -> DataFrame:
    """Curated reviews plus their ``n_sentences`` (and the ``sentences`` array on request).

    ``feed`` is the delivered reviews. Counts and medians cover the current version of every
    review, null bodies and single sentences included, and are decided on key columns alone. Only
    bodies with enough sentences are shuffled, to meet the surviving keys. No sentence ends after one
    of ``abbreviations``. ``product_id`` limits the result, not the counts.
    """
    keys = review_keys(feed)
    kept = active_users(keys, min_user).join(qualified_keys(keys, "product_id", min_product), "product_id", "left_semi")
    if product_id is not None:
        kept, feed = filter_product(kept, product_id), filter_product(feed, product_id)
    long_enough = deliveries(feed).select("loaded_at", *REVIEW_COLUMNS).where(text.has_sentences("review_body", min_sentences, abbreviations))
    if product_id is None:
        long_enough = dealt_for_join(long_enough, keys.count(), "review_id")
    return with_sentence_counts(reviews_of(long_enough, kept), abbreviations, keep_sentences)


def with_sentence_counts(curated: DataFrame, abbreviations: Sequence[str] = (), keep_sentences: bool = False) -> DataFrame:
    """Add ``n_sentences``, and ``sentences`` on request."""
    split = curated.withColumn("sentences", text.split_sentences("review_body", abbreviations))
    split = split.withColumn("n_sentences", F.size("sentences"))
    return split.select(*REVIEW_COLUMNS, "n_sentences", *(["sentences"] if keep_sentences else []))


def curate_reviews(
    feed: DataFrame,
    min_user: float | None = None,
    min_product: float | None = None,
    min_sentences: int = 2,
) -> DataFrame:
    """Keep reviews of users and products at or above the activity thresholds whose body has at
    least ``min_sentences`` sentences. Thresholds default to the medians over all current reviews."""
    return curate_with_counts(feed, min_user, min_product, min_sentences).select(*REVIEW_COLUMNS)


def kcore_review_keys(
    keys: DataFrame,
    min_user: float | None = None,
    min_product: float | None = None,
) -> DataFrame:
    """The largest set of review ``keys`` in which every user and every product meets its
    threshold, counted within the set. Thresholds default to the medians over all ``keys``.

    Each round drops, at once, reviews of users below ``min_user`` and of products below
    ``min_product``; dropping only ever lowers counts, so the rounds shrink to the unique
    largest set. That holds every review whose user and product are left, so rounds carry
    these two columns and a mark in place of the id. Every round is stored, which cuts the lineage, and counted to test for the
    fixed point.
    """
    if min_user is None:
        min_user = median_threshold(keys, "customer_id").first()["t"]
    if min_product is None:
        min_product = median_threshold(keys, "product_id").first()["t"]
    mark = F.when(F.col("review_id").isNotNull(), True).alias("review_id")
    current = keys.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id", mark)
    size = current.count()
    while True:
        nxt = stored(current.join(qualified_keys(current, "customer_id", min_user), "customer_id", "left_semi")
                     .join(qualified_keys(current, "product_id", min_product), "product_id", "left_semi")
                     .select(*current.columns))
        nxt_size = nxt.count()
        if nxt_size == size:
            return (keys.join(nxt.select("customer_id").distinct(), "customer_id", "left_semi")
                    .join(nxt.select("product_id").distinct(), "product_id", "left_semi"))
        current, size = nxt, nxt_size


def curate_reviews_kcore(
    feed: DataFrame,
    min_user: float | None = None,
    min_product: float | None = None,
    min_sentences: int = 2,
) -> DataFrame:
    """Curate on the activity core instead of a single pass of the filters."""
    core = kcore_review_keys(review_keys(feed), min_user, min_product)
    return reviews_of(feed.where(text.has_sentences("review_body", min_sentences)), core)


def median_sentences_per_key(curated: DataFrame, key: str) -> DataFrame:
    """Exact median sentences per review for each ``key`` of a curated table."""
    counted = curated if "n_sentences" in curated.columns else curated.withColumn(
        "n_sentences", text.count_sentences("review_body"))
    return counted.groupBy(key).agg(F.median("n_sentences").cast("double").alias("median_sentences"))


def median_sentences_per_user(curated: DataFrame) -> DataFrame:
    return median_sentences_per_key(curated, "customer_id")


def median_sentences_per_product(curated: DataFrame) -> DataFrame:
    return median_sentences_per_key(curated, "product_id")


def top_by_median_sentences(curated: DataFrame, key: str, k: int = 10) -> DataFrame:
    medians = median_sentences_per_key(curated, key)
    order = [F.col("median_sentences").desc(), F.col(key).asc_nulls_last()]
    return top_k(medians, order, k, [key, "median_sentences"])


def top_users_by_median_sentences(curated: DataFrame, k: int = 10) -> DataFrame:
    return top_by_median_sentences(curated, "customer_id", k)


def top_products_by_median_sentences(curated: DataFrame, k: int = 10) -> DataFrame:
    return top_by_median_sentences(curated, "product_id", k)
