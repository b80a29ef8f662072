"""Inputs shared by the jobs: current reviews, curated reviews and their sentence tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import activity, curate, reviews as rv, sentences as st
from revlens.sources import tables


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of every review, five analysis columns."""
    return rv.current_reviews(tables.read_feed(spark, tables_dir))


def curated(spark: SparkSession, tables_dir: str, min_user=None, min_product=None,
            abbreviations: Sequence[str] = (), keep_sentences: bool = False) -> DataFrame:
    return curate.curate_with_counts(tables.read_feed(spark, tables_dir), min_user, min_product,
                                     abbreviations=abbreviations, keep_sentences=keep_sentences)


def class_sentences(spark: SparkSession, tables_dir: str, product_id: str | None = None,
                    curated_table: DataFrame | None = None, abbreviations: Sequence[str] = ()) -> DataFrame:
    """``(product_id, polarity, review_id, sentence_pos, sentence)`` of curated reviews in a
    rating class, optionally of one product.

    They come from ``curated_table`` where there is one; else the feed is curated first.
    """
    if curated_table is None:
        reviews = curate.curate_with_counts(tables.read_feed(spark, tables_dir), abbreviations=abbreviations,
                                            keep_sentences=True, product_id=product_id)
    else:
        reviews = curated_table if product_id is None else rv.filter_product(curated_table, product_id)
        reviews = curate.with_sentence_counts(reviews, abbreviations, keep_sentences=True)
    return st.explode_sentences(rv.with_polarity(reviews), keep=["product_id", "polarity"])


def class_tokens(spark: SparkSession, tables_dir: str, product_id: str | None = None,
                 curated_table: DataFrame | None = None) -> DataFrame:
    """Class sentences with their tokens, token-free sentences dropped."""
    return with_words(class_sentences(spark, tables_dir, product_id, curated_table))


def with_words(sentences: DataFrame) -> DataFrame:
    """Sentences that have tokens, with those."""
    return st.filter_empty_sentences(st.with_tokens(sentences))


def busiest_product(spark: SparkSession, tables_dir: str, curated_table: DataFrame | None = None) -> str:
    """The product with the most reviews (ties by id), current or curated ones: the default product
    of the single-product reports."""
    reviews = curated_table
    if reviews is None:
        reviews = rv.latest_review_versions(tables.read_feed(spark, tables_dir), ["review_id", "product_id"])
    row = activity.max_reviews_for_product(reviews).first()
    if row is None:
        raise ValueError("no reviews")
    return row["product_id"]
