"""Curation jobs: the curated table, its side rankings, and per-class sentence tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import curate as cu
from revlens.operators import reviews as rv
from revlens.plans import sql_text as sq
from revlens.plans.common import class_tokens, curated
from revlens.schema import REVIEW_COLUMNS
from revlens.session import work_dir
from revlens.sources import tables

# Fixed activity thresholds: at least 1 review per user and 2 per product.
FIXED_MIN_USER = 1
FIXED_MIN_PRODUCT = 2


def write_curated(curated_with_counts: DataFrame, path: str) -> DataFrame:
    """Write the curated table and its two rankings by median sentences under ``path``.

    The table keeps ``n_sentences`` so the rankings, read from the written table, need no
    second split. Returns the written reviews, five columns.
    """
    curated_with_counts.write.parquet(f"{path}/reviews")
    spark = curated_with_counts.sparkSession
    written = spark.read.parquet(f"{path}/reviews")
    cu.top_users_by_median_sentences(written).write.parquet(f"{path}/top_users_by_median_sentences")
    cu.top_products_by_median_sentences(written).write.parquet(
        f"{path}/top_products_by_median_sentences")
    return written.select(*REVIEW_COLUMNS)


def curate_reviews(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Curate at the median thresholds, computed in the job, and write the curated table."""
    out = output or work_dir(spark, "curated")
    return write_curated(curated(spark, tables_dir), out)


def curate_reviews_fixed_thresholds(spark: SparkSession, tables_dir: str,
                                        output: str | None = None) -> DataFrame:
    out = output or work_dir(spark, "curated-fixed")
    return write_curated(curated(spark, tables_dir, FIXED_MIN_USER, FIXED_MIN_PRODUCT), out)


def curate_reviews_kcore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.curate_reviews_kcore(tables.read_feed(spark, tables_dir))


def filter_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.filter_active_users(tables.read_feed(spark, tables_dir))


def filter_popular_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.filter_popular_products(tables.read_feed(spark, tables_dir))


def median_sentences_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.median_sentences_per_user(curated(spark, tables_dir))


def median_sentences_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.median_sentences_per_product(curated(spark, tables_dir))


def top_users_by_median_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.top_users_by_median_sentences(curated(spark, tables_dir))


def top_products_by_median_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cu.top_products_by_median_sentences(curated(spark, tables_dir))


def class_sentence_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences per (product, rating class): a sum of per-review counts, no explode."""
    labelled = rv.with_polarity(curated(spark, tables_dir))
    return labelled.groupBy("product_id", "polarity").agg(
        F.sum("n_sentences").cast("bigint").alias("n_sentences"))


def class_token_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_tokens(spark, tables_dir).select(
        "product_id", "polarity", "review_id", "sentence_pos", "tokens")


# ---------------------------------------------------------------- result SQL (DuckDB)

_MEDIAN = f"WITH {sq.CURRENT_REVIEWS}, {sq.MEDIAN_CURATED}"
_FIXED = f"WITH {sq.CURRENT_REVIEWS}, {sq.FIXED_CURATED}"

CURATE_REVIEWS_SQL = f"{_MEDIAN} SELECT {sq.REVIEW_COLUMNS} FROM curated"
CURATE_REVIEWS_FIXED_THRESHOLDS_SQL = f"{_FIXED} SELECT {sq.REVIEW_COLUMNS} FROM curated"
FILTER_ACTIVE_USERS_SQL = f"""{_MEDIAN} SELECT {sq.REVIEW_COLUMNS} FROM cur
WHERE customer_id IN (SELECT customer_id FROM uc WHERE c >= (SELECT median(c) FROM uc))"""
FILTER_POPULAR_PRODUCTS_SQL = f"""{_MEDIAN} SELECT {sq.REVIEW_COLUMNS} FROM cur
WHERE product_id IN (SELECT product_id FROM pc WHERE c >= (SELECT median(c) FROM pc))"""
MEDIAN_SENTENCES_PER_USER_SQL = (f"{_MEDIAN} SELECT customer_id, CAST(median(n_sentences) AS DOUBLE) "
                                 "AS median_sentences FROM curated GROUP BY customer_id")
MEDIAN_SENTENCES_PER_PRODUCT_SQL = (f"{_MEDIAN} SELECT product_id, CAST(median(n_sentences) AS DOUBLE) "
                                    "AS median_sentences FROM curated GROUP BY product_id")
TOP_USERS_BY_MEDIAN_SENTENCES_SQL = f"""{_MEDIAN}
SELECT CAST(row_number() OVER (ORDER BY m DESC, customer_id) AS INTEGER) AS rank, customer_id, m AS median_sentences
FROM (SELECT customer_id, CAST(median(n_sentences) AS DOUBLE) AS m FROM curated GROUP BY customer_id)
ORDER BY m DESC, customer_id LIMIT 10"""
TOP_PRODUCTS_BY_MEDIAN_SENTENCES_SQL = f"""{_MEDIAN}
SELECT CAST(row_number() OVER (ORDER BY m DESC, product_id) AS INTEGER) AS rank, product_id, m AS median_sentences
FROM (SELECT product_id, CAST(median(n_sentences) AS DOUBLE) AS m FROM curated GROUP BY product_id)
ORDER BY m DESC, product_id LIMIT 10"""
CLASS_SENTENCE_COUNT_SQL = f"""{_MEDIAN}
SELECT product_id, CASE WHEN star_rating >= 4 THEN 'positive' ELSE 'negative' END AS polarity,
       CAST(sum(n_sentences) AS BIGINT) AS n_sentences
FROM curated WHERE star_rating >= 4 OR star_rating <= 2 GROUP BY 1, 2"""
CLASS_TOKEN_SENTENCES_SQL = f"""{_MEDIAN}, {sq.CLASS_SENTENCES}
SELECT product_id, polarity, review_id, sentence_pos, tokens FROM (
  SELECT *, {sq.tokens(sq.normalized('sentence'))} AS tokens FROM cls) WHERE len(tokens) > 0"""
