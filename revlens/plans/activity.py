"""Jobs over current reviews: activity counts, medians, rankings and table maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import activity as act
from revlens.operators import reviews as rv
from revlens.plans import sql_text as sq
from revlens.plans.common import current
from revlens.session import work_dir
from revlens.sources import tables
from revlens.streaming import upsert


def latest_review_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.latest_review_versions(tables.read_feed(spark, tables_dir))


def upsert_reviews_latest(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Merge the deliveries and takedowns of ``tables_dir`` into the reviews table ``target`` (by default
    a new one) and return its current reviews."""
    target = target or work_dir(spark, "current-reviews")
    upsert.merge_batch(target, tables.read_feed(spark, tables_dir), tables.read_removals(spark, tables_dir))
    return upsert.read_current(spark, target)


def unmatched_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.unmatched_removals(tables.read_removals(spark, tables_dir), tables.read_feed(spark, tables_dir))


def project_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current(spark, tables_dir)


def _keys(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Current reviews reduced to the columns a count needs, so the dedup shuffle is small."""
    feed = tables.read_feed(spark, tables_dir)
    return rv.latest_review_versions(feed, ["review_id", *cols])


def count_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.count_reviews(_keys(spark, tables_dir))


def count_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.count_distinct_users(_keys(spark, tables_dir, "customer_id"))


def count_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.count_distinct_products(_keys(spark, tables_dir, "product_id"))


def reviews_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.reviews_per_user(_keys(spark, tables_dir, "customer_id"))


def reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.reviews_per_product(_keys(spark, tables_dir, "product_id"))


def median_reviews_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.median_reviews_per_user(_keys(spark, tables_dir, "customer_id"))


def median_reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.median_reviews_per_product(_keys(spark, tables_dir, "product_id"))


def top_users_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.top_users_by_reviews(_keys(spark, tables_dir, "customer_id"))


def top_products_by_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.top_products_by_reviews(_keys(spark, tables_dir, "product_id"))


def max_reviews_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.max_reviews_by_user(_keys(spark, tables_dir, "customer_id"))


def max_reviews_for_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.max_reviews_for_product(_keys(spark, tables_dir, "product_id"))


def profile_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.profile_reviews(_keys(spark, tables_dir, "customer_id", "product_id"))


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_distinct(_keys(spark, tables_dir, "customer_id"), "customer_id", "approx_users")


def approx_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_distinct(_keys(spark, tables_dir, "product_id"), "product_id", "approx_products")


def approx_median_reviews_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_median_of(act.reviews_per_user(_keys(spark, tables_dir, "customer_id")))


def approx_median_reviews_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return act.approx_median_of(act.reviews_per_product(_keys(spark, tables_dir, "product_id")))


def product_polarity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per product split into positive, negative, neutral and unrated."""
    reviews = _keys(spark, tables_dir, "product_id", "star_rating")
    r = F.col("star_rating")

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        n(r >= 4)("n_positive"),
        n(r <= 2)("n_negative"),
        n(r == 3)("n_neutral"),
        n(r.isNull())("n_unrated"),
    )


def category_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review activity per catalog category; products missing from the catalog form a null group.

    Reviews are first folded to one row per product and one per (product, user), so the join
    to the catalog moves keys only, and a product with a large share of the reviews arrives as
    one row per distinct user.
    """
    reviews = _keys(spark, tables_dir, "product_id", "customer_id")
    catalog = tables.read_catalog(spark, tables_dir).select("product_id", "product_category")
    per_product = reviews.groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    per_product = per_product.join(catalog, "product_id", "left")
    by_category = per_product.groupBy("product_category").agg(
        F.sum("c").cast("bigint").alias("n_reviews"),
        F.count(F.lit(1)).alias("n_products"),
        F.median("c").cast("double").alias("median_reviews_per_product"),
    )
    pairs = reviews.where(F.col("customer_id").isNotNull()).select("product_id", "customer_id").distinct()
    users = (pairs.join(catalog, "product_id", "left")
             .select("product_category", "customer_id").distinct()
             .groupBy("product_category").agg(F.count(F.lit(1)).alias("n_users")))
    out = by_category.join(users, by_category["product_category"].eqNullSafe(users["product_category"]), "left")
    return out.select(by_category["product_category"], "n_reviews", "n_products",
                      F.coalesce(users["n_users"], F.lit(0)).cast("bigint").alias("n_users"),
                      "median_reviews_per_product")


# ---------------------------------------------------------------- result SQL (DuckDB)

LATEST_REVIEW_VERSIONS_SQL = f"WITH {sq.CURRENT_REVIEWS} SELECT * FROM cur"
UPSERT_REVIEWS_LATEST_SQL = (f"WITH {sq.CURRENT_REVIEWS} SELECT * FROM cur "
                             "WHERE review_id NOT IN (SELECT review_id FROM review_removals)")
UNMATCHED_REMOVALS_SQL = ("SELECT removal_id, review_id, removed_at, reason FROM review_removals "
                          "WHERE review_id NOT IN (SELECT review_id FROM product_reviews)")
PROJECT_REVIEWS_SQL = f"WITH {sq.CURRENT_REVIEWS} SELECT {sq.REVIEW_COLUMNS} FROM cur"
COUNT_REVIEWS_SQL = f"WITH {sq.CURRENT_REVIEWS} SELECT count(*) AS n_reviews FROM cur"
COUNT_DISTINCT_USERS_SQL = f"WITH {sq.CURRENT_REVIEWS} SELECT count(DISTINCT customer_id) AS n_users FROM cur"
COUNT_DISTINCT_PRODUCTS_SQL = f"WITH {sq.CURRENT_REVIEWS} SELECT count(DISTINCT product_id) AS n_products FROM cur"
REVIEWS_PER_USER_SQL = (f"WITH {sq.CURRENT_REVIEWS} SELECT customer_id, count(*) AS review_count "
                        "FROM cur GROUP BY customer_id")
REVIEWS_PER_PRODUCT_SQL = (f"WITH {sq.CURRENT_REVIEWS} SELECT product_id, count(*) AS review_count "
                           "FROM cur GROUP BY product_id")
MEDIAN_REVIEWS_PER_USER_SQL = (f"WITH {sq.CURRENT_REVIEWS} SELECT CAST(median(c) AS DOUBLE) AS median_reviews "
                               "FROM (SELECT count(*) AS c FROM cur GROUP BY customer_id)")
MEDIAN_REVIEWS_PER_PRODUCT_SQL = (f"WITH {sq.CURRENT_REVIEWS} SELECT CAST(median(c) AS DOUBLE) AS median_reviews "
                                  "FROM (SELECT count(*) AS c FROM cur GROUP BY product_id)")
TOP_USERS_BY_REVIEWS_SQL = f"""WITH {sq.CURRENT_REVIEWS}
SELECT CAST(row_number() OVER (ORDER BY c DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, c AS review_count
FROM (SELECT customer_id, count(*) AS c FROM cur GROUP BY customer_id)
ORDER BY c DESC, customer_id ASC NULLS LAST LIMIT 10"""
TOP_PRODUCTS_BY_REVIEWS_SQL = f"""WITH {sq.CURRENT_REVIEWS}
SELECT CAST(row_number() OVER (ORDER BY c DESC, product_id) AS INTEGER) AS rank, product_id, c AS review_count
FROM (SELECT product_id, count(*) AS c FROM cur GROUP BY product_id)
ORDER BY c DESC, product_id LIMIT 10"""
MAX_REVIEWS_BY_USER_SQL = f"""WITH {sq.CURRENT_REVIEWS}
SELECT customer_id, count(*) AS review_count FROM cur GROUP BY customer_id
ORDER BY review_count DESC, customer_id ASC NULLS LAST LIMIT 1"""
MAX_REVIEWS_FOR_PRODUCT_SQL = f"""WITH {sq.CURRENT_REVIEWS}
SELECT product_id, count(*) AS review_count FROM cur GROUP BY product_id
ORDER BY review_count DESC, product_id LIMIT 1"""
PRODUCT_POLARITY_COUNTS_SQL = f"""WITH {sq.CURRENT_REVIEWS}
SELECT product_id, count(*) AS n_reviews,
       count(*) FILTER (WHERE star_rating >= 4) AS n_positive,
       count(*) FILTER (WHERE star_rating <= 2) AS n_negative,
       count(*) FILTER (WHERE star_rating = 3) AS n_neutral,
       count(*) FILTER (WHERE star_rating IS NULL) AS n_unrated
FROM cur GROUP BY product_id"""
CATEGORY_REVIEW_PROFILE_SQL = f"""WITH {sq.CURRENT_REVIEWS},
j AS (SELECT cur.product_id, cur.customer_id, c.product_category
      FROM cur LEFT JOIN product_catalog c ON cur.product_id = c.product_id),
pp AS (SELECT product_category, product_id, count(*) AS n FROM j GROUP BY product_category, product_id)
SELECT p.product_category, p.n_reviews, p.n_products, u.n_users, p.median_reviews_per_product
FROM (SELECT product_category, CAST(sum(n) AS BIGINT) AS n_reviews, count(*) AS n_products,
             CAST(median(n) AS DOUBLE) AS median_reviews_per_product FROM pp GROUP BY product_category) p
JOIN (SELECT product_category, count(DISTINCT customer_id) AS n_users FROM j GROUP BY product_category) u
  ON p.product_category IS NOT DISTINCT FROM u.product_category"""
