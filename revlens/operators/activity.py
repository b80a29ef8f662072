"""Review activity: totals, counts per user and product, medians and top-k rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import stored


def count_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count(F.lit(1)).alias("n_reviews"))


def count_distinct_users(reviews: DataFrame) -> DataFrame:
    """Distinct non-null ``customer_id`` values."""
    return reviews.agg(F.count_distinct("customer_id").alias("n_users"))


def count_distinct_products(reviews: DataFrame) -> DataFrame:
    return reviews.agg(F.count_distinct("product_id").alias("n_products"))


def reviews_per_key(reviews: DataFrame, key: str) -> DataFrame:
    """``(key, review_count)``; a null key forms its own group."""
    return reviews.groupBy(key).agg(F.count("review_id").alias("review_count"))


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    return reviews_per_key(reviews, "customer_id")


def reviews_per_product(reviews: DataFrame) -> DataFrame:
    return reviews_per_key(reviews, "product_id")


def median_of(counts: DataFrame, value: str = "review_count", name: str = "median_reviews") -> DataFrame:
    """Exact median, the two middle values averaged. The aggregate keeps a count per distinct
    value, which stays small for activity counts however many groups there are."""
    return counts.agg(F.median(value).cast("double").alias(name))


def median_reviews_per_user(reviews: DataFrame) -> DataFrame:
    return median_of(reviews_per_user(reviews))


def median_reviews_per_product(reviews: DataFrame) -> DataFrame:
    return median_of(reviews_per_product(reviews))


def approx_median_of(counts: DataFrame, value: str = "review_count", accuracy: int = 10000) -> DataFrame:
    """A value taken by some group, with rank error about ``1 / accuracy``; no interpolation."""
    return counts.agg(F.percentile_approx(value, 0.5, accuracy).cast("bigint").alias("approx_median"))


def approx_distinct(reviews: DataFrame, key: str, name: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values; mergeable across partitions."""
    return reviews.agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1 to k.

    ``limit`` after ``orderBy`` plans as a distributed top-k; the numbering then runs over at
    most k rows."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *columns)


def top_by_count(counts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Most reviews first; ties by key ascending, null key last."""
    order = [F.col("review_count").desc(), F.col(key).asc_nulls_last()]
    return top_k(counts, order, k, [key, "review_count"])


def top_users_by_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    return top_by_count(reviews_per_user(reviews), "customer_id", k)


def top_products_by_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    return top_by_count(reviews_per_product(reviews), "product_id", k)


def max_reviews_by_user(reviews: DataFrame) -> DataFrame:
    return top_users_by_reviews(reviews, 1).drop("rank")


def max_reviews_for_product(reviews: DataFrame) -> DataFrame:
    return top_products_by_reviews(reviews, 1).drop("rank")


def _side_summary(counts: DataFrame, key: str, k: int, prefix: str, distinct_name: str) -> DataFrame:
    """One row for one side of the profile: distinct keys, median, top-k list and its leader."""
    stats = counts.agg(
        F.sum("review_count").cast("bigint").alias("n_reviews"),
        F.count(key).alias(distinct_name),
        F.median("review_count").cast("double").alias(f"median_reviews_per_{prefix}"),
    )
    ranked = top_by_count(counts, key, k)
    top = ranked.agg(
        F.array_sort(F.collect_list(F.struct("rank", key, "review_count"))).alias("ranked"))
    top = top.select(
        F.transform("ranked", lambda r: F.struct(r[key].alias(key), r["review_count"].alias("review_count")))
        .alias(f"top_{prefix}s"),
        F.col("ranked")[0][key].alias(f"top_{prefix}_id"),
        F.col("ranked")[0]["review_count"].alias(f"top_{prefix}_reviews"),
    )
    return stats.unionByName(top, allowMissingColumns=True)


PROFILE_COLUMNS = [
    "n_reviews", "n_users", "n_products", "top_user_id", "top_user_reviews", "top_users",
    "median_reviews_per_user", "top_product_id", "top_product_reviews", "top_products",
    "median_reviews_per_product",
]


def profile_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """All of the activity profile in one row.

    Two aggregations (per user, per product) feed everything: totals and distinct counts come
    from summing and counting the per-key rows. The one-row partial results are stacked and
    folded into a single row, so no part of the data reaches the driver. The input and both
    count tables are stored, since two branches read each.
    """
    reviews = stored(reviews)
    users = stored(reviews_per_user(reviews))
    products = stored(reviews_per_product(reviews))
    parts = _side_summary(users, "customer_id", k, "user", "n_users").unionByName(
        _side_summary(products, "product_id", k, "product", "n_products").drop("n_reviews"),
        allowMissingColumns=True,
    )
    folded = parts.agg(*[F.max(c).alias(c) for c in parts.columns])
    return folded.select(
        F.coalesce("n_reviews", F.lit(0)).cast("bigint").alias("n_reviews"),
        *[F.col(c) for c in PROFILE_COLUMNS[1:]],
    )
