"""Deliveries over time: the versions of each review, and how late reviews arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.schema import FEED_COLUMNS
from revlens.session import join_checked, stored


def review_versions(feed: DataFrame, removals: DataFrame) -> DataFrame:
    """Every version of each review with the period in which it was valid.

    Adds ``version``, from 1 by ``loaded_at``, and ``valid_to``: when the next version came or the
    review was first taken down, null while neither has happened. A version is valid from
    ``loaded_at`` until just before ``valid_to``. Versions that came after a takedown are left out,
    and repeated deliveries of one version count once. Bodies are shuffled once, by review.
    """
    taken_down = removals.groupBy("review_id").agg(F.min("removed_at").alias("_removed"))
    by_time = Window.partitionBy("review_id").orderBy("loaded_at")
    versions = feed.select(*FEED_COLUMNS).withColumn("_before", F.lag("loaded_at").over(by_time))
    versions = versions.where("_before is null or _before <> loaded_at")
    versions = versions.withColumn("version", F.row_number().over(by_time)).withColumn("_next", F.lead("loaded_at").over(by_time))
    versions = versions.join(taken_down, "review_id", "left").where("_removed is null or loaded_at < _removed")
    return versions.select(*FEED_COLUMNS, "version", F.least("_next", "_removed").alias("valid_to"))


def versions_as_of(versions: DataFrame, moment) -> DataFrame:
    """The reviews as they stood at ``moment``, from the result of ``review_versions``."""
    valid = (F.col("loaded_at") <= F.lit(moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment)))
    return versions.where(valid).select(*FEED_COLUMNS)


def review_velocity(feed: DataFrame, catalog: DataFrame, late_days: int = 30) -> DataFrame:
    """Reviews per product and week (from Monday) of writing, with the share that was delivered late.

    A current review is late if its first delivery came more than ``late_days`` after the start of its
    ``review_date``. Reviews without a date are left out. ``category_late_share`` is the share in the
    product's category that week; products missing from the catalog form one category.
    """
    reviews = feed.groupBy("review_id").agg(
        F.max(F.struct("loaded_at", "product_id", "review_date")).alias("last"), F.min("loaded_at").alias("first"))
    written = F.col("last.review_date")
    late = F.col("first").cast("timestamp_ntz") > written.cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days))
    weeks = reviews.where(written.isNotNull()).groupBy(
        F.col("last.product_id").alias("product_id"), F.date_trunc("week", written).cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(late).alias("n_late"))
    weeks = stored(weeks.join(catalog.select("product_id", "product_category"), "product_id", "left"))
    # Keys without nulls, so that missing categories meet too.
    category = [F.col("product_category").isNull().alias("_missing"), F.coalesce("product_category", F.lit("")).alias("_category")]
    shares = weeks.groupBy(*category, "week_start").agg((F.sum("n_late") / F.sum("n_reviews")).alias("category_late_share"))
    weeks = join_checked(weeks.select("*", *category), stored(shares), ["_missing", "_category", "week_start"], row_bytes=64)
    return weeks.select("product_id", "week_start", "product_category", "n_reviews", "n_late",
                        (F.col("n_late") / F.col("n_reviews")).alias("late_share"), "category_late_share")
