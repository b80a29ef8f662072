"""Current reviews and the row filters the analyses apply to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.schema import FEED_COLUMNS, NEGATIVE_MAX_RATING, POSITIVE_MIN_RATING, REVIEW_COLUMNS
from revlens.session import dealt


def latest_review_versions(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``review_id``: the delivery with the greatest ``loaded_at``.

    Exact repeats collapse and a revision replaces the version before it. ``columns`` limits the
    result to the columns a caller needs, so the shuffle on ``review_id`` carries nothing else.
    The aggregate takes the maximum of ``(loaded_at, other columns)``: partial aggregation runs
    before the shuffle, and equal timestamps resolve the same way in every run and partitioning.
    """
    wanted = list(columns) if columns is not None else list(FEED_COLUMNS)
    rest = [c for c in wanted if c not in ("review_id", "loaded_at")]
    latest = feed.groupBy("review_id").agg(F.max(F.struct("loaded_at", *rest)).alias("v"))
    return latest.select(*[F.col("review_id") if c == "review_id" else F.col(f"v.{c}").alias(c)
                           for c in wanted])


def current_reviews(feed: DataFrame) -> DataFrame:
    """The five analysis columns of the current version of every review, the versions of one in the same task."""
    versions = dealt(feed.select("loaded_at", *REVIEW_COLUMNS), feed.count(), "review_id")
    return project_reviews(latest_review_versions(versions, REVIEW_COLUMNS))


def project_reviews(reviews: DataFrame) -> DataFrame:
    """Keep the five review columns, in order, values unchanged."""
    return reviews.select(*REVIEW_COLUMNS)


def filter_product(reviews: DataFrame, product_id: str) -> DataFrame:
    """Reviews of one product, matched exactly (case, zeros and blanks matter)."""
    return reviews.where(F.col("product_id") == F.lit(product_id))


def filter_has_body(reviews: DataFrame) -> DataFrame:
    """Reviews whose body is a string; empty and blank bodies stay."""
    return reviews.where(F.col("review_body").isNotNull())


def positive_reviews(reviews: DataFrame, min_rating: int = POSITIVE_MIN_RATING) -> DataFrame:
    return reviews.where(F.col("star_rating") >= min_rating)


def negative_reviews(reviews: DataFrame, max_rating: int = NEGATIVE_MAX_RATING) -> DataFrame:
    return reviews.where(F.col("star_rating") <= max_rating)


def polarity(
    rating: Column | str = "star_rating",
    min_positive: int = POSITIVE_MIN_RATING,
    max_negative: int = NEGATIVE_MAX_RATING,
) -> Column:
    """'positive', 'negative', or null for ratings in neither class."""
    r = F.col(rating) if isinstance(rating, str) else rating
    return (F.when(r >= min_positive, F.lit("positive"))
            .when(r <= max_negative, F.lit("negative")))


def with_polarity(reviews: DataFrame) -> DataFrame:
    """Label both rating classes with one column and drop reviews in neither."""
    return reviews.withColumn("polarity", polarity()).where(F.col("polarity").isNotNull())


def remove_taken_down(reviews: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop every review named by a takedown, whatever its time or reason."""
    return reviews.join(removals.select("review_id"), "review_id", "left_anti")


def unmatched_removals(removals: DataFrame, feed: DataFrame) -> DataFrame:
    """Takedowns whose ``review_id`` matches no delivered review."""
    return removals.join(feed.select("review_id"), "review_id", "left_anti").select(
        "removal_id", "review_id", "removed_at", "reason")
