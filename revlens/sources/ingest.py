"""Ingest the raw review feed: fixed schema, validation, quarantine, one copy of each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schema import FEED_COLUMNS, FEED_SCHEMA
from revlens.session import stored, work_dir
from revlens.sources.tables import table_path



def checks() -> list[tuple[str, F.Column]]:
    """Validation checks: a reason code and the condition under which a row fails it."""
    return [
        ("star_rating_null", F.col("star_rating").isNull()),
        ("star_rating_out_of_range", ~F.col("star_rating").between(1, 5)),
        ("review_date_null", F.col("review_date").isNull()),
    ]


def read_feed_fixed(spark: SparkSession, path: str) -> DataFrame:
    """The feed read with its declared schema; no inference."""
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_COLUMNS)


def with_failures(feed: DataFrame) -> DataFrame:
    """Add ``reasons``: the codes of every failed check, empty for a valid row."""
    codes = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks()]
    return feed.withColumn("reasons", F.filter(F.array(*codes), lambda c: c.isNotNull()))


def validate_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``, each with one row per distinct input row.

    Exact repeats collapse in one aggregation before the split, so the two outputs together
    hold every distinct input row exactly once.
    """
    checked = stored(with_failures(feed.distinct()))
    valid = checked.where(F.size("reasons") == 0).select(*FEED_COLUMNS)
    quarantine = checked.where(F.size("reasons") > 0)
    return valid, quarantine


def ingest_review_feed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validate the feed, write valid rows to ``<output>/reviews`` and failures with their
    reasons to ``<output>/quarantine``; return the valid rows as written."""
    out = output or work_dir(spark, "ingest")
    feed = read_feed_fixed(spark, table_path(tables_dir, "product_reviews"))
    valid, quarantine = validate_feed(feed)
    valid.write.parquet(f"{out}/reviews")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reviews")
