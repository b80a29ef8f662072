"""Running per-day review counts and hourly counts with a lateness bound, from the feed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schema import FEED_SCHEMA
from revlens.streaming.changes import file_stream, start_with_state_on_disk


def start_daily_product_counts(spark: SparkSession, feed_path: str, output: str, checkpoint: str,
                               max_files_per_trigger: int | None = None):
    """Distinct reviews per (product, review day), however late a row arrives.

    The state, kept on disk, remembers each (product, day, review) seen, so repeats, revisions
    and replays after a restart never add. Every batch appends the groups it changed; counts only
    grow, so the current count of a group is its largest appended value.
    """
    feed = file_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    counts = (feed.where(F.col("review_date").isNotNull())
              .select("product_id", "review_date", "review_id")
              .dropDuplicates(["product_id", "review_date", "review_id"])
              .groupBy("product_id", "review_date").agg(F.count(F.lit(1)).alias("n_reviews")))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    writer = counts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(spark, writer.trigger(availableNow=True))


def read_daily_product_counts(spark: SparkSession, output: str) -> DataFrame:
    changes = spark.read.parquet(output)
    return changes.groupBy("product_id", "review_date").agg(F.max("n_reviews").alias("n_reviews"))


def start_hourly_counts(spark: SparkSession, feed_path: str, output: str, checkpoint: str,
                        late_days: int = 30, max_files_per_trigger: int | None = None):
    """Distinct reviews per product and hour of arrival, without reviews that arrive too late.

    A row is late if ``loaded_at`` is more than ``late_days`` after the start of ``review_date``.
    Its own values alone decide that, so batches, their order and restarts change nothing. Rows
    without a review date are dropped. Every batch appends the hours it changed.
    """
    feed = file_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    latest = F.col("review_date").cast("timestamp") + F.make_dt_interval(F.lit(late_days))
    counts = (feed.where(F.col("loaded_at").cast("timestamp") <= latest)
              .select("product_id", F.date_trunc("hour", "loaded_at").alias("hour_start"), "review_id")
              .dropDuplicates(["product_id", "hour_start", "review_id"])
              .groupBy("product_id", "hour_start").agg(F.count(F.lit(1)).alias("n_reviews")))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(output)

    writer = counts.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint)
    return start_with_state_on_disk(spark, writer.trigger(availableNow=True))


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """Counts only grow, so the largest appended value of an hour is its current one."""
    return spark.read.parquet(output).groupBy("product_id", "hour_start").agg(F.max("n_reviews").alias("n_reviews"))
