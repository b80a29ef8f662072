"""Streaming jobs run to completion over the tables read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import work_dir
from revlens.sources.tables import table_path
from revlens.streaming import counts, curation, upsert


def stream_upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-upsert")
    q = upsert.start_upsert_stream(spark, table_path(tables_dir, "product_reviews"),
                                   table_path(tables_dir, "review_removals"), f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return upsert.read_current(spark, f"{root}/table")


def stream_daily_product_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-daily")
    q = counts.start_daily_product_counts(spark, table_path(tables_dir, "product_reviews"),
                                          f"{root}/changes", f"{root}/checkpoint")
    q.awaitTermination()
    return counts.read_daily_product_counts(spark, f"{root}/changes")


def stream_incremental_curation(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-curation")
    q = curation.start_incremental_curation(spark, table_path(tables_dir, "product_reviews"),
                                            f"{root}/table", f"{root}/checkpoint")
    q.awaitTermination()
    return curation.read_curated(spark, f"{root}/table")


def stream_late_rows_watermark(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    root = work_dir(spark, "stream-hourly")
    q = counts.start_hourly_counts(spark, table_path(tables_dir, "product_reviews"),
                                   f"{root}/out", f"{root}/checkpoint", late_days)
    q.awaitTermination()
    return counts.read_hourly_counts(spark, f"{root}/out")
