"""Jobs that move curated reviews in and out of tab-separated files, and feed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans.common import curated
from revlens.schema import REVIEW_COLUMNS
from revlens.session import work_dir
from revlens.sources import ingest, tsv


def export_curated_tsv(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Curate, write the curated lines as text files in parallel, and return them as written."""
    out = output or work_dir(spark, "curated-tsv")
    return tsv.export_curated_tsv(curated(spark, tables_dir).select(*REVIEW_COLUMNS), out)


def ingest_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_review_feed(spark, tables_dir)
