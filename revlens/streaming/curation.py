"""Curate arriving reviews continuously at fixed activity thresholds.

Two tables take changes only. One holds every delivery, bodies included, as it came. The other, without
bodies, holds decisions: whether a version of a review is curated. At a user threshold of one review,
that depends on its own values and on its product's count alone, so a batch decides anew only for the
products it touched and writes only decisions that differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import text
from revlens.operators.curate import reviews_of
from revlens.schema import FEED_SCHEMA, REVIEW_COLUMNS
from revlens.session import stored
from revlens.streaming.changes import append_changes, file_stream, read_changes

DELIVERY_SCHEMA = T.StructType([f for f in FEED_SCHEMA.fields if f.name in (*REVIEW_COLUMNS, "loaded_at")])
DECISION_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("product_id", T.StringType()), T.StructField("eligible", T.BooleanType()),
    T.StructField("curated", T.BooleanType())])


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The last decision on the latest version of every review."""
    last = F.max(F.struct("loaded_at", "batch_id", "product_id", "eligible", "curated")).alias("last")
    return decisions.groupBy("review_id").agg(last).select("review_id", "last.*")


def new_decisions(decided: DataFrame, batch: DataFrame, min_product: int = 2, min_sentences: int = 2) -> DataFrame:
    """Decisions that a batch of deliveries adds to or changes in the latest ones."""
    eligible = F.col("customer_id").isNotNull() & text.has_sentences("review_body", min_sentences)
    arrived = batch.select("review_id", "loaded_at", F.lit(None).cast("long").alias("batch_id"), "product_id",
                           eligible.alias("eligible"), F.lit(None).cast("boolean").alias("curated"))
    # Products whose counts may change: those of new rows and of the versions they replace.
    replaced = decided.join(arrived.select("review_id").distinct(), "review_id", "left_semi")
    touched = arrived.select("product_id").union(replaced.select("product_id")).distinct()
    # A repeated delivery is older than the decision on it, as it has no batch yet.
    merged = latest_decisions(decided.unionByName(arrived)).join(touched, "product_id", "left_semi")
    counts = merged.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    anew = merged.join(counts, "product_id").withColumn("_anew", F.col("eligible") & (F.col("_n") >= min_product))
    return anew.where(~F.col("curated").eqNullSafe(F.col("_anew"))).select(
        "review_id", "loaded_at", "product_id", "eligible", F.col("_anew").alias("curated"))


def start_incremental_curation(spark: SparkSession, feed_path: str, target: str, checkpoint: str,
                               min_product: int = 2, max_files_per_trigger: int | None = None):
    feed = file_stream(spark, feed_path, DELIVERY_SCHEMA, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = stored(batch)
        append_changes(batch, f"{target}/deliveries", batch_id)
        decided = latest_decisions(read_changes(spark, f"{target}/decisions", DECISION_SCHEMA, before=batch_id))
        append_changes(new_decisions(decided, batch, min_product), f"{target}/decisions", batch_id)

    return (feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_curated(spark: SparkSession, target: str) -> DataFrame:
    decided = latest_decisions(read_changes(spark, f"{target}/decisions", DECISION_SCHEMA))
    deliveries = read_changes(spark, f"{target}/deliveries", DELIVERY_SCHEMA)
    return reviews_of(deliveries, decided.where("curated")).select(*REVIEW_COLUMNS)
