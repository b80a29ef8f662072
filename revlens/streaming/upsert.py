"""Keep the current reviews table up to date from deliveries and takedowns, in batches or as streams.

The target table takes changes only: each delivered version, and a row without values for each takedown.
Reading it folds them to the latest version of every review that no takedown names, so batches can
come in any split and order, and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.schema import FEED_COLUMNS, FEED_SCHEMA, REMOVAL_SCHEMA
from revlens.streaming.changes import append_changes, file_stream, read_changes

CHANGE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("removed", T.BooleanType())])


def folded(changes: DataFrame) -> DataFrame:
    """One change per ``review_id``: the latest delivered version, or a takedown where there is one."""
    rest = [c for c in FEED_COLUMNS if c not in ("review_id", "loaded_at")]
    latest = changes.groupBy("review_id").agg(
        F.max("removed").alias("removed"),
        F.max(F.when(~F.col("removed"), F.struct("loaded_at", *rest))).alias("v"))
    values = [F.when(~F.col("removed"), F.col(f"v.{c}")).alias(c) for c in FEED_COLUMNS if c != "review_id"]
    return latest.select("review_id", *values, "removed").select(*CHANGE_SCHEMA.fieldNames())


def as_changes(deliveries: DataFrame | None = None, removals: DataFrame | None = None) -> DataFrame:
    """Deliveries, takedowns or both in the shape of the target table (batch or stream)."""
    parts = []
    if deliveries is not None:
        parts.append(deliveries.select(*FEED_COLUMNS).withColumn("removed", F.lit(False)))
    if removals is not None:
        parts.append(removals.select("review_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_SCHEMA.fields
                                                    if f.name != "review_id"], F.lit(True).alias("removed")))
    parts = [part.select(*CHANGE_SCHEMA.fieldNames()) for part in parts]
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def merge_batch(target: str, deliveries: DataFrame | None = None, removals: DataFrame | None = None) -> None:
    """Merge a batch into the reviews table ``target``. Merging it again changes nothing."""
    append_changes(as_changes(deliveries, removals), target)


def start_upsert_stream(spark: SparkSession, feed_path: str, removals_path: str, target: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Merge deliveries and takedowns into ``target`` as they arrive; returns the ``StreamingQuery``."""
    feed = file_stream(spark, feed_path, FEED_SCHEMA, max_files_per_trigger)
    removals = file_stream(spark, removals_path, REMOVAL_SCHEMA, max_files_per_trigger)
    writer = (as_changes(feed, removals).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: append_changes(batch, target, batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current reviews that the changes in ``target`` amount to."""
    return folded(read_changes(spark, target, CHANGE_SCHEMA)).where(~F.col("removed")).select(*FEED_COLUMNS)


def compact(spark: SparkSession, target: str, output: str) -> None:
    """Write ``target`` to a new table ``output`` with one change per review, for faster reading.
    Later batches can go there; takedowns stay in force."""
    append_changes(folded(read_changes(spark, target, CHANGE_SCHEMA)), output)
