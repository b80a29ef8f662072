"""Streaming jobs over a feed split into several files, stopped and restarted midway."""

import tempfile

from pyspark.sql import functions as F

from revlens.operators import curate
from revlens.operators import reviews as rv
from revlens.schema import FEED_COLUMNS, REVIEW_COLUMNS
from revlens.sources import tables
from revlens.streaming import changes, counts, curation, upsert
from tests.compare import spark_rows


def _split(spark, df, parts, root):
    """Write ``df`` as ``parts`` files in a fresh folder, rows out of load order."""
    shuffled = df.withColumn("_k", F.pmod(F.xxhash64("review_id", "loaded_at"), F.lit(parts)))
    for i in range(parts):
        shuffled.where(F.col("_k") == i).drop("_k").coalesce(1).write.parquet(f"{root}/part{i}")
    return [f"{root}/part{i}" for i in range(parts)]


def _feed_folder(spark, sf001, parts=4):
    root = tempfile.mkdtemp(prefix="revlens-stream-")
    feed = tables.read_feed(spark, sf001)
    _split(spark, feed, parts, f"{root}/split")
    # One folder that files are moved into over time.
    return root, feed


def _copy_parts(spark, root, names, dest):
    for name in names:
        spark.read.parquet(f"{root}/split/{name}").coalesce(1).write.mode("append").parquet(dest)


def test_upsert_stream_survives_restart(spark, sf001):
    root, feed = _feed_folder(spark, sf001)
    removals = tables.read_removals(spark, sf001)
    feed_dir, rem_dir = f"{root}/feed", f"{root}/removals"
    removals.coalesce(1).write.parquet(rem_dir)
    _copy_parts(spark, root, ["part0", "part1"], feed_dir)
    upsert.start_upsert_stream(spark, feed_dir, rem_dir, f"{root}/table", f"{root}/ckpt",
                               max_files_per_trigger=1).awaitTermination()
    _copy_parts(spark, root, ["part2", "part3"], feed_dir)
    upsert.start_upsert_stream(spark, feed_dir, rem_dir, f"{root}/table", f"{root}/ckpt",
                               max_files_per_trigger=1).awaitTermination()
    got = upsert.read_current(spark, f"{root}/table")
    want = rv.remove_taken_down(rv.latest_review_versions(feed), removals).select(*FEED_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_incremental_curation_equals_batch(spark, sf001):
    root, feed = _feed_folder(spark, sf001, parts=3)
    feed_dir = f"{root}/feed"
    _copy_parts(spark, root, ["part0"], feed_dir)
    curation.start_incremental_curation(spark, feed_dir, f"{root}/table", f"{root}/ckpt").awaitTermination()
    _copy_parts(spark, root, ["part1", "part2"], feed_dir)
    curation.start_incremental_curation(spark, feed_dir, f"{root}/table", f"{root}/ckpt",
                                        max_files_per_trigger=1).awaitTermination()
    got = curation.read_curated(spark, f"{root}/table")
    want = curate.curate_reviews(rv.current_reviews(feed), 1, 2).select(*REVIEW_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_do_not_double_count(spark, sf001):
    root, feed = _feed_folder(spark, sf001, parts=3)
    feed_dir = f"{root}/feed"
    _copy_parts(spark, root, ["part0", "part1"], feed_dir)
    counts.start_daily_product_counts(spark, feed_dir, f"{root}/out", f"{root}/ckpt",
                                      max_files_per_trigger=1).awaitTermination()
    _copy_parts(spark, root, ["part2"], feed_dir)
    counts.start_daily_product_counts(spark, feed_dir, f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = counts.read_daily_product_counts(spark, f"{root}/out")
    want = (feed.where(F.col("review_date").isNotNull()).groupBy("product_id", "review_date")
            .agg(F.count_distinct("review_id").alias("n_reviews")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batches_in_any_order_and_number_give_one_table(spark, sf001, tmp_path):
    feed, removals = tables.read_feed(spark, sf001), tables.read_removals(spark, sf001)
    want = spark_rows(rv.remove_taken_down(rv.latest_review_versions(feed), removals).select(*FEED_COLUMNS))
    parts = [feed.where(F.pmod(F.xxhash64("review_id", "loaded_at"), F.lit(3)) == i) for i in range(3)]
    target, compacted = str(tmp_path / "reviews"), str(tmp_path / "compacted")
    upsert.merge_batch(target, removals=removals)
    for i in (2, 0, 2):
        upsert.merge_batch(target, parts[i])
    upsert.compact(spark, target, compacted)
    for table in (target, compacted):
        upsert.merge_batch(table, parts[1], removals)
        assert spark_rows(upsert.read_current(spark, table)) == want


def test_a_small_batch_writes_little(spark, sf001, tmp_path):
    """One more delivery adds one change and, to the curated table, only decisions it alters."""
    feed = tables.read_feed(spark, sf001)
    target = str(tmp_path / "reviews")
    upsert.merge_batch(target, feed)
    upsert.merge_batch(target, feed.limit(1))
    assert spark.read.parquet(target).count() == feed.count() + 1
    one, no_decisions = feed.limit(1), spark.createDataFrame([], curation.DECISION_SCHEMA).withColumn("batch_id", F.lit(0).cast("long"))
    decided = curation.latest_decisions(curation.new_decisions(no_decisions, feed).withColumn("batch_id", F.lit(0).cast("long")))
    assert curation.new_decisions(decided, one).count() == 0
    busy = feed.groupBy("product_id").count().orderBy(F.desc("count")).first()["product_id"]
    new = feed.where(F.col("product_id") == busy).limit(1).withColumn("review_id", F.lit("RNEW"))
    assert curation.new_decisions(decided, new).count() == 1


def test_counting_keeps_its_state_on_disk(spark, sf001, tmp_path):
    query = counts.start_daily_product_counts(spark, tables.table_path(sf001, "product_reviews"), str(tmp_path / "out"), str(tmp_path / "state"))
    query.awaitTermination()
    metrics = [name for p in query.recentProgress for s in p["stateOperators"] for name in s["customMetrics"]]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert all(spark.conf.get(name, None) != value for name, value in list(changes.DISK_STATE.items())[:1])
