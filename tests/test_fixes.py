"""Fresh input on every run, odd characters in bodies, large groups and late stream rows."""

from __future__ import annotations

import time
from datetime import date, datetime

from pyspark.sql import functions as F

from revlens import session
from revlens.functions import text
from revlens.operators import curate, reviews, sentences, similarity
from revlens.schema import FEED_SCHEMA
from revlens.streaming import counts


def _reviews(spark, rows):
    return spark.createDataFrame(
        rows, "review_id string, customer_id long, product_id string, star_rating int, review_body string")


def test_new_files_are_seen_on_the_next_run(spark, tmp_path):
    path = str(tmp_path / "reviews")
    _reviews(spark, [(f"a{i}", i % 2, "p", 5, "One. Two.") for i in range(6)]).write.parquet(path)
    assert curate.filter_active_users(spark.read.parquet(path)).count() == 6
    _reviews(spark, [(f"b{i}", 0, "p", 5, "One. Two.") for i in range(6)]).write.mode("append").parquet(path)
    assert curate.filter_active_users(spark.read.parquet(path), 4).count() == 9


def test_control_characters_and_long_mark_runs_stay(spark):
    bodies = ["a\x1fb. c\x1e0 d\x1e. e", "Mr. X went. Y", "x" + "!" * 60_000 + " y"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    began = time.time()
    got = [r[0] for r in df.select(text.split_sentences("body")).collect()]
    assert got == [["a\x1fb.", "c\x1e0 d\x1e.", "e"], ["Mr.", "X went.", "Y"], ["x" + "!" * 60_000, "y"]]
    assert time.time() - began < 30
    held = [r[0] for r in df.select(text.split_sentences("body", ["mr"])).collect()]
    assert held[:2] == [["a\x1fb.", "c\x1e0 d\x1e.", "e"], ["Mr. X went.", "Y"]]


def test_average_distance_of_groups_beyond_integer_squares(spark):
    one = spark.createDataFrame([("g", [1.0, 0.0]), ("g", [0.0, 1.0])], "g string, vector array<double>")
    stats = similarity.group_stats(similarity.with_unit(one), ["g"], 2)
    assert stats.first()["avg_distance"] == 1.0
    n = F.lit(4_000_000_000).cast("double")
    assert spark.range(1).select(n * n).first()[0] == 1.6e19


def test_late_rows_are_dropped_and_repeats_counted_once(spark, tmp_path):
    names = [f.name for f in FEED_SCHEMA]
    day = date(2020, 1, 1)

    def deliver(name, rows):
        full = [tuple({"review_id": r, "product_id": "p", "review_date": d, "loaded_at": t}.get(n) for n in names)
                for r, d, t in rows]
        spark.createDataFrame(full, FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / name))
        return next((tmp_path / "in" / name).glob("*.parquet"))

    feed = tmp_path / "feed"
    feed.mkdir()
    bound, hour = datetime(2020, 1, 31), datetime(2020, 1, 5, 7)
    batches = [[("a", day, bound), ("b", day, datetime(2020, 1, 31, 0, 1)), ("c", None, hour)],
               [("a", day, bound), ("d", day, bound), ("a", day, hour)]]
    for i, rows in enumerate(batches):
        deliver(str(i), rows).rename(feed / f"{i}.parquet")
        counts.start_hourly_counts(spark, str(feed), str(tmp_path / "out"), str(tmp_path / "state")).awaitTermination()
    got = {r["hour_start"]: r["n_reviews"] for r in counts.read_hourly_counts(spark, str(tmp_path / "out")).collect()}
    assert got == {bound: 2, hour: 1}


def test_curated_texts_stay_where_they_are_dealt(spark, monkeypatch):
    """A second shuffle would gather them in as few tasks as their size in text allows."""
    monkeypatch.setattr(session, "REVIEWS_PER_TASK", 2)
    feed = _reviews(spark, [(f"r{i}", i, "p", 5, "One. Two.") for i in range(600)]).withColumn("loaded_at", F.lit(datetime(2020, 1, 1)))
    curated = curate.curate_with_counts(feed)
    assert curated.count() == 600 and curated.select(F.spark_partition_id()).distinct().count() > 40
