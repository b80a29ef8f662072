"""Mix sources to target weights by repeating or thinning out their documents.

Every source gets a share of the mix by weight, but never more than ``max_epochs`` times its own
size; what it can't use goes to the others. A document is then taken ``floor(rate)`` times, and
once more with a probability equal to the rest of the rate. That draw depends on a hash of the
document, so reruns agree. Draws of one block of a source are spread evenly over its documents in
order of length, which keeps the words taken within about one document of the block's target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
BLOCK_DOCUMENTS = 1000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_ratio: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """``(source, documents, source_size, target)`` for ``sizes`` (``source``, ``size``).

    Sources take the weights in turn, by name, null last. Each round shares what is left of
    ``total_ratio`` times all words among the sources below their limit, until none exceeds it.
    """
    spark = sizes.sparkSession
    path = work_dir(spark, "source-sizes")
    totals = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    ranked = totals.repartitionByRange(F.col("source").asc_nulls_last())
    ranked.withColumn("part", F.spark_partition_id()).write.parquet(path)
    totals = spark.read.parquet(path)
    # Place of a source: rows of earlier parts, then its place in its own part.
    parts = totals.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("before") + place - 1) % len(weights) + 1).cast("int"))
    totals = totals.join(F.broadcast(before), "part").withColumn("weight", weight.cast("double"))
    level = _level(totals, total_ratio, max_epochs)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    return totals.select("source", "documents", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def _level(totals: DataFrame, total_ratio: float, max_epochs: float) -> float:
    """Words for each unit of weight, once sources at their limit are left out."""
    limit, level = F.col("source_size") * max_epochs, 0.0
    while True:
        full = limit <= F.col("weight") * level
        row = totals.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(full, limit)).alias("used"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not row["weight"]:
            return level
        following = (row["size"] * total_ratio - (row["used"] or 0.0)) / row["weight"]
        if following <= level:
            return level
        level = following


def mix(docs: DataFrame, size: Column, weights: tuple[int, ...] = WEIGHTS, total_ratio: float = 1.5,
        max_epochs: float = 2.0, seed: int = 0, keep_rows: bool = False) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies``: how often the mix takes each row.

    ``keep_rows`` adds the whole row of ``docs`` as the struct ``row``.

    ``size`` counts a row's words. A null source is a source of its own; rows of size 0 follow the
    rate too; an empty table gives no rows. Rows that repeat a doc_id are drawn one by one.
    """
    rows = [F.struct(*docs.columns).alias("row")] if keep_rows else []
    sizes = docs.select("doc_id", "source", size.cast("long").alias("size"), *rows)
    targets = source_targets(sizes, weights, total_ratio, max_epochs)
    blocks = F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
    rated = (sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets,
                        sizes["source"].eqNullSafe(targets["source"]))
             .drop(targets["source"])
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
             .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("block", F.pmod(F.col("draw"), blocks)))
    place = F.row_number().over(Window.partitionBy("source", "block").orderBy(F.desc("size"), "draw"))
    # The draws of a block differ by one hashed start, so each document's chance is the fraction.
    start = F.pmod(F.xxhash64("source", "block", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    fraction = F.col("rate") - F.floor("rate")
    extra = F.floor(place * fraction + start) - F.floor((place - 1) * fraction + start)
    return rated.select("doc_id", "source", "size", "source_size", "target",
                        (F.floor("rate") + extra).cast("long").alias("copies"),
                        *(["row"] if keep_rows else []))


def words_of(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix(docs, words_of("text")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "source")
