"""Prepare a corpus for language-model training, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)``, works on everything the stage before it kept, and
returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import mixing, near_duplicates, packing, suffixes, toxicity
from revlens.llm.components import stored

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, finds clean."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.where(F.col("toxicity_score") < TOXIC_FROM).drop("toxicity_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80 percent in common."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.where("not kept and component_id is not null").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 50 bytes or more that an earlier one holds."""
    return suffixes.remove_repeated_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    mixed = mixing.mix(docs, mixing.words_of("text"), keep_rows=True)
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents with their token ids and places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_path(), keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed training sequences made from the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
