"""Word2Vec spread reports: one model per rating class of a product, or one for all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import word2vec as wv
from revlens.operators.similarity import average_distances
from revlens.plans.common import busiest_product, class_tokens
from revlens.session import stored

POLARITIES = ("positive", "negative")
SENTENCE_ID = ["review_id", "sentence_pos"]


def _class_models(spark: SparkSession, tables_dir: str, product_id: str | None, curated_table: DataFrame | None = None):
    """``(polarity, token table, model)`` for each non-empty class of one product."""
    p = product_id if product_id is not None else busiest_product(spark, tables_dir, curated_table)
    tokens = stored(class_tokens(spark, tables_dir, p, curated_table))
    for polarity in POLARITIES:
        cls = tokens.where(F.col("polarity") == polarity)
        if cls.limit(1).count() == 0:
            continue
        yield polarity, cls, wv.train_word2vec(cls)


def train_word2vec(spark: SparkSession, tables_dir: str, product_id: str | None = None) -> DataFrame:
    """The word table of each class model of one product."""
    parts = [wv.word_table(model).select(F.lit(pol).alias("polarity"), "word", "vector")
             for pol, _, model in _class_models(spark, tables_dir, product_id)]
    return _union(spark, parts, "polarity string, word string, vector array<float>")


def word2vec_sentence_vectors(spark: SparkSession, tables_dir: str, product_id: str | None = None) -> DataFrame:
    parts = [wv.sentence_vectors(cls, model).select("polarity", *SENTENCE_ID, "vector")
             for _, cls, model in _class_models(spark, tables_dir, product_id)]
    return _union(spark, parts, "polarity string, review_id string, sentence_pos int, vector array<double>")


def word2vec_similarity_report(spark: SparkSession, tables_dir: str, product_id: str | None = None,
                               curated_table: DataFrame | None = None) -> DataFrame:
    """Average sentence distance of each class of one product, each under its own model.

    The report starts from ``curated_table`` where there is one; else the feed is curated first.
    """
    parts = []
    for _, cls, model in _class_models(spark, tables_dir, product_id, curated_table):
        vectors = wv.sentence_vectors(cls, model).select("polarity", *SENTENCE_ID, "vector")
        parts.append(average_distances(vectors, ["polarity"], wv.VECTOR_SIZE))
    return _union(spark, parts, "polarity string, n bigint, avg_distance double")


def word2vec_similarity_all_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average sentence distance of every (product, class) under one model fitted on all."""
    tokens = stored(class_tokens(spark, tables_dir))
    model = wv.train_word2vec(tokens)
    vectors = wv.sentence_vectors(tokens, model).select("product_id", "polarity", *SENTENCE_ID, "vector")
    return average_distances(vectors, ["product_id", "polarity"], wv.VECTOR_SIZE)


def _union(spark: SparkSession, parts: list, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
