"""Jobs that filter current reviews and turn their bodies into sentences and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.functions.text import DEFAULT_ABBREVIATIONS
from revlens.operators import reviews as rv
from revlens.operators import sentences as st
from revlens.plans import sql_text as sq
from revlens.plans.common import busiest_product, current


def filter_product(spark: SparkSession, tables_dir: str, product_id: str | None = None) -> DataFrame:
    p = product_id if product_id is not None else busiest_product(spark, tables_dir)
    return rv.filter_product(current(spark, tables_dir), p)


def filter_has_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.filter_has_body(current(spark, tables_dir))


def positive_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.positive_reviews(current(spark, tables_dir))


def negative_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.negative_reviews(current(spark, tables_dir))


def filter_multi_sentence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.filter_multi_sentence(current(spark, tables_dir))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.split_sentences(current(spark, tables_dir))


def count_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.count_sentences(current(spark, tables_dir))


def index_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.index_sentences(current(spark, tables_dir))


def split_sentences_with_abbreviations(spark: SparkSession, tables_dir: str,
                                       abbreviations=DEFAULT_ABBREVIATIONS) -> DataFrame:
    return st.index_sentences(current(spark, tables_dir), abbreviations=abbreviations)


def normalize_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.normalize_sentences(index_sentences(spark, tables_dir))


def tokenize_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.tokenize_words(normalize_sentences(spark, tables_dir))


def filter_empty_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.filter_empty_sentences(tokenize_words(spark, tables_dir))


def lookup_sentence_text(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Sentence text for each ``(review_id, sentence_pos)`` key of ``keys``."""
    return st.lookup_sentence_text(keys, current(spark, tables_dir))


# ---------------------------------------------------------------- result SQL (DuckDB)

_CUR = f"WITH {sq.CURRENT_REVIEWS}"
_SENTENCE_ROWS = f"""{_CUR}, idx AS (
  SELECT review_id, CAST(u.pos AS INTEGER) AS sentence_pos, u.sentence FROM cur,
       LATERAL (SELECT unnest({sq.sentences('review_body')}) AS sentence,
                       generate_subscripts({sq.sentences('review_body')}, 1) AS pos) u)"""

FILTER_PRODUCT_SQL = f"{_CUR} SELECT {sq.REVIEW_COLUMNS} FROM cur WHERE product_id = {sq.BUSIEST_PRODUCT}"
FILTER_HAS_BODY_SQL = f"{_CUR} SELECT {sq.REVIEW_COLUMNS} FROM cur WHERE review_body IS NOT NULL"
POSITIVE_REVIEWS_SQL = f"{_CUR} SELECT {sq.REVIEW_COLUMNS} FROM cur WHERE star_rating >= 4"
NEGATIVE_REVIEWS_SQL = f"{_CUR} SELECT {sq.REVIEW_COLUMNS} FROM cur WHERE star_rating <= 2"
FILTER_MULTI_SENTENCE_SQL = (f"{_CUR} SELECT {sq.REVIEW_COLUMNS} FROM cur "
                             f"WHERE len({sq.sentences('review_body')}) >= 2")
SPLIT_SENTENCES_SQL = f"{_CUR} SELECT review_id, {sq.sentences('review_body')} AS sentences FROM cur"
COUNT_SENTENCES_SQL = (f"{_CUR} SELECT review_id, CAST(len({sq.sentences('review_body')}) AS INTEGER) "
                       "AS n_sentences FROM cur")
INDEX_SENTENCES_SQL = f"{_SENTENCE_ROWS} SELECT * FROM idx"
NORMALIZE_SENTENCES_SQL = (f"{_SENTENCE_ROWS} SELECT review_id, sentence_pos, "
                           f"{sq.normalized('sentence')} AS normalized FROM idx")
TOKENIZE_WORDS_SQL = (f"{_SENTENCE_ROWS} SELECT review_id, sentence_pos, "
                      f"{sq.tokens(sq.normalized('sentence'))} AS tokens FROM idx")
FILTER_EMPTY_SENTENCES_SQL = (f"SELECT * FROM ({TOKENIZE_WORDS_SQL}) WHERE len(tokens) > 0")
