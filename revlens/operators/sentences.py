"""Sentence-level tables: split, index, normalise and tokenize review bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import text


def split_sentences(reviews: DataFrame, abbreviations: Sequence[str] = ()) -> DataFrame:
    """``(review_id, sentences)``, one row per review."""
    return reviews.select("review_id", text.split_sentences("review_body", abbreviations).alias("sentences"))


def count_sentences(reviews: DataFrame) -> DataFrame:
    """``(review_id, n_sentences)``; null for a null body, 0 for a blank one."""
    return reviews.select("review_id", text.count_sentences("review_body").alias("n_sentences"))


def filter_multi_sentence(reviews: DataFrame, min_sentences: int = 2) -> DataFrame:
    """Reviews with at least ``min_sentences`` sentences; null bodies drop out."""
    return reviews.where(text.has_sentences("review_body", min_sentences))


def index_sentences(
    reviews: DataFrame,
    keep: Sequence[str] = (),
    abbreviations: Sequence[str] = (),
) -> DataFrame:
    """One row per sentence: ``(*keep, review_id, sentence_pos, sentence)``, positions from 1.

    ``keep`` carries review columns such as ``product_id`` along with each sentence.
    """
    exploded = reviews.select(
        *keep, "review_id",
        F.posexplode_outer(text.split_sentences("review_body", abbreviations)).alias("p", "sentence"))
    return _positioned(exploded, keep)


def _positioned(exploded: DataFrame, keep: Sequence[str]) -> DataFrame:
    """1-based positions, dropping the empty row an outer explode gives a review without
    sentences. The outer form keeps the optimizer from adding a filter before the explode
    that would split every body a second time."""
    return exploded.where(F.col("p").isNotNull()).select(
        *keep, "review_id", (F.col("p") + 1).cast("int").alias("sentence_pos"), "sentence")


def explode_sentences(reviews: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Like ``index_sentences`` for a table that already holds a ``sentences`` array."""
    exploded = reviews.select(*keep, "review_id", F.posexplode_outer("sentences").alias("p", "sentence"))
    return _positioned(exploded, keep)


def normalize_sentences(sentences: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return sentences.select(*keep, "review_id", "sentence_pos", text.normalize("sentence").alias("normalized"))


def tokenize_words(normalized: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return normalized.select(*keep, "review_id", "sentence_pos", text.tokenize("normalized").alias("tokens"))


def with_tokens(sentences: DataFrame) -> DataFrame:
    """Add ``tokens`` to a sentence table, keeping every other column."""
    return sentences.withColumn("tokens", text.sentence_tokens("sentence"))


def filter_empty_sentences(tokenized: DataFrame) -> DataFrame:
    """Drop sentences left without tokens; positions are not renumbered.

    Where there is the text, a search for the first character of a word decides. A filter on the tokens
    would make Spark take every sentence apart twice.
    """
    return tokenized.where(text.has_words("sentence") if "sentence" in tokenized.columns else F.size("tokens") > 0)


def lookup_sentence_text(keys: DataFrame, reviews: DataFrame) -> DataFrame:
    """Resolve ``(review_id, sentence_pos)`` keys to sentence text, null when there is none.

    The distinct keys join the reviews they name; only those bodies are split again.
    """
    wanted = keys.select("review_id", F.col("sentence_pos").cast("int").alias("sentence_pos")).distinct()
    bodies = reviews.join(wanted.select("review_id").distinct(), "review_id", "left_semi").select(
        "review_id", text.split_sentences("review_body").alias("sentences"))
    found = wanted.join(bodies, "review_id", "left")
    pos = F.col("sentence_pos")
    sentence = F.when(pos >= 1, F.try_element_at("sentences", pos))
    return found.select("review_id", "sentence_pos", sentence.alias("sentence"))
