"""What the words of reviews tell: which are abbreviations, and which are typical of a rating class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import BLANK_CLASS, lower
from revlens.operators.similarity import first_in_groups, join_groups
from revlens.session import stored

# Letters, with single periods between them and perhaps one at the end.
LETTERS_AND_PERIODS = r"^\p{L}++(?:\.\p{L}++)*+\.?$"
# Share of its occurrences in which an abbreviation is expected to have its period.
ABBREVIATION_PERIODS = 0.99


def learn_abbreviations(reviews: DataFrame, least_score: float = 0.3) -> DataFrame:
    """``(abbreviation, n_with_period, n_without_period, score)``: words that keep their period.

    The score compares how likely a word's periods are for an abbreviation and for any word of these
    reviews. Short words and inner periods speak for an abbreviation, and every occurrence without a
    period against it, the more the longer the word is. Abbreviations come in lower case and without
    the last period, as sentence splitting takes them.
    """
    pieces = reviews.select(F.explode(F.split("review_body", BLANK_CLASS + "+")).alias("piece"))
    pieces = pieces.where(F.col("piece").rlike(LETTERS_AND_PERIODS)).select(lower("piece").alias("piece"))
    ends = F.col("piece").endswith(".")
    counts = stored(pieces.groupBy(F.rtrim("piece", F.lit(".")).alias("abbreviation")).agg(
        F.count_if(ends).alias("a"), F.count_if(~ends).alias("b")))
    share = counts.agg(F.sum("a") / F.sum(F.col("a") + F.col("b"))).first()[0] or 0.0
    a, b = F.col("a"), F.col("b")
    inner = F.length("abbreviation") - F.length(F.replace("abbreviation", F.lit("."), F.lit("")))
    letters = (F.length("abbreviation") - inner).cast("double")
    with_period = a * F.log(ABBREVIATION_PERIODS / F.lit(share))
    without = F.when(b > 0, b * F.log((1 - ABBREVIATION_PERIODS) / (1 - F.lit(share)))).otherwise(0.0)
    score = 2 * (with_period + without) * (inner + 1) * F.exp(-letters) * F.pow(letters, -b)
    scored = counts.where(a > 0).select("abbreviation", a.alias("n_with_period"), b.alias("n_without_period"), score.alias("score"))
    return scored.where(F.col("score") >= least_score)


def typical_words(tokens: DataFrame, k: int = 10) -> DataFrame:
    """``(product_id, polarity, rank, word, n_class, n_other, score)``: the ``k`` words most typical of
    each rating class, for products with words in both.

    ``tokens`` has ``product_id``, ``polarity`` and the list ``tokens``. A word belongs to the class in
    which its share is greater. The score is the log-likelihood ratio of two shares against one.
    """
    words = tokens.select("product_id", "polarity", F.explode("tokens").alias("word"))
    positive = F.col("polarity") == "positive"
    counts = stored(words.groupBy("product_id", "word").agg(F.count_if(positive).alias("p"), F.count_if(~positive).alias("q")))
    totals = counts.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("p").alias("p_all"), F.sum("q").alias("q_all"))
    totals = stored(totals.where("p_all > 0 and q_all > 0"))
    rows = join_groups(counts, totals, ["product_id"], ["word"], row_bytes=64)
    # In decimals, as products of large counts exceed 64-bit integers.
    lean = F.expr("sign(cast(p as decimal(19)) * cast(q_all as decimal(19)) - cast(q as decimal(19)) * cast(p_all as decimal(19)))")
    expected = F.expr("(p + q) / (p_all + q_all)")

    def part(n: str, total: str) -> Column:
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / (expected * F.col(total)))).otherwise(0.0)

    rows = rows.select("product_id", "_part", "word", lean.alias("lean"), "p", "q", F.round(2 * (part("p", "p_all") + part("q", "q_all")), 6).alias("score"))
    more = F.col("lean") > 0
    rows = rows.where("lean <> 0").select(
        "product_id", "_part", F.when(more, "positive").otherwise("negative").alias("polarity"), "word", "score",
        F.when(more, F.col("p")).otherwise(F.col("q")).alias("n_class"), F.when(more, F.col("q")).otherwise(F.col("p")).alias("n_other"))
    ranked = first_in_groups(rows, ["product_id", "polarity"], [F.desc("score"), F.asc("word")], k)
    return ranked.select("product_id", "polarity", "rank", "word", "n_class", "n_other", "score")
