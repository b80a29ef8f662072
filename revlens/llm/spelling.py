"""Group spelling variants: words that differ by one character, found among permuterm rotations.

Every word gets an end mark and is written in all its rotations. A word and another one with one
character replaced have rotations that agree up to that character, the last one; if the character
is missing instead, the shorter word's whole rotation is that common prefix. So rotations are
grouped by what is left without their last character, together with the whole rotations. A group
holds one word for each letter at one place, which keeps it as small as the alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A word is taken for a variant of a near one that is so many times as frequent.
FORM_RATIO = 10
_END = "$"


def letter_runs(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``(doc_id, word)``: every run of letters of ``text``, A to Z in lower case.

    Runs below ``least_length`` and null texts give no row.
    """
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least_length},}}"), F.lit(0))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", capitals, capitals.lower()))


def group_variants(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for ``words`` (``word``), one row for each occurrence.

    Words of ``least_length`` characters that occur ``least_count`` times take part. ``n_near`` counts
    those one inserted, deleted or replaced character away. ``form`` is the most frequent of them, the
    first in code-point order of equals, if it is at least ``FORM_RATIO`` times as frequent as the
    word; else null. ``root`` follows forms to the last one. Nulls don't count; no words give no rows.
    """
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where(F.col("n") >= least_count), "word-counts")
    near = _near_words(counts).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    best_n = -F.col("best.minus_n")
    is_form = best_n >= FORM_RATIO * F.col("n")
    formed = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"), F.when(is_form, best_n).alias("form_n"))
    formed = stored(formed, "word-forms")
    roots = _roots(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, best)``: near words by place of the edit, with the best as ``(-n, word)``."""
    member = F.struct((-F.col("n")).alias("minus_n"), F.col("word"))
    places = F.posexplode(F.sequence(F.lit(0), F.length("word")))
    rotated = counts.select(member.alias("member"), "word", places.alias("before", "_"))
    tail = F.expr("substring(word, before + 1)")
    head = F.expr("substring(word, 1, before)")
    last = F.expr("substring(word, before, 1)")
    whole = rotated.select(F.concat(tail, F.lit(_END), head).alias("rotation"), "member", F.lit("whole").alias("role"))
    # Taking out any letter of a run of equal ones gives the same word; only the first counts there.
    role = F.when(last == F.expr("substring(word, before - 1, 1)"), "repeated").otherwise("single")
    role = F.when(F.col("before") == 1, "single").otherwise(role)
    short = rotated.where("before > 0").select(
        F.concat(tail, F.lit(_END), F.expr("substring(word, 1, before - 1)")).alias("rotation"), "member", role.alias("role"))
    groups = whole.union(short).groupBy("rotation").agg(F.array_sort(F.collect_list(F.struct("member", "role"))).alias("members"))
    return groups.where(F.size("members") > 1).select(
        F.explode(F.transform("members", lambda m: _neighbours(m, F.col("members")))).alias("near")
    ).select("near.*").where("n_near > 0")


def _neighbours(one: Column, members: Column) -> Column:
    """How many members of a group are near ``one``, and the first of them."""
    def near(other: Column) -> Column:
        replaced = (one["role"] != "whole") & (other["role"] != "whole")
        left_out = ((one["role"] == "whole") & (other["role"] == "single")) | ((one["role"] == "single") & (other["role"] == "whole"))
        return (one["member"]["word"] != other["member"]["word"]) & (replaced | left_out)

    found = F.filter(members, near)
    return F.struct(one["member"]["word"].alias("word"), F.size(found).alias("n_near"), F.get(found, F.lit(0))["member"].alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms`` (``word``, ``root``), each followed to the last.

    Every round doubles the steps taken. Forms grow in frequency, so there are no circles.
    """
    roots = stored(forms, "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        following = roots.join(further, "root", "left")
        if following.where("next is not null").limit(1).count() == 0:
            return roots
        roots = stored(following.select("word", F.coalesce("next", "root").alias("root")), "word-roots")
