"""Find credentials in text: known formats first, then strings that look random.

Known formats are patterns. For everything else two character Markov models decide, one of random
strings and one of ordinary words and identifiers: each gives the chance of every character after
the one before it, and a run whose log-likelihood ratio is high enough counts as a secret. The
models learn from labelled samples. All of it is Spark SQL, one pass over the text for the search.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Runs are compared with random strings from this length on.
LEAST_LENGTH = 16
# Natural log of how much likelier a run must be as a random string: about 1000 to 1.
LEAST_EVIDENCE = 7.0
# Documents, about, from which the models learn; which ones is up to a hash of each.
TRAINING_DOCUMENTS = 5_000

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
LEAST_VALUE = 8
# A known format, or else a run of at least so many characters as group 3.
OTHERWISE = f"{ASSIGN}|{ACCESS}|{HEX}|([A-Za-z0-9+/_-]{{%d,}}={{0,2}})"
# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"
_CODES = 128
# Different characters in a run, its end included.
_CHARACTERS = 68
# Elements in a block of a running sum.
_BLOCK = 500


def running_sum(numbers: Column) -> Column:
    """For each element of an array of bigint, the sum of those before it.

    Sums grow block by block, as appending to one long array would copy it for each element.
    """
    def last(sums: Column) -> Column:
        return F.element_at(sums, -1)

    def sums_of(block: Column, before: Column) -> Column:
        return F.aggregate(block, F.array(before), lambda sums, n: F.concat(sums, F.array(last(sums) + n)))

    zero = F.lit(0).cast("bigint")
    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda start: F.slice(numbers, start, F.lit(_BLOCK)))
    sums = F.aggregate(blocks, F.array(F.array(zero)), lambda done, block: F.concat(done, F.array(sums_of(block, last(last(done))))))
    # Each block's sums begin with all before it and end with the next block's first.
    return F.flatten(F.transform(F.slice(sums, 2, F.size(sums)), lambda s: F.slice(s, F.lit(1), F.size(s) - 1)))


def with_spans(docs: DataFrame, kind: str, pattern: str, kept: Callable[[Column], Column] | None = None,
               group: int = 0) -> DataFrame:
    """Add the column ``kind``: where ``pattern`` matches ``text``, in code points.

    ``kept`` decides from a match's ``group`` whether it is listed.
    """
    column = F.lit(pattern)
    found = {"_matches": F.regexp_extract_all("text", column, F.lit(0))}
    if kept is not None:
        found["_values"] = F.regexp_extract_all("text", column, F.lit(group))
    docs = docs.withColumns(found)
    lengths = F.transform("_matches", lambda m: F.length(m).cast("bigint"))
    gaps = F.transform(F.split("text", pattern, -1), lambda gap: F.length(gap).cast("bigint"))
    # Most texts have no match; they need no second look.
    docs = docs.withColumns({"_lengths": lengths, "_gaps": F.when(F.size("_matches") > 0, gaps)})
    docs = docs.withColumn("_gaps", F.slice("_gaps", F.lit(1), F.size("_lengths")))
    docs = docs.withColumn("_before", running_sum(F.zip_with("_gaps", "_lengths", lambda gap, length: gap + length)))
    starts = F.zip_with("_before", "_gaps", lambda before, gap: before + gap)
    spans = F.zip_with(starts, "_lengths", lambda start, length: F.struct(
        start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (start + length).alias("end")))
    if kept is not None:
        spans = F.filter(F.zip_with(spans, "_values", lambda span, value: F.when(kept(value), span)), lambda span: span.isNotNull())
    spans = F.when(F.size("_matches") > 0, spans).otherwise(F.array()).cast(_SPANS)
    return docs.withColumn(kind, spans).drop("_matches", "_values", "_lengths", "_gaps", "_before")


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``(value, secret)`` from texts: long values with digits in a known format against all other
    words and identifiers of four characters or more."""
    pattern = F.lit(OTHERWISE % 4)
    found = docs.select(F.explode(F.arrays_zip(*(
        F.regexp_extract_all("text", pattern, F.lit(group)).alias(name)
        for group, name in enumerate(("match", "keyword", "assigned", "other")))))).select("col.*")
    value = F.when(F.col("other") != "", F.col("other")).when(F.col("keyword") != "", F.col("assigned")).otherwise(F.col("match"))
    found = found.select(value.alias("value"), (F.col("other") == "").alias("secret"))
    return found.where("not secret or (length(value) >= 16 and value rlike '[0-9]')")


def transitions(value: Column) -> Column:
    """A number for each pair of neighbouring characters, the ends of the value included."""
    codes = F.transform(F.split(value, ""), F.ascii)
    return F.zip_with(F.array_prepend(codes, F.lit(32)), F.array_append(codes, F.lit(32)), lambda a, b: a * _CODES + b)


def train(samples: DataFrame) -> list[float]:
    """For each pair of characters, the log-likelihood ratio of the second after the first in random
    strings and in ordinary ones.

    ``samples`` has ``value`` and ``secret``; rows with nulls and characters beyond ASCII don't count.
    Without samples of a kind, all characters are equally likely there.
    """
    words = samples.where("value is not null and secret is not null and value not rlike '[^ -~]'").groupBy("value", "secret").count()
    pairs = words.select("secret", "count", F.explode(transitions(F.col("value"))).alias("pair"))
    pairs = pairs.groupBy("pair").agg(*(F.sum(F.when(F.col("secret") == secret, F.col("count")).otherwise(0)).alias(name)
                                        for name, secret in (("random", True), ("ordinary", False))))
    # A fixed table of all pairs, so that a pair's number is its place.
    every = samples.sparkSession.range(_CODES * _CODES).select(F.col("id").cast("int").alias("pair")).join(pairs, "pair", "left")
    after = Window.partitionBy(F.floor(F.col("pair") / _CODES))

    def chance(name: str) -> Column:
        n = F.coalesce(F.col(name), F.lit(0))
        return (n + 0.5) / (F.sum(n).over(after) + 0.5 * _CHARACTERS)

    every = every.select("pair", F.log(chance("random") / chance("ordinary")).alias("weight"))
    ordered = F.array_sort(F.collect_list(F.struct("pair", "weight")))
    return every.agg(F.transform(ordered, lambda p: p["weight"])).first()[0]


def find_secrets(docs: DataFrame, model: list[float], least_evidence: float = LEAST_EVIDENCE) -> DataFrame:
    """``(doc_id, spans)``: every secret as ``(start, kind, end)``, in code points, by start.

    ``kind`` is an index into ``KINDS``. Each row of ``docs`` (``doc_id``, ``text``) gives a row; null
    and empty texts have no secrets. ``model`` comes from ``train``. Random strings are sought
    between the known formats.
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_spans(found, "assign", ASSIGN, lambda value: F.length(value) >= LEAST_VALUE, group=2)
    found = with_spans(found, "access", ACCESS)
    found = with_spans(found, "hex", HEX)
    weights = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")   # folded into a constant

    def looks_random(value: Column) -> Column:
        evidence = F.aggregate(transitions(value), F.lit(0.0), lambda total, pair: total + F.element_at(weights, pair + 1))
        return (value != "") & (evidence >= least_evidence)

    found = with_spans(found, "random", OTHERWISE % LEAST_LENGTH, looks_random, group=3)
    return found.select("doc_id", F.array_sort(F.concat(*KINDS)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with models learned from a part of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    share = TRAINING_DOCUMENTS / max(1, docs.count())
    learned = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    found = find_secrets(docs, train(labelled_samples(learned)))
    known = F.filter("spans", lambda s: s["kind"] < KINDS.index("random"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
