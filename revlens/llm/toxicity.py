"""Score texts for toxicity with a classifier that learns from confirmed toxic examples only.

Other text counts as unlabelled: most of it is clean, some of it toxic. The risk of calling
unlabelled text clean is therefore corrected by the share of toxic text, and never allowed below
zero, which would reward fitting single examples (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import arrays

SLOTS = 1 << 20
# Examples the classifier is fitted on, by smallest hash of their id; scoring covers every text.
TOXIC_EXAMPLES, UNLABELLED_EXAMPLES = 4_000, 12_000
FEATURES = 2_000
BEGINNINGS = (4, 5, 6)
# Letters of any language: ASCII letters and all bytes of characters beyond ASCII.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Classifier:
    slots: np.ndarray    # sorted feature slots
    weights: np.ndarray
    bias: float


def text_features(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every word and of how it begins, and each text's first one. Words are runs of
    letters, upper and lower case alike; beginnings catch inflected forms."""
    data, offsets = arrays.text_bytes(part.column("text"))
    data = arrays.LOWER[data]
    starts, ends, first = arrays.word_spans(data, offsets, _LETTER)
    ends = np.column_stack([ends, *(np.minimum(starts + n, ends) for n in BEGINNINGS)]).ravel()
    hashes = arrays.range_hashes(arrays.byte_values(data), np.repeat(starts, 1 + len(BEGINNINGS)), ends)
    return (hashes >> np.uint64(44)).astype(np.int64), first * (1 + len(BEGINNINGS))


def train(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Labels of 1 confirm toxic texts; the share of them among all labels estimates how much of the
    unlabelled text is toxic. Null labels and ids say nothing. Without any toxic example the
    classifier gives every text the estimated share.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counted = labels.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    share = (counted["toxic"] or 0) / max(1, counted["n"])
    # Where all labels are toxic, they say nothing about the share.
    prior = min(0.999, max(1e-3, share)) if share < 1 else 0.5
    order = F.xxhash64("doc_id")
    toxic = labels.where("toxic = 1").orderBy(order).limit(TOXIC_EXAMPLES).select("doc_id", F.lit(1).alias("toxic"))
    # Unlabelled text is a draw from all text, so confirmed examples can be in it as well.
    others = docs.select("doc_id").where("doc_id is not null").orderBy(order).limit(UNLABELLED_EXAMPLES)
    chosen = toxic.union(others.withColumn("toxic", F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in arrays.text_slices(batch):
                slots, first = text_features(part)
                sets = [np.unique(slots[a:b]).astype(np.int32).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("toxic"), pa.array(sets, pa.binary())], names=["toxic", "slots"])

    # At most 16,000 ids, so they fit a broadcast.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    # Copies of a text count once.
    examples = examples.mapInArrow(read, "toxic int, slots binary").distinct().toArrow()
    sets = [np.frombuffer(x.as_buffer(), np.int32) for x in examples["slots"]]
    return fit(sets, examples["toxic"].to_numpy().astype(bool), prior)


def fit(sets: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 400, rate: float = 0.1) -> Classifier:
    """Logistic classifier of slot sets under the non-negative risk, by Adam on all examples."""
    base = float(np.log(prior / (1 - prior)))
    if not toxic.any() or toxic.all():
        return Classifier(np.empty(0, np.int64), np.empty(0), base)
    n_toxic, n_other = int(toxic.sum()), int((~toxic).sum())
    # A few examples at a time: long texts have many slots, of which few are chosen.
    parts = [(i, sets[i:i + 500]) for i in range(0, len(sets), 500)]
    found = np.zeros((2, SLOTS))
    for i, part in parts:
        slots, of_toxic = np.concatenate(part), np.repeat(toxic[i:i + 500], [len(s) for s in part])
        found[0] += np.bincount(slots[~of_toxic], minlength=SLOTS)
        found[1] += np.bincount(slots[of_toxic], minlength=SLOTS)
    outside, inside = found[0] / n_other, found[1] / n_toxic
    # How frequent each word is in clean text: unlabelled text without its toxic share.
    in_clean = (outside - prior * inside) / (1 - prior)
    # Words much more frequent in toxic texts than chance explains.
    spread = np.sqrt((outside + 1 / n_other) * (1 / n_toxic + 1 / n_other))
    lead = np.where((inside * n_toxic >= 4) & (inside > 4 * in_clean), (inside - outside) / spread, 0)
    chosen = np.argsort(-lead)[:FEATURES]
    chosen = np.sort(chosen[lead[chosen] > 4])
    place = np.full(SLOTS, -1)
    place[chosen] = np.arange(len(chosen))
    known = []
    for i, part in parts:
        column = place[np.concatenate(part)]
        row = np.repeat(np.arange(i, i + len(part)), [len(s) for s in part])
        known.append((row[column >= 0], column[column >= 0]))
    rows, column = (np.concatenate(x) for x in zip(*known))
    weights, bias = np.zeros(len(chosen) + 1), base
    weights[-1] = bias
    first, second, average = (np.zeros_like(weights) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[column], len(sets)) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        # Risk of calling unlabelled text clean, less what its toxic share adds to it.
        clean = np.log1p(np.exp(np.clip(margin, -30, 30)))
        corrected = clean[~toxic].mean() - prior * clean[toxic].mean()
        slope = np.where(toxic, prior * (p - 1) / n_toxic, 0)
        negative = np.where(toxic, -prior * p / n_toxic, p / n_other)
        slope = slope + negative if corrected >= 0 else -negative
        gradient = np.append(np.bincount(column, slope[rows], len(chosen)), slope.sum()) + 1e-4 * np.append(weights[:-1], 0)
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        if 2 * step > steps:
            # The corrected risk hovers around zero in the end; the average settles.
            average += 2 * weights / steps
    return Classifier(chosen, average[:-1], float(average[-1]))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``docs`` with ``toxicity_score``: the probability that ``text`` is toxic, from 0 to 1.

    Every distinct word of the whole text counts once. Null and empty texts get the score of a
    text without known words. Other columns stay as they are; an earlier score is replaced.
    """
    docs = docs.drop("toxicity_score")
    weights = np.zeros(SLOTS, np.float32)
    weights[classifier.slots] = classifier.weights
    shared = docs.sparkSession.sparkContext.broadcast((weights, classifier.bias))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            for part in arrays.text_slices(batch):
                slots, first = text_features(part)
                known = np.flatnonzero(weights[slots])
                pairs = np.unique((np.searchsorted(first, known, side="right") - 1) * SLOTS + slots[known])
                margin = np.bincount(pairs // SLOTS, weights[pairs % SLOTS], part.num_rows) + bias
                scores = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "toxicity_score"])

    fields = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(rate, f"{fields}, toxicity_score double")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the labels, by doc_id, is held out to test with."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    classifier = train(docs.where(~held_out), labels.where(~held_out))
    scored = score(docs, classifier)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity_score").alias("score"),
                         (F.col("toxicity_score") >= 0.3).cast("int").alias("predicted"))
