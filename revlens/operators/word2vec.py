"""Word2Vec word vectors trained on review sentences, and sentence vectors from them."""

from __future__ import annotations

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Training settings: 10 dimensions, every word kept, window 5, one pass, step 0.025, seed 42.
VECTOR_SIZE = 10
MIN_COUNT = 0
WINDOW_SIZE = 5
MAX_ITER = 1
STEP_SIZE = 0.025
SEED = 42


def train_word2vec(
    tokenized: DataFrame,
    vector_size: int = VECTOR_SIZE,
    min_count: int = MIN_COUNT,
    window_size: int = WINDOW_SIZE,
    max_iter: int = MAX_ITER,
    step_size: float = STEP_SIZE,
    seed: int = SEED,
    num_partitions: int | None = None,
) -> Word2VecModel:
    """Fit on the ``tokens`` of ``tokenized`` in ``(review_id, sentence_pos)`` order.

    Trains in ``num_partitions`` tasks, by default as many as the session runs at once. The vectors
    depend on input order and partitioning, so they are repeatable only on the same data with the
    same number of tasks.
    """
    num_partitions = num_partitions or tokenized.sparkSession.sparkContext.defaultParallelism
    ordered = tokenized.select("review_id", "sentence_pos", "tokens").orderBy("review_id", "sentence_pos")
    w2v = Word2Vec(vectorSize=vector_size, minCount=min_count, windowSize=window_size,
                   maxIter=max_iter, stepSize=step_size, seed=seed, numPartitions=num_partitions,
                   inputCol="tokens", outputCol="_w2v")
    return w2v.fit(ordered.select("tokens"))


def word_table(model: Word2VecModel) -> DataFrame:
    """``(word, vector array<float>)``, one row per vocabulary word."""
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def sentence_vectors(tokenized: DataFrame, model: Word2VecModel) -> DataFrame:
    """Add ``vector``: the mean of the model's vectors of each token occurrence."""
    out = model.transform(tokenized)
    return out.withColumn("vector", vector_to_array("_w2v", "float64")).drop("_w2v")
