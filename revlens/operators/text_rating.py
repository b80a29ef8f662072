"""Learn from rated reviews how positive and negative texts differ."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import sentence_tokens
from revlens.operators.embed import embed_with_word_vectors
from revlens.operators.reviews import polarity
from revlens.session import stored


def text_polarity(reviews: DataFrame, word_vectors: DataFrame, penalty: float = 0.005) -> DataFrame:
    """``review_id, product_id, star_rating, text_positive, contradiction`` of reviews with a known word.

    A logistic model tells positive from negative reviews by the mean vector of their words. Both classes
    weigh the same, however many reviews they have, and ``penalty`` times the squared weights keeps
    the model steady. ``text_positive`` is its probability that a text is positive, ``contradiction``
    the probability of the class opposite to the review's stars. Without reviews of both classes there is
    nothing to learn, and both are null.
    """
    keys = ["review_id", "product_id", "star_rating"]
    tokens = reviews.select(*keys, sentence_tokens("review_body").alias("tokens"))
    means = stored(embed_with_word_vectors(tokens, word_vectors, keys, known_only=True))
    texts = means.select(*keys, array_to_vector("vector").alias("features"), (polarity() == "positive").cast("double").alias("label"))
    positive, negative = texts.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not positive or not negative:
        nothing = F.lit(None).cast("double")
        return means.select(*keys, nothing.alias("text_positive"), nothing.alias("contradiction"))
    share = F.when(F.col("label") == 1, 0.5 / positive).otherwise(0.5 / negative) * (positive + negative)
    # The class halves its regularisation parameter.
    learner = LogisticRegression(weightCol="share", regParam=2 * penalty, standardization=False, maxIter=1000, tol=1e-13)
    model = learner.fit(texts.where("label is not null").withColumn("share", share))
    scored = model.transform(texts).withColumn("text_positive", F.get(vector_to_array("probability"), F.lit(1)))
    against = F.when(F.col("label") == 1, 1 - F.col("text_positive")).when(F.col("label") == 0, F.col("text_positive"))
    return scored.select(*keys, "text_positive", against.alias("contradiction"))
