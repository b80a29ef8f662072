"""Scores of customers and products that depend on each other through the reviews between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import stored

# Scores count as found when no equation is off by more than this, for each unit of its weight.
TOLERANCE = 1e-10
# Reviews that a customer's strictness and a product's quality each start with, all of them average.
PRIOR_REVIEWS = 5
BAD_REASONS = ("spam", "abuse", "incentivized")


def settle(nodes: DataFrame, links: DataFrame, share: float) -> DataFrame:
    """``(node, score)`` that fulfil one equation for each node.

    ``nodes`` has ``node, weight, target``, ``links`` has ``node, via, via_weight, n``. A node's weight
    times its score, less ``share`` times what it gets back over its links, is its target. Over a
    link it gets, ``n`` times, the sum of all scores linked to ``via`` divided by ``via_weight``.

    Conjugate gradients find the scores. A step is two joins and two sums over the links, written
    out, and only sums over all nodes reach the driver.
    """
    state = nodes.select("node", "weight", F.lit(0.0).alias("score"), F.col("target").cast("double").alias("off"),
                         (F.col("target") / F.col("weight")).alias("step"))
    measure = (F.sum(F.col("off") ** 2 / F.col("weight")).alias("size"), F.max(F.abs(F.col("off") / F.col("weight"))).alias("most"))
    size, most = state.agg(*measure).first()
    while most is not None and most > TOLERANCE:
        shared = links.join(state.select("node", "step"), "node").groupBy("via").agg((F.sum(F.col("n") * F.col("step")) / F.max("via_weight")).alias("shared"))
        back = links.join(shared, "via").groupBy("node").agg(F.sum(F.col("n") * F.col("shared")).alias("back"))
        state = stored(state.join(back, "node").withColumn("change", F.col("weight") * F.col("step") - share * F.col("back")).drop("back"))
        length = size / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.withColumns({"score": F.col("score") + length * F.col("step"), "off": F.col("off") - length * F.col("change")}).drop("change")
        before = size
        size, most = state.agg(*measure).first()
        state = state.withColumn("step", F.col("off") / F.col("weight") + size / before * F.col("step"))
    return state.select("node", "score")


def adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """``product_id, n_reviews, mean_rating, adjusted_rating`` of reviews with a customer and a rating.

    A rating is explained by the mean of all, the customer's habit and the product's quality. Habits
    and qualities are those that leave the least squares, with ``PRIOR_REVIEWS`` times their own
    squares added, so few reviews move a product little. Null is a product of its own.
    """
    reviews = reviews.where("customer_id is not null and star_rating is not null")
    # Keys in a struct also join where they are null.
    pairs = stored(reviews.groupBy(F.struct("product_id").alias("node"), F.col("customer_id").alias("via"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("stars")))
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        return reviews.select("product_id", F.lit(0).cast("long").alias("n_reviews"), F.lit(0.0).alias("mean_rating"), F.lit(0.0).alias("adjusted_rating"))
    above = F.sum("stars") - mean * F.sum("n")
    habits = pairs.groupBy("via").agg((F.sum("n") + PRIOR_REVIEWS).alias("via_weight"), above.alias("above"))
    links = stored(pairs.join(habits, "via"))
    products = stored(links.groupBy("node").agg(
        F.sum("n").alias("n_reviews"), (F.sum("stars") / F.sum("n")).alias("mean_rating"), (F.sum("n") + PRIOR_REVIEWS).alias("weight"),
        (above - F.sum(F.col("n") * F.col("above") / F.col("via_weight"))).alias("target")))
    scores = settle(products, links.select("node", "via", "via_weight", "n"), share=1.0)
    return products.join(scores, "node").select("node.product_id", "n_reviews", "mean_rating", (mean + F.col("score")).alias("adjusted_rating"))


def suspicion(reviews: DataFrame, removals: DataFrame) -> DataFrame:
    """``customer_id, n_reviews, n_bad, suspicion`` of every customer with a review.

    Half of a customer's suspicion is the share of their reviews taken down for one of
    ``BAD_REASONS``. The other half is the mean suspicion around the products they review, where a
    product has the mean suspicion of its reviews' customers.
    """
    reason = F.lower(F.regexp_replace("reason", r"(?U)^\s+|\s+$", ""))
    bad = removals.where(reason.isin(*BAD_REASONS)).select("review_id", F.lit(1).alias("bad")).distinct()
    reviews = reviews.where("customer_id is not null").join(bad, "review_id", "left")
    pairs = stored(reviews.groupBy(F.col("customer_id").alias("node"), F.struct("product_id").alias("via"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count("bad").alias("n_bad")))
    links = stored(pairs.join(pairs.groupBy("via").agg(F.sum("n").alias("via_weight")), "via").select("node", "via", "via_weight", "n"))
    customers = stored(pairs.groupBy("node").agg(F.sum("n").alias("weight"), F.sum("n_bad").alias("n_bad")).withColumn("target", F.col("n_bad") / 2))
    scores = settle(customers, links, share=0.5)
    return customers.join(scores, "node").select(F.col("node").alias("customer_id"), F.col("weight").alias("n_reviews"), "n_bad",
                                                 F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("suspicion"))
