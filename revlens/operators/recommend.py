"""Predict how customers would rate products, and find those they would rate highest.

A prediction is the mean rating, plus a number for the customer and one for the product, plus the dot
product of a vector of each. All are learned by alternating least squares: with the products fixed,
every customer is a small equation of their own, and the other way round.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.vectors import dot, norm
from revlens.session import join_checked, stored

LENGTH = 10
ROUNDS = 6
# What squares cost beside squared errors. Elements of vectors cost more the more ratings they are learned
# from, so that they only follow tastes that many share, and are 0 where there are none.
PENALTY = 10.0
PENALTY_PER_RATING = 0.5
# Ratings from which on a customer's or product's are added up where they are.
MANY = 1000
# Products that customers are compared with at a time.
BLOCK = 4096


def split_last(ratings: DataFrame, least: int = 3) -> tuple[DataFrame, DataFrame]:
    """``ratings`` without and with only the last one, by ``(loaded_at, review_id)``, of every customer with ``least`` or more."""
    last = ratings.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("loaded_at", "review_id")).alias("last"))
    held_out = stored(last.where(F.col("n") >= least).select("last.review_id"))
    return ratings.join(held_out, "review_id", "left_anti"), ratings.join(held_out, "review_id", "left_semi")


def _fit(ratings: DataFrame, side: str, others: DataFrame) -> DataFrame:
    """``(side, number, vector)`` that leave the least squares, given those of the ``others`` they rate or are rated by.

    Sums of products are all that an equation needs. They take more room than a few ratings do, so only those with
    ``MANY`` ratings or more, marked in ``many_<side>``, are added up before the shuffle. Sums are in double precision,
    the vectors that are moved in single precision.
    """
    other = next(c for c in others.columns if c not in ("number", "vector"))
    pairs = [(i, j) for i in range(LENGTH + 1) for j in range(i + 1)]

    def joined(some: DataFrame) -> DataFrame:
        rows = join_checked(some.select(side, other, "above"), others, other, row_bytes=8 * LENGTH + 64)
        return rows.select(side, (F.col("above") - F.col("number")).alias("y"), "vector")

    def added(rows: DataFrame) -> DataFrame:
        x = [F.lit(1.0), *(F.get("vector", F.lit(i)).cast("double") for i in range(LENGTH))]
        rows = rows.select(side, "y", *(e.alias(f"x{i}") for i, e in enumerate(x)))
        sums = rows.groupBy(side).agg(*(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}_{j}") for i, j in pairs),
                                      *(F.sum(F.col(f"x{i}") * F.col("y")).alias(f"t{i}") for i in range(LENGTH + 1)))
        return sums.select(side, F.array(*(f"s{i}_{j}" for i, j in pairs)).alias("s"), F.array(*(f"t{i}" for i in range(LENGTH + 1))).alias("t"))

    many = F.col(f"many_{side}")
    sums = added(joined(ratings.where(~many)).repartition(side)).unionByName(added(joined(ratings.where(many))))
    low, high = np.array(pairs).T
    of_vectors = np.diag([0.0] + [PENALTY_PER_RATING] * LENGTH)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            squares = np.empty((n, LENGTH + 1, LENGTH + 1))
            squares[:, low, high] = squares[:, high, low] = _matrix(batch.column("s"), len(pairs))
            squares += PENALTY * np.eye(LENGTH + 1) + squares[:, :1, :1] * of_vectors   # the first element counts ratings
            found = np.linalg.solve(squares, _matrix(batch.column("t"), LENGTH + 1)[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays([batch.column(side), pa.array(found[:, 0]), pa.array(list(found[:, 1:].astype(np.float32)), pa.list_(pa.float32()))],
                                             names=[side, "number", "vector"])

    return stored(sums.mapInArrow(solve, f"{side} {dict(ratings.dtypes)[side]}, number double, vector array<float>"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def learn_tastes(ratings: DataFrame) -> tuple[float | None, DataFrame, DataFrame]:
    """The mean of ``star_rating``, and ``(key, number, vector)`` of all customers and of all products with ratings."""
    mean = ratings.agg(F.avg("star_rating")).first()[0]
    ratings = stored(ratings.select("customer_id", "product_id", (F.col("star_rating") - F.lit(mean)).alias("above")))
    for side in ("customer_id", "product_id"):
        # At most one row for every MANY ratings.
        many = ratings.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MANY).select(side, F.lit(True).alias(f"many_{side}"))
        ratings = ratings.join(F.broadcast(many), side, "left").fillna(False, [f"many_{side}"])
    ratings = stored(ratings)
    # Vectors start at numbers from -0.5 to 0.5 that depend on the product alone, so runs agree.
    start = F.array(*(F.pmod(F.xxhash64("product_id", F.lit(i)), F.lit(1001)) / 1000 - 0.5 for i in range(LENGTH)))
    products = stored(ratings.select("product_id").distinct().select("product_id", F.lit(0.0).alias("number"), start.cast("array<float>").alias("vector")))
    for _ in range(ROUNDS):
        customers = _fit(ratings, "customer_id", products)
        products = _fit(ratings, "product_id", customers)
    return mean, *(found.withColumn("vector", F.col("vector").cast("array<double>")) for found in (customers, products))


def best_products(mean: float, customers: DataFrame, products: DataFrame, known: DataFrame, k: int = 10) -> DataFrame:
    """``(customer_id, rank, product_id, predicted_rating)``: the ``k`` products with the highest predictions for each
    customer, without the pairs in ``known``; ties by product_id.

    Products come in blocks, those first that could add most to any customer's prediction. A customer is done
    once nothing in later blocks can reach their ``k``-th best, so few are compared with all products.
    """
    longest = customers.agg(F.max(norm("vector"))).first()[0] or 0.0
    products = stored(products.withColumn("most", F.col("number") + longest * norm("vector")))
    known = stored(known.select("customer_id", "product_id").distinct())
    left = customers.withColumn("best", F.array().cast("array<struct<rating:double,product_id:string>>"))
    schema = "customer_id long, number double, vector array<double>, best array<struct<rating:double,product_id:string>>, done boolean"
    rest, finished = products, []
    while True:
        block = rest.orderBy(F.desc("most"), "product_id").limit(BLOCK).collect()
        if not block:
            break
        last = block[-1]
        rest = products.where((F.col("most") < last["most"]) | ((F.col("most") == last["most"]) & (F.col("product_id") > last["product_id"])))
        block.sort(key=lambda p: p["product_id"])
        names = [p["product_id"] for p in block]
        numbers, vectors = np.array([p["number"] for p in block]), np.array([p["vector"] for p in block])
        places = known.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "product_id string, place int")
        # At most one place for each product of the block.
        seen = known.join(F.broadcast(places), "product_id").groupBy("customer_id").agg(F.collect_list("place").alias("seen"))

        def compare(batches: Iterator[pa.RecordBatch], most=last["most"], names=names, numbers=numbers, vectors=vectors) -> Iterator[pa.RecordBatch]:
            for batch in (whole.slice(i, 256) for whole in batches for i in range(0, whole.num_rows, 256)):
                own = batch.column("number").to_numpy()
                # Rounded, so that equal predictions are equal in every block.
                ratings = np.round(mean + own[:, None] + numbers + _matrix(batch.column("vector"), LENGTH) @ vectors.T, 9)
                for row, places in zip(ratings, batch.column("seen").to_pylist()):
                    row[places or []] = -np.inf
                least = np.partition(ratings, -k, axis=1)[:, -k] if len(names) > k else np.full(len(own), -np.inf)
                best, done = [], []
                for row, bar, found, number in zip(ratings, least, batch.column("best").to_pylist(), own):
                    places = np.flatnonzero((row >= bar) & (row > -np.inf))
                    places = places[np.argsort(-row[places], kind="stable")[:k]]
                    found += [{"rating": float(row[i]), "product_id": names[i]} for i in places]
                    found = sorted(found, key=lambda p: (-p["rating"], p["product_id"]))[:k]
                    best.append(found)
                    done.append(len(found) == k and found[-1]["rating"] > mean + number + most + 1e-8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("customer_id"), batch.column("number"), batch.column("vector"),
                     pa.array(best, pa.list_(pa.struct([("rating", pa.float64()), ("product_id", pa.string())]))), pa.array(done, pa.bool_())],
                    names=["customer_id", "number", "vector", "best", "done"])

        compared = stored(left.join(seen, "customer_id", "left").mapInArrow(compare, schema))
        finished.append(compared.where("done"))
        left = compared.where("not done").drop("done")
        if left.isEmpty():
            break
    ranked = reduce(DataFrame.unionByName, [left, *(f.drop("done") for f in finished)])
    ranked = ranked.select("customer_id", F.posexplode("best").alias("place", "p"))
    return ranked.select("customer_id", (F.col("place") + 1).alias("rank"), "p.product_id", F.col("p.rating").alias("predicted_rating"))


def recommend(reviews: DataFrame, k: int = 10) -> DataFrame:
    """``(customer_id, rank, product_id, predicted_rating)``: for every customer with a rating the ``k`` products they would
    probably rate highest, among rated ones that they haven't reviewed.

    Each customer's last rating is not learned from if they have three or more. Its prediction is returned
    with a null rank, to judge the others by.
    """
    reviews = stored(reviews.where("customer_id is not null").select("review_id", "customer_id", "product_id", "star_rating", "loaded_at"))
    learned, held_out = split_last(reviews.where("star_rating is not null"))
    mean, customers, products = learn_tastes(learned)
    if mean is None:
        return reviews.select("customer_id", F.lit(0).alias("rank"), "product_id", F.lit(0.0).alias("predicted_rating")).limit(0)
    best = best_products(mean, customers, products, reviews, k)
    guessed = held_out.select("customer_id", "product_id").join(customers.withColumnsRenamed({"number": "c", "vector": "v"}), "customer_id")
    guessed = guessed.join(products, "product_id", "left")
    taste = F.coalesce(F.col("number") + dot("v", "vector"), F.lit(0.0))
    return best.union(guessed.select("customer_id", F.lit(None).cast("int"), "product_id", F.lit(mean) + F.col("c") + taste))
