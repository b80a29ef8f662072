"""Cut the history of each product into periods of steady rating."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a further period costs, in variances of all ratings.
PERIOD_COST = 10
_SCHEMA = "product_id string, period int, first_date date, last_date date, n_reviews long, mean_rating double, change double"


def cheapest_periods(n: np.ndarray, stars: np.ndarray, squares: np.ndarray, cost: float) -> list[int]:
    """First day of each period in the cheapest division of days with ``n`` ratings, their sum and sum of squares.

    A period costs its squared distances from its mean and ``cost``. At equal cost, fewer periods
    win, then earlier starts. The best division is found for the last day, the last two and so on.
    """
    sums = [np.concatenate(([0], np.cumsum(x))) for x in (n, stars, squares)]
    days = len(n)
    best, periods, following = np.zeros(days + 1), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    for day in range(days - 1, -1, -1):
        n_in, stars_in, squares_in = (s[day + 1:] - s[day] for s in sums)
        total = squares_in - stars_in * stars_in / n_in + cost + best[day + 1:]
        equal = np.flatnonzero(total <= total.min() + 1e-9 * (1 + total.min()))
        end = day + 1 + equal[np.argmin(periods[day + 1 + equal])]
        best[day], periods[day], following[day] = total[end - day - 1], periods[end] + 1, end
    starts = [0]
    while following[starts[-1]] < days:
        starts.append(int(following[starts[-1]]))
    return starts


def rating_periods(reviews: DataFrame) -> DataFrame:
    """``product_id, period, first_date, last_date, n_reviews, mean_rating, change`` of reviews with a
    date and a rating; ``change`` is against the mean of the period before.

    Ratings are summed by product and day first, so what a task holds of a product grows with the days
    of its history and not with its reviews.
    """
    stars = F.col("star_rating").cast("long")
    rated = reviews.where("star_rating is not null and review_date is not null")
    days = rated.groupBy("product_id", "review_date").agg(F.count(F.lit(1)).alias("n"), F.sum(stars).alias("stars"), F.sum(stars * stars).alias("squares"))
    cost = PERIOD_COST * (rated.agg(F.var_pop("star_rating")).first()[0] or 0.0)

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for product in batch.to_pylist():
                dates = [d["review_date"] for d in product["days"]]
                n, stars, squares = (np.array([d[c] for d in product["days"]]) for c in ("n", "stars", "squares"))
                starts = cheapest_periods(n, stars, squares, cost)
                mean = None
                for period, (i, j) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
                    before, mean = mean, float(stars[i:j].sum() / n[i:j].sum())
                    rows.append((product["product_id"], period, dates[i], dates[j - 1], int(n[i:j].sum()), mean, None if before is None else mean - before))
            if rows:
                types = (pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["product_id", "period", "first_date", "last_date", "n_reviews", "mean_rating", "change"])

    histories = days.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("review_date", "n", "stars", "squares"))).alias("days"))
    return histories.mapInArrow(divide, _SCHEMA)
