"""What films probably earned, learned from those whose revenue is known."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strength of the pull of every slope towards 0, in films.
RIDGE = 3.0
#: Estimates stay between 1 dollar and e to this power.
LARGEST_LOG = 30.0


def _features() -> list[Column]:
    """Numbers that speak for a film's revenue, 0 and a flag standing for unknown ones; the first is constant."""
    known = [F.when(F.col(name) > 0, F.log(F.col(name).cast("double"))) for name in ("budget", "runtime", "vote_count", "popularity")]
    year = F.year("release_date").cast("double") - 2000
    parts = [F.lit(1.0)]
    for value in (*known, year, F.col("vote_average") - 5):
        parts += [F.coalesce(value, F.lit(0.0)), F.when(value.isNull(), 1.0).otherwise(0.0)]
    return parts


def revenue_estimates(movies: DataFrame) -> DataFrame:
    """``(kaggle_id, revenue, estimated_revenue)`` for every film of ``movies``.

    The logarithm of revenue is fitted by ridge regression on budget, running
    time, votes, popularity and year.  A film of known revenue gets the estimate
    that the other films alone would give it, so such films test the estimates.
    Only sums of products, a few hundred numbers, leave the executors.

    Of a film's rows the highest value of each column counts; revenue and budget
    are unknown unless above 0.  An estimate is null only if no other film's
    revenue is known.  Rows without an id are ignored.
    """
    columns = ("revenue", "budget", "runtime", "vote_count", "popularity", "vote_average", "release_date")
    films = movies.where("kaggle_id IS NOT NULL").groupBy("kaggle_id").agg(*(F.max(name).alias(name) for name in columns))
    films = films.withColumn("revenue", F.when(F.col("revenue") > 0, F.col("revenue"))).select(
        "kaggle_id", "revenue", F.array(*_features()).alias("x"), F.log("revenue").alias("y")).checkpoint()

    size = len(_features())
    x = [F.get("x", F.lit(i)) for i in range(size)]
    pairs = [(i, k) for i in range(size) for k in range(i, size)]
    sums = films.where("y IS NOT NULL").agg(
        F.count("*"), *(F.sum(x[i] * x[k]) for i, k in pairs), *(F.sum(value * F.col("y")) for value in x)).first()
    known = sums[0]
    if not known:
        return films.select("kaggle_id", "revenue", F.lit(None).cast("double").alias("estimated_revenue"))
    products, right = np.zeros((size, size)), np.array(sums[1 + len(pairs):])
    for (i, k), value in zip(pairs, sums[1:]):
        products[i, k] = products[k, i] = value
    spread = np.diag(products) / known - (products[0] / known) ** 2
    inverse = np.linalg.inv(products + RIDGE * np.diag([0.0, *np.maximum(spread[1:], 1e-3)]))

    def weighted(weights: np.ndarray) -> Column:
        return F.aggregate(F.zip_with("x", F.array(*map(F.lit, weights.tolist())), lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part)

    fitted = films.withColumn("fit", weighted(inverse @ right)).withColumn("own", F.aggregate(
        F.zip_with("x", F.array(*map(weighted, inverse)), lambda a, b: a * b), F.lit(0.0), lambda total, part: total + part))
    # Without its own revenue, the fit moves away from it by its leverage; the only known film has nothing else to go by.
    others = F.col("fit") - F.col("own") / (1 - F.col("own")) * (F.col("y") - F.col("fit")) if known > 1 else F.lit(None).cast("double")
    estimate = F.when(F.col("y").isNull(), F.col("fit")).otherwise(others)
    within = F.when(estimate.isNotNull(), F.greatest(F.lit(0.0), F.least(estimate, F.lit(LARGEST_LOG))))
    return fitted.select("kaggle_id", "revenue", F.exp(within).alias("estimated_revenue"))
