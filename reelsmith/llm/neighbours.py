"""Approximate nearest neighbours by largest inner product, with a permutation index."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsmith.session import scratch_path

#: Reference vectors, and how many of them, nearest first, represent a vector.
PIVOTS = 256
PREFIX = 48
#: Rows that pivots are chosen from.
SAMPLE = 4096
#: Rows of an inverted file, and queries that are looked up in it at a time.
BLOCK_ROWS = 16_384
QUERY_ROWS = 512
#: Vectors that are compared exactly for each query: this times the square root of the table's rows.
EFFORT = 15.0
#: Share of the largest footrule distance up to which vectors count as near-copies, which are all compared.
COPY_DISTANCE = 0.25


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Unit vectors whose angle to a query falls as their inner product with it grows.

    One more component fills every vector up to the length of the longest.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
    return np.column_stack([scaled, rest])


def spread(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different rows of ``sample``, passing over near-copies of earlier ones while others are left."""
    chosen, passed = [], []
    for i, row in enumerate(sample):
        if len(chosen) == count:
            break
        close = (sample[chosen] @ row).max() if chosen else -1.0
        (chosen if close < 0.95 else passed if close < 1 - 1e-9 else []).append(i)
    return sample[(chosen + passed)[:count]]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """For each row the numbers of its ``prefix`` nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix].astype(np.int16)


def inverted_file(orders: np.ndarray, pivots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pivot, the rows that list it and the places where they do."""
    rows, places = np.divmod(np.arange(orders.size), orders.shape[1])
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(orders.ravel(), minlength=pivots))[:-1]
    return list(zip(np.split(rows[by_pivot], ends), np.split(places[by_pivot], ends)))


def footrules(order: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], rows: int) -> np.ndarray:
    """Footrule distance of one pivot list to those of all rows; a missing pivot stands just after the last place.

    Only the files of the query's own pivots are read: a pivot that both lists
    hold at places ``i`` and ``j`` brings them closer than two lists without a
    common pivot by ``2 * (prefix - max(i, j))``.
    """
    prefix = len(order)
    found = [postings[pivot] for pivot in order]
    places = np.concatenate([np.maximum(there, here) for here, (_, there) in enumerate(found)])
    closer = np.bincount(np.concatenate([own for own, _ in found]), prefix - places, rows)
    return prefix * (prefix + 1) - 2 * closer


def search(rows: pd.DataFrame, queries: pd.DataFrame, kind: str, pivots: int, compared: int, k: int) -> Iterator[tuple[int, int, float]]:
    """``(query_id, vec_id, score)`` of the ``k`` best of ``rows`` for each of ``queries``, both sorted by id."""
    vectors = np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows), -1).astype(np.float64)
    orders = np.frombuffer(b"".join(rows["pivots"]), "<i2").reshape(len(rows), -1)
    postings, ids = inverted_file(orders, pivots), rows["vec_id"].to_numpy()
    copies = COPY_DISTANCE * orders.shape[1] * (orders.shape[1] + 1)
    for own, vector, order in zip(queries["vec_id"], queries["vector"], queries["pivots"]):
        far = footrules(np.frombuffer(order, "<i2"), postings, len(rows))
        limit = np.partition(far, compared)[compared] if compared < len(far) else np.inf
        near = np.flatnonzero((far <= max(limit, copies)) & (ids != own))
        # Summed row by row, so that equal vectors have equal scores.
        scores = np.add.reduce(vectors[near] * np.frombuffer(vector, kind).astype(np.float64), axis=1)
        for i in np.argsort(-scores, kind="stable")[:k]:
            yield own, ids[near[i]], scores[i]


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, pivots: int = PIVOTS, effort: float = EFFORT) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the largest inner product for each query.

    ``vectors`` holds ``vec_id`` and ``embedding``, an array of floats or doubles;
    ``queries`` says which rows are queries.  Every other row is a candidate.
    Equal scores go by smaller ``vec_id``.  Scores are exact, in double precision;
    which rows are compared is approximate.

    Rows without an id, and vectors that are null, zero, of another length than
    most or hold a null or non-finite component, take no part.  Of rows that
    share an id one counts, the same in every run.  Other columns are ignored,
    and an empty table gives an empty result.

    The index: up to ``pivots`` vectors, chosen from a sample of 4,096 rows, are
    broadcast, and every row is represented by its 48 nearest ones, in order.
    Rows are dealt at random to blocks of about 16,384.  Each block has an
    inverted file per pivot, from which queries, 512 at a time, get the footrule
    distance between their list and those of the rows.  Each block's share of
    the ``effort * sqrt(rows)`` closest rows, ties included, is compared exactly,
    and so are all near-copies of the query, however many there are.
    """
    spark = vectors.sparkSession
    element = vectors.schema["embedding"].dataType.elementType
    kind, code = ("<f4", "f") if isinstance(element, T.FloatType) else ("<f8", "d")
    id_kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>" if code == "f" else "array<double>").alias("embedding"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where("vec_id IS NOT NULL")
    size = rows.where("size(embedding) > 0").agg(F.mode(F.size("embedding"), True)).first()[0] or 0
    rows = rows.where(usable("embedding", size))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = rows.agg(F.count("*"), F.max(F.sqrt(squares))).first()
    schema = f"query_id {id_kind}, rank int, vec_id {id_kind}, score double"
    if not count:
        return spark.createDataFrame([], schema)
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id"), "embedding").limit(SAMPLE).collect()
    centres = spread(on_sphere(np.array([row[0] for row in sample], np.float64), longest), pivots)
    shared = spark.sparkContext.broadcast(centres)
    prefix = min(PREFIX, len(centres))

    def represent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            held = np.stack(batch.pop("embedding")).astype(kind)
            found = held.astype(np.float64)
            lists = nearest_pivots(on_sphere(found, longest), shared.value, prefix)
            # A query has no length to fill up: only its direction counts.
            flat = found / np.linalg.norm(found, axis=1, keepdims=True)
            asked = nearest_pivots(np.column_stack([flat, np.zeros(len(flat))]), shared.value, prefix)
            yield batch.assign(vector=[x.tobytes() for x in held], pivots=[x.tobytes() for x in lists],
                               query_pivots=[x.tobytes() if asks else None for x, asks in zip(asked, batch["asks"])])

    path = scratch_path(spark, "permutations")
    rows.mapInPandas(represent, f"vec_id {id_kind}, asks boolean, vector binary, pivots binary, query_pivots binary").write.parquet(path)
    index = spark.read.parquet(path)
    blocks = ceil(count / BLOCK_ROWS)
    groups = ceil(index.where("asks").count() / QUERY_ROWS)
    if not groups:
        return spark.createDataFrame([], schema)

    def dealt(parts: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(parts)).cast("int")

    def all_of(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    candidates = index.select(dealt(blocks, 1).alias("block"), all_of(groups).alias("group"), "vec_id", "vector", "pivots")
    asking = index.where("asks").select(
        all_of(blocks).alias("block"), dealt(groups, 2).alias("group"), "vec_id", "vector", F.col("query_pivots").alias("pivots"))
    # A block's number of rows varies, so its share is rounded up well.
    compared = ceil(1.1 * effort * sqrt(count) / blocks) + k

    def look_up(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held, asked = (side.sort_values(["vec_id", "vector"]).drop_duplicates("vec_id") for side in (held, asked))
        found = search(held, asked, kind, len(shared.value), compared, k) if len(held) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    best = candidates.groupBy("block", "group").cogroup(asking.groupBy("block", "group")).applyInPandas(
        look_up, f"query_id {id_kind}, vec_id {id_kind}, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
