"""Films that the same people like."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.operators.ranks import with_positions
from reelsmith.session import python_batches, staged

#: Films of one shelf; a task counts the pairs of two shelves at a time, in a table of this many rows and columns.
SHELF = 6_000
#: Tasks that count pairs, at most; with more pairs of shelves a task takes several, one after the other.
MOST_TASKS = 2_000
#: Pairs of one user on two shelves that are counted together with those of other users.
FEW_PAIRS = 256
#: Users whose places a task takes in at once: at most 24 MB.
BATCH_ROWS = 1_000
#: Films ranked at a time, and others of which only the best is looked at first.
STRIP, GROUP = 64, 32

PAIRS = "kaggle_id long, similar_id long, common_users long, similarity double"


def count_pairs(common: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Add 1 to ``common[a, b]`` for each user, ``a`` of their ``left`` places and ``b`` of their ``right`` ones."""
    (a, a_from, a_size), (b, b_from, b_size) = (
        (side.flatten().to_numpy(), np.cumsum(sizes) - sizes, sizes)
        for side in (left, right) for sizes in [side.value_lengths().to_numpy().astype(np.int64)])
    pairs, width = a_size * b_size, common.shape[1]
    many = pairs > FEW_PAIRS
    # One product of matrices counts users who like much of both shelves; it costs as much as so many single pairs.
    most = pairs > max(FEW_PAIRS, width * width // 256)
    if pairs[most].sum() > width * width // 2:
        many &= ~most
        users = np.flatnonzero(most)
        tables = []
        for found, starts, sizes in ((a, a_from, a_size), (b, b_from, b_size)):
            tables.append(np.zeros((len(users), width), np.float32))
            for row, user in zip(tables[-1], users):
                row[found[starts[user] : starts[user] + sizes[user]]] = 1
        for start in range(0, width, 256):
            common[start : start + 256] += (tables[0][:, start : start + 256].T @ tables[1]).astype(np.int32)
    for user in np.flatnonzero(many):
        rows = a[a_from[user] : a_from[user] + a_size[user]]
        common[rows[:, None], b[b_from[user] : b_from[user] + b_size[user]]] += 1
    few = np.flatnonzero(pairs <= FEW_PAIRS)
    pairs = pairs[few]
    user = np.repeat(few, pairs)
    rows, columns = np.divmod(np.arange(len(user)) - np.repeat(np.cumsum(pairs) - pairs, pairs), b_size[user])
    np.add.at(common.reshape(-1), a[a_from[user] + rows].astype(np.int64) * width + b[b_from[user] + columns], 1)


def nearest(common: np.ndarray, own: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray],
            places: int) -> Iterator[pa.RecordBatch]:
    """The ``places`` most similar ``others`` of each ``own`` film with common users; equal ones by lower id.

    Both are ``(ids, likers)`` in the order of ids, for the rows and columns of ``common``.
    """
    (ids, likers), (other_ids, other_likers) = own, others
    columns, wide = len(other_ids), ceil(len(other_ids) / GROUP) * GROUP
    similarity = np.zeros((STRIP, wide))
    for start in range(0, len(ids), STRIP):
        both = common[start : min(start + STRIP, len(ids)), :columns].astype(np.float64, order="C")
        found = similarity[: len(both)]
        np.divide(both, likers[start : start + STRIP, None] + other_likers - both, out=found[:, :columns])
        # The best of each group are films too, so none below the last place among them can be chosen.
        best = found.reshape(len(both), -1, GROUP).max(axis=2)
        least = np.partition(best, -places, axis=1)[:, -places, None] if best.shape[1] > places else 0.0
        row, column = np.nonzero((found >= least) & (found > 0))
        value = found[row, column]
        order = np.lexsort((column, -value, row))
        row, column, value = row[order], column[order], value[order]
        chosen = np.arange(len(row)) - np.searchsorted(row, row) < places
        row, column, value = row[chosen], column[chosen], value[chosen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[start + row]), pa.array(other_ids[column]), pa.array(both[row, column].astype(np.int64)), pa.array(value)],
            ["kaggle_id", "similar_id", "common_users", "similarity"])


def nearest_on_shelves(width: int, places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows sorted by ``low`` and ``high``: the nearest films of both shelves on the other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, current, films = np.zeros((width, width), np.int32), None, {}

        def finish() -> Iterator[pa.RecordBatch]:
            if current is None:
                return
            low, high = current
            if low == high:
                np.fill_diagonal(common, 0)
                yield from nearest(common, films[low], films[low], places)
            else:
                yield from nearest(common, films[low], films[high], places)
                yield from nearest(common.T, films[high], films[low], places)

        for batch in batches:
            low, high = batch["low"].to_numpy(), batch["high"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])]) if len(low) else []
            for start, end in zip(starts, [*starts[1:], len(low)]):
                if current != (low[start], high[start]):
                    yield from finish()
                    common.fill(0)
                    current, films = (low[start], high[start]), {}
                part = batch.slice(start, end - start)
                cards = part.filter(part["shelf"].is_valid())
                for shelf, ids, likers in zip(cards["shelf"].to_pylist(), cards["ids"], cards["likers"]):
                    films[shelf] = ids.values.to_numpy(), likers.values.to_numpy()
                users = part.filter(part["shelf"].is_null())
                count_pairs(common, users["a"], users["b"])
        yield from finish()

    return run


def similar_films(ratings: DataFrame, films: DataFrame, places: int = 10, liked: float = 4.0) -> DataFrame:
    """``(kaggle_id, rank, similar_id, common_users, similarity)``: the films most liked by the same users.

    ``ratings`` holds one row per ``userId`` and ``movieId``, of which those of at
    least ``liked`` count; ``films`` holds ``kaggle_id``, repeats and nulls ignored.
    The similarity of two films is the share of users liking both among those
    liking either.  Equal ones go by lower ``similar_id``.

    Films stand on shelves of at most ``SHELF``.  What a user likes on two shelves
    goes to the task that counts the pairs of these two, and only the nearest
    films of each leave it.  So memory is bounded, and no pair of films is
    shuffled for each user who likes both.
    """
    ids = films.where("kaggle_id IS NOT NULL").select(F.col("kaggle_id").alias("film")).distinct()
    likes = ratings.where(F.col("rating") >= liked).select("userId", F.col("movieId").alias("film"))
    likes = staged(likes.join(ids, "film", "left_semi"), "likes")
    numbered = staged(with_positions(likes.groupBy("film").agg(F.count("*").alias("likers")), "film"), "liked_films")
    count = numbered.count()
    shelves = max(1, ceil(count / SHELF))
    # Neighbours in the order of ids stand on different shelves, and each shelf is in that order.
    numbered = numbered.select("film", "likers", (F.col("position") % shelves).cast("int").alias("shelf"),
                               F.floor(F.col("position") / shelves).cast("short").alias("place"))
    liked_places = staged(likes.join(numbered, "film").groupBy("userId", "shelf").agg(F.array_sort(F.collect_list("place")).alias("places")), "places")
    pairs = liked_places.select("userId", F.col("shelf").alias("low"), F.col("places").alias("a")).join(
        liked_places.select("userId", F.col("shelf").alias("high"), F.col("places").alias("b")), "userId").where("low <= high").drop("userId")
    card = F.array_sort(F.collect_list(F.struct("place", "film", "likers"))).alias("card")
    cards = numbered.groupBy("shelf").agg(card).select(
        "shelf", F.col("card.film").alias("ids"), F.col("card.likers").alias("likers"), F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))).alias("other"))
    cards = cards.select(F.least("shelf", "other").alias("low"), F.greatest("shelf", "other").alias("high"), "shelf", "ids", "likers")
    number = (F.col("high").cast("long") * (F.col("high") + 1) / 2 + F.col("low")).cast("long")
    tasks = min(MOST_TASKS, shelves * (shelves + 1) // 2)
    dealt = pairs.unionByName(cards, allowMissingColumns=True).repartitionById(tasks, (number % tasks).cast("int")).sortWithinPartitions("low", "high")
    with python_batches(likes.sparkSession, most_rows=BATCH_ROWS):
        near = staged(dealt.mapInArrow(nearest_on_shelves(ceil(count / shelves), places), PAIRS), "near_films")
    order = Window.partitionBy("kaggle_id").orderBy(F.desc("similarity"), "similar_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places).select(
        "kaggle_id", "rank", "similar_id", "common_users", "similarity")
