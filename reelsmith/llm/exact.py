"""Exact duplicates found through a cuckoo-filter index of text digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.session import scratch_path

WHITE_SPACE = " \t\n\x0b\f\r"
SLOTS = 4  # in each bucket
KICKS = 200  # rounds of displacement before the index grows
LIVE = 200_000  # digests that one task keeps while it reads rows in any order
ROWS_PER_TASK = 1_000_000  # on average, where digests are summed up for good


class CuckooIndex:
    """A set of 32-byte digests with insertion and deletion, worked on in batches.

    Each digest has two buckets of four slots.  A slot holds a 16-bit tag,
    which answers most look-ups of unknown digests, and the number of the
    stored digest, against which every hit is verified: answers are exact.
    When displacement finds no free slot, the table doubles and is filled again
    from the stored digests.
    """

    def __init__(self, capacity: int = 1024) -> None:
        self.keys = np.empty((0, 4), np.uint64)
        self.live = np.empty(0, bool)
        self._clear(capacity)

    def _clear(self, capacity: int) -> None:
        self.buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.85))))
        self.tags = np.zeros((self.buckets, SLOTS), np.uint16)
        self.held = np.full((self.buckets, SLOTS), -1, np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tag = (keys[:, 1] & np.uint64(0xFFFF)).astype(np.uint16) | np.uint16(1)
        first = (keys[:, 0] & np.uint64(self.buckets - 1)).astype(np.int64)
        return tag, first, self._other(first, tag)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return bucket ^ ((tag.astype(np.int64) * 0x5BD1E995) & (self.buckets - 1))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each live digest, -1 for those not in the index."""
        tag, *buckets = self._places(keys)
        found = np.full(len(keys), -1, np.int64)
        for bucket in buckets:
            for slot in range(SLOTS):
                hit = np.flatnonzero((self.tags[bucket, slot] == tag) & (self.held[bucket, slot] >= 0))
                number = self.held[bucket[hit], slot]
                same = (self.keys[number] == keys[hit]).all(axis=1)
                found[hit[same]] = number[same]
        return found

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Add distinct digests that :meth:`find` doesn't know; returns their numbers."""
        numbers = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        self.live = np.concatenate([self.live, np.ones(len(keys), bool)])
        if self.live.sum() > 0.9 * self.buckets * SLOTS or not self._place(numbers):
            self._grow()
        return numbers

    def delete(self, numbers: np.ndarray) -> None:
        """Take live digests out; their slots are free again."""
        for bucket in self._places(self.keys[numbers])[1:]:
            for slot in range(SLOTS):
                here = self.held[bucket, slot] == numbers
                self.tags[bucket[here], slot], self.held[bucket[here], slot] = 0, -1
        self.live[numbers] = False

    def _grow(self) -> None:
        size = max(2 * self.buckets * SLOTS, int(2 * self.live.sum()))
        while True:
            self._clear(size)
            if self._place(np.flatnonzero(self.live)):
                return
            size *= 2

    def _place(self, numbers: np.ndarray) -> bool:
        tag, bucket, other = self._places(self.keys[numbers])
        for kick in range(KICKS):
            for _ in range(2 * SLOTS):  # one new digest per bucket and pass
                free = (self.held[bucket] < 0)
                room = np.flatnonzero(free.any(axis=1))
                _, one = np.unique(bucket[room], return_index=True)
                chosen = room[one]
                slot = free[chosen].argmax(axis=1)
                self.tags[bucket[chosen], slot], self.held[bucket[chosen], slot] = tag[chosen], numbers[chosen]
                rest = np.ones(len(numbers), bool)
                rest[chosen] = False
                numbers, tag, bucket = numbers[rest], tag[rest], self._other(bucket[rest], tag[rest])
                if not len(numbers):
                    return True
            _, one = np.unique(bucket, return_index=True)  # displace one digest from each full bucket
            slot = (numbers[one] + kick) % SLOTS
            full = self.held[bucket[one], slot] >= 0
            one, slot = one[full], slot[full]
            out_tag, out = self.tags[bucket[one], slot], self.held[bucket[one], slot]
            self.tags[bucket[one], slot], self.held[bucket[one], slot] = tag[one], numbers[one]
            numbers[one], tag[one] = out, out_tag
            bucket[one] = self._other(bucket[one], out_tag)
        return False


def _combine(batches: Iterator[pd.DataFrame], live: int | None) -> Iterator[pd.DataFrame]:
    """Sum up rows of ``(digest, keep_chars, keep_id, group_size)`` by digest.

    With ``live``, digests seen once so far leave the index (and are passed on
    as they are) whenever it holds more than that many: a digest may then come
    out several times, and memory stays bounded.
    """
    index, state = CuckooIndex(), pd.DataFrame({"keep_chars": [], "keep_id": [], "group_size": []}, dtype="int64")

    def leave(numbers: np.ndarray) -> pd.DataFrame:
        return state.loc[numbers].assign(digest=[key.tobytes() for key in index.keys[numbers]])

    for batch in batches:
        if batch.empty:
            continue
        keys = np.frombuffer(b"".join(batch["digest"]), np.uint64).reshape(-1, 4)
        _, first, inverse = np.unique(keys.view("V32").ravel(), return_index=True, return_inverse=True)
        numbers = index.find(keys[first])
        new = numbers < 0
        numbers[new] = index.insert(keys[first[new]])
        rows = batch[["keep_chars", "keep_id", "group_size"]].set_axis(numbers[inverse])
        rows = pd.concat([state.loc[numbers[~new]], rows]).rename_axis("number").reset_index()
        best = rows.sort_values(["number", "keep_chars", "keep_id"], ascending=[True, False, True]).drop_duplicates("number")
        best = best.set_index("number").assign(group_size=rows.groupby("number")["group_size"].sum())
        state = pd.concat([state.drop(index=numbers[~new]), best])
        if live and len(state) > live:
            single = state.index[state["group_size"] == 1].to_numpy()
            out = single if len(state) - len(single) <= live else state.index.to_numpy()
            yield leave(out)
            index.delete(out)
            state = state.drop(index=out)
            if len(index.keys) > 8 * live:  # forget the digests that left
                kept = state.index.to_numpy()
                old, index = index, CuckooIndex(2 * live)
                state = state.set_axis(index.insert(old.keys[kept]))
    if len(state):
        yield leave(state.index.to_numpy())


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its ASCII white space, in hexadecimal; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs(doc_id, text, ...)``.

    Texts are equal if they are identical without ASCII white space.  Of equal
    texts the one with the most characters stays, then the one with the
    smallest ``doc_id``.  Null texts count as empty, and empty texts equal each
    other.  ``doc_id`` is an integer; rows that repeat an id with an equal text
    share its fate, and a null id stays only if its whole group has none.  An
    empty table gives an empty result.

    Each task first sums up its own rows in a :class:`CuckooIndex`, so a text
    that fills a third of the table reaches the next step as a few rows; then
    digests are dealt to tasks by hash and summed up for good.  There are as many
    of these tasks as the rows need, so that each one's index fits in memory.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "digests")
    docs.select(
        "doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("chars"),
        F.unhex(text_digest(F.col("text"))).alias("digest")).write.parquet(path)
    digests = spark.read.parquet(path)
    last = F.lit(2**63 - 1)
    entries = digests.select("digest", F.col("chars").alias("keep_chars"),
                             F.coalesce(F.col("doc_id").cast("long"), last).alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    schema = "digest binary, keep_chars long, keep_id long, group_size long"
    local = entries.mapInPandas(lambda batches: _combine(batches, LIVE), schema)
    tasks = max(spark.sparkContext.defaultParallelism, 1 + digests.count() // ROWS_PER_TASK)
    groups = local.repartition(tasks, "digest").mapInPandas(lambda batches: _combine(batches, None), schema)
    keep = F.when(F.col("keep_id") != last, F.col("keep_id")).cast(docs.schema["doc_id"].dataType)
    return digests.join(groups.select("digest", keep.alias("keep_id"), "group_size"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps.

    Rows are told apart by ``doc_id`` and text, so a different text that repeats
    the id of a dropped one stays.
    """
    dropped = exact_duplicates(docs).where("NOT kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_digest")).distinct()
    same = docs["doc_id"].eqNullSafe(dropped["_id"]) & (text_digest(docs["text"]) == dropped["_digest"])
    return docs.join(dropped, same, "left_anti")
