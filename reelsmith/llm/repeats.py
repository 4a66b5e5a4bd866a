"""Removal of long word sequences that occur earlier in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from reelsmith.llm.blocks import pack, unpack
from reelsmith.session import scratch_path

#: Characters of text whose suffixes one group holds, and suffixes that a task sorts at a time.
GROUP_CHARACTERS = 8_000_000
SORTED_AT_ONCE = 2_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
CHECK_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
#: Names a node of the suffix tree by 96 bits: trillions of different windows stay apart.
NODE = np.dtype([("path", "<u8"), ("check", "<u4")])
PLACES = "docs binary, starts binary, places long"
#: Bits that the ids of documents with repeats are hashed to, and how many of them travel in one row.
MARKS = 1 << 26
PAGE_BITS = 15


def _suffixes(text: str | None, depth: int) -> np.ndarray:
    """One hash per suffix of at least ``depth`` words: that of its first ``depth`` words.

    It names the node that the suffix reaches at that depth of the suffix tree.
    """
    words = (text or "").encode("utf-8", "replace").split()
    if len(words) < depth:
        return np.empty(0, NODE)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    path, check = np.zeros((2, len(words) - depth + 1), np.uint64)
    for k in range(depth):
        path = path * BASE + hashes[k : k + len(path)]
        check = check * CHECK_BASE + hashes[k : k + len(path)]
    nodes = np.empty(len(path), NODE)
    nodes["path"] = (path ^ path >> np.uint64(32)) * BASE
    nodes["check"] = check >> np.uint64(32)
    return nodes


def _later(nodes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split suffixes into the first of each node, and those that start later than it."""
    path, check = (np.ascontiguousarray(nodes[part]) for part in NODE.names)
    order = np.lexsort((starts, docs, path))
    if ((np.diff(path[order]) == 0) & (np.diff(check[order]) != 0)).any():  # different nodes with one path hash: rare
        order = np.lexsort((starts, docs, check, path))
    path, check, docs, starts = path[order], check[order], docs[order], starts[order]
    first = np.ones(len(nodes), bool)
    first[1:] = (path[1:] != path[:-1]) | (check[1:] != check[:-1])
    lead = np.maximum.accumulate(np.where(first, np.arange(len(nodes)), 0))
    later = (docs != docs[lead]) | (starts != starts[lead])
    return order[first], order[later]


def _place_block(docs: np.ndarray, starts: np.ndarray) -> dict:
    """Suffix positions as one row; they must be in order, so that steps between them are small."""
    return {"docs": pack(np.diff(docs, prepend=0)), "starts": pack(np.diff(starts, prepend=np.int32(0))), "places": len(docs)}


def _places(row) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(unpack(row.docs, row.places, "i8")), np.cumsum(unpack(row.starts, row.places, "i4"), dtype=np.int32)


def _dealt(docs: np.ndarray, starts: np.ndarray, groups: int) -> Iterator[dict]:
    """Positions of repeated suffixes, in blocks by a hash of their document."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    to = (docs.view(np.uint64) * BASE >> np.uint64(33)) % np.uint64(groups)
    for group in np.unique(to):
        mine = to == group
        yield {"group": int(group), "nodes": None, **_place_block(docs[mine], starts[mine])}


def repeated_spans(docs: DataFrame, depth: int = 20) -> DataFrame:
    """``(doc_id, starts, ends)``: word ranges whose every ``depth``-word window occurs earlier.

    The corpus is treated as one suffix tree cut at ``depth`` words.  Suffixes
    are split into groups that fit in memory by the path of their first words;
    in a group, those that end in one node share ``depth`` words or more, and
    all but the first of them in order of ``doc_id`` and position repeat it.

    A task first sorts its own suffixes and sends on only the first of each
    node, so a passage that a third of the documents share reaches its group
    once per task.  Suffixes travel in packed blocks of about ten bytes each.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    groups = 1 + (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // GROUP_CHARACTERS

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[tuple[int, np.ndarray]] = []

        def send() -> pd.DataFrame:
            kept.sort(key=lambda part: part[0])
            nodes = np.concatenate([part for _, part in kept])
            ids = np.repeat(np.array([i for i, _ in kept], np.int64), [len(part) for _, part in kept])
            starts = np.concatenate([np.arange(len(part), dtype=np.int32) for _, part in kept])
            kept.clear()
            first, later = _later(nodes, ids, starts)
            first.sort()
            to = (nodes["path"][first] >> np.uint64(32)) % np.uint64(groups)
            out = list(_dealt(ids[later], starts[later], groups))
            for part in np.split(by_group := np.argsort(to, kind="stable"), np.flatnonzero(np.diff(to[by_group])) + 1):
                if len(part):
                    group, part = int(to[part[0]]), first[part]
                    out.append({"group": group, "nodes": nodes[part].tobytes(), **_place_block(ids[part], starts[part])})
            return pd.DataFrame(out, columns=["group", "nodes", "docs", "starts", "places"])

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                part = _suffixes(text, depth)
                if len(part):
                    kept.append((doc_id, part))
                    size += len(part)
                if size >= SORTED_AT_ONCE:
                    yield send()
                    size = 0
        if kept:
            yield send()

    def match(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        known, new = blocks[blocks["nodes"].isna()], blocks[blocks["nodes"].notna()]
        out = [{**row._asdict()} for row in known.itertuples(index=False)]
        if len(new):
            ids, starts = map(np.concatenate, zip(*map(_places, new.itertuples(index=False))))
            _, later = _later(np.frombuffer(b"".join(new["nodes"]), NODE), ids, starts)
            out += _dealt(ids[later], starts[later], groups)
        return pd.DataFrame(out, columns=["group", "docs", "starts", "places"])

    def spans(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
        ids, starts = map(np.concatenate, zip(*map(_places, blocks.itertuples(index=False))))
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        # A span goes on while the next window starts inside it or right behind it.
        opens = np.ones(len(ids), bool)
        opens[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + depth)
        closes = np.append(opens[1:], True)
        found = pd.DataFrame({"doc_id": ids[opens], "starts": starts[opens], "ends": starts[closes] + depth})
        return found.groupby("doc_id", as_index=False).agg(list)

    blocks = rows.mapInPandas(local, f"group long, nodes binary, {PLACES}")
    repeated = blocks.groupBy("group").applyInPandas(match, f"group long, {PLACES}")
    path = scratch_path(spark, "repeats")
    repeated.groupBy("group").applyInPandas(spans, "doc_id long, starts array<int>, ends array<int>").write.parquet(path)
    return spark.read.parquet(path)


def _may_repeat(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with ``repeats``, which is true for all documents in ``spans`` and false for nearly all others.

    Only the marks are broadcast, 8 MB at most.  Where they fill up, it is true
    for more of the others.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    page, place = F.shiftright(slot, PAGE_BITS), slot % (1 << PAGE_BITS)
    marks = spans.groupBy(page.alias("page")).agg(F.bitmap_construct_agg(place).alias("marks"))
    held = F.conv(F.hex(F.substring("marks", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    repeats = F.coalesce(F.getbit(held, (place % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(marks), page == F.col("page"), "left").select(*docs.columns, repeats.alias("repeats"))


def remove_repeats(docs: DataFrame, depth: int = 20) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` for every row of ``docs(doc_id, text, ...)``.

    Removed is every word in a run of ``depth`` words that also starts earlier:
    in a document with a smaller ``doc_id``, or earlier in the same one.
    ``text`` holds the words that stay, joined by single spaces.  Words lie
    between ASCII white space and count as they are.

    ``doc_id`` is an integer that names one text: rows that repeat an id and
    text are treated alike and don't remove each other.  Rows with a null id
    neither lose words nor take part in the comparison.  Null and empty texts
    come out empty; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, depth)
    texts = _may_repeat(docs.select("doc_id", "text"), spans)
    # The spans grow with the corpus: never broadcast them, and don't sort texts to join them.
    spans = spans.withColumnRenamed("doc_id", "span_id").hint("shuffle_hash")
    cuts = texts.where("repeats").join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "starts", "ends")
    # Other texts stay where they are read: shuffling them would cost as much disk as the corpus takes.
    whole = texts.where("NOT repeats").select("doc_id", "text", *(F.lit(None).cast("array<int>").alias(name) for name in ("starts", "ends")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, words_in, removed = [], [], []
            for text, starts, ends in zip(batch.pop("text"), batch.pop("starts"), batch.pop("ends")):
                words = (text or "").encode("utf-8", "replace").split()
                total = len(words)
                for start, end in reversed(list(zip(starts, ends))) if starts is not None else ():
                    del words[start:end]
                texts.append(b" ".join(words).decode("utf-8"))
                words_in.append(total)
                removed.append(total - len(words))
            yield batch.assign(text=texts, n_words=words_in, n_removed=removed)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return cuts.unionByName(whole).mapInPandas(
        cut, f"doc_id {kind}, text string, n_words long, n_removed long")
