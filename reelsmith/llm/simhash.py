"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelsmith.llm.components import connected_components
from reelsmith.session import scratch_path

#: Cuts of the 64 bits, lowest first.  Of three segments one differs by at most one bit
#: whenever the whole fingerprints differ by at most five.
CUTS = (0, 22, 43, 64)
MOST_BITS = 2 * (len(CUTS) - 1) - 1
HASH_SEED = 42
STEP = 255  # rows whose bits can be added up in a byte
#: Fingerprints under one key that are still compared in pairs; beyond it, shared centres cost less.
CROWDED = 4096


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned 64-bit fingerprint of a text; 0 for null and for texts without a word.

    A-Z are lower-cased, words lie between ASCII white space, and every run of
    ``shingle_words`` words counts as often as it occurs; a shorter text is one
    shingle.  A bit is set if more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype(">u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP):
        bits = np.unpackbits(hashes[at : at + STEP].view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``(doc_id, text_hash, fingerprint)``, the fingerprint as the signed long with the same bits."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([simhash(text, shingle_words) for text in batch["text"]], np.uint64)
            yield batch[["doc_id", "text_hash"]].assign(fingerprint=values.view(np.int64))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        score, f"doc_id {kind}, text_hash long, fingerprint long")


def segment_keys(prints: DataFrame) -> DataFrame:
    """Each fingerprint under 64 keys: a wildcard bit, and the other bits of its segment."""
    keys = [
        F.struct(F.lit(bit).alias("bit"), F.col("fingerprint").bitwiseAND(_signed(_mask(s) & ~(1 << bit))).alias("rest"))
        for s in range(len(CUTS) - 1) for bit in range(CUTS[s], CUTS[s + 1])
    ]
    return prints.select("node", "fingerprint", F.inline(F.array(*keys)))


def _mask(segment: int) -> int:
    return (1 << CUTS[segment + 1]) - (1 << CUTS[segment])


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes that join all fingerprints within ``max_bits`` bits of each other, directly or by others.

    ``prints`` holds ``(node, fingerprint)`` with distinct fingerprints.  Those
    that share a key with at most ``CROWDED`` others are compared in pairs
    (:func:`close_pairs`), those of fuller keys through shared centres
    (:func:`star_links`), so the work grows with the number of fingerprints and
    not with its square, however large a group of near-copies or the corpus is.
    """
    if not 0 < max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 1 to {MOST_BITS}")
    # The fingerprints of a key hold one of two values in its segment, so most corpora need no count by key.
    values = F.array(*(F.col("fingerprint").bitwiseAND(_signed(_mask(s))) for s in range(len(CUTS) - 1)))
    if prints.select(F.posexplode(values)).groupBy("pos", "col").count().where(F.col("count") > CROWDED // 2).isEmpty():
        return close_pairs(segment_keys(prints), max_bits)
    # The window needs the rows dealt and sorted as the join does, so it costs no shuffle.
    index = segment_keys(prints).withColumn("sharing", F.count("*").over(Window.partitionBy("bit", "rest")))
    crowd = index.where(F.col("sharing") > CROWDED).select("node", "fingerprint").distinct()
    return close_pairs(index.where(F.col("sharing") <= CROWDED), max_bits).unionByName(star_links(crowd, max_bits))


def star_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` that join the same fingerprints as all pairs within ``max_bits`` bits would.

    Two fingerprints are that close exactly if some 64-bit value, their centre,
    is within half of ``max_bits`` of both (rounded down for one of them, up for
    the other).  Each fingerprint is listed under all its centres, and under
    each centre linked to the smallest node that is within the smaller half.
    """
    inner = max_bits // 2
    flips = [sum(1 << bit for bit in bits) for size in range(max_bits - inner + 1) for bits in combinations(range(64), size)]
    flips = F.split(F.lit(",".join(str(_signed(flip)) for flip in flips)), ",").cast("array<bigint>")
    near = F.when(F.bit_count(F.col("flip")) <= inner, F.col("a"))
    return (
        prints.select(F.col("node").alias("a"), "fingerprint", F.explode(flips).alias("flip"))
        .select("a", "flip", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("centre"))
        .select("a", F.min(near).over(Window.partitionBy("centre")).alias("b"))
        .where("a <> b").distinct())


def close_pairs(index: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of nodes whose fingerprints differ by 1 to ``max_bits`` bits, each once.

    ``index`` holds distinct fingerprints under their keys.  The
    equality join meets a pair under several keys; it is kept only under the
    first segment that differs by at most one bit, and there with the wildcard
    on that bit (on the lowest bit if the segments are equal).

    The hint keeps Spark from broadcasting the index: it takes the 64 rows of a
    fingerprint for one, and would gather gigabytes in the driver.
    """
    diff = "(x.fingerprint ^ y.fingerprint)"
    first = []
    for s in range(len(CUTS) - 1):
        here = f"({diff} & {_signed(_mask(s))}L)"
        earlier = "".join(f" AND bit_count({diff} & {_signed(_mask(e))}L) > 1" for e in range(s))
        first.append(
            f"(x.bit >= {CUTS[s]} AND x.bit < {CUTS[s + 1]}{earlier} AND "
            f"({here} = shiftleft(1L, x.bit) OR ({here} = 0 AND x.bit = {CUTS[s]})))")
    return index.alias("x").hint("merge").join(
        index.alias("y"),
        F.expr(f"x.bit = y.bit AND x.rest = y.rest AND x.fingerprint < y.fingerprint "
               f"AND bit_count{diff} <= {max_bits} AND ({' OR '.join(first)})"),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text, ...)``.

    Documents link if their fingerprints differ by at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  ``fingerprint`` is 16 hexadecimal digits.  Null, empty and blank
    texts have fingerprint zero and link like any other.  Rows with a null
    ``doc_id`` take the component of their fingerprint and never name one.
    Other columns are ignored; an empty table gives an empty result.

    Equal fingerprints are reduced to their smallest ``doc_id`` before the
    search, so a text held by a third of all rows costs one index entry, and a
    pair is only ever made between different fingerprints.
    """
    return _grouped(docs, shingle_words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """:func:`fingerprints` with the ``component_id`` of each row."""
    path = scratch_path(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    linked = connected_components(links(groups.where("node IS NOT NULL"), max_bits))
    named = groups.join(linked, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` but for those whose group of near-duplicates has a smaller ``doc_id``.

    Rows are told apart by ``doc_id`` and text.  Those without an id go if their
    group holds any id.
    """
    later = _grouped(docs, shingle_words, max_bits).where("component_id IS NOT NULL AND NOT doc_id <=> component_id")
    later = later.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(later["_id"]) & (F.xxhash64(docs["text"]) == later["_hash"])
    return docs.join(later, same, "left_anti")
