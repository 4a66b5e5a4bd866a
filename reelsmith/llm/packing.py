"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelsmith.llm.blocks import pack, unpack
from reelsmith.session import scratch_path

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENT_END = 1
#: Tokens of a document that are dealt at a time, and rounds that one task fills.
PIECE = 256
ROUNDS = 256
TOKENS_AT_ONCE = 4_000_000


@lru_cache(maxsize=1)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file; special tokens' names are ordinary text to it."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def patient_tokenizer(vocabulary_file: str) -> Tokenizer:
    """The same vocabulary in a library that is slower but takes any text."""
    found = Tokenizer.from_file(vocabulary_file)
    found.encode_special_tokens = True
    return found


def token_ids(text: str, ranks_file: str) -> np.ndarray:
    """The ids of a text; of one with a white-space run too long for the fast library, by the other one.

    That one reads the file of the same name that ends in ``.json``.
    """
    try:
        return tokenizer(ranks_file).encode_to_numpy(text, disallowed_special=())
    except ValueError:
        return np.array(patient_tokenizer(os.path.splitext(ranks_file)[0] + ".json").encode(text, add_special_tokens=False).ids)


def tokenised(docs: DataFrame, ranks_file: str) -> DataFrame:
    """``(row, doc_id, source, tokens, packed)``: token ids with the end mark, compressed."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.append(token_ids(text or "", ranks_file), DOCUMENT_END).astype("<u4")
                   for text in batch.pop("text")]
            yield batch.assign(tokens=[len(x) for x in ids], packed=[pack(x) for x in ids])

    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", "source")}
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text").mapInPandas(
        encode, f"row long, doc_id {kinds['doc_id']}, source {kinds['source']}, tokens long, packed binary")


def schedule(lengths: DataFrame, length: int = 2048, shares: Mapping[str, float] | None = None) -> DataFrame:
    """Deal documents to sequences: ``(row, start, length, sequence_id, offset)`` per piece.

    ``lengths`` holds ``(row, source, tokens)``, ``row`` unique, in the order in
    which each source's queue is served.  Deficit round-robin: in every round
    each source earns its share of a sequence in tokens and sends pieces of up
    to 256 tokens while its balance lasts; what is left, or overdrawn by part
    of a piece, is carried to the next round.  As every queue is full from the
    start, the round in which a piece goes out follows from the tokens queued
    before it and the share alone: ``floor((before + phase * piece) / earned)``.
    So balances carry over from task to task without one task waiting for
    another.  ``phase`` is a fraction fixed by the source's name that keeps
    small sources from all sending in the same round.

    Rounds are filled into sequences in order.  A task fills 256 rounds; only
    its last sequence may be short.  Sources with a share of 0 follow when all
    others have ended.
    """
    lengths = lengths.select("row", F.struct("source").alias("queue"), "tokens", F.shiftright("row", 33).alias("block"))
    blocks = lengths.groupBy("queue", "block").agg(F.sum("tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "queue", "block", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before_block"),
        F.sum("tokens").over(Window.partitionBy("queue")).alias("queued"))
    total = lengths.agg(F.sum("tokens")).first()[0] or 0
    share = F.col("queued") / F.lit(float(total or 1))
    if shares:
        if min(shares.values()) < 0:
            raise ValueError("shares can't be negative")
        scale = sum(shares.values()) or 1.0
        for source, value in shares.items():
            share = F.when(F.col("queue.source") == source, F.lit(value / scale)).otherwise(share)
    blocks = blocks.withColumn("earned", share * length).withColumn("starts", F.lit(0))
    if shares and not all(shares.values()):
        ended = blocks.where("earned > 0").agg(F.max(F.col("queued") / F.col("earned"))).first()[0] or 0
        blocks = blocks.withColumn("starts", F.when(F.col("earned") > 0, 0).otherwise(int(ended) + 1)).withColumn(
            "earned", F.when(F.col("earned") > 0, F.col("earned")).otherwise(float(length)))
    before = Window.partitionBy("queue", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    phase = (F.pmod(F.xxhash64("queue.source"), F.lit(1024)) + 0.5) / 1024
    piece = F.least(F.lit(PIECE), F.col("tokens") - F.col("start"))
    pieces = (
        lengths.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
        .join(blocks, ["queue", "block"])
        .select("row", "tokens", (F.col("before") + F.col("before_block")).alias("before"), phase.alias("phase"),
                "earned", "starts",
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(PIECE).cast("long"))).alias("start"))
        .select("row", "start", piece.alias("length"), "phase",
                (F.col("starts") + F.floor((F.col("before") + F.col("start") + F.col("phase") * piece) / F.col("earned"))).alias("round"))
        .withColumn("task", F.floor(F.col("round") / ROUNDS))
    )
    filled = Window.partitionBy("task").orderBy("round", "phase", "row", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = pieces.select("row", "start", "length", "task", F.coalesce(F.sum("length").over(filled), F.lit(0)).alias("at"))
    room = F.least(F.col("length"), length - F.col("at") % length)

    def part(start, size, at):
        return F.struct((F.col("start") + start).alias("start"), size.alias("length"),
                        (F.shiftleft("task", 32) + F.floor(at / length)).alias("sequence_id"), (at % length).alias("offset"))

    parts = F.array(part(F.lit(0), room, F.col("at")), part(room, F.col("length") - room, F.col("at") + room))
    return placed.select("row", F.inline(parts)).where("length > 0")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, length: int = 2048,
                   shares: Mapping[str, float] | None = None) -> DataFrame:
    """Cut all of ``docs(doc_id, source, text, ...)`` into pieces that fill sequences of ``length`` tokens.

    One row per piece: ``doc_id``, ``source``, ``start`` (tokens of its document
    before it), ``length``, ``doc_tokens`` (of the whole document, its end mark
    included), ``sequence_id``, ``offset`` (in the sequence, gapless from 0)
    and ``token_ids`` (little-endian unsigned 32-bit).  Each token lies in
    exactly one piece.  :func:`schedule` says how sources take turns; without
    ``shares`` every sequence gets the mixture of the whole corpus.  A source
    that runs out leaves its turns to the others.

    Null and empty texts are a lone end mark; null sources form a queue of
    their own; repeated rows and ids are packed each by itself.  An empty table
    gives an empty result.  ``ranks_file`` defaults to the 50k byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    path = scratch_path(spark, "tokens")
    tokenised(docs, ranks_file).write.parquet(path)
    staged = spark.read.parquet(path)
    places = schedule(staged.select("row", "source", "tokens"), length, shares)
    places = places.groupBy("row").agg(
        *(F.collect_list(name).alias(name) for name in ("start", "length", "sequence_id", "offset")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Blocks grow when unpacked, so a batch leaves in parts of a bounded number of tokens.
            for _, rows in batch.groupby(batch["tokens"].cumsum() // TOKENS_AT_ONCE):
                ids = [unpack(block, n, "<u4") for block, n in zip(rows["packed"], rows["tokens"])]
                pieces = rows.drop(columns="packed").assign(nth=range(len(rows)))
                pieces = pieces.explode(["start", "length", "sequence_id", "offset"], ignore_index=True)
                pieces["token_ids"] = [ids[i][a : a + n].tobytes() for i, a, n in zip(pieces.pop("nth"), pieces["start"], pieces["length"])]
                yield pieces.rename(columns={"tokens": "doc_tokens"})

    kinds = {name: docs.schema[name].dataType.simpleString() for name in ("doc_id", "source")}
    return staged.join(places, "row").drop("row").mapInPandas(
        cut, f"doc_id {kinds['doc_id']}, source {kinds['source']}, start long, length long, doc_tokens long, "
             "sequence_id long, offset long, token_ids binary")
