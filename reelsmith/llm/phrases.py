"""Phrases whose words occur together far more often than apart, per language."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.llm.blocks import pack, unpack
from reelsmith.llm.tries import NONE, build
from reelsmith.session import python_batches, scratch_path

UNKNOWN = "und"
#: A byte that no UTF-8 text holds, for the end of a piece, and what text bytes become before they are split.
END = b"\xff"
SPLITS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", END * 10 + b" ")
#: Words of a language that are kept, and looked at, together.
BLOCK_WORDS = 1 << 20
#: What a task takes of texts or blocks at a time; a block has about two million bytes.
BATCH_BYTES = 1 << 22
#: Counters that phrases are hashed to, 2 to this power, before they are counted exactly; one bit of each is broadcast.
COUNTER_BITS = 27
#: Words from which twice as many counters are taken, and how often they are doubled at most.
MANY_WORDS = 1 << 28
MOST_DOUBLINGS = 2
PAGE_BITS = 15
PAGE_COUNTS = np.dtype([("gap", "<u2"), ("times", "<u4")])
#: Phrases that a task hashes before it passes their counts on.
HASHED_AT_ONCE = 1 << 21
#: Phrases in one trie.
TRIE_PHRASES = 250_000


def word_blocks(docs: DataFrame) -> DataFrame:
    """``(block, lang, words, times, size, codes)``: texts as numbers of the words of their block.

    A-Z are lower-cased.  Word 0 is the end of a piece, at one of ``.,;:!?`` or a
    line break; spaces and tabs separate words.
    """

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, parts, sizes = {}, defaultdict(list), defaultdict(int)

        def block(lang: str) -> pd.DataFrame:
            codes = np.concatenate(parts.pop(lang))
            known = list(words.pop(lang))
            times = np.bincount(codes, minlength=len(known))
            return pd.DataFrame({"lang": [lang], "words": [[word.decode("utf-8", "replace") for word in known[1:]]],
                                 "times": [times[1:]], "size": [sizes.pop(lang)], "codes": [pack(codes)]})

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in words:
                    words[lang] = defaultdict(count().__next__, {})
                    words[lang][END]
                pieces = text.encode("utf-8", "replace").lower().translate(SPLITS) + END
                codes = np.fromiter(map(words[lang].__getitem__, pieces.replace(END, b" \xff ").split()), "<i4")
                parts[lang].append(codes)
                sizes[lang] += len(codes)
                if sizes[lang] >= BLOCK_WORDS:
                    yield block(lang)
        for lang in list(parts):
            yield block(lang)

    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInPandas(number, "lang string, words array<string>, times array<long>, size int, codes binary")
    return rows.select(F.monotonically_increasing_id().alias("block"), "*")


def _sequences(codes: np.ndarray, alive: np.ndarray, words: int) -> np.ndarray:
    """Where the first occurrence of each different run of ``words`` codes starts, of the runs that are ``alive``."""
    at = np.flatnonzero(alive)
    number, width = codes[at].astype(np.int64), int(codes.max(initial=0)) + 1
    for k in range(1, words):
        _, first, number = np.unique(number * width + codes[at + k], return_index=True, return_inverse=True)
    return at[first]


def _counters(ids: np.ndarray, words: int, bits: int) -> np.ndarray:
    """Which of the ``2**bits`` counters belongs to the run of ``words`` ids that starts at each position, as far as runs fit in."""
    mixed = np.zeros(max(0, len(ids) - words + 1), np.uint64)
    for k in range(words):
        mixed = (mixed ^ ids[k : k + len(mixed)].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - bits)).astype(np.int32)


def _alive(ids: np.ndarray, pages: list[Broadcast], words: int, bits: int) -> np.ndarray:
    """Whether the run of ``words`` ids at each position can be frequent.

    Its words and all shorter runs in it are, and so is the counter of each run
    of a length that ``pages`` cover.
    """
    alive = ids != NONE
    for k in range(2, words + 1):
        alive = alive[:-1] & alive[1:]
        if k - 2 < len(pages):
            counter = _counters(ids, k, bits)
            alive &= (pages[k - 2].value[counter >> 3] >> (counter & 7).astype(np.uint8) & 1).astype(bool)
    return alive


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The codes and the word ids of each block, taken from its batch one at a time: a batch holds many megabytes."""
    for batch in batches:
        for block, size, ids in zip(batch["codes"], batch["size"], batch["ids"]):
            yield unpack(block.as_buffer(), size.as_py(), "<i4"), np.frombuffer(ids.as_buffer(), "<i8")


def _over_blocks(blocks: DataFrame, schema: str, work: Callable[[np.ndarray, np.ndarray], dict]) -> DataFrame:
    """What ``work`` makes of the codes and the word ids of each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, ids in _numbered(batches):
            yield pa.RecordBatch.from_pydict(work(codes, ids))

    return blocks.select("codes", "size", "ids").mapInArrow(run, schema)


def _counter_pages(counters: list[np.ndarray]) -> pa.RecordBatch:
    """How often each counter occurs, packed by page: the gap from the counter before, and the times."""
    counter, times = np.unique(np.concatenate(counters), return_counts=True)
    page = counter >> PAGE_BITS
    starts = np.flatnonzero(np.diff(page, prepend=-1))
    counts = np.empty(len(counter), PAGE_COUNTS)
    counts["gap"], counts["times"] = np.diff(counter, prepend=0), times
    counts["gap"][starts] = counter[starts] & ((1 << PAGE_BITS) - 1)
    parts = np.split(counts, starts[1:]) if len(starts) else []
    return pa.RecordBatch.from_arrays([
        pa.array(page[starts], pa.int32()), pa.array(map(len, parts), pa.int32()), pa.array(map(pack, parts), pa.binary()),
    ], ["page", "size", "counts"])


def frequent_counters(blocks: DataFrame, pages: list[Broadcast], words: int, least: int, bits: int) -> np.ndarray:
    """One bit per counter: whether the runs of ``words`` words hashed to it occur ``least`` times in all.

    Counts travel as packed pages of neighbouring counters, which take about a
    quarter of the room of one row each.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for codes, ids in _numbered(batches):
            ids = ids[codes]
            held.append(_counters(ids, words, bits)[_alive(ids, pages, words, bits)])
            size += len(held[-1])
            if size >= HASHED_AT_ONCE:
                yield _counter_pages(held)
                held, size = [], 0
        if size:
            yield _counter_pages(held)

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Add up the pages, which come in order, one at a time."""
        page, total = None, np.zeros(1 << PAGE_BITS, np.int64)

        def frequent() -> pd.DataFrame:
            return pd.DataFrame({"page": [page], "held": [np.packbits(total >= least, bitorder="little").tobytes()]})

        for batch in batches:
            for number, size, counts in zip(batch["page"], batch["size"], batch["counts"]):
                if number != page:
                    if page is not None:
                        yield frequent()
                    page = number
                    total[:] = 0
                part = unpack(counts, size, PAGE_COUNTS)
                total[np.cumsum(part["gap"], dtype=np.int64)] += part["times"]
        if page is not None:
            yield frequent()

    counts = blocks.select("codes", "size", "ids").mapInArrow(hashed, "page int, size int, counts binary")
    sums = counts.repartition("page").sortWithinPartitions("page").mapInPandas(summed, "page int, held binary")
    table = np.zeros((1 << max(0, bits - PAGE_BITS), 1 << PAGE_BITS - 3), np.uint8)
    for page, held in sums.collect():
        table[page] = np.frombuffer(held, np.uint8)
    return table.ravel()


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3) -> tuple[DataFrame, DataFrame]:
    """Frequent words and phrases: ``(lang, word, n, id)`` of all words, and ``(ids, n)`` of one to ``longest`` words.

    ``id`` is null for words that occur fewer than ``least`` times in their
    language.  Phrases lie within a piece of a text; overlaps count.

    Texts are numbered once.  A phrase can only be frequent if its parts are, so
    the lengths are taken in turn: runs of frequent parts are hashed to
    counters, whose sums no phrase can exceed.  Those that pass are candidates.
    Each block of texts counts its own exactly, with tries of bounded size, and
    the counts are added up.  So the texts are passed over equally often however
    many phrases there are.  Where the counters fill up, more rare phrases are
    counted, but none is lost.
    """
    spark = docs.sparkSession
    with python_batches(spark, BATCH_BYTES):
        path = scratch_path(spark, "word-blocks")
        word_blocks(docs).write.parquet(path)
        staged = spark.read.parquet(path)

        path = scratch_path(spark, "words")
        held = staged.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("n"))))
        totals = held.toDF("lang", "word", "n").groupBy("lang", "word").agg(F.sum("n").alias("n"))
        totals.withColumn("id", F.when(F.col("n") >= least, F.monotonically_increasing_id())).write.parquet(path)
        words = spark.read.parquet(path)

        def dictionary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                ids = []
                for size, places, found in zip(batch.pop("known"), batch.pop("places"), batch.pop("found")):
                    ids.append(np.full(size + 1, NONE, "<i8"))
                    ids[-1][places + 1] = found
                yield batch.assign(ids=[x.tobytes() for x in ids])

        places = staged.select("block", "lang", F.posexplode("words").alias("place", "word")).join(
            words.where("id IS NOT NULL").select("lang", "word", "id"), ["lang", "word"])
        places = places.groupBy("block").agg(F.collect_list(F.struct("place", "id")).alias("held"))
        path = scratch_path(spark, "numbered-blocks")
        staged.select("block", "size", "codes", F.size("words").alias("known")).join(places, "block").select(
            "size", "codes", "known", F.col("held.place").alias("places"), F.col("held.id").alias("found"),
        ).mapInPandas(dictionary, "size int, codes binary, ids binary").write.parquet(path)
        blocks = spark.read.parquet(path)

        pages: list[Broadcast] = []
        total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        bits = COUNTER_BITS + min((total // MANY_WORDS).bit_length(), MOST_DOUBLINGS)
        for length in range(2, longest + 1):
            pages.append(spark.sparkContext.broadcast(frequent_counters(blocks, pages, length, least, bits)))
        columns = [f"w{k}" for k in range(longest)]

        def occurrences(codes: np.ndarray, ids: np.ndarray) -> dict:
            numbered, found = ids[codes], []
            for length in range(2, longest + 1):
                at = _sequences(codes, _alive(numbered, pages, length, bits), length)
                found.append(np.column_stack([numbered[at + k] if k < length else np.full(len(at), NONE) for k in range(longest)]))
            found = np.concatenate(found)
            times = [build(found[at : at + TRIE_PHRASES]).count(codes, ids) for at in range(0, len(found), TRIE_PHRASES)]
            return dict(zip([*columns, "n"], [*found.T, np.concatenate([np.zeros(0, np.int64), *times])]))

        counted = scratch_path(spark, "phrases")
        words.where("id IS NOT NULL").select(F.array("id").alias("ids"), "n").write.parquet(counted)
        schema = ", ".join(f"{name} long" for name in [*columns, "n"])
        sums = _over_blocks(blocks, schema, occurrences).groupBy(*columns).agg(F.sum("n").alias("n"))
        sums.where(F.col("n") >= least).select(
            F.filter(F.array(*columns), lambda word: word != NONE).alias("ids"), "n").write.mode("append").parquet(counted)
        return words, spark.read.parquet(counted)


def _parts(phrases: DataFrame, least: int) -> DataFrame:
    """Each phrase with all shorter runs of at least ``least`` of its words."""
    size = F.size("ids")
    runs = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda start: F.transform(
        F.sequence(F.lit(least), F.greatest(size, F.lit(least))), lambda length: F.struct(start.alias("start"), length.alias("length")))))
    return phrases.where(size > least).select("*", F.inline(runs)).where(
        (F.col("length") < size) & (F.col("start") + F.col("length") <= size + 1)
    ).withColumn("part", F.slice("ids", F.col("start"), F.col("length")))


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, covered: int = 50) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the phrases of each language that hold together best.

    ``docs`` holds ``text`` and ``lang``; other columns are ignored.  A phrase of 2
    to ``longest`` words occurs ``a`` times, at least ``least``, within pieces of
    texts.  Cut in two, its parts occur ``l`` and ``r`` times; ``score`` is
    ``1,000,000 * a * a / (l * r)``, rounded down, at the cut where it is lowest
    (of equal ones the first).  Phrases lying in a longer one that occurs at least
    ``covered`` percent as often are left out.  ``n`` is the number of words in
    the language.  The first ``top`` go by score, then ``a``, then the phrase.

    A null ``lang`` is ``und``; null and empty texts hold no word; repeated rows
    count each time; an empty table gives an empty result.
    """
    words, counts = phrase_counts(docs, least, longest)
    phrases = counts.where(F.size("ids") > 1)
    longer = _parts(phrases, 2).groupBy(F.col("part").alias("ids")).agg(F.max("n").alias("within"))
    kept = phrases.join(longer, "ids", "left").where(
        F.col("within").isNull() | (100 * F.col("within") < covered * F.col("n"))).select("ids", F.col("n").alias("a"))

    size = F.size("ids")
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "ids", "a", "cut", F.slice("ids", F.lit(1), F.col("cut")).alias("left"),
        F.slice("ids", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left").join(
        counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    # Decimals of 38 digits hold the products of counts far beyond 64 bits.
    a, l, r = (F.col(name).cast("decimal(19,0)") for name in "alr")
    cuts = cuts.withColumn("over", a * a * F.lit(1_000_000)).withColumn("under", l * r).withColumn("score", F.expr("over div under"))
    scored = cuts.groupBy("ids").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best")).select("ids", "best.*")

    named = scored.select("ids", "a", "l", "r", "score", F.posexplode("ids").alias("place", "id")).join(words.select("id", "lang", "word"), "id")
    named = named.groupBy("ids", "lang", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("held"))
    named = named.withColumn("phrase", F.array_join("held.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
