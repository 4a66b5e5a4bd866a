"""Mixing the sources of a corpus to target shares by Poisson replication."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.session import scratch_path

#: Standard deviations above the mean up to which the Poisson distribution is inverted;
#: what lies beyond has less probability than the last bit of the uniform draw.
TAIL = 12


def repetition_rates(docs: DataFrame, boosts: Mapping[str, float] | None = None, tempering: float = 0.7,
                     epochs: float = 1.0) -> DataFrame:
    """``(source, size, share, rate)``: how often each source's documents are to occur on average.

    A source's size is its characters, one more for each row.  Its target share
    is proportional to ``boost * size ** tempering`` (boost 1 where none is
    given); 1 keeps the natural shares, 0 makes all sources equal.  The mixed
    corpus has ``epochs`` times the size of ``docs``.  Null is a source like any other.

    The table has one row per source.  It is written to the shared folder and
    read back, so that Spark knows its size when it plans a join with it.
    """
    path = scratch_path(docs.sparkSession, "rates")
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    docs.groupBy("source").agg(size).write.parquet(path)
    sizes = docs.sparkSession.read.parquet(path)
    boost = F.lit(1.0)
    for source, factor in (boosts or {}).items():
        boost = F.when(F.col("source") == source, F.lit(float(factor))).otherwise(boost)
    weight = boost * F.pow("size", F.lit(float(tempering)))
    total, weights = sizes.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / F.lit(weights or 1.0)
    return sizes.select("source", "size", share.alias("share"),
                        (share * F.lit(float(epochs) * (total or 0)) / F.col("size")).alias("rate"))


def poisson(rate: Column, uniform: Column) -> Column:
    """The smallest count whose cumulative Poisson probability reaches ``uniform``.

    Probabilities are carried as logarithms, so large rates don't underflow.
    """
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("below"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(rate / k)
        return F.struct(log.alias("log"), (state["below"] + F.exp(log)).alias("below"),
                        (state["n"] + (uniform > state["below"]).cast("int")).alias("n"))

    most = F.ceil(rate + TAIL * F.sqrt(rate) + TAIL).cast("int")
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["n"])).otherwise(0)


def mix_sources(docs: DataFrame, boosts: Mapping[str, float] | None = None, tempering: float = 0.7,
                epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """``docs`` with every document repeated so that sources meet their target shares, then shuffled.

    Each document occurs a Poisson-distributed number of times, possibly zero,
    around the rate that :func:`repetition_rates` gives its source.  The draw
    is a hash of ``doc_id``, ``text`` and ``seed``: it doesn't depend on
    partitions, and a recomputed task draws the same.  Rows alike in both
    columns occur equally often.  ``copy`` (from 1) numbers the occurrences; a
    column of that name in ``docs`` is replaced.  Row order is random over
    the whole result: rows go to partitions, and stand in them, by hash.

    Null and empty texts and null sources are mixed like others; an empty table
    gives an empty result.
    """
    rates = repetition_rates(docs, boosts, tempering, epochs).select(F.struct("source", "rate").alias("target"))
    drawn = F.xxhash64("row.doc_id", "row.text", F.lit(seed))
    uniform = (F.shiftrightunsigned("draw", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    rows = docs.select(F.struct(*(docs[f"`{name}`"] for name in docs.columns)).alias("row"))
    counted = (
        rows.join(rates, F.col("row.source").eqNullSafe(F.col("target.source")))
        .select("row", F.col("target.rate").alias("rate"), drawn.alias("draw"))
        .select("row", "draw", poisson(F.col("rate"), uniform).alias("times"))
        .where("times > 0")
        .select("row", "draw", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .select("row", "copy", F.xxhash64("draw", "copy").alias("place"))
    )
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name.lower() != "copy"]
    return counted.repartition("place").sortWithinPartitions("place").select(*kept, "copy")
