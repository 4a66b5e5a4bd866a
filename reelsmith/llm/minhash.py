"""Document fingerprints by one-permutation MinHash, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
BIN_BITS = 7
KEPT_BITS = 8
WHITE_SPACE = " \t\n\x0b\f\r"


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with column ``name``: the fingerprint of column ``text``, 256 hexadecimal digits.

    Every run of five words is hashed once.  The hash's top 7 bits choose one of
    128 bins, and each bin keeps the low 8 bits of its smallest hash.  An empty
    bin takes the value of the filled bin that comes first in an order of its
    own, random but the same for every text (optimal densification), so equal
    texts stay equal and similar ones agree in as many bins as they should.

    Words lie between ASCII white space.  A text of one to four words is one
    shingle; null, empty and blank texts have an empty fingerprint.
    """
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    size = F.greatest(F.lit(1), F.size("_words") - (SHINGLE_WORDS - 1))
    hashed = F.transform(F.sequence(F.lit(1), size), lambda i: F.xxhash64(F.slice("_words", i, SHINGLE_WORDS)))

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")

    opens = F.filter("_sorted", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("_sorted", i - 1))))

    # Bins are longs from here on: what decides their order, then the 8 kept bits.
    def borrowed(b: Column) -> Column:
        turns = F.transform("_first", lambda x: F.xxhash64(b, bin_of(x)).bitwiseAND(-256).bitwiseOR(x.bitwiseAND(255)))
        return F.array_min(turns)

    def held(b: Column, value: Column) -> Column:
        return F.shiftleft(b.cast("long"), KEPT_BITS).bitwiseOR(value.bitwiseAND(255))

    filled = F.transform("_first", lambda x: held(bin_of(x), x))
    empty = F.array_except(F.sequence(F.lit(0), F.lit(BINS - 1)), F.transform("_first", bin_of))
    bins = F.sort_array(F.concat(filled, F.transform(empty, lambda b: held(b, borrowed(b)))))
    digits = F.array_join(F.transform(bins, lambda x: F.substring(F.hex(x.bitwiseOR(1 << 16)), -2, 2)), "")
    return (
        docs.withColumn("_words", F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
        .withColumn("_sorted", F.sort_array(hashed))
        .withColumn("_first", opens)
        .withColumn(name, F.when(F.element_at("_words", 1) == "", "").otherwise(F.lower(digits)))
        .drop("_words", "_sorted", "_first"))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of common shingles, from 0 to 1, of two fingerprints.

    Different hashes agree in their 8 kept bits once in 256; that is taken out.
    Two empty fingerprints are alike, an empty and another one are not.
    """
    same = F.aggregate(
        F.sequence(F.lit(1), F.lit(2 * BINS), F.lit(2)), F.lit(0),
        lambda n, i: n + (F.substr(left, i, F.lit(2)) == F.substr(right, i, F.lit(2))).cast("int"))
    chance = 2.0**-KEPT_BITS
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(
        F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by descending ``key``; the first follows the last.

    Rows are dealt to tasks by ranges of the key.  The largest row of each range
    also goes to the range before it, so every task sees the row after its last
    one.  Null keys come last; equal keys follow each other by ``columns``.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / parts for i in range(1, parts)]
    bounds, top = docs.agg(F.percentile_approx(key, cuts or [0.5], 100 * parts), F.max(key)).first()
    bounds = sorted(set(bounds or ()))
    kind = docs.schema[key].dataType
    limits = F.array(*map(F.lit, bounds)).cast(f"array<{kind.simpleString()}>")
    part = F.when(F.col(key).isNull(), len(bounds)).otherwise(F.size(F.filter(limits, lambda x: x >= F.col(key))))
    ahead = F.array_compact(F.array(
        F.when(F.array_contains(limits, F.col(key)), F.struct((part - 1).alias("part"), F.lit(True).alias("ahead"))),
        F.when(F.col(key) == F.lit(top), F.struct(F.lit(len(bounds)).alias("part"), F.lit(True).alias("ahead")))))
    own = F.array(F.struct(part.alias("part"), F.lit(False).alias("ahead")))
    follow = Window.partitionBy("_at.part").orderBy("_at.ahead", F.desc_nulls_last(key), *columns)
    return (
        docs.withColumn("_at", F.explode(F.concat(own, F.coalesce(ahead, F.array().cast("array<struct<part:int,ahead:boolean>>")))))
        .select("*", *(F.lead(name).over(follow).alias(f"next_{name}") for name in columns))
        .where("NOT _at.ahead").drop("_at"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited text, and an unrelated one, from the original.

    For every row of ``docs(doc_id, text, ...)``: ``doc_id``, ``n_chars``,
    ``edited_text``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``.  The edited text has its second half (rounded down) replaced
    by as many characters from the start of the next document, by descending
    ``doc_id``.  Null texts count as empty; an empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(rows, "text", "fingerprint"), "doc_id", ["fingerprint", "text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half),
                      F.coalesce(F.substr("next_text", F.lit(1), half), F.lit("")))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint",
                       edited.alias("edited_text"))
    return with_fingerprint(rows, "edited_text", "edited_fingerprint").select(
        "doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_fingerprint", F.lit(""))).alias("near_next"))
