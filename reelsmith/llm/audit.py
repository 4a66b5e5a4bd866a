"""How corpus filters interact: what each removes in every order, and its fair share of all removals."""

from __future__ import annotations

import json
from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_FILTERS = 6


def solved(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """``x`` in ``matrix @ x = right``, exactly, by elimination; ``matrix`` is regular."""
    rows = [[*a, *b] for a, b in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[len(matrix):] for row in rows]


def shapley_weights(filters: int) -> list[list[int]]:
    """For each filter, the factor of every coalition's removals in ``filters!`` times its Shapley value.

    A coalition is a bit mask of filters.  The values are the additive shares
    that fit the removals ``v`` of all coalitions best: least squares with the
    kernel weight ``(n - 1) / (comb(n, s) * s * (n - s))`` for a coalition of
    ``s``, under the constraint that the shares sum to what all filters remove.
    The normal equations with a Lagrange multiplier are solved in rationals for
    a symbolic ``v``, so one solution serves every table.
    """
    n, everything = filters, (1 << filters) - 1
    if n == 1:
        return [[0, 1]]
    member = [[mask >> i & 1 for i in range(n)] for mask in range(everything + 1)]
    kernel = [Fraction(0) if mask in (0, everything) else Fraction(n - 1, comb(n, s := mask.bit_count()) * s * (n - s))
              for mask in range(everything + 1)]
    normal = [[sum((w * m[i] * m[k] for w, m in zip(kernel, member)), Fraction(0)) for k in range(n)] + [Fraction(1)] for i in range(n)]
    normal.append([Fraction(1)] * n + [Fraction(0)])
    right = [[w * m[i] for w, m in zip(kernel, member)] for i in range(n)]
    right.append([Fraction(int(mask == everything)) for mask in range(everything + 1)])
    return [[int(x * factorial(n)) for x in row] for row in solved(normal, right)[:n]]


def filter_steps(names: str) -> list[dict]:
    """Every step of every order of the filters: its filter, and the coalitions before it and with it."""
    steps = []
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << names.index(name)
            steps.append({"filter_order": "".join(order), "step": step, "at": names.index(name), "own": own,
                          "before": before, "after": before | own})
            before |= own
    return steps


def audit_filters(flagged: DataFrame, failures: Mapping[str, Column], part: Column, tallies: Mapping[str, Column],
                  weight: Column | None = None) -> DataFrame:
    """What each filter removes at each step of each order, per part of a corpus.

    ``failures`` names up to six filters by one letter each and says when a row
    fails; ``tallies`` are conditions whose rows are counted among those removed.
    A null condition is false, a null ``part`` is the empty string.  ``weight`` is
    the number of documents a row stands for (1 unless given).

    One row per ``part``, ``filter_order`` and ``step``: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing no other filter), ``<tally>_lost`` for each tally
    and ``shapley``, what the filter removes summed over all orders.  An empty
    table gives an empty result.

    Rows are counted by the set of filters they fail, partially before the
    shuffle.  From that follow the removals of every coalition of filters, and
    all columns are differences or weighted sums of those.
    """
    names = "".join(failures)
    if not 0 < len(names) == len(failures) <= MOST_FILTERS:
        raise ValueError(f"name 1 to {MOST_FILTERS} filters by one letter each")
    fails = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(failures.values())), F.lit(0))
    one = F.lit(1) if weight is None else weight
    counted = {"docs": one} | {name: F.when(hit, one).otherwise(0) for name, hit in tallies.items()}
    tallied = flagged.select(F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails"),
                             *(n.cast("long").alias(f"n_{name}") for name, n in counted.items()))
    tallied = tallied.groupBy("part", "fails").agg(*(F.sum(f"n_{name}").alias(f"n_{name}") for name in counted))

    def removals(name: str) -> Column:
        by_coalition = (F.sum(F.when(F.col("fails").bitwiseAND(mask) != 0, F.col(f"n_{name}")).otherwise(0))
                        for mask in range(1 << len(names)))
        return F.array(*by_coalition).alias(name)

    table = tallied.groupBy("part").agg(F.sum("n_docs").alias("total"), *map(removals, counted))
    weights = F.from_json(F.lit(json.dumps(shapley_weights(len(names)))), "array<array<bigint>>")
    shares = F.transform(weights, lambda row: F.aggregate(
        F.zip_with(row, "docs", lambda w, v: w * v), F.lit(0).cast("long"), lambda total, x: total + x))
    steps = F.from_json(F.lit(json.dumps(filter_steps(names))), "array<struct<filter_order:string,step:int,at:int,own:int,before:int,after:int>>")

    def removed(name: str, coalition: Column | str) -> Column:
        return F.get(F.col(name), coalition)

    here = removed("docs", "after") - removed("docs", "before")
    everything = F.lit((1 << len(names)) - 1)
    return table.withColumn("shares", shares).select("*", F.inline(steps)).select(
        "part", "filter_order", "step",
        (F.col("total") - removed("docs", "after")).alias("kept"),
        here.alias("removed"),
        (removed("docs", "own") - here).alias("redundant"),
        (removed("docs", everything) - removed("docs", everything - F.col("own"))).alias("unique_fails"),
        *((removed(name, "after") - removed(name, "before")).alias(f"{name}_lost") for name in tallies),
        F.get("shares", "at").alias("shapley"))


def text_filters(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fails_a`` to ``fails_d`` and ``digest`` for column ``text``, null counting as empty.

    A: fewer than 100 words.  B: under 80% of the words are different.  C: over
    10% of the characters are capitals A-Z.  D: holds one of ``#$%&*|``.  Words
    lie between ASCII white space; ``digest`` is the text's SHA-256.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda word: word != "")
    return (
        docs.withColumn("_words", words)
        .withColumn("fails_a", F.size("_words") < 100)
        .withColumn("fails_b", 100 * F.size(F.array_distinct("_words")).cast("long") < 80 * F.size("_words").cast("long"))
        .withColumn("fails_c", 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long"))
        .withColumn("fails_d", text.rlike("[#$%&*|]"))
        .withColumn("digest", F.unhex(F.sha2(text, 256)))
        .drop("_words"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` for the filters of :func:`text_filters` and E, exact copies, per ``lang``.

    A document fails E if a smaller ``doc_id`` anywhere in ``docs`` has the same
    text.  ``good_lost`` and ``toxic_lost`` count removed documents that
    ``labels(doc_id, quality, toxic)`` marks 1 in any of its rows.  Repeated rows
    of ``docs`` count each time; a row with a null ``doc_id`` is a copy wherever
    its text has an id, and an original otherwise.

    Only flags and digests are shuffled.  Copies are counted by their text, flags
    and part before they meet, with the number of rows at the smallest id, so a
    text held by a third of all rows is a few rows per task.
    """
    flags = ["fails_a", "fails_b", "fails_c", "fails_d"]
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = text_filters(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))).drop("text")
    kind = ["digest", "part", *flags, "good", "toxic"]
    by_id = rows.join(marks, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
    # Structs order by id first; null ids come last, so that any id is the original.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").alias("id"), "n"))
    groups = by_id.groupBy(*kind).agg(F.sum("n").alias("n"), first.alias("first"))
    original = groups.groupBy("digest").agg(F.min("first").alias("original"))
    groups = groups.join(original, "digest").withColumn(
        "originals", F.when(F.col("first.id").eqNullSafe(F.col("original.id")), F.col("first.n")).otherwise(0))
    # Each group as two rows: its originals and its copies.
    split = groups.select("*", F.inline(F.array(
        F.struct(F.lit(False).alias("fails_e"), F.col("originals").alias("rows")),
        F.struct(F.lit(True).alias("fails_e"), (F.col("n") - F.col("originals")).alias("rows")))))
    return audit_filters(
        split, {name[-1].upper(): F.col(name) for name in [*flags, "fails_e"]}, F.col("part"),
        {"good": F.col("good"), "toxic": F.col("toxic")}, F.col("rows"))
