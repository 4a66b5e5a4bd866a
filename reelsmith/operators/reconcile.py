"""Reconciling two sources: suffix joins, conflict filters, fallbacks and rating counts.

Counting is always aggregated before it is joined (per-film counts are one
row per film, however many ratings there are), and every aggregate here is a
hash aggregate with a map-side partial step, so a film holding a large share
of all ratings collapses to a handful of rows per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Equi-join on ``on``; names present on both sides get the suffixes.

    With ``null_safe`` a null key on one side matches a null key on the other.
    The join strategy is left to the planner: adaptive execution broadcasts a
    side only once its measured size is under the broadcast threshold.
    """
    shared = (set(left.columns) & set(right.columns)) - {on}
    lsuf, rsuf = suffixes
    l2 = left.select(*[F.col(f"`{c}`").alias(c + lsuf if c in shared else c) for c in left.columns])
    r2 = right.select(*[F.col(f"`{c}`").alias(c + rsuf if c in shared else (f"{on}__r" if c == on else c)) for c in right.columns])
    cond = l2[on].eqNullSafe(r2[f"{on}__r"]) if null_safe else l2[on] == r2[f"{on}__r"]
    return l2.join(r2, cond, how).drop(f"{on}__r")


def strictly_after(c: Column, day: str) -> Column:
    return c > F.lit(day).cast("date")


def strictly_before(c: Column, day: str) -> Column:
    return c < F.lit(day).cast("date")


def conflict_condition(later: Column, earlier: Column, later_than: str, earlier_than: str) -> Column:
    """Both comparisons strict; a null on either side is never a conflict."""
    return F.coalesce(strictly_after(later, later_than) & strictly_before(earlier, earlier_than), F.lit(False))


def drop_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` holds; rows where it is unknown are kept."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def fill_zero_from_fallback(primary: Column, fallback: Column) -> Column:
    """The primary value, or the fallback where the primary is exactly 0.

    A null primary stays null, and a 0 with a null fallback becomes null.
    """
    return F.when(primary == 0, fallback).otherwise(primary)


def differ(a: Column, b: Column) -> Column:
    """True where the values differ; a null on either side counts as different."""
    return F.coalesce(a != b, F.lit(True))


def group_count(df: DataFrame, keys: Sequence[str], counted: str, name: str = "count") -> DataFrame:
    """Non-null ``counted`` values per key combination; rows with a null key form no group."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(counted).alias(name))


def default_pivot_name(prefix: str) -> Callable[[object], str]:
    """'rating_' plus the value with one decimal, its dot as an underscore (0.5 -> rating_0_5)."""

    def name(v: object) -> str:
        if isinstance(v, float) and round(v, 1) == v:
            text = f"{v:.1f}"
        else:
            text = str(v)
        return prefix + text.replace(".", "_").replace("-", "m")

    return name


def pivot_values(df: DataFrame, column: str) -> list:
    """Distinct non-null values of ``column``, ascending: one distributed distinct.

    They become the header of the pivoted table, so they reach the driver.
    """
    return sorted(r[0] for r in df.filter(F.col(column).isNotNull()).select(column).distinct().collect())


def pivot_of_counts(counts: DataFrame, index: str, pivot: str, count: str, name: Callable[[object], str]) -> DataFrame:
    """One row per ``index`` with one column per ``pivot`` value, from a stored table of their counts."""
    return counts.groupBy(index).agg(*[
        F.sum(F.when(F.col(pivot) == F.lit(v), F.col(count))).cast("bigint").alias(name(v)) for v in pivot_values(counts, pivot)])


def pivot_counts(
    df: DataFrame,
    index: str,
    pivot: str,
    counted: str,
    values: Sequence | None = None,
    name: Callable[[object], str] | None = None,
) -> DataFrame:
    """One row per ``index`` with one count column per ``pivot`` value.

    Cell: rows with that value and a non-null ``counted``; null where the
    index has no row with that value (0 where it has rows but all ``counted``
    are null).

    With ``values`` given, this is a single conditional aggregation over the
    rows.  Without, the rows are first counted per (index, value) in one
    pass; that small result is checkpointed (written below
    ``spark.checkpoint.dir``, cutting the lineage), the values are read from
    it and the pivot is built from it, so the large input is scanned once.
    """
    name = name or default_pivot_name(f"{pivot}_")
    p = F.col(pivot)
    if values is None:
        return pivot_of_counts(group_count(df, [index, pivot], counted, "_n").checkpoint(), index, pivot, "_n", name)
    c = F.col(counted)
    base = df.filter(F.col(index).isNotNull() & p.isNotNull())
    aggs = [
        F.sum(F.when(p == F.lit(v), F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)))).cast("bigint").alias(name(v))
        for v in values
    ]
    return base.groupBy(index).agg(*aggs)


def fill_nulls(df: DataFrame, columns: Sequence[str], value=0) -> DataFrame:
    """Replace nulls with ``value`` in ``columns`` only (names are quoted, so dots are safe)."""
    cols = set(columns)
    return df.select(
        *[(F.coalesce(F.col(f"`{c}`"), F.lit(value)).alias(c) if c in cols else F.col(f"`{c}`")) for c in df.columns]
    )


def left_join_counts(
    left: DataFrame, counts: DataFrame, left_key: str, right_key: str, count_columns: Sequence[str]
) -> DataFrame:
    """Every left row with its counts attached, zero where it has none.

    The left row count is preserved because ``counts`` holds one row per key.
    """
    joined = left.join(counts.withColumnRenamed(right_key, "__ck"), F.col(left_key) == F.col("__ck"), "left").drop("__ck")
    return fill_nulls(joined, count_columns, 0)
