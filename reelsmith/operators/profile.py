"""Profiling operators: frequencies, null and constant-column profiles, summaries, previews.

Each profile is one aggregate job over the whole table (all columns at once,
never a loop of per-column jobs), and its result is a small DataFrame.  Only
one-row statistics needed to lay out a later job (such as histogram bounds)
reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelsmith.functions import patterns as P
from reelsmith.operators.ranks import with_positions


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def value_counts(df: DataFrame, column: str, dropna: bool = False, name: str = "count") -> DataFrame:
    """Frequency of each value, most frequent first, ties by value with null last.

    Lists group as whole values.  Map and variant columns group on their JSON text.
    """
    dtype = df.schema[column].dataType
    key = _q(column)
    if isinstance(dtype, (T.MapType, T.VariantType)):
        key = F.to_json(key)
    base = df.select(key.alias(column))
    if dropna:
        base = base.filter(_q(column).isNotNull())
    return base.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(
        F.col(name).desc(), _q(column).asc_nulls_last()
    )


def _unpivot_row(row_df: DataFrame, items: list[tuple[str, dict[str, Column]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per item, without leaving Spark."""
    structs = [F.struct(*[c.alias(k) for k, c in fields.items()]) for _, fields in items]
    return row_df.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: ``column``, ``position`` (1-based), ``nulls`` and ``non_nulls``, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(_q(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    items = [
        (
            c,
            {
                "column": F.lit(c),
                "position": F.lit(i + 1),
                "nulls": (F.col("_rows") - F.col(f"_c{i}")).cast("bigint"),
                "non_nulls": F.col(f"_c{i}").cast("bigint"),
            },
        )
        for i, c in enumerate(df.columns)
    ]
    return _unpivot_row(row, items)


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns holding exactly one distinct value, null counting as a value: ``column``.

    One aggregate: a column is constant when the table has rows and either
    every value is null, or none is and the minimum equals the maximum.
    Unorderable types (maps, variants) compare as JSON text.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        v = _q(c)
        if isinstance(df.schema[c].dataType, (T.MapType, T.VariantType)):
            v = F.to_json(v)
        aggs += [F.count(v).alias(f"_n{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    row = df.agg(*aggs)
    rows = F.col("_rows")
    items = []
    for i, c in enumerate(df.columns):
        n = F.col(f"_n{i}")
        const = (rows > 0) & ((n == 0) | ((n == rows) & F.col(f"_lo{i}").eqNullSafe(F.col(f"_hi{i}"))))
        items.append((c, {"column": F.lit(c), "_const": const}))
    return _unpivot_row(row, items).filter("_const").select("column")


def pattern_coverage(
    df: DataFrame, columns: Mapping[str, str], patterns: Mapping[str, str], ignore_case: bool = True
) -> DataFrame:
    """Per ``field``: non-null ``values``, per pattern the values containing a match, and ``neither``.

    ``columns`` maps fields to columns of ``df``, which is read once for all of them.
    """
    fields = []
    for field, column in columns.items():
        v = _q(column)
        hits = {name: v.rlike(P.py(p, ignore_case)) for name, p in patterns.items()}
        none = v.isNotNull()
        for h in hits.values():
            none = none & ~h
        counts = {"values": v.isNotNull(), **hits, "neither": none}
        fields.append(F.struct(F.lit(field).alias("field"), *[F.count_if(c).cast("bigint").alias(n) for n, c in counts.items()]))
    return df.agg(F.array(*fields).alias("_fields")).select(F.inline("_fields"))


def unmatched_rows(df: DataFrame, column: str, patterns: Sequence[str], ignore_case: bool = True) -> DataFrame:
    """Rows whose non-null value contains no match of any pattern."""
    v = _q(column)
    cond = v.isNotNull()
    for p in patterns:
        cond = cond & ~v.rlike(P.py(p, ignore_case))
    return df.filter(cond)


def numeric_summary(df: DataFrame, column: str) -> DataFrame:
    """count, mean, std (sample), min, p25, p50, p75 (linear interpolation), max of non-null values.

    ``percentile`` is exact and keeps a count per distinct value, which suits
    a column with few distinct values; use :func:`approx_numeric_summary` for
    continuous columns.
    """
    x = _q(column).cast("double")
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return df.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        q.alias("_q"),
        F.max(x).alias("max"),
    ).select("count", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
             F.col("_q")[2].alias("p75"), "max")


def approx_numeric_summary(df: DataFrame, column: str, relative_error: float = 0.001) -> DataFrame:
    """Exact count, mean, min, max and approximate quartiles with bounded rank error.

    ``percentile_approx`` with accuracy ``1 / relative_error`` keeps a
    fixed-size sketch per task, so memory does not grow with the data; each
    reported quartile is within ``relative_error * count`` ranks of the exact one.
    """
    x = _q(column).cast("double")
    accuracy = max(int(round(1.0 / relative_error)), 1)
    q = F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return df.agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.min(x).alias("min"), F.max(x).alias("max"), q.alias("_q")
    ).select(
        "count", "mean", "min", "max",
        F.when(F.col("count") > 0, F.col("_q")[0]).alias("p25"),
        F.when(F.col("count") > 0, F.col("_q")[1]).alias("p50"),
        F.when(F.col("count") > 0, F.col("_q")[2]).alias("p75"),
    )


def histogram_bins(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max, the last bin closed: ``bin``, ``low``, ``high``, ``count``.

    Two jobs: a one-row min/max, then one grouped count; empty bins are kept.
    When min equals max the bins span min - 0.5 to min + 0.5.
    """
    x = _q(column).cast("double")
    spark = df.sparkSession
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"),
                            F.lit(0).cast("bigint").alias("count"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    i = F.col("bin").cast("double")
    return (
        frame.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (i - 1) * F.lit(width)).alias("low"),
            (F.lit(lo) + i * F.lit(width)).alias("high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def pair_density(df: DataFrame, pairs: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Point counts per field and distinct (x, y) pair: ``field``, ``wiki_value``, ``catalog_value``, ``points``.

    ``pairs`` maps a field to its x and y.  A null on either side is no point.
    """
    points = F.array(*[
        F.struct(F.lit(field).alias("field"), x.cast("double").alias("wiki_value"), y.cast("double").alias("catalog_value"))
        for field, (x, y) in pairs.items()])
    return (
        df.select(F.inline(points)).where("wiki_value IS NOT NULL AND catalog_value IS NOT NULL")
        .groupBy("field", "wiki_value", "catalog_value").agg(F.count(F.lit(1)).alias("points"))
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: ``table_name``, ``position``, ``column``, ``type``, ``rows``.

    One count per table, done by Spark; the schema is attached as literals.
    """
    parts = []
    for name, df in tables.items():
        structs = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("type"), F.col("rows"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        parts.append(row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_slice(df: DataFrame, order: str, head: int = 5, tail: int = 5, ranges: Sequence[tuple[int, int]] = ()) -> DataFrame:
    """Rows by 0-based position in ``order``: the first ``head``, the last ``tail`` and each [start, end).

    The first and last rows are top-k (``orderBy().limit()``) jobs.  The ranges,
    however deep, come from positions counted over range partitions of the order
    column alone, so no task sorts the whole table.  ``order`` holds no value
    twice.  A row selected by several parts appears once.
    """
    total = df.count()
    o = F.col(order)
    parts = []

    def numbered(part: DataFrame, asc: bool, first: int, step: int) -> DataFrame:
        w = Window.orderBy(o.asc() if asc else o.desc())
        return part.withColumn("position", (F.lit(first) + F.lit(step) * (F.row_number().over(w) - 1)).cast("bigint"))

    if head:
        parts.append(numbered(df.orderBy(o.asc()).limit(head), True, 0, 1))
    if tail:
        parts.append(numbered(df.orderBy(o.desc()).limit(tail), False, total - 1, -1))
    inside = [F.col("position").between(start, end - 1) for start, end in ranges if start < total]
    if inside:
        places = with_positions(df.select(order), order).where(reduce(Column.__or__, inside))
        parts.append(df.join(places, order).select(*df.columns, "position"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["position"]).orderBy("position")


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows (all when fewer) drawn without replacement; repeatable for a seed.

    ``df`` reads files.  Each row's key is a hash of the seed, its file's name and
    its place in the file, so neither partitions nor cores change the draw.
    The ``n`` smallest keys win, a distributed top-k that never gathers the table.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return df.withColumn("_key", place).orderBy("_key").limit(n).drop("_key")
