"""Row and column cleaning: keep-first de-duplication, sparse-column pruning, filters.

Null handling is explicit everywhere: Spark's comparisons are three-valued,
so each filter states what a null does instead of relying on ``filter`` to
drop unknowns silently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.functions import variants as V


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``; null keys form one group.

    Planned as ``row_number() = 1``, which Spark executes with a partial
    group limit before the shuffle: every task forwards at most one row per
    key, so a hot key (such as the shared null id) cannot overload one task.
    ``order`` must be unique within a key for the result to be deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def record_null_stats(records: DataFrame, columns_rec: str = "rec", extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Per key of the record map (plus ``extra`` columns): ``column``, ``nulls``, ``rows``.

    One pass: each row contributes its present, non-null keys, which a
    partially aggregated group-by counts; ``rows`` comes from a global count
    in the same pass.  Keys appear only if some row holds them.
    """
    present = F.map_keys(F.map_filter(F.col(columns_rec), lambda k, v: ~F.is_variant_null(v)))
    items = [present]
    for name, col in (extra or {}).items():
        items.append(F.when(col.isNotNull(), F.array(F.lit(name))).otherwise(F.array().cast("array<string>")))
    tagged = records.select(F.explode(F.array_union(*items) if len(items) > 1 else present).alias("column"))
    return tagged.groupBy("column").agg(F.count(F.lit(1)).alias("non_nulls"))


def prune_report(
    all_columns: DataFrame, non_null_counts: DataFrame, rows: int, threshold: float = 0.9
) -> DataFrame:
    """Decide which columns survive: ``column``, ``nulls``, ``rows``, ``kept``.

    ``kept`` is true exactly when ``nulls < threshold * rows`` (strict), so a
    column exactly 90% null is dropped.  Columns absent from
    ``non_null_counts`` are all null.
    """
    joined = all_columns.join(non_null_counts, "column", "left")
    nulls = F.lit(rows) - F.coalesce(F.col("non_nulls"), F.lit(0))
    return joined.select(
        "column",
        nulls.cast("bigint").alias("nulls"),
        F.lit(rows).cast("bigint").alias("rows"),
        (nulls < F.lit(threshold) * F.lit(rows)).alias("kept"),
    )


def kept_columns(records: DataFrame, values: Mapping[str, Column], threshold: float = 0.9) -> dict[str, bool]:
    """Whether each named value is under ``threshold`` null over ``records``; one aggregate job.

    A value counts as null when it is SQL null or a JSON null.  Returns a
    small dict (one flag per name) to the driver, never data rows.
    """
    names = list(values)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, k in enumerate(names):
        aggs.append(F.count_if(~V.is_missing(values[k])).alias(f"_k{i}"))
    row = records.agg(*aggs).first()
    rows = row["_rows"]
    return {k: (rows - row[f"_k{i}"]) < threshold * rows for i, k in enumerate(names)}


def null_filter(df: DataFrame, column: Column, keep_null: bool = True) -> DataFrame:
    """Keep rows where ``column`` is null (or, with ``keep_null=False``, not null)."""
    return df.filter(column.isNull() if keep_null else column.isNotNull())


def keep_flag_rows(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose text equals ``value`` exactly, then drop that column; null never matches."""
    return df.filter(F.col(column).eqNullSafe(F.lit(value))).drop(column)


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose value is outside ``allowed``, nulls included."""
    return df.filter(~F.coalesce(F.col(column).isin(*allowed), F.lit(False)))


def threshold_filter(df: DataFrame, column: str, limit: float) -> DataFrame:
    """Rows whose value is strictly below ``limit``; a null excludes the row."""
    return df.filter(F.col(column) < F.lit(limit))


def blank_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose text is null or empty; white space only is not blank."""
    return df.filter(F.coalesce(F.col(column), F.lit("")) == "")


def project_rename(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str]) -> DataFrame:
    """Select ``columns`` in order, renaming those in ``renames``."""
    return df.select(*[F.col(f"`{c}`").alias(renames.get(c, c)) for c in columns])
