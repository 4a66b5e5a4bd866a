"""Operators over ragged records: ``DataFrame[ord, rec: map<string, variant>]``.

A record keeps every key exactly as scraped.  Absent keys have no map entry,
JSON nulls are variant nulls, and lists stay lists until a job converts them.
All operators are narrow (no shuffle) except the key census, which is a
partially aggregated group-by on the key name.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import variants as V

RECORD_TYPE = "map<string,variant>"

def parse_records(df: DataFrame, text_col: str = "record", ord_col: str = "ord", out: str = "rec") -> DataFrame:
    """Parse one JSON object per row into ``rec: map<string, variant>``, keeping other columns."""
    return df.withColumn(out, F.from_json(F.col(text_col), RECORD_TYPE))


def _has(rec: Column, key: str) -> Column:
    return F.map_contains_key(rec, F.lit(key))


def key_presence_filter(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
    rec: str = "rec",
) -> DataFrame:
    """Keep records by key presence alone; a key holding JSON null counts as present.

    All tests read one list, the record's keys among those asked for.  The
    record is therefore referenced once, so a filter that the planner pushes
    below the parsing step parses each record once rather than once per test.
    """
    wanted = sorted({*any_of, *all_of, *none_of})
    if not wanted:
        return records

    def fits(found: Column) -> Column:
        test = F.lit(True)
        if any_of:
            test &= F.arrays_overlap(found, F.array(*map(F.lit, any_of)))
        if all_of:
            test &= F.size(F.array_except(F.array(*map(F.lit, all_of)), found)) == 0
        if none_of:
            test &= ~F.arrays_overlap(found, F.array(*map(F.lit, none_of)))
        return test

    found = F.array_intersect(F.map_keys(F.col(rec)), F.array(*map(F.lit, wanted)))
    return records.filter(F.exists(F.array(found), fits))


def fold_keys_to_map(records: DataFrame, keys: Iterable[str], target: str, rec: str = "rec") -> DataFrame:
    """Move ``keys`` out of each record into a nested map entry ``target``.

    The folded map is absent (no entry) when the record has none of the keys,
    so later null counts treat it like any other missing key.
    """
    keyset = F.array(*[F.lit(k) for k in keys])
    m = F.col(rec)
    folded = F.map_filter(m, lambda k, v: F.array_contains(keyset, k))
    rest = F.map_filter(m, lambda k, v: ~F.array_contains(keyset, k))
    nested = F.map_from_arrays(F.array(F.lit(target)), F.array(F.to_variant_object(folded)))
    merged = F.when(F.size(folded) > 0, F.map_concat(F.map_filter(rest, lambda k, v: k != target), nested)).otherwise(
        rest
    )
    return records.withColumn(rec, merged)


def folded_keys(records: DataFrame, keys: Iterable[str], rec: str = "rec") -> Column:
    """The sub-map of ``keys`` present in each record, or null when none is present."""
    keyset = F.array(*[F.lit(k) for k in keys])
    folded = F.map_filter(F.col(rec), lambda k, v: F.array_contains(keyset, k))
    return F.when(F.size(folded) > 0, folded)


def resolve_synonyms(rec: Column, priority: Sequence[str]) -> Column:
    """Value of the first key of ``priority`` present in the record (JSON null included).

    Absent everywhere gives SQL null.  Values of several keys are never merged.
    """
    out = None
    for k in priority:
        out = (F.when(_has(rec, k), rec[k]) if out is None else out.when(_has(rec, k), rec[k]))
    return out


def merge_synonym_keys(records: DataFrame, rules: Mapping[str, Sequence[str]], rec: str = "rec") -> DataFrame:
    """Rename synonym keys to canonical ones inside each record.

    ``rules`` maps a canonical key to its source keys in priority order (the
    canonical key itself last, when it should count).  The winning key's value,
    even a JSON null, becomes the canonical entry; every source key vanishes.
    """
    m = F.col(rec)
    sources = sorted({k for ks in rules.values() for k in ks} | set(rules))
    srcset = F.array(*[F.lit(k) for k in sources])
    rest = F.map_filter(m, lambda k, v: ~F.array_contains(srcset, k))
    entries = []
    for target, priority in rules.items():
        present = F.lit(False)
        for k in priority:
            present = present | _has(m, k)
        entries.append(F.when(present, F.struct(F.lit(target).alias("key"), resolve_synonyms(m, priority).alias("value"))))
    added = F.map_from_entries(F.filter(F.array(*entries), lambda e: e.isNotNull()))
    return records.withColumn(rec, F.map_concat(rest, added))


def records_to_table(records: DataFrame, keys: Sequence[str] | None = None, rec: str = "rec", keep: Sequence[str] = ("ord",)) -> DataFrame:
    """Widen records to one variant column per key; an absent key or JSON null gives null.

    Without ``keys`` the key set is discovered with one distributed
    ``distinct``; the key names become the header, so they reach the driver.
    Spark resolves column names case-insensitively, so keys equal up to case
    get a numbered suffix (``Release Date``, ``Release date#2``) instead of
    colliding.  A kept column that shares its name with a key is called
    ``<name>#row``; the kept columns come first.
    """
    if keys is None:
        keys = [r[0] for r in records.select(F.explode(F.map_keys(rec))).distinct().collect()]
    keys = sorted(keys)
    seen: dict[str, int] = {}
    lower = {k.lower() for k in keys}
    cols = [F.col(c).alias(f"{c}#row" if c.lower() in lower else c) for c in keep]
    m = F.col(rec)
    for k in keys:
        n = seen.get(k.lower(), 0) + 1
        seen[k.lower()] = n
        name = k if n == 1 else f"{k}#{n}"
        v = m[k]
        cols.append(F.when(~V.is_missing(v), v).alias(name))
    return records.select(*cols)


def key_values(records: DataFrame, rec: str = "rec", keep: Sequence[str] = ("ord",)) -> DataFrame:
    """One row per record and present key: the kept columns, ``key`` and ``value``."""
    return records.select(*keep, F.explode(F.col(rec)).alias("key", "value"))


def non_string_rows(records: DataFrame, rec: str = "rec", keep: Sequence[str] = ("ord",)) -> DataFrame:
    """Present, non-null values that are not strings: kept columns, ``key``, ``value_type``."""
    kv = key_values(records, rec, keep).withColumn("value_type", V.kind(F.col("value")))
    return kv.filter(F.col("value_type").isin("array", "number", "boolean", "object")).select(*keep, "key", "value_type")


def raw_key_census(records: DataFrame, rec: str = "rec") -> DataFrame:
    """Per key: records holding it, and how many hold null, string, list, number or other values."""
    kv = key_values(records, rec, keep=()).withColumn("k", V.kind(F.col("value")))
    c = F.col("k")
    return kv.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(c == "null").alias("nulls"),
        F.count_if(c == "string").alias("strings"),
        F.count_if(c == "array").alias("lists"),
        F.count_if(c == "number").alias("numbers"),
        F.count_if(c.isin("boolean", "object")).alias("others"),
    )
