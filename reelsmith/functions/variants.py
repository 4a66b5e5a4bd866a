"""Column expressions over JSON values held as Spark variants.

Raw records are ``map<string, variant>``: the map keeps key names exactly
(case and trailing spaces included) and tells an absent key (no entry) from a
JSON null (an entry holding a variant null).  These helpers classify and
convert single values without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def kind(v: Column) -> Column:
    """JSON kind of a variant: 'null', 'string', 'array', 'object', 'boolean' or 'number'.

    SQL null (an absent key) stays SQL null.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


def is_missing(v: Column) -> Column:
    """True when the key is absent or holds JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_string(v: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _string_items(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<string>")


def join_text_list(v: Column, sep: str = " ") -> Column:
    """A string unchanged; a list of strings joined with ``sep``; anything else null.

    A list counts only when every item is a string, so a list holding a number,
    an object or a JSON null gives null.  An empty list gives the empty string.
    """
    t = F.schema_of_variant(v)
    items = _string_items(v)
    all_strings = (t == "ARRAY<STRING>") | (t == "ARRAY<VOID>")
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(all_strings & F.forall(items, lambda x: x.isNotNull()), F.array_join(items, sep))
    )


def _decimal_text(v: Column) -> Column:
    """A scalar's text; numbers written with an exponent come out in plain decimals."""
    text = F.try_variant_get(v, "$", "string")
    plain = F.regexp_replace(F.try_variant_get(v, "$", "decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(F.schema_of_variant(v) == "DOUBLE", F.coalesce(plain, text)).otherwise(text)


def as_string_list(v: Column) -> Column:
    """Any JSON value as ``array<string>``.

    A string becomes a one-item list, a list keeps its items (numbers as their
    decimal text, nested values as JSON text, nulls as null), a number or
    boolean becomes its text in a one-item list, and JSON null or an absent key
    gives null.
    """
    t = F.schema_of_variant(v)
    return (
        F.when(is_missing(v), F.lit(None).cast("array<string>"))
        .when(t.startswith("ARRAY"), F.transform(F.try_variant_get(v, "$", "array<variant>"), _decimal_text))
        .otherwise(F.array(_decimal_text(v)))
    )


def as_json_text(v: Column) -> Column:
    """Canonical JSON text of a variant; JSON null gives the text 'null'."""
    return F.to_json(v)
