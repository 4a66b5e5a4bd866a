"""Type conversions for text exports: strict, lenient and flag conversions.

Strict conversions fail the query on the first malformed value, through
ANSI casts or ``raise_error``; lenient ones fall back to null or a default
with ``try_cast``.  None of them uses Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Decimal or scientific-notation text; words such as NaN or Infinity are not numbers here.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def flag_to_boolean(text: Column, true_text: str = "True") -> Column:
    """True exactly when the text equals ``true_text``; null and anything else are false."""
    return text.eqNullSafe(F.lit(true_text))


def _fail(name: str, text: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"malformed {name}: "), F.coalesce(text, F.lit("<null>"))))


def strict_long(text: Column, name: str, required: bool = False) -> Column:
    """Integer text (optional sign, surrounding spaces) as bigint; anything else fails.

    Null stays null unless ``required``, in which case it fails too.
    """
    result = F.when(text.rlike(_INTEGER_TEXT), text.cast("bigint")).otherwise(_fail(name, text))
    if required:
        return result
    return F.when(text.isNull(), F.lit(None).cast("bigint")).otherwise(result)


def strict_double(text: Column, name: str) -> Column:
    """Decimal or scientific-notation text as double, failing on anything else; null stays null."""
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(text.rlike(_DECIMAL_TEXT), text.cast("double"))
        .otherwise(_fail(name, text).cast("double"))
    )


def converts(text: Column, to: str) -> Column:
    """Whether the strict conversion to ``to`` (bigint, double or date) takes the text; false for null."""
    fits = {
        "bigint": text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(_DECIMAL_TEXT),
        "date": F.try_to_date(text, "yyyy-MM-dd").isNotNull(),
    }[to]
    return F.coalesce(fits, F.lit(False))


def strict_date(text: Column, name: str, fmt: str = "yyyy-MM-dd") -> Column:
    """Date text in ``fmt``, failing on malformed or impossible dates; null stays null."""
    return F.when(text.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(F.try_to_date(text, fmt), _fail(name, text).cast("date"))
    )


def number_or_default(text: Column, default: float = 0.0) -> Column:
    """Decimal or scientific-notation text as double; null, empty or other text gives ``default``."""
    return F.coalesce(number_or_null(text), F.lit(default))


def number_or_null(text: Column, to: str = "double") -> Column:
    """Decimal or scientific-notation text as a number of type ``to``; other text gives null.

    For integral types, numeric text with a fraction ("14075.0") is truncated
    after a double conversion.
    """
    valid = text.rlike(_DECIMAL_TEXT)
    if to == "double":
        return F.when(valid, text.try_cast("double"))
    return F.when(valid, F.coalesce(text.try_cast(to), text.try_cast("double").try_cast(to)))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp, independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.expr(_EPOCH))
