"""Texts that hold Python literals, read with Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quoted string, a run of anything else, or a quote that nothing closes.
PARTS = r"""(?s)'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++|."""
#: An escape, or a run of plain characters.
PIECES = r"(?s)\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U[0-9A-Fa-f]{8}|[0-7]{1,3}|.)|[^\\]++"
ESCAPES = {
    "\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\r": "\r", "\\t": "\t",
    "\\a": "\a", "\\b": "\b", "\\f": "\f", "\\v": "\v", "\\\n": "",
}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _unescaped(text: Column) -> Column:
    named = F.create_map(*(F.lit(x) for pair in ESCAPES.items() for x in pair))

    def plain(piece: Column) -> Column:
        code = F.regexp_extract(piece, r"^\\[xuU]([0-9A-Fa-f]{2,})$", 1)
        octal = F.regexp_extract(piece, r"^\\([0-7]+)$", 1)
        code = F.when(octal != "", F.conv(octal, 8, 16)).otherwise(code)
        return F.when(code != "", F.decode(F.unhex(F.lpad(code, 8, "0")), "UTF-32")).otherwise(F.coalesce(named[piece], piece))

    pieces = F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(F.transform(pieces, plain), "")).otherwise(text)


def python_literal(text: Column) -> Column:
    """The value of a Python literal as a variant in an array of one; null for null and for other texts.

    Lists, dictionaries with text keys, strings, numbers, ``None``, ``True`` and ``False``
    are read.  Named escapes (``\\N{...}``) stay as written.
    """

    def as_json(part: Column) -> Column:
        inner = F.to_json(F.array(_unescaped(F.substr(part, F.lit(2), F.length(part) - 2))))
        # Lower-case words are JSON's constants, not Python's: spoil them before translating.
        bare = F.regexp_replace(part, r"\b[a-z]", "?")
        for word, constant in (("None", "null"), ("True", "true"), ("False", "false")):
            bare = F.regexp_replace(bare, rf"\b{word}\b", constant)
        bare = F.regexp_replace(bare, r",(\s*[\]}])", "$1")
        quoted = (F.length(part) > 1) & F.left(part, F.lit(1)).isin("'", '"')
        return F.when(quoted, F.regexp_extract(inner, r"(?s)^\[(.*)\]$", 1)).otherwise(bare)

    parts = F.transform(F.regexp_extract_all(text, F.lit(PARTS), F.lit(0)), as_json)
    value = F.try_parse_json(F.concat(F.lit("["), F.array_join(parts, ""), F.lit("]")))
    return once(value, lambda v: F.when(F.size(F.try_variant_get(v, "$", "array<variant>")) == 1, v))
