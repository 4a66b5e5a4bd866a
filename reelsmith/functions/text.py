"""Free-text normalisation: film ids, money, release dates and running times.

Each parser adds a value column and, optionally, a status column to a
DataFrame, built from Spark's regex functions with no Python in the data
path.  Every intermediate (the text, the leftmost match, the form it
belongs to) is its own projection: a Catalyst expression that is referenced
twice is copied, not shared, so staging keeps one regex scan per row and
keeps the generated code small.  Status is one of ``ok``, ``missing`` (null
input), ``unmatched`` (no form matched) and ``invalid`` (a form matched but
names no number or date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import patterns as P

OK, MISSING, UNMATCHED, INVALID = "ok", "missing", "unmatched", "invalid"


def _status(text: Column, matched: Column, value: Column) -> Column:
    return (
        F.when(text.isNull(), F.lit(MISSING))
        .when(~matched, F.lit(UNMATCHED))
        .when(value.isNull(), F.lit(INVALID))
        .otherwise(F.lit(OK))
    )


def extract_id(link: Column, pattern: str = P.FILM_ID) -> Column:
    """Leftmost match of ``pattern`` in ``link``, or null when there is none."""
    return F.regexp_substr(link, F.lit(P.py(pattern)))


def collapse_money_ranges(text: Column) -> Column:
    """Replace a dollar range by a lone '$', leaving the range's upper bound."""
    return F.regexp_replace(text, P.py(P.MONEY_RANGE), r"\$")


def strip_citations(text: Column) -> Column:
    """Remove bracketed citation numbers and the white space after them."""
    return F.regexp_replace(text, P.py(P.CITATION), "")


def _shift_decimal(number: Column, places: Column) -> Column:
    """Multiply decimal text by 10**places exactly, by moving its decimal point.

    '21.4' shifted by 6 is '21400000.0'.  Moving the point in the text avoids
    both binary rounding (4.1 * 10**6 = 4099999.9999999995 in doubles) and
    decimal overflow on long digit runs; the final cast rounds once.
    """
    whole = F.regexp_extract(number, r"^(\d+)", 1)
    frac = F.regexp_extract(number, r"\.(\d*)$", 1)
    head = F.when(places == 9, F.rpad(frac, 9, "0")).otherwise(F.rpad(frac, 6, "0"))
    tail = F.when(places == 9, F.substring(frac, 10, 1 << 30)).otherwise(F.substring(frac, 7, 1 << 30))
    return F.concat(whole, head, F.lit("."), tail, F.lit("0")).try_cast("double")


_DIGITS = [chr(c) for c in range(128, 0x110000) if chr(c).isdecimal()]


def _ascii_digits(text: Column) -> Column:
    """Decimal digits of any script as 0 to 9."""
    return F.translate(text, "".join(_DIGITS), "".join(str(int(digit)) for digit in _DIGITS))


def _tmp(target: str, part: str) -> str:
    return f"__{target}_{part}"


Steps = list[dict[str, Column]]


def run_steps(df: DataFrame, *plans: tuple[Steps, list[str]]) -> DataFrame:
    """Apply several parsers' steps in lockstep, then drop their intermediate columns.

    Each plan is ``(steps, temporaries)``; step k of every plan is added in
    one projection, and a step only reads columns made by earlier steps.  A
    Catalyst expression referenced twice is copied rather than shared, so
    staging keeps one regex scan per row, and running the parsers side by
    side keeps the number of projections small.
    """
    depth = max(len(steps) for steps, _ in plans)
    for k in range(depth):
        merged: dict[str, Column] = {}
        for steps, _ in plans:
            if k < len(steps):
                merged.update(steps[k])
        df = df.withColumns(merged)
    return df.drop(*[t for _, temps in plans for t in temps])


def money_steps(text: Column, value: str, status: str | None = None, strip_cites: bool = False):
    """Steps adding ``value`` (dollars) and optionally ``status`` from ``text``.

    Collapse ranges, optionally strip citations, then take the leftmost match
    (case ignored) of a scaled amount ("$21.4 million") or a grouped one
    ("$12,345,678"), the scaled form winning at the same position.  A scaled
    amount is multiplied by 10**6 or 10**9 exactly; a grouped one loses '$',
    commas and white space, and a single dot stays a decimal point.
    """
    t, m, n = _tmp(value, "text"), _tmp(value, "match"), _tmp(value, "number")
    cleaned = collapse_money_ranges(F.col(t))
    if strip_cites:
        cleaned = strip_citations(cleaned)
    found = F.col(m)
    places = F.when(F.lower(found).contains("b"), F.lit(9)).otherwise(F.lit(6))
    parsed = (
        F.when(found.isNull(), F.lit(None).cast("double"))
        .when(found.rlike("[A-Za-z]"), _shift_decimal(F.col(n), places))
        .otherwise(F.regexp_replace(found, P.py(r"[$,\s]"), "").try_cast("double"))
    )
    steps = [
        {t: text},
        {m: _ascii_digits(F.regexp_substr(cleaned, F.lit(P.py(f"{P.MONEY_SCALED}|{P.MONEY_GROUPED}", ignore_case=True))))},
        {n: F.regexp_extract(found, P.py(r"\d+\.?\d*"), 0)},
        {value: parsed},
    ]
    if status:
        steps.append({status: _status(F.col(t), found.isNotNull(), F.col(value))})
    return steps, [t, m, n]


def with_money(
    df: DataFrame, text: Column, value: str, status: str | None = None, strip_cites: bool = False
) -> DataFrame:
    """Add ``value`` (dollars, double) and optionally ``status``, parsed from ``text``; see :func:`money_steps`."""
    return run_steps(df, money_steps(text, value, status, strip_cites))


_DATE_PARTS = [
    r"(" + P.MONTH + r")\s([123]\d),\s(\d{4})",
    r"(\d{4}).([01]\d).([123]\d)",
    r"(" + P.MONTH + r")\s(\d{4})",
    r"(\d{4})",
]
_DATE_FORMS = P.py("|".join(_DATE_PARTS))
_DATE_FORM_ALONE = [P.py("^(?:" + part + ")$") for part in _DATE_PARTS]


def release_date_steps(text: Column, value: str, status: str | None = None):
    """Steps adding ``value`` (date) and optionally ``status`` from ``text``, by the leftmost of four forms.

    Forms, the earlier winning at the same position: "July 11, 1990" (that
    day), "1990-07-11" with any separators (that day), "July 1990" (first of
    the month) and "1990" (January 1).  Month names are case-sensitive.  A
    match naming no real date, such as February 30, gives null and 'invalid'.
    The text is scanned once; the short match is then assigned to the first
    form it fully matches (the form the scan chose) and read from there.
    """
    t, m, f = _tmp(value, "text"), _tmp(value, "match"), _tmp(value, "form")
    y, mo, d = _tmp(value, "year"), _tmp(value, "month"), _tmp(value, "day")
    found, fc = F.col(m), F.col(f)
    form = None
    for i, pattern in enumerate(_DATE_FORM_ALONE):
        form = F.when(found.rlike(pattern), F.lit(i)) if form is None else form.when(found.rlike(pattern), F.lit(i))
    months = F.array(*[F.lit(x) for x in P.MONTH_NAMES])

    def part(i: int, group: int) -> Column:
        return F.regexp_extract(found, _DATE_FORM_ALONE[i], group)

    def month_no(name: Column) -> Column:
        return F.array_position(months, name).cast("string")

    year = F.when(fc == 0, part(0, 3)).when(fc == 1, part(1, 1)).when(fc == 2, part(2, 2)).when(fc == 3, part(3, 1))
    month = (
        F.when(fc == 0, month_no(part(0, 1))).when(fc == 1, part(1, 2))
        .when(fc == 2, month_no(part(2, 1))).when(fc == 3, F.lit("1"))
    )
    day = F.when(fc == 0, part(0, 2)).when(fc == 1, part(1, 3)).when(fc.isNotNull(), F.lit("1"))
    iso = F.concat_ws("-", F.col(y), F.lpad(F.col(mo), 2, "0"), F.lpad(F.col(d), 2, "0"))
    steps = [
        {t: text},
        {m: F.regexp_substr(F.col(t), F.lit(_DATE_FORMS))},
        {f: form},
        {y: year, mo: month, d: day},
        {value: F.when(F.col(y).isNotNull(), F.try_to_date(iso, "yyyy-MM-dd"))},
    ]
    if status:
        steps.append({status: _status(F.col(t), found.isNotNull(), F.col(value))})
    return steps, [t, m, f, y, mo, d]


def with_release_date(df: DataFrame, text: Column, value: str, status: str | None = None) -> DataFrame:
    """Add ``value`` (date) and optionally ``status``, parsed from ``text``; see :func:`release_date_steps`."""
    return run_steps(df, release_date_steps(text, value, status))


_DURATION_FORMS = P.py(P.DURATION_HOURS + "|" + P.DURATION_MINUTES)


def running_time_steps(text: Column, value: str, status: str | None = None):
    """Steps adding ``value`` (minutes) and optionally ``status`` from ``text``.

    The leftmost match of "<h> hours <m>" (hours times 60 plus the optional
    minutes) or, at the same position, "<m> m".  Text that matches neither
    gives 0 and 'unmatched'; null stays null with 'missing'.  The text is
    scanned once; only the hour form contains an 'h'.
    """
    t, m = _tmp(value, "text"), _tmp(value, "match")
    found = F.col(m)
    lead = F.regexp_extract(found, P.py(r"^(\d+)"), 1)
    trail = F.regexp_extract(found, P.py(r"(\d*)$"), 1)

    def num(c: Column) -> Column:
        return F.coalesce(c.try_cast("double"), F.lit(0.0))

    minutes = (
        F.when(F.col(t).isNull(), F.lit(None).cast("double"))
        .when(found.isNull(), F.lit(0.0))
        .when(found.contains("h"), num(lead) * 60 + num(trail))
        .otherwise(num(lead))
    )
    steps = [{t: text}, {m: _ascii_digits(F.regexp_substr(F.col(t), F.lit(_DURATION_FORMS)))}, {value: minutes}]
    if status:
        steps.append({status: F.when(F.col(t).isNull(), F.lit(MISSING)).when(found.isNull(), F.lit(UNMATCHED))
                      .otherwise(F.lit(OK))})
    return steps, [t, m]


def with_running_time(df: DataFrame, text: Column, value: str, status: str | None = None) -> DataFrame:
    """Add ``value`` (minutes, double) and optionally ``status``, parsed from ``text``; see :func:`running_time_steps`."""
    return run_steps(df, running_time_steps(text, value, status))


def matches(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """True when ``text`` contains a match of ``pattern`` (Python semantics)."""
    return text.rlike(P.py(pattern, ignore_case))
