"""Text patterns of the film-record grammar, written for Java's regex engine.

The grammar was first written for Python's ``re``.  Two flags make Java agree
with it: ``(?U)`` lets ``\\s`` match Unicode spaces such as the no-break space
and ``\\d`` Unicode digits, and ``(?d)`` lets ``.`` match everything but ``\\n``.
"""

from __future__ import annotations

PY = "(?Ud)"
PY_IGNORE_CASE = "(?iUd)"

# Film id inside an IMDb link: 'tt' and seven digits.
FILM_ID = r"tt\d{7}"

# A dollar range: from the first '$' to the last dash not followed by a lower-case letter.
MONEY_RANGE = r"\$.*[-—–](?![a-z])"

# A bracketed citation mark and the white space after it.
CITATION = r"\[\d+\]\s*"

# Money with a scale word ("$21.4 million", "$1 billon") and money in digit groups ("$12,345,678").
MONEY_SCALED = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
MONEY_GROUPED = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

# The twelve English month names, case-sensitive.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"

# Release-date forms, in priority order: "July 11, 1990", "1990-07-11", "July 1990", "1990".
DATE_FULL = MONTH + r"\s[123]\d,\s\d{4}"
DATE_NUMERIC = r"\d{4}.[01]\d.[123]\d"
DATE_MONTH_YEAR = MONTH + r"\s\d{4}"
DATE_YEAR = r"\d{4}"

# Running-time forms: hours with optional minutes ("1 hour 30", "2h"), or minutes ("102 min").
DURATION_HOURS = r"(\d+)\s*ho?u?r?s?\s*(\d*)"
DURATION_MINUTES = r"(\d+)\s*m"


def py(pattern: str, ignore_case: bool = False) -> str:
    """Prefix a pattern with the flags that give it Python semantics in Java."""
    return (PY_IGNORE_CASE if ignore_case else PY) + pattern
