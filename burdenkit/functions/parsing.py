"""Text parsers as native Spark expressions (no Python UDFs).

Each function takes and returns ``Column`` objects, so parsing runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM = r"[-+]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][-+]?\d+)?"
# '(lat, lon)' and 'POINT (lon lat)': the two ways the feed writes a point.
_PAIR = rf"^\s*\(\s*({_NUM})\s*,\s*({_NUM})\s*\)\s*$"
_POINT = rf"^\s*(?i:POINT)\s*\(\s*({_NUM})\s+({_NUM})\s*\)\s*$"

INF = float("inf")


def geolocation(text: Column) -> Column:
    """Parse a point into ``struct(Latitude, Longitude)``; NULLs when unparseable."""
    pair = text.rlike(_PAIR)
    point = text.rlike(_POINT)
    lat = (F.when(pair, F.regexp_extract(text, _PAIR, 1))
           .when(point, F.regexp_extract(text, _POINT, 2)))
    lon = (F.when(pair, F.regexp_extract(text, _PAIR, 2))
           .when(point, F.regexp_extract(text, _POINT, 1)))
    return F.struct(lat.try_cast("double").alias("Latitude"),
                    lon.try_cast("double").alias("Longitude"))


# Age phrases in question text, tried at each position from the left, so the
# leftmost phrase decides. Matching is case-sensitive.
_AGE_PHRASE = (
    r"(aged\s*(>=|<=|>|<)\s*(\d+(?:\.\d+)?)"
    r"|aged\s*(\d+(?:\.\d+)?)\s*-\s*(\d+(?:\.\d+)?)"
    r"|youth|high school student|middle school student|elementary school student)"
)
# Fixed age ranges of the named groups.
NAMED_AGE_GROUPS: dict[str, tuple[float, float]] = {
    "youth": (18.0, 24.0),
    "high school student": (14.0, 18.0),
    "middle school student": (11.0, 13.0),
    "elementary school student": (5.0, 10.0),
}


def age_range_from_question(question: Column) -> Column:
    """``struct(AgeStart, AgeEnd)`` implied by a question's text.

    ``aged >= n`` gives (n, inf), ``aged > n`` (n+1, inf), ``aged <= n`` (0, n),
    ``aged < n`` (0, n-1), ``aged a-b`` (a, b); named groups have fixed ranges.
    Anything else gives two NULLs.
    """
    phrase = F.regexp_extract(question, _AGE_PHRASE, 1)
    op = F.regexp_extract(question, _AGE_PHRASE, 2)
    n = F.regexp_extract(question, _AGE_PHRASE, 3).try_cast("double")
    a = F.regexp_extract(question, _AGE_PHRASE, 4).try_cast("double")
    b = F.regexp_extract(question, _AGE_PHRASE, 5).try_cast("double")
    inf = F.lit(INF)
    start = (F.when(op == ">=", n).when(op == ">", n + 1)
             .when(op.isin("<=", "<"), F.lit(0.0))
             .when(a.isNotNull(), a))
    end = (F.when(op.isin(">=", ">"), inf).when(op == "<=", n)
           .when(op == "<", n - 1).when(a.isNotNull(), b))
    for name, (lo, hi) in NAMED_AGE_GROUPS.items():
        start = start.when(phrase == name, F.lit(lo))
        end = end.when(phrase == name, F.lit(hi))
    return F.struct(start.cast("double").alias("AgeStart"), end.cast("double").alias("AgeEnd"))


_BRACKET_UNDER = r"^(?i:under)\s+(\d+)"
_BRACKET_SPAN = r"^(\d+)\s+to\s+(\d+)"
_BRACKET_OPEN = r"^(\d+)\s*(?:\+|years?\s+and\s+(?:over|older))"
_BRACKET_ONE = r"^(\d+)$"


def age_bracket(label: Column) -> tuple[Column, Column]:
    """Bounds of a spreadsheet age label such as '.Under 5 years' or '.85+'.

    'Under n years' gives (0, n-1); 'a to b years' (a, b); 'n years and over'
    or 'n+' (n, inf); a bare 'n' (n, n). Other labels give two NULLs.
    """
    text = F.trim(F.regexp_replace(label, r"^\.+", ""))
    under = F.regexp_extract(text, _BRACKET_UNDER, 1).try_cast("double")
    lo = F.regexp_extract(text, _BRACKET_SPAN, 1).try_cast("double")
    hi = F.regexp_extract(text, _BRACKET_SPAN, 2).try_cast("double")
    open_ = F.regexp_extract(text, _BRACKET_OPEN, 1).try_cast("double")
    one = F.regexp_extract(text, _BRACKET_ONE, 1).try_cast("double")
    start = (F.when(text.rlike(_BRACKET_UNDER), F.lit(0.0))
             .when(text.rlike(_BRACKET_SPAN), lo)
             .when(text.rlike(_BRACKET_OPEN), open_)
             .when(text.rlike(_BRACKET_ONE), one))
    end = (F.when(text.rlike(_BRACKET_UNDER), under - 1)
           .when(text.rlike(_BRACKET_SPAN), hi)
           .when(text.rlike(_BRACKET_OPEN), F.lit(math.inf))
           .when(text.rlike(_BRACKET_ONE), one))
    return start, end


def trim_space(text: Column) -> Column:
    """Text without leading and trailing white space of any kind, no-break spaces and tabs included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def separated_count(text: Column) -> Column:
    """'1,234' as a bigint; empty or non-numeric text gives NULL."""
    return F.regexp_replace(F.trim(text), ",", "").try_cast("bigint")


def thousands_to_count(text: Column, scale: int = 1000) -> Column:
    """Formatted thousands ('4,480.089') as a whole count, rounded half up.

    The separators are removed and the rest read as an exact decimal, so the
    result does not depend on how many decimals the source printed.
    """
    plain = F.regexp_replace(F.trim(text), ",", "")
    valid = plain.rlike(r"^\d+(\.\d+)?$")
    scaled = plain.try_cast("decimal(38,18)") * F.lit(scale).cast("decimal(10,0)")
    return F.when(valid, F.round(scaled, 0).try_cast("bigint"))


def year_from_url(url: Column) -> Column:
    """The integer after 'year=' in a URL, or NULL."""
    return F.regexp_extract(url, r"[?&]year=(\d+)", 1).try_cast("int")
