"""Term codes.

A term is ``YYS1`` (January-June) or ``YYS2`` (July-December) with ``YY`` the
two-digit year after 2000.  Because the code is fixed-width, text order is
time order, which the reports rely on for "latest" and "previous" terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campus_analytics.functions.text import ColumnOrName, _c

# Whole-value match: two digits [12][0-9], then S, then 1 or 2.  \A and \z
# anchor the whole text, so a trailing newline does not match.
PERIOD_PATTERN = r"\A[12][0-9]S[12]\z"


def normalize_period(c: ColumnOrName = "period") -> Column:
    """Remove surrounding spaces (U+0020 only) and upper-case; NULL stays NULL."""
    return F.upper(F.trim(_c(c)))


def is_valid_period(normalized: ColumnOrName) -> Column:
    """True when an already normalized code matches the term pattern."""
    return F.coalesce(_c(normalized).rlike(PERIOD_PATTERN), F.lit(False))


def period_year(normalized: ColumnOrName) -> Column:
    """Calendar year of a valid term code: 2000 + YY."""
    return F.lit(2000) + F.substring(_c(normalized), 1, 2).cast("int")


def previous_term(normalized: ColumnOrName) -> Column:
    """The calendar term just before: YYS2 -> YYS1, YYS1 -> (YY-1)S2."""
    c = _c(normalized)
    yy = F.substring(c, 1, 2).cast("int")
    return F.when(F.substring(c, 4, 1) == "2", F.concat(F.substring(c, 1, 2), F.lit("S1"))).otherwise(
        F.concat(F.lpad((yy - 1).cast("string"), 2, "0"), F.lit("S2")))


def term_index(normalized: ColumnOrName) -> Column:
    """Consecutive number of a valid term code: 2 * YY + half - 1 (``10S1`` is 20, ``10S2`` 21)."""
    c = _c(normalized)
    return F.substring(c, 1, 2).cast("int") * 2 + F.substring(c, 4, 1).cast("int") - 1


def term_of_index(index: ColumnOrName) -> Column:
    """The term code numbered ``index`` by ``term_index``."""
    i = _c(index)
    return F.concat(F.lpad(F.floor(i / 2).cast("string"), 2, "0"), F.lit("S"), (i % 2 + 1).cast("string"))
