"""Text helpers.

Text rules follow a case-insensitive, accent-sensitive comparison that ignores
trailing spaces: two names are the same key when ``lower(rtrim(x))`` agree.
Spark's ``trim``/``rtrim`` remove only U+0020, which is the intended rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: ColumnOrName) -> Column:
    """Comparison key: lower case, trailing spaces removed (leading spaces kept)."""
    return F.lower(F.rtrim(_c(c)))


def utf16_length(c: ColumnOrName) -> Column:
    """Length in UTF-16 code units, the unit of declared text widths."""
    return (F.octet_length(F.encode(_c(c), "UTF-16LE")) / 2).cast("long")


def concat_text(*cols: ColumnOrName) -> Column:
    """String concatenation where any NULL input gives NULL."""
    return F.concat(*[_c(c) for c in cols])


def full_name(first: ColumnOrName = "first_name", last: ColumnOrName = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return concat_text(first, F.lit(" "), last)


def contains_ci(c: ColumnOrName, text: str) -> Column:
    """``c`` contains ``text`` when both are lower-cased (accents still matter)."""
    return F.lower(_c(c)).contains(text.lower())


def upper_text(c: ColumnOrName) -> Column:
    """Unicode upper case, independent of locale."""
    return F.upper(_c(c))


def split_surnames(c: ColumnOrName) -> tuple[Column, Column]:
    """Split a trimmed surname at its first run of spaces: (paternal, maternal)."""
    parts = F.split(F.trim(_c(c)), " +", 2)
    return F.get(parts, 0), F.get(parts, 1)
