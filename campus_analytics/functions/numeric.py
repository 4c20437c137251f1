"""Exact numeric helpers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from campus_analytics.functions.text import ColumnOrName, _c


def raise_by_percent(c: ColumnOrName, rate: str | Decimal, result_type: str = "smallint") -> Column:
    """``x + ceiling(x * rate)`` computed in decimal, cast back to ``result_type``.

    The rate is a decimal literal so that e.g. ``ceiling(100 * 0.07)`` is 7,
    not the 8 a binary double would give.
    """
    rate_dec = Decimal(str(rate))
    x = _c(c)
    scale = max(-rate_dec.as_tuple().exponent, 0)
    rate_lit = F.lit(rate_dec).cast(f"decimal(18,{scale})")
    raised = x.cast("decimal(18,0)") + F.ceil(x.cast("decimal(18,0)") * rate_lit)
    return raised.cast(result_type)
