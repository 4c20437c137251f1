"""Materialized counts kept current from deltas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def refresh_counts(stored: DataFrame, inserted: DataFrame | None, deleted: DataFrame | None,
                   keys: Sequence[str], total_col: str) -> DataFrame:
    """Apply row deltas to a stored count table without rescanning the base table.

    ``inserted`` and ``deleted`` hold one row per added or removed base row
    (only ``keys`` are read).  Each is pre-aggregated before the union, so the
    shuffle carries one row per group and delta, and a group whose total
    reaches zero disappears.
    """
    parts = [stored.select(*keys, F.col(total_col).cast("long").alias(total_col))]
    if inserted is not None:
        parts.append(inserted.groupBy(*keys).agg(F.count(F.lit(1)).alias(total_col)))
    if deleted is not None:
        parts.append(deleted.groupBy(*keys).agg((-F.count(F.lit(1))).alias(total_col)))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    refreshed = merged.groupBy(*keys).agg(F.sum(total_col).cast("long").alias(total_col))
    return refreshed.where(F.col(total_col) > 0)
