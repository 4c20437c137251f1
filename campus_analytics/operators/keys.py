"""Generated keys: identities and shared sequences, numbered in parallel.

A global ``row_number`` runs in one task and ``monotonically_increasing_id``
is neither consecutive nor stable, so numbering is done in three steps:
cut the rows into ranges of their order key, count each range (one small row
per range), turn the counts into offsets, and number rows inside each range.
Counts and numbers come from the same checkpointed ranges.  The result depends only on the order key, never on file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.operators.ordering import range_bucketed


def assign_identity(rows: DataFrame, col: str, order: Sequence[str], last: int = 0, step: int = 1,
                    partitions: int | None = None) -> DataFrame:
    """Number ``rows`` as ``last + step, last + 2*step, ...`` in ``order`` order.

    ``order`` must be unique over ``rows`` for the result to be deterministic.
    ``last`` is the table's high-water mark (kept apart from ``max(id)`` so a
    deleted id is never handed out again).
    """
    ranged = range_bucketed(rows, order, partitions)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range: the running total is a window over at most as many rows as there are ranges.
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(col, (F.lit(last) + (F.col("_offset") + F.col("_rn")) * F.lit(step)).cast("long")
                          ).drop("_bucket", "_rn", "_offset")


def assign_sequence(rows: DataFrame, col: str, order: Sequence[str], next_value: int = 1000, step: int = 1
                    ) -> DataFrame:
    """Number rows from a shared counter whose next value is ``next_value``."""
    return assign_identity(rows, col, order, last=next_value - step, step=step)
