"""Running maxima over an arrival order, computed without one task owning a whole key.

``prior_max`` gives each row the greatest value among the rows that come
before it in an order, optionally within a key.  A plain window over the key
would sort the whole key in one task; a key that holds a third of the rows
would then own a third of the work.  Here the order is cut into contiguous
buckets: each (key, bucket) computes a running maximum of its own rows, and
a summary with one row per (key, bucket) carries the maximum of all earlier
buckets.  Only the small summary is ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campus_analytics.session import shared_dir


#: Rows that one range may hold on average before more ranges are made.
ROWS_PER_RANGE = 2_000_000


def range_count(df: DataFrame) -> int:
    """Ranges for ordered work on ``df``: the session's shuffle partitions, and more as the rows grow."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_RANGE))


def range_bucketed(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_bucket``: the number of a contiguous, balanced range of ``cols``.

    Range partitioning cuts even a key that holds a third of all rows into
    ranges of about rows/partitions each (``range_count`` by default), and bucket numbers increase along
    ``cols``.  Range bounds come from sampling, so the bucketed rows are
    checkpointed to the shared folder: every consumer, and any stage
    recomputed after an executor loss, sees the same buckets.
    """
    shared_dir(df.sparkSession)
    return df.repartitionByRange(partitions or range_count(df), *cols).withColumn("_bucket", F.spark_partition_id()).checkpoint()


def prior_max(df: DataFrame, value: str, order: Sequence[str], out: str, bucket: Column,
              keys: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: max of ``value`` over earlier rows in ``order`` within ``keys`` (NULL for the first).

    ``bucket`` must not decrease along ``order`` (for instance the hour of
    the first order column), so that every row of an earlier bucket comes
    before every row of a later one.  Ties in ``order`` must not occur.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_local_prior", F.max(value).over(inside))
    summary = b.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    across = (Window.partitionBy(*keys) if keys else Window).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    earlier = summary.select(*keys, "_bucket", F.max("_bucket_max").over(across).alias("_earlier"))
    joined = local.join(earlier, [*keys, "_bucket"], "left")
    return joined.withColumn(out, F.greatest("_local_prior", "_earlier")).drop("_bucket", "_local_prior",
                                                                               "_earlier")


def global_prior_max(df: DataFrame, value: str, order: Sequence[str], out: str,
                     partitions: int | None = None) -> DataFrame:
    """``prior_max`` over one global order.

    The buckets are balanced ranges of ``order`` (``range_bucketed``), even
    when many rows share a timestamp; the summary has one row per bucket.
    """
    return prior_max(range_bucketed(df, order, partitions), value, order, out, F.col("_bucket"))


def keyed_prior_max(df: DataFrame, value: str, order: Sequence[str], out: str, keys: Sequence[str],
                    partitions: int | None = None) -> DataFrame:
    """``prior_max`` within ``keys``, with a hot key split over balanced ranges of its order."""
    ranged = range_bucketed(df, [*keys, *order], partitions)
    return prior_max(ranged, value, order, out, F.col("_bucket"), keys=keys)
