"""Keep one row per key, with the other rows returned as repeats.

Exact copies are collapsed first with a map-side partial aggregate, so a key
that holds a huge number of identical rows costs one row per map task in the
shuffle.  The winner per key is a ``min`` over a struct (again partial
aggregation, no sort of whole groups).  Repeats are rebuilt from the copy
counts in bounded chunks that are spread over tasks before they expand, so no
task materializes an unbounded group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows expanded from one chunk; a repeat group of n copies becomes n/CHUNK chunks.
REPEAT_CHUNK = 4096


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, repeats).

    ``kept`` has one row per distinct ``keys`` value: the smallest by ``order``,
    then by the remaining columns (so the choice never depends on layout).
    ``repeats`` holds every other row with its multiplicity, so
    ``kept.count() + repeats.count() == df.count()``.  NULL keys form a group.
    """
    contents = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return keep_first_counted(contents, keys, order, "_copies")


def keep_first_counted(contents: DataFrame, keys: Sequence[str], order: Sequence[str], count_col: str
                       ) -> tuple[DataFrame, DataFrame]:
    """``keep_first`` over distinct rows that carry their number of copies in ``count_col``.

    Both outputs are derived from ``contents`` alone, so the input is read
    once and the shuffle that produced ``contents`` is reused by every branch.
    """
    cols = [c for c in contents.columns if c != count_col]
    rest = [c for c in cols if c not in keys and c not in order]
    ranked = list(order) + rest
    # Rows of ``contents`` are distinct, so the trailing copy count never decides the minimum;
    # it keeps the count referenced, so every branch shares the aggregate that made ``contents``.
    winners = contents.groupBy(*keys).agg(F.min(F.struct(*ranked, count_col)).alias("_w"))
    kept = winners.select(*keys, *[F.col("_w")[c].alias(c) for c in ranked]).select(*cols)

    w = winners.alias("w")
    c = contents.alias("c")
    is_winner = F.struct(*[F.col(f"c.{k}") for k in ranked], F.col(f"c.{count_col}")).eqNullSafe(F.col("w._w"))
    tagged = c.join(w, null_safe_on(c, w, keys), "inner").select(
        *[F.col(f"c.{k}").alias(k) for k in cols],
        (F.col(f"c.{count_col}") - F.when(is_winner, 1).otherwise(0)).alias("_n"))
    repeats = expand_copies(tagged.where(F.col("_n") > 0), "_n")
    return kept, repeats


def expand_copies(df: DataFrame, count_col: str) -> DataFrame:
    """Turn each row into ``count_col`` identical rows, in bounded chunks."""
    n = F.col(count_col)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), ((n - 1) / REPEAT_CHUNK).cast("long"))))
    sized = chunks.withColumn(
        "_size", F.least(F.lit(REPEAT_CHUNK).cast("long"), n - F.col("_chunk") * REPEAT_CHUNK))
    # Chunks of one large group go to different tasks before they expand.
    spread = sized.repartition(F.xxhash64(*[F.col(c) for c in df.columns if c != count_col], F.col("_chunk")))
    out = spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    return out.drop(count_col, "_chunk", "_size", "_i")
