"""Ranking, lag and group-maximum operators that stay balanced under skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_by_value(df: DataFrame, partition_cols: Sequence[str], value_col: str, rank_col: str,
                        descending: bool = True) -> DataFrame:
    """Add the dense rank of ``value_col`` within ``partition_cols``.

    A dense rank depends only on the distinct values of its partition, so the
    window runs over the distinct (partition, value) pairs and the ranks are
    joined back.  A partition with few distinct keys but billions of rows (a
    term holding every student) never lands in a single task.  Rows with a
    NULL value get a NULL rank.
    """
    order = F.desc_nulls_last(value_col) if descending else F.asc_nulls_last(value_col)
    pairs = df.select(*partition_cols, value_col).where(F.col(value_col).isNotNull()).distinct()
    ranks = pairs.withColumn(rank_col, F.dense_rank().over(Window.partitionBy(*partition_cols).orderBy(order))
                             .cast("long"))
    return df.join(ranks, [*partition_cols, value_col], "left")


def lag_default(df: DataFrame, keys: Sequence[str], order: str, col: str, out: str, offset: int = 1,
                default=0) -> DataFrame:
    """Value of ``col`` ``offset`` rows earlier within ``keys`` (by ``order``), else ``default``."""
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.lag(col, offset, default).over(w))


def rows_at_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Every row whose ``col`` equals its group's maximum (ties all kept); rows with a NULL value drop out.

    Spark turns ``rank = 1`` into a group limit, so each task drops a group's lower rows before the shuffle, and the
    rows are read once.
    """
    top = Window.partitionBy(*keys).orderBy(F.desc(col))
    return df.where(F.col(col).isNotNull()).withColumn("_rank", F.rank().over(top)).where("_rank = 1").drop("_rank")


def group_count(df: DataFrame, keys: Sequence[str], out: str = "total") -> DataFrame:
    """``COUNT(*)`` per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def pivot_counts(df: DataFrame, keys: Sequence[str], on: str, values: Sequence[str], names: Sequence[str]
                 ) -> DataFrame:
    """Count rows per group spread over a fixed list of ``on`` values, zero-filled.

    One aggregate with a conditional sum per column; every group present in
    ``df`` appears, even with zeros in every listed column.
    """
    aggs = [F.sum(F.when(F.col(on) == v, 1).otherwise(0)).cast("long").alias(n) for v, n in zip(values, names)]
    return df.groupBy(*keys).agg(*aggs)


def pivot_sum(df: DataFrame, keys: Sequence[str], on: str, values: Sequence, measure: str) -> DataFrame:
    """``SUM(measure)`` spread over a fixed column list; empty cells are NULL."""
    return df.groupBy(*keys).pivot(on, list(values)).agg(F.sum(measure))


def top_k(df: DataFrame, k: int, order_cols: Sequence, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order_cols`` order, numbered 1..k.

    ``limit`` after ``orderBy`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps k rows, so only k rows per task reach the final merge.
    """
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))
