"""Rule checks that return the offending rows.

Parquet tables enforce no keys or checks, so each rule is a Spark job that
finds its violations.  Every check returns the offending rows with a ``rule``
column naming what failed; group-based checks pre-aggregate per key before
they join back, so one hot key costs one row in the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campus_analytics.functions.text import text_key, utf16_length
from campus_analytics.operators.dedupe import null_safe_on


def check_not_null(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, required column) whose value is NULL: ``id_cols``, ``column_name``."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]))
    return (df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]))
            .select(*id_cols, F.explode(missing).alias("column_name")))


def key_groups(df: DataFrame, keys: Sequence[Column | str], names: Sequence[str]) -> DataFrame:
    """Row count per key value (NULL is a value): ``names`` + ``copies``."""
    cols = [(F.col(k) if isinstance(k, str) else k).alias(n) for k, n in zip(keys, names)]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key groups that repeat or contain a NULL part: ``keys`` + ``copies``."""
    groups = key_groups(df, keys, keys)
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return groups.where((F.col("copies") > 1) | any_null)


def check_unique(df: DataFrame, col: str, key_name: str = "key", normalize=text_key) -> DataFrame:
    """Rows whose normalized ``col`` is shared with another row; NULL counts as a value.

    Returns the rows of ``df`` with ``key_name`` added.
    """
    keyed = df.withColumn(key_name, normalize(col))
    shared = key_groups(keyed, [key_name], [key_name]).where(F.col("copies") > 1).select(key_name)
    k = keyed.alias("k")
    s = shared.alias("s")
    return k.join(s, null_safe_on(k, s, [key_name]), "left_semi")


def first_wins_unique(df: DataFrame, key: Column, order: Sequence[str]) -> DataFrame:
    """Flag rows that lose a uniqueness rule to an earlier row with the same non-NULL key.

    Adds ``_dup`` (boolean).  The earliest row by ``order`` per key wins; the
    winner per key comes from a partial aggregate, then a join marks losers.
    Rows without a key can't lose; a hash of their order columns spreads them over the join's tasks.
    """
    keyed = df.withColumn("_ukey", key)
    winners = (keyed.where(F.col("_ukey").isNotNull()).groupBy("_ukey")
               .agg(F.min(F.struct(*order)).alias("_first")))
    winners = winners.withColumnRenamed("_ukey", "_wkey")
    spread = F.coalesce(F.col("_ukey"), F.xxhash64(*order).cast("string"))
    joined = keyed.join(winners, spread == F.col("_wkey"), "left")
    is_dup = F.col("_ukey").isNotNull() & F.col("_first").isNotNull() & ~F.struct(*order).eqNullSafe(F.col("_first"))
    return joined.withColumn("_dup", is_dup).drop("_ukey", "_wkey", "_first")


def check_rules(df: DataFrame, rules: Mapping[str, Column], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, rule) where the rule's predicate is false; NULL passes.

    All rules are evaluated in a single pass over ``df``.
    """
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(p, F.lit(True)), F.lit(name))
                                       for name, p in rules.items()]))
    return df.select(*id_cols, F.explode(failed).alias("rule"))


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Orphan references: ``missing_id`` and ``rows`` (child rows with it).

    The child is reduced to one row per referenced id before the anti-join,
    so the join input is the number of distinct ids, not of child rows.
    """
    refs = (child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("missing_id"))
            .agg(F.count(F.lit(1)).alias("rows")))
    parents = parent.select(F.col(parent_col).alias("missing_id"))
    return refs.join(parents, "missing_id", "left_anti")


def length_violation(col: str, limit: int) -> Column:
    """Text longer than ``limit`` UTF-16 code units (NULL never violates)."""
    return F.coalesce(utf16_length(col) > limit, F.lit(False))


def range_violation(col: str, low: int, high: int) -> Column:
    """Value outside ``[low, high]`` (NULL never violates)."""
    return F.coalesce(~F.col(col).between(low, high), F.lit(False))


def count_violations(df: DataFrame, table: str, checks: Mapping[str, Column]) -> DataFrame:
    """Per column, the number of rows violating its check, in one aggregate pass.

    Returns (table_name, column_name, violations) for columns with at least one.
    """
    sums = df.agg(*[F.sum(F.when(c, 1).otherwise(0)).cast("long").alias(name) for name, c in checks.items()])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("violations")) for name in checks])).alias("v"))
    return stacked.select(F.lit(table).alias("table_name"), "v.column_name",
                          F.coalesce(F.col("v.violations"), F.lit(0)).cast("long").alias("violations")
                          ).where(F.col("violations") > 0)
