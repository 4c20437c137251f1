"""Data changes as pure functions from a table state to the next state.

Parquet has no UPDATE, DELETE or MERGE, and no cross-table commit, so a change
builds the candidate state lazily, validates it, and the caller writes it to
a new location.  Inputs are never modified.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ChangeRejected(Exception):
    """A change broke a rule; nothing was applied.

    ``offending_rows`` holds the id of every offending row, for writing next to the run; ``count`` is their number.
    """

    def __init__(self, message: str, offending_rows: DataFrame, count: int):
        super().__init__(message)
        self.offending_rows = offending_rows
        self.count = count


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns on matching rows; every right-hand side sees the old values."""
    matched = F.coalesce(cond, F.lit(False))
    return df.withColumns({name: F.when(matched, value).otherwise(F.col(name)).cast(df.schema[name].dataType)
                           for name, value in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def delete_children(child: DataFrame, deleted_keys: DataFrame, child_col: str, key_col: str) -> DataFrame:
    """Cascade: child rows that do not reference a deleted parent key."""
    return child.join(deleted_keys.select(F.col(key_col).alias(child_col)), child_col, "left_anti")


def delete_cascade(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str, str]], table: str,
                   cond: Column) -> dict[str, DataFrame]:
    """Delete matching rows of ``table`` and, recursively, the children that reference them.

    ``links`` are ``(child_table, child_col, parent_table, parent_col)`` with
    cascade semantics.  Returns the next state of every table.
    """
    state = dict(tables)
    pending = [(table, state[table].where(F.coalesce(cond, F.lit(False))))]
    state[table] = delete_where(state[table], cond)
    while pending:
        parent, removed = pending.pop(0)
        for child, child_col, parent_table, parent_col in links:
            if parent_table != parent:
                continue
            keys = removed.select(parent_col).distinct()
            gone = state[child].join(keys.select(F.col(parent_col).alias(child_col)), child_col, "left_semi")
            state[child] = delete_children(state[child], keys, child_col, parent_col)
            pending.append((child, gone))
    return state


def delete_set_null(child: DataFrame, deleted_keys: DataFrame, child_col: str, key_col: str) -> DataFrame:
    """``ON DELETE SET NULL``: clear references to deleted parents, keep every child row."""
    flags = deleted_keys.select(F.col(key_col).alias(child_col)).distinct().withColumn("_gone", F.lit(True))
    joined = child.join(flags, child_col, "left")
    return joined.withColumn(child_col, F.when(F.col("_gone"), F.lit(None)).otherwise(F.col(child_col))
                             .cast(child.schema[child_col].dataType)).select(*child.columns)


def check_restrict(child: DataFrame, changed_keys: DataFrame, child_col: str, key_col: str) -> DataFrame:
    """``NO ACTION``: child rows that block deleting or re-keying the given parents."""
    return child.join(changed_keys.select(F.col(key_col).alias(child_col)), child_col, "left_semi")


@dataclass
class GuardedResult:
    state: DataFrame
    matched: int
    applied: bool


def update_guarded(df: DataFrame, cond: Column, assignments: Mapping[str, Column], max_rows: int
                   ) -> GuardedResult:
    """Apply ``update_where`` only if it matches at most ``max_rows`` rows.

    The guard is a single count (one number to the driver).
    """
    matched = df.where(F.coalesce(cond, F.lit(False))).count()
    if matched <= max_rows:
        return GuardedResult(update_where(df, cond, assignments), matched, True)
    return GuardedResult(df, matched, False)


Step = Callable[[DataFrame], DataFrame]


def apply_steps(df: DataFrame, steps: Sequence[tuple[str, Step]], keep_through: str | None) -> DataFrame:
    """Run named steps in order and roll back to the savepoint ``keep_through``.

    Each savepoint is just the intermediate DataFrame after its step; steps
    after it are discarded.  ``None`` rolls back everything.
    """
    states = {None: df}
    current = df
    for name, step in steps:
        current = step(current)
        states[name] = current
    return states[keep_through]


def update_all_or_nothing(df: DataFrame, cond: Column, assignments: Mapping[str, Column],
                          rules: Mapping[str, Column], id_col: str) -> DataFrame:
    """Apply an update only if no changed row breaks ``rules``; else raise ``ChangeRejected``.

    Rules are checked on the changed rows only.  The exception carries the
    number of offending rows and all their ids as a DataFrame for the caller
    to write; nothing is returned to write.
    """
    matched = F.coalesce(cond, F.lit(False))
    candidate = update_where(df, cond, assignments)
    broken = None
    for predicate in rules.values():
        fails = ~F.coalesce(predicate, F.lit(True))
        broken = fails if broken is None else (broken | fails)
    offending = candidate.where(matched & broken).select(id_col)
    count = offending.count()
    if count:
        raise ChangeRejected(f"update rejected: {count} rows break {sorted(rules)}", offending, count)
    return candidate
