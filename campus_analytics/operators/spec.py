"""Declared table specifications: schema, keys, rules, defaults, computed columns, links.

A ``TableSpec`` is the contract a stored table is kept to.  The checks in
``operators.quality`` evaluate it; ``rename_column`` moves a column's rules to
its new name so the spec stays in step with the data.
"""

from __future__ import annotations

import re

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    # rule name -> SQL predicate over the table's columns; NULL passes.
    rules: Mapping[str, str] = field(default_factory=dict)
    # column -> SQL default applied when the column is omitted or NULL on load.
    defaults: Mapping[str, str] = field(default_factory=dict)
    # column -> SQL expression recomputed on every write.
    computed: Mapping[str, str] = field(default_factory=dict)

    def rule_columns(self) -> dict[str, Column]:
        return {name: F.expr(sql) for name, sql in self.rules.items()}


def apply_defaults(df: DataFrame, spec: TableSpec, fill_nulls: bool = False) -> DataFrame:
    """Give omitted columns their default; with ``fill_nulls`` also NULL values."""
    out = df
    for name, sql in spec.defaults.items():
        dtype = spec.schema[name].dataType
        if name not in out.columns:
            out = out.withColumn(name, F.expr(sql).cast(dtype))
        elif fill_nulls:
            out = out.withColumn(name, F.coalesce(F.col(name), F.expr(sql)).cast(dtype))
    return out


def computed_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Recompute the spec's computed columns from their inputs."""
    return df.withColumns({name: F.expr(sql) for name, sql in spec.computed.items()})


def rename_column(df: DataFrame, spec: TableSpec, old: str, new: str) -> tuple[DataFrame, TableSpec]:
    """Rename a column in the data and the spec, with the rules, defaults and computed columns that mention it."""
    pattern = re.compile(rf"\b{re.escape(old)}\b")
    fields = [T.StructField(new if f.name == old else f.name, f.dataType, f.nullable, f.metadata)
              for f in spec.schema.fields]
    rules = {name.replace(old, new): pattern.sub(new, sql) for name, sql in spec.rules.items()}
    defaults, computed = ({(new if name == old else name): pattern.sub(new, sql) for name, sql in part.items()}
                          for part in (spec.defaults, spec.computed))
    new_spec = replace(spec, schema=T.StructType(fields), rules=rules, defaults=defaults, computed=computed,
                       key=tuple(new if k == old else k for k in spec.key))
    return df.withColumnRenamed(old, new), new_spec
