"""Row-set operators: inserts with defaults and keys, insert-if-absent, data-driven pivots,
entity extraction, multivalued and optional attributes, type checks and table-function filters.

Each is a short composition of DataFrame calls that carries one rule the plain
call does not: an omitted column differs from an explicit NULL, a pivot's
column list must be bounded before it is planned, a new entity id continues a
high-water mark, and so on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campus_analytics.functions.text import text_key, utf16_length
from campus_analytics.operators.keys import assign_identity
from campus_analytics.operators.ranking import pivot_counts, pivot_sum
from campus_analytics.operators.spec import TableSpec, apply_defaults, computed_columns
from campus_analytics.sources.tables import conform_table


def high_water_mark(df: DataFrame, col: str) -> int:
    """Largest value of ``col`` (0 for an empty table): one number to the driver."""
    return df.agg(F.max(col)).first()[0] or 0


def insert_rows(target: DataFrame, rows: DataFrame, spec: TableSpec, id_col: str | None = None,
                order: Sequence[str] = ()) -> DataFrame:
    """Append ``rows``, which may name only some of the table's columns.

    Omitted columns take their declared default (an explicit NULL stays NULL),
    a missing ``id_col`` is numbered after the target's high-water mark in
    ``order`` order, computed columns are recomputed, and any other omitted
    column is NULL.  Returns the next state of the table.
    """
    filled = apply_defaults(rows, spec)
    if id_col and id_col not in filled.columns:
        filled = assign_identity(filled, id_col, list(order), last=high_water_mark(target, id_col))
    present = set(filled.columns)
    for name, sql in spec.computed.items():
        if name in present:
            filled = filled.drop(name)
    filled = computed_columns(filled, spec)
    conformed = conform_table(filled, T.StructType([f for f in spec.schema.fields if f.name in target.columns]))
    return target.unionByName(conformed, allowMissingColumns=True)


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(next state, inserted rows): rows whose key is not in ``target`` yet.

    Rows repeating a key among themselves are all inserted; deduplicate first
    when the key must stay unique.  Running it again with the next state as
    target inserts nothing.
    """
    inserted = rows.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(inserted.select(*target.columns)), inserted


def pivot_values(df: DataFrame, on: str) -> list:
    """Sorted distinct non-NULL values of ``on``, which become the names of a pivot's columns."""
    return [r[0] for r in df.select(on).where(F.col(on).isNotNull()).distinct().orderBy(on).collect()]


def pivot_dynamic(df: DataFrame, keys: Sequence[str], on: str, measure: str | None = None,
                  prefix: str = "") -> DataFrame:
    """A pivot whose columns are the values of ``on`` found in the data.

    Without ``measure`` cells count rows and are zero-filled; with it they sum
    the measure and an empty cell is NULL.
    """
    values = pivot_values(df, on)
    if measure is None:
        return pivot_counts(df, keys, on, values, [f"{prefix}{v}" for v in values])
    out = pivot_sum(df, keys, on, values, measure)
    return out.select(*keys, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])


def extract_entity(df: DataFrame, entity: DataFrame, value_col: str, entity_value_col: str, id_col: str,
                   key: Column | None = None) -> DataFrame:
    """Link each non-NULL ``value_col`` of ``df`` to an entity id.

    Values are compared by ``key`` (default: lower case, trailing spaces
    removed).  A value matching an existing entity takes its smallest id; each
    other distinct key gets a new id after the entity table's largest id, in
    key order, and rows sharing a key share the id.  Returns ``df``'s rows
    with ``id_col``, ``_key`` and ``is_new``.
    """
    key_of = (lambda c: text_key(c)) if key is None else (lambda c: key)
    considered = df.where(F.col(value_col).isNotNull()).withColumn("_key", key_of(value_col))
    existing = (entity.where(F.col(entity_value_col).isNotNull())
                .groupBy(key_of(entity_value_col).alias("_key")).agg(F.min(id_col).alias("_existing")))
    matched = considered.join(existing, "_key", "left")
    new_keys = matched.where(F.col("_existing").isNull()).select("_key").distinct()
    numbered = assign_identity(new_keys, "_new", ["_key"], last=high_water_mark(entity, id_col))
    linked = matched.join(numbered, "_key", "left")
    return (linked.withColumn(id_col, F.coalesce("_existing", "_new"))
            .withColumn("is_new", F.col("_existing").isNull()).drop("_existing", "_new"))


def explode_multivalued(df: DataFrame, key: Sequence[str], col: str, out: str | None = None,
                        separator: str | None = None) -> DataFrame:
    """Bridge rows ``(key, value)`` from an array column or a separated text column.

    Values are trimmed; empty and NULL values are dropped and repeats within
    a key collapse to one row.
    """
    values = F.split(F.col(col), separator) if separator is not None else F.col(col)
    name = out or col
    exploded = df.select(*key, F.explode(values).alias(name))
    cleaned = exploded.withColumn(name, F.trim(F.col(name)))
    return cleaned.where(F.col(name).isNotNull() & (F.col(name) != "")).distinct()


def optional_attributes(df: DataFrame, key: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Side table of mostly-NULL attributes: only rows carrying at least one of them."""
    return df.select(*key, *cols).dropna(how="all", subset=list(cols))


def check_types(df: DataFrame, limits: Mapping[str, int | tuple[int, int] | T.DataType],
                id_cols: Sequence[str]) -> DataFrame:
    """Rows holding a value that does not fit its declared type, one row per (row, column).

    A limit is a text width in UTF-16 code units, an inclusive ``(low, high)``
    range, or a target type the value must cast to.  NULL always fits.
    """
    failures = []
    for col, limit in limits.items():
        c = F.col(col)
        if isinstance(limit, int):
            bad = utf16_length(col) > limit
        elif isinstance(limit, tuple):
            bad = ~c.between(*limit)
        else:
            bad = c.try_cast(limit).isNull()
        failures.append(F.when(c.isNotNull() & F.coalesce(bad, F.lit(False)), F.lit(col)))
    return df.select(*id_cols, F.explode(F.array_compact(F.array(*failures))).alias("column_name"))


def filter_by_table_function(spark: SparkSession, df: DataFrame, function: str, params: str,
                             body: str, args: Sequence[str]) -> DataFrame:
    """Keep the rows of ``df`` for which a SQL table function yields at least one row.

    The function is declared as a temporary SQL function
    (``function(params) RETURNS TABLE(ok INT) RETURN body``) and applied with a
    ``LATERAL`` join; Catalyst decorrelates it into a filter, so it runs as a
    plain predicate inside the scan's stage.  The body must yield at most one
    row per input row.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}({params}) RETURNS TABLE(ok INT) RETURN {body}")
    view = f"_{function}_input"
    df.createOrReplaceTempView(view)
    arg_list = ", ".join(f"t.`{a}`" for a in args)
    return spark.sql(f"SELECT t.* FROM {view} t, LATERAL {function}({arg_list})")
