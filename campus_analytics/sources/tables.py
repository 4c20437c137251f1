"""Declared table schemas, scans and literal sources.

Every raw table is read with its declared schema, never inferred, so a file
with a drifted type fails at the scan instead of deep inside a job.  Column
pruning and filter pushdown reach the Parquet reader because scans are plain
``spark.read`` calls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Column types used by the declared schemas, by their SQL names.
_TYPES: dict[str, T.DataType] = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "ARRAY<BIGINT>": T.ArrayType(T.LongType()),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def schema_of(ddl: str) -> T.StructType:
    """A schema from ``"name TYPE, name TYPE, ..."`` (flat columns), built without a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split(None, 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip().upper()]))
    return T.StructType(fields)


_schema = schema_of


RAW_SCHEMAS: dict[str, T.StructType] = {
    "programs": _schema("program_id BIGINT, program_name STRING, created_at TIMESTAMP_NTZ"),
    "courses": _schema(
        "course_id BIGINT, course_name STRING, credits SMALLINT, course_code BIGINT, "
        "created_at TIMESTAMP_NTZ"),
    "students": _schema(
        "student_id BIGINT, first_name STRING, last_name STRING, email STRING, age SMALLINT, "
        "active BOOLEAN, program_id BIGINT, contact_id BIGINT, created_at TIMESTAMP_NTZ"),
    "contacts": _schema("contact_id BIGINT, email STRING, phone STRING"),
    "enrollments": _schema(
        "student_id BIGINT, course_id BIGINT, period STRING, enrolled_at TIMESTAMP_NTZ, "
        "loaded_at TIMESTAMP_NTZ"),
    "enrollment_deletions": _schema(
        "deletion_id BIGINT, student_id BIGINT, course_id BIGINT, period STRING, deleted_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ"),
    "student_languages": _schema("student_id BIGINT, language STRING, level STRING"),
    "student_socials": _schema("student_id BIGINT, twitter STRING, instagram STRING"),
    "app_events": _schema(
        "event_id BIGINT, entity_id BIGINT, op STRING, payload STRING, changed_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ"),
    "audit_log": _schema(
        "audit_id BIGINT, event_time TIMESTAMP_NTZ, logged_at TIMESTAMP_NTZ, principal STRING, "
        "action_group STRING, object_name STRING, succeeded BOOLEAN, client_host STRING, "
        "statement STRING"),
    "role_members": _schema("user_name STRING, role_name STRING, added_at TIMESTAMP_NTZ"),
    "access_grants": _schema(
        "seq BIGINT, principal STRING, action STRING, permission STRING, scope STRING, "
        "target STRING, granted_at TIMESTAMP_NTZ"),
    "catalog_objects": _schema(
        "object_id BIGINT, schema_name STRING, object_name STRING, object_type STRING, "
        "referenced_ids ARRAY<BIGINT>, created_at TIMESTAMP_NTZ"),
    "new_student_rows": _schema(
        "row_no BIGINT, named_columns ARRAY<STRING>, first_name STRING, last_name STRING, email STRING, "
        "age SMALLINT, active BOOLEAN, program_id BIGINT, received_at TIMESTAMP_NTZ").add(
        "languages", T.ArrayType(_schema("language STRING, level STRING"))),
    "program_records": _schema(
        "record_id BIGINT, student_id BIGINT, program_id BIGINT, program_name STRING, faculty STRING, "
        "recorded_at TIMESTAMP_NTZ"),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def conform_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a declared schema; absent columns become NULL.

    A value that does not fit its type fails the job, so none is lost in silence; ``operators.relational.check_types``
    finds such values beforehand.
    """
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def publish_view(df: DataFrame, name: str, aliases: Sequence[str] = ()) -> DataFrame:
    """Expose ``df`` under a view name and its synonyms, replacing older definitions."""
    df.createOrReplaceTempView(name)
    for alias in aliases:
        df.createOrReplaceTempView(alias)
    return df
