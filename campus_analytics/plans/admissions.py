"""Inserts of new students whose rows name only some of the table's columns, with the languages they speak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campus_analytics.functions.text import text_key
from campus_analytics.operators.keys import assign_identity
from campus_analytics.operators.quality import first_wins_unique
from campus_analytics.operators.relational import high_water_mark, insert_rows
from campus_analytics.operators.spec import TableSpec, computed_columns
from campus_analytics.plans.changes import write_report
from campus_analytics.plans.common import Tables
from campus_analytics.plans.loads import add_reason, language_outcomes, known, reasons_of, student_rules
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read
from campus_analytics.sources.tables import RAW_SCHEMAS

STUDENTS_SPEC = TableSpec(
    "students",
    T.StructType([f for f in RAW_SCHEMAS["students"] if f.name != "created_at"] + [T.StructField("full_name", T.StringType())]),
    key=("student_id",), defaults={"active": "true"}, computed={"full_name": "concat(first_name, ' ', last_name)"})


def _given(name: str) -> Column:
    """The column's value if the row names it, else its default; a named NULL stays NULL."""
    named = F.coalesce(F.array_contains("named_columns", name), F.lit(False))
    return F.when(named, F.col(name)).otherwise(F.expr(STUDENTS_SPEC.defaults.get(name, "NULL"))).alias(name)


def admission_outcomes(new_rows: DataFrame, students: DataFrame, programs: DataFrame) -> DataFrame:
    """Every new row as it would be stored, with ``reasons`` (empty when it is admitted).

    A row must pass the rules of the students load, and its email must be new to the table; of otherwise valid rows
    that share an email, the one with the least ``row_no`` is admitted.
    """
    filled = new_rows.select("row_no", "languages", *map(_given, ("first_name", "last_name", "email", "age", "active", "program_id")))
    stored = students.where(F.col("email").isNotNull()).select(text_key("email").alias("_email"))
    marked = known(known(filled, programs, "program_id", "_prog").withColumn("_email", text_key("email")), stored, "_email", "_stored")
    reasons = reasons_of(student_rules() | {"active_missing": F.col("active").isNull(), "email_already_stored": F.col("_stored")})
    flagged = marked.withColumn("reasons", reasons).drop("_prog", "_stored", "_email")
    valid = first_wins_unique(flagged.where(F.size("reasons") == 0), text_key("email"), ["row_no"])
    valid = valid.withColumn("reasons", add_reason(F.col("reasons"), F.col("_dup"), "duplicate_email")).drop("_dup")
    return valid.unionByName(flagged.where(F.size("reasons") > 0))


def _admit(t: Tables, location: str) -> tuple[DataFrame, DataFrame]:
    """Write the students table after the insert; return it and the admitted rows with their new ids."""
    outcomes = write_and_read(t.spark, admission_outcomes(t.new_student_rows, t.students, t.programs), f"{location}/outcomes")
    last = high_water_mark(t.students, "student_id")
    numbered = assign_identity(outcomes.where(F.size("reasons") == 0).drop("reasons"), "student_id", ["row_no"], last=last)
    admitted = write_and_read(t.spark, numbered, f"{location}/admitted")
    outcomes.where(F.size("reasons") > 0).write.parquet(f"{location}/rejected")
    stored = computed_columns(t.students.drop("created_at"), STUDENTS_SPEC)
    table = write_and_read(t.spark, insert_rows(stored, admitted, STUDENTS_SPEC), f"{location}/students")
    write_report(t.spark, location, {"table": "students", "last_student_id": max(last, high_water_mark(admitted, "student_id"))})
    return table, admitted


def insert_students_partial(spark: SparkSession, root: str) -> DataFrame:
    """The students table after appending rows that name only some columns.

    Omitted columns take their defaults, ids continue after the largest stored one in the order of ``row_no``, and
    the full name is computed. Rejected rows are written with their reasons, and the last id is recorded.
    """
    return _admit(Tables(spark, root), run_location(spark, "insert_students_partial"))[0]


def admit_students_with_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language rows of newly admitted students, under the ids that the insert has just handed out.

    A student's entries for one language must agree on the level; rejected entries are written with their reasons.
    """
    location = run_location(spark, "admit_students_with_languages")
    _, admitted = _admit(Tables(spark, root), location)
    entries = admitted.select("student_id", F.explode("languages").alias("entry")).select("student_id", "entry.language", "entry.level")
    named = F.col("language").isNotNull()
    bridge, rejected = language_outcomes(entries.where(named), admitted)
    unnamed = entries.where(~named).withColumn("reasons", F.array(F.lit("language_missing")))
    rejected.unionByName(unnamed).write.parquet(f"{location}/rejected_languages")
    return write_and_read(spark, bridge, f"{location}/student_languages")
