"""Catalog entries that were entered twice under one name, merged with everything that points to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.text import text_key
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import COLUMNS, accepted_enrollments
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read


def repeated_entries(entries: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """``removed`` and ``kept``: every entry whose name one with a smaller id has, and the smallest such id.

    Names compare in lower case without trailing spaces; entries without a name are never repeats.
    """
    named = entries.select(F.col(id_col).alias("removed"), text_key(name_col).alias("_name")).where("_name IS NOT NULL")
    first = named.groupBy("_name").agg(F.min("removed").alias("kept"))
    return named.join(first, "_name").where("removed > kept").select("removed", "kept")


def relink(rows: DataFrame, column: str, merged: DataFrame) -> DataFrame:
    """Point ``column`` to the kept entry where it names a removed one; other values, NULL included, stay."""
    joined = rows.join(merged, rows[column] == merged["removed"], "left")
    return joined.withColumn(column, F.coalesce("kept", rows[column])).select(*rows.columns)


def merge_duplicate_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Merge programs and courses of one name; returns the accepted enrollments with their students' programs.

    Writes both catalogs without the removed entries, students and enrollments with their new links, and
    ``removed_programs`` and ``removed_courses`` with the id of the entry kept for each.
    """
    t = Tables(spark, root)
    location = run_location(spark, "merge_duplicate_catalog")
    state = {"students": t.students, "enrollments": t.enrollments}
    for table, id_col, name_col, child in (("programs", "program_id", "program_name", "students"),
                                           ("courses", "course_id", "course_name", "enrollments")):
        entries = getattr(t, table)
        merged = write_and_read(spark, repeated_entries(entries, id_col, name_col), f"{location}/removed_{table}")
        kept = entries.join(merged, entries[id_col] == merged["removed"], "left_anti")
        state[table] = write_and_read(spark, kept, f"{location}/{table}")
        state[child] = write_and_read(spark, relink(state[child], id_col, merged), f"{location}/{child}")
    accepted = accepted_enrollments(state["enrollments"], state["students"], state["courses"])
    return (accepted.select(*COLUMNS).join(state["students"].select("student_id", "program_id"), "student_id")
            .select("student_id", "program_id", "course_id", "period", "enrolled_at", "loaded_at"))
