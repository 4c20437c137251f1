"""Data-quality checks over the raw tables: each returns the offending rows or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.json import is_json
from campus_analytics.operators.quality import (check_foreign_key, check_not_null, check_rules, check_unique,
                                                count_violations, length_violation, range_violation)
from campus_analytics.plans.common import Tables

# Declared text widths in UTF-16 code units: table -> {column: limit}.
TEXT_LIMITS = {
    "students": {"first_name": 60, "last_name": 60, "email": 120},
    "programs": {"program_name": 80},
    "courses": {"course_name": 100},
    "contacts": {"email": 120, "phone": 20},
    "student_languages": {"language": 40, "level": 20},
    "student_socials": {"twitter": 50, "instagram": 50},
}
# Unsigned one-byte columns: table -> columns that must lie in 0..255.
BYTE_COLUMNS = {"students": ["age"], "courses": ["credits"]}

# Foreign keys: (child table, child column, parent table, parent column).
LINKS = [
    ("students", "program_id", "programs", "program_id"),
    ("students", "contact_id", "contacts", "contact_id"),
    ("enrollments", "student_id", "students", "student_id"),
    ("enrollments", "course_id", "courses", "course_id"),
    ("student_languages", "student_id", "students", "student_id"),
    ("student_socials", "student_id", "students", "student_id"),
]


def missing_required_values(spark: SparkSession, root: str) -> DataFrame:
    """Students missing first name, last name or age (blank strings are not missing)."""
    s = Tables(spark, root).students
    return check_not_null(s, ["first_name", "last_name", "age"], ["student_id"])


def email_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Students whose email key is shared; all NULL emails share the NULL key."""
    s = Tables(spark, root).students
    return check_unique(s, "email", "email_key").select("student_id", "email_key")


def rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows breaking a declared check: age >= 16, credits 1-10, payload is JSON."""
    t = Tables(spark, root)
    students = check_rules(t.students, {"age_min_16": F.col("age") >= 16}, ["student_id"]).select(
        F.lit("students").alias("table_name"), F.col("student_id").alias("row_id"), "rule")
    courses = check_rules(t.courses, {"credits_range": F.col("credits").between(1, 10)}, ["course_id"]).select(
        F.lit("courses").alias("table_name"), F.col("course_id").alias("row_id"), "rule")
    # Copies of an event are identical: drop them among the few violations, not among whole payloads.
    events = check_rules(t.app_events, {"payload_is_json": is_json("payload")}, ["event_id"]).distinct().select(
        F.lit("app_events").alias("table_name"), F.col("event_id").alias("row_id"), "rule")
    return students.unionByName(courses).unionByName(events)


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """References to missing parents per (child table, column): id and child row count."""
    t = Tables(spark, root)
    parts = []
    for child, child_col, parent, parent_col in LINKS:
        orphans = check_foreign_key(getattr(t, child), getattr(t, parent), child_col, parent_col)
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(child_col).alias("child_column"),
                                    "missing_id", F.col("rows").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per (table, column): values too long or outside 0..255, one aggregate pass per table."""
    t = Tables(spark, root)
    parts = []
    for table, limits in TEXT_LIMITS.items():
        checks = {col: length_violation(col, n) for col, n in limits.items()}
        for col in BYTE_COLUMNS.get(table, []):
            checks[col] = range_violation(col, 0, 255)
        parts.append(count_violations(getattr(t, table), table, checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Programs and courses whose name key (lower case, no trailing spaces) repeats."""
    t = Tables(spark, root)
    programs = check_unique(t.programs, "program_name", "name_key").select(
        F.lit("programs").alias("table_name"), F.col("program_id").alias("row_id"), "name_key")
    courses = check_unique(t.courses, "course_name", "name_key").select(
        F.lit("courses").alias("table_name"), F.col("course_id").alias("row_id"), "name_key")
    return programs.unionByName(courses)


def language_level_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """(student, language) pairs recorded with more than one level (a dependency check).

    Two-level aggregate: distinct (student, language, level) first, then a
    count per pair; both stages combine map-side.
    """
    sl = Tables(spark, root).student_languages
    norm = sl.select("student_id", F.lower(F.trim("language")).alias("language"),
                     F.upper(F.trim("level")).alias("level")).where(F.col("level").isNotNull())
    levels = norm.distinct().groupBy("student_id", "language").agg(F.count(F.lit(1)).alias("levels"))
    return levels.where(F.col("levels") > 1)


def program_attribute_dependency(spark: SparkSession, root: str) -> DataFrame:
    """Programs recorded with conflicting names or faculties, though both should follow from the program alone.

    Texts compare in lower case without surrounding spaces; NULL texts and programs are ignored.
    """
    t = Tables(spark, root)
    records = t.program_records
    named = t.programs.select("program_id", F.lit("program_name").alias("attribute"), F.col("program_name").alias("value"))
    recorded = records.select("program_id", F.explode(F.create_map(
        F.lit("program_name"), "program_name", F.lit("faculty"), "faculty")).alias("attribute", "value"))
    values = named.unionByName(recorded).select("program_id", "attribute", F.lower(F.trim("value")).alias("value"))
    found = values.where("program_id IS NOT NULL AND value IS NOT NULL").distinct()
    return found.groupBy("program_id", "attribute").agg(F.count(F.lit(1)).alias("distinct_values")).where("distinct_values > 1")


def broken_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Catalog references to object ids missing from the snapshot."""
    objects = Tables(spark, root).catalog_objects
    refs = objects.select("object_id", F.explode("referenced_ids").alias("missing_id")).distinct()
    return refs.join(objects.select(F.col("object_id").alias("missing_id")), "missing_id", "left_anti").select(
        "object_id", "missing_id")
