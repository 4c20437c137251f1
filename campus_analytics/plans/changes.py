"""Guarded, all-or-nothing and cascading changes, key generation and schema changes.

Every job computes the next state of its tables lazily, validates it, and
writes it under a new location (never over the path it reads).  A change
that is rejected writes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.numeric import raise_by_percent
from campus_analytics.functions.text import contains_ci, text_key
from campus_analytics.operators.changes import (ChangeRejected, apply_steps, check_restrict, delete_cascade,
                                                delete_set_null, update_all_or_nothing, update_guarded,
                                                update_where)
from campus_analytics.operators.keys import assign_sequence
from campus_analytics.operators.relational import extract_entity
from campus_analytics.operators.spec import TableSpec, rename_column
from campus_analytics.plans.common import Tables
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read
from campus_analytics.sources.tables import RAW_SCHEMAS

COURSE_COLUMNS = ["course_id", "course_name", "credits", "course_code"]
ENROLLMENT_COLUMNS = ["student_id", "course_id", "period", "enrolled_at", "loaded_at"]

COURSES_SPEC = TableSpec("courses", RAW_SCHEMAS["courses"], key=("course_id",),
                         rules={"credits_range": "credits BETWEEN 1 AND 10"})

# Cascading links: (child table, child column, parent table, parent column).
STUDENT_CASCADES = [
    ("enrollments", "student_id", "students", "student_id"),
    ("student_languages", "student_id", "students", "student_id"),
    ("student_socials", "student_id", "students", "student_id"),
]
COURSE_CASCADES = [("enrollments", "course_id", "courses", "course_id")]


def write_report(spark: SparkSession, location: str, report: dict) -> None:
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "report string").coalesce(1).write.text(
        f"{location}/report")


def guarded_credit_raise(spark: SparkSession, root: str, text: str = "Data", rate: str = "0.03",
                         max_rows: int = 10) -> DataFrame:
    """Raise credits by ``rate`` on courses whose name contains ``text`` if at most ``max_rows`` match."""
    courses = Tables(spark, root).courses.select(*COURSE_COLUMNS)
    result = update_guarded(courses, contains_ci("course_name", text),
                            {"credits": raise_by_percent("credits", rate)}, max_rows)
    location = run_location(spark, "guarded_credit_raise")
    write_report(spark, location, {"matched": result.matched, "applied": result.applied, "max_rows": max_rows})
    if result.applied:
        result.state.write.parquet(f"{location}/courses")
        return spark.read.parquet(f"{location}/courses")
    return courses


def credit_raise_savepoint(spark: SparkSession, root: str) -> DataFrame:
    """Add 1 credit to courses 1-3, savepoint, add 1 to courses 4-6, roll back to the savepoint."""
    courses = Tables(spark, root).courses.select(*COURSE_COLUMNS)
    plus_one = {"credits": F.col("credits") + 1}
    steps = [
        ("first_raise", lambda df: update_where(df, F.col("course_id") <= 3, plus_one)),
        ("second_raise", lambda df: update_where(df, F.col("course_id").between(4, 6), plus_one)),
    ]
    return apply_steps(courses, steps, keep_through="first_raise")


def credit_raise_all_or_nothing(spark: SparkSession, root: str, text: str = "Data", rate: str = "0.03"
                                ) -> DataFrame:
    """Raise credits on matching courses only if every raised value keeps the 1-10 rule.

    On rejection the error is recorded next to the run with every offending
    course id (``offending``), and the unchanged table is returned; the
    courses table is not written.
    """
    courses = Tables(spark, root).courses.select(*COURSE_COLUMNS)
    location = run_location(spark, "credit_raise_all_or_nothing")
    try:
        state = update_all_or_nothing(courses, contains_ci("course_name", text),
                                      {"credits": raise_by_percent("credits", rate)},
                                      COURSES_SPEC.rule_columns(), "course_id")
    except ChangeRejected as err:
        err.offending_rows.write.parquet(f"{location}/offending")
        write_report(spark, location, {"applied": False, "error": f"{err}; their ids are in {location}/offending",
                                        "offending_rows": err.count})
        return courses
    state.write.parquet(f"{location}/courses")
    return spark.read.parquet(f"{location}/courses")


def delete_students_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete students with active = false and their enrollments, languages and handles.

    All four tables are written under one new location; returns the
    remaining enrollments.
    """
    t = Tables(spark, root)
    tables = {"students": t.students, "enrollments": t.enrollments, "student_languages": t.student_languages,
              "student_socials": t.student_socials}
    state = delete_cascade(tables, STUDENT_CASCADES, "students", F.col("active") == F.lit(False))
    location = run_location(spark, "delete_students_cascade")
    for name, df in state.items():
        df.write.parquet(f"{location}/{name}")
    return spark.read.parquet(f"{location}/enrollments").select(*ENROLLMENT_COLUMNS)


def delete_courses_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Delete courses with zero credits and their enrollments."""
    t = Tables(spark, root)
    state = delete_cascade({"courses": t.courses, "enrollments": t.enrollments}, COURSE_CASCADES, "courses",
                           F.col("credits") == 0)
    location = run_location(spark, "delete_courses_cascade")
    for name, df in state.items():
        df.write.parquet(f"{location}/{name}")
    return spark.read.parquet(f"{location}/enrollments").select(*ENROLLMENT_COLUMNS)


def delete_programs_set_null(spark: SparkSession, root: str) -> DataFrame:
    """Delete programs whose name repeats an earlier program; clear their students' link."""
    t = Tables(spark, root)
    programs = t.programs.withColumn("_key", text_key("program_name"))
    first = programs.groupBy("_key").agg(F.min("program_id").alias("_first"))
    flagged = programs.join(first, "_key")
    deleted = flagged.where(F.col("program_id") > F.col("_first")).select("program_id")
    kept_programs = flagged.where(F.col("program_id") == F.col("_first")).drop("_key", "_first")
    students = delete_set_null(t.students, deleted, "program_id", "program_id")
    location = run_location(spark, "delete_programs_set_null")
    kept_programs.write.parquet(f"{location}/programs")
    students.write.parquet(f"{location}/students")
    return spark.read.parquet(f"{location}/students").select("student_id", "program_id")


def contact_delete_blockers(spark: SparkSession, root: str) -> DataFrame:
    """Students blocking the delete of contacts without email (the link takes no action).

    Any blocker rejects the delete as a whole; otherwise the contacts are
    written without the deleted rows.
    """
    t = Tables(spark, root)
    request = t.contacts.where(F.col("email").isNull()).select("contact_id")
    blockers = check_restrict(t.students, request, "contact_id", "contact_id").select("student_id", "contact_id")
    if blockers.isEmpty():
        location = run_location(spark, "contact_delete_blockers")
        t.contacts.join(request, "contact_id", "left_anti").write.parquet(f"{location}/contacts")
    return blockers


def with_course_codes(courses: DataFrame, start: int = 1000) -> DataFrame:
    """``courses`` with missing codes taken from the sequence, in order of the course id."""
    high = courses.agg(F.max("course_code")).first()[0]
    missing = courses.where(F.col("course_code").isNull()).drop("course_code")
    assigned = assign_sequence(missing, "course_code", ["course_id"], start if high is None else high + 1)
    return courses.where(F.col("course_code").isNotNull()).unionByName(assigned)


def add_program_codes(spark: SparkSession, root: str, start: int = 1000) -> DataFrame:
    """Programs with a new column of codes, taken from the sequence that course codes use.

    Courses without a code take theirs first, so no code names both a course and a program. Both tables are written,
    and the sequence's next value is recorded.
    """
    t = Tables(spark, root)
    location = run_location(spark, "add_program_codes")
    courses = write_and_read(spark, with_course_codes(t.courses, start), f"{location}/courses")
    high = courses.agg(F.max("course_code")).first()[0]
    first = start if high is None else high + 1
    programs = write_and_read(spark, assign_sequence(t.programs, "program_code", ["program_id"], first), f"{location}/programs")
    write_report(spark, location, {"sequence": "course_code", "next_value": first + programs.count()})
    return programs.select("program_id", "program_name", "program_code", "created_at")


def assign_course_codes(spark: SparkSession, root: str, start: int = 1000) -> DataFrame:
    """Backfill missing course codes from the shared sequence, after the highest code in use.

    The sequence's next value after assignment is recorded with the run.
    """
    result = with_course_codes(Tables(spark, root).courses.select("course_id", "course_code"), start)
    location = run_location(spark, "assign_course_codes")
    result.write.parquet(f"{location}/course_codes")
    out = spark.read.parquet(f"{location}/course_codes")
    used = out.agg(F.max("course_code")).first()[0]
    write_report(spark, location, {"sequence": "course_code", "next_value": start if used is None else used + 1})
    return out


def extract_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Move emails of students without a contact into contacts, linking each student.

    Existing contacts with the same email key are reused (smallest id);
    other keys get new ids after the largest contact id, in key order.
    """
    t = Tables(spark, root)
    considered = t.students.where(F.col("contact_id").isNull()).select("student_id", "email")
    linked = extract_entity(considered, t.contacts, "email", "email", "contact_id")
    result = linked.select("student_id", "contact_id", F.col("_key").alias("email_key"), "is_new", "email")
    location = run_location(spark, "extract_contacts")
    result.write.parquet(f"{location}/links")
    links = spark.read.parquet(f"{location}/links")
    new_contacts = (links.where("is_new").groupBy("contact_id")
                    .agg(F.min("email").alias("email")).withColumn("phone", F.lit(None).cast("string")))
    t.contacts.unionByName(new_contacts).write.parquet(f"{location}/contacts")
    relinked = t.students.join(links.select("student_id", F.col("contact_id").alias("_link")), "student_id", "left")
    relinked.withColumn("contact_id", F.coalesce("contact_id", "_link")).drop("_link").write.parquet(
        f"{location}/students")
    return links.select("student_id", "contact_id", "email_key", "is_new")


def rename_credits_column(spark: SparkSession, root: str) -> DataFrame:
    """Rename credits to credits_ects, move its rule, and report rows breaking it.

    A rename only changes the declared schema: the data is read back under
    the new name without being rewritten.
    """
    courses = Tables(spark, root).courses
    renamed, spec = rename_column(courses, COURSES_SPEC, "credits", "credits_ects")
    location = run_location(spark, "rename_credits_column")
    violations = renamed.where(~F.coalesce(F.expr(spec.rules["credits_ects_range"]), F.lit(True)))
    violations.select("course_id", "credits_ects").write.parquet(f"{location}/rule_violations")
    write_report(spark, location, {"table": spec.name, "schema": spec.schema.simpleString(),
                                    "rules": dict(spec.rules)})
    return renamed.select("course_id", "course_name", "credits_ects", "course_code", "created_at")
