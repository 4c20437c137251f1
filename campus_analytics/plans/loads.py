"""Validated loads of the catalog and master tables.

Each load has a pure ``*_outcomes`` function that returns every input row
with a ``reasons`` array (empty when accepted) and a job that writes accepted
and rejected rows in one pass, partitioned by outcome.  The quality summary
counts the same outcomes, so the numbers always agree with the loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.json import is_json
from campus_analytics.functions.text import full_name, text_key, utf16_length
from campus_analytics.operators.quality import first_wins_unique
from campus_analytics.operators.relational import optional_attributes
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import enrollment_outcomes, flagged_ids, write_enrollment_load
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

STUDENT_COLUMNS = ["student_id", "first_name", "last_name", "email", "age", "active", "program_id", "contact_id",
                   "full_name", "created_at"]
PROGRAM_COLUMNS = ["program_id", "program_name"]
COURSE_COLUMNS = ["course_id", "course_name", "credits", "course_code"]
CONTACT_COLUMNS = ["contact_id", "email", "phone"]
EVENT_COLUMNS = ["event_id", "entity_id", "op", "payload", "changed_at", "received_at"]


def reasons_of(checks: dict[str, Column]) -> Column:
    """Array of the names of failed checks (a check is a 'row fails' predicate; NULL passes)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks.items()]))


def _too_long(col: str, limit: int) -> Column:
    return utf16_length(col) > limit


def known(df: DataFrame, parent: DataFrame, col: str, flag: str) -> DataFrame:
    """Set ``flag`` on rows whose ``col`` occurs in ``parent``, and NULL on the others.

    Rows without a value match nothing, so a hash of the row spreads them over the join's tasks.
    """
    ids = flagged_ids(parent, col, flag, "_id")
    spread = F.coalesce(F.col(col), F.xxhash64(*df.columns).cast(df.schema[col].dataType))
    return df.join(ids, spread == F.col("_id"), "left").withColumn(flag, F.when(F.col(col).isNotNull(), F.col(flag))).drop("_id")


def add_reason(reasons: Column, cond: Column, name: str) -> Column:
    return F.when(F.coalesce(cond, F.lit(False)), F.concat(reasons, F.array(F.lit(name)))).otherwise(reasons)


def accepted_rows(outcomes: DataFrame, columns: list[str]) -> DataFrame:
    return outcomes.where(F.size("reasons") == 0).select(*columns)


def write_outcomes(spark: SparkSession, outcomes: DataFrame, location: str, columns: list[str]) -> DataFrame:
    """Write accepted and rejected rows together (partition ``outcome``); return the accepted table."""
    tagged = outcomes.withColumn("outcome", F.when(F.size("reasons") == 0, "accepted").otherwise("rejected"))
    tagged.write.partitionBy("outcome").parquet(location)
    return spark.read.schema(tagged.schema).parquet(location).where(F.col("outcome") == "accepted").select(*columns)


def write_parts(spark: SparkSession, parts: tuple[DataFrame, DataFrame], table: str, location: str) -> DataFrame:
    """Write a (kept, rejected) pair as ``location/<table>`` and ``location/rejected``; return the table."""
    kept, rejected = parts
    rejected.write.parquet(f"{location}/rejected")
    return write_and_read(spark, kept, f"{location}/{table}")


def student_rules() -> dict[str, Column]:
    """Rules on a student's own values and program (flagged ``_prog`` when known), as 'row fails' predicates."""
    return {
        "first_name_missing": F.col("first_name").isNull(),
        "last_name_missing": F.col("last_name").isNull(),
        "age_missing": F.col("age").isNull(),
        "first_name_too_long": _too_long("first_name", 60),
        "last_name_too_long": _too_long("last_name", 60),
        "email_too_long": _too_long("email", 120),
        "age_below_16": F.col("age") < 16,
        "age_above_255": F.col("age") > 255,
        "unknown_program": F.col("program_id").isNotNull() & F.col("_prog").isNull(),
    }


def student_outcomes(students: DataFrame, programs: DataFrame, contacts: DataFrame) -> DataFrame:
    s = known(known(students, programs, "program_id", "_prog"), contacts, "contact_id", "_cont")
    reasons = reasons_of(student_rules() | {"unknown_contact": F.col("contact_id").isNotNull() & F.col("_cont").isNull()})
    flagged = s.withColumn("reasons", reasons).drop("_prog", "_cont")
    valid = flagged.where(F.size("reasons") == 0)
    invalid = flagged.where(F.size("reasons") > 0)
    ranked = first_wins_unique(valid, text_key("email"), ["created_at", "student_id"])
    ranked = ranked.withColumn("reasons", add_reason(F.col("reasons"), F.col("_dup"), "duplicate_email")).drop("_dup")
    out = ranked.unionByName(invalid)
    return out.withColumns({"active": F.coalesce(F.col("active"), F.lit(True)),
                            "full_name": full_name()}).select(*STUDENT_COLUMNS, "reasons")


def load_students(spark: SparkSession, root: str) -> DataFrame:
    """Validated load of students: rules, unique email, known program and contact, defaults."""
    t = Tables(spark, root)
    return write_outcomes(spark, student_outcomes(t.students, t.programs, t.contacts),
                          run_location(spark, "load_students"), STUDENT_COLUMNS)


def program_outcomes(programs: DataFrame) -> DataFrame:
    ranked = first_wins_unique(programs, text_key("program_name"), ["program_id"])
    reasons = reasons_of({"program_name_too_long": _too_long("program_name", 80), "duplicate_name": F.col("_dup")})
    return ranked.select("program_id", "program_name", reasons.alias("reasons"))


def load_programs(spark: SparkSession, root: str) -> DataFrame:
    """Validated load of programs with a unique (case- and trailing-space-insensitive) name."""
    t = Tables(spark, root)
    return write_outcomes(spark, program_outcomes(t.programs), run_location(spark, "load_programs"), PROGRAM_COLUMNS)


def course_outcomes(courses: DataFrame) -> DataFrame:
    reasons = reasons_of({"course_name_too_long": _too_long("course_name", 100),
                          "credits_out_of_range": ~F.col("credits").between(1, 10)})
    flagged = courses.select(*COURSE_COLUMNS, reasons.alias("reasons"))
    valid = first_wins_unique(flagged.where(F.size("reasons") == 0), text_key("course_name"), ["course_id"])
    valid = valid.withColumn("reasons", add_reason(F.col("reasons"), F.col("_dup"), "duplicate_name")).drop("_dup")
    return valid.unionByName(flagged.where(F.size("reasons") > 0))


def load_courses(spark: SparkSession, root: str) -> DataFrame:
    """Validated load of courses: unique name, credits 1-10, name length."""
    t = Tables(spark, root)
    return write_outcomes(spark, course_outcomes(t.courses), run_location(spark, "load_courses"), COURSE_COLUMNS)


def contact_outcomes(contacts: DataFrame) -> DataFrame:
    reasons = reasons_of({"email_too_long": _too_long("email", 120), "phone_too_long": F.length("phone") > 20})
    flagged = contacts.select("contact_id", "email", "phone", reasons.alias("reasons"))
    valid = first_wins_unique(flagged.where(F.size("reasons") == 0), text_key("email"), ["contact_id"])
    valid = valid.withColumn("reasons", add_reason(F.col("reasons"), F.col("_dup"), "duplicate_email")).drop("_dup")
    return valid.unionByName(flagged.where(F.size("reasons") > 0))


def load_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Validated load of contacts: unique nullable email, phone length."""
    t = Tables(spark, root)
    return write_outcomes(spark, contact_outcomes(t.contacts), run_location(spark, "load_contacts"), CONTACT_COLUMNS)


def language_outcomes(languages: DataFrame, students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bridge rows, rejected raw rows with reasons) for the student-language table.

    Rows are normalized, checked, then grouped by (student, language); a group
    whose rows disagree on the level is rejected whole.
    """
    norm = languages.select("student_id", F.col("language").alias("raw_language"), F.col("level").alias("raw_level"),
                            F.lower(F.trim("language")).alias("language"), F.upper(F.trim("level")).alias("level"))
    norm = known(norm, students, "student_id", "_known")
    reasons = reasons_of({"unknown_student": F.col("_known").isNull(),
                          "level_missing": F.col("level").isNull(),
                          "language_too_long": F.length("language") > 40,
                          "level_too_long": F.length("level") > 20})
    flagged = norm.withColumn("reasons", reasons).drop("_known")
    valid = flagged.where(F.size("reasons") == 0)
    groups = valid.groupBy("student_id", "language").agg(F.count_distinct("level").alias("_levels"),
                                                         F.min("level").alias("level"))
    bridge = groups.where(F.col("_levels") == 1).select("student_id", "language", "level")
    conflicting = groups.where(F.col("_levels") > 1).select("student_id", "language")
    conflict_rows = valid.join(conflicting, ["student_id", "language"], "left_semi").withColumn(
        "reasons", F.array(F.lit("conflicting_levels")))
    rejected = flagged.where(F.size("reasons") > 0).unionByName(conflict_rows).select(
        "student_id", F.col("raw_language").alias("language"), F.col("raw_level").alias("level"), "reasons")
    return bridge, rejected


def load_student_languages(spark: SparkSession, root: str) -> DataFrame:
    """Bridge table keyed by (student, language) with one consistent level."""
    t = Tables(spark, root)
    return write_parts(spark, language_outcomes(t.student_languages, t.students), "student_languages",
                       run_location(spark, "load_student_languages"))


def social_outcomes(socials: DataFrame, students: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(side-table rows, rejected rows with reasons) for optional social handles."""
    s = known(socials, students, "student_id", "_known")
    reasons = reasons_of({"unknown_student": F.col("_known").isNull(),
                          "twitter_too_long": F.length("twitter") > 50,
                          "instagram_too_long": F.length("instagram") > 50})
    flagged = s.select("student_id", "twitter", "instagram", reasons.alias("reasons"))
    kept = optional_attributes(flagged.where(F.size("reasons") == 0), ["student_id"], ["twitter", "instagram"]
                               ).distinct()
    return kept, flagged.where(F.size("reasons") > 0)


def social_handles_side_table(spark: SparkSession, root: str) -> DataFrame:
    """Side table of optional handles: only rows that carry one, for known students."""
    t = Tables(spark, root)
    return write_parts(spark, social_outcomes(t.student_socials, t.students), "student_socials",
                       run_location(spark, "social_handles_side_table"))


def event_outcomes(events: DataFrame) -> DataFrame:
    """One row per event id with normalized op and payload checks.

    Copies of an event id are identical, so one copy stands for all; the
    deduplication is a partial aggregate on the id.
    """
    return classify_events(events.dropDuplicates(["event_id"]))


def classify_events(one: DataFrame) -> DataFrame:
    """Normalized op and ``reasons`` for events that are already one row per id."""
    op = F.lower(F.trim("op"))
    valid_json = F.coalesce(is_json("payload"), F.lit(False))
    reasons = reasons_of({
        "invalid_op": ~F.coalesce(op.isin("upsert", "delete"), F.lit(False)),
        "upsert_without_valid_payload": (op == "upsert") & ~valid_json,
        "delete_with_invalid_payload": (op == "delete") & F.col("payload").isNotNull() & ~valid_json,
    })
    return one.select("event_id", "entity_id", op.alias("op"), "payload", "changed_at", "received_at",
                      reasons.alias("reasons"))


def load_app_events(spark: SparkSession, root: str) -> DataFrame:
    """Load the JSON change log: one row per event, bad rows quarantined with reasons."""
    t = Tables(spark, root)
    return write_outcomes(spark, event_outcomes(t.app_events), run_location(spark, "load_app_events"), EVENT_COLUMNS)


def load_whole_database(spark: SparkSession, root: str) -> DataFrame:
    """Load the seven student-records tables, parents first; returns the loaded enrollments.

    Each load checks its references against the parents as loaded, so a row that points to a rejected row is rejected
    too and no written reference lacks its parent. Tables and rejected rows lie in one new location.
    """
    t = Tables(spark, root)
    at = run_location(spark, "load_whole_database")
    programs = write_outcomes(spark, program_outcomes(t.programs), f"{at}/programs", PROGRAM_COLUMNS)
    contacts = write_outcomes(spark, contact_outcomes(t.contacts), f"{at}/contacts", CONTACT_COLUMNS)
    courses = write_outcomes(spark, course_outcomes(t.courses), f"{at}/courses", COURSE_COLUMNS)
    students = write_outcomes(spark, student_outcomes(t.students, programs, contacts), f"{at}/students", STUDENT_COLUMNS)
    write_parts(spark, language_outcomes(t.student_languages, students), "accepted", f"{at}/student_languages")
    write_parts(spark, social_outcomes(t.student_socials, students), "accepted", f"{at}/student_socials")
    return write_enrollment_load(spark, enrollment_outcomes(t.enrollments, students, courses), f"{at}/enrollments")


def quality_rule_summary(spark: SparkSession, root: str) -> DataFrame:
    """Input, accepted and rejected row counts per loaded table, in one job."""
    t = Tables(spark, root)
    bridge, _ = language_outcomes(t.student_languages, t.students)
    pairs = {
        "enrollments": (t.enrollments, enrollment_outcomes(t.enrollments, t.students, t.courses)
                        .where(F.col("outcome") == "accepted")),
        "students": (t.students, accepted_rows(student_outcomes(t.students, t.programs, t.contacts), ["student_id"])),
        "programs": (t.programs, accepted_rows(program_outcomes(t.programs), ["program_id"])),
        "courses": (t.courses, accepted_rows(course_outcomes(t.courses), ["course_id"])),
        "contacts": (t.contacts, accepted_rows(contact_outcomes(t.contacts), ["contact_id"])),
        "student_languages": (t.student_languages, bridge),
        "app_events": (t.app_events, accepted_rows(event_outcomes(t.app_events), ["event_id"])),
    }
    counts = None
    for name, (raw, accepted) in pairs.items():
        for kind, df in (("input_rows", raw), ("accepted_rows", accepted)):
            part = df.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(kind).alias("kind"), "n")
            counts = part if counts is None else counts.unionByName(part)
    summary = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "input_rows", F.col("n"))).cast("long").alias("input_rows"),
        F.sum(F.when(F.col("kind") == "accepted_rows", F.col("n"))).cast("long").alias("accepted_rows"))
    return summary.select("table_name", "input_rows", "accepted_rows",
                          (F.col("input_rows") - F.col("accepted_rows")).alias("rejected_rows"))
