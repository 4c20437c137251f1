"""Analytical reports over accepted enrollments.

All reports start from the accepted (student, course, period) keys, so they
count what the validated load keeps.  Dimension tables (students, courses,
programs) are joined without broadcast hints: adaptive execution turns a join
into a broadcast only when the measured side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campus_analytics.functions.periods import previous_term, term_index, term_of_index
from campus_analytics.functions.text import full_name
from campus_analytics.operators.ranking import (dense_rank_by_value, group_count, lag_default, pivot_counts,
                                               rows_at_group_max)
from campus_analytics.operators.relational import pivot_dynamic
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import accepted_enrollment_keys
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read

PIVOT_PERIODS = ("24S1", "24S2", "25S1")


def _keys(t: Tables) -> DataFrame:
    return accepted_enrollment_keys(t.enrollments, t.students, t.courses)


def is_active(col: str = "active"):
    """Active flag with its default: NULL means true."""
    return F.coalesce(F.col(col), F.lit(True))


def rank_loads(load: DataFrame, students: DataFrame) -> DataFrame:
    """Per student and period: courses, dense rank of that load in the period, previous load.

    ``load`` has ``student_id``, ``period`` and ``total_courses``, as the stored KPI of student loads does.

    The previous load is a lag over the student's own periods (at most one
    row per term, so the window is small by construction).  The rank is
    computed over distinct (period, load) pairs and joined back, so a term
    with every student in it is never sorted in one task.  Windows run after
    the student join, so a student hidden by a row policy affects no rank.
    """
    load = load.select("student_id", "period", F.col("total_courses").alias("courses"))
    named = load.join(students.select("student_id", full_name().alias("full_name")), "student_id")
    with_prev = lag_default(named, ["student_id"], "period", "courses", "previous_load", 1, 0)
    ranked = dense_rank_by_value(with_prev, ["period"], "courses", "load_rank")
    return ranked.select("student_id", "full_name", "period", F.col("courses").cast("long"),
                         F.col("load_rank").cast("long"), F.col("previous_load").cast("long"))


def load_ranking(keys: DataFrame, students: DataFrame) -> DataFrame:
    """``rank_loads`` counted from accepted enrollment keys."""
    return rank_loads(group_count(keys, ["student_id", "period"], "total_courses"), students)


def report_load_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report, sorted by period then rank."""
    t = Tables(spark, root)
    return load_ranking(_keys(t), t.students).orderBy("period", "load_rank", "student_id")


def course_pivot(keys: DataFrame, courses: DataFrame, periods=PIVOT_PERIODS) -> DataFrame:
    names = [f"period_{p.lower()}" for p in periods]
    counts = pivot_counts(keys, ["course_id"], "period", periods, names)
    return counts.join(courses.select("course_id", "course_name"), "course_id").select(
        "course_id", "course_name", *names)


def report_course_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments per course in 24S1, 24S2 and 25S1, zero-filled, sorted by course name."""
    t = Tables(spark, root)
    return course_pivot(_keys(t), t.courses).orderBy("course_name", "course_id")


def report_course_pivot_all_terms(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments per course in every term that has accepted enrollments, zero-filled.

    The columns (``period_<term>`` in term order) come from the data.  Term
    codes are two-digit years with two halves, so there are at most forty
    columns however large the table grows.
    """
    t = Tables(spark, root)
    per_term = write_and_read(spark, _keys(t).groupBy("course_id", "period").agg(F.count(F.lit(1)).alias("n")),
                              run_location(spark, "course_term_counts"))
    counts = pivot_dynamic(per_term, ["course_id"], "period", "n", prefix="period_").fillna(0)
    renamed = counts.toDF(*[c.lower() for c in counts.columns])
    return renamed.join(t.courses.select("course_id", "course_name"), "course_id").select(
        "course_id", "course_name", *[c for c in renamed.columns if c != "course_id"]).orderBy(
        "course_name", "course_id")


def latest_enrollments(keys: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    latest = rows_at_group_max(keys, ["student_id"], "period")
    return (latest
            .join(students.select("student_id", full_name().alias("full_name")), "student_id")
            .join(courses.select("course_id", "course_name"), "course_id")
            .select("student_id", "course_id", "full_name", "course_name", "period"))


def report_latest_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Every course of each student's own latest period, ties kept."""
    t = Tables(spark, root)
    return latest_enrollments(_keys(t), t.students, t.courses)


def student_credit_load(spark: SparkSession, root: str) -> DataFrame:
    """Courses and credits per student and period (credits as stored)."""
    t = Tables(spark, root)
    keyed = _keys(t).join(t.courses.select("course_id", "credits"), "course_id")
    return keyed.groupBy("student_id", "period").agg(
        F.count(F.lit(1)).alias("courses"), F.sum("credits").cast("long").alias("credits"))


def course_period_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per course and period: enrollments and the change against the term just before."""
    t = Tables(spark, root)
    totals = group_count(_keys(t), ["course_id", "period"], "total")
    before = totals.select("course_id", F.col("period").alias("_prev"), F.col("total").alias("previous_total"))
    joined = totals.withColumn("_prev", previous_term("period")).join(before, ["course_id", "_prev"], "left")
    prev = F.coalesce(F.col("previous_total"), F.lit(0)).cast("long")
    return joined.select("course_id", "period", F.col("total").cast("long"), prev.alias("previous_total"),
                         (F.col("total") - prev).cast("long").alias("change"))


def program_period_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments and distinct students per program and period.

    Distinct students come from a two-level aggregate: per (program, period,
    student) first, then per (program, period), both with partial combine.
    """
    t = Tables(spark, root)
    programs = t.programs.select("program_id")
    student_programs = t.students.select("student_id", "program_id").join(programs, "program_id", "left_semi")
    per_student = (_keys(t).join(student_programs, "student_id")
                   .groupBy("program_id", "period", "student_id").agg(F.count(F.lit(1)).alias("_n")))
    return per_student.groupBy("program_id", "period").agg(
        F.sum("_n").cast("long").alias("enrollments"), F.count(F.lit(1)).alias("students"))


def students_without_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Active students with no accepted enrollment."""
    t = Tables(spark, root)
    enrolled = _keys(t).select("student_id")
    active = t.students.where(is_active())
    return active.join(enrolled, "student_id", "left_anti").select("student_id", full_name().alias("full_name"))


def students_per_program(spark: SparkSession, root: str) -> DataFrame:
    """Students and active students per program; programs without students show 0."""
    t = Tables(spark, root)
    counts = (t.students.where(F.col("program_id").isNotNull()).groupBy("program_id")
              .agg(F.count(F.lit(1)).alias("students"),
                   F.sum(F.when(is_active(), 1).otherwise(0)).cast("long").alias("active_students")))
    joined = t.programs.select("program_id", "program_name").join(counts, "program_id", "left")
    return joined.select("program_id", "program_name",
                         F.coalesce("students", F.lit(0)).cast("long").alias("students"),
                         F.coalesce("active_students", F.lit(0)).cast("long").alias("active_students"))


def student_program_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every student with the name of their program (NULL when none or unknown)."""
    t = Tables(spark, root)
    programs = t.programs.select("program_id", "program_name")
    return t.students.join(programs, "program_id", "left").select(
        "student_id", "first_name", "last_name", "program_id", "program_name")


def student_term_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Terms a student skipped between their first and last term with an accepted enrollment.

    The load ranking's previous load is the load of the previous *enrolled*
    term; this report shows where that term is not the calendar term before.
    Each student's span is expanded over consecutive term numbers, which
    are bounded by the forty term codes, and the enrolled terms are removed
    with an anti-join.
    """
    t = Tables(spark, root)
    terms = _keys(t).select("student_id", term_index("period").alias("term")).distinct()
    spans = terms.groupBy("student_id").agg(F.min("term").alias("_first"), F.max("term").alias("_last"))
    # Only spans with a term strictly inside them can have a gap (sequence would count down otherwise).
    inside = spans.where(F.col("_last") > F.col("_first") + 1).select(
        "student_id", F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("term"))
    missing = inside.join(terms, ["student_id", "term"], "left_anti")
    return missing.select("student_id", term_of_index("term").alias("missing_period"))


#: Enrollments whose pairs of courses are formed in one task.
ENROLLMENTS_PER_TASK = 100_000


def exam_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Per term and pair of courses, the students enrolled in both, so that exams aren't set at the same time.

    Pairs are formed inside one student's courses of a term, which are few, and counted before the shuffle.
    There are many more pairs than enrollments, so the tasks that form them grow in number with the enrollments.
    """
    t = Tables(spark, root)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-t.enrollments.count() // ENROLLMENTS_PER_TASK))
    taken = _keys(t).repartition(partitions, "student_id", "period").groupBy("student_id", "period").agg(F.array_sort(F.collect_set("course_id")).alias("_all"))
    firsts = taken.select("period", "_all", F.posexplode("_all").alias("_at", "course_a"))
    pairs = firsts.select("period", "course_a", F.explode(F.expr("slice(_all, _at + 2, size(_all))")).alias("course_b"))
    return pairs.groupBy("period", "course_a", "course_b").agg(F.count(F.lit(1)).alias("students"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Students of each intake (first term with an accepted enrollment) still enrolled in every later term."""
    terms = _keys(Tables(spark, root)).groupBy("student_id").agg(F.collect_set("period").alias("_terms"))
    counts = (terms.select(F.array_min("_terms").alias("cohort"), F.explode("_terms").alias("period"))
              .groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("students")))
    # One row per pair of terms is left here; the whole intake is enrolled in its own first term.
    size = F.max(F.when(F.col("period") == F.col("cohort"), F.col("students"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "period", (term_index("period") - term_index("cohort")).cast("long").alias("terms_since"),
                         "students", size.alias("cohort_students"), (F.col("students") / size).alias("retention"))
