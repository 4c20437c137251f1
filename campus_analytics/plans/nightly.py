"""A night's enrollments and withdrawals applied to the stored KPIs, and the term report read from them.

A key (student, course, term) is enrolled when its last load is later than its last deletion. Both moments are maxima,
so they can be kept as a log: every night appends the moments of its own rows, and what counts is the largest of each
key. Rows may arrive in any order and repeatedly. A night reads the log only for the terms and keys that it holds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.periods import is_valid_period, normalize_period
from campus_analytics.operators.counts import refresh_counts
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import COLUMNS, KEY
from campus_analytics.plans.kpis import DEFAULT_CUTOFF, KPI_SHAPES, kpi_from_keys, largest_courses
from campus_analytics.plans.withdrawals import remaining_rows
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read


def last_moments(enrollments: DataFrame, deletions: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """``loaded`` and ``deleted``, the last load and deletion in these rows of every key with a valid term and known ids."""
    period, none = normalize_period("period").alias("period"), F.lit(None).cast("timestamp_ntz")
    rows = (enrollments.select("student_id", "course_id", period, F.col("loaded_at").alias("loaded"), none.alias("deleted"))
            .unionByName(deletions.select("student_id", "course_id", period, none.alias("loaded"), F.col("deleted_at").alias("deleted"))))
    return (_latest(rows.where(is_valid_period("period")))
            .join(courses.select("course_id"), "course_id", "left_semi")
            .join(students.select("student_id"), "student_id", "left_semi").select(*KEY, "loaded", "deleted"))


def _latest(moments: DataFrame) -> DataFrame:
    return moments.groupBy(*KEY).agg(F.max("loaded").alias("loaded"), F.max("deleted").alias("deleted"))


def _enrolled(loaded: Column, deleted: Column) -> Column:
    return loaded.isNotNull() & (deleted.isNull() | (loaded > deleted))


def changed_keys(log: Sequence[DataFrame], night: DataFrame) -> DataFrame:
    """Keys that the night's moments enroll (``added`` true) or withdraw (false); the others are left out."""
    # There are at most forty term codes. Naming them lets the scan of the log skip the other terms' folders.
    terms = [r.period for r in night.select("period").distinct().collect()]
    stored = reduce(DataFrame.unionByName, log).where(F.col("period").isin(terms)).join(night, KEY, "left_semi")
    before = _latest(stored).withColumnsRenamed({"loaded": "_loaded", "deleted": "_deleted"})
    was = _enrolled(F.col("_loaded"), F.col("_deleted"))
    now = _enrolled(F.greatest("loaded", "_loaded"), F.greatest("deleted", "_deleted"))
    return night.join(before, KEY, "left").where(was != now).select(*KEY, now.alias("added"))


def apply_night(spark: SparkSession, kpis: Mapping[str, DataFrame], log: Sequence[DataFrame], night: DataFrame, location: str
                ) -> dict[str, DataFrame]:
    """Bring the stored ``kpis`` in step with ``night``, the ``last_moments`` of its rows; returns their next state.

    ``log`` holds the moments stored so far. Writes the night's own under ``location/moments``, for the next night's
    log, and each KPI under its name. The base tables are not read.
    """
    night = write_and_read(spark, night, f"{location}/moments", partition_by=["period"])
    changed = write_and_read(spark, changed_keys(log, night), f"{location}/changed_keys")
    added, removed = changed.where("added"), changed.where("NOT added")
    return {name: write_and_read(spark, refresh_counts(stored, added, removed, *KPI_SHAPES[name]), f"{location}/{name}")
            for name, stored in kpis.items()}


def term_report(occupancy: DataFrame, load: DataFrame) -> DataFrame:
    """Enrollments, students, mean and top load of every term, from the KPIs per term and per student and term."""
    students = load.groupBy("period").agg(F.count("*").alias("students"), F.max("total_courses").alias("top_load"))
    return occupancy.join(students, "period").select(
        "period", F.col("total_enrollments").alias("enrollments"), "students",
        (F.col("total_enrollments") / F.col("students")).alias("mean_load"), "top_load")


def nightly_term_report(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Store enrollments and KPIs as of ``cutoff``, apply what arrived since as one night, and report each term.

    The report and the ten largest courses (``top_courses``) are read from the stored KPIs alone.
    """
    t = Tables(spark, root)
    location = run_location(spark, "nightly_term_report")
    early, received = F.col("loaded_at") < F.lit(cutoff), F.col("received_at") < F.lit(cutoff)
    loaded, deletions = t.enrollments.where(early), t.enrollment_deletions.where(received)
    first = remaining_rows(loaded, deletions, t.students, t.courses).where("first IS NOT NULL")
    stored = write_and_read(spark, first.select(*KEY, "first.enrolled_at", "first.loaded_at").select(*COLUMNS), f"{location}/before/enrollments")
    kpis = {name: write_and_read(spark, kpi_from_keys(stored, name), f"{location}/before/{name}") for name in KPI_SHAPES}
    log = write_and_read(spark, last_moments(loaded, deletions, t.students, t.courses), f"{location}/before/moments", partition_by=["period"])

    since = [x.where(~F.coalesce(is_early, F.lit(False))) for x, is_early in ((t.enrollments, early), (t.enrollment_deletions, received))]
    kpis = apply_night(spark, kpis, [log], last_moments(*since, t.students, t.courses), f"{location}/after")
    largest_courses(kpis["enrollments_per_course"]).write.parquet(f"{location}/after/top_courses")
    return term_report(kpis["period_occupancy"], kpis["student_load"])
