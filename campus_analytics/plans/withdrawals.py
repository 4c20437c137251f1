"""Withdrawals of enrollments, with the stored KPIs kept in step."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.periods import is_valid_period, normalize_period
from campus_analytics.operators.counts import refresh_counts
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import COLUMNS, KEY, accepted_enrollment_keys
from campus_analytics.plans.kpis import KPI_SHAPES, kpi_from_keys
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read


def remaining_rows(enrollments: DataFrame, deletions: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Every accepted key with ``first``, its earliest row that no deletion withdraws; NULL if all are withdrawn.

    A deletion withdraws the rows of its key loaded at or before it, so only a key's last deletion matters.
    """
    period = normalize_period("period").alias("period")
    last = (deletions.select("student_id", "course_id", period, "deleted_at").where(is_valid_period("period"))
            .groupBy(*KEY).agg(F.max("deleted_at").alias("_deleted")))
    rows = enrollments.select("student_id", "course_id", period, "loaded_at", "enrolled_at").where(is_valid_period("period"))
    withdrawn = F.coalesce(F.col("loaded_at") <= F.col("_deleted"), F.lit(False))
    firsts = (rows.join(last, KEY, "left").groupBy(*KEY)
              .agg(F.min(F.when(~withdrawn, F.struct("loaded_at", "enrolled_at"))).alias("first")))
    return (firsts.join(courses.select("course_id"), "course_id", "left_semi")
            .join(students.select("student_id"), "student_id", "left_semi"))


def withdraw(spark: SparkSession, enrollments: DataFrame, deletions: DataFrame, students: DataFrame, courses: DataFrame,
             kpis: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Apply ``deletions`` to ``enrollments`` and subtract the keys that are gone from the stored ``kpis``.

    Writes ``location/enrollments`` and one table per KPI name; returns the remaining enrollments. Repeated
    deletions, and the same ones applied again to the result, change nothing.
    """
    keys = write_and_read(spark, remaining_rows(enrollments, deletions, students, courses), f"{location}/keys")
    gone = keys.where(F.col("first").isNull())
    for name, stored in kpis.items():
        group, total = KPI_SHAPES[name]
        refresh_counts(stored, None, gone, group, total).write.parquet(f"{location}/{name}")
    remaining = keys.where(F.col("first").isNotNull()).select(*KEY, "first.enrolled_at", "first.loaded_at")
    return write_and_read(spark, remaining.select(*COLUMNS), f"{location}/enrollments")


def withdraw_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Apply the feed of withdrawals; returns the enrollments that remain.

    The KPIs per course, per student and term, and per term are stored first, then refreshed from the withdrawn
    keys alone.
    """
    t = Tables(spark, root)
    location = run_location(spark, "withdraw_enrollments")
    keys = write_and_read(spark, accepted_enrollment_keys(t.enrollments, t.students, t.courses), f"{location}/before/keys")
    stored = {name: write_and_read(spark, kpi_from_keys(keys, name), f"{location}/before/{name}") for name in KPI_SHAPES}
    return withdraw(spark, t.enrollments, t.enrollment_deletions, t.students, t.courses, stored, f"{location}/after")
