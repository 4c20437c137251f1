"""Materialized KPIs and their incremental upkeep.

A KPI is a small Parquet table of counts.  It is computed once from the
accepted keys, then kept current by applying only the rows that change it:
newly accepted keys add one, removed keys subtract one (``refresh_counts``).
No refresh rescans the base table's counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.periods import is_valid_period, normalize_period, period_year
from campus_analytics.operators.counts import refresh_counts
from campus_analytics.operators.ranking import group_count, top_k
from campus_analytics.plans.common import Tables
from campus_analytics.plans.enrollments import KEY, accepted_enrollment_keys
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_and_read, write_table

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)
DEFAULT_AS_OF = dt.datetime(2025, 9, 1)

# KPI name -> (group keys, total column)
KPI_SHAPES = {
    "enrollments_per_course": (["course_id"], "total"),
    "student_load": (["student_id", "period"], "total_courses"),
    "period_occupancy": (["period"], "total_enrollments"),
}


def kpi_from_keys(keys: DataFrame, kpi: str) -> DataFrame:
    group, total = KPI_SHAPES[kpi]
    return group_count(keys, group, total)


def _materialize(spark: SparkSession, t: Tables, kpi: str, job: str) -> DataFrame:
    keys = accepted_enrollment_keys(t.enrollments, t.students, t.courses)
    return write_and_read(spark, kpi_from_keys(keys, kpi), f"{run_location(spark, job)}/{kpi}")


def kpi_enrollments_per_course(spark: SparkSession, root: str) -> DataFrame:
    """Accepted enrollments per course, written as a KPI table keyed by course_id."""
    return _materialize(spark, Tables(spark, root), "enrollments_per_course", "kpi_enrollments_per_course")


def kpi_student_load(spark: SparkSession, root: str) -> DataFrame:
    """Courses per student and period, written as a KPI table."""
    return _materialize(spark, Tables(spark, root), "student_load", "kpi_student_load")


def kpi_period_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments (not students) per period, written as a KPI table."""
    return _materialize(spark, Tables(spark, root), "period_occupancy", "kpi_period_occupancy")


def kpi_current_year(spark: SparkSession, root: str, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Enrollments per course in the calendar year of ``as_of``; ``None`` means now, by the session's clock.

    The stored counts are per (course, period) and carry no clock; the year
    filter is applied when the KPI is read.
    """
    t = Tables(spark, root)
    by_term = group_count(accepted_enrollment_keys(t.enrollments, t.students, t.courses),
                          ["course_id", "period"], "total")
    year = F.year(F.localtimestamp() if as_of is None else F.lit(as_of).cast("timestamp_ntz"))
    return (by_term.where(period_year("period") == year).groupBy("course_id")
            .agg(F.sum("total").cast("long").alias("total")))


def refresh_stored_kpi(spark: SparkSession, stored: str, counted_keys: Sequence[str], batch: DataFrame, students: DataFrame,
                       courses: DataFrame, kpi: str, location: str) -> DataFrame:
    """Apply a batch of raw enrollments to the KPI table at ``stored``; the base table is not read.

    ``counted_keys`` are the locations of the keys that the KPI counts already. Writes the next KPI under
    ``location/<kpi>`` and the keys that it adds under ``location/new_keys``; the next batch passes these too.
    """
    counted = spark.read.parquet(*counted_keys)
    fresh = accepted_enrollment_keys(batch, students, courses).join(counted, KEY, "left_anti")
    added = write_and_read(spark, fresh, f"{location}/new_keys")
    group, total = KPI_SHAPES[kpi]
    return write_and_read(spark, refresh_counts(spark.read.parquet(stored), added, None, group, total), f"{location}/{kpi}")


def refresh_kpi_with_batch(spark: SparkSession, root: str, kpi: str, job: str, cutoff: dt.datetime) -> DataFrame:
    """Store the KPI over rows loaded before ``cutoff``, then apply the later batch only."""
    t = Tables(spark, root)
    location = run_location(spark, job)
    raw = t.enrollments
    before = raw.where(F.col("loaded_at") < F.lit(cutoff))
    batch = raw.where(F.col("loaded_at") >= F.lit(cutoff))
    stored_keys = write_and_read(spark, accepted_enrollment_keys(before, t.students, t.courses),
                                 f"{location}/accepted_keys")
    stored = write_table(kpi_from_keys(stored_keys, kpi), f"{location}/{kpi}")
    return refresh_stored_kpi(spark, stored, [f"{location}/accepted_keys"], batch, t.students, t.courses, kpi,
                              f"{location}/refreshed")


def refresh_course_counts(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per-course KPI kept current from a batch of newly loaded rows."""
    return refresh_kpi_with_batch(spark, root, "enrollments_per_course", "refresh_course_counts", cutoff)


def refresh_period_occupancy(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Per-period occupancy KPI kept current from a batch of newly loaded rows."""
    return refresh_kpi_with_batch(spark, root, "period_occupancy", "refresh_period_occupancy", cutoff)


def refresh_counts_after_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Per-course KPI after deleting inactive students: subtract their accepted enrollments."""
    t = Tables(spark, root)
    location = run_location(spark, "refresh_counts_after_cascade")
    keys = accepted_enrollment_keys(t.enrollments, t.students, t.courses)
    stored = write_and_read(spark, kpi_from_keys(keys, "enrollments_per_course"), f"{location}/kpi_v0")
    deleted_students = t.students.where(F.col("active") == F.lit(False)).select("student_id")
    removed = keys.join(deleted_students, "student_id", "left_semi")
    refreshed = refresh_counts(stored, None, removed, ["course_id"], "total")
    return write_and_read(spark, refreshed, f"{location}/kpi_v1")


def largest_courses(kpi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` courses with the highest totals in the per-course KPI (ties by course_id)."""
    return top_k(kpi, k, [F.desc("total"), F.asc("course_id")]).select("position", "course_id", "total")


def top_courses(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` courses with the most accepted enrollments (ties by course_id)."""
    t = Tables(spark, root)
    kpi = kpi_from_keys(accepted_enrollment_keys(t.enrollments, t.students, t.courses), "enrollments_per_course")
    return largest_courses(kpi, k)


def approx_distinct_students_per_period(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per valid period (references unchecked).

    ``rsd`` 0.01 keeps each estimate well inside 5% of the exact count; the
    sketch is merged map-side, so the shuffle carries one sketch per task and period.
    """
    e = Tables(spark, root).enrollments.select("student_id", normalize_period("period").alias("period"))
    return (e.where(is_valid_period("period")).groupBy("period")
            .agg(F.approx_count_distinct("student_id", rsd).cast("double").alias("students")))


def approx_load_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of courses per student in each period.

    ``percentile_approx`` with ``accuracy`` 10000 has rank error about n/10000,
    inside the required 1% of n.
    """
    t = Tables(spark, root)
    load = kpi_from_keys(accepted_enrollment_keys(t.enrollments, t.students, t.courses), "student_load")
    q = F.percentile_approx("total_courses", [0.5, 0.9], accuracy)
    return load.groupBy("period").agg(q.alias("_q")).select(
        "period", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90"))
