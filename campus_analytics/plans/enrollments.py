"""Enrollment loading: validation, first-arrival deduplication, merge, lookup copy.

Rules for a raw enrollment record:

* the period, trimmed of spaces and upper-cased, must be a term code;
* the student and the course must exist;
* of several records with the same (student, course, period) key, the one
  loaded first (then enrolled first) is kept and the others are repeats.

Most reports only need the accepted *keys*; ``accepted_enrollment_keys`` gives
them with one partial aggregate and two semi-joins.  The full load
(``classify_enrollments`` + ``keep_first_counted``) also keeps the winning row's
timestamps and every rejected row with its reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campus_analytics.functions.periods import is_valid_period, normalize_period
from campus_analytics.operators.dedupe import expand_copies, keep_first_counted
from campus_analytics.plans.common import Tables
from campus_analytics.session import run_location
from campus_analytics.sources.sinks import write_clustered

KEY = ["student_id", "course_id", "period"]
COLUMNS = ["student_id", "course_id", "period", "enrolled_at", "loaded_at"]

# Reason codes written to the quarantine.
PERIOD_MISSING = "period_missing"
PERIOD_MALFORMED = "period_malformed"
UNKNOWN_STUDENT = "unknown_student"
UNKNOWN_COURSE = "unknown_course"
REPEATED_KEY = "repeated_key"

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1)


def accepted_enrollment_keys(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct accepted (student_id, course_id, period) keys, period normalized."""
    keys = (enrollments
            .select("student_id", "course_id", normalize_period("period").alias("period"))
            # Stated although the pattern implies it, so plans that join on the period infer
            # no extra filter and can reuse this subtree's shuffle.
            .where(F.col("period").isNotNull() & is_valid_period("period"))
            .distinct())
    return (keys
            .join(courses.select("course_id"), "course_id", "left_semi")
            .join(students.select("student_id"), "student_id", "left_semi")
            .select(*KEY))


def flagged_ids(parents: DataFrame, column: str, flag: str, name: str | None = None) -> DataFrame:
    """Each id in ``column`` once, as ``name`` (the same by default), with ``flag`` set.

    Collapsed as a struct, the ids are shuffled again for the join. Else the aggregate would lie between the join and its
    shuffle, and adaptive execution could not split the rows of an id that very many rows refer to.
    """
    once = parents.select(F.struct(F.col(column).alias("id")).alias("_id")).distinct()
    return once.select(F.col("_id.id").alias(name or column), F.lit(True).alias(flag))


def classify_enrollments(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Every raw row with ``period_norm`` and ``reasons`` (all failed row rules)."""
    flagged = (enrollments
               .withColumn("period_norm", normalize_period("period"))
               .join(flagged_ids(courses, "course_id", "_known_course"), "course_id", "left")
               .join(flagged_ids(students, "student_id", "_known_student"), "student_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("period").isNull(), F.lit(PERIOD_MISSING)),
        F.when(F.col("period").isNotNull() & ~is_valid_period("period_norm"), F.lit(PERIOD_MALFORMED)),
        F.when(F.col("_known_student").isNull(), F.lit(UNKNOWN_STUDENT)),
        F.when(F.col("_known_course").isNull(), F.lit(UNKNOWN_COURSE)),
    ))
    return flagged.select(*COLUMNS, "period_norm", reasons.alias("reasons"))


def enrollment_outcomes(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Accepted and rejected rows in one relation: ``outcome``, ``reasons`` and the row.

    Accepted rows carry the normalized period; rejected rows keep the period
    as received.  Accepted plus rejected rows equal the input row count.
    """
    flagged = classify_enrollments(enrollments, students, courses)
    # One pass over the raw rows: identical rows (reasons included) collapse map-side.  The
    # failure count is an aggregate output, so the valid/invalid filters stay above the
    # aggregate and every branch reuses its one shuffle instead of rescanning the input.
    # Grouped as one struct: by its columns, the aggregate would run in the tasks of the join with the
    # students, without a shuffle of its own, and every branch would repeat that join's sorts.
    contents = (flagged.groupBy(F.struct(*COLUMNS, "period_norm", "reasons").alias("_row"))
                .agg(F.count(F.lit(1)).alias("_copies"), F.max(F.size("reasons")).alias("_failures"))
                .select("_row.*", "_copies", "_failures"))
    invalid = expand_copies(contents.where(F.col("_failures") > 0).select(*COLUMNS, "reasons", "_copies"),
                            "_copies")
    valid = contents.where(F.col("_failures") == 0).select(
        "student_id", "course_id", "period_norm", "period", "enrolled_at", "loaded_at", "_copies")
    kept, repeats = keep_first_counted(valid, ["student_id", "course_id", "period_norm"], ["loaded_at", "enrolled_at"],
                                       "_copies")
    accepted = kept.select("student_id", "course_id", F.col("period_norm").alias("period"), "enrolled_at",
                           "loaded_at", F.array().cast("array<string>").alias("reasons"),
                           F.lit("accepted").alias("outcome"))
    rejected = (repeats.select(*COLUMNS, F.array(F.lit(REPEATED_KEY)).alias("reasons"))
                .unionByName(invalid.select(*COLUMNS, "reasons"))
                .withColumn("outcome", F.lit("rejected")))
    return accepted.unionByName(rejected)


def accepted_enrollments(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """The kept rows of the validated load, without writing anything."""
    flagged = classify_enrollments(enrollments, students, courses)
    valid = flagged.where(F.size("reasons") == 0).select(
        "student_id", "course_id", F.col("period_norm").alias("period"), "enrolled_at", "loaded_at")
    winners = valid.groupBy(*KEY).agg(F.min(F.struct("loaded_at", "enrolled_at")).alias("_w"))
    return winners.select(*KEY, F.col("_w.enrolled_at").alias("enrolled_at"),
                          F.col("_w.loaded_at").alias("loaded_at"))


def write_enrollment_load(spark: SparkSession, outcomes: DataFrame, location: str) -> DataFrame:
    """Write accepted and rejected rows in one pass, partitioned by outcome.

    ``location/outcome=accepted`` is the enrollments table and
    ``location/outcome=rejected`` its quarantine, with reasons.  Returns the
    accepted table as written.
    """
    outcomes.write.mode("errorifexists").partitionBy("outcome").parquet(location)
    written = spark.read.schema(outcomes.schema).parquet(location)
    return written.where(F.col("outcome") == "accepted").select(*COLUMNS)


def load_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Validated load of raw enrollments; writes the table and its quarantine."""
    t = Tables(spark, root)
    outcomes = enrollment_outcomes(t.enrollments, t.students, t.courses)
    return write_enrollment_load(spark, outcomes, run_location(spark, "load_enrollments"))


def merge_enrollment_batch(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the rows loaded at or after ``cutoff`` into the table loaded before it.

    Every row is merged or quarantined: ``stored`` and ``batch`` hold the rejected rows of both parts under
    ``outcome=rejected``, and ``batch_already_stored`` the batch's valid rows whose key was stored before.
    """
    t = Tables(spark, root)
    raw = t.enrollments
    location = run_location(spark, "merge_enrollment_batch")
    stored = write_enrollment_load(
        spark, enrollment_outcomes(raw.where(F.col("loaded_at") < F.lit(cutoff)), t.students, t.courses),
        f"{location}/stored")
    batch = raw.where(F.col("loaded_at") >= F.lit(cutoff))
    fresh = write_enrollment_load(spark, enrollment_outcomes(batch, t.students, t.courses), f"{location}/batch")
    known = stored.select(*KEY).distinct()
    (fresh.join(known, KEY, "left_semi").select(*COLUMNS, F.array(F.lit(REPEATED_KEY)).alias("reasons"))
     .write.parquet(f"{location}/batch_already_stored"))
    merged = stored.unionByName(fresh.join(known, KEY, "left_anti").select(*COLUMNS))
    merged.write.parquet(f"{location}/merged")
    return spark.read.parquet(f"{location}/merged")


def enrollment_lookup_copy(spark: SparkSession, root: str) -> DataFrame:
    """Narrow copy of accepted keys, range-clustered by course then period."""
    t = Tables(spark, root)
    keys = accepted_enrollment_keys(t.enrollments, t.students, t.courses)
    path = write_clustered(keys.select("course_id", "period", "student_id"),
                           run_location(spark, "enrollment_lookup_copy"), ["course_id", "period", "student_id"])
    return spark.read.parquet(path)


def invalid_period_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose non-NULL period is not a term code after normalization."""
    e = Tables(spark, root).enrollments
    return e.where(F.col("period").isNotNull() & ~is_valid_period(normalize_period("period"))).select(*COLUMNS)


def duplicate_enrollment_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key check: groups of (student, course, normalized period) that repeat or have NULL period."""
    e = Tables(spark, root).enrollments
    groups = (e.groupBy("student_id", "course_id", normalize_period("period").alias("period"))
              .agg(F.count(F.lit(1)).alias("copies")))
    return groups.where((F.col("copies") > 1) | F.col("period").isNull())
