"""The per-course KPI kept current while enrollments and their withdrawals stream in.

A deletion withdraws the rows of its (student, course, term) loaded at or before it. So a key is enrolled when its last
load is later than its last deletion, in whatever order the two arrive. Spark's state store holds both moments for
each of a student's keys; a batch that changes whether a key is enrolled adds one to its course's count, or takes one away.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from campus_analytics.functions.periods import is_valid_period, normalize_period
from campus_analytics.plans.common import Tables
from campus_analytics.session import run_location
from campus_analytics.sources.tables import schema_of
from campus_analytics.streaming.state import BatchTables, run_until_caught_up, stream_table

KPI_SCHEMA = schema_of("course_id BIGINT, total BIGINT")
#: A student's keys, and the last load and deletion of each in microseconds; -1 where there is none.
STATE = "courses ARRAY<BIGINT>, periods ARRAY<STRING>, loaded ARRAY<BIGINT>, deleted ARRAY<BIGINT>"


def enrollment_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply a student's new rows to the state; returns the change of each course's count."""
    held: dict[tuple, list[int]] = {}
    if state.exists:
        held = {(c, p): [load, gone] for c, p, load, gone in zip(*state.get)}
    before = {k for k, (load, gone) in held.items() if load > gone}
    for frame in frames:
        for course, period, removal, moment in zip(frame["course_id"], frame["period"], frame["removal"], frame["moment"]):
            last = held.setdefault((course, period), [-1, -1])
            last[removal] = max(last[removal], moment)
    after = {k for k, (load, gone) in held.items() if load > gone}
    state.update(tuple([int(x) if column != 1 else x for x in values] for column, values in enumerate(zip(*((c, p, *last) for (c, p), last in held.items())))))
    changes = Counter(course for course, _ in after - before)
    changes.subtract(course for course, _ in before - after)
    changed = {course: n for course, n in changes.items() if n}
    if changed:
        yield pd.DataFrame({"course_id": list(changed), "change": list(changed.values())})


def apply_changes_batch(tables: BatchTables):
    """``foreachBatch`` function: add a batch's changes to the stored KPI; courses left with none disappear."""

    def process(changes: DataFrame, batch_id: int) -> None:
        total = changes.select("course_id", F.col("change").alias("total"))
        stored = tables.previous("kpi", batch_id, KPI_SCHEMA)
        merged = total if stored is None else stored.unionByName(total)
        tables.write(merged.groupBy("course_id").agg(F.sum("total").alias("total")).where("total > 0"), "kpi", batch_id)

    return process


def run_course_counts(enrollments: DataFrame, deletions: DataFrame, students: DataFrame, courses: DataFrame, location: str,
                      timeout_s: float | None = None) -> DataFrame:
    """Apply everything that has arrived in both streams; returns the stored KPI. Resumable from ``location``'s checkpoint.

    Rows with a malformed term, or of an unknown student or course, change nothing. Redelivered rows change nothing
    either.
    """
    columns = ["student_id", "course_id", normalize_period("period").alias("period")]
    rows = (enrollments.select(*columns, F.lit(0).alias("removal"), F.expr("unix_micros(CAST(loaded_at AS TIMESTAMP))").alias("moment"))
            .unionByName(deletions.select(*columns, F.lit(1).alias("removal"), F.expr("unix_micros(CAST(deleted_at AS TIMESTAMP))").alias("moment")))
            .where(is_valid_period("period"))
            .join(courses.select("course_id"), "course_id", "left_semi").join(students.select("student_id"), "student_id", "left_semi"))
    changes = rows.groupBy("student_id").applyInPandasWithState(enrollment_changes, "course_id BIGINT, change BIGINT", STATE, "update", GroupStateTimeout.NoTimeout)
    tables = BatchTables(enrollments.sparkSession, location)
    run_until_caught_up(changes.writeStream.outputMode("update").foreachBatch(apply_changes_batch(tables)), f"{location}/_checkpoint", timeout_s)
    return tables.latest("kpi", KPI_SCHEMA)


def stream_enrollment_kpi_retractions(spark: SparkSession, root: str) -> DataFrame:
    """Enrollments per course after both the enrollment and the withdrawal stream are read."""
    t = Tables(spark, root)
    return run_course_counts(stream_table(spark, root, "enrollments"), stream_table(spark, root, "enrollment_deletions"), t.students, t.courses,
                             run_location(spark, "stream_enrollment_kpi_retractions"))
